"""A web archive (WARC) that stores every payload once.

The archive is a folder with two Parquet tables. ``records`` keeps each record's header exactly as a
WARC file has it, with the SHA-256 of its payload; ``payloads`` keeps the bytes under that digest,
once however many pages have them. Reading joins the two, and checks every payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are stored as responses even when they repeat.
MIN_BYTES = 0
DATE = "1970-01-01T00:00:00Z"
END = "\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, from five hexadecimal digits (four in base 32) at a time."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, min_bytes: int = MIN_BYTES, date: str = DATE) -> None:
    """Write a record for each row of `pages` (page_id, url, html) to `path`, a new folder.

    Of pages with equal payloads of at least `min_bytes`, the one with the largest page_id is the
    response and the others revisit it. A null html is an empty payload, a null url an empty target;
    a null page_id is written as page -1. Line breaks in a url are percent-encoded.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    facts = pages.select("page_id", "url", F.sha2("payload", 256).alias("digest"), base32_sha1(F.col("payload")).alias("sha1"), F.octet_length("payload").alias("size"))
    shared = facts.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("pages")).where("pages > 1").drop("pages")

    revisit = (F.col("size") >= min_bytes) & (F.col("page_id") < F.col("response"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    header = F.concat(
        F.lit("WARC/1.1" + END),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", name(F.col("page_id"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit(profile)), field("WARC-Refers-To", name(F.col("response"))))).otherwise(""),
        field("Content-Type", F.lit("text/html")),
        field("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit(END),
    )
    facts.join(shared, "digest", "left").select("page_id", header.alias("header"), "digest").write.parquet(f"{path}/records")
    once = pages.withColumn("digest", F.sha2("payload", 256)).join(shared, "digest", "left")
    once = once.where("response IS NULL OR page_id = response").select("digest", "payload").dropDuplicates(["digest"])
    once.write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records: page_id, url, record_type, refers_to (the response's page_id), payload_digest,
    payload_bytes, header, payload. Revisits get the payload they refer to. Fails on a payload
    that doesn't have the digest it is stored under."""
    payload = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    stored = spark.read.parquet(f"{path}/payloads").select("digest", payload.alias("payload"))
    stored = stored.select("digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    field = lambda name, value="(.*)": F.regexp_extract("header", rf"(?m)^{name}: {value}\r\n", 1)
    number = lambda name: F.nullif(field(name, "<urn:page:(-?[0-9]+)>"), F.lit("")).cast("long")
    records = spark.read.parquet(f"{path}/records").select(
        number("WARC-Record-ID").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        "header",
        "digest",
    )
    return records.join(stored, "digest").drop("digest")


def warc_records(spark: SparkSession, path: str) -> DataFrame:
    """`page_id, record`: the bytes of each record as a WARC file holds them."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    end = F.lit((END * 2).encode())
    return read_archive(spark, path).select("page_id", F.concat(F.encode("header", "UTF-8"), body, end).alias("record"))
