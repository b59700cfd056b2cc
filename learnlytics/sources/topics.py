"""The message feed: topic records as a batch table, as a stream, and as a publish target.

Records have the columns of a Kafka source: ``topic, partition, offset, timestamp, key, value``
(``(topic, partition, offset)`` identifies a message). Jobs read them from Kafka on a cluster;
where no broker is reachable, the same schema is read from Parquet folders, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def topic_records(spark: SparkSession, source_dir: str, topics: list[str] | None = None) -> DataFrame:
    """The stored messages under ``source_dir/topic_records.parquet`` as a batch DataFrame."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/topic_records.parquet")
    return df.where(F.col("topic").isin(topics)) if topics else df


def as_line(value: str) -> Column:
    """A message value as one line of text: backslash, line feed and carriage return are written
    as ``\\b``, ``\\n`` and ``\\r``. :func:`from_line` restores the value."""
    text = F.replace(F.col(value), F.lit("\\"), F.lit("\\b"))
    return F.replace(F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def from_line(line: str) -> Column:
    text = F.replace(F.replace(F.col(line), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.replace(text, F.lit("\\b"), F.lit("\\"))


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], max_per_trigger: int | None = 3000,
                 starting: str = "earliest") -> DataFrame:
    """A Kafka stream with string key and value, from ``starting`` offsets.

    A trigger takes at most ``max_per_trigger`` records: by default 1,000 per second of the jobs'
    three-second trigger, so that a backlog arrives in even batches. None lifts the cap.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
    )
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    return reader.load().select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def file_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Topic records landing as Parquet files under ``path``, read as a stream in arrival order.

    Each trigger takes at most ``files_per_trigger`` new files, which caps the records per batch
    when producers write files of bounded size.
    """
    return (
        spark.readStream.schema(TOPIC_SCHEMA)
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .parquet(path)
    )


def publish(values: DataFrame, topic: str, servers: str | None = None, path: str | None = None) -> None:
    """Publish the ``value`` column as unkeyed messages to ``topic``: to Kafka when ``servers`` is
    given, else appended as Parquet (``key, value``) under ``path``."""
    out = values.select(F.lit(None).cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    if servers:
        out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    elif path:
        out.write.mode("append").parquet(f"{path.rstrip('/')}/{topic}")
    else:
        raise ValueError("publish needs Kafka servers or a path")
