"""The corpus operators as jobs over a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm import cotraining, line_rules, mixing, near_duplicates, page_wrappers, piece_spans, prefix_fingerprints, repeated_passages, token_alignment, token_archive, url_filter, warc_archive
from learnlytics.llm.common import read_table
from learnlytics.session import fresh_dir

END_ID = 2


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and their likeness."""
    return prefix_fingerprints.fingerprints(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_wrappers.extract_text(read_table(spark, folder, "pages"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and return each document's place and checksum as read back."""
    path = fresh_dir(spark, "tokens")
    token_archive.write_tokens(read_table(spark, folder, "documents"), path, token_archive.read_tokenizer(), END_ID)
    return token_archive.token_checksums(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and return their records as read back."""
    path = fresh_dir(spark, "archive")
    warc_archive.write_archive(read_table(spark, folder, "pages"), path)
    return warc_archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return line_rules.judge_documents(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = read_table(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.weak_labels(pages))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document and whether it is kept."""
    return cotraining.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return piece_spans.encoding_digests(read_table(spark, folder, "documents"), piece_spans.read_model())


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    docs = read_table(spark, folder, "documents")
    return token_alignment.alignment_digests(docs, token_archive.read_tokenizer(), piece_spans.read_model())


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages that stand elsewhere too."""
    return repeated_passages.repeat_digests(read_table(spark, folder, "documents"))
