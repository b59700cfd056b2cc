"""From raw documents to model input: filter, clean, deduplicate, mix and encode a corpus.

Each stage is a function of (spark, docs, folder): it takes the documents that the stage before has
kept and returns those it keeps, with the columns of `documents`; the last returns token ids. The
folder holds the tables that a stage needs besides, such as labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.llm import cotraining, line_rules, mixing, near_duplicates, piece_spans
from learnlytics.llm.common import read_table, stored
from learnlytics.session import use_small_python_batches


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the co-trained classifier accepts."""
    use_small_python_batches(spark)
    return cotraining.accepted_documents(docs, read_table(spark, folder, "labels"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with enough words that are neither repetitive nor mostly boilerplate."""
    return line_rules.good_documents(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    use_small_python_batches(spark)
    return near_duplicates.one_of_each_group(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids and the bytes of its text that each stands for."""
    use_small_python_batches(spark)
    return piece_spans.encode_documents(docs, piece_spans.read_model())


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near-duplicates", one_of_near_duplicates),
    ("source mixing", source_mixing),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each one's result is written before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
