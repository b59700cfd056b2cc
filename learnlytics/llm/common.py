"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from learnlytics.session import fresh_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_key(prefix: str = "") -> Column:
    """A hash that tells rows of documents apart, also where ids are null or repeat."""
    return F.xxhash64(*[F.col(prefix + name) for name in ("doc_id", "source", "text")])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared folder and read it back: later steps reuse the rows, and a lost
    executor costs no more than the tasks it was running."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, rows: Callable[..., Iterable[tuple]], schema: str, size: int = 256) -> DataFrame:
    """Apply `rows(column, column, ...)` to the columns of `df`, given as Python lists of at most
    `size` rows, and collect the tuples it yields. A slice is handed on as soon as it is done, so
    memory holds one slice of whole texts however many rows a partition has."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                out = list(rows(*(column.to_pylist() for column in part.columns)))
                if out:
                    columns = zip(*out, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, schema)
