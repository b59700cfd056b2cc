"""Deterministic reduction of repeated rows to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the row that is smallest comparing its columns in order (NULL lowest).

    ``min(struct(...))`` is an ordinary aggregate, so Spark combines it map-side before the
    shuffle; a key repeated millions of times costs one partial row per task.
    """
    cols = df.columns
    return df.groupBy(*keys).agg(F.min(F.struct(*cols)).alias("_row")).select(
        *[F.col("_row").getField(c).alias(c) for c in cols]
    )
