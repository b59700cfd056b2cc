"""Size checks that guard broadcasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size up to which a table is sent whole to every task.
BROADCAST_MAX_BYTES = 256 << 20


def byte_size(df: DataFrame) -> int:
    """Bytes of all rows as Spark holds them: eight per column and the length of each text."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    row = F.lit(8 * len(df.columns))
    for length in texts:
        row = row + length
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def bounded(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the rows of ``df`` take at most ``max_bytes``."""
    return byte_size(df) <= max_bytes


def broadcast_if_bounded(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it takes at most ``max_bytes``, else unchanged.

    Used for lookups on low-cardinality keys (a few VIP levels, ads, sites): shuffling the large
    side on such keys would put all of its rows for one key into one task. A lookup beyond the bound
    is joined by a shuffle, whose skewed partitions adaptive execution splits.
    """
    return F.broadcast(df) if bounded(df, max_bytes) else df
