"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learnlytics.operators.ingest import clean_statement
from learnlytics.sources.logs import SPECS, read_raw, read_raw_text
from learnlytics.sources.tables import read_table


class Sources:
    """The raw tables of one source folder, each read once, and their cleansed logs on demand.

    Raw tables are ``<source_dir>/<table>.parquet`` by default; with ``fmt="text"`` the JSON-line
    logs are plain text files under ``<source_dir>/<table>/`` (shared dimension logs then live in
    one folder per log, ``<source_dir>/<table>/<log>/``).
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark, self.source_dir, self.fmt = spark, source_dir, fmt
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        """A raw table, read as its files are split."""
        if table not in self._raw:
            if self.fmt == "text":
                self._raw[table] = read_raw_text(self.spark, f"{self.source_dir.rstrip('/')}/{table}")
            else:
                self._raw[table] = read_raw(self.spark, self.source_dir, table)
        return self._raw[table]

    def lines(self, key: str) -> DataFrame:
        spec = SPECS[key]
        if self.fmt == "text" and spec.log is not None:
            return read_raw_text(self.spark, f"{self.source_dir.rstrip('/')}/{spec.source}/{spec.log}")
        df = self.raw(spec.source)
        if spec.log is not None:
            df = df.where(F.col("log") == F.lit(spec.log))
        return df.select("line")

    def clean(self, key: str) -> DataFrame:
        """Detail rows of log ``key``, built as one SQL statement over its raw table."""
        if key not in self._clean:
            spec = SPECS[key]
            shared = spec.log is not None and not (self.fmt == "text")
            raw = self.raw(spec.source) if shared else self.lines(key)
            where = f"WHERE log = '{spec.log}'" if shared else ""
            self._clean[key] = self.spark.sql(clean_statement(spec, "{raw}", where), raw=raw)
        return self._clean[key]


def dated(df: DataFrame) -> DataFrame:
    """The rows of ``df`` that belong to a day; lines without one belong to no daily table."""
    return df.where(F.regexp_like(F.col("dt"), F.lit(r"^[0-9]{8}$")))


def latest_day(df: DataFrame) -> str:
    """The latest ``yyyyMMdd`` day present in ``df.dt`` (one aggregate row reaches Spark's driver)."""
    row = dated(df).agg(F.max("dt")).first()
    if row is None or row[0] is None:
        raise ValueError("input holds no dated rows")
    return row[0]


def days_up_to(df: DataFrame, day: str | None = None) -> list[str]:
    """Distinct valid days of ``df.dt`` up to ``day``, ascending (one small row per day)."""
    days = dated(df).select("dt").distinct()
    if day is not None:
        days = days.where(F.col("dt") <= F.lit(day))
    return sorted(r[0] for r in days.collect())


class Warehouse:
    """Detail tables written by the daily loads, read back with their declared schemas.

    Offers the same ``clean(key)`` as :class:`Sources`, so summaries and reports run unchanged
    over raw logs or over the warehouse; reading the warehouse prunes partitions by day.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def clean(self, key: str) -> DataFrame:
        spec = SPECS[key]
        schema = self.schemas[key]
        return read_table(self.spark, self.path(spec.table), schema).select(*schema.fieldNames())


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Run independent Spark actions from parallel threads and return their results in order.

    Small writes leave most task slots idle; submitting them together lets the scheduler fill
    the cluster. The first failure is raised once every task has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
