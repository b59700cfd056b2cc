"""Serving tables kept current by streaming micro-batches.

A :class:`VersionedTable` stores each state of a table as a Parquet folder ``v=<version>``
under its root; readers take the newest complete version (one with ``_SUCCESS``). Every write
makes the version after the newest one, whoever wrote that: a backfill between two micro-batches
stays, and a stream with a new checkpoint goes on from what is there. Streams write absolute values,
so a batch that is replayed after a failure changes nothing. Readers never see a half-written table.

A :class:`KeyedTable` is divided into parts by a hash of the key. A batch rewrites only the parts that
hold its keys, so its cost follows the batch and not the table. Use it for tables that grow with users
or time, and a plain versioned table for those of a few rows. Frequent small batches are noted with
:meth:`KeyedTable.note`, one write each, and merged into the parts many at a time.

On a platform with a transactional table format or a database, the same ``upsert`` and
``replace`` calls map onto ``MERGE`` and overwrite; here they need only a shared file system.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class VersionedTable:
    """A keyed table whose every state is an immutable Parquet version. With ``keep_versions`` None,
    no version is dropped."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], keep_versions: int | None = 2):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)
        self.keep_versions = keep_versions
        self._written: list[int] = []  # versions written by this object, oldest first
        self._latest: int | None = None  # the last one written by it
        self._schema = None  # as last written or read here

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:012d}"

    def _newest_first(self) -> Iterator[int]:
        root, fs = _fs(self.spark, self.root)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        for version in sorted((int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX)), reverse=True):
            if fs.exists(_fs(self.spark, f"{self.path(version)}/_SUCCESS")[0]):
                yield version

    def versions(self) -> list[int]:
        """Complete versions, ascending."""
        return sorted(self._newest_first())

    def _next(self) -> int:
        return next(self._newest_first(), -1) + 1

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version (older than ``before`` when given), or None."""
        version = next((v for v in self._newest_first() if before is None or v < before), None)
        if version is None:
            return None
        reader = self.spark.read.schema(self._schema) if version == self._latest else self.spark.read
        return reader.parquet(self.path(version))

    def _write(self, df: DataFrame, version: int | None) -> None:
        if version is None:
            version = self._next()
        df.write.mode("overwrite").parquet(self.path(version))
        if version not in self._written:
            self._written.append(version)
        self._latest, self._schema = version, df.schema
        self._expire()

    def _expire(self) -> None:
        """Drop versions this object wrote itself, beyond the newest ``keep_versions``."""
        while self.keep_versions is not None and len(self._written) > self.keep_versions:
            old = self._written.pop(0)
            p, fs = _fs(self.spark, self.path(old))
            fs.delete(p, True)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Make ``df`` the whole table, as the next version or as of ``version`` (such as a day)."""
        self._write(df, version)

    def upsert(self, updates: DataFrame, keep_earliest: tuple[str, ...] = ()) -> None:
        """Insert new keys, replace rows of existing keys, leave other keys unchanged.

        ``updates`` holds absolute values, at most one row per key. Columns in ``keep_earliest``
        keep the earlier of the stored and the new value (a creation time set on insert). NULL is a
        key like any other.
        """
        old = self.read()
        self._write(updates if old is None else self._merged(old, updates, keep_earliest), None)

    def _merged(self, old: DataFrame, updates: DataFrame, keep_earliest: tuple[str, ...]) -> DataFrame:
        """The newest row of each key. One aggregation serves both sides, so neither is sent to every task."""
        both = old.withColumn("_turn", F.lit(0)).unionByName(updates.withColumn("_turn", F.lit(1)))
        return self._newest(both, keep_earliest).select(*old.columns)

    def _newest(self, rows: DataFrame, keep_earliest: tuple[str, ...]) -> DataFrame:
        """Per key the values with the highest ``_turn``, but the earliest of the columns ``keep_earliest``."""
        values = [c for c in rows.columns if c not in (*self.keys, *keep_earliest, "_turn")]
        return rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), "_turn").alias("_row"), *[F.min(c).alias(c) for c in keep_earliest]
        ).select(*self.keys, "_row.*", *keep_earliest)

    def _same(self, prefix: str) -> Column:
        """Whether the keys equal those with ``prefix`` before their names."""
        return reduce(and_, [F.col(k).eqNullSafe(F.col(prefix + k)) for k in self.keys])


class KeyedTable(VersionedTable):
    """A versioned table in ``parts`` parts by a hash of the key.

    A version is a folder ``v=<version>/whole=<bool>/part=<n>`` that Spark commits at once. It holds every
    part that its batch touched, whole; all other parts are those of earlier versions, back to the
    latest version that is marked as the whole table. Choose enough parts that one is small against the
    table: a batch of k keys rewrites at most k of them. All writers of a table must agree on the number.

    A version without parts is a batch of noted rows (:meth:`note`). Readers put the noted rows in place of
    older ones; every write of parts merges all that were noted before it.
    """

    #: Noted batches are merged when the version number reaches a multiple of this.
    MERGE_EVERY = 64

    def __init__(self, spark: SparkSession, root: str, keys: list[str], parts: int = 32, keep_versions: int = 2):
        super().__init__(spark, root, keys, keep_versions)
        self.parts = parts

    def _layout(self) -> tuple[dict[int, str], list[int]] | None:
        """The folder that holds each part now and the noted versions since, or None before the first write."""
        found: dict[int, str] = {}
        noted: list[int] = []
        merged = False
        for version in self._newest_first():
            folder, fs = _fs(self.spark, self.path(version))
            kinds = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("whole=")]
            for kind in kinds:
                for status in fs.listStatus(kind):
                    number = int(status.getPath().getName().removeprefix("part="))
                    found.setdefault(number, str(status.getPath()))
            merged = merged or bool(kinds)
            if not merged:
                noted.append(version)
            if any(kind.getName() == "whole=true" for kind in kinds):
                break
        return (found, noted) if found or noted else None

    def part_paths(self) -> dict[int, str] | None:
        """The folder that holds each part now, or None before the first write."""
        layout = self._layout()
        return layout and layout[0]

    def read(self, before: int | None = None) -> DataFrame | None:
        """The whole table as it is now, or None before the first write."""
        if before is not None:
            raise ValueError("a table in parts has no earlier states")
        return self._read(None)

    def lookup(self, keys: DataFrame) -> DataFrame | None:
        """The stored rows whose keys are in ``keys``; only parts that can hold them are read."""
        old = self._read(self._touched(keys))
        wanted = keys.select(*[F.col(k).alias(f"_new_{k}") for k in self.keys])
        # such tables grow: a broadcast of the keys would pass through the driver for every batch
        return None if old is None else old.join(wanted.hint("merge"), self._same("_new_"), "left_semi")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Make ``df`` the whole table."""
        self._write_parts(df, True, version)

    def upsert(self, updates: DataFrame, keep_earliest: tuple[str, ...] = ()) -> None:
        """As :meth:`VersionedTable.upsert`; parts without a key of ``updates`` stay as they are."""
        self.merge()
        updates = updates.persist()
        try:
            touched = self._touched(updates)
            if touched or self.part_paths() is None:
                old = self._read(touched)
                self._write_parts(updates if old is None else self._merged(old, updates, keep_earliest), old is None, None)
        finally:
            updates.unpersist()

    def note(self, updates: DataFrame, keep_earliest: tuple[str, ...] = ()) -> None:
        """As :meth:`upsert` for readers, at the cost of writing ``updates`` alone. All batches noted in a
        table must name the same ``keep_earliest``."""
        version = self._next()
        for c in keep_earliest:
            updates = updates.withMetadata(c, {"keep": "earliest"})
        updates.write.mode("overwrite").parquet(self.path(version))
        self._written.append(version)
        if (version + 1) % self.MERGE_EVERY == 0:
            self.merge()

    def merge(self) -> None:
        """Merge the noted rows, if any, into the parts that hold their keys."""
        paths, noted = self._layout() or ({}, [])
        touched = self._touched(self._noted(noted)[0]) if noted and paths else None
        if noted and touched != []:
            self._write_parts(self._read(touched), not paths, None)

    def _noted(self, versions: list[int]) -> tuple[DataFrame, tuple[str, ...]]:
        """The noted rows with their ``_turn``, and the columns that keep the earliest value."""
        schema = self.spark.read.parquet(self.path(versions[0])).schema
        rows = self.spark.read.schema(schema).parquet(*[self.path(v) for v in versions])
        turn = F.regexp_extract("_metadata.file_path", f"/{_PREFIX}([0-9]+)/[^/]*$", 1).cast("long")
        return rows.withColumn("_turn", turn), tuple(f.name for f in schema if f.metadata.get("keep") == "earliest")

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def _touched(self, rows: DataFrame) -> list[int]:
        """The parts of the keys in ``rows``: at most as many numbers as the table has parts."""
        return [part for (part,) in rows.select(self._part()).distinct().collect()]

    def _read(self, parts: list[int] | None) -> DataFrame | None:
        layout = self._layout()
        if layout is None:
            return None
        paths, noted = layout
        if self._schema is None:
            self._schema = self.spark.read.parquet(next(iter(paths.values()), self.path(max(noted, default=0)))).schema
        chosen = [path for part, path in sorted(paths.items()) if parts is None or part in parts]
        old = self.spark.read.schema(self._schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], self._schema)
        if not noted:
            return old
        rows, keep_earliest = self._noted(noted)
        if parts is not None:
            rows = rows.where(self._part().isin(parts))
        return self._newest(old.withColumn("_turn", F.lit(-1)).unionByName(rows), keep_earliest).select(*old.columns)

    def _write_parts(self, df: DataFrame, whole: bool, version: int | None) -> None:
        if version is None:
            version = self._next()
        path = self.path(version)
        rows = df.withColumn("whole", F.lit(whole)).withColumn("part", self._part())
        rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("whole", "part").parquet(path)
        folder, fs = _fs(self.spark, path)
        if not any(status.isDirectory() for status in fs.listStatus(folder)):
            df.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{path}/whole=true/part=0")  # an empty table keeps its columns
        self._schema = df.schema
        if version not in self._written:
            self._written.append(version)
        self._expire()

    def _expire(self) -> None:
        """Drop versions this object wrote itself of which nothing is current, but for the newest."""
        paths, noted = self._layout() or ({}, [])
        current = {path.split(f"/{_PREFIX}")[-1].split("/")[0] for path in paths.values()} | {f"{v:012d}" for v in noted}
        for old in self._written[: -self.keep_versions]:
            if f"{old:012d}" not in current:
                self._written.remove(old)
                path, fs = _fs(self.spark, self.path(old))
                fs.delete(path, True)
