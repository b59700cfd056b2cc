"""Raw message archive: compaction of a closed day and replay into a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.session import fresh_dir
from learnlytics.sources.topics import as_line, from_line, publish, topic_records

ARCHIVE_SCHEMA = "value string, topic string, dt string"


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """The archive as ``topic, dt, value`` rows (only files committed by the archiving stream)."""
    return spark.read.schema(ARCHIVE_SCHEMA).text(archive_root).select("topic", "dt", from_line("value").alias("value"))


def plan_files(sizes: dict[str, int], target_bytes: int, files_per_topic: int | None = None) -> tuple[dict[str, tuple[int, int]], int]:
    """Which tasks write each topic, as (first task, number of tasks), and the number of all tasks.

    A topic gets as many files as it has whole or begun ``target_bytes``, or ``files_per_topic``, each
    from a task of its own. Topics of one file are packed, largest first, into the first task with room.
    """
    plan, room, tasks = {}, {}, 0
    for topic, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        files = files_per_topic or max(1, -(-size // target_bytes))
        task = next((t for t, free in room.items() if free >= size), None) if files == 1 else None
        if task is None:
            task, tasks = tasks, tasks + files
            if files == 1:
                room[task] = target_bytes
        if files == 1:
            room[task] -= size
        plan[topic] = (task, files)
    return plan, tasks


def compact_archive(spark: SparkSession, archive_root: str, day: str, out_root: str,
                    files_per_topic: int | None = None, target_bytes: int = 256 << 20) -> DataFrame:
    """Rewrite day ``day`` of the archive under ``out_root`` in files of about ``target_bytes`` of text, or in
    at most ``files_per_topic`` files per topic; the original archive is only read, and other days under
    ``out_root`` stay as they are. Returns the day's compacted copy read back.

    The messages of a topic are dealt out in turn to its files, so these are of about equal size even
    when one message makes up much of the topic. The turn follows the place of a message in the
    archive, which a repeated task finds again.
    """
    day_rows = read_archive(spark, archive_root).where(F.col("dt") == F.lit(day))
    sizes = day_rows.groupBy("topic").agg(F.sum(F.octet_length("value")))  # one row per topic
    plan, tasks = plan_files(dict(map(tuple, sizes.collect())), target_bytes, files_per_topic)
    if plan:
        places = spark.createDataFrame([(t, first, n) for t, (first, n) in plan.items()], "topic string, first int, files int")
        turn = F.pmod(F.monotonically_increasing_id(), F.col("files")).cast("int")
        day_rows = day_rows.join(F.broadcast(places), "topic").repartitionById(tasks, F.col("first") + turn)
    (
        day_rows.select(as_line("value").alias("value"), "topic", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "dt")
        .option("compression", "snappy")
        .text(out_root)
    )
    return read_archive(spark, out_root).where(F.col("dt") == F.lit(day))


def topic_publish(spark: SparkSession, source_dir: str, topic: str = "page_topic",
                  target: str | None = None, servers: str | None = None) -> DataFrame:
    """Publish every stored value of ``topic`` once, unkeyed, to a new topic; return it read back.

    Without Kafka ``servers`` the new topic is a Parquet folder under ``target``.
    """
    root = target or fresh_dir(spark, "topics")
    new_topic = f"{topic}_replay"
    publish(topic_records(spark, source_dir, [topic]).select("value"), new_topic, servers=servers, path=root)
    if servers:
        return spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option(
            "subscribe", new_topic).load().selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
    return spark.read.parquet(f"{root}/{new_topic}").select("key", "value")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

TOPIC_PUBLISH_SQL = "SELECT CAST(NULL AS VARCHAR) AS key, value FROM topic_records WHERE topic = 'page_topic'"
