import datetime as dt

from helpers import rows
from pyspark.sql import functions as F
from learnlytics.plans.archive import compact_archive, plan_files, read_archive
from learnlytics.session import fresh_dir
from learnlytics.sources.topics import TOPIC_SCHEMA, file_stream
from learnlytics.streaming.sinks import KeyedTable, VersionedTable

NOW = {"availableNow": True}


def _batches(spark, topic, values, per_file):
    base = dt.datetime(2024, 7, 1)
    data = [(topic, 0, i, base + dt.timedelta(hours=i), None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, TOPIC_SCHEMA)
    return df, [df.where((df["offset"] >= i) & (df["offset"] < i + per_file)) for i in range(0, len(values), per_file)]


def _run(spark, chunks, start):
    landing, checkpoint = fresh_dir(spark, "landing"), fresh_dir(spark, "ckpt")
    half = len(chunks) // 2
    for leg in (chunks[:half], chunks[half:]):  # stop after the first half, restart from the checkpoint
        for chunk in leg:
            chunk.coalesce(1).write.mode("append").parquet(landing)
        start(file_stream(spark, landing), checkpoint).awaitTermination()


def test_replaying_a_batch_changes_nothing(spark):
    table = VersionedTable(spark, fresh_dir(spark, "serving") + "/t", ["k"])
    first = spark.createDataFrame([("a", 1, "t1"), ("b", 2, "t1")], "k string, num long, createtime string")
    second = spark.createDataFrame([("b", 5, "t0"), ("c", 1, "t2")], "k string, num long, createtime string")
    table.upsert(first, ("createtime",))
    table.upsert(second, ("createtime",))
    once = rows(table.read())
    table.upsert(second, ("createtime",))  # the batch is delivered again after a failure
    assert rows(table.read()) == once == [("a", 1, "t1"), ("b", 5, "t0"), ("c", 1, "t2")]


def test_compacted_files_are_planned_by_size(spark):
    import glob
    import os

    assert plan_files({"a": 250, "b": 60, "c": 50, "d": 40, "e": 0}, 100) == (
        {"a": (0, 3), "b": (3, 1), "c": (4, 1), "d": (3, 1), "e": (3, 1)}, 5)
    assert plan_files({"a": 250, "b": 60}, 100, 2) == ({"a": (0, 2), "b": (2, 2)}, 4)
    root, out, day = fresh_dir(spark, "archive"), fresh_dir(spark, "compacted"), "20240701"
    values = [("busy", "the same" if i % 2 else f"{i:08}") for i in range(3000)] + [(f"quiet {i}", "x") for i in range(4)]
    records = spark.createDataFrame(values, "topic string, value string").withColumn("dt", F.lit(day))
    records.repartition(6).select("value", "topic", "dt").write.partitionBy("topic", "dt").text(root)
    assert rows(compact_archive(spark, root, day, out, target_bytes=9000)) == rows(records.select("topic", "dt", "value"))
    files = glob.glob(os.path.join(out, "topic=busy", f"dt={day}", "part-*"))
    lengths = [spark.read.text(f).count() for f in files]
    assert len(files) == 3 and max(lengths) - min(lengths) <= 12
    assert len(glob.glob(os.path.join(out, "topic=quiet*", "*", "part-*"))) == 4
    assert compact_archive(spark, root, "20240709", out).count() == 0


def test_a_backfill_between_batches_survives(spark):
    table = VersionedTable(spark, fresh_dir(spark, "serving") + "/t", ["k"])
    one = lambda k, n: spark.createDataFrame([(k, n)], "k string, num long")
    table.upsert(one("a", 1))
    VersionedTable(spark, table.root, ["k"]).replace(one("a", 5).union(one("b", 7)))
    table.upsert(one(None, 2))
    table.upsert(one(None, 3))
    assert sorted(rows(table.read()), key=str) == [("a", 5), ("b", 7), (None, 3)]


def test_noted_batches_cost_one_write_and_are_merged_later(spark):
    root, schema = fresh_dir(spark, "serving") + "/t", "k long, num long, createtime string"
    table, made = KeyedTable(spark, root, ["k"], parts=4), {}
    table.MERGE_EVERY = 5
    for i in range(12):
        batch = [(k, i, f"t{9 - i % 3}") for k in (i % 4, None)]
        table.note(spark.createDataFrame(batch, schema), ("createtime",))
        made |= {k: (num, min(created, made.get(k, (0, created))[1])) for k, num, created in batch}
        now = KeyedTable(spark, root, ["k"], parts=4)  # another reader sees each batch at once
        assert {k: (num, created) for k, num, created in now.read().collect()} == made
    assert len(table.versions()) < 12 and table.part_paths()
    table.note(spark.createDataFrame([], schema), ("createtime",))
    table.upsert(spark.createDataFrame([(1, 99, "t0")], schema), ("createtime",))
    made[1] = (99, "t0")
    assert {k: (num, created) for k, num, created in table.read().collect()} == made


def test_a_batch_rewrites_only_the_parts_of_its_keys(spark):
    schema = "k long, num long, createtime string"
    table = KeyedTable(spark, fresh_dir(spark, "serving") + "/t", ["k"], parts=400)
    assert table.read() is None and table.lookup(spark.range(3).toDF("k")) is None
    table.upsert(spark.range(5000).selectExpr("id AS k", "id AS num", "'t1' AS createtime"))
    before = table.part_paths()
    batch = spark.range(4990, 5090).selectExpr("id AS k", "-id AS num", "'t0' AS createtime")
    for _ in range(2):  # the second time, as after a failure
        table.upsert(batch, ("createtime",))
        after = table.part_paths()
        moved = [part for part in after if after[part] != before.get(part)]
        assert len(moved) <= 100 and len(after) - len(moved) >= 300
        got = {k: (num, created) for k, num, created in table.read().collect()}
        assert got == {k: (-k, "t0") if k >= 4990 else (k, "t1") for k in range(5090)}
    assert rows(table.lookup(batch.limit(2))) == [(4990, -4990, "t0"), (4991, -4991, "t0")]
    assert "Broadcast" not in table.lookup(batch)._jdf.queryExecution().executedPlan().toString()
    table.upsert(batch.limit(0))
    assert table.part_paths() == after and len(table.versions()) == 3
    table.replace(spark.createDataFrame([(None, 1, "t2")], schema))  # one key, NULL, in one part
    table.upsert(spark.createDataFrame([(None, 2, "t3")], schema))
    assert rows(table.read()) == [(None, 2, "t3")]
    table.replace(batch.limit(0))
    assert table.read().columns == ["k", "num", "createtime"] and table.read().count() == 0
