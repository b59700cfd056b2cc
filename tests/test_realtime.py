import datetime as dt
from random import Random

from pyspark.sql import functions as F

from helpers import rows
from learnlytics.operators import realtime as R


def _records(spark, topic, values):
    ts = dt.datetime(2024, 7, 1, 12, 0, 0)
    data = [(topic, 0, i, ts, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "topic string, partition int, offset long, timestamp timestamp_ntz, "
                                       "key string, value string")


def test_registration_parsing(spark):
    # made-up registration messages, some deliberately malformed
    recs = _records(spark, "register_topic", ["7\t1\t", "8\t1\t2024-07-01 10:00:00", "9\t2\t2024-07-01 10:00:01\t",
                                              "10\t3\tbad time", "11\t1\t2\t3"])
    got = [(r.uid, r.platform, r.event_time is not None) for r in R.registration_events(recs).orderBy("offset").collect()]
    assert got == [("8", "PC", True), ("9", "APP", True), ("10", "Other", False)]


def test_one_event_is_in_ten_windows(spark):
    recs = _records(spark, "register_topic", ["8\t1\t2024-07-01 10:00:03"])
    got = R.registration_window(R.registration_events(recs)).collect()
    assert len(got) == 10 and {r.num for r in got} == {1}
    assert all(r.window_start.second % 6 == 0 for r in got)


def test_point_mastery_counts_distinct_questions_over_all_batches(spark):
    values = ["1\t1\t1\t1\t1\t2024-07-01 10:00:00", "1\t1\t1\t2\t0\t2024-07-01 10:00:01",
              "1\t1\t1\t2\t1\t2024-07-02 10:00:00", "1\t1\t1\t3\t1\t2024-07-02 10:00:01",
              "1\t1\tx\t3\t1\t2024-07-02", "1\t1\t1\t3\t1"]
    events = R.answer_events(_records(spark, "qz_log", values))
    m = R.point_mastery(events).first()
    assert (m.qz_sum, m.qz_istrue, m.qz_count) == (4, 3, 3)
    assert abs(m.correct_rate - 0.75) < 1e-12 and abs(m.mastery_rate - 0.075) < 1e-12
    assert (m.createtime, m.updatetime) == ("2024-07-01 10:00:00", "2024-07-02 10:00:01")
    assert R.point_question_history(events).first().questionids == "1,2,3"


def _pages(spark, views):
    values = []
    for page, n in views.items():
        values += [f'{{"last_page_id":"0","page_id":"{page}","next_page_id":"9","ip":"1.2.3.4"}}'] * n
    return R.page_events(_records(spark, "page_topic", values))


def test_page_conversion_examples(spark):
    def rates(views):
        return {r.page_id: r.jump_rate for r in R.page_conversion(R.page_view_totals(_pages(spark, views))).collect()}

    assert rates({1: 8, 2: 3, 3: 1}) == {1: "100%", 2: "38%", 3: "33%"}
    assert rates({1: 8, 2: 1, 3: 12, 4: 2}) == {1: "100%", 2: "12%", 3: "1,200%", 4: None}
    assert rates({3: 5}) == {3: "0%"}


def test_page_events_need_integer_page_ids(spark):
    # made-up page messages, some deliberately malformed
    values = ['{"last_page_id":"1","page_id":"2","next_page_id":"3"}', '{"page_id":"2","next_page_id":"3"}',
              '{"last_page_id":"x","page_id":"2","next_page_id":"3"}', "not json", '{"last_page_id":1,"page_id":2,"next_page_id":3,"ip":null}']
    got = R.page_events(_records(spark, "page_topic", values)).collect()
    assert [(r.last_page_id, r.page_id, r.next_page_id, r.ip) for r in got] == [(1, 2, 3, ""), (1, 2, 3, "")]


def test_range_join_matches_both_ends_and_unknown(spark):
    ranges = spark.createDataFrame([(65530, 131080, "two-blocks"), (200000, 200000, "single")],
                                   "ip_start long, ip_end long, province string")

    def ip(n):
        return f"{n >> 24}.{(n >> 16) & 255}.{(n >> 8) & 255}.{n & 255}"

    values = [f'{{"last_page_id":"0","page_id":"1","next_page_id":"2","ip":"{a}"}}'
              for a in [ip(65530), ip(131080), ip(200000), ip(131081), "not-an-ip", "1.2.3", "256.1.1.1"]]
    events = R.page_events(_records(spark, "page_topic", values))
    for broadcast in (True, False):
        got = [r.province for r in R.ip_province_join(events, ranges, broadcast).collect()]
        assert sorted(got) == sorted(["two-blocks", "two-blocks", "single", "unknown", "unknown", "unknown", "unknown"])
    plan = R.ip_province_join(events, ranges, True)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_the_narrowest_of_overlapping_ranges_wins(spark):
    schema = "ip_start long, ip_end long, province string"
    apart = spark.createDataFrame([(0, 9, "a"), (10, 70000, "b")], schema)
    assert R.disjoint_ranges(apart) is apart
    random = Random(5)
    found = [(0, 200000, "all"), (65000, 66000, "x"), (65000, 66000, "x"), (65000, 66000, "w"), (9, 3, "none"), (None, 7, "none")]
    for i in range(60):
        start = random.randrange(64000, 67000)
        found.append((start, start + random.randrange(600), f"p{i}"))
    cut = R.disjoint_ranges(spark.createDataFrame(found, schema)).collect()
    held = [r for r in found if r[0] is not None and r[0] <= r[1]]
    for at in [0, 9, 63999, *range(64000, 67700, 7), 65535, 65536, 200000, 200001]:
        best = min(((hi - lo, lo, p) for lo, hi, p in held if lo <= at <= hi), default=None)
        assert [r.province for r in cut if r.ip_start <= at <= r.ip_end] == ([best[2]] if best else []), at


def test_merge_running_totals_and_top(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "province string, num long")
    new = spark.createDataFrame([("b", 5), ("c", 1)], "province string, num long")
    merged = R.merge_running_totals(stored, new)
    assert sorted(map(tuple, merged.collect())) == [("a", 1), ("b", 7), ("c", 1)]
    assert [tuple(r) for r in R.top_provinces(merged).collect()] == [("b", 7), ("a", 1), ("c", 1)]


def test_utc_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 1, 23, 59, 59),)], "t timestamp_ntz")
    assert df.select(R.utc_day(F.col("t"), wall_clock=True)).first()[0] == "20240701"


def test_windows_from_panes_equal_windows_over_events(spark):
    # made-up times, on and beside the edges of panes and windows, before 1970 too
    times = ["2024-07-01 10:00:00", "2024-07-01 10:00:05.999999", "2024-07-01 10:00:06", "2024-07-01 10:00:59", "1969-12-31 23:59:59", None]
    events = spark.createDataFrame([(t, p) for t in times for p in ("PC", "APP", "PC")], "t string, platform string")
    events = events.select(F.col("t").cast("timestamp").alias("event_time"), "platform")
    plain = events.where("event_time IS NOT NULL").groupBy(F.window("event_time", "1 minute", "6 seconds").alias("w"), "platform").count()
    assert rows(R.registration_window(events)) == rows(plain.select("w.start", "w.end", "platform", "count"))
    plan = R.registration_window(events)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("count(1)")  # windows are made from counts, not from events
