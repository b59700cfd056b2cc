"""Real-time metrics computed in batch over the stored message history, and the backfills that
rebuild the serving tables of the streaming jobs from it.

The batch results equal the final state of the streaming jobs on the same messages, because
every aggregate is order-independent (counts, sums, minima, distinct sets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators import realtime as R
from learnlytics.session import fresh_dir
from learnlytics.sources.tables import overwrite_partitions
from learnlytics.sources.topics import topic_records
from learnlytics.streaming.sinks import KeyedTable, VersionedTable



def _ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/ip_ranges.parquet")


def registration_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed registration messages."""
    return R.registration_events(topic_records(spark, source_dir, [R.REGISTER_TOPIC]))


def registration_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations per platform over the whole topic."""
    return R.registration_totals(registration_events(spark, source_dir))


def registration_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations per platform in one-minute windows sliding every six seconds."""
    return R.registration_window(registration_events(spark, source_dir))


def answer_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed quiz answer messages."""
    return R.answer_events(topic_records(spark, source_dir, [R.ANSWER_TOPIC]))


def point_question_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct questions per user, course and point over the whole topic."""
    return R.point_question_history(answer_events(spark, source_dir))


def point_mastery(spark: SparkSession, source_dir: str, questions_per_point: int = R.QUESTIONS_PER_POINT) -> DataFrame:
    """Mastery per user, course and point over the whole topic."""
    return R.point_mastery(answer_events(spark, source_dir), questions_per_point)


MASTERY_SCHEMA = ("userid int, courseid int, pointid int, qz_sum bigint, qz_istrue bigint, questions array<int>, "
                  "createtime string, updatetime string, previous_mastery_rate double, dt string")


def add_mastery_day(current: KeyedTable, today: DataFrame, day: str, path: str,
                    questions_per_point: int = R.QUESTIONS_PER_POINT) -> None:
    """Apply one day to the mastery table and note what it changed.

    ``current`` holds the state of every key, and the one before its latest day; ``today`` is the point
    state of the day's events. Only the parts of ``current`` with a key of the day are read and written,
    and the changed rows become the day's partition of the table at ``path``. Days are applied in
    order; the latest one may be applied again, with the same result.
    """
    values = F.struct("qz_sum", "qz_istrue", "questions", "createtime", "updatetime")
    held = current.lookup(today)
    if held is None:
        held = today.limit(0)
    else:
        before = F.when(F.col("dt") == F.lit(day), F.col("previous")).otherwise(values)
        held = held.select(*R.POINT_KEYS, before.alias("s")).where("s IS NOT NULL").select(*R.POINT_KEYS, "s.*")
    current.upsert(R.add_to_point_state(held, today).withColumn("dt", F.lit(day)))
    rows = current.lookup(today).withColumn("previous_mastery_rate", R.mastery_rate(questions_per_point, "previous."))
    overwrite_partitions(rows.drop("previous"), path, ("dt",))


def point_mastery_changes(spark: SparkSession, source_dir: str,
                          questions_per_point: int = R.QUESTIONS_PER_POINT) -> DataFrame:
    """What each day's answers changed in the mastery table, for followers that keep a copy.

    Messages are applied by the day they were sent, in order, whatever time they carry. The topic is
    parsed and aggregated once, for all days.
    """
    records = topic_records(spark, source_dir, [R.ANSWER_TOPIC])
    records = records.withColumn("dt", R.message_day(records)).where("dt IS NOT NULL")
    daily, path = fresh_dir(spark, "mastery-days"), fresh_dir(spark, "mastery")
    overwrite_partitions(R.point_state(R.answer_events(records, "dt"), "dt"), daily, ("dt",))
    states = spark.read.schema(MASTERY_SCHEMA).parquet(daily).drop("previous_mastery_rate")
    current = KeyedTable(spark, fresh_dir(spark, "mastery-state"), R.POINT_KEYS)
    for (day,) in states.select("dt").distinct().orderBy("dt").collect():
        add_mastery_day(current, states.where(F.col("dt") == F.lit(day)).drop("dt"), day, path, questions_per_point)
    table = spark.createDataFrame([], MASTERY_SCHEMA) if current.versions() == [] else spark.read.schema(MASTERY_SCHEMA).parquet(path)
    return table.select(
        "dt", *R.POINT_KEYS, "qz_sum", F.size("questions").alias("qz_count"), "qz_istrue",
        (F.col("qz_istrue") / F.col("qz_sum")).alias("correct_rate"),
        R.mastery_rate(questions_per_point).alias("mastery_rate"), "previous_mastery_rate",
        F.when(F.col("previous_mastery_rate").isNull(), "insert").otherwise("update").alias("change"),
    )


def page_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed page-view messages."""
    return R.page_events(topic_records(spark, source_dir, [R.PAGE_TOPIC]))


def page_user_journey(spark: SparkSession, source_dir: str, funnel: tuple[int, int, int] = R.FUNNEL) -> DataFrame:
    """When each user first reached the course, the order and the payment page, in this order."""
    records = topic_records(spark, source_dir, [R.PAGE_TOPIC])
    return R.page_user_journey(R.page_events(records, ["uid", "server_time"]), funnel)


def page_path_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per page path."""
    return R.page_path_counts(page_events(spark, source_dir))


def page_view_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views per page with a representative previous and next page."""
    return R.page_view_totals(page_events(spark, source_dir))


def page_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel jump rates from the page view totals."""
    return R.page_conversion(page_view_totals(spark, source_dir))


def locate(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Range join, one province per event, broadcasting the block table only when its size is within bounds."""
    ranges = R.disjoint_ranges(ranges)
    return R.ip_province_join(events, ranges, broadcast_ranges=R.ranges_broadcastable(ranges))


def ip_province_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page event with its province."""
    return locate(page_events(spark, source_dir), _ranges(spark, source_dir))


def province_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks per province over the whole page topic."""
    return R.province_totals(ip_province_join(spark, source_dir))


def top_provinces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three provinces with the most clicks."""
    return R.top_provinces(province_totals(spark, source_dir))


def merge_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Province totals of even offsets (stored) plus those of odd offsets (new): the whole topic."""
    events = page_events(spark, source_dir)
    ranges = _ranges(spark, source_dir)
    parity = F.pmod(F.col("offset"), F.lit(2))
    stored = R.province_totals(locate(events.where(parity == 0), ranges))
    new = R.province_totals(locate(events.where(parity == 1), ranges))
    return R.merge_running_totals(stored, new)


def point_mastery_backfill(spark: SparkSession, source_dir: str, serving_root: str | None = None,
                           questions_per_point: int = R.QUESTIONS_PER_POINT) -> DataFrame:
    """Rebuild ``qz_point_detail`` and ``qz_point_history`` whole from every stored message."""
    root = serving_root or fresh_dir(spark, "serving")
    state = R.point_state(answer_events(spark, source_dir))
    detail = KeyedTable(spark, f"{root}/qz_point_detail", R.POINT_KEYS)
    history = KeyedTable(spark, f"{root}/qz_point_history", R.POINT_KEYS)
    detail.replace(R.point_mastery_from_state(state, questions_per_point))
    history.replace(R.point_history_from_state(state))
    return detail.read()


def page_metrics_backfill(spark: SparkSession, source_dir: str, serving_root: str | None = None) -> DataFrame:
    """Rebuild ``page_jump_rate``, the province totals and the top provinces from every message."""
    root = serving_root or fresh_dir(spark, "serving")
    events = page_events(spark, source_dir)
    jump = VersionedTable(spark, f"{root}/page_jump_rate", ["page_id"])
    prov = VersionedTable(spark, f"{root}/tmp_city_num_detail", ["province"])
    top = VersionedTable(spark, f"{root}/top_city_num", ["province"])
    jump.replace(R.page_conversion(R.page_view_totals(events)))
    prov.replace(R.province_totals(locate(events, _ranges(spark, source_dir))))
    top.replace(R.top_provinces(prov.read()))
    return jump.read()


def _message_days(records: DataFrame) -> tuple[DataFrame, list[str]]:
    with_day = records.withColumn("_day", R.message_day(records))
    days = sorted(r[0] for r in with_day.select("_day").distinct().collect() if r[0] is not None)
    return with_day, days


def upsert_sink(spark: SparkSession, source_dir: str, serving_root: str | None = None,
                questions_per_point: int = R.QUESTIONS_PER_POINT) -> DataFrame:
    """Replay the answer topic one message day at a time into an upserted ``qz_point_detail``.

    Day ``k``'s batch is the mastery of every message up to the end of day ``k``, for the keys
    with a message that day. The running state is kept in a table of its own; both tables are divided
    by key, so a day reads and writes only the parts that hold its keys.
    """
    root = serving_root or fresh_dir(spark, "serving")
    records, days = _message_days(topic_records(spark, source_dir, [R.ANSWER_TOPIC]))
    state = KeyedTable(spark, f"{root}/qz_point_state", R.POINT_KEYS)
    detail = KeyedTable(spark, f"{root}/qz_point_detail", R.POINT_KEYS)
    for day in days or [""]:  # without messages, an empty table
        todays = R.point_state(R.answer_events(records.where(F.col("_day") == F.lit(day)).drop("_day"))).persist()
        held = state.lookup(todays)
        state.upsert(todays if held is None else R.add_to_point_state(held, todays).drop("previous"))
        detail.upsert(R.point_mastery_from_state(state.lookup(todays), questions_per_point), ("createtime",))
        todays.unpersist()
    return detail.read()


def snapshot_sink(spark: SparkSession, source_dir: str, serving_root: str | None = None) -> DataFrame:
    """Replay the page topic one message day at a time; after each day the top-provinces table
    is replaced whole by the top three of the running province totals."""
    root = serving_root or fresh_dir(spark, "serving")
    ranges = _ranges(spark, source_dir)
    records, days = _message_days(topic_records(spark, source_dir, [R.PAGE_TOPIC]))
    totals = VersionedTable(spark, f"{root}/tmp_city_num_detail", ["province"])
    top = VersionedTable(spark, f"{root}/top_city_num", ["province"])
    for day in days:
        events = R.page_events(records.where(F.col("_day") == F.lit(day)).drop("_day"))
        new = R.province_totals(locate(events, ranges))
        stored = totals.read()
        totals.replace(new if stored is None else R.merge_running_totals(stored, new))
        top.replace(R.top_provinces(totals.read()))
    return top.read()


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement restates a query over the raw tables, registered as views under their names.

_TAB = "chr(9)"

REGISTRATION_TOTALS_SQL = f"""
WITH f AS (
  SELECT string_split(regexp_replace(value, '\\t+$', ''), {_TAB}) AS p
  FROM topic_records WHERE topic = 'register_topic'
)
SELECT CASE p[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS platform, count(*) AS num
FROM f WHERE len(p) = 3 GROUP BY 1
"""

ANSWER_EVENTS_SQL = f"""
WITH f AS (
  SELECT "partition", "offset", string_split(regexp_replace(value, '\\t+$', ''), {_TAB}) AS p
  FROM topic_records WHERE topic = 'qz_log'
), t AS (
  SELECT "partition", "offset",
    CASE WHEN regexp_full_match(p[1], '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(p[1]) AS INTEGER) END AS userid,
    CASE WHEN regexp_full_match(p[2], '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(p[2]) AS INTEGER) END AS courseid,
    CASE WHEN regexp_full_match(p[3], '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(p[3]) AS INTEGER) END AS pointid,
    CASE WHEN regexp_full_match(p[4], '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(p[4]) AS INTEGER) END AS questionid,
    p[5] AS istrue, p[6] AS createtime
  FROM f WHERE len(p) = 6
)
SELECT * FROM t
WHERE userid IS NOT NULL AND courseid IS NOT NULL AND pointid IS NOT NULL AND questionid IS NOT NULL
"""

POINT_MASTERY_SQL = f"""
WITH e AS ({ANSWER_EVENTS_SQL})
SELECT userid, courseid, pointid, count(*) AS qz_sum, CAST(count(DISTINCT questionid) AS INTEGER) AS qz_count,
  count(*) FILTER (WHERE istrue = '1') AS qz_istrue,
  (count(*) FILTER (WHERE istrue = '1'))::DOUBLE / count(*) AS correct_rate,
  count(DISTINCT questionid)::DOUBLE / 30 * ((count(*) FILTER (WHERE istrue = '1'))::DOUBLE / count(*)) AS mastery_rate,
  min(createtime) AS createtime, max(createtime) AS updatetime
FROM e GROUP BY userid, courseid, pointid
"""

POINT_MASTERY_CHANGES_SQL = f"""
WITH e AS (
  SELECT a.*, strftime(t."timestamp", '%Y%m%d') AS dt
  FROM ({ANSWER_EVENTS_SQL}) a JOIN topic_records t USING ("partition", "offset")
  WHERE t.topic = 'qz_log' AND t."timestamp" IS NOT NULL
), d AS (SELECT DISTINCT dt, userid, courseid, pointid FROM e), c AS (
  SELECT d.dt, userid, courseid, pointid, count(*) AS qz_sum, CAST(count(DISTINCT questionid) AS INTEGER) AS qz_count,
    count(*) FILTER (WHERE istrue = '1') AS qz_istrue
  FROM d JOIN e USING (userid, courseid, pointid) WHERE e.dt <= d.dt GROUP BY ALL
), r AS (
  SELECT *, qz_istrue::DOUBLE / qz_sum AS correct_rate,
    qz_count::DOUBLE / 30 * (qz_istrue::DOUBLE / qz_sum) AS mastery_rate FROM c
), p AS (
  SELECT *, lag(mastery_rate) OVER (PARTITION BY userid, courseid, pointid ORDER BY dt) AS previous_mastery_rate FROM r
)
SELECT *, CASE WHEN previous_mastery_rate IS NULL THEN 'insert' ELSE 'update' END AS change FROM p
"""

POINT_QUESTION_HISTORY_SQL = f"""
WITH e AS ({ANSWER_EVENTS_SQL})
SELECT userid, courseid, pointid,
  array_to_string(list_sort(list_distinct(list(questionid))), ',') AS questionids,
  min(createtime) AS createtime, max(createtime) AS updatetime
FROM e GROUP BY userid, courseid, pointid
"""

PAGE_EVENTS_SQL = """
WITH v AS (
  SELECT "partition", "offset", CASE WHEN json_valid(value) THEN value ELSE replace(value, '''', '"') END AS j
  FROM topic_records WHERE topic = 'page_topic'
), o AS (
  SELECT "partition", "offset", j FROM v
  WHERE json_valid(j) AND json_type(j) = 'OBJECT' AND regexp_matches(j, '\\}\\s*$')
), t AS (
  SELECT "partition", "offset",
    coalesce(json_extract_string(j, '$.uid'), '') AS uid,
    coalesce(json_extract_string(j, '$.app_id'), '') AS app_id,
    coalesce(json_extract_string(j, '$.device_id'), '') AS device_id,
    coalesce(json_extract_string(j, '$.ip'), '') AS ip,
    json_extract_string(j, '$.last_page_id') AS l, json_extract_string(j, '$.page_id') AS c,
    json_extract_string(j, '$.next_page_id') AS n
  FROM o
)
SELECT "partition", "offset", uid, app_id, device_id, ip,
  TRY_CAST(trim(l) AS INTEGER) AS last_page_id, TRY_CAST(trim(c) AS INTEGER) AS page_id,
  TRY_CAST(trim(n) AS INTEGER) AS next_page_id
FROM t
WHERE regexp_full_match(l, '\\s*[+-]?[0-9]+\\s*') AND regexp_full_match(c, '\\s*[+-]?[0-9]+\\s*')
  AND regexp_full_match(n, '\\s*[+-]?[0-9]+\\s*')
  AND TRY_CAST(trim(l) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(c) AS INTEGER) IS NOT NULL
  AND TRY_CAST(trim(n) AS INTEGER) IS NOT NULL
"""

PAGE_PATH_COUNTS_SQL = f"""
WITH e AS ({PAGE_EVENTS_SQL})
SELECT last_page_id, page_id, next_page_id, count(*) AS num FROM e GROUP BY 1, 2, 3
"""

PAGE_VIEW_TOTALS_SQL = f"""
WITH e AS ({PAGE_EVENTS_SQL}), r AS (
  SELECT page_id, last_page_id, next_page_id,
    row_number() OVER (PARTITION BY page_id ORDER BY last_page_id, next_page_id) AS rn,
    count(*) OVER (PARTITION BY page_id) AS num
  FROM e
)
SELECT page_id, last_page_id, next_page_id, num FROM r WHERE rn = 1
"""

PAGE_CONVERSION_SQL = f"""
WITH t AS ({PAGE_VIEW_TOTALS_SQL}),
v AS (SELECT coalesce(sum(num) FILTER (WHERE page_id = 1), 0) AS v1,
             coalesce(sum(num) FILTER (WHERE page_id = 2), 0) AS v2 FROM t)
SELECT page_id, last_page_id, next_page_id, num,
  CASE WHEN page_id = 1 THEN '100%'
       WHEN page_id = 2 THEN CASE WHEN v1 = 0 THEN '0%' ELSE format('{{:,}}', CAST(round_even(num::DOUBLE / v1 * 100, 0) AS BIGINT)) || '%' END
       WHEN page_id = 3 THEN CASE WHEN v2 = 0 THEN '0%' ELSE format('{{:,}}', CAST(round_even(num::DOUBLE / v2 * 100, 0) AS BIGINT)) || '%' END
  END AS jump_rate
FROM t, v
"""

_LOCATED_SQL = f"""
WITH e AS ({PAGE_EVENTS_SQL}), n AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
                  AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER) <= 255))
             THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
        END AS ipn
  FROM e
)
SELECT n.*, coalesce(r.province, 'unknown') AS province
FROM n LEFT JOIN ip_ranges r ON n.ipn BETWEEN r.ip_start AND r.ip_end
"""

PROVINCE_TOTALS_SQL = f"""
WITH l AS ({_LOCATED_SQL}) SELECT province, count(*) AS num FROM l GROUP BY province
"""

TOP_PROVINCES_SQL = f"""
WITH t AS ({PROVINCE_TOTALS_SQL}) SELECT province, num FROM t ORDER BY num DESC, province LIMIT 3
"""

REGISTRATION_EVENTS_SQL = f"""
WITH f AS (
  SELECT "partition", "offset", string_split(regexp_replace(value, '\\t+$', ''), {_TAB}) AS p
  FROM topic_records WHERE topic = 'register_topic'
)
SELECT "partition", "offset", p[1] AS uid,
  CASE p[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS platform,
  TRY_STRPTIME(p[3], '%Y-%m-%d %H:%M:%S') AS event_time
FROM f WHERE len(p) = 3
"""

REGISTRATION_WINDOW_SQL = f"""
WITH e AS ({REGISTRATION_EVENTS_SQL}), s AS (
  SELECT platform, (epoch_ms(event_time) // 6000) * 6000 - k * 6000 AS start_ms
  FROM e, range(10) AS r(k) WHERE event_time IS NOT NULL
)
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 60000) * 1000) AS window_end,
  platform, count(*) AS num
FROM s GROUP BY start_ms, platform
"""

IP_PROVINCE_JOIN_SQL = f"""
WITH l AS ({_LOCATED_SQL})
SELECT uid, app_id, device_id, ip, last_page_id, page_id, next_page_id, province FROM l
"""

# Batch and replayed forms that end equal to the whole-history results above.
MERGE_RUNNING_TOTALS_SQL = PROVINCE_TOTALS_SQL
POINT_MASTERY_BACKFILL_SQL = POINT_MASTERY_SQL
PAGE_METRICS_BACKFILL_SQL = PAGE_CONVERSION_SQL
UPSERT_SINK_SQL = POINT_MASTERY_SQL
SNAPSHOT_SINK_SQL = TOP_PROVINCES_SQL
