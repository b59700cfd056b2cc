"""Real-time metrics: message parsing and the aggregates behind the serving tables.

Every function takes and returns DataFrames that may be batch or streaming: the same code runs
over a micro-batch, over a stream with Spark's state store, or over the whole history at once
(backfills). Topic records have the columns ``topic, partition, offset, timestamp, key, value``.
"""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions import json_rules as J
from learnlytics.functions.ipv4 import ipv4_to_long
from learnlytics.functions.numbers import percent_text
from learnlytics.functions.sizing import BROADCAST_MAX_BYTES, bounded
from learnlytics.session import fresh_dir

REGISTER_TOPIC = "register_topic"
ANSWER_TOPIC = "qz_log"
PAGE_TOPIC = "page_topic"

# Registration stream platform codes: code text to platform name; anything else is "Other".
PLATFORMS = {"1": "PC", "2": "APP"}
PLATFORM_OTHER = "Other"
QUESTIONS_PER_POINT = 30
# The funnel: course page, order page, payment page.
FUNNEL = (1, 2, 3)
UNKNOWN_PROVINCE = "unknown"
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def _fields(value: Column) -> Column:
    """Tab-separated fields after dropping trailing tabs (a trailing tab adds no empty field)."""
    return F.split(F.regexp_replace(value, r"\t+$", ""), "\t", -1)


def _int_field(text: Column) -> Column:
    """The integer in ``text``, or NULL unless it is an integer within int range."""
    return F.when(F.regexp_like(text, F.lit(_INTEGER)), F.trim(text).try_cast("int"))


def registration_events(records: DataFrame, *also: str) -> DataFrame:
    """Registration messages with exactly three fields: uid, platform name and event time, with the
    columns ``also`` of the message."""
    code = F.get(F.col("_f"), 1)
    platform = F.when(code == F.lit("1"), F.lit(PLATFORMS["1"]))
    for value, name in list(PLATFORMS.items())[1:]:
        platform = platform.when(code == F.lit(value), F.lit(name))
    return (
        records.where(F.col("topic") == F.lit(REGISTER_TOPIC))
        .select("partition", "offset", *also, _fields(F.col("value")).alias("_f"))
        .where(F.size("_f") == 3)
        .select(
            "partition", "offset", *also,
            F.get(F.col("_f"), 0).alias("uid"),
            platform.otherwise(F.lit(PLATFORM_OTHER)).alias("platform"),
            J.as_timestamp(F.get(F.col("_f"), 2)).alias("event_time"),
        )
    )


def registration_totals(events: DataFrame) -> DataFrame:
    """Registrations per platform (running, when ``events`` is a stream)."""
    return events.groupBy("platform").agg(F.count(F.lit(1)).alias("num"))


#: A sliding window and its step, in seconds. The step divides the window into panes.
WINDOW_SECONDS, SLIDE_SECONDS = 60, 6


def registration_window_state(events: DataFrame, watermark: str) -> DataFrame:
    """:func:`registration_window` for a stream. Windows stay in the state until the ``watermark``
    (e.g. ``"3 days"``) has passed them; late events within it still count."""
    e = events.where(F.col("event_time").isNotNull()).withWatermark("event_time", watermark)
    window = F.window("event_time", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds")
    return e.groupBy(window.alias("w"), "platform").agg(F.count(F.lit(1)).alias("num")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "platform", "num"
    )


def registration_panes(events: DataFrame) -> DataFrame:
    """Registrations per platform in consecutive panes of one step, by event time, aligned to the epoch."""
    e = events.where(F.col("event_time").isNotNull())
    return (
        e.groupBy(F.window("event_time", f"{SLIDE_SECONDS} seconds").alias("w"), "platform")
        .agg(F.count(F.lit(1)).alias("num"))
        .select(F.col("w.start").alias("pane_start"), "platform", "num")
    )


def registration_windows(panes: DataFrame) -> DataFrame:
    """Sliding windows from the counts of their panes."""
    reach = F.make_dt_interval(secs=F.lit(WINDOW_SECONDS - SLIDE_SECONDS))
    starts = F.sequence(F.col("pane_start") - reach, F.col("pane_start"), F.make_dt_interval(secs=F.lit(SLIDE_SECONDS)))
    each = panes.select(F.explode(starts).alias("window_start"), "platform", "num")
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(WINDOW_SECONDS))
    return each.groupBy("window_start", "platform").agg(F.sum("num").alias("num")).select(
        "window_start", end.alias("window_end"), "platform", "num"
    )


def registration_window(events: DataFrame) -> DataFrame:
    """Registrations per platform in one-minute windows sliding every six seconds.

    Each event is counted once, in its pane; only the counts are copied to the ten windows.
    """
    return registration_windows(registration_panes(events))


def answer_events(records: DataFrame, *also: str) -> DataFrame:
    """Quiz answer messages with six fields and integer ids in fields 1-4, with the columns ``also`` of
    the message."""
    f = F.col("_f")
    ids = [_int_field(F.get(f, i)) for i in range(4)]
    return (
        records.where(F.col("topic") == F.lit(ANSWER_TOPIC))
        .select("partition", "offset", *also, _fields(F.col("value")).alias("_f"))
        .where(F.size("_f") == 6)
        .select(
            "partition", "offset", *also,
            ids[0].alias("userid"), ids[1].alias("courseid"), ids[2].alias("pointid"), ids[3].alias("questionid"),
            F.get(f, 4).alias("istrue"), F.get(f, 5).alias("createtime"),
        )
        .where(F.col("userid").isNotNull() & F.col("courseid").isNotNull() & F.col("pointid").isNotNull()
               & F.col("questionid").isNotNull())
    )


def timely(events: DataFrame, days: int) -> DataFrame:
    """The events that happened at most ``days`` before or after their message was sent."""
    sent, most = F.col("timestamp").cast("timestamp"), F.make_dt_interval(F.lit(days))
    return events.where(F.col("event_time").between(sent - most, sent + most))


POINT_KEYS = ["userid", "courseid", "pointid"]


def point_state(events: DataFrame, *also: str) -> DataFrame:
    """Per user, course and point (and the columns ``also``): attempts, correct attempts, the set of questions, first/last time.

    The question set is bounded by the questions of one point, so the state of a key stays small
    however many times it is answered; the aggregate is combined map-side before the shuffle.
    """
    return events.groupBy(*also, *POINT_KEYS).agg(
        F.count(F.lit(1)).alias("qz_sum"),
        F.count_if(F.col("istrue") == F.lit("1")).alias("qz_istrue"),
        F.collect_set("questionid").alias("questions"),
        F.min("createtime").alias("createtime"),
        F.max("createtime").alias("updatetime"),
    )


def mastery_rate(questions_per_point: int = QUESTIONS_PER_POINT, state: str = "") -> Column:
    """The mastery rate from the columns of a point state, whose names may have a prefix."""
    correct = F.col(f"{state}qz_istrue") / F.col(f"{state}qz_sum")
    return F.size(f"{state}questions") / F.lit(questions_per_point) * correct


def point_mastery_from_state(state: DataFrame, questions_per_point: int = QUESTIONS_PER_POINT) -> DataFrame:
    return state.select(
        *POINT_KEYS, "qz_sum", F.size("questions").cast("int").alias("qz_count"), "qz_istrue",
        (F.col("qz_istrue") / F.col("qz_sum")).alias("correct_rate"),
        mastery_rate(questions_per_point).alias("mastery_rate"),
        "createtime", "updatetime",
    )


def add_to_point_state(state: DataFrame, more: DataFrame) -> DataFrame:
    """``more``, a point state of later events, with what ``state`` holds for its keys added.
    ``previous`` is the state before as a struct, NULL for a new key."""
    values = ["qz_sum", "qz_istrue", "questions", "createtime", "updatetime"]
    old = state.select(*POINT_KEYS, F.struct(*values).alias("previous")).hint("merge")  # grows with the users: never broadcast
    none = F.array().cast("array<int>")
    return more.join(old, POINT_KEYS, "left").select(
        *POINT_KEYS,
        *[(F.col(c) + F.coalesce(F.col(f"previous.{c}"), F.lit(0))).alias(c) for c in ("qz_sum", "qz_istrue")],
        F.array_union("questions", F.coalesce("previous.questions", none)).alias("questions"),
        F.least("createtime", "previous.createtime").alias("createtime"),
        F.greatest("updatetime", "previous.updatetime").alias("updatetime"),
        "previous",
    )


def point_history_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        *POINT_KEYS,
        F.array_join(F.array_sort("questions").cast("array<string>"), ",").alias("questionids"),
        "createtime", "updatetime",
    )


def point_mastery(events: DataFrame, questions_per_point: int = QUESTIONS_PER_POINT) -> DataFrame:
    """Mastery per user, course and point: ``qz_count / q * correct_rate``, neither capped nor rounded."""
    return point_mastery_from_state(point_state(events), questions_per_point)


def point_question_history(events: DataFrame) -> DataFrame:
    """Distinct questions answered per user, course and point, ascending and comma-joined."""
    return point_history_from_state(point_state(events))


PAGE_TEXT_FIELDS = ["uid", "app_id", "device_id", "ip"]
PAGE_ID_FIELDS = ["last_page_id", "page_id", "next_page_id"]


def page_events(records: DataFrame, text_fields: list[str] = PAGE_TEXT_FIELDS) -> DataFrame:
    """Page messages that are JSON objects with integer previous, current and next page ids."""
    keys = text_fields + PAGE_ID_FIELDS
    parsed = (
        records.where(F.col("topic") == F.lit(PAGE_TOPIC))
        .selectExpr("partition", "offset", "value", f"{J.parse_sql('value', keys)} AS _obj")
        .selectExpr("partition", "offset", J.rows_sql("_obj", "value"))
    )
    return parsed.select(
        "partition", "offset",
        *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in text_fields],
        *[_int_field(F.col(k)).alias(k) for k in PAGE_ID_FIELDS],
    ).where(F.col("last_page_id").isNotNull() & F.col("page_id").isNotNull() & F.col("next_page_id").isNotNull())


def page_user_journey(events: DataFrame, funnel: tuple[int, int, int] = FUNNEL) -> DataFrame:
    """Per user (``events`` with uid, page_id, server_time): the first view of the course page, the first
    later one of the order page, and the first of the payment page later than that.

    Users without a course view are left out, as are views without a uid or a time in milliseconds.
    Each step is a minimum per user, combined before the shuffle, so a user with very many views does
    not gather in one task.
    """
    views = events.where((F.col("uid") != "") & F.regexp_like("server_time", F.lit(r"\A[0-9]{1,14}\z"))).select(
        "uid", "page_id", F.timestamp_millis(F.col("server_time").try_cast("long")).alias("time")
    )
    names = ["course_time", "order_time", "payment_time"]
    users = views.where(F.col("page_id") == funnel[0]).groupBy("uid").agg(F.min("time").alias(names[0]))
    for page, before, name in zip(funnel[1:], names, names[1:], strict=False):
        later = views.where(F.col("page_id") == page).join(users.select("uid", before), "uid").where(F.col("time") > F.col(before))
        users = users.join(later.groupBy("uid").agg(F.min("time").alias(name)), "uid", "left")
    return users.select("uid", *names)


def page_path_counts(events: DataFrame) -> DataFrame:
    """Events per (previous, current, next) page path."""
    return events.groupBy(*PAGE_ID_FIELDS).agg(F.count(F.lit(1)).alias("num"))


def page_view_state(events: DataFrame, *keys: str) -> DataFrame:
    """Per page (or per ``keys``): views and the smallest (previous, next) pair; both merge associatively."""
    return events.groupBy(*(keys or ["page_id"])).agg(
        F.count(F.lit(1)).alias("num"), F.min(F.struct("last_page_id", "next_page_id")).alias("pair")
    )


def page_view_totals(events: DataFrame) -> DataFrame:
    """Views per page with its representative previous and next page."""
    return from_page_state(page_view_state(events))


def from_page_state(state: DataFrame) -> DataFrame:
    return state.select("page_id", F.col("pair.last_page_id").alias("last_page_id"),
                        F.col("pair.next_page_id").alias("next_page_id"), "num")


def sum_page_state(state: DataFrame, key: str) -> DataFrame:
    """A finer page state added up per ``key``; the smallest representative pair stays."""
    return state.groupBy(key).agg(F.sum("num").cast("long").alias("num"), F.min("pair").alias("pair"))


def page_conversion(totals: DataFrame) -> DataFrame:
    """Funnel jump rate per page: 100% for the first step, else views / previous step's views.

    Each funnel step is joined (left) to the views of the step before it; a missing or zero
    previous step gives ``0%``; pages outside the funnel get NULL. ``totals`` has one row per page.
    """
    first = FUNNEL[0]
    steps = {FUNNEL[i + 1]: FUNNEL[i] for i in range(len(FUNNEL) - 1)}
    step_of_prev = F.lit(None).cast("int")
    for nxt, prev in steps.items():
        step_of_prev = F.when(F.col("page_id") == prev, F.lit(nxt)).otherwise(step_of_prev)
    prev_views = totals.where(F.col("page_id").isin(list(steps.values()))).select(
        step_of_prev.alias("_step"), F.col("num").alias("_prev_num")
    )
    ratio = F.col("num") / F.col("_prev_num")
    rate = (
        F.when(F.col("page_id") == first, F.lit("100%"))
        .when(F.col("page_id").isin(list(steps)),
              F.when(F.coalesce(F.col("_prev_num"), F.lit(0)) == 0, F.lit("0%")).otherwise(percent_text(ratio)))
    )
    return (
        totals.join(prev_views, F.col("page_id") == F.col("_step"), "left")
        .select("page_id", "last_page_id", "next_page_id", "num", rate.alias("jump_rate"))
    )


# ------------------------------------------------------------------ IP ranges to provinces

def _narrowest_ranges(block: pd.DataFrame) -> pd.DataFrame:
    """The ranges of one block cut into disjoint ones: a sweep over their ends, with the ranges that hold
    the current address in a heap, narrowest first."""
    rows = sorted(zip(block["width"], block["ip_start"], block["province"], block["lo"], block["hi"], strict=True), key=lambda r: r[3])
    ends = sorted({*block["lo"], *(block["hi"] + 1)})
    waiting, held, cut = iter(rows), [], []
    row = next(waiting, None)
    for at, upto in pairwise(ends):
        while row is not None and row[3] <= at:
            heappush(held, row)
            row = next(waiting, None)
        while held and held[0][4] < at:
            heappop(held)
        if held:
            cut.append((at, upto - 1, held[0][2]))
    return pd.DataFrame(cut, columns=["ip_start", "ip_end", "province"])


def disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """``ranges`` such that no address is in two of them: the narrowest range that holds it wins, then the
    one that starts first, then the first province. Ranges without an end, or that end before they
    start, hold nothing.

    Overlaps are looked for within /16 blocks. Without any, the ranges are returned as they are;
    otherwise they are cut block by block and stored, so that a stream does not cut them again for
    each batch.
    """
    first = F.col("block") * 65536
    blocks = range_blocks(ranges.where("ip_start <= ip_end")).select(
        "block", "ip_start", F.coalesce("province", F.lit(UNKNOWN_PROVINCE)).alias("province"),
        (F.col("ip_end") - F.col("ip_start")).alias("width"),
        F.greatest("ip_start", first).alias("lo"), F.least("ip_end", first + 65535).alias("hi"))
    before = Window.partitionBy("block").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    if blocks.select((F.max("hi").over(before) >= F.col("lo")).alias("shared")).where("shared").isEmpty():
        return ranges
    path = fresh_dir(ranges.sparkSession, "ip-ranges")
    schema = "ip_start long, ip_end long, province string"
    blocks.distinct().groupBy("block").applyInPandas(_narrowest_ranges, schema).write.parquet(path)
    return ranges.sparkSession.read.schema(schema).parquet(path)


def range_blocks(ranges: DataFrame) -> DataFrame:
    """Each inclusive IP range once per /16 block it touches: ``block, ip_start, ip_end, province``.

    When ranges do not overlap (see :func:`disjoint_ranges`), the table has at most ``ranges + 65,536`` rows whatever the
    number of events; it is joined on the block and then filtered by the exact bounds.
    """
    return ranges.select(
        F.explode(F.sequence(F.shiftright("ip_start", 16), F.shiftright("ip_end", 16))).alias("block"),
        "ip_start", "ip_end", "province",
    )


def ranges_broadcastable(ranges: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether the /16 block table of ``ranges`` is small enough to send to every task."""
    return bounded(range_blocks(ranges), max_bytes)


def ip_province_join(events: DataFrame, ranges: DataFrame, broadcast_ranges: bool = False) -> DataFrame:
    """Each event with the province of the range holding its IPv4 address, else ``unknown``. An event
    in several ranges repeats; :func:`disjoint_ranges` prevents that.

    An equi-join on the /16 block followed by the exact ``between`` test replaces a nested-loop
    range join. The block table is bounded (see :func:`range_blocks`) and broadcast when
    ``broadcast_ranges`` is set; otherwise it is shuffled on the block key.
    """
    blocks = range_blocks(ranges).select(
        F.col("block").alias("_block"), F.col("ip_start").alias("_lo"), F.col("ip_end").alias("_hi"),
        F.col("province").alias("_province"),
    )
    if broadcast_ranges:
        blocks = F.broadcast(blocks)
    e = events.withColumn("_n", ipv4_to_long(F.col("ip")))
    cond = (
        (F.shiftright(F.col("_n"), 16) == F.col("_block"))
        & (F.col("_n") >= F.col("_lo")) & (F.col("_n") <= F.col("_hi"))
    )
    return e.join(blocks, cond, "left").select(
        *PAGE_TEXT_FIELDS, *PAGE_ID_FIELDS,
        F.coalesce(F.col("_province"), F.lit(UNKNOWN_PROVINCE)).alias("province"),
    )


def province_totals(located: DataFrame) -> DataFrame:
    """Clicks per province, ``unknown`` included."""
    return located.groupBy("province").agg(F.count(F.lit(1)).alias("num"))


def merge_running_totals(stored: DataFrame, new: DataFrame, key: str = "province") -> DataFrame:
    """``stored + new`` per key; a key missing on one side counts 0 there."""
    s = stored.select(F.col(key), F.col("num").alias("_s"))
    n = new.select(F.col(key), F.col("num").alias("_n"))
    return s.join(n, [key], "full").select(
        key, (F.coalesce(F.col("_s"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).cast("long").alias("num")
    )


def top_provinces(totals: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` provinces by clicks, ties by province name (code point order)."""
    return totals.orderBy(F.col("num").desc(), F.col("province").asc()).limit(top).select("province", "num")


def utc_day(ts: Column, wall_clock: bool = False) -> Column:
    """``yyyyMMdd`` of a timestamp's UTC day, whatever the session time zone.

    ``wall_clock`` is for ``timestamp_ntz`` values that already hold UTC wall-clock time.
    """
    if wall_clock:
        return F.date_format(ts, "yyyyMMdd")
    days = F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyyMMdd")


def message_day(records: DataFrame) -> Column:
    """UTC day of each message's broker timestamp (``timestamp`` or UTC ``timestamp_ntz``)."""
    from pyspark.sql.types import TimestampNTZType

    return utc_day(F.col("timestamp"), isinstance(records.schema["timestamp"].dataType, TimestampNTZType))
