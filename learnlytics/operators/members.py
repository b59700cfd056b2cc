"""Member summaries and reports.

Inputs are the cleansed member logs (see ``operators.ingest``). ``member_profile`` gives one wide
row per member and site for a day; the counts and the top payers read it. The payment history is
a type-2 slowly changing table: one row per member, site and payment day with a cumulative amount
and a validity interval ``[start_time, end_time)``; the open row ends ``9999-12-31``.

Lookups match within a site (``dn``). Where an input repeats a key, the row smallest in its
column order supplies the values, so results never depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.keys import smallest_row_per_key
from learnlytics.functions.sizing import broadcast_if_bounded

OPEN_END = "9999-12-31"
MONEY = "decimal(18,4)"

PROFILE_COLUMNS = [
    "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password", "paymoney",
    "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode", "appkey", "appregurl",
    "bdp_uuid", "reg_createtime", "domain", "isranreg", "regsource", "regsourcename", "adname", "siteid",
    "sitename", "siteurl", "site_delete", "site_createtime", "site_creator", "vip_id", "vip_level",
    "vip_start_time", "vip_end_time", "vip_last_modify_time", "vip_max_free", "vip_min_free",
    "vip_next_level", "vip_operator", "dt", "dn",
]
HISTORY_COLUMNS = ["uid", "paymoney", "vip_level", "start_time", "end_time", "dn"]
TOP_PAYER_COLUMNS = [
    "uid", "memberlevel", "register", "appregurl", "regsourcename", "adname", "sitename", "vip_level",
    "paymoney", "rownum", "dt", "dn",
]
# Report dimension of each member count, by report name.
COUNT_DIMENSIONS = {
    "members_by_reg_url": "appregurl",
    "members_by_site": "sitename",
    "members_by_reg_source": "regsourcename",
    "members_by_ad": "adname",
    "members_by_level": "memberlevel",
    "members_by_vip_level": "vip_level",
}


def _money_sum(col: Column) -> Column:
    return F.sum(col.try_cast(MONEY)).try_cast(MONEY)


def _iso_day(dt: Column) -> Column:
    """``yyyyMMdd`` text to ``yyyy-MM-dd`` text."""
    return F.concat_ws("-", F.substring(dt, 1, 4), F.substring(dt, 5, 2), F.substring(dt, 7, 2))


def is_day(dt: Column) -> Column:
    return F.coalesce(F.regexp_like(dt, F.lit(r"^[0-9]{8}$")), F.lit(False))


def member_profile(members: DataFrame, registrations: DataFrame, ads: DataFrame, websites: DataFrame,
                   payments: DataFrame, vips: DataFrame, day: str | None) -> DataFrame:
    """Member wide table: one row per ``uid, dn`` of the members of ``day`` (all days if None).

    Payments of every day are summed per member and site (a partial aggregation, so members
    with very many payments cost no more than others), and the VIP levels they name are reduced
    to maxima/minima per member before joining; every join is then one row per key.
    """
    m = members if day is None else members.where(F.col("dt") == F.lit(day))
    m = smallest_row_per_key(m, ["uid", "dn", "dt"] if day is None else ["uid", "dn"])
    reg = smallest_row_per_key(registrations, ["uid", "dn"]).select(
        "uid", "dn", "appkey", "appregurl", "bdp_uuid", F.col("createtime").alias("reg_createtime"), "domain",
        "isranreg", "regsource", "regsourcename", F.col("websiteid").alias("_websiteid"),
    )
    ad = smallest_row_per_key(ads, ["adid", "dn"]).select(F.col("adid").alias("_adid"), "adname", F.col("dn").alias("_ad_dn"))
    ad = broadcast_if_bounded(ad)
    site = smallest_row_per_key(websites, ["siteid", "dn"]).select(
        "siteid", "sitename", "siteurl", F.col("delete").alias("site_delete"),
        F.col("createtime").alias("site_createtime"), F.col("creator").alias("site_creator"),
        F.col("dn").alias("_site_dn"),
    )
    site = broadcast_if_bounded(site)
    pay_sum = payments.groupBy("uid", "dn").agg(_money_sum(F.col("paymoney")).alias("paymoney"))
    vip = broadcast_if_bounded(smallest_row_per_key(vips, ["vip_id", "dn"]))
    pay_vip = (
        payments.select("uid", "dn", "vip_id").distinct()
        .join(vip, ["vip_id", "dn"])
        .groupBy("uid", "dn")
        .agg(
            F.max("vip_level").alias("vip_level"),
            F.min("start_time").alias("vip_start_time"),
            F.max("end_time").alias("vip_end_time"),
            F.max("last_modify_time").alias("vip_last_modify_time"),
            F.max("next_level").alias("vip_next_level"),
            F.min(F.struct("vip_id", "max_free", "min_free", "operator")).alias("_low"),
        )
        .select(
            "uid", "dn", "vip_level", "vip_start_time", "vip_end_time", "vip_last_modify_time", "vip_next_level",
            F.col("_low.vip_id").alias("vip_id"), F.col("_low.max_free").alias("vip_max_free"),
            F.col("_low.min_free").alias("vip_min_free"), F.col("_low.operator").alias("vip_operator"),
        )
    )
    wide = (
        m.drop("paymoney")
        .join(reg, ["uid", "dn"], "left")
        .join(ad, (F.col("ad_id") == F.col("_adid")) & (F.col("dn") == F.col("_ad_dn")), "left")
        .join(site, (F.col("_websiteid") == F.col("siteid")) & (F.col("dn") == F.col("_site_dn")), "left")
        .join(pay_sum, ["uid", "dn"], "left")
        .join(pay_vip, ["uid", "dn"], "left")
    )
    return wide.select(*PROFILE_COLUMNS)


def member_count(profile: DataFrame, dimension: str) -> DataFrame:
    """Members per value of ``dimension`` (NULL a group), day and site."""
    return profile.groupBy(dimension, "dt", "dn").agg(F.count(F.lit(1)).alias("num")).select(
        dimension, "num", "dt", "dn"
    )


def top_paying_members(profile: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest payers per site and member level; NULL amounts last, ties by uid.

    A rank filter over ``row_number`` lets Spark keep only the first rows of each group in every
    task before the shuffle, so a level holding most members never gathers in one task.
    """
    w = Window.partitionBy("dt", "dn", "memberlevel").orderBy(F.col("paymoney").desc_nulls_last(), F.col("uid").asc())
    return (
        profile.withColumn("rownum", F.row_number().over(w))
        .where(F.col("rownum") <= top)
        .select(*TOP_PAYER_COLUMNS)
    )


def _vip_levels(vips: DataFrame) -> DataFrame:
    """Greatest level per VIP id and site, so a repeated VIP row never repeats a payment.

    The few VIP ids are joined by broadcast: a shuffle on them would gather every payment of a
    level into one task.
    """
    levels = vips.groupBy("vip_id", "dn").agg(F.max("vip_level").alias("vip_level"))
    return broadcast_if_bounded(levels)


def daily_payments(payments: DataFrame, vips: DataFrame, day: str | None = None) -> DataFrame:
    """Per member, site and payment day: the day's total and greatest VIP level.

    Only payments whose VIP id exists for the site count. ``day`` limits the output to one day;
    otherwise every valid ``yyyyMMdd`` day is kept. Raw payments are first summed per VIP id
    with a hash aggregation (numeric buffers), so only a few rows per member and day reach the
    text maximum of the level.
    """
    p = payments.where(F.col("dt") == F.lit(day)) if day is not None else payments.where(is_day(F.col("dt")))
    per_vip = p.groupBy("uid", "dn", "dt", "vip_id").agg(F.sum(F.col("paymoney").try_cast(MONEY)).alias("_pay"))
    return (
        per_vip.join(_vip_levels(vips), ["vip_id", "dn"])
        .groupBy("uid", "dn", "dt")
        .agg(F.sum("_pay").try_cast(MONEY).alias("paymoney"), F.max("vip_level").alias("vip_level"))
    )


def member_daily_payment(payments: DataFrame, vips: DataFrame, day: str) -> DataFrame:
    """The new history row of each member paying on ``day``, open until further notice."""
    return daily_payments(payments, vips, day).select(
        "uid", "paymoney", "vip_level", _iso_day(F.col("dt")).alias("start_time"),
        F.lit(OPEN_END).alias("end_time"), "dn",
    )


def payment_history(payments: DataFrame, vips: DataFrame, day: str | None = None) -> DataFrame:
    """Full rebuild of the history up to ``day``: running totals and ``[start, end)`` intervals.

    Each window partition is one member and site with one row per payment day, so its size is
    bounded by the number of days, however skewed the raw payments are.
    """
    daily = daily_payments(payments, vips)
    if day is not None:
        daily = daily.where(F.col("dt") <= F.lit(day))
    w = Window.partitionBy("uid", "dn").orderBy("dt")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = _iso_day(F.col("dt"))
    return daily.select(
        "uid",
        F.sum("paymoney").over(running).try_cast(MONEY).alias("paymoney"),
        "vip_level",
        start.alias("start_time"),
        F.coalesce(F.lead(start).over(w), F.lit(OPEN_END)).alias("end_time"),
        "dn",
    )


def merge_day(history: DataFrame, daily: DataFrame, day: str) -> DataFrame:
    """Advance ``history`` by one day without a rebuild.

    ``daily`` is :func:`member_daily_payment` of ``day``. Each member's open row is closed at the
    day and a new open row carries the cumulative amount. Re-applying the latest day first
    undoes its own effect (drops the rows it added, reopens the rows it closed), so it is
    idempotent.
    """
    iso = f"{day[:4]}-{day[4:6]}-{day[6:8]}"
    base = history.where(F.col("start_time") != F.lit(iso)).withColumn(
        "end_time", F.when(F.col("end_time") == F.lit(iso), F.lit(OPEN_END)).otherwise(F.col("end_time"))
    )
    today = daily.select(
        F.col("uid").alias("_uid"), F.col("dn").alias("_dn"), F.col("paymoney").alias("_pay"),
        F.col("vip_level").alias("_vip"),
    )
    key = F.col("uid").eqNullSafe(F.col("_uid")) & F.col("dn").eqNullSafe(F.col("_dn"))
    is_open = F.col("end_time") == F.lit(OPEN_END)
    flagged = base.join(today.select("_uid", "_dn", F.lit(True).alias("_hit")), key & is_open, "left")
    kept = flagged.select(
        "uid", "paymoney", "vip_level", "start_time",
        F.when(F.col("_hit"), F.lit(iso)).otherwise(F.col("end_time")).alias("end_time"),
        "dn",
    )
    open_rows = base.where(is_open).select("uid", "dn", F.col("paymoney").alias("_prev"))
    prev_key = F.col("_uid").eqNullSafe(F.col("uid")) & F.col("_dn").eqNullSafe(F.col("dn"))
    added = today.join(open_rows, prev_key, "left").select(
        F.col("_uid").alias("uid"),
        F.when(F.col("_prev").isNull() & F.col("_pay").isNull(), F.lit(None))
        .otherwise(F.coalesce(F.col("_prev"), F.lit(0)) + F.coalesce(F.col("_pay"), F.lit(0)))
        .try_cast(MONEY)
        .alias("paymoney"),
        F.col("_vip").alias("vip_level"),
        F.lit(iso).alias("start_time"),
        F.lit(OPEN_END).alias("end_time"),
        F.col("_dn").alias("dn"),
    )
    return kept.unionByName(added)


def rerun_day(history: DataFrame, daily: DataFrame, day: str) -> DataFrame:
    """``history`` with ``day`` run or run again, and all later days in line with it.

    ``daily`` is :func:`member_daily_payment` of ``day``; it replaces what the history holds for that
    day, so running a day twice adds nothing. Each stored row gives up its own day's amount, the
    difference from the member's row before, and the running totals and intervals are made anew. One
    shuffle on member and site serves both steps; a member has one row per payment day.
    """
    iso = f"{day[:4]}-{day[4:6]}-{day[6:8]}"
    both = history.withColumn("rerun", F.lit(False)).unionByName(daily.withColumn("rerun", F.lit(True)))
    stored = Window.partitionBy("uid", "dn", "rerun").orderBy("start_time")
    before = F.coalesce(F.lag("paymoney").over(stored), F.lit(0))
    own = F.when(F.col("rerun"), F.col("paymoney")).otherwise(F.col("paymoney") - before)
    amounts = both.repartition("uid", "dn").withColumn("own", own).where(F.col("rerun") | (F.col("start_time") != F.lit(iso)))
    w = Window.partitionBy("uid", "dn").orderBy("start_time")
    return amounts.select(
        "uid",
        F.sum("own").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).try_cast(MONEY).alias("paymoney"),
        "vip_level", "start_time",
        F.coalesce(F.lead("start_time").over(w), F.lit(OPEN_END)).alias("end_time"),
        "dn",
    )


def member_retention(registrations: DataFrame, answers: DataFrame) -> DataFrame:
    """Per site and registration day: the members, and how many took exams each number of days later.

    A member registers on the earliest of its days. Rows without a real date, a site or a member id are
    left out. Answers shrink to one row per member and day before they are joined.
    """

    def days(df: DataFrame, uid: str, name: str) -> DataFrame:
        date = F.when(F.regexp_like("dt", F.lit(r"\A[0-9]{8}\z")), F.try_to_timestamp("dt", F.lit("yyyyMMdd"))).cast("date")
        return df.select("dn", F.col(uid).alias("uid"), date.alias(name)).dropna()

    members = days(registrations, "uid", "reg").groupBy("dn", "uid").agg(F.min("reg").alias("reg"))
    after = F.date_diff("day", "reg")
    active = days(answers, "userid", "day").distinct().join(members, ["dn", "uid"]).where(after >= 0)
    active = active.groupBy("dn", "reg", after.alias("days_after")).agg(F.count(F.lit(1)).alias("active"))
    counts = members.groupBy("dn", "reg").agg(F.count(F.lit(1)).alias("members"))
    return active.join(counts, ["dn", "reg"]).select(
        "dn", F.date_format("reg", "yyyyMMdd").alias("reg_dt"), "days_after", "members", "active",
        (F.col("active") / F.col("members")).alias("rate"),
    )
