"""Member jobs over the raw member logs: profile, counts, top payers and payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.operators import members as M
from learnlytics.plans import reference_sql as _sql
from learnlytics.plans.common import Sources, dated, days_up_to, latest_day
from learnlytics.session import fresh_dir
from learnlytics.streaming.sinks import VersionedTable


def _inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    src = Sources(spark, source_dir)
    keys = ["clean_member", "clean_registration", "clean_ad", "clean_website", "clean_member_payment", "clean_vip_level"]
    return {k: src.clean(k) for k in keys}


def profile_of(inputs: dict[str, DataFrame], day: str | None) -> DataFrame:
    return M.member_profile(
        inputs["clean_member"], inputs["clean_registration"], inputs["clean_ad"], inputs["clean_website"],
        inputs["clean_member_payment"], inputs["clean_vip_level"], day,
    )


def member_profile(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Member wide table for ``day`` (default: the latest day of the member log)."""
    inputs = _inputs(spark, source_dir)
    day = day or latest_day(inputs["clean_member"])
    return profile_of(inputs, day)


def _count(spark: SparkSession, source_dir: str, report: str, day: str | None) -> DataFrame:
    return M.member_count(member_profile(spark, source_dir, day), M.COUNT_DIMENSIONS[report])


def members_by_reg_url(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Members of ``day`` per registration URL and site."""
    return _count(spark, source_dir, "members_by_reg_url", day)


def members_by_site(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Members of ``day`` per website name and site."""
    return _count(spark, source_dir, "members_by_site", day)


def members_by_reg_source(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Members of ``day`` per registration channel and site."""
    return _count(spark, source_dir, "members_by_reg_source", day)


def members_by_ad(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Members of ``day`` per advertisement and site."""
    return _count(spark, source_dir, "members_by_ad", day)


def members_by_level(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Members of ``day`` per member level and site."""
    return _count(spark, source_dir, "members_by_level", day)


def members_by_vip_level(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Members of ``day`` per VIP level and site."""
    return _count(spark, source_dir, "members_by_vip_level", day)


def top_paying_members(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Three highest payers per member level and site on ``day``."""
    return M.top_paying_members(member_profile(spark, source_dir, day))


def member_report_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members per registration channel for every day of the history, in one pass."""
    inputs = _inputs(spark, source_dir)
    return M.member_count(dated(profile_of(inputs, None)), "regsourcename")


def member_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each day's new members that take exams on the days that follow."""
    src = Sources(spark, source_dir)
    return M.member_retention(src.clean("clean_registration"), src.clean("clean_answer"))


def member_daily_payment(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Each member's payment total and greatest VIP level of ``day``, as an open history row."""
    src = Sources(spark, source_dir)
    pay = src.clean("clean_member_payment")
    day = day or latest_day(pay)
    return M.member_daily_payment(pay, src.clean("clean_vip_level"), day)


def member_payment_history(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """The type-2 payment history rebuilt from every payment day up to ``day`` (default: all)."""
    src = Sources(spark, source_dir)
    return M.payment_history(src.clean("clean_member_payment"), src.clean("clean_vip_level"), day)


HISTORY_SCHEMA = "uid int, paymoney decimal(18,4), vip_level string, start_time string, end_time string, dn string"


def member_history_daily_merge(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the payment history day by day from empty, merging each payment day into the last
    version (never rebuilding); each step is written as a new version before the next reads it."""
    src = Sources(spark, source_dir)
    pays, vips = src.clean("clean_member_payment"), src.clean("clean_vip_level")
    table = VersionedTable(spark, f"{warehouse or fresh_dir(spark, 'warehouse')}/dws_member_zipper",
                           ["uid", "dn", "start_time"])
    for day in days_up_to(pays):
        base = table.read(before=int(day)) or spark.createDataFrame([], HISTORY_SCHEMA)
        table.replace(M.merge_day(base, M.member_daily_payment(pays, vips, day), day), int(day))
    return table.read() or spark.createDataFrame([], HISTORY_SCHEMA)


def rerun_history_day(table: VersionedTable, payments: DataFrame, vips: DataFrame, day: str) -> DataFrame:
    """Run or rerun an earlier ``day`` of the stored payment history, correct all later days and
    return the history as stored. Readers see the old version until the new one is complete."""
    table.replace(M.rerun_day(table.read(), M.member_daily_payment(payments, vips, day), day))
    return table.read()


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def _profile_sql(all_days: bool) -> str:
    member_cols = _sql.columns("clean_member")
    reg_cols = _sql.columns("clean_registration")
    member_keys = ["uid", "dn", "dt"] if all_days else ["uid", "dn"]
    day_filter = "" if all_days else f"WHERE dt = {_sql.LATEST_DAY}"
    return f"""
WITH m AS ({_sql.cleaned("clean_member")}),
r AS ({_sql.cleaned("clean_registration")}),
a AS ({_sql.cleaned("clean_ad")}),
w AS ({_sql.cleaned("clean_website")}),
p AS ({_sql.cleaned("clean_member_payment")}),
v AS ({_sql.cleaned("clean_vip_level")}),
md AS (SELECT * FROM m {day_filter}),
m1 AS ({_sql.first_row_per_key("md", member_keys, member_cols)}),
r1 AS ({_sql.first_row_per_key("r", ["uid", "dn"], reg_cols)}),
a1 AS ({_sql.first_row_per_key("a", ["adid", "dn"], _sql.columns("clean_ad"))}),
w1 AS ({_sql.first_row_per_key("w", ["siteid", "dn"], _sql.columns("clean_website"))}),
v1 AS ({_sql.first_row_per_key("v", ["vip_id", "dn"], _sql.columns("clean_vip_level"))}),
ps AS (SELECT uid, dn, TRY_CAST(sum(TRY_CAST(paymoney AS DECIMAL(18,4))) AS DECIMAL(18,4)) AS paymoney FROM p GROUP BY uid, dn),
pv AS (
  SELECT pp.uid, pp.dn, max(v1.vip_level) AS vip_level, min(v1.start_time) AS vip_start_time,
    max(v1.end_time) AS vip_end_time, max(v1.last_modify_time) AS vip_last_modify_time,
    max(v1.next_level) AS vip_next_level, min(v1.vip_id) AS vip_id,
    arg_min(v1.max_free, v1.vip_id) AS vip_max_free, arg_min(v1.min_free, v1.vip_id) AS vip_min_free,
    arg_min(v1.operator, v1.vip_id) AS vip_operator
  FROM (SELECT DISTINCT uid, dn, vip_id FROM p) pp JOIN v1 ON pp.vip_id = v1.vip_id AND pp.dn = v1.dn
  GROUP BY pp.uid, pp.dn
)
SELECT m1.uid, m1.ad_id, m1.fullname, m1.iconurl, m1.lastlogin, m1.mailaddr, m1.memberlevel, m1.password,
  ps.paymoney, m1.phone, m1.qq, m1.register, m1.regupdatetime, m1.unitname, m1.userip, m1.zipcode,
  r1.appkey, r1.appregurl, r1.bdp_uuid, r1.createtime AS reg_createtime, r1.domain, r1.isranreg, r1.regsource,
  r1.regsourcename, a1.adname, w1.siteid, w1.sitename, w1.siteurl, w1."delete" AS site_delete,
  w1.createtime AS site_createtime, w1.creator AS site_creator, pv.vip_id, pv.vip_level, pv.vip_start_time,
  pv.vip_end_time, pv.vip_last_modify_time, pv.vip_max_free, pv.vip_min_free, pv.vip_next_level, pv.vip_operator,
  m1.dt, m1.dn
FROM m1
LEFT JOIN r1 ON m1.uid = r1.uid AND m1.dn = r1.dn
LEFT JOIN a1 ON m1.ad_id = a1.adid AND m1.dn = a1.dn
LEFT JOIN w1 ON r1.websiteid = w1.siteid AND m1.dn = w1.dn
LEFT JOIN ps ON m1.uid = ps.uid AND m1.dn = ps.dn
LEFT JOIN pv ON m1.uid = pv.uid AND m1.dn = pv.dn
"""


MEMBER_PROFILE_SQL = _profile_sql(False)


def _count_sql(dimension: str, all_days: bool = False) -> str:
    days = "WHERE regexp_full_match(dt, '[0-9]{8}')" if all_days else ""
    return f"""WITH pr AS ({_profile_sql(all_days)})
SELECT {dimension}, count(*) AS num, dt, dn FROM pr {days} GROUP BY {dimension}, dt, dn"""


MEMBERS_BY_REG_URL_SQL = _count_sql("appregurl")
MEMBERS_BY_SITE_SQL = _count_sql("sitename")
MEMBERS_BY_REG_SOURCE_SQL = _count_sql("regsourcename")
MEMBERS_BY_AD_SQL = _count_sql("adname")
MEMBERS_BY_LEVEL_SQL = _count_sql("memberlevel")
MEMBERS_BY_VIP_LEVEL_SQL = _count_sql("vip_level")
MEMBER_REPORT_BACKFILL_SQL = _count_sql("regsourcename", all_days=True)

TOP_PAYING_MEMBERS_SQL = f"""
WITH pr AS ({MEMBER_PROFILE_SQL}), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dt, dn, memberlevel ORDER BY paymoney DESC NULLS LAST, uid ASC NULLS FIRST)
    AS rownum FROM pr)
SELECT uid, memberlevel, register, appregurl, regsourcename, adname, sitename, vip_level, paymoney,
  CAST(rownum AS INTEGER) AS rownum, dt, dn
FROM ranked WHERE rownum <= 3
"""

_DAILY_SQL = f"""
p AS ({_sql.cleaned("clean_member_payment")}),
v AS ({_sql.cleaned("clean_vip_level")}),
lv AS (SELECT vip_id, dn, max(vip_level) AS vip_level FROM v GROUP BY vip_id, dn),
daily AS (
  SELECT p.uid, p.dn, p.dt, TRY_CAST(sum(TRY_CAST(p.paymoney AS DECIMAL(18,4))) AS DECIMAL(18,4)) AS paymoney,
    max(lv.vip_level) AS vip_level
  FROM p JOIN lv ON p.vip_id = lv.vip_id AND p.dn = lv.dn
  WHERE regexp_full_match(p.dt, '[0-9]{{8}}')
  GROUP BY p.uid, p.dn, p.dt
)"""

MEMBER_DAILY_PAYMENT_SQL = f"""
WITH {_DAILY_SQL}
SELECT uid, paymoney, vip_level, strftime(strptime(dt, '%Y%m%d'), '%Y-%m-%d') AS start_time, '9999-12-31' AS end_time, dn
FROM daily WHERE dt = (SELECT max(dt) FROM p WHERE regexp_full_match(dt, '[0-9]{{8}}'))
"""

MEMBER_PAYMENT_HISTORY_SQL = f"""
WITH {_DAILY_SQL}
SELECT uid,
  TRY_CAST(sum(paymoney) OVER (PARTITION BY uid, dn ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS DECIMAL(18,4)) AS paymoney,
  vip_level, strftime(strptime(dt, '%Y%m%d'), '%Y-%m-%d') AS start_time,
  coalesce(strftime(strptime(lead(dt) OVER (PARTITION BY uid, dn ORDER BY dt), '%Y%m%d'), '%Y-%m-%d'), '9999-12-31')
    AS end_time,
  dn
FROM daily
"""
