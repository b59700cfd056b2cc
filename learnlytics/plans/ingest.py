"""Log validation and cleansing jobs over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators import ingest as I
from learnlytics.plans import reference_sql as _sql
from learnlytics.plans.common import Sources
from learnlytics.sources.logs import RAW_LOG_TABLES, SHARED_LOG_TABLES, SPECS


def json_log_scan(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = RAW_LOG_TABLES) -> DataFrame:
    """Every line of the given raw tables with its source and a validity flag, repeats kept.

    The source is the table name, or the ``log`` value for the shared dimension tables. Invalid
    lines are kept (flagged), so nothing is silently dropped.
    """
    src = Sources(spark, source_dir)
    frames = []
    for table in tables:
        raw = src.raw(table)
        source = F.col("log") if table in SHARED_LOG_TABLES else F.lit(table)
        frames.append(I.scan_lines(raw, source))
    return reduce(lambda a, b: a.unionByName(b), frames)


def log_reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines read, valid, rejected and repeated per source log."""
    return I.reject_counts(json_log_scan(spark, source_dir))


def _clean(key: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return Sources(spark, source_dir).clean(key)

    job.__name__ = key
    job.__doc__ = f"Detail rows of the ``{key}`` log, one per valid line."
    return job


clean_ad = _clean("clean_ad")
clean_website = _clean("clean_website")
clean_member = _clean("clean_member")
clean_registration = _clean("clean_registration")
clean_member_payment = _clean("clean_member_payment")
clean_vip_level = _clean("clean_vip_level")
clean_chapter = _clean("clean_chapter")
clean_chapter_list = _clean("clean_chapter_list")
clean_point = _clean("clean_point")
clean_point_question = _clean("clean_point_question")
clean_site_course = _clean("clean_site_course")
clean_course = _clean("clean_course")
clean_course_subject = _clean("clean_course_subject")
clean_quiz_website = _clean("clean_quiz_website")
clean_major = _clean("clean_major")
clean_business = _clean("clean_business")
clean_paper_view = _clean("clean_paper_view")
clean_center_paper = _clean("clean_center_paper")
clean_paper = _clean("clean_paper")
clean_center = _clean("clean_center")
clean_question = _clean("clean_question")
clean_question_type = _clean("clean_question_type")
clean_answer = _clean("clean_answer")
clean_sale_course = _clean("clean_sale_course")
clean_course_payment = _clean("clean_course_payment")
clean_cart = _clean("clean_cart")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_SOURCES = " UNION ALL ".join(
    f"SELECT {'log' if t in SHARED_LOG_TABLES else repr(t)} AS source, line FROM {t}" for t in RAW_LOG_TABLES
)
JSON_LOG_SCAN_SQL = f"""
WITH s AS ({_SOURCES}),
v AS (SELECT source, line, CASE WHEN json_valid(line) THEN line ELSE replace(line, '''', '"') END AS j FROM s)
SELECT source, line,
  CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' AND regexp_matches(line, '{_sql.OBJECT_END}') ELSE false END AS valid
FROM v
"""

LOG_REJECT_COUNTS_SQL = f"""
WITH v AS ({JSON_LOG_SCAN_SQL})
SELECT source, count(*) AS lines_read, count(*) FILTER (WHERE valid) AS lines_valid,
  count(*) FILTER (WHERE NOT valid) AS lines_rejected, count(*) - count(DISTINCT line) AS repeated_lines
FROM v GROUP BY source
"""

CLEAN_LOG_SQL = {key: _sql.cleaned(key) for key in SPECS}
