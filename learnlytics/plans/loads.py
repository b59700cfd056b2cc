"""Daily warehouse loads: raw logs to detail tables, detail to summaries, summaries to reports.

Every load writes Parquet tables partitioned by day and site under a ``warehouse`` folder and
returns what it wrote as rows ``table_name, [dt,] dn, num_rows``, read back from the tables.
Reruns are idempotent: a load overwrites exactly the partitions it writes (dynamic partition
overwrite), and the payment history is replaced by a new version, never appended to.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators import members as M
from learnlytics.operators import quizzes as Q
from learnlytics.operators import sales as S
from learnlytics.plans import members as _members
from learnlytics.plans import quizzes as _quizzes
from learnlytics.plans import reference_sql as _sql
from learnlytics.plans import sales as _sales
from learnlytics.plans.common import Sources, Warehouse, latest_day, run_concurrently
from learnlytics.plans.quizzes import QuizInputs
from learnlytics.session import fresh_dir, use_co_partitioned_bucket_joins
from learnlytics.sources.logs import MEMBER_LOGS, QUIZ_LOGS, SALES_LOGS, SPECS
from learnlytics.sources.tables import overwrite_partitions, partition_counts, read_day, read_table, write_bucketed
from learnlytics.streaming.sinks import VersionedTable

COUNT_COLUMNS = ["table_name", "dt", "dn", "num_rows"]
MEMBER_REPORT_TABLES = {
    "members_by_reg_url": "ads_register_appregurlnum",
    "members_by_site": "ads_register_sitenamenum",
    "members_by_reg_source": "ads_register_regsourcenamenum",
    "members_by_ad": "ads_register_adnamenum",
    "members_by_level": "ads_register_memberlevelnum",
    "members_by_vip_level": "ads_register_viplevelnum",
    "top_paying_members": "ads_register_top3memberpay",
}
QUIZ_REPORT_TABLES = {
    "paper_averages": "ads_paper_avgtimeandscore",
    "paper_score_range": "ads_paper_maxdetail",
    "paper_score_segments": "ads_paper_scoresegment_user",
    "paper_pass_rate": "ads_user_paper_detail",
    "question_error_rate": "ads_user_question_detail",
    "paper_top_scorers": "ads_top3_userdetail",
    "paper_bottom_scorers": "ads_low3_userdetail",
}
HISTOGRAM_REPORTS = {"paper_averages", "paper_score_range", "paper_pass_rate"}
QUIZ_SUMMARY_TABLES = {
    "chapter": "dws_qz_chapter", "course": "dws_qz_course", "major": "dws_qz_major",
    "paper": "dws_qz_paper", "question": "dws_qz_question", "answer_detail": "dws_user_paper_detail",
}
SALES_SUMMARY_TABLE = "dws_salecourse_detail"
MEMBER_TABLE = "dws_member"
HISTORY_TABLE = "dws_member_zipper"
BUCKETED_TABLES = {"clean_cart": "dwd_course_shopping_cart_cluster", "clean_course_payment": "dwd_course_pay_cluster"}
STRATEGIES = ("plain", "salted", "broadcast", "bucketed")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _by_dn(counts: DataFrame) -> DataFrame:
    """``table_name, dn, num_rows`` summed over days."""
    return counts.groupBy("table_name", "dn").agg(F.sum("num_rows").cast("long").alias("num_rows"))


def _write_and_count(spark: SparkSession, df: DataFrame, path: str, table: str,
                     partitions: tuple[str, ...] = ("dt", "dn"), few: bool = False) -> DataFrame:
    overwrite_partitions(df, path, partitions, few=few)
    return partition_counts(spark, path, df.schema, table)


def _only(counts: DataFrame, day: str) -> DataFrame:
    return counts.where(F.col("dt") == F.lit(day))


# ------------------------------------------------------------------ detail loads

def load_details(spark: SparkSession, source_dir: str, warehouse: str, keys: tuple[str, ...]) -> DataFrame:
    """Cleanse each listed log over the whole input and overwrite its detail table's partitions.

    The tables are independent, so their writes are submitted together.
    """
    src = Sources(spark, source_dir)

    def task(key):
        spec = SPECS[key]
        return lambda: _write_and_count(spark, src.clean(key), f"{warehouse}/{spec.table}", spec.table, spec.partitions)

    return _union(run_concurrently(task(k) for k in keys)).select(*COUNT_COLUMNS)


def warehouse_of(spark: SparkSession, warehouse: str) -> Warehouse:
    """The detail tables under ``warehouse``, typed like the cleansing output."""
    return Warehouse(spark, warehouse, {k: spec.schema for k, spec in SPECS.items()})


def member_detail_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The six member detail tables (ad, website and VIP partitioned by site only)."""
    return load_details(spark, source_dir, warehouse or fresh_dir(spark, "warehouse"), MEMBER_LOGS)


def quiz_detail_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The seventeen quiz detail tables."""
    return load_details(spark, source_dir, warehouse or fresh_dir(spark, "warehouse"), QUIZ_LOGS)


def sales_detail_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The three sales detail tables."""
    return load_details(spark, source_dir, warehouse or fresh_dir(spark, "warehouse"), SALES_LOGS)


# ------------------------------------------------------------------ summaries

def _iso(day: str) -> str:
    return f"{day[:4]}-{day[4:6]}-{day[6:8]}"


def _closed_rows(history: DataFrame) -> DataFrame:
    """The rows of a history that have ended, with the day they did."""
    return history.where(F.col("end_time") != F.lit(M.OPEN_END)).withColumn("closed_day", F.regexp_replace("end_time", "-", ""))


class PaymentHistoryTable:
    """The payment history as stored: closed rows, partitioned by the day they were closed and
    never rewritten afterwards, plus the open rows, one version per day.

    Advancing a day reads only the previous day's open rows and writes only that day's closures
    and the new open rows, so the daily cost follows the open rows and the day's payments, not
    the length of the history. The history as of a day is its closed rows up to that day plus
    that day's open rows.

    An earlier day may be run late or again. What it changes is passed on to the later rows of the
    members concerned: their running totals grow or shrink by the difference, and the row that spans
    the day is cut there. Partitions without such a row stay as they are.
    """

    KEYS = ["uid", "dn", "start_time"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.open = VersionedTable(spark, f"{self.root}/open", self.KEYS, keep_versions=None)
        self.closed_path = f"{self.root}/closed"

    def advance(self, pays: DataFrame, vips: DataFrame, day: str) -> None:
        """Make the history as of ``day``: merge into the previous day's open rows, or rebuild. When
        later days are stored, correct those too."""
        later = [version for version in self.open.versions() if version > int(day)]
        if later:
            self._pass_on(M.member_daily_payment(pays, vips, day), day, later)
            return
        previous = int((date(int(day[:4]), int(day[4:6]), int(day[6:8])) - timedelta(days=1)).strftime("%Y%m%d"))
        if previous in self.open.versions():
            base = self.spark.read.parquet(self.open.path(previous))
            history = M.merge_day(base, M.member_daily_payment(pays, vips, day), day)
        else:
            history = M.payment_history(pays, vips, day)
        history = history.select(*M.HISTORY_COLUMNS).persist()
        try:
            overwrite_partitions(_closed_rows(history), self.closed_path, ("closed_day",))
            self.open.replace(history.where(F.col("end_time") == F.lit(M.OPEN_END)), int(day))
        finally:
            history.unpersist()

    def _pass_on(self, daily: DataFrame, day: str, later: list[int]) -> None:
        """Replace what the table holds of ``day`` by ``daily`` and correct the days ``later``."""
        iso = _iso(day)
        closed, latest = self._closed(), self._open(later[-1])
        rows = closed.where(F.col("closed_day") >= F.lit(day)).select(*M.HISTORY_COLUMNS).unionByName(latest)
        changed = daily.select("uid", "dn").union(rows.where(F.col("start_time") == F.lit(iso)).select("uid", "dn")).distinct()
        changed = self._scratch(changed.toDF("_uid", "_dn"))
        same = F.col("uid").eqNullSafe(F.col("_uid")) & F.col("dn").eqNullSafe(F.col("_dn"))
        before = self._scratch(rows.join(changed, same, "left_semi"))
        after = self._scratch(M.rerun_day(before, daily, day))

        now_closed = _closed_rows(after)
        days = {d for (d,) in _closed_rows(before).union(now_closed).select("closed_day").distinct().collect()}
        kept = closed.where(F.col("closed_day").isin(days)).join(changed, same, "left_anti")
        parts = self._scratch(kept.unionByName(now_closed))
        overwrite_partitions(parts, self.closed_path, ("closed_day",))
        for empty in days - {d for (d,) in parts.select("closed_day").distinct().collect()}:
            parts.limit(0).drop("closed_day").write.mode("overwrite").parquet(f"{self.closed_path}/closed_day={empty}")

        earlier = [version for version in self.open.versions() if version <= int(day)]
        for version in [int(day), *later]:
            source = version if version in later else earlier[-1] if earlier else None
            at = F.lit(_iso(str(version)))
            opened = after.where((F.col("start_time") <= at) & (F.col("end_time") > at)).withColumn("end_time", F.lit(M.OPEN_END))
            if source is not None:
                opened = self._open(source).join(changed, same, "left_anti").unionByName(opened)
            self.open.replace(self._scratch(opened), version)

    def _scratch(self, df: DataFrame) -> DataFrame:
        """``df`` written aside, so that it outlives the files it is made from."""
        path = fresh_dir(self.spark, "history")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _open(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.open.path(version)).select(*M.HISTORY_COLUMNS)

    def _closed(self) -> DataFrame:
        schema = HISTORY_SCHEMA + ", closed_day string"
        if not self._exists(self.closed_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.closed_path)

    def read(self, day: str) -> DataFrame:
        """The history as of ``day``."""
        opened, closed = self._open(int(day)), self._closed()
        return closed.where(F.col("closed_day") <= F.lit(day)).select(*M.HISTORY_COLUMNS).unionByName(opened)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


HISTORY_SCHEMA = "uid int, paymoney decimal(18,4), vip_level string, start_time string, end_time string, dn string"


def update_history(spark: SparkSession, inputs, warehouse: str, day: str) -> DataFrame:
    """Advance the payment history to ``day`` and return it as of ``day``. Rerunning a day gives the
    same table, and an earlier day corrects all later ones."""
    table = PaymentHistoryTable(spark, f"{warehouse}/{HISTORY_TABLE}")
    table.advance(inputs.clean("clean_member_payment"), inputs.clean("clean_vip_level"), day)
    return table.read(day)


def member_summary(spark: SparkSession, inputs, warehouse: str, day: str) -> DataFrame:
    profile = M.member_profile(
        inputs.clean("clean_member"), inputs.clean("clean_registration"), inputs.clean("clean_ad"),
        inputs.clean("clean_website"), inputs.clean("clean_member_payment"), inputs.clean("clean_vip_level"), day,
    )
    member_counts, history = run_concurrently([
        lambda: _only(_write_and_count(spark, profile, f"{warehouse}/{MEMBER_TABLE}", MEMBER_TABLE, few=True), day),
        lambda: update_history(spark, inputs, warehouse, day),
    ])
    history_counts = history.groupBy("dn").agg(F.count(F.lit(1)).alias("num_rows")).select(
        F.lit(HISTORY_TABLE).alias("table_name"), F.lit(None).cast("string").alias("dt"), "dn", "num_rows"
    )
    return _by_dn(member_counts.unionByName(history_counts))


def member_summary_load(spark: SparkSession, source_dir: str, day: str | None = None,
                        warehouse: str | None = None) -> DataFrame:
    """Member wide table of ``day`` and the payment history as of ``day``."""
    src = Sources(spark, source_dir)
    return member_summary(spark, src, warehouse or fresh_dir(spark, "warehouse"),
                          day or latest_day(src.clean("clean_member")))


def quiz_summary(spark: SparkSession, inputs, warehouse: str, day: str) -> DataFrame:
    q = QuizInputs(spark, "", inputs)
    detail = q.answer_detail(day)
    dims = q.dims(day)
    def task(name, df):
        table = QUIZ_SUMMARY_TABLES[name]
        return lambda: _only(_write_and_count(spark, df, f"{warehouse}/{table}", table, few=True), day)

    frames = run_concurrently(task(n, df) for n, df in list(dims.items()) + [("answer_detail", detail)])
    return _by_dn(_union(frames))


def quiz_summary_load(spark: SparkSession, source_dir: str, day: str | None = None,
                      warehouse: str | None = None) -> DataFrame:
    """The five quiz dimension wide tables and the answer detail of ``day``."""
    src = Sources(spark, source_dir)
    return quiz_summary(spark, src, warehouse or fresh_dir(spark, "warehouse"),
                        day or latest_day(src.clean("clean_answer")))


def sales_detail_by(strategy: str, courses: DataFrame, carts: DataFrame, pays: DataFrame, day: str) -> DataFrame:
    if strategy == "plain":
        return S.sales_detail(courses, carts, pays, day)
    if strategy == "salted":
        return S.sales_detail_salted(courses, carts, pays, day)
    if strategy == "broadcast":
        return S.sales_detail_broadcast(courses, carts, pays, day)
    if strategy == "bucketed":
        return S.sales_detail_bucketed(courses, carts, pays, day)
    raise ValueError(f"unknown strategy {strategy!r}; choose one of {STRATEGIES}")


def sales_summary(spark: SparkSession, inputs, warehouse: str, day: str, strategy: str = "broadcast") -> DataFrame:
    courses = inputs.clean("clean_sale_course")
    carts, pays = inputs.clean("clean_cart"), inputs.clean("clean_course_payment")
    if strategy == "bucketed":
        for key, table in BUCKETED_TABLES.items():
            write_bucketed(inputs.clean(key), table, f"{warehouse}/{table}", 10, "orderid")
        session = spark.newSession()  # the join setting stays out of the caller's session
        use_co_partitioned_bucket_joins(session)
        carts, pays = session.table(BUCKETED_TABLES["clean_cart"]), session.table(BUCKETED_TABLES["clean_course_payment"])
    detail = sales_detail_by(strategy, courses, carts, pays, day)
    path = f"{warehouse}/{SALES_SUMMARY_TABLE}"
    return _by_dn(_only(_write_and_count(spark, detail, path, SALES_SUMMARY_TABLE, few=True), day))


def sales_summary_load(spark: SparkSession, source_dir: str, day: str | None = None, strategy: str = "broadcast",
                       warehouse: str | None = None) -> DataFrame:
    """The sales wide table of ``day``, built with the chosen join strategy (default: the
    catalogue broadcast after a size check, salted when it is too large)."""
    src = Sources(spark, source_dir)
    return sales_summary(spark, src, warehouse or fresh_dir(spark, "warehouse"),
                         day or latest_day(src.clean("clean_cart")), strategy)


# ------------------------------------------------------------------ reports

def member_reports(spark: SparkSession, warehouse: str, profile_schema, day: str) -> DataFrame:
    """The seven member reports of ``day`` from the written member wide table."""
    profile = read_table(spark, f"{warehouse}/{MEMBER_TABLE}", profile_schema).where(F.col("dt") == F.lit(day))

    def task(name, table):
        df = M.top_paying_members(profile) if name == "top_paying_members" else M.member_count(
            profile, M.COUNT_DIMENSIONS[name])
        return lambda: _only(_write_and_count(spark, df, f"{warehouse}/{table}", table), day)

    return _by_dn(_union(run_concurrently(task(n, t) for n, t in MEMBER_REPORT_TABLES.items())))


def member_report_load(spark: SparkSession, source_dir: str, day: str | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Member summary of ``day`` followed by its seven reports."""
    src = Sources(spark, source_dir)
    wh = warehouse or fresh_dir(spark, "warehouse")
    day = day or latest_day(src.clean("clean_member"))
    member_summary(spark, src, wh, day)
    return member_reports(spark, wh, _profile_schema(src), day)


def _profile_schema(inputs):
    return M.member_profile(
        inputs.clean("clean_member"), inputs.clean("clean_registration"), inputs.clean("clean_ad"),
        inputs.clean("clean_website"), inputs.clean("clean_member_payment"), inputs.clean("clean_vip_level"), "x",
    ).schema


def quiz_reports(spark: SparkSession, warehouse: str, inputs, day: str) -> DataFrame:
    """The seven exam reports of ``day``.

    Six read the written answer detail of the day and overwrite its partitions; what they need of its
    scores comes from one histogram, stored first. The top-scorer report
    ranks the answers of every day in the input, whichever days were loaded before, so its table is
    replaced whole.
    """
    q = QuizInputs(spark, "", inputs)
    stored = read_table(spark, f"{warehouse}/{QUIZ_SUMMARY_TABLES['answer_detail']}", q.detail_schema())
    detail = stored.where(F.col("dt") == F.lit(day))
    path = fresh_dir(spark, "score-histogram")
    Q.score_histogram(detail).write.parquet(path)
    histogram = spark.read.parquet(path)

    def report(name):
        if name == "paper_bottom_scorers":
            return Q.paper_bottom_scorers(detail, histogram=histogram)
        return getattr(Q, name)(histogram if name in HISTOGRAM_REPORTS else detail)

    def task(name, table):
        path = f"{warehouse}/{table}"
        if name == "paper_top_scorers":
            def replace_whole():
                df = q.scorers(Q.paper_top_scorers, None)
                df.write.mode("overwrite").partitionBy("dt", "dn").parquet(path)
                return partition_counts(spark, path, df.schema, table)
            return replace_whole
        df = report(name)
        return lambda: _only(_write_and_count(spark, df, path, table), day)

    return _by_dn(_union(run_concurrently(task(n, t) for n, t in QUIZ_REPORT_TABLES.items())))


def quiz_report_load(spark: SparkSession, source_dir: str, day: str | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Quiz summary of ``day`` followed by its seven exam reports."""
    src = Sources(spark, source_dir)
    wh = warehouse or fresh_dir(spark, "warehouse")
    day = day or latest_day(src.clean("clean_answer"))
    quiz_summary(spark, src, wh, day)
    return quiz_reports(spark, wh, src, day)


# ------------------------------------------------------------------ the whole day

def daily_warehouse_run(spark: SparkSession, source_dir: str, day: str | None = None,
                        warehouse: str | None = None, strategy: str = "broadcast") -> DataFrame:
    """One warehouse day end to end, in dependency order: details, summaries, reports.

    Summaries read the detail tables just written (partition-pruned to the day); reports read
    the summaries. Any failing step raises and fails the run. Returns rows written per table
    and site (for the payment history, its whole content per site).
    """
    wh = warehouse or fresh_dir(spark, "warehouse")
    src = Sources(spark, source_dir)
    day = day or latest_day(src.clean("clean_member"))
    details = run_concurrently(
        (lambda keys=keys: load_details(spark, source_dir, wh, keys)) for keys in (MEMBER_LOGS, QUIZ_LOGS, SALES_LOGS)
    )
    stored = warehouse_of(spark, wh)
    summaries = run_concurrently([
        lambda: member_summary(spark, stored, wh, day),
        lambda: quiz_summary(spark, stored, wh, day),
        lambda: sales_summary(spark, stored, wh, day, strategy),
    ])
    profile_schema = _profile_schema(stored)
    reports = run_concurrently([
        lambda: member_reports(spark, wh, profile_schema, day),
        lambda: quiz_reports(spark, wh, stored, day),
    ])
    parts = [_by_dn(d) for d in details] + summaries + reports
    return _by_dn(_union(parts))


# ------------------------------------------------------------------ partition maintenance

ANSWER_SPEC = SPECS["clean_answer"]


def _answers_table(spark: SparkSession, source_dir: str, warehouse: str) -> tuple[DataFrame, str]:
    answers = Sources(spark, source_dir).clean("clean_answer")
    path = f"{warehouse}/{ANSWER_SPEC.table}"
    overwrite_partitions(answers, path)
    return answers, path


def day_partition_read(spark: SparkSession, source_dir: str, day: str | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Write the answer detail table, then read one day of it with a few columns."""
    answers, path = _answers_table(spark, source_dir, warehouse or fresh_dir(spark, "warehouse"))
    day = day or latest_day(answers)
    cols = ["userid", "paperviewid", "questionid", "score", "question_answer", "dt", "dn"]
    return read_day(spark, path, answers.schema, day, cols)


def partition_overwrite_rerun(spark: SparkSession, source_dir: str, day: str | None = None,
                              warehouse: str | None = None) -> DataFrame:
    """Write every day, rerun ``day`` in overwrite mode, and read the whole table back."""
    answers, path = _answers_table(spark, source_dir, warehouse or fresh_dir(spark, "warehouse"))
    day = day or latest_day(answers)
    overwrite_partitions(answers.where(F.col("dt") == F.lit(day)), path)
    return read_table(spark, path, answers.schema).select(*answers.columns)


def partition_append(spark: SparkSession, source_dir: str, day: str | None = None,
                     warehouse: str | None = None, max_files: int = 4) -> DataFrame:
    """Write every day, append ``day`` again in at most ``max_files`` files per partition, read back."""
    from learnlytics.sources.tables import append_partitions

    answers, path = _answers_table(spark, source_dir, warehouse or fresh_dir(spark, "warehouse"))
    day = day or latest_day(answers)
    append_partitions(answers.where(F.col("dt") == F.lit(day)), path, max_files=max_files)
    return read_table(spark, path, answers.schema).select(*answers.columns)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)



def _detail_counts_sql(keys: tuple[str, ...]) -> str:
    parts = []
    for key in keys:
        spec = SPECS[key]
        dt = "dt" if "dt" in spec.partitions else "CAST(NULL AS VARCHAR)"
        parts.append(f"SELECT '{spec.table}' AS table_name, {dt} AS dt, dn, count(*) AS num_rows "
                     f"FROM ({_sql.cleaned(key)}) GROUP BY ALL")
    return "\nUNION ALL\n".join(parts)


MEMBER_DETAIL_LOAD_SQL = _detail_counts_sql(MEMBER_LOGS)
QUIZ_DETAIL_LOAD_SQL = _detail_counts_sql(QUIZ_LOGS)
SALES_DETAIL_LOAD_SQL = _detail_counts_sql(SALES_LOGS)


def _per_dn(table: str, sql: str) -> str:
    return f"SELECT '{table}' AS table_name, dn, count(*) AS num_rows FROM ({sql}) GROUP BY dn"


MEMBER_SUMMARY_LOAD_SQL = "\nUNION ALL\n".join([
    _per_dn(MEMBER_TABLE, _members.MEMBER_PROFILE_SQL),
    _per_dn(HISTORY_TABLE, _members.MEMBER_PAYMENT_HISTORY_SQL),
])
QUIZ_SUMMARY_LOAD_SQL = "\nUNION ALL\n".join([
    _per_dn(QUIZ_SUMMARY_TABLES["chapter"], _quizzes.DIM_CHAPTER_SQL),
    _per_dn(QUIZ_SUMMARY_TABLES["course"], _quizzes.DIM_COURSE_SQL),
    _per_dn(QUIZ_SUMMARY_TABLES["major"], _quizzes.DIM_MAJOR_SQL),
    _per_dn(QUIZ_SUMMARY_TABLES["paper"], _quizzes.DIM_PAPER_SQL),
    _per_dn(QUIZ_SUMMARY_TABLES["question"], _quizzes.DIM_QUESTION_SQL),
    _per_dn(QUIZ_SUMMARY_TABLES["answer_detail"], f"{_quizzes._DAY} SELECT * FROM detail"),
])
SALES_SUMMARY_LOAD_SQL = _per_dn(SALES_SUMMARY_TABLE, _sales.SALES_DETAIL_SQL)
MEMBER_REPORT_LOAD_SQL = "\nUNION ALL\n".join([
    _per_dn(MEMBER_REPORT_TABLES["members_by_reg_url"], _members.MEMBERS_BY_REG_URL_SQL),
    _per_dn(MEMBER_REPORT_TABLES["members_by_site"], _members.MEMBERS_BY_SITE_SQL),
    _per_dn(MEMBER_REPORT_TABLES["members_by_reg_source"], _members.MEMBERS_BY_REG_SOURCE_SQL),
    _per_dn(MEMBER_REPORT_TABLES["members_by_ad"], _members.MEMBERS_BY_AD_SQL),
    _per_dn(MEMBER_REPORT_TABLES["members_by_level"], _members.MEMBERS_BY_LEVEL_SQL),
    _per_dn(MEMBER_REPORT_TABLES["members_by_vip_level"], _members.MEMBERS_BY_VIP_LEVEL_SQL),
    _per_dn(MEMBER_REPORT_TABLES["top_paying_members"], _members.TOP_PAYING_MEMBERS_SQL),
])
QUIZ_REPORT_LOAD_SQL = "\nUNION ALL\n".join([
    _per_dn(QUIZ_REPORT_TABLES["paper_averages"], _quizzes.PAPER_AVERAGES_SQL),
    _per_dn(QUIZ_REPORT_TABLES["paper_score_range"], _quizzes.PAPER_SCORE_RANGE_SQL),
    _per_dn(QUIZ_REPORT_TABLES["paper_score_segments"], _quizzes.PAPER_SCORE_SEGMENTS_SQL),
    _per_dn(QUIZ_REPORT_TABLES["paper_pass_rate"], _quizzes.PAPER_PASS_RATE_SQL),
    _per_dn(QUIZ_REPORT_TABLES["question_error_rate"], _quizzes.QUESTION_ERROR_RATE_SQL),
    _per_dn(QUIZ_REPORT_TABLES["paper_top_scorers"], _quizzes.PAPER_TOP_SCORERS_SQL),
    _per_dn(QUIZ_REPORT_TABLES["paper_bottom_scorers"], _quizzes.PAPER_BOTTOM_SCORERS_SQL),
])
DAILY_WAREHOUSE_RUN_SQL = f"""
SELECT table_name, dn, sum(num_rows) AS num_rows FROM (
  SELECT table_name, dn, num_rows FROM ({MEMBER_DETAIL_LOAD_SQL})
  UNION ALL SELECT table_name, dn, num_rows FROM ({QUIZ_DETAIL_LOAD_SQL})
  UNION ALL SELECT table_name, dn, num_rows FROM ({SALES_DETAIL_LOAD_SQL})
  UNION ALL {MEMBER_SUMMARY_LOAD_SQL}
  UNION ALL {QUIZ_SUMMARY_LOAD_SQL}
  UNION ALL {SALES_SUMMARY_LOAD_SQL}
  UNION ALL {MEMBER_REPORT_LOAD_SQL}
  UNION ALL {QUIZ_REPORT_LOAD_SQL}
) GROUP BY table_name, dn"""

_ANSWERS = _sql.cleaned("clean_answer")
_LAST_ANSWER_DAY = f"(SELECT max(dt) FROM ({_ANSWERS}) WHERE regexp_full_match(dt, '[0-9]{{8}}'))"
DAY_PARTITION_READ_SQL = f"""
SELECT userid, paperviewid, questionid, score, question_answer, dt, dn FROM ({_ANSWERS}) WHERE dt = {_LAST_ANSWER_DAY}"""
PARTITION_OVERWRITE_RERUN_SQL = f"SELECT * FROM ({_ANSWERS})"
PARTITION_APPEND_SQL = f"""
SELECT * FROM ({_ANSWERS}) UNION ALL SELECT * FROM ({_ANSWERS}) WHERE dt = {_LAST_ANSWER_DAY}"""
