"""Quiz jobs over the raw quiz logs: dimension wide tables, answer detail and exam reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.functions.sizing import BROADCAST_MAX_BYTES, bounded
from learnlytics.operators import quizzes as Q
from learnlytics.plans import reference_sql as _sql
from learnlytics.plans.common import Sources, latest_day

class QuizInputs:
    """The cleansed quiz logs of a source folder, each parsed once, on first use."""

    def __init__(self, spark: SparkSession, source_dir: str, sources: Sources | None = None):
        self.sources = sources or Sources(spark, source_dir)

    def __getitem__(self, key: str) -> DataFrame:
        return self.sources.clean(f"clean_{key}")

    def dim(self, name: str, day: str | None) -> DataFrame:
        if name == "chapter":
            return Q.dim_chapter(self["chapter"], self["chapter_list"], self["point"], self["point_question"], day)
        if name == "course":
            return Q.dim_course(self["site_course"], self["course"], self["course_subject"], day)
        if name == "major":
            return Q.dim_major(self["major"], self["quiz_website"], self["business"], day)
        if name == "paper":
            return Q.dim_paper(self["paper_view"], self["center_paper"], self["center"], self["paper"], day)
        if name == "question":
            return Q.dim_question(self["question"], self["question_type"], day)
        raise KeyError(name)

    def dims(self, day: str | None) -> dict[str, DataFrame]:
        return {n: self.dim(n, day) for n in ("chapter", "course", "major", "paper", "question")}

    def answer_detail(self, day: str | None) -> DataFrame:
        d = self.dims(day)
        return Q.answer_detail(self["answer"], d["chapter"], d["course"], d["major"], d["paper"], d["question"], day,
                               max_dim_bytes=BROADCAST_MAX_BYTES)

    def detail_schema(self):
        """Schema of the answer detail (built without running anything)."""
        d = self.dims("x")
        return Q.answer_detail(self["answer"], d["chapter"], d["course"], d["major"], d["paper"], d["question"],
                               "x").schema

    def scorers(self, fn, day: str | None) -> DataFrame:
        """A scorer report. At most three ranked pairs exist per paper view, so they may be broadcast
        when the paper views may."""
        papers = self.dim("paper", day).select("paperviewid")
        return fn(self.answer_detail(day), broadcast_ranked=bounded(papers, BROADCAST_MAX_BYTES // 8))

    def default_day(self, day: str | None) -> str:
        return day or latest_day(self["answer"])


def dim_chapter(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Chapter wide dimension of ``day`` (default: the latest answer day)."""
    q = QuizInputs(spark, source_dir)
    return q.dim("chapter", q.default_day(day))


def dim_course(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Course wide dimension of ``day``."""
    q = QuizInputs(spark, source_dir)
    return q.dim("course", q.default_day(day))


def dim_major(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Major wide dimension of ``day``."""
    q = QuizInputs(spark, source_dir)
    return q.dim("major", q.default_day(day))


def dim_paper(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Paper wide dimension of ``day``."""
    q = QuizInputs(spark, source_dir)
    return q.dim("paper", q.default_day(day))


def dim_question(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Question wide dimension of ``day``."""
    q = QuizInputs(spark, source_dir)
    return q.dim("question", q.default_day(day))


def answer_detail(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Answers of ``day`` joined to the day's five dimension wide tables."""
    q = QuizInputs(spark, source_dir)
    return q.answer_detail(q.default_day(day))


def _report(spark: SparkSession, source_dir: str, day: str | None, fn) -> DataFrame:
    q = QuizInputs(spark, source_dir)
    return fn(q.answer_detail(q.default_day(day)))


def _score_report(spark: SparkSession, source_dir: str, day: str | None, fn) -> DataFrame:
    return _report(spark, source_dir, day, lambda detail: fn(Q.score_histogram(detail)))


def paper_averages(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Average score and time spent per paper view on ``day``."""
    return _score_report(spark, source_dir, day, Q.paper_averages)


def paper_score_range(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Highest and lowest score per paper view on ``day``."""
    return _score_report(spark, source_dir, day, Q.paper_score_range)


def paper_score_segments(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """User ids per paper view and score band on ``day``."""
    return _report(spark, source_dir, day, Q.paper_score_segments)


def paper_score_segment_rows(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Every answer row of ``day`` with its score band, for papers whose user lists outgrow a cell."""
    return _report(spark, source_dir, day, Q.paper_score_segment_rows)


def answer_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answers that never reach the exam reports, per day and site, by the dimension that lacks them."""
    q = QuizInputs(spark, source_dir)
    return Q.answer_loss_report(q["answer"], q.dims(None))


def paper_pass_rate(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Fail and pass counts and pass rate per paper view on ``day``."""
    return _score_report(spark, source_dir, day, Q.paper_pass_rate)


def question_error_rate(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Wrong and right counts and error rate per question on ``day``."""
    return _report(spark, source_dir, day, Q.question_error_rate)


def paper_bottom_scorers(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Rows with the three lowest scores of each paper view on ``day``."""
    q = QuizInputs(spark, source_dir)
    return q.scorers(Q.paper_bottom_scorers, q.default_day(day))


def paper_top_scorers(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Rows with the three highest scores of each paper view; all days unless ``day`` is given."""
    q = QuizInputs(spark, source_dir)
    return q.scorers(Q.paper_top_scorers, day)


def quiz_report_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pass-rate report of every day of the history, computed in one pass."""
    q = QuizInputs(spark, source_dir)
    return Q.paper_pass_rate(Q.score_histogram(q.answer_detail(None)))


def paper_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's best score on each paper view beside everyone else's, over all days."""
    return Q.paper_percentiles(Sources(spark, source_dir).clean("clean_answer"))


def exam_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many members work on exams at once at most, per site and day."""
    return Q.exam_peak_load(Sources(spark, source_dir).clean("clean_answer"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def _quiz_ctes(all_days: bool) -> str:
    logs = {
        "ch": "clean_chapter", "cl": "clean_chapter_list", "po": "clean_point", "pq": "clean_point_question",
        "sc": "clean_site_course", "co": "clean_course", "cs": "clean_course_subject", "qw": "clean_quiz_website",
        "mj": "clean_major", "bu": "clean_business", "pv": "clean_paper_view", "cp": "clean_center_paper",
        "pa": "clean_paper", "ce": "clean_center", "qu": "clean_question", "qt": "clean_question_type",
        "an": "clean_answer",
    }
    day = "" if all_days else (
        " WHERE dt = (SELECT max(dt) FROM (" + _sql.cleaned("clean_answer") + ") WHERE regexp_full_match(dt, '[0-9]{8}'))"
    )
    ctes = [f"{alias} AS (SELECT * FROM ({_sql.cleaned(key)}){day})" for alias, key in logs.items()]
    ctes += [
        """dim_chapter AS (
  SELECT ch.chapterid, ch.chapterlistid, ch.chaptername, ch.sequence, ch.showstatus, ch.status,
    ch.creator AS chapter_creator, ch.createtime AS chapter_createtime, ch.courseid AS chapter_courseid, ch.chapternum,
    cl.chapterallnum, ch.outchapterid, cl.chapterlistname, po.pointid, pq.questionid, pq.questype, po.pointname,
    po.pointyear, po.chapter, po.excisenum, po.pointlistid, po.pointdescribe, po.pointlevel, po.typelist,
    po.score AS point_score, po.thought, po.remid, po.pointnamelist, po.typelistids, po.pointlist, ch.dt, ch.dn
  FROM ch JOIN cl ON ch.chapterlistid = cl.chapterlistid AND ch.dt = cl.dt AND ch.dn = cl.dn
  JOIN po ON ch.chapterid = po.chapterid AND ch.dt = po.dt AND ch.dn = po.dn
  JOIN pq ON po.pointid = pq.pointid AND po.dt = pq.dt AND po.dn = pq.dn)""",
        """dim_course AS (
  SELECT sc.sitecourseid, sc.siteid, sc.courseid, sc.sitecoursename, sc.coursechapter, sc.sequence, sc.status,
    sc.creator AS sitecourse_creator, sc.createtime AS sitecourse_createtime, sc.helppaperstatus, sc.servertype,
    sc.boardid, sc.showstatus, co.majorid, co.coursename, co.isadvc, co.chapterlistid, co.pointlistid,
    cs.courseeduid, cs.edusubjectid, sc.dt, sc.dn
  FROM sc JOIN co ON sc.courseid = co.courseid AND sc.dt = co.dt AND sc.dn = co.dn
  JOIN cs ON sc.courseid = cs.courseid AND sc.dt = cs.dt AND sc.dn = cs.dn)""",
        """dim_major AS (
  SELECT mj.majorid, mj.businessid, mj.siteid, mj.majorname, mj.shortname, mj.status, mj.sequence,
    mj.creator AS major_creator, mj.createtime AS major_createtime, bu.businessname, qw.sitename, qw.domain,
    qw.multicastserver, qw.templateserver, qw.multicastgateway, qw.multicastport, mj.dt, mj.dn
  FROM mj JOIN qw ON mj.siteid = qw.siteid AND mj.dt = qw.dt AND mj.dn = qw.dn
  JOIN bu ON mj.businessid = bu.businessid AND mj.dt = bu.dt AND mj.dn = bu.dn)""",
        """dim_paper AS (
  SELECT pv.paperviewid, pv.paperid, pv.paperviewname, pv.paperparam, pv.openstatus, pv.explainurl, pv.iscontest,
    pv.contesttime, pv.conteststarttime, pv.contestendtime, pv.contesttimelimit, pv.dayiid, pv.status,
    pv.creator AS paper_view_creator, pv.createtime AS paper_view_createtime, pv.paperviewcatid, pv.modifystatus,
    pv.description, pv.paperuse, pv.paperdifficult, pv.testreport, pv.paperuseshow, cp.centerid, cp.sequence,
    ce.centername, ce.centeryear, ce.centertype, ce.provideuser, ce.centerviewtype, ce.stage, pa.papercatid,
    pa.courseid, pa.paperyear, pa.suitnum, pa.papername, pa.totalscore, pa.chapterid, pa.chapterlistid, pv.dt, pv.dn
  FROM pv LEFT JOIN cp ON pv.paperviewid = cp.paperviewid AND pv.dt = cp.dt AND pv.dn = cp.dn
  LEFT JOIN ce ON cp.centerid = ce.centerid AND pv.dt = ce.dt AND pv.dn = ce.dn
  JOIN pa ON pv.paperid = pa.paperid AND pv.dt = pa.dt AND pv.dn = pa.dn)""",
        """dim_question AS (
  SELECT qu.*  EXCLUDE (dt, dn), qt.viewtypename, qt.description, qt.papertypename, qt.remark, qt.splitscoretype,
    qu.dt, qu.dn
  FROM qu JOIN qt ON qu.questypeid = qt.questypeid AND qu.dt = qt.dt AND qu.dn = qt.dn)""",
        """detail AS (
  SELECT an.userid, an.paperviewid, an.questionid, an.score, an.spendtime, an.question_answer AS user_question_answer,
    c.chaptername, c.pointname, s.sitecoursename, s.coursename, m.majorname, m.shortname, p.paperviewname,
    p.papername, an.dt, an.dn
  FROM an JOIN dim_course s ON an.sitecourseid = s.sitecourseid AND an.dt = s.dt AND an.dn = s.dn
  JOIN dim_chapter c ON an.chapterid = c.chapterid AND an.dt = c.dt AND an.dn = c.dn
  JOIN dim_major m ON an.majorid = m.majorid AND an.dt = m.dt AND an.dn = m.dn
  JOIN dim_paper p ON an.paperviewid = p.paperviewid AND an.dt = p.dt AND an.dn = p.dn
  JOIN dim_question q ON an.questionid = q.questionid AND an.dt = q.dt AND an.dn = q.dn)""",
    ]
    return "WITH " + ",\n".join(ctes)


_DAY = _quiz_ctes(False)
_ALL = _quiz_ctes(True)

DIM_CHAPTER_SQL = f"{_DAY} SELECT * FROM dim_chapter"
DIM_COURSE_SQL = f"{_DAY} SELECT * FROM dim_course"
DIM_MAJOR_SQL = f"{_DAY} SELECT * FROM dim_major"
DIM_PAPER_SQL = f"{_DAY} SELECT * FROM dim_paper"
DIM_QUESTION_SQL = f"{_DAY} SELECT * FROM dim_question"

PAPER_AVERAGES_SQL = f"""{_DAY},
agg AS (SELECT paperviewid, paperviewname, dt, dn, sum(CAST(score * 10 AS BIGINT)) AS s, count(score) AS n,
  sum(CAST(spendtime AS BIGINT)) AS t, count(spendtime) AS m FROM detail GROUP BY paperviewid, paperviewname, dt, dn)
SELECT paperviewid, paperviewname,
  TRY_CAST(CASE WHEN n = 0 THEN NULL WHEN s >= 0 THEN (2 * s + n) // (2 * n) ELSE -((2 * (-s) + n) // (2 * n)) END / 10
    AS DECIMAL(4,1)) AS score,
  TRY_CAST(CASE WHEN m = 0 THEN NULL WHEN t >= 0 THEN (200 * t + m) // (2 * m) ELSE -((200 * (-t) + m) // (2 * m)) END / 100
    AS DECIMAL(10,2)) AS spendtime,
  dt, dn
FROM agg"""

PAPER_SCORE_RANGE_SQL = f"""{_DAY}
SELECT paperviewid, paperviewname, TRY_CAST(max(score) AS DECIMAL(4,1)) AS maxscore,
  TRY_CAST(min(score) AS DECIMAL(4,1)) AS minscore, dt, dn
FROM detail GROUP BY paperviewid, paperviewname, dt, dn"""

PAPER_SCORE_SEGMENTS_SQL = f"""{_DAY},
b AS (SELECT *, CASE WHEN score >= 0 AND score <= 20 THEN '0-20' WHEN score > 20 AND score <= 40 THEN '20-40'
  WHEN score > 40 AND score <= 60 THEN '40-60' WHEN score > 60 AND score <= 80 THEN '60-80'
  WHEN score > 80 AND score <= 100 THEN '80-100' END AS score_segment FROM detail)
SELECT paperviewid, paperviewname, score_segment,
  array_to_string(list_sort(coalesce(list(userid) FILTER (WHERE userid IS NOT NULL), [])), ',') AS userids, dt, dn
FROM b GROUP BY paperviewid, paperviewname, score_segment, dt, dn"""


def _pass_rate_sql(ctes: str) -> str:
    return f"""{ctes},
c AS (SELECT paperviewid, paperviewname, dt, dn, count(*) FILTER (WHERE score >= 0 AND score <= 60) AS countdetail,
  count(*) FILTER (WHERE score > 60) AS passcount FROM detail GROUP BY paperviewid, paperviewname, dt, dn)
SELECT paperviewid, paperviewname, countdetail, passcount,
  CAST(((200 * passcount + (passcount + countdetail)) // (2 * (passcount + countdetail))) / 100 AS DECIMAL(4,2)) AS rate,
  dt, dn
FROM c WHERE countdetail > 0 AND passcount > 0"""


PAPER_PASS_RATE_SQL = _pass_rate_sql(_DAY)
QUIZ_REPORT_BACKFILL_SQL = _pass_rate_sql(_ALL)

QUESTION_ERROR_RATE_SQL = f"""{_DAY},
c AS (SELECT questionid, dt, dn, count(*) FILTER (WHERE user_question_answer = 0) AS errcount,
  count(*) FILTER (WHERE user_question_answer = 1) AS rightcount FROM detail GROUP BY questionid, dt, dn)
SELECT questionid, errcount, rightcount,
  CAST(((200 * errcount + (errcount + rightcount)) // (2 * (errcount + rightcount))) / 100 AS DECIMAL(4,2)) AS rate, dt, dn
FROM c WHERE errcount > 0 AND rightcount > 0"""


def _scorers_sql(ctes: str, order: str) -> str:
    return f"""{ctes},
r AS (SELECT *, dense_rank() OVER (PARTITION BY paperviewid ORDER BY score {order}) AS rk FROM detail)
SELECT userid, paperviewid, paperviewname, chaptername, pointname, sitecoursename, coursename, majorname, shortname,
  papername, score, CAST(rk AS INTEGER) AS rk, dt, dn
FROM r WHERE rk <= 3"""


PAPER_TOP_SCORERS_SQL = _scorers_sql(_ALL, "DESC NULLS LAST")
PAPER_BOTTOM_SCORERS_SQL = _scorers_sql(_DAY, "ASC NULLS FIRST")

ANSWER_DETAIL_SQL = f"""{_DAY}
SELECT an.userid, s.courseid, an.questionid, an.useranswer, an.istrue, an.lasttime, an.opertype, p.paperid,
  an.spendtime, an.chapterid, c.chaptername, c.chapternum, c.chapterallnum, c.outchapterid, c.chapterlistname,
  c.pointid, c.questype, c.pointyear, c.chapter, c.pointname, c.excisenum, c.pointdescribe, c.pointlevel, c.typelist,
  c.point_score, c.thought, c.remid, c.pointnamelist, c.typelistids, c.pointlist, an.sitecourseid, s.siteid,
  s.sitecoursename, s.coursechapter, s.sequence AS course_sequence, s.status AS course_status,
  s.sitecourse_creator AS course_creator, s.sitecourse_createtime AS course_createtime, s.servertype,
  s.helppaperstatus, s.boardid, s.showstatus, an.majorid, s.coursename, s.isadvc, c.chapterlistid, c.pointlistid,
  s.courseeduid, s.edusubjectid, m.businessid, m.majorname, m.shortname, m.status AS major_status,
  m.sequence AS major_sequence, m.major_creator, m.major_createtime, m.businessname, m.sitename, m.domain,
  m.multicastserver, m.templateserver, m.multicastgateway, m.multicastport, an.paperviewid, p.paperviewname,
  p.paperparam, p.openstatus, p.explainurl, p.iscontest, p.contesttime, p.conteststarttime, p.contestendtime,
  p.contesttimelimit, p.dayiid, p.status AS paper_status, p.paper_view_creator, p.paper_view_createtime,
  p.paperviewcatid, p.modifystatus, p.description, p.paperuse, p.testreport, p.centerid,
  p.sequence AS paper_sequence, p.centername, p.centeryear, p.centertype, p.provideuser, p.centerviewtype,
  p.stage AS paper_stage, p.papercatid, p.paperyear, p.suitnum, p.papername, p.totalscore,
  q.parentid AS question_parentid, q.questypeid, q.quesviewtype, q.content AS question_content,
  q.answer AS question_answer, q.analysis AS question_analysis, q.limitminute AS question_limitminute, an.score,
  q.splitscore, q.lecture, q.creator AS question_creator, q.createtime AS question_createtime,
  q.modifystatus AS question_modifystatus, q.attanswer AS question_attanswer, q.questag AS question_questag,
  q.vanalysisaddr AS question_vanalysisaddr, q.difficulty AS question_difficulty, q.quesskill, q.vdeoaddr,
  q.description AS question_description, q.splitscoretype AS question_splitscoretype,
  an.question_answer AS user_question_answer, an.dt, an.dn
FROM an JOIN dim_course s ON an.sitecourseid = s.sitecourseid AND an.dt = s.dt AND an.dn = s.dn
JOIN dim_chapter c ON an.chapterid = c.chapterid AND an.dt = c.dt AND an.dn = c.dn
JOIN dim_major m ON an.majorid = m.majorid AND an.dt = m.dt AND an.dn = m.dn
JOIN dim_paper p ON an.paperviewid = p.paperviewid AND an.dt = p.dt AND an.dn = p.dn
JOIN dim_question q ON an.questionid = q.questionid AND an.dt = q.dt AND an.dn = q.dn"""

PAPER_PERCENTILES_SQL = f"""
WITH best AS (
  SELECT dn, paperviewid, userid, max(score) AS best_score FROM ({_sql.cleaned("clean_answer")})
  WHERE dn IS NOT NULL AND paperviewid IS NOT NULL AND userid IS NOT NULL AND score IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY dn, paperviewid) AS members,
  rank() OVER (PARTITION BY dn, paperviewid ORDER BY best_score DESC) AS position,
  CASE WHEN count(*) OVER (PARTITION BY dn, paperviewid) > 1
    THEN 100 * percent_rank() OVER (PARTITION BY dn, paperviewid ORDER BY best_score) END AS percentile
FROM best"""
# Counts the members at work at every moment when one begins, straight from the definition.
EXAM_PEAK_LOAD_SQL = f"""
WITH work AS (
  SELECT DISTINCT dn, userid, moment - to_seconds(spendtime) AS since, moment AS until
  FROM (SELECT *, CASE WHEN regexp_full_match(lasttime, '[0-9]{{4}}(-[0-9]{{2}}){{2}} [0-9]{{2}}(:[0-9]{{2}}){{2}}')
          THEN try_strptime(lasttime, '%Y-%m-%d %H:%M:%S') END AS moment FROM ({_sql.cleaned("clean_answer")}))
  WHERE dn IS NOT NULL AND userid IS NOT NULL AND moment IS NOT NULL AND spendtime > 0),
moments AS (
  SELECT dn, since AS moment FROM work
  UNION SELECT dn, unnest(range(date_trunc('day', since) + INTERVAL 1 DAY, until, INTERVAL 1 DAY)) FROM work),
counts AS (
  SELECT m.dn, m.moment, count(DISTINCT userid) AS n FROM moments m
  JOIN work w ON w.dn = m.dn AND w.since <= m.moment AND m.moment < w.until GROUP BY ALL)
SELECT dn, CAST(moment AS DATE) AS day, max(n) AS peak_members, arg_min(moment, (-n, moment)) AS peak_time
FROM counts GROUP BY ALL"""
