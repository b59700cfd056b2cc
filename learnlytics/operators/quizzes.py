"""Quiz summaries and exam reports.

The five dimension wide tables join the cleansed quiz logs of one day (``dt``) within a site
(``dn``); the answer detail joins each answer to them. Every join also matches ``dt``, so
passing ``day=None`` builds every day at once with each answer seeing its own day's
dimensions. Repeated input rows multiply, as do the chapter's point-question pairs: an answer
appears once per such pair, and the reports count those rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.json_rules import as_timestamp
from learnlytics.functions.numbers import half_up_ratio, tenths
from learnlytics.functions.sizing import bounded, broadcast_if_bounded


def _day(df: DataFrame, day: str | None) -> DataFrame:
    return df if day is None else df.where(F.col("dt") == F.lit(day))


def _pick(df: DataFrame, spec: str) -> DataFrame:
    """Select by a compact spec: ``name`` or ``source>target`` (one projection, built in SQL)."""
    exprs = []
    for token in spec.split():
        src, _, dst = token.partition(">")
        exprs.append(f"`{src}` AS `{dst or src}`")
    return df.selectExpr(*exprs)


DIM_CHAPTER_COLUMNS = (
    "chapterid chapterlistid chaptername sequence showstatus status chapter_creator chapter_createtime "
    "chapter_courseid chapternum chapterallnum outchapterid chapterlistname pointid questionid questype pointname "
    "pointyear chapter excisenum pointlistid pointdescribe pointlevel typelist point_score thought remid "
    "pointnamelist typelistids pointlist dt dn"
).split()


def dim_chapter(chapter: DataFrame, chapter_list: DataFrame, point: DataFrame, point_question: DataFrame,
                day: str | None) -> DataFrame:
    """Chapter x chapter list x knowledge point x point-question, inner joins within day and site."""
    c = _pick(_day(chapter, day),
              "chapterid chapterlistid chaptername sequence showstatus status creator>chapter_creator "
              "createtime>chapter_createtime courseid>chapter_courseid chapternum outchapterid dt dn")
    cl = _pick(_day(chapter_list, day), "chapterlistid chapterallnum chapterlistname dt dn")
    p = _pick(_day(point, day),
              "pointid chapterid pointname pointyear chapter excisenum pointlistid pointdescribe pointlevel "
              "typelist score>point_score thought remid pointnamelist typelistids pointlist dt dn")
    pq = _pick(_day(point_question, day), "pointid questionid questype dt dn")
    return (
        c.join(cl, ["chapterlistid", "dt", "dn"])
        .join(p, ["chapterid", "dt", "dn"])
        .join(pq, ["pointid", "dt", "dn"])
        .select(*DIM_CHAPTER_COLUMNS)
    )


DIM_COURSE_COLUMNS = (
    "sitecourseid siteid courseid sitecoursename coursechapter sequence status sitecourse_creator "
    "sitecourse_createtime helppaperstatus servertype boardid showstatus majorid coursename isadvc chapterlistid "
    "pointlistid courseeduid edusubjectid dt dn"
).split()


def dim_course(site_course: DataFrame, course: DataFrame, course_subject: DataFrame, day: str | None) -> DataFrame:
    """Site course x course x course subject on ``courseid``, within day and site."""
    sc = _pick(_day(site_course, day),
               "sitecourseid siteid courseid sitecoursename coursechapter sequence status creator>sitecourse_creator "
               "createtime>sitecourse_createtime helppaperstatus servertype boardid showstatus dt dn")
    co = _pick(_day(course, day), "courseid majorid coursename isadvc chapterlistid pointlistid dt dn")
    cs = _pick(_day(course_subject, day), "courseid courseeduid edusubjectid dt dn")
    return sc.join(co, ["courseid", "dt", "dn"]).join(cs, ["courseid", "dt", "dn"]).select(*DIM_COURSE_COLUMNS)


DIM_MAJOR_COLUMNS = (
    "majorid businessid siteid majorname shortname status sequence major_creator major_createtime businessname "
    "sitename domain multicastserver templateserver multicastgateway multicastport dt dn"
).split()


def dim_major(major: DataFrame, website: DataFrame, business: DataFrame, day: str | None) -> DataFrame:
    """Major x quiz website (``siteid``) x business line (``businessid``), within day and site."""
    m = _pick(_day(major, day),
              "majorid businessid siteid majorname shortname status sequence creator>major_creator "
              "createtime>major_createtime dt dn")
    w = _pick(_day(website, day),
              "siteid sitename domain multicastserver templateserver multicastgateway multicastport dt dn")
    b = _pick(_day(business, day), "businessid businessname dt dn")
    return m.join(w, ["siteid", "dt", "dn"]).join(b, ["businessid", "dt", "dn"]).select(*DIM_MAJOR_COLUMNS)


DIM_PAPER_COLUMNS = (
    "paperviewid paperid paperviewname paperparam openstatus explainurl iscontest contesttime conteststarttime "
    "contestendtime contesttimelimit dayiid status paper_view_creator paper_view_createtime paperviewcatid "
    "modifystatus description paperuse paperdifficult testreport paperuseshow centerid sequence centername "
    "centeryear centertype provideuser centerviewtype stage papercatid courseid paperyear suitnum papername "
    "totalscore chapterid chapterlistid dt dn"
).split()


def dim_paper(paper_view: DataFrame, center_paper: DataFrame, center: DataFrame, paper: DataFrame,
              day: str | None) -> DataFrame:
    """Paper view, optional center (left joins), and its paper (inner join), within day and site."""
    v = _pick(_day(paper_view, day),
              "paperviewid paperid paperviewname paperparam openstatus explainurl iscontest contesttime "
              "conteststarttime contestendtime contesttimelimit dayiid status creator>paper_view_creator "
              "createtime>paper_view_createtime paperviewcatid modifystatus description paperuse paperdifficult "
              "testreport paperuseshow dt dn")
    cp = _pick(_day(center_paper, day), "paperviewid centerid sequence dt dn")
    c = _pick(_day(center, day), "centerid centername centeryear centertype provideuser centerviewtype stage dt dn")
    p = _pick(_day(paper, day),
              "paperid papercatid courseid paperyear suitnum papername totalscore chapterid chapterlistid dt dn")
    return (
        v.join(cp, ["paperviewid", "dt", "dn"], "left")
        .join(c, ["centerid", "dt", "dn"], "left")
        .join(p, ["paperid", "dt", "dn"])
        .select(*DIM_PAPER_COLUMNS)
    )


QUESTION_COLUMNS = (
    "questionid parentid questypeid quesviewtype content answer analysis limitminute score splitscore status optnum "
    "lecture creator createtime modifystatus attanswer questag vanalysisaddr difficulty quesskill vdeoaddr"
).split()
DIM_QUESTION_COLUMNS = QUESTION_COLUMNS + "viewtypename description papertypename remark splitscoretype dt dn".split()


def dim_question(question: DataFrame, question_type: DataFrame, day: str | None) -> DataFrame:
    """Question x question type on ``questypeid``, within day and site."""
    q = _pick(_day(question, day), " ".join(QUESTION_COLUMNS + ["dt", "dn"]))
    t = _pick(_day(question_type, day), "questypeid viewtypename description papertypename remark splitscoretype dt dn")
    return q.join(t, ["questypeid", "dt", "dn"]).select(*DIM_QUESTION_COLUMNS)


ANSWER_DETAIL_COLUMNS = (
    "userid courseid questionid useranswer istrue lasttime opertype paperid spendtime chapterid chaptername "
    "chapternum chapterallnum outchapterid chapterlistname pointid questype pointyear chapter pointname excisenum "
    "pointdescribe pointlevel typelist point_score thought remid pointnamelist typelistids pointlist sitecourseid "
    "siteid sitecoursename coursechapter course_sequence course_status course_creator course_createtime servertype "
    "helppaperstatus boardid showstatus majorid coursename isadvc chapterlistid pointlistid courseeduid "
    "edusubjectid businessid majorname shortname major_status major_sequence major_creator major_createtime "
    "businessname sitename domain multicastserver templateserver multicastgateway multicastport paperviewid "
    "paperviewname paperparam openstatus explainurl iscontest contesttime conteststarttime contestendtime "
    "contesttimelimit dayiid paper_status paper_view_creator paper_view_createtime paperviewcatid modifystatus "
    "description paperuse testreport centerid paper_sequence centername centeryear centertype provideuser "
    "centerviewtype paper_stage papercatid paperyear suitnum papername totalscore question_parentid questypeid "
    "quesviewtype question_content question_answer question_analysis question_limitminute score splitscore "
    "lecture question_creator question_createtime question_modifystatus question_attanswer question_questag "
    "question_vanalysisaddr question_difficulty quesskill vdeoaddr question_description question_splitscoretype "
    "user_question_answer dt dn"
).split()


def answer_detail(answers: DataFrame, chapters: DataFrame, courses: DataFrame, majors: DataFrame,
                  papers: DataFrame, questions: DataFrame, day: str | None,
                  max_dim_bytes: int | None = None) -> DataFrame:
    """Each answer of the day joined (inner) to the five dimension wide tables of its day and site.

    The answers are the only large input; the dimension tables are fixed-size snapshots. With
    ``max_dim_bytes`` each dimension whose needed columns take no more is broadcast, so the answers
    are joined where they are read; one that is too large is joined by a shuffle, the others stay.
    The chapter join matches the chapter only, so an answer repeats once per point-question pair
    of its chapter.
    """
    a = _pick(_day(answers, day),
              "userid paperviewid chapterid sitecourseid questionid majorid useranswer istrue lasttime opertype "
              "spendtime score question_answer>user_question_answer dt dn")
    ch = _pick(chapters,
               "chapterid chaptername chapternum chapterallnum outchapterid chapterlistname pointid questype "
               "pointyear chapter pointname excisenum pointdescribe pointlevel typelist point_score thought remid "
               "pointnamelist typelistids pointlist chapterlistid pointlistid dt dn")
    co = _pick(courses,
               "sitecourseid siteid courseid sitecoursename coursechapter sequence>course_sequence "
               "status>course_status sitecourse_creator>course_creator sitecourse_createtime>course_createtime "
               "servertype helppaperstatus boardid showstatus coursename isadvc courseeduid edusubjectid dt dn")
    mj = _pick(majors,
               "majorid businessid majorname shortname status>major_status sequence>major_sequence major_creator "
               "major_createtime businessname sitename domain multicastserver templateserver multicastgateway "
               "multicastport dt dn")
    pv = _pick(papers,
               "paperviewid paperid paperviewname paperparam openstatus explainurl iscontest contesttime "
               "conteststarttime contestendtime contesttimelimit dayiid status>paper_status paper_view_creator "
               "paper_view_createtime paperviewcatid modifystatus description paperuse testreport centerid "
               "sequence>paper_sequence centername centeryear centertype provideuser centerviewtype stage>paper_stage "
               "papercatid paperyear suitnum papername totalscore dt dn")
    qs = _pick(questions,
               "questionid parentid>question_parentid questypeid quesviewtype content>question_content "
               "answer>question_answer analysis>question_analysis limitminute>question_limitminute splitscore lecture "
               "creator>question_creator createtime>question_createtime modifystatus>question_modifystatus "
               "attanswer>question_attanswer questag>question_questag vanalysisaddr>question_vanalysisaddr "
               "difficulty>question_difficulty quesskill vdeoaddr description>question_description "
               "splitscoretype>question_splitscoretype dt dn")
    if max_dim_bytes is not None:
        ch, co, mj, pv, qs = (broadcast_if_bounded(d, max_dim_bytes) for d in (ch, co, mj, pv, qs))
    return (
        a.join(co, ["sitecourseid", "dt", "dn"])
        .join(ch, ["chapterid", "dt", "dn"])
        .join(mj, ["majorid", "dt", "dn"])
        .join(pv, ["paperviewid", "dt", "dn"])
        .join(qs, ["questionid", "dt", "dn"])
        .select(*ANSWER_DETAIL_COLUMNS)
    )


# ---------------------------------------------------------------- reports over the answer detail

PAPER_KEYS = ["paperviewid", "paperviewname", "dt", "dn"]


def score_histogram(detail: DataFrame) -> DataFrame:
    """Answer rows per paper view and score: their number ``n``, their seconds spent and how many of
    them state a time. A NULL score has a bin of its own.

    Exam scores take few values, so a paper has few bins however many answers it has. All reports on
    scores are read from the bins, and those of several days or loads add up by :func:`add_histograms`.
    """
    return detail.groupBy(*PAPER_KEYS, "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("spendtime").cast("long")).alias("seconds"),
        F.count("spendtime").alias("timed"),
    )


def add_histograms(histograms: DataFrame) -> DataFrame:
    """One histogram from the rows of several."""
    return histograms.groupBy(*PAPER_KEYS, "score").agg(*[F.sum(c).alias(c) for c in ("n", "seconds", "timed")])


def paper_averages(histogram: DataFrame) -> DataFrame:
    """Mean score (decimal(4,1)) and mean time spent (decimal(10,2)) per paper view, half-up."""
    score, n = F.col("score"), F.col("n")
    return histogram.groupBy(*PAPER_KEYS).agg(
        F.sum(tenths(score) * n).alias("_s"), F.sum(F.when(score.isNull(), 0).otherwise(n)).alias("_n"),
        F.sum("seconds").alias("_t"), F.sum("timed").alias("_m"),
    ).select(
        "paperviewid", "paperviewname",
        half_up_ratio(F.col("_s"), F.col("_n") * 10, 1, "decimal(10,1)").try_cast("decimal(4,1)").alias("score"),
        half_up_ratio(F.col("_t"), F.col("_m"), 2, "decimal(10,2)").alias("spendtime"),
        "dt", "dn",
    )


def paper_score_range(histogram: DataFrame) -> DataFrame:
    """Highest and lowest score per paper view, as decimal(4,1)."""
    return histogram.groupBy(*PAPER_KEYS).agg(
        F.max("score").try_cast("decimal(4,1)").alias("maxscore"),
        F.min("score").try_cast("decimal(4,1)").alias("minscore"),
    ).select("paperviewid", "paperviewname", "maxscore", "minscore", "dt", "dn")


# Score bands: [0, 20], then (lower, upper] up to 100; other scores have no band.
SCORE_BANDS = [("0-20", 0, 20), ("20-40", 20, 40), ("40-60", 40, 60), ("60-80", 60, 80), ("80-100", 80, 100)]


def score_band(score: Column) -> Column:
    first, lo0, hi0 = SCORE_BANDS[0]
    expr = F.when((score >= lo0) & (score <= hi0), F.lit(first))
    for name, lo, hi in SCORE_BANDS[1:]:
        expr = expr.when((score > lo) & (score <= hi), F.lit(name))
    return expr


def paper_score_segment_rows(detail: DataFrame) -> DataFrame:
    """The ungrouped form of the score bands: one row per answer-detail row with its band."""
    return detail.select("userid", "paperviewid", "paperviewname", "score",
                         score_band(F.col("score")).alias("score_segment"), "dt", "dn")


def paper_score_segments(detail: DataFrame) -> DataFrame:
    """Comma-joined user ids (ascending, duplicates kept) per paper view and score band."""
    rows = paper_score_segment_rows(detail)
    return rows.groupBy("paperviewid", "paperviewname", "score_segment", "dt", "dn").agg(
        F.array_join(F.array_sort(F.collect_list("userid")).cast("array<string>"), ",").alias("userids")
    ).select("paperviewid", "paperviewname", "score_segment", "userids", "dt", "dn")


def paper_pass_rate(histogram: DataFrame, pass_mark: int = 60) -> DataFrame:
    """Rows scoring 0..pass_mark (fail) and above it (pass), and the pass rate, per paper view."""
    s, n = F.col("score"), F.col("n")
    return (
        histogram.groupBy(*PAPER_KEYS)
        .agg(
            F.sum(F.when((s >= 0) & (s <= pass_mark), n).otherwise(0)).alias("countdetail"),
            F.sum(F.when(s > pass_mark, n).otherwise(0)).alias("passcount"),
        )
        .where((F.col("countdetail") > 0) & (F.col("passcount") > 0))
        .select(
            "paperviewid", "paperviewname", "countdetail", "passcount",
            half_up_ratio(F.col("passcount"), F.col("passcount") + F.col("countdetail"), 2, "decimal(4,2)").alias("rate"),
            "dt", "dn",
        )
    )


def paper_percentiles(answers: DataFrame) -> DataFrame:
    """How each member's best score on a paper view compares with everyone else's, per site.

    ``position`` is 1 plus the members with a higher best score; ``percentile`` is the share, in
    percent, of the other members with a lower one (NULL for the only member). Answers without a
    site, member, paper view or score don't count. Positions come from a histogram of the best
    scores, so a paper's members are never gathered and sorted in one task; the join back to them
    is one that adaptive execution broadcasts when the histogram is small and splits when a paper is hot.
    """
    key = ["dn", "paperviewid"]
    best = answers.dropna(subset=[*key, "userid", "score"]).groupBy(*key, "userid").agg(F.max("score").alias("best_score"))
    bins = best.groupBy(*key, "best_score").agg(F.count(F.lit(1)).alias("n"))
    paper = Window.partitionBy(*key)
    up_to = F.sum("n").over(paper.orderBy("best_score").rowsBetween(Window.unboundedPreceding, 0))
    bins = bins.select(*key, "best_score", "n", F.sum("n").over(paper).alias("members"), up_to.alias("up_to"))
    return best.join(bins, [*key, "best_score"]).select(
        *key, "userid", "best_score", "members", (F.col("members") - F.col("up_to") + 1).alias("position"),
        F.try_divide((F.col("up_to") - F.col("n")) * 100.0, F.col("members") - 1).alias("percentile"),
    )


DAY_SECONDS = 86_400


def exam_peak_load(answers: DataFrame) -> DataFrame:
    """The highest number of members at work on exams at one moment, per site and UTC day, and the
    first moment with it.

    An answer means work for its ``spendtime`` seconds before ``lasttime``. The work is cut at
    midnight, then swept twice over its beginnings and ends: per member and day, so that overlapping
    answers count once, and per site and day, adding one where a member begins and taking one where
    one ends. Both sweeps run over sums per second: at most 86,400 rows reach one window, however
    many answers a member or site has. Answers without a site, member, real time or positive duration
    don't count.
    """
    written = F.regexp_like(F.col("lasttime"), F.lit(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"))
    until = F.unix_timestamp(F.when(written, as_timestamp(F.col("lasttime"))))
    work = answers.where("dn IS NOT NULL AND userid IS NOT NULL AND spendtime > 0").select(
        "dn", "userid", (until - F.col("spendtime")).alias("since"), until.alias("until")).where("until IS NOT NULL")
    first, last = F.floor(F.col("since") / DAY_SECONDS), F.floor((F.col("until") - 1) / DAY_SECONDS)
    work = work.withColumn("day", F.explode(F.sequence(first, last)))
    midnight = F.col("day") * DAY_SECONDS
    work = work.groupBy("dn", "day", "userid", F.greatest("since", midnight).alias("since")).agg(
        F.max(F.least(F.col("until"), midnight + DAY_SECONDS)).alias("until"))

    member = Window.partitionBy("dn", "day", "userid").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    busy_until = F.coalesce(F.max("until").over(member), F.col("since"))
    new = work.withColumn("since", F.greatest("since", busy_until)).where("since < until")
    changes = new.select("dn", "day", F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("c"))
    changes = changes.groupBy("dn", "day", "c.at").agg(F.sum("c.change").alias("change"))
    site = Window.partitionBy("dn", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("members"), -F.col("at")))
    return changes.withColumn("members", F.sum("change").over(site)).groupBy("dn", "day").agg(peak.alias("peak")).select(
        "dn", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("peak.members").alias("peak_members"),
        F.timestamp_seconds(-F.col("peak.col2")).alias("peak_time"),
    )


def question_error_rate(detail: DataFrame) -> DataFrame:
    """Wrong and right answer rows and the error rate per question; both counts above zero."""
    flag = F.col("user_question_answer")
    return (
        detail.groupBy("questionid", "dt", "dn")
        .agg(F.count_if(flag == 0).alias("errcount"), F.count_if(flag == 1).alias("rightcount"))
        .where((F.col("errcount") > 0) & (F.col("rightcount") > 0))
        .select(
            "questionid", "errcount", "rightcount",
            half_up_ratio(F.col("errcount"), F.col("errcount") + F.col("rightcount"), 2, "decimal(4,2)").alias("rate"),
            "dt", "dn",
        )
    )


SCORER_COLUMNS = [
    "userid", "paperviewid", "paperviewname", "chaptername", "pointname", "sitecoursename", "coursename",
    "majorname", "shortname", "papername", "score", "rk", "dt", "dn",
]


def _scorers(detail: DataFrame, descending: bool, top: int, broadcast_ranked: bool | None,
             histogram: DataFrame | None) -> DataFrame:
    """Rows holding one of the ``top`` best (or worst) distinct scores of each paper view.

    Distinct (paper, score) pairs are ranked first: a paper has few distinct scores however
    many answers it has, so the ranking never gathers a hot paper's rows in one task. The ranked
    pairs, at most ``top`` per paper view, are joined back to the rows by broadcast, so the rows
    are never shuffled onto a hot (paper, score) key. Callers that know the number of paper views
    is bounded pass ``broadcast_ranked``; otherwise the ranked pairs are counted first. With a stored
    ``histogram`` of the same rows, the pairs are read from it and the rows only once.
    """
    order = F.col("score").desc_nulls_last() if descending else F.col("score").asc_nulls_first()
    pairs = (detail if histogram is None else histogram).select("paperviewid", "score").distinct()
    ranked = (
        pairs.withColumn("rk", F.dense_rank().over(Window.partitionBy("paperviewid").orderBy(order)))
        .where(F.col("rk") <= top)
        .select(F.col("paperviewid").alias("_pv"), F.col("score").alias("_score"), "rk")
    )
    cond = F.col("paperviewid").eqNullSafe(F.col("_pv")) & F.col("score").eqNullSafe(F.col("_score"))
    if broadcast_ranked is None:
        broadcast_ranked = bounded(ranked)
    if broadcast_ranked:
        ranked = F.broadcast(ranked)
    return detail.join(ranked, cond).select(*SCORER_COLUMNS)


def paper_top_scorers(detail: DataFrame, top: int = 3, broadcast_ranked: bool | None = None,
                      histogram: DataFrame | None = None) -> DataFrame:
    """Rows with one of the ``top`` highest distinct scores per paper view (NULL lowest)."""
    return _scorers(detail, True, top, broadcast_ranked, histogram)


def paper_bottom_scorers(detail: DataFrame, top: int = 3, broadcast_ranked: bool | None = None,
                      histogram: DataFrame | None = None) -> DataFrame:
    """Rows with one of the ``top`` lowest distinct scores per paper view (NULL lowest)."""
    return _scorers(detail, False, top, broadcast_ranked, histogram)


DIM_KEYS = {"course": "sitecourseid", "chapter": "chapterid", "major": "majorid", "paper": "paperviewid", "question": "questionid"}


def answer_loss_report(answers: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per day and site: all answers, those known to all five dimensions of their day, and for each
    dimension those that it lacks. Only the distinct ids of a dimension are joined, so no answer
    counts twice."""
    found = answers.select(*DIM_KEYS.values(), "dt", "dn")
    for name, key in DIM_KEYS.items():
        known = dims[name].select(key, "dt", "dn").distinct().withColumn(name, F.lit(True))
        found = found.join(known, [key, "dt", "dn"], "left")
    every = reduce(and_, (F.col(name).isNotNull() for name in DIM_KEYS))
    return found.groupBy("dt", "dn").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(every).alias("kept"),
        *[F.count_if(F.col(name).isNull()).alias(f"no_{name}") for name in DIM_KEYS],
    )
