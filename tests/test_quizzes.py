from decimal import Decimal

from builders import logs
from helpers import rows

from learnlytics.operators import quizzes as Q

DAY = "20190722"
SCORES = {1: "100", 2: "100", 3: "80", 4: "60.1", 5: "60", 6: "20", 7: "0"}


def _detail(spark, scores=SCORES, day=DAY):
    data = [(u, 1, "view one", "c", "p", "sc", "co", "mj", "m", "pa", Decimal(s) if s is not None else None,
             100 + u, u % 2, 10, day, "webA") for u, s in scores.items()]
    return spark.createDataFrame(
        data,
        "userid int, paperviewid int, paperviewname string, chaptername string, pointname string, "
        "sitecoursename string, coursename string, majorname string, shortname string, papername string, "
        "score decimal(10,1), spendtime int, user_question_answer int, questionid int, dt string, dn string",
    )


def test_paper_averages_range_and_pass_rate(spark):
    d = _detail(spark)
    d = Q.score_histogram(d)
    avg = Q.paper_averages(d).first()
    assert avg.score == Decimal("60.0") and avg.spendtime == Decimal("104.00")
    rng = Q.paper_score_range(d).first()
    assert (rng.maxscore, rng.minscore) == (Decimal("100.0"), Decimal("0.0"))
    rate = Q.paper_pass_rate(d).first()
    assert (rate.countdetail, rate.passcount, rate.rate) == (3, 4, Decimal("0.57"))


def test_half_up_means_are_exact(spark):
    d = _detail(spark, {1: "0.1", 2: "0.0"})  # mean 0.05 rounds up
    assert Q.paper_averages(Q.score_histogram(d)).first().score == Decimal("0.1")
    d = _detail(spark, {1: "-0.1", 2: "0.0"})  # made-up negative score: half rounds away from zero
    assert Q.paper_averages(Q.score_histogram(d)).first().score == Decimal("-0.1")


def test_histograms_of_parts_add_up(spark):
    one, two = _detail(spark), _detail(spark, {1: "60", 8: None, 9: "33.3"})
    parts = Q.add_histograms(Q.score_histogram(one).union(Q.score_histogram(two)))
    assert rows(parts) == rows(Q.score_histogram(one.union(two)))
    stored = Q.paper_top_scorers(one, histogram=Q.score_histogram(one))
    assert rows(stored) == rows(Q.paper_top_scorers(one))


def test_percentiles_share_positions(spark):
    scores = [(1, "90"), (2, "80"), (2, "10"), (3, "80"), (4, "50"), (4, "50"), (5, None), (None, "99")]
    data = [("webA", 1, u, s) for u, s in scores] + [("webA", 2, 1, "5"), (None, 1, 1, "5")]
    answers = spark.createDataFrame(data, "dn string, paperviewid int, userid int, s string")
    answers = answers.withColumn("score", answers.s.cast("decimal(10,1)"))
    got = [(r.paperviewid, r.userid, r.members, r.position, r.percentile and round(r.percentile, 2))
           for r in Q.paper_percentiles(answers).orderBy("paperviewid", "userid").collect()]
    assert got == [(1, 1, 4, 1, 100.0), (1, 2, 4, 2, 33.33), (1, 3, 4, 2, 33.33), (1, 4, 4, 4, 0.0), (2, 1, 1, 1, None)]


def test_peak_load_counts_members_once_and_cuts_at_midnight(spark):
    data = [
        (1, "2024-07-01 10:05:00", 300), (2, "2024-07-01 10:06:00", 120), (3, "2024-07-01 10:07:00", 120),
        (1, "2024-07-01 10:05:00", 300), (1, "2024-07-01 10:04:30", 200),  # repeated and overlapping
        (4, "2024-07-04 00:00:00", 86400 + 60),  # from the 2nd to the end of the 3rd
        (5, "2024-02-30 10:00:00", 9), (5, "soon", 9), (5, None, 9), (5, "2024-07-09 10:00:00", 0), (None, "2024-07-09 10:00:00", 5),
    ]
    answers = spark.createDataFrame([("webA", *r) for r in data], "dn string, userid int, lasttime string, spendtime int")
    got = [(str(r.day), r.peak_members, str(r.t)) for r in Q.exam_peak_load(answers).selectExpr("*", "cast(peak_time AS string) t").orderBy("day").collect()]
    assert got == [("2024-07-01", 2, "2024-07-01 10:04:00"), ("2024-07-02", 1, "2024-07-02 23:59:00"), ("2024-07-03", 1, "2024-07-03 00:00:00")]


def test_score_segments(spark):
    got = {r.score_segment: r.userids for r in Q.paper_score_segments(_detail(spark)).collect()}
    assert got == {"0-20": "6,7", "40-60": "5", "60-80": "3,4", "80-100": "1,2"}
    odd = {r.score_segment: r.userids for r in Q.paper_score_segments(_detail(spark, {11: "-1", 3: "101", 2: None})).collect()}
    assert odd == {None: "2,3,11"}


def test_top_and_bottom_scorers(spark):
    d = _detail(spark)
    top = sorted((r.userid, r.rk) for r in Q.paper_top_scorers(d).collect())
    assert top == [(1, 1), (2, 1), (3, 2), (4, 3)]
    bottom = sorted((r.userid, r.rk) for r in Q.paper_bottom_scorers(d).collect())
    assert bottom == [(5, 3), (6, 2), (7, 1)]
    with_null = sorted((r.userid, r.rk) for r in Q.paper_bottom_scorers(_detail(spark, {1: None, 2: "5", 3: "5"})).collect())
    assert with_null == [(1, 1), (2, 2), (3, 2)]


def test_question_error_rate(spark):
    data = [(0, 7, DAY, "webA")] * 29 + [(1, 7, DAY, "webA")] * 171 + [(1, 8, DAY, "webA")] * 3
    d = spark.createDataFrame(data, "user_question_answer int, questionid int, dt string, dn string")
    got = [(r.questionid, r.errcount, r.rightcount, r.rate) for r in Q.question_error_rate(d).collect()]
    assert got == [(7, 29, 171, Decimal("0.15"))]


def _dims(spark):
    base = {"dt": DAY, "dn": "webA"}
    chapter = logs(spark, "clean_chapter", [{"chapterid": 5, "chapterlistid": 1, "chaptername": "ch5", **base}])
    chapter_list = logs(spark, "clean_chapter_list", [{"chapterlistid": 1, "chapterlistname": "l1", **base}])
    point = logs(spark, "clean_point", [{"pointid": p, "chapterid": 5, "pointname": f"p{p}", **base} for p in (1, 2)])
    pq = logs(spark, "clean_point_question",
              [{"pointid": p, "questionid": 10 * p + q, "questtype": 1, **base} for p in (1, 2) for q in range(3)])
    chapters = Q.dim_chapter(chapter, chapter_list, point, pq, DAY)
    courses = Q.dim_course(
        logs(spark, "clean_site_course", [{"sitecourseid": 3, "courseid": 4, "sitecoursename": "sc", **base}]),
        logs(spark, "clean_course", [{"courseid": 4, "coursename": "co", **base}]),
        logs(spark, "clean_course_subject", [{"courseid": 4, "courseeduid": 1, **base}]), DAY)
    majors = Q.dim_major(
        logs(spark, "clean_major", [{"majorid": 2, "siteid": 1, "businessid": 1, "majorname": "mj", **base}]),
        logs(spark, "clean_quiz_website", [{"siteid": 1, "sitename": "site", **base}]),
        logs(spark, "clean_business", [{"businessid": 1, "businessname": "b", **base}]), DAY)
    papers = Q.dim_paper(
        logs(spark, "clean_paper_view", [{"paperviewid": 1, "paperid": 1, "paperviewname": "v1", **base},
                                         {"paperviewid": 2, "paperid": 99, "paperviewname": "no paper", **base}]),
        logs(spark, "clean_center_paper", []),
        logs(spark, "clean_center", []),
        logs(spark, "clean_paper", [{"paperid": 1, "papername": "pa", "totalscore": 102.647, **base}]), DAY)
    questions = Q.dim_question(
        logs(spark, "clean_question", [{"questionid": 11, "questypeid": 1, **base}]),
        logs(spark, "clean_question_type", [{"questypeid": 1, "description": "single choice", **base}]), DAY)
    return chapters, courses, majors, papers, questions


def test_dimensions_and_answer_detail_fan_out(spark):
    chapters, courses, majors, papers, questions = _dims(spark)
    assert chapters.count() == 6
    got = papers.collect()
    assert [(r.paperviewid, r.centerid, r.totalscore) for r in got] == [(1, None, Decimal("102.6"))]
    assert questions.first().description == "single choice"
    answers = logs(spark, "clean_answer", [{"userid": 1, "paperviewid": 1, "chapterid": 5, "sitecourseid": 3,
                                             "questionid": 11, "majorid": 2, "score": 88.25, "question_answer": 1,
                                             "dt": DAY, "dn": "webA"}])
    detail = Q.answer_detail(answers, chapters, courses, majors, papers, questions, DAY)
    assert len(detail.columns) == 119
    got = detail.collect()
    assert len(got) == 6 and {r.score for r in got} == {Decimal("88.3")} and {r.user_question_answer for r in got} == {1}
