import glob
import json
import os
from decimal import Decimal

from helpers import data_dir, rows
from pyspark.sql import functions as F

from learnlytics.operators import members as M
from learnlytics.plans import ingest, loads, members
from learnlytics.plans.common import Sources
from learnlytics.session import fresh_dir


def test_detail_load_rerun_replaces_partitions(spark):
    wh = fresh_dir(spark, "wh")
    first = rows(loads.sales_detail_load(spark, data_dir(), wh))
    second = rows(loads.sales_detail_load(spark, data_dir(), wh))
    assert first == second
    carts = Sources(spark, data_dir()).clean("clean_cart")
    expected = rows(carts.groupBy("dt", "dn").count())
    got = rows(spark.createDataFrame([r for r in first if r[0] == "dwd_course_shopping_cart"],
                                     "table_name string, dt string, dn string, num_rows long").select("dt", "dn", "num_rows"))
    assert got == expected


def test_partition_overwrite_and_append(spark):
    answers = Sources(spark, data_dir()).clean("clean_answer")
    day = answers.agg(F.max("dt")).first()[0]
    assert rows(loads.partition_overwrite_rerun(spark, data_dir(), day)) == rows(answers)
    wh = fresh_dir(spark, "wh")
    appended = loads.partition_append(spark, data_dir(), day, warehouse=wh, max_files=2)
    expected = answers.unionByName(answers.where(F.col("dt") == day))
    assert rows(appended) == rows(expected)
    for part in glob.glob(os.path.join(wh, "dwd_qz_member_paper_question", f"dt={day}", "*")):
        assert len(glob.glob(os.path.join(part, "part-*"))) <= 3  # one file from the first write, two appended
    read = loads.day_partition_read(spark, data_dir(), day)
    assert read.columns == ["userid", "paperviewid", "questionid", "score", "question_answer", "dt", "dn"]
    assert read.count() == answers.where(F.col("dt") == day).count()


def test_daily_merges_equal_a_rebuild(spark):
    assert rows(members.member_history_daily_merge(spark, data_dir())) == rows(members.member_payment_history(spark, data_dir()))


def test_member_summary_rerun_is_idempotent(spark):
    wh = fresh_dir(spark, "wh")
    a = rows(loads.member_summary_load(spark, data_dir(), warehouse=wh))
    b = rows(loads.member_summary_load(spark, data_dir(), warehouse=wh))
    assert a == b
    hist = {r[1]: r[2] for r in a if r[0] == "dws_member_zipper"}
    expected = {r.dn: r["count"] for r in members.member_payment_history(spark, data_dir()).groupBy("dn").count().collect()}
    assert hist == expected


def test_json_log_scan_keeps_every_line(spark):
    scanned = ingest.json_log_scan(spark, data_dir(), ("cart_lines", "member_dim_lines"))
    raw = spark.read.parquet(f"{data_dir()}/cart_lines.parquet").count() + \
        spark.read.parquet(f"{data_dir()}/member_dim_lines.parquet").count()
    assert scanned.count() == raw
    assert scanned.where(F.col("valid").isNull()).count() == 0


def test_history_advanced_day_by_day_equals_a_rebuild(spark):
    pays = Sources(spark, data_dir()).clean("clean_member_payment")
    days = sorted(r[0] for r in pays.select("dt").distinct().collect() if r[0] and r[0].isdigit())
    wh = fresh_dir(spark, "wh")
    src = Sources(spark, data_dir())
    for day in days[-3:]:  # the first of these is rebuilt, the next two are merged
        got = loads.update_history(spark, src, wh, day)
        assert rows(got) == rows(members.member_payment_history(spark, data_dir(), day))
    again = loads.update_history(spark, src, wh, days[-1])  # rerun of the latest day
    assert rows(again) == rows(members.member_payment_history(spark, data_dir(), days[-1]))


def test_a_late_day_corrects_the_later_ones(spark):
    pay = "uid int, dn string, dt string, paymoney decimal(18,4), vip_id int, siteid int"
    days = [f"202407{d:02d}" for d in range(1, 6)]
    # made-up payments: member 1 pays daily, 2 on odd days, 3 only on the late day, 4 before it
    paid = [(1, d) for d in days] + [(2, d) for d in days[::2]] + [(3, days[2]), (4, days[0])]
    pays = spark.createDataFrame([(u, "webA", d, Decimal(u * 10 + int(d[-1])), u, 1) for u, d in paid], pay)
    vips = spark.createDataFrame([(u, "webA", f"level {u}") for u in (1, 2)], "vip_id int, dn string, vip_level string")
    for name in ("start_time", "end_time", "last_modify_time", "max_free", "min_free", "next_level", "operator"):
        vips = vips.withColumn(name, F.lit("x"))
    table = loads.PaymentHistoryTable(spark, fresh_dir(spark, "history"))
    without = pays.where(F.col("dt") != days[2])
    for day in days[:2] + days[3:]:
        table.advance(without, vips, day)
    closed = lambda day: sorted(glob.glob(f"{table.closed_path}/closed_day={day}/part-*"))
    untouched = closed(days[1])
    changed = pays.where((F.col("dt") != days[2]) | (F.col("uid") == 1))
    for given in (pays, pays, changed, without, pays):  # late, again, with fewer payments, with none
        table.advance(given, vips, days[2])
        for day in days:
            assert rows(table.read(day)) == rows(M.payment_history(given, vips, day)), day
    assert closed(days[1]) == untouched


def test_text_logs_read_like_parquet_logs(spark):
    root = fresh_dir(spark, "text-logs")
    parquet = Sources(spark, data_dir())
    parquet.raw("cart_lines").select("line").write.text(f"{root}/cart_lines")
    dims = parquet.raw("member_dim_lines")
    for log in ("baseadlog", "pcenterMemViplevel"):
        dims.where(F.col("log") == log).select("line").write.text(f"{root}/member_dim_lines/{log}")
    text = Sources(spark, root, fmt="text")
    for key in ("clean_cart", "clean_ad", "clean_vip_level"):
        assert rows(text.clean(key)) == rows(parquet.clean(key))


def test_quiz_tables_have_their_names_and_scorers_of_every_day(spark):
    root, base = fresh_dir(spark, "raw"), {"creator": "x", "dn": "webA"}
    days = ["20240701", "20240702"]

    def write(name, records, schema):
        spark.createDataFrame(records, schema).write.parquet(f"{root}/{name}.parquet")

    def line(log, **values):
        return [(log, json.dumps({**values, **base, "dt": day})) for day in days]

    # made-up dimensions, and three answers of two users on two days
    write("quiz_dim_lines", [
        *line("QzChapter", chapterid=5, chapterlistid=1), *line("QzChapterList", chapterlistid=1),
        *line("QzPoint", pointid=1, chapterid=5), *line("QzPointQuestion", pointid=1, questionid=11, questtype=1),
        *line("QzSiteCourse", sitecourseid=3, courseid=4), *line("QzCourse", courseid=4),
        *line("QzCourseEduSubject", courseid=4, courseeduid=1), *line("QzWebsite", siteid=1),
        *line("QzMajor", majorid=2, siteid=1, businessid=1), *line("QzBusiness", businessid=1),
        *line("QzPaperView", paperviewid=1, paperid=1), *line("QzPaper", paperid=1),
        *line("QzQuestion", questionid=11, questypeid=1), *line("QzQuestionType", questypeid=1),
    ], "log string, line string")
    answer = {"paperviewid": 1, "chapterid": 5, "sitecourseid": 3, "questionid": 11, "majorid": 2, "question_answer": 1, **base}
    write("answer_lines", [
        (json.dumps({**answer, "userid": user, "score": score, "dt": day}),)
        for user, score, day in [(1, 90, days[0]), (2, 70, days[0]), (1, 80, days[1])]
    ], "line string")

    wh = fresh_dir(spark, "wh")
    names = {r.table_name for r in loads.quiz_detail_load(spark, root, wh).collect()}
    assert {"dwd_qz_course_edusubject", "dwd_qz_website", "dwd_qz_member_paper_question"} <= names and len(names) == 15
    found = {(r.table_name, r.dn): r.num_rows for r in loads.quiz_report_load(spark, root, days[1]).collect()}
    assert found["ads_top3_userdetail", "webA"] == 3  # the answers of both days
    assert found["ads_low3_userdetail", "webA"] == found["ads_paper_maxdetail", "webA"] == 1


def test_bucketed_summary_leaves_the_session_as_it_was(spark):
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    bucketed = rows(loads.sales_summary_load(spark, data_dir(), strategy="bucketed"))
    assert spark.conf.get(name) == before and bucketed == rows(loads.sales_summary_load(spark, data_dir()))
