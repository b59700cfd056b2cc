"""Audits and journeys over small hand-written inputs, with the expected rows spelled out."""

from datetime import datetime
from decimal import Decimal

from helpers import data_dir, rows

from learnlytics.operators import members, quizzes, realtime, sales
from learnlytics.plans import quizzes as quiz_jobs


def test_order_payment_audit(spark):
    carts = spark.createDataFrame(
        [
            ("a", "20240703", "webA", Decimal(70)), ("a", "20240703", "webA", Decimal(70)),  # one row, logged twice
            ("b", "20240703", "webA", None), ("c", "20240703", None, Decimal(5)), ("d", "20240703", "webA", Decimal(9)),
            (None, "20240703", "webA", Decimal(1)),
        ],
        "orderid string, dt string, dn string, sellmoney decimal(18,4)",
    )
    pays = spark.createDataFrame(
        [
            ("a", "20240703", "webA", Decimal(50)), ("a", "20240704", "webA", Decimal(20)), ("c", "20240703", None, Decimal(5)),
            ("d", "20240703", "webA", Decimal(9)), ("e", "20240703", "webA", None),
        ],
        "orderid string, dt string, dn string, paymoney decimal(18,4)",
    )
    got = rows(sales.order_payment_audit(carts, pays))
    assert got == [
        ("a", 1, 2, 70, 70, 20, "partly_missed"),
        ("b", 1, 0, 0, 0, 0, "unpaid"),
        ("c", 1, 1, 5, 5, 5, "missed"),
        ("d", 1, 1, 9, 9, 0, "matched"),
        ("e", 0, 1, 0, 0, 0, "no_cart"),
    ]


def test_page_user_journey_takes_steps_in_order(spark):
    views = [("u", 2, "1"), ("u", 1, "5"), ("u", 3, "6"), ("u", 2, "7"), ("v", 1, "5"), ("v", 2, "5"), ("w", 2, "1"), ("", 1, "1")]
    views += [("x", 1, "1"), ("x", 1, "1"), ("x", 2, "2"), ("x", 3, "3"), ("y", 1, "-1"), ("y", 1, "1\n"), ("z", 1, "123456789012345")]
    got = rows(realtime.page_user_journey(spark.createDataFrame(views, "uid string, page_id int, server_time string")))

    def at(ms):
        return datetime.fromtimestamp(0).replace(microsecond=1000 * ms)

    assert got == [("u", at(5), at(7), None), ("v", at(5), None, None), ("x", at(1), at(2), at(3))]


def test_member_retention_counts_members_once(spark):
    registered = [(1, "a", "20240701"), (1, "a", "20240703"), (2, "a", "20240701"), (3, "b", "20240230"), (None, "a", "20240701")]
    answered = [(1, "a", "20240701"), (1, "a", "20240701"), (1, "a", "20240801"), (2, "a", "20240701"), (2, "a", "20240630"), (1, "b", "20240701")]
    got = members.member_retention(
        spark.createDataFrame(registered, "uid int, dn string, dt string"), spark.createDataFrame(answered, "userid int, dn string, dt string")
    )
    assert rows(got) == [("a", "20240701", 0, 2, 2, 1.0), ("a", "20240701", 31, 2, 1, 0.5)]


def test_answer_loss_counts_each_answer_once(spark):
    names = quizzes.DIM_KEYS
    dims = {name: spark.createDataFrame([(1, "d", "a"), (1, "d", "a")], f"{key} int, dt string, dn string") for name, key in names.items()}
    answers = [(1, 1, 1, 1, 1, "d", "a"), (2, 1, 1, 1, None, "d", "a"), (1, 1, 1, 1, 1, "d", None)]
    columns = ", ".join(f"{key} int" for key in names.values())
    got = quizzes.answer_loss_report(spark.createDataFrame(answers, f"{columns}, dt string, dn string"), dims)
    assert rows(got) == [("d", "a", 2, 1, 1, 0, 0, 0, 1), ("d", None, 1, 0, 1, 1, 1, 1, 1)]


def test_segment_rows_hold_the_listed_users(spark):
    folder = data_dir()
    listed = sum(len(r.userids.split(",")) for r in quiz_jobs.paper_score_segments(spark, folder).collect() if r.userids)
    assert quiz_jobs.paper_score_segment_rows(spark, folder).where("userid IS NOT NULL").count() == listed
