"""Physical-plan checks: every job stays in the JVM and the skew-sensitive joins keep their shape."""

import pytest
from helpers import data_dir

from learnlytics.plans import ingest, members, quizzes, realtime

QUERIES = [
    ingest.log_reject_counts, ingest.clean_member, members.member_profile, members.top_paying_members,
    members.member_payment_history, quizzes.answer_detail, quizzes.paper_score_segments, quizzes.paper_top_scorers,
     realtime.point_mastery,
    realtime.page_conversion, realtime.ip_province_join, realtime.registration_window,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plans(spark, query):
    plan = _plan(query(spark, data_dir()))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_answer_detail_never_shuffles_the_answers(spark):
    plan = _plan(quizzes.answer_detail(spark, data_dir()))
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 5


def test_top_payers_limit_rows_before_the_shuffle(spark):
    plan = _plan(members.top_paying_members(spark, data_dir()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_member_payments_combine_before_the_shuffle(spark):
    from learnlytics.operators import members as M

    # made-up payments: one member holds a third of all rows
    pays = spark.createDataFrame(
        [(0 if i % 3 == 0 else i, f"{i}.5", 1, "20240701", "webA") for i in range(300)],
        "uid int, paymoney string, vip_id int, dt string, dn string",
    )
    vips = spark.createDataFrame([(1, "gold", "webA")], "vip_id int, vip_level string, dn string")
    plan = _plan(M.daily_payments(pays, vips))
    exchange = plan.index("Exchange hashpartitioning(uid")
    assert "partial_sum" in plan[exchange:]  # combined map-side, below the shuffle
    assert "BroadcastHashJoin [vip_id" in plan and "SortMergeJoin" not in plan


def test_member_lookups_on_few_keys_are_broadcast(spark):
    plan = _plan(members.member_profile(spark, data_dir()))
    for key in ("SortMergeJoin [vip_id", "SortMergeJoin [ad_id", "SortMergeJoin [_websiteid"):
        assert key not in plan
