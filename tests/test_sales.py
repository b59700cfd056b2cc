from builders import logs
from helpers import rows

from learnlytics.operators import sales as S

DAY = "20240705"


def _inputs(spark):
    courses = logs(spark, "clean_sale_course", [
        {"courseid": "6", "coursename": "hot", "money": "100", "dt": DAY, "dn": "webA"},
        {"courseid": "7", "coursename": "cold", "money": "50", "dt": DAY, "dn": "webA"},
        {"courseid": "6", "coursename": "hot B", "money": "90", "dt": DAY, "dn": "webB"},
        {"coursename": "no id", "dt": DAY, "dn": "webA"},
    ])
    carts = [{"courseid": "6", "orderid": f"o{i}", "sellmoney": "100", "dt": DAY, "dn": "webA"} for i in range(20)]
    carts += [
        {"courseid": "7", "orderid": "unpaid", "dt": DAY, "dn": "webA"},
        {"courseid": "404", "orderid": "unknown-course", "dt": DAY, "dn": "webA"},
        {"courseid": "-", "orderid": "no-course", "dt": DAY, "dn": "webA"},
        {"courseid": "6", "orderid": "two-sites", "dt": DAY, "dn": "webB"},
        {"courseid": "6", "orderid": "o1", "dt": DAY, "dn": "webA"},  # repeated cart line
        {"courseid": "6", "orderid": "late", "dt": DAY, "dn": "webA"},
    ]
    pays = [{"orderid": f"o{i}", "paymoney": "99", "createtime": f"{DAY[:4]}-07-05 10:00:00", "dt": DAY, "dn": "webA"}
            for i in range(20)]
    pays += [{"orderid": "two-sites", "paymoney": "1", "dt": DAY, "dn": "webA"},
             {"orderid": "late", "paymoney": "1", "dt": "20240706", "dn": "webA"}]
    return courses, logs(spark, "clean_cart", carts), logs(spark, "clean_course_payment", pays)


def test_strategies_agree_and_keep_every_cart_line(spark):
    courses, carts, pays = _inputs(spark)
    plain = rows(S.sales_detail(courses, carts, pays, DAY))
    assert len(plain) == carts.count()
    assert plain == rows(S.sales_detail_salted(courses, carts, pays, DAY, salts=7))
    assert plain == rows(S.sales_detail_salted(courses, carts, pays, DAY, salts=100))
    assert plain == rows(S.sales_detail_broadcast(courses, carts, pays, DAY))
    assert plain == rows(S.sales_detail_broadcast(courses, carts, pays, DAY, max_bytes=1))  # falls back
    got = {r.orderid: r for r in S.sales_detail(courses, carts, pays, DAY).collect()}
    assert got["unpaid"].paymoney is None and got["unpaid"].coursename == "cold"
    assert got["unknown-course"].courseid == 404 and got["unknown-course"].coursename is None
    assert got["no-course"].courseid is None and got["no-course"].dt == DAY
    assert got["two-sites"].paymoney is None and got["two-sites"].coursename == "hot B"
    assert got["late"].paymoney is None


def test_all_days_never_matches_across_days(spark):
    courses, carts, pays = _inputs(spark)
    all_days = rows(S.sales_detail(courses, carts, pays, None))
    assert all_days == rows(S.sales_detail(courses, carts, pays, DAY))


def test_salted_plan_joins_on_the_salt(spark):
    courses, carts, pays = _inputs(spark)
    plan = S.sales_detail_salted(courses, carts, pays, DAY)._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "_csalt" in plan


def test_broadcast_plan_does_not_shuffle_carts_for_the_course_join(spark):
    courses, carts, pays = _inputs(spark)
    plan = S.sales_detail_broadcast(courses, carts, pays, DAY)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
