from decimal import Decimal

from builders import logs
from helpers import rows
from pyspark.sql import functions as F

from learnlytics.operators import members as M

DAY = "20190722"


def _inputs(spark, members, pays, vips):
    # made-up members, registrations and payments for the tests
    return dict(
        members=logs(spark, "clean_member", members),
        registrations=logs(spark, "clean_registration", [{"uid": 1, "regsource": "1", "websiteid": 0, "dn": "webA"}]),
        ads=logs(spark, "clean_ad", [{"adid": 0, "adname": "ad zero", "dn": "webA"}]),
        websites=logs(spark, "clean_website", [{"siteid": 0, "sitename": "site zero", "dn": "webA"}]),
        payments=logs(spark, "clean_member_payment", pays),
        vips=logs(spark, "clean_vip_level", vips),
    )


def test_profile_sums_all_payments_and_takes_text_maximum_level(spark):
    members = [{"uid": 1, "ad_id": 0, "memberlevel": "1", "dt": DAY, "dn": "webA"},
               {"uid": 2, "ad_id": 5, "memberlevel": "1", "dt": DAY, "dn": "webA"},
               {"uid": 1, "ad_id": 0, "memberlevel": "1", "dt": DAY, "dn": "webA"}]
    pays = [{"uid": 1, "paymoney": "10", "vip_id": 1, "dt": DAY, "dn": "webA"},
            {"uid": 1, "paymoney": "5.5", "vip_id": 2, "dt": "20190701", "dn": "webA"},
            {"uid": 1, "paymoney": "abc", "vip_id": 2, "dt": DAY, "dn": "webA"}]
    vips = [{"vip_id": 1, "vip_level": "9", "dn": "webA"}, {"vip_id": 2, "vip_level": "10", "dn": "webA"}]
    profile = M.member_profile(**_inputs(spark, members, pays, vips), day=DAY)
    got = {r.uid: r for r in profile.collect()}
    assert len(profile.columns) == 42 and set(got) == {1, 2}
    assert got[1].paymoney == Decimal("15.5000") and got[1].vip_level == "9" and got[1].vip_id == 1
    assert got[1].regsourcename == "PC" and got[1].adname == "ad zero" and got[1].sitename == "site zero"
    assert got[2].paymoney is None and got[2].vip_level is None and got[2].adname is None and got[2].regsourcename is None


def test_top_payers_rank_nulls_last_and_break_ties_by_uid(spark):
    amounts = {1: "50", 2: "2000000", 3: "50", 4: "50", 5: None}
    members = [{"uid": u, "memberlevel": "1", "dt": DAY, "dn": "webA"} for u in amounts]
    pays = [{"uid": u, "paymoney": a, "vip_id": 0, "dt": DAY, "dn": "webA"} for u, a in amounts.items() if a]
    profile = M.member_profile(**_inputs(spark, members, pays, [{"vip_id": 0, "vip_level": "x", "dn": "webA"}]), day=DAY)
    top = M.top_paying_members(profile).orderBy("rownum").collect()
    assert [(r.uid, r.rownum) for r in top] == [(2, 1), (1, 2), (3, 3)]
    counts = dict((r.memberlevel, r.num) for r in M.member_count(profile, "memberlevel").collect())
    assert counts == {"1": 5}


def test_history_closes_rows_and_accumulates(spark):
    pays = logs(spark, "clean_member_payment", [
        {"uid": 1, "paymoney": "15.5", "vip_id": 0, "dt": "20190722", "dn": "webA"},
        {"uid": 1, "paymoney": "4.5", "vip_id": 0, "dt": "20190724", "dn": "webA"},
        {"uid": 9, "paymoney": "1", "vip_id": 7, "dt": "20190724", "dn": "webA"},  # VIP id with no level row
    ])
    vips = logs(spark, "clean_vip_level", [{"vip_id": 0, "vip_level": "gold", "dn": "webA"},
                                           {"vip_id": 0, "vip_level": "gold", "dn": "webA"}])
    expected = [(1, Decimal("15.5000"), "gold", "2019-07-22", "2019-07-24", "webA"),
                (1, Decimal("20.0000"), "gold", "2019-07-24", "9999-12-31", "webA")]
    assert rows(M.payment_history(pays, vips)) == expected
    history = spark.createDataFrame([], "uid int, paymoney decimal(18,4), vip_level string, start_time string, "
                                        "end_time string, dn string")
    for day in ["20190722", "20190724", "20190724"]:  # the latest day applied twice
        history = M.merge_day(history, M.member_daily_payment(pays, vips, day), day)
    assert rows(history) == expected
    daily = M.member_daily_payment(pays, vips, "20190724").collect()
    assert [(r.uid, r.paymoney, r.start_time, r.end_time) for r in daily] == [(1, Decimal("4.5000"), "2019-07-24", "9999-12-31")]


def test_an_earlier_day_corrects_later_days_and_counts_once(spark):
    days = [(1, "7", "20240701"), (1, "2.5", "20240703"), (1, "1", "20240705"), (2, "4", "20240705"), (3, "6", "20240703")]
    pays = logs(spark, "clean_member_payment", [{"uid": u, "paymoney": p, "vip_id": 0, "dt": d, "dn": "webA"} for u, p, d in days])
    vips = logs(spark, "clean_vip_level", [{"vip_id": 0, "vip_level": "gold", "dn": "webA"}])
    stored = M.payment_history(pays.where("dt <> '20240703'"), vips)
    wrong = M.member_daily_payment(pays, vips, "20240703").withColumn("paymoney", F.lit(99).cast("decimal(18,4)"))
    daily = M.member_daily_payment(pays, vips, "20240703")
    expected = [(1, Decimal("7.0000"), "gold", "2024-07-01", "2024-07-03", "webA"),
                (1, Decimal("9.5000"), "gold", "2024-07-03", "2024-07-05", "webA"),
                (1, Decimal("10.5000"), "gold", "2024-07-05", "9999-12-31", "webA"),
                (2, Decimal("4.0000"), "gold", "2024-07-05", "9999-12-31", "webA"),
                (3, Decimal("6.0000"), "gold", "2024-07-03", "9999-12-31", "webA")]
    expected = sorted(expected, key=str)
    once = M.rerun_day(stored, daily, "20240703")
    assert rows(once) == expected
    assert rows(M.rerun_day(once, daily, "20240703")) == expected
    assert rows(M.rerun_day(M.rerun_day(stored, wrong, "20240703"), daily, "20240703")) == expected
