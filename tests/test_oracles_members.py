import pytest
from helpers import data_dir
from oracle import run, same_rows

from learnlytics.plans import members

CASES = [
    (members.member_profile, members.MEMBER_PROFILE_SQL),
    (members.members_by_reg_url, members.MEMBERS_BY_REG_URL_SQL),
    (members.members_by_site, members.MEMBERS_BY_SITE_SQL),
    (members.members_by_reg_source, members.MEMBERS_BY_REG_SOURCE_SQL),
    (members.members_by_ad, members.MEMBERS_BY_AD_SQL),
    (members.members_by_level, members.MEMBERS_BY_LEVEL_SQL),
    (members.members_by_vip_level, members.MEMBERS_BY_VIP_LEVEL_SQL),
    (members.member_report_backfill, members.MEMBER_REPORT_BACKFILL_SQL),
    (members.top_paying_members, members.TOP_PAYING_MEMBERS_SQL),
    (members.member_daily_payment, members.MEMBER_DAILY_PAYMENT_SQL),
    (members.member_payment_history, members.MEMBER_PAYMENT_HISTORY_SQL),
    (members.member_history_daily_merge, members.MEMBER_PAYMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_member_query_matches_reference_sql(spark, query, sql):
    folder = data_dir()
    assert same_rows(query(spark, folder).collect(), run(sql, folder))
