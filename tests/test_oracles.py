import pytest
from helpers import data_dir
from oracle import run, same_rows

from learnlytics.plans import realtime

CASES = [
    (realtime.registration_totals, realtime.REGISTRATION_TOTALS_SQL),
    (realtime.answer_events, realtime.ANSWER_EVENTS_SQL),
    (realtime.point_mastery, realtime.POINT_MASTERY_SQL),
    (realtime.point_question_history, realtime.POINT_QUESTION_HISTORY_SQL),
    (realtime.page_events, realtime.PAGE_EVENTS_SQL),
    (realtime.page_path_counts, realtime.PAGE_PATH_COUNTS_SQL),
    (realtime.page_view_totals, realtime.PAGE_VIEW_TOTALS_SQL),
    (realtime.page_conversion, realtime.PAGE_CONVERSION_SQL),
    (realtime.province_totals, realtime.PROVINCE_TOTALS_SQL),
    (realtime.merge_running_totals, realtime.PROVINCE_TOTALS_SQL),
    (realtime.top_provinces, realtime.TOP_PROVINCES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, query, sql):
    folder = data_dir()
    assert same_rows(query(spark, folder).collect(), run(sql, folder))
