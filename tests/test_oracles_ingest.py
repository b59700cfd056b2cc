import pytest
from helpers import data_dir
from oracle import run, same_rows

from learnlytics.plans import ingest
from learnlytics.sources.logs import SPECS


@pytest.mark.parametrize("key", sorted(SPECS))
def test_cleansing_matches_reference_sql(spark, key):
    folder = data_dir()
    assert same_rows(getattr(ingest, key)(spark, folder).collect(), run(ingest.CLEAN_LOG_SQL[key], folder))


def test_scan_and_reject_counts_match_reference_sql(spark):
    folder = data_dir()
    assert same_rows(ingest.json_log_scan(spark, folder).collect(), run(ingest.JSON_LOG_SCAN_SQL, folder))
    assert same_rows(ingest.log_reject_counts(spark, folder).collect(), run(ingest.LOG_REJECT_COUNTS_SQL, folder))
