"""Small inputs built by the tests: JSON lines run through the real cleansing step."""

import json

from learnlytics.operators.ingest import clean
from learnlytics.sources.logs import SPECS


def logs(spark, key, records):
    """Detail rows of log ``key`` from a list of dicts (rendered as JSON lines)."""
    lines = [(json.dumps(r, ensure_ascii=False),) for r in records]
    return clean(spark.createDataFrame(lines, "line string"), SPECS[key])
