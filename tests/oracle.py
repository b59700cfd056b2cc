"""Run reference SQL in DuckDB over the raw Parquet tables of a folder."""

import glob
import math
import os
from decimal import Decimal

import duckdb


def run(sql: str, folder: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v else "nan"
    return v


def same_rows(a, b) -> bool:
    def key(t):
        return tuple((x is None, str(x)) for x in t)

    na = sorted((tuple(_norm(x) for x in r) for r in a), key=key)
    nb = sorted((tuple(_norm(x) for x in r) for r in b), key=key)
    return na == nb
