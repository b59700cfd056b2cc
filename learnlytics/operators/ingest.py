"""Raw log to detail table: validation, typing, decoding and masking.

``clean`` turns the lines of one log into its typed detail rows; ``scan_lines`` flags every line
as valid or not, so that rejected lines can be kept apart; ``reject_counts`` summarises ingest
health per source. Each line is parsed once, by a single ``from_json`` per log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.functions import json_rules as J
from learnlytics.functions.masking import mask_name_sql, mask_password_sql, mask_phone_sql
from learnlytics.sources.logs import LogSpec

# Registration channel codes of the member log: code text to channel name.
REG_SOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}
REG_SOURCE_OTHER = "other"


def reg_source_sql(code: str) -> str:
    """Registration channel name of a ``regsource`` code; anything unknown is ``other``."""
    cases = " ".join(f"WHEN {code} = '{k}' THEN '{v}'" for k, v in REG_SOURCE_NAMES.items())
    return f"CASE {cases} ELSE '{REG_SOURCE_OTHER}' END"


_KIND_SQL = {
    "text": lambda t: t,
    "int": J.int_sql,
    "int_null": lambda t: J.int_sql(t, missing_zero=False),
    "dec1": J.dec1_sql,
    "dec1_zero": lambda t: J.dec1_sql(t, missing_zero=True),
    "money": J.money_sql,
    "ts": J.timestamp_sql,
}

# Columns computed from other fields, or masked, instead of read as they are.
_DERIVED_SQL = {
    ("clean_registration", "regsourcename"): reg_source_sql("`regsource`"),
    ("clean_member", "fullname"): mask_name_sql("`fullname`"),
    ("clean_member", "password"): mask_password_sql(),
    ("clean_member", "phone"): mask_phone_sql("`phone`"),
}


def parse_lines(lines: DataFrame, spec: LogSpec) -> DataFrame:
    """The JSON keys of ``spec`` as text columns, one row per valid line.

    The parse is a projection under a generator (``inline``): Catalyst cannot push later filters
    (day, join keys) beneath a generator, so each line is parsed exactly once instead of once per
    predicate that mentions a field.
    """
    return lines.selectExpr("line", f"{J.parse_sql('line', spec.json_keys)} AS _obj").selectExpr(
        J.rows_sql("_obj", "line")
    )


def clean_sql(spec: LogSpec) -> list[str]:
    """The typed projection of ``spec`` over its parsed text columns, as SQL expressions."""
    out = []
    for c in spec.columns:
        expr = _DERIVED_SQL.get((spec.key, c.name)) or _KIND_SQL[c.kind](J.first_sql(c.json_keys))
        out.append(f"{expr} AS {J.quote(c.name)}")
    return out


def clean_statement(spec: LogSpec, source: str, where: str = "") -> str:
    """The cleansing of ``spec`` as one SQL statement over the table or view ``source``.

    Braces of the statement are doubled, so ``source`` may be a ``{placeholder}`` for
    ``spark.sql(statement, placeholder=df)``; the plan equals that of :func:`clean`.
    """
    parsed = f"SELECT line, {J.parse_sql('line', spec.json_keys)} AS _obj FROM __SOURCE__ {where}"
    rows = f"SELECT {J.rows_sql('_obj', 'line')} FROM ({parsed})"
    text = f"SELECT {', '.join(clean_sql(spec))} FROM ({rows})"
    return text.replace("{", "{{").replace("}", "}}").replace("__SOURCE__", source)


def clean(lines: DataFrame, spec: LogSpec) -> DataFrame:
    """Typed detail rows of one log: one row per valid line, repeated lines kept."""
    return parse_lines(lines.select("line"), spec).selectExpr(*clean_sql(spec))


def scan_lines(lines: DataFrame, source: Column | str) -> DataFrame:
    """``source, line, valid`` for every input row, repeats kept; ``valid`` never NULL."""
    src = F.lit(source) if isinstance(source, str) else source
    return lines.select(src.alias("source"), F.col("line"), J.is_json_object(F.col("line")).alias("valid"))


def reject_counts(scanned: DataFrame) -> DataFrame:
    """Per source: lines read, valid, rejected, and lines repeating an earlier identical line.

    Repeats are counted as (rows - distinct lines) per source. Lines are grouped by a 16-byte
    digest plus their length rather than by their text, which keeps the shuffle to about 24 bytes
    per distinct line, and the aggregation is partial (map-side), so a hot line never gathers in
    one task as raw rows.
    """
    digest = F.concat(F.unhex(F.md5(F.col("line"))), F.length("line").cast("string").cast("binary"))
    per_line = scanned.groupBy(F.col("source"), digest.alias("digest")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("valid").cast("long")).alias("n_valid")
    )
    return per_line.groupBy("source").agg(
        F.sum("n").cast("long").alias("lines_read"),
        F.sum("n_valid").cast("long").alias("lines_valid"),
        (F.sum("n") - F.sum("n_valid")).cast("long").alias("lines_rejected"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_lines"),
    )
