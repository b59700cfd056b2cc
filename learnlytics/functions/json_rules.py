"""How a raw JSON line becomes typed columns.

A line is valid when, after trimming white space, it is exactly one complete JSON object: keys
quoted, single-quoted strings allowed, ``{}`` valid; blank, truncated, array, scalar, ``null``,
control-character lines and lines with text after the object are not.

Spark's JSON reader stops after the first value, so text after ``}`` would go unnoticed. Each
line is therefore parsed as the first element of an array whose second element is an end mark: the
result must be exactly these two, so a ``]`` or a second object inside the line cannot end the array
early. One parse per line yields both the validity and every field as text; the typing rules below
then cast the text:

- text: the value as text (numbers as written), NULL when the key is missing or null;
- int: a number or numeric text truncated toward zero; 0 when missing or null; NULL when not
  numeric or outside int range;
- dec1: rounded half-up to one decimal; NULL when not numeric;
- money: decimal(18,4); timestamps: ``yyyy-MM-dd HH:mm:ss`` read as UTC.

The rules are written as SQL text so that a whole log's projection is one ``selectExpr``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers are cast through a wide decimal so that "7.9" and 7.9 truncate to 7 and "1e3" reads.
WIDE_DECIMAL = "decimal(38,18)"
TIME_PATTERN = "yyyy-MM-dd HH:mm:ssX"
OBJECT_END = r"\\}\\s*$"
# Key of the end mark; its value is the length of the line.
END_MARK = "__end"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def object_ddl(keys: Iterable[str]) -> str:
    """``array<struct<...>>`` with every key read as text."""
    names = list(dict.fromkeys([*keys, END_MARK]))
    return "array<struct<" + ",".join(f"{quote(k)}:string" for k in names) + ">>"


def parse_sql(line: str, keys: Iterable[str]) -> str:
    return f"""from_json(concat('[', {line}, ',{{"{END_MARK}":"', length({line}), '"}}]'), '{object_ddl(keys)}')"""


def is_object_sql(parsed: str, line: str) -> str:
    return (
        f"coalesce(size({parsed}) = 2 AND get({parsed}, 0) IS NOT NULL "
        f"AND get({parsed}, 1).{END_MARK} = length({line}) AND regexp_like({line}, '{OBJECT_END}'), false)"
    )


def rows_sql(parsed: str, line: str) -> str:
    """The object of a valid line as a row; no row for any other line."""
    return f"inline(CASE WHEN {is_object_sql(parsed, line)} THEN slice({parsed}, 1, 1) END)"


def int_sql(text: str, missing_zero: bool = True) -> str:
    value = f"try_cast(try_cast({text} AS {WIDE_DECIMAL}) AS int)"
    return f"CASE WHEN {text} IS NULL THEN {'0' if missing_zero else 'CAST(NULL AS int)'} ELSE {value} END"


def dec1_sql(text: str, missing_zero: bool = False) -> str:
    value = f"try_cast(try_cast({text} AS {WIDE_DECIMAL}) AS decimal(10,1))"
    return f"coalesce({value}, CAST(0 AS decimal(10,1)))" if missing_zero else value


def money_sql(text: str) -> str:
    return f"try_cast(try_cast({text} AS {WIDE_DECIMAL}) AS decimal(18,4))"


def timestamp_sql(text: str) -> str:
    return f"try_to_timestamp(concat({text}, 'Z'), '{TIME_PATTERN}')"


def first_sql(keys: Iterable[str]) -> str:
    cols = [quote(k) for k in keys]
    return cols[0] if len(cols) == 1 else f"coalesce({', '.join(cols)})"


# Column forms of the same rules, for use inside DataFrame code.

def is_json_object(line: Column) -> Column:
    """True exactly when ``line`` is one complete JSON object (never NULL)."""
    end = F.concat(F.lit(f',{{"{END_MARK}":"'), F.length(line).cast("string"), F.lit('"}]'))
    parsed = F.from_json(F.concat(F.lit("["), line, end), object_ddl([]))
    ended = F.get(parsed, 1)[END_MARK] == F.length(line).cast("string")
    ok = (F.size(parsed) == 2) & F.get(parsed, 0).isNotNull() & ended & F.regexp_like(line, F.lit(r"\}\s*$"))
    return F.coalesce(ok, F.lit(False))


def as_timestamp(text: Column) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(TIME_PATTERN))
