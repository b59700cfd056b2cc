"""IPv4 addresses as unsigned 32-bit numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def ipv4_to_long(ip: Column) -> Column:
    """``a.b.c.d`` to ``a*2^24 + b*2^16 + c*2^8 + d``; NULL unless exactly four parts of 0-255."""
    parts = [F.regexp_extract(ip, _DOTTED, i).try_cast("long") for i in range(1, 5)]
    ok = F.coalesce(F.regexp_like(ip, F.lit(_DOTTED)), F.lit(False))
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, value)
