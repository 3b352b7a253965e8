"""Keys and fixed-width codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def tenant_key(partner, local_id) -> Column:
    """Global key: tenant code followed by the local id, as decimal text with no separator."""
    return F.concat(_c(partner).cast("string"), _c(local_id).cast("string"))


def two_digit_code(*parts) -> Column:
    """Fixed-width code: each part as two digits with a leading zero.

    Null when any part is null, negative or above 99, so a code always has 2 x parts characters
    and ``decode_part`` can slice it by position.
    """
    ok = None
    pieces = []
    for p in parts:
        c = _c(p).cast("int")
        cond = c.between(0, 99)
        ok = cond if ok is None else (ok & cond)
        pieces.append(F.lpad(c.cast("string"), 2, "0"))
    return F.when(ok, F.concat(*pieces))


def decode_part(code, position: int) -> Column:
    """The integer stored at the 1-based two-digit ``position`` of a fixed-width code."""
    return F.substring(_c(code), 2 * position - 1, 2).try_cast("int")


def month_key(ts) -> Column:
    """Period key 'yyyy-MM'; its text order is time order."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_start(period_key) -> Column:
    """First day of a 'yyyy-MM' period key, as a date."""
    return F.to_date(F.concat(_c(period_key), F.lit("-01")))
