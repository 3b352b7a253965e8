"""Small helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 7, 1)
MONEY_SUM = "decimal(25,2)"


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def default_run_ts(as_of) -> dt.datetime:
    """Load stamp when none is given: midnight of ``as_of``, so reruns are reproducible."""
    d = as_date(as_of)
    return dt.datetime(d.year, d.month, d.day)


def zero() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def dsum(x, cond=None) -> Column:
    """Decimal sum, optionally conditional, with 0 instead of null."""
    v = F.when(cond, x) if cond is not None else x
    return F.coalesce(F.sum(v), zero()).cast(MONEY_SUM)


def csum(cond) -> Column:
    """Count of rows satisfying ``cond``."""
    return F.count(F.when(cond, F.lit(1)))


def first_of_month(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, 1)


def prev_month_start(as_of) -> dt.date:
    """First day of the month before the month of ``as_of``."""
    d = first_of_month(as_date(as_of))
    return (d - dt.timedelta(days=1)).replace(day=1)
