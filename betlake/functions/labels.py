"""Classification expressions: bands, channels, names, ages, settlement state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from betlake.functions.keys import _c


def band(value, edges: list, labels: list, otherwise=None) -> Column:
    """First label whose upper edge (inclusive) is >= value; ``otherwise`` above the last edge.

    ``band(x, [9, 19, 29], [1, 2, 4], 5)`` gives 1 for x <= 9, 2 for x <= 19, 4 for x <= 29, else 5.
    """
    v = _c(value)
    expr = None
    for edge, label in zip(edges, labels):
        cond = v <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


# Age bands of the player dimension: (lowest age, highest age, label); ages outside them get
# AGE_BAND_OTHER.
AGE_BANDS = [
    (18, 22, "18 a 22"),
    (23, 32, "23 a 32"),
    (33, 42, "33 a 42"),
    (43, 52, "43 a 52"),
    (53, 57, "53 a 57"),
    (58, 67, "58 a 67"),
]
AGE_BAND_TOP = (68, "68 o más")
AGE_BAND_OTHER = "No Aplica"


def age_years(birth_date, as_of) -> Column:
    """Whole years between a birth date and ``as_of``: floor(days / 365.25)."""
    return F.floor(F.datediff(F.lit(as_of).cast("date"), _c(birth_date)) / F.lit(365.25)).cast("int")


def age_band(age) -> Column:
    a = _c(age)
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = a.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(a >= AGE_BAND_TOP[0], AGE_BAND_TOP[1]).otherwise(AGE_BAND_OTHER)


def channel_label(raw, case_sensitive: bool = True) -> Column:
    """Device text to channel: containing MOBILE -> 'MOBILE', else WEB -> 'WEB', else 'revisar'."""
    t = _c(raw) if case_sensitive else F.upper(_c(raw))
    return (F.when(t.contains("MOBILE"), "MOBILE")
            .when(t.contains("WEB"), "WEB")
            .otherwise("revisar"))


def full_name(first, middle) -> Column:
    """First name, plus a blank and the middle name when there is one; text kept as stored."""
    return F.when(_c(middle).isNotNull(), F.concat(_c(first), F.lit(" "), _c(middle))).otherwise(_c(first))


def settlement_status(resolution_ts, start_ts, as_of) -> Column:
    """'Resuelta' if resolved before as_of; 'Pendiente' if resolved on as_of or the fixture starts
    on/after as_of; else 'No Saldada'. A future resolution falls through to the fixture test."""
    day = F.lit(as_of).cast("date")
    res_d = F.to_date(_c(resolution_ts))
    return (F.when(res_d < day, "Resuelta")
            .when((res_d == day) | (F.to_date(_c(start_ts)) >= day), "Pendiente")
            .otherwise("No Saldada"))


def second_of(ts) -> Column:
    """Timestamp truncated to the second (works for timestamps with and without zone)."""
    return F.date_trunc("second", _c(ts))


def safe_pct(part, total) -> Column:
    """part / total * 100 rounded half-up to 2 decimals as decimal(5,2); 0 when total is 0."""
    return (F.when(_c(total) != 0, F.round(_c(part) / _c(total) * 100, 2))
            .otherwise(F.lit(0)).cast("decimal(5,2)"))


def proper_case(text) -> Column:
    """Trimmed text with the first letter upper-case and the rest lower-case."""
    t = F.trim(_c(text))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
