"""Built-in column expressions (JVM-side, inside whole-stage codegen) used across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim(c: Column | str) -> Column:
    """Drop trailing spaces, as key comparison in the warehouse ignores them."""
    return F.rtrim(_col(c))


def canonical(c: Column | str, values: Iterable[str]) -> Column:
    """Map a coded text value to its canonical spelling, ignoring case and surrounding spaces."""
    key = F.lower(F.trim(_col(c)))
    expr = None
    for value in values:
        hit = key == F.lit(value.lower())
        expr = F.when(hit, F.lit(value)) if expr is None else expr.when(hit, F.lit(value))
    return expr


def canonical_nospace(c: Column | str, values: Iterable[str]) -> Column:
    """Map to the canonical spelling ignoring case and every space ('No Show' is 'NoShow')."""
    key = F.lower(F.replace(_col(c), F.lit(" "), F.lit("")))
    expr = None
    for value in values:
        hit = key == F.lit(value.replace(" ", "").lower())
        expr = F.when(hit, F.lit(value)) if expr is None else expr.when(hit, F.lit(value))
    return expr


def trimmed_int(c: Column | str) -> Column:
    """Integer value of trimmed text, null when it is not an integer."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def day_of(c: Column | str) -> Column:
    return F.to_date(_col(c))


def month_str(c: Column | str) -> Column:
    """yyyy-MM of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def ratio(num: Column | str, den: Column | str) -> Column:
    """A ratio of sums as a double; null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, read from its calendar fields
    so that the session time zone (and its daylight-saving shifts) never enters."""
    t = _col(c)
    days = F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
    clock = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * F.lit(1_000_000)
    seconds = (F.date_format(t, "ss.SSSSSS").cast("decimal(8,6)") * 1_000_000).cast("long")
    return days + clock + seconds


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes between two zone-less timestamps as a double (microsecond precision)."""
    return (ntz_micros(end) - ntz_micros(start)) / F.lit(60_000_000.0)


def age_years(birth: Column | str, on: Column | str) -> Column:
    """Completed years from birth date to a date (negative for births after it)."""
    b, d = _col(birth), _col(on)
    years = F.year(d) - F.year(b)
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
