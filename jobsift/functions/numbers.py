"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.text import strip

PLAIN_NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def round_half_up(c: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero as the shortest decimal text of
    the double shows them (Spark's ``round`` on doubles works on that decimal form)."""
    return F.round(c.cast("double"), places)


def plain_number(c: Column | str) -> Column:
    """The trimmed text as a double when it is wholly a plain decimal number, else null."""
    v = strip(c)
    return F.when(v.rlike(PLAIN_NUMBER), v.try_cast("double"))


def ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den`` as a double, or ``default`` when the denominator is zero or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(default))
