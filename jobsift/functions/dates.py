"""Lenient date parsing into wall-clock ``timestamp_ntz`` values, and ages in whole days.

Nothing here depends on the session time zone: parts are extracted with regular
expressions, assembled with ``try_make_timestamp_ntz`` and shifted by their stated offset.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.text import once, strip

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]

ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}(?:$|[T ])"
_ISO_FULL = (r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?"
             r" ?(Z|[+-]\d{2}(?::?\d{2})?)?$")
_NUMERIC_DMY = r"^(\d{1,2})([/.-])(\d{1,2})\2(\d{4})$"
_NUMERIC_MDY = r"^(\d{1,2})([/.-])(\d{1,2})\2(\d{4})$"
_DAY_MONTH_YEAR = r"^(\d{1,2}) +([A-Za-z]+)\.?,? +(\d{4})$"


def _month_map() -> Column:
    pairs = []
    for i, name in enumerate(MONTHS, start=1):
        pairs += [F.lit(name), F.lit(i)]
        if name[:3] != name:
            pairs += [F.lit(name[:3]), F.lit(i)]
    pairs += [F.lit("sept"), F.lit(9)]
    return F.create_map(*pairs)


def _int(c: Column, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit("")).try_cast("int")


def _ymd(y: Column, m: Column, d: Column) -> Column:
    return F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))


def _iso(v: Column, to_utc: bool) -> Column:
    p = _ISO_FULL
    frac = F.regexp_extract(v, p, 7)
    seconds = F.coalesce(_int(v, p, 6), F.lit(0)).cast("decimal(16,6)") + F.when(
        frac != "", F.concat(F.lit("0."), F.substring(frac, 1, 6)).try_cast("decimal(16,6)")
    ).otherwise(F.lit(0).cast("decimal(16,6)"))
    ts = F.try_make_timestamp_ntz(_int(v, p, 1), _int(v, p, 2), _int(v, p, 3),
                                  F.coalesce(_int(v, p, 4), F.lit(0)),
                                  F.coalesce(_int(v, p, 5), F.lit(0)), seconds)
    ts = F.when(v.rlike(p), ts)
    if not to_utc:
        return ts
    off = F.regexp_extract(v, p, 8)
    digits = F.regexp_replace(off, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.coalesce(F.substring(digits, 2, 2).try_cast("int"), F.lit(0))
    minutes = F.coalesce(F.substring(digits, 4, 2).try_cast("int"), F.lit(0))
    shift = F.when((off == "") | (off == "Z"), F.lit(0)).otherwise(sign * (hours * 60 + minutes))
    return F.timestamp_add("MINUTE", -shift, ts)


def _day_month_name(v: Column) -> Column:
    p = _DAY_MONTH_YEAR
    month = F.try_element_at(_month_map(), F.lower(F.regexp_extract(v, p, 2)))
    return F.when(v.rlike(p), _ymd(_int(v, p, 3), month, _int(v, p, 1)))


def parse_deadline(c: Column | str) -> Column:
    """Parse a deadline as written by people.

    ``YYYY-MM-DD`` followed by the end, ``T`` or a space is read as ISO only, keeping the
    wall-clock time and dropping any offset. Other text is day-first ``D/M/Y`` (with ``/``,
    ``-`` or ``.``), falling back to month-first when day-first is impossible, or
    ``D Month YYYY``. Anything else, and impossible dates, give null.
    """
    def parsed(v: Column) -> Column:
        p = _NUMERIC_DMY
        a, b, y = _int(v, p, 1), _int(v, p, 3), _int(v, p, 4)
        numeric = F.when(v.rlike(p), F.coalesce(_ymd(y, b, a), _ymd(y, a, b)))
        return (F.when(v == "", F.lit(None).cast("timestamp_ntz"))
                .when(v.rlike(ISO_SHAPE), _iso(v, to_utc=False))
                .otherwise(F.coalesce(numeric, _day_month_name(v))))

    return once(strip(c), parsed)


def parse_post_date(c: Column | str) -> Column:
    """Parse a post date into UTC wall-clock time.

    ISO dates and date-times are shifted to UTC by their offset (none means UTC);
    ``M/D/Y`` (with ``/``, ``-`` or ``.``) is month-first, but day-first when the first number
    exceeds 12; ``D Month YYYY`` is also read. Anything else gives null.
    """
    def parsed(v: Column) -> Column:
        p = _NUMERIC_MDY
        a, b, y = _int(v, p, 1), _int(v, p, 3), _int(v, p, 4)
        numeric = F.when(v.rlike(p), F.coalesce(_ymd(y, a, b), _ymd(y, b, a)))
        return (F.when(v == "", F.lit(None).cast("timestamp_ntz"))
                .when(v.rlike(ISO_SHAPE), _iso(v, to_utc=True))
                .otherwise(F.coalesce(numeric, _day_month_name(v))))

    return once(strip(c), parsed)


def as_of_ts(as_of: date | datetime | str | Column) -> Column:
    """A ``timestamp_ntz`` literal for an as-of date (midnight) or date-time; a column stays as it is."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, datetime):
        s = as_of.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(as_of, date):
        s = as_of.isoformat() + " 00:00:00"
    else:
        s = str(as_of) if len(str(as_of)) > 10 else f"{as_of} 00:00:00"
    return F.lit(s).cast("timestamp_ntz")


def as_of_date(as_of: date | datetime | str) -> Column:
    return F.to_date(as_of_ts(as_of))


def age_days(ts: Column, as_of: date | datetime | str | Column) -> Column:
    """Whole days from ``ts`` to the as-of time, floored (negative for future dates)."""
    micros = F.timestamp_diff("MICROSECOND", ts, as_of_ts(as_of))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def epoch_millis_to_iso_utc(ms: Column) -> Column:
    """Epoch milliseconds as ``YYYY-MM-DDTHH:MM:SS+00:00`` text."""
    ts = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
