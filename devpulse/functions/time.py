"""Time expressions over zone-less UTC timestamps (``timestamp_ntz``).

Every expression here reads only the wall-clock fields of its input, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# ISO-8601 text: date, then hours and minutes, seconds, and a Z or an offset, each optional.
_ISO = r"(?i)^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:[.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole clock-hour boundaries crossed from ``start`` to ``end``.

    10:59 to 11:01 is 1 and 10:01 to 10:59 is 0; the result is negative when
    ``end`` is earlier. NULL when either side is NULL.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(e.cast("date"), s.cast("date")).cast("long")
    return days * 24 + (F.hour(e) - F.hour(s)).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    s, e = _col(start), _col(end)
    return F.datediff(e.cast("date"), s.cast("date")).cast("long")


def week_start(ts: Column | str) -> Column:
    """Monday 00:00 of the week holding ``ts``, as ``timestamp_ntz``."""
    return F.trunc(_col(ts).cast("date"), "week").cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """Day 1 00:00 of the month holding ``ts``, as ``timestamp_ntz``."""
    return F.trunc(_col(ts).cast("date"), "month").cast("timestamp_ntz")


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 text into a zone-less UTC ``timestamp_ntz``.

    Text with a ``Z`` or an offset is converted to UTC; text without a zone
    is read as UTC, whatever the session zone. Seconds, or the whole time of
    day, may be left out. Any other text (a bare time, a year and month)
    gives NULL, so callers can tell it from a missing value by testing the input.
    """
    t = F.trim(_col(text))
    date, minutes, seconds, zone = (F.regexp_extract(t, _ISO, i) for i in range(1, 5))
    or_else = lambda part, default: F.when(part == "", default).otherwise(part)
    whole = F.concat(date, F.lit("T"), or_else(minutes, "00:00"), or_else(seconds, ":00"), or_else(F.upper(zone), "Z"))
    instant = F.when(t.rlike(_ISO), F.try_to_timestamp(whole))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def ntz_literal(value) -> Column:
    """A Python datetime as a ``timestamp_ntz`` literal, whatever the time zones.

    A bare ``lit(datetime)`` becomes a zoned timestamp through the Python
    process's local zone; going through text keeps the wall-clock value.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
