"""Time handling for raw telemetry.

Platform APIs and gateway files write times as ISO-8601 text in several
dialects: with ``Z``, with an offset, with no zone (meaning UTC), with up to
nine fractional digits, padded with blanks, or as junk. Everything here is a
built-in Spark expression, so parsing stays inside whole-stage codegen and
never depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern used once the text is known to carry a zone; the optional fraction
# accepts 1 to 9 digits and keeps microseconds (extra digits are cut).
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# Whole-string shape of an accepted ISO-8601 date-time.
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_ZONED_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

# Leading and trailing white space as Python's str.strip() sees it: Unicode
# White_Space plus the ASCII information separators.
_EDGE_WS = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, CR, NBSP...)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


# Blanks trimmed around time text: space, tab, newline, carriage return,
# vertical tab and form feed.
_TIME_BLANKS = " \t\n\r\x0b\x0c"


def parse_iso(col: Column | str, *, require_zone: bool = False) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; anything else gives NULL.

    The text is trimmed first. A missing zone means UTC unless
    ``require_zone`` is set, in which case such text is rejected. Date-only
    values, the compact ``20261005T100000`` form, out-of-range fields and
    free text all give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.btrim(c, F.lit(_TIME_BLANKS))
    shape = _ZONED_SHAPE if require_zone else _ISO_SHAPE
    zoned = F.when(s.rlike(_HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(shape), F.try_to_timestamp(zoned, F.lit(_ISO_PATTERN)))


def utc_date(col) -> F.Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(col, F.current_timezone()))


def to_iso(col: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC."""
    c = F.col(col) if isinstance(col, str) else col
    utc_wall = F.to_utc_timestamp(c, F.current_timezone())
    return F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def duration_ms(start: Column | str, end: Column | str) -> Column:
    """End minus start in whole milliseconds, truncated toward zero.

    Negative durations are kept; NULL when either side is NULL. The
    microsecond difference is divided exactly (as a decimal) and then cut,
    which avoids the float rounding that would turn 1001 ms into 1000.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = (F.unix_micros(e) - F.unix_micros(s)).cast("decimal(20,0)")
    return (micros / F.lit(1000)).cast("long")


def as_timestamp(value) -> Column:
    """A timestamp literal for an instant given as ISO text or a datetime.

    Naive datetimes and zone-less text are taken as UTC. The literal is
    folded into the plan, so every comparison against it is a constant.
    """
    return F.lit(to_datetime(value))


def to_datetime(value) -> _dt.datetime:
    """Normalise an instant given as text or datetime to an aware UTC datetime."""
    if isinstance(value, _dt.datetime):
        dt = value
    else:
        text = str(value).strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        dt = _dt.datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=_dt.timezone.utc)
    return dt.astimezone(_dt.timezone.utc)


def hours(n: float) -> _dt.timedelta:
    return _dt.timedelta(hours=n)
