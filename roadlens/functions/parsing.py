"""Parsing raw text columns into typed values.

Incident times arrive as text: usually ``YYYY-MM-DD HH:MM:SS``, sometimes with a
``.000000000`` fraction or without leading zeros, and sometimes junk.  A value
counts as a time only when the whole text is year-month-day, optionally
followed by a space and ``H:MM:SS`` with an optional fraction; anything else,
including a bare year or ``03/05/2019``, becomes NULL.  Each row is judged on
its own (no format is inferred from other rows).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: year-month-day, month and day with or without a leading zero,
# then optionally " H:MM:SS" with an optional fractional part.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Text -> ``timestamp_ntz`` (local time, no zone); NULL when the text does not parse.

    The shape check runs first; the cast then rejects impossible calendar
    values such as February 30th.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_date(c) -> Column:
    """``YYYY-M-D`` text (zeros optional) -> date; NULL for empty or other text."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def nan_to_null(c) -> Column:
    """NaN -> NULL, so that comparisons such as ``x > 0`` treat it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock.

    For zone-less timestamps the difference is taken on the local clock
    values themselves, independent of the session time zone (a span across a
    daylight-saving change keeps its written length).
    """
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def minutes_between(start, end) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def wall_clock_instant(c) -> Column:
    """A ``timestamp`` whose UTC reading equals the zone-less local value.

    Event-time windows align to UTC day boundaries; mapping local clock values
    this way makes a one-day window a local calendar day in any session zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(micros_between(epoch, _col(c)))


def year_prefix_range(c, first_year: int, last_year: int) -> Column:
    """A cheap text-range test implied by "parses and lies in [first_year, last_year]".

    Every such text starts with a year in that range, so it sorts between the
    two year strings.  Parquet can use this comparison to skip row groups, so it
    goes in front of the exact (unpushable) parse-and-compare test.
    """
    c = _col(c)
    return (c >= F.lit(f"{first_year:04d}")) & (c < F.lit(f"{last_year + 1:04d}"))
