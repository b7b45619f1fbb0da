"""Date and time column expressions.

Every parser is strict and total: text that does not name a real calendar
date or hour becomes NULL instead of failing the job, so one bad row never
stops a load. Results are UTC; callers run with a UTC session (see
`agrolens.session.ensure_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted for calendar days and for hours.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c) -> Column:
    """'yyyy-MM-dd' text to DATE; anything else (including '2023-02-29') is NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_day_prefix(c) -> Column:
    """The calendar day of an ISO date or timestamp text, or NULL."""
    c = _col(c)
    return parse_day(F.substring(c, 1, 10))


def parse_hour(c) -> Column:
    """'yyyy-MM-ddTHH:mm' text naming a real date and hour to a UTC TIMESTAMP, else NULL."""
    c = _col(c)
    return F.when(c.rlike(HOUR_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm")))


def hour_day(c) -> Column:
    """Calendar date of a valid hour text, else NULL."""
    return F.to_date(parse_hour(c))


def format_day(c) -> Column:
    """A timestamp as its UTC calendar day text 'yyyy-MM-dd'."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def month_text(c) -> Column:
    """A date or timestamp as 'yyyy-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def epoch_to_timestamp(c) -> Column:
    """Epoch seconds (whole or fractional) to a TIMESTAMP."""
    return F.timestamp_seconds(_col(c))


def epoch_to_iso(c) -> Column:
    """Epoch seconds to UTC text like '2024-02-29T23:00:00Z'."""
    return F.date_format(F.timestamp_seconds(_col(c)), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def in_periods(c, periods) -> Column:
    """True when timestamp `c` lies in one of the half-open [start, end) periods.

    `periods` is a list of (start, end) date or timestamp texts. Plain
    comparisons on the bare column push down to the Parquet scan.
    """
    c = _col(c)
    cond = None
    for start, end in periods:
        part = (c >= F.lit(start).cast("timestamp")) & (c < F.lit(end).cast("timestamp"))
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(True)


def filter_date_range(df, column: str, start: str, end: str, inclusive_end: bool = False):
    """Restrict `df` to rows whose `column` lies from `start` to `end`.

    The end is exclusive, as for satellite scenes; with `inclusive_end` the
    whole end day is kept, as for weather periods.
    """
    c = F.col(column)
    lo = F.lit(start).cast("timestamp")
    if inclusive_end:
        hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp")
    else:
        hi = F.lit(end).cast("timestamp")
    return df.where((c >= lo) & (c < hi))
