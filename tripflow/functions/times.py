"""Date and time arithmetic on timezone-naive timestamps.

Trip timestamps have no time zone. Several Spark functions (``date_trunc``, ``date_format``,
``timestampdiff``) convert such values through the session time zone, which shifts them around daylight
saving transitions. These expressions avoid that conversion, so results are the same in every session.
"""

from __future__ import annotations

import calendar
from collections.abc import Collection, Iterable, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.schemas import TIMESTAMP_TYPE

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(moment: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is treated as midnight at the start of that day."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    return F.lit(moment.isoformat(sep=" ")).cast(TIMESTAMP_TYPE)


def is_on_day(moment: Column, day: date) -> Column:
    """Check whether the timestamp falls on ``day``, using a range filter to allow Parquet predicate pushdown."""
    return (moment >= timestamp_ntz_lit(day)) & (
        moment < timestamp_ntz_lit(day + timedelta(days=1))
    )


def is_in_dates(date_col: Column, dates: Iterable[date]) -> Column:
    """Check whether the date is in ``dates``. SQL literals are used to support dates before the year 1000."""
    return date_col.isin([F.expr(f"DATE'{day}'") for day in dates])


def trunc_to_month(moment: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(moment.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hour_start(moment: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return moment.cast("date").cast(TIMESTAMP_TYPE) + F.make_dt_interval(
        F.lit(0), F.hour(moment)
    )


def is_in_months(moment: Column, months: Collection[date | None]) -> Column:
    """Check whether the timestamp falls in ``months``, given as month start dates. None matches a null timestamp.

    Consecutive months are merged into range filters, which allow Parquet predicate pushdown.
    """
    date_ranges: list[list[date]] = []
    for month in sorted(month for month in months if month is not None):
        last_day = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        if date_ranges and (month - date_ranges[-1][1]).days <= 1:
            date_ranges[-1][1] = last_day
        else:
            date_ranges.append([month, last_day])
    predicates = [
        moment.between(
            timestamp_ntz_lit(start), timestamp_ntz_lit(datetime.combine(end, time.max))
        )
        for start, end in date_ranges
    ]
    return _any_of([*predicates, moment.isNull() if None in months else F.lit(False)])


def _any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR as a balanced tree to limit expression depth."""
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def epoch_seconds(moment: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(timestamp_ntz_lit(EPOCH), moment)


def to_timestamp_ntz_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_lit(EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
