"""Date expressions: UTC dates of instants, month keys, labels and windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_value(value: Column | str | dt.date) -> Column:
    """A date column from a column, a ``yyyy-MM-dd`` string or a ``datetime.date``."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(value).cast("date")


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of an ISO-8601 timestamp text such as ``2024-08-31T20:00:00Z``.

    Computed from seconds since the epoch, so the session time zone never shifts it.
    """
    seconds = F.unix_seconds(F.try_to_timestamp(_col(c)))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def month_key(c: Column | str) -> Column:
    """Date to the integer month key ``yyyyMM``."""
    c = _col(c)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def month_label(key: Column | str) -> Column:
    """Month key ``202409`` to its display label ``Sep 2024``."""
    key = _col(key)
    first_day = F.make_date(F.floor(key / 100).cast("int"), (key % 100).cast("int"), F.lit(1))
    return F.date_format(first_day, "MMM yyyy")


def months_before(as_of: Column | str | dt.date, months: int) -> Column:
    """``as_of`` minus whole calendar months, clamped to the month's last day."""
    return F.add_months(date_value(as_of), -months)


def snapshot_date(as_of: Column | str | dt.date | None = None) -> Column:
    """The snapshot day: the given date, else today's date in the session zone."""
    return F.current_date() if as_of is None else date_value(as_of)
