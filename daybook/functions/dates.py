"""Calendar helpers for run dates, cursors and business days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_date(text: Column) -> Column:
    """Read ``year-month-day`` text with or without zero padding (``2021-9-7``)."""
    return F.try_to_date(F.trim(text), "yyyy-M-d")


def date_parts(year: Column, month: Column, day: Column) -> Column:
    """The DATE of three calendar parts, NULL if any is NULL or they name no real day."""
    zero = F.lit(0)
    return F.to_date(F.try_make_timestamp_ntz(year, month, day, zero, zero, zero))


def as_date(value: str | dt.date) -> dt.date:
    """Accept a ``YYYY-MM-DD`` string or a date for job parameters."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value))
