"""Date and time expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    make_dt_interval,
    substring,
    to_date,
    trunc,
)

# Weekday labels used in reports, starting with Monday.
WEEKDAY_NAMES = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)


def date_literal(day: date) -> Column:
    """Build a date literal via an ISO string to avoid time zone and calendar conversions."""
    return lit(day.isoformat()).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def format_month(timestamp: Column | str) -> Column:
    """Format a date or timestamp as `YYYY-MM`."""
    return substring(to_date(timestamp).cast("string"), 1, 7)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def weekday_name(weekday: Column, names: Sequence[str] = WEEKDAY_NAMES) -> Column:
    """Return the label for an ISO weekday number."""
    return element_at(lit(list(names)), weekday)


def time_between(start: str, end: str) -> Column:
    """Return the wall-clock interval between two local timestamps, ignoring daylight saving."""
    return col(end) - col(start)


def hours_interval(hours: int) -> Column:
    """Build an interval of `hours` hours for comparison with `time_between`."""
    return make_dt_interval(lit(0), lit(hours))
