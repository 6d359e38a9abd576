"""Arithmetic on ``timestamp_ntz`` columns. All results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, floor, lit, trunc

MINUTES_PER_DAY = 1440

# Durations are in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` alone would interpret the value in the system time zone."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds. Avoids ``timestamp_diff``, which depends on the session time zone and DST."""
    return call_function("div", end - start, _one_micro())


def interval_micros() -> Column:
    """Return a time log row's duration: null if either timestamp is missing, negative if they are reversed."""
    return micros_between(col("start_time"), col("end_time"))


def sum_micros(micros: Column) -> Column:
    """Sum durations, defaulting to 0. Uses a double, which is exact for totals of centuries and can't overflow."""
    return coalesce(F.sum(micros.cast("double")), lit(0.0))


def sum_whole_minutes(micros: Column, weight: Column | int = 1) -> Column:
    """Sum durations and round down to whole minutes, defaulting to 0.

    Whole and fractional seconds are summed separately, which is exact even when a microsecond total would overflow.
    """
    seconds = F.sum(call_function("div", micros, lit(SECOND)) * weight)
    remainder_micros = F.sum(micros % SECOND * weight)
    return coalesce(floor((seconds + floor(remainder_micros / SECOND)) / 60), lit(0))


def add_micros(moment: Column, micros: Column | float) -> Column:
    return moment + _one_micro() * micros


def epoch_micros(moment: Column) -> Column:
    return micros_between(_epoch(), moment)


def hour_number(moment: Column) -> Column:
    """Return whole hours since the epoch. Used to split jobs with many rows into hourly buckets."""
    return floor((moment - _epoch()).cast("long") / (HOUR // SECOND))


def month_start(moment: Column) -> Column:
    return trunc(moment.cast("date"), "month")


def _epoch() -> Column:
    return timestamp_literal(datetime(1970, 1, 1))


def _one_micro() -> Column:
    return expr("INTERVAL '0.000001' SECOND")
