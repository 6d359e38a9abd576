"""Strict parsers for spreadsheet cells. Invalid values become null.

Spark's built-in casts are too permissive here: they accept padding, ``1e3``, ``NaN`` and partial dates.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from fieldclock.functions.stats import finite_or_null
from fieldclock.functions.times import DAY, SECOND, add_micros, timestamp_literal

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Epochs (day 0) of Excel's two date systems.
_EXCEL_EPOCH_1900 = datetime(1899, 12, 30)
_EXCEL_EPOCH_1904 = datetime(1904, 1, 1)
# The 1900 system assigns this serial to the nonexistent 29 February 1900, so earlier serials need one day added.
_EXCEL_LEAP_BUG_SERIAL = 60


def normalize_column_name(name: str) -> str:
    """Lowercase a column name and remove underscores, so that ``jobID`` matches ``job_id``."""
    return name.lower().replace("_", "")


def invalid_type_message(field: StructField) -> str:
    return f"{field.name} is not a valid {field.dataType.simpleString()}"


def parse_text_cell(cell: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return cell
    patterns = {
        LongType(): INTEGER_PATTERN,
        DoubleType(): DECIMAL_PATTERN,
        TimestampNTZType(): TIMESTAMP_PATTERN,
    }
    value = when(cell.rlike(patterns[data_type]), cell.try_cast(data_type))
    return finite_or_null(value) if data_type == DoubleType() else value


def parse_numeric_cell(
    cell: Column, data_type: DataType, uses_1904_epoch: Column
) -> Column:
    """Parse the raw value of a numeric Excel cell. Return null if the target type is string."""
    if data_type == StringType():
        return lit(None)
    if data_type == LongType():
        # Integers may be stored as 161.0 or 4.34E9.
        decimal_value = cell.try_cast("decimal(38,19)")
        return coalesce(
            cell.try_cast("long"),
            when(decimal_value % 1 == 0, decimal_value.try_cast("long")),
        )
    number = finite_or_null(cell.try_cast("double"))
    return (
        number
        if data_type == DoubleType()
        else _excel_serial_to_timestamp(number, uses_1904_epoch)
    )


def _excel_serial_to_timestamp(serial: Column, uses_1904_epoch: Column) -> Column:
    """Convert a serial date in the workbook's date system to a timestamp, rounded to the nearest second."""
    offset_days = when(uses_1904_epoch, (_EXCEL_EPOCH_1904 - _EXCEL_EPOCH_1900).days)
    offset_days = offset_days.when(serial < _EXCEL_LEAP_BUG_SERIAL, 1).otherwise(0)
    seconds = (serial * (DAY / SECOND) + 0.5) + offset_days * (DAY / SECOND)
    in_range = (serial >= 0) & (
        seconds < (datetime.max - _EXCEL_EPOCH_1900).total_seconds()
    )
    return when(
        in_range,
        add_micros(timestamp_literal(_EXCEL_EPOCH_1900), floor(seconds) * SECOND),
    )
