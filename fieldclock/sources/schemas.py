"""Explicit schemas for the platform's tables. No schema is inferred on read."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


JOBS = _schema(
    job_id=_LONG,
    job_no=_TEXT,
    status=_TEXT,
    equipment_name=_TEXT,
    business_equipment_id=_LONG,
    work_time=_DOUBLE,
    volume=_DOUBLE,
    quantity=_LONG,
    amount=_DOUBLE,
    business_region_id=_TEXT,
    created_date=_TIME,
    well_site=_TEXT,
    site_id=_LONG,
    contractor_id=_LONG,
    worker_id=_LONG,
    start_date=_TIME,
    complete_date=_TIME,
    notes=_TEXT,
)

# The time log as recorded by district offices; the server adds the received_at timestamp.
TIME_SHEET = _schema(
    job_id=_LONG,
    time_type=_TEXT,
    start_time=_TIME,
    end_time=_TIME,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    worker_id=_LONG,
)

TIME_LOG = StructType(TIME_SHEET.fields + _schema(received_at=_TIME).fields)

GPS_PINGS = _schema(
    job_id=_LONG,
    worker_id=_LONG,
    ping_time=_TIME,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    received_at=_TIME,
)

JOB_UPDATES = StructType(
    _schema(update_id=_LONG, change_type=_TEXT, updated_at=_TIME).fields + JOBS.fields
)

EXTRACT_FILES = _schema(
    file_id=_LONG,
    file_name=_TEXT,
    file_type=_TEXT,
    delivered_at=_TIME,
    file_bytes=BinaryType(),
)

WELL_SITES = _schema(
    site_id=_LONG,
    well_site=_TEXT,
    business_region_id=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    fence_radius_m=_DOUBLE,
)

CONTRACTORS = _schema(contractor_id=_LONG, contractor_name=_TEXT, home_region=_TEXT)

TABLES = {
    "jobs": JOBS,
    "time_log": TIME_LOG,
    "gps_pings": GPS_PINGS,
    "job_updates": JOB_UPDATES,
    "extract_files": EXTRACT_FILES,
    "well_sites": WELL_SITES,
    "contractors": CONTRACTORS,
}
