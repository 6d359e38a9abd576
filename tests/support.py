"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fieldclock.sources.schemas import TABLES

START = datetime(2025, 3, 9)


def get_test_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def minutes_after_start(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def job(job_id: int, **changes) -> dict:
    """Build a slickline job row whose defaults pass every cleaning step."""
    return {
        "job_id": job_id,
        "job_no": f"T-{job_id}",
        "status": "complete",
        "equipment_name": "Slickline",
        "business_equipment_id": 226,
        "work_time": 1.0,
        "volume": 2.0,
        "quantity": 10,
        "amount": 20.0,
        "business_region_id": "UTE",
        "created_date": START,
        "well_site": "NBU 921-35-A",
        "site_id": 1,
        "contractor_id": 1,
        "worker_id": 1,
    } | changes


def make_interval(
    job_id: int | None, start: float | None, end: float | None, **changes
) -> dict:
    """Build a work interval row from bounds given in minutes after ``START``."""
    return {
        "job_id": job_id,
        "time_type": "Work",
        "start_time": None if start is None else minutes_after_start(start),
        "end_time": None if end is None else minutes_after_start(end),
        "worker_id": 1,
        "received_at": minutes_after_start(end or start or 0),
    } | changes


def make_ping(
    job_id: int | None, minutes: float, inside: bool = True, **changes
) -> dict:
    """Build a ping row at the centre of :func:`site`, or about 1 km north of it if ``inside`` is false."""
    position = {"latitude": 40.0 if inside else 40.01, "longitude": -109.0}
    timestamps = {
        "ping_time": minutes_after_start(minutes),
        "received_at": minutes_after_start(minutes),
    }
    return {"job_id": job_id, "worker_id": 1} | position | timestamps | changes


def site(site_id: int = 1, **changes) -> dict:
    return {
        "site_id": site_id,
        "latitude": 40.0,
        "longitude": -109.0,
        "fence_radius_m": 100.0,
    } | changes


def update(
    update_id: int, change_type: str, minutes: float, job_id: int, **changes
) -> dict:
    change_metadata = {
        "update_id": update_id,
        "change_type": change_type,
        "updated_at": minutes_after_start(minutes),
    }
    return change_metadata | job(job_id, **changes)


def make_delivery(
    file_id: int, file_type: str | None, content: bytes | None, minutes: float = 0
) -> dict:
    file_metadata = {
        "file_id": file_id,
        "file_name": f"extract {file_id}",
        "file_type": file_type,
    }
    return file_metadata | {
        "delivered_at": minutes_after_start(minutes),
        "file_bytes": content,
    }


def append_rows(data_dir: str | Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name])), part_path
    )


def write_tables(data_dir: str | Path, **tables: Iterable[dict]) -> str:
    """Write every table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in TABLES:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(sql))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def index_by_key(df: DataFrame, key: str) -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is repeated"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        list(zip(table.schema.names, table.schema.types, strict=True))
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
