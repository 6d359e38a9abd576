"""Ingest and validate the extract files delivered by district offices.

``source`` is a data directory with an ``extract_files`` table, or a plain directory of workbooks and CSV files.
Rejected files and rows are written, with the rejection reason, to a table whose name ends in ``quarantine``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from fieldclock.operators.frames import latest_per_key, fill_missing_labels, union_all
from fieldclock.plans.cleaning import clean_recorded_time
from fieldclock.session import map_concurrently, run_concurrently
from fieldclock.sources import extracts, inference, schemas
from fieldclock.sources.extracts import CSV, JOBS, TIME_LOG, XLSX, is_valid_row
from fieldclock.sources.tables import (
    create_local_dataframe,
    read_output,
    read_table,
    write_table,
)
from fieldclock.sources.workspace import materialize, new_folder

_CELL_SCHEMA = (
    "column_name string, column_type string, bigint_value long, double_value double, timestamp_value timestamp_ntz, "
    "string_value string"
)


def ingest_job_workbooks(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load the first sheet of every workbook into the typed table ``jobs``."""
    return _ingest(spark, source, output_dir, XLSX, JOBS)


def ingest_time_log_sheets(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load the time sheet of every workbook into the typed table ``time_log``."""
    return _ingest(spark, source, output_dir, XLSX, TIME_LOG)


def ingest_job_csv(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load every CSV extract into the typed table ``jobs``."""
    return _ingest(spark, source, output_dir, CSV, JOBS).drop("row_no")


def audit_extract_files(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Report each file's read status and its counts of valid and invalid job rows."""
    output_dir = output_dir or new_folder(spark, "file-audit")
    typed_rows = extracts.load_typed_sheet(extracts.read_extracts(spark, source), JOBS)
    write_table(extracts.rejects(typed_rows), output_dir, "quarantine")
    audit = typed_rows.groupBy("file_id").agg(
        F.max("outcome").alias("outcome"),
        count_if(is_valid_row()).alias("n_good"),
        (count("row_no") - count_if(is_valid_row())).alias("n_bad"),
        count_distinct(when(is_valid_row(), col("job_id"))).alias("n_jobs"),
        bool_or("has_log_sheet").alias("has_log_sheet"),
    )
    return write_table(audit, output_dir, "audit")


def infer_csv_schema(spark: SparkSession, source: str) -> DataFrame:
    """Infer the narrowest type of each CSV column across all files, and count its values by type."""
    columns = extracts.csv_columns(extracts.read_extracts(spark, source, CSV))
    return inference.count_field_kinds(columns).withColumn(
        "inferred_type", inference.narrowest_type()
    )


def ingest_csv_inferred(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    min_share: float = 0.95,
) -> DataFrame:
    """Load all columns of the readable CSV files, including unknown ones, into ``records`` with inferred types.

    A column is numeric or timestamp if at least ``min_share`` of its non-empty values parse as that type. Records
    with non-conforming values are quarantined. With ``min_share=1``, one such value makes it a string column instead.
    """
    if not 0.5 < min_share <= 1:
        raise ValueError("min_share must be above 0.5 and at most 1.")
    output_dir = output_dir or new_folder(spark, "inferred")
    files = extracts.read_extracts(spark, source, CSV)
    schema = inference.infer_schema(extracts.csv_columns(files), min_share)
    aliases = [f"value_{position}" for position in range(len(schema))]
    typed_rows = materialize(
        extracts.type_cells(
            extracts.decode_csv_columns(files, schema.names), schema, aliases
        )
    )
    write_table(extracts.rejects(typed_rows), output_dir, "quarantine")
    valid = typed_rows.filter(is_valid_row()).select("file_id", *aliases)
    return write_table(
        valid.toDF(*_deduplicate_column_names(["source_file_id", *schema.names])),
        output_dir,
        "records",
    )


def ingest_workbooks_inferred(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    sheet_name: str | None = None,
) -> DataFrame:
    """Load all columns of one sheet per workbook (the first by default) into ``records`` with inferred types.

    A column is bigint, double or timestamp only if all its cells across all files match that type, so no row is
    rejected. Returns one row per non-null cell of the written table. In that table, column names that collide
    case-insensitively get a ``~`` suffix.
    """
    output_dir = output_dir or new_folder(spark, "inferred")
    keys = ["file_id", "row_no"]
    records = materialize(
        extracts.decode_whole_sheet(
            extracts.read_extracts(spark, source, XLSX), sheet_name
        )
    )
    write_table(extracts.rejects(records), output_dir, "quarantine")
    schema = inference.infer_sheet_schema(records)
    wide = records.filter(is_valid_row()).select(
        *keys, *map(inference.sheet_value, schema)
    )
    stored = write_table(
        wide.toDF(*_deduplicate_column_names([*keys, *schema.names])),
        output_dir,
        "records",
    )

    def to_cell(column: str, field: StructField) -> Column:
        type_name = next(
            name
            for name, data_type in inference.TYPES.items()
            if data_type == field.dataType
        )
        typed_values = [
            col(column) if name == type_name else lit(None) for name in inference.TYPES
        ]
        cell_struct = struct(lit(field.name), lit(type_name), *typed_values).cast(
            f"struct<{_CELL_SCHEMA}>"
        )
        return when(col(column).isNotNull(), cell_struct)

    if not (aliases := [f"value_{position}" for position in range(len(schema))]):
        return create_local_dataframe(
            spark, [], f"file_id long, row_no int, {_CELL_SCHEMA}"
        )
    return stored.toDF(*keys, *aliases).select(
        *keys, inline(array_compact(array(*map(to_cell, aliases, schema))))
    )


def import_extracts(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Import all extract files into a ``tables`` data directory for downstream jobs.

    Jobs are deduplicated by ``job_id``, keeping the most recently delivered row. Returns the stored and
    rejected row counts for the job table and the time log.
    """
    output_dir = output_dir or new_folder(spark, "imported")
    data_dir = _build_data_folder(extracts.read_extracts(spark, source), output_dir)
    rejected_rows = read_output(spark, output_dir, "quarantine").dropna(
        subset=["row_no"]
    )
    status_dfs = [
        rejected_rows.select(
            col("sheet").alias("table_name"), lit(False).alias("is_stored")
        )
    ]
    for name in (JOBS, TIME_LOG):
        stored = read_table(spark, data_dir, name)
        status_dfs.append(
            stored.select(lit(name).alias("table_name"), lit(True).alias("is_stored"))
        )
    counts = (
        union_all(status_dfs)
        .groupBy("table_name")
        .agg(
            count_if("is_stored").alias("n_stored"),
            count_if(~col("is_stored")).alias("n_rejected"),
        )
    )
    return fill_missing_labels(
        counts, "table_name", [JOBS, TIME_LOG], ["n_stored", "n_rejected"]
    )


def clean_jobs_from_workbooks(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cleaned cohorts from raw workbooks, keeping the most recently delivered row for each job."""
    output_dir = output_dir or new_folder(spark, "cleaned")
    data_dir = _build_data_folder(
        extracts.read_extracts(spark, source, XLSX), output_dir
    )
    return clean_recorded_time(spark, data_dir, output_dir)


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append ``~`` until each name is unique ignoring case, since Spark column names are case-insensitive."""
    unique_names = {}
    for name in names:
        while name.lower() in unique_names:
            name += "~"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _build_data_folder(files: DataFrame, output_dir: str) -> str:
    spark = files.sparkSession
    sheets = [JOBS, TIME_LOG]
    data_dir = f"{output_dir}/tables"
    records = materialize(extracts.decode_files(files, sheets))
    typed_sheets = map_concurrently(
        spark, lambda sheet: materialize(extracts.type_records(records, sheet)), sheets
    )
    job_rows, log_rows = (sheet.filter(is_valid_row()) for sheet in typed_sheets)
    order_by = ["delivered_at", "file_id", "row_no"]
    jobs = latest_per_key(
        job_rows.select(*schemas.JOBS.names, *order_by), ["job_id"], order_by
    ).drop(*order_by)
    time_log = log_rows.select(
        *schemas.TIME_SHEET.names, col("delivered_at").alias("received_at")
    )
    run_concurrently(
        spark,
        lambda: write_table(
            union_all(map(extracts.rejects, typed_sheets)), output_dir, "quarantine"
        ),
        lambda: write_table(jobs, data_dir, f"{JOBS}.parquet"),
        lambda: write_table(time_log, data_dir, f"{TIME_LOG}.parquet"),
    )
    return data_dir


def _ingest(
    spark: SparkSession, source: str, output_dir: str | None, file_type: str, sheet: str
) -> DataFrame:
    output_dir = output_dir or new_folder(spark, "ingested")
    typed_rows = extracts.load_typed_sheet(
        extracts.read_extracts(spark, source, file_type), sheet
    )
    write_table(extracts.rejects(typed_rows), output_dir, f"{sheet}_quarantine")
    valid = typed_rows.filter(is_valid_row()).select(
        "file_id", "row_no", *extracts.SHEET_SCHEMAS[sheet].names
    )
    return write_table(valid, output_dir, sheet)
