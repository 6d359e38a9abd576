"""Streaming ingestion of job records from district office extract files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldclock.operators.frames import latest_per_key
from fieldclock.sources import extracts, schemas
from fieldclock.sources.keyed_table import KeyedTable
from fieldclock.sources.versions import commit_if_absent
from fieldclock.sources.workspace import new_folder
from fieldclock.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_upsert_extracts(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each job's record from its latest file into ``extracted_jobs``, and write rejects to ``quarantine``.

    Each batch appends to the quarantine; use ``read_batches`` to read all of it.
    """
    output_dir = output_dir or new_folder(spark, "extract-stream")
    order_cols = ["delivered_at", "file_id", "row_no"]
    schema = f"{schemas.JOBS.toDDL()}, delivered_at timestamp_ntz, file_id long, row_no int, n_versions long"
    table = KeyedTable(spark, f"{output_dir}/extracted_jobs", schema, ["job_id"])

    def process_batch(files: DataFrame, version: int) -> None:
        typed_rows = extracts.load_typed_sheet(files, extracts.JOBS)
        commit_if_absent(
            extracts.rejects(typed_rows), f"{output_dir}/quarantine", version
        )
        incoming = typed_rows.filter(extracts.is_valid_row()).select(
            *schemas.JOBS.names, *order_cols, lit(1).alias("n_versions")
        )
        existing = table.read(
            before=version, matching=incoming.select("job_id").distinct()
        )
        table.upsert(
            version,
            latest_per_key(
                existing.unionByName(incoming), ["job_id"], order_cols, ["n_versions"]
            ),
        )

    run_stream(
        extracts.stream_extracts(spark, source, pace.files_per_batch),
        process_batch,
        output_dir,
        pace,
    )
    return table.read().drop("delivered_at", "row_no")
