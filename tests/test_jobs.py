"""Tests for job outputs, input validation, handling of insufficient data, query plans and the CLI."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import explode, lit, sequence

from fieldclock import cli
from fieldclock.catalog import all_jobs
from fieldclock.operators.encoding import apply_vocabulary
from fieldclock.sources.tables import create_local_dataframe, read_output, read_table
from tests.support import assert_same_rows, make_interval, job, write_tables
from tests.test_sql_agreement import get_job_sql

JOBS = all_jobs()
JOBS_WITHOUT_SQL = [
    name for name in JOBS if not get_job_sql(name) and name != "write_charts"
]
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_counts": 1,
    "compare_targets": 2,
    "import_extracts": 2,
    "water_contractor_model": 1,
}


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.fixture(scope="module")
def only_test_jobs(spark, tmp_path_factory) -> str:
    candidates_dir = write_tables(
        tmp_path_factory.mktemp("candidates"), jobs=map(job, range(30))
    )
    test_ids = [
        row.job_id
        for row in JOBS["assign_holdout_and_folds"](spark, candidates_dir).collect()
        if row.fold_no is None
    ]
    jobs = [job(job_id, work_time=1.0 + job_id / 4) for job_id in test_ids] + [
        job(99, status="open")
    ]
    return write_tables(
        tmp_path_factory.mktemp("untrained"),
        jobs=jobs,
        time_log=[make_interval(i, 0, 600) for i in test_ids],
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("standardized_features", "scaled_value"),
        ("compare_trim_thresholds", "common_test_rmse"),
    ],
)
def test_results_are_null_without_training_rows(spark, only_test_jobs, name, column):
    assert {row[column] for row in JOBS[name](spark, only_test_jobs).collect()} == {
        None
    }


@pytest.mark.parametrize(
    ("ids", "message"), [([1, 2, 2], "2 occurs in 2"), ([1, None], "null occurs in 1")]
)
def test_key_check_rejects_duplicate_or_null_job_ids(spark, tmp_path, ids, message):
    with pytest.raises(ValueError, match=message):
        JOBS["check_job_keys"](spark, write_tables(tmp_path, jobs=map(job, ids)))


def test_time_log_audit_accounts_for_every_row_exactly_once(spark, awkward, tmp_path):
    JOBS["audit_time_log"](spark, awkward, str(tmp_path))
    valid_df, quarantine_df = (
        read_output(spark, str(tmp_path), name) for name in ("passed", "quarantine")
    )
    exploded_df = quarantine_df.withColumn(
        "copy", explode(sequence(lit(1), "n_copies"))
    ).select(valid_df.columns)
    assert_same_rows(
        valid_df.union(exploded_df), read_table(spark, awkward, "time_log")
    )
    assert valid_df.count() == valid_df.drop("received_at").distinct().count() > 0


def test_saved_vocabulary_encodes_new_jobs(spark, awkward, tmp_path):
    columns = ["equipment_name", "column_name", "category"]
    known_row = (
        JOBS["encode_site_vocabulary"](spark, awkward, str(tmp_path))
        .dropna()
        .drop("job_id", "split_name")
        .first()
    )
    new_df = create_local_dataframe(
        spark,
        [known_row[:3], (*known_row[:2], "never seen")],
        ", ".join(f"{c} string" for c in columns),
    )
    encoded_df = apply_vocabulary(
        new_df, read_output(spark, str(tmp_path), "vocabulary"), columns[:2]
    )
    assert set(encoded_df.collect()) == {
        known_row,
        (*known_row[:2], "never seen", None, known_row.n_levels),
    }


@pytest.mark.parametrize(
    "name",
    [
        "net_work_minutes",
        "mismatch_causes",
        "geofence_work_clock",
        "work_interval_gps_check",
        "exact_size_split",
    ],
)
def test_order_dependent_jobs_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, supplied, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        get_query_plan(JOBS[name](spark, supplied)),
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("mismatch_causes", "time_log"),
        ("compare_duration_sources", "jobs|time_log"),
        ("check_job_keys", "jobs"),
    ],
)
def test_jobs_reuse_materialized_tables_instead_of_rescanning_sources(
    spark, awkward, name, tables
):
    input_files = JOBS[name](spark, awkward).inputFiles()
    assert input_files and not any(
        re.search(f"/({tables}).parquet", path) for path in input_files
    )


def test_cli_passes_options_and_writes_result(spark, awkward, tmp_path, capsys):
    cli.main(
        [
            "bucket_top_regions",
            awkward,
            "--n-regions",
            "2",
            "--output-dir",
            str(tmp_path),
            "--show",
            "1",
        ],
        spark,
    )
    assert "bucket_share" in capsys.readouterr().out
    assert {
        row.region_rank for row in read_output(spark, str(tmp_path), "result").collect()
    } == {1, 2, None}


def test_cohort_cleaning_supports_custom_job_types_and_columns(spark, tmp_path):
    jobs = [
        job(1, equipment_name="Swabbing"),
        job(2, equipment_name="Swabbing", work_time=2.0, amount=None),
        job(3),
    ]
    data_dir = write_tables(tmp_path / "in", jobs=jobs)
    output_dir = str(tmp_path / "out")
    command = [
        "clean_chosen_cohort",
        data_dir,
        "--output-dir",
        output_dir,
        "--job-types",
        "Swabbing",
        "Swabbing",
    ]
    for extra_args, expected in (
        ([], [(1, 20, 1.5)]),
        (["--required", "region"], [(1, 20, 1.5), (2, None, 1.5)]),
    ):
        cli.main(
            [*command, "--keep", "job_id", "amount", "work_time_mean", *extra_args],
            spark,
        )
        assert sorted(read_output(spark, output_dir, "cohort").collect()) == expected
    with pytest.raises(ValueError, match="Unknown columns: hours"):
        cli.main([*command, "--keep", "hours"], spark)


def test_cli_runs_streaming_jobs(spark, awkward, tmp_path):
    cli.main(
        [
            "stream_work_minutes",
            awkward,
            "--files-per-batch",
            "1",
            "--output-dir",
            str(tmp_path),
        ],
        spark,
    )
    assert {path.name for path in tmp_path.iterdir() if path.is_dir()} == {
        "checkpoint",
        "durations",
        "result",
    }
