"""Tests that force large-input code paths on small data: no broadcast joins, no inlined summaries, skewed keys."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from fieldclock.functions.times import MINUTE, add_micros, timestamp_literal
from fieldclock.operators import intervals, ordering
from fieldclock.operators.frames import salted_join
from fieldclock.sources import workspace
from tests.support import (
    START,
    append_rows,
    assert_same_rows,
    job,
    run_sql,
    session_settings,
    site,
    write_tables,
)
from tests.test_sql_agreement import JOBS, get_job_sql

N_ROWS = 24_000


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_SUMMARY_ROWS", 1)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, spark_conf):
        yield


@pytest.fixture
def half_on_one_key(spark) -> DataFrame:
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    time = add_micros(timestamp_literal(START), col("id") * MINUTE)
    return spark.range(N_ROWS, numPartitions=16).withColumns({"key": key, "time": time})


def assert_no_skew(df: DataFrame, partition_id_fn=spark_partition_id) -> None:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", partition_id_fn()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


@pytest.mark.parametrize(
    "name",
    [
        "clean_recorded_time",
        "clean_logged_time",
        "equipment_histograms",
        "category_frequencies",
        "seasonal_work_time",
        "encode_site_vocabulary",
        "contractor_benchmark",
    ],
)
def test_results_match_reference_sql(spark, awkward, name):
    assert_same_rows(JOBS[name](spark, awkward), run_sql(get_job_sql(name), awkward))


def test_ranking_distributes_hot_key_across_partitions(half_on_one_key):
    ranked_df = ordering.with_rank(half_on_one_key, ["key"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    hot_key_rows = sorted(
        (row.id, row.rank_no, row.task) for row in ranked_df.collect() if row.key == 0
    )
    assert [rank for _, rank, _ in hot_key_rows] == list(range(1, N_ROWS // 2 + 1))
    assert len({partition_id for _, _, partition_id in hot_key_rows}) > 2


def test_salted_join_avoids_skew_on_hot_key(spark, half_on_one_key):
    skewed_df = half_on_one_key.withColumn("hour", floor(col("id") / 60))
    assert_no_skew(
        salted_join(skewed_df, spark.range(N_ROWS).toDF("key"), "key", "hour")
    )


def test_range_aggregation_avoids_skew_in_every_step(half_on_one_key, monkeypatch):
    def materialize_and_check(df: DataFrame) -> DataFrame:
        materialized_df = workspace.materialize(df)
        assert_no_skew(materialized_df, input_file_name)
        return materialized_df

    monkeypatch.setattr(intervals, "materialize", materialize_and_check)
    intervals_df = half_on_one_key.withColumns(
        {"start_time": col("time"), "end_time": add_micros(col("time"), MINUTE)}
    )
    result_df = intervals.summarize_points(
        intervals_df, half_on_one_key, ["key"], "time", {"n": lit(1)}, {}
    )
    assert Counter(row.n for row in result_df.collect()) == {1: N_ROWS}


def test_key_check_avoids_skew_on_hot_ticket_number(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, well_sites=[site()], contractors=[{"contractor_id": 1}]
    )
    for start_id in range(0, 8000, 500):
        append_rows(
            data_dir,
            "jobs",
            [job(start_id + i, status="open", job_no="T-0") for i in range(500)],
        )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "16"}):
        assert_no_skew(JOBS["check_job_keys"](spark, data_dir))
