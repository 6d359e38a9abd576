"""Predictions, averages and prediction errors maintained incrementally from the job updates stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, struct, when

from fieldclock.cohorts import SLICKLINE, Cohort
from fieldclock.domain import EQUIPMENT_GROUP, MAIN_JOB_TYPES
from fieldclock.functions import stats
from fieldclock.operators import changes
from fieldclock.operators.cleaning import expected_hours, has_recorded_hours
from fieldclock.operators.trimming import ValueTally
from fieldclock.predictor import PREDICTION_SCHEMA, Predictor
from fieldclock.sources.keyed_table import KeyedTable
from fieldclock.sources.tables import read_table, stream_table
from fieldclock.sources.workspace import new_folder
from fieldclock.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_HOURS_SCHEMA = "equipment_name string, business_equipment_id long, work_time double"


class IncrementalJobCounter:
    """Maintain exact job counts per combination of column values as jobs change.

    Each job's values are stored so that an update can retract its previous contribution. Only integer counts
    are added and subtracted, so no rounding error accumulates. Jobs with a null value are not counted.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, schema: str, columns: Sequence[str]
    ):
        self._columns = columns
        self._jobs = KeyedTable(
            spark, f"{state_dir}/job_values", f"job_id long, {schema}", ["job_id"]
        )
        self._counts = KeyedTable(
            spark, f"{state_dir}/tally", f"{schema}, n_rows long", columns
        )

    def update(self, version: int, changed_jobs: DataFrame) -> DataFrame:
        """Upsert the values of ``changed_jobs``, and return all counts as ``n_rows``."""
        changed_jobs = changed_jobs.select("job_id", *self._columns)
        prev_values = self._jobs.read(
            before=version, matching=changed_jobs.select("job_id")
        )
        counts = (
            self._counts.read(before=version)
            .unionByName(changed_jobs.select(*self._columns, lit(1).alias("n_rows")))
            .unionByName(prev_values.select(*self._columns, lit(-1).alias("n_rows")))
            .dropna()
            .groupBy(*self._columns)
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        self._counts.replace(version, counts.filter(col("n_rows") > 0))
        self._jobs.upsert(version, changed_jobs)
        return self._counts.read(before=version + 1)


def stream_predict_new_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    predictor_dir: str | None = None,
    slickline: Cohort = SLICKLINE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Predict the hours of each newly created slickline and water job, and upsert them into ``predictions``.

    Uses the predictor in ``predictor_dir``. If none exists, one is trained and saved there first.
    """
    output_dir = output_dir or new_folder(spark, "new-job-predictions")
    predictor = Predictor.load_or_train(
        spark, data_dir, predictor_dir or f"{output_dir}/predictor", slickline
    )
    schema = f"update_id long, job_id long, equipment_name string, {PREDICTION_SCHEMA}"
    table = KeyedTable(spark, f"{output_dir}/predictions", schema, ["update_id"])

    def process_batch(new_jobs: DataFrame, version: int) -> None:
        table.upsert(
            version,
            predictor.predict(
                new_jobs.distinct(), ["update_id", "job_id", "equipment_name"]
            ),
        )

    # An update redelivered in a later batch overwrites its own row, so the stream needs no deduplication state.
    create_events = (
        stream_table(spark, data_dir, "job_updates", pace.files_per_batch)
        .filter(changes.is_creation() & col("equipment_name").isin(*MAIN_JOB_TYPES))
        .select("update_id", "job_id", *Predictor.INPUT_COLUMNS)
    )
    run_stream(create_events, process_batch, output_dir, pace)
    return table.read()


def stream_equipment_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain average hours per job type and equipment in ``averages`` as jobs are completed, corrected or deleted."""
    output_dir = output_dir or new_folder(spark, "equipment-averages")
    counter = IncrementalJobCounter(
        spark, output_dir, _HOURS_SCHEMA, [*EQUIPMENT_GROUP, "work_time"]
    )
    schema = "equipment_name string, business_equipment_id long, n_jobs long, mean_hours double, std_hours double"
    averages = KeyedTable(spark, f"{output_dir}/averages", schema, EQUIPMENT_GROUP)

    def update_averages(jobs: DataFrame, version: int) -> None:
        group_stats = ValueTally.from_counts(
            counter.update(version, jobs), EQUIPMENT_GROUP, "work_time"
        ).describe()
        rename_map = {"n": "n_jobs", "mean": "mean_hours", "std": "std_hours"}
        averages.replace(
            version,
            group_stats.select(*EQUIPMENT_GROUP, *rename_map).withColumnsRenamed(
                rename_map
            ),
        )

    # The initial snapshot of the jobs table is version 0, so batch versions start at 1.
    hours = when(has_recorded_hours(), col("work_time"))
    update_averages(
        read_table(spark, data_dir, "jobs").withColumn("work_time", hours), 0
    )
    updates = stream_table(spark, data_dir, "job_updates", pace.files_per_batch).select(
        "job_id",
        *changes.UPDATE_ORDER,
        *EQUIPMENT_GROUP,
        when(~changes.is_deletion(), hours).alias("work_time"),
    )
    run_stream(
        changes.get_latest_updates(updates),
        lambda jobs, batch_id: update_averages(jobs, batch_id + 1),
        output_dir,
        pace,
        "update",
    )
    return averages.read()


def stream_prediction_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``daily_errors``, which compares the hours expected at job creation with the first recorded hours."""
    output_dir = output_dir or new_folder(spark, "prediction-error")
    keys = ["equipment_name", "completion_day"]
    columns = [*EQUIPMENT_GROUP, "work_time", "completion_day"]
    counter = IncrementalJobCounter(
        spark, output_dir, f"{_HOURS_SCHEMA}, completion_day date", columns
    )
    schema = (
        "equipment_name string, completion_day date, n_jobs long, mean_expected double, mean_actual double, "
        "rmse double"
    )
    errors = KeyedTable(spark, f"{output_dir}/daily_errors", schema, keys)
    expectations = expected_hours(read_table(spark, data_dir, "jobs"))

    def process_batch(jobs: DataFrame, version: int) -> None:
        n = col("n_rows")
        expected = col("expected_hours")
        actual = col("work_time")
        daily_metrics = (
            counter.update(version, jobs)
            .join(expectations, list(EQUIPMENT_GROUP))
            .groupBy(*keys)
            .agg(
                F.sum(n).alias("n_jobs"),
                stats.ratio_of_sums(n * expected, n).alias("mean_expected"),
                stats.ratio_of_sums(n * actual, n).alias("mean_actual"),
                sqrt(stats.ratio_of_sums(n * (actual - expected) ** 2, n)).alias(
                    "rmse"
                ),
            )
        )
        errors.replace(version, daily_metrics)

    is_completion = changes.is_completion() & has_recorded_hours()
    completion = struct(
        "work_time", col("updated_at").cast("date").alias("completion_day")
    )
    completed_jobs = (
        stream_table(spark, data_dir, "job_updates", pace.files_per_batch)
        .filter(changes.is_creation() | is_completion)
        .groupBy("job_id")
        .agg(
            changes.earliest_value(
                struct(*EQUIPMENT_GROUP), changes.is_creation()
            ).alias("created"),
            changes.earliest_value(completion, is_completion).alias("completed"),
        )
        .dropna()
        .select("job_id", "created.*", "completed.*")
    )
    run_stream(completed_jobs, process_batch, output_dir, pace, "update")
    return errors.read()
