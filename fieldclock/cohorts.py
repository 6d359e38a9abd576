"""Features, hyperparameters and training data for the two modelled job types."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldclock import domain
from fieldclock.models.data import TrainingData, with_split
from fieldclock.models.settings import (
    SQRT_FEATURES,
    BoostingSettings,
    ForestSettings,
    LinearSettings,
    Settings,
)
from fieldclock.operators.cleaning import (
    RECORDED_TIME_COLUMNS,
    has_recorded_hours,
    join_time_log_and_drop_nulls,
    build_recorded_time_dataset,
    trim_recorded_hours,
)
from fieldclock.operators.encoding import Encoding, FeatureSet
from fieldclock.operators.frames import union_all
from fieldclock.session import map_concurrently, run_concurrently
from fieldclock.sources.tables import read_table, write_table
from fieldclock.sources.workspace import materialize, materialize_summary

MODEL_NAMES = ("linear", "lasso", "forest", "boosting")
_EVALUATION_COLUMNS = ("job_id", *domain.EQUIPMENT_GROUP, "work_time", "work_time_mean")


@dataclass(frozen=True)
class Cohort:
    """A job type that is modelled separately. Use ``dataclasses.replace`` to override its settings."""

    name: str
    job_type: str
    features: FeatureSet
    forest: ForestSettings
    boosting: BoostingSettings
    linear: LinearSettings = LinearSettings()
    lasso: LinearSettings = LinearSettings(penalty=0.1)

    @property
    def models(self) -> dict[str, Settings]:
        return {name: getattr(self, name) for name in MODEL_NAMES}

    def select(self, jobs: DataFrame) -> DataFrame:
        return jobs.filter(col("equipment_name") == self.job_type)


# The tree hyperparameters are defaults. Tuning (see plans.tuning) may find better values for your data.
SLICKLINE = Cohort(
    name="slickline",
    job_type=domain.SLICKLINE,
    features=FeatureSet(("amount",), ("business_equipment_id", "region", "job_month")),
    forest=ForestSettings(n_trees=600, max_depth=100, min_split=10, min_leaf=2),
    boosting=BoostingSettings(
        n_trees=600, learning_rate=0.005, max_depth=7, min_split=15, min_leaf=8
    ),
)

# Volume is only recorded after the job finishes, so it is usable for model comparison but not for live predictions.
WATER = Cohort(
    name="water",
    job_type=domain.WATER,
    features=FeatureSet(("volume",), ("business_equipment_id",)),
    forest=ForestSettings(
        n_trees=500, max_features=SQRT_FEATURES, min_split=8, min_leaf=4
    ),
    boosting=BoostingSettings(
        n_trees=500,
        learning_rate=0.1,
        max_features=SQRT_FEATURES,
        max_depth=5,
        min_split=8,
        min_leaf=4,
    ),
)

COHORTS = (SLICKLINE, WATER)

# The logged-minutes model is trained across all job types.
LOGGED_TIME_FEATURES = FeatureSet(
    ("volume", "quantity", "amount"), ("business_equipment_id",)
)


def read_cleaned_jobs(
    spark: SparkSession,
    data_dir: str,
    cohorts: Sequence[Cohort] = COHORTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the cleaned jobs for ``cohorts``, passing through the extra job columns in ``carry``."""
    jobs = read_table(spark, data_dir, "jobs", has_recorded_hours())
    time_log = read_table(spark, data_dir, "time_log")
    return build_recorded_time_dataset(
        jobs, time_log, [cohort.job_type for cohort in cohorts], carry
    )


def load_cohorts(
    spark: SparkSession,
    data_dir: str,
    cohorts: Sequence[Cohort] = COHORTS,
    width: float = domain.TRIM_WIDTH,
    all_columns: bool = False,
) -> dict[Cohort, TrainingData]:
    """Read the input tables from ``data_dir`` and apply :func:`prepare_cohorts`."""
    jobs = read_table(spark, data_dir, "jobs", has_recorded_hours())
    time_log = read_table(spark, data_dir, "time_log")
    return prepare_cohorts(jobs, time_log, cohorts, width, all_columns)


def prepare_cohorts(
    jobs: DataFrame,
    time_log: DataFrame | None,
    cohorts: Sequence[Cohort] = COHORTS,
    width: float = domain.TRIM_WIDTH,
    all_columns: bool = False,
) -> dict[Cohort, TrainingData]:
    """Clean and split all cohorts together, and fit each cohort's categorical encoding after outlier removal.

    Unless ``all_columns`` is set, only the columns needed for training and evaluation are shuffled and materialized.
    """
    trimmed = trim_recorded_hours(jobs, [cohort.job_type for cohort in cohorts], width)
    categorical_columns = {"equipment_name"}.union(
        *(cohort.features.categorical for cohort in cohorts)
    )
    required_columns = categorical_columns.union(
        _EVALUATION_COLUMNS, *(cohort.features.numeric for cohort in cohorts)
    )

    def materialize_dataset() -> DataFrame:
        columns = [
            name
            for name in RECORDED_TIME_COLUMNS
            if all_columns or name in required_columns
        ]
        return materialize(
            with_split(join_time_log_and_drop_nulls(trimmed, time_log).select(columns))
        )

    def fit_encodings() -> list[Encoding]:
        combinations = materialize_summary(
            trimmed.select(sorted(categorical_columns)).distinct()
        )
        return [
            Encoding.learn(cohort.select(combinations), cohort.features)
            for cohort in cohorts
        ]

    dataset, encodings = run_concurrently(
        jobs.sparkSession, materialize_dataset, fit_encodings
    )
    return {
        c: TrainingData(c.select(dataset), encoding)
        for c, encoding in zip(cohorts, encodings, strict=True)
    }


def load_cohort(
    spark: SparkSession, data_dir: str, cohort: Cohort, all_columns: bool = False
) -> TrainingData:
    return load_cohorts(spark, data_dir, [cohort], all_columns=all_columns)[cohort]


def for_each_cohort(
    data_by_cohort: dict[Cohort, TrainingData],
    func: Callable[[Cohort, TrainingData], DataFrame],
) -> DataFrame:
    """Apply ``func`` to each cohort concurrently and union the results."""
    spark = next(iter(data_by_cohort.values())).spark
    return union_all(
        map_concurrently(spark, lambda item: func(*item), data_by_cohort.items())
    )


def write_cohort(cohort: Cohort, data: TrainingData, output_dir: str) -> DataFrame:
    """Write the cleaned rows and one-hot columns to a table named after the cohort, and return that table."""
    table = data.rows.drop("split_name", "fold_no").withColumns(
        data.encoding.indicators()
    )
    return write_table(table, output_dir, cohort.name)
