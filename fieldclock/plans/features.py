"""Feature engineering: categorical encoding, standardization, train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, lit, when, xxhash64

from fieldclock.cohorts import Cohort, for_each_cohort, load_cohorts, read_cleaned_jobs
from fieldclock.domain import SEED
from fieldclock.functions import sampling
from fieldclock.models.data import TrainingData, training_fold, with_split
from fieldclock.operators.encoding import (
    apply_vocabulary,
    array_literal,
    learn_vocabulary,
)
from fieldclock.operators.ordering import with_rank
from fieldclock.operators.profiling import unpivot_categories
from fieldclock.sources.tables import read_table, write_table
from fieldclock.sources.workspace import materialize, new_folder

LOCATION_COLUMNS = ("business_region_id", "well_site_loc1", "well_site_loc2")


def one_hot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot indicators of equipment, region and month for every cleaned job, in long format."""

    def build_indicators(cohort: Cohort, data: TrainingData) -> DataFrame:
        feature_no = col("position") + (1 - len(cohort.features.numeric))
        return (
            data.encoding.explode(data.rows)
            .filter(feature_no > 0)
            .select(
                "job_id",
                "equipment_name",
                "feature_name",
                feature_no.alias("feature_no"),
                col("raw_value").cast("int").alias("is_set"),
            )
        )

    return for_each_cohort(load_cohorts(spark, data_dir), build_indicators)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned job's features, both raw and scaled by the training mean and standard deviation."""

    def standardize(cohort: Cohort, data: TrainingData) -> DataFrame:
        scaled = lit(None).cast("double")
        if moments := data.train_moments():
            mean, scale = (
                array_literal(x, "double")[col("position")]
                for x in (moments.mean, moments.scale)
            )
            scaled = (col("raw_value") - mean) / scale
        return data.encoding.explode(data.rows).select(
            "job_id",
            "equipment_name",
            "split_name",
            "feature_name",
            "raw_value",
            scaled.alias("scaled_value"),
            "work_time",
        )

    return for_each_cohort(load_cohorts(spark, data_dir), standardize)


def encode_site_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the high-cardinality location columns using the training vocabulary. Unseen values get a null index.

    Writes the ``vocabulary`` table so that ``apply_vocabulary`` can encode future jobs consistently.
    """
    output_dir = output_dir or new_folder(spark, "vocabulary")
    id_columns = ["job_id", "equipment_name", "split_name"]
    group_keys = ["equipment_name", "column_name"]
    jobs = materialize(
        with_split(read_cleaned_jobs(spark, data_dir)).select(
            *id_columns, *LOCATION_COLUMNS
        )
    )
    categories = unpivot_categories(jobs, LOCATION_COLUMNS, id_columns)
    vocabulary = learn_vocabulary(categories.filter(sampling.is_train()), group_keys)
    return apply_vocabulary(
        categories, write_table(vocabulary, output_dir, "vocabulary"), group_keys
    )


def assign_holdout_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every job to train/test splits and folds. Assignments remain stable as jobs are added."""
    return with_split(read_table(spark, data_dir, "jobs")).select(
        "job_id",
        "split_name",
        sampling.split_name(col("job_id"), sampling.LOGGED_TIME_TEST_FRACTION).alias(
            "logged_split_name"
        ),
        "fold_no",
        training_fold(sampling.N_SEARCH_FOLDS).alias("search_fold_no"),
    )


def exact_size_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = sampling.TEST_FRACTION,
    n_folds: int = sampling.N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Randomly hold out exactly ``test_share`` of each cohort, rounded up, and assign training folds round-robin."""
    jobs = read_cleaned_jobs(spark, data_dir).select("job_id", "equipment_name")
    hashed_jobs = jobs.withColumn("draw", xxhash64(lit(seed), "job_id"))
    train_index = col("rank_no") - col("n_test") - 1
    return (
        with_rank(hashed_jobs, ["equipment_name"], ["draw", "job_id"])
        .withColumn("n_test", ceil(col("group_size") * test_share))
        .select(
            "job_id",
            "equipment_name",
            col("group_size").alias("n_cohort"),
            "n_test",
            when(train_index < 0, sampling.TEST)
            .otherwise(sampling.TRAIN)
            .alias("split_name"),
            when(train_index >= 0, train_index % n_folds).cast("int").alias("fold_no"),
        )
    )
