"""Retrain the deployed predictor on the latest job records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from fieldclock.cohorts import SLICKLINE, WATER, Cohort, load_cohorts, prepare_cohorts
from fieldclock.functions import sampling, stats
from fieldclock.models.baseline import EquipmentAverages
from fieldclock.models.data import TrainingData
from fieldclock.models.training import fit, has_model, save_model
from fieldclock.operators.frames import union_all
from fieldclock.plans.records import merge_job_updates
from fieldclock.predictor import Predictor
from fieldclock.session import run_concurrently
from fieldclock.sources.tables import replace_non_finite_with_null, write_table
from fieldclock.sources.workspace import new_folder


def retrain_after_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    slickline: Cohort = SLICKLINE,
) -> DataFrame:
    """Retrain on new and updated jobs, replacing the saved forest or averages only if test RMSE improves.

    The deployed model is loaded from ``predictor`` in the output directory; if missing, it is first trained on the
    job table without updates. Both models are evaluated on the updated test set, without the time log because new
    jobs have no entries yet. Each replacement is a new version, so an interrupted run leaves a usable predictor.
    """
    output_dir = output_dir or new_folder(spark, "retrained")
    path = f"{output_dir}/predictor"
    cohorts = [slickline, WATER]

    def train_predictor(cohort_data: dict[Cohort, TrainingData]) -> Predictor:
        averages = EquipmentAverages.fit(
            union_all(data.train for data in cohort_data.values())
        )
        return Predictor(fit(cohort_data[slickline], slickline.forest), averages)

    def load_or_train_deployed() -> Predictor:
        if not has_model(spark, f"{path}/forest"):
            initial_data = load_cohorts(spark, data_dir, cohorts)
            initial_predictor = train_predictor(initial_data)
            initial_predictor.averages.save(f"{path}/averages")
            save_model(
                initial_predictor.forest, initial_data[slickline], f"{path}/forest"
            )
        return Predictor.load(spark, path)

    updated_data = prepare_cohorts(
        replace_non_finite_with_null(merge_job_updates(spark, data_dir, output_dir)),
        None,
        cohorts,
    )
    deployed, candidate = run_concurrently(
        spark, load_or_train_deployed, lambda: train_predictor(updated_data)
    )
    comparison = union_all(
        _compare_models(data, deployed, candidate, cohort is slickline)
        for cohort, data in updated_data.items()
    )
    report = write_table(comparison, output_dir, "comparison")

    improved_job_types = {
        row.equipment_name for row in report.filter("is_replaced").collect()
    }
    if slickline.job_type in improved_job_types:
        save_model(candidate.forest, updated_data[slickline], f"{path}/forest")
    if WATER.job_type in improved_job_types:
        deployed.averages.with_type_from(candidate.averages, WATER.job_type).save(
            f"{path}/averages"
        )
    return report


def _compare_models(
    data: TrainingData, deployed: Predictor, candidate: Predictor, uses_forest: bool
) -> DataFrame:
    """Compare the test RMSE of the deployed and candidate models. Training rows are counted but not scored."""
    df = data.test
    for version, predictor in {"old": deployed, "new": candidate}.items():
        df = predictor.averages.transform(df, f"{version}_average").drop("n_basis")
        df = (
            predictor.forest.transform(df, version)
            if uses_forest
            else df.withColumn(version, col(f"{version}_average"))
        )
    rmse_exprs = [
        stats.rmse(col("work_time"), col(name), sampling.is_test()).alias(
            f"{name}_rmse"
        )
        for name in ("old_average", "new_average", "old", "new")
    ]
    is_better = coalesce(col("new_rmse") < col("old_rmse"), col("new_rmse").isNotNull())
    df = df.unionByName(data.train, allowMissingColumns=True)
    return (
        df.groupBy("equipment_name")
        .agg(*sampling.split_counts(), *rmse_exprs)
        .withColumn("is_replaced", is_better)
    )
