"""Predict live job hours with a random forest for slickline, or the baseline average where no model outperforms it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, struct, when

from fieldclock.cohorts import SLICKLINE, WATER, Cohort, load_cohorts
from fieldclock.domain import EQUIPMENT_GROUP
from fieldclock.models.baseline import EquipmentAverages
from fieldclock.models.training import Model, fit, has_model, load_model, save_model
from fieldclock.operators.cleaning import with_derived_fields
from fieldclock.operators.frames import union_all
from fieldclock.session import run_concurrently

PREDICTION_SCHEMA = "method string, average_hours double, predicted_hours double"


@dataclass(frozen=True)
class Predictor:
    # Job columns required for prediction. All are available when the job is created.
    INPUT_COLUMNS = (
        *EQUIPMENT_GROUP,
        "amount",
        "business_region_id",
        "created_date",
        "well_site",
    )

    forest: Model
    averages: EquipmentAverages

    @staticmethod
    def train_and_save(
        spark: SparkSession, data_dir: str, path: str, slickline: Cohort = SLICKLINE
    ) -> None:
        cohort_data = load_cohorts(spark, data_dir, [slickline, WATER])
        cleaned_jobs = union_all(data.rows for data in cohort_data.values())
        forest, _ = run_concurrently(
            spark,
            lambda: fit(cohort_data[slickline], slickline.forest),
            lambda: EquipmentAverages.fit(cleaned_jobs, first("work_time_mean")).save(
                f"{path}/averages"
            ),
        )
        save_model(forest, cohort_data[slickline], f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor":
        return cls(
            load_model(spark, f"{path}/forest"),
            EquipmentAverages.load(spark, f"{path}/averages"),
        )

    @classmethod
    def load_or_train(
        cls,
        spark: SparkSession,
        data_dir: str,
        path: str,
        slickline: Cohort = SLICKLINE,
    ) -> "Predictor":
        """Load the predictor from ``path``, training it first if the forest (the last artifact saved) is missing."""
        if not has_model(spark, f"{path}/forest"):
            cls.train_and_save(spark, data_dir, path, slickline)
        return cls.load(spark, path)

    def predict(self, jobs: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Score raw job records, returning ``passthrough_cols`` followed by the ``PREDICTION_SCHEMA`` columns."""
        slickline_amount = when(
            col("equipment_name") == SLICKLINE.job_type, col("amount")
        )
        features = with_derived_fields(jobs).withColumns(
            {"_job": struct(*passthrough_cols), "amount": slickline_amount}
        )
        scored = self.averages.transform(
            self.forest.transform(features, "forest_hours"), "average_hours"
        )
        uses_forest = col("amount").isNotNull()
        return scored.select(
            "_job.*",
            when(uses_forest, "forest").otherwise("average").alias("method"),
            "average_hours",
            when(uses_forest, col("forest_hours"))
            .otherwise(col("average_hours"))
            .alias("predicted_hours"),
        )
