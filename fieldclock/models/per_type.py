"""One predictor per job type, fitted in a single grouped Spark job regardless of the number of types."""

from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, when

from fieldclock.functions import sampling, stats
from fieldclock.models.baseline import EquipmentAverages
from fieldclock.models.linear import solve_weights, with_linear_prediction
from fieldclock.operators.encoding import Encoding, FeatureSet
from fieldclock.operators.moments import Moments, build_moment_table
from fieldclock.session import run_concurrently
from fieldclock.sources.tables import read_json, read_output, write_json, write_table
from fieldclock.sources.versions import new_version
from fieldclock.sources.workspace import materialize_lookup, materialize

# Hours grow sublinearly with the amount charged, so its square root is included as a feature.
FEATURES = FeatureSet(
    ("known_amount", "root_amount", "lacks_amount"),
    ("business_equipment_id", "region", "job_month"),
)
# A small L1 penalty limits overfitting on job types with few rows.
PENALTY = 0.01
MIN_TRAINING_ROWS = 50


@dataclass(frozen=True)
class JobTypePredictors:
    """Per-job-type predictors. ``choices`` holds each type's linear model, both test RMSEs and selected ``method``."""

    encoding: Encoding
    averages: EquipmentAverages
    choices: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, min_training_rows: int = MIN_TRAINING_ROWS
    ) -> "JobTypePredictors":
        """Fit on the training split and select each type's model if it beats the baseline on the test split."""
        columns = [
            "equipment_name",
            "split_name",
            "work_time",
            *FEATURES.numeric,
            *FEATURES.categorical,
        ]
        df = materialize(_with_amount_features(df).select(columns))
        train_df = df.filter(sampling.is_train())
        encoding, averages = run_concurrently(
            df.sparkSession,
            lambda: Encoding.learn(train_df, FEATURES),
            lambda: EquipmentAverages.fit(train_df),
        )
        models = materialize_lookup(
            _fit_each_type(train_df, encoding)
            .filter(col("n") >= min_training_rows)
            .drop("n")
        )

        actual_hours = col("work_time")
        is_test = sampling.is_test()
        metrics = (
            _score_model_and_baseline(
                df.join(models, "equipment_name", "left"), encoding, averages
            )
            .groupBy("equipment_name")
            .agg(
                *sampling.split_counts(),
                stats.rmse(actual_hours, col("average_hours"), is_test).alias(
                    "average_rmse"
                ),
                stats.rmse(actual_hours, col("model_hours"), is_test).alias(
                    "model_rmse"
                ),
            )
        )
        method = when(col("model_rmse") < col("average_rmse"), "model").otherwise(
            "average"
        )
        choices = metrics.withColumn("method", method).join(
            models, "equipment_name", "left"
        )
        return cls(encoding, averages, materialize_lookup(choices))

    def transform(self, jobs: DataFrame, output_col: str) -> DataFrame:
        """Score each job with the method selected for its type. ``jobs`` must include the derived fields."""
        prepared = _with_amount_features(jobs).join(
            self.choices, "equipment_name", "left"
        )
        prediction = when(col("method") == "model", col("model_hours")).otherwise(
            col("average_hours")
        )
        return _score_model_and_baseline(prepared, self.encoding, self.averages).select(
            *jobs.columns, prediction.alias(output_col)
        )

    def save(self, path: str) -> DataFrame:
        """Save and return the stored ``choices``. Metadata is written last to keep weights and encoding consistent."""
        spark = self.choices.sparkSession
        version_dir = new_version(spark, f"{path}/parts")
        self.averages.save(f"{version_dir}/averages")
        choices = write_table(self.choices, version_dir, "choices")
        write_json(
            spark,
            {
                "encoding": asdict(self.encoding),
                "parts": version_dir.removeprefix(path),
            },
            path,
            "description",
        )
        return choices

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "JobTypePredictors":
        metadata = read_json(spark, path, "description")
        version_dir = path + metadata["parts"]
        return cls(
            Encoding(**metadata["encoding"]),
            EquipmentAverages.load(spark, f"{version_dir}/averages"),
            materialize_lookup(read_output(spark, version_dir, "choices")),
        )


def _with_amount_features(df: DataFrame) -> DataFrame:
    imputed_amount = coalesce("amount", lit(0.0))
    return df.withColumns(
        {
            "known_amount": imputed_amount,
            "root_amount": sqrt(F.abs(imputed_amount)),
            "lacks_amount": col("amount").isNull().cast("int"),
        }
    )


def _fit_each_type(train_df: DataFrame, encoding: Encoding) -> DataFrame:
    n_features = encoding.width

    def fit_group(key: tuple, table: pa.Table) -> pa.Table:
        moments = Moments.assemble(table, n_features)
        intercept, weights = solve_weights(moments, PENALTY, moments.scale)
        fitted = {"n": moments.n, "intercept": intercept, "weights": weights}
        return pa.Table.from_pylist([{"equipment_name": key[0].as_py(), **fitted}])

    by_type = build_moment_table(
        train_df, encoding, "work_time", "equipment_name"
    ).groupBy("equipment_name")
    return by_type.applyInArrow(
        fit_group,
        "equipment_name string, n long, intercept double, weights array<double>",
    )


def _score_model_and_baseline(
    df: DataFrame, encoding: Encoding, averages: EquipmentAverages
) -> DataFrame:
    scored = with_linear_prediction(
        df, encoding, col("intercept"), col("weights"), "model_hours"
    )
    return averages.transform(scored, "average_hours")
