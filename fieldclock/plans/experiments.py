"""Model selection experiments: feature sets, pooling, outlier trimming, targets, contractors and backtesting."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from fieldclock import domain
from fieldclock.cohorts import (
    COHORTS,
    SLICKLINE,
    WATER,
    Cohort,
    load_cohorts,
    read_cleaned_jobs,
)
from fieldclock.functions import sampling, stats
from fieldclock.functions.times import month_start
from fieldclock.models.data import TrainingData, with_split
from fieldclock.models.linear import LinearModel
from fieldclock.models.settings import LinearSettings
from fieldclock.models.training import fit, fit_and_score, score_all
from fieldclock.operators.encoding import Encoding, FeatureSet
from fieldclock.operators.frames import union_all
from fieldclock.operators.moments import collect_moments
from fieldclock.plans.training import fit_scaled_on_all_rows, logged_time_data
from fieldclock.session import map_concurrently
from fieldclock.sources.tables import create_local_dataframe
from fieldclock.sources.workspace import materialize

_EQUIPMENT = ("business_equipment_id",)
_EQUIPMENT_REGION_MONTH = (*_EQUIPMENT, "region", "job_month")

FEATURE_SETS = {
    domain.SLICKLINE: {
        "amount_equipment": FeatureSet(("amount",), _EQUIPMENT),
        "equipment_region_month": FeatureSet((), _EQUIPMENT_REGION_MONTH),
        "amount_equipment_region_month": FeatureSet(
            ("amount",), _EQUIPMENT_REGION_MONTH
        ),
        "amount_equipment_region_month_location": FeatureSet(
            ("amount",), (*_EQUIPMENT_REGION_MONTH, "well_site_loc1")
        ),
    },
    domain.WATER: {
        "equipment": FeatureSet((), _EQUIPMENT),
        "equipment_region_month": FeatureSet((), _EQUIPMENT_REGION_MONTH),
        "volume_equipment": FeatureSet(("volume",), _EQUIPMENT),
    },
}


def compare_feature_sets(
    spark: SparkSession, data_dir: str, *, cohorts: Sequence[Cohort] = COHORTS
) -> DataFrame:
    """Compute the test RMSE of the linear and forest models for each feature set, on a fixed train/test split."""
    jobs = materialize(with_split(read_cleaned_jobs(spark, data_dir, cohorts)))

    def evaluate(trial: tuple[Cohort, str]) -> DataFrame:
        cohort, name = trial
        data = TrainingData.of(cohort.select(jobs), FEATURE_SETS[cohort.job_type][name])
        models, scored = fit_and_score(
            data, {"linear": cohort.linear, "forest": cohort.forest}, data.test
        )
        return (
            scored.unionByName(data.train, allowMissingColumns=True)
            .groupBy("equipment_name", lit(name).alias("feature_set"))
            .agg(
                *sampling.split_counts(),
                *[_test_rmse(f"{m}_hours").alias(f"{m}_test_rmse") for m in models],
            )
        )

    trials = [
        (cohort, name) for cohort in cohorts for name in FEATURE_SETS[cohort.job_type]
    ]
    return union_all(map_concurrently(spark, evaluate, trials))


def compare_pooled_vs_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a linear model pooled across both job types with a separate model per cohort."""
    pooled = TrainingData.of(
        materialize(with_split(read_cleaned_jobs(spark, data_dir))), SLICKLINE.features
    )
    subsets = [replace(pooled, rows=cohort.select(pooled.rows)) for cohort in COHORTS]
    pooled_model, *cohort_models = map_concurrently(
        spark, lambda data: fit(data, LinearSettings()), [pooled, *subsets]
    )
    scored = union_all(
        score_all(s.rows, {"pooled": pooled_model, "cohort": m})
        for s, m in zip(subsets, cohort_models, strict=True)
    )
    return scored.groupBy("equipment_name").agg(
        *sampling.split_counts(),
        _test_rmse("pooled_hours").alias("pooled_rmse"),
        _test_rmse("cohort_hours").alias("cohort_rmse"),
    )


def compare_trim_thresholds(
    spark: SparkSession, data_dir: str, *, widths: Sequence[int] = (2, 3)
) -> DataFrame:
    """Compare the linear model's test RMSE across outlier trim thresholds.

    A tighter threshold also removes hard-to-predict test rows, so ``common_test_rmse`` evaluates every model
    on the test set of the widest threshold.
    """
    datasets = map_concurrently(
        spark, lambda width: load_cohorts(spark, data_dir, width=width), widths
    )
    data_by_width = dict(zip(widths, datasets, strict=True))

    def evaluate(trial: tuple[Cohort, int]) -> DataFrame:
        cohort, width = trial
        data = data_by_width[width][cohort]
        common_test = data_by_width[max(widths)][cohort].test.withColumn(
            "split_name", lit("common")
        )
        common_rmse = stats.rmse(
            col("work_time"), col("predicted"), col("split_name") == "common"
        )
        return (
            fit(data, cohort.linear)
            .transform(data.rows.unionByName(common_test), "predicted")
            .groupBy("equipment_name", lit(width).alias("trim_width"))
            .agg(
                *sampling.split_counts(),
                _test_rmse("work_time_mean").alias("baseline_test_rmse"),
                _test_rmse("predicted").alias("test_rmse"),
                common_rmse.alias("common_test_rmse"),
            )
            .filter(col("n_train") + col("n_test") > 0)
        )

    return union_all(
        map_concurrently(
            spark, evaluate, [(c, width) for c in COHORTS for width in data_by_width]
        )
    )


def compare_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the same linear model to recorded and to logged minutes, and evaluate each fit against both targets."""
    logged = logged_time_data(spark, data_dir)
    minutes_df = logged.rows.withColumn("work_time", col("work_time") * 60)

    def evaluate(targets: tuple[str, str]) -> DataFrame:
        train_target, cross_target = targets
        model = fit_scaled_on_all_rows(
            replace(logged, rows=minutes_df, label=train_target)
        )
        return model.transform(minutes_df, "predicted").agg(
            lit(train_target).alias("target_name"),
            *sampling.split_counts(),
            _test_rmse("predicted", train_target).alias("test_rmse"),
            _test_rmse("predicted", cross_target).alias("cross_rmse"),
        )

    return union_all(
        map_concurrently(
            spark, evaluate, [("work_time", "total_time"), ("total_time", "work_time")]
        )
    )


def water_contractor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether adding a contractor feature improves on the equipment-mean baseline for water jobs."""
    cleaned = with_split(
        read_cleaned_jobs(spark, data_dir, [WATER], carry=["contractor_id"])
    )
    contractor = coalesce(col("contractor_id").cast("string"), lit("none"))
    jobs = materialize(cleaned.withColumn("contractor", contractor))
    model = fit(
        TrainingData.of(jobs, FeatureSet((), (*_EQUIPMENT, "contractor"))),
        LinearSettings(),
    )
    return model.transform(jobs, "predicted").agg(
        *sampling.split_counts(),
        count_distinct(when(sampling.is_train(), col("contractor_id"))).alias(
            "n_contractors"
        ),
        stats.rmse(col("work_time"), col("predicted"), sampling.is_train()).alias(
            "train_rmse"
        ),
        _test_rmse("predicted").alias("test_rmse"),
        _test_rmse("work_time_mean").alias("baseline_test_rmse"),
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the slickline model with an expanding window, training only on earlier months as in production.

    A random holdout leaks data from a job's own month into training. ``hindsight_rmse``, the error of a fit that
    includes the month, shows the resulting optimistic bias. All monthly fits share a single aggregation.
    """
    cleaned = read_cleaned_jobs(spark, data_dir, [SLICKLINE], carry=["created_date"])
    jobs = materialize(cleaned.withColumn("month", month_start(col("created_date"))))
    encoding = Encoding.learn(jobs, SLICKLINE.features)
    monthly_moments = collect_moments(jobs, encoding, "work_time", "month")
    months = sorted(monthly_moments)
    cumulative_moments = accumulate(monthly_moments[month] for month in months)
    results = []
    for month, (previous, current) in zip(
        months[1:], pairwise(cumulative_moments), strict=True
    ):
        errors = [
            LinearModel.solve(encoding, moments).rmse(monthly_moments[month])
            for moments in (previous, current)
        ]
        results.append((month, previous.n, monthly_moments[month].n, *errors))
    schema = "month_start date, n_earlier long, n_jobs long, forecast_rmse double, hindsight_rmse double"
    return create_local_dataframe(spark, results, schema)


def _test_rmse(prediction_col: str, label_col: str = "work_time") -> Column:
    return stats.rmse(col(label_col), col(prediction_col), sampling.is_test())
