"""Ridge regression on two crossed factors of arbitrary cardinality, such as contractors and sites.

Given the first factor's effects, each effect of the second is a shrunken mean. Substituting it leaves a
positive definite system in the first factor alone, which preconditioned conjugate gradients solve in a few
iterations. Each iteration is one aggregation over the observed level pairs; the matrix is never materialized.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide

from fieldclock.sources.workspace import materialize_lookup, materialize

# Stop iterating once every effect is guaranteed to be within this distance of the exact solution.
TOLERANCE = 1e-9
# The residual is not monotonic, but this many iterations without a new minimum mean that rounding error dominates.
MAX_IDLE_PASSES = 25


def crossed_effects(
    df: DataFrame, group: str, factor: str, nuisance: str, value: Column, penalty: float
) -> DataFrame:
    """Estimate the ``effect`` of each ``factor`` level on ``value`` per ``group``, controlling for ``nuisance``.

    The effects of both factors minimize the sum of squared errors plus an L2 term weighted by ``penalty``.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive, or the effects are not unique.")
    keys, n = [group, factor], col("n")
    # Each window partition has one row per level of the first factor, regardless of the input row count.
    nuisance_window = Window.partitionBy(group, nuisance)
    pairs = df.groupBy(*keys, nuisance).agg(
        count("*").alias("n"), F.sum(value).alias("total")
    )
    pairs = materialize(
        pairs.withColumn("share", n / (F.sum(n).over(nuisance_window) + penalty))
    )
    pairs = (
        pairs.repartition(group, nuisance)
        .sortWithinPartitions(group, nuisance)
        .persist()
    )

    def remove_nuisance_effect(amount: Column) -> Column:
        return amount - col("share") * F.sum(amount).over(nuisance_window)

    try:
        initial_state = (
            pairs.withColumn("net", remove_nuisance_effect(col("total")))
            .groupBy(*keys)
            .agg(
                F.sum("net").alias("residual"),
                (F.sum(n * (1 - col("share"))) + penalty).alias("diagonal"),
            )
            .withColumns(
                {"effect": lit(0.0), "direction": col("residual") / col("diagonal")}
            )
        )
        state, bounds = materialize_lookup(initial_state), []
        while not (bound := _error_bound(state, penalty)) <= TOLERANCE:
            bounds.append(bound)
            if (
                not math.isfinite(bound)
                or len(bounds) - bounds.index(min(bounds)) > MAX_IDLE_PASSES
            ):
                raise ArithmeticError(
                    f"The effects stopped converging at an error of up to {bound}."
                )
            direction = col("direction")
            matvec_df = (
                pairs.join(state, keys)
                .withColumn("net", remove_nuisance_effect(n * direction))
                .groupBy(*state.columns)
                .agg((F.sum("net") + penalty * direction).alias("image"))
            )
            state = materialize_lookup(
                _conjugate_gradient_step(materialize_lookup(matvec_df), group)
            )
        return state.select(*keys, "effect")
    finally:
        pairs.unpersist()


def _error_bound(state: DataFrame, penalty: float) -> float:
    """Bound the solution error using the residual norm, given that every eigenvalue is at least ``penalty``."""
    squared_norm = state.agg(F.sum(col("residual") ** 2)).first()[0] or 0.0
    return math.sqrt(squared_norm) / penalty


def _conjugate_gradient_step(state: DataFrame, group: str) -> DataFrame:
    """Step along ``direction`` and update it. ``image`` is the system matrix multiplied by ``direction``."""
    residual, diagonal, direction, matvec = map(
        col, ("residual", "diagonal", "direction", "image")
    )
    rho = F.sum(residual * residual / diagonal)
    step = coalesce(try_divide(rho, F.sum(direction * matvec)), lit(0.0))
    next_rho = (
        rho
        - 2 * step * F.sum(residual * matvec / diagonal)
        + step * step * F.sum(matvec * matvec / diagonal)
    )
    momentum = greatest(try_divide(next_rho, rho), lit(0.0))
    return (
        state.join(
            state.groupBy(group).agg(step.alias("step"), momentum.alias("momentum")),
            group,
        )
        .withColumn("effect", col("effect") + col("step") * direction)
        .withColumn("residual", residual - col("step") * matvec)
        .withColumn("direction", residual / diagonal + col("momentum") * direction)
        .drop("image", "step", "momentum")
    )
