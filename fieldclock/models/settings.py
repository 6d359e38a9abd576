"""Hyperparameters for each model type."""

import math
from dataclasses import dataclass

from fieldclock.domain import SEED

ALL_FEATURES, SQRT_FEATURES = "all", "sqrt"
# Maximum depth at which node IDs still fit in 31 bits.
MAX_DEPTH = 30


@dataclass(frozen=True)
class LinearSettings:
    """Linear model settings. The loss is MSE / 2 plus ``penalty`` times the L1 norm of the scaled coefficients."""

    penalty: float = 0.0


@dataclass(frozen=True, kw_only=True)
class TreeSettings:
    """Shared tree settings. A node needs at least ``min_split`` rows to split, and a leaf at least ``min_leaf``.

    As in MLlib, only leaf size is enforced, so leaves must also hold at least half of ``min_split`` rows. Depth is
    capped at 30 when ``max_depth`` is larger or None. Candidate splits for a numeric feature lie between its distinct
    values, or between ``n_bins`` quantiles if it has more values than that.
    """

    n_trees: int
    max_features: str = ALL_FEATURES
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    n_bins: int = 128
    seed: int = SEED

    def __post_init__(self):
        if self.max_features not in (ALL_FEATURES, SQRT_FEATURES):
            raise ValueError(
                f"max_features must be {ALL_FEATURES!r} or {SQRT_FEATURES!r}."
            )
        if min(self.n_trees, self.min_leaf) < 1 or self.n_bins < 2:
            raise ValueError(
                "n_trees and min_leaf must be at least 1, and n_bins at least 2."
            )

    @property
    def depth_limit(self) -> int:
        return MAX_DEPTH if self.max_depth is None else min(self.max_depth, MAX_DEPTH)

    @property
    def least_leaf(self) -> int:
        return max(self.min_leaf, math.ceil(self.min_split / 2))


@dataclass(frozen=True, kw_only=True)
class ForestSettings(TreeSettings):
    """Random forest settings. With ``bootstrap``, each tree is trained on its own bootstrap sample."""

    bootstrap: bool = True


@dataclass(frozen=True, kw_only=True)
class BoostingSettings(TreeSettings):
    """Gradient boosting settings. The first tree has weight 1; later trees fit the residuals at ``learning_rate``."""

    learning_rate: float = 0.1


Settings = LinearSettings | ForestSettings | BoostingSettings
