"""Deterministic train/test splits and folds based on a key hash, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, count_if, lit, md5, substring, when

from fieldclock.domain import SEED

TRAIN = "train"
TEST = "test"

TEST_FRACTION = 0.25
LOGGED_TIME_TEST_FRACTION = 0.2
N_FOLDS = 5
N_SEARCH_FOLDS = 3


def split_name(
    key: Column, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign approximately ``test_fraction`` of the keys to ``test`` and the rest to ``train``."""
    return when(
        _salted_hash(key, str(seed)) < int(test_fraction * 2**32), TEST
    ).otherwise(TRAIN)


def fold_number(key: Column, n_folds: int = N_FOLDS) -> Column:
    """Assign a fold from 0 to ``n_folds - 1``, independently of the train/test split."""
    return (_salted_hash(key, "fold") % n_folds).cast("int")


def is_train() -> Column:
    return col("split_name") == TRAIN


def is_test() -> Column:
    return col("split_name") == TEST


def split_counts() -> list[Column]:
    """Return the ``n_train`` and ``n_test`` aggregate expressions."""
    return [count_if(is_train()).alias("n_train"), count_if(is_test()).alias("n_test")]


def _salted_hash(key: Column, salt: str) -> Column:
    """Return a uniformly distributed 32-bit hash. Uses MD5 so that other tools can reproduce it."""
    digest = md5(concat(lit(f"{salt}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long")
