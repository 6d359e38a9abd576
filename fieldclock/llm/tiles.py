"""Split the pairwise comparisons between two sides of a skewed group into tiles that can run in separate tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, explode, lit, pmod, sequence, xxhash64


def tile_count(group_size: Column, tile_size: int) -> Column:
    return ceil(group_size / tile_size).cast("int")


def replicate_to_tiles(
    df: DataFrame,
    bucket_col: str,
    n_buckets: Column,
    other_bucket_col: str,
    n_other_buckets: Column,
) -> DataFrame:
    """Hash each ``node`` into ``bucket_col`` and replicate its row for every value of ``other_bucket_col``."""
    bucketed = df.withColumn(bucket_col, pmod(xxhash64("node"), n_buckets).cast("int"))
    return bucketed.withColumn(
        other_bucket_col, explode(sequence(lit(0), n_other_buckets - 1))
    )
