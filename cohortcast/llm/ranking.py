"""Skew-tolerant top-N selection per group."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.settings import SHUFFLE_PARTITIONS

_FAN_IN = 64


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``rank``.

    Each group is salted into as many buckets as there are shuffle partitions. The top rows of each bucket are merged
    level by level, so no task after the first level sorts more than 64 times ``limit`` rows of one group.
    """
    n_buckets = SHUFFLE_PARTITIONS.of(df.sparkSession)
    row_hash = F.xxhash64(*df.columns)
    while True:
        salt = [F.pmod(row_hash, F.lit(n_buckets))] if n_buckets > 1 else []
        rank = F.row_number().over(
            Window.partitionBy(group_col, *salt).orderBy(*order_by)
        )
        df = df.withColumn("rank", rank).filter(F.col("rank") <= limit)
        if not salt:
            return df
        n_buckets = ceil(n_buckets / _FAN_IN)
