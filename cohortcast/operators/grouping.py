"""Ordered per-group operations that never require a whole group to fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.joins import LookupTable, join_on
from cohortcast.operators.lineage import materialize
from cohortcast.settings import BLOCK_CELLS, SHUFFLE_PARTITIONS

# Each task sorts about this many blocks of cells. Large groups are split into buckets of half that size.
_BLOCKS_PER_TASK = 16


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value per group. Tasks keep one row per group before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*")


def repartition_evenly(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition rows evenly, colocating small groups and splitting large ones across partitions."""
    return df.repartitionByRange(
        SHUFFLE_PARTITIONS.of(df.sparkSession), *keys, F.spark_partition_id()
    )


def estimate_num_partitions(spark: SparkSession, n_cells: int) -> int:
    """Estimate the number of partitions needed for each task to sort its share of ``n_cells`` in memory."""
    return max(
        SHUFFLE_PARTITIONS.of(spark),
        n_cells // (_BLOCKS_PER_TASK * BLOCK_CELLS.of(spark)) + 1,
    )


def repartition_bounded(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Repartition to a bounded partition size, colocating small groups and salting large ones by ``salt_cols``.

    Unlike ``repartition_evenly``, this scans only the keys beforehand and scales the partition count with the data.
    """
    spark, n_cols = df.sparkSession, len(df.columns)
    rows_per_bucket = max(1, _BLOCKS_PER_TASK * BLOCK_CELLS.of(spark) // (2 * n_cols))
    group_sizes = LookupTable(
        df.groupBy(*keys).agg(*aliased_exprs(_size="count(*)")),
        keys,
        n_rows="coalesce(sum(_size), 0)",
    )
    salt = F.pmod(F.xxhash64(*salt_cols), F.ceil(F.col("_size") / rows_per_bucket))
    n_partitions = estimate_num_partitions(
        spark, group_sizes.measured["n_rows"] * n_cols
    )
    return group_sizes.attach(df).repartition(n_partitions, *keys, salt).drop("_size")


def drop_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicate rows. For a wide table with few duplicate ``keys``, only rows with those keys are shuffled."""
    if len(df.columns) <= 2 * len(keys):
        return df.distinct()
    hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
    duplicate_keys = LookupTable(
        hashed_df.groupBy("_key_hash").count().filter("count > 1"),
        ["_key_hash"],
        n="count(*)",
    )
    if not duplicate_keys.measured["n"]:
        return df
    if not duplicate_keys.is_small:
        return df.distinct()
    deduplicated_df = duplicate_keys.attach(hashed_df, "left_semi").distinct()
    return (
        duplicate_keys.attach(hashed_df, "left_anti")
        .unionByName(deduplicated_df)
        .drop("_key_hash")
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each ``name=column`` in ``values``.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned evenly, and each
    partition offsets its local cumulative sum by the group's total from the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    # Range boundaries are sampled, so materialize to ensure that both branches see the same partitions.
    materialized_df = materialize(
        partitioned_df.withColumns({"_slice": F.spark_partition_id(), **values})
    )
    slice_keys = [*keys, "_slice"]

    # This window runs over one subtotal per group and partition, not over the input rows.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        materialized_df.groupBy(*slice_keys)
        .agg(*(F.sum(name).alias(name) for name in values))
        .select(
            *slice_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in values
            ),
        )
        .dropna(how="all", subset=[f"_carried_{name}" for name in values])
    )
    # Only a partition's first group can start in an earlier one, so the broadcast has at most one row per partition.
    joined_df = join_on(materialized_df, F.broadcast(offsets_df), slice_keys, "left")

    cumulative_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(cumulative_window)
        + F.expr(f"coalesce(_carried_{name}, 0)")
        for name in values
    }
    return joined_df.withColumns(totals).drop(
        "_slice", *(f"_carried_{name}" for name in values)
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``."""
    return running_totals(df, keys, order_by, **{output_col: F.lit(1)})
