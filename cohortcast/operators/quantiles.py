"""Exact quantiles of many columns across many groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in the memory of one task. Here group sizes are
computed first, and only groups that fit in a block are sorted. Larger groups are aggregated map-side into
histograms with a bounded number of buckets. The counts identify the bucket that contains each target rank. If that
bucket has several distinct values, further passes subdivide only that bucket until the value is resolved. Discrete
features such as marks and counts are resolved in the first pass.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortcast.functions.missing import nan_to_null_array
from cohortcast.functions.sql import aliased_exprs, quoted, string_array_literal
from cohortcast.operators import order_statistics
from cohortcast.operators.grouping import (
    repartition_evenly,
    running_totals,
    estimate_num_partitions,
)
from cohortcast.operators.joins import LookupTable, join_on, lookup_join
from cohortcast.operators.lineage import materialize_measuring, materialize_pass
from cohortcast.settings import BLOCK_CELLS, SHUFFLE_PARTITIONS

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(order_statistics)

_REFINED_BUCKET_SQL = "floor((value - low) / (high - low) * 4096)"

# Up to this many (large group, feature) pairs, histograms are built without repartitioning. With more, each task
# would emit about as many counts as it read values, so rows are first repartitioned by group.
_HISTOGRAMS_PER_TASK = 8192

# Skip that repartition if large groups already average this many rows per partition they appear in.
_ROWS_PER_CHUNK = 2048

# Value counts are first sized by hashing their groups into this many buckets. If no bucket is large, no group is.
_SIZED_LOTS = 2**14


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return a zero-based ``feature_no``, ``n_values``, a column per quantile and ``feature`` per group and feature.

    The quantile q of n sorted values is linearly interpolated at position q * (n - 1). Missing values are
    ignored; a feature with only missing values gets ``n_values`` = 0 and null quantiles.
    """
    positions = _quantile_positions_sql(quantiles)
    vectors = df.select(*keys, nan_to_null_array(features).alias("values"))
    is_large = f"count > {BLOCK_CELLS.of(df.sparkSession) // len(features)}"
    partition_counts = (
        df.select(*keys)
        .withColumn("_partition", F.spark_partition_id())
        .groupBy(*keys, "_partition")
        .count()
    )
    group_sizes, metrics = materialize_measuring(
        partition_counts.groupBy(*keys).agg(
            *aliased_exprs(count="sum(count)", n_stretches="count(*)")
        ),
        n_large=f"count_if({is_large})",
        n_together=f"sum(if({is_large}, count, NULL)) / sum(if({is_large}, n_stretches, NULL))",
        n_sorted=f"coalesce(sum(if({is_large}, 0, count)), 0)",
    )
    n_partitions = estimate_num_partitions(
        df.sparkSession, metrics["n_sorted"] * len(features)
    )
    if metrics["n_large"]:
        large_groups = LookupTable(group_sizes.where(is_large), keys)
        exceeds_histogram_limit = (
            metrics["n_large"] * len(features) > _HISTOGRAMS_PER_TASK
        )
        needs_repartition = (
            exceeds_histogram_limit and metrics["n_together"] < _ROWS_PER_CHUNK
        )
        quantiles_df = _compute_quantiles_by_sorting(
            large_groups.attach(vectors, "left_anti"), keys, quantiles, n_partitions
        ).unionByName(
            _compute_quantiles_by_histogram(
                large_groups.attach(vectors, "left_semi"),
                keys,
                positions,
                needs_repartition,
            )
        )
    else:
        quantiles_df = _compute_quantiles_by_sorting(
            vectors, keys, quantiles, n_partitions
        )
    return quantiles_df.withColumn(
        "feature", F.expr(f"{string_array_literal(features)}[feature_no]")
    )


def count_values(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Count occurrences (``n``) of each ``value`` per group and ``feature``, so quantiles can be computed later.

    The summary is lossless, and summaries are merged with a union. It stays small for low-cardinality features
    such as marks and counts. Missing values are reported as null with ``n`` = 0.
    """
    exploded_df = df.select(
        *keys, F.posexplode(nan_to_null_array(features)).alias("feature_no", "value")
    )
    counts = exploded_df.groupBy(*keys, "feature_no", "value").agg(
        *aliased_exprs(n="count(value)")
    )
    return counts.select(
        *keys,
        *aliased_exprs(feature=f"{string_array_literal(features)}[feature_no]"),
        "value",
        "n",
    )


def compress_counts(
    counts: DataFrame, keys: Sequence[str], rank_error: float
) -> DataFrame:
    """Compress ``count_values`` output to at most ``1 / rank_error + 3`` rows per group, regardless of cardinality.

    Ranks are split into equal-width buckets, and values whose first rank falls in the same bucket are replaced by
    their maximum. This raises a value's rank by at most ``rank_error`` times the group size. Errors and sizes are both
    additive, so any number of summaries merge within the same bound. The minimum and maximum stay exact, and
    compression is lossless for groups with fewer than ``1 / rank_error`` values.
    """
    if not 0 < rank_error < 1:
        raise ValueError(f"The rank error must lie between 0 and 1, not {rank_error}")
    ranked_df = running_totals(
        counts.select(*keys, "value", "n"), keys, ["value"], n_so_far=F.col("n")
    )
    with_totals_df = lookup_join(
        ranked_df, ranked_df.groupBy(*keys).agg(*aliased_exprs(n_values="sum(n)")), keys
    )
    rank_bucket_sql = f"""CASE
        WHEN n = 0 THEN -2
        WHEN n_so_far = n THEN -1
        ELSE (n_so_far - n) DIV (floor({float(rank_error)}D * n_values) + 1)
    END"""
    return (
        with_totals_df.groupBy(*keys, *aliased_exprs(stretch=rank_bucket_sql))
        .agg(*aliased_exprs(value="max(value)", n="sum(n)"))
        .drop("stretch")
    )


def compute_quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and exact quantiles per group from ``count_values`` output, which may repeat values.

    A group whose counts fit in a block is ranked by one task after a single shuffle. Larger groups are split into slices.
    """
    spark, counts = counts.sparkSession, counts.select(*keys, "value", "n")
    value_at_rank_template = (
        "max(value) FILTER (WHERE {} BETWEEN n_so_far - n AND n_so_far - 1)"
    )
    quantile_columns = _interpolate_quantiles(
        _quantile_positions_sql(quantiles), value_at_rank_template
    )
    is_large = f"n_rows > {BLOCK_CELLS.of(spark)}"
    group_hash = F.xxhash64(F.lit(0), *keys)
    bucket_sizes = counts.groupBy(F.pmod(group_hash, F.lit(_SIZED_LOTS))).agg(
        *aliased_exprs(n_rows="count(*)")
    )
    (metrics,) = bucket_sizes.agg(
        *aliased_exprs(
            n_all="coalesce(sum(n_rows), 0)", n_large=f"count_if({is_large})"
        )
    ).collect()

    def compute_small_group_quantiles(df: DataFrame) -> DataFrame:
        # Put the hash first so the sort can distinguish groups without comparing their keys.
        window = Window.partitionBy("_group_hash", *keys).orderBy("value")
        frame_ends = {
            "n_so_far": Window.currentRow,
            "n_values": Window.unboundedFollowing,
        }
        frames = {
            name: window.rowsBetween(Window.unboundedPreceding, end)
            for name, end in frame_ends.items()
        }
        repartitioned_df = df.repartition(
            estimate_num_partitions(spark, metrics["n_all"] * len(counts.columns)),
            *keys,
        )
        hashed_df = repartitioned_df.withColumn("_group_hash", group_hash)
        ranked_df = hashed_df.withColumns(
            {name: F.sum("n").over(frame) for name, frame in frames.items()}
        )
        return ranked_df.groupBy(*keys, "n_values").agg(*quantile_columns)

    if not metrics["n_large"]:
        return compute_small_group_quantiles(counts)
    group_sizes = counts.groupBy(*keys).agg(
        *aliased_exprs(n_rows="count(*)", n_values="sum(n)")
    )
    large_groups = LookupTable(group_sizes.where(is_large).drop("n_rows"), keys)
    cumulative_counts = running_totals(
        large_groups.attach(counts, "inner"), keys, ["value"], n_so_far=F.col("n")
    )
    return compute_small_group_quantiles(
        large_groups.attach(counts, "left_anti")
    ).unionByName(cumulative_counts.groupBy(*keys, "n_values").agg(*quantile_columns))


def compare_with_limits(
    df: DataFrame, limits: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add outlier statistics from ``df`` to the ``low`` and ``high`` limits of each group and ``feature_no``.

    ``n_below`` and ``n_above`` count out-of-range values; ``least_inside`` and ``greatest_inside`` are the minimum
    and maximum in-range values. ``limits`` must have a row for every feature. Groups without rows are omitted.
    """
    limit_fields_sql = ", ".join(
        quoted(name) for name in limits.columns if name not in (*keys, "feature_no")
    )
    limits_by_group = limits.groupBy(*keys).agg(
        *aliased_exprs(
            limits=f"sort_array(collect_list(struct(feature_no, {limit_fields_sql})))"
        )
    )
    limits_lookup = LookupTable(
        limits_by_group.selectExpr("*", "limits.low AS lows", "limits.high AS highs"),
        keys,
    )

    def build_feature_stats_sql(i: int, feature: str) -> str:
        value_sql = f"nanvl(double({quoted(feature)}), NULL)"
        inlier_sql = (
            f"if({value_sql} BETWEEN lows[{i}] AND highs[{i}], {value_sql}, NULL)"
        )
        return f"""struct(
            count_if({value_sql} < lows[{i}]) AS n_below,
            count_if({value_sql} > highs[{i}]) AS n_above,
            min({inlier_sql}) AS least_inside,
            max({inlier_sql}) AS greatest_inside
        )"""

    stats_sql = f"array({', '.join(build_feature_stats_sql(i, feature) for i, feature in enumerate(features))})"
    stats_df = (
        limits_lookup.attach(df, "inner", ["lows", "highs"])
        .groupBy(*keys)
        .agg(*aliased_exprs(found=stats_sql))
    )
    return (
        join_on(stats_df, limits_lookup.rows, keys)
        .selectExpr(*keys, "inline(arrays_zip(limits, found))")
        .select(*keys, "limits.*", "found.*")
    )


def _quantile_positions_sql(quantiles: Mapping[str, float]) -> dict[str, str]:
    if not all(0 <= q <= 1 for q in quantiles.values()):
        raise ValueError(f"Quantiles must lie within 0 and 1, not {dict(quantiles)}")
    return {
        name: f"({float(q)}D * greatest(n_values - 1, 0))"
        for name, q in quantiles.items()
    }


def _interpolate_quantiles(
    positions: Mapping[str, str], value_at_rank_template: str
) -> list[Column]:
    """Build one interpolated column per quantile from a SQL template for the value at rank ``{}``."""
    quantile_exprs = {}
    for name, position in positions.items():
        lower = value_at_rank_template.format(f"floor{position}")
        upper = value_at_rank_template.format(f"ceil{position}")
        quantile_exprs[name] = (
            f"{lower} + ({upper} - {lower}) * ({position} - floor{position})"
        )
    return aliased_exprs(**quantile_exprs)


def _build_keyed_schema(
    df: DataFrame, keys: Sequence[str], fields_ddl: str
) -> StructType:
    return StructType([*df.select(*keys).schema, *StructType.fromDDL(fields_ddl)])


def _compute_quantiles_by_sorting(
    vectors: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    n_partitions: int,
) -> DataFrame:
    output_fields = [
        "feature_no int",
        "n_values bigint",
        *(f"{quoted(name)} double" for name in quantiles),
    ]
    schema = _build_keyed_schema(vectors, keys, ", ".join(output_fields))
    arrow_schema = to_arrow_schema(schema)
    groups = vectors.repartition(n_partitions, *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: order_statistics.compute_group_quantiles(
            group, quantiles, arrow_schema
        ),
        schema,
    )


def _compute_quantiles_by_histogram(
    vectors: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, str],
    needs_repartition: bool,
) -> DataFrame:
    """Refine histograms to find the value at each target ``rank``, tracked as an ``offset`` within [``low``, ``high``]."""
    partitioned_df = repartition_evenly(vectors, keys) if needs_repartition else vectors
    schema = _build_keyed_schema(
        vectors,
        keys,
        "feature_no int, bucket bigint, n bigint, low double, high double",
    )
    partial_histograms = partitioned_df.mapInArrow(
        partial(order_statistics.partial_histograms, schema=to_arrow_schema(schema)),
        schema,
    )
    group_keys = [*keys, "feature_no"]
    ranks_sql = ", ".join(
        f"floor{position}, ceil{position}" for position in positions.values()
    )
    group_window = Window.partitionBy(*group_keys).orderBy("bucket")
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = (
        _build_cumulative_histogram(partial_histograms, group_keys)
        .withColumn("n_values", F.sum("n").over(group_window))
        .withColumn("rank", F.expr(f"explode(array({ranks_sql}))"))
        .withColumn("offset", F.col("rank"))
    )
    rank_bounds, metrics = materialize_pass(
        _narrow_to_target_bucket(candidates, group_keys).distinct(),
        n_open="count_if(low < high)",
    )
    while metrics["n_open"]:
        # Each unresolved rank reads only its own feature, map-side; resolved features are skipped.
        joined_df = lookup_join(vectors, rank_bounds.where("low < high"), keys, "inner")
        in_range_df = joined_df.withColumn("value", F.expr("values[feature_no]")).where(
            "value BETWEEN low AND high"
        )
        rank_keys = [*group_keys, "n_values", "rank", "offset"]
        bucketed_df = in_range_df.select(
            *rank_keys,
            *aliased_exprs(
                bucket=_REFINED_BUCKET_SQL, n="1L", low="value", high="value"
            ),
        )
        refined_bounds = _narrow_to_target_bucket(
            _build_cumulative_histogram(bucketed_df, rank_keys), group_keys
        )
        resolved_bounds = rank_bounds.where("low <=> high")
        rank_bounds, metrics = materialize_pass(
            resolved_bounds.unionByName(refined_bounds), n_open="count_if(low < high)"
        )
    return rank_bounds.groupBy(*group_keys, "n_values").agg(
        *_interpolate_quantiles(positions, "max(low) FILTER (WHERE rank = {})")
    )


def _build_cumulative_histogram(parts: DataFrame, group: list[str]) -> DataFrame:
    counts = parts.groupBy(*group, "bucket").agg(
        *aliased_exprs(n="sum(n)", low="min(low)", high="max(high)")
    )
    cumulative_window = (
        Window.partitionBy(*group)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts.withColumn(
        "n_before", F.sum("n").over(cumulative_window) - F.col("n")
    )


def _narrow_to_target_bucket(histogram: DataFrame, group: list[str]) -> DataFrame:
    """Keep the bucket containing the value at ``offset``, resolving it if it is the bucket's first or last value."""
    return histogram.where(
        "n_values = 0 OR offset - n_before BETWEEN 0 AND n - 1"
    ).select(
        *group,
        "n_values",
        "rank",
        *aliased_exprs(
            low="if(offset - n_before = n - 1, high, low)",
            high="if(offset = n_before, low, high)",
            offset="offset - n_before",
        ),
    )
