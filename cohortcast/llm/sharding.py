"""Size-balanced sharding by sample-based range partitioning, using only DataFrame functions.

Records are sorted by group hash, then identity hash. Quantiles of a size-weighted sample split the keys into ranges
small enough for one task, so a large group spans several ranges. Range sizes are then measured, and oversized ranges
are resampled and split again. A record's exact byte offset is its range's start offset plus a running sum within the
range, so shard boundaries are based on exact sizes rather than sample estimates.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.lineage import materialize_pass
from cohortcast.settings import SHUFFLE_PARTITIONS

Key = tuple[int, int]

_KEY_COLUMNS = ("group", "identity")
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 16
_MAX_RANGE_SIZE_FACTOR = 2


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    identity: Column,
    *,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add ``shard``, from 0 to ``n_shards - 1``, and ``slot``, a contiguous 0-based row index within the shard.

    Rows with the same ``group`` are always adjacent, and each shard ends at the group boundary nearest to its target
    byte offset. The end may deviate by the largest row's ``size`` or by ``tolerance`` times the target shard size,
    whichever is greater. A group is split across shards only if no boundary is that close; its rows are then flagged
    ``is_parted``. The result does not depend on input order.

    Null and negative sizes count as 0, and null is a valid group or identity. Duplicate rows get separate slots. Input
    columns are preserved, except that the three output columns overwrite any of the same name. Empty input gives empty
    output, and some shards are empty if there are fewer rows than shards.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("There must be at least one shard, and a tolerance above 0")
    records = df.select(
        F.struct("*").alias("record"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.xxhash64(group).alias("group"),
        F.xxhash64(identity).alias("identity"),
    )
    weights, metrics = materialize_pass(
        records.drop("record"), total="sum(size)", largest="max(size)"
    )
    total = metrics["total"] or 1
    splitters, range_stats = choose_splitters(
        weights, total / (_RANGES_PER_TASK * SHUFFLE_PARTITIONS.of(df.sparkSession))
    )

    target_offsets = [total * shard // n_shards for shard in range(1, n_shards)]
    max_deviation = max(metrics["largest"] or 0, tolerance * total / n_shards)
    starts, split_groups = _shard_starts(
        _add_global_offsets(weights, splitters, range_stats),
        target_offsets,
        max_deviation,
    )
    record = (
        F.col("record")
        .withField("shard", F.col("shard"))
        .withField(
            "slot",
            F.col("position") - _number_array_literal([0, *starts])[F.col("shard")],
        )
        .withField(
            "is_parted",
            F.array_contains(_number_array_literal(split_groups), F.col("group")),
        )
    )
    sharded = _add_global_offsets(records, splitters, range_stats).withColumn(
        "shard", _bisect_right([starts], [F.col("position")])
    )
    return sharded.select(record.alias("record")).select("record.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with each file sorted by slot. Large shards are written by multiple tasks."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def choose_splitters(
    weights: DataFrame, range_bytes: float
) -> tuple[list[Key], list[Row]]:
    """Return keys that split the rows into ranges of about ``range_bytes`` total ``size``, and per-range statistics.

    A splitter is the first key of its range. No range exceeds twice the target size unless it is a single key.
    """
    splitters = []
    oversized = [0]
    stride = range_bytes / _SAMPLES_PER_RANGE
    non_empty_keys_sql = f"(struct({', '.join(_KEY_COLUMNS)})) FILTER (WHERE size > 0)"
    agg_exprs = aliased_exprs(
        n_bytes="sum(size)",
        n_rows="count(*)",
        divisible=f"min{non_empty_keys_sql} < max{non_empty_keys_sql}",
    )
    while oversized:
        # Sample each record with probability size / stride, so the sample does not grow with the data.
        uniform = (
            F.pmod(F.xxhash64(*_KEY_COLUMNS, F.lit(len(splitters))), F.lit(2**32))
            / 2**32
        )
        sampled = weights.filter(uniform * stride < F.col("size")).withColumn(
            "range", _range_index(splitters)
        )
        grouped = sampled.filter(
            F.array_contains(_number_array_literal(oversized), F.col("range"))
        ).groupBy("range", *_KEY_COLUMNS)
        key_weights = grouped.agg(F.sum(F.greatest("size", F.lit(stride)))).collect()
        splitters = sorted(
            {*splitters, *_weighted_quantile_keys(sorted(key_weights), range_bytes)}
        )

        range_stats = (
            weights.groupBy(_range_index(splitters).alias("range"))
            .agg(*agg_exprs)
            .collect()
        )
        oversized = [
            row.range
            for row in range_stats
            if row.divisible and row.n_bytes > _MAX_RANGE_SIZE_FACTOR * range_bytes
        ]
        stride /= 4
    return splitters, range_stats


def _weighted_quantile_keys(
    sample: Sequence[tuple[int, int, int, float]], range_bytes: float
) -> list[Key]:
    """Return the sampled keys in each range at which the weight since the last splitter exceeds ``range_bytes``."""
    splitters = []
    current_range = None
    running_weight = 0.0
    for range_id, group, identity, weight in sample:
        if range_id != current_range:
            current_range, running_weight = range_id, 0.0
        if running_weight + weight > range_bytes:
            splitters.append((group, identity))
            running_weight = 0.0
        running_weight += weight
    return splitters


def _add_global_offsets(
    df: DataFrame, splitters: Sequence[Key], range_stats: Sequence[Row]
) -> DataFrame:
    """Add each row's global row index as ``position`` and its global starting byte offset as ``offset``."""
    n_bytes = [0] * (len(splitters) + 1)
    n_rows = [0] * (len(splitters) + 1)
    for row in range_stats:
        n_bytes[row.range], n_rows[row.range] = row.n_bytes, row.n_rows

    def sum_preceding_ranges(totals: list[int]) -> Column:
        return _number_array_literal(list(accumulate(totals, initial=0)))[
            F.col("range")
        ]

    window = (
        Window.partitionBy("range")
        .orderBy(*_KEY_COLUMNS, "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = sum_preceding_ranges(n_bytes) + F.sum("size").over(window) - F.col("size")
    position = sum_preceding_ranges(n_rows) + F.row_number().over(window) - 1
    return df.withColumn("range", _range_index(splitters)).withColumns(
        {"offset": offset, "position": position}
    )


def _shard_starts(
    df: DataFrame, target_offsets: Sequence[int], max_deviation: float
) -> tuple[list[int], list[int]]:
    """Return the start position of every shard after the first, and the groups that are split across shards.

    Only rows that span a target offset are collected to the driver, each with the start and end of its group.
    """
    start = F.col("offset")
    end = F.col("offset") + F.col("size")
    spans_target = _bisect_right([target_offsets], [start - 1]) < _bisect_right(
        [target_offsets], [end - 1]
    )
    boundaries = aliased_exprs(
        before="array(offset, position)", after="array(offset + size, position + 1)"
    )
    boundary_rows = (
        df.select("group", *boundaries, spans_target.alias("fills_a_shard"))
        .groupBy("group")
        .agg(
            *aliased_exprs(
                of_group="array(min(before), max(after))",
                of_rows="collect_list(array(before, after)) FILTER (WHERE fills_a_shard)",
            )
        )
        .select("group", "of_group", F.explode("of_rows").alias("of_row"))
    )
    remaining = list(reversed(target_offsets))
    shard_starts = []
    split_groups = set()
    for row in sorted(boundary_rows.collect(), key=lambda r: r.of_row):
        while remaining and remaining[-1] < row.of_row[1][0]:
            target = remaining.pop()
            distance, shard_start = min(
                (abs(offset - target), position) for offset, position in row.of_group
            )
            if distance > max_deviation:
                _, shard_start = min(
                    (abs(offset - target), position) for offset, position in row.of_row
                )
                split_groups.add(row.group)
            shard_starts.append(shard_start)
    return shard_starts, sorted(split_groups)


def _range_index(splitters: Sequence[Key]) -> Column:
    return _bisect_right(
        [[key[i] for key in splitters] for i in range(len(_KEY_COLUMNS))],
        list(map(F.col, _KEY_COLUMNS)),
    )


def _bisect_right(fields: Sequence[Sequence[int]], value: Sequence[Column]) -> Column:
    """Count the sorted entries that are at most ``value`` by binary search. Both arguments have one item per field."""
    arrays = list(map(_number_array_literal, fields))
    n_entries = len(fields[0])
    steps = _number_array_literal(
        [2**power for power in reversed(range(n_entries.bit_length()))]
    ).cast("array<int>")

    def advance(index: Column, step: Column) -> Column:
        entry = F.array(*(F.get(array, index + step - 1) for array in arrays))
        return F.when(
            (index + step <= n_entries) & (entry <= F.array(*value)), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _number_array_literal(values: Sequence[int]) -> Column:
    """Build a constant bigint array from a single string, because one literal per element is slow to plan."""
    return F.array_remove(F.split(F.lit(" ".join(map(str, values))), " "), "").cast(
        "array<bigint>"
    )
