"""Null-safe equi-joins, in which null join keys match each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from cohortcast.functions.sql import quoted
from cohortcast.operators.lineage import materialize, materialize_measuring
from cohortcast.settings import BROADCAST_BYTES, ROWS_PER_TASK, SHUFFLE_PARTITIONS

# Salt only this many of the most frequent keys, to bound the size of the hot key broadcast. Any other key holds
# less than 1/10,000 of the rows and is joined without salting.
_MAX_SALTED_KEYS = 10_000

# Sample this many rows per task's worth of input to detect hot keys. Sampling does not affect the join result.
_SAMPLES_PER_TASK = 100

_BYTES_PER_NUMBER = {IntegerType(): 4, LongType(): 8, DoubleType(): 8}


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join with few rows per key. For skewed keys, use ``lookup_join``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), F.expr(condition or "true"), how
    )
    return joined_df.drop(*right_keys.values())


class LookupTable:
    """A lookup table with few rows per key that can be joined to arbitrarily skewed DataFrames.

    The table is materialized eagerly and its size estimated. If it is small enough, it is broadcast to avoid a
    shuffle. Otherwise both sides are shuffled, and hot keys are salted to spread them over several tasks.
    Additional ``measures`` are computed as in ``materialize_measuring`` and stored in ``measured``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **measures: str):
        self.keys = keys
        self.rows, self.measured = materialize_measuring(
            table, n_bytes=_total_bytes_sql(table), **measures
        )
        self.is_small = self.measured["n_bytes"] <= BROADCAST_BYTES.of(
            table.sparkSession
        )

    def attach(
        self, df: DataFrame, how: str = "left", columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Join the lookup table to ``df``, optionally selecting only the given lookup ``columns``."""
        table = self.rows if columns is None else self.rows.select(*self.keys, *columns)
        if self.is_small:
            return join_on(df, F.broadcast(table), self.keys, how)
        return _salted_join(df, table, self.keys, how)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``table`` through a single-use ``LookupTable``."""
    return LookupTable(table, keys).attach(df, how)


def filter_to_groups(df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the distinct, non-null keys in ``groups_df``, with range predicates to enable data skipping."""
    keys = groups_df.columns
    bound_exprs = {
        f"{agg}_{key}": f"{agg}({quoted(key)})"
        for key in keys
        for agg in ("min", "max")
    }
    group_lookup = LookupTable(groups_df, keys, **bound_exprs)
    for key in keys:
        df = df.filter(
            F.col(key).between(
                group_lookup.measured[f"min_{key}"], group_lookup.measured[f"max_{key}"]
            )
        )
    return group_lookup.attach(df, "left_semi")


def _total_bytes_sql(table: DataFrame) -> str:
    size_exprs = [f"{16 * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType) and (
            element_bytes := _BYTES_PER_NUMBER.get(field.dataType.elementType)
        ):
            size_exprs.append(
                f"{element_bytes}L * coalesce(array_size({quoted(field.name)}), 0)"
            )
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def _salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    spark = df.sparkSession
    samples_per_task = min(_SAMPLES_PER_TASK, ROWS_PER_TASK.of(spark))
    sample_df = df.select(*keys).sample(
        samples_per_task / ROWS_PER_TASK.of(spark), seed=0
    )
    n_salts = F.least(
        F.ceil(F.col("count") / samples_per_task), F.lit(SHUFFLE_PARTITIONS.of(spark))
    )
    top_keys_df = (
        sample_df.groupBy(*keys)
        .count()
        .filter(n_salts > 1)
        .orderBy(F.desc("count"))
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys_df = F.broadcast(
        materialize(top_keys_df.select(*keys, n_salts.alias("_n_salts")))
    )

    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            join_on(input_df, hot_keys_df, keys, "left")
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_n_salts")
        )

    # Salting by input partition ID spreads even identical rows and is deterministic across task retries.
    salted_df = add_salt(df, "spark_partition_id() % coalesce(_n_salts, 1)")
    replicated_df = add_salt(table, "explode(sequence(0, coalesce(_n_salts, 1) - 1))")
    return join_on(salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
