"""Test the repartitioning and deduplication that determine the file layout of prepared datasets."""

from pyspark.sql import functions as F

from cohortcast.operators.grouping import repartition_bounded, drop_duplicate_rows
from tests.support.compare import assert_same_rows


def test_repartition_colocates_small_groups_and_splits_skewed_group(strained):
    df = strained.range(100_000).selectExpr(
        "id", "if(id % 10 = 0, id % 100, NULL) AS key"
    )
    partition_counts = (
        repartition_bounded(df, ["key"], ["id"])
        .groupBy("key", F.spark_partition_id())
        .count()
        .collect()
    )
    assert sorted(row.key for row in partition_counts if row.key is not None) == list(
        range(0, 100, 10)
    )
    assert (
        sum(row["count"] for row in partition_counts) == 100_000
        and max(row["count"] for row in partition_counts) < 45_000
    )


def test_drops_exact_duplicates_but_keeps_distinct_rows_with_same_key(spark, strained):
    rows = [
        (1, "a", 1.0),
        (1, "a", 1.0),
        (1, "b", 1.0),
        (2, "a", None),
        (None, None, None),
        (None, None, None),
    ]
    for session in (spark, strained):
        df = session.createDataFrame(rows, "key int, name string, mark double")
        assert_same_rows(drop_duplicate_rows(df, ["key"]), df.distinct())
