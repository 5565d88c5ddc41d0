from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cohortcast.operators.ancestry import find_roots
from cohortcast.operators.checks import DataError, require_complete, require_unique
from cohortcast.operators.grouping import repartition_evenly, running_totals
from cohortcast.operators.joins import lookup_join
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.session import with_tiny_limits


@pytest.fixture(scope="module")
def unmerged(spark):
    """Return a session with tiny limits and AQE partition coalescing disabled to simulate large input."""
    session = with_tiny_limits(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def make_skewed_rows(session):
    """Build a skewed DataFrame where 80% of rows have a null key."""
    return session.range(0, 2000, 1, 16).selectExpr(
        "id", "if(id % 5 = 0, id % 50, NULL) AS key"
    )


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, unmerged, how):
    def run_join(session):
        lookup_df = session.createDataFrame(
            [(None, "a"), (5, "b"), (5, "c"), (99, "d")], "key long, name string"
        )
        return lookup_join(make_skewed_rows(session), lookup_df, ["key"], how).toArrow()

    salted = run_join(unmerged)
    assert (
        salted.num_rows
        == {"inner": 1680, "left": 2040, "left_semi": 1640, "left_anti": 360}[how]
    )
    assert_same_rows(salted, run_join(spark))


def test_hot_key_is_spread_across_partitions(unmerged):
    lookup_df = unmerged.createDataFrame([(None, "a")], "key long, name string")
    assert (
        largest_partition_share(
            lookup_join(make_skewed_rows(unmerged), lookup_df, ["key"])
        )
        < 0.4
    )
    assert (
        largest_partition_share(repartition_evenly(make_skewed_rows(unmerged), ["key"]))
        < 0.25
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_running_totals_accumulate_across_slices(unmerged, keys):
    totals = running_totals(
        make_skewed_rows(unmerged), keys, [F.desc("id")], total=F.col("id")
    ).collect()
    groups = {}
    for row in sorted(totals, key=lambda row: -row.id):
        groups.setdefault(row.key if keys else None, []).append(row)
    assert len(totals) == 2000
    for rows in groups.values():
        assert [row.total for row in rows] == list(accumulate(row.id for row in rows))


def test_finds_roots_at_any_depth_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 200)]
    cycles = [(-1, -1), (-2, -3), (-3, -2), (-4, -2)]
    roots_df = find_roots(
        spark.createDataFrame([*chain, *cycles, (500, None)], "node int, parent int")
    )
    expected = (
        {(node, 0, node) for node, _ in chain}
        | {(node, None, None) for node, _ in cycles}
        | {(500, 500, 0)}
    )
    assert set(to_sorted_rows(roots_df)) == expected


def test_checks_report_missing_values_and_duplicate_keys(spark):
    df = spark.createDataFrame(
        [(1, "", float("nan")), (1, "b", None)], "id int, name string, mark double"
    )
    require_complete(df.drop("mark"))
    require_unique(df, ["id", "name"])
    with pytest.raises(DataError, match="2 in mark"):
        require_complete(df)
    with pytest.raises(DataError, match="'id': 1"):
        require_unique(df, ["id"])
