from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from cohortcast.operators import quantiles
from tests.support.compare import to_sorted_rows


def compute_small_group_medians(session):
    counts_df = session.range(3000).selectExpr(
        "id DIV 3 AS group", "double(id) AS value", "2L AS n"
    )
    return to_sorted_rows(
        quantiles.compute_quantiles_from_counts(counts_df, ["group"], {"median": 0.5})
    )


def test_group_sizes_are_not_materialized_for_many_small_groups(spark):
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        assert compute_small_group_medians(spark) == [
            (group, 6, 3 * group + 1.0) for group in range(1000)
        ]
    assert not parquet_spy.called


def test_medians_are_exact_when_small_groups_share_a_large_bucket(strained):
    with patch.object(quantiles, "_SIZED_LOTS", 1):
        assert compute_small_group_medians(strained) == [
            (group, 6, 3 * group + 1.0) for group in range(1000)
        ]
