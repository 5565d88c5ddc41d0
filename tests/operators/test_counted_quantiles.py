import numpy as np
import pytest

from cohortcast.operators import quantiles
from tests.support.compare import to_sorted_rows


def compute_medians(session, counts):
    counts_df = session.createDataFrame(counts, "group string, value double, n long")
    return to_sorted_rows(
        quantiles.compute_quantiles_from_counts(counts_df, ["group"], {"median": 0.5})
    )


def test_small_groups_are_ranked_without_materializing_slices(spark, monkeypatch):
    monkeypatch.setattr(
        quantiles,
        "running_totals",
        lambda *_, **__: pytest.fail("the counts were sliced"),
    )
    counts = [
        ("a", 1.0, 1),
        ("a", 5.0, 2),
        ("a", 1.0, 1),
        ("a", None, 0),
        ("empty", None, 0),
    ]
    assert compute_medians(spark, counts) == [("a", 4, 3.0), ("empty", 0, None)]


def test_medians_are_exact_for_large_and_small_groups(strained):
    large_group = [(None, float(i % 700), 1 + i % 3) for i in range(3000)]
    values = np.repeat(
        [value for _, value, _ in large_group], [n for _, _, n in large_group]
    )
    assert compute_medians(strained, [*large_group, ("a", 2.0, 3)]) == [
        ("a", 3, 2.0),
        (None, len(values), np.median(values)),
    ]
