import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortcast.operators.correlation import compute_correlations
from cohortcast.operators.quantiles import compute_exact_quantiles
from cohortcast.operators.scaling import fit_scaler, scale, unscale
from tests.support.compare import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def samples() -> pd.DataFrame:
    """Generate one large and two small groups, with columns that break fixed bucketing and naive sums of squares."""
    rng = np.random.default_rng(3)
    n = 6000
    columns = {
        "marks": rng.integers(0, 201, n) / 2,
        "narrow": 1e9 + rng.normal(size=n),
        "heavy_tailed": rng.choice([-1, 1], n) * np.exp(rng.normal(0, 8, n)),
        "constant": np.full(n, 0.1),
        "empty": np.full(n, np.nan),
    }
    pdf = pd.DataFrame(columns).mask(rng.random((n, len(columns))) < 0.2)
    pdf["constant_beside_marks"] = np.where(pdf.marks.isna(), rng.normal(size=n), 0.7)
    return pdf.assign(group=["single"] + ["small"] * 30 + [None] * (n - 31))


def test_quantiles_are_exact_in_small_and_large_groups(strained, samples):
    features = list(samples.columns.drop("group"))
    quantiles = {"least": 0, "tenth": 0.1, "median": 0.5, "upper": 0.99, "greatest": 1}
    actual = compute_exact_quantiles(
        strained.createDataFrame(pa.table(samples)), ["group"], features, quantiles
    ).collect()
    assert len(actual) == 3 * len(features)
    for row in actual:
        values = samples[samples.group.fillna("") == (row.group or "")][
            row.feature
        ].dropna()
        assert row.n_values == len(values)
        for name, q in quantiles.items():
            assert row[name] == (
                pytest.approx(np.quantile(values, q), rel=1e-12)
                if len(values)
                else None
            )


def test_correlations_merged_across_partitions_match_numpy(strained, samples):
    df = strained.createDataFrame(pa.table(samples)).repartition(5)
    actual = compute_correlations(
        df, ["group"], samples.columns.drop("group")
    ).collect()
    assert len(actual) == 3 * 15
    for row in actual:
        pairs = samples[samples.group.fillna("") == (row.group or "")][
            [row.feature_a, row.feature_b]
        ].dropna()
        expected = np.corrcoef(pairs.T)[0, 1] if (pairs.nunique() > 1).all() else None
        assert (row.n_pairs, row.correlation) == pytest.approx(
            (len(pairs), expected), abs=1e-9
        )


def test_correlations_without_grouping_keys(spark):
    df = spark.range(100).selectExpr("id", "-2 * id AS falling")
    assert to_sorted_rows(compute_correlations(df, [], df.columns)) == [
        ("falling", "id", 100, pytest.approx(-1))
    ]


def test_scaler_ignores_missing_values_and_avoids_division_by_zero(spark):
    schema = "mark double, constant double, empty double, flag int"
    train_rows = [
        (1.0, 5.0, None, 0),
        (2.0, 5.0, None, 1),
        (4.0, 5.0, float("nan"), 1),
        (None, 5.0, None, 1),
    ]
    features = ["mark", "constant", "empty"]
    scaler = fit_scaler(spark.createDataFrame(train_rows, schema), [], features)
    test_df = spark.createDataFrame(
        [(8.0, 7.0, 1.0, 1), (float("nan"), 5.0, None, 0)], schema
    )
    scaled = scale(test_df, scaler, [], features)
    assert scaled.columns == ["flag", *features]
    assert to_sorted_rows(scaled) == [(0, None, 0.0, None), (1, 2.0, 2.0, None)]


def test_unscale_restores_original_values(spark, samples):
    features = ["marks", "narrow", "constant"]
    df = spark.createDataFrame(
        pa.table(samples.reset_index()[["index", "group", *features]])
    )
    scaler = fit_scaler(df, ["group"], features, (25, 75))
    assert_same_rows(
        unscale(scale(df, scaler, ["group"], features), scaler, ["group"], features), df
    )


def test_scaler_rejects_descending_quantile_range(spark):
    with pytest.raises(ValueError, match="must rise"):
        fit_scaler(spark.range(1), [], ["id"], (75, 25))
