"""Per-group robust scaling: subtract the median and divide by the width of a quantile range.

A scaler is a DataFrame with one row per group and feature: ``keys``, ``feature``, ``n_values``, ``low``,
``centre``, ``high`` and ``spread``. Spark ML's ``RobustScaler`` is unsuitable: it fits one group at a time,
uses approximate quantiles, and rejects the full range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs, quoted, string_array_literal
from cohortcast.operators.joins import lookup_join
from cohortcast.operators.quantiles import (
    compute_exact_quantiles,
    compute_quantiles_from_counts,
)

# Quantile ranges, in percent.
FULL_RANGE = (0, 100)
QUARTILE_RANGE = (25, 75)


def fit_scaler(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    quantile_range: Sequence[float] = FULL_RANGE,
) -> DataFrame:
    """Fit an exact scaler for each group. Constant features get a spread of 1; all-missing features get nulls."""
    return _with_spread(
        compute_exact_quantiles(
            df, keys, features, _get_scaler_quantiles(quantile_range)
        ),
        keys,
    )


def fit_scaler_from_counts(
    counts: DataFrame, keys: Sequence[str], quantile_range: Sequence[float] = FULL_RANGE
) -> DataFrame:
    """Fit a scaler like ``fit_scaler``, from any number of ``count_values`` summaries instead of the source rows."""
    return _with_spread(
        compute_quantiles_from_counts(
            counts, [*keys, "feature"], _get_scaler_quantiles(quantile_range)
        ),
        keys,
    )


def fit_scaler_approx(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    quantile_range: Sequence[float] = QUARTILE_RANGE,
    rank_error: float = 0.002,
) -> DataFrame:
    """Fit a scaler from quantile sketches. Suits a few large groups: it scans once and shuffles only the sketches."""
    quantiles_sql = (
        "array("
        + ", ".join(f"{q}D" for q in _get_scaler_quantiles(quantile_range).values())
        + ")"
    )
    value_exprs = (f"nanvl(double({quoted(feature)}), NULL)" for feature in features)
    sketches_sql = ", ".join(
        f"named_struct('n', count({value}), 'q', percentile_approx({value}, {quantiles_sql}, {int(1 / rank_error)}))"
        for value in value_exprs
    )
    feature_sketches = (
        df.groupBy(*keys)
        .agg(*aliased_exprs(sketches=f"array({sketches_sql})"))
        .select(*keys, F.posexplode("sketches").alias("feature_no", "sketch"))
    )
    scaler_columns = aliased_exprs(
        feature=f"{string_array_literal(features)}[feature_no]",
        n_values="sketch.n",
        low="sketch.q[0]",
        centre="sketch.q[1]",
        high="sketch.q[2]",
    )
    return _with_spread(feature_sketches.select(*keys, *scaler_columns), keys)


def scale(
    df: DataFrame, scaler: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the non-feature columns, then each feature scaled per group; null if the value or scaler is missing."""
    return _transform(df, scaler, keys, features, "({value} - {centre}) / {spread}")


def unscale(
    df: DataFrame, scaler: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Apply the inverse of ``scale``."""
    return _transform(df, scaler, keys, features, "{value} * {spread} + {centre}")


def build_scaler_arrays(
    scaler: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return one row per group, with ``centres`` and ``spreads`` arrays in the order of ``features``."""
    scaler_maps = scaler.groupBy(*keys).agg(
        *aliased_exprs(
            fitted="map_from_entries(collect_list(struct(feature, struct(centre, spread))))"
        )
    )
    ordered_params_sql = f"transform({string_array_literal(features)}, name -> try_element_at(fitted, name))"
    return scaler_maps.select(
        *keys,
        *aliased_exprs(
            centres=f"{ordered_params_sql}.centre",
            spreads=f"{ordered_params_sql}.spread",
        ),
    )


def _get_scaler_quantiles(quantile_range: Sequence[float]) -> dict[str, float]:
    low, high = quantile_range
    if not 0 <= low <= high <= 100:
        raise ValueError(
            f"A quantile range must rise within 0 and 100, not {low} to {high}"
        )
    return {"low": low / 100, "centre": 0.5, "high": high / 100}


def _with_spread(quantiles_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    spread = aliased_exprs(spread="if(high = low, 1D, high - low)")
    return quantiles_df.select(
        *keys, "feature", "n_values", "low", "centre", "high", *spread
    )


def _transform(
    df: DataFrame,
    scaler: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    formula: str,
) -> DataFrame:
    passthrough_columns = [quoted(name) for name in df.columns if name not in features]
    feature_exprs = [
        formula.format(
            value=f"nanvl(double({name}), NULL)",
            centre=f"centres[{i}]",
            spread=f"spreads[{i}]",
        )
        + f" AS {name}"
        for i, name in enumerate(map(quoted, features))
    ]
    return lookup_join(
        df, build_scaler_arrays(scaler, keys, features), keys
    ).selectExpr(*passthrough_columns, *feature_exprs)
