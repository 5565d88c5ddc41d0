"""Poisson bootstrap confidence intervals for metrics that depend only on a few row counts.

Each draw gives every row an independent Poisson(1) weight. The sum of n such weights is Poisson(n), so it is enough
to count the rows once and sample one value per count. The sampling cost is therefore independent of the data size,
and a group of any size reduces to one small row.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def miss_rate(fn: np.ndarray, tp: np.ndarray) -> np.ndarray:
    return fn / (fn + tp)


def miss_rate_gap(
    fn: np.ndarray, tp: np.ndarray, baseline_fn: np.ndarray, baseline_tp: np.ndarray
) -> np.ndarray:
    return miss_rate(fn, tp) - miss_rate(baseline_fn, baseline_tp)


def correlation(
    tn: np.ndarray, fp: np.ndarray, fn: np.ndarray, tp: np.ndarray
) -> np.ndarray:
    """Return the Matthews correlation coefficient, or 0 by convention where it is undefined."""
    return np.nan_to_num(
        (tp * tn - fp * fn) / np.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    )


METRIC_FUNCTIONS = {
    func.__name__: func for func in (miss_rate, miss_rate_gap, correlation)
}


def bootstrap_intervals(
    df: DataFrame,
    id_cols: Sequence[str],
    n_draws: int = 1000,
    seed: int = 0,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Add a point ``estimate`` and the confidence bounds ``low`` and ``high`` to each row.

    The ``figure`` column names one of ``METRIC_FUNCTIONS`` and ``counts`` holds its arguments. A row's draws depend
    only on its counts, its ``id_cols`` values and the seed. Draws where the metric is undefined are ignored. All three
    output columns are null if it is undefined for the observed counts.
    """
    if n_draws < 1 or not 0 < confidence_level < 1:
        raise ValueError(
            "There must be at least one draw, and a coverage between 0 and 1"
        )
    quantiles = [
        round((1 - confidence_level) / 2, 12),
        round((1 + confidence_level) / 2, 12),
    ]

    @F.pandas_udf("estimate double, low double, high double")
    def compute_intervals(
        metric_names: pd.Series, counts: pd.Series, seeds: pd.Series
    ) -> pd.DataFrame:
        intervals = [
            _bootstrap_interval(*row, n_draws, quantiles)
            for row in zip(metric_names, counts, seeds)
        ]
        return pd.DataFrame(intervals, columns=["estimate", "low", "high"], dtype=float)

    row_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), *id_cols), 1)
    return df.withColumn(
        "_found", compute_intervals("figure", "counts", row_seed)
    ).select(*df.columns, "_found.*")


def _bootstrap_interval(
    metric: str, counts: np.ndarray, seed: int, n_draws: int, quantiles: Sequence[float]
) -> tuple[float, ...]:
    resampled_counts = np.random.default_rng(seed).poisson(
        counts, (n_draws, len(counts))
    )
    with np.errstate(invalid="ignore"):
        values = METRIC_FUNCTIONS[metric](
            *np.vstack([counts, resampled_counts]).astype(float).T
        )
    estimate = values[0]
    draws = values[1:][~np.isnan(values[1:])]
    return estimate, *np.quantile(
        draws if len(draws) else [estimate], quantiles, method="inverted_cdf"
    )
