"""Predictions and evaluation metrics for a binary classifier whose positive class is failing the exam."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.schemas import PROBABILITY

DEFAULT_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")

# Absolute tolerance for floating-point comparisons.
TOLERANCE = 1e-12

# Acceptance limits by moment. They are looser at the start of the year, when less is known about the pupils.
MAX_SCORE1 = {"0": 0.40, "1": 0.35, "2": 0.35}
MIN_MCC = 0.15

_TOTAL_COUNT = "(tn + fp + fn + tp)"
_MISS_RATE = "try_divide(fn, fn + tp)"
_FLAGGED_RATE = f"try_divide(fp + tp, {_TOTAL_COUNT})"
_FAILURE_RECALL = "try_divide(tp, fn + tp)"
_PASS_RECALL = "try_divide(tn, tn + fp)"
_FAILURE_F1 = "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)"
_PASS_F1 = "coalesce(try_divide(2 * tn, 2 * tn + fp + fn), 0D)"
# Multiply counts as doubles: this product overflows a bigint at about 100,000 rows.
_MARGINALS_PRODUCT = "double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)"

_METRIC_EXPRESSIONS = {
    "score1": _MISS_RATE,
    "score2": _FLAGGED_RATE,
    "fpr": "try_divide(fp, tn + fp)",
    "score_pondere": f"pow(3 * {_MISS_RATE}, 2) + pow({_FLAGGED_RATE}, 2)",
    "f1_weighted": f"try_divide((fn + tp) * {_FAILURE_F1} + (tn + fp) * {_PASS_F1}, {_TOTAL_COUNT})",
    "mcc": f"if({_MARGINALS_PRODUCT} = 0, 0D, (double(tp) * tn - double(fp) * fn) / sqrt({_MARGINALS_PRODUCT}))",
    "accuracy": f"try_divide(tp + tn, {_TOTAL_COUNT})",
    "balanced_accuracy": f"coalesce(({_FAILURE_RECALL} + {_PASS_RECALL}) / 2, {_FAILURE_RECALL}, {_PASS_RECALL})",
    "ratio_pred_real": "try_divide(fp + tp, fn + tp)",
}


def metrics(*names: str) -> list[Column]:
    """Compute the named metrics (all by default) from the columns ``tn``, ``fp``, ``fn`` and ``tp``.

    ``score1`` is the false negative rate and ``score2`` is the fraction of pupils flagged.
    ``score_pondere`` is ``(3 * score1)^2 + score2^2``; lower is better. A metric with a zero denominator
    is null, except the Matthews correlation coefficient ``mcc``, which is 0 by convention.
    """
    return aliased_exprs(
        **{name: _METRIC_EXPRESSIONS[name] for name in names or _METRIC_EXPRESSIONS}
    )


def is_flagged(
    probability_col: str = PROBABILITY, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    """Check whether the failure probability is strictly above the threshold. False if it is null or NaN."""
    return F.coalesce(
        F.expr(f"nanvl({probability_col}, NULL)") > threshold, F.lit(False)
    )


def threshold_or_default() -> Column:
    """Return the ``threshold`` selected in training, or the default for a score that was only logged."""
    return F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))


def prediction(threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    """Return the predicted label: 1.0 for an at-risk pupil, otherwise 0.0."""
    return is_flagged(PROBABILITY, threshold).cast("double").alias("prediction")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is zero or null."""
    return F.coalesce(F.try_divide(part * 100, total), F.lit(0.0))


def format_percentage(value: Column | str) -> Column:
    """Format a percentage for display, such as ``66.7%``."""
    return F.concat(F.format_number(value, 1), F.lit("%"))


def score1_limit(moment_col: str) -> Column:
    """Return the maximum acceptable false negative rate for the moment in ``moment_col``."""
    cases = " ".join(
        f"WHEN '{moment}' THEN {limit}D" for moment, limit in MAX_SCORE1.items()
    )
    return F.expr(f"CASE {moment_col} {cases} END")


def is_within(
    name: str, low: Column | float = float("-inf"), high: Column | float = float("inf")
) -> Column:
    """Check whether a metric is within the inclusive bounds, allowing for ``TOLERANCE``. False if it is null."""
    return F.coalesce(
        F.col(name).between(low - TOLERANCE, high + TOLERANCE), F.lit(False)
    )
