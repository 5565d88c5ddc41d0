"""Evaluate prediction quality overall and by threshold, mark range and pupil group.

Unless a job states otherwise, every labelled score is included, so a pupil who was scored twice counts twice.
"""

from cohortcast.plans.evaluation.certainty import (
    verdict_confidence_intervals,
    verdict_intervals_by_class,
)
from cohortcast.plans.evaluation.pairing import pair_scores_with_pupils
from cohortcast.plans.evaluation.thresholds import (
    best_threshold,
    flag_rate_cutoffs_approx,
    pooled_threshold_sweep,
    sweep_green_bands,
    threshold_for_client_targets,
    threshold_sweep,
    validation_vs_target_year,
)

__all__ = [
    "best_threshold",
    "flag_rate_cutoffs_approx",
    "pair_scores_with_pupils",
    "pooled_threshold_sweep",
    "sweep_green_bands",
    "threshold_for_client_targets",
    "threshold_sweep",
    "validation_vs_target_year",
    "verdict_confidence_intervals",
    "verdict_intervals_by_class",
]
