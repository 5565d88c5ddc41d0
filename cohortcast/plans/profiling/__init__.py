"""Profiling reports on the extracts as delivered, including duplicates, to catch bad data before training."""

from cohortcast.plans.profiling.distributions import (
    category_value_counts,
    failure_rates_and_class_weights,
    feature_boxplots,
    feature_correlation_matrix,
    feature_correlation_wide,
    feature_means_by_year,
    target_year_drift,
)
from cohortcast.plans.profiling.ingestion_run import ingest_validate_and_report

__all__ = [
    "category_value_counts",
    "failure_rates_and_class_weights",
    "feature_boxplots",
    "feature_correlation_matrix",
    "feature_correlation_wide",
    "feature_means_by_year",
    "ingest_validate_and_report",
    "target_year_drift",
]
