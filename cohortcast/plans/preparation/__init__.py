"""Build deduplicated training datasets from the raw extracts."""

from cohortcast.plans.preparation.cleaning import (
    remove_repeaters_impute_grade4,
    remove_repeaters_impute_grade6,
)
from cohortcast.plans.preparation.scalers import (
    scaler_fit,
    scaler_fit_approx,
    scaler_fit_quartiles_wide,
)
from cohortcast.plans.preparation.splits import (
    sample_reduced_datasets,
    split_cohort_datasets,
)
from cohortcast.plans.preparation.yearly_scalers import update_scalers_by_year

__all__ = [
    "remove_repeaters_impute_grade4",
    "remove_repeaters_impute_grade6",
    "sample_reduced_datasets",
    "scaler_fit",
    "scaler_fit_approx",
    "scaler_fit_quartiles_wide",
    "split_cohort_datasets",
    "update_scalers_by_year",
]
