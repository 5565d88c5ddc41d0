"""Training, selection and validation of the failure prediction models."""

from cohortcast.plans.training.cohort_models import (
    cross_validate_cohort_models,
    fit_cohort_logistic,
    tune_and_train_cohort_models,
    tune_failure_weight,
)
from cohortcast.plans.training.methods import (
    compare_model_methods,
    predict_with_chosen_method,
    stage_chosen_method,
)
from cohortcast.plans.training.planned_runs import run_plan_to_completion
from cohortcast.plans.training.pooled_models import (
    fit_pooled_logistic,
    train_pooled_grade6_model,
)

__all__ = [
    "compare_model_methods",
    "cross_validate_cohort_models",
    "fit_cohort_logistic",
    "fit_pooled_logistic",
    "predict_with_chosen_method",
    "run_plan_to_completion",
    "stage_chosen_method",
    "train_pooled_grade6_model",
    "tune_and_train_cohort_models",
    "tune_failure_weight",
]
