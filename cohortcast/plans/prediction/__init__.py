"""Score pupils with stored models, publish the scores, and report on models and scores."""

from cohortcast.plans.prediction.calibration import calibrate_risk_scores
from cohortcast.plans.prediction.change_feed import (
    net_result_changes,
    official_results_change_feed,
    refresh_school_risk_counts,
)
from cohortcast.plans.prediction.client_results import refresh_client_results
from cohortcast.plans.prediction.model_reports import (
    feature_importance,
    model_sanity_checks,
)
from cohortcast.plans.prediction.risk_reports import (
    risk_change_between_moments,
    school_risk_rollup,
)
from cohortcast.plans.prediction.rollback import roll_back_release
from cohortcast.plans.prediction.stored_models import (
    predict_with_stored_models,
    scaler_apply_and_invert,
    sweep_stored_models,
)

__all__ = [
    "calibrate_risk_scores",
    "feature_importance",
    "model_sanity_checks",
    "net_result_changes",
    "official_results_change_feed",
    "predict_with_stored_models",
    "refresh_client_results",
    "refresh_school_risk_counts",
    "risk_change_between_moments",
    "roll_back_release",
    "scaler_apply_and_invert",
    "school_risk_rollup",
    "sweep_stored_models",
]
