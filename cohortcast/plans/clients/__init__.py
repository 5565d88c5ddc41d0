"""Settings agreed with each client: thresholds, targets and prediction due dates."""

from cohortcast.plans.clients.schedule import prediction_punctuality, predictions_due

__all__ = ["prediction_punctuality", "predictions_due"]
