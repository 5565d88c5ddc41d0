"""Ingest client CSV extracts and the results of earlier runs."""

from cohortcast.plans.ingestion.audits import cast_loss_report, infer_delivery_schemas
from cohortcast.plans.ingestion.validation import validate_extracts

__all__ = [
    "cast_loss_report",
    "infer_delivery_schemas",
    "validate_extracts",
]
