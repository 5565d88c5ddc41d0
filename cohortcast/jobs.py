"""Job registry and lookup of each job's reference SQL."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from cohortcast import streaming
from cohortcast.plans import (
    clients,
    evaluation,
    ingestion,
    ledger,
    prediction,
    preparation,
    profiling,
    training,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingestion,
    profiling,
    preparation,
    training,
    prediction,
    evaluation,
    ledger,
    clients,
    streaming,
)

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if it has no SQL equivalent."""
    package, _, _ = job.__module__.rpartition(".")
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
