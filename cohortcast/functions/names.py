"""Column expressions for run, dataset and file names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def experiment_name(prefix: str, cohort_cols: Sequence[Column | str]) -> Column:
    """Build a run name from subject, client, year and moment, such as ``TP_ERE4P_048213_2021_0``."""
    return F.concat_ws("_", F.lit(prefix), *cohort_cols)


def trial_name(subject: Column | str, method: str, environment: str) -> Column:
    """Build the name of a subject's trial run, such as ``ERE4P_logit_dev``."""
    return F.concat_ws("_", subject, F.lit(method), F.lit(environment))


def non_regression_name(subject: Column | str, method: str, environment: str) -> Column:
    """Build the name of a subject's retraining regression test, such as ``ERE4P_NR_logit_dev``."""
    return trial_name(subject, f"NR_{method}", environment)


def dataset_name(key_cols: Sequence[Column | str], stage: str) -> Column:
    """Build a dataset name from subject, cohort and optional split, such as ``ERE4P_048213_2021_0_train_raw``."""
    return F.concat_ws("_", *key_cols, F.lit(stage))


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def run_id(launch_token: str, *parts: Column | str) -> Column:
    """Derive a deterministic, UUID-formatted id from the arguments, so a retried task produces the same id."""
    digest = F.sha2(F.concat_ws("/", F.lit(launch_token), *parts), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
