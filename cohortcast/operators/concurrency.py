"""Run independent Spark jobs concurrently, so that small stages do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.lineage import get_checkpoint_dir
from cohortcast.schemas import SUBJECTS, Subject


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in the caller's job group and return their results. If one fails, the others still finish."""
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def for_each_subject(
    spark: SparkSession, func: Callable[[Subject], DataFrame]
) -> DataFrame:
    """Run ``func`` for both subjects concurrently and union the results with a leading ``sujet`` column."""
    results = run_concurrently(spark, *(partial(func, subject) for subject in SUBJECTS))
    subject_dfs = (
        df.select(F.lit(subject.code).alias("sujet"), "*")
        for subject, df in zip(SUBJECTS, results)
    )
    return reduce(DataFrame.unionByName, subject_dfs)
