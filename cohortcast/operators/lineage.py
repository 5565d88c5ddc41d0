"""Materialize intermediate results to shared storage, so that they survive executor loss."""

import tempfile
import uuid
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession

from cohortcast.functions.sql import aliased_exprs


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cohortcast-")
    if not current_dir or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory. Use this for results that are read more than once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_measuring(
    rows: DataFrame, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and also return the value of each ``name="SQL aggregate"``, observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *aliased_exprs(**measures)))
    return materialized_df, observation.get


def materialize_pass(
    rows: DataFrame, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize one loop iteration as Parquet, observing ``measures`` as in ``materialize_measuring``.

    A checkpoint retains the optimizer's size estimate. Joins multiply these estimates, so their digit count doubles
    with every iteration until memory is exhausted. A Parquet table reports its actual size instead.
    """
    observation = Observation()
    materialized_df = materialize_table(
        rows.observe(observation, *aliased_exprs(**measures))
    )
    return materialized_df, observation.get


def materialize_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory, for compression and column pruning."""
    spark = rows.sparkSession
    path = f"{get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
