"""Tables bucketed and sorted by a join key, so that joins on that key avoid a shuffle."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortcast.functions.sql import quoted
from cohortcast.operators.lineage import get_checkpoint_dir
from cohortcast.settings import SHUFFLE_PARTITIONS
from cohortcast.sources import files
from cohortcast.sources.batches import Batch, BatchFolder, unique_name


class BucketedTable:
    """A versioned bucketed table, stored as one batch per version.

    Spark reads bucketing metadata only from its catalog. Each batch is therefore registered as an external table, and
    re-registered by each new session that reads it, so no persistent metastore is needed.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, n_buckets: int):
        self._spark = spark
        self._batches = BatchFolder(spark, files.qualify_path(spark, path))
        self._key = key
        self._n_buckets = n_buckets

    def version(self, version: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the given version, building and writing it first if it does not exist."""
        name = f"{version}-in-{self._n_buckets}"
        if batch := self._batches.newest(name):
            self._enter(batch)
        else:
            batch = self._batches.next_batch(name)
            # Repartition to one task per bucket so that each bucket is written as a single file.
            writer = (
                build_df()
                .repartition(self._n_buckets, self._key)
                .write.option("path", batch.path)
            )
            writer.bucketBy(self._n_buckets, self._key).sortBy(self._key).saveAsTable(
                _table_name(batch), "parquet"
            )
        return self._spark.table(_table_name(batch))

    def _enter(self, batch: Batch) -> None:
        schema_ddl = self._spark.read.parquet(batch.path).schema.toDDL()
        key = quoted(self._key)
        location = batch.path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {_table_name(batch)} ({schema_ddl}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._n_buckets} BUCKETS LOCATION '{location}'"""
        )


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like ``materialize_table``, but bucketed for loops that join or group by ``key`` in every iteration."""
    spark = df.sparkSession
    path = f"{get_checkpoint_dir(spark)}/{unique_name('buckets')}"
    return BucketedTable(spark, path, key, SHUFFLE_PARTITIONS.of(spark)).version(
        "rows", lambda: df
    )


def _table_name(batch: Batch) -> str:
    return f"cohortcast_{hashlib.sha256(batch.path.encode()).hexdigest()[:24]}"
