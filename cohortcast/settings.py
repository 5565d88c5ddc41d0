"""Workload size limits. Each can be overridden through its Spark config key."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table. Larger tables use a shuffle join.
BROADCAST_BYTES = Limit("spark.cohortcast.broadcastBytes", 64 * 2**20)

# Skew threshold for shuffle joins: a key with more rows than this is split across several tasks.
ROWS_PER_TASK = Limit("spark.cohortcast.rowsPerTask", 1_000_000)

# Maximum cells (rows times columns) in a block passed to NumPy. Larger groups are split into several blocks.
BLOCK_CELLS = Limit("spark.cohortcast.blockCells", 2**20)

# Maximum Newton iterations. A fit that has not converged by then is stopped, reported and excluded from release.
NEWTON_STEPS = Limit("spark.cohortcast.newtonSteps", 50)

SHUFFLE_PARTITIONS = Limit("spark.sql.shuffle.partitions", 200)
