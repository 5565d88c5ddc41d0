"""Spark session setup and sample table paths for the tests."""

import os
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cohortcast.session import build_session
from cohortcast.settings import BLOCK_CELLS, BROADCAST_BYTES, ROWS_PER_TASK


def sample_tables_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def local_session(checkpoint_dir: str) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.artifact.isolation.enabled": "false",
        # The tests run many short jobs that write tiny files, so checksums and full JIT compilation are not worth the cost.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
            " -Djdk.lang.Process.launchMechanism=vfork"
        ),
    }
    return build_session("cohortcast-tests", settings)


def with_tiny_limits(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session with limits low enough that small tables exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, -1)
    session.conf.set(ROWS_PER_TASK.key, 20)
    session.conf.set(BLOCK_CELLS.key, 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/Montreal")
    return session


@contextmanager
def started_together(
    actions: Mapping[Hashable, Callable],
) -> Iterator[dict[Hashable, Future]]:
    """Run the actions in a thread pool and yield their futures. A single job on small tables leaves most cores idle."""
    pool = ThreadPoolExecutor(5)
    try:
        yield {key: pool.submit(action) for key, action in actions.items()}
    finally:
        pool.shutdown(cancel_futures=True)
