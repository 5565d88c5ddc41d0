"""Track processed input files so that jobs can load incrementally."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.lineage import materialize
from cohortcast.sources.batches import BatchTable


@contextmanager
def new_files(journal: BatchTable, *tables: str) -> Iterator[dict[str, list[str]]]:
    """Yield the paths of new or modified files by table, omitting tables that have none.

    Files are compared with the journal by path, size and modification time, and are recorded only after the ``with``
    block succeeds. An interrupted run yields them again, so the block must be idempotent. Only paths are collected
    to the driver, which already needs to hold as many to plan a scan of the tables.
    """

    def list_files(table: str) -> DataFrame:
        files_df = journal.spark.read.load(
            table, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(
            F.lit(table).alias("source"), "path", "length", "modificationTime"
        )

    all_files = reduce(DataFrame.union, map(list_files, tables))
    unprocessed_files = materialize(
        all_files.subtract(journal.read()) if journal.exists() else all_files
    )
    paths_by_table = {}
    for table, path in unprocessed_files.select("source", "path").toLocalIterator():
        paths_by_table.setdefault(table, []).append(path)
    yield paths_by_table
    if paths_by_table:
        journal.append(unprocessed_files)
