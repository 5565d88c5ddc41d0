"""Append-only output tables that let jobs be stopped and restarted safely.

A table is a directory of numbered batches, each written by one Spark job. A batch is committed once Spark writes its
``_SUCCESS`` marker, so readers never see a partial write. Batches are never modified or deleted.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.grouping import get_latest_records
from cohortcast.operators.joins import LookupTable, lookup_join
from cohortcast.sources import files

# Streaming writes are named with this prefix followed by the micro-batch ID.
STREAM_PREFIX = "batch-"
SHARD_SIZE = 1000

_MICRO_BATCH_PATTERN = re.compile(rf"{STREAM_PREFIX}(\d+)")
_SHARD_NAME = "shelf"


class Batch(NamedTuple):
    number: int
    name: str
    path: str


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class BatchFolder:
    """A directory of ``<number>-<name>`` batch subdirectories. Supports one writer at a time.

    Batches numbered ``shelf_size`` and above are grouped into shard directories of that many batches each. Shards are
    listed lazily, so appends do not slow down as a stream accumulates batches.
    """

    def __init__(self, spark: SparkSession, path: str, shelf_size: int = SHARD_SIZE):
        self.spark = spark
        self.path = path
        self.shelf_size = shelf_size

    def complete(self, name: str | None = None) -> Iterator[Batch]:
        """Yield committed batches, newest first, optionally filtered by name.

        Micro-batches are written in order, so a search for one stops on reaching a lower micro-batch ID.
        """
        for batch in self._started(self.path):
            if name and _is_earlier_micro_batch(batch.name, name):
                return
            if name in (None, batch.name) and self.is_complete(batch):
                yield batch

    def is_complete(self, batch: Batch) -> bool:
        return files.exists(self.spark, f"{batch.path}/_SUCCESS")

    def newest(self, name: str | None = None) -> Batch | None:
        return next(self.complete(name), None)

    def next_batch(self, name: str) -> Batch:
        """Return the next batch to write. Numbers taken by interrupted writes are not reused."""
        return self.locate(
            next((batch.number for batch in self._started(self.path)), 0) + 1, name
        )

    def locate(self, number: int, name: str) -> Batch:
        shard = number // self.shelf_size
        directory = f"{self.path}/{_SHARD_NAME}-{shard:08d}" if shard else self.path
        return Batch(number, name, f"{directory}/{number:08d}-{name}")

    def _started(self, directory: str) -> Iterator[Batch]:
        for child in reversed(files.child_names(self.spark, directory)):
            prefix, _, name = child.partition("-")
            if prefix == _SHARD_NAME:
                yield from self._started(f"{directory}/{child}")
            elif prefix.isdigit():
                yield Batch(int(prefix), name, f"{directory}/{child}")


def _is_earlier_micro_batch(name: str, other_name: str) -> bool:
    name_match = _MICRO_BATCH_PATTERN.fullmatch(name)
    other_match = _MICRO_BATCH_PATTERN.fullmatch(other_name)
    return bool(name_match and other_match) and int(name_match[1]) < int(other_match[1])


def filter_latest_batch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with the highest ``_batch_no`` in each group."""
    latest_batches = df.groupBy(*keys).agg(F.max("_batch_no").alias("_batch_no"))
    return lookup_join(df, latest_batches, [*keys, "_batch_no"], "left_semi").drop(
        "_batch_no"
    )


class BatchTable:
    """An append-only Parquet table of batches, readable as a log, as snapshots or as the latest rows per group."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.batches = BatchFolder(spark, path)

    def exists(self) -> bool:
        return self.batches.newest() is not None

    def append(
        self, df: DataFrame, name: str = "rows", subfolder_by: str | None = None
    ) -> DataFrame:
        """Write a new batch, optionally partitioned by the ``subfolder_by`` column, and return the stored rows."""
        batch = self.batches.next_batch(name)
        batch_df = df.withColumn("_batch_no", F.lit(batch.number))
        if subfolder_by:
            batch_df.withColumn("part", F.col(subfolder_by)).write.partitionBy(
                "part"
            ).parquet(batch.path)
            if not any(
                child.startswith("part=")
                for child in files.child_names(self.spark, batch.path)
            ):
                # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
                batch_df.limit(0).write.parquet(batch.path, mode="append")
        else:
            batch_df.write.parquet(batch.path)
        return self.spark.read.schema(df.schema).parquet(
            batch.path, recursiveFileLookup=True
        )

    def append_once(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Append idempotently: build and write batch ``name`` unless it is already committed, and return its rows."""
        batch = self.batches.newest(name)
        return self.read_batches([batch]) if batch else self.append(build_df(), name)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(list(self.batches.complete()))

    def read_newest(self, name: str | None = None) -> DataFrame:
        """Read the latest batch, or the latest named ``name``. For tables whose batches are full snapshots."""
        latest_batch = self.batches.newest(name)
        return self.read_batches([latest_batch] if latest_batch else [])

    def read_subfolders(self, partition_values: Iterable[object]) -> DataFrame:
        """Read the given partitions of the latest batch."""
        return self.read_subfolders_of({self.batches.newest(): partition_values})

    def read_subfolders_of(
        self, values_by_batch: Mapping[Batch, Iterable[object]]
    ) -> DataFrame:
        """Read the given partitions of each batch in the mapping."""
        partitions = []
        for batch, values in values_by_batch.items():
            partition_dirs = {f"part={value}" for value in values}.intersection(
                files.child_names(self.spark, batch.path)
            )
            partitions += [
                batch._replace(path=f"{batch.path}/{name}")
                for name in sorted(partition_dirs)
            ]
        return (
            self.read_batches(partitions) if partitions else self.read_newest().limit(0)
        )

    def read_current(self, keys: Sequence[str]) -> DataFrame:
        """Read each group from the latest batch containing it. A batch supersedes only the groups it contains."""
        batches = list(self.batches.complete())
        return (
            self.read_batches(batches)
            if len(batches) == 1
            else filter_latest_batch(self.read_numbered(batches), keys)
        )

    def read_batches(self, batches: Sequence[Batch]) -> DataFrame:
        return self.read_numbered(batches).drop("_batch_no")

    def read_numbered(self, batches: Sequence[Batch]) -> DataFrame:
        """Read the given batches, including the ``_batch_no`` column."""
        if not batches:
            raise FileNotFoundError(f"Nothing has been stored in {self.batches.path}")
        return self.spark.read.parquet(
            *(batch.path for batch in batches), recursiveFileLookup=True
        )


class MergedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    ``merge_fn`` aggregates the rows for each key into one row with the same columns. An upsert writes only its
    own rows, and readers merge them with earlier ones. The table is periodically compacted into one batch,
    after which older batches no longer need to be read or retained.
    """

    _MERGED = "merged"

    def __init__(
        self,
        table: BatchTable,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_batches: int = 32,
    ):
        self._table = table
        self._merge = merge_fn
        self._max_batches = max_batches

    def exists(self) -> bool:
        return self._table.exists()

    def upsert(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        """Upsert the rows returned by ``build_df``, unless an upsert with this name is already committed."""
        self._table.append_once(name, lambda: self._merge(build_df()))
        if len(self._live_batches()) > self._max_batches:
            self._table.append(self.read(), self._MERGED)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the distinct keys in ``only``."""
        batches = self._live_batches()
        df = self._table.read_batches(batches)
        if only is not None:
            df = lookup_join(df, only, only.columns, "left_semi")
        return df if len(batches) == 1 else self._merge(df)

    def _live_batches(self) -> list[Batch]:
        live_batches = []
        for batch in self._table.batches.complete():
            live_batches.append(batch)
            if batch.name == self._MERGED:
                break
        return live_batches


class IndexedTable:
    """A log with an ``index`` of the groups in each batch, so that group lookups skip unrelated batches."""

    def __init__(self, log: BatchTable, index: BatchTable, keys: Sequence[str]):
        self._log = log
        self._index = MergedTable(index, DataFrame.distinct)
        self._keys = keys

    def append_once(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        """Append and index a batch idempotently. It becomes visible to ``read_groups`` only once indexed."""
        groups = self._log.append_once(name, build_df).select(*self._keys)
        location_cols = {
            "number": F.lit(self._log.batches.newest(name).number),
            "name": F.lit(name),
        }
        self._index.upsert(name, lambda: groups.withColumns(location_cols))

    def read(self) -> DataFrame:
        return self._log.read()

    def read_groups(self, groups: DataFrame) -> DataFrame | None:
        """Return the rows matching the distinct keys in ``groups``, or None if there are none."""
        if not self._index.exists():
            return None
        locations = (
            self._index.read(only=groups).select("number", "name").distinct().collect()
        )
        if not locations:
            return None
        df = self._log.read_batches(
            [self._log.batches.locate(*location) for location in locations]
        )
        return lookup_join(df, groups, self._keys, "left_semi")


class GroupedTable:
    """A table updated by overwriting whole groups, possibly with no rows. Reads skip batches with no current group.

    An index stores each group's batch number and any additional metadata. It is written last, so all groups in a
    replacement change atomically.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._rows = BatchTable(spark, f"{path}/rows")
        self._index = MergedTable(
            BatchTable(spark, f"{path}/groups"),
            lambda df: get_latest_records(df, keys, ["stored_in"]),
        )
        self._keys = keys

    def exists(self) -> bool:
        return self._index.exists()

    def replace(
        self,
        df: DataFrame,
        get_groups: Callable[[DataFrame], DataFrame],
        subfolder_by: str | None = None,
    ) -> DataFrame:
        """Store and return the rows. ``get_groups`` maps them to the groups they replace, with any metadata."""
        stored_df = self._rows.append(df, subfolder_by=subfolder_by)
        batch_no = self._rows.batches.newest().number
        # Use a micro-batch name so the idempotency check does not scan all earlier upserts.
        self._index.upsert(
            f"{STREAM_PREFIX}{batch_no}",
            lambda: get_groups(stored_df).withColumn("stored_in", F.lit(batch_no)),
        )
        return stored_df

    def groups(self, only: DataFrame | None = None) -> DataFrame:
        """Return the groups and their metadata, optionally filtered by ``only`` on some or all key columns."""
        return self._index.read(only).drop("stored_in")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the groups matching ``only``."""
        locations = self._index.read(only).select(
            *self._keys, F.col("stored_in").alias("_batch_no")
        )
        lookup = LookupTable(
            locations,
            locations.columns,
            numbers="array_join(collect_set(string(_batch_no)), ' ')",
        )
        batches = [
            self._rows.batches.locate(int(batch_no), "rows")
            for batch_no in lookup.measured["numbers"].split()
        ]
        if not batches:
            return self._rows.read_newest().limit(0)
        return lookup.attach(self._rows.read_numbered(batches), "left_semi").drop(
            "_batch_no"
        )
