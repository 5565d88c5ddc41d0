"""A key-value table stored as a change log across numbered releases.

A change records a key's ``old`` and ``new`` value, and a delete is a change to null. A key's entry is its latest
change. Deletes are kept as tombstones, so that writers can distinguish a deleted key from one that never existed.
Periodically a release also writes a snapshot of all entries, so readers can skip earlier releases.
"""

from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.grouping import get_latest_records
from cohortcast.operators.joins import lookup_join
from cohortcast.sources import files
from cohortcast.sources.batches import Batch
from cohortcast.sources.commits import TransactionalFolder

# Write a snapshot every _MAX_RELEASES releases, or once changes since the last one exceed _MAX_GROWTH times its size.
_MAX_RELEASES = 32
_MAX_GROWTH = 3

# Changes up to this fraction of the base snapshot's size are applied without shuffling the snapshot.
_SMALL_SHARE = 0.1


class ChangeLog:
    """The change log for table ``name`` in the ``releases`` directory. A release can update several tables atomically."""

    def __init__(
        self,
        releases: TransactionalFolder,
        name: str,
        schema: StructType,
        keys: Sequence[str],
    ):
        self._spark = releases.spark
        self._releases = releases
        self._name = name
        self._columns = schema.names
        self._stored = StructType([*schema, StructField("release_no", IntegerType())])
        self._keys = keys

    def write(self, release: Batch, changes: DataFrame | None) -> None:
        """Write any changes for a release that is about to be committed, plus a snapshot if one is due."""
        paths = self._live_paths(release.number - 1)
        if changes is not None:
            paths.append(self._changes_in(release))
            changes.select(
                *self._columns, F.lit(release.number).alias("release_no")
            ).write.parquet(paths[-1])
        sizes = [files.size(self._spark, path) for path in paths]
        if release.number % _MAX_RELEASES == 0 or (
            len(paths) > 2 and sum(sizes[1:]) > _MAX_GROWTH * sizes[0]
        ):
            self._merged(paths).write.parquet(self._entries_in(release))

    def exists(self, as_of: int | None = None) -> bool:
        return bool(self._live_paths(as_of))

    def entries(self, as_of: int | None = None) -> DataFrame:
        """Return each key's latest change and its ``release_no`` as of a release (the latest by default)."""
        return self._merged(self._live_paths(as_of))

    def changes(self, after: int = 0, up_to: int | None = None) -> DataFrame:
        """Return all changes in the release range ``(after, up_to]``, without reading other releases."""
        return self._read(self._change_paths(after, up_to))

    def net_changes(self, after: int = 0, up_to: int | None = None) -> DataFrame:
        """Return one net change for each key whose value differs between the two releases."""
        paths = self._change_paths(after, up_to)
        if len(paths) <= 1:
            return self._read(paths)
        value_cols = ", ".join(
            name for name in self._stored.names if name not in (*self._keys, "old")
        )
        agg_exprs = aliased_exprs(
            old="min_by(old, release_no)",
            last=f"max_by(struct({value_cols}), release_no)",
        )
        net_df = (
            self._read(paths)
            .groupBy(*self._keys)
            .agg(*agg_exprs)
            .select(*self._keys, "old", "last.*")
        )
        return net_df.filter("NOT old <=> new")

    def reversal(self, number: int, as_of: int) -> DataFrame:
        """Return changes that revert release ``number``, for keys whose value at ``as_of`` matches what it wrote."""
        release_changes = self.changes(number - 1, number).filter("NOT old <=> new")
        before_after = release_changes.select(
            *self._keys, *aliased_exprs(_before="old", _after="new")
        )
        revertible = lookup_join(
            self.entries(as_of), before_after, self._keys, "inner"
        ).filter("new <=> _after")
        return revertible.drop("old", "new").withColumnsRenamed(
            {"_after": "old", "_before": "new"}
        )

    def _up_to(self, number: int | None) -> Iterator[Batch]:
        return (
            release
            for release in self._releases.complete()
            if number is None or release.number <= number
        )

    def _change_paths(self, after: int, up_to: int | None) -> list[str]:
        releases_in_range = takewhile(
            lambda release: release.number > after, self._up_to(up_to)
        )
        return [
            path
            for path in map(self._changes_in, releases_in_range)
            if files.exists(self._spark, path)
        ]

    def _live_paths(self, as_of: int | None) -> list[str]:
        """Return the paths of the latest snapshot and subsequent changes, oldest first."""
        paths = []
        for release in self._up_to(as_of):
            if files.exists(self._spark, self._entries_in(release)):
                return [self._entries_in(release), *paths]
            if files.exists(self._spark, self._changes_in(release)):
                paths.insert(0, self._changes_in(release))
        return paths

    def _merged(self, paths: list[str]) -> DataFrame:
        if len(paths) <= 1:
            return self._read(paths)
        base_size, *change_sizes = (files.size(self._spark, path) for path in paths)
        if sum(change_sizes) > _SMALL_SHARE * base_size:
            return get_latest_records(self._read(paths), self._keys, ["release_no"])
        updates = get_latest_records(self._read(paths[1:]), self._keys, ["release_no"])
        return lookup_join(
            self._read(paths[:1]), updates.select(*self._keys), self._keys, "left_anti"
        ).unionByName(updates)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], self._stored).limit(0)
        return self._spark.read.schema(self._stored).parquet(*paths)

    def _changes_in(self, release: Batch) -> str:
        return f"{release.path}/{self._name}/changes"

    def _entries_in(self, release: Batch) -> str:
        return f"{release.path}/{self._name}/entries"
