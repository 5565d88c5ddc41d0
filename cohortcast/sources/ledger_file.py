"""Run ledger storage. Every change writes a new snapshot, in CSV because the ledger is edited by hand."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.checks import require_complete, require_unique
from cohortcast.operators.lineage import materialize
from cohortcast.schemas import LEDGER_COHORT_KEY, TABLE_SCHEMAS
from cohortcast.sources import files
from cohortcast.sources.batches import Batch
from cohortcast.sources.commits import TransactionalFolder
from cohortcast.sources.csv_files import CSV_OPTIONS, read_csv, read_csv_in_splits

LEDGER_SCHEMA = TABLE_SCHEMAS["run_ledger"]
LEDGER_COLUMNS = tuple(LEDGER_SCHEMA.fieldNames())


class LedgerFile:
    """A folder of ledger snapshots that supports concurrent writers. Partially written snapshots are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.snapshots = TransactionalFolder(spark, path)

    def exists(self, name: str | None = None) -> bool:
        return self.snapshots.newest(name) is not None

    def read(self, name: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one saved under ``name``."""
        snapshot = self.snapshots.newest(name)
        if snapshot is None:
            raise FileNotFoundError(f"There is no ledger in {self.snapshots.path}")
        return self.read_snapshot(snapshot)

    def read_number(self, snapshot_no: int) -> DataFrame:
        """Read the snapshot whose folder name starts with ``snapshot_no``."""
        snapshot = next(
            (
                batch
                for batch in self.snapshots.complete()
                if batch.number == snapshot_no
            ),
            None,
        )
        if snapshot is None:
            raise FileNotFoundError(
                f"There is no snapshot {snapshot_no} in {self.snapshots.path}"
            )
        return self.read_snapshot(snapshot)

    def read_snapshot(self, snapshot: Batch) -> DataFrame:
        return read_csv(self.spark, snapshot.path, LEDGER_SCHEMA)

    def read_snapshots(self, snapshots: Sequence[Batch]) -> DataFrame:
        """Read multiple snapshots in a single scan, adding a ``snapshot_no`` column."""
        df = read_csv(
            self.spark, [snapshot.path for snapshot in snapshots], LEDGER_SCHEMA
        )
        snapshot_no = F.regexp_extract(
            "_metadata.file_path", "/([0-9]+)-[^/]*/[^/]*$", 1
        )
        return df.withColumn("snapshot_no", snapshot_no.cast("int"))

    def start(self, ledger: DataFrame) -> None:
        """Write ``ledger`` as the initial snapshot if none exists."""
        if not self.exists():
            self.snapshots.attempt(
                None, "imported", lambda _, snapshot: _write_snapshot(ledger, snapshot)
            )

    def update(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the latest snapshot, then commit and return the result. ``name`` labels the change.

        If another job commits first, ``transform`` is retried on that job's snapshot, so neither update is lost.
        """
        attempts = []

        def write(base: Batch, snapshot: Batch) -> None:
            attempts.append(transform(self.read_snapshot(base)))
            _write_snapshot(attempts[-1], snapshot)

        self.snapshots.commit(name, write)
        return attempts[-1]

    def save(self, ledger: DataFrame, name: str) -> None:
        """Commit ``ledger`` as a new snapshot that fully replaces the current one."""
        self.snapshots.commit(
            name, lambda _, snapshot: _write_snapshot(ledger, snapshot)
        )

    def adopt(self, csv_path: str) -> None:
        """Import a manually edited CSV file as the latest snapshot, unless this version was already imported."""
        name = f"edited-{files.fingerprint_paths(self.spark, csv_path)}"
        if not self.exists(name):
            self.save(read_edited_ledger(self.spark, csv_path), name)


def read_edited_ledger(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a ledger CSV of any size, checking that every row has a cohort key and a unique, non-null ``plan_order``."""
    ledger = materialize(read_csv_in_splits(spark, csv_path, LEDGER_SCHEMA))
    require_complete(ledger.select("plan_order", *LEDGER_COHORT_KEY))
    require_unique(ledger, ["plan_order"])
    return ledger


def _write_snapshot(ledger: DataFrame, snapshot: Batch) -> None:
    ledger.select(*LEDGER_COLUMNS).sortWithinPartitions("plan_order").write.options(
        **CSV_OPTIONS
    ).csv(snapshot.path)
