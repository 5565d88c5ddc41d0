"""The working directory where jobs store their outputs for downstream jobs to read."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators.lineage import get_checkpoint_dir
from cohortcast.schemas import COHORT_KEY, Subject
from cohortcast.session import configure_codegen_fallback
from cohortcast.sources.batches import BatchTable, GroupedTable
from cohortcast.sources.datasets import DatasetStore
from cohortcast.sources.ledger_file import LedgerFile
from cohortcast.sources.official import OfficialResults
from cohortcast.sources.registry import DatasetRegistry


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, work_dir: str | None = None) -> "Workspace":
        """Open the workspace in ``work_dir``, or a new, empty one in the cluster's shared checkpoint directory."""
        configure_codegen_fallback(spark)
        return cls(
            spark,
            work_dir or f"{get_checkpoint_dir(spark)}/workspace-{uuid.uuid4().hex}",
        )

    @property
    def datasets(self) -> DatasetStore:
        return DatasetStore(self.spark, f"{self.root}/datasets")

    @property
    def ledger(self) -> LedgerFile:
        return LedgerFile(self.spark, f"{self.root}/ledger")

    @property
    def exam_marks(self) -> BatchTable:
        """Snapshots of the merged exam marks, which override the marks in the extracts."""
        return self.table("exam_marks")

    @property
    def official(self) -> OfficialResults:
        return OfficialResults(self.spark, f"{self.root}/official")

    def validated(self, subject: Subject) -> GroupedTable:
        """Return each cohort's latest validation results: its rows with ``is_valid`` and ``faults``, and its counts."""
        return self.grouped_table(f"validation/{subject.code}", COHORT_KEY)

    def registry(self, name: str) -> DatasetRegistry:
        return DatasetRegistry(self.spark, f"{self.root}/registry/{name}")

    def subfolder(self, name: str) -> "Workspace":
        return Workspace(self.spark, f"{self.root}/{name}")

    def table(self, name: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/{name}")

    def grouped_table(self, name: str, keys: Sequence[str]) -> GroupedTable:
        return GroupedTable(self.spark, f"{self.root}/{name}", keys)

    def set_aside(
        self, name: str, df: DataFrame, batch_name: str = "rows"
    ) -> DataFrame:
        """Quarantine rows for manual review in the ``set_aside/<name>`` table.

        Concurrent steps must use distinct batch names.
        """
        return self.table(f"set_aside/{name}").append(df, batch_name)
