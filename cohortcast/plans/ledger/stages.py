"""The ingestion and training stages of a planned run, and their status values in the ledger.

The ledger is edited manually, so a done flag may be null, empty or '1.0'. Only the exact value '1' means done.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.schemas import LEDGER_COHORT_KEY, SUBJECT_COHORT_KEY
from cohortcast.sources.ledger_file import LedgerFile
from cohortcast.sources.tables import read_table
from cohortcast.sources.workspace import Workspace

# Values of est_fait and est_verifie.
DONE = "1"
NOT_DONE = "0"

# Values of code_sortie.
LAUNCHED = "0"
COMPLETE = "Complete"
FAILED = "Erreur"
CANCELLED = "Annulé"

# Maps each terminal run status in the feed to its exit code in the ledger.
FINAL_STATUSES = {"Completed": COMPLETE, "Failed": FAILED, "Canceled": CANCELLED}


@dataclass(frozen=True)
class Stage:
    code: str
    retries_cancelled: bool

    def column(self, field: str) -> str:
        return f"{self.code.lower()}_{field}"

    @property
    def is_pending(self) -> Column:
        return F.expr(f"NOT {self.column('est_fait')} <=> '{DONE}'")

    @property
    def is_new(self) -> Column:
        """Whether the stage is pending and has never been launched."""
        return self.is_pending & F.expr(f"coalesce({self.column('id_serie')}, '') = ''")

    @property
    def is_complete(self) -> Column:
        return F.expr(
            f"{self.column('est_fait')} <=> '{DONE}' AND {self.column('code_sortie')} <=> '{COMPLETE}'"
        )

    @property
    def is_watched(self) -> Column:
        """Whether the stage was launched (it has an experiment name and a run ID) and is still pending."""
        return self.is_pending & F.expr(
            f"{self.column('nom_experience')} != '' AND {self.column('id_serie')} != ''"
        )

    def update(
        self, ledger: DataFrame, where: Column, **fields: Column | str
    ) -> DataFrame:
        """Set this stage's ``fields`` to string literals or column expressions in the rows matching ``where``."""
        updates = {self.column(field): value for field, value in fields.items()}
        return ledger.withColumns(
            {
                name: F.when(where, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )


INGESTION = Stage("IN", retries_cancelled=True)
TRAINING = Stage("TP", retries_cancelled=False)
STAGES = (INGESTION, TRAINING)


def open_ledger(
    workspace: Workspace, tables_dir: str, ledger_csv: str | None = None
) -> LedgerFile:
    """Open the workspace ledger for updates. It is initialized from ``ledger_csv`` if given, or from the input table."""
    ledger = workspace.ledger
    if ledger_csv:
        ledger.adopt(ledger_csv)
    elif not ledger.exists():
        ledger.start(read_table(workspace.spark, tables_dir, "run_ledger"))
    return ledger


def read_current_ledger(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the latest ledger saved in the workspace, falling back to the input table."""
    if work_dir and (ledger := Workspace(spark, work_dir).ledger).exists():
        return ledger.read()
    return read_table(spark, tables_dir, "run_ledger")


def get_planned_cohorts(ledger: DataFrame) -> DataFrame:
    """Return the ledger's distinct subject and cohort keys, with columns renamed to match the other tables."""
    return ledger.select(*LEDGER_COHORT_KEY).toDF(*SUBJECT_COHORT_KEY).distinct()
