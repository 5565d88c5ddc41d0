"""Streaming ingestion of extracts. A delivery's lines may arrive out of order and span several micro-batches."""

from collections.abc import Callable
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.csv_text import field_count
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.concurrency import run_concurrently
from cohortcast.operators.joins import lookup_join
from cohortcast.plans.ingestion.deliveries import (
    EXTRACT_SUFFIX,
    IS_RECORD,
    as_deliveries,
    delivery_headers,
)
from cohortcast.plans.ingestion.extracts import ingest_extracts, is_extract_of
from cohortcast.schemas import SUBJECTS, Subject
from cohortcast.sources.batches import IndexedTable, MergedTable
from cohortcast.sources.csv_files import join_quoted_lines, number_lines
from cohortcast.sources.registry import DELIVERY_KEY
from cohortcast.sources.workspace import Workspace
from cohortcast.streaming.arrivals import (
    Pace,
    follow,
    read_arrivals,
    read_arriving_text,
)

_LINE_STATUSES = ("accepted", "rejected", "skipped")
_UP_TO_PREFIX = "up-to-"


class DeliveryInbox:
    """Staging tables that the delivery stream maintains in a workspace.

    Each line is stored once with its validation status (``verdict``). A line whose header has not arrived yet cannot
    be validated; it is stored as 'waiting' and retried in the next batch.
    """

    def __init__(self, workspace: Workspace):
        self.folder = workspace.subfolder("streams/deliveries")
        self._workspace = workspace
        self._lines = self.folder.table("lines")
        self._by_delivery = IndexedTable(
            self._lines, self.folder.table("line_index"), DELIVERY_KEY
        )
        self._passed_on = self.folder.table("passed_on")
        self._rejected = self.folder.table("rejected_lines")
        self._deliveries = MergedTable(
            self.folder.table("deliveries"), _merge_deliveries
        )

    def take_in(self, lines: DataFrame, batch_name: str) -> None:
        self._by_delivery.append_once(batch_name, lambda: self._judge(lines))
        classified = self._lines.read_newest(batch_name)
        self._rejected.append_once(
            batch_name, lambda: classified.filter("verdict = 'rejected'")
        )
        counts = aliased_exprs(
            **{
                f"n_{status}": f"bigint(verdict = '{status}')"
                for status in _LINE_STATUSES
            }
        )
        header = aliased_exprs(header="if(line_no = 1, line_text, NULL)")
        self._deliveries.upsert(
            batch_name, lambda: classified.select(*DELIVERY_KEY, *header, *counts)
        )

    def pass_on(self) -> None:
        """Ingest the deliveries that received lines since the last call into the workspace's extracts.

        A delivery may span several batches, so it is ingested with all lines received so far. Only the batches
        containing those lines are read. The offset is committed last, which is safe because ingestion is idempotent.
        """
        last_commit = self._passed_on.batches.newest()
        offset = int(last_commit.name.removeprefix(_UP_TO_PREFIX)) if last_commit else 0
        new_batches = list(
            takewhile(
                lambda batch: batch.number > offset, self._lines.batches.complete()
            )
        )
        if not new_batches:
            return
        updated_keys = (
            self._lines.read_batches(new_batches).select(*DELIVERY_KEY).distinct()
        )

        def ingest_subject(subject: Subject) -> None:
            if (
                lines := self._by_delivery.read_groups(
                    updated_keys.filter(is_extract_of(subject))
                )
            ) is not None:
                ingest_extracts(
                    lines.filter("verdict != 'waiting'").drop("verdict"),
                    subject,
                    self._workspace,
                )

        run_concurrently(
            self.folder.spark,
            *(partial(ingest_subject, subject) for subject in SUBJECTS),
        )
        self._passed_on.append(updated_keys, f"{_UP_TO_PREFIX}{new_batches[0].number}")

    def paths(self) -> DataFrame:
        """Return each file path's number of deliveries and the counts for its latest delivery."""
        summary_fields = ", ".join(
            ["delivery_id", "n_columns", *(f"n_{status}" for status in _LINE_STATUSES)]
        )
        return (
            self._deliveries.read()
            .groupBy("file_path")
            .agg(
                *aliased_exprs(
                    n_deliveries="count(*)", newest=f"max(struct({summary_fields}))"
                )
            )
            .select("file_path", "n_deliveries", "newest.*")
        )

    def current_records(self) -> DataFrame:
        """Return the accepted lines of each file path's latest delivery."""
        accepted = self._lines.read().filter("verdict = 'accepted'").drop("verdict")
        return lookup_join(
            accepted, self.paths().select(*DELIVERY_KEY), DELIVERY_KEY, "left_semi"
        )

    def rejected_lines(self) -> DataFrame:
        """Return the lines whose field count does not match their header."""
        return self._rejected.read()

    def _judge(self, lines: DataFrame) -> DataFrame:
        headers = delivery_headers(lines)
        if self._deliveries.exists():
            lines = lines.unionByName(
                self._lines.read_newest().filter("verdict = 'waiting'").drop("verdict")
            )
            stored_headers = self._deliveries.read(
                only=lines.select(*DELIVERY_KEY).distinct()
            ).filter("header IS NOT NULL")
            headers = headers.unionByName(
                stored_headers.select(*headers.columns)
            ).distinct()
        status = (
            F.when(F.expr("header IS NULL"), "waiting")
            .when(F.expr("line_no = 1"), "header")
            .when(~F.expr(IS_RECORD), "skipped")
            .when(field_count("line_text") == F.col("n_columns"), "accepted")
            .otherwise("rejected")
        )
        return lookup_join(lines, headers, DELIVERY_KEY).select(
            *lines.columns, status.alias("verdict")
        )


def _merge_deliveries(parts: DataFrame) -> DataFrame:
    sums = aliased_exprs(
        **{f"n_{status}": f"sum(n_{status})" for status in _LINE_STATUSES}
    )
    merged = parts.groupBy(*DELIVERY_KEY).agg(
        *aliased_exprs(header="max(header)"), *sums
    )
    return merged.withColumn("n_columns", field_count("header"))


def stream_ingest_deliveries(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    incoming_dir: str | None = None,
    quoted_line_breaks: bool = False,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest extracts for both subjects as they arrive, and summarise the latest delivery of each file path.

    Watches ``incoming_dir`` for new CSV files if given, otherwise the ``incoming_lines`` table for new lines. File
    streams do not detect modified files, so a redelivery needs its own ``delivery=<id>`` folder. A late-arriving older
    delivery never replaces a newer one. Use ``DeliveryInbox`` to read the current records and the rejected lines.

    With ``quoted_line_breaks``, a quoted field may span multiple lines. A file with an unclosed quote is quarantined
    in full in ``set_aside/unclosed_files`` so that it does not block later deliveries.

    The returned counts reflect only the field-count check. Deliveries are also validated, cast and registered as in
    ``ingest_grade4_extracts``, making them available to reports and training in the same workspace. A long-running
    job does this after every batch; a job that only processes the backlog does it once at the end.
    """
    workspace = Workspace.open(spark, work_dir)
    inbox = DeliveryInbox(workspace)

    def process_batch(lines: DataFrame, batch_name: str) -> None:
        inbox.take_in(lines, batch_name)
        if pace.interval:
            inbox.pass_on()

    consume_deliveries(
        workspace,
        inbox.folder,
        tables_dir,
        incoming_dir,
        process_batch,
        pace,
        quoted_line_breaks,
    )
    inbox.pass_on()
    return inbox.paths()


def consume_deliveries(
    workspace: Workspace,
    stream_workspace: Workspace,
    tables_dir: str,
    incoming_dir: str | None,
    batch_handler: Callable[[DataFrame, str], None],
    pace: Pace,
    quoted_line_breaks: bool,
) -> None:
    """Stream extract lines to ``batch_handler`` from ``incoming_dir``, or from table ``incoming_lines`` if unset."""
    if incoming_dir:
        line_sep = "\n" if quoted_line_breaks else None
        stream_df = read_arriving_text(
            stream_workspace.spark, incoming_dir, f"*{EXTRACT_SUFFIX}", pace, line_sep
        )
    else:
        stream_df = read_arrivals(
            stream_workspace.spark, tables_dir, "incoming_lines", pace
        )

    def parse_records(batch_df: DataFrame, batch_name: str) -> DataFrame:
        def quarantine(malformed: DataFrame) -> None:
            stream_name = stream_workspace.root.rpartition("/")[2]
            workspace.table("set_aside/unclosed_files").append_once(
                f"{stream_name}-{batch_name}", lambda: malformed
            )

        lines = number_lines(batch_df)
        return (
            join_quoted_lines(lines, refuse=quarantine) if quoted_line_breaks else lines
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_handler(
            (
                as_deliveries(parse_records(batch_df, batch_name))
                if incoming_dir
                else batch_df
            ),
            batch_name,
        )

    follow(
        stream_df.filter(F.col("file_path").endswith(EXTRACT_SUFFIX)),
        process_batch,
        stream_workspace,
        pace,
    )
