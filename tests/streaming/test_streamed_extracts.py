"""What the stream of deliveries takes in is what the later jobs read."""

import csv

from cohortcast import streaming
from cohortcast.schemas import GRADE_4
from cohortcast.sources.current import read_extracts
from cohortcast.sources.workspace import Workspace
from tests.support.compare import to_sorted_rows
from tests.support.stops import stopped_before
from tests.support.tables import make_pupil


def test_fields_may_hold_line_breaks_and_an_open_quote_holds_nothing_up(
    spark, empty_tables, work, tmp_path
):
    def deliver(number, groups, ending=""):
        path = tmp_path / f"incoming/delivery={number}/ERE4P_007_2022_0_raw.csv"
        path.parent.mkdir(parents=True)
        rows = [
            make_pupil(str(at), "2022", groupe_repere=group)
            for at, group in enumerate(groups)
        ]
        with path.open("w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [GRADE_4.columns, *(map(row.get, GRADE_4.columns) for row in rows)]
            )
            file.write(ending)

    def stream():
        options = {"incoming_dir": f"{tmp_path}/incoming", "quoted_line_breaks": True}
        streaming.stream_ingest_deliveries(spark, empty_tables, work, **options)

    # Made up for the test: odd names of classes, and a later upload that was cut off inside a field.
    groups = ['room "4"\nupstairs', "a,\r\nb", "plain"]
    deliver(1, groups)
    deliver(2, ["whole"], ending='007,"cut\noff')
    with stopped_before("/rejected_lines"):
        stream()
    stream()
    extracts = read_extracts(spark, empty_tables, work, GRADE_4)
    assert to_sorted_rows(extracts.select("fiche", "groupe_repere")) == list(
        zip("012", groups)
    )
    refused = Workspace(spark, work).table("set_aside/unclosed_files").read()
    assert to_sorted_rows(refused) == [("delivery=2/ERE4P_007_2022_0_raw.csv", 3)]
