"""Test multiline CSV parsing against Python's csv reader, using synthetic files."""

import csv
import random

import pytest
from pyspark.sql.types import StructType

from cohortcast.functions.csv_text import csv_fields
from cohortcast.operators.checks import DataError
from cohortcast.sources.csv_files import read_csv, read_csv_in_splits, read_records
from tests.support.compare import to_sorted_rows


def write_csv(path, rows, line_terminator="\r\n"):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(rows)


def test_records_across_file_splits_match_python_csv_reader(spark, tmp_path):
    rng = random.Random(6)
    tokens = ["a", "é", ",", '"', '""', "\n", "\r\n", "\r", " ", "\n\n"]
    for name, line_terminator in (("crlf.csv", "\r\n"), ("lf.csv", "\n")):
        rows = [
            ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(3)]
            for _ in range(400)
        ]
        write_csv(
            tmp_path / name,
            [*rows[:200], ["longer than a split\n" * 300, "", ""], *rows[200:]],
            line_terminator,
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    assert (
        session.read.text(str(tmp_path))
        .select("_metadata.file_block_start")
        .distinct()
        .count()
        > 5
    )

    records = (
        read_records(session, str(tmp_path))
        .select("file_path", "line_no", csv_fields("line_text"))
        .collect()
    )
    for path in tmp_path.iterdir():
        with path.open(newline="", encoding="utf-8") as file:
            assert [
                fields for name, _, fields in sorted(records) if name == path.name
            ] == list(csv.reader(file))


@pytest.mark.parametrize("text", ['id\n"open\nb\n', 'id\n"open\nb\nc\nd\nclosed"\n'])
def test_unclosed_quote_error_reports_file_and_line(spark, tmp_path, text):
    (tmp_path / "broken.csv").write_text(text)
    with pytest.raises(DataError, match="line 2 of broken.csv"):
        read_records(spark, str(tmp_path), max_lines=4)


def test_split_read_of_typed_csv_matches_single_task_read(spark, tmp_path):
    notes = ["", '""', " padded ", '"two\nlines"', '"a ""quote"", a comma"', '"\n"']
    path = tmp_path / "typed.csv"
    schema = StructType.fromDDL("id bigint, note string, mark double")
    lines = (
        f"{number},{notes[number % 6]},{number / 4 if number % 5 else ''}\n"
        for number in range(900)
    )
    path.write_text('id,"note",mark\n\n' + "".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    rows = to_sorted_rows(read_csv_in_splits(session, str(path), schema))
    assert rows[:4] == [
        (0, None, None),
        (1, "", 0.25),
        (2, " padded ", 0.5),
        (3, "two\nlines", 0.75),
    ]
    assert rows == to_sorted_rows(read_csv(spark, str(path), schema))


@pytest.mark.parametrize(
    ("text", "line_no"), [("b,a\n1,2\n", 1), ('a,b\n"1\n",2\n3\n', 4)]
)
def test_schema_mismatch_error_reports_file_and_line(spark, tmp_path, text, line_no):
    (tmp_path / "odd.csv").write_text(text)
    with pytest.raises(DataError, match=f"Line {line_no} of odd.csv"):
        read_csv_in_splits(
            spark, str(tmp_path), StructType.fromDDL("a string, b string")
        )
