import pytest
from pyspark.sql.types import StructType

from cohortcast.sources.csv_files import read_csv, read_lines
from tests.support.compare import to_sorted_rows


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    folder = tmp_path / "in coming" / "a+b 100%"
    folder.mkdir(parents=True)
    (folder / "long.csv").write_text(
        "".join(f"line {number}\r\n" for number in range(1, 401))
    )
    (folder / "skipped.txt").write_text("line 1")
    lines_df = read_lines(session, str(folder.parent), "*.csv").select(
        "file_path", "line_no", "line_text"
    )
    assert sorted(to_sorted_rows(lines_df)) == [
        ("a+b 100%/long.csv", number, f"line {number}") for number in range(1, 401)
    ]


@pytest.mark.parametrize(
    "text",
    ["mark,code\n1,2\n", "code,mark\n007,high\n"],
    ids=["swapped header", "bad number"],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "marks.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("code string, mark double")
        ).collect()
