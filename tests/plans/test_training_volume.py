"""Check that training does not shuffle or sort all wide rows just to store them."""

from cohortcast.plans.preparation.cleaning import REPEATS_THIS_YEAR, remove_repeaters
from cohortcast.schemas import GRADE_6
from cohortcast.sources.tables import read_table
from tests.support.compare import to_sorted_rows
from tests.support.tables import append_file, make_pupil


def test_rows_without_duplicates_are_cleaned_without_shuffle(spark, tables, capsys):
    rows = [
        make_pupil(str(n), "2021", 0.0, GRADE_6, **{REPEATS_THIS_YEAR: n % 2})
        for n in range(4)
    ]
    append_file(tables, GRADE_6.table, rows)
    cleaned_df = remove_repeaters(read_table(spark, tables, GRADE_6.table))
    cleaned_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert to_sorted_rows(cleaned_df.select("fiche")) == [("0",), ("2",)]
