from cohortcast.plans.preparation.cleaning import remove_repeaters
from cohortcast.schemas import GRADE_4
from cohortcast.settings import BROADCAST_BYTES
from cohortcast.sources.tables import read_table
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.tables import append_file, make_pupil


def test_non_repeaters_are_not_shuffled_when_repeaters_exceed_broadcast_limit(
    spark, tables, capsys
):
    repeaters = [
        make_pupil(f"again-{n}", year, 0.0)
        for n in range(5)
        for year in ("2019", "2021")
    ]
    append_file(
        tables,
        GRADE_4.table,
        [*repeaters, repeaters[0], make_pupil("once", "2021", 0.0)],
    )
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, 200)

    cleaned = remove_repeaters(read_table(session, tables, GRADE_4.table))
    cleaned.explain()
    plan = capsys.readouterr().out
    assert GRADE_4.table not in plan[plan.index("SortMergeJoin") :] and plan.index(
        "Union"
    ) < plan.index("Sort")
    assert to_sorted_rows(cleaned.select("fiche", "annee")) == [
        *((f"again-{n}", "2019") for n in range(5)),
        ("once", "2021"),
    ]
    assert_same_rows(
        cleaned, remove_repeaters(read_table(spark, tables, GRADE_4.table))
    )
