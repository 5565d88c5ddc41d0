from cohortcast.plans import preparation
from cohortcast.schemas import GRADE_4, LABEL, ORIGINAL_LABEL, Cohort
from cohortcast.sources.datasets import CLEANED, RAW_SPLITS
from cohortcast.sources.workspace import Workspace
from tests.support.compare import to_sorted_rows
from tests.support.tables import append_file, make_pupil


def test_splits_are_readable_separately_and_rerun_preserves_other_cohorts(
    spark, tmp_path, work
):
    extracts = {
        "first": [
            make_pupil(year, year, 0.0) for year in ("2019", "2020", "2022", "2023")
        ]
        + [make_pupil("2021", "2021")],
        "second": [make_pupil("other", "2022", id_client="008")],
    }
    for name, rows in extracts.items():
        append_file(tmp_path / name, "pupils_g4", rows)
        append_file(tmp_path / name, "pupils_g6", [])
        preparation.split_cohort_datasets(spark, str(tmp_path / name), work)

    years_by_split = {
        "train": ["2019", "2020", "2021"],
        "test": ["2022"],
        "subset_train": ["2019"],
        "subset_test": ["2020"],
    }
    for split, expected in years_by_split.items():
        stored = Workspace(spark, work).datasets.read(
            GRADE_4, RAW_SPLITS, Cohort("007", "2022", "0"), split
        )
        assert stored.columns == [*GRADE_4.columns, "split_name"]
        assert to_sorted_rows(stored.select("annee")) == list(zip(expected))


def test_cleaning_stores_both_labels_and_reports_clients_without_results(
    spark, tmp_path, tables, work
):
    append_file(
        tables,
        "pupils_g4",
        [
            make_pupil("1", "2020"),
            make_pupil("1", "2021", 0.0),
            make_pupil("2", "2020", id_client="008"),
        ],
    )
    result_path = (
        tmp_path / "downloads/azureml/run/ERE4P_logit_007_2020_2_prediction.csv"
    )
    result_path.parent.mkdir(parents=True)
    result_path.write_text("header\n007,2020,2,007,1,,,2020,F,1.0,0.8\n")
    preparation.remove_repeaters_impute_grade4(
        spark, tables, work, download_dir=str(tmp_path / "downloads")
    )

    workspace = Workspace(spark, work)
    stored = workspace.datasets.read(GRADE_4, CLEANED, Cohort("007", "2022", "0"))
    assert stored.columns == [*GRADE_4.columns, ORIGINAL_LABEL, "imputed"]
    assert to_sorted_rows(stored.select("annee", ORIGINAL_LABEL, LABEL)) == [
        ("2020", None, 1.0)
    ]
    assert to_sorted_rows(
        workspace.table("set_aside/clients_without_results/ERE4P").read()
    ) == [("008", 1)]
