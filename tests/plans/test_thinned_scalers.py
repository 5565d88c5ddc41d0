"""Compare yearly scalers built from bounded-size quantile sketches with exact statistics."""

import numpy as np
import pytest

from cohortcast.plans.preparation.yearly_scalers import (
    YearlyScalers,
    update_scalers_by_year,
)
from cohortcast.schemas import GRADE_4
from cohortcast.sources.workspace import Workspace
from tests.support.tables import append_file, make_pupil

MARK_COLUMN = "resultat_final_3e_ecrire"
RANK_ERROR = 0.02


def test_merged_yearly_sketches_preserve_rank_error_bound_and_exact_range(
    spark, tables, work
):
    rng = np.random.default_rng(4)
    marks = {
        "2017": rng.normal(70, 5, 21),
        "2018": rng.normal(60, 15, 3000),
        "2019": np.append(rng.exponential(9, 1500), [75.0] * 1500),
        "2021": rng.uniform(50, 100, 4000),
    }
    rows = [
        make_pupil(str(i), year, **{MARK_COLUMN: mark})
        for year in marks
        for i, mark in enumerate([*marks[year], np.nan])
    ]
    append_file(tables, "pupils_g4", [row for row in rows if row["annee"] < "2021"])
    update_scalers_by_year(spark, tables, work, rank_error=RANK_ERROR)
    append_file(tables, "pupils_g4", [row for row in rows if row["annee"] == "2021"])
    scalers = update_scalers_by_year(
        spark, tables, work, year="2021", rank_error=RANK_ERROR
    ).collect()

    assert len(scalers) == len(marks) * len(GRADE_4.measures)
    for scaler in (row for row in scalers if row.feature == MARK_COLUMN):
        values = np.concatenate(
            [year_marks for year, year_marks in marks.items() if year <= scaler.annee]
        )
        assert (scaler.n_values, scaler.spread) == (
            len(values),
            pytest.approx(np.ptp(values)),
        )
        assert (
            np.median(values)
            <= scaler.centre
            <= np.sort(values)[len(values) // 2 + int(RANK_ERROR * len(values))]
        )
    sketch_sizes_df = (
        YearlyScalers(Workspace(spark, work), GRADE_4)
        .counts.read()
        .groupBy("annee", "feature")
        .count()
    )
    assert sketch_sizes_df.filter(f"count > {1 / RANK_ERROR + 3}").isEmpty()
