"""Test physical plan properties that determine job cost at scale."""

import re
from unittest.mock import patch

import pytest

from cohortcast.operators import quantiles
from cohortcast.operators.logistic import fit_models
from cohortcast.plans import evaluation
from cohortcast.schemas import COHORT_KEY, GRADE_4
from cohortcast.settings import BLOCK_CELLS
from cohortcast.sources.tables import read_table
from tests.support.session import sample_tables_dir


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_threshold_sweep_scans_once_and_explodes_after_aggregation(spark, plan_of):
    plan = plan_of(evaluation.threshold_sweep(spark, sample_tables_dir("sf0.001")))
    operators = extract_operators(plan)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 2)
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Generate")
    )
    assert "Join" not in plan and "fiche" not in plan


def test_each_block_is_solved_once(spark, plan_of):
    df = read_table(spark, sample_tables_dir("sf0.001"), GRADE_4.table)
    operators = extract_operators(
        plan_of(fit_models(df, COHORT_KEY, GRADE_4.flags, GRADE_4.measures))
    )
    assert (operators.count("ArrowEvalPython"), operators.count("Exchange")) == (1, 1)


def test_quantile_refinement_avoids_range_partitioning_and_explode(spark, plan_of):
    session = spark.newSession()
    session.conf.set(BLOCK_CELLS.key, 100)
    df = session.range(1000).selectExpr(
        "id % 2 AS group", "id % 100 AS mark", "id / 1e6 AS narrow"
    )
    with patch.object(
        quantiles, "materialize_pass", wraps=quantiles.materialize_pass
    ) as materialize_spy:
        quantiles.compute_exact_quantiles(
            df, ["group"], ["mark", "narrow"], {"median": 0.5}
        )
    initial_plan, refinement_plan = (
        plan_of(call.args[0]) for call in materialize_spy.call_args_list
    )
    assert "rangepartitioning" not in initial_plan + refinement_plan
    assert "Generate" in extract_operators(
        initial_plan
    ) and "Generate" not in extract_operators(refinement_plan)


def test_quantiles_avoid_posexplode_and_range_partitioning_for_colocated_groups(
    spark, plan_of
):
    session = spark.newSession()
    session.conf.set(BLOCK_CELLS.key, 100)
    df = session.range(0, 20_002, 1, 2).selectExpr(
        "id DIV 10001 AS group", "id % 10001 DIV 100 AS mark"
    )
    with (
        patch.object(quantiles, "_HISTOGRAMS_PER_TASK", 1),
        patch.object(
            quantiles, "materialize_pass", wraps=quantiles.materialize_pass
        ) as materialize_spy,
    ):
        actual = quantiles.compute_exact_quantiles(
            df, ["group"], ["mark"], {"median": 0.5}
        )
    initial_plan = plan_of(materialize_spy.call_args_list[0].args[0])
    assert "posexplode" not in initial_plan and "rangepartitioning" not in initial_plan
    assert [(row.n_values, row.median) for row in actual.collect()] == [
        (10_001, 50.0)
    ] * 2
