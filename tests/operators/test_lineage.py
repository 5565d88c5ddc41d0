from pathlib import Path
from unittest.mock import Mock

import pytest

from cohortcast.operators.concurrency import run_concurrently
from cohortcast.operators.lineage import (
    materialize_measuring,
    materialize_pass,
    get_checkpoint_dir,
)


def unconfigured_session(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(unconfigured_session("yarn"))


def test_local_mode_defaults_to_temp_checkpoint_dir():
    session = unconfigured_session("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


@pytest.mark.parametrize("keep", [materialize_measuring, materialize_pass])
@pytest.mark.parametrize("n_rows", [0, 5])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep, n_rows):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))

    before = list_checkpoints()
    df, metrics = keep(spark.range(n_rows), n="count(*)")
    assert metrics == {"n": n_rows} and df.count() == n_rows
    assert list_checkpoints() > before


def test_concurrent_failure_propagates_and_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
