import pyarrow.parquet as pq
import pytest

from cohortcast.cli import main
from cohortcast.jobs import JOBS
from tests.support.session import sample_tables_dir


def test_job_accepts_options_and_writes_output(spark, tmp_path):
    main(
        [
            "plan_imputation_runs",
            sample_tables_dir("sf0.001"),
            "--cap",
            "2",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    queued_runs = pq.read_table(tmp_path / "result").to_pandas()
    assert sorted(queued_runs[queued_runs.launch_now].queue_no) == [1, 1, 2, 2]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_rejects_unknown_subject(capsys):
    with pytest.raises(SystemExit):
        main(["feature_boxplots", "tables", "--subject", "ERE5P"])
    assert "ERE4P, ERE6P" in capsys.readouterr().err


def test_parses_numeric_options_without_defaults(spark, empty_tables):
    with pytest.raises(ValueError, match="There is no release 3"):
        main(["roll_back_release", empty_tables, "--release-no", "3"])
    with pytest.raises(ValueError, match="between 0 and 1, not 1.5"):
        main(["update_scalers_by_year", empty_tables, "--rank-error", "1.5"])
