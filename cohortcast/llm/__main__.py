"""Run a corpus job from the command line: ``python -m cohortcast.llm JOB TABLES_DIR``."""

from cohortcast.cli import main
from cohortcast.llm import reports

if __name__ == "__main__":
    main(jobs={name: getattr(reports, name) for name in reports.__all__})
