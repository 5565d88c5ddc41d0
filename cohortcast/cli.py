"""Run a job from the command line. Each job is a subcommand, and its keyword arguments are its options."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from cohortcast.jobs import JOBS, Job
from cohortcast.schemas import SUBJECTS, Cohort, Subject
from cohortcast.session import build_session
from cohortcast.streaming.arrivals import Pace


def _parse_subject(code: str) -> Subject:
    for subject in SUBJECTS:
        if subject.code == code:
            return subject
    raise argparse.ArgumentTypeError(
        f"choose one of {', '.join(subject.code for subject in SUBJECTS)}"
    )


# argparse settings for options whose type or arity cannot be inferred from the default value.
_OPTION_KWARGS = {
    "subject": {"type": _parse_subject},
    "cohort": {"nargs": 3, "metavar": tuple(name.upper() for name in Cohort._fields)},
    "client_and_year": {"nargs": 2, "metavar": ("CLIENT", "YEAR")},
    "quantile_range": {"nargs": 2, "type": float, "metavar": ("LOW", "HIGH")},
    "edges": {"nargs": "+", "type": float},
    "names": {"nargs": "+"},
    "up_to": {"type": int},
    "release_no": {"type": int},
    "rank_error": {"type": float},
    "pace": {
        "type": Pace,
        "metavar": "INTERVAL",
        "help": 'keep running, for example "1 minute"',
    },
}

# `store` is excluded because database credentials should not be passed on the command line.
_NON_CLI_PARAMS = ("spark", "tables_dir", "store")


def _add_job_subparser(subparsers: argparse.Action, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    subparser.add_argument("tables_dir", help="the folder of input tables")
    subparser.add_argument(
        "--output",
        default=None,
        help="a new folder for the result; by default it is previewed",
    )
    for option, parameter in inspect.signature(job).parameters.items():
        if option in _NON_CLI_PARAMS:
            continue
        if isinstance(parameter.default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = _OPTION_KWARGS.get(
                option,
                {"type": str if parameter.default is None else type(parameter.default)},
            )
        subparser.add_argument(
            "--" + option.replace("_", "-"), default=argparse.SUPPRESS, **kwargs
        )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    parser = argparse.ArgumentParser(prog="cohortcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")

    result = jobs[name](build_session(f"cohortcast {name}"), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()
