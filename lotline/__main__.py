"""Run one job: ``python -m lotline city_annual_report DATA_DIR --out-dir OUT --years 2016 2017``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from lotline.jobs import JOBS
from lotline.runtime import start_session

# Job parameter types exposed as CLI options. Other types, such as the rules, can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int] | None: {"type": int, "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotline", description="Building-permit analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            if param.default is param.empty:
                subparser.add_argument(param.name)
            elif param.annotation in _ARGPARSE_KWARGS_BY_TYPE:
                option = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    default=param.default,
                    **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lotline").setLevel(logging.INFO)
    JOBS[job_name](start_session(f"lotline {job_name}"), **options).show(truncate=40)


if __name__ == "__main__":
    main()
