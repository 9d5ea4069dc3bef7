"""Command-line interface: ``python -m estatebook <job> <source> [--output ...]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from estatebook import (
    api,
    catalog,
    definitions,
    exports,
    lineage,
    plans,
    refreshes,
    streaming,
    templates,
)
from estatebook.session import build_session
from estatebook.sources.output import Output

_PACKAGES = (
    api,
    catalog,
    definitions,
    templates,
    exports,
    plans,
    lineage,
    refreshes,
    streaming,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="estatebook", description="Run one job of the library."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("source", help="the folder of landed tables")
        subparser.add_argument(
            "--output", help="the folder for the job's tables and its result"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless the launcher names one"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if param.name != "output":
                is_string = param.annotation in (str, str | None)
                subparser.add_argument(
                    "--" + param.name.replace("_", "-"),
                    type=str if is_string else json.loads,
                    metavar="TEXT" if is_string else "JSON",
                    default=param.default,
                    help=f"default: {json.dumps(param.default)}",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job and publish its ``result`` table, or print it if ``--output`` is omitted."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options["output"]
    if "output" not in inspect.signature(job).parameters:
        del options["output"]

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("estatebook").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    result = job(spark, **options)
    if output is None:
        result.show()
    else:
        Output(spark, output).publish("result", result)
