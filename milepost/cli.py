"""Run one job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milepost.errors import MilepostError
from milepost.jobs import JOBS, SELF_PUBLISHING_JOBS
from milepost.session import build_session
from milepost.sources.tables import output_table

# Job parameters exposed as CLI options, with their parsers. Date options are required on the command line.
_OPTION_PARSERS = {
    "run_date": date.fromisoformat,
    "day": date.fromisoformat,
    "cutoff": date.fromisoformat,
    "batch_bytes": int,
    "days": int,
    "namespace": str,
    "published_dir": str,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milepost", description="Spark jobs behind a service-delivery dashboard."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="folder of <table>.parquet, or catalog:<namespace>",
        )
        subparser.add_argument(
            "--output", help="folder to publish in; without it the first rows are shown"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets one"
        )
        for option, parse in _OPTION_PARSERS.items():
            if option in inspect.signature(job).parameters:
                flag = "--" + option.replace("_", "-")
                subparser.add_argument(
                    flag,
                    type=parse,
                    required=parse not in (int, str),
                    default=argparse.SUPPRESS,
                )
    return parser


def run(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    source_dir: str,
    output_dir: str | None,
    **options: object
) -> None:
    """Run a job and show its result, or publish it if ``output_dir`` is set.

    Self-publishing jobs write their own tables. Other results are written to a table named after the job.
    """
    if output_dir and "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    result = job(spark, source_dir, **options)
    if output_dir is None:
        result.show()
    elif job not in SELF_PUBLISHING_JOBS:
        output_table(spark, output_dir, job.__name__).replace(result)


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log = logging.getLogger("milepost")
    log.setLevel(logging.INFO)
    options = {option: args[option] for option in _OPTION_PARSERS if option in args}
    spark = build_session(args["master"])
    try:
        run(spark, JOBS[args["job"]], args["source"], args["output"], **options)
    except MilepostError as error:
        log.error("%s", error)
        return 1
    return 0
