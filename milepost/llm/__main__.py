"""Run one training-data job from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from milepost.llm.jobs import JOBS
from milepost.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="milepost.llm", description="Spark jobs that prepare training data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument(
            "--source", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets one"
        )
    args = parser.parse_args(argv)

    result = JOBS[args.job](build_session(args.master), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
