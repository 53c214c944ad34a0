"""Run a job from the command line, or list the available jobs."""

from __future__ import annotations

import argparse
import json
import logging

from vecspark.jobs.catalog import JOBS
from vecspark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vecspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("tables", help="the folder of input tables")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="further arguments of the job, as a JSON object",
    )
    run_parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of where spark-submit points",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vecspark").setLevel(logging.INFO)
    result_df = JOBS[args.job](
        build_session(args.local_cores), args.tables, **args.options
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
