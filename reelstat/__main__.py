"""Command line: list the jobs, run one and write its result, or join two text files.

    python -m reelstat list
    python -m reelstat run top_profit_per_year --data /data/catalogue \\
        --out /data/reports/top_profit --out-format csv
    python -m reelstat join genres.csv 0 ratings.csv 1 --out /data/reports/joined
"""

from __future__ import annotations

import argparse
import sys

from reelstat.jobs import available_jobs, run_job
from reelstat.operators.joins import STRATEGIES
from reelstat.plans.joins import positional_text_join, save_positional_join
from reelstat.session import build_session
from reelstat.sources.sinks import write_result


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="reelstat")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result to a new folder")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet or <table>.csv")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="input format")
    run.add_argument("--out-format", default="parquet", choices=["parquet", "csv"])
    join = sub.add_parser("join", help="join two comma-separated text inputs and write JSON lines to a new folder")
    for side in ("left", "right"):
        join.add_argument(side)
        join.add_argument(f"{side}_key", type=int, help="position of the join field, from 0")
    join.add_argument("--strategy", default="auto", choices=STRATEGIES)
    join.add_argument("--out", required=True, help="new folder for the result")
    for command in (run, join):
        command.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark settings")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(available_jobs()))
        return 0
    conf = dict(item.split("=", 1) for item in args.conf)
    if args.command == "join":
        spark = build_session(app_name="reelstat-join", conf=conf)
        save_positional_join(positional_text_join(spark, args.left, args.left_key, args.right, args.right_key,
                                                  args.strategy), args.out)
        return 0
    spark = build_session(app_name=f"reelstat-{args.job}", conf=conf)
    write_result(run_job(spark, args.job, args.data, args.format), args.out, args.out_format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
