"""Run one job from the command line and write its result as Parquet.

    python -m panelkit <job> --tables <folder of input tables> --out <folder>
    spark-submit panelkit/__main__.py <job> --tables ... --out ...

The session is taken as configured (master, checkpoint location and so on
come from spark-submit or spark-defaults); ``--local`` starts a local one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from panelkit.plans import gates, loads, participants, runs, streams
from panelkit.session import build_session
from panelkit.sources import sql as sql_source

MODULES = [participants, loads, runs, gates, streams]


def find_job(name: str):
    """The job function registered under ``name``."""
    if name == "sql_passthrough":
        return sql_source.sql_passthrough
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="panelkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. participant_snapshot or gate_evaluation")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder to write the result to (replaced)")
    parser.add_argument("--local", action="store_true", help="start a local session")
    args = parser.parse_args(argv)
    spark = build_session() if args.local else SparkSession.builder.getOrCreate()
    result = find_job(args.job)(spark, args.tables)
    result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
