"""Run one job from the command line.

    python -m fleetlens <job> <data_dir> [--out PATH] [--show N] [--state DIR] [--master URL]

The job is looked up by name among the wait, fleet, configuration, daily and stream jobs.
With ``--out`` the result is written there as Parquet, in a folder that must not exist yet;
otherwise ``--show`` rows are printed (20 by default).  With ``--state`` a job that exports or
reports continues where its last run with the same folder ended.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetlens.plans import configs, daily, fleet, streams, waits
from fleetlens.session import build_session

MODULES = (waits, fleet, configs, daily, streams)


def find_job(name: str):
    """The job function called ``name``."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> int:
    """Parse the command line, run the job, show or write its result."""
    parser = argparse.ArgumentParser(prog="fleetlens", description="Run one fleetlens job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--state")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if args.state and "state_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state between runs")
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **({"state_dir": args.state} if args.state else {}))
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
