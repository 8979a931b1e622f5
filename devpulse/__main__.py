"""Run one job from the command line.

    python -m devpulse JOB DATA_DIR [--out PATH] [--show N] [--master URL]
                       [--checkpoint-dir SHARED_DIR]

Without ``--out`` the first ``--show`` rows are printed; with it the result
is written to PATH as Parquet. ``python -m devpulse --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _job_names(jobs) -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    from devpulse import jobs

    parser = argparse.ArgumentParser(prog="devpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir", help="shared folder for job output and checkpoints")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = _job_names(jobs)
    if args.list or not args.job:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or no data folder; try --list")

    from pyspark.sql import SparkSession

    # A batch run needs no web UI; leave it off rather than open a port.
    builder = SparkSession.builder.appName(f"devpulse-{args.job}").config(
        "spark.ui.enabled", "false"
    )
    if args.master:
        builder = builder.master(args.master)
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
