"""Run one job from the command line.

    python -m hearthledger JOB LANDING_ROOT [--out PATH] [--as-of YYYY-MM-DD] [--since YYYY-MM-DD] [--show N]

With ``--out`` the result is written to the new folder PATH; otherwise the
first rows are printed.
Spark settings come from the usual places (``spark-submit --conf``,
``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from hearthledger import jobs
from hearthledger.session import build_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hearthledger", description="Run a hearthledger job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("landing_root")
    parser.add_argument("--out", help="new folder to write the result to")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="as-of date for date-dependent jobs")
    parser.add_argument("--since", type=dt.date.fromisoformat, help="first date of the income and expense marts")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = build_session()
    job = getattr(jobs, args.job)
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.as_of is not None and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.since is not None and "since" in params:
        kwargs["since"] = args.since
    result = job(spark, args.landing_root, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
