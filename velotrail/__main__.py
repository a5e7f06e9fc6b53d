"""Run a job from the command line.

    python -m velotrail list
    python -m velotrail run daily_trip_summary /data/trips --out /data/out/summary
    python -m velotrail run decode_trips /data/trips --show 20

Under ``spark-submit`` the master and resources come from the submit
settings; set ``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from velotrail import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] in (["spark", "data_dir"], ["spark", "csv_path"]))


def setting(text: str) -> tuple[str, object]:
    """A job's parameter from ``name=value``; the value is JSON, or else plain text."""
    name, _, value = text.partition("=")
    try:
        value = json.loads(value)
    except ValueError:
        pass
    return name, tuple(value) if isinstance(value, list) else value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="velotrail", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_dir", help="folder with trip_messages, trip_rows and customer_rows (Parquet), or with CSV files")
    run.add_argument("--set", type=setting, action="append", default=[], metavar="NAME=VALUE", dest="settings",
                     help="a parameter of the job, such as k=5 or grace_seconds=3600")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip()
            print(f"{name:40s} {doc.splitlines()[0] if doc else ''}")
        return 0

    from velotrail.session import build_session
    spark = build_session(f"velotrail-{args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir, **dict(args.settings))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
