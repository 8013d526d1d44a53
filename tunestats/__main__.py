"""Command line: run one job over a dataset folder and store its result.

    python -m tunestats list
    python -m tunestats run top_users --data /data/music --param k=20 --show 20
    spark-submit --py-files tunestats.zip tunestats/__main__.py \
        run daily_active_users --data /data/music --out /out/dau

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); this module is the only place that creates one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tunestats.plans import jobs


def available_jobs() -> dict:
    """Jobs of ``tunestats.plans.jobs``: public functions of (spark, data_dir, *, params)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        positional = [p.name for p in params if p.kind is not p.KEYWORD_ONLY]
        if positional == ["spark", "data_dir"]:
            found[name] = fn
    return found


def job_params(fn) -> dict:
    """Keyword-only parameters of a job with their defaults."""
    return {
        p.name: p.default
        for p in inspect.signature(fn).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    }


def parse_params(fn, pairs: list[str]) -> dict:
    """``name=value`` pairs, each value converted to the type of its default."""
    known = job_params(fn)
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in known:
            raise SystemExit(f"unknown parameter {name!r}; this job takes {sorted(known) or 'none'}")
        out[name] = type(known[name])(value)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tunestats", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="dataset folder with the listens tables")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="job parameter, for example k=20 or day=2023-05-01")
    target = run.add_mutually_exclusive_group(required=True)
    target.add_argument("--out", help="write the result here as Parquet (must not exist)")
    target.add_argument("--show", type=int, metavar="N", help="print the first N rows")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            params = " ".join(f"{k}={v}" for k, v in job_params(fn).items())
            print(f"{name:34s} {summary}" + (f"  [{params}]" if params else ""))
        return 0
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'tunestats list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tunestats-{args.job}").getOrCreate()
    result = found[args.job](spark, args.data, **parse_params(found[args.job], args.param))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
