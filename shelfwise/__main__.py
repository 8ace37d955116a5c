"""Command line: list the jobs, or run one over a dataset folder.

    python -m shelfwise list
    python -m shelfwise run recommend_top3_named /data/chain --show 20
    python -m shelfwise run profile_sales /data/chain --output /data/reports/profile

Jobs are the public functions of ``shelfwise.plans`` that take the Spark
session and a dataset folder. Run under ``spark-submit`` on a cluster, the
session and its settings (including ``spark.checkpoint.dir``) come from the
cluster configuration.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from shelfwise import plans


def discover_jobs() -> dict[str, Callable]:
    """Public functions of the plan modules whose parameters are (spark, sf_dir)."""
    found: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "sf_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a dataset folder")
    run.add_argument("job")
    run.add_argument("dataset", help="folder holding one Parquet dataset per table")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--output", help="also write the result as Parquet here (replacing it)")
    args = parser.parse_args(argv)

    jobs = discover_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {summary}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shelfwise {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.dataset)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
