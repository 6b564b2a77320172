"""Command-line entry: run one job over a folder of tables.

    spark-submit reelrank/__main__.py JOB BASE [--out PATH] [--show N]
    python -m reelrank JOB BASE [--out PATH]

JOB is a batch job taking (spark, base), e.g. ``publish_popular_titles`` or
``recommend_all_users``; ``--list`` prints them. The result is written to
``--out`` as Parquet (replacing it), or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reelrank.plans import catalog_jobs, history_jobs, model_jobs, quality_jobs, ratings_jobs, training_jobs
from reelrank.session import configure

MODULES = [ratings_jobs, model_jobs, quality_jobs, training_jobs, catalog_jobs, history_jobs]


def batch_jobs() -> dict:
    """Public functions of the job modules whose first two parameters are (spark, base)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"] and all(
                    p.default is not inspect.Parameter.empty
                    for p in list(inspect.signature(fn).parameters.values())[2:]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.base:
        parser.error(f"unknown job or missing base; jobs: {', '.join(sorted(jobs))}")
    spark = configure(SparkSession.builder.appName(f"reelrank {args.job}").getOrCreate())
    result = jobs[args.job](spark, args.base)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
