"""Run one job over a data folder and write its result as Parquet.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files bidscope.zip \
        bidscope/__main__.py <job> <data_dir> <output_path>

``<job>`` is the name of a job function in ``bidscope.plans`` (for example
``kpi_by_region`` or ``unified_profiles``); ``--list`` prints them all.
The output path must not exist yet.  Jobs that write elsewhere too take the
place as an option, for example a profile load into a lasting store:

    bidscope/__main__.py device_profile_load <data_dir> <output_path> --store <path> --day 2026-11-30
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from bidscope.plans import daily, exports, geocoding, identity, ingest, orders, reports, tagging

_MODULES = (reports, tagging, geocoding, identity, exports, ingest, orders, daily)
# Options handed to the jobs that have a parameter of that name.
_OPTIONS = {
    "store": "profile store to load into",
    "day": "day of the loaded profiles, yyyy-MM-dd",
    "out_dir": "new folder for the other tables a job writes",
    "map_dir": "folder of the lasting ID map",
    "lines_path": "text files of raw event lines to ingest",
    "url": "JDBC URL of the report database",
}


def available_jobs() -> dict:
    """Public functions of the plan modules taking ``(spark, base_dir)``."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bidscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    for name, text in _OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=text)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output path")
    options = {name: getattr(args, name) for name in _OPTIONS if getattr(args, name) is not None}
    if unknown := options.keys() - inspect.signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"bidscope-{args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir, **options).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
