"""Run one job from the command line and write its result as parquet.

    python -m martwright shop.customer_analytics_report /data/landed --output /data/out/report

The job is named as ``<module>.<function>`` of :mod:`martwright.plans`; it is
called with a session and the folder of landed tables, and its result is
written to ``--output`` (replacing earlier output), or shown when no output
is given.
"""

from __future__ import annotations

import argparse
import importlib

from martwright.session import build_session

JOB_MODULES = ("shop", "quality", "scoring", "rollups", "records", "build")


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in JOB_MODULES or not function:
        raise SystemExit(f"unknown job {name!r}; use <{'|'.join(JOB_MODULES)}>.<job>")
    job = getattr(importlib.import_module(f"martwright.plans.{module}"), function, None)
    if job is None or not callable(job):
        raise SystemExit(f"unknown job {name!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m martwright", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function, for example shop.build_orders_mart")
    parser.add_argument("tables_dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--output", required=True, help="new folder to write the result to as parquet")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(master=args.master, app_name=f"martwright {args.job}")
    result = job(spark, args.tables_dir)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
