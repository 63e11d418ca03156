"""Run one job and write its result as Parquet.

    python -m keyflow keyflow.plans.alerts:consecutive_search_alert /data/tables /data/out/alerts

The job is named as ``module:function`` (any function taking ``(spark, base_dir)``);
the output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from keyflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m keyflow", description="Run one keyflow job and write its result.")
    parser.add_argument("job", help="module:function, for example keyflow.plans.alerts:consecutive_search_alert")
    parser.add_argument("base_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the cluster's (spark-submit) setting")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), func_name)
    spark = build_session(args.master) if args.master else build_session()
    job(spark, args.base_dir).write.parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
