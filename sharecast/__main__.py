"""Run one job and write its result: ``python -m sharecast MODULE.JOB TABLES_DIR OUTPUT``.

MODULE.JOB names a job in ``sharecast.plans``, for example
``model_jobs.forecast_route_leaders`` or ``panel_jobs.share_panel``. The result is
written as Parquet to OUTPUT, replacing what is there. On a cluster, install the
package and run ``spark-submit sharecast/__main__.py MODULE.JOB TABLES_DIR OUTPUT``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sharecast", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.job under sharecast.plans")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"sharecast.plans.{module}"), name)
    spark = SparkSession.builder.appName(f"sharecast {args.job}").getOrCreate()
    job(spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
