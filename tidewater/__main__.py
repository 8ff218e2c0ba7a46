"""The daily job as a process of its own: ``python -m tidewater SOURCE STORE DAY [--first]``.

Everything that passes from one day to the next lies in the STORE folder.  Afterwards
``STORE/state/DAY`` describes the stored tables.  Spark's settings come from the
environment, as with spark-submit.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from tidewater.plans import daily
from tidewater.plans.context import LoadContext


def main() -> None:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__)
    parser.add_argument("source", help="folder of the change captures and configuration tables")
    parser.add_argument("store", help="folder of the warehouse's tables")
    parser.add_argument("day", type=dt.date.fromisoformat, help="run day, such as 2025-08-14")
    parser.add_argument("--first", action="store_true", help="load all tables in full and build the marts anew")
    given = parser.parse_args()
    spark = SparkSession.builder.appName("tidewater").getOrCreate()
    ctx = LoadContext.open(spark, given.source, "daily", fresh=given.first, store=given.store)
    if given.first:
        daily.first_day(ctx, given.day, with_models=True, parallel=4)
    else:
        daily.refresh_warehouse(ctx, given.day, parallel=4)
    daily.stored_state(ctx, given.day).write.mode("overwrite").parquet(f"{given.store}/state/{given.day}")
    spark.stop()


if __name__ == "__main__":
    main()
