"""Runs of the daily job in processes of their own, one after the other, over one store of tables."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidewater.workspace import Workspace

#: Settings of the calling session that each process takes over.
PASSED_ON = ("spark.checkpoint.dir", "spark.local.dir", "spark.sql.shuffle.partitions", "spark.sql.warehouse.dir", "spark.ui.enabled")


def run_daily_processes(spark: SparkSession, source_dir: str, days: list[dt.date], memory: str = "2g") -> DataFrame:
    """Load all tables in full on the first day and run the daily job on the others, each in a new process.

    Only the stored tables pass from one process to the next.  Returns the state of
    every table after each run.
    """
    store = Workspace.create(spark, "processes").path("store")
    settings = {k: v for k in PASSED_ON if (v := spark.conf.get(k, None))} | {"spark.driver.memory": memory}
    arguments = [f'--conf "{k}={v}"' for k, v in settings.items()]
    # a process that inherits these would talk to this one's JVM
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")}
    env["PYSPARK_SUBMIT_ARGS"] = " ".join(["--master", spark.sparkContext.master, *arguments, "pyspark-shell"])
    env["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), env.get("PYTHONPATH", "")])
    for i, day in enumerate(days):
        command = [sys.executable, "-m", "tidewater", source_dir, store, str(day), *(["--first"] if i == 0 else [])]
        done = subprocess.run(command, env=env, capture_output=True, text=True)
        if done.returncode:
            raise RuntimeError(f"the run of {day} failed: {done.stderr[-2000:]}")
    return spark.read.parquet(*[f"{store}/state/{day}" for day in days])
