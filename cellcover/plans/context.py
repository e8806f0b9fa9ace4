"""Run context shared by the jobs: work folders and default parameters."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster this must be configured (spark.checkpoint.dir); only a local
    session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        # Named as a session setting only: hand it to the context so that
        # DataFrame.checkpoint() writes there too.
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="cellcover-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder, unique to this run, below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "cellcover-work", f"{name}-{uuid.uuid4().hex[:12]}")


def latest_day(df: DataFrame, column: str = "starttime") -> dt.date | None:
    """The most recent calendar day present in a time column.

    Reports default to the latest day the data holds, as a nightly run
    defaults to yesterday.
    """
    row = df.agg(F.max(F.to_date(column)).alias("d")).first()
    return row["d"] if row else None


def day_bounds(day: dt.date) -> tuple[Column, Column]:
    start = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    end = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return start, end


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
