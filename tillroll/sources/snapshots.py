"""Report snapshots: one folder per run date, each replaced only by its own run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.streaming.batches import partition_dir


def snapshot_report(report: DataFrame, root: str, run_date: dt.date) -> str:
    """Store ``report`` as the snapshot of ``run_date`` below ``root``.

    The run date's folder is overwritten directly, so a rerun replaces its
    snapshot even when the new report is empty, and other run dates stay as
    they are.  Returns the folder written.
    """
    path = f"{root}/{partition_dir('run_date', run_date.isoformat())}"
    report.write.mode("overwrite").parquet(path)
    return path


def read_snapshots(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every snapshot below ``root``, with its ``run_date`` column."""
    full = T.StructType(schema.fields + [T.StructField("run_date", T.DateType(), True)])
    return spark.read.schema(full).option("basePath", root).parquet(root)
