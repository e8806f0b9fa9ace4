"""Readers of the stored tables of a data folder (one Parquet table each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read one stored table; selecting columns here lets the scan prune."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
