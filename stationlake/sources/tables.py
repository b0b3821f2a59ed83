"""Read the platform's Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stationlake.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table under ``base_dir`` with its explicit schema.

    Filters and projections applied later reach the Parquet scan, so a query
    that needs two columns reads two columns.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))
