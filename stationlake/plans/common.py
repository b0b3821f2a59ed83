"""Helpers shared by the named jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.geo import valid_point
from stationlake.session import prepare
from stationlake.sources.tables import read_table


def utc(text: str) -> _dt.datetime:
    """Parse an ISO instant such as ``2026-03-31T00:00:00Z`` into an aware UTC datetime."""
    return _dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(_dt.timezone.utc)


def ts_lit(value: str | _dt.datetime) -> Column:
    """A timestamp literal for an instant given as ISO text or a datetime."""
    if isinstance(value, str):
        value = utc(value)
    return F.lit(value).cast("timestamp")


def tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, base_dir, n) for n in names]


def valid_locations(locations: DataFrame) -> DataFrame:
    return locations.where(valid_point("lat", "lon"))
