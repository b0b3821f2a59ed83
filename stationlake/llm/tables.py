"""Readers and column helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.session import prepare


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the corpus: ``documents``, ``pages``, ``benchmark``, ``embeddings`` and so on."""
    prepare(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
