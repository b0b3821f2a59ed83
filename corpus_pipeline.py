"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go on,
with their columns; the last one returns the packed pieces with their token ids,
which ``packing.sequences`` gives as whole sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.llm.language import known_language
from stationlake.llm.leaks import without_leaks
from stationlake.llm.near_copies import without_near_duplicates
from stationlake.llm.packing import pack_documents
from stationlake.llm.repeated_lines import without_repeated_lines
from stationlake.llm.tables import read_corpus
from stationlake.llm.tokens import default_tokenizer
from stationlake.session import settle


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return known_language(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, default_tokenizer(), keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared folder and read back."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), "pipeline")
    return docs
