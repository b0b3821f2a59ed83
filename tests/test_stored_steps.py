"""Jobs leave the tables they promise in the shared folder, and streams read tables however they are stored."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stationlake.functions import contract as C
from stationlake.plans import payloads, registry
from stationlake.session import run_dir
from stationlake.sources import registry_store as store
from stationlake.sources.tables import read_table


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The smallest tables, each as a folder of part files."""
    base = str(tmp_path_factory.mktemp("tables"))
    for name in ("history_responses", "locations", "registry"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


def test_text_after_the_value_is_not_json(spark):
    # Invented bodies.
    good = ['[{"a": 1}]', ' {"a": [1, "}"]}\n', "null", "[NaN]"]
    bad = ["[1] x", "[1]]", "[1][2]", "[1],[2]", "[1]}", "", "[1", "1 2", '[1],"x":2', '[1],"end of body":1},{"x":2', "[1],7],[8"]
    df = spark.createDataFrame([(x,) for x in good + bad], "body string")
    got = {r.body: r.ok for r in df.select("body", C.parse_body(F.col("body")).isNotNull().alias("ok")).collect()}
    assert got == {x: x in good for x in good + bad}


def test_registration_stores_a_version(spark, sf0001):
    root = run_dir(spark, "registry")
    returned = registry.register_locations(spark, sf0001, root)
    assert len(store.versions(spark, root)) == 1
    assert store.read_latest(spark, root).count() == returned.count() and returned.where("is_new").count() > 0


def test_rejected_answers_are_stored(spark, sf0001):
    folder = run_dir(spark, "lake")
    returned = payloads.quarantine_bad_payloads(spark, sf0001, folder)
    assert returned.count() > 0 and spark.read.parquet(f"{folder}/quarantine/history").count() == returned.count()


def test_missing_registry_is_empty(spark, tmp_path):
    assert registry.read_registry_files(spark, str(tmp_path)).count() == 0


def test_shared_folder_keeps_its_scheme():
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: "s3a://bucket/state/"))
    assert run_dir(session, "raw").startswith("s3a://bucket/state/raw/")
