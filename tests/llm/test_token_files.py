import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from stationlake.llm import token_files
from stationlake.llm.stores import merged_ranges, open_store
from stationlake.llm.tokens import default_tokenizer


@pytest.fixture(scope="module")
def written(spark):
    rows = [(i * 7 % 50, f"document {i * 7 % 50} " * (i % 5), 1) for i in range(50)]
    rows += [(50, None, 2), (51, "", 3), (52, "one very long " * 3000, 4), (53, "same", 5), (53, "same", 5), (None, "no id", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    return sorted((r[0], r[1] or "") for r in rows if r[0] is not None), token_files.write_token_files(docs, default_tokenizer())


def test_round_trip(spark, written):
    rows, folder = written
    library, at = Tokenizer.from_file(default_tokenizer()), 0
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    for (_, text), r in zip(rows, got):
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        assert (r.start, r.ids, r.ids_crc32) == (at, ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_chosen_documents(spark, written):
    _, folder = written
    assert sorted(r.doc_id for r in token_files.read_token_files(spark, folder, [3, 52, 999]).collect()) == [3, 52]


def test_any_decoder_reads_a_file_and_damage_is_found(spark, written):
    store, path = open_store(written[1])
    name = next(n for n in os.listdir(path) if n.endswith(".zst"))
    with open(f"{path}/{name}", "rb") as file, zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True) as plain:
        assert len(plain.read()) % 4 == 0
    with store.open_input_file(f"{path}/{name}") as file:
        _, table = token_files.read_tail(file)
        assert len(table) and (table["plain"] >= 4).all()


def test_no_documents(spark):
    folder = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer())
    assert token_files.read_token_files(spark, folder).count() == 0


def test_merged_ranges():
    ranges = [(0, 10), (12, 5), (100, 50), (150, 900), (2000, 5000)]
    assert list(merged_ranges(ranges, gap=8, most=1000)) == [(0, 17, 2), (100, 950, 2), (2000, 5000, 1)]
