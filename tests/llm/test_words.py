import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm import words as W


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def hashed(texts):
    hashes, _, _, first = W.word_spans(*W.text_bytes(pa.array(texts, pa.string())))
    return [hashes[a:b].tolist() for a, b in zip(first, first[1:])]


@settings(deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("aB b\n\t\x0b\x1cé中A", max_size=12)), max_size=8))
def test_words_equal_a_regular_expression(texts):
    want = [re.findall(r"[^\x20\x09-\x0D]+", lower(t or "")) for t in texts]
    got = hashed(texts)
    assert [len(x) for x in got] == [len(x) for x in want]
    pairs = {(w, h) for ws, hs in zip(want, got) for w, h in zip(ws, hs)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_blocks_cut_no_word(monkeypatch):
    texts = ["one two " * 9, "x" * 70 + " y", "", "tail", "z" * 40]
    want = hashed(texts)
    monkeypatch.setattr(W, "BLOCK", 16)
    assert hashed(texts) == want


@pytest.mark.parametrize("n", [0, 1, 3, 4, 9])
def test_windows(n):
    assert len(W.windows(np.arange(n, dtype=np.uint64), 4)) == (0 if n == 0 else max(1, n - 3))


def test_portions_keep_every_row():
    batch = pa.record_batch({"text": ["a" * 10, None, "b" * 50, "", "c"]})
    parts = list(W.portions(batch, "text", 16))
    assert sum((p.column("text").to_pylist() for p in parts), []) == batch.column("text").to_pylist() and len(parts) > 1


def test_a_portion_brings_its_own_bytes_only():
    texts = ["Ein Text", None, "zwei", "", "drei Worte hier", "vier"]
    data, bounds = W.text_bytes(pa.array(texts).slice(2, 3))
    assert data.tobytes() == b"zweidrei Worte hier" and bounds.tolist() == [0, 4, 4, 19]
