import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationlake.llm import tokens

PATH = tokens.default_tokenizer()
WHOLE = Tokenizer.from_file(PATH)
OURS = tokens.WordTokenizer(PATH)


def check(texts, tokenizer=OURS):
    ids, bounds = tokenizer.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == WHOLE.encode(text or "", add_special_tokens=False).ids, text


def test_real_texts():
    texts = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))["text"].to_pylist()
    check(texts[:60])


def test_odd_texts():
    check(["", None, " \n\t", "It's DON'T we'll x's!! 's", "ΑΣ Σ. ÀÉ É é ß", "<|endoftext|> a<|endoftext|>b", "日本語。 １２ x1y2", "a\x1cb c d", "İi", "né́e.́"])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aBé'st.,!3 \ńΣßÀ-", max_size=20), max_size=5))
def test_generated_texts(texts):
    check(texts)


def test_memory_starts_anew(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_WORDS", 5)
    monkeypatch.setattr(tokens, "MOST_STEMS", 2)
    small = tokens.WordTokenizer(PATH)
    for texts in (["a b c d"], ["e f, g a"], ["a b h i j k l m n"]):
        check(texts, small)


def test_with_end():
    ids, bounds = tokens.with_end(np.array([5, 6, 7], np.uint32), np.array([0, 2, 2, 3]), 1)
    assert ids.tolist() == [5, 6, 1, 1, 7, 1] and bounds.tolist() == [0, 3, 4, 6]
