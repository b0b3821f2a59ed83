"""Token ids of whole texts from a ``tokenizers`` vocabulary with word ends, such as ``word_bpe_49k.json``.

Such a tokenizer never merges across white space, so a text's ids are those of
its words one after another. Each worker asks the library once for every word
it meets and keeps the answer; repeated words cost an array lookup.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

from stationlake.llm.words import text_bytes, word_spans

#: Words and word stems that a worker remembers; beyond it the memory starts anew.
MOST_WORDS, MOST_STEMS = 1 << 20, 1 << 17
_STEM = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-/:-@\\[-`{-~]|$)")
_WORKER: dict[str, WordTokenizer] = {}


def default_tokenizer() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _ByteLetters(dict):
    """Letters as the tokenizer's own pre-tokenizer writes their bytes, for ``str.translate``."""

    def __init__(self, pre_tokenizer):
        self._pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = self._pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordTokenizer:
    """Encodes columns of texts; equal to encoding each text whole with ``add_special_tokens=False``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._model, self._letters = self._tokenizer.model, _ByteLetters(self._tokenizer.pre_tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._stems: dict[str, list[int]] = {}
        self._hashes, self._from, self._size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _word(self, word: str) -> list[int]:
        """Ids of one word; a run of plain letters and the punctuation after it are separate tokens."""
        stem = _STEM.match(word)
        if not stem:
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        lower, rest = stem.group().lower(), word[stem.end() :]
        if lower not in self._stems:
            if len(self._stems) >= MOST_STEMS:
                self._stems.clear()
            self._stems[lower] = [t.id for t in self._model.tokenize(lower.translate(self._letters))]
        if not rest:
            return self._stems[lower]
        if rest not in self._stems:
            ids = self._tokenizer.encode(rest, add_special_tokens=False).ids
            if len(rest) > 3:
                return self._stems[lower] + ids
            self._stems[rest] = ids
        return self._stems[lower] + self._stems[rest]

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        ids = [self._word(data[s:e].tobytes().decode()) for s, e in zip(starts.tolist(), ends.tolist())]
        sizes = np.array([len(x) for x in ids], np.int64)
        begins = len(self._ids) + np.cumsum(sizes) - sizes
        self._ids = np.concatenate([self._ids, np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))])
        merged = np.concatenate([self._hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self._hashes = merged[order]
        self._from, self._size = np.concatenate([self._from, begins])[order], np.concatenate([self._size, sizes])[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back (unsigned 32-bit) and where each text's ids start, with the total at the end."""
        data, bounds = text_bytes(column)
        hashes, starts, ends, first = word_spans(data, bounds)
        distinct, at, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._hashes) + len(distinct) > MOST_WORDS:
            self._forget()
        new = ~np.isin(distinct, self._hashes, assume_unique=True)
        self._learn(data, distinct[new], starts[at[new]], ends[at[new]])
        place = np.searchsorted(self._hashes, distinct)
        size, begin = self._size[place][word], self._from[place][word]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self._ids[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
        return ids, total[first]


def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, loaded once."""
    if path not in _WORKER:
        _WORKER[path] = WordTokenizer(path)
    return _WORKER[path]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
