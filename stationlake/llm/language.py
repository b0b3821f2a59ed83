"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are lower-cased, everything but letters becomes a space, and runs of one
to three characters are hashed into a fixed number of features, weighted by
TF-IDF. Document frequencies count every labelled training document. The
weights are fitted on a bounded sample with follow-the-regularised-leader
(McMahan et al., "Ad Click Prediction"), whose elastic-net penalty keeps most
of them at zero, and a temperature fitted on held-back rows calibrates scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.tables import read_corpus
from stationlake.llm.words import portions

FEATURES = 1 << 16
LONGEST = 3
#: At most about this many training documents of each language, and of all together, reach the learner.
SAMPLE_PER_LANGUAGE, SAMPLE_ROWS = 600, 3000
PASSES = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
SCALE = 20.0
#: Text that a worker looks at together; features take some fifty times its size.
TEXT_AT_ONCE = 1 << 19
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def character_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams that start at each character of the texts, one row for each length; where each text starts and ends; which have letters."""
    joined = [(t or "").lower() for t in texts]
    length = np.array([len(t) for t in joined], np.int64)
    ends = np.cumsum(length + LONGEST) - LONGEST
    points = np.frombuffer((" " * LONGEST).join(joined + [""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, np.uint32(32))
    seen = np.concatenate([[0], np.cumsum(letter)])
    grams, value = [], np.zeros(len(points), np.uint32)
    for n in range(LONGEST):
        value = (value[: len(points) - n] + points[n:]) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        full = np.zeros(len(points), np.uint32)
        full[: len(value)] = value % np.uint32(FEATURES)
        grams.append(full)
    starts = ends - length
    return np.stack(grams), np.stack([starts, ends]), seen[ends] > seen[starts]


@dataclass(frozen=True)
class LanguageModel:
    """Weights per feature and language with TF-IDF folded in; ``languages`` is empty if there was nothing to learn from."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of every language for every text, and which texts have letters."""
        grams, (starts, ends), known = character_features(texts)
        total = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(ends > starts)
        if len(filled):
            cuts = np.stack([starts[filled], ends[filled]], axis=1).reshape(-1)
            for row in grams:
                # The last cut may be the end of the array, which reduceat does not take.
                values = np.concatenate([self.weights[row], np.zeros((1, len(self.languages)), np.float32)])
                total[filled] += np.add.reduceat(values, cuts, axis=0, dtype=np.float64)[::2]
        total = (total * SCALE / np.maximum(1, LONGEST * (ends - starts))[:, None] + self.bias) / self.temperature
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True), known


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow the regularised leader over sparse rows ``(features, values)``; returns weights and biases."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) <= L1, 0.0, shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    rng = np.random.default_rng(1)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            at, x = np.append(rows[i][0], FEATURES), np.append(rows[i][1], 1.0)
            w = weights(at)
            score = x @ w
            chance = np.exp(score - score.max())
            chance /= chance.sum()
            chance[labels[i]] -= 1
            gradient = x[:, None] * chance
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * w
            n[at] += gradient**2
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's texts have each feature."""
    count, rows = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for part in portions(batch, "text", TEXT_AT_ONCE):
            grams, bounds, _ = character_features(part.column("text").to_pylist())
            for start, end in bounds.T.tolist():
                seen = np.zeros(FEATURES, bool)
                seen[grams[:, start:end]] = True
                count += seen
                rows += 1
    found = np.flatnonzero(count)
    yield pa.record_batch({"feature": pa.array(np.append(found, -1)), "n": pa.array(np.append(count[found], rows))})


def _sparse_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            grams, bounds, _ = character_features([text])
            at, n = np.unique(grams[:, : int(bounds[1, 0])], return_counts=True)
            yield pd.DataFrame({"lang": [lang], "features": [at.astype("<i4").tobytes()], "counts": [n.astype("<i4").tobytes()]})


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``; rows where either is null are ignored, and ``doc_id`` only draws the sample."""
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"), chance.alias("chance")
    )
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    counted = rows.select("text").mapInArrow(_frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas().set_index("feature")["n"]
    idf = np.zeros(FEATURES)
    found = counted.index.to_numpy() >= 0
    idf[counted.index.to_numpy()[found]] = np.log((1 + counted[-1]) / (1 + counted.to_numpy()[found])) + 0.1

    quota = min(SAMPLE_PER_LANGUAGE, SAMPLE_ROWS // len(languages) + 1)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, quota / sizes[lang]))])
    sample = rows.where(F.col("chance") < share[F.col("lang")]).select("lang", "text").mapInPandas(_sparse_rows, "lang string, features binary, counts binary").toPandas()
    sample = sample.sort_values("lang", kind="stable")
    vectors = []
    for row in sample.itertuples():
        at, n = np.frombuffer(row.features, "<i4"), np.frombuffer(row.counts, "<i4")
        vectors.append((at, n * idf[at] * SCALE / max(1, n.sum())))
    labels = np.searchsorted(languages, sample["lang"])
    held = np.arange(len(vectors)) % 5 == 4
    weights, bias = fit_weights([v for v, h in zip(vectors, held) if not h], labels[~held], len(languages))
    temperature = 1.0
    if held.any():
        raw = np.array([x @ weights[at] + bias for (at, x), h in zip(vectors, held) if h])

        def loss(t: float) -> float:
            scaled = raw / t - (raw / t).max(axis=1, keepdims=True)
            return float(np.mean(np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(raw)), labels[held]]))

        temperature = min(np.geomspace(0.1, 10, 81), key=loss)
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias, float(temperature))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score>`` of a text; ``und`` with score 0 if it is null, has no letter, or the model knows no language."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        size = np.cumsum(texts.str.len().fillna(0).to_numpy(np.int64)) // TEXT_AT_ONCE
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(size)) + 1) if model.languages else []:
            if len(part):
                chance, known = model.scores(texts.iloc[part].tolist())
                lang[part[known]] = np.array(model.languages, object)[chance.argmax(axis=1)[known]]
                score[part[known]] = chance.max(axis=1)[known]
        return pd.DataFrame({"lang": lang, "score": score})

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, chosen by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that their labels teach, with a score of at least ``least``.

    All columns stay. Without any label nothing can be judged and all rows stay.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs
    return docs.where(predict_language(F.col("text"), model)["score"] >= least)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled documents that aren't held out."""
    docs = read_corpus(spark, base_dir, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
