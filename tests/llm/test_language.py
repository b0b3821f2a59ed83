import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from stationlake.llm import language as L
from stationlake.llm.tables import read_corpus


@pytest.fixture(scope="module")
def predicted(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = L.document_languages(spark, base).toPandas()
    return got.merge(read_corpus(spark, base, "documents").select("doc_id", "lang").toPandas(), on="doc_id")


def test_held_out_accuracy_and_calibration(predicted):
    held = predicted[predicted.held_out]
    right = held.lang == held.lang_pred
    assert len(held) > 150 and right.mean() >= 0.98
    assert abs(right.mean() - held.score.mean()) < 0.05
    assert predicted.score.between(0, 1).all()


def test_odd_texts_and_clashing_columns(spark):
    # Invented sentences, long enough to learn from.
    rows = [(i, "the cat and the dog " * 5, "en", "x") for i in range(20)] + [(i, "der Hund und die Katze " * 5, "de", "x") for i in range(20, 40)]
    odd = [(40, None, "en", "x"), (41, "123 !!", "en", "x"), (42, "", None, "x"), (43, "DER HUND", None, "x"), (None, "the dog", None, "x"), (43, "DER HUND", None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    model = L.learn_languages(docs)
    got = docs.select("doc_id", L.predict_language(docs.text, model).alias("p")).collect()
    by_id = {r.doc_id: r.p for r in got}
    assert [by_id[i].lang for i in (0, 20, 40, 41, 42, 43, None)] == ["en", "de", "und", "und", "und", "de", "en"]
    assert by_id[40].score == 0
    kept = L.known_language(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(range(40)) - {40, 41, 42}


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert docs.select(L.predict_language(docs.text, L.learn_languages(docs)).alias("p")).first().p.lang == "und"
    assert L.known_language(docs).count() == 1
    assert L.known_language(docs.limit(0)).count() == 0


def test_scores_do_not_depend_on_neighbours():
    rng = np.random.default_rng(0)
    model = L.LanguageModel(["a", "b"], rng.standard_normal((L.FEATURES, 2)).astype(np.float32), np.zeros(2), 1.0)
    texts = ["abc", "", None, "é x", "z" * 50, "12"]
    together = model.scores(texts)[0]
    assert np.allclose(together, np.concatenate([model.scores([t])[0] for t in texts]))


def test_memory_of_a_worker_stays_bounded():
    batch = pa.record_batch({"text": ["the cat and the dog " * 50] * 4000})
    tracemalloc.start()
    try:
        counted = pa.Table.from_batches(L._frequencies(iter([batch]))).to_pydict()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted["n"][-1] == max(counted["n"]) == 4000
    assert peak < 60 << 20
