from tokenizers import Tokenizer

import corpus_pipeline
from stationlake.llm.packing import sequences
from stationlake.llm.tokens import default_tokenizer


def test_stages_take_effect_and_keep_columns(spark, tmp_path):
    # Invented texts: English and German, a copy, a near copy, a leak and a text without letters.
    long = " ".join(f"word{i} and the other{i}" for i in range(40))
    item = "Which river flows past the three oldest bridges of the northern town?"
    rows = [(i, f"the cat number {i} and the dog {i * i} went home together with friend{i}", "en") for i in range(40)]
    rows += [(i, f"der Hund {i} und die Katze {i * i} gingen nach Hause mit Freund{i}", "de") for i in range(40, 80)]
    rows += [(100, long, "en"), (101, long, "en"), (102, long.replace("word3 ", "changed ") + "\nand one more line here", "en")]
    rows += [(103, f"Now a question: {item}", "en"), (104, "12345 !!", None), (105, None, None)]
    docs = spark.createDataFrame([(i, t, g, "s", 0) for i, t, g in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    state, left = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        state = stage(spark, state, str(tmp_path))
        assert state.columns == docs.columns
        left.append({r.doc_id for r in state.select("doc_id").collect()})
    assert {104, 105}.isdisjoint(left[0]) and left[0] >= {r[0] for r in rows} - {104, 105}
    assert 101 not in left[1] and {0, 40, 100, 103} <= left[1]
    assert 103 in left[2] and 103 not in left[3] and left[3] >= set(range(80)) | {100}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == left[3]
    library = Tokenizer.from_file(default_tokenizer())
    texts = {r.doc_id: r.text for r in state.collect()}
    content = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    for r in packed.collect():
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert r.ids == ids == content[r.sequence_id][r.offset : r.offset + r.length]


def test_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
