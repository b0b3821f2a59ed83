import os
import re

from stationlake.llm import leaks
from stationlake.llm.tables import read_corpus

# Made-up questions and documents.
ITEMS = [
    (1, "A train leaves at 12 and travels 12 miles with Anna while the other train waits for Anna at the old station."),
    (2, "Which river flows past the three oldest bridges of the northern town?"),
    (3, "Too short."),
    (4, None),
    (2, "Which river flows past the three oldest bridges of the northern town?"),
]
DOCS = [
    (1, "Before. " + ITEMS[0][1] + " After."),
    (2, "A train leaves at 30 and travels 30 km with Maria while the other train waits for Maria at the old station."),
    (3, "A train leaves at 30 and travels 44 miles with Maria while the other train waits for Oskar at the old station."),
    (4, "intro, " * 500 + "which river flows past the three oldest bridges of the northern town"),
    (5, "A clean text about trains and rivers, with 12 bridges and Anna in the northern town."),
    (6, None),
    (7, ""),
    (8, "Too short."),
    (None, ITEMS[0][1]),
    (1, "Before. " + ITEMS[0][1] + " After."),
]


def frames(spark, docs=DOCS, items=ITEMS):
    rows = [(i, t, 1, "x") for i, t in docs]
    return spark.createDataFrame(rows, "doc_id long, text string, item_id int, share string"), spark.createDataFrame(items, "item_id long, text string")


def test_exact_and_reworded_questions(spark):
    got = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(*frames(spark)).collect()}
    assert set(got) == {(1, 1), (2, 1), (4, 2)}
    assert [got[k].reworded for k in sorted(got)] == [False, True, False] and got[1, 1].share == 1


def test_clean_rows_stay_whole(spark):
    docs, items = frames(spark)
    kept = leaks.without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 5, 6, 7, 8]


def test_empty_tables(spark):
    docs, items = frames(spark)
    assert leaks.find_leaks(docs.limit(0), items).count() == 0
    assert leaks.without_leaks(docs, items.limit(0)).count() == len(DOCS)


def test_all_whole_passages_are_found(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plain = lambda t: " " + " ".join(re.findall(r"\w+", (t or "").lower())) + " "
    docs = {r.doc_id: plain(r.text) for r in read_corpus(spark, base, "documents").collect()}
    items = {r.item_id: plain(r.text) for r in read_corpus(spark, base, "benchmark").collect()}
    want = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text and len(item.split()) >= leaks.SHORTEST}
    assert want and {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(spark, base).collect()} == want


def found(spark, docs, items):
    return {(r.doc_id, r.item_id) for r in leaks.find_leaks(*frames(spark, docs, items)).collect()}


def test_questions_of_numbers_or_names(spark):
    # Made-up questions.
    items = [(1, "Compute 12 + 7 - 3 * 5 / 2"), (2, "Are Paris, London, Rome, Berlin and Madrid capitals?")]
    docs = [(1, "Next. Compute 12 + 7 - 3 * 5 / 2 now"), (2, "so are paris, london, rome, berlin and madrid capitals?"), (3, "Compute 11 + 8 - 3 * 5 / 2")]
    assert found(spark, docs, items) == {(1, 1), (2, 2)}


def test_one_changed_value_leaves_the_rest_a_leak(spark):
    # A made-up question, copied with one of two equal numbers changed.
    item = "A farmer has 12 sheep and sells some of them at the market in the old town, then buys 12 goats, and 12 sheep come back over the hill before the end of the long day."
    assert found(spark, [(1, item.replace("12 goats", "30 goats"))], [(1, item)]) == {(1, 1)}


def test_parts_of_long_questions(spark):
    # A made-up long question: a passage of it, and a copy with words put in.
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)]
    spread = [w for i, word in enumerate(words[:200]) for w in ([word, "extra"] if i % 30 == 29 else [word])]
    docs = [(1, " ".join(words[200:300])), (2, " ".join(spread)), (3, " ".join(words[200:215]))]
    assert found(spark, docs, [(1, " ".join(words)), (2, " ".join(words[:200]))]) == {(1, 1), (2, 1), (2, 2)}


def test_scripts_without_spaces_and_questions_inside_sentences(spark):
    # Made-up questions.
    items = [(1, "北方小镇上最古老的三座桥下流过的是哪条河？"), (2, "Which river crosses the old town?"), (3, "แม่น้ำสายใดไหลผ่านเมืองเก่าทางตอนเหนือ")]
    docs = [(1, "问题：" + items[0][1] + "请回答。"), (2, 'He asked "Which river crosses the old town?" again'), (3, "ถาม" + items[2][1]), (4, "北方小镇上有一座新学校。")]
    assert found(spark, docs, items) == {(1, 1), (2, 2), (3, 3)}
