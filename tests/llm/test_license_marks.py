import random
import re

from stationlake.llm import license_marks as lm


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_force(text):
    """Expected word count, phrase places and phrase labels of one text."""
    w = words(text)
    found = [(i, label) for label, phrase in lm.PHRASES for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(w), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def labels(spark, rows):
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, label string, words string")
    return lm.license_labels(table).collect()


def test_phrases_equal_a_search_of_all_words(spark):
    rng = random.Random(6)
    parts = ["gnu", "general", "public", "license", "apache", "Apache-License", "cc", "BY", "mit", "MIT_license", "İ", "É", "GNU general\x00public\nlicense", "Lizenz", "42", " "]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(60)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, " .\n"), (1003, "mit"), (None, "MIT license"), (None, "cc by"), (7, "Apache License"), (7, "Apache License")]
    rows += [(1004, "mit license " * 50_000), (1005, "x" * 1_000_000 + " cc-by")]
    got = labels(spark, rows)
    assert sorted(map(repr, [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got])) == sorted(repr((i, *by_force(t))) for i, t in rows)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1 and (r.score == 1 or not r.n_base) for r in got)


def test_changed_notices(spark):
    notice = dict(lm.NOTICES)
    short = notice["bsd"].split()
    rows = [
        (1, "Some text first. " + notice["bsd"] + " and more"),
        (2, " ".join(short[:8] + ["added"] + short[8:15] + short[16:])),
        (3, " ".join(short[:7])),
        (4, " ".join(reversed(short))),
        (5, notice["mit"].upper() + "\n" + notice["isc"]),
        (6, notice["apache"]),
    ]
    got = {r.doc_id: r for r in labels(spark, rows)}
    assert {i: r.labels for i, r in got.items()} == {1: "bsd", 2: "bsd", 3: "", 4: "", 5: "isc,mit", 6: "apache"}
    assert got[1].score == 1 and 0.6 <= got[2].score < 1 and got[3].score == 0
    assert [(r.label, r.start) for r in lm.license_spans(spark.createDataFrame(rows[:1], "doc_id long, text string")).collect()] == [("bsd", 3)]


def test_empty_table(spark):
    assert lm.license_labels(spark.createDataFrame([], "doc_id long, text string")).count() == 0
