import datetime as dt
import os
import re
import time

from pyspark.sql import functions as F

from stationlake.llm import pseudonyms as P
from stationlake.llm.tables import read_corpus


def changed(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int").coalesce(1)
    return [r.text for r in P.pseudonymise_documents(docs, key).orderBy("doc_id").collect()]


def luhn(text):
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_feistel_is_one_to_one(spark):
    for left, right in ((10, 100), (189, 773), (1, 10)):
        got = spark.range(left * right).select(P.feistel(F.col("id"), left, right, "k").alias("x")).agg(F.countDistinct("x"), F.min("x"), F.max("x")).first()
        assert tuple(got) == (left * right, 0, left * right - 1)


def test_formats_stay_and_equal_values_stay_linked(spark):
    # Invented personal data; the card numbers are public test numbers.
    card, spaced, phone, ip, day, slash = "4111111111111111", "5500 0000 0000 0004", "+1 (017) 555-7713", "10.200.3.44", "2024-02-29", "31/12/1999"
    mail, token = "ann.lee@mail.example.com", "0123456789abcdef0123456789abcdef01234567"
    text = f"Card {card}, {spaced}; call {phone} or 017-555-7713. From {ip} on {day} and {slash}: {mail}! token = \"{token}\""
    a, b, c, d = changed(spark, [text, f"again {card} {phone} {ip} {day} {mail}", None, ""])
    assert c is None and d == ""
    shape = lambda t: re.sub(r"\d+", lambda m: "9" * len(m.group()), t)
    found = re.fullmatch(r'Card (\d+), ([\d ]+); call (.+) or (.+)\. From ([\d.]+) on ([\d-]+) and ([\d/]+): (\S+)! token = "([0-9a-f]+)"', a).groups()
    for old, new in zip((card, spaced, phone, "017-555-7713"), found):
        assert old != new and shape(old) == shape(new)
    assert luhn(found[0]) and luhn(found[1]) and found[2].startswith("+1 (")
    assert all(int(x) < 256 for x in found[4].split(".")) and found[4] != ip
    assert dt.date.fromisoformat(found[5]) != dt.date(2024, 2, 29) and dt.datetime.strptime(found[6], "%d/%m/%Y")
    assert found[7].endswith("@mail.example.com") and "ann" not in found[7] and len(found[8]) == len(token) and found[8] != token
    assert b == f"again {found[0]} {found[2]} {found[4]} {found[5]} {found[7]}"
    assert changed(spark, [text], "other key")[0] != a
    assert not luhn(changed(spark, ["4111111111111112"])[0])


def test_numbers_and_dates_of_other_countries(spark):
    # Invented numbers and dates.
    phones = ["+44 20 7946 0958", "+49 30 12345678", "+33 1 23 45 67 89", "+15550100123", "+49 (0)30/1234-567"]
    days = ["05.03.1980", "3/5/1980", "7.12.1999", "2001-2-3"]
    got = changed(spark, [f"a {v}, b" for v in phones + days] + ["+49 30 12345678 05.03.1980", "555-010-0123"])
    shape = lambda t: re.sub(r"\d", "9", t)
    for old, new in zip(phones, got):
        assert new != f"a {old}, b" and shape(new) == shape(f"a {old}, b") and new[:4] == f"a {old}"[:4]
    for old, new in zip(days, got[len(phones) :]):
        new = new[2:-3]
        assert new != old and re.sub(r"\d+", "", new) == re.sub(r"\d+", "", old)
        numbers = [int(x) for x in re.split(r"\D", new)]
        assert dt.date(*(numbers if "-" in new else reversed(numbers)))
    assert got[-2] == f"{got[1][2:-3]} {got[len(phones)][2:-3]}"
    assert re.sub(r"\D", "", got[-1]) == got[3][4:-3][-10:]


def test_clean_text_and_invalid_values_stay(spark):
    texts = ["Version 3.0 of 12 items, 1,000 in 2024.", "999.1.1.1 and 1.2.3.4.5", "2023-02-30", "é ñ\n\n x ", "long " * 50000]
    assert changed(spark, texts) == texts


def test_numbers_that_are_no_cards_stay(spark):
    # Invented: a book number, a time in milliseconds, a card with a wrong check digit, a number no card begins with.
    texts = ["ISBN 978-0-306-40615-7", "at 1700000000000", "4111111111111112", "9999999999999995"]
    assert changed(spark, texts) == texts


def test_endless_words_and_domains(spark):
    word, domain = "x" * 1_000_000, "a@" + "b." * 10_000 + "c"
    begin = time.time()
    got = changed(spark, [word, domain, "1" * 1_000_000, word + "@", "+-._" * 100_000, "me@site.org..., a@b@mail.example.com"])
    assert time.time() - begin < 60
    assert got[0] == word and got[1].endswith("@" + domain[2:]) and got[1] != domain and got[3] == word + "@"
    assert re.fullmatch(r"user-\w{16}@site\.org\.\.\., a@user-\w{16}@mail\.example\.com", got[5])


def test_no_personal_data_is_left(spark):
    docs = read_corpus(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    after = {r.doc_id: r.text for r in P.pseudonymise_documents(docs, "k").collect()}
    kinds = r"\S+@\S+\.com|(?<!\d)\d{16}(?!\d)|\(\d{3}\) \d{3}-\d{4}|(?<![\d.])\d+\.\d+\.\d+\.\d+|\b(?:[0-9a-f]{40}|[0-9A-F]{40})\b"
    for r in docs.collect():
        for value in re.findall(kinds, r.text or ""):
            is_card = luhn(value) and value[0] in "23456"
            assert value not in after[r.doc_id] or (re.fullmatch(r"\d{16}", value) and not is_card), value
        assert re.sub(kinds, "", r.text or "").split()[:5] == re.sub(kinds, "", after[r.doc_id] or "").split()[:5]
