"""Format-preserving pseudonyms for personal data in texts.

Payment card numbers (13 to 19 digits with a valid check digit), phone numbers, IPv4
addresses and dates are validated and then permuted within their own format by
a keyed Feistel network, so a card stays a valid card, a date a valid date, and
equal values get equal pseudonyms in every document. The permutation is one-to-one: different values
never meet. The local part of an e-mail address and long hexadecimal secrets
have no small format; a keyed digest of the same kind replaces them.

The digests are SHA-256 with the caller's key; without the key nobody can
undo or repeat the mapping. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.tables import read_corpus

ROUNDS = 8

# Possessive, and from the start of a run only: time grows with the text alone, and no text can exhaust the stack.
_LOCAL, _LABEL = r"[\p{L}0-9._%+-]", r"[A-Za-z0-9-]++"
_EMAIL = rf"(?<!{_LOCAL}){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++"
_SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
_IP = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
_DATE = r"(?<![0-9/-])(?:[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|(?<![0-9]\.)[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}(?!\.[0-9]))(?![0-9/-])"
_PHONE = r"(?:(?<![0-9])\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ ]?|(?<![0-9-])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"
# A plus sign and 8 to 15 digits in any grouping, up to a date that follows; after +1 always ten.
_NEXT = rf"[ ./()-]{{0,3}}(?!{_DATE})[0-9]"
_ABROAD = rf"(?<![0-9A-Za-z+])\+(?:1(?:{_NEXT}){{10}}|[2-9](?:{_NEXT}){{7,14}})(?![0-9])"
_COUNTRY = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
_CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
_ANY = "|".join([_EMAIL, _SECRET, _CARD, _IP, _DATE, _ABROAD, _PHONE])

# A Gregorian cycle of 400 years has 146,097 = 189 * 773 days, so its days are permuted without a remainder.
_FIRST_DAY, _DAY_SIDES = "1800-01-01", (189, 773)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def feistel(value: Column, left: Column | int, right: Column | int, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``left * right - 1``.

    The number is split into a part below ``left`` and one below ``right``. In
    each round one part is shifted, modulo its size, by a digest of the other.
    """
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x.cast("long") for x in (left, right))
    value = value.cast("long")
    start = F.struct(F.floor(value / right).cast("long").alias("a"), (value % right).alias("b"), left.alias("m"), right.alias("n"))

    def turn(s: Column, i: Column) -> Column:
        shift = F.conv(F.substring(_digest(key, i, s["b"]), 1, 15), 16, 10).cast("long")
        return F.struct(s["b"].alias("a"), F.pmod(s["a"] + shift, s["m"]).alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * right + s["b"])


def _permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits; at most 18 of them."""
    size = F.length(digits)
    half = F.floor(size / 2)
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    return F.lpad(feistel(digits, power(half), power(size - half), key).cast("string"), size, "0")


def _luhn(digits: Column) -> Column:
    """Luhn sum of a string of digits, of which the last is the check digit."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when((F.length(digits) - i) % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(places, F.lit(0), add)


def _written_like(value: Column, digits: Column) -> Column:
    """``digits`` with the separators of ``value``."""

    def put(s: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            F.concat(s["text"], F.when(is_digit, F.substr(digits, s["at"], F.lit(1))).otherwise(c)).alias("text"), (s["at"] + is_digit.cast("int")).alias("at")
        )

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), put, lambda s: s["text"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str) -> Column:
    """Another valid card; a number with a wrong check digit, or one no card begins with, stays (book numbers, times)."""
    digits = _digits(value)
    body = _permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key + "|card")
    last = F.pmod(-_luhn(F.concat(digits.substr(1, 1), body, F.lit("0"))), F.lit(10)).cast("string")
    is_card = digits.rlike("^[2-6]") & (_luhn(digits) % 10 == 0)
    return F.when(is_card, _written_like(value, F.concat(digits.substr(1, 1), body, last))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays."""
    digits = _digits(value)
    country = F.when(value.startswith("+"), F.regexp_extract(digits, _COUNTRY, 0)).otherwise("")
    return _written_like(value, F.concat(country, _permuted_digits(F.substr(digits, F.length(country) + 1), key + "|phone")))


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda n, x: n * 256 + x)
    other = feistel(number, 1 << 16, 1 << 16, key + "|address")
    text = F.array_join(F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: F.floor(other / F.pow(F.lit(2.0), s)).cast("long").bitwiseAND(F.lit(255)).cast("string")), ".")
    return F.when(F.forall(octets, lambda x: x < 256), text).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Day first if that is a date, else month first."""
    out, slashed = value, F.translate(value, ".", "/")
    for read, write in (("M/d/yyyy", "MM/dd/yyyy"), ("d/M/yyyy", "dd/MM/yyyy"), ("yyyy-M-d", "yyyy-MM-dd")):
        day = F.to_date(F.try_to_timestamp(slashed, F.lit(read)))
        number = F.datediff(day, F.lit(_FIRST_DAY).cast("date"))
        other = F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), feistel(number, *_DAY_SIDES, key + "|date").cast("int")), write)
        out = F.when(number.between(0, _DAY_SIDES[0] * _DAY_SIDES[1] - 1), other).otherwise(out)
    out = F.when(F.contains(value, F.lit(".")), F.translate(out, "/", ".")).otherwise(out)
    return F.when(value.rlike("(?<![0-9])[0-9](?![0-9])") & (out != value), F.regexp_replace(out, "(?<![0-9])0", "")).otherwise(out)


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.substring(_digest(key + "|email", F.lower(value)), 1, 16), F.lit("@"), F.substring_index(value, "@", -1))


def _secret(value: Column, key: str) -> Column:
    other = F.substr(_digest(key + "|secret", F.lower(value)), F.lit(1), F.length(value))
    return F.when(value == F.upper(value), F.upper(other)).otherwise(other)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a card number, address or date that isn't valid stays."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(whole(_SECRET), _secret(value, key))
        .when(whole(_IP), _address(value, key))
        .when(whole(_DATE), _date(value, key))
        .when(value.startswith("+") | whole(_PHONE), _phone(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(text: Column, key: str) -> Column:
    """``text`` with every piece of personal data replaced; null stays null."""
    between = F.split(text, _ANY, -1)
    others = F.transform(F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)), lambda v: pseudonym(v, key))
    return F.array_join(F.zip_with(between, others, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all columns and rows, personal data in ``text`` replaced by pseudonyms under ``key``."""
    return docs.withColumn("text", pseudonymise(F.col("text").cast("string"), key))


def documents_with_pseudonyms(spark: SparkSession, base_dir: str, key: str = "corpus") -> DataFrame:
    """``doc_id`` and pseudonymised ``text`` of all documents. Give a secret ``key`` for data that leave the house."""
    return pseudonymise_documents(read_corpus(spark, base_dir, "documents").select("doc_id", "text"), key)
