"""JSON contract checks on Spark variants, as Column expressions.

A payload is parsed once into a ``variant``; every check below reads that
variant. Judging a value's JSON type goes through ``schema_of_variant``, because
the ``try_variant_get`` casts are lenient (``80.5`` becomes 80, ``true`` becomes 1).

The coercion rules follow a lax model validator:

* integer fields take integers, integral numbers (``80.0``) and integer text
  (``"80"``); ``80.5``, booleans, other text and integers beyond 64 bits are wrong;
* float fields take numbers and decimal text, not booleans or a bare ``NaN``;
* string fields take only strings;
* the time field takes ISO-8601 date-time text (see :mod:`stationlake.functions.timeparse`).

A JSON null is a value: it passes every nullable field. A missing key is an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.timeparse import iso_instant

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Error kinds, in the order a payload is judged.
BAD_JSON, NOT_ARRAY, BAD_COUNT = "bad_json", "not_array", "bad_count"
BAD_TYPE, MISSING_FIELD, NULL_FIELD = "bad_type", "missing_field", "null_field"

# A bare NaN token (legal for lax parsers, not for JSON) is rewritten into an
# object that no field accepts, so it surfaces as ``bad_type`` on its field
# rather than spoiling the whole payload as unparseable.
_NAN_TOKEN = r"([\[:,]\s*)NaN(?=\s*[,\]}])"
_NAN_STANDIN = '$1{"NaN":null}'


def parse_frame(body: Column) -> Column:
    """Parse UTF-8 JSON bytes or text, put into an array before its own hash.

    Spark's parser stops after the first value, so text after the body's value
    would go unnoticed. In this frame it breaks the JSON or moves the hash.
    """
    text = body.cast("string")
    framed = lambda json: F.try_parse_json(F.concat(F.lit("["), json, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    return F.coalesce(framed(text), framed(F.regexp_replace(text, _NAN_TOKEN, _NAN_STANDIN)))


def framed_value(frame: Column, body: Column) -> Column:
    """The body's variant from its frame; null when the body is not exactly one JSON value."""
    whole = F.try_variant_get(frame, "$[1]", "bigint") == F.xxhash64(body.cast("string"))
    return F.when(whole, F.variant_get(frame, "$[0]", "variant"))


def parse_body(body: Column) -> Column:
    """Parse UTF-8 JSON bytes or text into a variant; null when it is not exactly one JSON value."""
    return framed_value(parse_frame(body), body)


def json_type(v: Column) -> Column:
    """The JSON type of a variant: object, array, string, number, boolean or null."""
    t = F.schema_of_variant(v)
    return (
        F.when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def as_array(v: Column) -> Column:
    """The elements of a variant JSON array, or null when it is not an array.

    A cast rather than ``schema_of_variant``, which would walk the whole payload.
    """
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (a cast to a map succeeds only for objects)."""
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def payload_error(v: Column, items: Column, exactly_one: bool) -> Column:
    """Payload-level verdict: bad_json, not_array, bad_count, or null."""
    count_bad = (F.size(items) != 1) if exactly_one else (F.size(items) < 1)
    return F.when(v.isNull(), F.lit(BAD_JSON)).when(items.isNull(), F.lit(NOT_ARRAY)).when(count_bad, F.lit(BAD_COUNT))


def field(e: Column, name: str) -> Column:
    """The value under ``name`` of an object variant: SQL null when the key is absent."""
    return F.variant_get(e, f"$.{name}", "variant")


def _is_integral_number(v: Column) -> Column:
    d = F.try_variant_get(v, "$", "double")
    return d.isNotNull() & ~F.isnan(d) & (d == F.floor(d)) & F.try_variant_get(v, "$", "bigint").isNotNull()


def integer_ok(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (
        F.when(t == "BIGINT", F.lit(True))
        .when(t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), _is_integral_number(v))
        .when(t == "STRING", F.variant_get(v, "$", "string").rlike(INTEGER_TEXT) & F.try_variant_get(v, "$", "bigint").isNotNull())
        .otherwise(F.lit(False))
    )


def integer_value(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def float_ok(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (
        F.when((t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), F.lit(True))
        .when(t == "STRING", F.variant_get(v, "$", "string").rlike(DECIMAL_TEXT))
        .otherwise(F.lit(False))
    )


def float_value(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def string_ok(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def string_value(v: Column) -> Column:
    return F.variant_get(v, "$", "string")


def datetime_ok(v: Column) -> Column:
    return (F.schema_of_variant(v) == "STRING") & iso_instant(F.variant_get(v, "$", "string")).isNotNull()


def datetime_value(v: Column) -> Column:
    return iso_instant(F.variant_get(v, "$", "string"))


CHECKS = {"integer": integer_ok, "float": float_ok, "string": string_ok, "datetime": datetime_ok}
VALUES = {"integer": integer_value, "float": float_value, "string": string_value, "datetime": datetime_value}
SPARK_TYPES = {"integer": "bigint", "float": "double", "string": "string", "datetime": "timestamp"}


def field_error(e: Column, name: str, kind: str, nullable: bool) -> Column:
    """missing_field, null_field or bad_type for one key of an object element; null when it passes."""
    return value_error(field(e, name), kind, nullable)


def value_error(v: Column, kind: str, nullable: bool) -> Column:
    """missing_field, null_field or bad_type for one extracted value (SQL null when the key is absent)."""
    null_check = F.lit(False) if nullable else F.is_variant_null(v)
    return (
        F.when(v.isNull(), F.lit(MISSING_FIELD))
        .when(F.is_variant_null(v), F.when(null_check, F.lit(NULL_FIELD)))
        .when(~CHECKS[kind](v), F.lit(BAD_TYPE))
    )


def field_value(e: Column, name: str, kind: str) -> Column:
    v = field(e, name)
    return F.when(v.isNotNull() & ~F.is_variant_null(v), VALUES[kind](v)).cast(SPARK_TYPES[kind])


def extracted_error(x: Column, contract: list[tuple[str, str, bool]]) -> Column:
    """First failure of one element, given by :func:`extract`, as ``struct(field, kind)``; null when it passes.

    An element that is no object fails as a whole with field null; otherwise keys
    are judged in contract order.
    """
    first = F.lit(None).cast("struct<field:string,kind:string>")
    for name, kind, nullable in reversed(contract):
        err = value_error(x[name], kind, nullable)
        first = F.when(err.isNotNull(), F.struct(F.lit(name).alias("field"), err.alias("kind"))).otherwise(first)
    return F.when(~x["_obj"], F.struct(F.lit(None).cast("string").alias("field"), F.lit(BAD_TYPE).alias("kind"))).otherwise(first)


def extract(e: Column, contract: list[tuple[str, str, bool]]) -> Column:
    """One struct per element: whether it is an object, its keys, and each contract key's value."""
    keys = F.map_keys(F.try_variant_get(e, "$", "map<string,variant>"))
    return F.struct(
        F.coalesce(keys.isNotNull(), F.lit(False)).alias("_obj"), keys.alias("_keys"),
        *[field(e, name).alias(name) for name, _, _ in contract],
    )


def extracted_violations(x: Column, contract: list[tuple[str, str, bool]]) -> Column:
    """Every violation of one element, given by :func:`extract`, as ``struct(field, kind)``; unknown keys included.

    An element that is no object gives one ``('$', 'bad_type')``.
    """
    checks = []
    for name, kind, nullable in contract:
        err = value_error(x[name], kind, nullable)
        checks.append(F.when(err.isNotNull(), F.struct(F.lit(name).alias("field"), err.alias("kind"))))
    known = F.array(*[F.lit(name) for name, _, _ in contract])
    unknown = F.transform(
        F.filter(x["_keys"], lambda k: ~F.array_contains(known, k)),
        lambda k: F.struct(k.alias("field"), F.lit("unknown_key").alias("kind")),
    )
    listed = F.concat(F.filter(F.array(*checks), lambda c: c.isNotNull()), unknown)
    return F.when(~x["_obj"], F.array(F.struct(F.lit("$").alias("field"), F.lit(BAD_TYPE).alias("kind")))).otherwise(listed)


# The station contract: every key required; geohash and area must not be null.
STATION_CONTRACT = [
    ("geohash", "string", False),
    ("area", "string", False),
    ("region", "string", True),
    ("country", "string", True),
    ("olson_time_zone", "string", True),
]

# The observation contract, in key order: every key required; only datetime must not be null.
OBSERVATION_CONTRACT = [
    ("datetime", "datetime", False),
    ("humidity", "integer", True),
    ("mslp", "integer", True),
    ("pressure_tendency", "string", True),
    ("temperature", "float", True),
    ("visibility", "integer", True),
    ("weather_code", "integer", True),
    ("wind_direction", "string", True),
    ("wind_gust", "float", True),
    ("wind_speed", "float", True),
]
