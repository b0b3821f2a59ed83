"""Judge and unpack raw service answers against their JSON contracts.

Each body is parsed once into a variant. A payload's verdict is computed inside
its own row with higher-order functions over the element array, so judging
needs no shuffle; typed rows come from a ``posexplode`` of valid payloads only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions import contract as C

ERROR_TYPE = "struct<pos:int,field:string,kind:string>"


def once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that is computed once for each row.

    Spark copies an ordinary column's expression into every filter and column
    that uses it; a generated column stands.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_items(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_v`` (the parsed body) and ``_items`` (its elements when it is an array)."""
    framed = once(df, "_frame", C.parse_frame(F.col(body)))
    return once(once(framed, "_v", C.framed_value(F.col("_frame"), F.col(body))).drop("_frame"), "_items", C.as_array(F.col("_v")))


def require(df: DataFrame, ok: Column, message: Column) -> DataFrame:
    """``df`` as it is, unless a row isn't ``ok``: then the job fails with ``message``.

    The check is a filter, which runs whatever columns are used later. Spark
    takes the partition number for unpredictable, so it moves no other filter before this one.
    """
    return df.where(F.when(ok, F.spark_partition_id() >= 0).otherwise(F.raise_error(message).cast("boolean")))


def accepted(judged: DataFrame, on_error: str = "fail") -> DataFrame:
    """The valid answers of ``judged`` (any table with an ``error``).

    With ``fail`` one failed answer ends the job; with ``set_aside`` failed answers are left out.
    """
    if on_error == "fail":
        return require(judged, F.col("error").isNull(), F.concat(F.lit("a service answer is not valid: "), "error"))
    if on_error != "set_aside":
        raise ValueError(f"on_error must be 'fail' or 'set_aside', not {on_error!r}")
    return judged.where("error IS NULL")


def _first_element_error(items: Column, contract) -> Column:
    extracted = F.transform(items, lambda e: C.extract(e, contract))
    tagged = F.transform(extracted, lambda x, i: F.struct(i.cast("int").alias("pos"), C.extracted_error(x, contract).alias("err")))
    failing = F.filter(tagged, lambda x: x["err"].isNotNull())
    flat = F.transform(failing, lambda x: F.struct(x["pos"].alias("pos"), x["err"]["field"].alias("field"), x["err"]["kind"].alias("kind")))
    return F.array_min(flat)


def judge_history(responses: DataFrame) -> DataFrame:
    """History answers with their first failure: ``error``, ``error_pos`` and ``error_field``.

    Order of judgement: bad_json, not_array, bad_count (empty array); then
    elements by position and, within one, keys in contract order.
    """
    df = with_items(responses)
    pe = C.payload_error(F.col("_v"), F.col("_items"), exactly_one=False)
    first = _first_element_error(F.col("_items"), C.OBSERVATION_CONTRACT)
    df = df.withColumn("_pe", pe)
    return (
        once(df, "_ee", F.when(F.col("_pe").isNull(), first))
        .withColumn("error", F.coalesce(F.col("_pe"), F.col("_ee.kind")))
        .withColumn("error_pos", F.col("_ee.pos"))
        .withColumn("error_field", F.col("_ee.field"))
        .drop("_pe", "_ee")
    )


def history_rows(judged: DataFrame, keep: list[str]) -> DataFrame:
    """One typed row per element of the valid payloads in ``judged``, with ``pos`` 0-based."""
    valid = judged.where(F.col("error").isNull())
    exploded = valid.select(*keep, F.posexplode("_items").alias("pos", "_e"))
    typed = [C.field_value(F.col("_e"), name, kind).alias(name) for name, kind, _ in C.OBSERVATION_CONTRACT]
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), *typed)


def parse_history(responses: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed readings from history answers; one bad element rejects its whole answer.

    With ``fail`` an answer with another status than 200 or an invalid body ends
    the job; with ``set_aside`` such answers are left out.
    """
    good = F.col("status") == 200
    if on_error == "fail":
        responses = require(responses, F.coalesce(good, F.lit(False)), F.concat(F.lit("a service answer has status "), F.coalesce(F.col("status").cast("string"), F.lit("null"))))
    else:
        responses = responses.where(good)
    judged = accepted(judge_history(responses), on_error)
    return history_rows(judged, ["response_id", "geohash", "fetched_at"])


def judge_stations(responses: DataFrame) -> DataFrame:
    """Nearest-station answers with ``error`` and, when valid, the five station fields.

    Order of judgement: bad_json, not_array, bad_count (length not 1),
    bad_type (element not an object), missing_field (any key absent),
    null_field (geohash or area null), bad_type (a value not a string).
    """
    df = with_items(responses)
    pe = C.payload_error(F.col("_v"), F.col("_items"), exactly_one=True)
    e = F.get(F.col("_items"), 0)
    errs = [C.field_error(e, name, kind, nullable) for name, kind, nullable in C.STATION_CONTRACT]

    def any_kind(kind):
        return F.exists(F.array(*errs), lambda x: x == kind)

    elem = (
        F.when(~C.is_object(e), F.lit(C.BAD_TYPE))
        .when(any_kind(C.MISSING_FIELD), F.lit(C.MISSING_FIELD))
        .when(any_kind(C.NULL_FIELD), F.lit(C.NULL_FIELD))
        .when(any_kind(C.BAD_TYPE), F.lit(C.BAD_TYPE))
    )
    out = df.withColumn("error", F.coalesce(pe, elem))
    for name, kind, _ in C.STATION_CONTRACT:
        out = out.withColumn(name, F.when(F.col("error").isNull(), C.field_value(e, name, kind)))
    return out


def expect_one(responses: DataFrame) -> DataFrame:
    """Require a JSON array of exactly one element: ``n_items``, ``item_type`` and ``error``."""
    df = with_items(responses)
    err = C.payload_error(F.col("_v"), F.col("_items"), exactly_one=True)
    return df.select(
        "*",
        F.size("_items").cast("int").alias("n_items"),
        err.alias("error"),
    ).withColumn("item_type", F.when(F.col("error").isNull(), C.json_type(F.get(F.col("_items"), 0))))


def expect_some(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Require a non-empty JSON array; one row per element, or one error row per failed payload."""
    df = with_items(responses)
    err = C.payload_error(F.col("_v"), F.col("_items"), exactly_one=False)
    df = df.withColumn("error", err).withColumn("n_items", F.size("_items").cast("int"))
    good = df.where(F.col("error").isNull()).select(*keep, F.posexplode("_items").alias("pos", "_e"), "n_items", "error")
    good = good.select(*keep, F.col("pos").cast("int").alias("pos"), "n_items", C.json_type(F.col("_e")).alias("item_type"), "error")
    bad = df.where(F.col("error").isNotNull()).select(
        *keep, F.lit(None).cast("int").alias("pos"), "n_items", F.lit(None).cast("string").alias("item_type"), "error"
    )
    return good.unionByName(bad)


def violations(responses: DataFrame, id_col: str, exactly_one: bool, contract) -> DataFrame:
    """Every contract violation of every answer: ``(id, field, kind)`` rows.

    Payload-level kinds carry field ``$``. Elements of any array body are
    checked, even when the payload fails its count; unknown keys are listed as
    ``unknown_key``.
    """
    df = with_items(responses)
    pe = C.payload_error(F.col("_v"), F.col("_items"), exactly_one=exactly_one)
    payload_level = df.where(pe.isNotNull()).select(id_col, F.lit("$").alias("field"), pe.alias("kind"))
    elements = df.where(F.col("_items").isNotNull()).select(id_col, F.explode("_items").alias("_e"))
    extracted = elements.select(id_col, C.extract(F.col("_e"), contract).alias("_x"))
    per_element = extracted.select(id_col, F.explode(C.extracted_violations(F.col("_x"), contract)).alias("_x")).select(
        id_col, F.col("_x.field").alias("field"), F.col("_x.kind").alias("kind")
    )
    return payload_level.unionByName(per_element)


def drift_counts(viol: DataFrame, id_col: str) -> DataFrame:
    return viol.groupBy("field", "kind").agg(F.count(F.lit(1)).alias("n"), F.count_distinct(id_col).alias("n_payloads"))
