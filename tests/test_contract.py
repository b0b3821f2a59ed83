"""Payload verdicts on hand-built answers. All payloads here are made up for the test."""

from pyspark.sql import functions as F

from stationlake.functions.timeparse import iso_instant, offset_minutes
from stationlake.operators import payloads as P

GOOD = '{"datetime":"2026-01-01T00:00:00Z","humidity":80,"mslp":1000,"pressure_tendency":"R","temperature":1.5,"visibility":100,"weather_code":1,"wind_direction":"N","wind_gust":null,"wind_speed":2.0}'


def _history(spark, bodies):
    return spark.createDataFrame([(i, "gc0001", 200, b.encode(), None) for i, b in enumerate(bodies)], "response_id long, geohash string, status int, body binary, fetched_at timestamp")


def test_payload_level_errors(spark):
    df = _history(spark, ["{}", "[]", "[1,", "[null]", f"[{GOOD}]"])
    got = {r["response_id"]: (r["error"], r["error_pos"]) for r in P.judge_history(df).collect()}
    assert got == {0: ("not_array", None), 1: ("bad_count", None), 2: ("bad_json", None), 3: ("bad_type", 0), 4: (None, None)}


def test_field_rules(spark):
    cases = {
        "humidity_null": GOOD.replace('"humidity":80', '"humidity":null'),
        "humidity_missing": GOOD.replace('"humidity":80,', ""),
        "datetime_null": GOOD.replace('"2026-01-01T00:00:00Z"', "null"),
        "humidity_text": GOOD.replace('"humidity":80', '"humidity":"80"'),
        "humidity_integral": GOOD.replace('"humidity":80', '"humidity":80.0'),
        "humidity_fraction": GOOD.replace('"humidity":80', '"humidity":80.5'),
        "humidity_bool": GOOD.replace('"humidity":80', '"humidity":true'),
        "humidity_900": GOOD.replace('"humidity":80', '"humidity":900'),
        "temperature_nan": GOOD.replace('"temperature":1.5', '"temperature":NaN'),
        "temperature_text": GOOD.replace('"temperature":1.5', '"temperature":"1.5"'),
        "unknown_key": GOOD.replace("{", '{"dew_point":3.0,', 1),
        "datetime_year": GOOD.replace('"2026-01-01T00:00:00Z"', '"2026"'),
        "datetime_epoch": GOOD.replace('"2026-01-01T00:00:00Z"', "1767225600"),
        "direction_number": GOOD.replace('"N"', "5"),
    }
    names = list(cases)
    df = _history(spark, [f"[{cases[n]}]" for n in names])
    judged = {names[r["response_id"]]: (r["error"], r["error_field"]) for r in P.judge_history(df).collect()}
    assert judged["humidity_null"] == (None, None)
    assert judged["humidity_missing"] == ("missing_field", "humidity")
    assert judged["datetime_null"] == ("null_field", "datetime")
    assert judged["humidity_text"] == (None, None)
    assert judged["humidity_integral"] == (None, None)
    assert judged["humidity_fraction"] == ("bad_type", "humidity")
    assert judged["humidity_bool"] == ("bad_type", "humidity")
    assert judged["humidity_900"] == (None, None)
    assert judged["temperature_nan"] == ("bad_type", "temperature")
    assert judged["temperature_text"] == (None, None)
    assert judged["unknown_key"] == (None, None)
    assert judged["datetime_year"] == ("bad_type", "datetime")
    assert judged["datetime_epoch"] == ("bad_type", "datetime")
    assert judged["direction_number"] == ("bad_type", "wind_direction")
    typed = {r["response_id"]: r["humidity"] for r in P.parse_history(df, "set_aside").collect()}
    assert typed[names.index("humidity_text")] == 80 and typed[names.index("humidity_integral")] == 80


def test_one_bad_element_rejects_the_answer(spark):
    body = "[" + ",".join([GOOD] * 47 + [GOOD.replace('"mslp":1000', '"mslp":"x"')]) + "]"
    df = _history(spark, [body])
    row = P.judge_history(df).first()
    assert (row["error"], row["error_pos"], row["error_field"]) == ("bad_type", 47, "mslp")
    assert P.parse_history(df, "set_aside").count() == 0


def test_station_answers(spark):
    ok = '{"geohash":"004211","area":"Devon","region":"sw","country":"England","olson_time_zone":null}'
    bodies = [f"[{ok}]", "[]", f"[{ok},{ok}]", ok, f"[{ok.replace('region', 'zone')}]", f"[{ok.replace(chr(34) + 'Devon' + chr(34), '5')}]"]
    df = spark.createDataFrame([(i, b.encode()) for i, b in enumerate(bodies)], "request_id long, body binary")
    got = {r["request_id"]: (r["error"], r["geohash"]) for r in P.judge_stations(df).collect()}
    assert got == {0: (None, "004211"), 1: ("bad_count", None), 2: ("bad_count", None), 3: ("not_array", None), 4: ("missing_field", None), 5: ("bad_type", None)}


def test_iso_times(spark):
    df = spark.createDataFrame([("2026-06-06T19:00:00+01:00",), ("2026-01-01T00:00:00.123456",), ("2026",), ("2026-02-30T00:00:00Z",)], "t string")
    rows = df.select(iso_instant(F.col("t")).alias("u"), offset_minutes(F.col("t")).alias("o")).collect()
    assert str(rows[0]["u"]) == "2026-06-06 18:00:00" and rows[0]["o"] == 60
    assert str(rows[1]["u"]) == "2026-01-01 00:00:00.123456" and rows[1]["o"] is None
    assert rows[2]["u"] is None and rows[3]["u"] is None
