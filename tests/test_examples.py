"""Examples for the forecast: each reading with the same station's temperatures some hours around it."""

import datetime as dt
import random

from stationlake.plans.analytics import hourly_examples


def test_neighbouring_hours_equal_a_lookup_and_readings_move_once(spark):
    rng, start, hour = random.Random(4), dt.datetime(2025, 12, 28, tzinfo=dt.timezone.utc), dt.timedelta(hours=1)
    rows = []
    for key in ("a", "b"):
        for h in range(24 * 20):
            for poll in range(rng.choice([0, 1, 1, 1, 2])):
                taken = start + h * hour + dt.timedelta(minutes=rng.choice([0, 0, 0, 17]))
                rows.append((key, taken, taken + (poll + 1) * hour, poll, rng.choice([None, 1.5, 2.5, 3.5, 4.5]), 70))
    readings = spark.createDataFrame(rows, "geohash string, datetime timestamp, fetched_at timestamp, fetch_id long, temperature double, humidity long")
    current = {(k, t): v for k, t, _, _, v, _ in sorted(rows, key=lambda r: r[:4])}
    want = sorted(
        (k, t, v, current[k, t + hour], *[current.get((k, t - h * hour)) or 0.0 for h in (1, 24)])
        for (k, t), v in current.items() if v is not None and current.get((k, t + hour)) is not None
    )
    found = hourly_examples(readings, ["humidity"], [1, 24])
    got = sorted((r.geohash, r.datetime.astimezone(dt.timezone.utc), r.temperature, r.actual, r.temperature_m1 or 0.0, r.temperature_m24 or 0.0) for r in found.collect())
    assert got == want
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
