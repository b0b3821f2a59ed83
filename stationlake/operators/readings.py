"""Operators over landed readings: current values, windows, runs and summaries.

Readings are skewed: one station holds about a tenth of all rows. No operator
here partitions by station alone. Grouping is on ``(geohash, datetime)`` or
``(geohash, day)``, and sequence logic (previous reading, runs, rolling means)
works per station-day with a small per-station carry computed over one row per
station-day. The hot station is thereby split into as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.schemas import MEASURES

HOUR_US = 3600 * 1_000_000


def micros(c) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def current_readings(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ``(geohash, datetime)``: the row of the latest poll.

    The latest ``fetched_at`` wins, then the largest ``fetch_id``; rows equal on
    all four are repeats of one reading, so any of them may be kept. A ``max``
    over a struct led by the ordering fields picks it in one partial and final
    aggregate, keyed on ``(geohash, datetime)`` so the hot station spreads over
    all tasks.
    """
    measures = keep if keep is not None else MEASURES
    packed = F.max(F.struct("fetched_at", "fetch_id", *measures)).alias("_latest")
    return readings.groupBy("geohash", "datetime").agg(packed).select(
        "geohash", "datetime", *[F.col(f"_latest.{c}").alias(c) for c in ["fetched_at", "fetch_id", *measures]]
    )


def in_window(df: DataFrame, start_exclusive: Column, end_inclusive: Column, ts: str = "datetime") -> DataFrame:
    return df.where((F.col(ts) > start_exclusive) & (F.col(ts) <= end_inclusive))


def with_previous(df: DataFrame, key: str, ts: str, carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for ``ts`` and every column in ``carry``, from the previous row by ``ts`` per ``key``.

    Rows must be unique on ``(key, ts)``. Work is split by ``(key, day)``: a
    ``lag`` inside each station-day, and for the first row of a day the last row
    of the station's previous non-empty day, taken from a per-station-day summary
    that is one row per station and day.
    """
    cols = [ts, *carry]
    day = F.to_date(ts)
    fine = df.withColumn("_day", day)
    w = Window.partitionBy(key, "_day").orderBy(ts)
    for c in cols:
        fine = fine.withColumn(f"prev_{c}", F.lag(c).over(w))
    fine = fine.withColumn("_first_in_day", F.row_number().over(w) == 1)

    last_of_day = fine.groupBy(key, "_day").agg(F.max(F.struct(*cols)).alias("_last"))
    wd = Window.partitionBy(key).orderBy("_day")
    carry_in = last_of_day.select(key, "_day", F.lag("_last").over(wd).alias("_carry"))

    joined = fine.join(carry_in, [key, "_day"], "left")
    for c in cols:
        joined = joined.withColumn(f"prev_{c}", F.when(F.col("_first_in_day"), F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")))
    return joined.drop("_carry", "_first_in_day", "_day")


def with_run_start(df: DataFrame, key: str, ts: str, starts: Column, name: str = "run_start") -> DataFrame:
    """Label every row with the ``ts`` of the latest row at or before it, per ``key``, where ``starts`` holds.

    A running maximum of start times inside each station-day, carried across
    days from a one-row-per-station-day summary, so no task holds a whole station.
    Rows before a station's first start get null.
    """
    fine = df.withColumn("_day", F.to_date(ts)).withColumn("_start_ts", F.when(starts, F.col(ts)))
    w = Window.partitionBy(key, "_day").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fine = fine.withColumn("_local", F.max("_start_ts").over(w))
    per_day = fine.groupBy(key, "_day").agg(F.max("_start_ts").alias("_day_last"))
    wd = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = per_day.select(key, "_day", F.max("_day_last").over(wd).alias("_carry"))
    return (
        fine.join(carry_in, [key, "_day"], "left")
        .withColumn(name, F.coalesce("_local", "_carry"))
        .drop("_day", "_start_ts", "_local", "_carry")
    )


def runs(df: DataFrame, key: str, ts: str, member: Column, step_us: int, extra_aggs: list[Column], min_rows: int) -> DataFrame:
    """Maximal runs of member rows, each exactly ``step_us`` after the previous, per ``key``.

    A non-member row or a missing step ends a run. Rows must be unique on ``(key, ts)``.
    Output: ``key``, ``run_start``, ``run_end``, ``n_hours`` and ``extra_aggs``.
    """
    marked = df.withColumn("_member", F.coalesce(member, F.lit(False)))
    with_prev = with_previous(marked, key, ts, ["_member"])
    continues = (
        F.col("prev__member")
        & F.col(f"prev_{ts}").isNotNull()
        & ((micros(ts) - micros(f"prev_{ts}")) == F.lit(step_us))
    )
    starts = F.col("_member") & ~F.coalesce(continues, F.lit(False))
    labelled = with_run_start(with_prev, key, ts, starts).where(F.col("_member"))
    return (
        labelled.groupBy(key, "run_start")
        .agg(F.max(ts).alias("run_end"), F.count(F.lit(1)).alias("n_hours"), *extra_aggs)
        .where(F.col("n_hours") >= min_rows)
    )


def asof_latest(probes: DataFrame, facts: DataFrame, key: str, probe_ts: str, fact_ts: str, fact_cols: list[str], name: str = "asof") -> DataFrame:
    """As-of join: for every probe row, the latest fact of the same ``key`` with ``fact_ts <= probe_ts``.

    Probes and facts are unioned into one time line per key and scanned in
    order; a fact at the same instant as a probe counts. The scan runs per
    ``(key, day)`` with the last fact of earlier days carried in from a
    one-row-per-key-day summary, so neither a hot key nor a key with many
    probes lands in one task, and no probe is paired with more than one fact.
    The result is every probe column plus a struct ``name`` of ``fact_ts`` and
    ``fact_cols`` (null when there is none).
    """
    fact_struct = F.struct(F.col(fact_ts).alias("ts"), *[F.col(c) for c in fact_cols])
    probe_cols = [c for c in probes.columns if c != key]
    fact_type = facts.select(fact_struct.alias("f")).schema["f"].dataType
    p = probes.select(
        F.col(key).alias("_k"), F.col(probe_ts).alias("_t"), F.lit(1).alias("_is_probe"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("_p"), F.lit(None).cast(fact_type).alias("_f"),
    )
    probe_type = p.schema["_p"].dataType
    f = facts.select(
        F.col(key).alias("_k"), F.col(fact_ts).alias("_t"), F.lit(0).alias("_is_probe"),
        F.lit(None).cast(probe_type).alias("_p"), fact_struct.alias("_f"),
    )
    u = p.unionByName(f).withColumn("_day", F.to_date("_t"))
    w = Window.partitionBy("_k", "_day").orderBy("_t", "_is_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = u.withColumn("_local", F.last("_f", ignorenulls=True).over(w)).where(F.col("_is_probe") == 1)
    per_day = u.groupBy("_k", "_day").agg(F.max("_f").alias("_day_last"))
    wd = Window.partitionBy("_k").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select("_k", "_day", F.max("_day_last").over(wd).alias("_carry"))
    out = local.join(carry, ["_k", "_day"], "left").withColumn(name, F.coalesce("_local", "_carry"))
    return out.select(F.col("_k").alias(key), *[F.col(f"_p.{c}").alias(c) for c in probe_cols], name)
