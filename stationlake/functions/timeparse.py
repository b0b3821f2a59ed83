"""ISO-8601 instants from text, as Column expressions.

Accepted: ``YYYY-MM-DDTHH:MM``, optional seconds, optional fraction of up to six
digits, then ``Z``, an offset ``+hh:mm``/``-hh:mm``, or nothing (read as UTC).
The shape is checked before any cast: Spark's own casts accept a bare ``2026``.
Instants are never moved to the hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _part(text: Column, i: int) -> Column:
    return F.regexp_extract(text, ISO_DATETIME, i)


def offset_minutes(text: Column) -> Column:
    """Signed offset in minutes: 0 for ``Z``, null when naive or not a valid instant."""
    zone = _part(text, 10)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    minutes = F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")
    value = F.when(zone == "Z", F.lit(0)).when(zone != "", sign * minutes)
    return F.when(iso_instant(text).isNotNull(), value).cast("int")


def iso_instant(text: Column) -> Column:
    """The UTC instant of ISO text; null when the text is not a valid date-time."""
    shaped = text.rlike(ISO_DATETIME)
    fraction = F.rpad(_part(text, 9), 6, "0")
    seconds = F.when(_part(text, 7) == "", F.lit("0")).otherwise(_part(text, 7))
    secs = (seconds.cast("int") + fraction.cast("int") / F.lit(1_000_000)).cast("decimal(8,6)")
    local = F.try_make_timestamp(
        _part(text, 1).cast("int"), _part(text, 2).cast("int"), _part(text, 3).cast("int"),
        _part(text, 4).cast("int"), _part(text, 5).cast("int"), secs, F.lit("UTC"),
    )
    zone = _part(text, 10)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    off_ok = (zone == "") | (zone == "Z") | ((F.substring(zone, 2, 2).cast("int") <= 23) & (F.substring(zone, 5, 2).cast("int") <= 59))
    off_min = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")))
    utc = F.timestamp_micros(F.unix_micros(local) - off_min.cast("long") * F.lit(60_000_000))
    return F.when(shaped & off_ok & local.isNotNull(), utc)
