"""Spatial grid on the unit sphere for exact nearest-station and radius joins.

Points are mapped to unit vectors and bucketed into cubic cells of edge ``h``
in 3-D space. Chord length grows monotonically with great-circle distance, so:

* two points within great-circle distance ``d`` lie in the same or adjacent
  cells when ``h >= chord(d)`` (radius joins are exact with a 3x3x3 block);
* any point outside a point's 3x3x3 block is at least the distance from the
  point to the block's nearest face away, which gives a lower bound on the
  distance of every station the block did not see (nearest joins are exact
  when the found distance beats that bound).

Cells in 3-D need no special case at the poles or across the 180° meridian.
Stations are replicated into the 27 cells around their own, a
catalogue-sized table; points are equi-joined to it on their own cell, so each
point meets only nearby stations and no all-pairs product is formed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.geo import EARTH_RADIUS_KM
from stationlake.operators import nearest as nn
from stationlake.session import settle

# The largest cell edge, as great-circle kilometres, and how many stations a cell should hold; denser catalogues get smaller cells.
WIDEST_KM = 240.0
PER_CELL = 3.0

_OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def chord(km: float) -> float:
    """Straight-line distance through a unit sphere between points ``km`` apart on the surface."""
    return 2.0 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2.0)


def _xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def with_cell(df: DataFrame, h: float, lat: str = "lat", lon: str = "lon", prefix: str = "_") -> DataFrame:
    """Add unit-vector coordinates and the integer cell of every row."""
    x, y, z = _xyz(F.col(lat), F.col(lon))
    out = df.withColumn(f"{prefix}x", x).withColumn(f"{prefix}y", y).withColumn(f"{prefix}z", z)
    for axis in "xyz":
        out = out.withColumn(f"{prefix}c{axis}", F.floor(F.col(f"{prefix}{axis}") / F.lit(h)))
    return out


def replicate_to_block(df: DataFrame, prefix: str = "_") -> DataFrame:
    """Copy every row into the 27 cells of the block around its own cell."""
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in _OFFSETS])
    return (
        df.withColumn("_off", F.explode(offsets))
        .withColumn(f"{prefix}cx", F.col(f"{prefix}cx") + F.col("_off.a"))
        .withColumn(f"{prefix}cy", F.col(f"{prefix}cy") + F.col("_off.b"))
        .withColumn(f"{prefix}cz", F.col(f"{prefix}cz") + F.col("_off.c"))
        .drop("_off")
    )


def block_bound_centi(h: float, prefix: str = "_") -> Column:
    """Lower bound, in rounded hundredths of a km, on the distance to anything outside the point's block.

    The distance to the nearest block face is a chord bound; it is turned into
    great-circle km, shrunk by a micrometre for floating error, and rounded the
    way every distance is rounded, so a station outside the block can at best
    tie with this value.
    """
    faces = []
    for axis in "xyz":
        v, c = F.col(f"{prefix}{axis}"), F.col(f"{prefix}c{axis}")
        faces.append(F.least(v - (c - 1) * F.lit(h), (c + 2) * F.lit(h) - v))
    e = F.least(*faces)
    km = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(e / 2, F.lit(1.0)))
    return F.floor((km - F.lit(1e-6)) * 100 + 0.5)


def _cell_edge(catalogue: DataFrame, by: list[str]) -> float:
    """A cell edge, as great-circle kilometres, at which the cells of most stations hold about ``PER_CELL`` of them."""
    cells = with_cell(catalogue, chord(WIDEST_KM), "_s_lat", "_s_lon").groupBy(*by, "_cx", "_cy", "_cz").count()
    crowd = cells.agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] or 0.0
    return WIDEST_KM * min(1.0, math.sqrt(PER_CELL / max(crowd, 1.0)))


def _nearest_in(stations: Column, k: int) -> Column:
    """The ``k`` smallest packed keys of a point and an array of prepared stations, in order."""
    packed = F.transform(stations, lambda s: nn.pair_centi_km(F.col("_p_phi"), F.col("_p_lam"), F.col("_p_cos"), s) * F.lit(1 << 32) + s["_s_id"])
    return F.slice(F.sort_array(packed), 1, k)


def _in_block(points: DataFrame, catalogue: DataFrame, k: int, lat: str, lon: str, h: float, by: list[str]) -> DataFrame:
    """Points with ``_near``, the ``k`` nearest stations of their 3x3x3 block, and the block's ``_bound``.

    A cell's row lists all stations of its block, so each point stays one row and no pair is moved.
    """
    cell = ["_pcx", "_pcy", "_pcz"]
    blocks = replicate_to_block(with_cell(catalogue, h, "_s_lat", "_s_lon", "_p"), "_p").groupBy(*by, *cell)
    blocks = blocks.agg(F.collect_list(F.struct("_s_id", "_s_phi", "_s_lam", "_s_cos")).alias("_stations"))
    met = with_cell(points, h, lat, lon, "_p").select(*points.columns, *cell).join(blocks, [*by, *cell], "left")
    x, y, z = _xyz(F.col(lat), F.col(lon))
    met = nn.prepare_points(met, lat, lon).withColumns({"_px": x, "_py": y, "_pz": z})
    return met.select(*points.columns, F.coalesce(_nearest_in(F.col("_stations"), k), F.array().cast("array<long>")).alias("_near"), block_bound_centi(h, "_p").alias("_bound"))


def _box_km(side: float, farthest: bool) -> Column:
    """Least or greatest distance from a point to anything in the cell ``_cx, _cy, _cz`` of edge ``side``."""
    square = F.lit(0.0)
    for axis in "xyz":
        low = F.col(f"_c{axis}") * F.lit(side) - F.col(f"_p{axis}")
        high = low + F.lit(side)
        square = square + F.pow(F.greatest(-low, high) if farthest else F.greatest(low, -high, F.lit(0.0)), F.lit(2.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(square) / 2, F.lit(1.0)))


def _by_descent(points: DataFrame, catalogue: DataFrame, keys: list[str], k: int, lat: str, lon: str, h: float, by: list[str]) -> DataFrame:
    """The ``k`` nearest stations of points that may be far from all: ``keys``, ``_near``.

    Cells of edge ``h`` are nested in ever larger ones. From the largest down, a
    point keeps only cells that may hold one of its ``k`` nearest: those no farther
    than the farthest corner of the closest cells with ``k`` stations. So it meets a few
    cells at each depth and in the end a few stations, however large the catalogue.
    """
    cell = ["_cx", "_cy", "_cz"]
    placed = with_cell(catalogue, h, "_s_lat", "_s_lon")
    x, y, z = _xyz(F.col(lat), F.col(lon))
    open_cells = points.withColumns({"_px": x, "_py": y, "_pz": z})
    counts = placed.groupBy(*by, *cell).agg(F.count(F.lit(1)).alias("_n"))
    depth = math.ceil(math.log(1 / h, 4))
    for up in range(depth, -1, -1):
        cells = counts.groupBy(*by, *[F.shiftright(c, 2 * up).alias(c) for c in cell]).agg(F.sum("_n").alias("_n"))
        if up == depth:  # at most a few cells around the Earth's centre
            open_cells = open_cells.join(F.broadcast(cells), by) if by else open_cells.crossJoin(F.broadcast(cells))
        else:
            inner = cells.select(*by, *[F.shiftright(c, 2).alias(f"_up{c}") for c in cell], *cell, "_n")
            outer = open_cells.select(*points.columns, "_px", "_py", "_pz", *[F.col(c).alias(f"_up{c}") for c in cell])
            open_cells = outer.join(inner, [*by, *[f"_up{c}" for c in cell]])
        side = h * 4**up
        point = Window.partitionBy(*keys)
        reach = open_cells.withColumn("_far", _box_km(side, farthest=True)).withColumn("_sum", F.sum("_n").over(point.orderBy("_far")))
        reach = reach.withColumn("_reach", F.min(F.when(F.col("_sum") >= k, F.col("_far"))).over(point))
        # 20 m more, as distances are compared after rounding to 10 m.
        open_cells = reach.where(F.col("_reach").isNull() | (_box_km(side, farthest=False) <= F.col("_reach") + 0.02))
    lists = placed.groupBy(*by, *cell).agg(F.collect_list(F.struct("_s_id", "_s_phi", "_s_lam", "_s_cos")).alias("_stations"))
    near = nn.prepare_points(open_cells, lat, lon).join(lists, [*by, *cell]).select(*keys, _nearest_in(F.col("_stations"), k).alias("_near"))
    return near.groupBy(*keys).agg(F.slice(F.sort_array(F.flatten(F.collect_list("_near"))), 1, k).alias("_near"))


def nearest_k_grid(
    points: DataFrame,
    stations: DataFrame,
    keys: list[str],
    k: int = 1,
    lat: str = "lat",
    lon: str = "lon",
    approximate: bool = False,
    by: list[str] | None = None,
) -> DataFrame:
    """The ``k`` nearest stations of every valid point, exactly, ranked by rounded distance then id; ``keys`` don't repeat.

    Cells are as large as the density of the catalogue asks for. A point is settled
    when it found at least ``k`` stations in its block and the ``k``-th of them is strictly
    nearer than the block bound allows any unseen station to be. All others, far
    from most stations, search the cells from the largest down.

    With ``by`` (columns of both tables, among ``keys``) a point meets only stations
    with equal values there; a point without any gets no row.

    ``approximate`` (``k`` = 1 only) also settles a point whose best candidate
    is at most 200 km away and exceeds the block bound by no more than the
    larger of 0.1 km and 1% of the bound: no unseen station can then be nearer
    by more than that margin.
    """
    nn.check_catalogue(stations)
    by = by or []
    catalogue = nn.prepare_catalogue(stations, by)
    h = chord(_cell_edge(catalogue, by))
    # Stored, as settled and other points would each compute all distances again.
    found = settle(_in_block(points.select(*dict.fromkeys([*keys, lat, lon])), catalogue, k, lat, lon, h, by), "nearest")
    kth = F.shiftright(F.get("_near", F.lit(k - 1)), 32)
    ok = kth < F.col("_bound")
    if approximate:
        slack = F.greatest(F.lit(10), F.floor(F.col("_bound") / 100)) - 1
        ok = ok | ((kth <= 20_000) & ((kth - F.col("_bound")) <= slack))
    found = found.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    rest = found.where(~F.col("_ok")).drop("_near", "_bound", "_ok")
    near = found.where("_ok").select(*keys, "_near").unionByName(_by_descent(rest, catalogue, keys, k, lat, lon, h, by))
    ranked = near.select(*keys, F.posexplode("_near").alias("rank", "_packed"))
    return nn._unpack(ranked.withColumn("rank", (F.col("rank") + 1).cast("int")))


def pairs_within(stations: DataFrame, radius_km: float) -> DataFrame:
    """Unordered pairs of catalogue rows at rounded distance at most ``radius_km`` (``station_id_a < station_id_b``).

    Cells are sized so that any two points that can round to ``radius_km`` or
    less fall in adjacent cells, which makes the cell equi-join exact.
    """
    h = chord(radius_km + 0.01)
    base = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")).select(
        "station_id", "lat", "lon"
    )
    a = with_cell(base, h, prefix="_a").select(
        F.col("station_id").alias("station_id_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), "_acx", "_acy", "_acz"
    )
    b = replicate_to_block(with_cell(base, h, prefix="_b"), "_b").select(
        F.col("station_id").alias("station_id_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"),
        F.col("_bcx").alias("_acx"), F.col("_bcy").alias("_acy"), F.col("_bcz").alias("_acz"),
    )
    from stationlake.functions.geo import distance_km

    joined = a.join(b, ["_acx", "_acy", "_acz"]).where(F.col("station_id_a") < F.col("station_id_b"))
    return joined.select(
        "station_id_a", "station_id_b", distance_km("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_km")
    ).where(F.col("distance_km") <= F.lit(float(radius_km)))
