"""Radius joins: every (centre, listing) pair within a distance, and the searches built on it.

Spark has no spatial join, so the pairs come from an equi-join on cube cells: each listing
falls in one cube whose side is the search radius, each centre is copied to its 27
neighbouring cubes, and only pairs sharing a cube get the exact distance test.  The work grows
with listings plus candidate pairs, not listings x centres.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomatlas.functions.geo import GEOGRAPHIC, Metric, cube_cell, metric_named, neighbour_cells, search_m
from roomatlas.operators.listings import is_located, vacant_located

# The map search: listings within 2 km of the centre, at most 100 of them.
SEARCH_RADIUS_M = 2000.0
SEARCH_LIMIT = 100

# Largest centre table broadcast to the listing scan (each centre becomes 27 cube rows).
BROADCAST_CENTRES_LIMIT = 20_000

# Cubes are a little larger than the radius so float error at a cube face cannot drop a pair.
_CELL_MARGIN_M = 1.0


def candidate_pairs(points: DataFrame, centres: DataFrame, reach_m: float,
                    metric: str | Metric = GEOGRAPHIC,
                    broadcast_limit: int = BROADCAST_CENTRES_LIMIT) -> DataFrame:
    """Pairs of point and centre whose distance may be within ``reach_m``, with ``distance_m``.

    ``points`` has ``lat`` and ``lon``; ``centres`` has ``nombre``, ``lat`` and ``lon``.  Every
    pair within ``reach_m`` is returned (pairs a little farther may be too); callers apply the
    exact test they need.  A centre table within ``broadcast_limit`` is broadcast, so the
    points are not shuffled; a larger one is joined by shuffle on the cube key, where adaptive
    execution splits a crowded cube across tasks.
    """
    m = metric_named(metric)
    side = reach_m + _CELL_MARGIN_M
    pts = (points.withColumn("_c", cube_cell(F.col("lat"), F.col("lon"), m, side))
           .withColumn("cx", F.col("_c.cx")).withColumn("cy", F.col("_c.cy")).withColumn("cz", F.col("_c.cz"))
           .drop("_c"))
    near = (centres.select("nombre", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
            .withColumn("_n", F.explode(neighbour_cells(cube_cell(F.col("c_lat"), F.col("c_lon"), m, side))))
            .select("nombre", "c_lat", "c_lon", "_n.cx", "_n.cy", "_n.cz"))
    if centres.count() <= broadcast_limit:
        near = F.broadcast(near)
    return (pts.join(near, ["cx", "cy", "cz"])
            .drop("cx", "cy", "cz")
            .withColumn("distance_m", search_m(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon"), m)))


def within_radius(located: DataFrame, centres: DataFrame, metres: float = SEARCH_RADIUS_M,
                  metric: str | Metric = GEOGRAPHIC) -> DataFrame:
    """(nombre, id_apto, distance_m) for vacant listings whose unrounded distance <= metres."""
    pairs = candidate_pairs(vacant_located(located).select("id_apto", "lat", "lon"), centres, metres, metric)
    return pairs.where(F.col("distance_m") <= metres).select("nombre", "id_apto", "distance_m")


def radius_counts(located: DataFrame, centres: DataFrame, metres: float = SEARCH_RADIUS_M,
                  metric: str | Metric = GEOGRAPHIC) -> DataFrame:
    """Per centre, vacant listings whose distance rounded to whole metres is <= metres.

    The rounding admits listings up to half a metre beyond the radius, so the cube reach is
    widened by that half metre.  Centres with no listing report 0.
    """
    pairs = candidate_pairs(vacant_located(located).select("id_apto", "lat", "lon"), centres,
                            metres + 0.5, metric)
    counts = (pairs.where(F.round(F.col("distance_m"), 0) <= metres)
              .groupBy("nombre").agg(F.count(F.lit(1)).alias("aptos_cerca")))
    names = centres.select("nombre").distinct()
    return (names.join(counts, "nombre", "left")
            .select("nombre", F.coalesce(F.col("aptos_cerca"), F.lit(0).cast("bigint")).alias("aptos_cerca")))


_SEARCH_COLUMNS = ["id_apto", "precio", "cant_h", "hab_disponibles", "distance_km", "link", "lat", "lon"]


def nearby_listings_by_site(located: DataFrame, centres: DataFrame, metres: float = SEARCH_RADIUS_M,
                            k: int = SEARCH_LIMIT, metric: str | Metric = GEOGRAPHIC) -> DataFrame:
    """For every centre, the k nearest vacant listings within ``metres`` (unrounded test).

    Ranked by distance in km rounded to 2 decimals, then id.  The ranking filter plans as a
    per-partition group limit before the shuffle, so a crowded centre sends at most k rows
    per map task.
    """
    pairs = candidate_pairs(vacant_located(located), centres, metres, metric)
    w = Window.partitionBy("nombre").orderBy("distance_km", "id_apto")
    return (pairs.where(F.col("distance_m") <= metres)
            .withColumn("distance_km", F.round(F.col("distance_m") / 1000.0, 2))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("nombre", "rank", *_SEARCH_COLUMNS))


def _bounding_box(lat0: float, lon0: float, metres: float, sphere_m: float) -> tuple:
    """Latitude and longitude bounds that contain every point within ``metres``."""
    delta = metres / sphere_m
    dlat = math.degrees(delta) * (1 + 1e-9) + 1e-9
    if abs(lat0) + dlat >= 90.0:
        return (lat0 - dlat, lat0 + dlat, None, None)
    ratio = min(1.0, math.sin(delta) / math.cos(math.radians(lat0)))
    dlon = math.degrees(math.asin(ratio)) * (1 + 1e-9) + 1e-9
    if lon0 - dlon < -180.0 or lon0 + dlon > 180.0:
        return (lat0 - dlat, lat0 + dlat, None, None)
    return (lat0 - dlat, lat0 + dlat, lon0 - dlon, lon0 + dlon)


def nearby_listings(listings: DataFrame, lat: float, lon: float, metres: float = SEARCH_RADIUS_M,
                    k: int = SEARCH_LIMIT, metric: str | Metric = GEOGRAPHIC) -> DataFrame:
    """The map search around one point: up to k vacant located listings within ``metres``.

    ``listings`` is the raw listing table.  A bounding box on the point's struct fields reaches
    the Parquet scan, so row groups far from the centre are skipped; sort plus limit plans as
    a distributed top-k.
    """
    m = metric_named(metric)
    # The metric's latitude and longitude, as stored columns.
    m_lat, m_lon = m.axes(F.col("coord.x"), F.col("coord.y"))
    lat_lo, lat_hi, lon_lo, lon_hi = _bounding_box(lat, lon, metres, m.sphere_m) if not m.swap_axes \
        else _bounding_box(lon, lat, metres, m.sphere_m)
    box = m_lat.between(lat_lo, lat_hi)
    if lon_lo is not None:
        box = box & m_lon.between(lon_lo, lon_hi)
    cand = (listings.where(is_located()
                           & (F.col("hab_disponibles") > 0) & box)
            .select("id_apto", "precio", "cant_h", "hab_disponibles", "link",
                    F.col("coord.x").alias("lat"), F.col("coord.y").alias("lon")))
    dist = search_m(F.col("lat"), F.col("lon"), F.lit(lat), F.lit(lon), m)
    top = (cand.withColumn("distance_m", dist)
           .where(F.col("distance_m") <= metres)
           .withColumn("distance_km", F.round(F.col("distance_m") / 1000.0, 2))
           .orderBy("distance_km", "id_apto")
           .limit(k))
    # At most k rows remain, so numbering them in one task is bounded by k.
    return (top.withColumn("rank", F.row_number().over(Window.orderBy("distance_km", "id_apto")))
            .select("rank", *_SEARCH_COLUMNS))


def shared_catchment(pairs: DataFrame) -> DataFrame:
    """Listings paired with two or more centres: sorted distinct names and their number."""
    return (pairs.groupBy("id_apto")
            .agg(F.array_sort(F.collect_set("nombre")).alias("sites"))
            .withColumn("n_sites", F.size("sites"))
            .where(F.col("n_sites") >= 2))


def rent_by_distance_ring(located: DataFrame, centres: DataFrame, ring_m: float = 500.0,
                          reach_m: float = 3000.0) -> DataFrame:
    """Per centre and distance ring: located listings, mean rent and mean rent per room.

    Ring r holds listings whose unrounded distance d satisfies r * ring_m <= d < (r + 1) * ring_m,
    for d < reach_m; ``ring_start_m`` is r * ring_m.  Rent per room counts listings with a
    price and rooms > 0.  Shows how rent falls off with distance from each campus.
    """
    pairs = candidate_pairs(located.select("id_apto", "precio", "cant_h", "lat", "lon"), centres, reach_m,
                            GEOGRAPHIC)
    per_room = F.when(F.col("precio").isNotNull() & (F.col("cant_h") > 0), F.col("precio") / F.col("cant_h"))
    return (pairs.where(F.col("distance_m") < reach_m)
            .withColumn("ring_start_m", (F.floor(F.col("distance_m") / ring_m) * ring_m).cast("int"))
            .groupBy("nombre", "ring_start_m")
            .agg(F.count(F.lit(1)).alias("num_aptos"), F.avg("precio").alias("avg_precio"),
                 F.avg(per_room).alias("avg_precio_por_habitacion")))
