"""Nearest-site assignment and the listing-to-site distance matrix.

A site wins on its distance rounded to 0.01 km, ties going to the smallest name, with no
distance cap.  A handful of sites (the usual case: a city's campuses) travels to every task as
one array and every listing is compared with each, so listings are never shuffled.  With more
sites that per-row work would grow with the site count, so an exact multi-level cube grid
compares each listing with nearby sites only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomatlas.functions.geo import REPORT_RADIUS_KM, Metric, cube_cell, neighbour_cells, report_km

# Most sites compared with every listing (one array per task); beyond, the cube grid.
ARRAY_SITES_LIMIT = 256
# Most sites whose 27 neighbouring cubes are broadcast in the grid join; beyond, a shuffle.
BROADCAST_SITES_LIMIT = 20_000

# Rounded distances hide up to half a rounding step (0.005 km) of true distance.
_ROUNDING_SLACK_KM = 0.005 + 1e-6
_REPORT_SPHERE = Metric("report", REPORT_RADIUS_KM * 1000.0, False)


def nearest_site(located: DataFrame, sites: DataFrame, array_limit: int = ARRAY_SITES_LIMIT,
                 broadcast_limit: int = BROADCAST_SITES_LIMIT) -> DataFrame:
    """``located`` plus ``nearest_university`` and ``dist_nearest_uni`` (km, 2 decimals).

    ``located`` needs ``id_apto``, ``lat`` and ``lon``; ``sites`` needs ``nombre``, ``lat`` and
    ``lon``.  With no site at all both new columns are null.  The site count, checked first,
    picks the method: up to ``array_limit`` the array comparison, beyond it the cube grid,
    whose site side is broadcast up to ``broadcast_limit``.
    """
    n_sites = sites.count()
    if n_sites <= array_limit:
        return _nearest_by_array(located, sites)
    return _nearest_by_grid(located, sites, broadcast=n_sites <= broadcast_limit)


def _nearest_by_array(located: DataFrame, sites: DataFrame) -> DataFrame:
    # The site table, checked small, becomes one array value: a scalar subquery computed once
    # and shipped with every task, so the listings are never shuffled.
    catalogue = sites.agg(F.collect_list(F.struct("nombre", "lat", "lon"))).scalar()
    lat, lon = F.col("lat"), F.col("lon")
    best = F.array_min(F.transform(
        "_sites",
        lambda s: F.struct(report_km(s["lat"], s["lon"], lat, lon).alias("km"), s["nombre"].alias("nombre"))))
    return (located.withColumn("_sites", catalogue)
            .withColumn("_best", best)
            .withColumn("nearest_university", F.col("_best.nombre"))
            .withColumn("dist_nearest_uni", F.col("_best.km"))
            .drop("_sites", "_best"))


def _grid_sides_km() -> list[float]:
    """Cube sides from 2 km doubling until one cube spans the globe (every site a candidate)."""
    sides, side = [], 2.0
    while side < 2 * REPORT_RADIUS_KM:
        sides.append(side)
        side *= 2
    sides.append(2 * REPORT_RADIUS_KM + 1.0)
    return sides


def _nearest_by_grid(located: DataFrame, sites: DataFrame, broadcast: bool) -> DataFrame:
    """Exact nearest site for site tables too large to broadcast.

    Every distinct point is placed once, however many listings share it.  At each level its
    candidates are the sites in the 27 cubes around it, which
    include every site within one cube side.  A point is settled once its best rounded
    distance plus the rounding slack fits inside the side: then every site that could tie or
    win after rounding was a candidate.  Unsettled points move to the next, doubled side; the
    last cube spans the globe, so every point settles.
    """
    keys = located.select("lat", "lon").distinct()
    pending = keys
    settled = []
    sides = _grid_sides_km()
    for i, side_km in enumerate(sides):
        side_m = side_km * 1000.0
        cell = cube_cell(F.col("lat"), F.col("lon"), _REPORT_SPHERE, side_m)
        probe = pending.withColumn("_c", cell).select("lat", "lon", "_c.cx", "_c.cy", "_c.cz")
        site_cell = cube_cell(F.col("s_lat"), F.col("s_lon"), _REPORT_SPHERE, side_m)
        near = (sites.select("nombre", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
                .withColumn("_n", F.explode(neighbour_cells(site_cell)))
                .select("nombre", "s_lat", "s_lon", "_n.cx", "_n.cy", "_n.cz"))
        if broadcast:
            near = F.broadcast(near)
        best = (probe.join(near, ["cx", "cy", "cz"])
                .groupBy("lat", "lon")
                .agg(F.min(F.struct(report_km(F.col("s_lat"), F.col("s_lon"), F.col("lat"), F.col("lon")).alias("km"),
                                    F.col("nombre").alias("nombre"))).alias("_best")))
        last = i == len(sides) - 1
        done = best if last else best.where(F.col("_best.km") + _ROUNDING_SLACK_KM <= side_km)
        done = done.checkpoint()
        settled.append(done)
        if last:
            break
        pending = pending.join(done.select("lat", "lon"), ["lat", "lon"], "left_anti").checkpoint()
        if pending.isEmpty():
            break
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return (located.join(result, ["lat", "lon"], "left").select(*located.columns, "_best")
            .withColumn("nearest_university", F.col("_best.nombre"))
            .withColumn("dist_nearest_uni", F.col("_best.km"))
            .drop("_best"))


def distance_matrix(located: DataFrame, sites: DataFrame,
                    broadcast_limit: int = BROADCAST_SITES_LIMIT) -> DataFrame:
    """One row per (site, located listing): distance in km rounded to 2 decimals.

    The output is listings x sites rows by definition.  A site table within the broadcast limit
    goes to every task and the listings stream past it without a shuffle; a larger one falls
    back to Spark's partitioned cartesian product.
    """
    s = sites.select("nombre", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    if sites.count() <= broadcast_limit:
        s = F.broadcast(s)
    return (located.select("id_apto", "lat", "lon").crossJoin(s)
            .select("nombre", "id_apto",
                    report_km(F.col("s_lat"), F.col("s_lon"), F.col("lat"), F.col("lon")).alias("distance_km")))


def distance_matrix_wide(distances: DataFrame, site_names: list[str]) -> DataFrame:
    """The long distance matrix pivoted to one row per listing and one column per site.

    ``site_names`` are the pivot values, given explicitly so Spark plans the pivot as one
    aggregation without first collecting the distinct names; they are the site table's
    names, whose count the caller has checked.
    """
    return distances.groupBy("id_apto").pivot("nombre", site_names).agg(F.first("distance_km"))
