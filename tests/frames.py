"""Small tables built by the tests, with the snapshot schemas."""

from __future__ import annotations

from pyspark.sql import SparkSession

from roomatlas.schemas import APP_USERS, APPLICATIONS, CAMPUSES, LISTINGS, ROOM_UPDATES, SIGNUPS


def listings(spark: SparkSession, rows: list[tuple]):
    """Rows of (id_apto, precio, cant_h, lat, lon, hab_disponibles[, id_arrendador[, link]])."""
    full = []
    for r in rows:
        id_apto, precio, cant_h, lat, lon, hab = r[:6]
        owner = r[6] if len(r) > 6 else None
        link = r[7] if len(r) > 7 else f"https://listing.test/{id_apto}"
        coord = None if lat is None and lon is None else (lat, lon)
        full.append((id_apto, link, precio, cant_h, coord, hab, owner))
    return spark.createDataFrame(full, LISTINGS)


def campuses(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, CAMPUSES)


def users(spark: SparkSession, rows: list[tuple]):
    """Rows of (cc, nombre, email, celular, rol); no passwords."""
    return spark.createDataFrame([(cc, n, e, None, c, r) for cc, n, e, c, r in rows], APP_USERS).drop("password")


def applications(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, APPLICATIONS)


def room_updates(spark: SparkSession, rows: list[tuple]):
    """Rows of (seq, id_apto, hab_disponibles)."""
    return spark.createDataFrame([(s, i, h, None) for s, i, h in rows], ROOM_UPDATES)


def signups(spark: SparkSession, rows: list[tuple]):
    """Rows of (seq, cc, nombre, email, celular, rol)."""
    return spark.createDataFrame([(s, cc, n, e, None, c, r, None) for s, cc, n, e, c, r in rows], SIGNUPS)
