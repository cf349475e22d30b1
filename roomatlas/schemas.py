"""Declared schemas of the market's tables.

Every reader passes these to Spark so no job pays for schema inference and a changed file
fails loudly instead of silently shifting types.
"""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

LISTINGS = T.StructType([
    T.StructField("id_apto", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("precio", T.IntegerType()),
    T.StructField("cant_h", T.IntegerType()),
    T.StructField("coord", POINT),
    T.StructField("hab_disponibles", T.IntegerType()),
    T.StructField("id_arrendador", T.LongType()),
])

CAMPUSES = T.StructType([
    T.StructField("nombre", T.StringType()),
    T.StructField("coord", T.StringType()),
])

APP_USERS = T.StructType([
    T.StructField("cc", T.StringType()),
    T.StructField("nombre", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("celular", T.StringType()),
    T.StructField("rol", T.StringType()),
])

APPLICATIONS = T.StructType([
    T.StructField("id_apto", T.LongType()),
    T.StructField("cc_postulado", T.StringType()),
    T.StructField("fecha", T.StringType()),
    T.StructField("ocupacion", T.StringType()),
    T.StructField("interes", T.StringType()),
    T.StructField("estado", T.StringType()),
])

FORM_SUBMISSIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id_apto", T.LongType()),
    T.StructField("nombre", T.StringType()),
    T.StructField("cedula", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("celular", T.StringType()),
    T.StructField("ocupacion", T.StringType()),
    T.StructField("interes", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

ROOM_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id_apto", T.LongType()),
    T.StructField("hab_disponibles", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
])

SIGNUPS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("cc", T.StringType()),
    T.StructField("nombre", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("celular", T.StringType()),
    T.StructField("rol", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

REMOVALS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

RESPONSE_BODIES = T.StructType([
    T.StructField("body_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CAMPUS_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("nombre", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

TABLES = {
    "listings": LISTINGS,
    "campuses": CAMPUSES,
    "app_users": APP_USERS,
    "applications": APPLICATIONS,
    "form_submissions": FORM_SUBMISSIONS,
    "room_updates": ROOM_UPDATES,
    "signups": SIGNUPS,
    "removals": REMOVALS,
    "response_bodies": RESPONSE_BODIES,
    "campus_requests": CAMPUS_REQUESTS,
}

# Public user columns: the clear-text password never leaves a loader.
USER_COLUMNS = ["cc", "nombre", "email", "celular", "rol"]

# Flat listing columns, the point split into latitude and longitude.
FLAT_LISTING_COLUMNS = ["id_apto", "link", "precio", "cant_h", "lat", "lon", "hab_disponibles",
                        "id_arrendador"]

LISTING_COLUMNS = [f.name for f in LISTINGS.fields]
APPLICATION_COLUMNS = [f.name for f in APPLICATIONS.fields]
