"""Data-quality reviews: orphans, double submissions, re-posted ads and identity groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomatlas.functions.dates import parse_fecha
from roomatlas.functions.text import ci_key
from roomatlas.operators.components import connected_components
from roomatlas.schemas import APPLICATION_COLUMNS


def orphan_applications(applications: DataFrame, listings: DataFrame, users: DataFrame) -> DataFrame:
    """Applications naming no listing or no known applicant, with the reason.

    Known ids are distinct and short, so each partition's share of them fits in a hash table:
    applications stream past it and are never sorted, which would spill once they are many.
    """
    known_listing = listings.select(F.col("id_apto").alias("_l")).distinct().hint("shuffle_hash")
    known_user = users.select(ci_key(F.col("cc")).alias("_u")).distinct().hint("shuffle_hash")
    flagged = (applications.join(known_listing, F.col("id_apto") == F.col("_l"), "left")
               .join(known_user, ci_key(F.col("cc_postulado")) == F.col("_u"), "left"))
    no_listing, no_user = F.col("_l").isNull(), F.col("_u").isNull()
    reason = (F.when(no_listing & no_user, "both").when(no_listing, "unknown_listing")
              .when(no_user, "unknown_applicant"))
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select(*APPLICATION_COLUMNS, "reason")


def repeated_applications(applications: DataFrame) -> DataFrame:
    """Application rows that occur more than once (nulls equal), with their copy count.

    Few rows repeat, so counting within each input split first would hold nearly the whole split
    in memory and save no shuffling.  Rows are shuffled first and counted once, by partition.
    """
    return (applications.repartition(*APPLICATION_COLUMNS)
            .groupBy(*APPLICATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def applicant_activity(applications: DataFrame) -> DataFrame:
    """Per applicant: rows, distinct listings and first and last application day."""
    rows = applications.where(F.col("cc_postulado").isNotNull()).select("cc_postulado", "id_apto", "fecha")
    return (rows.withColumn("_day", parse_fecha(F.col("fecha")))
            .groupBy("cc_postulado")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_distinct("id_apto").alias("listings"),
                 F.min("_day").alias("first_day"), F.max("_day").alias("last_day")))


def repeated_link_listings(listings: DataFrame) -> DataFrame:
    """Links carried by two or more listings, with their ids in ascending order.

    Links are counted first with partial aggregation, so ids are gathered only for links
    that repeat.
    """
    repeated = (listings.groupBy("link").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select("link"))
    return (listings.join(repeated, "link", "left_semi")
            .groupBy("link").agg(F.array_sort(F.collect_list("id_apto")).alias("ids"))
            .withColumn("n", F.size("ids")))


def identity_groups(users: DataFrame) -> DataFrame:
    """Connected components of users linked by shared email or phone, labelled by their smallest cc.

    Users are linked to their contact keys, never to one another, so a key shared by many users
    costs linear work.  Users come before keys in the order of nodes, so a component's smallest
    node is a user.
    """
    email = F.lower(F.trim(F.col("email")))
    person = F.concat(F.lit("0:"), F.col("cc"))
    links = users.select(person.alias("a"), F.explode(F.array(
        F.concat(F.lit("1:"), email), F.concat(F.lit("2:"), F.col("celular")))).alias("b")).where("b is not null")
    labels = (users.select("cc").distinct()
              .join(connected_components(links), person == F.col("node"), "left")
              .select("cc", F.coalesce(F.substr("component", F.lit(3)), "cc").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("cc", "group_id", "group_size")
