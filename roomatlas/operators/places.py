"""Free rooms given to web-form applications, first come, first served.

Forms depend on each other through their listing and their sender, yet few of them need to wait.
Every round bounds the rooms that a listing can have left at each form: at most what the places given
so far leave, at least what would be left if all earlier open forms succeeded too.  Forms that both
bounds judge alike are decided, and the rest wait for the next round.  Once few are left, a single
pass in order decides them, so a long chain of waiting forms doesn't take a round for each link.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomatlas.functions.text import ci_key
from roomatlas.schemas import LISTING_COLUMNS
from roomatlas.sources.sinks import stored

ACCEPTED, REFUSED = "aceptado", "rechazado"
#: What a form asks for when it wants every room of a listing.
WHOLE = "Apartamento completo"
#: Most open forms that one task decides in order.
LAST_FORMS = 100_000
#: Forms of one listing or sender are summed in stretches of this many numbers.
_STRETCH = 1 << 16


def _earlier(forms: DataFrame, key: str, sums: dict[str, Column]) -> DataFrame:
    """``forms`` plus, for each of ``sums``, its total over the earlier forms with the same ``key``.

    Totals run within a stretch of numbers first and then from stretch to stretch, so the forms of a
    crowded listing are spread over tasks.
    """
    rows = forms.withColumn("_stretch", F.floor(F.col("seq") / _STRETCH)).withColumns({f"_{c}": e for c, e in sums.items()})
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(key, "_stretch").agg(*(F.sum(f"_{c}").alias(f"_{c}") for c in sums))
               .select(key, "_stretch", *(F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_carried_{c}") for c in sums)))
    within = Window.partitionBy(key, "_stretch").orderBy("seq", "_row").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumns({f"_{c}": F.coalesce(F.sum(f"_{c}").over(within), F.lit(0)) for c in sums})
    return inside.join(carried, [key, "_stretch"]).select(
        *forms.columns, *((F.col(f"_{c}") + F.col(f"_carried_{c}")).alias(c) for c in sums))


def _round(forms: DataFrame) -> DataFrame:
    """Open and accepted forms after one more round; refused ones are gone."""
    taken = F.when(F.col("whole"), F.col("rooms")).otherwise(1)
    seen = _earlier(forms.drop("given"), "id_apto", {"given": F.when(F.col("accepted"), taken).otherwise(0), "claimed": taken})
    seen = _earlier(seen, "sender", {"places": F.col("accepted").cast("int"), "waiting": (~F.col("accepted")).cast("int")})
    possible = (F.col("places") == 0) & (F.col("rooms") - F.col("given") >= F.col("need"))
    certain = (F.col("waiting") == 0) & (F.col("rooms") - F.col("claimed") >= F.col("need"))
    return (seen.where(F.col("accepted") | possible).withColumn("accepted", F.col("accepted") | certain)
            .select(*forms.columns))


def _in_order(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The numbers of the open forms that get a place, decided one after another."""
    housed, taken = set(), {}
    for part in parts:
        served = []
        for form in part.itertuples():
            left = form.rooms - form.given - taken.get(form.id_apto, 0)
            if form.sender not in housed and left >= form.need:
                housed.add(form.sender)
                taken[form.id_apto] = taken.get(form.id_apto, 0) + (left if form.whole else 1)
                served.append(form._asdict()["row"])
        yield pd.DataFrame({"row": pd.Series(served, dtype="int64")})


def assign_free_rooms(forms: DataFrame, listings: DataFrame, last_forms: int = LAST_FORMS) -> tuple[DataFrame, DataFrame]:
    """(every form with its decision, the listings with the rooms that are left).

    Forms are decided by ascending ``seq``.  One is accepted if its sender has no place yet and its listing
    has a free room; one that wants the whole listing needs all of its rooms free, and takes them.
    Unknown listings, missing or blank identity numbers and whole listings of unknown size are refused.
    """
    numbered = stored(forms.select("seq", "id_apto", "cedula", "interes").withColumn("_row", F.monotonically_increasing_id()), "forms")
    whole = F.coalesce(F.col("interes") == WHOLE, F.lit(False))
    free = listings.groupBy("id_apto").agg(F.max("hab_disponibles").alias("rooms"), F.max("cant_h").alias("_size"))
    usable = (numbered.withColumn("sender", ci_key(F.col("cedula"))).where(F.trim("sender") != "")
              .join(free.where("rooms > 0"), "id_apto")
              .select("_row", "seq", "id_apto", "sender", F.col("rooms").cast("bigint"), whole.alias("whole"),
                      F.when(whole, F.when(F.col("_size") > 1, F.col("_size")).when(F.col("_size").isNotNull(), 1)).otherwise(1).alias("need"),
                      F.lit(False).alias("accepted"), F.lit(0).cast("bigint").alias("given"))
              .where("need <= rooms"))
    decided = stored(usable, "open-forms")
    while (waiting := decided.where("not accepted").count()) > last_forms:
        decided = stored(_round(decided), "open-forms")
    if waiting:
        decided = _finished(decided)
    places = stored(decided.where("accepted").select("_row", "id_apto", "rooms", "whole"), "places")
    # Whoever takes a whole listing is the last to get a place there.
    filled = places.groupBy("id_apto").agg(F.count(F.lit(1)).alias("_places"), F.max("whole").alias("_full"))
    taken = F.when(F.col("whole"), F.col("rooms") - F.col("_places") + 1).otherwise(1)
    answers = places.join(filled, "id_apto").select("_row", taken.cast("int").alias("rooms"))
    assigned = numbered.join(answers, "_row", "left").select(
        "seq", "id_apto", F.when(F.col("rooms").isNull(), REFUSED).otherwise(ACCEPTED).alias("estado"),
        F.coalesce("rooms", F.lit(0)).alias("rooms"))
    left = F.when(F.col("_full"), 0).otherwise(F.col("hab_disponibles") - F.col("_places")).cast("int")
    snapshot = (listings.join(filled, "id_apto", "left")
                .withColumn("hab_disponibles", F.when(F.col("_places").isNull(), F.col("hab_disponibles")).otherwise(left))
                .select(*LISTING_COLUMNS))
    return assigned, snapshot


def _finished(forms: DataFrame) -> DataFrame:
    """The accepted forms once the few open ones are decided in order, in one task."""
    taken = F.when(F.col("accepted"), F.when(F.col("whole"), F.col("rooms")).otherwise(1)).otherwise(0)
    seen = _earlier(forms.drop("given"), "id_apto", {"given": taken})
    housed = forms.where("accepted").select("sender").distinct()
    still_open = (seen.where("not accepted").join(housed, "sender", "left_anti")
                  .select(F.col("_row").alias("row"), "seq", "id_apto", "sender", "rooms", "whole", "need", "given"))
    served = still_open.repartition(1).sortWithinPartitions("seq", "row").mapInPandas(_in_order, "row bigint")
    return forms.join(served, F.col("_row") == F.col("row"), "left").withColumn("accepted", F.col("accepted") | F.col("row").isNotNull())
