"""Hand-typed city names resolved to known places.

Two names agree when only case, accents and surrounding white space tell them
apart. Names are folded once per distinct spelling, not once per customer, and
the spellings' places are then joined back, so a city that holds a large share
of all customers costs no more than a village.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import columns as C
from marketlens.operators.joins import broadcast_if_small

CITY, STATE = "_city", "_state"


def fold_name(name: str | None) -> str | None:
    """A name without case, accents (combining marks after canonical decomposition) and outer blanks."""
    if name is None:
        return None
    letters = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return "".join(c for c in letters if not unicodedata.category(c).startswith("M")).strip()


@F.pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    """``fold_name`` of each name."""
    return names.map(fold_name, na_action="ignore")


def known_spellings(spellings: DataFrame, places: DataFrame) -> DataFrame:
    """The place of each distinct (CITY, STATE) of ``spellings``; those without one give no row.

    The state must match byte for byte. Of several places that agree with a
    name, the one spelled exactly like it wins, else the first in byte order.
    """
    known = broadcast_if_small(
        places.select(F.col("customer_city").alias("place_city"), F.col("customer_state").alias(STATE),
                      "latitude", "longitude", folded("customer_city").alias("_name")), bound=places)
    typed = spellings.where(F.col(CITY).isNotNull() & F.col(STATE).isNotNull()).distinct() \
        .withColumn("_name", folded(CITY))
    best = F.min(F.struct((F.col("place_city") != F.col(CITY)).alias("_differs"),
                          "place_city", "latitude", "longitude"))
    return (typed.join(known, ["_name", STATE]).groupBy(CITY, STATE).agg(best.alias("_best"))
            .select(CITY, STATE, "_best.place_city", "_best.latitude", "_best.longitude"))


def match_places(customers: DataFrame, sellers: DataFrame, places: DataFrame) -> DataFrame:
    """One row per customer and seller row: role, id, state and the place of its city, if known."""
    people = customers.select(F.lit("customer").alias("role"), F.col("customer_id").alias("id"),
                              F.col("customer_city").alias(CITY), F.col("customer_state").alias(STATE)) \
        .unionByName(sellers.select(F.lit("seller").alias("role"), F.col("seller_id").alias("id"),
                                    F.col("seller_city").alias(CITY), F.col("seller_state").alias(STATE)))
    known = known_spellings(people.select(CITY, STATE), places)
    return people.join(known, [CITY, STATE], "left").select(
        "role", "id", F.col(STATE).alias("state"), "place_city", "latitude", "longitude")


EARTH_RADIUS_KM = 6371.0


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    north, east = F.radians(other_latitude - latitude), F.radians(other_longitude - longitude)
    chord = F.pow(F.sin(north / 2), 2) + \
        F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * F.pow(F.sin(east / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def delivery_by_distance(history: DataFrame, matched: DataFrame, step_km: int = 100) -> DataFrame:
    """Freight, delivery time and lateness of order lines by the distance from seller to customer.

    ``matched`` comes from ``match_places``. Lines whose distance is unknown form a row of their own.
    """
    def side(role: str) -> DataFrame:
        return matched.where(F.col("role") == role).select(
            F.col("id").alias(f"{role}_id"), F.col("latitude").alias(f"{role}_lat"), F.col("longitude").alias(f"{role}_lon"))

    away = distance_km(*(F.col(c) for c in ("seller_lat", "seller_lon", "customer_lat", "customer_lon")))
    delivered = F.col("order_delivered_customer_date").isNotNull()
    late = F.when(delivered, F.coalesce(C.is_late(), F.lit(False)).cast("int"))
    lines = (history.where(F.col("order_item_id").isNotNull())
             .join(side("customer"), "customer_id", "left").join(side("seller"), "seller_id", "left"))
    return lines.groupBy((F.floor(away / step_km) * step_km).cast("int").alias("distance_km")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.try_divide(F.sum("freight_value").cast("double"), F.count("freight_value")).alias("avg_freight"),
        F.avg(C.delivery_days(purchased_on=C.order_date())).alias("avg_delivery_days"), F.avg(late).alias("late_share"))
