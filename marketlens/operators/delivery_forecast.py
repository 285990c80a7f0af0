"""How many days an order will take, learned from past deliveries.

The forecast of an order is the median of past deliveries like it: from the
same seller state to the same customer state, or to the customer state from
anywhere, or of all deliveries, taking the first of these that has enough past
orders. A median is exceeded with even odds, and a few very late parcels do not
move it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUTE = ["customer_state", "seller_state"]
ENOUGH_ON_ROUTE = 300
ENOUGH_TO_STATE = 30


def _medians(past: DataFrame, keys: list[str], enough: int, name: str) -> DataFrame:
    # Days are few distinct numbers, so the exact median of any group takes little room.
    return (past.dropna(subset=keys).groupBy(*keys)
            .agg(F.percentile("delivery_days", F.lit(0.5)).alias(name), F.count(F.lit(1)).alias("_past"))
            .where(F.col("_past") >= enough).drop("_past"))


def predict_days(past: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_id, predicted_days) of ``orders``; both frames hold one row per order with its ROUTE.

    Without any past delivery the forecast is 0 days.
    """
    overall = past.agg(F.percentile("delivery_days", F.lit(0.5))).first()[0]
    return (orders.join(_medians(past, ROUTE, ENOUGH_ON_ROUTE, "_route"), ROUTE, "left")
            .join(_medians(past, ROUTE[:1], ENOUGH_TO_STATE, "_state"), ROUTE[:1], "left")
            .select("order_id", F.coalesce("_route", "_state", F.lit(float(overall or 0))).alias("predicted_days")))
