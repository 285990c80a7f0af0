"""Customers over time: who comes back, and who is worth most.

A person is a ``customer_unique_id`` with all its customer ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import columns as C
from marketlens.operators.ranks import rank_score

PERSON = "customer_unique_id"


def months_between(first: Column, last: Column) -> Column:
    """Calendar months from one month to another."""
    return (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)


def cohort_retention(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """For each month of first purchase, the share of people who buy again in each later month.

    ``purchases`` holds customer_id and order_purchase_timestamp. Those without
    either, or of unknown customers, are left out. Purchases are reduced to one
    row per customer and month first, so a person never has more rows than
    there are months, and repeated rows change nothing.
    """
    active = purchases.select("customer_id", C.month_start(C.order_date()).alias("_month")).dropna().distinct()
    people = (active.join(customers.select("customer_id", PERSON), "customer_id")
              .select(PERSON, "_month").distinct())
    first = F.min("_month").over(Window.partitionBy(PERSON))
    counts = (people.withColumn("cohort_month", first)
              .groupBy("cohort_month", months_between(F.col("cohort_month"), F.col("_month")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "customers", size.alias("cohort_size"),
                         (F.col("customers") / size).cast("double").alias("retention"))


def purchase_totals(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's latest order date, number of orders and revenue over the order history.

    Rows of unknown customers are left out; every order status counts.
    """
    return (history.select("customer_id", "order_id", C.order_date().alias("order_date"), C.total_price().alias("paid"))
            .join(customers.select("customer_id", PERSON), "customer_id").groupBy(PERSON)
            .agg(F.max("order_date").alias("last_order"), F.count_distinct("order_id").alias("orders"),
                 F.sum("paid").alias("revenue")))


def value_segments(people: DataFrame) -> DataFrame:
    """``purchase_totals`` with scores from 1 to 5 for recency, frequency and revenue.

    ``people`` is read several times, so it should be stored.
    """
    total = people.count()
    rated = {"recency_score": "last_order", "frequency_score": "orders", "revenue_score": "revenue"}
    return people.select("*", *[rank_score(people, column, total).alias(name) for name, column in rated.items()])
