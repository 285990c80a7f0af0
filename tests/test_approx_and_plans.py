"""Approximate counts stay within 5%; plans stay in the JVM and push filters down."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import views
from marketlens.plans import reports
from marketlens.plans.fact import order_fact, order_fact_from_files


def _close(approx, exact):
    if exact == 0:
        return approx == 0
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_within_five_percent(spark, data_dir, folder):
    fact = order_fact(spark, f"{data_dir}/{folder}").cache()
    daily = {r.order_date: r.orders for r in views.daily_orders(fact).collect()}
    approx = {r.order_date: r.orders_approx for r in views.approx_daily_orders(fact).collect()}
    assert daily.keys() == approx.keys()
    assert all(_close(approx[k], daily[k]) for k in daily)
    cities = {(r.customer_city, r.customer_state): (r.customers, r.sellers)
              for r in views.city_distribution(fact).collect()}
    for r in views.approx_city_distribution(fact).collect():
        exact = cities.pop((r.customer_city, r.customer_state))
        assert _close(r.customers_approx, exact[0]) and _close(r.sellers_approx, exact[1])
    assert not cities
    cats = {r.product_category_name: (r.orders, r.revenue) for r in views.category_summary(fact).collect()}
    for r in views.approx_category_orders(fact).collect():
        orders, revenue = cats.pop(r.product_category_name)
        assert _close(r.orders_approx, orders) and r.revenue == revenue
    assert not cats
    fact.unpersist()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_runs_without_python(spark, data_dir):
    plan = _plan(order_fact(spark, f"{data_dir}/sf0.01"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_is_bounded(spark, data_dir):
    ranked = reports.top_categories(spark, f"{data_dir}/sf0.01")
    ranked.collect()
    plan = _plan(ranked)
    # Each task keeps its best n rows; only those n rows are numbered.
    assert "TakeOrderedAndProject(limit=10" in plan


def _made_up_events(spark, n):
    # Made-up events: one seller ("s_hot") holds a third of all lines.
    return spark.range(n).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"),
        F.concat(F.lit("c"), (F.col("id") % 1000).cast("string")).alias("customer_id"),
        F.lit("delivered").alias("order_status"), F.lit("1").alias("order_item_id"),
        F.concat(F.lit("p"), (F.col("id") % 500).cast("string")).alias("product_id"),
        F.when(F.col("id") % 3 == 0, F.lit("s_hot"))
        .otherwise(F.concat(F.lit("s"), (F.col("id") % 300).cast("string"))).alias("seller_id"),
        F.lit(1).cast("decimal(12,2)").alias("price"), F.lit(1).cast("decimal(12,2)").alias("freight_value"),
        F.lit(None).cast("timestamp_ntz").alias("order_purchase_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("order_delivered_customer_date"),
        F.lit(None).cast("timestamp_ntz").alias("order_estimated_delivery_date"))


def test_hot_seller_join_is_split(spark):
    from marketlens.operators.enrich import SideTables, enrich_events
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        n = 30000
        sellers = spark.createDataFrame(
            [(f"s{i}", "town", "AA") for i in range(300)] + [("s_hot", "city", "BB")],
            "seller_id string, seller_city string, seller_state string")
        empty = spark.createDataFrame([], "k string")
        sides = SideTables(customers=empty.selectExpr("k AS customer_id", "k AS customer_city", "k AS customer_state"),
                           products=empty.selectExpr("k AS product_id", "k AS product_category_name"),
                           sellers=sellers,
                           reviews=empty.selectExpr("k AS order_id", "CAST(k AS INT) AS review_score"))
        fact = enrich_events(_made_up_events(spark, n), sides, ["order_id", "seller_state"])
        got = fact.collect()
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
        assert len(got) == n and sum(r.seller_state == "BB" for r in got) == n // 3
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
