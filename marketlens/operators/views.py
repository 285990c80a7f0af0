"""Dashboard views and sales reports over the order fact.

Every view is a ``DataFrame -> DataFrame`` function over fact rows and works
on any fact: the whole table, a filtered selection, or a sink that is still
growing. All counts of orders, customers and sellers are exact distinct
counts of non-NULL ids; sums and means weigh every fact row once, so they
include the review fan-out of the fact's grain.

Scale notes. Distinct counts run as Spark's two-phase distinct aggregation:
rows are first deduplicated on (group, id), which spreads a hot group over
many tasks, and only small partial counts reach the group's final task. Sums
and means are pre-aggregated on the map side. Top-k views use a bounded
take-ordered (each task keeps n rows), and windows only ever run over
already-aggregated results whose size is bounded by the number of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import columns as C

CATEGORY = "product_category_name"


def _orders() -> Column:
    return F.count_distinct("order_id").alias("orders")


def _revenue() -> Column:
    # decimal(13,2) summed -> decimal(23,2): exact to the cent.
    return F.sum("total_price").alias("revenue")


def _order_lines() -> Column:
    return F.count("order_id").alias("order_lines")


def top_k(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``, numbered 1..n as ``rank``.

    The limit is applied before the numbering, so the window that numbers
    the rows sees at most ``n`` rows.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# ---- delivery time -------------------------------------------------------

def with_delivery_days(fact: DataFrame) -> DataFrame:
    return fact.withColumn("delivery_days", C.delivery_days())


def avg_delivery_time(fact: DataFrame) -> DataFrame:
    """Mean delivery time in days over fact rows (undelivered rows ignored)."""
    return with_delivery_days(fact).agg(
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"))


def avg_delivery_time_by_state(fact: DataFrame) -> DataFrame:
    return (with_delivery_days(fact).groupBy("customer_state")
            .agg(F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
                 F.count("delivery_days").alias("delivered_rows")))


def delivery_time_by_category(fact: DataFrame) -> DataFrame:
    return (with_delivery_days(fact).groupBy(CATEGORY)
            .agg(F.avg("delivery_days").cast("double").alias("avg_delivery_days")))


def review_score_by_delivery_days(fact: DataFrame) -> DataFrame:
    return (with_delivery_days(fact).groupBy("delivery_days")
            .agg(F.avg("review_score").cast("double").alias("avg_review_score"), _orders()))


def late_delivery_share_by_state(fact: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived after the estimated date, per state."""
    delivered = F.col("order_delivered_customer_date").isNotNull()
    agg = fact.groupBy("customer_state").agg(
        F.count_distinct(F.when(delivered, F.col("order_id"))).alias("delivered_orders"),
        F.count_distinct(F.when(C.is_late(), F.col("order_id"))).alias("late_orders"))
    return agg.withColumn(
        "late_share",
        F.when(F.col("delivered_orders") > 0,
               F.col("late_orders") / F.col("delivered_orders")).cast("double"))


# ---- orders over time ----------------------------------------------------

def daily_orders(fact: DataFrame) -> DataFrame:
    """Distinct orders per purchase day; days without orders have no row."""
    return fact.groupBy("order_date").agg(_orders())


def daily_orders_by_state(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_state", "order_date").agg(_orders())


def orders_by_hour(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_hour").agg(_orders(), _order_lines())


def day_part_orders(fact: DataFrame) -> DataFrame:
    """Distinct orders per part of the day of purchase."""
    return fact.groupBy(C.day_part("order_hour").alias("day_part")).agg(_orders())


def monthly_category_revenue(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(C.month_start("order_date").alias("month"), CATEGORY)
            .agg(_orders(), _revenue()))


def orders_by_status(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_status").agg(_orders(), _revenue())


# ---- places --------------------------------------------------------------

def city_distribution(fact: DataFrame) -> DataFrame:
    """Distinct customers and sellers per customer city and state.

    Sellers are those who sold into the city, not those based in it.
    """
    return fact.groupBy("customer_city", "customer_state").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("seller_id").alias("sellers"))


def city_locations(fact: DataFrame, places: DataFrame) -> DataFrame:
    """City distribution with coordinates; places without both coordinates drop.

    The join runs on the aggregated city rows (one per place), never on
    fact rows, so its size is bounded by the number of places.
    """
    coords = (places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select("customer_city", "customer_state", "latitude", "longitude"))
    return city_distribution(fact).join(coords, ["customer_city", "customer_state"], "inner")


def customers_per_state(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_state").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("seller_id").alias("sellers"))


def seller_state_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("seller_state").agg(
        F.count_distinct("seller_id").alias("sellers"), _orders(), _revenue())


def state_to_state_flows(fact: DataFrame) -> DataFrame:
    return fact.groupBy("seller_state", "customer_state").agg(_orders(), _revenue())


# ---- categories ----------------------------------------------------------

def category_summary(fact: DataFrame) -> DataFrame:
    """Distinct orders and revenue per category, NULL category included, no limit."""
    return fact.groupBy(CATEGORY).agg(_orders(), _revenue())


def category_summary_by_state(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_state", CATEGORY).agg(_orders(), _revenue())


def category_totals(fact: DataFrame) -> DataFrame:
    """Orders, order lines, revenue and mean review score per category, NULL category included."""
    return fact.groupBy(CATEGORY).agg(
        _orders(), _order_lines(), _revenue(),
        F.avg("review_score").cast("double").alias("avg_review_score"))


def category_lines(fact: DataFrame) -> DataFrame:
    """Order lines (rows, not distinct) and revenue per non-NULL category."""
    return (fact.where(F.col(CATEGORY).isNotNull())
            .groupBy(CATEGORY).agg(_order_lines(), _revenue()))


def most_lines(per_category: DataFrame, n: int = 10) -> DataFrame:
    """The n named categories with the most order lines; ties by name ascending."""
    ranked = top_k(per_category.where(F.col(CATEGORY).isNotNull()), n,
                   F.col("order_lines").desc(), F.col(CATEGORY).asc())
    return ranked.select("rank", CATEGORY, "order_lines", "revenue")


def by_rating(per_category: DataFrame, n: int = 10, best: bool = True) -> DataFrame:
    """The n named and rated categories with the highest, or lowest, mean score."""
    score = F.col("avg_review_score")
    ranked = top_k(per_category.where(F.col(CATEGORY).isNotNull() & score.isNotNull()), n,
                   score.desc() if best else score.asc(), F.col(CATEGORY).asc())
    return ranked.select("rank", CATEGORY, "avg_review_score")


def top_categories(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the most order lines; ties by name ascending."""
    return most_lines(category_lines(fact), n)


def category_ratings(fact: DataFrame) -> DataFrame:
    """Mean review score per category over fact rows."""
    return fact.groupBy(CATEGORY).agg(
        F.avg("review_score").cast("double").alias("avg_review_score"))


def _rated(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col(CATEGORY).isNotNull() & F.col("review_score").isNotNull())
            .groupBy(CATEGORY)
            .agg(F.avg("review_score").cast("double").alias("avg_review_score")))


def best_rated_categories(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the highest mean score; no minimum sample size."""
    return by_rating(_rated(fact), n, best=True)


def worst_rated_categories(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the lowest mean score, lowest first."""
    return by_rating(_rated(fact), n, best=False)


# ---- reviews -------------------------------------------------------------

def avg_review_score(fact: DataFrame) -> DataFrame:
    return fact.agg(F.avg("review_score").cast("double").alias("avg_review_score"))


def review_distribution(fact: DataFrame) -> DataFrame:
    """Distinct orders per score and their share of all reviewed orders.

    The denominator is the number of distinct reviewed orders; an order
    with two scores counts in both slices, so shares may sum past 1. Slice
    counts and the total come from one rollup pass over the fact.
    """
    rolled = (fact.where(F.col("review_score").isNotNull())
              .rollup("review_score")
              .agg(_orders(), F.grouping("review_score").alias("_total")))
    total = F.max(F.when(F.col("_total") == 1, F.col("orders"))).over(Window.partitionBy())
    return (rolled.withColumn("share", (F.col("orders") / total).cast("double"))
            .where(F.col("_total") == 0)
            .select("review_score", "orders", "share"))


def review_distribution_slice_share(fact: DataFrame) -> DataFrame:
    """Score ring whose shares sum to one: orders over the sum of slice counts."""
    slices = (fact.where(F.col("review_score").isNotNull())
              .groupBy("review_score").agg(_orders()))
    total = F.sum("orders").over(Window.partitionBy())
    return slices.withColumn("share", (F.col("orders") / total).cast("double"))


def review_distribution_by_state(fact: DataFrame) -> DataFrame:
    """The score ring per customer state; shares are within the state."""
    rolled = (fact.where(F.col("review_score").isNotNull())
              .rollup("customer_state", "review_score")
              .agg(_orders(), F.grouping_id().alias("_level"))
              .where(F.col("_level") < 3))
    total = F.max(F.when(F.col("_level") == 1, F.col("orders"))).over(
        Window.partitionBy("customer_state"))
    return (rolled.withColumn("share", (F.col("orders") / total).cast("double"))
            .where(F.col("_level") == 0)
            .select("customer_state", "review_score", "orders", "share"))


# ---- filter domains --------------------------------------------------------

def state_filter_values(fact: DataFrame) -> DataFrame:
    """States offered by the state filter, from the unfiltered fact."""
    return fact.select("customer_state").distinct()


def city_filter_values(fact: DataFrame) -> DataFrame:
    """Cities offered by the city filter; it does not narrow with the state filter."""
    return fact.select("customer_city").distinct()


# ---- approximate counts ----------------------------------------------------

# Distinct counts by HyperLogLog sketches (Apache DataSketches, built into
# Spark). With 2^14 buckets the relative standard error of large counts is
# about 0.8%, so a 5% bound is six standard errors away; small groups are
# kept as exact coupon lists inside the sketch, so they come out exact.
# Sketches merge map-side, so no (group, id) pairs are shuffled.
SKETCH_LG_K = 14


def approx_distinct(column: str, alias: str) -> Column:
    """Estimated number of distinct non-NULL values of ``column`` (0 when none)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LG_K)).cast("double").alias(alias)


def approx_daily_orders(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_date").agg(approx_distinct("order_id", "orders_approx"))


def approx_city_distribution(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_city", "customer_state").agg(
        approx_distinct("customer_id", "customers_approx"),
        approx_distinct("seller_id", "sellers_approx"))


def approx_category_orders(fact: DataFrame) -> DataFrame:
    return fact.groupBy(CATEGORY).agg(approx_distinct("order_id", "orders_approx"), _revenue())


# ---- further reports ---------------------------------------------------------

def seller_delivery_performance(fact: DataFrame) -> DataFrame:
    """Per seller: delivered orders, late ones, their share and mean delivery days.

    An order counts for every seller who shipped a line of it; delivery days
    are averaged over fact rows, like the dashboard's delivery tile.
    """
    delivered = F.col("order_delivered_customer_date").isNotNull()
    agg = with_delivery_days(fact).where(F.col("seller_id").isNotNull()).groupBy(
        "seller_id", "seller_state").agg(
        F.count_distinct(F.when(delivered, F.col("order_id"))).alias("delivered_orders"),
        F.count_distinct(F.when(C.is_late(), F.col("order_id"))).alias("late_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"))
    return agg.withColumn(
        "late_share",
        F.when(F.col("delivered_orders") > 0,
               F.col("late_orders") / F.col("delivered_orders")).cast("double"))


def category_review_trend(fact: DataFrame) -> DataFrame:
    """Mean review score and reviewed orders per category and purchase month."""
    return (fact.where(F.col("review_score").isNotNull())
            .groupBy(C.month_start("order_date").alias("month"), CATEGORY)
            .agg(F.avg("review_score").cast("double").alias("avg_review_score"),
                 F.count_distinct("order_id").alias("orders")))


def repeat_customers_per_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People (customer_unique_id) per state, and those with more than one order.

    Orders are matched to customers by customer_id; a person counts in the
    state of each profile they ordered under. Orders of unknown customers
    are left out.
    """
    per_person = (orders.select("order_id", "customer_id")
                  .join(customers.select("customer_id", "customer_unique_id", "customer_state"),
                        "customer_id", "inner")
                  .groupBy("customer_state", "customer_unique_id")
                  .agg(F.count_distinct("order_id").alias("_orders")))
    return per_person.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_orders") > 1, 1)).alias("repeat_customers"))


def freight_share_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per translated category: lines, freight, price plus freight, and freight's share.

    Line grain (no review fan-out). The share counts lines with both price
    and freight; it is NULL when they add up to nothing.
    """
    priced = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    agg = (lines.select("product_id", "price", "freight_value")
           .join(products, "product_id", "left")
           .groupBy(CATEGORY)
           .agg(F.count(F.lit(1)).alias("order_lines"),
                F.sum("freight_value").alias("freight"),
                F.sum(F.col("price") + F.col("freight_value")).alias("revenue"),
                F.sum(F.when(priced, F.col("freight_value"))).alias("_priced_freight")))
    share = F.col("_priced_freight").cast("double") / F.col("revenue").cast("double")
    return agg.select(CATEGORY, "order_lines", "freight", "revenue",
                      F.when(F.col("revenue") > 0, share).alias("freight_share"))


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Reviews and mean hours from a review's creation to its answer, per score."""
    hours = F.timestamp_diff("SECOND", F.col("review_creation_date"),
                             F.col("review_answer_timestamp"))
    return (reviews.select(C.review_score_int("review_score").alias("review_score"),
                           hours.alias("_seconds"))
            .groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 (F.avg("_seconds") / 3600.0).cast("double").alias("avg_answer_hours")))


def seller_review_scores(fact: DataFrame) -> DataFrame:
    """Mean review score over fact rows and reviewed orders, per seller."""
    return (fact.where(F.col("seller_id").isNotNull() & F.col("review_score").isNotNull())
            .groupBy("seller_id", "seller_state")
            .agg(F.avg("review_score").cast("double").alias("avg_review_score"), _orders()))


def product_return_signals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Listings (product and seller) with cancelled or unavailable orders.

    Orders count once per listing, however many lines or repeated export rows
    they have. Lines are reduced to one row per listing and order before the
    counts, so a busy seller is no burden for a single task.
    """
    failed = F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
    per_order = (lines.select("order_id", "product_id", "seller_id")
                 .join(orders.select("order_id", failed.alias("_failed")), "order_id")
                 .groupBy("product_id", "seller_id", "order_id").agg(F.max("_failed").alias("_failed")))
    return (per_order.groupBy("product_id", "seller_id")
            .agg(F.count(F.when(F.col("_failed"), 1)).alias("failed_orders"),
                 F.count(F.lit(1)).alias("orders"))
            .where(F.col("failed_orders") > 0))
