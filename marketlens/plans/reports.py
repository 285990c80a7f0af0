"""Sales reports over the order fact of a data folder.

Each job takes ``(spark, root)`` — ``root`` is the folder holding the order
exports — builds the order fact and returns one report as a DataFrame.
Beside each job is its reference SQL (DuckDB dialect, over the exports
registered as views under their names), used by the tests as an
independent statement of what the report computes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions import columns as C
from marketlens.operators import filters, views
from marketlens.operators.translate import translate_products
from marketlens.plans.fact import FACT_CTES, order_fact
from marketlens.sources.exports import Exports


# Fact columns that several reports read together.
DELIVERY = ("order_delivered_customer_date", "order_date")
DELIVERY_DATES = ("order_delivered_customer_date", "order_estimated_delivery_date")
PLACES = ("customer_city", "customer_state", "customer_id", "seller_id")
SALES = ("order_id", "total_price")


def _fact(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The fact with only ``columns``: unused side-table joins are left out."""
    return order_fact(spark, root, columns=list(columns))


def _sql(body: str, extra_ctes: str = "") -> str:
    return "WITH " + FACT_CTES + extra_ctes + "\n" + body


DELIVERY_CTE = """,
timed AS (
  SELECT *, CAST(CAST(order_delivered_customer_date AS DATE) - order_date AS INTEGER) AS delivery_days
  FROM fact
)"""

REVIEWED_CTE = """,
reviewed AS (SELECT * FROM fact WHERE review_score IS NOT NULL)"""


# ---- delivery time -------------------------------------------------------

def avg_delivery_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery time in days over fact rows: the delivery-time tile."""
    return views.avg_delivery_time(_fact(spark, root, *DELIVERY))


AVG_DELIVERY_TIME_SQL = _sql(
    "SELECT CAST(avg(delivery_days) AS DOUBLE) AS avg_delivery_days FROM timed", DELIVERY_CTE)


def avg_delivery_time_by_state(spark: SparkSession, root: str) -> DataFrame:
    return views.avg_delivery_time_by_state(_fact(spark, root, *DELIVERY, "customer_state"))


AVG_DELIVERY_TIME_BY_STATE_SQL = _sql("""
SELECT customer_state, CAST(avg(delivery_days) AS DOUBLE) AS avg_delivery_days,
       count(delivery_days) AS delivered_rows
FROM timed GROUP BY customer_state""", DELIVERY_CTE)


def delivery_time_by_category(spark: SparkSession, root: str) -> DataFrame:
    return views.delivery_time_by_category(_fact(spark, root, *DELIVERY, "product_category_name"))


DELIVERY_TIME_BY_CATEGORY_SQL = _sql("""
SELECT product_category_name, CAST(avg(delivery_days) AS DOUBLE) AS avg_delivery_days
FROM timed GROUP BY product_category_name""", DELIVERY_CTE)


def review_score_by_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    fact = _fact(spark, root, *DELIVERY, "review_score", "order_id")
    return views.review_score_by_delivery_days(fact)


REVIEW_SCORE_BY_DELIVERY_DAYS_SQL = _sql("""
SELECT delivery_days, CAST(avg(review_score) AS DOUBLE) AS avg_review_score,
       count(DISTINCT order_id) AS orders
FROM timed GROUP BY delivery_days""", DELIVERY_CTE)


def late_delivery_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    fact = _fact(spark, root, "customer_state", *DELIVERY_DATES, "order_id")
    return views.late_delivery_share_by_state(fact)


LATE_DELIVERY_SHARE_BY_STATE_SQL = _sql("""
SELECT customer_state, delivered_orders, late_orders,
       CASE WHEN delivered_orders > 0 THEN CAST(late_orders AS DOUBLE) / delivered_orders END AS late_share
FROM (
  SELECT customer_state,
         count(DISTINCT CASE WHEN order_delivered_customer_date IS NOT NULL THEN order_id END) AS delivered_orders,
         count(DISTINCT CASE WHEN CAST(order_delivered_customer_date AS DATE)
                                  > CAST(order_estimated_delivery_date AS DATE) THEN order_id END) AS late_orders
  FROM fact GROUP BY customer_state
) t""")


# ---- orders over time ----------------------------------------------------

def daily_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per purchase day."""
    return views.daily_orders(_fact(spark, root, "order_date", "order_id"))


DAILY_ORDERS_SQL = _sql(
    "SELECT order_date, count(DISTINCT order_id) AS orders FROM fact GROUP BY order_date")


def daily_orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    fact = _fact(spark, root, "customer_state", "order_date", "order_id")
    return views.daily_orders_by_state(fact)


DAILY_ORDERS_BY_STATE_SQL = _sql("""
SELECT customer_state, order_date, count(DISTINCT order_id) AS orders
FROM fact GROUP BY customer_state, order_date""")


def orders_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return views.orders_by_hour(_fact(spark, root, "order_hour", "order_id"))


ORDERS_BY_HOUR_SQL = _sql("""
SELECT order_hour, count(DISTINCT order_id) AS orders, count(order_id) AS order_lines
FROM fact GROUP BY order_hour""")


def day_part_orders(spark: SparkSession, root: str) -> DataFrame:
    return views.day_part_orders(_fact(spark, root, "order_hour", "order_id"))


DAY_PART_ORDERS_SQL = _sql("""
SELECT CASE WHEN order_hour BETWEEN 0 AND 6 THEN 'Dawn'
            WHEN order_hour BETWEEN 7 AND 12 THEN 'Morning'
            WHEN order_hour BETWEEN 13 AND 18 THEN 'Afternoon'
            WHEN order_hour BETWEEN 19 AND 23 THEN 'Night' END AS day_part,
       count(DISTINCT order_id) AS orders
FROM fact GROUP BY 1""")


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    fact = _fact(spark, root, "order_date", "product_category_name", *SALES)
    return views.monthly_category_revenue(fact)


MONTHLY_CATEGORY_REVENUE_SQL = _sql("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_category_name,
       count(DISTINCT order_id) AS orders, CAST(sum(total_price) AS DECIMAL(23,2)) AS revenue
FROM fact GROUP BY 1, 2""")


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    return views.orders_by_status(_fact(spark, root, "order_status", *SALES))


ORDERS_BY_STATUS_SQL = _sql("""
SELECT order_status, count(DISTINCT order_id) AS orders,
       CAST(sum(total_price) AS DECIMAL(23,2)) AS revenue
FROM fact GROUP BY order_status""")


# ---- places --------------------------------------------------------------

def city_distribution(spark: SparkSession, root: str) -> DataFrame:
    return views.city_distribution(_fact(spark, root, *PLACES))


CITY_DISTRIBUTION_SQL = _sql("""
SELECT customer_city, customer_state, count(DISTINCT customer_id) AS customers,
       count(DISTINCT seller_id) AS sellers
FROM fact GROUP BY customer_city, customer_state""")


def city_locations(spark: SparkSession, root: str) -> DataFrame:
    return views.city_locations(_fact(spark, root, *PLACES), Exports(spark, root).city_places)


CITY_LOCATIONS_SQL = _sql("""
SELECT d.customer_city, d.customer_state, d.customers, d.sellers, p.latitude, p.longitude
FROM (SELECT customer_city, customer_state, count(DISTINCT customer_id) AS customers,
             count(DISTINCT seller_id) AS sellers
      FROM fact GROUP BY customer_city, customer_state) d
JOIN city_places p ON d.customer_city = p.customer_city AND d.customer_state = p.customer_state
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL""")


def customers_per_state(spark: SparkSession, root: str) -> DataFrame:
    fact = _fact(spark, root, "customer_state", "customer_id", "seller_id")
    return views.customers_per_state(fact)


CUSTOMERS_PER_STATE_SQL = _sql("""
SELECT customer_state, count(DISTINCT customer_id) AS customers,
       count(DISTINCT seller_id) AS sellers
FROM fact GROUP BY customer_state""")


def seller_state_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.seller_state_summary(_fact(spark, root, "seller_state", "seller_id", *SALES))


SELLER_STATE_SUMMARY_SQL = _sql("""
SELECT seller_state, count(DISTINCT seller_id) AS sellers, count(DISTINCT order_id) AS orders,
       CAST(sum(total_price) AS DECIMAL(23,2)) AS revenue
FROM fact GROUP BY seller_state""")


def state_to_state_flows(spark: SparkSession, root: str) -> DataFrame:
    return views.state_to_state_flows(_fact(spark, root, "seller_state", "customer_state", *SALES))


STATE_TO_STATE_FLOWS_SQL = _sql("""
SELECT seller_state, customer_state, count(DISTINCT order_id) AS orders,
       CAST(sum(total_price) AS DECIMAL(23,2)) AS revenue
FROM fact GROUP BY seller_state, customer_state""")


# ---- categories ----------------------------------------------------------

def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.category_summary(_fact(spark, root, "product_category_name", *SALES))


CATEGORY_SUMMARY_SQL = _sql("""
SELECT product_category_name, count(DISTINCT order_id) AS orders,
       CAST(sum(total_price) AS DECIMAL(23,2)) AS revenue
FROM fact GROUP BY product_category_name""")


def category_summary_by_state(spark: SparkSession, root: str) -> DataFrame:
    fact = _fact(spark, root, "customer_state", "product_category_name", *SALES)
    return views.category_summary_by_state(fact)


CATEGORY_SUMMARY_BY_STATE_SQL = _sql("""
SELECT customer_state, product_category_name, count(DISTINCT order_id) AS orders,
       CAST(sum(total_price) AS DECIMAL(23,2)) AS revenue
FROM fact GROUP BY customer_state, product_category_name""")


def top_categories(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n best-selling categories by order lines, with revenue."""
    return views.top_categories(_fact(spark, root, "product_category_name", *SALES), n)


def top_categories_sql(n: int = 10, states: Iterable[str] | None = None) -> str:
    where = "product_category_name IS NOT NULL"
    if states is not None:
        where += " AND customer_state IN (" + ", ".join(_quote(s) for s in states) + ")" \
            if list(states) else " AND FALSE"
    return _sql(f"""
SELECT CAST(row_number() OVER (ORDER BY order_lines DESC, product_category_name) AS INTEGER) AS rank,
       product_category_name, order_lines, revenue
FROM (SELECT product_category_name, count(order_id) AS order_lines,
             CAST(sum(total_price) AS DECIMAL(23,2)) AS revenue
      FROM fact WHERE {where} GROUP BY product_category_name) t
QUALIFY rank <= {int(n)}""")


TOP_CATEGORIES_SQL = top_categories_sql()


def top_categories_in_states(spark: SparkSession, root: str,
                             states: Iterable[str] | None = None, n: int = 10) -> DataFrame:
    """Top categories among customers of ``states``: filter first, then rank."""
    fact = _fact(spark, root, "customer_state", "product_category_name", *SALES)
    return views.top_categories(filters.filter_by_state(fact, states), n)


TOP_CATEGORIES_IN_STATES_SQL = top_categories_sql()


def category_ratings(spark: SparkSession, root: str) -> DataFrame:
    return views.category_ratings(_fact(spark, root, "product_category_name", "review_score"))


CATEGORY_RATINGS_SQL = _sql("""
SELECT product_category_name, CAST(avg(review_score) AS DOUBLE) AS avg_review_score
FROM fact GROUP BY product_category_name""")


def rated_categories_sql(best: bool = True, n: int = 10,
                         states: Iterable[str] | None = None) -> str:
    where = "product_category_name IS NOT NULL AND review_score IS NOT NULL"
    if states is not None:
        where += " AND customer_state IN (" + ", ".join(_quote(s) for s in states) + ")" \
            if list(states) else " AND FALSE"
    direction = "DESC" if best else "ASC"
    return _sql(f"""
SELECT CAST(row_number() OVER (ORDER BY avg_review_score {direction}, product_category_name) AS INTEGER) AS rank,
       product_category_name, avg_review_score
FROM (SELECT product_category_name, CAST(avg(review_score) AS DOUBLE) AS avg_review_score
      FROM fact WHERE {where} GROUP BY product_category_name) t
QUALIFY rank <= {int(n)}""")


def best_rated_categories(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    fact = _fact(spark, root, "product_category_name", "review_score")
    return views.best_rated_categories(fact, n)


BEST_RATED_CATEGORIES_SQL = rated_categories_sql(best=True)


def best_rated_categories_in_states(spark: SparkSession, root: str,
                                    states: Iterable[str] | None = None,
                                    n: int = 10) -> DataFrame:
    fact = _fact(spark, root, "customer_state", "product_category_name", "review_score")
    return views.best_rated_categories(filters.filter_by_state(fact, states), n)


BEST_RATED_CATEGORIES_IN_STATES_SQL = rated_categories_sql(best=True)


def worst_rated_categories(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    fact = _fact(spark, root, "product_category_name", "review_score")
    return views.worst_rated_categories(fact, n)


WORST_RATED_CATEGORIES_SQL = rated_categories_sql(best=False)


# ---- reviews -------------------------------------------------------------

def avg_review_score(spark: SparkSession, root: str) -> DataFrame:
    return views.avg_review_score(_fact(spark, root, "review_score"))


AVG_REVIEW_SCORE_SQL = _sql(
    "SELECT CAST(avg(review_score) AS DOUBLE) AS avg_review_score FROM fact")


def review_distribution(spark: SparkSession, root: str) -> DataFrame:
    return views.review_distribution(_fact(spark, root, "review_score", "order_id"))


REVIEW_DISTRIBUTION_SQL = _sql("""
SELECT review_score, count(DISTINCT order_id) AS orders,
       CAST(count(DISTINCT order_id) AS DOUBLE) / (SELECT count(DISTINCT order_id) FROM reviewed) AS share
FROM reviewed GROUP BY review_score""", REVIEWED_CTE)


def review_distribution_slice_share(spark: SparkSession, root: str) -> DataFrame:
    return views.review_distribution_slice_share(_fact(spark, root, "review_score", "order_id"))


REVIEW_DISTRIBUTION_SLICE_SHARE_SQL = _sql("""
SELECT review_score, orders, CAST(orders AS DOUBLE) / sum(orders) OVER () AS share
FROM (SELECT review_score, count(DISTINCT order_id) AS orders FROM reviewed GROUP BY review_score) t
""", REVIEWED_CTE)


def review_distribution_by_state(spark: SparkSession, root: str) -> DataFrame:
    fact = _fact(spark, root, "customer_state", "review_score", "order_id")
    return views.review_distribution_by_state(fact)


REVIEW_DISTRIBUTION_BY_STATE_SQL = _sql("""
SELECT s.customer_state, s.review_score, s.orders, CAST(s.orders AS DOUBLE) / t.orders AS share
FROM (SELECT customer_state, review_score, count(DISTINCT order_id) AS orders
      FROM reviewed GROUP BY customer_state, review_score) s
JOIN (SELECT customer_state, count(DISTINCT order_id) AS orders
      FROM reviewed GROUP BY customer_state) t
  ON s.customer_state IS NOT DISTINCT FROM t.customer_state""", REVIEWED_CTE)


# ---- filter domains --------------------------------------------------------

def state_filter_values(spark: SparkSession, root: str) -> DataFrame:
    return views.state_filter_values(_fact(spark, root, "customer_state"))


STATE_FILTER_VALUES_SQL = _sql("SELECT DISTINCT customer_state FROM fact")


def city_filter_values(spark: SparkSession, root: str) -> DataFrame:
    return views.city_filter_values(_fact(spark, root, "customer_city"))


CITY_FILTER_VALUES_SQL = _sql("SELECT DISTINCT customer_city FROM fact")


# ---- selections ------------------------------------------------------------

def filter_by_state(spark: SparkSession, root: str,
                    states: Iterable[str] | None = None) -> DataFrame:
    return filters.filter_by_state(order_fact(spark, root), states)


def filter_by_city(spark: SparkSession, root: str, cities: Iterable[str] | None = None,
                   states: Iterable[str] | None = None) -> DataFrame:
    return filters.filter_by_city(order_fact(spark, root), cities, states)


def filter_by_review_score(spark: SparkSession, root: str,
                           scores: Iterable[int] | None = None) -> DataFrame:
    return filters.filter_by_review_score(order_fact(spark, root), scores)


def filter_by_city_state_pairs(spark: SparkSession, root: str,
                               pairs: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Rows of the chosen (city, state) pairs; ``None`` keeps every row."""
    fact = order_fact(spark, root)
    return fact if pairs is None else filters.filter_by_city_state_pairs(fact, pairs)


UNFILTERED_FACT_SQL = _sql("SELECT * FROM fact")


# ---- approximate counts ----------------------------------------------------

def approx_daily_orders(spark: SparkSession, root: str) -> DataFrame:
    # Every order is in the fact, whatever its lines and reviews.
    orders = Exports(spark, root).orders
    return views.approx_daily_orders(orders.select(C.order_date().alias("order_date"), "order_id"))


def approx_city_distribution(spark: SparkSession, root: str) -> DataFrame:
    return views.approx_city_distribution(order_fact(spark, root, columns=list(PLACES), per_review=False))


def approx_category_orders(spark: SparkSession, root: str) -> DataFrame:
    return views.approx_category_orders(_fact(spark, root, "product_category_name", *SALES))


def _quote(value: str) -> str:
    return "'" + str(value).replace("'", "''") + "'"


# ---- further reports ---------------------------------------------------------

def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Late deliveries and delivery time per seller, to spot slow shippers."""
    fact = _fact(spark, root, "seller_id", "seller_state", "order_id", *DELIVERY,
                 "order_estimated_delivery_date")
    return views.seller_delivery_performance(fact)


SELLER_DELIVERY_PERFORMANCE_SQL = _sql("""
SELECT seller_id, seller_state, delivered_orders, late_orders, avg_delivery_days,
       CASE WHEN delivered_orders > 0 THEN CAST(late_orders AS DOUBLE) / delivered_orders END AS late_share
FROM (
  SELECT seller_id, seller_state,
         count(DISTINCT CASE WHEN order_delivered_customer_date IS NOT NULL THEN order_id END) AS delivered_orders,
         count(DISTINCT CASE WHEN CAST(order_delivered_customer_date AS DATE)
                                  > CAST(order_estimated_delivery_date AS DATE) THEN order_id END) AS late_orders,
         CAST(avg(delivery_days) AS DOUBLE) AS avg_delivery_days
  FROM timed WHERE seller_id IS NOT NULL GROUP BY seller_id, seller_state
) t""", DELIVERY_CTE)


def category_review_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score per category and purchase month, to follow ratings over time."""
    fact = _fact(spark, root, "order_date", "product_category_name", "review_score", "order_id")
    return views.category_review_trend(fact)


CATEGORY_REVIEW_TREND_SQL = _sql("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_category_name,
       CAST(avg(review_score) AS DOUBLE) AS avg_review_score, count(DISTINCT order_id) AS orders
FROM fact WHERE review_score IS NOT NULL GROUP BY 1, 2""")


def repeat_customers_per_state(spark: SparkSession, root: str) -> DataFrame:
    """People per customer state and how many of them ordered more than once."""
    ex = Exports(spark, root)
    return views.repeat_customers_per_state(ex.orders, ex.customers)


REPEAT_CUSTOMERS_PER_STATE_SQL = """
SELECT customer_state, count(*) AS customers, count(*) FILTER (WHERE orders > 1) AS repeat_customers
FROM (SELECT c.customer_state, c.customer_unique_id, count(DISTINCT o.order_id) AS orders
      FROM shop_orders o JOIN customer_profiles c ON o.customer_id = c.customer_id
      GROUP BY c.customer_state, c.customer_unique_id) t
GROUP BY customer_state"""


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Where shipping eats the margin: freight's share of line revenue per category."""
    ex = Exports(spark, root)
    products = translate_products(ex.products, ex.category_names)
    return views.freight_share_by_category(ex.lines, products)


FREIGHT_SHARE_BY_CATEGORY_SQL = "WITH " + FACT_CTES + """
SELECT p.product_category_name, count(*) AS order_lines,
       CAST(sum(l.freight_value) AS DECIMAL(22,2)) AS freight,
       CAST(sum(l.price + l.freight_value) AS DECIMAL(23,2)) AS revenue,
       CASE WHEN sum(l.price + l.freight_value) > 0
            THEN CAST(sum(CASE WHEN l.price IS NOT NULL AND l.freight_value IS NOT NULL
                               THEN l.freight_value END) AS DOUBLE)
                 / CAST(sum(l.price + l.freight_value) AS DOUBLE) END AS freight_share
FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY p.product_category_name"""


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    """How fast reviews are answered, per review score."""
    return views.review_response_time(Exports(spark, root).reviews)


REVIEW_RESPONSE_TIME_SQL = """
SELECT review_score, count(*) AS reviews, CAST(avg(secs) / 3600.0 AS DOUBLE) AS avg_answer_hours
FROM (SELECT CASE WHEN regexp_full_match(trim(review_score), '[0-9]+')
                  THEN TRY_CAST(trim(review_score) AS INTEGER) END AS review_score,
             date_diff('second', review_creation_date, review_answer_timestamp) AS secs
      FROM order_reviews) t
GROUP BY review_score"""


def seller_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Sellers ranked by customer satisfaction: mean score and reviewed orders."""
    fact = _fact(spark, root, "seller_id", "seller_state", "review_score", "order_id")
    return views.seller_review_scores(fact)


SELLER_REVIEW_SCORES_SQL = _sql("""
SELECT seller_id, seller_state, CAST(avg(review_score) AS DOUBLE) AS avg_review_score,
       count(DISTINCT order_id) AS orders
FROM fact WHERE seller_id IS NOT NULL AND review_score IS NOT NULL
GROUP BY seller_id, seller_state""")


def product_return_signals(spark: SparkSession, root: str) -> DataFrame:
    """Orders cancelled or unavailable per product and seller, to flag listings that fail to ship."""
    ex = Exports(spark, root)
    return views.product_return_signals(ex.orders, ex.lines)


PRODUCT_RETURN_SIGNALS_SQL = """
SELECT l.product_id, l.seller_id,
       count(DISTINCT o.order_id) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) AS failed_orders,
       count(DISTINCT o.order_id) AS orders
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) > 0"""
