"""Jobs over the whole order history: the exports and the topic together.

Each job takes ``(spark, root)``. ``root`` is the data folder; its export of the
topic is read from the earliest offset. With ``source``, a batch frame of topic
rows such as ``sources.topic.read_kafka_backlog(...)``, that is read instead.
Reference SQL (DuckDB dialect) stands beside each job.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import new_run_dir
from marketlens.functions import columns as C
from marketlens.operators import baskets, comments, customers, delivery_forecast, history, places
from marketlens.operators.enrich import enrich_events
from marketlens.operators.events import order_events
from marketlens.operators.messages import decode_events
from marketlens.plans.fact import FACT_CTES, side_tables
from marketlens.plans.messages import TOPIC_EVENTS_CTE
from marketlens.schemas import HISTORY
from marketlens.sinks.parquet import write_fact, write_parquet
from marketlens.sources.exports import Exports


def _topic(spark: SparkSession, root: str, source: DataFrame | None) -> DataFrame:
    return Exports(spark, root).topic if source is None else source


def history_events(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    """One event per order line over exports and topic (not enriched, not stored)."""
    ex = Exports(spark, root)
    return history.order_history(ex.orders, ex.lines, _topic(spark, root, source))


def full_order_history(spark: SparkSession, root: str, out: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Every order line of the exports and the topic once, enriched and stored as Parquet.

    The columns are the order fact's, without the review score, so each line's
    price counts once however many reviews its order has.
    """
    out = out or new_run_dir(spark, "full_order_history")
    enriched = enrich_events(history_events(spark, root, source), side_tables(spark, root),
                             HISTORY.fieldNames(), joined=("reviews",))
    write_fact(enriched, out)
    return spark.read.schema(HISTORY).parquet(out)


# One row per order line over exports and topic, from tables registered under their export names.
HISTORY_CTES = FACT_CTES + "," + TOPIC_EVENTS_CTE + """,
history_events AS (
  SELECT * EXCLUDE (live, "timestamp", partition, "offset", nth) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id
             ORDER BY live DESC, "timestamp" DESC, partition DESC, "offset" DESC) AS nth
    FROM (SELECT *, false AS live, NULL::TIMESTAMP AS "timestamp", NULL::INTEGER AS partition,
                 NULL::BIGINT AS "offset" FROM events
          UNION ALL BY NAME
          SELECT *, true AS live FROM topic_events WHERE order_id IS NOT NULL) u) n
  WHERE nth = 1
),
history AS (
  SELECT e.order_id, e.seller_id, e.product_id, e.customer_id, e.order_status, e.order_item_id,
         e.order_delivered_customer_date, e.order_estimated_delivery_date,
         c.customer_city, c.customer_state, p.product_category_name, s.seller_city, s.seller_state,
         CAST(hour(e.order_purchase_timestamp) AS INTEGER) AS order_hour,
         CAST(e.order_purchase_timestamp AS DATE) AS order_date,
         CAST(e.price + e.freight_value AS DECIMAL(13,2)) AS total_price
  FROM history_events e
  LEFT JOIN customer_profiles c ON e.customer_id = c.customer_id
  LEFT JOIN products p ON e.product_id = p.product_id
  LEFT JOIN market_sellers s ON e.seller_id = s.seller_id
)"""

FULL_ORDER_HISTORY_SQL = "WITH " + HISTORY_CTES + "\nSELECT * FROM history"


def overdue_orders(spark: SparkSession, root: str, as_of: date | None = None,
                   source: DataFrame | None = None) -> DataFrame:
    """Orders past their promised date on ``as_of`` (by default the topic's latest day), per seller."""
    if as_of is None:
        as_of = _topic(spark, root, source).agg(F.to_date(F.max("timestamp"))).first()[0]
    return history.overdue_orders(history_events(spark, root, source), as_of)


OVERDUE_ORDERS_SQL = "WITH " + HISTORY_CTES + """,
today AS (SELECT CAST(max("timestamp") AS DATE) AS as_of FROM event_messages)
SELECT order_id, seller_id,
       CAST(date_diff('day', min(CAST(order_estimated_delivery_date AS DATE)), any_value(as_of)) AS INTEGER)
         AS days_overdue,
       count(order_item_id) AS open_lines, CAST(sum(total_price) AS DECIMAL(23,2)) AS open_value
FROM history, today
WHERE order_delivered_customer_date IS NULL
  AND (order_status IS NULL OR order_status NOT IN ('delivered', 'canceled', 'unavailable'))
  AND CAST(order_estimated_delivery_date AS DATE) < as_of
GROUP BY order_id, seller_id"""


def match_city_places(spark: SparkSession, root: str) -> DataFrame:
    """Customers and sellers with the known place of their hand-typed city."""
    ex = Exports(spark, root)
    return places.match_places(ex.customers, ex.sellers, ex.city_places)


PLACES_CTES = """
people AS (
  SELECT 'customer' AS role, customer_id AS id, customer_city AS city, customer_state AS state FROM customer_profiles
  UNION ALL
  SELECT 'seller', seller_id, seller_city, seller_state FROM market_sellers
),
spellings AS (
  SELECT s.city, s.state, p.customer_city AS place_city, p.latitude, p.longitude,
         row_number() OVER (PARTITION BY s.city, s.state
                            ORDER BY p.customer_city <> s.city, p.customer_city) AS nth
  FROM (SELECT DISTINCT city, state FROM people) s
  JOIN city_places p ON p.customer_state = s.state
   AND lower(strip_accents(trim(p.customer_city))) = lower(strip_accents(trim(s.city)))
),
matched AS (
  SELECT q.role, q.id, q.state, s.place_city, s.latitude, s.longitude
  FROM people q LEFT JOIN spellings s ON q.city = s.city AND q.state = s.state AND s.nth = 1
)"""

MATCH_CITY_PLACES_SQL = "WITH " + PLACES_CTES + "\nSELECT * FROM matched"


def customer_cohort_retention(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    """For each month of first purchase, the share of people who order again in each later month."""
    ex = Exports(spark, root)
    bought = ["customer_id", "order_purchase_timestamp"]
    live = decode_events(_topic(spark, root, source), keep=()).select(*bought)
    return customers.cohort_retention(ex.orders.select(*bought).unionByName(live), ex.customers)


CUSTOMER_COHORT_RETENTION_SQL = "WITH " + TOPIC_EVENTS_CTE + """,
active AS (
  SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', b.bought) AS DATE) AS month
  FROM (SELECT customer_id, order_purchase_timestamp AS bought FROM shop_orders
        UNION ALL SELECT customer_id, order_purchase_timestamp FROM topic_events) b
  JOIN customer_profiles c ON b.customer_id = c.customer_id
  WHERE b.bought IS NOT NULL
),
cohorts AS (SELECT person, min(month) AS cohort_month FROM active GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT h.cohort_month, CAST(date_diff('month', h.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(s.cohort_size) AS cohort_size,
       CAST(count(*) AS DOUBLE) / any_value(s.cohort_size) AS retention
FROM active a JOIN cohorts h ON a.person = h.person JOIN sizes s ON h.cohort_month = s.cohort_month
GROUP BY 1, 2"""


def products_bought_together(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    """Pairs of products bought in one order, with their lift, for bundles and recommendations."""
    sold = ["order_id", "product_id"]
    live = decode_events(_topic(spark, root, source), keep=()).select(*sold)
    contents = baskets.baskets(Exports(spark, root).lines.select(*sold).unionByName(live))
    out = write_parquet(contents, new_run_dir(spark, "baskets"))
    return baskets.products_bought_together(spark.read.schema(contents.schema).parquet(out))


PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + TOPIC_EVENTS_CTE + """,
baskets AS (
  SELECT DISTINCT order_id, product_id
  FROM (SELECT order_id, product_id FROM order_lines UNION ALL SELECT order_id, product_id FROM topic_events) l
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
sold AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets)
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN sold a ON product_a = a.product_id JOIN sold b ON product_b = b.product_id"""


def customer_value_segments(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    """Every customer with scores for how recently, how often and for how much they bought."""
    people = customers.purchase_totals(history_events(spark, root, source), Exports(spark, root).customers)
    out = write_parquet(people, new_run_dir(spark, "purchase_totals"))
    return customers.value_segments(spark.read.schema(people.schema).parquet(out))


CUSTOMER_VALUE_SEGMENTS_SQL = "WITH " + HISTORY_CTES + """,
people AS (
  SELECT c.customer_unique_id, max(h.order_date) AS last_order, count(DISTINCT h.order_id) AS orders,
         CAST(sum(h.total_price) AS DECIMAL(23,2)) AS revenue
  FROM history h JOIN customer_profiles c ON h.customer_id = c.customer_id GROUP BY c.customer_unique_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM people"""


def delivery_by_distance(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    """How freight, delivery time and lateness grow with the distance from seller to customer."""
    return places.delivery_by_distance(history_events(spark, root, source), match_city_places(spark, root))


DELIVERY_BY_DISTANCE_SQL = "WITH " + HISTORY_CTES + "," + PLACES_CTES + """,
measured AS (
  SELECT e.*, CAST(floor(2 * 6371 * asin(sqrt(
           sin(radians(c.latitude - s.latitude) / 2) ** 2
           + cos(radians(s.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - s.longitude) / 2) ** 2
         )) / 100) * 100 AS INTEGER) AS distance_km,
         CAST(order_delivered_customer_date AS DATE) AS delivered, CAST(order_estimated_delivery_date AS DATE) AS promised
  FROM history_events e
  LEFT JOIN matched c ON c.role = 'customer' AND c.id = e.customer_id
  LEFT JOIN matched s ON s.role = 'seller' AND s.id = e.seller_id
  WHERE e.order_item_id IS NOT NULL
)
SELECT distance_km, count(*) AS order_lines, avg(CAST(freight_value AS DOUBLE)) AS avg_freight,
       avg(date_diff('day', CAST(order_purchase_timestamp AS DATE), delivered)) AS avg_delivery_days,
       avg(CASE WHEN delivered IS NOT NULL THEN CASE WHEN delivered > promised THEN 1 ELSE 0 END END) AS late_share
FROM measured GROUP BY distance_km"""


def complaint_words_by_category(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    """Which words in review comments go with low scores in each product category."""
    categories = enrich_events(history_events(spark, root, source), side_tables(spark, root),
                               ["order_id", "product_category_name"], joined=("reviews",))
    return comments.words_by_category(Exports(spark, root).reviews, categories)


# Words of ASCII texts and composed accents.
COMPLAINT_WORDS_BY_CATEGORY_SQL = "WITH " + HISTORY_CTES + """,
scored AS (
  SELECT row_number() OVER () AS review, * FROM (
    SELECT DISTINCT * REPLACE (CASE WHEN regexp_full_match(trim(review_score), '[0-9]+')
                                    THEN TRY_CAST(trim(review_score) AS INTEGER) END AS review_score), review_score AS written
    FROM order_reviews) r WHERE review_score IS NOT NULL
),
placed AS (
  SELECT s.*, h.product_category_name FROM scored s
  LEFT JOIN (SELECT DISTINCT order_id, product_category_name FROM history) h ON s.order_id = h.order_id
),
means AS (SELECT product_category_name, avg(review_score) AS mean FROM placed GROUP BY 1),
spoken AS (
  SELECT DISTINCT product_category_name, review, review_score, nfc_normalize(lower(unnest(
           regexp_extract_all(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, ''),
                              '\\p{L}[\\p{L}\\p{M}]*')))) AS word
  FROM placed
)
SELECT w.product_category_name, word, count(*) AS reviews, avg(review_score) AS avg_review_score,
       avg(review_score) - any_value(m.mean) AS score_gap
FROM spoken w JOIN means m ON w.product_category_name IS NOT DISTINCT FROM m.product_category_name
GROUP BY 1, 2"""


def _routes(events: DataFrame, spark: SparkSession, root: str, *keep: str) -> DataFrame:
    """One row per order of ``events`` with the states it goes from and to; of several sellers, the first by state."""
    placed = enrich_events(events, side_tables(spark, root), ["order_id", *delivery_forecast.ROUTE],
                           joined=("reviews",), keep=keep)
    return placed.groupBy("order_id").agg(*[F.min(c).alias(c) for c in (*delivery_forecast.ROUTE, *keep)])


def predict_delivery_days(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    """How many days each order on the topic will take from purchase to delivery."""
    ex = Exports(spark, root)
    live = history.latest_messages(_topic(spark, root, source), history.LINE_KEY)
    live = spark.read.parquet(write_parquet(live, new_run_dir(spark, "topic_lines")))
    past = order_events(ex.orders, ex.lines).join(live.select("order_id").distinct(), "order_id", "left_anti") \
        .withColumn("delivery_days", C.delivery_days(purchased_on=C.order_date())).where("delivery_days IS NOT NULL")
    return delivery_forecast.predict_days(_routes(past, spark, root, "delivery_days"), _routes(live, spark, root))
