"""Build the order fact from the order exports.

``order_fact(spark, root)`` is the lazy fact every report starts from: the
exports of one data folder, joined into one row per event and review.
``order_fact_from_files`` is the batch job that also stores it as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.config import new_run_dir
from marketlens.operators.enrich import SideTables, enrich_events, needs_side
from marketlens.operators.events import order_events
from marketlens.sinks.parquet import read_fact, write_fact
from marketlens.sources.exports import Exports


def side_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> SideTables:
    ex = Exports(spark, root, fmt)
    return SideTables.from_exports(ex.customers, ex.products, ex.category_names,
                                   ex.sellers, ex.reviews)


def order_fact(spark: SparkSession, root: str, fmt: str = "parquet",
               columns: list[str] | None = None, per_review: bool = True) -> DataFrame:
    """The order fact of the exports in ``root`` (not stored).

    All 17 columns, or only ``columns``: then side tables that provide none
    of them are not joined (see ``enrich_events``). Results that only count
    distinct values can do without the rows that several reviews add:
    ``per_review=False`` then saves the review join.
    """
    ex = Exports(spark, root, fmt)
    sides = side_tables(spark, root, fmt)
    orders, carry, joined = ex.orders, (), ()
    if needs_side("customers", columns):
        # Customer places are joined per order, before lines multiply the
        # rows: that shuffle carries narrow order rows instead of events.
        orders = orders.join(sides.customers, "customer_id", "left")
        carry, joined = ("customer_city", "customer_state"), ("customers",)
    if not per_review:
        joined += ("reviews",)
    events = order_events(orders, ex.lines, carry)
    return enrich_events(events, sides, columns, joined=joined)


def order_fact_from_files(spark: SparkSession, root: str, out: str | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """Build the fact from the exports, store it as Parquet and read it back.

    The stored fact is sorted by customer state (see
    ``sinks.parquet.write_fact``). ``out`` defaults to a fresh folder below
    the session's checkpoint folder.
    """
    out = out or new_run_dir(spark, "order_fact")
    write_fact(order_fact(spark, root, fmt), out)
    return read_fact(spark, out)


# Reference SQL of the fact (DuckDB dialect), over tables registered under
# their export names. Each report's reference SQL starts from these views.
FACT_CTES = """
dictionary AS (
  SELECT product_category_name AS source_name,
         max(product_category_name_english) AS translated_name
  FROM category_names WHERE product_category_name IS NOT NULL GROUP BY 1
),
products AS (
  SELECT p.product_id, d.translated_name AS product_category_name
  FROM catalog_products p LEFT JOIN dictionary d ON p.product_category_name = d.source_name
),
events AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_delivered_customer_date, o.order_estimated_delivery_date,
         CAST(l.order_item_id AS VARCHAR) AS order_item_id, l.product_id, l.seller_id,
         l.price, l.freight_value
  FROM shop_orders o LEFT JOIN order_lines l ON o.order_id = l.order_id
),
reviews AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(trim(review_score), '[0-9]+')
              THEN TRY_CAST(trim(review_score) AS INTEGER) END AS review_score
  FROM order_reviews
),
fact AS (
  SELECT e.order_id, e.seller_id, e.product_id, e.customer_id, e.order_status,
         e.order_item_id, e.order_delivered_customer_date, e.order_estimated_delivery_date,
         c.customer_city, c.customer_state, p.product_category_name,
         s.seller_city, s.seller_state, r.review_score,
         CAST(hour(e.order_purchase_timestamp) AS INTEGER) AS order_hour,
         CAST(e.order_purchase_timestamp AS DATE) AS order_date,
         CAST(e.price + e.freight_value AS DECIMAL(13,2)) AS total_price
  FROM events e
  LEFT JOIN reviews r ON e.order_id = r.order_id
  LEFT JOIN customer_profiles c ON e.customer_id = c.customer_id
  LEFT JOIN products p ON e.product_id = p.product_id
  LEFT JOIN market_sellers s ON e.seller_id = s.seller_id
)"""

ORDER_FACT_SQL = "WITH " + FACT_CTES + "\nSELECT * FROM fact"
