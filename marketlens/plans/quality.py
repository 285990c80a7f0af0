"""Data-quality and lookup jobs over the exports of a data folder.

Each job takes ``(spark, root)`` and returns a DataFrame; the reference SQL
beside it (DuckDB dialect, exports registered as views under their names)
states the same result independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import columns as C
from marketlens.operators import quality, translate
from marketlens.operators.enrich import clean_reviews
from marketlens.operators.events import order_events
from marketlens.sources.exports import Exports, read_table, table_path


def unmatched_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """How many events find no customer, product, seller, review or translation."""
    ex = Exports(spark, root)
    return quality.unmatched_keys(order_events(ex.orders, ex.lines), ex.customers,
                                  ex.products, ex.sellers, ex.reviews, ex.category_names)


UNMATCHED_KEYS_REPORT_SQL = """
WITH events AS (
  SELECT o.order_id, o.customer_id, l.product_id, l.seller_id
  FROM shop_orders o LEFT JOIN order_lines l ON o.order_id = l.order_id
),
marked AS (
  SELECT e.*,
    e.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = e.customer_id) AS c_miss,
    p.product_id IS NOT NULL AS p_hit, p.product_category_name AS category,
    e.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM market_sellers s WHERE s.seller_id = e.seller_id) AS s_miss,
    e.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = e.order_id) AS r_miss
  FROM events e LEFT JOIN catalog_products p ON e.product_id = p.product_id
)
SELECT 'customer' AS side, count(customer_id) AS keyed_events, count(*) FILTER (WHERE c_miss) AS unmatched_events FROM marked
UNION ALL
SELECT 'product', count(product_id), count(*) FILTER (WHERE product_id IS NOT NULL AND NOT p_hit) FROM marked
UNION ALL
SELECT 'seller', count(seller_id), count(*) FILTER (WHERE s_miss) FROM marked
UNION ALL
SELECT 'review', count(order_id), count(*) FILTER (WHERE r_miss) FROM marked
UNION ALL
SELECT 'translation', count(*) FILTER (WHERE p_hit AND category IS NOT NULL),
       count(*) FILTER (WHERE p_hit AND category IS NOT NULL AND NOT EXISTS
         (SELECT 1 FROM category_names d WHERE d.product_category_name = marked.category))
FROM marked"""


def untranslated_categories(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return translate.untranslated_categories(ex.products, ex.category_names)


UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_category_name, count(*) AS products
FROM catalog_products p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_names d WHERE d.product_category_name = p.product_category_name)
GROUP BY product_category_name"""


def multi_review_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.multi_review_orders(Exports(spark, root).reviews)


MULTI_REVIEW_ORDERS_SQL = """
SELECT order_id, count(*) AS review_rows, count(DISTINCT review_score) AS scores
FROM order_reviews WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2"""


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return quality.orphan_lines(ex.lines, ex.orders)


ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)"""


def duplicate_export_rows(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return (quality.repeated_rows(ex.orders, "shop_orders")
            .unionByName(quality.repeated_rows(ex.lines, "order_lines"))
            .unionByName(quality.repeated_rows(ex.reviews, "order_reviews")))


DUPLICATE_EXPORT_ROWS_SQL = """
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows
UNION ALL
SELECT 'order_lines', (SELECT count(*) FROM order_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
       (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
UNION ALL
SELECT 'order_reviews', (SELECT count(*) FROM order_reviews),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)),
       (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews))"""


def clean_review_scores(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Reviews with the score as a whole number or NULL.

    For CSV exports the reader keeps quoted line breaks, quotes and commas
    of the comments inside one record, so no row splits or shifts.
    """
    reviews = read_table(spark, table_path(root, "order_reviews", fmt), "order_reviews", fmt)
    return clean_reviews(reviews)


CLEAN_REVIEW_SCORES_SQL = """
SELECT review_id, order_id,
       CASE WHEN regexp_full_match(trim(review_score), '[0-9]+')
            THEN TRY_CAST(trim(review_score) AS INTEGER) END AS review_score
FROM order_reviews"""


def order_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    """Delivery time in calendar days for each order (repeated rows give one)."""
    orders = Exports(spark, root).orders
    return (orders.select("order_id", C.order_date().alias("order_date"),
                          "order_delivered_customer_date")
            .select("order_id", "order_date", C.delivery_days().alias("delivery_days"))
            .distinct())


ORDER_DELIVERY_DAYS_SQL = """
SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS order_date,
       CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS delivery_days
FROM shop_orders"""


def translate_categories(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return translate.translate_products(ex.products, ex.category_names)


TRANSLATE_CATEGORIES_SQL = """
SELECT p.product_id, d.translated_name AS product_category_name
FROM catalog_products p
LEFT JOIN (SELECT product_category_name AS source_name,
                  max(product_category_name_english) AS translated_name
           FROM category_names GROUP BY 1) d
  ON p.product_category_name = d.source_name"""


def translate_sql(spark: SparkSession, root: str) -> DataFrame:
    """The translation as the SQL function translate_udf, applied to every product."""
    ex = Exports(spark, root)
    name = translate.register_translate_function(spark, ex.category_names)
    return ex.products.select(
        "product_id", F.call_function(name, F.col("product_category_name"))
        .alias("product_category_name"))


TRANSLATE_SQL_SQL = TRANSLATE_CATEGORIES_SQL
