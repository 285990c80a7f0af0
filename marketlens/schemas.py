"""Declared schemas of the inputs, the order event and the order fact.

Inputs are read with these types instead of inferring them: inference costs
an extra pass over every file and guesses differently from file to file.
Money is ``decimal(12,2)`` so sums are exact; timestamps carry no time zone
(``timestamp_ntz``), because the exports record wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
INT = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", TS), ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_LINES = _schema(
    ("order_id", S), ("order_item_id", INT), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
)

REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", S),
    ("review_comment_title", S), ("review_comment_message", S),
    ("review_creation_date", TS), ("review_answer_timestamp", TS),
)

CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S),
)

PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_length", INT),
    ("product_description_length", INT), ("product_photos_qty", INT),
    ("product_weight_g", INT), ("product_length_cm", INT),
    ("product_height_cm", INT), ("product_width_cm", INT),
)

SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
)

# The dictionary is used by position: first column source name, second translation.
CATEGORY_NAMES = _schema(
    ("product_category_name", S), ("product_category_name_english", S),
)

CITY_PLACES = _schema(
    ("customer_city", S), ("customer_state", S),
    ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
)

# Rows of the order-event topic, as a Kafka source delivers them.
TOPIC = _schema(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
    ("partition", INT), ("offset", T.LongType()), ("timestamp", TS),
    ("timestampType", INT),
)

TABLES = {
    "shop_orders": ORDERS,
    "order_lines": ORDER_LINES,
    "order_reviews": REVIEWS,
    "customer_profiles": CUSTOMERS,
    "catalog_products": PRODUCTS,
    "market_sellers": SELLERS,
    "category_names": CATEGORY_NAMES,
    "city_places": CITY_PLACES,
    "event_messages": TOPIC,
}

# One order event: an order joined to one of its lines (line fields NULL
# for an order without lines). This is the JSON message body on the topic.
EVENT = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_item_id", S), ("product_id", S), ("seller_id", S),
    ("price", MONEY), ("freight_value", MONEY),
    ("order_purchase_timestamp", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

EVENT_FIELDS = [f.name for f in EVENT.fields]

# The enriched order fact, one row per event and review, in sink order.
FACT = _schema(
    ("order_id", S), ("seller_id", S), ("product_id", S), ("customer_id", S),
    ("order_status", S), ("order_item_id", S),
    ("order_delivered_customer_date", TS), ("order_estimated_delivery_date", TS),
    ("customer_city", S), ("customer_state", S), ("product_category_name", S),
    ("seller_city", S), ("seller_state", S), ("review_score", INT),
    ("order_hour", INT), ("order_date", T.DateType()),
    ("total_price", T.DecimalType(13, 2)),
)

FACT_COLUMNS = [f.name for f in FACT.fields]

# The enriched order history: the fact's columns without the review score.
HISTORY = T.StructType([f for f in FACT.fields if f.name != "review_score"])

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
