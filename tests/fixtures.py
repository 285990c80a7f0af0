"""A hand-sized set of exports with known answers.

All rows are made up for the tests. Four orders: o1 has two lines and two
reviews (5 and 3), o2 one line and one review, o3 no lines and an 'n/a'
review, o4 one line, an unknown customer and no review.
"""

import datetime
from decimal import Decimal

from marketlens import schemas

D = Decimal


def ts(text):
    return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M") if text else None


ORDERS = [
    ("o1", "c1", "delivered", ts("2020-01-01 23:30"), None, None, ts("2020-01-03 00:10"), ts("2020-01-20 00:00")),
    ("o2", "c2", "delivered", ts("2020-01-01 06:59"), None, None, ts("2020-01-08 12:00"), ts("2020-01-05 00:00")),
    ("o3", "c1", "canceled", ts("2020-01-02 07:00"), None, None, None, ts("2020-01-20 00:00")),
    ("o4", "c9", "shipped", ts("2020-01-02 13:00"), None, None, None, ts("2020-01-20 00:00")),
]

LINES = [
    ("o1", 1, "p1", "s1", ts("2020-01-02 00:00"), D("10.00"), D("2.00")),
    ("o1", 2, "p1", "s2", ts("2020-01-02 00:00"), D("10.00"), D("2.00")),
    ("o2", 1, "p2", "s1", ts("2020-01-02 00:00"), D("20.00"), D("5.00")),
    ("o4", 1, "p3", "s1", ts("2020-01-03 00:00"), D("7.00"), D("1.00")),
]

REVIEWS = [
    ("r1", "o1", "5", None, None, ts("2020-01-04 00:00"), ts("2020-01-05 00:00")),
    ("r2", "o1", "3", None, "line one\r\nline \"two\", end", ts("2020-01-04 00:00"), ts("2020-01-05 00:00")),
    ("r3", "o2", "5", None, None, ts("2020-01-09 00:00"), ts("2020-01-10 00:00")),
    ("r4", "o3", "n/a", None, None, ts("2020-01-09 00:00"), ts("2020-01-10 00:00")),
]

CUSTOMERS = [
    ("c1", "u1", "01000", "riverton", "AA"),
    ("c2", "u2", "02000", "riverton", "BB"),
]

PRODUCTS = [
    ("p1", "livros", None, None, None, None, None, None, None),
    ("p2", "jogos", None, None, None, None, None, None, None),
    ("p3", "outros", None, None, None, None, None, None, None),
]

SELLERS = [
    ("s1", "03000", "hillside", "AA"),
    ("s2", "04000", "lakeside", "CC"),
]

CATEGORY_NAMES = [("livros", "books"), ("jogos", "games")]

CITY_PLACES = [
    ("riverton", "AA", -10.0, -40.0),
    ("riverton", "BB", None, -41.0),
]

TABLES = {
    "shop_orders": ORDERS, "order_lines": LINES, "order_reviews": REVIEWS,
    "customer_profiles": CUSTOMERS, "catalog_products": PRODUCTS,
    "market_sellers": SELLERS, "category_names": CATEGORY_NAMES, "city_places": CITY_PLACES,
}


def write_exports(spark, folder, overrides=None):
    """Write the fixture tables (or ``overrides`` of some) as Parquet under ``folder``."""
    tables = dict(TABLES)
    tables.update(overrides or {})
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
