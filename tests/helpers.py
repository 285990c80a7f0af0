"""Comparison helpers shared by the tests."""

import datetime
import decimal
import math

import duckdb

EXPORTS = ["shop_orders", "order_lines", "order_reviews", "customer_profiles",
           "catalog_products", "market_sellers", "category_names", "city_places",
           "event_messages"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(rs):
    """Rows as a sorted list of normalised tuples (an order-free multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rs), key=repr)


def duck_over(folder):
    """A DuckDB connection with the exports of ``folder`` as views."""
    con = duckdb.connect()
    for t in EXPORTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con, sql):
    res = con.execute(sql)
    return [d[0] for d in res.description], rows(res.fetchall())
