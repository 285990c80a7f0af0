"""Enrichment of order events into the 17-column order fact.

The same transform runs on a batch DataFrame of events (built from the
exports or decoded from the topic backlog) and on a streaming DataFrame of
events read from the topic: stream-static left joins are stateless, so each
micro-batch is enriched exactly as the batch job would enrich its rows.

Grain: one fact row per event and review. Reviews are joined on order_id and
never deduplicated, so an order with k reviews gives k rows per event, and
plain counts and sums are weighted by that fan-out. Every join is a left
join: an unmatched or NULL key keeps its row with NULL joined fields.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import columns as C
from marketlens.operators.translate import translate_products
from marketlens.schemas import FACT_COLUMNS


class SideTables:
    """The lookup sides of the enrichment, reduced to the columns it needs.

    customers: customer_id, customer_city, customer_state
    products:  product_id, product_category_name (translated)
    sellers:   seller_id, seller_city, seller_state
    reviews:   order_id, review_score (int)

    ``products`` may be given as a function that builds the frame; it runs
    only when a fact actually needs the category, because building it checks
    the dictionary's size with a small job.
    """

    def __init__(self, customers: DataFrame, products: DataFrame | Callable[[], DataFrame],
                 sellers: DataFrame, reviews: DataFrame,
                 hot_keys: dict[str, list] | None = None, salts: int = 1):
        self.customers, self.sellers, self.reviews = customers, sellers, reviews
        self._products = products
        # Sides prepared for salted joins: side name -> its hot keys. Their
        # frames carry a SALT column in which each hot key's rows appear once
        # per salt 0..salts-1 and every other row once with salt 0.
        self.hot_keys = hot_keys or {}
        self.salts = salts

    @property
    def products(self) -> DataFrame:
        if callable(self._products):
            self._products = self._products()
        return self._products

    @classmethod
    def from_exports(cls, customers: DataFrame, products: DataFrame,
                     category_names: DataFrame, sellers: DataFrame,
                     reviews: DataFrame) -> "SideTables":
        return cls(
            customers=customers.select("customer_id", "customer_city", "customer_state"),
            products=lambda: translate_products(products, category_names),
            sellers=sellers.select("seller_id", "seller_city", "seller_state"),
            reviews=clean_reviews(reviews).select("order_id", "review_score"),
        )


def clean_reviews(reviews: DataFrame, *keep: str) -> DataFrame:
    """review_id, order_id and the score as a whole number or NULL, with the columns ``keep``."""
    return reviews.select("review_id", "order_id",
                          C.review_score_int("review_score").alias("review_score"), *keep)


# Side tables and the fact columns each one provides.
SIDE_COLUMNS = {
    "customers": ("customer_id", ["customer_city", "customer_state"]),
    "products": ("product_id", ["product_category_name"]),
    "sellers": ("seller_id", ["seller_city", "seller_state"]),
}


def needs_side(side: str, columns: list[str] | None) -> bool:
    """Whether a fact with ``columns`` (None: all) reads columns of ``side``."""
    return columns is None or any(c in columns for c in SIDE_COLUMNS[side][1])


SIDE_KEYS = {"customers": "customer_id", "products": "product_id",
             "sellers": "seller_id", "reviews": "order_id"}
SALT = "_salt"
OWN_KEY = "_own_key"


def salt_rows(side: DataFrame, key: str, hot: list, salts: int) -> DataFrame:
    """Add SALT to a side: its hot keys' rows once per salt, other rows with salt 0."""
    copies = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))) \
        .otherwise(F.array(F.lit(0)))
    return side.withColumn(SALT, F.explode(copies))


def _join_side(fact: DataFrame, sides: SideTables, name: str,
               salt_by: tuple[str, ...]) -> DataFrame:
    key, table = SIDE_KEYS[name], getattr(sides, name)
    hot = sides.hot_keys.get(name)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(sides.salts)).cast("int")
    if not hot:
        if sides.salts == 1:
            return fact.join(table, key, "left")
        # A NULL key meets no side row. In a stream nothing splits such events
        # later, so they travel under stand-in keys that no id can equal.
        stand_in = F.coalesce(F.col(key), F.concat(F.lit("\0"), spread.cast("string")))
        return (fact.withColumn(OWN_KEY, F.col(key)).withColumn(key, stand_in)
                .join(table, key, "left").withColumn(key, F.col(OWN_KEY)).drop(OWN_KEY))
    # An event of a hot key goes to one of the salts, chosen from columns
    # that tell events apart, so the key's events spread over many tasks;
    # each salt holds a copy of the key's side rows, so every event still
    # meets exactly its own side rows. Events without a key spread likewise.
    salted = fact.withColumn(SALT, F.when(F.col(key).isNull() | F.col(key).isin(hot), spread)
                             .otherwise(F.lit(0)))
    return salted.join(table, [key, SALT], "left").drop(SALT)


def enrich_events(events: DataFrame, sides: SideTables,
                  columns: list[str] | None = None,
                  salt_by: tuple[str, ...] = (),
                  joined: tuple[str, ...] = (),
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Events -> order fact (17 columns in sink order, or ``columns`` of them).

    Reviews are joined first: events built from the exports are already
    hash-partitioned by order_id after the order/line join, so the review
    join reuses that partitioning instead of shuffling the events again.

    With ``columns``, a customer, product or seller join runs only when one
    of its columns is asked for. Those side tables hold one row per key, so
    leaving out an unused left join changes no row; it saves a full shuffle
    of the events. The review join always runs, because it sets the grain.

    Sides with hot keys (see ``SideTables.hot_keys``) are joined on the key
    and a salt drawn from ``salt_by``, columns that tell events apart (a
    message's partition and offset). Extra columns of events and sides are
    allowed; only those named in ``keep`` reach the result. ``joined`` names sides whose columns the
    events already carry (joined earlier, e.g. at the order level), or
    "reviews" when the caller's result does not depend on the grain.
    """
    wanted = list(FACT_COLUMNS) if columns is None else \
        [c for c in FACT_COLUMNS if c in set(columns)]
    salt_by = tuple(salt_by) or tuple(c for c in events.columns if c not in (SALT,))
    fact = events if "reviews" in joined else _join_side(events, sides, "reviews", salt_by)
    for side, (key, provided) in SIDE_COLUMNS.items():
        if side not in joined and any(c in wanted for c in provided):
            fact = _join_side(fact, sides, side, salt_by)
    derived = {
        "order_hour": C.order_hour().alias("order_hour"),
        "order_date": C.order_date().alias("order_date"),
        "total_price": C.total_price().alias("total_price"),
    }
    return fact.select(*[derived.get(c, F.col(c)) for c in wanted], *keep)
