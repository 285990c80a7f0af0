"""Products bought together, and how far that exceeds chance.

A basket is the set of distinct products of one order. Counting pairs joins the
baskets with themselves. The work of a basket grows with the square of its
size, so a large basket is cut into blocks of products and every two blocks
meet under a key of their own: its pairs spread over many tasks, and none is
left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small

BLOCK_PRODUCTS = 500


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of ``lines``, without rows that miss either."""
    return lines.select("order_id", "product_id").dropna().distinct()


def _half(contents: DataFrame, product: str, own: str, other: str) -> DataFrame:
    # A product lies in one block of its basket and meets every block, its own included.
    block = F.pmod(F.xxhash64("product_id"), F.col("_blocks"))
    return contents.select("order_id", F.col("product_id").alias(product), block.alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias(other))


def pair_counts(contents: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Baskets that hold each pair (product_a < product_b), as ``orders_together``."""
    sizes = contents.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    shared = contents.join(sizes, "order_id").withColumn(
        "_blocks", F.ceil(F.col("_size") / block_products).cast("long"))
    pairs = _half(shared, "product_a", "_block_a", "_block_b").join(
        _half(shared, "product_b", "_block_b", "_block_a"), ["order_id", "_block_a", "_block_b"])
    return (pairs.where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))


def products_bought_together(contents: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products that share a basket, with the lift of buying them together.

    ``contents`` are the rows of ``baskets``; it is read several times, so it
    should be stored. Lift is orders_together * N / (orders_a * orders_b) over
    all N baskets: above 1, the two meet more often than chance would have it.
    """
    total = contents.agg(F.count_distinct("order_id")).first()[0]
    orders = contents.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    sold = broadcast_if_small(orders)
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return (pair_counts(contents, block_products)
            .join(sold.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(sold.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (together * float(total) / (a * b)).alias("lift")))
