"""Checks on the exports before and after enrichment.

They count what the enrichment silently absorbs: keys that find no partner
in a left join, repeated export rows, lines of unknown orders and orders
with several reviews (which multiply fact rows). Every check is an
aggregation or an anti join, so none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.translate import SOURCE, dictionary


def _hits(keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-NULL keys of a side table, each with a marker column."""
    return (keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
            .withColumn(flag, F.lit(True)))


def unmatched_keys(events: DataFrame, customers: DataFrame, products: DataFrame,
                   sellers: DataFrame, reviews: DataFrame,
                   category_names: DataFrame) -> DataFrame:
    """Per side, events with a key and events whose key finds no partner.

    'translation' counts events whose product matched with a non-NULL
    category, and whether that category is in the dictionary.
    """
    product_side = (products.select("product_id", F.col("product_category_name").alias("_category"))
                    .withColumn("_product_hit", F.lit(True)))
    marked = (events
              .join(_hits(customers, "customer_id", "_customer_hit"), "customer_id", "left")
              .join(product_side, "product_id", "left")
              .join(_hits(sellers, "seller_id", "_seller_hit"), "seller_id", "left")
              .join(_hits(reviews, "order_id", "_review_hit"), "order_id", "left"))
    lookup = dictionary(category_names).select(F.col(SOURCE).alias("_category"),
                                               F.lit(True).alias("_translation_hit"))
    marked = marked.join(lookup, "_category", "left")

    def side(key: F.Column, hit: str):
        keyed = F.count(F.when(key, 1))
        unmatched = F.count(F.when(key & F.col(hit).isNull(), 1))
        return keyed, unmatched

    sides = {
        "customer": side(F.col("customer_id").isNotNull(), "_customer_hit"),
        "product": side(F.col("product_id").isNotNull(), "_product_hit"),
        "seller": side(F.col("seller_id").isNotNull(), "_seller_hit"),
        "review": side(F.col("order_id").isNotNull(), "_review_hit"),
        "translation": side(F.col("_product_hit").isNotNull() & F.col("_category").isNotNull(),
                            "_translation_hit"),
    }
    aggs = []
    for name, (keyed, unmatched) in sides.items():
        aggs += [keyed.alias(f"{name}_keyed"), unmatched.alias(f"{name}_unmatched")]
    totals = marked.agg(*aggs)
    stacked = ", ".join(f"'{n}', {n}_keyed, {n}_unmatched" for n in sides)
    return totals.selectExpr(
        f"stack({len(sides)}, {stacked}) AS (side, keyed_events, unmatched_events)")


def multi_review_orders(reviews: DataFrame) -> DataFrame:
    """Orders with two or more review rows and their number of distinct score texts."""
    return (reviews.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("review_rows"),
                 F.count_distinct("review_score").alias("scores"))
            .where(F.col("review_rows") >= 2))


def orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order_id matches no order (all line columns unchanged)."""
    known = orders.select("order_id").where(F.col("order_id").isNotNull())
    return lines.join(known, "order_id", "left_anti").select(*lines.columns)


ROW_JSON = {"ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's JSON form, timestamps to the microsecond: equal exactly when the rows are.

    The JSON keeps every column, NULLs included (written as null, unlike an
    empty text), so two rows share a digest only if all their values match.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                                    ROW_JSON), 256))


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Total, distinct and repeated rows of one table (NULLs equal to each other).

    Rows are compared through their digest, so the shuffle carries 32 bytes
    per row rather than whole rows (review comments run to thousands of
    characters). Identical rows are first collapsed on the map side, so a
    row repeated many times costs one partial count per task, not a hot
    group.
    """
    groups = df.groupBy(row_digest(df).alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").alias("total_rows"),
                      F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows"))
        .cast("bigint").alias("repeated_rows"))
