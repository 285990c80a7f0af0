"""Category translation through the category dictionary.

The dictionary maps a source-language category name (first column) to an
English name (second column). A name listed twice keeps its greatest
translation in byte order, so a product never multiplies. A NULL or unknown
category translates to NULL, never to the untranslated name. Matching is
byte for byte: case and blanks matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small

SOURCE, TARGET = "source_name", "translated_name"


def dictionary(category_names: DataFrame) -> DataFrame:
    """One row per source name: (source_name, translated_name)."""
    src, dst = category_names.columns[:2]
    return (category_names
            .where(F.col(src).isNotNull())
            .groupBy(F.col(src).alias(SOURCE))
            .agg(F.max(dst).alias(TARGET)))


def translate_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """(product_id, product_category_name) with the category translated."""
    lookup = broadcast_if_small(dictionary(category_names), bound=category_names)
    return (products.select("product_id", "product_category_name")
            .join(lookup, products["product_category_name"] == lookup[SOURCE], "left")
            .select("product_id", F.col(TARGET).alias("product_category_name")))


def untranslated_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Category names used by products that the dictionary cannot translate."""
    lookup = broadcast_if_small(dictionary(category_names).select(SOURCE), bound=category_names)
    used = products.where(F.col("product_category_name").isNotNull())
    return (used.join(lookup, used["product_category_name"] == lookup[SOURCE], "left_anti")
            .groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("products")))


def register_translate_function(spark: SparkSession, category_names: DataFrame,
                                name: str = "translate_udf",
                                view: str = "marketlens_category_dictionary") -> str:
    """Register ``name(category)`` as a SQL function in the session.

    The function is a SQL function over a temporary view of the dictionary,
    not Python: Catalyst rewrites each call into a join with the view, so
    it runs in the JVM with the rest of the query.
    """
    dictionary(category_names).createOrReplaceTempView(view)
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    spark.sql(
        f"CREATE TEMPORARY FUNCTION {name}(category STRING) RETURNS STRING "
        f"RETURN (SELECT max({TARGET}) FROM {view} WHERE {SOURCE} = category)")
    return name
