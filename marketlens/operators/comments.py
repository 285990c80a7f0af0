"""Words in review comments, and the scores they go with."""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import columns as C

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
CATEGORY = "product_category_name"


def comment_words(*texts: str | None) -> list[str]:
    """Distinct words of some texts: runs of letters and their accents, in lower case, canonically composed."""
    return sorted({unicodedata.normalize("NFC", word.lower()) for text in texts if text for word in WORD.findall(text)})


@F.pandas_udf(T.ArrayType(T.StringType()))
def words_in(titles: pd.Series, messages: pd.Series) -> pd.Series:
    """``comment_words`` of each review."""
    return pd.Series([comment_words(*pair) for pair in zip(titles, messages)])


def words_by_category(reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """For each category and word: reviews that hold it, their mean score, and its gap to the category's mean.

    ``categories`` lists (order_id, category) pairs; a review counts in each
    category of its order, and under NULL when the order is unknown. Identical
    review rows and reviews without a readable score are dropped. A negative
    gap marks a complaint.
    """
    scored = (reviews.distinct().withColumn("_score", C.review_score_int()).where("_score IS NOT NULL")
              .select("order_id", "_score", "review_comment_title", "review_comment_message")
              .join(categories.distinct(), "order_id", "left"))
    means = scored.groupBy(F.col(CATEGORY).alias("_category")).agg(F.avg("_score").alias("_mean"))
    spoken = scored.where("review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL")
    counts = (spoken.select(CATEGORY, "_score",
                            F.explode(words_in("review_comment_title", "review_comment_message")).alias("word"))
              .groupBy(CATEGORY, "word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("_score").alias("avg_review_score")))
    return counts.join(means, F.col(CATEGORY).eqNullSafe(F.col("_category"))).select(
        CATEGORY, "word", "reviews", "avg_review_score", (F.col("avg_review_score") - F.col("_mean")).alias("score_gap"))
