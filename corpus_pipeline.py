"""From raw documents to shards of training text.

Every stage takes (spark, docs, folder) and returns the documents it keeps, in
the columns it got; the last one adds each document's shard and place in it.
``folder`` holds the side tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import find_contamination
from marketlens.llm.mixing import mix_sources
from marketlens.llm.ngram_join import drop_near_copies
from marketlens.llm.quality import KEEP_SCORE, learn_quality, quality_score
from marketlens.llm.sharding import shuffle_into_shards
from marketlens.llm.tables import packed, read_table, stored, word_count


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, scores too low."""
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality_score(F.col("text"), model) >= KEEP_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near copies: documents with 80 % of their five-word shingles in common."""
    return drop_near_copies(docs)


def keep_unseen_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of a ``benchmark`` text."""
    found = find_contamination(docs.select(packed(docs).alias("doc"), "text"),
                               read_table(spark, folder, "benchmark"))
    return found.filter("n_hit = 0").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents until each source has its share of the words."""
    sized = docs.select(packed(docs).alias("doc"), "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sized).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))) \
        .select("doc.*")


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle everything into shards of equal row counts."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", keep_unseen_text),
    ("mixing sources to target weights", mix_to_weights),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the table ``documents``; each stage's result is stored and reread."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
