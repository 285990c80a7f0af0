"""Scores by rank over very many rows, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def smaller_rows(rows: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` and how many rows hold a strictly smaller one (``smaller``).

    NULL is smaller than any value. Rows are counted per value; the values are
    then sorted over many tasks, and the tasks' totals, one row each, say how many
    rows lie before each task's values.
    """
    value = F.asc_nulls_first(column)
    counts = (rows.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
              .repartitionByRange(value).withColumn("_part", F.spark_partition_id()).checkpoint())
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = counts.groupBy("_part").agg(F.sum("_rows").alias("_rows")).select("_part", before.alias("_before"))
    within = F.sum("_rows").over(Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
    return counts.join(F.broadcast(parts), "_part").select(
        column, (F.col("_before") + F.coalesce(within, F.lit(0))).alias("smaller"))


def rank_score(rows: DataFrame, column: str, total: int, classes: int = 5) -> Column:
    """A score from 1 to ``classes`` (best) by how large a share of all ``total`` rows is smaller.

    Equal values get equal scores. Only the smallest value of each score reaches the driver.
    """
    reached = F.floor(F.lit(classes) * F.col("smaller") / F.lit(max(total, 1))).cast("int")
    starts = smaller_rows(rows, column).groupBy(reached.alias("_score")).agg(F.min(column).alias("_from"))
    score = F.lit(1)
    for start in starts.where("_score > 0").orderBy("_score").collect():
        score = F.when(F.col(column) >= F.lit(start["_from"]), F.lit(start["_score"] + 1)).otherwise(score)
    return score
