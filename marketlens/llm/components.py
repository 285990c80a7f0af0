"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import settled


def join_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``doc_id``, ``component_id``) after joining components by ``links`` (``a``, ``b``).

    ``component_id`` is the smallest ``doc_id`` of a component, before and
    after. The links are first lifted to components; every component then
    points to the smallest one known to be connected, and links are rewritten
    to those targets until none is left between different components. Minima
    are combined before rows are exchanged, so a component with very many
    links is no burden for a single task.
    """
    at = labels.select(F.col("doc_id").alias("a"), F.col("component_id").alias("x"))
    to = labels.select(F.col("doc_id").alias("b"), F.col("component_id").alias("y"))
    edges = settled(links.join(at, "a").join(to, "b").filter("x != y")
                    .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct())
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        lowest = both.groupBy("x").agg(F.min("y").alias("y")) \
            .select(F.col("x").alias("node"), F.least("x", "y").alias("target"))
        # Two hops at once: a node goes where its own target goes.
        jump = lowest.select(F.col("node").alias("target"), F.col("target").alias("further"))
        moves = settled(lowest.join(jump, "target").select("node", F.col("further").alias("target")))
        labels = settled(labels.join(moves, labels.component_id == moves.node, "left")
                         .select("doc_id", F.coalesce("target", "component_id").alias("component_id")))
        start = moves.select(F.col("node").alias("x"), F.col("target").alias("new_x"))
        end = moves.select(F.col("node").alias("y"), F.col("target").alias("new_y"))
        edges = settled(edges.join(start, "x").join(end, "y").filter("new_x != new_y")
                        .select(F.least("new_x", "new_y").alias("x"),
                                F.greatest("new_x", "new_y").alias("y")).distinct())
    return labels
