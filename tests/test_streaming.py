"""Stream equals batch, over any split into micro-batches and across restarts."""

import os

import pytest
from pyspark.sql import functions as F
from marketlens.sinks import ledger
from marketlens.sources.exports import Exports
from tests.helpers import rows


def _land(spark, root, landing, parts):
    """Copy the topic export into ``landing`` as one file per group of partitions."""
    topic = Exports(spark, root).topic
    for i, group in enumerate(parts):
        (topic.where(F.col("partition").isin(group)).coalesce(1)
         .write.mode("overwrite").parquet(f"{landing}/part={i}"))


def test_messages_are_remembered_as_ranges(spark, monkeypatch):
    monkeypatch.setattr(ledger, "OFFSETS_PER_SPAN", 10)
    seen = [(0, i) for i in range(3, 25)] + [(1, i) for i in (0, 1, 5, 9, 10, 11)]
    topic = spark.createDataFrame([(p, i) for p in (0, 1, 2) for i in range(30)], "partition int, offset bigint")
    ranges = ledger.message_ranges(spark.createDataFrame(seen * 2, topic.schema))
    assert rows(ranges.collect()) == rows(
        [(0, 0, 3, 9), (0, 1, 10, 19), (0, 2, 20, 24), (1, 1, 10, 11), *((1, 0, i, i) for i in (0, 1, 5, 9))])
    new = {tuple(r) for r in ledger.without(topic, ranges).collect()}
    assert new == {(p, i) for p in (0, 1, 2) for i in range(30)} - set(seen)
