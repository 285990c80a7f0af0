"""A Parquet sink that knows which topic messages its rows came from."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import FACT, FACT_COLUMNS
from marketlens.sinks.parquet import write_fact

MESSAGE = ["partition", "offset"]
OFFSETS_PER_SPAN = 1_000_000


def _span() -> Column:
    return F.floor(F.col("offset") / OFFSETS_PER_SPAN).alias("span")


def message_ranges(messages: DataFrame) -> DataFrame:
    """The messages' offsets as ranges (partition, span, first, last), none reaching over a span's end.

    A topic is mostly read without gaps, so a span of offsets is one row. Only
    in a span with gaps each message has a row of its own.
    """
    ids = messages.select("partition", _span(), "offset").distinct()
    spans = ids.groupBy("partition", "span").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.count(F.lit(1)).alias("held"))
    whole = F.col("held") == F.col("last") - F.col("first") + 1
    single = ids.join(spans.where(~whole).select("partition", "span"), ["partition", "span"]) \
        .select("partition", "span", F.col("offset").alias("first"), F.col("offset").alias("last"))
    return spans.where(whole).drop("held").unionByName(single)


def without(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """``messages`` that lie in none of the ranges ``seen``."""
    known = seen.select(*[F.col(c).alias(f"_{c}") for c in ("partition", "span", "first", "last")])
    inside = (F.col("partition") == F.col("_partition")) & (F.floor(F.col("offset") / OFFSETS_PER_SPAN) == F.col("_span")) \
        & F.col("offset").between(F.col("_first"), F.col("_last"))
    return messages.join(known, inside, "left_anti")


class Ledger:
    """Fact rows in ``sink`` and, in ``log``, the messages behind them, as ranges of offsets.

    An append writes its rows to a folder of their own, then its message ids,
    and last a one-file entry that names both. Only entries count: whatever a
    crashed run left behind is never read, and its messages are taken up again.
    """

    def __init__(self, spark: SparkSession, sink: str, log: str):
        self.spark, self.sink, self.log = spark, sink, log

    def _entries(self) -> list[str]:
        """Names of all finished appends; there is one for each run or micro-batch."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(f"{self.log}/entries")
        store = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(folder):
            return []
        names = [s.getPath().getName() for s in store.listStatus(folder)]
        return sorted(n for n in names if store.exists(hadoop.Path(f"{self.log}/entries/{n}/_SUCCESS")))

    def append(self, messages: DataFrame, enrich: Callable[[DataFrame], DataFrame]) -> None:
        """Add the fact rows of all ``messages`` that are not in the sink yet.

        A message that comes twice in ``messages`` (say, from two overlapping
        exports of the topic) counts once.
        """
        messages = messages.dropDuplicates(MESSAGE)
        done = [f"{self.log}/ids/{name}" for name in self._entries()]
        if done:
            messages = without(messages, messages.sparkSession.read.parquet(*done))
        name = uuid4().hex
        message_ranges(messages).write.parquet(f"{self.log}/ids/{name}")
        write_fact(enrich(messages), f"{self.sink}/{name}")
        messages.sparkSession.range(1).coalesce(1).select(F.lit(name).alias("name")) \
            .write.parquet(f"{self.log}/entries/{name}")

    def rows(self) -> DataFrame:
        """The sink's fact rows."""
        folders = [f"{self.sink}/{name}" for name in self._entries()]
        if not folders:
            return self.spark.createDataFrame([], FACT)
        return self.spark.read.schema(FACT).parquet(*folders).select(*FACT_COLUMNS)
