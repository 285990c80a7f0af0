"""Every dashboard view kept current while orders stream in.

The stream adds each micro-batch to running totals (see ``operators.totals``).
Orders, customers and sellers count once per group over the whole stream: the
state store remembers which ones each group has seen, so a micro-batch costs
its own rows and one look-up each, never a second look at earlier rows. The
totals hold one row per day, city, category and score; after every micro-batch
they are written as a snapshot, from which all views are read.

Use the RocksDB state store at scale: the state grows with the distinct orders,
customers and sellers of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import totals as tt
from marketlens.sinks.snapshots import finished_snapshots, newest_snapshot, snapshot_path
from marketlens.streaming.fact_stream import Trigger


def new_entries(fact_stream: DataFrame) -> DataFrame:
    """Contributions of streaming fact rows, each member of a group only the first time."""
    listed = tt.entries(fact_stream)
    members = listed.where("counted is not null").dropDuplicates(tt.MEMBER)
    return members.unionByName(listed.where("counted is null"))


def start_totals(fact_stream: DataFrame, out: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Write the totals of all fact rows so far to ``out`` after each micro-batch.

    A replayed micro-batch adds to the totals before it and rewrites its own
    snapshot, so it never counts twice.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        summed = tt.totals(batch, members_once=True)  # see new_entries
        earlier = [n for n in finished_snapshots(session, out) if n < batch_id]
        if earlier:
            summed = tt.added(session.read.parquet(snapshot_path(out, earlier[0])), summed)
        summed.write.mode("overwrite").parquet(snapshot_path(out, batch_id))

    writer = (new_entries(fact_stream).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(add))
    return trigger.apply(writer).start()


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals after the last finished micro-batch; readable while the stream runs."""
    newest = newest_snapshot(spark, out)
    if newest is None:
        raise FileNotFoundError(f"no finished snapshot in {out}")
    return spark.read.parquet(newest)
