"""Where each order stands now, kept per order as messages arrive.

The state store holds the latest message of every order: the latest time, then
the greatest partition, then the greatest offset. This is a maximum, so the
result does not depend on how messages are split into micro-batches or in which
order they are processed. No order leaves the state for being old. After each
micro-batch only the orders that it touched are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.history import MESSAGE_ORDER, one_per_key
from marketlens.operators.messages import decode_events, keep_where
from marketlens.sinks.snapshots import LatestRows
from marketlens.streaming.fact_stream import Trigger

STATUS_FIELDS = ["customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
                 "order_estimated_delivery_date"]


def latest_status(topic_stream: DataFrame) -> DataFrame:
    """The latest message of each order over a stream of topic rows, as a streaming aggregation."""
    decoded = decode_events(topic_stream, keep=tuple(MESSAGE_ORDER)) \
        .select("order_id", *MESSAGE_ORDER, *STATUS_FIELDS)
    return one_per_key(keep_where(decoded, F.col("order_id").isNotNull()), ["order_id"], *MESSAGE_ORDER)


def status_store(spark: SparkSession, folder: str) -> LatestRows:
    """The stored status of all orders in ``folder``."""
    return LatestRows(spark, folder, lambda rows: one_per_key(rows, ["order_id"], *MESSAGE_ORDER))


def current_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's status after the last finished micro-batch; readable while the stream runs."""
    return status_store(spark, folder).rows().select("order_id", *STATUS_FIELDS,
                                                     F.col("timestamp").alias("last_message"))


def start_status(status: DataFrame, folder: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep ``folder`` current with the orders that each micro-batch touches."""
    def store(changed: DataFrame, batch_id: int) -> None:
        status_store(changed.sparkSession, folder).add(changed, batch_id)

    writer = (status.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(store))
    return trigger.apply(writer).start()
