"""The whole order history: exports and topic messages together, each order line once.

The exports end where the topic begins, but the two overlap: a line may be in
both, and the topic may report it several times as its order moves on. The
history keeps one event per order and item number. A topic message beats the
exports, and the latest message beats earlier ones. Its fields count as they
are, NULLs included: a value that a newer message no longer has is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.events import order_events
from marketlens.operators.messages import decode_events, keep_where
from marketlens.schemas import EVENT_FIELDS

LINE_KEY = ["order_id", "order_item_id"]
MESSAGE_ORDER = ["timestamp", "partition", "offset"]


def one_per_key(rows: DataFrame, key: list[str], *order: str) -> DataFrame:
    """The greatest row of each ``key`` by ``order``; NULL keys count as values.

    Ties in ``order`` are settled by the remaining columns, so the result never
    depends on how rows are spread. The greatest row of a group combines on the
    map side: repeated rows of one key cost one row per task, not a hot task.
    """
    rest = [c for c in rows.columns if c not in key and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]) \
        .select(*rows.columns)


def latest_messages(topic: DataFrame, key: list[str]) -> DataFrame:
    """The event of each ``key``'s latest message, with the message's time, partition and offset.

    The latest time wins, then the greatest partition, then the greatest
    offset. Messages without a readable order_id are left out.
    """
    decoded = decode_events(topic, keep=tuple(MESSAGE_ORDER))
    return one_per_key(keep_where(decoded, F.col("order_id").isNotNull()), key, *MESSAGE_ORDER)


def order_history(orders: DataFrame, lines: DataFrame, topic: DataFrame) -> DataFrame:
    """One event per (order_id, order_item_id) over the exports and the topic.

    An order without lines has one event, with a NULL item number. Repeated
    export rows leave no trace. Columns: the 11 event fields.
    """
    # Repeated orders are dropped before the join, where they would multiply lines.
    exported = order_events(one_per_key(orders, ["order_id"]), lines)
    # The join leaves the exported lines spread by order_id. With the messages spread alike,
    # both meet where they are: only the messages are shuffled, not the exports again.
    live = latest_messages(topic, LINE_KEY).repartition("order_id")
    sources = exported.select(F.lit(False).alias("_live"), *EVENT_FIELDS).unionByName(
        live.select(F.lit(True).alias("_live"), *EVENT_FIELDS))
    return one_per_key(sources, LINE_KEY, "_live").select(*EVENT_FIELDS)


UNDELIVERABLE = ["delivered", "canceled", "unavailable"]


def overdue_orders(history: DataFrame, as_of) -> DataFrame:
    """Orders past their promised date on the day ``as_of`` and still on the way, per seller.

    A NULL status counts as on the way; an order without an estimated date is
    never overdue. Orders without lines appear under a NULL seller.
    """
    promised = F.to_date("order_estimated_delivery_date")
    waiting = F.col("order_delivered_customer_date").isNull() & \
        ~F.coalesce(F.col("order_status").isin(UNDELIVERABLE), F.lit(False))
    due = history.where(waiting & (promised < F.lit(as_of).cast("date")))
    return due.groupBy("order_id", "seller_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.min(promised)).alias("days_overdue"),
        F.count("order_item_id").alias("open_lines"),
        F.sum(F.col("price") + F.col("freight_value")).alias("open_value"))
