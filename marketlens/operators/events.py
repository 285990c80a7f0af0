"""Order events: one row per order line, from the order exports.

An event is an order joined to one of its lines; an order without lines
gives one event with NULL line fields, and lines of unknown orders give no
event. Repeated export rows are kept and multiply, as they would on the
topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.schemas import EVENT_FIELDS

ORDER_FIELDS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                "order_delivered_customer_date", "order_estimated_delivery_date"]


def order_events(orders: DataFrame, lines: DataFrame,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """orders LEFT JOIN lines ON order_id, with the 11 event fields.

    ``carry`` names further order-level columns of ``orders`` to keep (for
    example customer places joined before the line fan-out).
    """
    line_part = lines.select(
        "order_id", F.col("order_item_id").cast("string").alias("order_item_id"),
        "product_id", "seller_id", "price", "freight_value")
    return (orders.select(*ORDER_FIELDS, *carry)
            .join(line_part, "order_id", "left")
            .select(*EVENT_FIELDS, *carry))


# Row ids given at the scans of the exports. A file scan reads its splits in
# the same order on every attempt, so these ids are stable under task
# retries, and they tell apart even identical repeated rows.
ORDER_ROW, LINE_ROW = "_order_row", "_line_row"


def publish_events(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Events as published, with scan-time row ids of their order and line.

    The item number stays an integer for the JSON body; ``_order_row`` and
    ``_line_row`` make a stable, unique tie-breaker for ordering events.
    """
    line_part = lines.select("order_id", "order_item_id", "product_id", "seller_id",
                             "price", "freight_value",
                             F.monotonically_increasing_id().alias(LINE_ROW))
    order_part = orders.select(*ORDER_FIELDS, F.monotonically_increasing_id().alias(ORDER_ROW))
    return (order_part.join(line_part, "order_id", "left")
            .select(*EVENT_FIELDS, ORDER_ROW, LINE_ROW))


def number_rows(df: DataFrame, *order: str, tiebreak: tuple[str, ...] = (),
                partitions: int | None = None) -> DataFrame:
    """Add ``position`` numbering the rows 1..N in ``order``.

    A global row_number would pull every row into one task. Instead the
    rows are range-partitioned and sorted within partitions (a distributed
    sort), tagged with an id that grows within each partition, and the
    lineage is cut with a reliable checkpoint so the ids cannot change on
    recomputation. Per-partition row counts (one row per partition, a
    bounded table) give each partition its starting position.

    ``tiebreak`` columns end the sort key. When they are unique per row (as
    the scan-time ids of ``publish_events`` are), the sort key is unique, so
    even one hot ``order`` value, or a third of all rows being identical
    copies, is split across range partitions.
    """
    keys = [F.col(c).asc_nulls_last() for c in order] + [F.col(c) for c in tiebreak]
    ranged = (df.repartitionByRange(partitions, *keys) if partitions
              else df.repartitionByRange(*keys))
    tagged = (ranged.sortWithinPartitions(*keys)
              .withColumn("_id", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_id", 33))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"))
    local = F.col("_id") - F.shiftleft(F.col("_part"), 33)
    return (tagged.join(F.broadcast(starts), "_part")
            .withColumn("position", (F.col("_start") + local + 1).cast("bigint"))
            .drop("_part", "_id", "_start"))
