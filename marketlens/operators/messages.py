"""Order-event messages: decoding, quarantine and feed health.

Input frames have the topic's columns (key, value, topic, partition,
offset, timestamp, timestampType), as a Kafka source or an export of the
topic delivers them; a message is identified by (partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import messages as M
from marketlens.schemas import EVENT_FIELDS

PARSED = "_message"


def keep_where(df: DataFrame, condition: F.Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, tested after ``df``'s projections.

    A plain filter on a decoded column is pushed below the projections that
    decode it, with the decoding inlined into the filter, so every message
    would be parsed twice. Exploding a one-or-zero-element array is a
    generator, which the optimizer does not move, so the test reads the
    already computed columns.
    """
    flag = "_keep"
    marks = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(marks).alias(flag)).drop(flag)


def _typed(topic: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Topic rows with the parsed message, each key's node and its JSON type."""
    parsed = topic.select(*keep, M.parse_message(M.message_text(F.col("value"))).alias(PARSED))
    nodes = parsed.select(*keep, PARSED, *M.field_nodes(F.col(PARSED)))
    return nodes.select("*", *M.field_types())


def decode_events(topic: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One typed event per message: ``keep`` columns plus the 11 event fields.

    A message that is not one JSON object gives an event with all fields
    NULL; redelivered copies stay separate rows.
    """
    return _typed(topic, keep).select(*keep, *M.decode_fields())


def events_of(decoded: DataFrame, drop_broken: bool = False) -> DataFrame:
    """The event fields of decoded messages; ``drop_broken`` drops NULL order ids."""
    events = decoded.select(*EVENT_FIELDS)
    return keep_where(events, F.col("order_id").isNotNull()) if drop_broken else events


def quarantine(topic: DataFrame) -> DataFrame:
    """Messages that cannot become a usable event, with the first reason.

    'unparseable': empty or not one complete JSON object; 'no_order_id':
    order_id missing, null, NaN or not a string; 'bad_field': another known
    key holds a value of the wrong kind. Good messages give no row.
    """
    typed = _typed(topic, ("partition", "offset", "value"))
    reason = (F.when(F.col(PARSED).isNull(), F.lit("unparseable"))
              .when(~M.has_order_id(), F.lit("no_order_id"))
              .when(M.bad_field(), F.lit("bad_field")))
    flagged = typed.select("partition", "offset",
                           M.message_text(F.col("value")).alias("raw"), reason.alias("reason"))
    return keep_where(flagged, F.col("reason").isNotNull())


def _first_copy() -> F.Column:
    # The earliest copy: by timestamp, then partition, then offset.
    return F.min(F.struct("timestamp", "partition", "offset"))


def redelivered(topic: DataFrame) -> DataFrame:
    """Message values held by two or more messages, with their first copy.

    Repeated values are found first by counting digests, which combine on the
    map side; only their messages, usually few, are then compared in full.
    """
    digest = F.unhex(F.sha2(F.col("value"), 256))
    filled = topic.where(F.length("value") > 0).withColumn("_digest", digest)
    repeated = (filled.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select("_digest"))
    copies = (filled.join(repeated, "_digest", "left_semi")
              .groupBy("value")
              .agg(F.count(F.lit(1)).alias("copies"), _first_copy().alias("first"))
              .where(F.col("copies") >= 2))
    return copies.select(M.message_text(F.col("value")).alias("value"), "copies",
                         F.col("first.partition").alias("first_partition"),
                         F.col("first.offset").alias("first_offset"))


def late(topic: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Messages published more than ``max_lag_seconds`` after their purchase."""
    decoded = decode_events(topic, keep=("partition", "offset", "timestamp"))
    lag = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("timestamp"))
    lagged = decoded.select("partition", "offset", "order_id", lag.alias("lag_seconds"))
    return keep_where(lagged, F.col("lag_seconds") > max_lag_seconds)


def per_publish_day(topic: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Daily message counts with broken, redelivered and late messages.

    A message is redelivered when an earlier copy (by timestamp, partition,
    offset) has the same value bytes. Instead of a window over each value,
    which would put every copy of a value in one task, first copies are
    counted per day from a pre-aggregated table and subtracted from the
    day's messages.
    """
    decoded = decode_events(topic, keep=("timestamp",))
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"),
                                  F.col("timestamp"))
    daily = decoded.groupBy(F.to_date("timestamp").alias("publish_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("order_id").isNull(), 1)).alias("broken"),
        F.count(F.when(lag_micros > max_lag_seconds * 1_000_000, 1)).alias("late"))
    # Copies are found by a SHA-256 digest of the value: equal digests mean
    # equal bytes (a collision is far less likely than a hardware error), and
    # the shuffle carries 32 bytes per message instead of the whole body.
    firsts = (topic.groupBy(F.unhex(F.sha2(F.col("value"), 256)).alias("_digest"))
              .agg(F.min("timestamp").alias("first"))
              .groupBy(F.to_date("first").alias("publish_date"))
              .agg(F.count(F.lit(1)).alias("first_copies")))
    return (daily.join(firsts, "publish_date", "left")
            .select("publish_date", "messages", "broken",
                    (F.col("messages") - F.coalesce(F.col("first_copies"), F.lit(0)))
                    .alias("redelivered"),
                    "late"))
