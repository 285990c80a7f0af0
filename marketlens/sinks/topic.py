"""Publishing order events to the order-event topic.

With a Kafka connector on the classpath, ``publish_to_kafka`` writes each
event as one unkeyed message. Without a broker, ``publish_to_folder`` writes
the same message bodies as text lines, one per event, in publishing order
(files are range partitions of the purchase time, lines follow it within a
file), which a file-based stream can replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_to_kafka(events: DataFrame, servers: str, topic: str,
                     options: dict | None = None) -> None:
    """Write ``events.value`` to ``topic``, unkeyed.

    Needs the spark-sql-kafka connector; Kafka's producer delivers at least
    once, so a retried task may publish a message twice.
    """
    writer = (events.select(F.col("value").cast("binary").alias("value"))
              .write.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_to_folder(events: DataFrame, path: str) -> str:
    """Write ``events.value`` as text lines ordered by ``position``."""
    (events.sortWithinPartitions("position").select("value")
     .write.mode("errorifexists").text(path))
    return path
