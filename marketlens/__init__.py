"""marketlens: order analytics for an online marketplace on Apache Spark.

The library turns order exports and order-event messages into one enriched
order fact table and answers the sales questions of a dashboard over it.
Every step is a DataFrame transform, so the same code runs as a batch job
over exported tables or as a Structured Streaming query over a topic.

Subpackages:

* ``sources``   - readers for the exports (Parquet or CSV) and the topic
* ``functions`` - column expressions (score cleaning, delivery days, JSON codec)
* ``operators`` - DataFrame -> DataFrame building blocks (events, fact, views)
* ``sinks``     - Parquet, JDBC and topic writers
* ``streaming`` - streaming enrichment and live views
* ``plans``     - complete jobs that take a data folder and return a DataFrame
"""

__all__ = ["config", "schemas"]
