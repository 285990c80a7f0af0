"""Reviews that arrive after their orders were stored."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import new_run_dir
from marketlens.operators.enrich import clean_reviews, enrich_events
from marketlens.operators.messages import decode_events
from marketlens.plans.fact import side_tables
from marketlens.sinks.reviewed_fact import MESSAGE, ReviewedFact
from marketlens.sources.exports import Exports

FIRST_CUTOFF = datetime(2026, 8, 1)


def add_late_reviews_to_fact(spark: SparkSession, root: str, cutoff: datetime | str = FIRST_CUTOFF,
                             store: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Bring the stored fact of the topic up to date with the reviews export.

    A first run stores the fact of all topic messages with the reviews answered
    up to ``cutoff``. Every run then takes in the reviews that the stored fact
    does not know yet, and returns the whole fact. ``store`` is the fact's folder,
    to be given again on the next run; ``source`` is a batch frame of topic rows
    that replaces the topic's export in ``root``.
    """
    exports = Exports(spark, root)
    stored = ReviewedFact(spark, store or new_run_dir(spark, "reviewed_fact"))
    if stored.is_empty():
        answered = F.col("review_answer_timestamp") <= F.lit(str(cutoff)).cast("timestamp_ntz")
        early = exports.reviews.where(answered)
        sides = side_tables(spark, root)
        sides.reviews = clean_reviews(early).select("order_id", "review_score", F.lit(True).alias("reviewed"))
        events = decode_events(exports.topic if source is None else source)
        rows = enrich_events(events, sides, keep=(*MESSAGE, "reviewed"))
        stored.append(rows.fillna(False, ["reviewed"]), early)
    stored.take_in(exports.reviews)
    return stored.rows()
