"""A stored order fact that takes in reviews which arrive after their orders.

Rows lie in one folder per purchase month and version. Late reviews mostly
concern recent orders, so an update writes a new version of a few months and
leaves the others as they are. A version is never changed once written: the
newest finished entry of the log names the folders that make up the fact, so
readers see the fact before an update or after it, and a crashed update leaves
no trace. One writer at a time.

Beside the fact's columns, each stored row keeps its message (partition and
offset) and whether it stems from a review, which tells an event that still
waits for its first review from one whose review has no readable score.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import columns as C
from marketlens.operators.enrich import clean_reviews
from marketlens.operators.quality import row_digest
from marketlens.schemas import FACT, FACT_COLUMNS
from marketlens.sinks.snapshots import finished_snapshots, snapshot_path

MESSAGE = ["partition", "offset"]
STORED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in FACT)}, " \
         "partition int, offset bigint, reviewed boolean"
REVIEWS = "order_id string, review_score int, digest binary, copies bigint"
MONTH = "month"


def _month() -> Column:
    return F.coalesce(F.date_format(C.month_start(), "yyyy-MM"), F.lit("undated"))


def _counted(reviews: DataFrame) -> DataFrame:
    """Review rows as (order_id, review_score, digest, copies): equal rows once, with their number."""
    scored = clean_reviews(reviews.select("*", row_digest(reviews).alias("digest")), "digest")
    return scored.groupBy("order_id", "review_score", "digest").agg(F.count(F.lit(1)).alias("copies"))


class ReviewedFact:
    """The fact stored in ``folder``; empty until the first ``append``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _log(self) -> tuple[int, dict[str, str | None]]:
        """Number of the newest entry, and the folders it names: fact rows with their month, reviews with None."""
        numbers = finished_snapshots(self.spark, f"{self.folder}/log")
        if not numbers:
            return -1, {}
        # One row for each month's version and each set of reviews: a small table.
        entry = self.spark.read.parquet(snapshot_path(f"{self.folder}/log", numbers[0])).collect()
        return numbers[0], {r.path: r.month for r in entry}

    def _commit(self, number: int, paths: dict[str, str | None]) -> None:
        self.spark.createDataFrame(list(paths.items()), "path string, month string").coalesce(1) \
            .write.parquet(snapshot_path(f"{self.folder}/log", number))

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Store ``rows`` as a new version; its folder of each month."""
        path = f"{self.folder}/rows/{uuid4().hex}"
        (rows.withColumn(MONTH, _month()).hint("rebalance", MONTH)
         .write.partitionBy(MONTH).parquet(path))
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        root = hadoop.Path(path)
        names = [s.getPath().getName() for s in
                 root.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(root)]
        return {f"{path}/{n}": n.partition("=")[2] for n in names if n.startswith(f"{MONTH}=")}

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(*paths) if paths else self.spark.createDataFrame([], STORED)

    def is_empty(self) -> bool:
        """Whether nothing was stored yet."""
        return self._log()[0] < 0

    def rows(self) -> DataFrame:
        """The stored fact, in the fact's 17 columns."""
        return self._read([p for p, month in self._log()[1].items() if month]).select(*FACT_COLUMNS)

    def append(self, rows: DataFrame, reviews: DataFrame) -> None:
        """Add fact rows with their message and ``reviewed`` mark; ``reviews`` went into them."""
        number, paths = self._log()
        seen = f"{self.folder}/reviews/{uuid4().hex}"
        _counted(reviews).write.parquet(seen)
        self._commit(number + 1, {**paths, seen: None, **self._write(rows)})

    def take_in(self, reviews: DataFrame) -> None:
        """Bring those rows of ``reviews`` into the fact that it does not know yet.

        An event without a review gives up its row without a score for one row
        for each new review; one with reviews gains a row for each. Reviews are
        told apart by all their columns, and equal rows by their number, so the
        same table taken in twice changes nothing.
        """
        number, paths = self._log()
        known = self.spark.read.schema(REVIEWS).parquet(*[p for p, month in paths.items() if not month]) \
            .groupBy("digest").agg(F.sum("copies").alias("known"))
        fresh = f"{self.folder}/reviews/{uuid4().hex}"
        (_counted(reviews).join(known, "digest", "left")
         .withColumn("copies", F.col("copies") - F.coalesce("known", F.lit(0))).where("copies > 0")
         .drop("known").write.parquet(fresh))
        late = self.spark.read.schema(REVIEWS).parquet(fresh)
        if late.isEmpty():
            return
        orders = late.select("order_id").distinct()
        rows = self._read([p for p, month in paths.items() if month])
        touched = {r[0] for r in rows.join(orders, "order_id", "left_semi").select(_month()).distinct().collect()}
        old = [p for p, month in paths.items() if month in touched]
        rows = self._read(old)
        events = rows.join(orders, "order_id", "left_semi").dropDuplicates(MESSAGE).drop("review_score", "reviewed")
        added = (events.join(late.drop("digest"), "order_id")
                 .withColumn("reviewed", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))))
        kept = rows.where("reviewed").unionByName(
            rows.where("not reviewed").join(orders, "order_id", "left_anti"))
        written = self._write(kept.unionByName(added.select(*kept.columns))) if old else {}
        self._commit(number + 1, {**{p: m for p, m in paths.items() if p not in old}, fresh: None, **written})
