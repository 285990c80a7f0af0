"""Round trips: published events, CSV exports and the database sink."""

import json

from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import events as ev
from marketlens.operators.messages import decode_events
from marketlens.plans import quality
from marketlens.plans.fact import order_fact
from marketlens.sources.exports import Exports, read_table as read_export
from tests import fixtures
from tests.helpers import rows


def test_number_rows_splits_a_hot_value(spark):
    # One value holds most rows: positions must still be 1..N in order.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("row"))
    numbered = ev.number_rows(df, "k", tiebreak=("row",), partitions=8)
    sizes = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 5000 * 0.8
    numbered = numbered.collect()
    assert sorted(r.position for r in numbered) == list(range(1, 5001))
    by_pos = sorted(numbered, key=lambda r: r.position)
    assert [r.k for r in by_pos] == sorted(r.k for r in numbered)


def test_csv_exports_keep_multiline_comments(spark, scratch):
    reviews = spark.createDataFrame(fixtures.REVIEWS, schemas.REVIEWS)
    (reviews.select([F.col(c).cast("string") for c in reviews.columns]).coalesce(1)
     .write.option("header", "true").option("escape", '"').csv(f"{scratch}/order_reviews.csv"))
    back = read_export(spark, f"{scratch}/order_reviews.csv", "order_reviews", "csv")
    assert back.count() == len(fixtures.REVIEWS)
    assert back.where("review_id = 'r2'").first().review_comment_message == \
        'line one\r\nline "two", end'
    scores = {r.review_id: r.review_score
              for r in quality.clean_review_scores(spark, scratch, fmt="csv").collect()}
    assert scores == {"r1": 5, "r2": 3, "r3": 5, "r4": None}


def test_review_score_text(spark):
    texts = ["5", " 4", "0", "n/a", "", None, "4.0", "abc", "12"]
    df = spark.createDataFrame([(t,) for t in texts], "review_score string")
    from marketlens.functions.columns import review_score_int
    got = [r[0] for r in df.select(review_score_int()).collect()]
    assert got == [5, 4, 0, None, None, None, None, None, 12]


def test_csv_exports_read_like_parquet(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    parquet = Exports(spark, root)
    for name in schemas.TABLES:
        if name == "event_messages":
            continue
        df = parquet.table(name)
        (df.select([F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c)
                    if dict(df.dtypes)[c] == "timestamp_ntz" else F.col(c).cast("string").alias(c)
                    for c in df.columns])
         .write.option("header", "true").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(f"{scratch}/{name}.csv"))
    csv = Exports(spark, scratch, fmt="csv")

    def blank_as_null(rs):
        # CSV cannot tell an empty text from a missing one.
        return rows([tuple(None if v == "" else v for v in r) for r in rs])

    for name in schemas.TABLES:
        if name == "event_messages":
            continue
        assert blank_as_null(csv.table(name).collect()) == \
            blank_as_null(parquet.table(name).collect()), name
    assert rows(order_fact(spark, scratch, fmt="csv").collect()) == \
        rows(order_fact(spark, root).collect())
