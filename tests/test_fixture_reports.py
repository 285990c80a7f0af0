"""Hand-computed answers of the reports and checks, NULL groups and repeated rows included."""

import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import messages as topic_messages
from marketlens.plans import fact, quality, reports
from marketlens.sources.exports import Exports
from tests import fixtures
from tests.helpers import rows

JAN = datetime.date(2020, 1, 1)
FIRST, SECOND = datetime.date(2020, 1, 1), datetime.date(2020, 1, 2)

# Order o1 gives four fact rows (two lines, two reviews), each with its own total.
EXPECTED = {
    "avg_delivery_time_by_state": [("AA", 2.0, 4), ("BB", 7.0, 1), (None, None, 0)],
    "delivery_time_by_category": [("books", 2.0), ("games", 7.0), (None, None)],
    "review_score_by_delivery_days": [(2, 4.0, 1), (7, 5.0, 1), (None, None, 2)],
    "daily_orders_by_state": [("AA", FIRST, 1), ("AA", SECOND, 1), ("BB", FIRST, 1), (None, SECOND, 1)],
    "orders_by_hour": [(6, 1, 1), (7, 1, 1), (13, 1, 1), (23, 1, 4)],
    "monthly_category_revenue": [(JAN, "books", 1, D("48.00")), (JAN, "games", 1, D("25.00")),
                                 (JAN, None, 2, D("8.00"))],
    "orders_by_status": [("delivered", 2, D("73.00")), ("shipped", 1, D("8.00")), ("canceled", 1, None)],
    "customers_per_state": [("AA", 1, 2), ("BB", 1, 1), (None, 1, 1)],
    "seller_state_summary": [("AA", 1, 3, D("57.00")), ("CC", 1, 1, D("24.00")), (None, 0, 1, None)],
    "state_to_state_flows": [("AA", "AA", 1, D("24.00")), ("AA", "BB", 1, D("25.00")), ("AA", None, 1, D("8.00")),
                             ("CC", "AA", 1, D("24.00")), (None, "AA", 1, None)],
    "category_summary_by_state": [("AA", "books", 1, D("48.00")), ("AA", None, 1, None),
                                  ("BB", "games", 1, D("25.00")), (None, None, 1, D("8.00"))],
    "state_filter_values": [("AA",), ("BB",), (None,)],
    "city_filter_values": [("riverton",), (None,)],
    "seller_delivery_performance": [("s1", "AA", 2, 1, 11 / 3, 0.5), ("s2", "CC", 1, 0, 2.0, 0.0)],
    "category_review_trend": [(JAN, "books", 4.0, 1), (JAN, "games", 5.0, 1)],
    "repeat_customers_per_state": [("AA", 1, 1), ("BB", 1, 0)],
    "freight_share_by_category": [("books", 2, D("4.00"), D("24.00"), 4 / 24), ("games", 1, D("5.00"), D("25.00"), 0.2),
                                  (None, 1, D("1.00"), D("8.00"), 0.125)],
    "review_response_time": [(5, 2, 24.0), (3, 1, 24.0), (None, 1, 24.0)],
    "seller_review_scores": [("s1", "AA", 13 / 3, 2), ("s2", "CC", 4.0, 1)],
}


@pytest.fixture(scope="module")
def root(spark):
    import tempfile
    return fixtures.write_exports(spark, tempfile.mkdtemp(prefix="run-"))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, root, name):
    assert rows(getattr(reports, name)(spark, root).collect()) == rows(EXPECTED[name])


@pytest.fixture(scope="module")
def dirty(spark):
    """The fixture with repeated rows, rows a microsecond apart, an orphan line and failed orders."""
    import tempfile
    o1, o2, o3, o4 = fixtures.ORDERS
    later = (*o2[:3], o2[3] + datetime.timedelta(microseconds=1), *o2[4:])
    line = fixtures.LINES[0]
    extra = [(order, item, "p1", seller, *line[4:]) for order, item, seller in
             (("o3", 1, "s1"), ("o3", 2, "s1"), ("o3", 1, None), ("gone", 1, "s1"), (None, 1, "s1"))]
    return fixtures.write_exports(spark, tempfile.mkdtemp(prefix="run-"), {
        "shop_orders": [o1, o2, later, o3, o3, o4], "order_lines": [*fixtures.LINES, line, *extra]})


def test_repeated_rows_are_exact_to_the_microsecond(spark, dirty):
    found = {r.table_name: tuple(r)[1:] for r in quality.duplicate_export_rows(spark, dirty).collect()}
    assert found == {"shop_orders": (6, 5, 1), "order_lines": (10, 9, 1), "order_reviews": (4, 4, 0)}


def test_orphan_lines_keep_their_columns(spark, dirty):
    found = quality.orphan_order_lines(spark, dirty)
    assert found.columns == schemas.TABLES["order_lines"].fieldNames()
    assert sorted(str(r.order_id) for r in found.collect()) == ["None", "gone"]


def test_orders_with_several_reviews(spark, root):
    assert rows(quality.multi_review_orders(spark, root).collect()) == [("o1", 2, 2)]


def test_translated_products(spark, root):
    assert rows(quality.translate_sql(spark, root).collect()) == rows([("p1", "books"), ("p2", "games"), ("p3", None)])


def test_listings_with_failed_orders(spark, dirty):
    # s1 sold p1 in o1, delivered, and in the cancelled o3, twice.
    assert rows(reports.product_return_signals(spark, dirty).collect()) == rows([("p1", "s1", 1, 2), ("p1", None, 1, 1)])


def test_redelivered_values(spark):
    at = datetime.datetime(2026, 6, 1)
    sent = [(0, 5, b"a", 2), (1, 3, b"a", 1), (1, 9, b"a", 1), (0, 6, b"b", 0), (0, 7, b"", 0), (0, 8, b"", 0),
            (0, 9, None, 0), (1, 10, None, 0)]
    topic = spark.createDataFrame([(p, o, v, at + datetime.timedelta(seconds=s)) for p, o, v, s in sent],
                                  "partition int, offset long, value binary, timestamp timestamp_ntz")
    assert rows(topic_messages.redelivered(topic).collect()) == [("a", 3, 1, 3)]


def test_stored_fact_has_all_columns_in_order(spark, root, scratch):
    changed = [(*c[:4], "") if c[0] == "c2" else c for c in fixtures.CUSTOMERS]
    fixtures.write_exports(spark, f"{scratch}/in", {"customer_profiles": changed})
    stored = fact.order_fact_from_files(spark, f"{scratch}/in", f"{scratch}/fact")
    plain = spark.read.parquet(f"{scratch}/fact")
    assert plain.columns == stored.columns == schemas.FACT.fieldNames()
    assert plain.where("customer_state = ''").count() == 1


# Made-up messages: what surrounds the object, and what it holds, decides how each one is read.
MESSAGES = [
    ('{"order_id":"a","price":1}\n', "a", None), ('\t {"order_id":"a"}', "a", None),
    ('{"order_id":"a"} junk}', None, "unparseable"), ('{"order_id":"a"},{"order_id":"b"}', None, "unparseable"),
    ('{"order_id":"a"}}', None, "unparseable"), ('{"order_id":"a","order_id":"b"}', "b", None),
    ('{"order_id":"a","order_item_id":"1\\n"}', "a", "bad_field"),
    ('{"order_id":"a","order_purchase_timestamp":"2026-06-01 10:00:00\\n"}', "a", "bad_field"),
    ('[{"order_id":"a"}]', None, "unparseable"), ("{}", None, "no_order_id"), ("", None, "unparseable"),
    ('{"order_id":"a"', None, "unparseable"), ('"a"', None, "unparseable"), ('{"order_id":NaN}', None, "no_order_id"),
]


def test_messages_and_what_surrounds_them(spark):
    topic = spark.createDataFrame([(0, i, m[0].encode()) for i, m in enumerate(MESSAGES)],
                                  "partition int, offset long, value binary")
    decoded = {r.offset: r for r in topic_messages.decode_events(topic).collect()}
    reasons = {r.offset: r.reason for r in topic_messages.quarantine(topic).collect()}
    for i, (text, order_id, reason) in enumerate(MESSAGES):
        assert (decoded[i].order_id, reasons.get(i)) == (order_id, reason), text
    assert decoded[6].order_item_id is None and decoded[7].order_purchase_timestamp is None


def test_day_counts_without_joins(spark, root):
    plan = reports.approx_daily_orders(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert {r.order_date: r.orders_approx for r in reports.approx_daily_orders(spark, root).collect()} == \
        {FIRST: 2.0, SECOND: 2.0}
    assert Exports(spark, root).orders.where(F.col("order_id").isNull()).count() == 0
