"""Hand-computed answers on the small fixture."""

from decimal import Decimal

import pytest

from marketlens.functions import columns as C
from marketlens.operators import views
from marketlens.plans import fact as fact_plan
from marketlens.plans import quality, reports
from tests import fixtures


@pytest.fixture(scope="module")
def root(spark):
    import tempfile
    return fixtures.write_exports(spark, tempfile.mkdtemp(prefix="run-"))


@pytest.fixture(scope="module")
def fact(spark, root):
    return fact_plan.order_fact(spark, root).cache()


def as_dict(df, key, *values):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key) if isinstance(key, tuple) else r[key]
        out[k] = tuple(r[v] for v in values) if len(values) > 1 else r[values[0]]
    return out


def test_fact_grain(fact):
    assert fact.count() == 7
    assert fact.columns == [f.name for f in fixtures.schemas.FACT.fields]
    assert fact.schema == fixtures.schemas.FACT or \
        [f.dataType for f in fact.schema.fields] == [f.dataType for f in fixtures.schemas.FACT.fields]


def test_fact_rows(fact):
    o4 = fact.where("order_id = 'o4'").collect()
    assert len(o4) == 1
    row = o4[0]
    assert row.customer_city is None and row.product_category_name is None
    assert row.review_score is None and row.total_price == Decimal("8.00")
    o3 = fact.where("order_id = 'o3'").collect()
    assert len(o3) == 1 and o3[0].review_score is None and o3[0].total_price is None
    assert o3[0].product_id is None and o3[0].customer_city == "riverton"
    assert sorted(r.review_score for r in fact.where("order_id = 'o1'").collect()) == [3, 3, 5, 5]


def test_delivery_time(fact):
    assert views.avg_delivery_time(fact).first()[0] == pytest.approx(3.0)


def test_daily_orders(fact):
    got = as_dict(views.daily_orders(fact), "order_date", "orders")
    assert {str(k): v for k, v in got.items()} == {"2020-01-01": 2, "2020-01-02": 2}


def test_city_distribution_and_locations(spark, root, fact):
    got = as_dict(views.city_distribution(fact), ("customer_city", "customer_state"),
                  "customers", "sellers")
    assert got == {("riverton", "AA"): (1, 2), ("riverton", "BB"): (1, 1), (None, None): (1, 1)}
    located = reports.city_locations(spark, root).collect()
    assert [(r.customer_city, r.customer_state, r.latitude) for r in located] == [("riverton", "AA", -10.0)]


def test_category_summary(fact):
    got = as_dict(views.category_summary(fact), "product_category_name", "orders", "revenue")
    assert got == {"books": (1, Decimal("48.00")), "games": (1, Decimal("25.00")),
                   None: (2, Decimal("8.00"))}


def test_top_categories(fact):
    rows = views.top_categories(fact).collect()
    assert [(r["rank"], r.product_category_name, r.order_lines, r.revenue) for r in rows] == \
        [(1, "books", 4, Decimal("48.00")), (2, "games", 1, Decimal("25.00"))]


def test_rated_categories(fact):
    best = [(r.product_category_name, r.avg_review_score) for r in views.best_rated_categories(fact).collect()]
    worst = [(r.product_category_name, r.avg_review_score) for r in views.worst_rated_categories(fact).collect()]
    assert best == [("games", 5.0), ("books", 4.0)]
    assert worst == [("books", 4.0), ("games", 5.0)]


def test_review_ring(fact):
    assert views.avg_review_score(fact).first()[0] == pytest.approx(4.2)
    ring = as_dict(views.review_distribution(fact), "review_score", "orders", "share")
    assert ring == {3: (1, 0.5), 5: (2, 1.0)}
    sliced = as_dict(views.review_distribution_slice_share(fact), "review_score", "orders", "share")
    assert sliced[3][1] == pytest.approx(1 / 3) and sliced[5][1] == pytest.approx(2 / 3)
    by_state = as_dict(views.review_distribution_by_state(fact), ("customer_state", "review_score"),
                       "orders", "share")
    assert by_state == {("AA", 3): (1, 1.0), ("AA", 5): (1, 1.0), ("BB", 5): (1, 1.0)}


def test_day_parts(spark, fact):
    got = as_dict(views.day_part_orders(fact), "day_part", "orders")
    assert got == {"Night": 1, "Dawn": 1, "Morning": 1, "Afternoon": 1}
    hours = spark.createDataFrame([(h,) for h in (0, 6, 7, 12, 13, 18, 19, 23, None)], "h int")
    parts = [r[0] for r in hours.select(C.day_part("h")).collect()]
    assert parts == ["Dawn", "Dawn", "Morning", "Morning", "Afternoon", "Afternoon",
                     "Night", "Night", None]


def test_late_delivery(fact):
    got = as_dict(views.late_delivery_share_by_state(fact), "customer_state",
                  "delivered_orders", "late_orders", "late_share")
    assert got["AA"] == (1, 0, 0.0)
    assert got["BB"] == (1, 1, 1.0)
    assert got[None] == (0, 0, None)


def test_empty_input(spark, fact):
    empty = fact.where("false")
    assert views.top_categories(empty).count() == 0
    assert views.review_distribution(empty).count() == 0
    assert views.avg_review_score(empty).first()[0] is None
    assert views.avg_delivery_time(empty).first()[0] is None


def test_order_delivery_days(spark, root):
    got = as_dict(quality.order_delivery_days(spark, root), "order_id", "delivery_days")
    assert got == {"o1": 2, "o2": 7, "o3": None, "o4": None}


def test_unmatched_keys(spark, root):
    got = as_dict(quality.unmatched_keys_report(spark, root), "side", "keyed_events", "unmatched_events")
    assert got == {"customer": (5, 1), "product": (4, 0), "seller": (4, 0),
                   "review": (5, 1), "translation": (4, 1)}


def test_untranslated(spark, root):
    assert as_dict(quality.untranslated_categories(spark, root), "product_category_name", "products") == \
        {"outros": 1}
