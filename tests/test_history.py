"""Jobs over exports and topic together: against reference SQL, and on hand-sized rows."""

import json
import math
import random
import re
import unicodedata
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import pytest

from marketlens import schemas
from marketlens.operators import baskets, comments, customers, delivery_forecast, history, places
from marketlens.operators.ranks import smaller_rows
from marketlens.plans import history as plans
from marketlens.sources.exports import Exports
from tests.helpers import duck_over, duck_rows, rows

CASES = {
    "full_order_history": (plans.full_order_history, plans.FULL_ORDER_HISTORY_SQL),
    "overdue_orders": (plans.overdue_orders, plans.OVERDUE_ORDERS_SQL),
    "match_city_places": (plans.match_city_places, plans.MATCH_CITY_PLACES_SQL),
    "customer_cohort_retention": (plans.customer_cohort_retention, plans.CUSTOMER_COHORT_RETENTION_SQL),
    "customer_value_segments": (plans.customer_value_segments, plans.CUSTOMER_VALUE_SEGMENTS_SQL),
    "delivery_by_distance": (plans.delivery_by_distance, plans.DELIVERY_BY_DISTANCE_SQL),
    "complaint_words_by_category": (plans.complaint_words_by_category, plans.COMPLAINT_WORDS_BY_CATEGORY_SQL),
    "products_bought_together": (plans.products_bought_together, plans.PRODUCTS_BOUGHT_TOGETHER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    found = job(spark, f"{data_dir}/{folder}")
    columns, want = duck_rows(duck_over(f"{data_dir}/{folder}"), sql)
    assert found.columns == columns
    assert rows(found.collect()) == want


def message(order, item, partition, offset, minute, **fields):
    """A made-up topic message about one order line."""
    body = {"order_id": order, "order_item_id": item, **fields}
    return (None, json.dumps(body).encode(), "orders", partition, offset, datetime(2026, 7, 1, 10, minute), 0)


def test_the_latest_message_wins(spark):
    day = datetime(2026, 5, 1)
    orders = spark.createDataFrame(
        [("a", "c1", "shipped", day, None, None, None, day)] * 2 + [("b", "c2", "created", day, None, None, None, day)],
        schemas.ORDERS)
    lines = spark.createDataFrame([("a", 1, "p1", "s1", day, Decimal(10), Decimal(1))] * 3
                                  + [("a", 2, "p2", "s1", day, Decimal(5), Decimal(1))], schemas.ORDER_LINES)
    topic = spark.createDataFrame([
        message("a", 1, 0, 7, 5, order_status="delivered", product_id="p1"),
        message("a", 1.0, 1, 2, 5, order_status="lost", product_id=None),   # same minute, later partition
        message("a", 1, 3, 9, 4, order_status="older"),
        message("c", None, 0, 8, 1, order_status="created"),
        message(None, 1, 0, 9, 9, order_status="unreadable"),
    ], schemas.TOPIC)
    found = history.order_history(orders, lines, topic).select("order_id", "order_item_id", "order_status",
                                                               "product_id", "customer_id")
    assert rows(found.collect()) == rows([("a", "1", "lost", None, None), ("a", "2", "shipped", "p2", "c1"),
                                          ("b", None, "created", None, "c2"), ("c", None, "created", None, None)])


def test_conflicting_copies_and_missing_keys(spark):
    day = datetime(2026, 5, 1)
    orders = spark.createDataFrame([(order, customer, "shipped", day, None, None, None, day) for order, customer in
                                    [("a", "c1"), ("a", "c2"), ("a", None), ("b", "c3"), (None, "c4"), (None, "c5")]],
                                   schemas.ORDERS)
    lines = spark.createDataFrame([(order, item, product, "s1", day, Decimal(price), None) for order, item, product, price in
                                   [("a", 1, "p1", 9), ("a", 1, "p2", 3), ("a", None, "p3", 1), ("a", None, None, 8),
                                    ("b", None, "p4", 1), (None, 1, "p5", 1)]], schemas.ORDER_LINES)
    topic = spark.createDataFrame([message("b", None, 0, 1, 1), message("b", 2, 0, 2, 1, product_id="p6")], schemas.TOPIC)
    found = history.order_history(orders, lines, topic).select("order_id", "order_item_id", "customer_id", "product_id",
                                                               "price")
    # Of copies that differ, the greatest stays; a NULL key is a key of its own.
    assert rows(found.collect()) == rows([
        ("a", "1", "c2", "p2", Decimal("3.00")), ("a", None, "c2", "p3", Decimal("1.00")), ("b", None, None, None, None),
        ("b", "2", None, "p6", None), (None, None, "c5", None, None)])


def test_exported_lines_are_not_shuffled_again(spark, data_dir):
    events = plans.history_events(spark, f"{data_dir}/sf0.01")
    plan = events._jdf.queryExecution().executedPlan().toString()
    # Only the topic's messages are gathered by order and item; the exports stay where orders met lines.
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+, order_item_id#\d+", plan)) == 1


def test_overdue_orders_of_a_day(spark):
    def event(order, item, seller, status, due, delivered=None, price=Decimal("3.50")):
        return (order, "c", status, item, "p", seller, price, Decimal("0.50"), datetime(2026, 1, 1), delivered, due)

    old, edge = datetime(2026, 1, 10, 23), datetime(2026, 1, 20)
    events = spark.createDataFrame([
        event("a", "1", "s1", "shipped", old), event("a", "2", "s1", None, datetime(2026, 1, 15), price=None),
        event("a", "3", "s2", "delivered", old), event("b", "1", "s1", "shipped", edge),
        event("c", None, None, "created", old, price=None), event("d", "1", "s1", "shipped", old, delivered=old),
        event("e", "1", "s1", "shipped", None)], schemas.EVENT)
    found = history.overdue_orders(events, date(2026, 1, 20))
    assert rows(found.collect()) == rows([("a", "s1", 10, 2, Decimal("4.00")), ("c", None, 10, 0, None)])


def test_spelling_variants_share_a_place(spark):
    known = [("são rico", "AA", 1.0, 2.0), ("Sao Rico", "AA", 3.0, 4.0), ("são rico", "BB", None, None),
             ("d'oeste", "AA", 5.0, 6.0), (None, "AA", 7.0, 8.0)]
    typed = ["são rico", "Sao Rico", "SÃO RICO ", unicodedata.normalize("NFD", "São rico"), "sao  rico", "doeste",
             None, "\tD'OESTE\n"]
    people = [(str(i), None, None, city, "AA") for i, city in enumerate(typed)] + [("x", None, None, "Sao rico", "BB"),
                                                                                  ("y", None, None, "sao rico", None)]
    found = places.match_places(spark.createDataFrame(people, schemas.CUSTOMERS),
                                spark.createDataFrame([("s", None, "sao rico", "CC")], schemas.SELLERS),
                                spark.createDataFrame(known, schemas.CITY_PLACES))
    got = {r.id: (r.place_city, r.latitude) for r in found.collect()}
    nowhere = (None, None)
    assert got == {"0": ("são rico", 1.0), "1": ("Sao Rico", 3.0), "2": ("Sao Rico", 3.0), "3": ("Sao Rico", 3.0),
                   "4": nowhere, "5": nowhere, "6": nowhere, "7": ("d'oeste", 5.0), "x": ("são rico", None),
                   "y": nowhere, "s": nowhere}


def test_pairs_of_a_very_large_basket(spark):
    draw = random.Random(4)
    bought = {f"o{i}": {f"p{draw.randrange(30)}" for _ in range(draw.randint(1, 5))} for i in range(60)}
    bought["huge"] = {f"p{i}" for i in range(200)}
    contents = spark.createDataFrame([(o, p) for o, held in bought.items() for p in held],
                                     "order_id string, product_id string")
    found = baskets.products_bought_together(contents, block_products=16)
    sold = Counter(p for held in bought.values() for p in held)
    together = Counter(pair for held in bought.values() for pair in combinations(sorted(held), 2))
    want = {pair: (n, sold[pair[0]], sold[pair[1]], n * len(bought) / (sold[pair[0]] * sold[pair[1]]))
            for pair, n in together.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in found.collect()}
    assert got.keys() == want.keys()
    assert all(got[p][:3] == want[p][:3] and math.isclose(got[p][3], want[p][3]) for p in want)


def test_retention_of_a_small_cohort(spark):
    def bought(customer, *month):
        return (customer, datetime(*month, 15) if month else None)

    purchases = spark.createDataFrame(
        [bought("a1", 2025, 12), bought("a2", 2026, 2), bought("a2", 2026, 2), bought("b", 2025, 12),
         bought("c", 2026, 2), bought("unknown", 2025, 1), bought("b"), bought(None, 2025, 1)],
        "customer_id string, order_purchase_timestamp timestamp_ntz")
    people = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b", "B"), ("c", "C"), ("d", "D")],
                                   "customer_id string, customer_unique_id string")
    found = customers.cohort_retention(purchases, people)
    assert rows(found.collect()) == rows([(date(2025, 12, 1), 0, 2, 2, 1.0), (date(2025, 12, 1), 2, 1, 2, 0.5),
                                          (date(2026, 2, 1), 0, 1, 1, 1.0)])


def test_ranks_over_many_tasks(spark):
    draw = random.Random(2)
    values = [draw.choice([None, *range(40)]) for _ in range(900)]
    found = smaller_rows(spark.createDataFrame([(v,) for v in values], "v int"), "v")
    numbers = [-1 if v is None else v for v in values]
    assert {r.v: r.smaller for r in found.collect()} == {
        v: sum(n < (-1 if v is None else v) for n in numbers) for v in set(values)}


def test_distances_on_the_globe(spark):
    points = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (52.52, 13.405, 48.8566, 2.3522), (1.0, 2.0, 1.0, 2.0),
                                    (None, 2.0, 1.0, 2.0)], "a double, b double, c double, d double")
    found = [r[0] for r in points.select(places.distance_km(*[points[c] for c in "abcd"])).collect()]
    assert found[3] is None and [round(f) for f in found[:3]] == [20015, 877, 0]


def test_words_of_comments():
    words = comments.comment_words("N\u00c3O gostei, n\u00e3o!", "na\u0303o 2x GOSTEI\r\nd'agua \u0301x", None)
    assert words == ["agua", "d", "gostei", "n\u00e3o", "x"]


def test_forecasts_beat_a_constant_and_follow_a_slower_state(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    forecast = plans.predict_delivery_days(spark, root).toPandas().set_index("order_id").predicted_days
    latest = history.latest_messages(Exports(spark, root).topic, ["order_id"]).toPandas().set_index("order_id")
    assert set(forecast.index) == set(latest.index) and forecast.notna().all()
    took = (latest.order_delivered_customer_date.dt.normalize() - latest.order_purchase_timestamp.dt.normalize()).dt.days
    past = Exports(spark, root).orders.selectExpr(
        "datediff(order_delivered_customer_date, order_purchase_timestamp) AS d").dropna().toPandas().d
    known = took.dropna()
    error = (forecast[known.index] - known).abs().mean()
    assert error <= 1.02 * (past.median() - known).abs().mean()

    # The same forecasts after every delivery to one state took 20 days longer.
    def route(i, days):
        return (f"o{i}", "AA" if i % 2 else "BB", ["XX", "YY", None][i % 3], days)

    schema = "order_id string, customer_state string, seller_state string, delivery_days int"
    orders = spark.createDataFrame([route(i, 0) for i in range(12)] + [("lost", None, None, 0)], schema)
    before, after = (delivery_forecast.predict_days(spark.createDataFrame(
        [route(i, 5 + i % 7 + late * (i % 2)) for i in range(240)], schema), orders).toPandas() for late in (0, 20))
    grown = (after.set_index("order_id") - before.set_index("order_id")).predicted_days
    assert all(grown[f"o{i}"] == (20 if i % 2 else 0) for i in range(12)) and len(grown) == 13
