"""Edge cases: ties at the cut, empty score sets, duplicate dictionary keys, early deliveries."""

import datetime
from decimal import Decimal

from marketlens import schemas
from marketlens.functions import columns as C
from marketlens.operators import translate, views


def _fact(spark, rows):
    # Made-up fact rows: (order_id, category, review_score, total_price).
    full = [(o, None, None, None, "delivered", "1", None, None, None, None, cat, None, None,
             score, 10, datetime.date(2020, 1, 1), Decimal(price) if price else None)
            for o, cat, score, price in rows]
    return spark.createDataFrame(full, schemas.FACT)


def test_tie_at_the_cut_breaks_by_name(spark):
    rows = []
    for i, cat in enumerate(["j", "i", "h", "g", "f", "e", "d", "c", "b", "a", "z"]):
        lines = 1 if cat in ("a", "z", "b") else 5 + i
        rows += [(f"o{cat}{n}", cat, 3, "1.00") for n in range(lines)]
    ranked = views.top_categories(_fact(spark, rows), 10).collect()
    names = [r.product_category_name for r in ranked]
    assert len(names) == 10
    # a, b and z tie with one line each; two places are left: a and b win by name.
    assert names[-2:] == ["a", "b"] and "z" not in names
    assert [r["rank"] for r in ranked] == list(range(1, 11))


def test_category_with_only_null_scores_is_not_ranked(spark):
    fact = _fact(spark, [("o1", "quiet", None, "1.00"), ("o2", "loud", 4, "1.00"),
                         ("o3", None, 5, "1.00")])
    best = [r.product_category_name for r in views.best_rated_categories(fact).collect()]
    worst = [r.product_category_name for r in views.worst_rated_categories(fact).collect()]
    assert best == ["loud"] and worst == ["loud"]
    ratings = {r.product_category_name: r.avg_review_score for r in views.category_ratings(fact).collect()}
    assert ratings == {"quiet": None, "loud": 4.0, None: 5.0}


def test_duplicate_dictionary_key_keeps_greatest_translation(spark):
    products = spark.createDataFrame(
        [("p1", "lise"), ("p2", "lise "), ("p3", None), ("p4", "LISE")],
        "product_id string, product_category_name string")
    names = spark.createDataFrame(
        [("lise", "Furniture Camping"), ("lise", "furniture_camping"), ("LISE ", "x")],
        "a string, b string")
    got = {r.product_id: r.product_category_name
           for r in translate.translate_products(products, names).collect()}
    assert got == {"p1": "furniture_camping", "p2": None, "p3": None, "p4": None}
    untranslated = {r.product_category_name: r.products
                    for r in translate.untranslated_categories(products, names).collect()}
    assert untranslated == {"lise ": 1, "LISE": 1}


def test_delivery_before_purchase_is_negative(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2020, 1, 1, 0, 10), datetime.date(2020, 1, 3)),
         (datetime.datetime(2020, 1, 4, 0, 10), datetime.date(2020, 1, 3)),
         (None, datetime.date(2020, 1, 3))],
        "order_delivered_customer_date timestamp_ntz, order_date date")
    assert [r[0] for r in df.select(C.delivery_days()).collect()] == [-2, 1, None]
