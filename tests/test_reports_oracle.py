"""Reports against their reference SQL on DuckDB, on the sample and odd tables."""

import pytest

from marketlens.plans import fact as fact_plan
from marketlens.plans import quality, reports
from tests.helpers import duck_over, duck_rows, rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks(data_dir):
    return {f: duck_over(f"{data_dir}/{f}") for f in FOLDERS}


STATE_SETS = [["BO"], ["AF", "EA", "AF"], [], ["XX"]]


@pytest.mark.parametrize("states", STATE_SETS)
@pytest.mark.parametrize("n", [1, 10])
def test_selection_then_rank(spark, data_dir, ducks, states, n):
    root = f"{data_dir}/sf0.01"
    top = reports.top_categories_in_states(spark, root, states, n)
    _, want = duck_rows(ducks["sf0.01"], reports.top_categories_sql(n, states))
    assert rows(top.collect()) == want
    best = reports.best_rated_categories_in_states(spark, root, states, n)
    _, want = duck_rows(ducks["sf0.01"], reports.rated_categories_sql(True, n, states))
    assert rows(best.collect()) == want


def test_selection_filters(spark, data_dir, ducks):
    root = f"{data_dir}/odd"
    con = ducks["odd"]
    base = "WITH " + fact_plan.FACT_CTES + " SELECT count(*) FROM fact WHERE "

    def count(where):
        return con.execute(base + where).fetchall()[0][0]

    assert reports.filter_by_state(spark, root, ["BO", "AF"]).count() == \
        count("customer_state IN ('BO', 'AF')")
    cities = [r[0] for r in con.execute(
        "SELECT DISTINCT customer_city FROM customer_profiles WHERE customer_city IS NOT NULL "
        "ORDER BY 1 LIMIT 3").fetchall()]
    quoted = ", ".join("'" + c.replace("'", "''") + "'" for c in cities)
    assert reports.filter_by_city(spark, root, cities).count() == count(f"customer_city IN ({quoted})")
    assert reports.filter_by_city(spark, root, cities, ["BO"]).count() == \
        count(f"customer_city IN ({quoted}) AND customer_state = 'BO'")
    pairs = [(c, "BO") for c in cities]
    assert reports.filter_by_city_state_pairs(spark, root, pairs + pairs).count() == \
        count(f"customer_city IN ({quoted}) AND customer_state = 'BO'")
    assert reports.filter_by_review_score(spark, root, [1, 5, 5]).count() == \
        count("review_score IN (1, 5)")
