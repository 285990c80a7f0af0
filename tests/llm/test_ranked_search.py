import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import ranked_search
from marketlens.llm.ranked_search import Postings, best_documents, best_of_block
from tests.llm.samples import SCHEMA, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(documents, queries, best):
    """The scoring rule written out: every document against every query."""
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text, *_ in documents]
    held = [c for _, c in counted if c]
    total = sum(sum(c.values()) for c in held)
    df = Counter(t for c in held for t in c)
    rows = []
    for item in {q[0] for q in queries}:
        asked = {t for q in queries if q[0] == item for t in terms_of(q[1])}
        scores = []
        for doc_id, c in counted:
            spread = 50 + 50 * sum(c.values()) * len(held) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * spread)) for t in asked if c[t])
            if score:
                scores.append((-score, doc_id is not None, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("best,terms_per_pass", [(3, 10 ** 6), (50, 40)])
def test_scores_equal_the_plain_rule(spark, monkeypatch, best, terms_per_pass):
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", terms_per_pass)
    draw = random.Random(7)
    common = prose(1, 60).split()
    documents = odd_documents() + [(1000 + i, " ".join(draw.choices(common, k=draw.randint(1, 80))) + f" rare{i % 7}",
                                    None, None) for i in range(300)]
    queries = [(i, " ".join(draw.choices(common, k=12)) + f" RARE{i}!") for i in range(6)] + \
        [(6, None), (7, "?!"), (8, "unknownword"), (9, "one,two"), (9, "Ünï"), (None, "three")]
    found = best_documents(spark.createDataFrame(documents, SCHEMA).repartition(5),
                           spark.createDataFrame(queries, "item_id long, text string"), best)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_search(documents, queries, best)


def test_nothing_to_search(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert best_documents(nothing, queries).count() == 0
    assert best_documents(spark.createDataFrame(odd_documents(), SCHEMA), queries.limit(0)).count() == 0


def test_common_terms_open_no_new_accumulators():
    # Two documents hold the rare term; the common one can no longer lift any other to the second place.
    postings = Postings(np.array([3, 5, *range(100)]), np.array([900, 800, *[10] * 100]), np.array([0, 2, 102]),
                        np.array([900, 10]))
    scores = np.zeros(100, np.int64)
    found, reached = best_of_block(np.array([0, 1]), postings, scores, 2, 0)
    assert dict(zip(found, reached)) == {3: 910, 5: 810} and not scores.any()
