import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import markov_model as mm
from tests.llm.samples import SCHEMA, odd_documents, prose


def tokens_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [*words, None]


def small_model(states=3, symbols=5):
    draw = np.random.default_rng(2)
    emit, follow = draw.random((symbols, states)), draw.random((states, states))
    first, anywhere = draw.random((2, states))
    return mm.Model(first / first.sum(), follow / follow.sum(axis=1, keepdims=True), emit / emit.sum(axis=0),
                    anywhere / anywhere.sum())


def paths(symbols, model):
    """Every path of states through a sequence, with its probability."""
    for path in itertools.product(range(len(model.first)), repeat=len(symbols)):
        chance = model.first[path[0]] * model.emit[symbols[0], path[0]]
        for (a, b), symbol in zip(itertools.pairwise(path), symbols[1:]):
            chance *= model.follow[a, b] * model.emit[symbol, b]
        yield path, chance


def test_recursions_equal_a_sum_over_all_paths():
    model, texts = small_model(), [[0], [1, 2, 2, 4], [3, 3], [4, 1, 0, 2, 2, 1]]
    symbols, bounds = np.array(sum(texts, [])), np.cumsum([0, *map(len, texts)])
    first, follow, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text, score in zip(texts, mm.log_likelihood(symbols, bounds, model)):
        total = sum(chance for _, chance in paths(text, model))
        assert math.isclose(score, math.log10(total), rel_tol=1e-9)
        for path, chance in paths(text, model):
            first[path[0]] += chance / total
            np.add.at(follow, (path[:-1], path[1:]), chance / total)
            np.add.at(emit, (text, path), chance / total)
    found = mm.expected_counts(symbols, bounds, np.ones(4, bool), model)
    for got, want in zip(found, (first, follow, emit)):
        assert np.allclose(got, want, atol=1e-5)


def test_long_texts_are_followed_in_stretches():
    cuts, opening = mm.stretches(np.array([0, 1, 300, 556]))
    assert cuts.tolist() == [0, 1, 129, 257, 300, 428, 556]
    assert opening.tolist() == [True, True, False, False, True, False]


@pytest.mark.parametrize("frequent", [20, 65_536])
def test_counts_and_base_scores_equal_plain_ones(spark, monkeypatch, frequent):
    monkeypatch.setattr(mm, "FREQUENT", frequent)
    rows = odd_documents() + [(100 + i, prose(i % 9, 5 + i), None, None) for i in range(60)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "score").repartition(4)
    training = frame.where("doc_id % 2 = 0")
    found = mm.score_texts(frame, training, states=4)
    assert set(found.columns) == {"doc_id", "text", "source", "n_tokens", "n_known", "train_tokens", "base_score",
                                  "score"}
    counts = Counter(t for doc_id, text, *_ in rows if doc_id is not None and doc_id % 2 == 0 for t in tokens_of(text))
    total = sum(counts.values())
    want = []
    for _, text, *_ in rows:
        tokens = tokens_of(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        want.append((text or "", len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 5)))
    got = [(r.text or "", r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in found.collect()]
    assert sorted(got) == sorted(want)


def test_probabilities_of_all_short_texts_add_up(spark, monkeypatch):
    """Over one known and one unlisted word, texts of up to n words and longer ones share all probability."""
    monkeypatch.setattr(mm, "FREQUENT", 1)
    training = spark.createDataFrame([(t,) for t in ["a a b", "a", "b a a a", "a b a a"]], "text string")
    texts = [" ".join(t) for n in range(9) for t in itertools.product("ab?", repeat=n)]
    found = mm.score_texts(spark.createDataFrame([(t,) for t in texts], "text string"), training, states=2)
    total = sum(10 ** r.score for r in found.collect())
    assert 0.8 < total < 1


def test_unseen_texts_score_better_than_by_word_counts(spark):
    draw = random.Random(1)
    speech = [prose(s, 400).split() for s in (1, 2, 3)]
    rows = [(i, " ".join(draw.choices(speech[i % 3], k=60)), None, None) for i in range(400)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = mm.score_texts(frame, frame.where("doc_id < 300"), states=6).where("doc_id >= 300").collect()
    assert sum(r.score for r in found) > 0.95 * sum(r.base_score for r in found)


def test_no_training_texts(spark):
    frame = spark.createDataFrame(odd_documents(), SCHEMA)
    found = mm.score_texts(frame, frame.limit(0)).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in found} == {(0, 0, 0.0)} and len(found) == frame.count()
    assert mm.score_texts(frame.limit(0), frame).count() == 0


def test_a_fifth_of_the_documents_is_held_out(spark):
    ids = spark.createDataFrame([(i,) for i in [*range(200), None]], "id long")
    got = {r.id: r.kept for r in ids.select("id", mm.held_out(F.col("id")).alias("kept")).collect()}
    assert got == {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i in got}
