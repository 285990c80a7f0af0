import random
from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm.language import (LEAST_SEEN, SYMBOLS, build_trees, code_lengths, learn_languages,
                                     predict_language)
from marketlens.llm.quality import KEEP_SCORE, fit_preferences, learn_quality, quality_score, text_features
from tests.llm.samples import SCHEMA, odd_documents, prose

# Made-up languages that differ in their usual letter pairs.
SYLLABLES = {"aa": "ka ru ti mo se", "bb": "scht ein und ber ge", "cc": "ção lhe não que ou"}


def speech(language, seed, words=60):
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[language].split(), k=draw.randint(1, 4))) for _ in range(words))


def noise(seed):
    """Made-up junk: shouted words with symbols."""
    return " ".join(f"{w.upper()}{random.Random(w).choice(['&&&', '$$$', '!!', ' |'])}" for w in prose(seed, 80).split())


def test_languages_of_unseen_texts(spark):
    taught = [(i, speech(lang, i), lang, None) for i in range(40) for lang in SYLLABLES]
    model = learn_languages(spark.createDataFrame(taught + odd_documents()[:3], SCHEMA))
    asked = [(i, speech(lang, 1000 + i, 12), lang, None) for i in range(60) for lang in SYLLABLES]
    found = spark.createDataFrame(asked, SCHEMA).withColumn("found", predict_language(F.col("text"), model))
    assert found.filter("found.lang = lang and found.score > 0.9").count() == len(asked)


def expected_bits(taught, text, language):
    """The code length by definition: escape to shorter contexts, one symbol after the other."""
    counts, seen = Counter(), Counter()

    def steps(text):
        data = b"   " + bytes(SYMBOLS[list(text.encode())])
        return [(data[i - 3:i], data[i]) for i in range(3, len(data))]

    for lang, known in taught:
        for history, symbol in steps(known):
            for order in range(4):
                counts[lang, history[3 - order:], symbol] += 1
                seen[history[3 - order:]] += 1
    alphabet = {symbol for _, _, symbol in counts} | {ord(" ")}

    def chance(history, symbol, order):
        if order < 0:
            return 1 / (len(alphabet) + 1)
        shorter, context = chance(history, symbol, order - 1), history[3 - order:]
        after = [counts[language, context, s] for s in alphabet if counts[language, context, s]]
        if not after or (order and seen[context] < LEAST_SEEN):
            return shorter
        return (counts[language, context, symbol] + len(after) * shorter) / (sum(after) + len(after))

    return -sum(log2(chance(history, symbol, 3)) for history, symbol in steps(text))


def test_code_lengths_equal_their_definition(spark):
    taught = [(lang, speech(lang, i, 20)) for i in range(6) for lang in SYLLABLES]
    rows = [(i, text, lang, None) for i, (lang, text) in enumerate(taught + taught[:5])]  # copies count once
    model = learn_languages(spark.createDataFrame(rows, SCHEMA))
    texts = [speech("aa", 50, 4), speech("bb", 51, 4), "Ein Z\tmo 12, rü", "x"]
    found = code_lengths(pa.array(texts), model)
    for i, text in enumerate(texts):
        assert found[i] == pytest.approx([expected_bits(taught, text, lang) for lang in model.languages], rel=1e-4)


def test_rare_language_keeps_its_contexts():
    # Made-up counts: the first language has 40 frequent contexts, the second two rare ones.
    grams = np.array([(97 + i // 20 << 24) | (97 + i % 20 << 16) | (97 << 8) | 98 for i in range(40)]
                     + [(120 << 24) | (120 << 16) | (s << 8) | 98 for s in (121, 122)])
    which = np.array([0] * 40 + [1] * 2)
    model = build_trees(["often", "rare"], which, grams, np.where(which, 5.0, 1000.0), most_contexts=4)
    size = round(len(model.contexts) ** (1 / 3))
    rows = [model.contexts[(model.codes[120] * size + model.codes[120]) * size + model.codes[s]] for s in (121, 122)]
    assert len(set(rows)) == 2 and model.contexts.max() in range(1, 14)


def test_texts_without_letters_have_no_language(spark):
    taught = [(i, speech(lang, i), lang, None) for i in range(5) for lang in SYLLABLES]
    model = learn_languages(spark.createDataFrame(taught, SCHEMA))
    texts = [(i, t, None, None) for i, t in enumerate([None, "", " 12 -- ", "→ ☃", "ñ", "Ж", "x"])]
    found = spark.createDataFrame(texts, SCHEMA).select(predict_language(F.col("text"), model).alias("f")).collect()
    assert [r.f.lang == "und" for r in found] == [True] * 4 + [False] * 3
    assert all(0 <= r.f.score <= 1 for r in found)


def test_no_language_to_learn(spark):
    nothing = learn_languages(spark.createDataFrame([], SCHEMA))
    rows = spark.createDataFrame(odd_documents(), SCHEMA).select(predict_language(F.col("text"), nothing).alias("f"))
    assert {r.f.lang for r in rows.collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rows = [(i, prose(i, 30 + i) if i % 2 else noise(i), None, None) for i in range(200)]
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scored = frame.withColumn("score", quality_score(F.col("text"), learn_quality(frame, labels))).collect()
    right = [(r.score >= KEEP_SCORE) == bool(r.doc_id % 2) for r in scored if r.doc_id >= 100]
    assert sum(right) >= 0.97 * len(right)


def test_quality_without_labels_keeps_everything(spark):
    frame = spark.createDataFrame(odd_documents(), SCHEMA)
    model = learn_quality(frame, spark.createDataFrame([], "doc_id long, quality int"))
    assert frame.filter(quality_score(F.col("text"), model) >= KEEP_SCORE).count() == len(odd_documents())


def test_preferences_order_documents():
    draw = np.random.default_rng(0)
    good, bad = draw.normal(1, 1, (300, 8)), draw.normal(-1, 1, (300, 8))
    model = fit_preferences(good, bad)
    weights = np.array(model.weights)
    assert (good @ weights >= model.cut).mean() > 0.95 and (bad @ weights < model.cut).mean() > 0.95


def test_empty_texts_have_no_features():
    assert not text_features(pa.array([None, "", "  \n"])).any()
    assert text_features(pa.array([], pa.string())).shape[0] == 0


def test_pipeline_stages_keep_columns_and_take_effect(spark, scratch):
    clean = [(i, prose(i, 60 + i), "en", f"s{i % 3}") for i in range(90)]
    rows = clean + [(100 + i, clean[i][1], "en", "s0") for i in range(10)] + \
        [(200 + i, noise(i), "en", "s1") for i in range(30)] + odd_documents()[:4]
    frame = spark.createDataFrame([(r[0] + 1000 * (len(r) and i >= 130), *r[1:]) for i, r in enumerate(rows)], SCHEMA)
    leaked = " ".join(clean[5][1].split()[10:40])
    frame.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(90)] + [(200 + i, 0) for i in range(30)], "doc_id long, quality int") \
        .write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == frame.columns
        kept.append({r.doc_id for r in docs.collect()})
    assert set(range(90)) <= kept[0] and not kept[0] & set(range(200, 230))
    assert set(range(90)) <= kept[1] and not kept[1] & set(range(100, 110))
    assert kept[1] - kept[2] == {5}
    final = corpus_pipeline.run(spark, scratch)
    assert final.columns == [*frame.columns, "shard", "slot"]
    assert {r.doc_id for r in final.collect()} <= kept[2]
