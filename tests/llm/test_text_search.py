import hashlib
import re
from itertools import combinations

import pyarrow as pa
import pytest

from marketlens.llm.decontamination import find_contamination
from marketlens.llm.ngram_join import drop_near_copies, similar_groups
from marketlens.llm.phrase_dedup import remove_repeated_passages
from tests.llm.samples import SCHEMA, edited, odd_documents, prose

BLANK_SEPARATED = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, n=4):
    words = BLANK_SEPARATED.findall(lowered(text))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def expected_groups(rows, percent=85):
    """Compare every pair of texts."""
    sets = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            sets.setdefault(doc_id, shingles(text))
    group = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def family(seed, copies):
    """Near copies of one text, from nearly equal to clearly different."""
    base = prose(seed, 130)
    return [edited(base, seed * 100 + i, i % 9) for i in range(copies)]


def test_groups_equal_brute_force(spark):
    rows = odd_documents()
    texts = family(11, 60) + family(12, 6) + [prose(s, s % 14) for s in range(40)]
    rows += [(1000 + i, t, "en", "a") for i, t in enumerate(texts)]
    found = similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected_groups(rows)
    assert all(r.component_id is None for r in found if r.doc_id is None)


def test_one_document_of_each_group_stays(spark):
    rows = odd_documents()
    kept = drop_near_copies(spark.createDataFrame(rows, SCHEMA), n=4, percent=85)
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == sorted(d for d, (_, group) in expected_groups(rows).items() if d == group)
    assert kept.columns == ["doc_id", "text", "lang", "source"]


def test_groups_of_an_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def expected_cut(rows, window):
    words = {d: BLANK_SEPARATED.findall(t or "") for d, t, *_ in rows if d is not None}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i:i + window]), d)
    result = {}
    for d, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < d:
                gone.update(range(i, i + window))
        left = " ".join(w for i, w in enumerate(own) if i not in gone)
        result[d] = (len(own), len(gone), hashlib.sha256(left.encode()).hexdigest())
    return result


@pytest.mark.parametrize("window, phrase", [(50, 8), (12, 4)])
def test_repeated_passages_equal_brute_force(spark, window, phrase):
    rows = odd_documents()
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window, phrase).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r[1:]) for r in found if r.doc_id is not None} == expected_cut(rows, window)
    assert all(r.n_removed == 0 for r in found if r.doc_id is None)


def test_passages_shared_by_many_documents(spark):
    shared = prose(21, 60)
    rows = [(i, f"{prose(300 + i, 10 + i % 7)} {shared} {prose(500 + i, 9)}", None, None) for i in range(40)]
    rows += [(90, " ".join([shared] * 5), None, None), (-3, " ".join(shared.split()[3:]), None, None)]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), holders_per_part=4).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == expected_cut(rows, 50)


def test_passages_of_an_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def expected_hits(text, items, window=10):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = pattern.findall(lowered(text))
    hit, names = set(), set()
    for name, item in items:
        own = pattern.findall(lowered(item))
        width = min(window, len(own))
        wanted = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1):
            if width and tuple(words[i:i + width]) in wanted:
                hit.update(range(i, i + width))
                names |= {str(name)} - {"None"}
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_contamination_equals_brute_force(spark, block_bytes):
    rows = odd_documents()
    base = prose(1, 220).split()
    items = [(1, " ".join(base[30:70])), (2, "ONE, two; three!"), (3, None), (4, "..."), (5, prose(99, 40)),
             (12, " ".join(base[60:69])), (None, " ".join(base[100:112])), (1, " ".join(base[30:70]))]
    frame = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "n_hit")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(frame, benchmark, block_bytes=block_bytes).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in found) == \
        sorted((d or -1, *expected_hits(t, items)) for d, t, *_ in rows)
    whole = next(r for r in found if r.doc_id == 7)
    assert (whole.longest_match, whole.longest_start) == (40, 30)


def test_contamination_without_benchmark_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    frame = spark.createDataFrame(odd_documents(), SCHEMA)
    assert find_contamination(frame, none).filter("n_hit > 0").count() == 0
    some = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert find_contamination(frame.limit(0), some).count() == 0


def test_suffix_array_is_sorted():
    import numpy as np

    from marketlens.llm.decontamination import suffix_array
    values = np.random.default_rng(1).integers(0, 3, 400).astype(np.uint64)
    order = suffix_array(values)
    assert sorted(order.tolist()) == list(range(400))
    heads = [tuple(values[i:i + 27]) for i in order.tolist()]
    assert heads == sorted(heads)


def test_arrow_slices_keep_their_words():
    from marketlens.llm.words import UNSPACED, text_blocks, words_of
    texts = pa.array(["a b", None, "", "c  d e", "ff"])[1:]
    block = next(text_blocks(texts))
    assert words_of(block, UNSPACED).bounds.tolist() == [0, 0, 0, 3, 4]
