"""Finding and removing documents that repeat benchmark passages word for word.

Each task builds suffix arrays over the words of its own documents: all places
in the text, sorted by the words that follow. Every suffix of every benchmark
text is then binary-searched in them, which finds all its verbatim occurrences
and how far they reach. The benchmark is the small side and goes to the tasks
in blocks of bounded size; the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import packed, read_table, settled
from marketlens.llm.words import ALPHANUMERIC, LOWER_CASE, text_blocks, words_of

WINDOW = 10
BENCHMARK_BLOCK_BYTES = 32 << 20
SHARD_BYTES = 4 << 20
SHARD_WORDS = 1_500_000
_RANK_BITS = 21

FOUND = ("n_words long, hits array<struct<start:long,stop:long>>, items array<string>, "
         "longest_match long, longest_start long")


class Suffixes(NamedTuple):
    """Benchmark suffixes, each ``lengths`` words long from its place in ``words`` on."""

    window: int
    words: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    items: np.ndarray
    names: pa.Array


def benchmark_suffixes(names: pa.Array, texts: pa.Array, window: int = WINDOW) -> Suffixes:
    """Every window of every text; a text with fewer words is one window, one without words none."""
    words, lengths, places, items = [], [], [], []
    base = 0
    for block in text_blocks(texts):
        found = words_of(block, ALPHANUMERIC, LOWER_CASE)
        for i in range(len(block.offsets) - 1):
            own = found.hashes[found.bounds[i]:found.bounds[i + 1]]
            width = min(window, len(own))
            if width:
                count = len(own) - width + 1
                words += [own, np.zeros(window, dtype=np.uint64)]  # a gap, so that no match runs on into the next item
                lengths.append(np.full(count, width, dtype=np.int32))
                places.append(base + np.arange(count))
                items.append(np.full(count, block.first + i, dtype=np.int32))
                base += len(own) + window
    if not words:
        none = np.zeros(0, dtype=np.int64)
        return Suffixes(window, none.astype(np.uint64), none, none, none, names)
    return Suffixes(window, *map(np.concatenate, (words, lengths, places, items)), names)


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Positions of ``values`` sorted by the 27 values that follow each, itself included."""
    size = len(values)
    _, rank = np.unique(values, return_inverse=True)

    def joined(positions: np.ndarray, step: int) -> np.ndarray:
        key = rank[positions].astype(np.uint64)
        for k in (1, 2):
            ahead = positions + k * step
            later = np.where(ahead < size, rank[np.minimum(ahead, size - 1)] + 1, 0)
            key = (key << np.uint64(_RANK_BITS)) | later.astype(np.uint64)
        return key

    order, slots = np.arange(size), np.arange(size)
    for step in (1, 3, 9):
        own = order[slots]
        key = joined(own, step)
        turn = np.argsort(key)
        own, key = own[turn], key[turn]
        order[slots] = own
        starts = np.ones(len(own), dtype=bool)
        starts[1:] = key[1:] != key[:-1]
        rank[own] = slots[np.maximum.accumulate(np.where(starts, np.arange(len(own)), 0))]
        alone = starts & np.append(starts[1:], True)
        slots = slots[~alone]  # only equal runs need a look at later words
        if not len(slots):
            break
    return order


def search(values: np.ndarray, order: np.ndarray, wanted: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """First and last+1 entry of ``order`` that begin with each wanted suffix."""
    low = np.zeros(len(wanted.lengths), dtype=np.int64)
    high = np.full(len(wanted.lengths), len(order))
    for k in range(wanted.window):
        open_ = np.flatnonzero((wanted.lengths > k) & (low < high))
        if not len(open_):
            break
        goal, bounds = wanted.words[wanted.places[open_] + k], []
        for after in (False, True):
            left, right = low[open_].copy(), high[open_].copy()
            while (left < right).any():
                middle = (left + right) >> 1
                at = np.minimum(order[np.minimum(middle, len(order) - 1)] + k, len(values) - 1)
                # Past the end of the text nothing follows, which sorts before every word.
                seen = np.where(order[np.minimum(middle, len(order) - 1)] + k < len(values), values[at], 0)
                ahead = (seen <= goal if after else seen < goal) & (left < right)
                right = np.where(ahead | (left >= right), right, middle)
                left = np.where(ahead, middle + 1, left)
            bounds.append(left)
        low[open_], high[open_] = bounds
    return low, high


def _occurrences(values: np.ndarray, wanted: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """All (position in ``values``, wanted suffix) at which a suffix occurs."""
    places, which, overlap = [], [], wanted.window - 1
    for first in range(0, max(len(values), 1), SHARD_WORDS):
        part = values[first:first + SHARD_WORDS + overlap]
        if not len(part):
            continue
        order = suffix_array(part)
        low, high = search(part, order, wanted)
        times = high - low
        suffix = np.repeat(np.arange(len(times)), times)
        inside = np.arange(len(suffix)) - np.repeat(np.cumsum(times) - times, times)
        place = order[low[suffix] + inside]
        new = place < SHARD_WORDS
        places.append(place[new] + first)
        which.append(suffix[new])
    if not places:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(places), np.concatenate(which)


def _describe(start: np.ndarray, which: np.ndarray, wanted: Suffixes) -> dict:
    """Merged word ranges, item names and the longest match of one document's occurrences."""
    length = wanted.lengths[which]
    turn = np.argsort(start, kind="stable")
    begins, stops = start[turn], np.maximum.accumulate((start + length)[turn])
    fresh = np.append(True, begins[1:] > stops[:-1])
    last = np.append(np.flatnonzero(fresh)[1:] - 1, len(begins) - 1)
    hits = [{"start": int(a), "stop": int(b)} for a, b in zip(begins[fresh], stops[last])]
    # Windows that follow each other both here and in the item belong to one longer match.
    line = start - wanted.places[which]
    turn = np.lexsort((start, line))
    line, at, length = line[turn], start[turn], length[turn]
    fresh = np.append(True, (line[1:] != line[:-1]) | (at[1:] != at[:-1] + 1))
    first = np.flatnonzero(fresh)
    runs = np.diff(np.append(first, len(at))) - 1 + length[first]
    best = int(np.lexsort((at[first], -runs))[0])
    names = wanted.names.take(pa.array(np.unique(wanted.items[which]))).drop_null().unique()
    return {"hits": hits, "items": names.to_pylist(), "longest_match": int(runs[best]),
            "longest_start": int(at[first][best])}


def _search_texts(texts: pa.Array, wanted: Suffixes) -> list[dict]:
    found = []
    for block in text_blocks(texts, SHARD_BYTES):
        words = words_of(block, ALPHANUMERIC, LOWER_CASE)
        counts = np.diff(words.bounds)
        # A zero after each text keeps matches from running into the next one.
        values = np.zeros(len(words.hashes) + len(counts), dtype=np.uint64)
        owner = np.repeat(np.arange(len(counts)), counts)
        values[np.arange(len(owner)) + owner] = words.hashes
        begins = words.bounds[:-1] + np.arange(len(counts))
        rows = [{"n_words": int(n), "hits": [], "items": [], "longest_match": 0, "longest_start": None}
                for n in counts]
        place, which = _occurrences(values, wanted) if len(wanted.lengths) else (owner[:0], owner[:0])
        text = np.searchsorted(begins, place, "right") - 1
        turn = np.argsort(text, kind="stable")
        place, which, text = place[turn], which[turn], text[turn]
        cuts = np.flatnonzero(np.diff(text)) + 1
        for start, suffix in zip(np.split(place, cuts), np.split(which, cuts)) if len(text) else ():
            i = int(np.searchsorted(begins, start[0], "right")) - 1
            rows[i] |= _describe(start - begins[i], suffix, wanted)
        found += rows
    return found


def _search_function(shared: Broadcast) -> Callable[[Column], Column]:
    """A column function that searches texts for the broadcast suffixes."""
    kind = pa.struct([
        ("n_words", pa.int64()),
        ("hits", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        ("items", pa.list_(pa.string())), ("longest_match", pa.int64()), ("longest_start", pa.int64())])

    @F.arrow_udf(FOUND)
    def look(texts: pa.Array) -> pa.Array:
        return pa.array(_search_texts(texts, shared.value), kind)

    return look


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Item names and texts, in runs of at most ``block_bytes`` (or one item) each."""
    names, texts, held = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        size = len((row[1] or "").encode())
        if texts and held + size > block_bytes:
            yield pa.array(names, pa.string()), pa.array(texts, pa.string())
            names, texts, held = [], [], 0
        names.append(row[0])
        texts.append(row[1])
        held += size
    yield pa.array(names, pa.string()), pa.array(texts, pa.string())


def _merged(found: Column, other: Column) -> Column:
    """Findings of two benchmark blocks about the same text."""
    later = other["longest_match"] > found["longest_match"]
    return F.struct(found["n_words"].alias("n_words"), F.concat(found["hits"], other["hits"]).alias("hits"),
                    F.array_union(found["items"], other["items"]).alias("items"),
                    F.greatest(found["longest_match"], other["longest_match"]).alias("longest_match"),
                    F.when(later, other["longest_start"]).otherwise(found["longest_start"])
                    .alias("longest_start"))


def _covered(hits: Column) -> Column:
    """Words in the union of ranges that may overlap."""
    begin = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(F.array_sort(hits), begin, lambda s, h: F.struct(
        (s["words"] + F.greatest(h["stop"] - F.greatest(h["start"], s["reach"]), F.lit(0))).alias("words"),
        F.greatest(s["reach"], h["stop"]).alias("reach")))["words"]


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       block_bytes: int = BENCHMARK_BLOCK_BYTES) -> DataFrame:
    """``documents`` with their verbatim matches of at least ``window`` benchmark words.

    Adds ``n_words``, ``n_hit`` (words inside any match), ``items`` (ids of the
    matched benchmark rows as text, sorted), ``longest_match`` and
    ``longest_start`` (words, and the word it starts at). A benchmark text
    shorter than the window must occur whole. NULL, empty and wordless texts
    match nothing; benchmark rows without an id count as hits but are not
    named. Input columns with these names are replaced. A benchmark larger than
    ``block_bytes`` takes one pass over the documents for each such block.
    """
    made = ("n_words", "n_hit", "items", "longest_match", "longest_start")
    rows = documents.select(packed(documents, *made).alias("row"), F.col("text"))
    context = documents.sparkSession.sparkContext
    for names, texts in _benchmark_blocks(benchmark, block_bytes):
        look = _search_function(context.broadcast(benchmark_suffixes(names, texts, window)))
        if "found" in rows.columns:
            rows = settled(rows).withColumn("more", look("text")) \
                .select("row", "text", _merged(F.col("found"), F.col("more")).alias("found"))
        else:
            rows = rows.withColumn("found", look("text"))
    return rows.select("row.*", "found.n_words", _covered(F.col("found.hits")).alias("n_hit"),
                       F.array_sort("found.items").alias("items"), "found.longest_match",
                       "found.longest_start")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document; any hit marks it as contaminated."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(documents, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest_match", "longest_start")
