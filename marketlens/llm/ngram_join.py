"""Exact similarity join of documents on word n-grams, and its groups.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Similar sets have similar sizes and differ in few elements, at most
H for a band of sizes. So the universe of shingles is hashed into segments:
when there are more than H of them, two similar sets agree on a whole segment.
Segments may also be matched up to one missing element, through the subset
itself and all its one-deletion neighbours, which counts double; for every size
band the cheapest mix of both kinds is chosen. Sharing a segment key only makes
a pair a candidate: every link is verified on the texts themselves.

Copies of one text may fill a large part of the table. Equal sets are one class
throughout. Documents with equal keys are paired up only in small groups; large
groups are compared block against block inside the tasks, on short bit vectors
that bound how far two sets differ, and only pairs of different components that
may really link leave a task. Nothing is capped, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import ceil, exp, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.components import join_components
from marketlens.llm.tables import contents, packed, read_table, settled, small_side, stored
from marketlens.llm.words import (BYTE_STEP, LOWER_CASE, UNSPACED, TextBlock, mix, ngram_hashes,
                                  text_blocks, words_of)

NGRAM = 4
PERCENT = 85
CANDIDATE_COST = 3
SMALL_GROUP = 16
BLOCK_MEMBERS = 1024
PARITY_BITS = 4096


class Shingles(NamedTuple):
    """Distinct shingles of a block, text after text; text i has values[bounds[i]:bounds[i+1]]."""

    values: np.ndarray
    bounds: np.ndarray


class Band(NamedTuple):
    """How sets of ``low`` to ``high`` elements are cut: the first ``loose`` of ``segments`` allow one deletion."""

    low: int
    high: int
    segments: int
    loose: int
    spare: int


def shingle_sets(block: TextBlock, n: int = NGRAM) -> Shingles:
    """Distinct ``n``-word shingles of each text; the whole text when it has fewer words."""
    words = words_of(block, UNSPACED, LOWER_CASE)
    counts = np.diff(words.bounds)
    grams = ngram_hashes(words.hashes, n)
    owner = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(grams)) + n <= words.bounds[1:][owner[:len(grams)]]
    values, owner = grams[inside], owner[:len(grams)][inside]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = [ngram_hashes(words.hashes[words.bounds[i]:words.bounds[i + 1]], int(counts[i]))
                 for i in short]
        values = np.concatenate([values, mix(np.concatenate(whole) + counts[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return Shingles(values[new], np.searchsorted(owner[new], np.arange(len(counts) + 1)))


@cache
def size_band(index: int, percent: int = PERCENT) -> Band:
    """The ``index``-th band; linked sets lie in the same band or in neighbouring ones."""
    low = 1 if index == 0 else size_band(index - 1, percent).high + 1
    high = low * 100 // percent
    # Elements that two linked sets may not share, the larger one up to the next band.
    apart = (100 - percent) * (high + high * 100 // percent) // (100 + percent)
    best = None
    for loose in range((apart + 1) // 2 + 1):
        spare = 0
        for _ in range(4):  # the spare segments themselves add to the segments that may be empty
            strict = max(0, apart + 1 + spare - 2 * loose)
            segments = strict + loose
            held = low / segments
            empty = strict * exp(-held) + 2 * loose * exp(-held) * (1 + held) if segments > 1 else 0.0
            spare = ceil(empty + 3 * sqrt(empty)) if empty > 1e-4 else 0
        strict = max(0, apart + 1 + spare - 2 * loose)
        segments = strict + loose
        cost = strict + loose * (1 + high / segments) + CANDIDATE_COST * segments * exp(-low / segments)
        if best is None or cost < best[0]:
            best = (cost, Band(low, high, segments, loose, spare))
    return best[1]


def _bands_up_to(size: int, percent: int) -> np.ndarray:
    """Rows (low, high, segments, loose, spare) of all bands that sets of up to ``size`` need."""
    bands = [size_band(0, percent)]
    while bands[-1].high < size:
        bands.append(size_band(len(bands), percent))
    return np.array(bands, dtype=np.int64)


def segment_keys(shingles: Shingles, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set and the set they belong to; linked sets share at least one key.

    A set is cut by its own size band and, to meet smaller sets, by the band
    below. Keys of empty segments, which unrelated sets share as well, are left
    out as long as a set has no more of them than the band's spare segments.
    """
    sizes = np.diff(shingles.bounds)
    if not len(shingles.values):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    bands = _bands_up_to(int(sizes.max()), percent)
    own = np.searchsorted(bands[:, 1], sizes)
    set_of = np.repeat(np.arange(len(sizes)), sizes)
    spread = mix(shingles.values ^ np.uint64(BYTE_STEP))
    keys, owners = [], []
    for below in (0, 1):
        band = own - below
        used = (sizes > 0) & (band >= 0)
        band = np.maximum(band, 0)
        segments, loose, spare = (np.where(used, bands[band, k], 0) for k in (2, 3, 4))
        first = np.concatenate([[0], np.cumsum(segments)])
        kept = used[set_of]
        value, own_set = spread[kept], set_of[kept]
        part = ((value >> np.uint64(32)) * segments[own_set].astype(np.uint64)) >> np.uint64(32)
        slot = first[own_set] + part.astype(np.int64)
        sums = np.zeros(first[-1], dtype=np.uint64)
        np.add.at(sums, slot, value)
        filled = np.bincount(slot, minlength=first[-1])
        slot_set = np.repeat(np.arange(len(sizes)), segments)
        place = np.arange(first[-1]) - first[slot_set]
        is_loose = place < loose[slot_set]
        salt = mix((band[slot_set] * 1_000_003 + place + 1).astype(np.uint64) * np.uint64(BYTE_STEP))
        lost = np.where(is_loose, 2 * (filled <= 1), filled == 0)
        poor = np.bincount(slot_set, weights=lost, minlength=len(sizes)) > spare
        show = (filled > 0) | poor[slot_set]
        keys.append(mix(sums + salt)[show])
        owners.append(slot_set[show])
        near = is_loose[slot] & ((filled[slot] > 1) | poor[own_set])
        keys.append(mix(sums[slot[near]] - value[near] + salt[slot[near]]))
        owners.append(own_set[near])
    return np.concatenate(keys), np.concatenate(owners)


def _describe_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            found = shingle_sets(block, n)
            count = np.diff(found.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(count)), pa.array(count),
                 pa.array(_digests(found), pa.binary())], ["doc_id", "n_shingles", "digest"])


def _digests(shingles: Shingles) -> list[bytes | None]:
    """A 128-bit digest of each set, None for empty ones."""
    return [blake2b(shingles.values[a:b].tobytes(), digest_size=16).digest() if b > a else None
            for a, b in zip(shingles.bounds[:-1], shingles.bounds[1:])]


def _index_sets(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keys of all sets; of equal sets in a block, which are grouped already, only the first one's."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column(1)):
            found = shingle_sets(block, n)
            keys, owner = segment_keys(found, percent)
            first: dict[bytes | None, int] = {}
            new = np.array([first.setdefault(d, i) == i for i, d in enumerate(_digests(found))], dtype=bool)
            keys, owner = keys[new[owner]], owner[new[owner]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ids[block.first + owner])], ["key", "doc_id"])


def _pack_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Each set as bytes, with the parity of how many elements fall on each of its 4096 bits."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            found = shingle_sets(block, n)
            sets = [found.values[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
            parity = [np.packbits(np.bincount(s >> np.uint64(52), minlength=PARITY_BITS) & 1).tobytes()
                      for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(sets)), pa.array([len(s) for s in sets]),
                 pa.array(parity, pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["doc_id", "size", "parity", "shingles"])


def _may_link(sizes: np.ndarray, others: np.ndarray, parity: np.ndarray, other_parity: np.ndarray,
              percent: int) -> np.ndarray:
    """False only where two sets surely differ in too many elements.

    Every element that only one of two sets has flips one parity bit, so the
    number of different bits is a lower bound of the number of such elements.
    """
    apart = np.bitwise_count(parity ^ other_parity).sum(axis=-1, dtype=np.int64)
    return apart * (100 + percent) <= (100 - percent) * (sizes + others)


def _bits(column: pa.Array) -> np.ndarray:
    """A column of equally long byte strings as rows of 64-bit words."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    @F.arrow_udf("boolean")
    def near(size: pa.Array, other: pa.Array, parity: pa.Array, other_parity: pa.Array) -> pa.Array:
        return pa.array(_may_link(size.to_numpy(), other.to_numpy(), _bits(parity), _bits(other_parity),
                                  percent))

    @F.arrow_udf("boolean")
    def similar(some: pa.Array, other: pa.Array) -> pa.Array:
        linked = []
        for one, two in zip(some, other):
            x = np.frombuffer(one.as_buffer(), np.uint64)
            y = np.frombuffer(two.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(linked, pa.bool_())

    def sides(*columns: str) -> tuple[DataFrame, DataFrame]:
        return tuple(sets.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])
                     for side in ("a", "b"))

    left, right = sides("size", "parity")
    close = settled(pairs.join(left, "a").join(right, "b")
                    .filter(near("size_a", "size_b", "parity_a", "parity_b")).select("a", "b").distinct())
    left, right = sides("shingles")
    return close.join(left, "a").join(right, "b").filter(similar("shingles_a", "shingles_b")) \
        .select("a", "b").distinct()


def _blocked(members: DataFrame) -> DataFrame:
    """Members of large groups, once for each pair of blocks their own block takes part in."""
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    return members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))) \
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))


def _close_pairs(members: DataFrame, percent: int, forest: bool) -> DataFrame:
    """Pairs of one group but different components that may link, found block against block.

    With ``forest`` only as many pairs as it takes to connect what may be
    connected, nearest first; else all of them.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, parts, sizes = (table[c].to_numpy() for c in ("doc_id", "component_id", "size"))
        parity = _bits(table["parity"].combine_chunks())
        own, low, high = (table[c].to_numpy() for c in ("own", "low", "high"))
        pairs = []
        for i in range(len(ids)):
            rest = np.arange(i + 1, len(ids))
            if low[0] != high[0]:
                rest = rest[own[rest] != own[i]]
            rest = rest[parts[rest] != parts[i]]
            rest = rest[_may_link(sizes[i], sizes[rest], parity[i], parity[rest], percent)]
            far = np.bitwise_count(parity[i] ^ parity[rest]).sum(axis=-1, dtype=np.int64)
            pairs += zip(far.tolist(), [i] * len(rest), rest.tolist())
        if forest:
            pairs = _spanning(sorted(pairs), parts)
        ends = np.array([(ids[i], ids[j]) for _, i, j in pairs], dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ends.min(axis=1), "b": ends.max(axis=1)})

    return _blocked(members).groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def _spanning(pairs: list[tuple[int, int, int]], parts: np.ndarray) -> list[tuple[int, int, int]]:
    """The first pairs that connect components not connected by earlier ones."""
    root = {int(p): int(p) for p in parts}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for pair in pairs:
        x, y = find(int(parts[pair[1]])), find(int(parts[pair[2]]))
        if x != y:
            root[x] = y
            kept.append(pair)
    return kept


def similar_groups(documents: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """Every row's ``doc_id`` with ``n_shingles`` and ``component_id``.

    Documents link when ``100 * shared >= percent * united`` for their sets of
    distinct ``n``-word shingles (lower-cased A to Z; the whole text when it is
    shorter). ``component_id`` is the smallest ``doc_id`` that links lead to,
    the document itself included. NULL, empty and blank texts have no shingles
    and link with nothing. Rows that repeat a ``doc_id`` are the same document,
    linked through each of its texts; a NULL ``doc_id`` stays by itself.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.filter(F.col("doc_id").isNotNull())
    sizes = settled(texts.mapInArrow(lambda b: _describe_sets(b, n),
                                     "doc_id long, n_shingles long, digest binary"))

    # Equal sets are one class from here on, represented by its smallest document.
    filled = sizes.filter(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    classes = settled(filled.join(filled.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest")
                      .select("doc_id", "first").distinct())
    labels = join_components(
        classes.select("doc_id", F.col("doc_id").alias("component_id")).distinct(),
        classes.filter("first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))

    keys = named.mapInArrow(lambda b: _index_sets(b, n, percent), "key long, doc_id long")
    alike = Window.partitionBy("key")
    repeated = keys.withColumn("low", F.min("doc_id").over(alike)) \
        .withColumn("high", F.max("doc_id").over(alike)).filter("low < high")
    # Written as Parquet: these are many narrow rows, which take far more room in a checkpoint.
    groups = stored(repeated.join(classes, "doc_id")
                    .select("key", F.col("first").alias("doc_id")).distinct(), "segment-groups")
    counted = groups.join(groups.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1"), "key")
    wanted = small_side(settled(counted.select("doc_id").distinct()))
    sets = settled(named.join(wanted, "doc_id", "left_semi").mapInArrow(
        lambda b: _pack_sets(b, n), "doc_id long, size long, parity binary, shingles binary"))

    small = counted.filter(F.col("members") <= SMALL_GROUP).select("key", "doc_id")
    near = small.select("key", F.col("doc_id").alias("a")).join(
        small.select("key", F.col("doc_id").alias("b")), "key").filter("a < b").select("a", "b").distinct()
    large = stored(counted.filter(F.col("members") > SMALL_GROUP), "large-groups")
    described = sets.select("doc_id", "size", "parity")

    # One group for each document is enough to connect most of a large family of copies.
    widest = large.groupBy("doc_id").agg(F.max(F.struct("members", "key")).alias("most")) \
        .select("doc_id", "most.members", "most.key")
    trees = _close_pairs(widest.join(labels, "doc_id").join(described, "doc_id"), percent, forest=True)
    labels = join_components(labels, _verified(near.unionByName(trees).distinct(), sets, percent))
    # What may still link across components is compared in full.
    rest = _close_pairs(large.join(labels, "doc_id").join(described, "doc_id"), percent, forest=False)
    labels = join_components(labels, _verified(rest.distinct(), sets, percent))
    return sizes.join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near copies, that with the smallest ``doc_id``.

    Of rows that share a ``doc_id`` one stays, the first by a hash of its
    contents. Rows without shingles or without ``doc_id`` are no copies of
    anything and all stay.
    """
    groups = settled(similar_groups(documents, n, percent))
    copies = groups.filter("component_id < doc_id")
    repeated = groups.filter("n_shingles > 0 and doc_id is not null").groupBy("doc_id").count().filter("count > 1")
    aside = small_side(settled(copies.select("doc_id").union(repeated.select("doc_id")).distinct()))
    again = small_side(settled(repeated.join(copies, "doc_id", "left_anti").select("doc_id")))
    content = F.xxhash64(*contents(documents))
    first = documents.select(packed(documents).alias("row"), content.alias("content"), "doc_id") \
        .join(again, "doc_id", "left_semi") \
        .groupBy("doc_id").agg(F.min_by("row", "content").alias("row")).select("row.*")
    return documents.join(aside, "doc_id", "left_anti").unionByName(first)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents: 85 % of their four-word shingles in common."""
    return similar_groups(read_table(spark, folder, "documents"))
