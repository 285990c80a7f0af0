"""Removing long passages that already occur in an earlier document.

A passage is a run of at least ``window`` words. Every window contains one
sampled phrase of a few words, the one with the smallest hash, so two equal
windows contain the same phrase. Phrases seen in one document only are dropped
right away. Those confirmed in several documents are compiled into Aho-Corasick
automata, each holding the phrases of one shard of documents, and the shard's
texts stream through it to locate every occurrence. Windows around the
occurrences are then compared in full, which settles who had them first. A
passage that very many documents share is first settled among parts of them, and
then among the earliest document of each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table, settled, small_side
from marketlens.llm.words import UNSPACED, TextBlock, Words, ngram_hashes, text_blocks, words_of

WINDOW = 50
PHRASE = 8
HOLDERS_PER_PART = 1000
_FIRST_SYMBOL = 0x10000  # 2**20 characters from here on are valid and stand for hashed words


def _symbols(hashes: np.ndarray) -> str:
    """One character per word, so that a phrase is a short string."""
    return ((hashes >> np.uint64(44)).astype("<u4") + _FIRST_SYMBOL).tobytes().decode("utf-32-le")


def _sampled(words: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """For each window of a text, where its phrase with the smallest hash begins."""
    width = window - phrase + 1
    hashes = ngram_hashes(words, phrase)
    if len(hashes) < width:
        return np.zeros(0, dtype=np.int64)
    places = [np.lib.stride_tricks.sliding_window_view(hashes[at:at + (1 << 16) + width - 1], width)
              .argmin(axis=1) + np.arange(min(1 << 16, len(hashes) - width + 1 - at)) + at
              for at in range(0, len(hashes) - width + 1, 1 << 16)]
    return np.concatenate(places)


def _texts(block: TextBlock) -> Iterator[tuple[int, Words, slice]]:
    """Index within the batch, the block's words, and the text's own part of them."""
    words = words_of(block, UNSPACED)
    for i, (start, stop) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        yield block.first + i, words, slice(start, stop)


def _joined(block: TextBlock, words: Words, own: slice, keep: np.ndarray | None = None) -> str:
    """SHA-256 of a text's words, or those marked in ``keep``, joined by single spaces."""
    starts, ends = words.starts[own], words.ends[own]
    if keep is not None:
        starts, ends = starts[keep], ends[keep]
    body = block.data.tobytes() if len(words.bounds) == 2 else \
        block.data[starts[0]:ends[-1]].tobytes() if len(starts) else b""
    shift = 0 if len(words.bounds) == 2 or not len(starts) else int(starts[0])
    return sha256(b" ".join([body[a - shift:b - shift] for a, b in zip(starts.tolist(), ends.tolist())])) \
        .hexdigest()


def _describe(batches: Iterator[pa.RecordBatch], window: int, phrase: int) -> Iterator[pa.RecordBatch]:
    """Word count, digest and sampled phrases of every text."""
    for batch in batches:
        for block in text_blocks(batch.column(2)):
            counts, digests, phrases = [], [], []
            for _, words, own in _texts(block):
                hashes = words.hashes[own]
                symbols = _symbols(hashes)
                counts.append(len(hashes))
                digests.append(_joined(block, words, own))
                phrases.append(sorted({symbols[p:p + phrase]
                                       for p in np.unique(_sampled(hashes, window, phrase)).tolist()}))
            part = batch.slice(block.first, len(counts))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(phrases, pa.list_(pa.string()))],
                ["doc_id", "version", "n_words", "digest", "phrases"])


def _locate(batches: Iterator[pa.RecordBatch], window: int, phrase: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows around confirmed phrases, found by one automaton for each shard of texts."""
    for batch in batches:
        automaton = ahocorasick.Automaton()
        found = batch.column(3).flatten()
        for words, parts in set(zip(found.field(0).to_pylist(), found.field(1).to_pylist())):
            automaton.add_word(words, parts)
        automaton.make_automaton()
        for block in text_blocks(batch.column(2)):
            rows, starts, keys, crowds = [], [], [], []
            for i, words, own in _texts(block):
                hashes = words.hashes[own]
                sampled = _sampled(hashes, window, phrase)
                located = np.zeros(len(hashes) + 1, dtype=np.int32)  # parts of the phrase that begins there
                for end, parts in automaton.iter(_symbols(hashes)):
                    located[end - phrase + 1] = parts
                at = np.flatnonzero(located[sampled])
                found, first = np.unique(ngram_hashes(hashes, window)[at], return_index=True)
                at = at[first]  # a window that a text repeats is compared once
                rows.append(np.full(len(at), i))
                starts.append(at)
                keys.append(found)
                crowds.append(located[sampled[at]])
            rows, starts, keys, crowds = map(np.concatenate, (rows, starts, keys, crowds))
            ids = batch.column(0).take(pa.array(rows))
            versions = batch.column(1).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), ids, versions, pa.array(starts.astype(np.int32)), pa.array(crowds)],
                ["key", "doc_id", "version", "start", "parts"])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """How many words the windows at ``starts`` and their repeats cover in each text, and the digest of the others."""
    for batch in batches:
        for block in text_blocks(batch.column(2)):
            removed, digests = [], []
            for i, words, own in _texts(block):
                edge = np.zeros(own.stop - own.start + 1, dtype=np.int64)
                keys = ngram_hashes(words.hashes[own], window)
                starts = np.flatnonzero(np.isin(keys, keys[np.array(batch.column(3)[i].as_py(), dtype=np.int64)]))
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + window, -1)
                keep = np.cumsum(edge[:-1]) == 0
                removed.append(int((~keep).sum()))
                digests.append(_joined(block, words, own, keep))
            part = batch.slice(block.first, len(removed))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "version", "removed", "kept_digest"])


def _repeated(windows: DataFrame) -> DataFrame:
    """The windows whose ``key`` also occurs in a document with a smaller ``doc_id``.

    Windows with one key are dealt over ``parts`` tasks; only those of each
    part's earliest document have to be compared across the parts.
    """
    part = F.pmod(F.xxhash64("doc_id", "start"), F.col("parts"))
    dealt = windows.withColumn("part", part) \
        .withColumn("low", F.min("doc_id").over(Window.partitionBy("key", "part")))
    open_ = settled(dealt.filter("doc_id > low or parts > 1"))
    across = open_.filter("doc_id = low").withColumn("low", F.min("doc_id").over(Window.partitionBy("key")))
    return open_.unionByName(across).filter("doc_id > low")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, phrase: int = PHRASE,
                             holders_per_part: int = HOLDERS_PER_PART) -> DataFrame:
    """Every row's ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``.

    A word goes when it lies in a run of ``window`` words that also starts in
    a document with a smaller ``doc_id``; runs are judged on the texts as they
    came. ``kept_sha256`` is the digest of the remaining words joined by single
    spaces. NULL, empty and blank texts have no words. A row without ``doc_id``
    keeps all its words and takes none from others; rows that share a
    ``doc_id`` take none from each other.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.xxhash64("text").alias("version"), "text")
    described = settled(texts.mapInArrow(
        lambda b: _describe(b, window, phrase),
        "doc_id long, version long, n_words long, digest string, phrases array<string>"))

    # Of texts with the same words only the first is searched; the others repeat all of it.
    long = described.filter((F.col("n_words") >= window) & F.col("doc_id").isNotNull())
    firsts = settled(long.groupBy("digest").agg(F.min("doc_id").alias("first")))
    spoken = long.join(firsts, "digest").filter("doc_id = first") \
        .select("doc_id", "version", F.explode("phrases").alias("phrase"))
    confirmed = spoken.groupBy("phrase") \
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("holders")) \
        .filter("low < high").select("phrase", F.ceil(F.col("holders") / holders_per_part).cast("int").alias("parts"))
    searched = settled(spoken.join(confirmed, "phrase").groupBy("doc_id", "version")
                       .agg(F.collect_set(F.struct("phrase", "parts")).alias("phrases")))

    def with_text(rows: DataFrame, column: str) -> DataFrame:
        wanted = small_side(rows.select("doc_id", "version"))
        return texts.join(wanted, ["doc_id", "version"], "left_semi").dropDuplicates(["doc_id", "version"]) \
            .join(rows, ["doc_id", "version"]).select("doc_id", "version", "text", column)

    windows = with_text(searched, "phrases").mapInArrow(
        lambda b: _locate(b, window, phrase), "key long, doc_id long, version long, start int, parts int")
    repeats = settled(_repeated(windows).groupBy("doc_id", "version")
                      .agg(F.collect_list("start").alias("starts")))
    cut = with_text(repeats, "starts").mapInArrow(
        lambda b: _cut(b, window), "doc_id long, version long, removed long, kept_digest string")

    copied = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return described.drop("phrases").join(firsts, "digest", "left").join(cut, ["doc_id", "version"], "left") \
        .select("doc_id", "n_words",
                F.when(copied, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
                F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_digest", "digest"))
                .alias("kept_sha256"))


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of fifty words seen before."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
