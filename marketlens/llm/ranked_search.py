"""Ranked lexical search: the best documents for each query, scored exactly.

The documents' postings of all query terms are stored once, with whole-corpus
counts of documents and terms. Each task then ranks its own documents term at a
time, from the rarest term of a query to its most frequent one. A document gets
an accumulator when it holds a term of the query, but only while the terms that
are left could still lift a new document to the k-th best score known so far:
from then on only the documents that have one are updated, to their exact
scores. The tasks' best k rows are ranked once more together.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case, compared by 64-bit hashes. Texts without a term (NULL, blank) match
nothing and are not counted. Queries with the same id are one query; repeated
documents are ranked one by one. Equal scores go by ascending doc_id, NULL
first. Other columns are ignored. Queries beyond ``TERMS_PER_PASS`` terms are
answered in several passes over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table, stored
from marketlens.llm.words import ALPHANUMERIC, LOWER_CASE, string_columns, text_blocks, words_of

BEST = 50
TERMS_PER_PASS = 1_000_000
BLOCK_POSTINGS = 2_000_000
NO_ID = np.iinfo(np.int64).min
POSTINGS = "doc_id long, length long, terms array<int>, counts array<int>"


class Queries(NamedTuple):
    """Queries of one pass: their ids, all their terms in ascending order, and each query's places in them."""

    ids: pa.Array
    vocabulary: np.ndarray
    terms: list[np.ndarray]


class Postings(NamedTuple):
    """Score gains of a block of documents, by term: those of term t lie between bounds[t] and bounds[t+1]."""

    documents: np.ndarray
    gains: np.ndarray
    bounds: np.ndarray
    most: np.ndarray


def term_pairs(queries: DataFrame) -> DataFrame:
    """Distinct (item_id, term) of the queries' texts, terms as hashes."""
    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in string_columns(batches, "text"):
            for block in text_blocks(texts):
                words = words_of(block, ALPHANUMERIC, LOWER_CASE)
                owners = np.repeat(np.arange(len(block.offsets) - 1) + block.first, np.diff(words.bounds))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)),
                                                  pa.array(words.hashes.view(np.int64))], ["item_id", "term"])

    item = queries.schema["item_id"].dataType.simpleString()
    return queries.select("item_id", "text").mapInArrow(pairs, f"item_id {item}, term long").distinct()


def collect_queries(pairs: DataFrame) -> Queries:
    """Bring the terms of one pass to the driver; ``TERMS_PER_PASS`` bounds them."""
    table = pairs.toArrow()
    items = table.column("item_id").combine_chunks().dictionary_encode("encode")
    hashes = table.column("term").to_numpy().view(np.uint64)
    vocabulary, places = np.unique(hashes, return_inverse=True)
    owners = items.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(owners, kind="stable")
    cuts = np.searchsorted(owners[order], np.arange(1, len(items.dictionary)))
    return Queries(items.dictionary, vocabulary, np.split(places[order], cuts) if len(order) else [])


def find_postings(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and which query terms it holds how often."""
    def postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in string_columns(batches, "text"):
            for block in text_blocks(texts):
                words = words_of(block, ALPHANUMERIC, LOWER_CASE)
                size = len(block.offsets) - 1
                places = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                hits = np.flatnonzero(vocabulary[places] == words.hashes)
                owners = np.searchsorted(words.bounds, hits, "right") - 1
                keys, counts = np.unique(owners * len(vocabulary) + places[hits], return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(size + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, size), pa.array(np.diff(words.bounds)),
                    pa.ListArray.from_arrays(offsets, pa.array((keys % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))],
                    ["doc_id", "length", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(postings, POSTINGS)


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(2).flatten())
        if size >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def score_gains(block: pa.Table, weights: np.ndarray, documents: int, length: int) -> Postings:
    """What each term adds to the scores of the documents of a block that hold it."""
    terms, counts = (block.column(c).combine_chunks() for c in ("terms", "counts"))
    sizes = np.diff(terms.offsets.to_numpy())
    owners = np.repeat(np.arange(len(sizes)), sizes)
    terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
    spread = 50 + 50 * block.column("length").to_numpy() * documents // length
    gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * spread[owners]))
    order = np.argsort(terms, kind="stable")
    bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
    most, held = np.zeros(len(weights), np.int64), np.flatnonzero(np.diff(bounds))
    if len(held):
        most[held] = np.maximum.reduceat(gains[order], bounds[held])
    return Postings(owners[order], gains[order], bounds, most)


def best_of_block(terms: np.ndarray, postings: Postings, scores: np.ndarray, best: int,
                  floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block that may be among a query's ``best``, with their exact scores.

    ``terms`` are the query's, rarest first; ``scores`` is an array of zeros, one
    for each document, and is left as zeros. A score below ``floor`` is of no use.
    """
    bounds = postings.most[terms]
    left = np.cumsum(bounds[::-1])[::-1]
    holders = None
    for at, term in enumerate(terms):
        if holders is None and left[at] < floor:
            holders = np.flatnonzero(scores)  # no new document can reach the best ones any more
        part = slice(postings.bounds[term], postings.bounds[term + 1])
        documents, gains = postings.documents[part], postings.gains[part]
        if not len(documents):
            continue
        if holders is None:
            scores[documents] += gains
            if len(scores) > best and at + 1 < len(terms) and left[at + 1] < left[0] - left[at + 1]:
                floor = max(floor, int(np.partition(scores, -best)[-best]))
        elif len(holders):
            places = np.minimum(np.searchsorted(documents, holders), len(documents) - 1)
            hit = documents[places] == holders
            scores[holders[hit]] += gains[places[hit]]
    if holders is None:
        holders = np.flatnonzero(scores)
    found = scores[holders]
    scores[holders] = 0
    useful = found >= max(floor, 1)
    return holders[useful], found[useful]


def rank_postings(postings: DataFrame, queries: Queries, item_type: str, best: int) -> DataFrame:
    """The best documents of each query: item_id, rank, doc_id, score."""
    documents, length = postings.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    length = length or 1
    holding = np.zeros(len(queries.vocabulary), np.int64)
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[held.column("term").to_numpy()] = held.column("count").to_numpy()
    weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    rarest_first = [t[np.argsort(-weights[t], kind="stable")] for t in queries.terms]

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(rarest_first)
        for block in _blocks(batches):
            ids = block.column("doc_id").combine_chunks().fill_null(NO_ID).to_numpy()
            gains, scores = score_gains(block, weights, documents, length), np.zeros(len(ids), np.int64)
            for query, terms in enumerate(rarest_first):
                names, known = top[query]
                floor = int(known[-1]) if len(known) == best else 0
                found, reached = best_of_block(terms, gains, scores, best, floor)
                names, known = np.concatenate([names, ids[found]]), np.concatenate([known, reached])
                order = np.lexsort((names, -known))[:best]
                top[query] = names[order], known[order]
        names = np.concatenate([t[0] for t in top])
        owners = np.repeat(np.arange(len(top)), [len(t[0]) for t in top])
        yield pa.RecordBatch.from_arrays(
            [queries.ids.take(pa.array(owners)), pa.array(names, mask=names == NO_ID),
             pa.array(np.concatenate([t[1] for t in top]))], ["item_id", "doc_id", "score"])

    place = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return (postings.mapInArrow(rank, f"item_id {item_type}, doc_id long, score long")
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def best_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each query (item_id, text), with their scores."""
    item_type = queries.schema["item_id"].dataType.simpleString()
    pairs = stored(term_pairs(queries), "query-terms")
    passes = max(1, -(-pairs.count() // TERMS_PER_PASS))
    number = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [rank_postings(stored(find_postings(documents, asked.vocabulary), "postings"), asked, item_type, best)
             for asked in (collect_queries(pairs.where(number == i)) for i in range(passes)) if len(asked.ids)]
    if not found:
        return documents.sparkSession.createDataFrame(
            [], f"item_id {item_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each text of ``benchmark``."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
