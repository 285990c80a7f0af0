"""Language model scores from a hidden Markov model of words.

A text is a sequence of words and a closing end token. Hidden states emit the
tokens and pass on to each other; since most words keep to one kind of text, the
states come to stand for languages and registers and for places in a sentence.

* Every token of the training texts is counted. The ``FREQUENT`` most frequent
  words and the end token are symbols of the model; all other words, unknown
  ones too, share one more symbol. Given that symbol, a word has its smoothed
  relative frequency, so the model gives every possible text a probability.
* Training is the Baum-Welch method: tasks run forward and backward over their
  texts and add up how often each state is expected to emit each symbol and to
  follow each other state; the driver turns the sums into the next model. A first
  guess comes from ``SAMPLE_TEXTS`` texts, then ``PASSES`` passes go over all of them.
* A score is exact: the scaled forward recursion over the whole text. Counts of
  infrequent words are joined to the texts that hold them, never broadcast.

Words are runs without blanks, A-Z in lower case, compared by 64-bit hashes. A
NULL text reads as empty and holds the end token only. Without training texts,
all words are unknown. Repeated rows are scored, and trained on, each by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import packed, read_table, stored
from marketlens.llm.words import LOWER_CASE, UNSPACED, string_columns, text_blocks, words_of

STATES = 16
FREQUENT = 65_536
SAMPLE_TEXTS = 1_000
SAMPLE_ROUNDS = 12
PASSES = 2
PRIOR_TOKENS = 100.0     # weight of a word's overall frequency in each state's emissions
STRETCH = 128            # tokens that training follows at a time
STRETCHES = 2048
TEXT_BYTES = 4 << 20
KEPT_COUNTS = 1_000_000  # distinct words a task holds before it passes their counts on
FIXED_POINT = 1024       # expected counts travel as whole numbers, which add up alike in any order
END_TOKEN = 0            # the hash of the end token


class Vocabulary(NamedTuple):
    """Frequent tokens (ascending hashes), their counts, and the totals over all training tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def log_base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the smoothed relative frequency of tokens with these counts."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def shares(self) -> np.ndarray:
        """Smoothed relative frequency of each symbol; the last one stands for all other words."""
        frequent = 10 ** self.log_base(self.counts)
        return np.append(frequent, max(1 - frequent.sum(), 1e-12))


class Model(NamedTuple):
    """Probabilities of the first state, of the next state, and of each symbol (rows) in each state."""

    first: np.ndarray
    follow: np.ndarray
    emit: np.ndarray
    anywhere: np.ndarray


class Expected(NamedTuple):
    """Expected counts: first states, pairs of states, symbols by state."""

    first: np.ndarray
    follow: np.ndarray
    emit: np.ndarray


def token_sequences(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Token hashes of blocks of texts, each text closed by the end token: first text, hashes, bounds."""
    for block in text_blocks(texts, TEXT_BYTES):
        words = words_of(block, UNSPACED, LOWER_CASE)
        tokens = np.insert(words.hashes, words.bounds[1:], END_TOKEN)
        yield block.first, tokens, words.bounds + np.arange(len(words.bounds))


def symbols_of(tokens: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Each token's place among the frequent ``hashes``, or their number for any other word."""
    if not len(hashes):
        return np.zeros(len(tokens), np.int64)
    places = np.minimum(np.searchsorted(hashes, tokens), len(hashes) - 1)
    return np.where(hashes[places] == tokens, places, len(hashes))


def _added_up(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], counts[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else order
    return hashes[starts], np.add.reduceat(counts, starts) if len(hashes) else counts


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each token occurs in all ``texts``: (word, count), words as hashes."""
    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for _, column in string_columns(batches, "text"):
            for _, tokens, _ in token_sequences(column):
                new, found = np.unique(tokens, return_counts=True)
                hashes, totals = _added_up(np.append(hashes, new), np.append(totals, found))
                if len(hashes) > KEPT_COUNTS:
                    yield pa.RecordBatch.from_arrays([hashes.view(np.int64), totals], ["word", "count"])
                    hashes, totals = hashes[:0], totals[:0]
        yield pa.RecordBatch.from_arrays([hashes.view(np.int64), totals], ["word", "count"])

    return texts.select("text").mapInArrow(counts, "word long, count long") \
        .groupBy("word").agg(F.sum("count").alias("count"))


def frequent_tokens(counts: DataFrame, most: int) -> Vocabulary:
    """The ``most`` most frequent words and the end token, with the totals over all tokens."""
    tokens, distinct = counts.agg(F.sum("count"), F.count(F.lit(1))).first()
    top = counts.orderBy(F.col("word") != END_TOKEN, F.desc("count"), "word").limit(most + 1).toArrow()
    hashes = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], top.column("count").to_numpy()[order], tokens or 0, distinct)


def first_guess(shares: np.ndarray, states: int) -> Model:
    """Equal states but for small fixed differences, from which training can tell them apart."""
    draw = np.random.default_rng(0)
    emit = shares[:, None] * draw.uniform(0.5, 1.5, (len(shares), states))
    follow = np.full((states, states), 0.5 / states) + 0.5 * np.eye(states)
    even = np.full(states, 1 / states)
    return Model(even, follow, emit / emit.sum(axis=0), even)


def next_model(expected: Expected, shares: np.ndarray) -> Model:
    """The model that makes the expected counts most likely, smoothed by the overall shares."""
    emit = expected.emit + PRIOR_TOKENS * shares[:, None]
    follow, first, anywhere = expected.follow + 0.1, expected.first + 0.1, expected.emit.sum(axis=0) + 0.1
    return Model(first / first.sum(), follow / follow.sum(axis=1, keepdims=True), emit / emit.sum(axis=0),
                 anywhere / anywhere.sum())


def _side_by_side(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and how many of them are longer than 0, 1, 2, ... tokens."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max(initial=0))
    return order, len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")


def log_likelihood(symbols: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """log10 probability of each sequence of symbols, by the scaled forward recursion."""
    order, active = _side_by_side(bounds)
    starts, total = bounds[:-1][order], np.zeros(len(order))
    state = np.tile(model.first, (len(order), 1))
    for step, count in enumerate(active):
        if step:
            state = state[:count] @ model.follow
        state = state[:count] * model.emit[symbols[starts[:count] + step]]
        size = state.sum(axis=1)
        state /= size[:, None]
        total[:count] += np.log10(size)
    scores = np.empty(len(order))
    scores[order] = total
    return scores


def expected_counts(symbols: np.ndarray, bounds: np.ndarray, opening: np.ndarray, model: Model) -> Expected:
    """Expected counts over sequences, by the scaled forward and backward recursions.

    ``opening`` tells which sequences begin a text; the others go on from an earlier stretch.
    """
    order, active = _side_by_side(bounds)
    starts, opens = bounds[:-1][order], opening[order]
    emit, follow = model.emit.astype(np.float32), model.follow.astype(np.float32)
    places = [starts[:count] + step for step, count in enumerate(active)]
    ahead, sizes = [], []
    state = np.where(opens[:, None], model.first, model.anywhere).astype(np.float32)
    for step, at in enumerate(places):
        if step:
            state = state[:len(at)] @ follow
        state = state[:len(at)] * emit[symbols[at]]
        sizes.append(state.sum(axis=1, keepdims=True))
        state = state / sizes[-1]
        ahead.append(state)
    occupied = np.empty((len(symbols), len(follow)), np.float32)
    pairs, behind = np.zeros(follow.shape), np.ones_like(state)
    for step in reversed(range(len(places))):
        if step + 1 < len(places):
            weighted = behind * emit[symbols[places[step + 1]]] / sizes[step + 1]
            pairs += ahead[step][:len(weighted)].T @ weighted
            behind = np.ones_like(ahead[step])
            behind[:len(weighted)] = weighted @ follow.T
        occupied[places[step]] = ahead[step] * behind
    by_symbol = np.argsort(symbols, kind="stable")
    groups = np.flatnonzero(np.append(True, np.diff(symbols[by_symbol]) > 0))
    emitted = np.zeros(model.emit.shape)
    emitted[symbols[by_symbol][groups]] = np.add.reduceat(occupied[by_symbol], groups, axis=0)
    return Expected(occupied[bounds[:-1][opening]].sum(axis=0), pairs * follow, emitted)


def stretches(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of sequences cut into stretches of ``STRETCH`` tokens, and which of them begin a sequence."""
    pieces = -(-np.diff(bounds) // STRETCH)
    owner = np.repeat(np.arange(len(pieces)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(bounds[:-1][owner] + number * STRETCH, bounds[-1]), number == 0


def add_up(symbols: np.ndarray, bounds: np.ndarray, model: Model) -> Expected:
    """Expected counts over any number of texts, some thousand stretches at a time."""
    cuts, opening = stretches(bounds)
    total = None
    for at in range(0, len(opening), STRETCHES):
        part = cuts[at:at + STRETCHES + 1]
        found = expected_counts(symbols[part[0]:part[-1]], part - part[0], opening[at:at + STRETCHES], model)
        total = found if total is None else Expected(*[a + b for a, b in zip(total, found)])
    return total


def train_on_sample(texts: DataFrame, vocabulary: Vocabulary, states: int) -> Model:
    """A first model from at most ``SAMPLE_TEXTS`` different texts."""
    # Those with the smallest hashes, so that copies of a text take one place only.
    hashed = texts.select(F.xxhash64("text").alias("hash"), "text")
    last = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_TEXTS).agg(F.max("hash")).first()[0]
    sample = hashed.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.first("text").alias("text")).toArrow()
    shares = vocabulary.shares()
    model = first_guess(shares, states)
    parts = [(symbols_of(tokens, vocabulary.hashes), bounds)
             for _, tokens, bounds in token_sequences(sample.column("text"))]
    for _ in range(SAMPLE_ROUNDS if parts else 0):
        found = [add_up(symbols, bounds, model) for symbols, bounds in parts]
        model = next_model(Expected(*[sum(f[i] for f in found) for i in range(3)]), shares)
    return model


def train_on_all(texts: DataFrame, vocabulary: Vocabulary, model: Model) -> Model:
    """One Baum-Welch pass over all texts."""
    states, symbols = len(model.first), len(model.emit)
    columns = [f"state{i}" for i in range(states)]

    def expected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + states + symbols, states))  # first states, pairs of states, symbols
        for _, column in string_columns(batches, "text"):
            for _, tokens, bounds in token_sequences(column):
                total += np.vstack(add_up(symbols_of(tokens, vocabulary.hashes), bounds, model))
        whole = np.rint(total * FIXED_POINT).astype(np.int64)
        used = np.flatnonzero(whole.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(whole[used, i]) for i in range(states)]],
                                         ["row", *columns])

    summed = texts.select("text").mapInArrow(expected, ", ".join(f"{c} long" for c in ["row", *columns])) \
        .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    total = np.zeros((1 + states + symbols, states))
    total[summed.column("row").to_numpy()] = np.column_stack([summed.column(c).to_numpy() for c in columns])
    total /= FIXED_POINT
    return next_model(Expected(total[0], total[1:1 + states], total[1 + states:]), vocabulary.shares())


SCORED = "row long, n_tokens long, n_frequent long, base double, score double, words array<long>, times array<int>"


def score_frequent(rows: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """Scores of the texts but for the share of their infrequent words, which come as a list.

    Each row of ``rows`` (doc, text) keeps ``doc`` and gets a number of its own.
    """
    base = vocabulary.log_base(np.append(vocabulary.counts, 0))
    other = np.log10(vocabulary.shares()[-1])

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in string_columns(batches, "text"):
            for first, tokens, bounds in token_sequences(column):
                symbols = symbols_of(tokens, vocabulary.hashes)
                size, rare = len(bounds) - 1, np.flatnonzero(symbols == len(vocabulary.hashes))
                owners = np.searchsorted(bounds, rare, "right") - 1
                order = np.lexsort((tokens[rare], owners))
                owners, words = owners[order], tokens[rare][order]
                new = np.flatnonzero(np.append(True, (np.diff(owners) > 0) | (words[1:] != words[:-1]))[:len(words)])
                times = np.diff(np.append(new, len(words))).astype(np.int32)
                offsets = pa.array(np.searchsorted(owners[new], np.arange(size + 1)).astype(np.int32))
                known = np.where(symbols < len(vocabulary.hashes), base[symbols], 0)
                unlisted = np.bincount(owners, minlength=size)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, size), batch.column(1).slice(first, size),
                    pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - unlisted),
                    pa.array(np.add.reduceat(known, bounds[:-1])),
                    pa.array(log_likelihood(symbols, bounds, model) - other * unlisted),
                    pa.ListArray.from_arrays(offsets, pa.array(words[new].view(np.int64))),
                    pa.ListArray.from_arrays(offsets, pa.array(times))],
                    ["doc", "row", "n_tokens", "n_frequent", "base", "score", "words", "times"])

    doc = rows.schema["doc"].dataType.simpleString()
    return rows.select("doc", F.monotonically_increasing_id().alias("row"), "text") \
        .mapInArrow(scores, f"doc {doc}, {SCORED}")


def add_infrequent(scored: DataFrame, counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Complete the scores with the infrequent words' own frequencies.

    Returns ``doc``, n_tokens, n_known (tokens seen in training), train_tokens, base_score and score.
    """
    words = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("held")) \
        .select("row", F.col("held.words").alias("word"), F.col("held.times").alias("times"))
    count = F.coalesce("count", F.lit(0))
    share = F.log10((count + F.lit(0.5)) / F.lit(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    sums = words.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * share).alias("rare"), F.sum(F.when(count > 0, F.col("times"))).alias("seen"))
    rare = F.coalesce("rare", F.lit(0.0))
    return scored.drop("words", "times").join(sums, "row", "left").select(
        "doc", "n_tokens", (F.col("n_frequent") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare).alias("base_score"), (F.col("score") + rare).alias("score"))


def score_texts(rows: DataFrame, training: DataFrame, states: int = STATES) -> DataFrame:
    """Log10 probability of every text of ``rows``, under a model learned from ``training`` (text).

    Replaces columns of ``rows`` that are named like a result; see ``add_infrequent``.
    """
    made = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    counts = stored(count_tokens(training), "token-counts")
    vocabulary = frequent_tokens(counts, FREQUENT)
    model = train_on_sample(training, vocabulary, states)
    for _ in range(PASSES):
        model = train_on_all(training, vocabulary, model)
    scored = stored(score_frequent(rows.select(packed(rows, *made).alias("doc"), "text"), vocabulary, model), "scored")
    found = add_infrequent(scored, counts, vocabulary)
    return found.select("doc.*", *made)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` with a model of those that are not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = documents.withColumn("held_out", held_out(F.col("doc_id")))
    found = score_texts(marked, marked.where("not held_out").select("text"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
