"""Document quality scores learned from preferences between documents.

A Bradley-Terry model: each labelled good document is preferred to each
labelled bad one it is paired with, and the probability of that preference is
the logistic function of the difference of their scores. Scores are linear in
a few shape features of the whole text, so the logistic loss on feature
differences gives the weights. The cut between keeping and dropping is a
quantile of the scores of the labelled sample, and scores are then shifted so
that this cut lies at ``KEEP_SCORE``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table
from marketlens.llm.words import UNSPACED, per_text, text_blocks, words_of

KEEP_SCORE = 0.3
SAMPLE_PER_CLASS = 3000
PAIRS = 20000
HELD_OUT_EVERY = 5

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LETTER = _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_PLAIN_MARK = np.isin(_BYTES, [ord(c) for c in ".,;:?'\"()-"])
_SYMBOL = UNSPACED & ~_LETTER & ~_DIGIT & ~_PLAIN_MARK

FEATURES = ("symbols", "upper case", "digits", "marks", "words without letters",
            "repeated words", "long words", "length")


class QualityModel(NamedTuple):
    """Feature weights and the score at which a document is kept."""

    weights: tuple[float, ...]
    cut: float


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of shape features per text; all zero for NULL, empty and blank texts.

    Shares enter by their square root, so that a passage of noise inside a
    long clean text still counts.
    """
    rows = np.zeros((len(texts), len(FEATURES)))
    for block in text_blocks(texts):
        words = words_of(block, UNSPACED)
        solid = np.maximum(per_text(UNSPACED[block.data], block.offsets), 1)
        letters = np.maximum(per_text(_LETTER[block.data], block.offsets), 1)
        count = np.diff(words.bounds)
        many = np.maximum(count, 1)
        total = np.zeros(len(block.data) + 1, dtype=np.int64)
        np.cumsum(_LETTER[block.data], out=total[1:])
        bare = total[words.ends] == total[words.starts]
        again = np.zeros(len(words.hashes), dtype=bool)
        again[1:] = words.hashes[1:] == words.hashes[:-1]
        again[words.bounds[:-1][count > 0]] = False
        long = words.ends - words.starts > 30
        shares = np.stack([
            per_text(_SYMBOL[block.data], block.offsets) / solid,
            per_text(_UPPER[block.data], block.offsets) / letters,
            per_text(_DIGIT[block.data], block.offsets) / solid,
            per_text(_PLAIN_MARK[block.data], block.offsets) / solid,
            per_text(bare, words.bounds) / many,
            per_text(again, words.bounds) / many,
            per_text(long, words.bounds) / many], axis=1)
        part = rows[block.first:block.first + len(count)]
        part[:, :-1] = np.sqrt(shares)
        part[:, -1] = np.log1p(count) / 10
        part[count == 0] = 0
    return rows


def fit_preferences(good: np.ndarray, bad: np.ndarray, pairs: int = PAIRS, ridge: float = 1e-3,
                    seed: int = 5) -> QualityModel:
    """Weights under which good documents beat bad ones, and the quantile cut between them.

    Without examples of both kinds there is nothing to prefer: all weights are
    zero and every document is kept.
    """
    if not len(good) or not len(bad):
        return QualityModel((0.0,) * len(FEATURES), 0.0)
    draw = np.random.default_rng(seed)
    ahead = good[draw.integers(len(good), size=pairs)] - bad[draw.integers(len(bad), size=pairs)]
    weights = np.zeros(ahead.shape[1])
    for _ in range(25):  # Newton steps on the logistic loss
        wins = 1 / (1 + np.exp(-np.clip(ahead @ weights, -30, 30)))
        slope = ahead.T @ (1 - wins) / pairs - ridge * weights
        curve = (ahead * (wins * (1 - wins))[:, None]).T @ ahead / pairs + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    high, low = good @ weights, bad @ weights
    scores = np.sort(np.concatenate([high, low]))
    share = np.linspace(0, 1, 401)
    cuts = np.quantile(scores, share)
    right = [(high >= c).mean() + (low < c).mean() for c in cuts]
    best = np.flatnonzero(np.isclose(right, max(right)))
    return QualityModel(tuple(weights.tolist()), float(cuts[best].mean()))


def learn_quality(documents: DataFrame, labels: DataFrame,
                  sample_per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on at most ``sample_per_class`` labelled documents of each class.

    ``labels`` (``doc_id``, ``quality`` 1 or 0) may cover part of the
    documents; rows with a NULL in either column are left out. The sample is
    the rows with the smallest hash of their id, so it is the same in every run.
    """
    chosen = None
    for quality in (1, 0):
        some = labels.filter((F.col("quality") == quality) & F.col("doc_id").isNotNull()) \
            .select("doc_id", "quality").distinct() \
            .orderBy(F.xxhash64(F.lit(3), "doc_id"), "doc_id").limit(sample_per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("quality", "text")

    def describe(batches):
        for batch in batches:
            found = text_features(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], ["quality", "features"])

    rows = sample.mapInArrow(describe, "quality int, features array<double>").collect()
    by_class = {q: np.array(sorted(r.features for r in rows if r.quality == q)) for q in (0, 1)}
    return fit_preferences(by_class[1], by_class[0])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score between 0 and 1, higher for better text; at least ``KEEP_SCORE`` means keep."""
    weights = np.array(model.weights)
    shift = np.log(KEEP_SCORE / (1 - KEEP_SCORE)) - model.cut

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        raw = text_features(texts) @ weights + shift
        # At the cut itself rounding must not decide, so the kept side starts just below it.
        return pa.array(1 / (1 + np.exp(-np.clip(raw + 1e-9, -40, 40))))

    return score(text)


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out labels."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = learn_quality(documents, labels.filter(_fold(F.col("doc_id"), HELD_OUT_EVERY) != 0))
    scored = documents.select(
        "doc_id", F.coalesce(_fold(F.col("doc_id"), HELD_OUT_EVERY) == 0, F.lit(False)).alias("held_out"),
        quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
