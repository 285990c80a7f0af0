"""Document fingerprints from closed syncmers.

A substring of ``K`` bytes is a closed syncmer when its smallest inner
substring of ``S`` bytes lies at its first or last place. That depends on the
substring alone, so an edit elsewhere in a text neither adds nor removes
anchors. A fingerprint keeps the anchors with the smallest hashes in the order
of their places; two texts are alike as far as they share anchors in the same
order, however much text stands between them.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.llm.words import mix, text_blocks

K = 16
S = 8
ANCHORS = 64


def closed_syncmers(data: np.ndarray, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the closed syncmers of a byte string."""
    if len(data) < k:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    inner = np.zeros(len(data) - s + 1, dtype=np.uint64)
    for i in range(s):
        inner = (inner << np.uint64(8)) | data[i:i + len(inner)]
    ranked = mix(inner ^ np.uint64(0x5DEECE66D))
    span = k - s + 1
    lowest = ranked
    width = 1
    while width < span:  # minima over doubling ranges that together cover the span
        step = min(width, span - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    first, last = ranked[:len(lowest)], ranked[span - 1:]
    place = np.flatnonzero((first == lowest) | (last == lowest))
    middle = ranked[place + (span - 1) // 2]
    return place, mix(first[place] ^ mix(last[place] + mix(middle)))


def _fingerprint(data: np.ndarray) -> str:
    """The anchors with the smallest hashes, by place; short texts are one anchor as a whole."""
    place, hashes = closed_syncmers(data)
    if not len(place):
        if not len(data):
            return ""
        place = np.zeros(1, dtype=np.int64)
        hashes = np.frombuffer(blake2b(data.tobytes(), digest_size=8).digest(), np.uint64)
    values, first = np.unique(hashes >> np.uint64(32), return_index=True)
    anchors = values[:ANCHORS][np.argsort(first[:ANCHORS])]
    return b64encode(anchors.astype("<u4").tobytes()).decode()


def _likeness(one: str | None, two: str | None) -> float:
    """Share of anchors two fingerprints have in common in the same order."""
    if one is None or two is None:
        return 0.0
    if one == two:
        return 1.0
    x, y = (np.frombuffer(b64decode(f), "<u4") for f in (one, two))
    if not len(x) or not len(y):
        return 0.0
    # A full fingerprint says nothing about anchors above its largest hash.
    top = min(a.max() if len(a) == ANCHORS else 0xFFFFFFFF for a in (x, y))
    x, y = x[x <= top], y[y <= top]
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    ends: list[int] = []  # the lowest place at which a rising chain of each length can end
    for place in j[np.argsort(i)].tolist():
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return 2 * len(ends) / (len(x) + len(y))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as a short string; equal texts have equal ones, empty and NULL texts ''."""
    @F.arrow_udf("string")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(block.data[a:b]) for block in text_blocks(texts)
                         for a, b in zip(block.offsets[:-1], block.offsets[1:])], pa.string())

    return describe(text)


def compared(text: Column, known: Column) -> Column:
    """Struct of a text's ``fingerprint`` and its ``likeness`` to a ``known`` fingerprint."""
    @F.arrow_udf("fingerprint string, likeness double")
    def describe(texts: pa.Array, others: pa.Array) -> pa.Array:
        own = [_fingerprint(block.data[a:b]) for block in text_blocks(texts)
               for a, b in zip(block.offsets[:-1], block.offsets[1:])]
        alike = [_likeness(a, b) for a, b in zip(own, others.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.array(alike, pa.float64())],
                                          ["fingerprint", "likeness"])

    return describe(text, known)


def likeness(one: Column, two: Column) -> Column:
    """How alike two fingerprinted texts are, from 0 to 1; equal fingerprints give 1, NULL gives 0."""
    @F.arrow_udf("double")
    def compare(some: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([_likeness(a, b) for a, b in zip(some.to_pylist(), other.to_pylist())], pa.float64())

    return compare(one, two)
