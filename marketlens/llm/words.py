"""Words and word n-grams of Arrow text columns, as arrays of 64-bit hashes.

A whole block of texts is handled at once on its UTF-8 bytes. Blanks and other
ASCII separators are single bytes in UTF-8, so words can be cut without
decoding. Hashes are polynomials modulo 2**64 followed by a mixing step;
equal words have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BYTE_STEP = 0x9E3779B97F4A7C15
WORD_STEP = 0xD1342543DE82EF95

_BYTES = np.arange(256)
#: Bytes of words that are separated by blanks only.
UNSPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
                | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)))
SAME_CASE = _BYTES.astype(np.uint8)
LOWER_CASE = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


class TextBlock(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 1`` of a batch; text i is data[offsets[i]:offsets[i+1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: hash, byte range, and where each text's words begin (one more at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_STEP))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; grown on demand."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:length]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each range, independent of where it lies."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(base, len(values)), out=total[1:])
    inverse = _power_table(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((total[ends] - total[starts]) * inverse[starts])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into runs of whole texts of about ``block_bytes``; NULL reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1] \
        .astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(len(texts), max(last, first + 1))
        yield TextBlock(first, data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
        first = last


def words_of(block: TextBlock, word_bytes: np.ndarray, case: np.ndarray = SAME_CASE) -> Words:
    """All words of a block: longest runs of ``word_bytes``, hashed after mapping bytes by ``case``."""
    data, offsets = block.data, block.offsets
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[filled] = inside[1:-1][filled]
    before = filled[filled > 0] - 1
    stops[before] = inside[1:-1][before]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):  # in parts, so that a very long text needs no larger tables
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        low, high = starts[at], ends[to - 1]
        hashes[at:to] = _range_hashes(_BYTE_VALUES[case[data[low:high]]],
                                      starts[at:to] - low, ends[at:to] - low, BYTE_STEP)
        at = to
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive values; empty when there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    if n <= 8:
        total = words[:count].copy()
        for k in range(1, n):
            total *= np.uint64(WORD_STEP)
            total += words[k:k + count]
        return mix(total)
    starts = np.arange(count)
    return _range_hashes(words, starts, starts + n, WORD_STEP)


def ngram_owners(bounds: np.ndarray, n: int, count: int) -> np.ndarray:
    """The text each of ``count`` n-grams lies in, or -1 where it crosses into the next text."""
    owner = np.searchsorted(bounds, np.arange(count), "right") - 1
    owner[np.arange(count) + n > bounds[owner + 1]] = -1
    return owner


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` over the ranges between neighbouring ``offsets``."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def string_columns(batches: Iterable[pa.RecordBatch], name: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Every batch with its column ``name``."""
    for batch in batches:
        yield batch, batch.column(batch.schema.get_field_index(name))
