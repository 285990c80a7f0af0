"""Language identification by prediction by partial matching.

For every language a context tree over text bytes predicts the next byte from
up to three bytes before it. A context that has seen ``d`` different bytes in
``n`` places escapes to the next shorter context with probability
``d / (n + d)``, down to a uniform choice; so each tree gives every text an
exact code length, and the language with the shortest code wins. The trees are
learned once and then frozen, which lets all contexts be compiled into one
table of code lengths that is looked up for whole blocks of text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table, unit_hash
from marketlens.llm.words import text_blocks

UNKNOWN = "und"
DEPTH = 3
SAMPLE_PER_LANGUAGE = 2000
LEAST_SEEN = 4
MOST_CONTEXTS = 20000
FOLDS, HELD_OUT_FOLD = 4, 2

_BYTES = np.arange(256)


def _symbols() -> np.ndarray:
    """Bytes as the trees see them: letters in lower case, digits, marks and blanks each as one."""
    seen = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
    letter = ((seen >= 0x61) & (seen <= 0x7A)) | (seen >= 0x80)
    seen = np.where(letter, seen, ord("."))
    seen[(_BYTES >= 0x30) & (_BYTES <= 0x39)] = ord("0")
    seen[(_BYTES <= 0x20)] = ord(" ")
    return seen.astype(np.uint8)


SYMBOLS = _symbols()
_ASCII_LETTER = (SYMBOLS >= 0x61) & (SYMBOLS <= 0x7A)
_BLANK = ord(" ")


class LanguageModel(NamedTuple):
    """Frozen trees: ``codes`` maps bytes to symbols, ``contexts`` three symbols to a table row."""

    languages: tuple[str, ...]
    codes: np.ndarray
    contexts: np.ndarray
    bits: np.ndarray


def _with_history(data: np.ndarray, offsets: np.ndarray, blank: int) -> list[np.ndarray]:
    """The bytes one, two and three places before each byte; ``blank`` before a text's first byte."""
    starts, ends = offsets[:-1], offsets[1:]
    history = []
    for back in range(1, DEPTH + 1):
        before = np.full(len(data), blank, dtype=data.dtype)
        before[back:] = data[:-back]
        for k in range(back):
            first = starts + k
            before[first[first < ends]] = blank
        history.append(before)
    return history


def _count_grams(batches):
    """Per language, how often each run of four symbols occurs in a batch."""
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for block in text_blocks(batch.column(1)):
            data = SYMBOLS[block.data]
            one, two, three = (h.astype(np.uint32) for h in _with_history(data, block.offsets, _BLANK))
            grams = (three << 24) | (two << 16) | (one << 8) | data
            for language in sorted(set(languages[block.first:block.first + len(block.offsets) - 1])):
                own = np.array([x == language for x in
                                languages[block.first:block.first + len(block.offsets) - 1]])
                found, times = np.unique(grams[np.repeat(own, np.diff(block.offsets))], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found), pa.string()),
                     pa.array(found.astype(np.int64)), pa.array(times.astype(np.int64))],
                    ["lang", "gram", "times"])


def _best_rank(owner: np.ndarray, which: np.ndarray, times: np.ndarray, contexts: int) -> np.ndarray:
    """For each context its place by frequency in the language where it comes first."""
    pairs, place = np.unique(which * contexts + owner, return_inverse=True)
    language, context = np.divmod(pairs, contexts)
    turn = np.lexsort((context, -np.bincount(place, weights=times, minlength=len(pairs)), language))
    rank = np.arange(len(pairs)) - np.searchsorted(language, language[turn])
    best = np.full(contexts, len(pairs))
    np.minimum.at(best, context[turn], rank)
    return best


def build_trees(languages: list[str], which: np.ndarray, grams: np.ndarray, times: np.ndarray,
                least_seen: int = LEAST_SEEN, most_contexts: int = MOST_CONTEXTS) -> LanguageModel:
    """Compile counts of four-symbol runs (``grams``, of language ``which``) into code lengths.

    A context is kept when it was seen ``least_seen`` times, ``most_contexts`` of
    each length at most: the most frequent of every language first, so that a
    language with few texts keeps its own. Others use the longest kept shorter
    context.
    """
    parts = np.stack([(grams >> shift) & 0xFF for shift in (24, 16, 8, 0)], axis=1).astype(np.int64)
    known = np.unique(np.append(parts, _BLANK))
    size, count = len(known) + 1, max(1, len(languages))  # the last symbol stands for all unseen bytes
    codes = np.full(256, len(known), dtype=np.int64)
    codes[known] = np.arange(len(known))
    codes = codes[SYMBOLS]
    parts = np.searchsorted(known, parts)

    contexts = np.zeros((size, size, size), dtype=np.int32)
    tables = [np.full((1, size, count), 1 / size)]
    for order in range(DEPTH + 1):
        keys = np.zeros(len(parts), dtype=np.int64)
        for place in range(DEPTH - order, DEPTH):
            keys = keys * size + parts[:, place]
        kept, owner = np.unique(keys, return_inverse=True)
        seen = np.bincount(owner, weights=times, minlength=len(kept))
        rank = np.full(len(kept), -1)
        chosen = np.lexsort((kept, -seen, _best_rank(owner, which, times, len(kept))))[:most_contexts]
        chosen = chosen[seen[chosen] >= (least_seen if order else 0)]
        rank[chosen] = np.arange(len(chosen))
        use = rank[owner] >= 0
        counts = np.zeros((len(chosen), size, count))
        np.add.at(counts, (rank[owner[use]], parts[use, 3], which[use]), times[use])
        symbols = [(kept[chosen] // size ** k) % size for k in range(order)]  # nearest first
        padded = [symbols[k] if k < order else np.zeros(len(chosen), dtype=np.int64) for k in range(DEPTH)]
        everything = np.concatenate(tables)
        # The row held so far for these symbols is that of the longest shorter context.
        shorter = everything[contexts[padded[2], padded[1], padded[0]]]
        total = counts.sum(axis=1, keepdims=True)
        kinds = (counts > 0).sum(axis=1, keepdims=True)
        chances = np.where(total > 0, (counts + kinds * shorter) / np.maximum(total + kinds, 1), shorter)
        rows = len(everything) + np.arange(len(chosen), dtype=np.int32)
        if order == 0:
            contexts[:] = rows[0] if len(rows) else 0
        elif order == 1:
            contexts[:, :, symbols[0]] = rows
        elif order == 2:
            contexts[:, symbols[1], symbols[0]] = rows
        else:
            contexts[symbols[2], symbols[1], symbols[0]] = rows
        tables.append(chances)
    bits = -np.log2(np.concatenate(tables)).astype(np.float32)
    return LanguageModel(tuple(languages), codes, contexts.reshape(-1), bits.reshape(-1, count))


def learn_languages(documents: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Trees for every value of ``lang`` from about ``sample_per_language`` of its documents.

    Documents without text or language teach nothing. The sample is drawn from
    each language's different texts by a hash of the text, so copies count once,
    and every run draws the same.
    """
    usable = documents.filter(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    sizes = {r.lang: r["count"] for r in usable.select("lang", F.xxhash64("text")).distinct()
             .groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 1), np.float32))
    shares = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items())
                            for x in (lang, sample_per_language / n)])
    sample = usable.filter(unit_hash(F.col("text")) < F.element_at(shares, F.col("lang")))
    counted = sample.select("lang", "text").distinct() \
        .mapInArrow(_count_grams, "lang string, gram long, times long") \
        .groupBy("lang", "gram").agg(F.sum("times").alias("times")).toPandas()
    languages = sorted(sizes)
    which = np.searchsorted(languages, counted["lang"].to_numpy(dtype=object)) if len(counted) else \
        np.zeros(0, dtype=np.int64)
    return build_trees(languages, which.astype(np.int64), counted["gram"].to_numpy(dtype=np.int64),
                       counted["times"].to_numpy(dtype=np.float64))


def code_lengths(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Bits each language's tree needs for each text."""
    count = max(1, len(model.languages))
    size = round(len(model.contexts) ** (1 / DEPTH))
    lengths = np.zeros((len(texts), count))
    for block in text_blocks(texts):
        data = model.codes[block.data]
        one, two, three = _with_history(data, block.offsets, int(model.codes[_BLANK]))
        rows = model.contexts[(three * size + two) * size + one]
        bits = model.bits[rows.astype(np.int64) * size + data]
        filled = np.flatnonzero(np.diff(block.offsets) > 0)
        if len(filled):
            lengths[block.first + filled] = np.add.reduceat(
                bits.astype(np.float64), block.offsets[:-1][filled], axis=0)
    return lengths


def _has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    found = np.zeros(len(texts), dtype=bool)
    for block in text_blocks(texts):
        total = np.concatenate([[0], np.cumsum(_ASCII_LETTER[block.data])])
        part = total[block.offsets[1:]] > total[block.offsets[:-1]]
        for i in np.flatnonzero(~part):
            text = texts[block.first + int(i)].as_py()
            part[i] = text is not None and any(c.isalpha() for c in text)
        found[block.first:block.first + len(part)] = part
    return found


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``, the winner's posterior probability under equal priors.

    Texts that are NULL or have no letter give ``und`` with score 0, and so do
    all texts when no language was learned. Equal code lengths go to the first
    language in code-point order.
    """
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        if not model.languages:
            best, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        else:
            lengths = code_lengths(texts, model)
            best = lengths.argmin(axis=1)
            behind = lengths - lengths.min(axis=1, keepdims=True)
            score = 1 / np.exp2(-np.minimum(behind, 1000)).sum(axis=1)
            lettered = _has_letter(texts)
            best[~lettered], score[~lettered] = len(model.languages), 0
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang", "score"])

    return predict(text)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from trees that never saw the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    model = learn_languages(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"),
                             predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))
