"""Mixing sources to target weights, counted in words.

A mix wants each source to fill a given share of the words, while small
sources may be repeated only so often. The mix is cut into equal blocks of
words, small enough for the smallest source, and apportioned by the Sainte-Laguë
method: the next block always goes to the source with the highest quotient
target / (2 * blocks so far + 1). Each source's blocks are dealt to
the shards in equal runs, so every shard gets a whole-numbered quota of each source,
less than one block from its even share. Which words fill a source's blocks
is settled by a seeded random order of its documents; when it owes more words
than it has, the order starts again from the beginning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import contents, packed, read_table, settled, small_side, unit_hash, word_count

DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
LEAST_BLOCKS = 10_000
LEAST_SLICES = 256
ROWS_PER_SLICE = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give, as column ``target`` beside ``sizes``' own.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code-point order, NULL last, take the weights in turn, repeating. All
    targets together equal all sizes together; none exceeds ``max_repeats``
    times its source's size, and what a capped source cannot take goes to the
    others by weight. The table of sources is small, so its windows may run in
    one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("source_rank", F.row_number().over(by_name) - 1) \
        .withColumn("weight", F.get(cycle, F.col("source_rank") % len(weights))) \
        .withColumn("cap", (max_repeats * F.col("source_size")).cast("double"))
    # Sources reach their cap in the order of cap / weight as the common level rises.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levelled = weighed.withColumn("turn", F.row_number().over(filling)) \
        .withColumn("level", (F.sum("source_size").over(Window.partitionBy())
                              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
    first_free = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"),
                              F.struct("turn", "level"))).over(Window.partitionBy())
    return levelled.withColumn("free", first_free) \
        .withColumn("target", F.when(F.col("turn") >= F.col("free.turn"),
                                     F.col("free.level") * F.col("weight")).otherwise(F.col("cap"))) \
        .select(*sizes.columns, "source_rank", "target")


def block_quotas(targets: DataFrame, max_repeats: int = MAX_REPEATS,
                 least_blocks: int = LEAST_BLOCKS) -> DataFrame:
    """Blocks won by each source, by highest quotients.

    Returns ``targets`` with ``block_words`` (words in a block) and ``blocks``.
    Blocks are so small that the smallest target fills about ``least_blocks``,
    or one word each. No source wins more than ``max_repeats`` times its size.
    Equal quotients go to the source that comes first.
    """
    whole = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(whole)
    planned = targets.withColumn("mix_words", F.sum("source_size").over(whole)) \
        .withColumn("block_words", F.greatest(F.lit(1), F.floor(smallest / least_blocks)).cast("long")) \
        .withColumn("due", F.floor(F.col("target") / F.col("block_words")))
    # Rounding moves a source by a few blocks at most, so only the quotients near its share are compared.
    slack = 2 + F.ceil(2 * F.count("*").over(whole) * F.col("target") / F.greatest(F.col("mix_words"), F.lit(1)))
    seats = planned.withColumn("most", F.least(
        F.floor(max_repeats * F.col("source_size") / F.col("block_words")), F.col("due") + slack)) \
        .withColumn("sure", F.greatest(F.lit(0), F.least("most", F.col("due") - slack))) \
        .withColumn("open", F.floor(F.col("mix_words") / F.col("block_words")) - F.sum("sure").over(whole)) \
        .withColumn("seat", F.explode_outer(
            F.when(F.col("most") > F.col("sure"), F.sequence(F.col("sure"), F.col("most") - 1)))) \
        .withColumn("place", F.row_number().over(Window.orderBy(
            (F.col("target") / (2 * F.col("seat") + 1)).desc_nulls_last(), "source_rank")))
    return seats.groupBy(*targets.columns, "block_words", "sure") \
        .agg(F.count(F.when(F.col("place") <= F.col("open"), F.col("seat"))).alias("more")) \
        .withColumn("blocks", F.col("sure") + F.col("more")).drop("sure", "more")


def _running_total(rows: DataFrame, group: str, value: str, order: Column) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the group's rows earlier in ``order``.

    ``order`` is uniform in (0, 1). A group is cut into as many ``slices`` of
    that range as its rows say, which are summed first, so no task holds a
    whole large group.
    """
    sliced = rows.withColumn("at", order).withColumn("slice", F.floor(F.col("at") * F.col("slices")))
    starts = sliced.groupBy(group, "slice").agg(F.sum(value).alias("held")).select(
        F.col(group).alias("_group"), F.col("slice").alias("_slice"), (F.sum("held").over(
            Window.partitionBy(group).orderBy("slice")) - F.col("held")).alias("start"))
    inside = Window.partitionBy(group, "slice").orderBy("at", "content") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sliced.withColumn("within", F.sum(value).over(inside) - F.col(value)) \
        .join(small_side(settled(starts)), (F.col(group) == F.col("_group")) & (F.col("slice") == F.col("_slice"))) \
        .withColumn("before", F.col("start") + F.col("within")) \
        .drop("_group", "_slice", "start", "within", "at", "slice")


def mix_sources(rows: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = 29, shards: int = 1) -> DataFrame:
    """Every row of ``rows`` (``source``, ``size`` in words) with its share in the mix.

    Adds ``source_size`` and ``target`` of the row's source, ``taken`` (words
    of this row in the mix, repeats counted; at most ``max_repeats * size``),
    ``copies`` (how often the mix holds the row's middle word: how often to
    write it when rows stay whole) and ``copy_shards`` (for each copy the shard,
    from 0, whose block holds that word). Rows of size 0 or NULL take no part and
    get zeros and no shards. A NULL source is a source of its own. The same rows
    and seed always give the same mix.
    """
    made = ("source_size", "target", "taken", "copies", "copy_shards")
    work = rows.select(
        packed(rows, *made).alias("row"), F.col("source"),
        F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("words"),
        F.xxhash64(F.lit(seed), *contents(rows)).alias("content"))
    sizes = work.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.greatest(F.lit(LEAST_SLICES), F.ceil(F.count("*") / ROWS_PER_SLICE)).alias("slices"))
    quotas = block_quotas(source_targets(sizes, weights, max_repeats), max_repeats)
    plan = settled(quotas.select(
        F.col("source").alias("_source"), "source_rank", "source_size", "slices", "target", "block_words",
        "blocks", (F.col("blocks") * F.col("block_words")).alias("won")))

    placed = _running_total(
        work.join(small_side(plan), F.col("source").eqNullSafe(F.col("_source"))),
        "source_rank", "words", unit_hash(F.col("content")))
    size = F.greatest(F.col("source_size"), F.lit(1))
    rounds = F.floor(F.col("won") / size)
    rest = F.col("won") - rounds * size
    partly = F.least(F.greatest(rest - F.col("before"), F.lit(0)), F.col("words"))
    middle = F.col("before") + F.floor(F.col("words") / 2)
    copies = F.when(F.col("words") > 0, rounds + (middle < rest).cast("long")).otherwise(F.lit(0)).cast("long")

    def shard(turn: Column) -> Column:
        block = F.floor((middle + turn * size) / F.col("block_words"))
        return F.floor(block * shards / F.col("blocks")).cast("int")

    turns = F.when(copies > 0, F.sequence(F.lit(0).cast("long"), copies - 1)) \
        .otherwise(F.array().cast("array<bigint>"))
    return placed.select(
        "row.*", "source_size", "target", (rounds * F.col("words") + partly).alias("taken"),
        copies.alias("copies"), F.transform(turns, shard).alias("copy_shards"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    documents = read_table(spark, folder, "documents")
    sized = settled(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "copies")
