"""Uniform random shuffle of a table into shards of exactly equal row counts.

A row's shard is not drawn row by row, which would leave shard sizes to
chance. The rows lie in input partitions; how many rows each partition sends
to each shard is drawn first, from the multivariate hypergeometric law that a
perfect shuffle of the whole table would follow. Every partition then orders
its own rows at random and deals them out by those counts, and every shard
orders what it received at random once more. The outcome is a uniform shuffle
with exact shard sizes, and only one exchange crosses partitions and shards.

Everything is a DataFrame expression. All draws are hashes of the seed and of
the row or matrix cell, so a recomputed task repeats them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import contents, named, packed, read_table, settled, small_side, unit_hash

DEFAULT_SHARDS = 40
ROWS_PER_PARTITION = 4096
ROW_OVERHEAD_BYTES = 16


def hypergeometric_draw(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` items, out of ``total``, are among the ``marked`` ones.

    Inverts the distribution function at ``uniform``. Weights are built by the
    ratio of neighbouring probabilities, over all values within twelve standard
    deviations (and twenty more) of the mode; the rest has less weight than a
    double can show.
    """
    total, marked, drawn = (c.cast("double") for c in (total, marked, drawn))
    least = F.greatest(F.lit(0.0), drawn + marked - total)
    most = F.least(drawn, marked)
    mode = F.floor((drawn + 1) * (marked + 1) / (total + 2)).cast("double")
    spread = F.sqrt(drawn * (marked / F.greatest(total, F.lit(1.0)))
                    * (1 - marked / F.greatest(total, F.lit(1.0)))
                    * (total - drawn) / F.greatest(total - 1, F.lit(1.0)))
    reach = F.ceil(12 * spread).cast("double") + 20
    low = F.greatest(least, mode - reach)
    high = F.greatest(low, F.least(most, mode + reach))

    def next_weight(weight: Column, k: Column) -> Column:
        return weight * (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))

    values = F.sequence(low.cast("long"), high.cast("long"))
    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
    mass = F.aggregate(values, start, lambda s, k: F.struct(
        next_weight(s["weight"], k.cast("double")).alias("weight"),
        (s["sum"] + s["weight"]).alias("sum")))["sum"]

    def walk(goal: Column) -> Column:
        begin = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"),
                         F.lit(-1).cast("long").alias("passed"))
        return F.aggregate(values, begin, lambda s, k: F.struct(
            next_weight(s["weight"], k.cast("double")).alias("weight"),
            (s["sum"] + s["weight"]).alias("sum"),
            (s["passed"] + (s["sum"] < goal).cast("long")).alias("passed")))["passed"]

    below = named(uniform * mass, walk)
    return F.least(high.cast("long"), low.cast("long") + F.greatest(below, F.lit(0)))


def _placing(seed: int, level: int) -> Callable[[Column, Column], Column]:
    """The step that draws one shard's share of the left half and keeps what is left to place."""
    def place(state: Column, cell: Column) -> Column:
        uniform = unit_hash(F.lit(seed), F.lit(level), F.col("bucket"), cell["shard"])
        return named(hypergeometric_draw(state["total"], cell["count"], state["open"], uniform),
                     lambda x: F.struct((state["total"] - cell["count"]).alias("total"),
                                        (state["open"] - x).alias("open"),
                                        F.concat(state["left"], F.array(x)).alias("left")))
    return place


def communication_matrix(sizes: DataFrame, shard_sizes: Column, levels: int,
                         seed: int) -> DataFrame:
    """Rows each partition sends to each shard, as ``bucket`` and ``counts`` (an array).

    ``sizes`` has one row with the array ``sizes`` of ``2 ** levels`` partition
    sizes. The table is halved ``levels`` times; at each cut the left half's
    share of every shard is drawn given what is left to place, so row and
    column sums hold exactly.
    """
    node = sizes.select(F.lit(0).cast("long").alias("bucket"), "sizes",
                        shard_sizes.alias("counts"))
    for level in range(levels):
        half = 2 ** (levels - level - 1)
        left_size = F.aggregate(F.slice("sizes", 1, half), F.lit(0).cast("long"), lambda a, x: a + x)
        all_size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)

        cells = F.transform("counts", lambda n, i: F.struct(i.alias("shard"), n.alias("count")))
        begin = F.struct(all_size.alias("total"), left_size.alias("open"),
                         F.array().cast("array<bigint>").alias("left"))
        drawn = node.withColumn("left", F.aggregate(cells, begin, _placing(seed, level))["left"])
        right = F.zip_with("counts", "left", lambda n, x: n - x)
        node = drawn.select(F.inline(F.array(
            F.struct((F.col("bucket") * 2).alias("bucket"),
                     F.slice("sizes", 1, half).alias("sizes"), F.col("left").alias("counts")),
            F.struct((F.col("bucket") * 2 + 1).alias("bucket"),
                     F.slice("sizes", half + 1, half).alias("sizes"), right.alias("counts")))))
    return node.select("bucket", "counts")


def _in_buckets(hashed: DataFrame, buckets: int, most_times: int) -> DataFrame:
    """``hashed`` with each row's ``bucket`` and ``times``, how many equal rows it stands for.

    Rows go to buckets by content, equal ones together. A row with more than
    ``most_times`` equals would crowd its bucket; such rows are counted, and
    the count is dealt over the buckets in parts of at most ``most_times``.
    """
    key = ["content", "twin"]
    single = hashed.withColumn("bucket", F.pmod("content", F.lit(buckets))) \
        .withColumn("times", F.lit(1).cast("long"))
    frequent = settled(hashed.groupBy(*key).count().filter(F.col("count") > most_times).select(*key))
    if frequent.isEmpty():
        return single
    frequent = small_side(frequent)
    parts = hashed.join(frequent, key, "left_semi").groupBy(*key) \
        .agg(F.first("row").alias("row"), F.count("*").alias("all")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("all") - 1) / most_times)))) \
        .select("row", *key, F.pmod(F.pmod("content", F.lit(buckets)) + F.col("part"), F.lit(buckets)).alias("bucket"),
                F.least(F.lit(most_times), F.col("all") - F.col("part") * most_times).alias("times"))
    return single.join(frequent, key, "left_anti").select(*parts.columns).union(parts)


def shuffle_into_shards(rows: DataFrame, shards: int = DEFAULT_SHARDS, seed: int = 17,
                        rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in a shard).

    Shard sizes differ by one row at most; which row gets which place is a
    uniform shuffle fixed by ``seed`` and the rows' contents. NULLs and empty
    texts are values like any other. Rows equal in every column are shuffled
    one by one like all others. An empty table gives an empty result. Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    content, twin = (F.xxhash64(F.lit(s), *contents(rows)) for s in (seed, seed + 3))
    total = rows.count()
    levels = max(0, (max(1, total // rows_per_partition) - 1).bit_length())
    buckets = 2 ** levels
    hashed = rows.select(packed(rows, "shard", "slot").alias("row"), content.alias("content"), twin.alias("twin"))
    placed = _in_buckets(hashed, buckets, rows_per_partition)

    per_bucket = placed.groupBy("bucket").agg(F.sum("times").alias("n"))
    sizes = per_bucket.agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("by")) \
        .select(F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)),
                            lambda b: F.coalesce(F.element_at("by", b.cast("long")), F.lit(0)))
                .cast("array<bigint>").alias("sizes"))
    shard_sizes = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: (
        F.lit(total // shards) + (s < total % shards).cast("long")))
    dealt = communication_matrix(sizes, shard_sizes, levels, seed).select(
        "bucket", F.transform("counts", lambda _, i: F.aggregate(
            F.slice("counts", F.lit(1), i + 1), F.lit(0).cast("long"), lambda a, x: a + x))
        .alias("ends"))

    # Equal rows are numbered in their bucket, so each draws a rank and a slot of its own.
    equal = Window.partitionBy("bucket", "content").orderBy("twin")
    local = Window.partitionBy("bucket").orderBy("draw")
    sent = placed.repartition("bucket") \
        .withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))) \
        .withColumn("draw", F.xxhash64(F.lit(seed + 1), "content", "bucket", F.row_number().over(equal))) \
        .withColumn("rank", F.row_number().over(local) - 1).join(dealt, "bucket") \
        .select("row", "draw", F.size(F.filter("ends", lambda e: e <= F.col("rank"))).alias("shard"))
    within = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed + 2), "draw"))
    return sent.withColumn("slot", (F.row_number().over(within) - 1).cast("long")) \
        .select("row.*", "shard", "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents, with their texts, into forty shards and report each one's size, checksum and place.

    Size and checksum are taken from the text that arrived in the shard.
    ``size`` is its UTF-8 length plus a fixed record overhead; ``law`` says
    what is kept equal across shards, here the row counts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(read_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
