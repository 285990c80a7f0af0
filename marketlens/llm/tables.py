"""Helpers shared by the text operators: reading tables and cutting lineage."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_SEPARATORS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WORD_SEPARATORS}]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``folder`` (any path Spark can read)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data: ``spark.checkpoint.dir``, which all executors share.

    Only a local session without the setting gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder all executors share")
        folder = tempfile.mkdtemp(prefix="text-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's checkpoint folder.

    Later steps reread the stored rows, so a lost executor costs a reread
    and never a second, possibly different, computation.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder beside the checkpoints, and reread."""
    path = f"{shared_folder(df.sparkSession)}/{job}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``most_rows`` narrow rows.

    Larger frames come back unmarked and are joined by shuffle, with the same result.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def packed(df: DataFrame, *made: str) -> Column:
    """All columns of ``df`` as one struct, without those named in ``made``.

    Operators carry their input in this struct, so no input column can clash
    with a working column; an input column named like a result is replaced.
    """
    return F.struct(*[df[f"`{name}`"] for name in df.columns if name not in made])


def contents(df: DataFrame) -> list[Column]:
    """All columns of ``df`` in a form that can be hashed: those that hold maps as JSON text."""
    return [F.to_json(df[f"`{f.name}`"]) if "map<" in f.dataType.simpleString() else df[f"`{f.name}`"]
            for f in df.schema.fields]


def word_count(text: Column) -> Column:
    """Number of words (runs without blanks) in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def unit_hash(*parts: Column) -> Column:
    """A uniform number in (0, 1) that depends only on ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def range_cuts(df: DataFrame, column: str, ranges: int) -> list[int]:
    """Ascending values of an integer column that cut it into about ``ranges`` equal parts."""
    shares = [i / ranges for i in range(1, ranges)]
    return sorted({int(c) for c in df.approxQuantile(column, shares, 0.2 / ranges)}) if shares else []


def range_number(value: Column, cuts: list[int]) -> Column:
    """How many of ``cuts`` lie below ``value``: its range, from 0; NULL is in range 0."""
    limits = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    return F.size(F.filter(limits, lambda cut: F.coalesce(cut < value, F.lit(False))))
