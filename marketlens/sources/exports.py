"""Readers for the marketplace exports.

Each table is read by column *name* and cast to the declared type, so extra
columns are ignored and column order in the file does not matter. Parquet
is the default format; CSV is supported for the original comma-separated
exports. For CSV every column is read as text first (no inference) and then
converted; a declared CSV schema would bind columns by position instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions.columns import parse_wall_clock

# CSV options that keep quoted line breaks, quotes and commas inside a
# field (review comments carry all three) and keep blanks around values
# (text compares byte for byte). multiLine files are read whole by one task
# each, so that option is only switched on where needed.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
MULTILINE_TABLES = {"order_reviews"}


def _convert(column: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return column
    if isinstance(source, T.StringType) and isinstance(target, T.TimestampNTZType):
        return parse_wall_clock(column)
    return column.try_cast(target)


def conform(df: DataFrame, schema: T.StructType, positional: bool = False) -> DataFrame:
    """Select ``schema``'s fields from ``df`` by name (or position) and cast them."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = []
    for i, field in enumerate(schema.fields):
        name = df.columns[i] if positional else field.name
        source = F.col(f"`{name}`")
        if name == field.name and types[name] == field.dataType:
            # No alias for a column kept as it is: a redundant alias gives the
            # column a new identity that checkpoints do not carry over.
            cols.append(source)
        else:
            cols.append(_convert(source, types[name], field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet",
             multiline: bool = False) -> DataFrame:
    """Read a table as stored, without conversion."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        reader = spark.read.options(**CSV_OPTIONS)
        if multiline:
            reader = reader.option("multiLine", "true")
        return reader.csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


POSITIONAL_TABLES = {"category_names"}


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read export ``name`` (a key of ``schemas.TABLES``) from ``path``.

    Parquet exports are read with their declared schema, matched by column
    name: no file footer is opened to infer it while the query is built, a
    missing column reads as NULL and extra columns are never read.
    """
    schema = schemas.TABLES[name]
    positional = name in POSITIONAL_TABLES
    if fmt == "parquet" and not positional:
        return spark.read.schema(schema).parquet(path)
    raw = read_raw(spark, path, fmt, multiline=name in MULTILINE_TABLES)
    return conform(raw, schema, positional=positional)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


class Exports:
    """The order exports of one data folder, read lazily by name.

    ``Exports(spark, root).orders`` is ``shop_orders`` with declared types,
    and so on. Nothing is read until a query runs.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root, fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.root, name, self.fmt), name, self.fmt)

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def customers(self) -> DataFrame:
        return self.table("customer_profiles")

    @property
    def products(self) -> DataFrame:
        return self.table("catalog_products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("market_sellers")

    @property
    def category_names(self) -> DataFrame:
        return self.table("category_names")

    @property
    def city_places(self) -> DataFrame:
        return self.table("city_places")

    @property
    def topic(self) -> DataFrame:
        return self.table("event_messages")
