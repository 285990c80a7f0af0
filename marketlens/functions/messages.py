"""JSON codec of order-event messages.

Two producer styles reach the topic: compact JSON with ``null`` for missing
values, and spaced JSON that writes missing values as a bare ``NaN`` and
item numbers as floats (``1.0``), sometimes with long float prices. The
decoder accepts both and checks the JSON *type* of every field, which plain
``from_json`` with a typed schema cannot do (it turns a number into text
for a string field and keeps ``"NaN"`` as text).

Each message is parsed once, every known key into a VARIANT. ``field_nodes`` and
``field_types`` then extract every known key and its JSON type as columns of
their own, so the checks below read them instead of probing the message
again; Catalyst keeps such shared, non-trivial columns in their own
projection rather than recomputing them. All of it is built-in Spark
expressions, so decoding stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.columns import WALL_CLOCK_PATTERN, parse_wall_clock

STRING_FIELDS = ["order_id", "customer_id", "order_status", "product_id", "seller_id"]
MONEY_FIELDS = ["price", "freight_value"]
TIME_FIELDS = ["order_purchase_timestamp", "order_delivered_customer_date",
               "order_estimated_delivery_date"]
ITEM_FIELD = "order_item_id"

WHOLE_TEXT_PATTERN = r"^-?[0-9]+(\.0*)?\z"
DIGEST_KEY = "order_id"  # any known key will do
NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def parse_message(text: Column) -> Column:
    """The known keys' values as VARIANTs, or NULL when the message is not one JSON object.

    JSON blanks may surround the object; of a repeated key the last value
    counts. Empty, truncated and non-object messages give NULL, and so does
    any other text after the closing brace: the message is parsed as the first
    member of an array whose second and last member names the message's own
    SHA-256 digest, which no text inside the message can imitate.
    """
    fields = ", ".join(f"{name}: variant" for name in schemas.EVENT_FIELDS)
    digest = F.sha2(text, 256)
    closed = F.concat(F.lit("["), text, F.lit(f', {{"{DIGEST_KEY}": "'), digest, F.lit('"}]'))
    parsed = F.from_json(closed, f"array<struct<{fields}>>")
    last = F.try_variant_get(F.get(parsed, F.lit(1))[DIGEST_KEY], "$", "string")
    whole = F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{")) & (F.size(parsed) == 2) & (last == digest)
    return F.when(whole, F.get(parsed, F.lit(0)))


def _node_name(field: str) -> str:
    return f"_node_{field}"


def _type_name(field: str) -> str:
    return f"_type_{field}"


def field_nodes(parsed: Column) -> list[Column]:
    """One VARIANT column per known key (NULL when the key is missing)."""
    return [parsed[f].alias(_node_name(f))
            for f in schemas.EVENT_FIELDS]


def field_types() -> list[Column]:
    """The JSON type of each key's node: NULL if missing, 'VOID' for null, else the type."""
    return [F.schema_of_variant(F.col(_node_name(f))).alias(_type_name(f))
            for f in schemas.EVENT_FIELDS]


class Field:
    """One key of a parsed message, read from its node and type columns."""

    def __init__(self, name: str):
        self.name = name
        self.node = F.col(_node_name(name))
        self.type = F.col(_type_name(name))

    def text(self) -> Column:
        return F.try_variant_get(self.node, "$", "string")

    def number(self) -> Column:
        return F.try_variant_get(self.node, "$", "double")

    def is_absent(self) -> Column:
        """Missing key or JSON null."""
        return self.type.isNull() | (self.type == "VOID")

    def is_string(self) -> Column:
        return self.type == "STRING"

    def is_number(self) -> Column:
        return F.regexp_extract(self.type, r"^([A-Z]+)", 1).isin(*NUMERIC_TYPES)

    def is_nan(self) -> Column:
        """Bare NaN (a double) or the string "NaN"."""
        return ((self.type == "DOUBLE") & F.isnan(self.number())) | \
            (self.is_string() & (self.text() == "NaN"))


def _string(f: Field) -> Column:
    return F.when(f.is_string() & (f.text() != "NaN"), f.text())


def _money(f: Field) -> Column:
    # The cast rounds half up to cents from the number's exact decimal form
    # (a long float like 343.6499938964844 gives 343.65); a value beyond
    # decimal(12,2) gives NULL.
    return F.when(f.is_number(), F.try_variant_get(f.node, "$", "decimal(12,2)"))


def _whole(f: Field) -> Column:
    """A whole item number as bigint, or NULL.

    Exact decimals, integers and texts are judged on their plain text (a
    fraction of zeros only is whole); binary floats (exponent notation) on
    their value. Numbers outside the 64-bit range give NULL.
    """
    text = f.text()
    from_text = F.when(text.rlike(WHOLE_TEXT_PATTERN),
                       F.regexp_extract(text, r"^(-?[0-9]+)", 1).try_cast("bigint"))
    value = f.number()
    from_float = F.when(value == F.round(value, 0), value.try_cast("bigint"))
    return (F.when(f.type == "DOUBLE", from_float)
            .when(f.is_number() | f.is_string(), from_text))


def _item(f: Field) -> Column:
    return _whole(f).cast("string")


def _time(f: Field) -> Column:
    return F.when(f.is_string(), parse_wall_clock(f.text()))


def decode_fields() -> list[Column]:
    """The 11 typed event fields, in event order, from the node and type columns.

    Missing keys, JSON null, bare NaN, the string "NaN" and values of the
    wrong JSON type give NULL; unknown keys are ignored.
    """
    out = []
    for name in schemas.EVENT_FIELDS:
        f = Field(name)
        if name in STRING_FIELDS:
            expr = _string(f)
        elif name in MONEY_FIELDS:
            expr = _money(f)
        elif name in TIME_FIELDS:
            expr = _time(f)
        else:
            expr = _item(f)
        out.append(expr.alias(name))
    return out


def has_order_id() -> Column:
    """order_id is a string other than "NaN"."""
    f = Field("order_id")
    return F.coalesce(f.is_string() & (f.text() != "NaN"), F.lit(False))


def bad_field() -> Column:
    """True when a known key other than order_id holds a value of the wrong kind.

    Text where a number is due, a timestamp not in 'yyyy-MM-dd HH:mm:ss',
    or an item number that is not whole. null and NaN are never bad, and
    neither are missing or unknown keys.
    """
    result = None
    for name in schemas.EVENT_FIELDS:
        if name == "order_id":
            continue
        f = Field(name)
        if name in STRING_FIELDS:
            ok = f.is_string()
        elif name in MONEY_FIELDS:
            ok = f.is_number()
        elif name in TIME_FIELDS:
            ok = f.is_string() & f.text().rlike(WALL_CLOCK_PATTERN) & \
                f.text().try_cast("timestamp_ntz").isNotNull()
        else:
            ok = _whole(f).isNotNull()
        bad = ~(f.is_absent() | f.is_nan() | F.coalesce(ok, F.lit(False)))
        result = bad if result is None else result | bad
    return result


def encode_event(item_as_number: bool = True) -> Column:
    """The event fields as one JSON object with all 11 keys.

    Missing values are written as JSON null (never NaN), timestamps as
    'yyyy-MM-dd HH:mm:ss' text, money as exact decimal numbers and the item
    number as an integer.
    """
    fields = [F.col(n) for n in schemas.EVENT_FIELDS]
    if item_as_number:
        fields[schemas.EVENT_FIELDS.index(ITEM_FIELD)] = \
            F.col(ITEM_FIELD).try_cast("bigint").alias(ITEM_FIELD)
    return F.to_json(F.struct(*fields), {"timestampNTZFormat": schemas.TIMESTAMP_FORMAT,
                                         "ignoreNullFields": "false"})
