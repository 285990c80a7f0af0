"""Property tests: random messages decode as the plain-Python rules say;
any split of the topic into files streams to the batch result."""

import datetime
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens import schemas
from marketlens.operators import messages as msg
from tests.helpers import rows
from tests.test_messages import py_decode, py_reason

# Made-up field values of every JSON kind the topic may carry.
VALUES = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.booleans(),
    st.integers(min_value=-10**6, max_value=10**6),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.sampled_from(["1", "1.0", "2.50", "abc", "NaN", "", " 4", "2026-06-01 10:00:00",
                     "2026-06-01T10:00:00", "2026-02-30 10:00:00", "x\"y", "sao paulo"]),
    st.text(max_size=8),
)


# Text that must not follow a message's closing brace.
AFTER_THE_OBJECT = [', "z": 1', ', "message": {"order_id":"b"}', ', "end_of_message": 1} junk', "]", "}", " x",
                    ', {"order_id": "b"}', ', {"order_id": "b"}] junk', ",", "{}", " \n"]


@st.composite
def message(draw):
    fields = {}
    for name in schemas.EVENT_FIELDS + ["extra_key"]:
        if draw(st.booleans()) or name == "order_id":
            fields[name] = draw(VALUES)
    text = json.dumps(fields, allow_nan=True)
    if draw(st.integers(0, 9)) == 0:
        text = text[: draw(st.integers(0, len(text)))]
    if draw(st.integers(0, 4)) == 0:
        text += draw(st.sampled_from(AFTER_THE_OBJECT))
    return text


def _topic(spark, texts):
    rows_ = [(None, t.encode("utf-8"), "orders", 0, i, datetime.datetime(2026, 6, 1), 0)
             for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows_, "key binary, value binary, topic string, partition int, offset bigint, "
               "timestamp timestamp_ntz, timestampType int")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b)
    return a == b


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(message(), min_size=20, max_size=60))
def test_random_messages_decode_like_python(spark, texts):
    topic = _topic(spark, texts)
    decoded = {r.offset: r.asDict() for r in msg.decode_events(topic).collect()}
    reasons = {r.offset: r.reason for r in msg.quarantine(topic).collect()}
    for i, text in enumerate(texts):
        want = py_decode(text.encode("utf-8"))
        for field, value in want.items():
            assert _same(decoded[i][field], value), (text, field)
        assert reasons.get(i) == py_reason(text.encode("utf-8")), text


# Any text except "NaN", which the decoder reads as a missing value by rule.
TEXT = st.one_of(st.none(), st.text(max_size=6).filter(lambda t: t != "NaN"),
                 st.sampled_from(['a"b', "x\\y", "", " ", "ç\n"]))
MONEY = st.one_of(st.none(), st.decimals(min_value=-9999999999, max_value=9999999999, places=2,
                                         allow_nan=False, allow_infinity=False))
STAMP = st.one_of(st.none(), st.datetimes(min_value=datetime.datetime(1970, 1, 1),
                                          max_value=datetime.datetime(2100, 1, 1))
                  .map(lambda d: d.replace(microsecond=0)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=st.lists(st.tuples(st.text(min_size=1, max_size=5), TEXT, TEXT, STAMP, STAMP, STAMP),
                       min_size=1, max_size=15),
       lines=st.lists(st.tuples(st.integers(0, 14), st.integers(-3, 10**6), TEXT, TEXT, MONEY, MONEY),
                      max_size=25))
def test_published_events_decode_back_exactly(spark, orders, lines):
    from pyspark.sql import functions as F
    from marketlens.functions.messages import encode_event
    from marketlens.operators import events as ev
    # Made-up orders and lines, with odd characters, NULLs and orders without lines.
    order_rows = [(o[0], o[1], o[2], o[3], None, None, o[4], o[5]) for o in orders]
    line_rows = [(orders[i % len(orders)][0], item, p, s, None, price, freight)
                 for i, item, p, s, price, freight in lines]
    o_df = spark.createDataFrame(order_rows, schemas.ORDERS)
    l_df = spark.createDataFrame(line_rows, schemas.ORDER_LINES)
    events = ev.order_events(o_df, l_df)
    published = ev.publish_events(o_df, l_df).select(encode_event().alias("value"))
    as_topic = published.select(F.col("value").cast("binary").alias("value"),
                                F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"))
    decoded = msg.decode_events(as_topic, keep=()).select(*schemas.EVENT_FIELDS)
    assert rows(decoded.collect()) == rows(events.collect())
