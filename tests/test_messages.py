"""Message decoding against a plain-Python decoder, over whole topic exports."""

import datetime
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from marketlens.operators import messages as msg
from marketlens.sources.exports import Exports

STRINGS = ["order_id", "customer_id", "order_status", "product_id", "seller_id"]
MONEY = ["price", "freight_value"]
TIMES = ["order_purchase_timestamp", "order_delivered_customer_date",
         "order_estimated_delivery_date"]
NAN = object()


def _load(raw):
    text = raw.decode("utf-8") if raw else ""
    stripped = text.strip()
    if not (stripped.startswith("{") and stripped.endswith("}")):
        return None
    try:
        obj = json.loads(text, parse_float=Decimal, parse_constant=lambda c: NAN)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _number(v):
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def _time(v):
    if isinstance(v, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
        try:
            return datetime.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return None


def _whole(v):
    if _number(v):
        d = Decimal(v)
    elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.0*)?", v):
        d = Decimal(v)
    else:
        return None
    if d != d.to_integral_value():
        return None
    n = int(d)
    # Item numbers are 64-bit integers.
    return str(n) if -2 ** 63 <= n < 2 ** 63 else None


def _money(v):
    if not _number(v):
        return None
    cents = Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP)
    # Money is decimal(12,2): larger amounts do not fit.
    return cents if abs(cents) < Decimal("1e10") else None


def py_decode(raw):
    """The decoding rules, written directly in Python."""
    obj = _load(raw)
    if obj is None:
        return dict.fromkeys(STRINGS + MONEY + TIMES + ["order_item_id"])
    out = {}
    for k in STRINGS:
        v = obj.get(k)
        out[k] = v if isinstance(v, str) and v != "NaN" else None
    for k in MONEY:
        out[k] = _money(obj.get(k))
    for k in TIMES:
        out[k] = _time(obj.get(k))
    out["order_item_id"] = _whole(obj.get("order_item_id"))
    return out


def _compare(spark, folder):
    topic = Exports(spark, folder).topic
    decoded = {(r.partition, r.offset): r.asDict() for r in msg.decode_events(topic).collect()}
    raw = {(r.partition, r.offset): r.value for r in topic.select("partition", "offset", "value").collect()}
    assert decoded.keys() == raw.keys()
    for key, value in raw.items():
        want = py_decode(value)
        got = decoded[key]
        for field, expected in want.items():
            assert got[field] == expected, (key, field, value)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_decode_matches_python(spark, data_dir, folder):
    _compare(spark, f"{data_dir}/{folder}")


def _topic(spark, values):
    # Made-up messages for the test, including broken ones.
    rows = [(None, v.encode("utf-8"), "orders", 0, i, datetime.datetime(2026, 6, 1, 12, 0, i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp_ntz, timestampType int")


ODD_MESSAGES = [
    '{"order_id": "a", "order_item_id": 2.0, "price": 10.005, "freight_value": NaN, '
    '"order_purchase_timestamp": "2026-06-01 10:00:00", "customer_id": NaN}',
    '{"order_id":"b","order_item_id":"3","price":"abc","freight_value":1}',
    '{"order_id":"c","order_item_id":1.5,"unknown":true}',
    '{"order_id":"d","order_purchase_timestamp":"2026-06-01"}',
    '{"order_id":NaN}',
    '{"order_id":7}',
    '',
    '{"order_id":"e"',
    '[1, 2]',
    '{"order_id":"f","price":2.675,"customer_id":"NaN"}',
]


def test_odd_messages(spark):
    topic = _topic(spark, ODD_MESSAGES)
    got = {r.offset: r for r in msg.decode_events(topic).collect()}
    assert got[0].order_item_id == "2" and str(got[0].price) == "10.01"
    assert got[0].freight_value is None and got[0].customer_id is None
    assert got[1].order_item_id == "3" and got[1].price is None and str(got[1].freight_value) == "1.00"
    assert got[2].order_item_id is None and got[2].order_id == "c"
    assert got[3].order_purchase_timestamp is None
    assert got[4].order_id is None and got[5].order_id is None
    for i in (6, 7, 8):
        assert all(got[i][k] is None for k in got[i].asDict() if k not in ("partition", "offset"))
    assert str(got[9].price) == "2.68" and got[9].customer_id is None
    reasons = {r.offset: r.reason for r in msg.quarantine(topic).collect()}
    assert reasons == {1: "bad_field", 2: "bad_field", 3: "bad_field", 4: "no_order_id",
                       5: "no_order_id", 6: "unparseable", 7: "unparseable", 8: "unparseable"}


def test_text_after_the_object_breaks_a_message(spark):
    bodies = ['{"order_id":"a"}, "z": 1', '{"order_id":"a"}, "message": {"order_id":"b"}',
              '{"order_id":"a"}, "end_of_message": 1} junk', '{"order_id":"a"}, {"order_id":"b"}] junk',
              '{"order_id":"a"}, {"order_id":"b"}', '{"order_id":"a","order_id":"b"} \r\n']
    topic = _topic(spark, bodies)
    assert [r.order_id for r in msg.decode_events(topic).orderBy("offset").collect()] == [None] * 5 + ["b"]
    assert {r.offset: r.reason for r in msg.quarantine(topic).collect()} == dict.fromkeys(range(5), "unparseable")


def py_reason(raw):
    """The quarantine rule, written directly in Python."""
    obj = _load(raw)
    if obj is None:
        return "unparseable"
    oid = obj.get("order_id")
    if not isinstance(oid, str) or oid == "NaN":
        return "no_order_id"
    for key in STRINGS[1:] + MONEY + TIMES + ["order_item_id"]:
        v = obj.get(key)
        if v is None or v is NAN or v == "NaN":
            continue
        if key in STRINGS:
            ok = isinstance(v, str)
        elif key in MONEY:
            ok = _number(v)
        elif key in TIMES:
            ok = _time(v) is not None
        else:
            ok = _whole(v) is not None
        if not ok:
            return "bad_field"
    return None


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_quarantine_matches_python(spark, data_dir, folder):
    topic = Exports(spark, f"{data_dir}/{folder}").topic
    got = {(r.partition, r.offset): (r.reason, r.raw) for r in msg.quarantine(topic).collect()}
    want = {}
    for r in topic.select("partition", "offset", "value").collect():
        reason = py_reason(r.value)
        if reason is not None:
            want[(r.partition, r.offset)] = (reason, (r.value or b"").decode("utf-8"))
    assert got == want
    assert any(reason == "bad_field" for reason, _ in want.values()) or folder == "odd"


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_feed_health_matches_python(spark, data_dir, folder):
    topic = Exports(spark, f"{data_dir}/{folder}").topic
    rows = topic.select("partition", "offset", "timestamp", "value").collect()
    decoded = {(r.partition, r.offset): py_decode(r.value) for r in rows}
    # late messages: whole seconds of lag, truncated toward zero
    want_late = {}
    for r in rows:
        bought = decoded[(r.partition, r.offset)]["order_purchase_timestamp"]
        if bought is not None:
            lag = int((r.timestamp - bought).total_seconds())
            if lag > 3600:
                want_late[(r.partition, r.offset)] = (decoded[(r.partition, r.offset)]["order_id"], lag)
    got_late = {(r.partition, r.offset): (r.order_id, r.lag_seconds) for r in msg.late(topic).collect()}
    assert got_late == want_late
    # per publish day
    by_value = {}
    for r in rows:
        by_value.setdefault(bytes(r.value or b""), []).append((r.timestamp, r.partition, r.offset))
    later_copies = {c[1:] for copies in by_value.values() for c in sorted(copies)[1:]}
    days = {}
    for r in rows:
        d = days.setdefault(r.timestamp.date(), [0, 0, 0, 0])
        event = decoded[(r.partition, r.offset)]
        d[0] += 1
        d[1] += event["order_id"] is None
        d[2] += (r.partition, r.offset) in later_copies
        bought = event["order_purchase_timestamp"]
        d[3] += bought is not None and (r.timestamp - bought).total_seconds() > 3600
    got = {r.publish_date: [r.messages, r.broken, r.redelivered, r.late]
           for r in msg.per_publish_day(topic).collect()}
    assert got == days
