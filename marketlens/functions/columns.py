"""Column expressions shared by the fact builder and the views.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_wall_clock(text: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as a wall-clock timestamp_ntz, else NULL.

    Parsed straight to timestamp_ntz, never through the session time zone,
    so a time that a daylight-saving jump skips still reads as written.
    """
    t = _col(text)
    return F.when(t.rlike(WALL_CLOCK_PATTERN), t.try_cast("timestamp_ntz"))


def review_score_int(score: str | Column = "review_score") -> Column:
    """Score text as a whole number, or NULL.

    Surrounding blanks are removed; '5' and ' 4' give 5 and 4, '0' gives 0;
    'n/a', '', NULL, '4.0' and any other text give NULL.
    """
    text = F.trim(_col(score))
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def order_hour(purchase: str | Column = "order_purchase_timestamp") -> Column:
    """Hour of purchase, 0-23."""
    return F.hour(_col(purchase))


def order_date(purchase: str | Column = "order_purchase_timestamp") -> Column:
    """Calendar date of purchase."""
    return F.to_date(_col(purchase))


def total_price(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Price plus freight; NULL when either is NULL.

    decimal(12,2) + decimal(12,2) gives decimal(13,2), exact to the cent.
    """
    return _col(price) + _col(freight)


def delivery_days(delivered: str | Column = "order_delivered_customer_date",
                  purchased_on: str | Column = "order_date") -> Column:
    """Calendar days from the purchase date to the delivery date.

    Time of day does not matter (23:30 to 00:10 the next day is 1 day); the
    value is negative when delivery precedes purchase and NULL when the
    order was not delivered.
    """
    return F.datediff(F.to_date(_col(delivered)), _col(purchased_on))


def is_late(delivered: str | Column = "order_delivered_customer_date",
            estimated: str | Column = "order_estimated_delivery_date") -> Column:
    """True when the delivery date falls after the estimated date (by calendar day)."""
    return F.to_date(_col(delivered)) > F.to_date(_col(estimated))


# Parts of the day by purchase hour: Dawn 0-6, Morning 7-12, Afternoon 13-18, Night 19-23.
DAY_PARTS = [("Dawn", 0, 6), ("Morning", 7, 12), ("Afternoon", 13, 18), ("Night", 19, 23)]


def day_part(hour: str | Column = "order_hour") -> Column:
    """Part of the day of an hour; NULL stays NULL."""
    h = _col(hour)
    expr = None
    for name, low, high in DAY_PARTS:
        cond = h.between(low, high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def month_start(day: str | Column = "order_date") -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")
