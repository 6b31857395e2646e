"""Which behaviour an action row records.

The log marks absent behaviours with sentinels: ``-1`` for the click ids and
the four-letter text ``null`` for the keyword and the id lists.  A real SQL
NULL counts as absent too.  The comparison with the sentinel is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The behaviours, in the precedence the exclusive rule applies them.
BEHAVIORS = ("click", "order", "payment", "search")


def is_click(click_category_id: str | Column = "click_category_id") -> Column:
    c = F.col(click_category_id) if isinstance(click_category_id, str) else click_category_id
    return c.isNotNull() & (c != -1)


def _present_text(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "null")


def is_order(order_category_ids: str | Column = "order_category_ids") -> Column:
    return _present_text(order_category_ids)


def is_payment(pay_category_ids: str | Column = "pay_category_ids") -> Column:
    return _present_text(pay_category_ids)


def is_search(search_keyword: str | Column = "search_keyword") -> Column:
    return _present_text(search_keyword)


def behavior_of(
    click: Column | None = None,
    order: Column | None = None,
    payment: Column | None = None,
    search: Column | None = None,
) -> Column:
    """The row's single behaviour: click, else order, else payment, else search, else NULL."""
    click = is_click() if click is None else click
    order = is_order() if order is None else order
    payment = is_payment() if payment is None else payment
    search = is_search() if search is None else search
    return (
        F.when(click, F.lit("click"))
        .when(order, F.lit("order"))
        .when(payment, F.lit("payment"))
        .when(search, F.lit("search"))
    )
