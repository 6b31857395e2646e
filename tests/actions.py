"""Small typed action tables; every row is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "action_id": None,
    "date": "2024-03-01",
    "user_id": 1,
    "session_id": "s",
    "page_id": 1,
    "action_time": "2024-03-01 10:00:00",
    "search_keyword": "null",
    "click_category_id": -1,
    "click_product_id": -1,
    "order_category_ids": "null",
    "order_product_ids": "null",
    "pay_category_ids": "null",
    "pay_product_ids": "null",
}
_SCHEMA = ", ".join(f"{c} {'bigint' if c in ('action_id', 'user_id', 'page_id') or c.startswith('click') else 'string'}" for c in _DEFAULTS)


def actions_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows of the action table, numbered in order where they have no id of their own."""
    full = [_DEFAULTS | {"action_id": i} | row for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.values()) for row in full], _SCHEMA)
