"""Report lines in the printed tuple, record and sentence forms."""

from __future__ import annotations

import pytest

from clickwise.functions.formatting import java_double_text
from clickwise.sinks.reports import conversion_lines, ranking_lines


@pytest.mark.parametrize(
    "value, text",
    [(0.75, "0.75"), (1.0, "1.0"), (0.25, "0.25"), (5e-4, "5.0E-4"), (0.001, "0.001"), (1 / 3, "0.3333333333333333"),
     (2 / 3, "0.6666666666666666"), (1e7, "1.0E7"), (123.5, "123.5"), (9.999e-4, "9.999E-4")],
)
def test_double_text(value, text):
    assert java_double_text(value) == text


def test_ranking_lines(spark):
    ranking = spark.createDataFrame([(1, "7", 3, 2, 1), (2, "07", 0, 0, 5)], "rank bigint, category_id string, click_count bigint, order_count bigint, pay_count bigint")
    lines = sorted((r.rank, r.style, r.line) for r in ranking_lines(ranking).collect())
    assert lines == [
        (1, "record", "BehaviorCnt(7,3,2,1)"),
        (1, "tuple", "(7,(3,2,1))"),
        (2, "record", "BehaviorCnt(07,0,0,5)"),
        (2, "tuple", "(07,(0,0,5))"),
    ]


def test_conversion_lines(spark):
    rates = spark.createDataFrame([(1, 2, 0.75), (2, 3, 5e-4), (3, 4, 1.0)], "from_page bigint, to_page bigint, conversion_rate double")
    lines = sorted((r.from_page, r.line) for r in conversion_lines(rates).collect())
    assert lines == [
        (1, "Page 1 - 2 Conversion Rate is:0.75"),
        (2, "Page 2 - 3 Conversion Rate is:5.0E-4"),
        (3, "Page 3 - 4 Conversion Rate is:1.0"),
    ]
