"""Small hand-made action logs for the tests; every line is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A basic log: all four behaviours, rows out of time order, a repeated id,
# categories with no clicks, an off-path page, a user with two sessions, a
# session crossing midnight and a one-row session.
BASIC = [
    "2024-03-01_1_s1_2_2024-03-01 10:00:05_null_1_11_null_null_null_null_11",
    "2024-03-01_1_s1_1_2024-03-01 10:00:00_boots_-1_-1_null_null_null_null_11",
    "2024-03-01_1_s1_3_2024-03-01 10:00:09_null_-1_-1_1,2,2_11,21,22_null_null_11",
    "2024-03-01_1_s1_4_2024-03-01 10:00:20_null_-1_-1_null_null_1,2_11,21_11",
    "2024-03-01_2_s2_1_2024-03-01 11:00:00_null_1_12_null_null_null_null_12",
    "2024-03-01_2_s2_9_2024-03-01 11:00:01_null_2_21_null_null_null_null_12",
    "2024-03-01_2_s2_2_2024-03-01 11:00:02_null_2_22_null_null_null_null_12",
    "2024-03-01_1_s3_1_2024-03-01 23:59:57_null_3_31_null_null_null_null_11",
    "2024-03-01_1_s3_2_2024-03-01 23:59:58_null_-1_-1_4_41_null_null_11",
    "2024-03-01_1_s3_1_2024-03-01 23:59:59_hat_-1_-1_null_null_null_null_11",
    "2024-03-02_1_s3_2_2024-03-02 00:00:01_null_-1_-1_null_null_5_51_11",
    "2024-03-01_3_s4_6_2024-03-01 12:00:00_bag_-1_-1_null_null_null_null_13",
]

# Rows holding several behaviours at once.
MIXED = [
    "2024-03-01_1_m1_1_2024-03-01 09:00:00_null_1_11_2_21_3_31_11",
    "2024-03-01_1_m1_2_2024-03-01 09:00:01_null_-1_-1_2_21_3_31_11",
]


def lines_frame(spark: SparkSession, lines: list[str], file_name: str = "test.log") -> DataFrame:
    """Lines as the ``(line_id, file_name, value)`` frame a text reader delivers."""
    rows = [(i + 1, file_name, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, value string")


def visit(pages: list[int | None], session: str = "p1", start: int = 0, times: list[str] | None = None) -> list[str]:
    """One session visiting ``pages`` with increasing times, as log lines."""
    out = []
    for i, page in enumerate(pages):
        t = times[i] if times else f"2024-03-01 10:{(start + i) // 60:02d}:{(start + i) % 60:02d}"
        out.append(f"2024-03-01_1_{session}_{page}_{t}_null_-1_-1_null_null_null_null_1")
    return out
