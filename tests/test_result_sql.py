"""Every job with result SQL returns what the SQL returns, on small and on odd tables."""

from __future__ import annotations

import os

import pytest
from jobs import job
from oracle import compare, duck

from clickwise.plans import sql as result_sql

NAMES = result_sql.names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_small(spark, sf0001, name):
    diff = compare(job(name)(spark, sf0001), duck(sf0001), result_sql.load(name))
    assert diff is None, diff


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    if name == "search_keyword_counts":
        pytest.skip("DuckDB lower-cases some letters differently; tests/test_activity.py has such letters")
    diff = compare(job(name)(spark, odd), duck(odd), result_sql.load(name))
    assert diff is None, diff
