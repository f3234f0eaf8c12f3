"""Approximate summaries against exact answers, within their stated error bounds."""

from __future__ import annotations

import math

from conftest import data_dir
from helpers import duck
from nightjar.plans import approx
from nightjar.plans.store_sql import LATENCY_HOURS, RESPONSE_REQUEST_PAIRS

EXACT_DISTINCT = """
WITH req AS (SELECT ObjectKey FROM objects WHERE ObjectTypeKey = 26),
d AS (SELECT DISTINCT ObjectKey, CAST(ValueDateTime AS DATE) AS day FROM value_datetime
      WHERE AttributeKey = 40 AND ValueDateTime IS NOT NULL AND ObjectKey IN (SELECT ObjectKey FROM req)),
c AS (SELECT DISTINCT ObjectKey, ValueReference FROM value_reference
      WHERE AttributeKey = 20 AND ObjectKey IN (SELECT ObjectKey FROM req))
SELECT d.day, count(DISTINCT c.ValueReference) AS n FROM d JOIN c ON c.ObjectKey = d.ObjectKey GROUP BY d.day
"""

HOURS_BY_DAY = f"""
WITH l AS ({LATENCY_HOURS}), p AS ({RESPONSE_REQUEST_PAIRS})
SELECT CAST(p.ApprovalTime AS DATE) AS day, l.Hours FROM l JOIN p ON p.ResponseKey = l.ResponseKey
"""


def test_distinct_requestors_within_five_percent(spark):
    path = data_dir("sf0.01")
    exact = dict(duck(path).sql(EXACT_DISTINCT).fetchall())
    got = {r.day: r.requestors for r in approx.approx_distinct_requestors_daily(spark, path).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_latency_percentiles_within_one_percent_of_rank(spark):
    path = data_dir("sf0.01")
    by_day: dict = {}
    for day, hours in duck(path).sql(HOURS_BY_DAY).fetchall():
        by_day.setdefault(day, []).append(hours)
    got = {r.day: r for r in approx.approx_latency_percentiles(spark, path).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
