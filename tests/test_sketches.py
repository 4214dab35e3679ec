"""Approximate jobs against exact answers computed by DuckDB."""

import math

import pytest

from clientele.plans import web
from tests.compare import sql_rows


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_monthly_visitors_within_two_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, exact = sql_rows(data_dir, """
        SELECT strftime(strptime(date, '%Y%m%d'), '%Y%m'), count(*), count(DISTINCT fullVisitorId)
        FROM sessions GROUP BY 1""")
    got = {r.month: r for r in web.approx_monthly_visitors(spark, data_dir).collect()}
    assert len(got) == len(exact)
    for month, sessions, visitors in exact:
        assert got[month].sessions == sessions
        assert abs(got[month].approx_visitors - visitors) <= 0.02 * visitors


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_pageview_quantiles_within_rank_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, rows = sql_rows(data_dir, """
        SELECT trafficSource.source, list(totals.pageviews ORDER BY totals.pageviews)
        FROM sessions WHERE totals.pageviews IS NOT NULL GROUP BY 1""")
    got = {r.source: r for r in web.approx_pageview_quantiles(spark, data_dir).collect()}
    assert len(got) == len(rows)
    for source, values in rows:
        n = len(values)
        assert got[source].sessions == n
        for q, v in [(0.5, got[source].p50), (0.9, got[source].p90), (0.99, got[source].p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
