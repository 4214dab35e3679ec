"""Revenue by source against SQL, and on made-up visits at the edges of the window."""

import pytest
from pyspark.sql import functions as F

from clientele.operators.attribution import attribute_revenue
from clientele.plans import web
from tests.compare import assert_matches_sql

DAY = 86400
SCHEMA = ("fullVisitorId string, visitStartTime long, date string, totals struct<transactions:long,totalTransactionRevenue:long>, "
          "trafficSource struct<source:string>")


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    found = web.attribute_revenue_to_sources(spark, data_dir)
    assert_matches_sql(found, data_dir, web.ATTRIBUTED_REVENUE_SQL)
    months = found.groupBy("month").pivot("model").agg(F.round(F.sum("revenue"), 6)).collect()
    assert months and all(len({r.first_touch, r.last_non_direct, r.linear}) == 1 for r in months)


def test_edges_of_the_window(spark):
    start = 1_488_400_000
    visit = lambda at, source, revenue=None, who="a": (who, start + at, "20170401", (None if revenue is None else 1, revenue), (source,))
    rows = [visit(-1, "before"), visit(0, "first"), visit(5, None), visit(5, "(direct)"), visit(5, None),
            visit(30 * DAY, "(direct)", 9_000_000), visit(30 * DAY, "(direct)", 9_000_000),
            visit(90 * DAY, "(direct)", 2_000_000), visit(0, "(direct)", 0, "b"), visit(7, "other", None, "c")]
    found = {tuple(r)[:1] + tuple(r)[2:] for r in attribute_revenue(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {("first_touch", "first", 9.0), ("first_touch", "(direct)", 2.0), ("last_non_direct", None, 9.0),
                     ("last_non_direct", "(direct)", 2.0), ("linear", "first", 2.25), ("linear", None, 2.25), ("linear", "(direct)", 6.5)}
