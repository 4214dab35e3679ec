"""Session reports over five made-up visits, with results worked out by hand."""

import pytest

from clientele.operators import funnel, products, traffic
from clientele.sources.schemas import SESSIONS


def _hit(action, *bought):
    return {"eCommerceAction": {"action_type": action}, "product": [
        {"v2ProductName": name, "productQuantity": n, "productRevenue": revenue * 10**6} for name, n, revenue in bought]}


@pytest.fixture(scope="module")
def visits(spark):
    rows = [("v1", "20170101", "ads", 4, None, 1, 30, [_hit("2"), _hit("2"), _hit("3"), _hit("6", ("A", 1, 10), ("B", 2, 20))]),
            ("v1", "20170102", "ads", 1, 1, None, None, [_hit("2")]),
            ("v2", "20170102", "mail", 6, None, 2, 50, [_hit("2"), _hit("6", ("B", 5, 50))]),
            ("v3", "20170103", "mail", 2, None, 0, None, []),
            ("v3", "20170201", "ads", 1, 1, None, None, [_hit("2")])]
    return spark.createDataFrame([{
        "fullVisitorId": v, "date": day, "shard": day, "trafficSource": {"source": source}, "hits": hits,
        "totals": {"visits": 1, "pageviews": views, "bounces": bounces, "transactions": orders,
                   "totalTransactionRevenue": revenue and revenue * 10**6}}
        for v, day, source, views, bounces, orders, revenue, hits in rows], SESSIONS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_revenue_by_source_and_period(visits):
    found = {(r.time_type, r.time, r.source): r.revenue for month in ("201701", "201702")
             for r in traffic.revenue_by_source_period(visits, month).collect()}
    assert found == {("Month", "201701", "ads"): 30.0, ("Month", "201701", "mail"): 50.0, ("Month", "201702", "ads"): None,
                     ("Week", "201700", "ads"): 30.0, ("Week", "201701", "ads"): None, ("Week", "201701", "mail"): 50.0,
                     ("Week", "201705", "ads"): None}


def test_monthly_traffic(visits):
    found = [tuple(r) for r in traffic.monthly_traffic_summary(visits, "20170102", "20170228").collect()]
    assert found == [("201701", 3, 9, 2, 50.0), ("201702", 1, 1, None, None)]


def test_bounces(visits):
    found = [tuple(r) for r in traffic.bounce_rate_by_source(visits, "2017").collect()]
    assert found == [("ads", 3, 2, 2 / 3), ("mail", 2, None, None)]


def test_pageviews_of_purchasers_and_others(visits):
    [row] = traffic.pageviews_by_purchaser_type(visits, "20170101", "20170228").collect()
    assert row[0] == "201701" and sorted(x for x in row if isinstance(x, float)) == [1.0, 5.0]


def test_purchase_averages(visits):
    assert _rows(traffic.transactions_per_purchaser(visits, "201701")) == [("201701", 1.5)]
    [row] = traffic.revenue_per_purchase_session(visits, "201701").collect()
    assert row[0] == "201701" and row[1] == pytest.approx(80 / 3, abs=0.01)


def test_funnels(visits):
    assert _rows(funnel.conversion_funnel(visits)) == [("201701", 4, 1, 3, 25.0, 75.0), ("201702", 1, None, None, None, None)]
    found = {(r.month, r.source): (r.num_product_view, r.num_addtocart, r.num_purchase)
             for r in funnel.funnel_by_source(visits).collect()}
    assert found[("201701", "ads")][:1] == (3,) and found[("201701", "mail")][2] == 1
    assert found[("201701", "ads")][1:] == (1, 2) and found[("201702", "ads")][0] == 1


def test_also_bought(visits):
    assert _rows(products.also_bought_products(visits, "A", "201701")) == [("B", 2)]
