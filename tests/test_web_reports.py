"""Published reports equal each report made from the shards of one month alone."""

import pytest
from pyspark.sql import functions as F

from clientele.operators import funnel, products, traffic
from clientele.plans import web
from clientele.runtime import new_run_dir
from clientele.sources import read_table
from clientele.sources.publishing import read_published


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_each_period_equals_its_own_report(spark, request, data):
    data_dir = request.getfixturevalue(data)
    target = f"{new_run_dir(spark, 'web_reports_test')}/shop"
    found = {(r.report, r.period): r.rows for r in web.publish_web_reports(spark, data_dir, target).collect()}
    sessions = read_table(spark, data_dir, "sessions").cache()
    periods = {r[0] for r in sessions.select(F.substring("shard", 1, 6)).distinct().collect()}
    assert len(found) == 8 * len(periods)
    for period in sorted(periods)[::5]:
        days = f"{period}00", f"{period}99"
        alone = {
            "monthly_traffic_summary": traffic.monthly_traffic_summary(sessions, *days),
            "bounce_rate_by_source": traffic.bounce_rate_by_source(sessions, period),
            "revenue_by_source_period": traffic.revenue_by_source_period(sessions, period),
            "pageviews_by_purchaser_type": traffic.pageviews_by_purchaser_type(sessions, *days),
            "transactions_per_purchaser": traffic.transactions_per_purchaser(sessions, period),
            "revenue_per_purchase_session": traffic.revenue_per_purchase_session(sessions, period),
            "also_bought_products": products.also_bought_products(sessions, web.ANCHOR_PRODUCT, period),
            "conversion_funnel": funnel.conversion_funnel(sessions, *days),
        }
        for name, report in alone.items():
            expected = sorted(map(str, report.collect()))
            published = read_published(spark, target, name).where(F.col("period") == period).select(*report.columns)
            assert sorted(map(str, published.collect())) == expected, (name, period)
            assert found[name, period] == len(expected)
    sessions.unpersist()
