"""Web-session jobs against DuckDB over the same tables."""

import pytest

from clientele.plans import web as plans
from tests.compare import assert_matches_sql

JOBS = [
    (plans.new_vs_returning_monthly, plans.NEW_VS_RETURNING_MONTHLY_SQL, False),
    (plans.source_month_summary, plans.SOURCE_MONTH_SUMMARY_SQL, False),
    (plans.daily_traffic_summary, plans.DAILY_TRAFFIC_SUMMARY_SQL, False),
    (plans.visitor_totals, plans.VISITOR_TOTALS_SQL, False),
    (plans.late_sessions_by_shard, plans.LATE_SESSIONS_BY_SHARD_SQL, False),
    (plans.session_length_by_device, plans.SESSION_LENGTH_BY_DEVICE_SQL, False),
    (plans.revenue_reconciliation, plans.REVENUE_RECONCILIATION_SQL, False),
    (plans.product_revenue_by_month, plans.PRODUCT_REVENUE_BY_MONTH_SQL, False),
    (plans.top_purchased_products, plans.TOP_PURCHASED_PRODUCTS_SQL, True),
    (plans.product_affinity_pairs, plans.PRODUCT_AFFINITY_PAIRS_SQL, False),
    (plans.flatten_session_hits, plans.FLATTEN_SESSION_HITS_SQL, False),
    (plans.flatten_hit_products, plans.FLATTEN_HIT_PRODUCTS_SQL, False),
    (plans.dedup_session_rows, plans.SESSION_COPIES_SQL, False),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, request, data, job, sql, ordered):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_weekly_and_monthly_revenue_have_equal_totals(spark, sf001):
    from pyspark.sql import functions as F
    totals = {r.time_type: r.total for r in plans.revenue_by_source_period(spark, sf001)
              .groupBy("time_type").agg(F.sum("revenue").alias("total")).collect()}
    assert set(totals) == {"Month", "Week"}
    assert abs(totals["Month"] - totals["Week"]) < 1e-6 * max(1.0, abs(totals["Month"]))
