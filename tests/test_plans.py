"""Physical plans: filters reach the scan, nested reads are narrow, no slow paths."""

import pytest

from clientele.plans import cohort, hotel, housing, web


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shard_range_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(web.monthly_traffic_summary(spark, sf001))
    assert "GreaterThanOrEqual(shard,20170101)" in plan
    assert "LessThanOrEqual(shard,20170331)" in plan
    assert "hits" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_shard_prefix_is_pushed_to_the_scan(spark, sf001):
    assert "StringStartsWith(shard,201707)" in _plan(web.bounce_rate_by_source(spark, sf001))


def test_funnel_scans_once_and_reads_only_action_and_products(spark, sf001):
    plan = _plan(web.conversion_funnel(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    read = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "pagePath" not in read and "hitNumber" not in read


JOBS = [cohort.cohort_retention_all_lines, cohort.days_to_first_repurchase,
        hotel.revisit_rate_by_country, hotel.ratings_by_visit_order,
        hotel.review_visit_order, web.revenue_by_source_period, web.pageviews_by_purchaser_type,
        web.funnel_by_source, web.product_affinity_pairs, web.also_bought_products,
        web.revenue_reconciliation, web.top_purchased_products,
        housing.peer_fill_candidates, housing.housing_duplicate_rows,
        housing.property_sales_by_city_year, hotel.hotel_rating_trend,
        web.session_length_by_device, housing.parcel_resale_gaps,
        cohort.venue_repurchase_rates]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian_product(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for slow in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"]:
        assert slow not in plan, slow


PARTITION_FREE = [cohort.cohort_retention, hotel.review_visit_order, hotel.hotel_rating_trend,
                  housing.parcel_resale_gaps, housing.clean_property_sales,
                  web.product_affinity_pairs]


@pytest.mark.parametrize("job", PARTITION_FREE, ids=[j.__name__ for j in PARTITION_FREE])
def test_result_does_not_depend_on_partitioning(spark, odd, job):
    """Also catches steps that read a shuffle twice and see two different cuts."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    results = []
    try:
        for n in ["1", "3", "17"]:
            spark.conf.set(key, n)
            results.append(sorted(map(tuple, job(spark, odd).collect()), key=repr))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1] == results[2]
