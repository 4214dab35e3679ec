"""Cohort retention and purchase-file jobs."""

import datetime

import pytest
from pyspark.sql import functions as F

from clientele.functions import (
    diff_calendar_months,
    format_year_week,
    parse_dotted_date,
    round_half_up_ratio,
)
from clientele.operators import cohorts
from clientele.plans import cohort as plans
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", [
    (plans.cohort_retention, plans.RESTAURANT_RETENTION_SQL, True),
    (plans.cohort_retention_retail, plans.RETAIL_RETENTION_SQL, True),
    (plans.cohort_retention_all_lines, plans.ALL_LINES_RETENTION_SQL, False),
    (plans.days_to_first_repurchase, plans.DAYS_TO_FIRST_REPURCHASE_SQL, True),
    (plans.purchase_integrity_report, plans.PURCHASE_INTEGRITY_SQL, False),
    (plans.load_purchase_files, plans.TYPED_PURCHASES_SQL, False),
    (plans.venue_repurchase_rates, plans.VENUE_REPURCHASE_RATES_SQL, False),
    (plans.repurchase_survival_curve, plans.REPURCHASE_SURVIVAL_SQL, False),
    (plans.customer_growth_accounting, plans.CUSTOMER_GROWTH_SQL, True),
])
def test_job_matches_sql(spark, request, data, job, sql, ordered):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_small_cohort(spark):
    first = spark.createDataFrame(
        [("a", "p1", "31.03.20", "v", "Restaurant"), ("b", "p2", "05.03.20", "v", "Restaurant"),
         ("c", "p3", "10.03.20", "v", "Restaurant"), ("d", "p4", "01.03.20", "v", "Retail"),
         ("e", "p5", "31.02.20", "v", "Restaurant"), ("a", "p1", "31.03.20", "v", "Restaurant")],
        "user_id string, purchase_id string, first_purchase_date string, venue_id string, "
        "product_line string")
    later = spark.createDataFrame(
        [("a", "01.04.20"), ("a", "20.04.20"), ("b", "06.03.20"), ("b", "15.04.20"),
         ("b", "01.06.20"), ("d", "01.04.20"), ("z", "01.04.20"), ("c", "1.2.20"),
         ("c", None)],
        "user_id string, purchase_date string")
    later = later.select("user_id", F.lit("x").alias("purchase_id"), "purchase_date",
                         F.lit("v").alias("venue_id"), F.lit("Retail").alias("product_line"))
    got = [tuple(r) for r in cohorts.cohort_retention(first, later).collect()]
    # a and the repeated a form a cohort of 4 rows in March 2020 with b and c.
    assert got == [("032020", -1, 4, 1, 0.25), ("032020", 1, 4, 2, 0.5),
                   ("032020", 3, 4, 1, 0.25)]


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("5.3.20",), ("05.03.68",), ("05.03.69",), ("31.02.20",),
                                ("2020-03-05",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_dotted_date("s")).collect()]
    assert got == [datetime.date(2020, 3, 5), datetime.date(2068, 3, 5),
                   datetime.date(1969, 3, 5), None, None, None]
    days = spark.createDataFrame([(datetime.date(2017, 1, 1),), (datetime.date(2017, 6, 1),),
                                  (datetime.date(2019, 6, 3),), (datetime.date(2024, 12, 30),),
                                  (datetime.date(1997, 6, 30),)], "d date")
    assert [r[0] for r in days.select(format_year_week("d")).collect()] == [
        "201700", "201722", "201922", "202453", "199726"]
    pairs = spark.createDataFrame([(datetime.date(2020, 4, 1), datetime.date(2020, 3, 31)),
                                   (datetime.date(2020, 3, 31), datetime.date(2020, 3, 1))],
                                  "e date, s date")
    assert [r[0] for r in pairs.select(diff_calendar_months("e", "s")).collect()] == [1, 0]
    counts = spark.createDataFrame([(1, 32), (57, 800), (1, 3), (2, 3), (1, 0)], "n long, d long")
    assert [r[0] for r in counts.select(round_half_up_ratio("n", "d")).collect()] == [
        0.0313, 0.0713, 0.3333, 0.6667, None]


def _files(spark, firsts, later):
    """Both purchase files from (user, date) and, for first purchases, a line."""
    first = spark.createDataFrame([(u, "p", d, "v", line) for u, d, line in firsts],
                                  "user_id string, purchase_id string, first_purchase_date string, venue_id string, product_line string")
    return first, spark.createDataFrame([(u, "p", d, "v", "Retail") for u, d in later],
                                        "user_id string, purchase_id string, purchase_date string, venue_id string, product_line string")


def test_survival_with_ties_and_censoring(spark):
    # a and b return after 2 days, c after 5; d is watched for 3 days, e for 9, and neither returns
    firsts = [("a", "1.6.20", "X"), ("b", "2.6.20", "X"), ("c", "1.6.20", "X"), ("d", "7.6.20", "X"), ("e", "1.6.20", "X"),
              ("f", "1.6.20", "Y"), ("g", "bad", "X"), ("e", "1.6.20", "X")]
    later = [("a", "3.6.20"), ("a", "9.6.20"), ("b", "4.6.20"), ("c", "6.6.20"), ("c", "31.5.20"), ("f", "1.6.20"), ("z", "10.6.20")]
    found = {tuple(r) for r in cohorts.repurchase_survival(*_files(spark, firsts, later)).collect()}
    assert found == {("X", 2, 5, 2, 1 - 2 / 5), ("X", 5, 2, 1, (1 - 2 / 5) * (1 - 1 / 2)), ("Y", 0, 1, 1, 0.0)}


def test_growth_over_empty_months(spark):
    firsts = [("a", "5.11.20", "X"), ("b", "6.11.20", "X"), ("c", "1.3.21", "X")]
    later = [("a", "1.12.20"), ("a", "2.12.20"), ("b", "9.3.21"), ("b", "40.1.21")]
    found = [tuple(r) for r in cohorts.customer_growth(*_files(spark, firsts, later)).collect()]
    assert found == [("112020", 2, 2, 0, 0, 0), ("122020", 1, 0, 1, 0, 1), ("012021", 0, 0, 0, 0, 1),
                     ("022021", 0, 0, 0, 0, 0), ("032021", 2, 1, 0, 1, 0)]
    assert cohorts.customer_growth(*_files(spark, [], [])).collect() == []
