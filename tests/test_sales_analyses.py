"""Comparable sales, assessment ratios, the log of cleaning changes and guests' next hotels, against SQL and on made-up rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from clientele.operators import cleaning
from clientele.operators.comparables import comparable_sales
from clientele.operators.parcels import assessment_ratios
from clientele.operators.repeat_visits import next_hotel_of_guests
from clientele.plans import hotel, housing
from clientele.runtime import new_run_dir
from clientele.sources import read_table
from clientele.sources.publishing import read_published
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (housing.assessment_ratio_study, housing.ASSESSMENT_RATIOS_SQL), (housing.comparable_sales, housing.COMPARABLE_SALES_SQL),
    (housing.log_cleaning_changes, housing.CLEANING_CHANGES_SQL), (hotel.next_hotel_of_guests, hotel.NEXT_HOTEL_SQL)])
def test_jobs_match_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_comparables_rank_by_year_then_date_then_id_and_skip_the_own_parcel(spark):
    day = datetime.date(2015, 6, 1)
    ago = lambda days: day - datetime.timedelta(days)
    rows = [(1, "own", 10, 1990, day), (2, "a", 5000, 1990, ago(365)), (3, "b", 5000, 1989, ago(1)), (4, "c", 5000, 1991, ago(1)),
            (5, "d", 5000, 1990, ago(366)), (6, "e", 5000, 1990, day), (7, "f", 999, 1990, ago(2)), (8, "g", 5000, None, ago(2))]
    # the sale's own parcel was sold often on the days before
    rows += [(20 + i, "own", 5000, 1990, ago(1 + i % 2)) for i in range(12)]
    sales = (spark.createDataFrame(rows, "UniqueID long, ParcelID string, SalePrice long, YearBuilt int, SaleDate date")
             .withColumns({"LandUse": F.lit("HOUSE"), "PropertySplitCity": F.lit("ALTON"), "Bedrooms": F.lit(3)}))
    found = {(r.UniqueID, r.rank): r.comparable_id for r in comparable_sales(sales).collect()}
    assert [found.get((1, i)) for i in range(1, 6)] == [2, 3, 4, None, None]
    assert [found[6, i] for i in range(1, 6)] == [20, 22, 24, 26, 28]
    assert comparable_sales(sales.limit(0)).collect() == []


def test_assessment_of_even_and_odd_numbers_of_sales(spark):
    rows = [(1, "A", 1000, 1000), (2, "A", 2000, 1000), (3, None, 0, 1000), (4, "B", 1000, 1000), (5, "B", 1500, 1000), (6, "B", 8000, 2000),
            (7, "B", None, 1000), (8, "B", 1, 999)]
    sales = spark.createDataFrame(rows, "UniqueID long, PropertySplitCity string, TotalValue long, SalePrice long")
    found = {r.city: tuple(r)[1:] for r in assessment_ratios(sales).collect()}
    assert found == {"A": (2, 1.5, pytest.approx(100 / 3), 1.0), None: (1, 0.0, None, None),
                     "B": (3, 1.5, pytest.approx(100 * 3 / 3 / 1.5), pytest.approx(6.5 / 3 / (10500 / 4000)))}


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_cleaning_can_be_undone_from_its_log(spark, request, data):
    data_dir = request.getfixturevalue(data)
    target = new_run_dir(spark, "undo_test")
    changes = housing.log_cleaning_changes(spark, data_dir, target)
    removed = read_published(spark, target, "removed_sales")
    raw = read_table(spark, data_dir, "housing")
    columns = ["UniqueID", "SaleDate", "PropertyAddress", "SoldAsVacant"]
    cleaned = cleaning.dedup_keep_first(cleaning.recode_values(cleaning.prepare_for_dedup(raw), "SoldAsVacant", cleaning.VACANT_CODES))
    old = changes.groupBy("UniqueID").pivot("change", ["date", "fill", "recode"]).agg(F.first(F.struct("old_value")))
    undone = cleaned.join(old, "UniqueID", "left").select(
        "UniqueID", F.coalesce(F.col("date.old_value").cast("timestamp_ntz"), F.col("SaleDate").cast("timestamp_ntz")),
        F.when(F.col("fill").isNull(), F.col("PropertyAddress")), F.when(F.col("recode").isNull(), F.col("SoldAsVacant")).otherwise(F.col("recode.old_value")))
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert sorted(map(str, rows(undone.union(removed.select(*columns))))) == sorted(map(str, rows(raw.select(*columns))))


def test_next_hotels_of_a_guest(spark):
    day = datetime.date
    rows = [(1, 10, 1, day(2015, 1, 1), 5), (2, 10, 1, day(2015, 1, 1), 5), (3, 10, 1, day(2015, 1, 1), 4), (4, 20, 1, day(2015, 1, 11), None),
            (5, 10, 2, day(2015, 1, 1), 5), (6, 20, None, day(2015, 1, 1), 5)]
    reviews = spark.createDataFrame(rows, "review_id long, hotel_id long, user_id long, review_date date, overall_rating int")
    assert {tuple(r) for r in next_hotel_of_guests(reviews).collect()} == {
        (10, 10, 1, 1 / 3, 0.0), (10, 20, 1, 1 / 3, 10.0), (10, None, 1, 1 / 3, None), (20, None, 1, 1.0, None)}
