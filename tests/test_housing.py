"""Property-sale cleaning jobs."""

import datetime
import math
import os

import pytest
from pyspark.sql import functions as F

from clientele.functions import part_from_right
from clientele.operators import cleaning
from clientele.plans import housing as plans
from clientele.sources import refuse_overlap, write_table
from tests.compare import assert_matches_sql

JOBS = [
    (plans.clean_property_sales, plans.CLEAN_PROPERTY_SALES_SQL),
    (plans.missing_property_addresses, plans.MISSING_PROPERTY_ADDRESSES_SQL),
    (plans.fill_property_address, plans.FILL_PROPERTY_ADDRESS_SQL),
    (plans.sold_as_vacant_counts, plans.SOLD_AS_VACANT_COUNTS_SQL),
    (plans.housing_duplicate_rows, plans.HOUSING_DUPLICATE_ROWS_SQL),
    (plans.property_sales_by_city_year, plans.PROPERTY_SALES_BY_CITY_YEAR_SQL),
    (plans.parcel_resale_gaps, plans.PARCEL_RESALE_GAPS_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


SCHEMA = ("UniqueID long, ParcelID string, PropertyAddress string, SaleDate timestamp_ntz, "
          "SalePrice long, LegalReference string, SoldAsVacant string, OwnerAddress string, "
          "TaxDistrict string")


def test_small_cleaning(spark):
    t = datetime.datetime
    rows = [(1, "P1", "1 OAK ST, ALTON", t(2013, 4, 9), 100, "L1", "Y", None, None),
            (2, "P1", None, t(2013, 4, 9, 15), 100, "L1", "N", None, None),
            (3, "P2", None, t(2013, 5, 1), 200, "L2", "No", None, None),
            (4, None, "2 ST. JOHN RD, ALTON", t(2013, 6, 1), 300, "L3", None, None, None),
            (5, None, None, t(2013, 7, 1), 400, "L4", "N", None, None)]
    cleaned = cleaning.clean_property_sales(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r.UniqueID, r.PropertySplitAddress, r.PropertySplitCity, r.SoldAsVacant)
                 for r in cleaned.collect())
    assert got == [(1, "1 OAK ST", " ALTON", "Yes"), (3, None, None, "No"),
                   (4, " JOHN RD", " ALTON", None), (5, None, None, "No")]


def test_removed_and_kept_partition_input(spark, sf001):
    housing = plans._housing(spark, sf001)
    kept = cleaning.clean_property_sales(housing).select("UniqueID")
    removed = plans.housing_duplicate_rows(spark, sf001).select("UniqueID")
    assert kept.join(removed, "UniqueID").count() == 0
    assert kept.count() + removed.count() == housing.count()


def test_fill_is_idempotent_and_keeps_rows(spark, odd):
    housing = plans._housing(spark, odd)
    once = cleaning.fill_from_peers(housing)
    twice = cleaning.fill_from_peers(once)
    assert once.count() == housing.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_address_parts(spark):
    df = spark.createDataFrame([("a.b",), ("a.b.c.d.e",), ("x, y, ",), (None,)], "s string")
    got = df.select(part_from_right("s", 1).alias("p1"), part_from_right("s", 3).alias("p3"),
                    part_from_right("s", 1, trim=True, split_on_period=False).alias("t")).collect()
    assert [tuple(r) for r in got] == [("b", None, "a.b"), (None, None, "a.b.c.d.e"),
                                       (" ", "x", None), (None, None, None)]


def test_write_refuses_its_input(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.range(3).write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(ValueError):
        refuse_overlap(df, src)
    with pytest.raises(ValueError):
        write_table(df, os.path.dirname(src))
    assert spark.read.parquet(src).count() == 3


def test_approx_quantiles_within_rank_bound(spark, sf001):
    housing = plans._housing(spark, sf001)
    got = {r.LandUse: r for r in cleaning.approx_price_quantiles(housing).collect()}
    prices = {}
    for r in housing.select("LandUse", "SalePrice").collect():
        prices.setdefault(r.LandUse, []).append(r.SalePrice)
    for land_use, values in prices.items():
        values.sort()
        n = len(values)
        assert got[land_use].sales == n
        for q, v in [(0.5, got[land_use].p50), (0.9, got[land_use].p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_periods_in_a_street_name(spark):
    sales = spark.createDataFrame([("2 ST. JOHN RD, OLD TOWN", "2 ST. JOHN RD, OLD TOWN, TN")],
                                  "PropertyAddress string, OwnerAddress string")
    whole = cleaning.split_owner_address(cleaning.split_property_address(sales, True, False), True, False).first()
    assert whole[2:] == ("2 ST. JOHN RD", "OLD TOWN", "2 ST. JOHN RD", "OLD TOWN", "TN")
    assert cleaning.split_property_address(sales, trim=True).first().PropertySplitAddress == "JOHN RD"


def test_added_column_is_null_until_updated(spark):
    added = cleaning.add_column(spark.range(2), "note", "int")
    assert [r.note for r in added.collect()] == [None, None]
    assert [r.note for r in cleaning.update_column(added, "note", F.lit(3)).collect()] == [3, 3]
