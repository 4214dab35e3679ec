"""The parcel register and the repeat-sales index on made-up sales, and the register against SQL."""

import datetime
import math

import numpy as np
import pytest

from clientele.operators.parcels import parcel_register, repeat_sales_index
from clientele.plans import housing
from tests.compare import assert_matches_sql

SALES = "UniqueID long, ParcelID string, PropertyAddress string, SaleDate timestamp_ntz, SalePrice long, LegalReference string"


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_register_matches_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(housing.build_parcel_register(spark, data_dir), data_dir, housing.PARCEL_REGISTER_SQL)


def test_register_of_odd_addresses(spark):
    at = datetime.datetime
    rows = [(1, "a", "2 ST. JOHN RD, ALTON", at(2015, 1, 1), 5, "x"), (2, "a", " 2 ST.  JOHN RD,  ALTON", at(2015, 1, 1, 9), 5, "x"),
            (3, "a", "1 OTHER", at(2015, 2, 1), 7, "y"), (4, "a", None, at(2015, 2, 1), 9, "z"),
            (5, "b", None, at(2014, 1, 1), 1, "x"), (6, "c", "B ST,, UNIT 2 ,", at(2014, 1, 1), 1, "x"), (7, "d", "B", at(2014, 1, 1), 1, "x"),
            (8, "d", "A", at(2014, 1, 1), 1, "x")]
    day = datetime.date
    assert {tuple(r) for r in parcel_register(spark.createDataFrame(rows, SALES)).collect()} == {
        ("a", "2 ST. JOHN RD", None, "ALTON", 3, day(2015, 2, 1), 9), ("b", None, None, None, 1, day(2014, 1, 1), 1),
        ("c", "B ST", "UNIT 2", None, 1, day(2014, 1, 1), 1), ("d", "A", None, None, 1, day(2014, 1, 1), 1)}


def test_index_equals_a_direct_solution(spark):
    at = datetime.date
    sales = {"a": [(at(2013, 1, 5), 1000), (at(2013, 4, 5), 1100), (at(2013, 12, 5), 1500)], "b": [(at(2013, 2, 5), 2000), (at(2013, 5, 5), 2600)],
             "c": [(at(2013, 4, 1), 999), (at(2013, 4, 2), 3000), (at(2013, 4, 3), 9000), (at(2013, 10, 1), 9900)],
             "d": [(at(2015, 1, 1), 5000), (at(2015, 7, 1), 6000)]}
    rows = [(i, parcel, None, datetime.datetime.combine(day, datetime.time()), price, "x")
            for parcel, own in sales.items() for i, (day, price) in enumerate(own)]
    frame = spark.createDataFrame(rows, SALES)
    cleaned = frame.withColumn("SaleDate", frame["SaleDate"].cast("date"))
    # columns: 2013Q2 and 2013Q4, relative to 2013Q1
    design = np.array([[1, 0], [-1, 1], [1, 0], [-1, 1]])
    rises = np.log([1.1, 1500 / 1100, 1.3, 1.1])
    q2, q4 = np.exp(np.linalg.lstsq(design, rises, rcond=None)[0]) * 100
    found = {r.quarter: (r.pairs, r.price_index) for r in repeat_sales_index(cleaned).collect()}
    assert {q: n for q, (n, _) in found.items()} == {"2013Q1": 2, "2013Q2": 4, "2013Q4": 2, "2015Q1": 1, "2015Q3": 1}
    assert found["2013Q1"][1] == 100 and math.isclose(found["2013Q2"][1], q2) and math.isclose(found["2013Q4"][1], q4)
    assert found["2015Q1"][1] is found["2015Q3"][1] is None
    assert repeat_sales_index(cleaned.limit(0)).collect() == []
