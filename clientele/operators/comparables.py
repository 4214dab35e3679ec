"""Earlier sales of similar properties, to judge a price by.

Sales of one kind, building year and day have the same comparables, but for
those of their own parcel. So the search runs once for each such cell, over a
few offers from each earlier cell, and its work grows with the kinds, years
and days that occur and not with pairs of sales.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.operators.parcels import NOMINAL_PRICE
from clientele.runtime import shared_dir

KIND = ["LandUse", "PropertySplitCity", "Bedrooms"]
CELL = [*KIND, "YearBuilt", "day"]
OFFERS = pa.list_(pa.struct([("id", pa.int64()), ("parcel", pa.string()), ("price", pa.int64())]))


def _latest_first(offers: list[tuple], day: int, days: int) -> Iterator[tuple]:
    """Offers of the ``days`` days before ``day``; ``offers`` are sorted by day, then falling id."""
    for at in range(bisect_left(offers, (day,)) - 1, -1, -1):
        if offers[at][0] < day - days:
            return
        yield offers[at]


def _closest(by_year: dict[int, list[tuple]], distances: list[list[int]], day: int, n: int, days: int) -> list[dict]:
    """The best 2n offers, at most n of a parcel: without any one parcel, the best n are among them."""
    found, of_parcel = [], Counter()
    for years in distances:
        for _, _, row in heapq.merge(*(_latest_first(by_year[y], day, days) for y in years), key=lambda offer: offer[:2], reverse=True):
            if of_parcel[row["ParcelID"]] < n:
                of_parcel[row["ParcelID"]] += 1
                found.append({"id": row["UniqueID"], "parcel": row["ParcelID"], "price": row["SalePrice"]})
                if len(found) == 2 * n:
                    return found
    return found


def comparable_sales(cleaned: DataFrame, n: int = 5, days: int = 365, least_price: int = NOMINAL_PRICE) -> DataFrame:
    """For each cleaned sale, the ``n`` most similar sales of other parcels in the ``days`` days before.

    Comparables have the same land use, city and number of bedrooms, and a
    price of at least ``least_price``. The closest building year comes first,
    then the later sale, then the smaller id. Sales that lack one of these
    values neither have nor are comparables.

    One task holds the offers of one kind over two spans of ``days`` days: at
    most 2n for each day and building year, however many sales there are.
    """
    shared_dir(cleaned.sparkSession)
    sales = (cleaned.select("UniqueID", "ParcelID", "SalePrice", *KIND, "YearBuilt", F.unix_date("SaleDate").alias("day"))
             .dropna(subset=CELL).checkpoint())
    in_parcel = Window.partitionBy(*CELL, "ParcelID").orderBy("UniqueID")
    offers = (sales.where(F.col("SalePrice") >= least_price)
              .withColumn("place", F.row_number().over(in_parcel)).where(F.col("place") <= n)
              .withColumn("place", F.row_number().over(Window.partitionBy(*CELL).orderBy("UniqueID"))).where(F.col("place") <= 2 * n))
    span = F.floor(F.col("day") / days)
    cells = sales.select(*CELL).distinct().withColumn("span", span)
    dealt = offers.drop("place").withColumn("span", F.explode(F.array(span, span + 1))).unionByName(cells, allowMissingColumns=True)

    def search(table: pa.Table) -> pa.Table:
        by_year, wanted = defaultdict(list), []
        for row in table.to_pylist():
            if row["UniqueID"] is None:
                wanted.append(row)
            else:
                by_year[row["YearBuilt"]].append((row["day"], -row["UniqueID"], row))
        for rows in by_year.values():
            rows.sort(key=lambda offer: offer[:2])
        distances = {}
        for year in {row["YearBuilt"] for row in wanted}:
            at = defaultdict(list)
            for other in by_year:
                at[abs(other - year)].append(other)
            distances[year] = [at[d] for d in sorted(at)]
        found = [_closest(by_year, distances[row["YearBuilt"]], row["day"], n, days) for row in wanted]
        cell = pa.schema([table.schema.field(c) for c in CELL])
        return pa.Table.from_pylist([{c: row[c] for c in CELL} for row in wanted], schema=cell).append_column("offers", pa.array(found, OFFERS))

    types = ", ".join(f"{c} {sales.schema[c].dataType.simpleString()}" for c in CELL)
    closest = dealt.groupBy(*KIND, "span").applyInArrow(search, f"{types}, offers array<struct<id: long, parcel: string, price: long>>")
    others = F.filter("offers", lambda offer: ~offer["parcel"].eqNullSafe(F.col("ParcelID")))
    return (sales.select("UniqueID", "ParcelID", *CELL).join(closest, CELL)
            .select("UniqueID", F.posexplode(F.slice(others, 1, n)).alias("place", "offer"))
            .select("UniqueID", (F.col("place") + 1).alias("rank"), F.col("offer.id").alias("comparable_id"), F.col("offer.price").alias("comparable_price")))
