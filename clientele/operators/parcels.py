"""Parcels over all their sales: a register, a price index from repeated sales, and how evenly cities assess them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions import ratio
from clientele.operators.cleaning import most_frequent, resale_gaps
from clientele.operators.ordering import number_in_group

NOMINAL_PRICE = 1000


def parcel_register(housing: DataFrame) -> DataFrame:
    """One row per parcel: its usual address in parts, number of sales, and the latest day and price.

    Addresses are compared without outer or repeated spaces and split at
    commas only, so periods in street names stay. The first part is the
    ``street``, the last of several the ``city``, those between the ``unit``;
    an empty part is NULL. Rows with the same day, price and legal reference are
    one sale. Of several sales on the last day the highest price counts.
    """
    address = F.regexp_replace(F.trim("PropertyAddress"), " +", " ")
    usual = most_frequent(housing.select("ParcelID", address.alias("address")), ["ParcelID"], "address")
    sales = housing.select("ParcelID", F.to_date("SaleDate").alias("day"), "SalePrice", "LegalReference").distinct()
    latest = F.max(F.struct("day", "SalePrice"))
    parts = F.transform(F.split("address", ",", -1), lambda part: F.nullif(F.trim(part), F.lit("")))
    return (sales.groupBy("ParcelID").agg(F.count("*").alias("sales"), latest.alias("latest"))
            .join(usual, "ParcelID", "left").withColumn("parts", parts).withColumn("n", F.size("parts"))
            .select("ParcelID", F.col("parts")[0].alias("street"),
                    F.when(F.col("n") > 2, F.nullif(F.array_join(F.slice("parts", 2, F.greatest(F.col("n") - 2, F.lit(0))), ", "), F.lit(""))).alias("unit"),
                    F.when(F.col("n") > 1, F.element_at("parts", -1)).alias("city"),
                    "sales", F.col("latest.day").alias("last_sale_date"), F.col("latest.SalePrice").alias("last_price")))


def solve_levels(pairs: list[tuple[str, str, int, float]]) -> dict[str, float | None]:
    """Each period's level, the first being 0, that fits the rises best; None where no chain of pairs leads.

    ``pairs`` has (earlier, later, number, sum of rises). Least squares over
    single rises has the same normal equations as over these sums.
    """
    periods = sorted({p for pair in pairs for p in pair[:2]})
    if not periods:
        return {}
    linked, before = {periods[0]}, 0
    while len(linked) > before:
        before = len(linked)
        linked.update(p for a, b, *_ in pairs if a in linked or b in linked for p in (a, b))
    known = {p: i for i, p in enumerate(p for p in periods if p in linked)}
    matrix, right = np.zeros((len(known), len(known))), np.zeros(len(known))
    for a, b, n, rise in pairs:
        if a in known:
            i, j = known[a], known[b]
            matrix[[i, j], [i, j]] += n
            matrix[[i, j], [j, i]] -= n
            right[[i, j]] += (-rise, rise)
    levels = np.concatenate([[0.0], np.linalg.solve(matrix[1:, 1:], right[1:])])
    return {p: float(levels[known[p]]) if p in known else None for p in periods}


def repeat_sales_index(cleaned: DataFrame, nominal_price: int = NOMINAL_PRICE) -> DataFrame:
    """Quarterly price index from parcels that were sold more than once.

    Each sale of ``nominal_price`` or more is paired with the parcel's next one
    in another quarter. The index, 100 in the first quarter, follows the levels
    that fit the logarithms of all price changes best. Spark sums the pairs by
    their two quarters; only these sums, at most one for any two quarters, are
    solved on the driver. A quarter that no chain of pairs links to the first
    has no index. Without pairs there are no rows.
    """
    quarter = lambda day: F.concat(F.year(day), F.lit("Q"), F.quarter(day))
    sales = resale_gaps(cleaned.where(F.col("SalePrice") >= nominal_price))
    rise = F.log(F.col("sale_price") / (F.col("sale_price") - F.col("price_change")))
    sums = (sales.select(quarter("previous_sale_date").alias("earlier"), quarter("sale_date").alias("later"), rise.alias("rise"))
            .where("earlier != later").groupBy("earlier", "later").agg(F.count("*").alias("n"), F.sum("rise").alias("rise")))
    pairs = [tuple(r) for r in sums.collect()]
    levels = solve_levels(pairs)
    rows = [(q, sum(n for a, b, n, _ in pairs if q in (a, b)), None if level is None else 100 * math.exp(level)) for q, level in levels.items()]
    return cleaned.sparkSession.createDataFrame(rows, "quarter STRING, pairs BIGINT, price_index DOUBLE")


def assessment_ratios(cleaned: DataFrame, least_price: int = NOMINAL_PRICE) -> DataFrame:
    """Per city, how evenly the assessed values of sold properties follow their prices.

    The ratio of a sale is its assessed value over its price; sales below
    ``least_price`` or without a value are left out. ``dispersion`` is the mean
    distance from the median ratio in percent of it. A
    ``price_related_differential`` above 1 means that dear properties are
    assessed lower than cheap ones. Sales without a city form a group of their
    own. The exact median comes from numbered slices, so a city may have any
    number of sales.
    """
    city = ["has_city", "city"]
    sales = (cleaned.where((F.col("SalePrice") >= least_price) & F.col("TotalValue").isNotNull())
             .select(F.col("PropertySplitCity").isNotNull().alias("has_city"), F.coalesce("PropertySplitCity", F.lit("")).alias("city"),
                     "UniqueID", "TotalValue", "SalePrice", ratio("TotalValue", "SalePrice").alias("assessed")))
    numbered = number_in_group(sales, city, ["assessed", "UniqueID"], "place")
    totals = numbered.groupBy(*city).agg(F.count("*").alias("sales"), F.avg("assessed").alias("mean"),
                                         ratio(F.sum("TotalValue"), F.sum("SalePrice")).alias("overall"))
    medians = (numbered.join(totals, city).where("place BETWEEN sales / 2 AND sales / 2 + 1")
               .groupBy(*city, "sales", "mean", "overall").agg(F.avg("assessed").alias("median_ratio")))
    spread = F.avg(F.abs(F.col("assessed") - F.col("median_ratio")))
    return (numbered.select(*city, "assessed").join(medians, city)
            .groupBy(*city, "sales", "mean", "overall", "median_ratio").agg(spread.alias("spread"))
            .select(F.when(F.col("has_city"), F.col("city")).alias("city"), "sales", "median_ratio",
                    (100 * ratio("spread", "median_ratio")).alias("dispersion"), ratio("mean", "overall").alias("price_related_differential")))
