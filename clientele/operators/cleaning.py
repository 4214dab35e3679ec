"""Cleaning steps for raw property-sale records, and the chain that applies them.

Parquet tables are not changed in place. Each step returns a new
DataFrame, the chain is one lazy plan, and the result is written to a new
location while the input stays intact.

Order matters: the duplicate key includes the cast sale date and the
filled address, so the cast and the fill can turn near-duplicates into
exact ones before deduplication.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions import diff_days, part_from_right
from clientele.operators.ordering import with_previous

SALE_KEY = ["ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference"]
DROPPED = ["PropertyAddress", "OwnerAddress", "TaxDistrict"]
# Single-letter codes of the sold-as-vacant flag and their spelt-out values.
VACANT_CODES = {"Y": "Yes", "N": "No"}


def standardize_date(df: DataFrame, column: str) -> DataFrame:
    """Turn a timestamp column into a date, dropping the time of day."""
    return update_column(df, column, F.to_date(F.col(column)))


def missing_value_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL; empty or blank text is not NULL."""
    return df.where(F.col(column).isNull())


def peer_fill_candidates(df: DataFrame, key: str = "ParcelID", row_id: str = "UniqueID",
                         column: str = "PropertyAddress") -> DataFrame:
    """Every (row missing ``column``, other row with the same ``key``) pair.

    Shows the donor's value and what the row would get. A key with k
    missing rows among m rows gives k * (m - 1) pairs; that is the preview
    asked for, so only the missing rows are taken to the join, and adaptive
    execution splits a key that dominates the table.
    """
    t1 = (df.where(F.col(column).isNull() & F.col(key).isNotNull())
          .select(F.col(key).alias("parcel_id"), F.col(row_id).alias("row_id"),
                  F.col(column).alias("own_value")))
    t2 = (df.where(F.col(key).isNotNull())
          .select(F.col(key).alias("donor_key"), F.col(row_id).alias("donor_id"),
                  F.col(column).alias("donor_address")))
    return (t1.join(t2, (t1["parcel_id"] == t2["donor_key"]) & (t1["row_id"] != t2["donor_id"]))
            .select("parcel_id", "row_id", "donor_id", "donor_address",
                    F.coalesce("own_value", "donor_address").alias("filled_address")))


def fill_from_peers(df: DataFrame, key: str = "ParcelID", column: str = "PropertyAddress",
                    flag: str | None = None) -> DataFrame:
    """Fill NULLs in ``column`` with the smallest non-NULL value of the same ``key``.

    A NULL key never finds a donor, and a key without any non-NULL value
    leaves the row NULL. Only the rows that need a value take part in the
    join; the others pass through without a shuffle. The row count never
    changes. ``flag`` names an optional boolean column that is true where a
    value was filled.
    """
    donors = (df.where(F.col(key).isNotNull() & F.col(column).isNotNull())
              .groupBy(F.col(key).alias("_donor_key"))
              .agg(F.min(column).alias("_donor_value")))
    present = df.where(F.col(column).isNotNull())
    missing = df.where(F.col(column).isNull())
    filled = (missing.join(donors, missing[key] == donors["_donor_key"], "left")
              .withColumn(column, F.col("_donor_value"))
              .drop("_donor_key", "_donor_value"))
    if flag:
        present = present.withColumn(flag, F.lit(False))
        filled = filled.withColumn(flag, F.col(column).isNotNull())
    return present.unionByName(filled).select(*df.columns, *([flag] if flag else []))


def add_column(df: DataFrame, name: str, data_type: str = "string") -> DataFrame:
    """Add a nullable column of ``data_type``, all NULL."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def update_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Set ``name`` to ``value`` on every row."""
    return df.withColumn(name, value)


def split_property_address(df: DataFrame, trim: bool = False, split_on_period: bool = True) -> DataFrame:
    """Add ``PropertySplitAddress`` and ``PropertySplitCity`` from "street, city" (see ``part_from_right``)."""
    return df.withColumns({
        "PropertySplitAddress": part_from_right("PropertyAddress", 2, trim=trim, split_on_period=split_on_period),
        "PropertySplitCity": part_from_right("PropertyAddress", 1, trim=trim, split_on_period=split_on_period),
    })


def split_owner_address(df: DataFrame, trim: bool = False, split_on_period: bool = True) -> DataFrame:
    """Add owner street, city and state from "street, city, state"."""
    return df.withColumns({
        "OwnerSplitAddress": part_from_right("OwnerAddress", 3, trim=trim, split_on_period=split_on_period),
        "OwnerSplitCity": part_from_right("OwnerAddress", 2, trim=trim, split_on_period=split_on_period),
        "OwnerSplitState": part_from_right("OwnerAddress", 1, trim=trim, split_on_period=split_on_period),
    })


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL count per distinct value; the NULL group reports 0."""
    return df.groupBy(column).agg(F.count(column).alias("value_count"))


def most_frequent(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per ``keys``, the non-NULL ``value`` that most rows have; ties go to the one that sorts first."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_rows"))
    return counts.groupBy(*keys).agg(F.min(F.struct(-F.col("_rows"), value))[value].alias(value))


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace values found in ``mapping``; other values and NULL stay."""
    expr = None
    for old, new in mapping.items():
        cond = F.col(column) == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return df if expr is None else df.withColumn(column, expr.otherwise(F.col(column)))


def _kept_ids(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Smallest ``order_by`` per key, with the key columns renamed ``_k0``, ``_k1``..."""
    return (df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
            .agg(F.min(order_by).alias("kept_id")))


def _same_key(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """NULL-safe equality of ``keys`` in ``left`` with ``_k0``.. in ``right``."""
    cond = None
    for i, k in enumerate(keys):
        c = left[k].eqNullSafe(right[f"_k{i}"])
        cond = c if cond is None else cond & c
    return cond


def dedup_keep_first(df: DataFrame, keys: list[str] | None = None,
                     order_by: str = "UniqueID") -> DataFrame:
    """Keep only the row with the smallest ``order_by`` among rows equal in ``keys``.

    NULLs in the key compare equal. The kept row is picked by one
    aggregation (the minimum of a struct led by ``order_by``), which is
    reduced map-side, so a key shared by a huge number of rows never has
    to fit one task.
    """
    keys = keys or SALE_KEY
    others = [c for c in df.columns if c != order_by]
    return (df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
            .agg(F.min(F.struct(order_by, *others)).alias("_row"))
            .select("_row.*")
            .select(*df.columns))


def duplicate_rows(df: DataFrame, keys: list[str] | None = None,
                   order_by: str = "UniqueID") -> DataFrame:
    """The rows ``dedup_keep_first`` removes, each with ``kept_id`` of its group."""
    keys = keys or SALE_KEY
    kept = _kept_ids(df, keys, order_by)
    return (df.join(kept, _same_key(df, kept, keys))
            .where(F.col(order_by) != F.col("kept_id"))
            .select(order_by, "kept_id", *[c for c in df.columns if c != order_by]))


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop ``columns``, failing if any is missing rather than silently ignoring it."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*columns)


def prepare_for_dedup(housing: DataFrame) -> DataFrame:
    """The cast and the fill: the steps that decide which sales are duplicates."""
    return fill_from_peers(standardize_date(housing, "SaleDate"), "ParcelID", "PropertyAddress")


def clean_property_sales(housing: DataFrame, trim: bool = False, split_on_period: bool = True) -> DataFrame:
    """Cast, fill, split, recode, deduplicate and drop, in that order.

    Returns the input columns without ``PropertyAddress``, ``OwnerAddress``
    and ``TaxDistrict``, followed by the five split address columns.
    Columns the steps do not name pass through unchanged.
    ``split_on_period=False`` keeps a street like ``2 ST. JOHN RD`` whole.
    """
    df = prepare_for_dedup(housing)
    df = split_property_address(df, trim, split_on_period)
    df = split_owner_address(df, trim, split_on_period)
    df = recode_values(df, "SoldAsVacant", VACANT_CODES)
    df = dedup_keep_first(df, SALE_KEY, "UniqueID")
    return drop_columns(df, DROPPED)


def sales_by_city_year(cleaned: DataFrame) -> DataFrame:
    """Sales count, price total and mean per property city and sale year."""
    return (cleaned.groupBy(F.col("PropertySplitCity").alias("city"),
                            F.year("SaleDate").alias("year"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("SalePrice").alias("total_price"),
                 F.avg("SalePrice").alias("avg_price")))


def resale_gaps(cleaned: DataFrame) -> DataFrame:
    """Every resale of a parcel beside the sale before it.

    Sales of a parcel are ordered by sale date, ties by the smaller id;
    sales without a parcel or a date are left out. Each sale after the
    first gets the previous sale's id, date and price, the whole days
    between the two and the price change. The pairing numbers the sales
    with ``with_previous``, so a parcel sold very many times is spread over
    many tasks.
    """
    sales = (cleaned.where(F.col("ParcelID").isNotNull() & F.col("SaleDate").isNotNull())
             .select(F.col("ParcelID").alias("parcel_id"), F.col("UniqueID").alias("sale_id"),
                     F.col("SaleDate").alias("sale_date"), F.col("SalePrice").alias("sale_price")))
    paired = with_previous(sales, ["parcel_id"], ["sale_date", "sale_id"],
                           ["sale_id", "sale_date", "sale_price"])
    return (paired.where(F.col("previous_sale_id").isNotNull())
            .select("parcel_id", "sale_id", "sale_date", "sale_price", "previous_sale_id",
                    "previous_sale_date",
                    diff_days("sale_date", "previous_sale_date").alias("days_since_previous"),
                    (F.col("sale_price") - F.col("previous_sale_price")).alias("price_change")))


def approx_price_quantiles(housing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile sale price per land use.

    Each returned value is a stored price whose rank is within
    ``1 / accuracy`` of the group size of the exact rank; small groups are
    answered exactly. The sketch is merged across tasks, so no group is
    ever sorted in one place.
    """
    q = F.percentile_approx("SalePrice", [0.5, 0.9], accuracy)
    return (housing.groupBy("LandUse")
            .agg(F.count(F.lit(1)).alias("sales"), q.alias("q"))
            .select("LandUse", "sales", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
