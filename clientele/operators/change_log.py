"""What the cleaning of property sales changes, value by value and row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.operators import cleaning
from clientele.runtime import shared_dir


def _written_out(timestamp: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS``, whatever the session's time zone."""
    text = F.col(timestamp).cast("string")
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def removed_sales(housing: DataFrame) -> DataFrame:
    """The rows that the cleaning removes, with all their raw values and ``kept_id``, the sale that stays."""
    shared_dir(housing.sparkSession)
    prepared = cleaning.prepare_for_dedup(housing.select("UniqueID", *cleaning.SALE_KEY)).checkpoint()
    return housing.join(cleaning.duplicate_rows(prepared).select("UniqueID", "kept_id"), "UniqueID").select(*housing.columns, "kept_id")


def cleaning_changes(housing: DataFrame, removed: DataFrame) -> DataFrame:
    """One row per sale and change that ``cleaning.clean_property_sales`` makes to ``housing``.

    ``change`` is ``date`` (a time of day is lost), ``fill`` (a missing address
    is taken from ``other_id``), ``recode`` (of the vacancy flag) or ``remove``
    (as a duplicate of ``other_id``); ``removed`` comes from ``removed_sales``.
    Split addresses and dropped columns are not logged. The old values and the
    removed rows are enough to undo the rest.
    """
    day = F.to_date("SaleDate")
    recoded = cleaning.recode_values(housing.withColumn("recoded", F.col("SoldAsVacant")), "recoded", cleaning.VACANT_CODES)
    entry = lambda change, old, new: F.struct(F.lit(change).alias("change"), old.alias("old_value"), new.alias("new_value"))
    changed = F.array_compact(F.array(
        F.when(F.col("SaleDate") != day.cast("timestamp_ntz"), entry("date", _written_out("SaleDate"), day.cast("string"))),
        F.when(~F.col("SoldAsVacant").eqNullSafe(F.col("recoded")), entry("recode", F.col("SoldAsVacant"), F.col("recoded")))))
    values = recoded.select("UniqueID", F.explode(changed).alias("c")).select("UniqueID", "c.*", F.lit(None).cast("long").alias("other_id"))
    donors = (housing.where("ParcelID IS NOT NULL AND PropertyAddress IS NOT NULL").groupBy("ParcelID")
              .agg(F.min(F.struct("PropertyAddress", "UniqueID")).alias("donor")))
    fills = (cleaning.missing_value_rows(housing, "PropertyAddress").select("UniqueID", "ParcelID").join(donors, "ParcelID")
             .select("UniqueID", F.lit("fill"), F.lit(None).cast("string"), "donor.PropertyAddress", "donor.UniqueID"))
    nothing = F.lit(None).cast("string")
    return values.union(fills).union(removed.select("UniqueID", F.lit("remove"), nothing, nothing, "kept_id"))
