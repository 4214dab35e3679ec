"""Property-sale cleaning jobs and reports on the cleaned sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import change_log, cleaning, comparables, parcels
from clientele.plans.common import load, log
from clientele.runtime import new_run_dir
from clientele.sources import write_table
from clientele.sources.publishing import publish_tables, read_published

# Cast and fill in plain SQL: a missing address takes the smallest address of
# another sale of the same parcel.
_CAST_AND_FILL = """
WITH filled AS (
  SELECT * REPLACE (CAST(SaleDate AS DATE) AS SaleDate,
                    CASE WHEN PropertyAddress IS NULL AND ParcelID IS NOT NULL
                         THEN min(PropertyAddress) OVER (PARTITION BY ParcelID)
                         ELSE PropertyAddress END AS PropertyAddress)
  FROM housing
)"""


def _part_sql(column: str, n: int) -> str:
    parts = f"string_split(replace({column}, ',', '.'), '.')"
    return f"CASE WHEN len({parts}) <= 4 THEN nullif({parts}[-{n}], '') END"


CLEAN_PROPERTY_SALES_SQL = _CAST_AND_FILL + f"""
, split AS (
  SELECT *,
         {_part_sql('PropertyAddress', 2)} AS PropertySplitAddress,
         {_part_sql('PropertyAddress', 1)} AS PropertySplitCity,
         {_part_sql('OwnerAddress', 3)} AS OwnerSplitAddress,
         {_part_sql('OwnerAddress', 2)} AS OwnerSplitCity,
         {_part_sql('OwnerAddress', 1)} AS OwnerSplitState
  FROM filled
), recoded AS (
  SELECT * REPLACE (CASE WHEN SoldAsVacant = 'Y' THEN 'Yes'
                         WHEN SoldAsVacant = 'N' THEN 'No'
                         ELSE SoldAsVacant END AS SoldAsVacant)
  FROM split
)
SELECT DISTINCT ON (ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference)
       UniqueID, ParcelID, LandUse, SaleDate, SalePrice, LegalReference, SoldAsVacant, Acreage,
       LandValue, BuildingValue, TotalValue, YearBuilt, Bedrooms, FullBath, HalfBath,
       PropertySplitAddress, PropertySplitCity, OwnerSplitAddress, OwnerSplitCity, OwnerSplitState
FROM recoded
ORDER BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference, UniqueID
"""

MISSING_PROPERTY_ADDRESSES_SQL = "SELECT * FROM housing WHERE PropertyAddress IS NULL"

FILL_PROPERTY_ADDRESS_SQL = """
SELECT UniqueID, ParcelID, coalesce(PropertyAddress, donor) AS PropertyAddress,
       PropertyAddress IS NULL AND donor IS NOT NULL AS filled
FROM (SELECT *, CASE WHEN ParcelID IS NOT NULL
                     THEN min(PropertyAddress) OVER (PARTITION BY ParcelID) END AS donor
      FROM housing)
"""

SOLD_AS_VACANT_COUNTS_SQL = """
SELECT SoldAsVacant, count(SoldAsVacant) AS value_count FROM housing GROUP BY SoldAsVacant
"""

HOUSING_DUPLICATE_ROWS_SQL = _CAST_AND_FILL + """
, marked AS (
  SELECT UniqueID, ParcelID, SaleDate, LegalReference,
         min(UniqueID) OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate,
                                          LegalReference) AS kept_id
  FROM filled
)
SELECT UniqueID, kept_id, ParcelID, SaleDate, LegalReference FROM marked WHERE UniqueID > kept_id
"""

PROPERTY_SALES_BY_CITY_YEAR_SQL = f"""
WITH cleaned AS ({CLEAN_PROPERTY_SALES_SQL})
SELECT PropertySplitCity AS city, CAST(year(SaleDate) AS INTEGER) AS year, count(*) AS sales,
       CAST(sum(SalePrice) AS BIGINT) AS total_price, avg(SalePrice)::DOUBLE AS avg_price
FROM cleaned GROUP BY ALL
"""

PARCEL_RESALE_GAPS_SQL = f"""
WITH cleaned AS ({CLEAN_PROPERTY_SALES_SQL}), ordered AS (
  SELECT ParcelID AS parcel_id, UniqueID AS sale_id, SaleDate AS sale_date,
         SalePrice AS sale_price, lag(UniqueID) OVER w AS previous_sale_id,
         lag(SaleDate) OVER w AS previous_sale_date, lag(SalePrice) OVER w AS previous_price
  FROM cleaned WHERE ParcelID IS NOT NULL AND SaleDate IS NOT NULL
  WINDOW w AS (PARTITION BY ParcelID ORDER BY SaleDate, UniqueID)
)
SELECT parcel_id, sale_id, sale_date, sale_price, previous_sale_id, previous_sale_date,
       CAST(sale_date - previous_sale_date AS INTEGER) AS days_since_previous,
       sale_price - previous_price AS price_change
FROM ordered WHERE previous_sale_id IS NOT NULL
"""

PARCEL_REGISTER_SQL = """
WITH spelled AS (
  SELECT ParcelID, regexp_replace(trim(PropertyAddress), ' +', ' ', 'g') AS address, count(*) AS n
  FROM housing WHERE PropertyAddress IS NOT NULL GROUP BY ALL
), usual AS (
  SELECT ParcelID, string_split(address, ',') AS parts
  FROM spelled QUALIFY row_number() OVER (PARTITION BY ParcelID ORDER BY n DESC, address) = 1
), sales AS (
  SELECT DISTINCT ParcelID, SaleDate::DATE AS day, SalePrice, LegalReference FROM housing
)
SELECT s.ParcelID, nullif(trim(any_value(parts)[1]), '') AS street,
       nullif(array_to_string(list_filter(list_transform(any_value(parts)[2:-2], lambda p: trim(p)), lambda p: p <> ''), ', '), '') AS unit,
       CASE WHEN len(any_value(parts)) > 1 THEN nullif(trim(any_value(parts)[-1]), '') END AS city,
       count(*) AS sales, max(day) AS last_sale_date, arg_max(SalePrice, (day, SalePrice)) AS last_price
FROM sales s LEFT JOIN usual u ON u.ParcelID = s.ParcelID GROUP BY s.ParcelID
"""

ASSESSMENT_RATIOS_SQL = f"""
WITH cleaned AS ({CLEAN_PROPERTY_SALES_SQL}), ratios AS (
  SELECT PropertySplitCity AS city, TotalValue, SalePrice, TotalValue / SalePrice AS assessed,
         median(TotalValue / SalePrice) OVER (PARTITION BY PropertySplitCity) AS middle
  FROM cleaned WHERE TotalValue IS NOT NULL AND SalePrice >= 1000
)
SELECT city, count(*) AS sales, any_value(middle) AS median_ratio,
       100 * avg(abs(assessed - middle)) / nullif(any_value(middle), 0) AS dispersion,
       avg(assessed) / nullif(sum(TotalValue) / sum(SalePrice), 0) AS price_related_differential
FROM ratios GROUP BY city
"""

COMPARABLE_SALES_SQL = f"""
WITH cleaned AS ({CLEAN_PROPERTY_SALES_SQL})
SELECT s.UniqueID, CAST(row_number() OVER (PARTITION BY s.UniqueID ORDER BY abs(s.YearBuilt - c.YearBuilt), c.SaleDate DESC, c.UniqueID) AS INTEGER) AS rank,
       c.UniqueID AS comparable_id, c.SalePrice AS comparable_price
FROM cleaned s JOIN cleaned c ON s.LandUse = c.LandUse AND s.PropertySplitCity = c.PropertySplitCity AND s.Bedrooms = c.Bedrooms
  AND s.ParcelID <> c.ParcelID AND s.SaleDate - c.SaleDate BETWEEN 1 AND 365 AND c.SalePrice >= 1000
WHERE s.YearBuilt IS NOT NULL AND c.YearBuilt IS NOT NULL
QUALIFY rank <= 5
"""

CLEANING_CHANGES_SQL = """
WITH donors AS (
  SELECT ParcelID, min(PropertyAddress) AS address, arg_min(UniqueID, (PropertyAddress, UniqueID)) AS donor
  FROM housing WHERE PropertyAddress IS NOT NULL AND ParcelID IS NOT NULL GROUP BY ParcelID
), raw AS (
  SELECT housing.*, donors.address, donors.donor FROM housing LEFT JOIN donors USING (ParcelID)
), marked AS (
  SELECT UniqueID, min(UniqueID) OVER (
    PARTITION BY ParcelID, coalesce(PropertyAddress, address), SalePrice, SaleDate::DATE, LegalReference) AS kept_id
  FROM raw
)
SELECT UniqueID, 'date' AS change, strftime(SaleDate, '%Y-%m-%d %H:%M:%S.%f') AS old_value, strftime(SaleDate, '%Y-%m-%d') AS new_value,
       NULL::BIGINT AS other_id FROM raw WHERE SaleDate <> SaleDate::DATE
UNION ALL SELECT UniqueID, 'fill', NULL, address, donor FROM raw WHERE PropertyAddress IS NULL AND address IS NOT NULL
UNION ALL SELECT UniqueID, 'recode', SoldAsVacant, CASE SoldAsVacant WHEN 'Y' THEN 'Yes' ELSE 'No' END, NULL
  FROM raw WHERE SoldAsVacant IN ('Y', 'N')
UNION ALL SELECT UniqueID, 'remove', NULL, NULL, kept_id FROM marked WHERE UniqueID <> kept_id
"""


def _housing(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "housing")[0]


def clean_property_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw sales and write them as a new table; return it as read back.

    The target is a fresh folder and is checked not to overlap the input,
    so the raw table is never touched.
    """
    cleaned = cleaning.clean_property_sales(_housing(spark, data_dir))
    path = write_table(cleaned, f"{new_run_dir(spark, 'clean_property_sales')}/housing")
    log.info("clean_property_sales: cleaned table written to %s", path)
    return spark.read.schema(cleaned.schema).parquet(path)


def missing_property_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales whose property address is NULL."""
    return cleaning.missing_value_rows(_housing(spark, data_dir), "PropertyAddress")


def peer_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pairing of a sale missing its address with another sale of the parcel."""
    return cleaning.peer_fill_candidates(_housing(spark, data_dir))


def fill_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales with addresses filled from their parcel; report what changed.

    The filled rows are checkpointed once; the updated table (all input
    columns, nothing else changed) and the returned report both read it.
    """
    housing = _housing(spark, data_dir)
    run = new_run_dir(spark, "fill_property_address")
    filled = cleaning.fill_from_peers(housing, "ParcelID", "PropertyAddress",
                                      flag="filled").checkpoint()
    write_table(filled.drop("filled"), f"{run}/housing")
    return filled.select("UniqueID", "ParcelID", "PropertyAddress", "filled")


def sold_as_vacant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each raw sold-as-vacant value before recoding."""
    return cleaning.value_counts(_housing(spark, data_dir), "SoldAsVacant")


def housing_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales the cleaning removes as duplicates, with the sale each duplicates."""
    prepared = cleaning.prepare_for_dedup(_housing(spark, data_dir))
    return (cleaning.duplicate_rows(prepared, cleaning.SALE_KEY, "UniqueID")
            .select("UniqueID", "kept_id", "ParcelID", "SaleDate", "LegalReference"))


def property_sales_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count and prices per property city and sale year, from the cleaned sales."""
    return cleaning.sales_by_city_year(cleaning.clean_property_sales(_housing(spark, data_dir)))


def parcel_resale_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parcel, days between consecutive cleaned sales and the price change."""
    return cleaning.resale_gaps(cleaning.clean_property_sales(_housing(spark, data_dir)))


def approx_sale_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile sale price per land use."""
    return cleaning.approx_price_quantiles(_housing(spark, data_dir))


def build_parcel_register(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write a register with one row per parcel under ``target``, by default a new folder, and return it as read back."""
    target = target or new_run_dir(spark, "build_parcel_register")
    publish_tables(spark, target, {"parcels": parcels.parcel_register(_housing(spark, data_dir))})
    return read_published(spark, target, "parcels")


def repeat_sales_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly price index from parcels that were sold more than once."""
    return parcels.repeat_sales_index(cleaning.clean_property_sales(_housing(spark, data_dir)))


def assessment_ratio_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, whether properties are assessed evenly."""
    return parcels.assessment_ratios(cleaning.clean_property_sales(_housing(spark, data_dir)))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earlier sales most like each cleaned sale."""
    return comparables.comparable_sales(cleaning.clean_property_sales(_housing(spark, data_dir)))


def log_cleaning_changes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write what the cleaning changes, and apart from it the rows that it removes, with their raw values.

    Both tables are published under ``target``, by default a new folder.
    Returns the changes as read back.
    """
    housing = _housing(spark, data_dir)
    target = target or new_run_dir(spark, "log_cleaning_changes")
    publish_tables(spark, target, {
        "removed_sales": change_log.removed_sales(housing),
        "changes": lambda written: change_log.cleaning_changes(housing, written["removed_sales"])})
    log.info("log_cleaning_changes: changes and removed sales published under %s", target)
    return read_published(spark, target, "changes")
