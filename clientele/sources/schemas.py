"""Declared schemas of the six raw tables, as Spark DDL.

Reading with a declared schema skips inference, keeps the ``shard``
partition value a string (inference would make ``20170701`` an integer)
and fails fast when a file drifts from the expected layout.
"""

PRODUCT = ("STRUCT<v2ProductName: STRING, productSKU: STRING, v2ProductCategory: STRING, "
           "productQuantity: BIGINT, productPrice: BIGINT, productRevenue: BIGINT>")

HIT = ("STRUCT<hitNumber: BIGINT, time: BIGINT, type: STRING, page: STRUCT<pagePath: STRING>, "
       "eCommerceAction: STRUCT<action_type: STRING, step: BIGINT>, "
       f"product: ARRAY<{PRODUCT}>>")

TOTALS = ("STRUCT<visits: BIGINT, hits: BIGINT, pageviews: BIGINT, timeOnSite: BIGINT, "
          "bounces: BIGINT, transactions: BIGINT, totalTransactionRevenue: BIGINT, "
          "newVisits: BIGINT>")

SESSIONS = (
    "fullVisitorId STRING, visitId BIGINT, visitNumber BIGINT, visitStartTime BIGINT, "
    f"date STRING, totals {TOTALS}, "
    "trafficSource STRUCT<source: STRING, medium: STRING>, "
    "device STRUCT<deviceCategory: STRING, browser: STRING>, "
    f"hits ARRAY<{HIT}>, channelGrouping STRING, shard STRING"
)

REVIEWS = (
    "review_id BIGINT, hotel_id BIGINT, user_id BIGINT, review_date DATE, "
    "overall_rating INT, rooms_rating INT, service_rating INT, location_rating INT, "
    "value_rating INT"
)

REVIEWERS = "user_id BIGINT, country STRING, traveler_type STRING, member_since DATE"

HOUSING = (
    "UniqueID BIGINT, ParcelID STRING, LandUse STRING, PropertyAddress STRING, "
    "SaleDate TIMESTAMP_NTZ, SalePrice BIGINT, LegalReference STRING, SoldAsVacant STRING, "
    "OwnerAddress STRING, Acreage DOUBLE, TaxDistrict STRING, LandValue BIGINT, "
    "BuildingValue BIGINT, TotalValue BIGINT, YearBuilt INT, Bedrooms INT, FullBath INT, "
    "HalfBath INT"
)

FIRST_PURCHASES = (
    "user_id STRING, purchase_id STRING, first_purchase_date STRING, venue_id STRING, "
    "product_line STRING"
)

PURCHASES = (
    "user_id STRING, purchase_id STRING, purchase_date STRING, venue_id STRING, "
    "product_line STRING"
)

SCHEMAS = {
    "sessions": SESSIONS,
    "reviews": REVIEWS,
    "reviewers": REVIEWERS,
    "housing": HOUSING,
    "first_purchases": FIRST_PURCHASES,
    "purchases": PURCHASES,
}

# Narrow read schemas of the session table. Parquet then reads only these
# nested fields; Spark's own nested pruning stops at fields used under two
# explodes and would read every hit field, long page paths included.
SESSION_FUNNEL = (
    "fullVisitorId STRING, date STRING, shard STRING, trafficSource STRUCT<source: STRING>, "
    "hits ARRAY<STRUCT<eCommerceAction: STRUCT<action_type: STRING>, "
    "product: ARRAY<STRUCT<productQuantity: BIGINT>>>>"
)

SESSION_PRODUCTS = (
    "fullVisitorId STRING, visitId BIGINT, date STRING, shard STRING, "
    "hits ARRAY<STRUCT<hitNumber: BIGINT, eCommerceAction: STRUCT<action_type: STRING>, "
    "product: ARRAY<STRUCT<v2ProductName: STRING, productSKU: STRING, productQuantity: BIGINT, "
    "productPrice: BIGINT, productRevenue: BIGINT>>>>"
)

SESSION_PURCHASE_REVENUE = (
    "date STRING, totals STRUCT<totalTransactionRevenue: BIGINT>, "
    "hits ARRAY<STRUCT<eCommerceAction: STRUCT<action_type: STRING>, "
    "product: ARRAY<STRUCT<productRevenue: BIGINT>>>>"
)

SESSION_PAGES = "hits ARRAY<STRUCT<hitNumber: BIGINT, page: STRUCT<pagePath: STRING>>>"
