"""Repeat-guest jobs over hotel reviews and reviewer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import repeat_visits as rv
from clientele.plans.common import load, log
from clientele.runtime import new_run_dir
from clientele.sources import write_table
from clientele.sources.publishing import publish_tables, read_published

REPEAT_GUEST_PAIRS_SQL = """
SELECT hotel_id, user_id, count(*) AS stays, min(review_date) AS first_stay,
       max(review_date) AS last_stay
FROM reviews WHERE user_id IS NOT NULL AND hotel_id IS NOT NULL
GROUP BY hotel_id, user_id HAVING count(*) >= 2
"""

REPEAT_RATE_BY_HOTEL_SQL = """
WITH s AS (
  SELECT hotel_id, user_id, count(*) AS stays FROM reviews
  WHERE user_id IS NOT NULL AND hotel_id IS NOT NULL GROUP BY hotel_id, user_id
)
SELECT hotel_id, count(DISTINCT user_id) AS guests,
       count(DISTINCT user_id) FILTER (WHERE stays >= 2) AS repeaters,
       (count(DISTINCT user_id) FILTER (WHERE stays >= 2))::DOUBLE / count(DISTINCT user_id)
         AS repeat_rate
FROM s GROUP BY hotel_id
"""

REPEAT_RATE_BY_TRAVELER_TYPE_SQL = """
WITH repeaters AS (
  SELECT DISTINCT user_id FROM reviews
  WHERE user_id IS NOT NULL AND hotel_id IS NOT NULL
  GROUP BY hotel_id, user_id HAVING count(*) >= 2
), listed AS (
  SELECT DISTINCT traveler_type, user_id FROM reviewers
  WHERE traveler_type IS NOT NULL AND user_id IS NOT NULL
)
SELECT l.traveler_type, count(*) AS reviewers, count(r.user_id) AS repeaters,
       count(r.user_id)::DOUBLE / count(*) AS repeat_rate
FROM listed l LEFT JOIN repeaters r ON l.user_id = r.user_id
GROUP BY l.traveler_type
"""

REVIEWER_COUNTRY_CONFLICTS_SQL = """
SELECT user_id, count(DISTINCT country) AS countries, count(*) AS profile_rows
FROM reviewers GROUP BY user_id HAVING count(DISTINCT country) >= 2
"""

VALID_REVIEWS_SQL = """
SELECT * FROM reviews
WHERE review_id IS NOT NULL AND hotel_id IS NOT NULL AND review_date IS NOT NULL
  AND overall_rating BETWEEN 1 AND 5
  AND coalesce(rooms_rating BETWEEN 1 AND 5, true)
  AND coalesce(service_rating BETWEEN 1 AND 5, true)
  AND coalesce(location_rating BETWEEN 1 AND 5, true)
  AND coalesce(value_rating BETWEEN 1 AND 5, true)
"""

DISTINCT_REVIEWERS_SQL = "SELECT DISTINCT * FROM reviewers"

HOTEL_RATING_TREND_SQL = """
WITH stays AS (
  SELECT hotel_id, user_id, count(*) AS stays FROM reviews
  WHERE user_id IS NOT NULL AND hotel_id IS NOT NULL GROUP BY hotel_id, user_id
), marked AS (
  SELECT r.hotel_id, CAST(year(r.review_date) AS INTEGER) AS year,
         CASE WHEN r.overall_rating BETWEEN 1 AND 5 THEN r.overall_rating END AS rating,
         coalesce(s.stays >= 2, false) AS is_returning
  FROM reviews r LEFT JOIN stays s ON r.hotel_id = s.hotel_id AND r.user_id = s.user_id
  WHERE r.hotel_id IS NOT NULL AND r.review_date IS NOT NULL
), yearly AS (
  SELECT hotel_id, year, count(*) AS reviews, avg(rating)::DOUBLE AS avg_overall,
         count(*) FILTER (WHERE is_returning) AS returning_reviews,
         (avg(rating) FILTER (WHERE is_returning))::DOUBLE AS returning_avg_overall
  FROM marked GROUP BY hotel_id, year
)
SELECT y.*, y.avg_overall - p.avg_overall AS change_from_prior_year
FROM yearly y LEFT JOIN yearly p ON p.hotel_id = y.hotel_id AND p.year = y.year - 1
"""

RETURN_RATE_BY_RATING_SQL = """
WITH stays AS (
  SELECT *, row_number() OVER w AS visit_order, lead(review_id) OVER w IS NOT NULL AS back
  FROM reviews WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY hotel_id, user_id ORDER BY review_date, review_id)
), given AS (
  UNPIVOT (SELECT visit_order, back, overall_rating, rooms_rating, service_rating, location_rating, value_rating FROM stays)
  ON overall_rating, rooms_rating, service_rating, location_rating, value_rating INTO NAME metric VALUE rating
)
SELECT metric, CAST(visit_order AS INTEGER) AS visit_order, rating, count(*) AS stays, count(*) FILTER (WHERE back) AS returned,
       (count(*) FILTER (WHERE back))::DOUBLE / count(*) AS return_rate
FROM given GROUP BY ALL
"""

CLEAN_HOTEL_REVIEWS_SQL = """
WITH void AS (
  SELECT * REPLACE (CASE WHEN overall_rating BETWEEN 1 AND 5 THEN overall_rating END AS overall_rating,
                    CASE WHEN rooms_rating BETWEEN 1 AND 5 THEN rooms_rating END AS rooms_rating,
                    CASE WHEN service_rating BETWEEN 1 AND 5 THEN service_rating END AS service_rating,
                    CASE WHEN location_rating BETWEEN 1 AND 5 THEN location_rating END AS location_rating,
                    CASE WHEN value_rating BETWEEN 1 AND 5 THEN value_rating END AS value_rating) FROM reviews
), kept AS (
  SELECT * FROM void QUALIFY user_id IS NULL OR review_id = min(review_id) OVER (
    PARTITION BY hotel_id, user_id, review_date, overall_rating, rooms_rating, service_rating, location_rating, value_rating)
), spellings AS (
  SELECT lower(trim(country)) AS name, trim(country) AS country, count(*) AS n FROM reviewers WHERE trim(country) <> '' GROUP BY ALL
), usual AS (
  SELECT name, country FROM spellings QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, country) = 1
), guests AS (
  SELECT user_id, CASE WHEN count(DISTINCT u.country) = 1 THEN min(u.country) END AS country,
         CASE WHEN count(DISTINCT traveler_type) = 1 THEN min(traveler_type) END AS traveler_type
  FROM reviewers r LEFT JOIN usual u ON u.name = lower(trim(r.country)) GROUP BY user_id
)
SELECT kept.*, guests.country, guests.traveler_type FROM kept LEFT JOIN guests ON guests.user_id = kept.user_id
"""

NEXT_HOTEL_SQL = """
WITH stays AS (
  SELECT min(review_id) AS review_id, * EXCLUDE (review_id) FROM reviews WHERE user_id IS NOT NULL GROUP BY ALL
), followed AS (
  SELECT hotel_id, review_date, lead(hotel_id) OVER w AS next_hotel_id, lead(review_date) OVER w AS next_date
  FROM stays WINDOW w AS (PARTITION BY user_id ORDER BY review_date, review_id)
)
SELECT hotel_id, next_hotel_id, count(*) AS stays, count(*) / sum(count(*)) OVER (PARTITION BY hotel_id) AS share,
       avg(next_date - review_date) AS avg_days
FROM followed GROUP BY hotel_id, next_hotel_id
"""


def repeat_guest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests who reviewed the same hotel more than once."""
    (reviews,) = load(spark, data_dir, "reviews")
    return rv.repeat_guest_pairs(reviews)


def review_visit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat guests' reviews numbered in stay order."""
    (reviews,) = load(spark, data_dir, "reviews")
    return rv.review_visit_order(reviews)


def ratings_by_visit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ratings on repeat guests' first and second stays."""
    (reviews,) = load(spark, data_dir, "reviews")
    return rv.ratings_by_visit_order(reviews)


def first_second_visit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeat guest's first and second review of a hotel, paired."""
    (reviews,) = load(spark, data_dir, "reviews")
    return rv.first_second_visit_pairs(reviews)


def days_to_second_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, mean days from a repeat guest's first to second stay."""
    (reviews,) = load(spark, data_dir, "reviews")
    return rv.days_to_second_visit(reviews)


def rating_change_on_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, how returning guests' overall rating moves from first to second stay."""
    (reviews,) = load(spark, data_dir, "reviews")
    return rv.rating_change_on_return(reviews)


def repeat_rate_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, the share of reviewing guests who came back."""
    (reviews,) = load(spark, data_dir, "reviews")
    return rv.repeat_rate_by_hotel(reviews)


def hotel_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and year, mean overall rating overall and among returning guests."""
    (reviews,) = load(spark, data_dir, "reviews")
    return rv.hotel_rating_trend(reviews)


def revisit_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer country, the share of listed users who are repeat guests."""
    reviews, reviewers = load(spark, data_dir, "reviews", "reviewers")
    return rv.revisit_rate_by_country(reviews, reviewers)


def repeat_rate_by_traveler_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per traveler type, the share of listed reviewers who are repeat guests."""
    reviews, reviewers = load(spark, data_dir, "reviews", "reviewers")
    return rv.repeat_rate_by_traveler_type(reviews, reviewers)


def reviewer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers whose profile rows disagree on country."""
    (reviewers,) = load(spark, data_dir, "reviewers")
    return rv.reviewer_country_conflicts(reviewers)


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw reviews; write accepted rows and a quarantine with reasons.

    Returns the accepted table as read back from storage.
    """
    (reviews,) = load(spark, data_dir, "reviews")
    checked = rv.review_rejection_reason(reviews)
    run = new_run_dir(spark, "load_reviews")
    write_table(checked.where(F.col("reason").isNotNull()), f"{run}/rejected")
    accepted = write_table(checked.where(F.col("reason").isNull()).drop("reason"),
                           f"{run}/accepted")
    log.info("load_reviews: accepted and rejected reviews written under %s", run)
    return spark.read.parquet(accepted)


def load_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct reviewer profiles and a report of users with several rows.

    Returns the distinct profiles as read back from storage.
    """
    (reviewers,) = load(spark, data_dir, "reviewers")
    run = new_run_dir(spark, "load_reviewers")
    table = write_table(rv.distinct_reviewers(reviewers), f"{run}/reviewers")
    profiles = spark.read.parquet(table)
    write_table(rv.users_with_several_profiles(profiles), f"{run}/several_profiles")
    return profiles


def return_rate_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether guests come back, by the ratings they gave and the number of the stay."""
    (reviews,) = load(spark, data_dir, "reviews")
    return rv.return_rate_by_rating(reviews)


def next_hotel_of_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, where its guests stay next."""
    (reviews,) = load(spark, data_dir, "reviews")
    return rv.next_hotel_of_guests(reviews)


def clean_hotel_reviews(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the cleaned reviews, and apart from them the double submissions with the id of the review kept.

    Both tables are published under ``target``, by default a new folder.
    Returns the cleaned reviews as read back.
    """
    reviews, reviewers = load(spark, data_dir, "reviews", "reviewers")
    target = target or new_run_dir(spark, "clean_hotel_reviews")
    publish_tables(spark, target, {
        "reviews": rv.clean_reviews(reviews, reviewers),
        "removed_reviews": rv.double_submissions(rv.void_impossible_ratings(reviews))})
    log.info("clean_hotel_reviews: cleaned and removed reviews published under %s", target)
    return read_published(spark, target, "reviews")
