"""Repeat guests: reviewers who stayed at the same hotel more than once.

A review counts as one stay. A repeat pair is a (hotel, non-NULL user)
with two or more reviews; same-day reviews and double submissions count
as separate stays. Stays of a pair are ordered by review date, ties broken
by the smaller review id.

Where every stay needs its number, stays are numbered over slices of a pair,
so a guest with an enormous number of reviews never has to fit one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import diff_days, ratio
from clientele.operators.cleaning import dedup_keep_first, duplicate_rows, most_frequent
from clientele.operators.ordering import number_in_group, with_previous

PAIR = ["hotel_id", "user_id"]
RATINGS = ["overall_rating", "rooms_rating", "service_rating", "location_rating", "value_rating"]
SUB_RATINGS = RATINGS[1:]
# Reviews that are equal in these were submitted twice.
SUBMISSION = [*PAIR, "review_date", *RATINGS]


def _known_guests(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("user_id").isNotNull() & F.col("hotel_id").isNotNull())


def guest_stays(reviews: DataFrame) -> DataFrame:
    """One row per (hotel, user): stays, first and last review date."""
    return (_known_guests(reviews).groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.min("review_date").alias("first_stay"),
                 F.max("review_date").alias("last_stay")))


def repeat_guest_pairs(reviews: DataFrame) -> DataFrame:
    """Every (hotel, user) with two or more reviews, with stay count and date range."""
    return guest_stays(reviews).where(F.col("stays") >= 2)


def first_stays(reviews: DataFrame, n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` stays of every (hotel, user) by (date, id), numbered as ``visit_order``.

    Spark keeps only ``n`` rows of a pair per task before it shuffles, so a
    guest with a huge number of reviews costs no more than any other.
    """
    order = Window.partitionBy(*PAIR).orderBy("review_date", "review_id")
    return (_known_guests(reviews).select(*PAIR, "review_date", "review_id", *columns)
            .withColumn("visit_order", F.row_number().over(order)).where(F.col("visit_order") <= n))


def first_two_stays(reviews: DataFrame) -> DataFrame:
    """One row per repeat pair with structs ``first`` and ``second``: its first two stays by (date, id).

    Each struct holds ``review_date``, ``review_id`` and the five ratings of that stay.
    """
    stay = F.struct("review_date", "review_id", *RATINGS)
    return (first_stays(reviews, 2, RATINGS).groupBy(*PAIR)
            .agg(F.max(F.when(F.col("visit_order") == 1, stay)).alias("first"),
                 F.max(F.when(F.col("visit_order") == 2, stay)).alias("second"))
            .where(F.col("second").isNotNull()))


def review_visit_order(reviews: DataFrame) -> DataFrame:
    """Every review of a repeat pair numbered 1..n in stay order.

    The numbering splits a pair with a huge number of reviews over many
    tasks (see ``number_in_group``).
    """
    repeaters = repeat_guest_pairs(reviews).select(*PAIR)
    stays = (_known_guests(reviews).join(repeaters, PAIR, "left_semi")
             .select("review_id", *PAIR, "review_date"))
    return number_in_group(stays, PAIR, ["review_date", "review_id"], "visit_order")


def ratings_by_visit_order(reviews: DataFrame, metrics: Sequence[str] = tuple(RATINGS), max_visit: int = 2) -> DataFrame:
    """Mean of each metric over repeat guests' first stays, their second stays, and so on up to ``max_visit``."""
    # a list holds one pair's first few stays, never all of them
    stays = (first_stays(reviews, max(2, max_visit), metrics).groupBy(*PAIR)
             .agg(F.collect_list(F.struct("visit_order", *metrics)).alias("stays"))
             .where(F.size("stays") >= 2).select(F.explode("stays").alias("stay")).select("stay.*"))
    return (stays.where(F.col("visit_order") <= max_visit).groupBy(F.col("visit_order").cast("int").alias("visit_order"))
            .agg(*[F.avg(m).alias(f"avg_{m}") for m in metrics]))


def first_second_visit_pairs(reviews: DataFrame) -> DataFrame:
    """Each repeat pair's first and second review side by side."""
    return first_two_stays(reviews).select(
        *PAIR,
        F.col("first.review_id").alias("first_review_id"),
        F.col("first.review_date").alias("first_date"),
        F.col("second.review_id").alias("second_review_id"),
        F.col("second.review_date").alias("second_date"),
        diff_days("second.review_date", "first.review_date").alias("days_between"),
        (F.col("second.overall_rating") - F.col("first.overall_rating")).alias("overall_change"))


def days_to_second_visit(reviews: DataFrame) -> DataFrame:
    """Per hotel, mean whole days between repeat guests' first and second stay."""
    return (first_second_visit_pairs(reviews)
            .groupBy("hotel_id").agg(F.avg("days_between").alias("avg_diff"))
            .orderBy("avg_diff", "hotel_id"))


def rating_change_on_return(reviews: DataFrame) -> DataFrame:
    """Per hotel: usable pairs, mean overall-rating change and pairs that improved."""
    change = F.col("overall_change")
    return (first_second_visit_pairs(reviews).where(change.isNotNull())
            .groupBy("hotel_id")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(change).alias("avg_overall_change"),
                 F.count_if(change > 0).alias("improved")))


def repeat_rate_by_hotel(reviews: DataFrame) -> DataFrame:
    """Per hotel, the share of its reviewing guests who came back at least once."""
    return (guest_stays(reviews).groupBy("hotel_id")
            .agg(F.count(F.lit(1)).alias("guests"),
                 F.count_if(F.col("stays") >= 2).alias("repeaters"))
            .withColumn("repeat_rate", ratio("repeaters", "guests")))


def return_rate_by_rating(reviews: DataFrame, metrics: Sequence[str] = tuple(RATINGS), max_visit: int | None = None) -> DataFrame:
    """Share of stays that the guest followed by another at the same hotel, by rating and number of the stay.

    One row per metric, visit order and stored non-NULL rating, for guests with
    a single stay too. ``max_visit`` leaves out higher visit orders. A pair's
    last stay is found by one aggregate, so a guest with very many stays is
    never gathered in one place.
    """
    stays = number_in_group(_known_guests(reviews).select(*PAIR, "review_date", "review_id", *metrics),
                            PAIR, ["review_date", "review_id"], "visit_order")
    last = (_known_guests(reviews).groupBy(*PAIR).agg(F.max(F.struct("review_date", "review_id"))["review_id"].alias("review_id"))
            .select("review_id", F.lit(True).alias("is_last")))
    if max_visit is not None:
        stays = stays.where(F.col("visit_order") <= max_visit)
    ratings = F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("rating")) for m in metrics)))
    return (stays.join(last, "review_id", "left").select("visit_order", "is_last", ratings.alias("given"))
            .where("given.rating IS NOT NULL").groupBy("given.metric", "visit_order", "given.rating")
            .agg(F.count("*").alias("stays"), F.count_if(F.col("is_last").isNull()).alias("returned"))
            .withColumn("return_rate", ratio("returned", "stays")))


def next_hotel_of_guests(reviews: DataFrame) -> DataFrame:
    """Where guests stay after each hotel: there again, at another, or nowhere (a NULL ``next_hotel_id``).

    Reviews that differ only in their id are one stay. A guest's stays at all
    hotels follow each other by date, then id. ``share`` is the part of the
    hotel's stays that were followed so, ``avg_days`` the mean time until then.
    Stays are paired over slices, so one guest may have any number of them.
    """
    stays = dedup_keep_first(reviews.where("user_id IS NOT NULL"), [c for c in reviews.columns if c != "review_id"], "review_id")
    # In reverse order, the stay before is the next one.
    followed = with_previous(stays.select(*PAIR, "review_date", "review_id"), ["user_id"],
                             [F.desc("review_date"), F.desc("review_id")], ["hotel_id", "review_date"], "next_")
    moves = followed.groupBy("hotel_id", "next_hotel_id").agg(
        F.count("*").alias("stays"), F.avg(diff_days("next_review_date", "review_date")).alias("avg_days"))
    all_stays = F.sum("stays").over(Window.partitionBy("hotel_id"))
    return moves.select("hotel_id", "next_hotel_id", "stays", ratio("stays", all_stays).alias("share"), "avg_days")


def void_impossible_ratings(reviews: DataFrame) -> DataFrame:
    """Ratings outside 1 to 5 become NULL."""
    return reviews.withColumns({c: F.when(F.col(c).between(1, 5), F.col(c)) for c in RATINGS})


def double_submissions(reviews: DataFrame) -> DataFrame:
    """Reviews that repeat an earlier one under a new id, with ``kept_id``, the smallest id of their kind.

    They are equal in hotel, known user, date and all ratings, NULLs included.
    """
    return duplicate_rows(reviews.where("user_id IS NOT NULL"), SUBMISSION, "review_id")


def guest_profiles(reviewers: DataFrame) -> DataFrame:
    """One row per user: ``country`` and ``traveler_type``, each NULL unless all of the user's profiles agree.

    Countries that differ only in case or outer spaces are one, written as most
    profiles write it.
    """
    spelling = F.nullif(F.trim("country"), F.lit(""))
    spelled = reviewers.select("user_id", "traveler_type", F.lower(spelling).alias("name"), spelling.alias("country"))
    usual = most_frequent(spelled, ["name"], "country")
    agreed = lambda column: F.when(F.min(column) == F.max(column), F.min(column)).alias(column)
    return spelled.drop("country").join(usual, "name", "left").groupBy("user_id").agg(agreed("country"), agreed("traveler_type"))


def clean_reviews(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Reviews with possible ratings only, without double submissions, and with the guest's country and traveler type.

    Reviews without a user all stay. Cleaning the result again removes nothing.
    """
    rated = void_impossible_ratings(reviews)
    known = dedup_keep_first(rated.where("user_id IS NOT NULL"), SUBMISSION, "review_id")
    return (known.union(rated.where("user_id IS NULL")).join(guest_profiles(reviewers), "user_id", "left")
            .select(*reviews.columns, "country", "traveler_type"))


def hotel_rating_trend(reviews: DataFrame) -> DataFrame:
    """Per hotel and review year: reviews, mean overall rating, the same for
    returning guests, and the change of the mean from the year before.

    A returning guest has two or more reviews of the hotel in all years.
    Ratings outside 1..5 are left out of the means but the reviews still
    count. Reviews are first reduced to one row per (hotel, user, year),
    so the per-guest total is a window over at most one row per year of
    that guest, however many reviews the guest wrote.
    """
    rating = F.when(F.col("overall_rating").between(1, 5), F.col("overall_rating"))
    per_year = (reviews.where(F.col("hotel_id").isNotNull())
                .groupBy(*PAIR, F.year("review_date").alias("year"))
                .agg(F.count(F.lit(1)).alias("n"), F.count(rating).alias("rated"),
                     F.sum(rating).alias("rating_sum")))
    returning = (F.col("user_id").isNotNull()
                 & (F.sum("n").over(Window.partitionBy(*PAIR)) >= 2))
    marked = per_year.withColumn("returning", returning).where(F.col("year").isNotNull())

    def when_returning(c: str):
        return F.when(F.col("returning"), F.col(c))

    yearly = (marked.groupBy("hotel_id", "year")
              .agg(F.sum("n").alias("reviews"),
                   ratio(F.sum("rating_sum"), F.sum("rated")).alias("avg_overall"),
                   F.coalesce(F.sum(when_returning("n")), F.lit(0)).alias("returning_reviews"),
                   ratio(F.sum(when_returning("rating_sum")), F.sum(when_returning("rated")))
                   .alias("returning_avg_overall")))
    prior = yearly.select("hotel_id", (F.col("year") + 1).alias("year"),
                          F.col("avg_overall").alias("prior_avg"))
    return (yearly.join(prior, ["hotel_id", "year"], "left")
            .select("hotel_id", "year", "reviews", "avg_overall", "returning_reviews",
                    "returning_avg_overall",
                    (F.col("avg_overall") - F.col("prior_avg")).alias("change_from_prior_year")))


def repeaters_by_profile(reviews: DataFrame, reviewers: DataFrame, attribute: str) -> DataFrame:
    """Per non-NULL value of a reviewer ``attribute``: listed users and repeat guests.

    Values compare as stored text. A user listed under two values counts in
    both; reviewers without reviews count in the total; repeat guests
    missing from the profiles count nowhere. Returns (attribute, total,
    repeaters).
    """
    repeaters = (repeat_guest_pairs(reviews).select("user_id").distinct()
                 .withColumn("is_repeater", F.lit(True)))
    listed = (reviewers.where(F.col(attribute).isNotNull() & F.col("user_id").isNotNull())
              .select(attribute, "user_id").distinct())
    return (listed.join(repeaters, "user_id", "left")
            .groupBy(attribute)
            .agg(F.count(F.lit(1)).alias("total"), F.count("is_repeater").alias("repeaters")))


def revisit_rate_by_country(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Share of each country's listed reviewers who are repeat guests somewhere.

    Counted as in ``repeaters_by_profile``. Countries without a repeater
    are absent. Sorted by ratio, highest first.
    """
    per_country = repeaters_by_profile(reviews, reviewers, "country").where(
        F.col("repeaters") > 0)
    return (per_country.select(ratio("repeaters", "total").alias("repat_ratio"), "country")
            .orderBy(F.desc("repat_ratio"), "country"))


def repeat_rate_by_traveler_type(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Per traveler type: listed reviewers, repeat guests among them, and the share.

    Counted as in ``repeaters_by_profile``; every non-NULL traveler type is
    present, with 0 repeaters where none came back.
    """
    return (repeaters_by_profile(reviews, reviewers, "traveler_type")
            .select("traveler_type", F.col("total").alias("reviewers"), "repeaters",
                    ratio("repeaters", "total").alias("repeat_rate")))


def reviewer_country_conflicts(reviewers: DataFrame) -> DataFrame:
    """Users whose profile rows carry two or more distinct non-NULL countries."""
    return (reviewers.groupBy("user_id")
            .agg(F.count_distinct("country").alias("countries"),
                 F.count(F.lit(1)).alias("profile_rows"))
            .where(F.col("countries") >= 2))


def review_rejection_reason(reviews: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a valid review, else the first rule it breaks.

    A review needs its id, hotel and date, an overall rating from 1 to 5,
    and each sub-rating either NULL or from 1 to 5. The user may be NULL.
    """
    def out_of_range(c: str):
        return ~F.col(c).between(1, 5)
    reason = F.when(F.col("review_id").isNull(), "missing review_id")
    for c in ["hotel_id", "review_date", "overall_rating"]:
        reason = reason.when(F.col(c).isNull(), f"missing {c}")
    reason = reason.when(out_of_range("overall_rating"), "overall_rating out of range")
    for c in SUB_RATINGS:
        reason = reason.when(F.col(c).isNotNull() & out_of_range(c), f"{c} out of range")
    return reviews.withColumn("reason", reason)


def distinct_reviewers(reviewers: DataFrame) -> DataFrame:
    """Reviewer profiles with exact repeated rows removed (NULLs equal)."""
    return reviewers.distinct()


def users_with_several_profiles(reviewers: DataFrame) -> DataFrame:
    """user_id values that keep more than one distinct profile row."""
    return (distinct_reviewers(reviewers).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("profile_rows"))
            .where(F.col("profile_rows") > 1))
