"""Repeat-guest jobs."""

import datetime

import pytest

from clientele.operators import repeat_visits as rv
from clientele.plans import hotel as plans
from clientele.sources import read_table
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", [
    (plans.repeat_guest_pairs, plans.REPEAT_GUEST_PAIRS_SQL, False),
    (plans.repeat_rate_by_hotel, plans.REPEAT_RATE_BY_HOTEL_SQL, False),
    (plans.reviewer_country_conflicts, plans.REVIEWER_COUNTRY_CONFLICTS_SQL, False),
    (plans.load_reviews, plans.VALID_REVIEWS_SQL, False),
    (plans.load_reviewers, plans.DISTINCT_REVIEWERS_SQL, False),
    (plans.hotel_rating_trend, plans.HOTEL_RATING_TREND_SQL, False),
    (plans.repeat_rate_by_traveler_type, plans.REPEAT_RATE_BY_TRAVELER_TYPE_SQL, False),
])
def test_job_matches_sql(spark, request, data, job, sql, ordered):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, ordered=ordered)


@pytest.fixture()
def small_reviews(spark):
    d = datetime.date
    rows = [(1, 1, 1, d(2020, 1, 1), 5), (2, 1, 1, d(2020, 1, 11), 3), (3, 1, 1, d(2020, 3, 1), 1),
            (4, 1, 2, d(2020, 1, 5), 4), (5, 2, 2, d(2020, 1, 6), 4), (6, 2, 3, d(2020, 2, 1), 2),
            (7, 2, 3, d(2020, 2, 1), None), (8, 1, None, d(2020, 1, 1), 1),
            (9, 1, None, d(2020, 1, 2), 1)]
    return spark.createDataFrame(
        [r + (None, None, None, None) for r in rows],
        "review_id long, hotel_id long, user_id long, review_date date, overall_rating int, "
        "rooms_rating int, service_rating int, location_rating int, value_rating int")


def test_small_repeat_visits(spark, small_reviews):
    users = spark.createDataFrame([(1, "DE", None, datetime.date(2019, 1, 1)),
                                   (2, "DE", None, datetime.date(2019, 1, 1)),
                                   (3, "FI", None, datetime.date(2019, 1, 1)),
                                   (4, "US", None, datetime.date(2019, 1, 1))],
                                  "user_id long, country string, traveler_type string, "
                                  "member_since date")
    assert [tuple(r) for r in rv.revisit_rate_by_country(small_reviews, users).collect()] == [
        (1.0, "FI"), (0.5, "DE")]
    got = {r.visit_order: r.avg_overall_rating
           for r in rv.ratings_by_visit_order(small_reviews).collect()}
    assert got == {1: 3.5, 2: 3.0}
    first = rv.ratings_by_visit_order(small_reviews, ["rooms_rating", "overall_rating"], max_visit=1)
    assert first.columns == ["visit_order", "avg_rooms_rating", "avg_overall_rating"]
    assert [(r.visit_order, r.avg_overall_rating) for r in first.collect()] == [(1, 3.5)]
    assert [tuple(r) for r in rv.days_to_second_visit(small_reviews).collect()] == [
        (2, 0.0), (1, 10.0)]


def test_visit_order_has_no_gaps(spark, small_reviews):
    rows = rv.review_visit_order(small_reviews).collect()
    by_pair = {}
    for r in rows:
        by_pair.setdefault((r.hotel_id, r.user_id), []).append((r.review_date, r.review_id,
                                                                 r.visit_order))
    for stays in by_pair.values():
        stays.sort()
        assert [s[2] for s in stays] == list(range(1, len(stays) + 1))
    assert {r.review_id for r in rows} == {1, 2, 3, 6, 7}


def test_first_two_stays_of_a_guest_with_many_reviews(spark):
    """One guest holds most reviews; first and second stays are still exact."""
    d = datetime.date
    rows = [(i, 1, 7, d(2015, 1, 1) + datetime.timedelta(days=(i * 37) % 900), 3)
            for i in range(1, 3001)]
    rows += [(5000, 1, 8, d(2016, 1, 1), 4), (5001, 1, 8, d(2016, 1, 1), 5)]
    reviews = spark.createDataFrame(
        [r + (None, None, None, None) for r in rows],
        "review_id long, hotel_id long, user_id long, review_date date, overall_rating int, "
        "rooms_rating int, service_rating int, location_rating int, value_rating int")
    got = {r.user_id: (r.first_review_id, r.second_review_id)
           for r in rv.first_second_visit_pairs(reviews).collect()}
    hot = sorted((r[3], r[0]) for r in rows if r[2] == 7)
    assert got == {7: (hot[0][1], hot[1][1]), 8: (5000, 5001)}
    order = {r.review_id: r.visit_order for r in rv.review_visit_order(reviews).collect()}
    assert [order[i] for _, i in hot] == list(range(1, 3001))


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(plans.return_rate_by_rating, plans.RETURN_RATE_BY_RATING_SQL),
                                     (plans.clean_hotel_reviews, plans.CLEAN_HOTEL_REVIEWS_SQL)])
def test_ratings_and_cleaning_match_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_fewer_metrics_and_visits_change_no_other_row(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    every = {tuple(r) for r in rv.return_rate_by_rating(reviews).collect()}
    some = {tuple(r) for r in rv.return_rate_by_rating(reviews, ["value_rating", "overall_rating"], 2).collect()}
    assert some == {r for r in every if r[0] in ("value_rating", "overall_rating") and r[1] <= 2}


def test_cleaned_reviews_stay_clean(spark):
    day, ratings = datetime.date(2015, 5, 5), (5, None, 3, 3, 3)
    reviews = spark.createDataFrame(
        [(9, 1, 7, day, *ratings), (4, 1, 7, day, *ratings), (5, 1, 7, day, 5, 0, 3, 3, 3), (6, 1, 7, day, 4, None, 3, 3, 3),
         (7, 1, None, day, *ratings), (8, 1, None, day, *ratings)],
        "review_id long, hotel_id long, user_id long, review_date date, " + ", ".join(f"{c} int" for c in rv.RATINGS))
    reviewers = spark.createDataFrame([(7, " italy", None), (7, "Italy", "Solo"), (8, "Italy ", "Solo"), (9, " ", "Solo"), (9, None, "Couple")],
                                      "user_id long, country string, traveler_type string")
    cleaned = rv.clean_reviews(reviews, reviewers)
    assert {r.review_id: (r.rooms_rating, r.country, r.traveler_type) for r in cleaned.collect()} == {
        4: (None, "Italy", "Solo"), 6: (None, "Italy", "Solo"), 7: (None, None, None), 8: (None, None, None)}
    assert {(r.review_id, r.kept_id) for r in rv.double_submissions(rv.void_impossible_ratings(reviews)).collect()} == {(9, 4), (5, 4)}
    assert rv.clean_reviews(cleaned.select(*reviews.columns), reviewers).count() == 4
