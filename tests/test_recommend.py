"""The learned recommender on planted signal, and its evaluation on small built lists."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from ratewise.operators import coldstart as D
from ratewise.operators import recommend as R
from ratewise.sources.sinks import BannedColumnError
from support import rows

FACT = "review_id string, user_id string, business_id string, review_stars double, review_date date, city string, categories string"
START = dt.date(2020, 1, 1)


def test_ranking_quality(spark):
    day = dt.date(2020, 5, 1)
    lists = spark.createDataFrame([("m", "u1", day, "early", ["a", "b", "c"]), ("m", "u2", day, "early", ["a"]), ("m", "u3", day, "early", []), ("m", "u4", day, "early", ["a"])],
                                  "model string, user_id string, as_of_date date, cohort_label string, candidates array<string>")
    labels = spark.createDataFrame([("u1", day, "c"), ("u2", day, "x"), ("u3", day, "a")], "user_id string, as_of_date date, label_business_id string")
    found = rows(R.ranking_quality(lists, labels, (2, 3)), "k", "user_count", "recall_at_k", "ndcg_at_k")
    assert found == [(2, 3, 0.0, 0.0), (3, 3, pytest.approx(1 / 3), pytest.approx(1 / math.log2(4) / 3))]


def test_customers_come_from_the_business_they_reviewed_last(spark):
    day = lambda n: START + dt.timedelta(n)
    reviews = [("u1", "old", 10), ("u1", "cafe", 90), ("u1", "new", 120), ("u1", "new", 130),  # counts once, from cafe
               ("u2", "new", 150),  # no earlier review
               ("u3", "new", 50), ("u3", "new", 140),  # comes back
               ("u4", "a", 80), ("u4", "b", 80), ("u4", "new", 101),  # same day: the later review_id
               ("u5", "old", 10), ("u5", "other", 120)]  # not a business asked for
    fact = spark.createDataFrame([(f"r{k:02}", u, b, 4.0, day(n), "A", None) for k, (u, b, n) in enumerate(reviews)], FACT)
    dates = D.asof_dates(fact, day(100), day(200))
    asked = spark.createDataFrame([("new", day(100)), ("unseen", day(100))], "business_id string, as_of_date date")
    assert rows(D.customer_origins(fact, asked, dates), "business_id", "user_id", "label_business_id") == [("new", "u1", "cafe"), ("new", "u4", "b")]
    assert D.customer_origins(fact.limit(0), asked, dates).count() == 0


def test_learns_that_customers_come_from_similar_places(spark):
    # Made-up reviews: people move on to a new place of the price range that they know; activity is alike everywhere.
    places = [(f"{kind}{n}{price}", "A", "Food", str({"RestaurantsPriceRange2": str(price)}).replace("'", '"'), None) for kind in ("old", "new", "next") for n in range(6) for price in (1, 2)]
    business = spark.createDataFrame([*places, ("bare", " ", None, None, None)], "business_id string, city string, categories string, attributes string, hours string")
    reviews = []
    for k in range(480):
        price, n = k % 2 + 1, k // 2 % 6
        reviews += [(f"u{k}", f"old{n}{price}", 50 + k % 40), (f"u{k}", f"new{k // 12 % 6}{price}", 110 + k % 60)]
    fact = spark.createDataFrame([(f"r{k}", u, b, 4.0, START + dt.timedelta(n), "A", "Food") for k, (u, b, n) in enumerate(reviews)], FACT).cache()
    tip = spark.createDataFrame([], "user_id string, business_id string, date timestamp_ntz")
    dates = D.asof_dates(fact, START + dt.timedelta(100), START + dt.timedelta(180)).where(f"as_of_date = date'{START + dt.timedelta(100)}'")
    young = D.business_cohorts(fact, business, dates).where("cohort_label = 'zero_history'")
    profiles = R.business_profiles(young, business).cache()
    bare = profiles.where("business_id = 'bare'").first()
    assert (bare.cities, bare.categories, bare.prices, bare.seen) == ([], [], [], ["bare"])
    activity = R.business_activity(fact, tip, business, dates).join(R.price_ranges(business), "business_id").cache()
    weights = R.learn_weights(profiles, activity, D.customer_origins(fact, profiles, dates), k=20, audience=R.BUSINESSES)
    assert weights.matches["same_price"] > 1
    lists = {r.business_id: r.candidates for r in R.recommend(profiles, activity, weights, k=20, audience=R.BUSINESSES).collect()}
    assert set(lists["next02"][:6]) == {f"old{n}2" for n in range(6)} and len(lists["next02"]) == 12 and len(lists["bare"]) == 12


def test_learns_that_new_users_go_where_others_went_lately(spark):
    # Made-up reviews: "old" places were busy once, "hot" places are busy now, and users with one review stay in its city.
    rng, reviews = random.Random(1), []
    add = lambda user, place, day: reviews.append((f"r{len(reviews)}", user, place, 4.0, START + dt.timedelta(day), place[-1], "Food"))
    for k in range(1500):
        add(f"a{k}", f"old{k % 5}{'AB'[k % 2]}", rng.randrange(0, 100))
    for k in range(600):
        add(f"b{k}", f"hot{k % 5}{'AB'[k % 2]}", rng.randrange(300, 700))
    for k in range(200):
        add(f"c{k}", f"old{k % 5}{'AB'[k % 2]}", 50)
        add(f"c{k}", f"hot{k // 2 % 5}{'AB'[k % 2]}", 450 + k % 150)
    fact = spark.createDataFrame(reviews, FACT)
    business = fact.select("business_id", "city", "categories").distinct()
    tip = spark.createDataFrame([], "user_id string, business_id string, date timestamp_ntz")
    dates = D.asof_dates(fact, START + dt.timedelta(400), START + dt.timedelta(600)).cache()
    users = D.user_cohorts(fact, tip, dates)
    profiles, labels = D.user_profiles(users, fact, dates).cache(), D.next_reviews(fact, dates)
    activity = R.business_activity(fact, tip, business, dates).cache()
    first, second = (f"as_of_date = date'{START + dt.timedelta(d)}'" for d in (400, 600))
    weights = R.learn_weights(profiles.where(first), activity.where(first), labels, k=20)
    assert weights.matches["city_known"] > 0.5
    lists = {r.user_id: r for r in R.recommend(profiles.where(second), activity.where(second), weights, k=20).collect()}
    assert all(b.startswith("hot") for b in lists["b0"].candidates[:4])
    assert all(not set(r.candidates) & set(r.seen) and len(set(r.candidates)) == len(r.candidates) for r in lists.values())
    with pytest.raises(BannedColumnError):
        R.business_activity(fact, tip, business.selectExpr("*", "1 AS review_count"), dates)
