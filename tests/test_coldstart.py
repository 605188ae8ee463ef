"""Cold-start cohorts, candidate sets and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from support import rows
from ratewise.operators import coldstart as D

FACT = "review_id string, user_id string, business_id string, review_stars double, review_date date, text_word_count int, city string, categories string"


def _d(day):
    return dt.date(2020, 1, day)


def _setup(spark):
    # Made-up curated reviews, businesses and tips for the test.
    fact = spark.createDataFrame([
        ("r1", "u1", "b1", 5.0, _d(1), 10, "A", "Food"),
        ("r2", "u2", "b1", 4.0, _d(2), 20, "A", "Food"),
        ("r3", "u1", "b2", 3.0, _d(3), 30, "A", "Bars"),
        ("r4", "u3", "b2", 2.0, _d(10), 5, "A", "Bars"),     # on the first as-of date: neither history nor label
        ("r5", "u3", "b3", 4.0, _d(12), 5, "B", "Food"),
        ("r6", "u4", "b1", 4.0, _d(25), 5, "A", "Food"),
    ], FACT)
    business = spark.createDataFrame([("b1", "A", "Food"), ("b2", "A", "Bars"), ("b3", "B", "Food"), ("b4", "B", "Spa")],
                                     "business_id string, city string, categories string")
    tip = spark.createDataFrame([("u5", "b4", dt.datetime(2020, 1, 5, 9))], "user_id string, business_id string, date timestamp_ntz")
    dates = D.asof_dates(fact, _d(10), _d(20))
    return fact, business, tip, dates


def test_business_cohorts_count_strictly_earlier_reviews(spark):
    fact, business, _, dates = _setup(spark)
    got = {(r["business_id"], r["as_of_date"]): r for r in D.business_cohorts(fact, business, dates).collect()}
    assert got[("b2", _d(10))]["prior_review_count"] == 1 and got[("b2", _d(10))]["cohort_label"] == "sparse_history"
    assert got[("b4", _d(10))]["cohort_label"] == "zero_history" and got[("b4", _d(10))]["first_seen_date"] is None
    assert got[("b3", _d(20))]["seen_within_30d"] and not got[("b3", _d(10))]["seen_within_30d"]
    assert len(got) == 8


def test_user_cohorts_include_tippers(spark):
    fact, _, tip, dates = _setup(spark)
    got = {(r["user_id"], r["as_of_date"]): r for r in D.user_cohorts(fact, tip, dates).collect()}
    assert got[("u5", _d(10))]["prior_tip_count"] == 1 and got[("u5", _d(10))]["cohort_label"] == "first_interaction"
    assert got[("u1", _d(10))]["cohort_label"] == "early" and got[("u4", _d(20))]["is_primary_cohort"]
    assert D.user_cohorts(fact, tip, dates, primary_k=3).where("is_primary_cohort").select("cohort_label").distinct().collect()[0][0] == "early"


def test_popularity_ranks_and_business_lists(spark):
    fact, business, _, dates = _setup(spark)
    pop = D.popularity_asof(fact, business, dates)
    top = {(r["as_of_date"], r["baseline_type"], r["scope_value"], r["popularity_rank"]): r["business_id"]
           for r in pop.where(F.col("subtrack") == "D1").collect()}
    assert top[(_d(20), "most_reviewed_in_city", "A", 1)] == "b1"
    assert (_d(10), "highest_rated_in_city", "A", 1) not in top        # nobody has three prior reviews yet
    cohorts = D.business_cohorts(fact, business, dates)
    cands = D.business_candidates(cohorts, business, pop, fact, dates)
    b4 = rows(cands.where((F.col("business_id") == "b4") & (F.col("as_of_date") == _d(20))), "candidate_rank", "candidate_business_id")
    assert b4 == [(1, "b3")]
    lab = cands.where((F.col("business_id") == "b1") & (F.col("as_of_date") == _d(20))).first()
    assert lab["has_label"]


def test_user_candidates_drop_seen_and_label_next_review(spark):
    fact, business, tip, dates = _setup(spark)
    users = D.user_cohorts(fact, tip, dates, primary_k=3)
    warm = D.user_warmup(users, fact, dates)
    pop = D.popularity_asof(fact, business, dates)
    cands = D.user_candidates(users, business, pop, fact, dates)
    u1 = cands.where((F.col("user_id") == "u1") & (F.col("as_of_date") == _d(10))).collect()
    assert u1 == []   # u1 already reviewed every pooled business of its city and categories
    assert D.candidate_contamination(cands, fact).first()["status"] == "PASS"
    w = {(r["user_id"], r["as_of_date"]): r for r in warm.collect()}
    assert w[("u1", _d(10))]["prior_categories"] == "Bars|Food" and w[("u1", _d(10))]["prior_unique_business_count"] == 2
    assert w[("u5", _d(10))]["prior_cities"] is None


def test_fallback_users_get_global_pool(spark):
    fact, business, tip, dates = _setup(spark)
    users = D.user_cohorts(fact, tip, dates)
    pop = D.popularity_asof(fact, business, dates)
    cands = D.user_candidates(users, business, pop, fact, dates)
    u4 = cands.where((F.col("user_id") == "u4") & (F.col("as_of_date") == _d(20))).orderBy("candidate_rank").collect()
    assert [r["candidate_rank"] for r in u4] == list(range(1, len(u4) + 1))
    assert len({r["candidate_business_id"] for r in u4}) == len(u4) and u4
    u3 = cands.where((F.col("user_id") == "u3") & (F.col("as_of_date") == _d(10))).first()
    assert u3["label_business_id"] == "b3"


def test_candidate_contamination_detects_seen(spark):
    fact, _, _, _ = _setup(spark)
    # A made-up list that names a business its user reviewed before the date.
    members = spark.createDataFrame([("u1", _d(10), "b1"), ("u1", _d(10), "b3")], "user_id string, as_of_date date, candidate_business_id string")
    r = D.candidate_contamination(members, fact).first()
    assert (r["candidate_rows"], r["contaminated_rows"], r["status"]) == (2, 1, "FAIL")


def test_accrual_and_milestones(spark):
    fact, business, _, _ = _setup(spark)
    acc = dict(rows(D.accrual_curve(fact), "review_rank", "median_days"))
    assert acc[1] == 0.0 and acc[2] == 4.0   # second reviews come 1 and 7 days after the first
    ms = {r["business_id"]: r for r in D.review_milestones(fact, business).collect()}
    assert ms["b1"]["days_to_3rd_review"] == 24 and ms["b2"]["days_to_3rd_review"] is None


def test_warm_lists_go_city_by_city(spark):
    # Made-up reviews: the user knows "A" and "a "; names are compared as they are written.
    history = [("u", "b1", "A", "Food"), ("u", "b7", "a ", " ")]
    crowd = [("b2", "A", "Bars")] * 2 + [("b3", "A", "Spa")] + [("b4", "a ", "Spa")] * 4 + [("b5", "B", "Food")] * 5 + [("b6", "B", "Spa")] * 9
    rows_ = [(f"r{k}", u, b, 4.0, _d(1), 5, c, cat) for k, (u, b, c, cat) in enumerate(history + [(f"x{k}", *x) for k, x in enumerate(crowd)])]
    fact = spark.createDataFrame([*rows_, ("z", "u", "b6", 5.0, _d(15), 5, "B", "Spa")], FACT)
    business = fact.select("business_id", "city", "categories").distinct()
    dates = D.asof_dates(fact, _d(10), _d(20))
    tip = spark.createDataFrame([("t", "b1", dt.datetime(2020, 1, 2))], "user_id string, business_id string, date timestamp_ntz")
    cohorts = D.user_cohorts(fact, tip, dates, primary_k=3)
    pop = D.popularity_asof(fact, business, dates, most=100)
    found = D.user_candidates(cohorts, business, pop, fact, dates).where((F.col("user_id") == "u") & (F.col("as_of_date") == _d(10)))
    assert rows(found, "candidate_rank", "candidate_business_id", "is_label") == [(1, "b2", False), (2, "b3", False), (3, "b4", False), (4, "b5", False)]
    # With k = 2, the pool has ranks one and two only, so b3 is not in it; b1 and b7 leave their places to others.
    short = D.user_candidates(cohorts, business, pop, fact, dates, k=2).where((F.col("user_id") == "u") & (F.col("as_of_date") == _d(10)))
    assert rows(short, "candidate_rank", "candidate_business_id") == [(1, "b2"), (2, "b4")]


def test_lists_are_unfolded_after_all_joins_and_counted_per_set(spark):
    fact, business, tip, dates = _setup(spark)
    # A business without a city and one without categories, made up for the test.
    business = business.unionByName(spark.createDataFrame([("b5", None, "Food"), ("b6", "A", None)], business.schema))
    pop = D.popularity_asof(fact, business, dates)
    lists = D.business_candidates(D.business_cohorts(fact, business, dates), business, pop, fact, dates)
    users = D.user_candidates(D.user_cohorts(fact, tip, dates), business, pop, fact, dates)
    found = D.eval_cohorts(lists, users)
    sizes = {(r["entity_id"], r["as_of_date"]): (r["candidate_set_size"], r["has_label"]) for r in found.where("subtrack = 'D1'").collect()}
    assert sizes[("b5", _d(20))][0] == lists.where("business_id = 'b5' and as_of_date = date'2020-01-20'").count() > 0
    assert sizes[("b1", _d(20))][1] and not sizes[("b6", _d(20))][1]
    # Every join comes before the lists are unfolded, so none sorts or moves a row per candidate.
    plan = lists._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("Join")
