"""Curation: the review fact, its rejects and gates, check-in expansion, snapshot date, samples, attributes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from support import rows
from ratewise.operators import curate

REVIEW_SCHEMA = "review_id string, user_id string, business_id string, stars double, useful long, text string, date timestamp_ntz"
BUSINESS_SCHEMA = "business_id string, city string, state string, categories string, latitude double, longitude double, is_open long"
REVIEWER_SCHEMA = "user_id string, member_since timestamp_ntz, fans long, elite string"


def _tables(spark):
    # Made-up reviews, businesses and members for the test.
    t = dt.datetime
    review = spark.createDataFrame([
        ("r1", "u1", "b1", 5.0, 1, "great  food", t(2020, 1, 2, 10)),
        ("r1", "u1", "b1", 5.0, 1, "great  food", t(2020, 1, 2, 10)),   # an exact repeat delivery
        ("r2", "u1", "b2", 3.0, 0, "", t(2020, 1, 3)),
        ("r3", "u9", "bX", 4.0, 0, None, t(2020, 1, 4)),                   # unknown user and business
        ("r4", "u2", "b1", None, 0, " x ", None),                          # no stars, no date
        ("r5", "u2", "b1", 2.0, 2, None, t(2019, 12, 31)),
    ], REVIEW_SCHEMA)
    business = spark.createDataFrame([
        ("b1", "Alder Falls", "QX", "Food, Bars", 1.0, 2.0, 1), ("b2", "alder falls ", "QX", None, None, None, 0),
    ], BUSINESS_SCHEMA)
    reviewer = spark.createDataFrame([("u1", t(2020, 1, 1), 3, "2019"), ("u2", t(2020, 1, 5), 0, None)], REVIEWER_SCHEMA)
    return review, business, reviewer


def test_fact_keeps_known_dated_starred_reviews_once(spark):
    review, business, reviewer = _tables(spark)
    fact = curate.review_fact(review, business, reviewer)
    got = {r["review_id"]: r for r in fact.collect()}
    assert sorted(got) == ["r1", "r2", "r5"]
    assert got["r1"]["text_word_count"] == 3        # a double space adds a piece
    assert got["r2"]["text_word_count"] == 1        # '' is one piece
    assert got["r5"]["text_word_count"] is None     # NULL text stays NULL
    assert got["r5"]["user_tenure_days"] == -5       # reviews may predate sign-up
    assert got["r1"]["text_char_count"] == 11
    assert fact.columns == curate.FACT_COLUMNS
    assert "text" not in fact.columns


def test_orphans_list_every_reason_in_order(spark):
    review, business, reviewer = _tables(spark)
    got = dict(rows(curate.review_orphans(review, business, reviewer)))
    assert got == {"r3": "missing_business;missing_user", "r4": "null_review_date;null_review_stars"}


def test_row_loss_counts_repeats_as_raw_rows(spark):
    review, business, reviewer = _tables(spark)
    fact = curate.review_fact(review, business, reviewer)
    r = curate.row_loss(review, fact).first()
    assert (r["raw_rows"], r["kept_rows"], r["dropped_rows"]) == (6, 3, 3)
    assert r["status"] == "FAIL" and math.isclose(r["loss_fraction"], 0.5)
    empty = curate.row_loss(review.limit(0), fact.limit(0)).first()
    assert empty["status"] == "FAIL" and empty["loss_fraction"] is None


def test_checkin_tokens_split_into_valid_and_rejected(spark):
    checkin = spark.createDataFrame([
        ("b1", " 2020-01-01 10:00:00, 2020-01-01 10:00:00,2019-02-30 11:00:00, tbd, , "),
        ("b2", None),
    ], "business_id string, date string")
    good = rows(curate.checkin_expand(checkin))
    bad = rows(curate.checkin_rejects(checkin))
    assert good == [("b1", dt.datetime(2020, 1, 1, 10)), ("b1", dt.datetime(2020, 1, 1, 10))]
    assert bad == [("b1", "2019-02-30 11:00:00"), ("b1", "tbd")]


def test_snapshot_date_is_latest_review_or_tip(spark):
    review, _, _ = _tables(spark)
    tip = spark.createDataFrame([("u1", "b1", "hi", dt.datetime(2020, 2, 1), 0)],
                                "user_id string, business_id string, text string, date timestamp_ntz, compliment_count long")
    r = curate.snapshot_reference(review, tip).first()
    assert r["snapshot_reference_date"] == dt.date(2020, 2, 1) and r["dataset_release_tag"] == "current"
    none = curate.snapshot_reference(review.limit(0), tip.limit(0)).first()
    assert none["snapshot_reference_date"] == dt.date(1900, 1, 1)


def test_lenient_attributes(spark):
    business = spark.createDataFrame([
        ("b1", "Food, Bars", '{"RestaurantsPriceRange2": "2", "WiFi": "u\'free\'", "Empty": ""}', '{"Monday": "9:0-17:0"}'),
        ("b2", "  , Bars", "{'RestaurantsPriceRange2': '3', 'Parking': None, 'Open': True}", "{}"),
        ("b3", None, "not json", None),
        ("b4", "Spa", '{"RestaurantsPriceRange2": "None"}', ""),
    ], "business_id string, categories string, attributes string, hours string")
    got = {r["business_id"]: r for r in curate.business_attributes(business).collect()}
    assert (got["b1"]["primary_category"], got["b1"]["price_range"], got["b1"]["attribute_count"], got["b1"]["has_hours"]) == ("Food", 2, 2, True)
    assert (got["b2"]["primary_category"], got["b2"]["price_range"], got["b2"]["attribute_count"], got["b2"]["has_hours"]) == (None, 3, 2, False)
    assert (got["b3"]["price_range"], got["b3"]["attribute_count"], got["b3"]["has_hours"]) == (None, 0, False)
    assert got["b4"]["price_range"] is None and got["b4"]["attribute_count"] == 0


def test_entity_quality_fails_on_null_keys(spark):
    review, business, reviewer = _tables(spark)
    tip = spark.createDataFrame([(None, "b1", "x", dt.datetime(2020, 1, 1), 0)],
                                "user_id string, business_id string, text string, date timestamp_ntz, compliment_count long")
    checkin = spark.createDataFrame([("b1", "2020-01-01 00:00:00")], "business_id string, date string")
    q = {(r["table_name"], r["key_column"]): r for r in curate.entity_quality(
        {"business": business, "reviewer": reviewer, "review": review, "tip": tip, "checkin": checkin}).collect()}
    assert q[("tip", "user_id")]["status"] == "FAIL" and q[("tip", "user_id")]["null_rate"] == 1.0
    assert q[("review", "review_id")]["row_count"] == 6 and q[("review", "review_id")]["status"] == "PASS"
    assert q[("review", "review_id")]["min_date"] == dt.date(2019, 12, 31)


def test_stratified_sample_laws(spark, small_dir):
    from ratewise.plans.curation import review_fact
    fact = review_fact(spark, small_dir)
    n = 500
    s1 = curate.stratified_sample(fact, n=n, seed=7)
    s2 = curate.stratified_sample(fact, n=n, seed=7)
    assert s1.count() == n
    assert rows(s1, "review_id") == rows(s2, "review_id")
    total = fact.where(F.col("review_year").isNotNull() & F.col("review_stars").isNotNull()).count()
    sizes = {(r[0], r[1]): r[2] for r in fact.groupBy("review_year", "review_stars").count().collect()}
    drawn = {(r[0], r[1]): r[2] for r in s1.groupBy("review_year", "review_stars").count().collect()}
    for k, c in drawn.items():
        assert c <= math.ceil(sizes[k] * n / total)
    joined = s1.join(fact, "review_id", "left_anti")
    assert joined.count() == 0
    assert curate.stratified_sample(fact.limit(10), n=n).count() == 10


def test_text_sample_is_repeatable_and_whole_when_large(spark, small_dir):
    from ratewise.plans.curation import text_sample
    a = rows(text_sample(spark, small_dir, n=50, seed=3), "review_id")
    b = rows(text_sample(spark, small_dir, n=50, seed=3), "review_id")
    assert a == b and len(a) == 50
    everything = text_sample(spark, small_dir, n=None)
    assert everything.where(F.regexp_replace("text", r"\s", "") == "").count() == 0
    assert text_sample(spark, small_dir, n=10**9).count() == everything.count()


def test_checkin_times_do_not_depend_on_the_session_time_zone(spark):
    from ratewise.operators.curate import checkin_expand

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = checkin_expand(spark.createDataFrame([("b", "2019-03-10 02:30:00, 2019-02-30 11:00:00, N/A")], "business_id string, date string"))
        assert [str(r.checkin_date) for r in found.collect()] == ["2019-03-10 02:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
