"""Headline tables of each track: the figures a summary report quotes, as (headline, value) rows.

Each figure is a one-row aggregate over a track table, so a report needs no driver-side arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.operators import coldstart as D
from ratewise.operators import disparity as E
from ratewise.operators import drift as C
from ratewise.operators import history as H
from ratewise.operators import usefulness as U
from ratewise.plans import ranking
from ratewise.plans.coldstart import ColdStart
from ratewise.plans.curation import saved_fact_of
from ratewise.plans.disparity import Audit
from ratewise.plans.drift import coverage_of, drift_of, lifecycle_of, monthly_sentiment_of, trends_of
from ratewise.plans.rating import temporal_split_of
from ratewise.sources.tables import Tables


def _headline(df: DataFrame, name: str, value: F.Column) -> DataFrame:
    return df.agg(value.cast("string").alias("value")).select(F.lit(name).alias("headline"), "value")


def _top(df: DataFrame, name: str, label: F.Column, order: list) -> DataFrame:
    """The label of the first row in ``order`` (a top-1 cut, so one task ranks at most one row per partition)."""
    first = df.orderBy(*order).limit(1).select(label.cast("string").alias("value"))
    return df.sparkSession.createDataFrame([(name,)], "headline string").join(first, how="left")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rating_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, totals, length summary, first-review share, split dates, finding counts and the weakest feature."""
    fact = saved_fact_of(Tables(spark, data_dir))
    history = H.rating_history(fact)
    splits = temporal_split_of(fact)
    overlap = H.split_overlap(fact, splits)
    avail = H.feature_availability(fact, splits, history)
    return _union([
        _headline(fact, "first_review_date", F.min("review_date")),
        _headline(fact, "last_review_date", F.max("review_date")),
        _headline(fact, "total_reviews", F.count(F.lit(1))),
        _headline(fact, "mean_words", F.round(F.avg("text_word_count"), 2)),
        _headline(fact, "median_words", F.median("text_word_count")),
        _headline(history, "first_review_share", F.round(F.avg(F.when(F.col("user_prior_review_count") == 0, 1.0).otherwise(0.0)), 4)),
        _headline(splits, "t1", F.first("t1")),
        _headline(splits, "t2", F.first("t2")),
        _headline(overlap, "overlap_findings_warn", F.count_if(F.col("status") == "WARN")),
        _top(avail, "weakest_feature", F.concat_ws("/", "feature_name", "split"), [F.asc("availability_fraction"), "feature_name", "split"]),
    ])


def ranking_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-vote count, best age bucket, qualifying groups, chosen labels, strongest correlates, feasibility."""
    snap = ranking.snapshot_of(Tables(spark, data_dir))
    groups = U.ranking_groups(snap)
    buckets = U.recommended_buckets(groups, ranking.LABEL_MIN_GROUPS)
    labels = U.usefulness_labels(snap, groups)
    schemes = U.label_scheme_summary(labels)
    effects = U.numeric_correlates(snap, buckets).select("age_bucket", "feature_name", "metric_value").unionByName(
        U.binary_effects(snap, buckets).select("age_bucket", "feature_name", "metric_value")
    )
    feasible = U.pairwise_stats(U.group_pair_counts(labels), ranking.MIN_GROUPS).where(
        (F.col("group_type") == "ALL") & (F.col("age_bucket") == "ALL")
    )
    return _union([
        _headline(snap, "zero_vote_reviews", F.count_if(F.col("useful") == 0)),
        _top(buckets, "best_age_bucket", F.col("age_bucket"), [F.desc("total_qualifying_groups"), "age_bucket"]),
        _headline(buckets, "qualifying_groups", F.sum("total_qualifying_groups")),
        _top(schemes, "primary_label", F.col("scheme"), ["rank"]),
        _top(schemes.where(F.col("rank") == 2), "secondary_label", F.col("scheme"), ["rank"]),
        _top(effects.where(F.col("metric_value").isNotNull()), "strongest_correlate",
             F.concat_ws("/", "age_bucket", "feature_name"), [F.desc(F.abs("metric_value")), "age_bucket", "feature_name"]),
        _headline(feasible, "pairwise_feasibility_signoff", F.bool_or("feasibility_signoff")),
    ])


def drift_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyzable cities, month span, top keyword, significant drifts, top closure city and best-covered city."""
    t = Tables(spark, data_dir)
    cities = coverage_of(t)
    monthly = monthly_sentiment_of(t)
    trends = trends_of(t)
    drift = drift_of(t)
    events = C.city_events(lifecycle_of(t), drift)
    kw = trends.groupBy("keyword").agg(F.sum("frequency").alias("_f"))
    return _union([
        _headline(cities, "analyzable_cities", F.count_if("is_analyzable")),
        _headline(monthly, "first_month", F.min("year_month")),
        _headline(monthly, "last_month", F.max("year_month")),
        _top(kw, "top_keyword", F.col("keyword"), [F.desc("_f"), "keyword"]),
        _headline(drift, "significant_drifts", F.count_if("is_significant")),
        _top(events, "top_closure_city", F.concat_ws(", ", "city", "state"), [F.desc("closure_candidate_count"), "city", "state"]),
        _top(cities, "best_covered_city", F.concat_ws(", ", "city", "state"), [F.desc("review_count"), "city", "state"]),
    ])


def cold_start_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sizes summed over both as-of dates and the best-covered feature of each subtrack."""
    cs = ColdStart(Tables(spark, data_dir))
    sizes = D.cohort_sizes(cs.business_cohorts, cs.user_cohorts).groupBy("subtrack", "cohort_label").agg(
        F.sum("entity_count").alias("_n")
    ).select(F.concat_ws(":", F.lit("cohort_size"), "subtrack", "cohort_label").alias("headline"), F.col("_n").cast("string").alias("value"))
    cov = D.cohort_feature_coverage(cs.early_signals, "D1", D.BUSINESS_FEATURES).unionByName(
        D.cohort_feature_coverage(cs.warmup, "D2", D.USER_FEATURES)
    )
    per_feature = cov.groupBy("subtrack", "feature_name").agg((F.sum("non_null_count") / F.sum("row_count")).alias("_rate"))
    w = Window.partitionBy("subtrack").orderBy(F.desc("_rate"), "feature_name")
    best = per_feature.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        F.concat_ws(":", F.lit("best_covered_feature"), "subtrack").alias("headline"), F.col("feature_name").alias("value")
    )
    return sizes.unionByName(best)


def disparity_hypotheses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six disparity hypotheses with whether the audit tables support them and the evidence figure.

    H1-H4 hold when city coverage, category stars, price-tier stars and city usefulness have a non-zero range;
    H5 when any Gini exceeds 0.1; H6 when any proxy is flagged. Adds the Simpson count and the largest gap.
    """
    a = Audit(Tables(spark, data_dir))

    def spread(df: DataFrame, dim: str, col: str, name: str) -> DataFrame:
        rng = F.max(col) - F.min(col)
        return df.where(F.col("subgroup_type") == dim).agg(rng.cast("double").alias("evidence")).select(
            F.lit(name).alias("hypothesis"), F.coalesce(F.col("evidence") > 0, F.lit(False)).alias("supported"), "evidence"
        )

    simpson = E.simpson_flags(a.fact, a.groups, a.ks)
    parts = [
        spread(a.coverage, "city", "review_count", "H1_city_coverage_differs"),
        spread(a.stars, "primary_category", "mean_stars", "H2_category_stars_differ"),
        spread(a.stars, "price_tier", "mean_stars", "H3_price_tier_stars_differ"),
        spread(a.useful, "city", "mean_useful", "H4_city_usefulness_differs"),
        a.imbalance.agg(F.max("gini_coefficient").alias("evidence")).select(
            F.lit("H5_concentration_gini_above_0_1").alias("hypothesis"), F.coalesce(F.col("evidence") > 0.1, F.lit(False)).alias("supported"), "evidence"),
        a.proxies.agg(F.count_if("is_proxy_risk").cast("double").alias("evidence")).select(
            F.lit("H6_proxy_features_present").alias("hypothesis"), (F.col("evidence") > 0).alias("supported"), "evidence"),
        simpson.agg(F.count_if("simpson_flag").cast("double").alias("evidence")).select(
            F.lit("simpson_reversals").alias("hypothesis"), (F.col("evidence") > 0).alias("supported"), "evidence"),
        a.fairness.where(F.col("metric_name") != "coverage_parity_ratio").agg(F.max("gap").alias("evidence")).select(
            F.lit("largest_parity_gap").alias("hypothesis"), F.coalesce(F.col("evidence") > 0.1, F.lit(False)).alias("supported"), "evidence"),
    ]
    return _union(parts)
