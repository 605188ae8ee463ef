"""Disparity audit: subgroups of businesses, coverage, star and usefulness gaps, KS tests, Simpson reversals,
concentration, proxy features and fairness metrics.

The four audit dimensions are unpivoted once into (subgroup_type, subgroup_value) rows per business, so one
aggregate covers them all. Review-level statistics are first reduced to value counts per business (stars
and votes take few distinct values), then joined to the business-level subgroups: the join and the
aggregates run on business rows, and a business holding a tenth of all reviews is still one row per value.
Groups under the minimum size are suppressed before anything is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import first_category
from ratewise.functions.stats import corr_p, ks_p
from ratewise.operators.curate import FACT_CTE, business_attributes

DIMENSIONS = ["city", "primary_category", "price_tier", "review_volume_tier"]
PRICE_TIERS = {1: "low", 2: "medium", 3: "high", 4: "premium"}
MIN_N = 10
PROXY_FEATURES = ["review_count_asof", "avg_stars_asof", "text_length_mean_asof", "useful_mean_asof"]
KEY = ["subgroup_type", "subgroup_value"]


def subgroups(business: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per business with its city, state, primary category, price tier and review volume tier."""
    counts = fact.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n"))
    price = business_attributes(business).select("business_id", "price_range")
    tier = F.col("price_range")
    price_tier = F.when(tier == 1, PRICE_TIERS[1]).when(tier == 2, PRICE_TIERS[2]).when(tier == 3, PRICE_TIERS[3]).when(
        tier == 4, PRICE_TIERS[4]
    ).otherwise("missing")
    n = F.coalesce(F.col("_n"), F.lit(0))
    volume = F.when(n < 10, "<10").when(n < 50, "10-50").otherwise("50+")
    out = business.select("business_id", "city", "state", first_category("categories", blank="unknown").alias("primary_category"))
    out = out.join(price, "business_id", "left").join(counts, "business_id", "left")
    return out.select("business_id", "city", "state", "primary_category", price_tier.alias("price_tier"), volume.alias("review_volume_tier"))


def subgroups_long(groups: DataFrame, dims: list[str] = DIMENSIONS) -> DataFrame:
    """One (business, dimension, value) row per audit dimension."""
    stack = F.explode(F.array(*[F.struct(F.lit(d).alias("subgroup_type"), F.col(d).cast("string").alias("subgroup_value")) for d in dims]))
    return groups.select("business_id", stack.alias("_g")).select("business_id", "_g.subgroup_type", "_g.subgroup_value")


def suppress(df: DataFrame, count_col: str, k: int = MIN_N) -> DataFrame:
    """Rows whose ``count_col`` is at least k; k <= 0 keeps everything."""
    if count_col not in df.columns:
        raise ValueError(f"no column {count_col!r} to suppress on")
    return df if k <= 0 else df.where(F.col(count_col) >= k)


def subgroup_sizes(groups: DataFrame, min_n: int = MIN_N) -> DataFrame:
    """Businesses per subgroup value, suppressed under ``min_n``."""
    return suppress(subgroups_long(groups).groupBy(*KEY).agg(F.count(F.lit(1)).alias("business_count")), "business_count", min_n)


def subgroup_diagnostics(groups: DataFrame, min_coverage: float = 0.25) -> DataFrame:
    """Price-tier coverage and populated dimensions; WARN under three."""
    def populated(d: str) -> Column:
        return F.when(F.count_if(F.col(d).isNotNull() & ~F.col(d).isin("missing", "unknown")) > 0, 1).otherwise(0)

    out = groups.agg(
        F.count(F.lit(1)).alias("total_businesses"),
        F.count_if(F.col("price_tier") != "missing").alias("businesses_with_price_tier"),
        sum([populated(d) for d in DIMENSIONS]).cast("int").alias("populated_dimensions"),
    )
    share = F.try_divide(F.col("businesses_with_price_tier").cast("double"), F.col("total_businesses").cast("double"))
    return out.select(
        "total_businesses", "businesses_with_price_tier",
        F.when(F.col("total_businesses") > 0, 1 - share).otherwise(1.0).alias("null_rate"),
        F.coalesce(share >= min_coverage, F.lit(False)).alias("meets_min_coverage"),
        "populated_dimensions", F.when(F.col("populated_dimensions") < 3, "WARN").otherwise("PASS").alias("status"),
    )


def _business_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("review_stars").alias("_s"), F.sum("useful").alias("_u"), F.count("useful").alias("_un")
    )


def subgroup_coverage(fact: DataFrame, groups: DataFrame, min_n: int = MIN_N) -> DataFrame:
    """Reviewed businesses, reviews, distinct users, mean stars and votes per subgroup, suppressed on businesses."""
    long = subgroups_long(groups)
    totals = _business_totals(fact).join(long, "business_id").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("business_count"), F.sum("_n").alias("review_count"),
        (F.sum("_s") / F.sum("_n")).alias("mean_stars"), F.try_divide(F.sum("_u").cast("double"), F.sum("_un").cast("double")).alias("mean_useful"),
    )
    pairs = fact.select("business_id", "user_id").distinct()
    users = pairs.join(long, "business_id").groupBy(*KEY).agg(F.count_distinct("user_id").alias("user_count"))
    out = totals.alias("t").join(
        users.alias("u"), F.col("t.subgroup_type").eqNullSafe(F.col("u.subgroup_type")) & F.col("t.subgroup_value").eqNullSafe(F.col("u.subgroup_value")), "left"
    ).select("t.subgroup_type", "t.subgroup_value", "t.business_count", "t.review_count", "u.user_count", "t.mean_stars", "t.mean_useful")
    return suppress(out, "business_count", min_n)


def coverage_retention(coverage: DataFrame, fact: DataFrame, groups: DataFrame) -> DataFrame:
    """Share of reviews of subgrouped businesses kept after suppression, per dimension."""
    kept = coverage.groupBy("subgroup_type").agg(F.sum("review_count").alias("retained_reviews"))
    total = fact.join(groups.select("business_id"), "business_id", "left_semi").agg(F.count(F.lit(1)).alias("total_reviews"))
    dims = fact.sparkSession.createDataFrame([(d,) for d in DIMENSIONS], "subgroup_type string")
    # The dimension list has four rows and the total is one row.
    out = dims.crossJoin(total).join(kept, "subgroup_type", "left")
    retained = F.coalesce(F.col("retained_reviews"), F.lit(0)).cast("long")
    return out.select("subgroup_type", retained.alias("retained_reviews"), "total_reviews",
                      F.try_divide(retained.cast("double"), F.col("total_reviews").cast("double")).alias("retention_fraction"))


def _value_counts(fact: DataFrame, groups: DataFrame, value: str) -> DataFrame:
    """(subgroup, value, count) from per-business value counts; NULL values are kept as their own value."""
    per_biz = fact.groupBy("business_id", value).agg(F.count(F.lit(1)).alias("_c"))
    return per_biz.join(subgroups_long(groups), "business_id").groupBy(*KEY, value).agg(F.sum("_c").alias("_c"))


def star_disparity(fact: DataFrame, groups: DataFrame, min_n: int = MIN_N) -> DataFrame:
    """Star count, mean, exact median, deviation and 5- and 1-star shares per subgroup, from star counts per business."""
    vc = _value_counts(fact, groups, "review_stars")
    s = F.col("review_stars")
    n = F.sum("_c")
    out = vc.groupBy(*KEY).agg(
        n.alias("review_count"),
        (F.sum(s * F.col("_c")) / n).alias("mean_stars"),
        F.percentile(s, F.lit(0.5), F.col("_c")).alias("median_stars"),
        F.sum(s * s * F.col("_c")).alias("_ss"), F.sum(s * F.col("_c")).alias("_s"),
        (F.sum(F.when(s == 5, F.col("_c")).otherwise(0)) / n).alias("pct_5star"),
        (F.sum(F.when(s == 1, F.col("_c")).otherwise(0)) / n).alias("pct_1star"),
    )
    cnt = F.col("review_count")
    var = (F.col("_ss") - F.col("_s") * F.col("_s") / cnt) / (cnt - 1)
    std = F.when(cnt < 2, F.lit(0.0)).otherwise(F.sqrt(F.greatest(var, F.lit(0.0))))
    out = out.select(*KEY, "review_count", "mean_stars", "median_stars", std.alias("std_stars"), "pct_5star", "pct_1star")
    return suppress(out, "review_count", min_n)


def subgroup_star_share(fact: DataFrame, groups: DataFrame, min_n: int = MIN_N) -> DataFrame:
    """Reviews and percentage per whole star value 1 to 5 of each subgroup, zeros filled.

    The percentage is of all reviews of the subgroup, so reviews with another or no star value leave a gap to 100.
    """
    stars = range(1, 6)
    n = F.col("_c")
    counts = _value_counts(fact, groups, "review_stars").groupBy(*KEY).agg(
        F.sum(n).alias("_all"), *[F.sum(F.when(F.col("review_stars") == s, n).otherwise(0)).alias(f"_{s}") for s in stars])
    each = F.inline(F.array(*[F.struct(F.lit(float(s)).alias("review_stars"), F.col(f"_{s}").alias("review_count")) for s in stars]))
    out = suppress(counts, "_all", min_n).select(*KEY, "_all", each)
    return out.select(*KEY, "review_stars", "review_count", (100 * F.col("review_count") / F.col("_all")).alias("pct"))


def usefulness_disparity(fact: DataFrame, groups: DataFrame, min_n: int = MIN_N) -> DataFrame:
    """Vote count, mean, exact median and zero share per subgroup, flagging visibility deserts."""
    vc = _value_counts(fact, groups, "useful")
    u = F.col("useful")
    has = u.isNotNull()
    out = vc.groupBy(*KEY).agg(
        F.sum(F.when(has, F.col("_c")).otherwise(0)).alias("review_count"),
        F.sum(F.when(has, u * F.col("_c"))).alias("_su"),
        F.percentile(u.cast("double"), F.lit(0.5), F.col("_c")).alias("median_useful"),
        (F.sum(F.when(u == 0, F.col("_c")).otherwise(0)) / F.sum("_c")).alias("pct_zero_useful"),
    )
    overall = fact.agg(F.avg(F.when(F.col("useful") == 0, 1.0).otherwise(0.0)).alias("_overall_zero"))
    # One-row overall share.
    out = out.crossJoin(F.broadcast(overall))
    out = out.select(
        *KEY, "review_count", F.try_divide(F.col("_su").cast("double"), F.col("review_count").cast("double")).alias("mean_useful"),
        "median_useful", "pct_zero_useful", (F.col("pct_zero_useful") > 2 * F.col("_overall_zero")).alias("is_visibility_desert"),
    )
    return suppress(out, "review_count", min_n)


def pairwise_ks(fact: DataFrame, groups: DataFrame, min_n: int = MIN_N, top: int = 20, alpha: float = 0.05) -> DataFrame:
    """Two-sample KS tests of star distributions between the ``top`` largest eligible groups of each dimension.

    CDFs are taken on the dense grid of star values seen in the dimension, so a pair's statistic is one
    aggregate over a handful of rows; the p-value is exact for small samples.
    """
    vc = _value_counts(fact.where(F.col("review_stars").isNotNull()), groups, "review_stars")
    sizes = vc.groupBy(*KEY).agg(F.sum("_c").alias("_n")).where(F.col("_n") >= min_n)
    w = Window.partitionBy("subgroup_type").orderBy(F.desc("_n"), F.asc_nulls_last("subgroup_value"))
    chosen = sizes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top).drop("_r")
    grid = chosen.join(vc.select("subgroup_type", "review_stars").distinct(), "subgroup_type")
    dense = grid.join(vc, [*KEY, "review_stars"], "left").fillna(0, ["_c"])
    upto = Window.partitionBy(*KEY).orderBy("review_stars").rowsBetween(Window.unboundedPreceding, 0)
    cdf = dense.select(*KEY, "review_stars", "_n", (F.sum("_c").over(upto) / F.col("_n")).alias("_f"))
    a, b = cdf.alias("a"), cdf.alias("b")
    pairs = a.join(
        b, (F.col("a.subgroup_type") == F.col("b.subgroup_type")) & (F.col("a.review_stars") == F.col("b.review_stars"))
        & (F.col("a.subgroup_value") < F.col("b.subgroup_value"))
    )
    stat = pairs.groupBy(
        F.col("a.subgroup_type").alias("subgroup_type"), F.col("a.subgroup_value").alias("group_a"),
        F.col("b.subgroup_value").alias("group_b"),
    ).agg(
        F.first("a._n").alias("n_a"), F.first("b._n").alias("n_b"), F.max(F.abs(F.col("a._f") - F.col("b._f"))).alias("ks_statistic")
    )
    p = ks_p(F.col("n_a"), F.col("n_b"), F.col("ks_statistic"))
    # Exact p-values cost up to a few hundred milliseconds per pair: spread the pair rows over many tasks
    # (an explicit count, which adaptive execution keeps) rather than the one partition their size suggests.
    spread = 4 * fact.sparkSession.sparkContext.defaultParallelism
    out = stat.repartition(spread, "subgroup_type", "group_a", "group_b").withColumn("p_value", p)
    return out.select("subgroup_type", "group_a", "group_b", F.col("n_a").cast("long"), F.col("n_b").cast("long"), "ks_statistic",
                      "p_value", F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("is_significant"))


def simpson_flags(fact: DataFrame, groups: DataFrame, ks: DataFrame) -> DataFrame:
    """City pairs whose overall star gap reverses sign inside some shared primary category.

    Mean differences are compared through exact cross products of sums and counts, so rounding never
    decides a sign.
    """
    per = fact.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("review_stars").alias("_s"))
    per = per.join(groups.select("business_id", "city", "primary_category"), "business_id")
    strata = per.where(F.col("primary_category").isNotNull()).groupBy("city", "primary_category").agg(
        F.sum("_n").alias("_n"), F.sum("_s").alias("_s")
    )
    overall = per.groupBy("city").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
    pairs = ks.where(F.col("subgroup_type") == "city").select("group_a", "group_b")
    oa = overall.select(F.col("city").alias("group_a"), F.col("_n").alias("_na"), F.col("_s").alias("_sa"))
    ob = overall.select(F.col("city").alias("group_b"), F.col("_n").alias("_nb"), F.col("_s").alias("_sb"))
    base = pairs.join(oa, "group_a").join(ob, "group_b")
    sign_overall = F.signum(F.col("_sa") * F.col("_nb") - F.col("_sb") * F.col("_na"))
    base = base.select("group_a", "group_b", (F.col("_sa") / F.col("_na") - F.col("_sb") / F.col("_nb")).alias("overall_diff"),
                       sign_overall.alias("_so"))
    sa = strata.select(F.col("city").alias("group_a"), "primary_category", F.col("_n").alias("_na"), F.col("_s").alias("_sa"))
    sb = strata.select(F.col("city").alias("group_b"), "primary_category", F.col("_n").alias("_nb"), F.col("_s").alias("_sb"))
    shared = pairs.join(sa, "group_a").join(sb, ["group_b", "primary_category"])
    shared = shared.select("group_a", "group_b", F.signum(F.col("_sa") * F.col("_nb") - F.col("_sb") * F.col("_na")).alias("_ss"))
    out = base.join(shared, ["group_a", "group_b"], "left").groupBy("group_a", "group_b", "overall_diff").agg(
        F.count("_ss").alias("shared_strata"),
        F.coalesce(F.bool_or((F.col("_ss") != 0) & (F.col("_ss") != F.col("_so"))), F.lit(False)).alias("simpson_flag"),
    )
    return out


def imbalance(coverage: DataFrame, top_pct: float = 10, bottom_pct: float = 10) -> DataFrame:
    """Gini coefficient and top/bottom shares of review and business counts across each dimension's subgroups."""
    stack = F.explode(F.array(
        F.struct(F.lit("review_count").alias("measure"), F.col("review_count").cast("double").alias("x")),
        F.struct(F.lit("business_count").alias("measure"), F.col("business_count").cast("double").alias("x")),
    ))
    long = coverage.select("subgroup_type", "subgroup_value", stack.alias("_m")).select("subgroup_type", "subgroup_value", "_m.measure", "_m.x")
    key = ["subgroup_type", "measure"]
    asc = Window.partitionBy(*key).orderBy("x", "subgroup_value")
    desc = Window.partitionBy(*key).orderBy(F.desc("x"), "subgroup_value")
    n = F.count(F.lit(1)).over(Window.partitionBy(*key))
    ranked = long.select(*key, "x", F.row_number().over(asc).alias("_i"), F.row_number().over(desc).alias("_j"), n.alias("_n"))
    k_top = F.greatest(F.lit(1), F.ceil(F.col("_n") * top_pct / 100.0))
    k_bot = F.greatest(F.lit(1), F.ceil(F.col("_n") * bottom_pct / 100.0))
    agg = ranked.groupBy(*key).agg(
        F.first("_n").alias("subgroup_count"), F.sum("x").alias("_tot"), F.sum(F.col("_i") * F.col("x")).alias("_ix"),
        F.sum(F.when(F.col("_j") <= k_top, F.col("x")).otherwise(0.0)).alias("_top"),
        F.sum(F.when(F.col("_i") <= k_bot, F.col("x")).otherwise(0.0)).alias("_bot"),
    )
    pos = F.col("_tot") > 0
    n_ = F.col("subgroup_count").cast("double")
    gini = 2 * F.col("_ix") / (n_ * F.col("_tot")) - (n_ + 1) / n_
    return agg.select(
        *key, F.when(pos, F.least(F.lit(1.0), F.greatest(F.lit(0.0), gini))).otherwise(0.0).alias("gini_coefficient"),
        F.when(pos, F.col("_top") / F.col("_tot")).otherwise(0.0).alias("top_10_pct_share"),
        F.when(pos, F.col("_bot") / F.col("_tot")).otherwise(0.0).alias("bottom_10_pct_share"),
        F.col("subgroup_count").cast("long").alias("subgroup_count"),
    )


def lorenz_curve(coverage: DataFrame) -> DataFrame:
    """Points (k/n, share of reviews in the k smallest subgroups) for k = 0..n per dimension."""
    w = Window.partitionBy("subgroup_type").orderBy("review_count", "subgroup_value")
    ranked = coverage.select("subgroup_type", "review_count", F.row_number().over(w).alias("point"),
                             F.sum("review_count").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                             F.count(F.lit(1)).over(Window.partitionBy("subgroup_type")).alias("_n"),
                             F.sum("review_count").over(Window.partitionBy("subgroup_type")).alias("_tot"))
    origin = ranked.groupBy("subgroup_type").agg(F.first("_n").alias("_n"), F.first("_tot").alias("_tot")).select(
        "subgroup_type", F.lit(0).alias("point"), F.lit(0).cast("long").alias("_cum"), "_n", "_tot"
    )
    pts = ranked.select("subgroup_type", "point", "_cum", "_n", "_tot").unionByName(origin)
    return pts.select(
        "subgroup_type", F.col("point").cast("int").alias("point"), (F.col("point") / F.col("_n")).alias("subgroup_share"),
        F.when(F.col("_tot") > 0, F.col("_cum") / F.col("_tot")).alias("cumulative_review_share"),
    )


def proxy_features(fact: DataFrame) -> DataFrame:
    """Activity features per reviewed business over all its curated reviews."""
    return fact.groupBy("business_id").agg(
        F.count(F.lit(1)).cast("double").alias("review_count_asof"), F.avg("review_stars").alias("avg_stars_asof"),
        F.avg("text_word_count").alias("text_length_mean_asof"), F.avg("useful").alias("useful_mean_asof"),
    )


def proxy_correlations(features: DataFrame, groups: DataFrame, r_limit: float = 0.3, min_n: int = MIN_N) -> DataFrame:
    """Point-biserial correlation of each feature with each subgroup indicator, in closed form.

    From per-(feature, indicator) sums and the feature's global sums: r = sxy / sqrt(sxx * syy) with
    sxy = S1 - n1*S/n, sxx = Q - S^2/n, syy = n1 - n1^2/n; no indicator columns are ever built.
    """
    merged = features.join(groups, "business_id")
    long = merged.select("business_id", *PROXY_FEATURES, F.explode(F.array(*[
        F.struct(F.lit(d).alias("subgroup_type"), F.col(d).cast("string").alias("subgroup_value")) for d in [*DIMENSIONS, "state"]
    ])).alias("_g")).select("business_id", *PROXY_FEATURES, "_g.subgroup_type", "_g.subgroup_value")
    sizes = long.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= min_n)
    vals = F.explode(F.array(*[F.struct(F.lit(f).alias("feature_name"), F.col(f).cast("double").alias("v")) for f in PROXY_FEATURES]))
    fl = long.select(*KEY, vals.alias("_f")).select(*KEY, "_f.feature_name", "_f.v").where(F.col("v").isNotNull())
    glob = merged.select(vals.alias("_f")).select("_f.feature_name", "_f.v").where(F.col("v").isNotNull()).groupBy("feature_name").agg(
        F.count(F.lit(1)).cast("double").alias("_n"), F.sum("v").alias("_S"), F.sum(F.col("v") * F.col("v")).alias("_Q"),
        (F.min("v") < F.max("v")).alias("_varies"),
    )
    grp = fl.join(sizes, KEY, "left_semi").groupBy(*KEY, "feature_name").agg(
        F.count(F.lit(1)).cast("double").alias("_n1"), F.sum("v").alias("_S1")
    )
    out = grp.join(glob, "feature_name")
    sxy = F.col("_S1") - F.col("_n1") * F.col("_S") / F.col("_n")
    sxx = F.col("_Q") - F.col("_S") * F.col("_S") / F.col("_n")
    syy = F.col("_n1") - F.col("_n1") * F.col("_n1") / F.col("_n")
    ok = F.col("_varies") & (sxx > 0) & (syy > 0)
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy)))
    out = out.where(ok).select(
        "feature_name", F.concat_ws("_", "subgroup_type", "subgroup_value").alias("indicator_name"), "subgroup_type",
        F.col("_n").cast("long").alias("n"), r.alias("correlation"),
    )
    out = out.withColumn("p_value", corr_p(F.col("correlation"), F.col("n")))
    return out.where(F.col("p_value").isNotNull()).withColumn(
        "is_proxy_risk", (F.abs("correlation") > r_limit) & (F.col("p_value") < 0.05)
    )


def _extremes(df: DataFrame, value: str, metric: str) -> DataFrame:
    w_hi = Window.partitionBy("subgroup_type").orderBy(F.desc(value), F.asc_nulls_last("subgroup_value"))
    w_lo = Window.partitionBy("subgroup_type").orderBy(F.asc(value), F.asc_nulls_last("subgroup_value"))
    r = df.where(F.col(value).isNotNull()).select("subgroup_type", "subgroup_value", F.col(value).cast("double").alias("_v"),
                                                   F.row_number().over(w_hi).alias("_hi"), F.row_number().over(w_lo).alias("_lo"))
    a = r.where(F.col("_hi") == 1).select("subgroup_type", F.col("subgroup_value").alias("group_a"), F.col("_v").alias("value_a"))
    b = r.where(F.col("_lo") == 1).select("subgroup_type", F.col("subgroup_value").alias("group_b"), F.col("_v").alias("value_b"))
    return a.join(b, "subgroup_type").withColumn("metric_name", F.lit(metric))


def fairness_metrics(stars: DataFrame, useful: DataFrame, coverage: DataFrame, ks: DataFrame,
                     gap_limit: float = 0.1, ratio_limit: float = 0.5) -> DataFrame:
    """Per dimension: star and vote parity gaps, coverage parity ratio and the largest KS gap."""
    cols = ["subgroup_type", "metric_name", "group_a", "group_b", "value_a", "value_b", "gap", "ratio", "exceeds_threshold"]
    gap = F.col("value_a") - F.col("value_b")
    s = _extremes(stars, "mean_stars", "demographic_parity_gap_stars").select(
        "*", gap.alias("gap"), F.lit(None).cast("double").alias("ratio"), (gap > gap_limit).alias("exceeds_threshold"))
    u = _extremes(useful, "mean_useful", "demographic_parity_gap_useful").select(
        "*", gap.alias("gap"), F.lit(None).cast("double").alias("ratio"), (gap > gap_limit).alias("exceeds_threshold"))
    ratio = F.when(F.col("value_a") != 0, F.col("value_b") / F.col("value_a")).otherwise(0.0)
    c = _extremes(coverage, "review_count", "coverage_parity_ratio").select(
        "*", gap.alias("gap"), ratio.alias("ratio"), (ratio < ratio_limit).alias("exceeds_threshold"))
    w = Window.partitionBy("subgroup_type").orderBy(F.desc("ks_statistic"), "group_a", "group_b")
    k = ks.select("subgroup_type", "group_a", "group_b", "ks_statistic", F.row_number().over(w).alias("_r")).where(F.col("_r") == 1).select(
        "subgroup_type", F.lit("calibration_gap").alias("metric_name"), "group_a", "group_b",
        F.lit(None).cast("double").alias("value_a"), F.lit(None).cast("double").alias("value_b"),
        F.col("ks_statistic").alias("gap"), F.lit(None).cast("double").alias("ratio"), F.lit(False).alias("exceeds_threshold"),
    )
    return s.select(*cols).unionByName(u.select(*cols)).unionByName(c.select(*cols)).unionByName(k.select(*cols))


def mitigation_priority(fairness: DataFrame, proxies: DataFrame, imbal: DataFrame, gap_limit: float = 0.1,
                        ratio_limit: float = 0.5) -> DataFrame:
    """Flagged fairness gaps, proxy risks and the most concentrated dimension, ranked by priority score."""
    score = F.when(F.col("metric_name") == "coverage_parity_ratio", F.greatest(F.lit(0.0), ratio_limit - F.coalesce("ratio", F.lit(1.0)))).otherwise(
        F.greatest(F.lit(0.0), F.coalesce("gap", F.lit(0.0)) - gap_limit)
    )
    fair = fairness.where("exceeds_threshold").select(F.lit("fairness").alias("item_kind"), F.col("metric_name").alias("subject"),
                                                     "subgroup_type", score.alias("priority_score"))
    prox = proxies.where("is_proxy_risk").select(F.lit("proxy").alias("item_kind"), F.concat_ws("|", "feature_name", "indicator_name").alias("subject"),
                                                 "subgroup_type", F.abs("correlation").alias("priority_score"))
    w = Window.orderBy(F.desc("gini_coefficient"), "subgroup_type")
    worst = imbal.where(F.col("measure") == "review_count").withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        F.lit("imbalance").alias("item_kind"), F.lit("review_count_gini").alias("subject"), "subgroup_type",
        F.col("gini_coefficient").alias("priority_score"),
    )
    out = fair.unionByName(prox).unionByName(worst)
    # Flagged items are a handful of rows per dimension.
    rank = F.row_number().over(Window.orderBy(F.desc("priority_score"), "item_kind", "subject", "subgroup_type")).cast("int")
    return out.withColumn("priority_rank", rank)


# Dimensions whose model errors are corrected, each on its own.
MITIGATED = ["city", "primary_category", "price_tier", "review_volume_tier"]


def error_corrections(errors: DataFrame, min_n: int = MIN_N) -> DataFrame:
    """The mean error (predicted - actual stars) of each subgroup over validation rows; none for subgroups with fewer than ``min_n``.

    ``errors`` has one row per review and subgroup: split, review_stars, predicted_stars, subgroup_type and subgroup_value.
    """
    held = errors.where("split = 'validation'")
    out = held.groupBy(*KEY).agg(F.count(F.lit(1)).alias("review_count"), F.avg(F.col("predicted_stars") - F.col("review_stars")).alias("correction"))
    return out.where(F.col("review_count") >= min_n)


def corrected_errors(errors: DataFrame, corrections: DataFrame, min_n: int = MIN_N) -> DataFrame:
    """Reviews, mean stars and errors of each subgroup over test rows, before and after the correction of its predictions."""
    # Means over few subgroups; adaptive execution sends them to all tasks if they are small.
    rows = errors.where("split = 'test'").join(corrections.select(*KEY, "correction"), KEY, "left")
    before = F.col("predicted_stars") - F.col("review_stars")
    fixed = F.col("predicted_stars") - F.coalesce("correction", F.lit(0.0))
    after = F.least(F.lit(5.0), F.greatest(F.lit(1.0), fixed)) - F.col("review_stars")
    out = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("review_stars").alias("mean_stars"), F.avg(before).alias("mean_error"), F.avg(F.abs(before)).alias("mae"),
        F.avg(after).alias("corrected_mean_error"), F.avg(F.abs(after)).alias("corrected_mae"))
    return out.where(F.col("review_count") >= min_n)


def error_gaps(corrected: DataFrame) -> DataFrame:
    """Per dimension, the gap between the highest and the lowest mean error, before and after correction."""
    gap = lambda c: F.max(c) - F.min(c)
    return corrected.groupBy("subgroup_type").agg(gap("mean_error").alias("gap"), gap("corrected_mean_error").alias("corrected_gap"))


def small_group_audit(tables: dict[str, DataFrame], k: int = MIN_N) -> DataFrame:
    """WARN per table and count column holding values under k (NULL counts as 0), with up to three examples."""
    parts = []
    for name, df in tables.items():
        for c in ("business_count", "review_count", "user_count"):
            if c not in df.columns:
                continue
            low = F.coalesce(F.col(c), F.lit(0)) < k
            # The three smallest offending values, cut before they are gathered.
            first3 = df.where(low).select("subgroup_value").orderBy(F.asc_nulls_last("subgroup_value")).limit(3)
            ex = first3.agg(F.array_join(F.array_sort(F.collect_list("subgroup_value")), ", ").alias("examples"))
            counts = df.agg(F.count_if(low).alias("violation_count"))
            # Both sides are single rows.
            parts.append(counts.crossJoin(ex).select(
                F.lit(name).alias("table_name"), F.lit(c).alias("count_column"), "violation_count", "examples",
                F.when(F.col("violation_count") > 0, "WARN").otherwise("PASS").alias("status"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Audit subgroups as SQL common table expressions (DuckDB dialect) over the raw tables. Attribute text is
# parsed by trying it as is, with ' as ", with None/True/False as JSON literals, and with both.
SUBGROUPS_CTE = FACT_CTE + """, tries AS (
    SELECT business_id, city, state, categories, attributes AS a1, replace(attributes, '''', '"') AS a2,
           replace(replace(replace(attributes, 'None', 'null'), 'True', 'true'), 'False', 'false') AS a3,
           replace(replace(replace(replace(attributes, '''', '"'), 'None', 'null'), 'True', 'true'), 'False', 'false') AS a4
    FROM business
), parsed AS (
    SELECT business_id, city, state, categories,
           CASE WHEN json_valid(a1) AND json_type(a1::JSON) = 'OBJECT' THEN a1
                WHEN json_valid(a2) AND json_type(a2::JSON) = 'OBJECT' THEN a2
                WHEN json_valid(a3) AND json_type(a3::JSON) = 'OBJECT' THEN a3
                WHEN json_valid(a4) AND json_type(a4::JSON) = 'OBJECT' THEN a4 END AS attrs
    FROM tries
), priced AS (
    SELECT business_id, city, state, categories,
           TRY_CAST(trim(regexp_replace(json_extract_string(attrs, '$.RestaurantsPriceRange2'), '^"+|"+$', '', 'g')) AS INTEGER) AS price_range
    FROM parsed
), volume AS (SELECT business_id, count(*) AS n FROM fact GROUP BY business_id), subgroups AS (
    SELECT p.business_id, p.city, p.state,
           CASE WHEN p.categories IS NULL OR trim(split_part(p.categories, ',', 1)) = '' THEN 'unknown'
                ELSE trim(split_part(p.categories, ',', 1)) END AS primary_category,
           CASE p.price_range WHEN 1 THEN 'low' WHEN 2 THEN 'medium' WHEN 3 THEN 'high' WHEN 4 THEN 'premium' ELSE 'missing' END AS price_tier,
           CASE WHEN coalesce(v.n, 0) < 10 THEN '<10' WHEN coalesce(v.n, 0) < 50 THEN '10-50' ELSE '50+' END AS review_volume_tier
    FROM priced p LEFT JOIN volume v USING (business_id)
), long AS (
    SELECT business_id, 'city' AS subgroup_type, city AS subgroup_value FROM subgroups
    UNION ALL SELECT business_id, 'primary_category', primary_category FROM subgroups
    UNION ALL SELECT business_id, 'price_tier', price_tier FROM subgroups
    UNION ALL SELECT business_id, 'review_volume_tier', review_volume_tier FROM subgroups
)"""

SUBGROUPS_SQL = "WITH " + SUBGROUPS_CTE + " SELECT * FROM subgroups"

SUBGROUP_SIZES_SQL = "WITH " + SUBGROUPS_CTE + """
SELECT subgroup_type, subgroup_value, count(*) AS business_count FROM long GROUP BY ALL HAVING count(*) >= 10
"""

SUBGROUP_COVERAGE_SQL = "WITH " + SUBGROUPS_CTE + """
SELECT l.subgroup_type, l.subgroup_value, count(DISTINCT f.business_id) AS business_count, count(*) AS review_count,
       count(DISTINCT f.user_id) AS user_count, avg(f.review_stars) AS mean_stars, avg(f.useful) AS mean_useful
FROM fact f JOIN long l USING (business_id) GROUP BY ALL HAVING count(DISTINCT f.business_id) >= 10
"""

STAR_DISPARITY_SQL = "WITH " + SUBGROUPS_CTE + """
SELECT l.subgroup_type, l.subgroup_value, count(*) AS review_count, avg(f.review_stars) AS mean_stars,
       quantile_cont(f.review_stars, 0.5) AS median_stars, coalesce(stddev_samp(f.review_stars), 0.0) AS std_stars,
       avg(CASE WHEN f.review_stars = 5 THEN 1.0 ELSE 0.0 END) AS pct_5star, avg(CASE WHEN f.review_stars = 1 THEN 1.0 ELSE 0.0 END) AS pct_1star
FROM fact f JOIN long l USING (business_id) GROUP BY ALL HAVING count(*) >= 10
"""

# Share of each whole star value per subgroup.
SUBGROUP_STAR_SHARE_SQL = "WITH " + SUBGROUPS_CTE + """, sized AS (
    SELECT l.subgroup_type, l.subgroup_value, count(*) AS n FROM fact f JOIN long l USING (business_id) GROUP BY ALL HAVING count(*) >= 10
), stars AS (
    SELECT l.subgroup_type, l.subgroup_value, f.review_stars, count(*) AS c FROM fact f JOIN long l USING (business_id) GROUP BY ALL
)
SELECT g.subgroup_type, g.subgroup_value, s.star AS review_stars, coalesce(c, 0) AS review_count, 100.0 * coalesce(c, 0) / n AS pct
FROM sized g CROSS JOIN (SELECT unnest([1.0, 2.0, 3.0, 4.0, 5.0]) AS star) s
LEFT JOIN stars v ON v.subgroup_type = g.subgroup_type AND v.subgroup_value IS NOT DISTINCT FROM g.subgroup_value AND v.review_stars = s.star
"""

USEFULNESS_DISPARITY_SQL = "WITH " + SUBGROUPS_CTE + """, overall AS (SELECT avg(CASE WHEN useful = 0 THEN 1.0 ELSE 0.0 END) AS z FROM fact)
SELECT l.subgroup_type, l.subgroup_value, count(f.useful) AS review_count, avg(f.useful) AS mean_useful,
       quantile_cont(f.useful, 0.5) AS median_useful, avg(CASE WHEN f.useful = 0 THEN 1.0 ELSE 0.0 END) AS pct_zero_useful,
       avg(CASE WHEN f.useful = 0 THEN 1.0 ELSE 0.0 END) > 2 * (SELECT z FROM overall) AS is_visibility_desert
FROM fact f JOIN long l USING (business_id) GROUP BY ALL HAVING count(f.useful) >= 10
"""

COVERAGE_RETENTION_SQL = SUBGROUP_COVERAGE_SQL.replace("\nSELECT l.subgroup_type", "\n, kept AS (SELECT l.subgroup_type", 1) + """)
SELECT d.subgroup_type, coalesce(sum(k.review_count), 0) AS retained_reviews,
       (SELECT count(*) FROM fact WHERE business_id IN (SELECT business_id FROM subgroups)) AS total_reviews,
       coalesce(sum(k.review_count), 0) / (SELECT count(*) FROM fact WHERE business_id IN (SELECT business_id FROM subgroups)) AS retention_fraction
FROM (SELECT unnest(['city', 'primary_category', 'price_tier', 'review_volume_tier']) AS subgroup_type) d
LEFT JOIN kept k USING (subgroup_type) GROUP BY d.subgroup_type
"""

_COVERAGE_ROWS = SUBGROUP_COVERAGE_SQL.replace("\nSELECT l.subgroup_type", "\n, cov AS (SELECT l.subgroup_type", 1) + ")"

# Lorenz points of review volume across the kept subgroups of each dimension.
LORENZ_CURVE_SQL = _COVERAGE_ROWS + """, ranked AS (
    SELECT subgroup_type, review_count,
           row_number() OVER (PARTITION BY subgroup_type ORDER BY review_count, subgroup_value) AS point,
           sum(review_count) OVER (PARTITION BY subgroup_type ORDER BY review_count, subgroup_value ROWS UNBOUNDED PRECEDING) AS cum,
           count(*) OVER (PARTITION BY subgroup_type) AS n, sum(review_count) OVER (PARTITION BY subgroup_type) AS tot
    FROM cov
), pts AS (
    SELECT subgroup_type, point, cum, n, tot FROM ranked
    UNION ALL SELECT subgroup_type, 0, 0, any_value(n), any_value(tot) FROM ranked GROUP BY subgroup_type
)
SELECT subgroup_type, CAST(point AS INTEGER) AS point, point / n AS subgroup_share,
       CASE WHEN tot > 0 THEN cum / tot END AS cumulative_review_share
FROM pts
"""

# Gini coefficient and top and bottom 10% shares of review and business counts per dimension.
IMBALANCE_SQL = _COVERAGE_ROWS + """, measures AS (
    SELECT subgroup_type, subgroup_value, 'review_count' AS measure, CAST(review_count AS DOUBLE) AS x FROM cov
    UNION ALL SELECT subgroup_type, subgroup_value, 'business_count', CAST(business_count AS DOUBLE) FROM cov
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subgroup_type, measure ORDER BY x, subgroup_value) AS i,
           row_number() OVER (PARTITION BY subgroup_type, measure ORDER BY x DESC, subgroup_value) AS j,
           count(*) OVER (PARTITION BY subgroup_type, measure) AS n
    FROM measures
), agg AS (
    SELECT subgroup_type, measure, any_value(n) AS n, sum(x) AS tot, sum(i * x) AS ix,
           sum(CASE WHEN j <= greatest(1, ceil(n * 10 / 100.0)) THEN x ELSE 0 END) AS top,
           sum(CASE WHEN i <= greatest(1, ceil(n * 10 / 100.0)) THEN x ELSE 0 END) AS bot
    FROM ranked GROUP BY subgroup_type, measure
)
SELECT subgroup_type, measure,
       CASE WHEN tot > 0 THEN least(1.0, greatest(0.0, 2 * ix / (n * tot) - (n + 1) / n)) ELSE 0.0 END AS gini_coefficient,
       CASE WHEN tot > 0 THEN top / tot ELSE 0.0 END AS top_10_pct_share,
       CASE WHEN tot > 0 THEN bot / tot ELSE 0.0 END AS bottom_10_pct_share, n AS subgroup_count
FROM agg
"""

# KS statistics between the 20 largest eligible subgroups of each dimension (no p-values).
_KS_STEPS = """, star_counts AS (
    SELECT l.subgroup_type, l.subgroup_value, f.review_stars, count(*) AS c FROM fact f JOIN long l USING (business_id) GROUP BY ALL
), sizes AS (
    SELECT subgroup_type, subgroup_value, sum(c) AS n FROM star_counts GROUP BY ALL HAVING sum(c) >= 10
), chosen AS (
    SELECT * FROM sizes QUALIFY row_number() OVER (PARTITION BY subgroup_type ORDER BY n DESC, subgroup_value) <= 20
), grid AS (
    SELECT c.subgroup_type, c.subgroup_value, c.n, s.review_stars
    FROM chosen c JOIN (SELECT DISTINCT subgroup_type, review_stars FROM star_counts) s USING (subgroup_type)
), cdf AS (
    SELECT g.subgroup_type, g.subgroup_value, g.n, g.review_stars,
           sum(coalesce(sc.c, 0)) OVER (PARTITION BY g.subgroup_type, g.subgroup_value ORDER BY g.review_stars) / g.n AS f
    FROM grid g LEFT JOIN star_counts sc USING (subgroup_type, subgroup_value, review_stars)
), ks AS (
    SELECT a.subgroup_type, a.subgroup_value AS group_a, b.subgroup_value AS group_b, any_value(a.n) AS n_a, any_value(b.n) AS n_b,
           max(abs(a.f - b.f)) AS ks_statistic
    FROM cdf a JOIN cdf b ON a.subgroup_type = b.subgroup_type AND a.review_stars = b.review_stars AND a.subgroup_value < b.subgroup_value
    GROUP BY ALL
)"""

# City pairs whose overall star gap reverses inside a shared primary category.
SIMPSON_FLAGS_SQL = "WITH " + SUBGROUPS_CTE + _KS_STEPS + """, pairs AS (SELECT group_a, group_b FROM ks WHERE subgroup_type = 'city'),
overall AS (SELECT s.city, count(*) AS n, sum(f.review_stars) AS t FROM fact f JOIN subgroups s USING (business_id) GROUP BY ALL),
strata AS (
    SELECT s.city, s.primary_category, count(*) AS n, sum(f.review_stars) AS t
    FROM fact f JOIN subgroups s USING (business_id) WHERE s.primary_category IS NOT NULL GROUP BY ALL
), base AS (
    SELECT p.group_a, p.group_b, oa.t / oa.n - ob.t / ob.n AS overall_diff, sign(oa.t * ob.n - ob.t * oa.n) AS so
    FROM pairs p JOIN overall oa ON oa.city = p.group_a JOIN overall ob ON ob.city = p.group_b
), shared AS (
    SELECT p.group_a, p.group_b, sign(sa.t * sb.n - sb.t * sa.n) AS ss
    FROM pairs p JOIN strata sa ON sa.city = p.group_a JOIN strata sb ON sb.city = p.group_b AND sb.primary_category = sa.primary_category
)
SELECT b.group_a, b.group_b, b.overall_diff, count(s.ss) AS shared_strata,
       coalesce(bool_or(s.ss <> 0 AND s.ss <> b.so), false) AS simpson_flag
FROM base b LEFT JOIN shared s USING (group_a, group_b) GROUP BY b.group_a, b.group_b, b.overall_diff
"""

# Star, vote and coverage parity per dimension and the largest KS gap.
DISPARITY_AUDIT_TRACK_SQL = "WITH " + SUBGROUPS_CTE + _KS_STEPS + """, stars AS (
    SELECT l.subgroup_type, l.subgroup_value, avg(f.review_stars) AS v FROM fact f JOIN long l USING (business_id) GROUP BY ALL HAVING count(*) >= 10
), useful AS (
    SELECT l.subgroup_type, l.subgroup_value, avg(f.useful) AS v FROM fact f JOIN long l USING (business_id) GROUP BY ALL HAVING count(f.useful) >= 10
), cov AS (
    SELECT l.subgroup_type, l.subgroup_value, count(*) AS v FROM fact f JOIN long l USING (business_id) GROUP BY ALL
    HAVING count(DISTINCT f.business_id) >= 10
), hi_lo AS (
    SELECT 'demographic_parity_gap_stars' AS metric_name, subgroup_type, subgroup_value, v,
           row_number() OVER (PARTITION BY subgroup_type ORDER BY v DESC, subgroup_value) AS hi,
           row_number() OVER (PARTITION BY subgroup_type ORDER BY v ASC, subgroup_value) AS lo FROM stars
    UNION ALL
    SELECT 'demographic_parity_gap_useful', subgroup_type, subgroup_value, v,
           row_number() OVER (PARTITION BY subgroup_type ORDER BY v DESC, subgroup_value),
           row_number() OVER (PARTITION BY subgroup_type ORDER BY v ASC, subgroup_value) FROM useful
    UNION ALL
    SELECT 'coverage_parity_ratio', subgroup_type, subgroup_value, v,
           row_number() OVER (PARTITION BY subgroup_type ORDER BY v DESC, subgroup_value),
           row_number() OVER (PARTITION BY subgroup_type ORDER BY v ASC, subgroup_value) FROM cov
), pairs AS (
    SELECT a.metric_name, a.subgroup_type, a.subgroup_value AS group_a, b.subgroup_value AS group_b,
           CAST(a.v AS DOUBLE) AS value_a, CAST(b.v AS DOUBLE) AS value_b
    FROM hi_lo a JOIN hi_lo b ON a.metric_name = b.metric_name AND a.subgroup_type = b.subgroup_type AND a.hi = 1 AND b.lo = 1
)
SELECT subgroup_type, metric_name, group_a, group_b, value_a, value_b, value_a - value_b AS gap,
       CASE WHEN metric_name = 'coverage_parity_ratio' THEN CASE WHEN value_a <> 0 THEN value_b / value_a ELSE 0.0 END END AS ratio,
       CASE WHEN metric_name = 'coverage_parity_ratio' THEN (CASE WHEN value_a <> 0 THEN value_b / value_a ELSE 0.0 END) < 0.5
            ELSE value_a - value_b > 0.1 END AS exceeds_threshold
FROM pairs
UNION ALL
SELECT subgroup_type, 'calibration_gap', group_a, group_b, NULL, NULL, ks_statistic, NULL, false
FROM ks QUALIFY row_number() OVER (PARTITION BY subgroup_type ORDER BY ks_statistic DESC, group_a, group_b) = 1
"""

# Counts under ten left in the published disparity tables, with up to three example subgroups.
SMALL_GROUP_AUDIT_SQL = "WITH " + SUBGROUPS_CTE + """, sizes AS (
    SELECT subgroup_type, subgroup_value, count(*) AS business_count FROM long GROUP BY ALL HAVING count(*) >= 10
), cov AS (
    SELECT l.subgroup_type, l.subgroup_value, count(DISTINCT f.business_id) AS business_count, count(*) AS review_count,
           count(DISTINCT f.user_id) AS user_count
    FROM fact f JOIN long l USING (business_id) GROUP BY ALL HAVING count(DISTINCT f.business_id) >= 10
), stars AS (
    SELECT l.subgroup_type, l.subgroup_value, count(*) AS review_count FROM fact f JOIN long l USING (business_id) GROUP BY ALL HAVING count(*) >= 10
), useful AS (
    SELECT l.subgroup_type, l.subgroup_value, count(f.useful) AS review_count FROM fact f JOIN long l USING (business_id)
    GROUP BY ALL HAVING count(f.useful) >= 10
), cells AS (
    SELECT 'subgroup_sizes' AS table_name, 'business_count' AS count_column, subgroup_value, business_count AS v FROM sizes
    UNION ALL SELECT 'subgroup_coverage', 'business_count', subgroup_value, business_count FROM cov
    UNION ALL SELECT 'subgroup_coverage', 'review_count', subgroup_value, review_count FROM cov
    UNION ALL SELECT 'subgroup_coverage', 'user_count', subgroup_value, user_count FROM cov
    UNION ALL SELECT 'star_disparity', 'review_count', subgroup_value, review_count FROM stars
    UNION ALL SELECT 'usefulness_disparity', 'review_count', subgroup_value, review_count FROM useful
), tabs AS (
    SELECT * FROM (VALUES ('subgroup_sizes', 'business_count'), ('subgroup_coverage', 'business_count'), ('subgroup_coverage', 'review_count'),
        ('subgroup_coverage', 'user_count'), ('star_disparity', 'review_count'), ('usefulness_disparity', 'review_count')) t(table_name, count_column)
), low AS (
    SELECT table_name, count_column, subgroup_value, row_number() OVER (PARTITION BY table_name, count_column ORDER BY subgroup_value) AS k
    FROM cells WHERE coalesce(v, 0) < 10
)
SELECT t.table_name, t.count_column, count(l.subgroup_value) AS violation_count,
       coalesce(string_agg(l.subgroup_value, ', ' ORDER BY l.subgroup_value) FILTER (WHERE l.k <= 3), '') AS examples,
       CASE WHEN count(l.subgroup_value) > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM tabs t LEFT JOIN low l USING (table_name, count_column) GROUP BY ALL
"""

# Price-tier coverage and populated dimensions of the subgroups.
SUBGROUP_DIAGNOSTICS_SQL = "WITH " + SUBGROUPS_CTE + """, d AS (
    SELECT count(*) AS total_businesses, count(*) FILTER (WHERE price_tier <> 'missing') AS businesses_with_price_tier,
           CAST((count(*) FILTER (WHERE city IS NOT NULL AND city NOT IN ('missing', 'unknown')) > 0)::INT
              + (count(*) FILTER (WHERE primary_category IS NOT NULL AND primary_category NOT IN ('missing', 'unknown')) > 0)::INT
              + (count(*) FILTER (WHERE price_tier IS NOT NULL AND price_tier NOT IN ('missing', 'unknown')) > 0)::INT
              + (count(*) FILTER (WHERE review_volume_tier IS NOT NULL AND review_volume_tier NOT IN ('missing', 'unknown')) > 0)::INT AS INTEGER)
               AS populated_dimensions
    FROM subgroups
)
SELECT total_businesses, businesses_with_price_tier,
       CASE WHEN total_businesses > 0 THEN 1 - businesses_with_price_tier / total_businesses ELSE 1.0 END AS null_rate,
       coalesce(businesses_with_price_tier / total_businesses >= 0.25, false) AS meets_min_coverage, populated_dimensions,
       CASE WHEN populated_dimensions < 3 THEN 'WARN' ELSE 'PASS' END AS status
FROM d
"""
