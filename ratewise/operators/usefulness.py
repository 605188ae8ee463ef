"""Usefulness ranking: vote profiles, ranking groups, within-group labels and their feasibility checks.

Reviews are only ever compared inside one group (a business, or a primary category) and one age bucket, so
that older reviews, which have had longer to collect votes, never compete with new ones. Everything that
would need a sort of a whole group (percentiles, tie counts, top-k) is computed from value counts per group
or from a two-stage top-k, so a category holding a third of all reviews never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import first_category, pearson, safe_div
from ratewise.functions.windows import top_k_per_group
from ratewise.operators.curate import FACT_CTE

GROUP_KEY = ["group_type", "group_id", "age_bucket"]

# Age buckets by review age in days at the snapshot date: (upper bound inclusive, label).
AGE_BUCKETS = [(90, "A: 0-90d"), (180, "B: 91-180d"), (365, "C: 181-365d"), (730, "D: 366-730d"), (1825, "E: 731d-5y")]
AGE_BUCKET_OLDEST = "F: 5y+"

# Useful-vote bands: (upper bound inclusive, label).
USEFUL_BANDS = [(0, "0"), (1, "1"), (4, "2-4"), (9, "5-9"), (24, "10-24"), (99, "25-99")]
USEFUL_BAND_TOP = "100+"

# Graded label bands of useful votes.
GRADED_BANDS = [(0, "0"), (1, "1"), (4, "2-4"), (9, "5-9")]
GRADED_TOP = "10+"

# Group types: (group_type, id column, minimum reviews, minimum distinct useful values).
GROUP_TYPES = [("business", "business_id", 5, 2), ("category", "primary_category", 10, 3)]

LABEL_SCHEMES = ["binary_useful", "graded_useful", "within_group_percentile", "top_decile_label"]


def _banded(c: Column, bands: list[tuple[int, str]], top: str) -> Column:
    out = None
    for bound, label in bands:
        out = F.when(c <= bound, label) if out is None else out.when(c <= bound, label)
    return out.otherwise(top)


def age_bucket(age_days: Column | str) -> Column:
    """Age bucket label of a review age in days."""
    c = F.col(age_days) if isinstance(age_days, str) else age_days
    return _banded(c, AGE_BUCKETS, AGE_BUCKET_OLDEST)


def elite_flag(elite: Column | str) -> Column:
    """0 when the elite list is NULL, blank or 'none' in any case, else 1."""
    c = F.col(elite) if isinstance(elite, str) else elite
    empty = c.isNull() | (F.trim(c) == "") | (F.lower(F.trim(c)) == "none")
    return F.when(empty, F.lit(0)).otherwise(F.lit(1))


def with_snapshot_date(df: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Adds the snapshot date column; ``snapshot`` is the one-row snapshot reference table."""
    return df.crossJoin(F.broadcast(snapshot.select(F.col("snapshot_reference_date").alias("_snapshot_date"))))


def usefulness_snapshot(fact_snapshot: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Curated reviews with non-negative votes, their age at the snapshot date and the grouping columns."""
    df = with_snapshot_date(fact_snapshot.where(F.col("useful") >= 0), snapshot)
    age = F.datediff(F.col("_snapshot_date"), F.col("review_date"))
    return df.select(
        "review_id", "business_id", "user_id", "review_stars", "review_date", "useful", "text_word_count",
        "text_char_count", "user_tenure_days", "is_open", "fans", elite_flag("elite").alias("elite_flag"),
        first_category("categories", keep_blank=True).alias("primary_category"),
        age.alias("review_age_days"), age_bucket(age).alias("age_bucket"),
    )


def snapshot_quality(fact: DataFrame, snapshot: DataFrame, min_nonnull: float = 0.999) -> DataFrame:
    """Vote and age checks over the curated fact before any vote filter.

    FAIL when too few votes are present or a review postdates the snapshot; WARN on negative votes.
    """
    df = with_snapshot_date(fact.select("useful", "review_date"), snapshot)
    out = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("useful").alias("_nn"),
        F.count_if(F.col("useful") < 0).alias("negative_useful_rows"),
        F.count_if(F.col("review_date") > F.col("_snapshot_date")).alias("negative_age_rows"),
    )
    rate = safe_div(F.col("_nn"), F.col("row_count"))
    out = out.withColumn("useful_nonnull_rate", rate)
    status = (
        F.when(F.coalesce(F.col("useful_nonnull_rate"), F.lit(0.0)) < min_nonnull, "FAIL")
        .when(F.col("negative_age_rows") > 0, "FAIL")
        .when(F.col("negative_useful_rows") > 0, "WARN")
        .otherwise("PASS")
    )
    return out.select("row_count", "useful_nonnull_rate", "negative_useful_rows", "negative_age_rows", status.alias("status"))


def vote_distribution(snap: DataFrame) -> DataFrame:
    """Reviews per exact useful-vote count."""
    return snap.groupBy("useful").agg(F.count(F.lit(1)).alias("review_count"))


def vote_buckets(snap: DataFrame) -> DataFrame:
    """Reviews per useful-vote band with their percentage of all rows (2 decimals)."""
    per = snap.groupBy(_banded(F.col("useful"), USEFUL_BANDS, USEFUL_BAND_TOP).alias("useful_bucket")).agg(
        F.count(F.lit(1)).alias("review_count")
    )
    # The window runs over at most seven band rows.
    total = F.sum("review_count").over(Window.partitionBy())
    return per.withColumn("pct", F.round(100.0 * F.col("review_count") / total, 2))


def category_zero_fraction(snap: DataFrame, min_n: int = 1000) -> DataFrame:
    """Zero-vote share and mean votes per primary category with at least ``min_n`` reviews."""
    cat = F.col("primary_category")
    return (
        snap.where(cat.isNotNull() & (F.trim(cat) != ""))
        .groupBy("primary_category")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.round(F.avg(F.when(F.col("useful") == 0, 1.0).otherwise(0.0)), 4).alias("zero_fraction"),
            F.round(F.avg("useful"), 4).alias("mean_useful"),
        )
        .where(F.col("review_count") >= min_n)
    )


def age_distribution(snap: DataFrame) -> DataFrame:
    """Reviews per age in days."""
    return snap.groupBy("review_age_days").agg(F.count(F.lit(1)).alias("review_count"))


def age_effect(snap: DataFrame) -> DataFrame:
    """Age range, size, median, mean and zero share of votes and mean length per age bucket."""
    return snap.groupBy("age_bucket").agg(
        F.min("review_age_days").alias("min_age_days"),
        F.max("review_age_days").alias("max_age_days"),
        F.count(F.lit(1)).alias("review_count"),
        F.median(F.col("useful").cast("double")).alias("median_useful"),
        F.round(F.avg("useful"), 4).alias("mean_useful"),
        F.round(F.avg(F.when(F.col("useful") == 0, 1.0).otherwise(0.0)), 4).alias("pct_zero_useful"),
        F.round(F.avg("text_word_count"), 2).alias("mean_text_word_count"),
        F.lit(True).alias("recommended_for_modeling"),
    )


def useful_by_segment(snap: DataFrame, segments: tuple[str, ...] = ("review_stars", "elite_flag")) -> DataFrame:
    """Mean useful votes per age bucket crossed with each segment column's values."""
    parts = [
        snap.groupBy("age_bucket", F.lit(s).alias("segment"), F.col(s).cast("double").alias("segment_value")).agg(
            F.count(F.lit(1)).alias("review_count"), F.avg("useful").alias("mean_useful")
        )
        for s in segments
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _group_rows(snap: DataFrame) -> DataFrame:
    """Each snapshot row once per group type it can belong to, as (group_type, group_id, age_bucket, useful)."""
    parts = []
    for gtype, id_col, _, _ in GROUP_TYPES:
        g = snap.select(F.lit(gtype).alias("group_type"), F.col(id_col).alias("group_id"), "age_bucket", "useful", "review_id")
        if gtype == "category":
            g = g.where(F.col("group_id").isNotNull() & (F.trim("group_id") != ""))
        else:
            g = g.where(F.col("group_id").isNotNull())
        parts.append(g)
    return parts[0].unionByName(parts[1])


def _pairs(c: Column) -> Column:
    return c.cast("long") * (c.cast("long") - 1) / 2


def ranking_groups(snap: DataFrame) -> DataFrame:
    """Per group type, group and age bucket: size, vote spread, tie counts and whether it can carry labels.

    Counts per (group, useful value) come first, so every later step runs on value counts only.
    """
    values = _group_rows(snap).groupBy(*GROUP_KEY, "useful").agg(F.count(F.lit(1)).alias("_c"))
    g = values.groupBy(*GROUP_KEY).agg(
        F.sum("_c").alias("review_count"),
        F.count(F.lit(1)).alias("distinct_useful_count"),
        F.sum(F.when(F.col("useful") == 0, F.col("_c")).otherwise(0)).alias("_zeros"),
        F.sum(F.col("useful") * F.col("_c")).alias("_sum"),
        F.max("useful").alias("max_useful"),
        F.sum(_pairs(F.col("_c"))).cast("long").alias("tied_pairs"),
    )
    n = F.col("review_count")
    tie_rate = F.when(n < 2, F.lit(1.0)).otherwise(F.col("tied_pairs") / _pairs(n))
    min_size = F.when(F.col("group_type") == "business", GROUP_TYPES[0][2]).otherwise(GROUP_TYPES[1][2])
    min_distinct = F.when(F.col("group_type") == "business", GROUP_TYPES[0][3]).otherwise(GROUP_TYPES[1][3])
    return g.select(
        *GROUP_KEY, "review_count", "distinct_useful_count",
        F.round(F.col("_zeros") / n, 4).alias("pct_zero_useful"),
        F.round(F.col("_sum") / n, 4).alias("mean_useful"),
        "max_useful", "tied_pairs", F.round(tie_rate, 4).alias("tie_rate"),
        ((n >= min_size) & (F.col("distinct_useful_count") >= min_distinct)).alias("qualifies"),
    )


def group_size_histogram(groups: DataFrame, bins: int = 30) -> DataFrame:
    """Ranking groups per equal-width bin of their size, from the smallest to the largest group of each group type.

    Every bin has a row. The largest size falls in the last bin; where all groups have one size, they fall in bin 0.
    """
    sizes = groups.groupBy("group_type", "review_count").agg(F.count(F.lit(1)).alias("_c"))
    bounds = sizes.groupBy("group_type").agg(F.min("review_count").alias("_lo"), F.max("review_count").alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    place = F.floor(bins * (F.col("review_count") - F.col("_lo")) / span)
    found = F.when(span == 0, 0).otherwise(F.least(place, F.lit(bins - 1))).cast("int")
    # One row of bounds per group type.
    counts = sizes.join(F.broadcast(bounds), "group_type").groupBy("group_type", found.alias("bin")).agg(F.sum("_c").alias("group_count"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    edge = lambda k: F.col("_lo") + k * span / bins
    return grid.join(counts, ["group_type", "bin"], "left").select(
        "group_type", "bin", edge(F.col("bin")).alias("bin_start"), edge(F.col("bin") + 1).alias("bin_end"),
        F.coalesce("group_count", F.lit(0)).alias("group_count"))


def recommended_buckets(groups: DataFrame, min_groups: int = 1000) -> DataFrame:
    """Qualifying groups per age bucket and group type; a bucket is recommended with at least ``min_groups``."""
    q = F.col("qualifies")
    out = groups.groupBy("age_bucket").agg(
        F.count_if(q & (F.col("group_type") == "business")).alias("business_qualifying_groups"),
        F.count_if(q & (F.col("group_type") == "category")).alias("category_qualifying_groups"),
    )
    total = F.col("business_qualifying_groups") + F.col("category_qualifying_groups")
    return out.withColumn("total_qualifying_groups", total).withColumn(
        "recommended_for_modeling", F.col("total_qualifying_groups") >= min_groups
    )


def graded_useful(useful: Column | str) -> Column:
    """Graded vote label: '0', '1', '2-4', '5-9' or '10+'."""
    c = F.col(useful) if isinstance(useful, str) else useful
    return _banded(c, GRADED_BANDS, GRADED_TOP)


def usefulness_labels(snap: DataFrame, groups: DataFrame) -> DataFrame:
    """Within-group ranking labels.

    A review joins its qualifying business group, else its qualifying category group, else is dropped.
    within_group_percentile is the share of assigned rows of the group with useful <= the row's, taken
    from cumulative value counts and joined back on (group, useful); ties share the highest share, so an
    all-tied group is wholly top decile.
    """
    qual = groups.where("qualifies").select("group_type", "group_id", "age_bucket")
    biz = qual.where(F.col("group_type") == "business").select(
        F.col("group_id").alias("business_id"), "age_bucket", F.lit(True).alias("_biz")
    )
    cat = qual.where(F.col("group_type") == "category").select(
        F.col("group_id").alias("primary_category"), "age_bucket", F.lit(True).alias("_cat")
    )
    rows = snap.select("review_id", "business_id", "primary_category", "age_bucket", "useful")
    rows = rows.join(biz, ["business_id", "age_bucket"], "left").join(cat, ["primary_category", "age_bucket"], "left")
    assigned = rows.where(F.col("_biz") | F.col("_cat")).select(
        "review_id", "age_bucket", "useful",
        F.when(F.col("_biz"), "business").otherwise("category").alias("group_type"),
        F.when(F.col("_biz"), F.col("business_id")).otherwise(F.col("primary_category")).alias("group_id"),
    )
    values = assigned.groupBy(*GROUP_KEY, "useful").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*GROUP_KEY).orderBy("useful").rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("_c").over(upto) / F.sum("_c").over(Window.partitionBy(*GROUP_KEY))
    values = values.select(*GROUP_KEY, "useful", share.alias("_share"))
    labelled = assigned.join(values, [*GROUP_KEY, "useful"])
    return labelled.select(
        "review_id", *GROUP_KEY, "useful",
        F.when(F.col("useful") > 0, 1).otherwise(0).alias("binary_useful"),
        graded_useful("useful").alias("graded_useful"),
        F.round("_share", 6).alias("within_group_percentile"),
        F.when(F.col("_share") >= 0.9, 1).otherwise(0).alias("top_decile_label"),
    )


def _scheme_rows(labels: DataFrame) -> DataFrame:
    """Labels long: one row per review and scheme with the label as text."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(s).alias("scheme"), F.col(s).cast("string").alias("label")) for s in LABEL_SCHEMES])
    )
    return labels.select(*GROUP_KEY, stack.alias("_s")).select(*GROUP_KEY, "_s.scheme", "_s.label")


def label_scheme_summary(labels: DataFrame) -> DataFrame:
    """Balance, degeneracy and ties of each label scheme, ranked, with a primary and secondary choice."""
    counts = _scheme_rows(labels).where(F.col("label").isNotNull()).groupBy("scheme", *GROUP_KEY, "label").agg(
        F.count(F.lit(1)).alias("_c")
    )
    per_group = counts.groupBy("scheme", *GROUP_KEY).agg(
        F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_distinct"), F.sum(_pairs(F.col("_c"))).alias("_tied")
    )
    tie_rate = F.when(F.col("_n") < 2, F.lit(1.0)).otherwise(F.col("_tied") / _pairs(F.col("_n")))
    groups = per_group.groupBy("scheme").agg(
        F.avg(F.when(F.col("_distinct") >= 2, 1.0).otherwise(0.0)).alias("non_degenerate_fraction"),
        F.avg(tie_rate).alias("mean_tie_rate"),
    )
    per_label = counts.groupBy("scheme", "label").agg(F.sum("_c").alias("_c"))
    classes = per_label.groupBy("scheme").agg(
        F.sum("_c").alias("labeled_reviews"),
        F.count(F.lit(1)).alias("distinct_label_count"),
        F.max("_c").alias("_max"),
        F.sum(F.when(F.col("label") == "1", F.col("_c")).otherwise(0)).alias("_pos"),
    )
    binary = F.col("scheme").isin("binary_useful", "top_decile_label")
    out = classes.join(groups, "scheme").select(
        "scheme", "labeled_reviews", "distinct_label_count",
        F.round(F.col("_max") / F.col("labeled_reviews"), 6).alias("max_class_fraction"),
        F.round(F.when(binary, F.col("_pos") / F.col("labeled_reviews")).otherwise(0.0), 6).alias("positive_fraction"),
        F.round("non_degenerate_fraction", 6).alias("non_degenerate_fraction"),
        F.round("mean_tie_rate", 6).alias("mean_tie_rate"),
    )
    out = out.withColumn("passes_balance_gate", F.col("max_class_fraction") < 0.95)
    # Four scheme rows at most.
    order = Window.orderBy(
        F.desc("passes_balance_gate"), F.desc("non_degenerate_fraction"), F.asc("mean_tie_rate"),
        F.asc("max_class_fraction"), F.when(F.col("scheme") == "top_decile_label", 0).otherwise(1), "scheme",
    )
    out = out.withColumn("rank", F.row_number().over(order))
    selection = F.when(F.col("rank") == 1, "primary").when(F.col("rank") == 2, "secondary").otherwise("")
    return out.withColumn("selection", selection)


def group_pair_counts(labels: DataFrame) -> DataFrame:
    """Pairs per labelled group in closed form from value counts; pairs are never listed."""
    values = labels.groupBy(*GROUP_KEY, "useful").agg(
        F.count(F.lit(1)).alias("_c"),
        F.first("binary_useful").alias("binary_useful"),
        F.first("graded_useful").alias("graded_useful"),
        F.first("top_decile_label").alias("top_decile_label"),
        F.first("within_group_percentile").alias("within_group_percentile"),
    )
    g = values.groupBy(*GROUP_KEY).agg(
        F.sum("_c").alias("group_size"),
        F.sum(_pairs(F.col("_c"))).cast("long").alias("tied_pairs"),
        F.count(F.lit(1)).alias("distinct_useful"),
        F.count_distinct("binary_useful").alias("distinct_binary"),
        F.count_distinct("graded_useful").alias("distinct_graded"),
        F.count_distinct("top_decile_label").alias("distinct_top_decile"),
        (F.max("within_group_percentile") - F.min("within_group_percentile")).alias("percentile_range"),
    )
    raw = _pairs(F.col("group_size")).cast("long")
    return g.select(
        *GROUP_KEY, "group_size", raw.alias("raw_pairs"), "tied_pairs", (raw - F.col("tied_pairs")).alias("valid_pairs"),
        "distinct_useful", "distinct_binary", "distinct_graded", "distinct_top_decile", "percentile_range",
    )


def _type_bucket_sets(df: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregates per (group_type, age_bucket), per bucket over all types and over everything ('ALL')."""
    out = df.groupingSets([["group_type", "age_bucket"], ["age_bucket"], []], "group_type", "age_bucket").agg(
        *aggs, F.grouping_id().alias("_gid")
    )
    return out.select(
        F.when(F.col("_gid") >= 2, "ALL").otherwise(F.col("group_type")).alias("group_type"),
        F.when(F.col("_gid") == 3, "ALL").otherwise(F.col("age_bucket")).alias("age_bucket"),
        *[c for c in out.columns if c not in ("group_type", "age_bucket", "_gid")],
    )


def pairwise_stats(pairs: DataFrame, min_groups: int = 1000) -> DataFrame:
    """Pairwise training feasibility per group type and age bucket, with 'ALL' roll-ups and a sign-off."""
    out = _type_bucket_sets(
        pairs,
        F.count(F.lit(1)).alias("represented_groups"),
        F.sum("raw_pairs").alias("raw_pairs"),
        F.sum("tied_pairs").alias("tied_pairs"),
        F.sum("valid_pairs").alias("valid_pairs"),
        F.avg("raw_pairs").alias("avg_raw_pairs"),
        F.avg("valid_pairs").alias("avg_valid_pairs"),
        F.avg(F.when(F.col("valid_pairs") > 0, 1.0).otherwise(0.0)).alias("pct_groups_with_valid_pairs"),
    )
    frac = F.when(F.col("raw_pairs") > 0, F.col("valid_pairs") / F.col("raw_pairs")).otherwise(0.0)
    gate = F.col("represented_groups") >= min_groups
    return out.select(
        "group_type", "age_bucket", "represented_groups", "raw_pairs", "tied_pairs", "valid_pairs", "avg_raw_pairs",
        "avg_valid_pairs", "pct_groups_with_valid_pairs", frac.alias("valid_pair_fraction"),
        gate.alias("meets_min_group_gate"), (gate & (F.col("valid_pairs") > 0)).alias("feasibility_signoff"),
    )


def listwise_stats(pairs: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """List lengths and label variety per group type and age bucket, with 'ALL' roll-ups."""
    def nondeg(c: str) -> Column:
        return F.avg(F.when(F.col(c) >= 2, 1.0).otherwise(0.0))

    out = _type_bucket_sets(
        pairs,
        F.count(F.lit(1)).alias("_represented"),
        F.sum("group_size").alias("total_reviews"),
        F.avg("group_size").alias("avg_list_length"),
        F.median(F.col("group_size").cast("double")).alias("median_list_length"),
        nondeg("distinct_useful").alias("pct_non_degenerate_useful"),
        nondeg("distinct_binary").alias("pct_non_degenerate_binary"),
        nondeg("distinct_graded").alias("pct_non_degenerate_graded"),
        nondeg("distinct_top_decile").alias("pct_non_degenerate_top_decile"),
    )
    if groups is not None:
        qual = _type_bucket_sets(groups.where("qualifies"), F.count(F.lit(1)).alias("_qualifying"))
        out = out.join(qual, ["group_type", "age_bucket"], "left")
        available = F.coalesce(F.col("_qualifying"), F.col("_represented"))
    else:
        available = F.col("_represented")
    out = out.withColumn("qualifying_groups_available", available.cast("long"))
    return out.select(
        "group_type", "age_bucket", "total_reviews", "avg_list_length", "median_list_length",
        "pct_non_degenerate_useful", "pct_non_degenerate_binary", "pct_non_degenerate_graded",
        "pct_non_degenerate_top_decile", "qualifying_groups_available",
        safe_div(F.col("_represented"), F.col("qualifying_groups_available")).alias("represented_group_fraction"),
    )


def recommended_rows(snap: DataFrame, buckets: DataFrame) -> DataFrame:
    """Snapshot rows of the recommended age buckets (at most six bucket rows, broadcast)."""
    rec = buckets.where("recommended_for_modeling").select("age_bucket")
    return snap.join(F.broadcast(rec), "age_bucket", "left_semi")


NUMERIC_FEATURES = ["text_word_count", "text_char_count", "review_stars", "fans", "user_tenure_days"]
BINARY_FEATURES = ["elite_flag", "is_open"]


def numeric_correlates(snap: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pearson correlation of votes with each numeric feature per recommended age bucket."""
    rows = recommended_rows(snap, buckets)
    aggs = []
    for f in NUMERIC_FEATURES:
        both = F.col("useful").isNotNull() & F.col(f).isNotNull()
        aggs += [F.count_if(both).alias(f"_n_{f}"), pearson("useful", f).alias(f"_r_{f}")]
    per = rows.groupBy("age_bucket").agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature_name"), F.col(f"_r_{f}").alias("metric_value"), F.col(f"_n_{f}").alias("review_count"))
        for f in NUMERIC_FEATURES
    ]))
    return per.select("age_bucket", stack.alias("_r")).select(
        "age_bucket", "_r.feature_name", F.lit("numeric").alias("feature_kind"), F.lit("pearson_r").alias("metric_name"),
        F.when(F.col("_r.review_count") >= 2, F.col("_r.metric_value")).alias("metric_value"), "_r.review_count",
    )


def binary_effects(snap: DataFrame, buckets: DataFrame) -> DataFrame:
    """Mean votes of flagged minus unflagged reviews per recommended age bucket."""
    rows = recommended_rows(snap, buckets)
    aggs = []
    for f in BINARY_FEATURES:
        aggs += [
            F.count(F.col(f)).alias(f"_n_{f}"),
            F.avg(F.when(F.col(f) == 1, F.col("useful"))).alias(f"_m1_{f}"),
            F.avg(F.when(F.col(f) == 0, F.col("useful"))).alias(f"_m0_{f}"),
        ]
    per = rows.groupBy("age_bucket").agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature_name"), (F.col(f"_m1_{f}") - F.col(f"_m0_{f}")).alias("metric_value"),
                 F.col(f"_n_{f}").alias("review_count"))
        for f in BINARY_FEATURES
    ]))
    return per.select("age_bucket", stack.alias("_r")).select(
        "age_bucket", "_r.feature_name", F.lit("binary").alias("feature_kind"),
        F.lit("mean_useful_delta").alias("metric_name"), "_r.metric_value", "_r.review_count",
    )


def category_effects(snap: DataFrame, buckets: DataFrame, k: int = 5) -> DataFrame:
    """Relative mean votes of the ``k`` largest categories of each recommended age bucket."""
    rows = recommended_rows(snap, buckets)
    bucket_mean = rows.groupBy("age_bucket").agg(F.avg("useful").alias("_bucket_mean"))
    cat = F.col("primary_category")
    per = rows.where(cat.isNotNull() & (F.trim(cat) != "")).groupBy("age_bucket", "primary_category").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("useful").alias("subgroup_mean_useful")
    )
    top = top_k_per_group(per, ["age_bucket"], [F.desc("review_count"), F.asc("primary_category")], k)
    return top.join(bucket_mean, "age_bucket").select(
        "age_bucket", F.col("primary_category").alias("subgroup_value"), "review_count", "subgroup_mean_useful",
        F.lit("relative_mean_useful").alias("metric_name"),
        F.when(F.col("_bucket_mean") != 0, F.col("subgroup_mean_useful") / F.col("_bucket_mean")).alias("metric_value"),
    )


def group_hash_bucket(key: Column) -> Column:
    """First 8 hex digits of the key's MD5 as an unsigned integer, modulo 10."""
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long"), F.lit(10)).cast("int")


def group_hash_split(labels: DataFrame) -> DataFrame:
    """Each labelled group to train (buckets 0-6), validation (7) or test (8-9) by a stable hash of its key."""
    g = labels.groupBy(*GROUP_KEY).agg(F.count(F.lit(1)).alias("group_size"))
    b = group_hash_bucket(F.concat_ws("|", *[F.col(c) for c in GROUP_KEY]))
    g = g.withColumn("hash_bucket", b)
    split = F.when(F.col("hash_bucket") <= 6, "train").when(F.col("hash_bucket") == 7, "validation").otherwise("test")
    return g.select(*GROUP_KEY, "hash_bucket", split.alias("split"), "group_size")


def ranking_group_metrics(scored: DataFrame, score_col: str, model: str, k: int = 10) -> DataFrame:
    """NDCG@k with linear gain on useful votes and top-decile recall@k per group of two or more rows.

    Rows rank by score descending, ties by review_id. Only the top k by score and the top k by useful are
    ever ranked, each through a per-group top-k that keeps k rows per map task before any shuffle.
    """
    rows = scored.select(*GROUP_KEY, "review_id", "useful", "top_decile_label", F.col(score_col).cast("double").alias("_score"))
    sizes = rows.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("group_size"), F.sum("top_decile_label").alias("_positives")
    ).where(F.col("group_size") >= 2)
    disc = F.lit(1.0) / F.log2(F.col("_rank") + 1)
    by_score = top_k_per_group(
        rows, GROUP_KEY, [F.desc_nulls_last("_score"), F.asc("review_id")], k, rank_col="_rank"
    ).groupBy(*GROUP_KEY).agg(
        F.sum(F.col("useful") * disc).alias("_dcg"), F.sum("top_decile_label").alias("_hits")
    )
    ideal = top_k_per_group(
        rows, GROUP_KEY, [F.desc("useful"), F.asc("review_id")], k, rank_col="_rank"
    ).groupBy(*GROUP_KEY).agg(F.sum(F.col("useful") * disc).alias("_idcg"))
    out = sizes.join(by_score, GROUP_KEY).join(ideal, GROUP_KEY)
    ndcg = F.when(F.col("_idcg") > 0, F.col("_dcg") / F.col("_idcg")).otherwise(F.lit(0.0))
    recall = F.when(F.col("_positives") > 0, F.col("_hits") / F.col("_positives"))
    return out.select(F.lit(model).alias("model"), *GROUP_KEY, "group_size", ndcg.alias("ndcg_at_10"), recall.alias("recall_at_10_top_decile"))


def label_scope_audit(labels: DataFrame) -> DataFrame:
    """FAIL on a repeated review_id or a NULL age bucket among the labels."""
    agg = labels.agg(
        (F.count(F.lit(1)) - F.count_distinct("review_id")).alias("unique_review_id"),
        F.count_if(F.col("age_bucket").isNull()).alias("age_bucket_not_null"),
    )
    names = ["unique_review_id", "age_bucket_not_null"]
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("finding_name"), F.col(n).cast("long").alias("finding_count")) for n in names]))
    return agg.select(stack.alias("_f")).select(
        "_f.finding_name", "_f.finding_count", F.when(F.col("_f.finding_count") > 0, "FAIL").otherwise("PASS").alias("status")
    )


# The usefulness snapshot as SQL common table expressions (DuckDB dialect) over the raw tables; the
# independent statements below start from it.
SNAPSHOT_CTE = FACT_CTE + """, snapdate AS (
    SELECT greatest(coalesce((SELECT max(CAST(date AS DATE)) FROM review), DATE '1900-01-01'),
                    coalesce((SELECT max(CAST(date AS DATE)) FROM tip), DATE '1900-01-01')) AS d
), snap AS (
    SELECT f.review_id, f.business_id, f.user_id, f.review_stars, f.review_date, f.useful, f.text_word_count,
           f.text_char_count, f.user_tenure_days, b.is_open, u.fans,
           CASE WHEN u.elite IS NULL OR trim(u.elite) = '' OR lower(trim(u.elite)) = 'none' THEN 0 ELSE 1 END AS elite_flag,
           trim(split_part(f.categories, ',', 1)) AS primary_category,
           CAST((SELECT d FROM snapdate) - f.review_date AS INTEGER) AS review_age_days
    FROM fact f JOIN business b ON f.business_id = b.business_id JOIN reviewer u ON f.user_id = u.user_id
    WHERE f.useful >= 0
), snapshot AS (
    SELECT *, CASE WHEN review_age_days <= 90 THEN 'A: 0-90d' WHEN review_age_days <= 180 THEN 'B: 91-180d'
                   WHEN review_age_days <= 365 THEN 'C: 181-365d' WHEN review_age_days <= 730 THEN 'D: 366-730d'
                   WHEN review_age_days <= 1825 THEN 'E: 731d-5y' ELSE 'F: 5y+' END AS age_bucket
    FROM snap
)"""

# The usefulness snapshot.
USEFULNESS_SNAPSHOT_SQL = "WITH " + SNAPSHOT_CTE + " SELECT * FROM snapshot"

# Reviews per exact useful-vote count.
VOTE_DISTRIBUTION_SQL = "WITH " + SNAPSHOT_CTE + " SELECT useful, count(*) AS review_count FROM snapshot GROUP BY useful"

# Reviews per useful-vote band with percentage shares.
VOTE_BUCKETS_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT useful_bucket, count(*) AS review_count, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM (SELECT CASE WHEN useful <= 0 THEN '0' WHEN useful <= 1 THEN '1' WHEN useful <= 4 THEN '2-4' WHEN useful <= 9 THEN '5-9'
                  WHEN useful <= 24 THEN '10-24' WHEN useful <= 99 THEN '25-99' ELSE '100+' END AS useful_bucket FROM snapshot)
GROUP BY useful_bucket
"""

# Reviews per age in days.
AGE_DISTRIBUTION_SQL = "WITH " + SNAPSHOT_CTE + " SELECT review_age_days, count(*) AS review_count FROM snapshot GROUP BY 1"

# Vote statistics per age bucket.
AGE_EFFECT_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT age_bucket, min(review_age_days) AS min_age_days, max(review_age_days) AS max_age_days, count(*) AS review_count,
       quantile_cont(useful, 0.5) AS median_useful, round(avg(useful), 4) AS mean_useful,
       round(avg(CASE WHEN useful = 0 THEN 1.0 ELSE 0.0 END), 4) AS pct_zero_useful,
       round(avg(text_word_count), 2) AS mean_text_word_count, true AS recommended_for_modeling
FROM snapshot GROUP BY age_bucket
"""

# Zero-vote share and mean votes per primary category with at least 1,000 reviews.
CATEGORY_ZERO_FRACTION_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT primary_category, count(*) AS review_count, round(avg(CASE WHEN useful = 0 THEN 1.0 ELSE 0.0 END), 4) AS zero_fraction,
       round(avg(useful), 4) AS mean_useful
FROM snapshot WHERE primary_category IS NOT NULL AND trim(primary_category) <> ''
GROUP BY primary_category HAVING count(*) >= 1000
"""

# Mean votes per age bucket and star value, and per age bucket and elite flag.
USEFUL_BY_SEGMENT_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT age_bucket, 'review_stars' AS segment, review_stars AS segment_value, count(*) AS review_count, avg(useful) AS mean_useful
FROM snapshot GROUP BY ALL
UNION ALL
SELECT age_bucket, 'elite_flag', CAST(elite_flag AS DOUBLE), count(*), avg(useful) FROM snapshot GROUP BY ALL
"""

# Candidate ranking groups with tie counts and whether each qualifies.
GROUPS_CTE = SNAPSHOT_CTE + """, g AS (
    SELECT 'business' AS group_type, business_id AS group_id, age_bucket, useful FROM snapshot
    UNION ALL
    SELECT 'category', primary_category, age_bucket, useful FROM snapshot
    WHERE primary_category IS NOT NULL AND trim(primary_category) <> ''
), v AS (SELECT group_type, group_id, age_bucket, useful, count(*) AS c FROM g GROUP BY ALL),
groups AS (
    SELECT group_type, group_id, age_bucket, sum(c) AS review_count, count(*) AS distinct_useful_count,
           round(sum(CASE WHEN useful = 0 THEN c ELSE 0 END) / sum(c), 4) AS pct_zero_useful,
           round(sum(useful * c) / sum(c), 4) AS mean_useful, max(useful) AS max_useful,
           CAST(sum(c * (c - 1) / 2) AS BIGINT) AS tied_pairs,
           round(CASE WHEN sum(c) < 2 THEN 1.0 ELSE sum(c * (c - 1) / 2) / (sum(c) * (sum(c) - 1) / 2) END, 4) AS tie_rate,
           sum(c) >= CASE WHEN group_type = 'business' THEN 5 ELSE 10 END
               AND count(*) >= CASE WHEN group_type = 'business' THEN 2 ELSE 3 END AS qualifies
    FROM v GROUP BY group_type, group_id, age_bucket
)"""
RANKING_GROUPS_SQL = "WITH " + GROUPS_CTE + " SELECT * FROM groups"

# Groups per thirtieth of the range of sizes.
GROUP_SIZE_HISTOGRAM_SQL = "WITH " + GROUPS_CTE + """, b AS (
    SELECT group_type, CAST(min(review_count) AS BIGINT) AS lo, CAST(max(review_count) AS BIGINT) AS hi FROM groups GROUP BY group_type
), placed AS (
    SELECT group_type, CASE WHEN hi = lo THEN 0 WHEN review_count = hi THEN 29 ELSE 30 * (CAST(review_count AS BIGINT) - lo) // (hi - lo) END AS bin
    FROM groups JOIN b USING (group_type)
)
SELECT b.group_type, CAST(r.bin AS INTEGER) AS bin, lo + r.bin * (hi - lo) / 30.0 AS bin_start, lo + (r.bin + 1) * (hi - lo) / 30.0 AS bin_end,
       (SELECT count(*) FROM placed p WHERE p.group_type = b.group_type AND p.bin = r.bin) AS group_count
FROM b CROSS JOIN (SELECT unnest(range(30)) AS bin) r
"""

# Qualifying groups per age bucket against the default minimum of 1,000.
RECOMMENDED_BUCKETS_SQL = "WITH " + GROUPS_CTE + """
SELECT age_bucket, count(*) FILTER (WHERE qualifies AND group_type = 'business') AS business_qualifying_groups,
       count(*) FILTER (WHERE qualifies AND group_type = 'category') AS category_qualifying_groups,
       count(*) FILTER (WHERE qualifies) AS total_qualifying_groups, count(*) FILTER (WHERE qualifies) >= 1000 AS recommended_for_modeling
FROM groups GROUP BY age_bucket
"""

# Within-group labels: business group first, else category group; shares of rows with useful <= the row's.
LABELS_CTE = GROUPS_CTE + """, assigned AS (
    SELECT s.review_id, s.age_bucket, s.useful,
           CASE WHEN gb.group_id IS NOT NULL THEN 'business' ELSE 'category' END AS group_type,
           CASE WHEN gb.group_id IS NOT NULL THEN s.business_id ELSE s.primary_category END AS group_id
    FROM snapshot s
    LEFT JOIN groups gb ON gb.group_type = 'business' AND gb.qualifies AND gb.group_id = s.business_id AND gb.age_bucket = s.age_bucket
    LEFT JOIN groups gc ON gc.group_type = 'category' AND gc.qualifies AND gc.group_id = s.primary_category AND gc.age_bucket = s.age_bucket
    WHERE gb.group_id IS NOT NULL OR gc.group_id IS NOT NULL
), labels AS (
    SELECT review_id, group_type, group_id, age_bucket, useful, CASE WHEN useful > 0 THEN 1 ELSE 0 END AS binary_useful,
           CASE WHEN useful <= 0 THEN '0' WHEN useful <= 1 THEN '1' WHEN useful <= 4 THEN '2-4' WHEN useful <= 9 THEN '5-9' ELSE '10+' END
               AS graded_useful,
           round(cume_dist() OVER (PARTITION BY group_type, group_id, age_bucket ORDER BY useful), 6) AS within_group_percentile,
           CASE WHEN cume_dist() OVER (PARTITION BY group_type, group_id, age_bucket ORDER BY useful) >= 0.9 THEN 1 ELSE 0 END AS top_decile_label
    FROM assigned
)"""
USEFULNESS_LABELS_SQL = "WITH " + LABELS_CTE + " SELECT * FROM labels"

# Pairs per labelled group in closed form.
PAIRS_CTE = LABELS_CTE + """, vals AS (
    SELECT group_type, group_id, age_bucket, useful, count(*) AS c, any_value(binary_useful) AS b, any_value(graded_useful) AS gr,
           any_value(top_decile_label) AS td, any_value(within_group_percentile) AS wp
    FROM labels GROUP BY ALL
), pairs AS (
    SELECT group_type, group_id, age_bucket, sum(c) AS group_size, CAST(sum(c) * (sum(c) - 1) / 2 AS BIGINT) AS raw_pairs,
           CAST(sum(c * (c - 1) / 2) AS BIGINT) AS tied_pairs,
           CAST(sum(c) * (sum(c) - 1) / 2 - sum(c * (c - 1) / 2) AS BIGINT) AS valid_pairs,
           count(*) AS distinct_useful, count(DISTINCT b) AS distinct_binary, count(DISTINCT gr) AS distinct_graded,
           count(DISTINCT td) AS distinct_top_decile, max(wp) - min(wp) AS percentile_range
    FROM vals GROUP BY group_type, group_id, age_bucket
)"""
GROUP_PAIR_COUNTS_SQL = "WITH " + PAIRS_CTE + " SELECT * FROM pairs"

# Pairwise feasibility per group type and bucket, with 'ALL' roll-ups.
PAIRWISE_STATS_SQL = "WITH " + PAIRS_CTE + """, rolled AS (
    SELECT CASE WHEN grouping(group_type) = 1 THEN 'ALL' ELSE group_type END AS group_type,
           CASE WHEN grouping(age_bucket) = 1 THEN 'ALL' ELSE age_bucket END AS age_bucket,
           count(*) AS represented_groups, sum(raw_pairs) AS raw_pairs, sum(tied_pairs) AS tied_pairs, sum(valid_pairs) AS valid_pairs,
           avg(raw_pairs) AS avg_raw_pairs, avg(valid_pairs) AS avg_valid_pairs,
           avg(CASE WHEN valid_pairs > 0 THEN 1.0 ELSE 0.0 END) AS pct_groups_with_valid_pairs
    FROM pairs GROUP BY GROUPING SETS ((group_type, age_bucket), (age_bucket), ())
)
SELECT group_type, age_bucket, represented_groups, raw_pairs, tied_pairs, valid_pairs, avg_raw_pairs, avg_valid_pairs,
       pct_groups_with_valid_pairs, CASE WHEN raw_pairs > 0 THEN valid_pairs / raw_pairs ELSE 0.0 END AS valid_pair_fraction,
       represented_groups >= 1000 AS meets_min_group_gate, represented_groups >= 1000 AND valid_pairs > 0 AS feasibility_signoff
FROM rolled
"""

# Listwise feasibility per group type and bucket, with 'ALL' roll-ups and qualifying groups.
LISTWISE_STATS_SQL = "WITH " + PAIRS_CTE + """, rolled AS (
    SELECT CASE WHEN grouping(group_type) = 1 THEN 'ALL' ELSE group_type END AS group_type,
           CASE WHEN grouping(age_bucket) = 1 THEN 'ALL' ELSE age_bucket END AS age_bucket,
           count(*) AS represented, sum(group_size) AS total_reviews, avg(group_size) AS avg_list_length,
           quantile_cont(group_size, 0.5) AS median_list_length,
           avg(CASE WHEN distinct_useful >= 2 THEN 1.0 ELSE 0.0 END) AS pct_non_degenerate_useful,
           avg(CASE WHEN distinct_binary >= 2 THEN 1.0 ELSE 0.0 END) AS pct_non_degenerate_binary,
           avg(CASE WHEN distinct_graded >= 2 THEN 1.0 ELSE 0.0 END) AS pct_non_degenerate_graded,
           avg(CASE WHEN distinct_top_decile >= 2 THEN 1.0 ELSE 0.0 END) AS pct_non_degenerate_top_decile
    FROM pairs GROUP BY GROUPING SETS ((group_type, age_bucket), (age_bucket), ())
), qual AS (
    SELECT CASE WHEN grouping(group_type) = 1 THEN 'ALL' ELSE group_type END AS group_type,
           CASE WHEN grouping(age_bucket) = 1 THEN 'ALL' ELSE age_bucket END AS age_bucket, count(*) AS q
    FROM groups WHERE qualifies GROUP BY GROUPING SETS ((group_type, age_bucket), (age_bucket), ())
)
SELECT r.group_type, r.age_bucket, total_reviews, avg_list_length, median_list_length, pct_non_degenerate_useful,
       pct_non_degenerate_binary, pct_non_degenerate_graded, pct_non_degenerate_top_decile,
       coalesce(q.q, r.represented) AS qualifying_groups_available, r.represented / coalesce(q.q, r.represented) AS represented_group_fraction
FROM rolled r LEFT JOIN qual q ON q.group_type = r.group_type AND q.age_bucket = r.age_bucket
"""

# Stable hashed split per labelled group.
GROUP_HASH_SPLIT_SQL = "WITH " + LABELS_CTE + """, hashed AS (
    SELECT group_type, group_id, age_bucket, count(*) AS group_size,
           CAST(CAST(('0x' || substr(md5(group_type || '|' || group_id || '|' || age_bucket), 1, 8)) AS UBIGINT) % 10 AS INTEGER) AS hash_bucket
    FROM labels GROUP BY ALL
)
SELECT group_type, group_id, age_bucket, hash_bucket,
       CASE WHEN hash_bucket <= 6 THEN 'train' WHEN hash_bucket = 7 THEN 'validation' ELSE 'test' END AS split, group_size
FROM hashed
"""

# Repeated reviews and missing age buckets among the labels.
LABEL_SCOPE_AUDIT_SQL = "WITH " + LABELS_CTE + """, f AS (
    SELECT 'unique_review_id' AS finding_name, count(*) - count(DISTINCT review_id) AS finding_count FROM labels
    UNION ALL SELECT 'age_bucket_not_null', count(*) FILTER (WHERE age_bucket IS NULL) FROM labels
)
SELECT finding_name, finding_count, CASE WHEN finding_count > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM f
"""

# Vote and age checks of the curated fact before any vote filter.
SNAPSHOT_QUALITY_SQL = "WITH " + FACT_CTE + """, snapdate AS (
    SELECT greatest(coalesce((SELECT max(CAST(date AS DATE)) FROM review), DATE '1900-01-01'),
                    coalesce((SELECT max(CAST(date AS DATE)) FROM tip), DATE '1900-01-01')) AS d
), q AS (
    SELECT count(*) AS row_count, count(useful) / count(*) AS useful_nonnull_rate, count(*) FILTER (WHERE useful < 0) AS negative_useful_rows,
           count(*) FILTER (WHERE review_date > (SELECT d FROM snapdate)) AS negative_age_rows
    FROM fact
)
SELECT *, CASE WHEN coalesce(useful_nonnull_rate, 0) < 0.999 OR negative_age_rows > 0 THEN 'FAIL'
               WHEN negative_useful_rows > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM q
"""

_RECOMMENDED_ROWS = GROUPS_CTE + """, rec AS (SELECT DISTINCT age_bucket FROM groups WHERE qualifies),
rows AS (SELECT * FROM snapshot WHERE age_bucket IN (SELECT age_bucket FROM rec))"""

# Pearson correlation of votes with numeric features in buckets with a qualifying group.
NUMERIC_CORRELATES_SQL = "WITH " + _RECOMMENDED_ROWS + """, long AS (
    SELECT age_bucket, 'text_word_count' AS feature_name, useful, CAST(text_word_count AS DOUBLE) AS x FROM rows
    UNION ALL SELECT age_bucket, 'text_char_count', useful, text_char_count FROM rows
    UNION ALL SELECT age_bucket, 'review_stars', useful, review_stars FROM rows
    UNION ALL SELECT age_bucket, 'fans', useful, fans FROM rows
    UNION ALL SELECT age_bucket, 'user_tenure_days', useful, user_tenure_days FROM rows
)
SELECT age_bucket, feature_name, 'numeric' AS feature_kind, 'pearson_r' AS metric_name,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND useful IS NOT NULL) >= 2
                 AND var_pop(x) FILTER (WHERE useful IS NOT NULL) > 0 AND var_pop(useful) FILTER (WHERE x IS NOT NULL) > 0
            THEN corr(useful, x) END AS metric_value,
       count(*) FILTER (WHERE x IS NOT NULL AND useful IS NOT NULL) AS review_count
FROM long GROUP BY age_bucket, feature_name
"""

# Mean-vote differences of flagged and unflagged reviews in buckets with a qualifying group.
BINARY_EFFECTS_SQL = "WITH " + _RECOMMENDED_ROWS + """, long AS (
    SELECT age_bucket, 'elite_flag' AS feature_name, useful, CAST(elite_flag AS BIGINT) AS flag FROM rows
    UNION ALL SELECT age_bucket, 'is_open', useful, is_open FROM rows
)
SELECT age_bucket, feature_name, 'binary' AS feature_kind, 'mean_useful_delta' AS metric_name,
       avg(useful) FILTER (WHERE flag = 1) - avg(useful) FILTER (WHERE flag = 0) AS metric_value, count(flag) AS review_count
FROM long GROUP BY age_bucket, feature_name
"""

# Relative mean votes of each bucket's five largest categories.
CATEGORY_EFFECTS_SQL = "WITH " + _RECOMMENDED_ROWS + """, bm AS (SELECT age_bucket, avg(useful) AS m FROM rows GROUP BY 1),
cats AS (
    SELECT age_bucket, primary_category, count(*) AS review_count, avg(useful) AS subgroup_mean_useful,
           row_number() OVER (PARTITION BY age_bucket ORDER BY count(*) DESC, primary_category) AS rk
    FROM rows WHERE primary_category IS NOT NULL AND trim(primary_category) <> '' GROUP BY age_bucket, primary_category
)
SELECT c.age_bucket, c.primary_category AS subgroup_value, c.review_count, c.subgroup_mean_useful,
       'relative_mean_useful' AS metric_name, CASE WHEN bm.m <> 0 THEN c.subgroup_mean_useful / bm.m END AS metric_value
FROM cats c JOIN bm USING (age_bucket) WHERE c.rk <= 5
"""

# Balance, degeneracy and ties of each label scheme, ranked.
LABEL_SCHEME_SUMMARY_SQL = "WITH " + LABELS_CTE + """, long AS (
    SELECT group_type, group_id, age_bucket, s.scheme, s.label FROM labels, LATERAL (VALUES
        ('binary_useful', CAST(binary_useful AS VARCHAR)), ('graded_useful', graded_useful),
        ('within_group_percentile', CAST(within_group_percentile AS VARCHAR)), ('top_decile_label', CAST(top_decile_label AS VARCHAR))
    ) s(scheme, label)
), counts AS (SELECT scheme, group_type, group_id, age_bucket, label, count(*) AS c FROM long WHERE label IS NOT NULL GROUP BY ALL),
per_group AS (
    SELECT scheme, sum(c) AS n, count(*) AS d, sum(c * (c - 1) / 2) AS tied FROM counts GROUP BY scheme, group_type, group_id, age_bucket
), grp AS (
    SELECT scheme, avg(CASE WHEN d >= 2 THEN 1.0 ELSE 0.0 END) AS nd, avg(CASE WHEN n < 2 THEN 1.0 ELSE tied / (n * (n - 1) / 2) END) AS tr
    FROM per_group GROUP BY scheme
), cls AS (
    SELECT scheme, sum(c) AS labeled_reviews, count(*) AS distinct_label_count, max(c) AS mx, sum(CASE WHEN label = '1' THEN c ELSE 0 END) AS pos
    FROM (SELECT scheme, label, sum(c) AS c FROM counts GROUP BY ALL) GROUP BY scheme
), summary AS (
    SELECT c.scheme, c.labeled_reviews, c.distinct_label_count, round(c.mx / c.labeled_reviews, 6) AS max_class_fraction,
           round(CASE WHEN c.scheme IN ('binary_useful', 'top_decile_label') THEN c.pos / c.labeled_reviews ELSE 0 END, 6) AS positive_fraction,
           round(g.nd, 6) AS non_degenerate_fraction, round(g.tr, 6) AS mean_tie_rate,
           round(c.mx / c.labeled_reviews, 6) < 0.95 AS passes_balance_gate
    FROM cls c JOIN grp g USING (scheme)
), ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY passes_balance_gate DESC, non_degenerate_fraction DESC, mean_tie_rate, max_class_fraction,
                                       CASE WHEN scheme = 'top_decile_label' THEN 0 ELSE 1 END, scheme) AS INTEGER) AS rank
    FROM summary
)
SELECT *, CASE WHEN rank = 1 THEN 'primary' WHEN rank = 2 THEN 'secondary' ELSE '' END AS selection FROM ranked
"""

# NDCG@10 and top-decile recall@10 per group for the length-only and stars-only comparators.
RANKING_GROUP_METRICS_SQL = "WITH " + LABELS_CTE + """, scored AS (
    SELECT l.*, s.text_word_count, s.review_stars FROM labels l JOIN snapshot s USING (review_id)
), long AS (
    SELECT 'text_length_only' AS model, group_type, group_id, age_bucket, review_id, useful, top_decile_label,
           CAST(text_word_count AS DOUBLE) AS score FROM scored
    UNION ALL
    SELECT 'review_stars_only', group_type, group_id, age_bucket, review_id, useful, top_decile_label, review_stars FROM scored
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model, group_type, group_id, age_bucket ORDER BY score DESC NULLS LAST, review_id) AS r,
           row_number() OVER (PARTITION BY model, group_type, group_id, age_bucket ORDER BY useful DESC, review_id) AS ri,
           count(*) OVER (PARTITION BY model, group_type, group_id, age_bucket) AS n,
           sum(top_decile_label) OVER (PARTITION BY model, group_type, group_id, age_bucket) AS pos
    FROM long
), per_group AS (
    SELECT model, group_type, group_id, age_bucket, any_value(n) AS group_size, any_value(pos) AS pos,
           sum(CASE WHEN r <= 10 THEN useful / log2(r + 1) ELSE 0 END) AS dcg,
           sum(CASE WHEN ri <= 10 THEN useful / log2(ri + 1) ELSE 0 END) AS idcg,
           sum(CASE WHEN r <= 10 THEN top_decile_label ELSE 0 END) AS hits
    FROM ranked GROUP BY model, group_type, group_id, age_bucket
)
SELECT model, group_type, group_id, age_bucket, group_size, CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0.0 END AS ndcg_at_10,
       CASE WHEN pos > 0 THEN hits / pos END AS recall_at_10_top_decile
FROM per_group WHERE group_size >= 2
"""
