"""Usefulness-ranking jobs: vote profiles, ranking groups, labels, feasibility and per-group ranking metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import curate
from ratewise.operators import usefulness as U
from ratewise.plans.curation import fact_of
from ratewise.session import cut_lineage
from ratewise.sources.tables import Tables

# Qualifying groups an age bucket needs before it is recommended for modelling.
MIN_GROUPS = 1000
# Qualifying groups an age bucket needs for labels and for the correlates of votes.
LABEL_MIN_GROUPS = 1


class NoRecommendedBucket(RuntimeError):
    """No age bucket has enough qualifying ranking groups to build labels."""


# What groups and labels read of the snapshot.
GROUP_COLUMNS = ("review_id", "business_id", "primary_category", "age_bucket", "useful")


def snapshot_plan(t: Tables) -> DataFrame:
    """The usefulness snapshot of a data folder's tables as a plan, for jobs that read a few of its columns once."""
    snap_date = curate.snapshot_reference(t.review, t.tip)
    return U.usefulness_snapshot(curate.fact_snapshot(fact_of(t), t.business, t.reviewer), snap_date)


def snapshot_of(t: Tables, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The snapshot, or the named columns of it, materialised once for the jobs that branch on it."""
    return t.shared(f"usefulness_snapshot {columns}", lambda: cut_lineage(snapshot_plan(t).select(*columns or ["*"])))


def _snap(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_plan(Tables(spark, data_dir))


def _grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_of(Tables(spark, data_dir), GROUP_COLUMNS)


def usefulness_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated reviews with votes, age at the snapshot date and grouping columns."""
    return _snap(spark, data_dir)


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote and age checks of the curated fact before vote filtering."""
    t = Tables(spark, data_dir)
    return U.snapshot_quality(fact_of(t), curate.snapshot_reference(t.review, t.tip))


def vote_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per exact useful-vote count."""
    return U.vote_distribution(_snap(spark, data_dir))


def vote_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per useful-vote band with percentage shares."""
    return U.vote_buckets(_snap(spark, data_dir))


def category_zero_fraction(spark: SparkSession, data_dir: str, min_n: int = 1000) -> DataFrame:
    """Zero-vote share and mean votes per large primary category."""
    return U.category_zero_fraction(_snap(spark, data_dir), min_n)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per age in days."""
    return U.age_distribution(_snap(spark, data_dir))


def age_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote statistics per age bucket."""
    return U.age_effect(_snap(spark, data_dir))


def useful_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean votes per age bucket and star value or elite flag."""
    return U.useful_by_segment(_snap(spark, data_dir))


def ranking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate ranking groups with tie counts and whether each qualifies."""
    return U.ranking_groups(_snap(spark, data_dir))


def group_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many candidate ranking groups there are of each size."""
    return U.group_size_histogram(cut_lineage(U.ranking_groups(_snap(spark, data_dir))))


def recommended_buckets(spark: SparkSession, data_dir: str, min_groups: int = MIN_GROUPS) -> DataFrame:
    """Age buckets with enough qualifying ranking groups."""
    return U.recommended_buckets(U.ranking_groups(_snap(spark, data_dir)), min_groups)


def labels_of(snap: DataFrame, groups: DataFrame, min_groups: int = MIN_GROUPS, check: bool = True) -> DataFrame:
    """Usefulness labels; with ``check`` the job stops when no age bucket is recommended."""
    if check:
        buckets = U.recommended_buckets(groups, min_groups)
        if buckets.where("recommended_for_modeling").limit(1).count() == 0:
            raise NoRecommendedBucket(f"no age bucket has {min_groups} qualifying ranking groups")
    return U.usefulness_labels(snap, groups)


def usefulness_label_track(spark: SparkSession, data_dir: str, min_groups: int = LABEL_MIN_GROUPS) -> DataFrame:
    """Within-group ranking labels of every review in a qualifying business or category group."""
    snap = _grouping(spark, data_dir)
    return labels_of(snap, U.ranking_groups(snap), min_groups)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _grouping(spark, data_dir)
    return U.usefulness_labels(snap, U.ranking_groups(snap))


def label_scheme_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label schemes compared on balance, degeneracy and ties, with a primary and secondary choice."""
    return U.label_scheme_summary(_labels(spark, data_dir))


def label_scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated reviews and missing age buckets among the labels."""
    return U.label_scope_audit(_labels(spark, data_dir))


def group_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per labelled group, in closed form."""
    return U.group_pair_counts(_labels(spark, data_dir))


def pairwise_stats(spark: SparkSession, data_dir: str, min_groups: int = MIN_GROUPS) -> DataFrame:
    """Pairwise training feasibility per group type and age bucket."""
    return U.pairwise_stats(U.group_pair_counts(_labels(spark, data_dir)), min_groups)


def listwise_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listwise training feasibility per group type and age bucket."""
    snap = _grouping(spark, data_dir)
    groups = U.ranking_groups(snap)
    return U.listwise_stats(U.group_pair_counts(U.usefulness_labels(snap, groups)), groups)


def _bucketed(spark: SparkSession, data_dir: str, min_groups: int):
    t = Tables(spark, data_dir)
    return snapshot_plan(t), U.recommended_buckets(U.ranking_groups(snapshot_of(t, GROUP_COLUMNS)), min_groups)


def numeric_correlates(spark: SparkSession, data_dir: str, min_groups: int = LABEL_MIN_GROUPS) -> DataFrame:
    """Pearson correlation of votes with numeric features per recommended bucket."""
    return U.numeric_correlates(*_bucketed(spark, data_dir, min_groups))


def binary_effects(spark: SparkSession, data_dir: str, min_groups: int = LABEL_MIN_GROUPS) -> DataFrame:
    """Mean-vote differences of flagged and unflagged reviews per recommended bucket."""
    return U.binary_effects(*_bucketed(spark, data_dir, min_groups))


def category_effects(spark: SparkSession, data_dir: str, min_groups: int = LABEL_MIN_GROUPS, k: int = 5) -> DataFrame:
    """Relative mean votes of each bucket's largest categories."""
    return U.category_effects(*_bucketed(spark, data_dir, min_groups), k)


def group_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled group's stable hashed split."""
    return U.group_hash_split(_labels(spark, data_dir))


# Comparator scores of the ranking evaluation: (model name, score column).
COMPARATORS = [("text_length_only", "text_word_count"), ("review_stars_only", "review_stars")]


SCORED_COLUMNS = tuple(column for _, column in COMPARATORS)


def scored_labels(snap: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels with the comparators' scores beside them."""
    return labels.join(snap.select("review_id", *SCORED_COLUMNS), "review_id")


def ranking_group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG@10 and top-decile recall@10 per group for the length-only and stars-only comparators."""
    snap = snapshot_of(Tables(spark, data_dir), (*GROUP_COLUMNS, *SCORED_COLUMNS))
    # Six branches (group sizes, top by score, top by votes, for two scores) read the labelled rows:
    # they are materialised once in the checkpoint folder instead of being rebuilt per branch.
    scored = cut_lineage(scored_labels(snap, U.usefulness_labels(snap, U.ranking_groups(snap))))
    parts = [U.ranking_group_metrics(scored, col, name) for name, col in COMPARATORS]
    return parts[0].unionByName(parts[1])


def vote_profile_tables(snap: DataFrame) -> dict[str, DataFrame]:
    """The vote, age and category profile tables of a snapshot."""
    return {
        "vote_distribution": U.vote_distribution(snap),
        "vote_buckets": U.vote_buckets(snap),
        "category_zero_fraction": U.category_zero_fraction(snap),
        "age_distribution": U.age_distribution(snap),
        "age_effect": U.age_effect(snap),
    }
