"""Disparity-audit jobs: subgroups, coverage, star and vote gaps, KS tests, Simpson reversals, concentration,
proxies, fairness metrics, mitigation priorities and small-group findings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import disparity as E
from ratewise.plans.curation import fact_of, saved_fact_of
from ratewise.session import cut_lineage
from ratewise.sources.tables import Tables


# What the audit reads of the curated fact; only proxy features read text lengths too.
FACT_COLUMNS = ("review_id", "user_id", "business_id", "review_stars", "review_date", "useful")


@dataclass
class Audit:
    """The disparity tables of one data folder, built lazily and shared between jobs."""

    t: Tables

    @cached_property
    def fact(self) -> DataFrame:
        return saved_fact_of(self.t, FACT_COLUMNS)

    @cached_property
    def groups(self) -> DataFrame:
        """Subgroups of every business, materialised once: every audit table joins them."""
        return cut_lineage(E.subgroups(self.t.business, self.fact))

    @cached_property
    def coverage(self) -> DataFrame:
        return E.subgroup_coverage(self.fact, self.groups)

    @cached_property
    def stars(self) -> DataFrame:
        return E.star_disparity(self.fact, self.groups)

    @cached_property
    def useful(self) -> DataFrame:
        return E.usefulness_disparity(self.fact, self.groups)

    @cached_property
    def ks(self) -> DataFrame:
        return E.pairwise_ks(self.fact, self.groups)

    @cached_property
    def imbalance(self) -> DataFrame:
        return E.imbalance(self.coverage)

    @cached_property
    def proxies(self) -> DataFrame:
        return E.proxy_correlations(E.proxy_features(self.fact if self.t.has("fact") else fact_of(self.t)), self.groups)

    @cached_property
    def fairness(self) -> DataFrame:
        return E.fairness_metrics(self.stars, self.useful, self.coverage, self.ks)


def _a(spark: SparkSession, data_dir: str) -> Audit:
    return Audit(Tables(spark, data_dir))


def subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business with its city, primary category, price tier and review-volume tier."""
    return _a(spark, data_dir).groups


def subgroup_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses per subgroup of each dimension, small groups suppressed."""
    return E.subgroup_sizes(_a(spark, data_dir).groups)


def subgroup_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-tier coverage and the number of populated dimensions."""
    return E.subgroup_diagnostics(_a(spark, data_dir).groups)


def subgroup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed businesses, reviews, users, mean stars and votes per subgroup."""
    return _a(spark, data_dir).coverage


def coverage_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews left after small-group suppression, per dimension."""
    a = _a(spark, data_dir)
    return E.coverage_retention(a.coverage, a.fact, a.groups)


def star_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star distribution per subgroup."""
    return _a(spark, data_dir).stars


def subgroup_star_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of each star value per subgroup."""
    a = _a(spark, data_dir)
    return E.subgroup_star_share(a.fact, a.groups)


def usefulness_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote distribution per subgroup with visibility-desert flags."""
    return _a(spark, data_dir).useful


def pairwise_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS tests of star distributions between the largest subgroups of each dimension."""
    return _a(spark, data_dir).ks


def simpson_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """City pairs whose overall star gap reverses inside a shared category."""
    a = _a(spark, data_dir)
    return E.simpson_flags(a.fact, a.groups, a.ks)


def imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini and top/bottom shares of reviews and businesses across subgroups."""
    return _a(spark, data_dir).imbalance


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lorenz points of review volume across subgroups."""
    return E.lorenz_curve(_a(spark, data_dir).coverage)


def proxy_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity features that correlate with subgroup membership."""
    return _a(spark, data_dir).proxies.drop("subgroup_type")


def disparity_audit_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: star and vote parity gaps, coverage parity ratio and the largest KS gap."""
    return _a(spark, data_dir).fairness


def mitigation_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged gaps, proxies and the worst concentration, ranked for mitigation."""
    a = _a(spark, data_dir)
    return E.mitigation_priority(a.fairness, a.proxies, a.imbalance)


def small_group_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts under the minimum group size left in the published disparity tables."""
    a = _a(spark, data_dir)
    return E.small_group_audit({
        "subgroup_sizes": E.subgroup_sizes(a.groups), "subgroup_coverage": a.coverage,
        "star_disparity": a.stars, "usefulness_disparity": a.useful,
    })
