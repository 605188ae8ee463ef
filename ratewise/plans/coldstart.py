"""Cold-start jobs: cohorts at the temporal split dates, early signals, popularity baselines, candidate sets,
labels and evaluation summaries.

The as-of dates are the cut dates of the recommended temporal split (strict: no split, no job).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import coldstart as D
from ratewise.operators import curate
from ratewise.operators import history as H
from ratewise.operators.audits import GateFailure
from ratewise.plans.curation import fact_of, saved_fact_of
from ratewise.session import cut_lineage
from ratewise.sources.tables import Tables


FACT_COLUMNS = ("review_id", "user_id", "business_id", "review_stars", "review_date", "city", "categories")


@dataclass
class ColdStart:
    """The cold-start tables of one data folder, built lazily and shared between jobs."""

    t: Tables
    k: int = 100
    cap: int = 0
    primary_k: int = 0

    @cached_property
    def fact(self) -> DataFrame:
        """The columns of the curated fact that cohorts, baselines, lists and labels read, materialised once per folder."""
        return saved_fact_of(self.t, FACT_COLUMNS)

    @cached_property
    def texts(self) -> DataFrame:
        """The fact with text lengths, for the two tables that need them."""
        return self.fact if self.t.has("fact") else fact_of(self.t)

    @cached_property
    def dates(self) -> DataFrame:
        t1, t2 = H.choose_cut_dates(H.split_candidates(self.fact), strict=True)
        return D.asof_dates(self.fact, t1, t2)

    @cached_property
    def business_cohorts(self) -> DataFrame:
        return D.business_cohorts(self.fact, self.t.business, self.dates)

    @cached_property
    def user_cohorts(self) -> DataFrame:
        return D.user_cohorts(self.fact, self.t.tip, self.dates, self.primary_k)

    @cached_property
    def early_signals(self) -> DataFrame:
        return D.business_early_signals(self.business_cohorts, self.t.business, self.texts, self.t.tip,
                                        curate.checkin_expand(self.t.checkin), self.dates)

    @cached_property
    def warmup(self) -> DataFrame:
        return D.user_warmup(self.user_cohorts, self.texts, self.dates)

    @cached_property
    def popularity(self) -> DataFrame:
        """The full popularity ranks."""
        return D.popularity_asof(self.fact, self.t.business, self.dates)

    @cached_property
    def pool(self) -> DataFrame:
        """The first k ranks, materialised once: both candidate builders read them in several branches."""
        return cut_lineage(D.popularity_asof(self.fact, self.t.business, self.dates, most=self.k))

    @cached_property
    def business_candidates(self) -> DataFrame:
        return D.business_candidates(self.business_cohorts, self.t.business, self.pool, self.fact, self.dates, self.k, self.cap)

    @cached_property
    def user_candidates(self) -> DataFrame:
        return D.user_candidates(self.user_cohorts, self.t.business, self.pool, self.fact, self.dates, self.k, self.cap)

    @cached_property
    def evals(self) -> DataFrame:
        return D.eval_cohorts(self.business_candidates, self.user_candidates)


def _cs(spark: SparkSession, data_dir: str) -> ColdStart:
    return ColdStart(Tables(spark, data_dir))


def review_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed business: review span, total and days to its 3rd, 5th and 10th review."""
    t = Tables(spark, data_dir)
    return D.review_milestones(fact_of(t), t.business)


def accrual_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days from a business's first review to its n-th review, n = 1..10."""
    return D.accrual_curve(fact_of(Tables(spark, data_dir)))


def milestone_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days businesses take to their third, fifth and tenth review, as cumulative shares."""
    return D.milestone_ecdf(fact_of(Tables(spark, data_dir)))


def business_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business at both cut dates, labelled by how many curated reviews it had before the date."""
    return _cs(spark, data_dir).business_cohorts


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reviewing or tipping user at both cut dates, labelled by prior interactions."""
    return _cs(spark, data_dir).user_cohorts


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses and users per cohort label and date."""
    cs = _cs(spark, data_dir)
    return D.cohort_sizes(cs.business_cohorts, cs.user_cohorts)


def business_early_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing attributes and pre-date review, tip and check-in activity of each business cohort row."""
    return _cs(spark, data_dir).early_signals


def user_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's pre-date categories, cities, stars, lengths and businesses."""
    return _cs(spark, data_dir).warmup


def cohort_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each early-signal and warm-up feature is present, per cohort label."""
    cs = _cs(spark, data_dir)
    return D.cohort_feature_coverage(cs.early_signals, "D1", D.BUSINESS_FEATURES).unionByName(
        D.cohort_feature_coverage(cs.warmup, "D2", D.USER_FEATURES)
    )


def popularity_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses ranked by prior popularity per city and per category at both cut dates."""
    return _cs(spark, data_dir).popularity


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each city's prior reviews held by its ten most-reviewed businesses, top cities per date."""
    return D.popularity_concentration(_cs(spark, data_dir).popularity)


def business_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity candidate lists for businesses, labelled by a review in the label window."""
    return _cs(spark, data_dir).business_candidates


def user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity candidate lists for new users without businesses they already reviewed, with the next review as label."""
    return _cs(spark, data_dir).user_candidates


def user_candidates_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity candidate lists for users with two or three earlier interactions, from the cities and categories they know."""
    return ColdStart(Tables(spark, data_dir), primary_k=D.FEW).user_candidates


def candidate_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit that no user candidate is a business the user reviewed before the date; a FAIL stops the job."""
    cs = _cs(spark, data_dir)
    found = cut_lineage(D.candidate_contamination(cs.user_candidates, cs.fact))
    if found.first()["status"] == "FAIL":
        raise GateFailure("candidates hold businesses that their users had reviewed before")
    return found


def eval_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One evaluation record per candidate set with its label and size."""
    return _cs(spark, data_dir).evals


def cold_start_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subtrack, date and cohort label: entities with candidates, their label rate and list size."""
    return D.eval_summary(_cs(spark, data_dir).evals)


def activity_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical distribution of prior review counts per subtrack and date."""
    cs = _cs(spark, data_dir)
    return D.activity_ecdf(cs.business_cohorts, cs.user_cohorts)
