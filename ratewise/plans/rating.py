"""Rating-history jobs: leak-free history features, profiles, temporal splits and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import history as H
from ratewise.plans.curation import fact_of
from ratewise.sources.tables import Tables


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_of(Tables(spark, data_dir))


def rating_history_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every curated review with its reviewer's and business's history from strictly earlier dates."""
    return H.rating_history(_fact(spark, data_dir))


def history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per depth of the reviewer's earlier history."""
    return H.history_depth(H.rating_history(_fact(spark, data_dir)))


def stars_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated reviews per year, month and star value."""
    return H.stars_by_month(_fact(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review volume with star mean and spread."""
    return H.monthly_volume(_fact(spark, data_dir))


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length statistics per star value."""
    return H.text_length_stats(_fact(spark, data_dir))


def star_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each star value per year, zeros filled."""
    return H.star_share(_fact(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of review word counts capped at 1,000 words, 100 bins."""
    return H.value_histogram(_fact(spark, data_dir), "text_word_count", bins=100, cap=1000)


def length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of word counts per star value."""
    return H.length_quartiles(_fact(spark, data_dir))


def attribute_completeness(spark: SparkSession, data_dir: str, by: str = "city", top_n: int = 15) -> DataFrame:
    """Attribute fill rates for the largest cities."""
    return H.attribute_completeness(Tables(spark, data_dir).business, by, top_n)


def split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four candidate temporal splits with their balance and the recommended one."""
    return H.split_candidates(_fact(spark, data_dir))


def split_star_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star distribution inside each split of each candidate."""
    fact = _fact(spark, data_dir)
    return H.split_star_balance(fact, H.split_candidates(fact))


def cut_dates(fact: DataFrame, strict: bool = True):
    """(t1, t2) of the recommended temporal split."""
    return H.choose_cut_dates(H.split_candidates(fact), strict=strict)


def temporal_split_of(fact: DataFrame) -> DataFrame:
    """The recommended temporal split of a fact."""
    t1, t2 = cut_dates(fact)
    return H.temporal_split(fact, t1, t2)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated review's train, validation or test split."""
    return temporal_split_of(_fact(spark, data_dir))


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-business pairs present in more than one split."""
    fact = _fact(spark, data_dir)
    return H.split_overlap(fact, temporal_split_of(fact))


def feature_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews per split with each model feature present."""
    fact = _fact(spark, data_dir)
    return H.feature_availability(fact, temporal_split_of(fact), H.rating_history(fact))


def attribute_completeness_by_category(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """Fill rate of every attribute for the largest primary categories."""
    return H.attribute_completeness(Tables(spark, data_dir).business, "primary_category", top_n)


def nonempty_text_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall share of curated reviews with text, with a warning under 0.99."""
    return H.nonempty_text_rate(_fact(spark, data_dir))
