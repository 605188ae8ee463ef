"""Drift jobs: coverage, time bins, sentiment, keyword trends, topics, drift tests, closures and check-ins.

Text analyses read every curated review with non-blank text (the sample size is left open), so results
cover the whole data set rather than a capped draw.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import curate
from ratewise.operators import drift as C
from ratewise.operators import shifts
from ratewise.plans.curation import fact_of
from ratewise.session import cut_lineage, run_folder
from ratewise.sources.sinks import guarded_sink
from ratewise.sources.tables import Tables


def texts_of(t: Tables, n: int | None = None, seed: int = 42) -> DataFrame:
    """Curated reviews with non-blank text (all of them unless a sample size is given)."""
    return curate.text_sample(t.review, fact_of(t), n, seed)


def told_of(t: Tables, facts: list[Column], n: int | None = None, seed: int = 42) -> DataFrame:
    """Curated reviews with non-blank text (all by default), given by ``facts`` about the text instead of the text itself."""
    return curate.text_facts(t.review, t.business, t.reviewer, facts, n, seed)


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def coverage_of(t: Tables) -> DataFrame:
    """City coverage of a folder, built once per folder."""
    return t.shared("city_coverage", lambda: C.city_coverage(fact_of(t), t.business))


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review and catalogue coverage per raw city spelling, with the analyzable flag."""
    return coverage_of(_t(spark, data_dir))


def state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """City coverage rolled up to states."""
    return C.state_coverage(coverage_of(_t(spark, data_dir)))


def city_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities written with several raw spellings."""
    return C.city_variants(fact_of(_t(spark, data_dir)))


def city_month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per city and month with stable-bin flags."""
    return C.city_month_volume(fact_of(_t(spark, data_dir)))


def city_quarter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per city and quarter with stable-bin flags."""
    return C.city_quarter_volume(C.city_month_volume(fact_of(_t(spark, data_dir))))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, non-ASCII and HTML-artifact metrics of the review texts."""
    return C.text_quality(told_of(_t(spark, data_dir), C.quality_facts(F.col("text"))))


def language_mix(spark: SparkSession, data_dir: str, detector: Callable[[Column], Column] = C.ascii_language) -> DataFrame:
    """Share of texts per language, as ``detector`` tells it from the text column (by the ASCII rule by default)."""
    return C.language_mix(told_of(_t(spark, data_dir), [detector(F.col("text")).alias("language")]))


def _scores(t: Tables, scorer: Callable[[Column], Column], n: int | None = None, seed: int = 42) -> DataFrame:
    told = told_of(t, [scorer(F.col("text")).alias("sentiment")], n, seed)
    return told.select("review_id", "business_id", "review_stars", "review_date", "city", "state", "sentiment")


def scored_of(t: Tables) -> DataFrame:
    """Sentiment of every curated text, materialised once (ids and scores only, no text)."""
    return t.shared("sentiment", lambda: cut_lineage(_scores(t, C.lexicon_sentiment)))


def sentiment_score(spark: SparkSession, data_dir: str, scorer: Callable[[Column], Column] = C.lexicon_sentiment) -> DataFrame:
    """Sentiment of every curated text, as ``scorer`` tells it from the text column (by the built-in lexicon by default)."""
    return _scores(_t(spark, data_dir), scorer)


def monthly_sentiment_of(t: Tables) -> DataFrame:
    """Sentiment per analyzable city and month of a folder."""
    return C.sentiment_by_city_month(scored_of(t), coverage_of(t))


def sentiment_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of sentiment per analyzable city and month."""
    return monthly_sentiment_of(_t(spark, data_dir))


def sentiment_star_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman agreement of sentiment with stars, per review and per city-month."""
    t = _t(spark, data_dir)
    return C.sentiment_star_spearman(scored_of(t), monthly_sentiment_of(t))


def trends_of(t: Tables) -> DataFrame:
    """Keyword trends of a folder."""
    return C.keyword_trends(told_of(t, C.keyword_facts(F.col("text"))), coverage_of(t))


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly share of reviews mentioning each topic keyword per city and category."""
    return trends_of(_t(spark, data_dir))


def top_keyword_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly trend of the four most mentioned topic keywords."""
    return C.top_keyword_series(cut_lineage(trends_of(_t(spark, data_dir))))


def topic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend tests of each city's keyword shares."""
    return C.topic_drift(trends_of(_t(spark, data_dir)))


def topic_clusters(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """TF-IDF k-means topics of the review texts with their top terms."""
    return C.topic_clusters(texts_of(_t(spark, data_dir)), seed)


def drift_of(t: Tables) -> DataFrame:
    """Sentiment drift per city of a folder."""
    return C.sentiment_drift(monthly_sentiment_of(t))


def sentiment_drift_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city key, the linear drift of monthly mean sentiment and its significance."""
    return drift_of(_t(spark, data_dir))


def lifecycle_of(t: Tables) -> DataFrame:
    """Closure candidates of a folder."""
    return C.closure_candidates(fact_of(t), t.business, curate.snapshot_reference(t.review, t.tip))


def closure_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed businesses with their review span and closure flag."""
    return lifecycle_of(_t(spark, data_dir))


def city_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Openings, closure candidates and significant drifts per city."""
    t = _t(spark, data_dir)
    return C.city_events(lifecycle_of(t), drift_of(t))


def open_close_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly openings and closures, zero-filled."""
    return C.open_close_timeline(lifecycle_of(_t(spark, data_dir)))


def checkins_monthly_of(t: Tables) -> DataFrame:
    """Check-ins per city and month of a folder."""
    return C.checkin_monthly(curate.checkin_expand(t.checkin), t.business)


def checkin_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per city and month."""
    return checkins_monthly_of(_t(spark, data_dir))


def checkin_sentiment_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-month and lagged correlations of check-ins with sentiment per city."""
    t = _t(spark, data_dir)
    return C.checkin_sentiment_corr(checkins_monthly_of(t), monthly_sentiment_of(t))


def top_city_series(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Monthly volume and sentiment of the five heaviest cities."""
    return C.top_city_series(monthly_sentiment_of(_t(spark, data_dir)), n)


def sentiment_by_star(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Lexicon sentiment per star rating over curated texts (all of them unless a sample size is given)."""
    return C.sentiment_by_star(_scores(_t(spark, data_dir), C.lexicon_sentiment, n, seed))


def sentiment_shift_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Months in which a city's sentiment moved to a new lasting level, with the openings and closures leading up to them.

    Writes the shifts; a table with a text column would be refused.
    """
    t = _t(spark, data_dir)
    found = shifts.with_lifecycle(shifts.sentiment_shifts(monthly_sentiment_of(t)), lifecycle_of(t))
    return guarded_sink(found, f"{out_dir or run_folder(spark, 'sentiment_shift_job')}/sentiment_shifts")
