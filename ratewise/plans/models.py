"""Model jobs: the star-rating model on the temporal split and the usefulness ranker on hashed group splits."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import ablation as A
from ratewise.operators import curate
from ratewise.operators import disparity as E
from ratewise.operators import history as H
from ratewise.operators import models as M
from ratewise.operators import usefulness as U
from ratewise.plans import ranking
from ratewise.plans.curation import fact_of, saved_fact_of
from ratewise.plans.rating import temporal_split_of
from ratewise.session import cut_lineage, run_folder
from ratewise.sources.sinks import parquet_sink
from ratewise.sources.tables import Tables

# Boosting rounds of both models.
ROUNDS = 200
# What the features, the history and the split of a review read of the fact.
FACT_COLUMNS = (
    "review_id", "user_id", "business_id", "review_date", "review_stars", "text_char_count", "text_word_count", "user_tenure_days",
    "review_year", "review_month", "latitude", "longitude", "categories",
)


def features_of(t: Tables) -> DataFrame:
    """Rating features of a folder."""
    fact = saved_fact_of(t, FACT_COLUMNS)
    return M.rating_features(fact, H.rating_history(fact), temporal_split_of(fact))


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen leak-free features per curated review, with stars and split."""
    return features_of(Tables(spark, data_dir))


@dataclass
class RatingModel:
    """The rating model of a data folder: its training rows, and the later rows with their prediction."""

    t: Tables
    seed: int = 42
    rounds: int = ROUNDS
    # At most so many training rows, those with the smallest hash of review_id; None takes all.
    most_rows: int | None = None

    @cached_property
    def features(self) -> DataFrame:
        """The features, materialised: training, scoring and the naive baselines read them."""
        return cut_lineage(features_of(self.t))

    @cached_property
    def train(self) -> DataFrame:
        rows = self.features.where(F.col("split") == "train")
        return rows if self.most_rows is None else M.hash_cap(rows, "review_id", self.most_rows)

    @cached_property
    def scored(self) -> DataFrame:
        """Every validation and test row with its prediction, clipped to [1, 5]."""
        model = M.fit(self.train, M.RATING_FEATURES, "review_stars", self.seed, self.rounds)
        later = M.score(model, self.features.where(F.col("split") != "train"), M.RATING_FEATURES)
        return cut_lineage(later.withColumn("prediction", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction")))))

    @property
    def predictions(self) -> DataFrame:
        return self.scored.select("review_id", "split", "review_stars", F.col("prediction").alias("predicted_stars"))


def rating_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42, rounds: int = ROUNDS, most_rows: int | None = None) -> DataFrame:
    """Fits boosted trees on train rows and returns MAE, RMSE and within-one-star accuracy against naive baselines.

    Writes the per-row predictions (``rating_predictions``) and the metrics (``rating_metrics``).
    """
    out_dir = out_dir or run_folder(spark, "rating_model_job")
    model = RatingModel(Tables(spark, data_dir), seed, rounds, most_rows)
    parquet_sink(model.predictions, f"{out_dir}/rating_predictions")
    return parquet_sink(M.regression_metrics(model.scored, model.train), f"{out_dir}/rating_metrics")


def rating_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted stars of every validation and test review; also writes their calibration per split and star value."""
    out_dir = out_dir or run_folder(spark, "rating_predictions")
    found = parquet_sink(RatingModel(Tables(spark, data_dir)).predictions, f"{out_dir}/rating_predictions")
    parquet_sink(M.calibration(found), f"{out_dir}/calibration")
    return found


def fairness_mitigation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Errors of the rating model per business subgroup on test rows, before and after a correction learned on validation rows.

    Also writes the corrections (``corrections``) and the gap between the highest and lowest mean error of each dimension (``gaps``).
    """
    out_dir = out_dir or run_folder(spark, "fairness_mitigation_job")
    t = Tables(spark, data_dir)
    fact = fact_of(t).select("review_id", "business_id")
    groups = E.subgroups_long(E.subgroups(t.business, fact), E.MITIGATED)
    errors = cut_lineage(RatingModel(t).predictions.join(fact, "review_id").join(groups, "business_id"))
    corrections = parquet_sink(E.error_corrections(errors), f"{out_dir}/corrections")
    found = parquet_sink(E.corrected_errors(errors, corrections), f"{out_dir}/mitigation")
    parquet_sink(E.error_gaps(found), f"{out_dir}/gaps")
    return found


def rating_ablation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Errors of four models of the same kind on the same rows: from history, business attributes, text, and all of these.

    Writes the per-row predictions (without text) and the result.
    """
    out_dir = out_dir or run_folder(spark, "rating_ablation_job")
    t = Tables(spark, data_dir)
    attributes = curate.business_attributes(t.business).select("business_id", "price_range", "attribute_count")
    places = fact_of(t).select("review_id", "business_id").join(attributes, "business_id").drop("business_id")
    rows = cut_lineage(features_of(t).join(places, "review_id").join(A.word_vectors(t.review), "review_id"))
    predictions = parquet_sink(A.ablation_predictions(rows), f"{out_dir}/predictions")
    return parquet_sink(A.ablation_errors(predictions), f"{out_dir}/errors")


def ranking_rows(t: Tables) -> DataFrame:
    """Labelled reviews with the ranker's features and their group's hashed split."""
    snap = ranking.snapshot_of(t)
    labels = U.usefulness_labels(snap, U.ranking_groups(snap))
    fact = fact_of(t).select("review_id", "review_year", "review_month", "latitude", "longitude")
    feats = snap.select("review_id", "text_char_count", "text_word_count", "review_stars", "fans", "user_tenure_days",
                        "is_open", "elite_flag").join(fact, "review_id")
    splits = U.group_hash_split(labels).select(*U.GROUP_KEY, "split")
    return labels.join(feats, "review_id").join(splits, U.GROUP_KEY)


def ranking_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42, rounds: int = ROUNDS) -> DataFrame:
    """Fits the ranker on train groups and evaluates it and two comparators per split and age bucket.

    Writes the per-row scores (``ranking_scores``) and the evaluation (``ranking_eval``).
    """
    out_dir = out_dir or run_folder(spark, "ranking_model_job")
    # Rows are read by training and scoring, the scores by three evaluations: both are materialised.
    rows = cut_lineage(ranking_rows(Tables(spark, data_dir)))
    model = M.fit(rows.where(F.col("split") == "train"), M.RANKING_FEATURES, "within_group_percentile", seed, rounds)
    scored = M.score(model, rows, M.RANKING_FEATURES).withColumnRenamed("prediction", "model_score")
    scored = parquet_sink(scored.select("review_id", *U.GROUP_KEY, "split", "useful", "top_decile_label", "model_score",
                                        "text_word_count", "review_stars"), f"{out_dir}/ranking_scores")
    per_group = M.group_metrics_by_split(scored, [("gbt", "model_score"), *ranking.COMPARATORS])
    return parquet_sink(M.ranking_eval(per_group), f"{out_dir}/ranking_eval")
