"""Baseline models: leak-free rating features, a boosted-tree star-rating model against naive baselines,
and a usefulness ranker evaluated per group against length-only and stars-only comparators.

Fitting and scoring run on the executors (``ratewise.operators.boosting``). Missing-value handling (median imputation plus a
missing flag per feature) is fitted on training rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.windows import smallest_n
from ratewise.operators.boosting import fit as fit
from ratewise.operators.boosting import score as score
from ratewise.operators.usefulness import GROUP_KEY, ranking_group_metrics

RATING_FEATURES = [
    "text_char_count", "text_word_count", "user_tenure_days", "review_year", "review_month", "latitude", "longitude",
    "user_prior_review_count", "user_prior_avg_stars", "user_prior_std_stars", "biz_prior_review_count",
    "biz_prior_avg_stars", "biz_prior_std_stars", "category_count", "is_first_review",
]
RANKING_FEATURES = [
    "text_char_count", "text_word_count", "review_stars", "fans", "user_tenure_days", "is_open", "elite_flag",
    "review_year", "review_month", "latitude", "longitude",
]


def category_count(categories: str = "categories") -> F.Column:
    """Commas + 1 in the category list; 0 when it is NULL or blank after trimming."""
    c = F.col(categories)
    blank = c.isNull() | (F.trim(c) == "")
    return F.when(blank, F.lit(0)).otherwise(F.size(F.split(c, ",", -1))).cast("int")


def hash_cap(df: DataFrame, id_col: str, n: int) -> DataFrame:
    """The n rows whose ids have the smallest MD5 hash: a repeatable training cap that needs no sort of all rows."""
    u = F.conv(F.substring(F.md5(F.col(id_col).cast("string")), 1, 13), 16, 10).cast("double") / float(16 ** 13)
    return smallest_n(df.withColumn("_u", u), n, "_u", id_col).drop("_u")


def rating_features(fact: DataFrame, history: DataFrame, splits: DataFrame) -> DataFrame:
    """The fifteen leak-free features of each curated review with its stars and temporal split."""
    hist = history.select("review_id", "user_prior_review_count", "user_prior_avg_stars", "user_prior_std_stars",
                          "biz_prior_review_count", "biz_prior_avg_stars", "biz_prior_std_stars")
    df = fact.join(hist, "review_id").join(splits.select("review_id", "split"), "review_id")
    first = F.coalesce(F.col("user_prior_review_count"), F.lit(0)) == 0
    return df.select(
        "review_id", "split", "review_stars", "text_char_count", "text_word_count", "user_tenure_days", "review_year",
        "review_month", "latitude", "longitude", "user_prior_review_count", "user_prior_avg_stars", "user_prior_std_stars",
        "biz_prior_review_count", "biz_prior_avg_stars", "biz_prior_std_stars", category_count().alias("category_count"),
        first.alias("is_first_review"),
    )


def regression_metrics(scored: DataFrame, train: DataFrame, splits: tuple[str, ...] = ("validation", "test")) -> DataFrame:
    """MAE, RMSE and within-one-star accuracy per model and split, predictions clipped to [1, 5].

    The naive models predict the training mean or median of stars for every row.
    """
    naive = train.agg(F.avg("review_stars").alias("_mean"), F.median("review_stars").alias("_median"))
    # One-row table of the two training statistics.
    rows = scored.where(F.col("split").isin(*splits)).crossJoin(F.broadcast(naive))
    models = F.explode(F.array(
        F.struct(F.lit("gbt").alias("model"), F.col("prediction").alias("pred")),
        F.struct(F.lit("naive_mean").alias("model"), F.col("_mean").alias("pred")),
        F.struct(F.lit("naive_median").alias("model"), F.col("_median").alias("pred")),
    ))
    long = rows.select("split", "review_stars", models.alias("_m")).select("_m.model", "split", "review_stars", "_m.pred")
    err = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("pred"))) - F.col("review_stars")
    return long.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.abs(err) <= 1.0, 1.0).otherwise(0.0)).alias("within_1_star_accuracy"),
    )


def calibration(predictions: DataFrame) -> DataFrame:
    """Reviews and mean prediction per split and star value."""
    return predictions.groupBy("split", "review_stars").agg(F.count(F.lit(1)).alias("review_count"), F.avg("predicted_stars").alias("mean_prediction"))


def ranking_eval(metrics: DataFrame) -> DataFrame:
    """Per model, split and age bucket: groups, mean NDCG@10 and mean recall@10 (groups without positives skipped).

    'ALL' is the unweighted mean of the bucket means.
    """
    per = metrics.groupBy("model", "split", "age_bucket").agg(
        F.count(F.lit(1)).alias("represented_groups"), F.avg("ndcg_at_10").alias("ndcg_at_10"),
        F.avg("recall_at_10_top_decile").alias("recall_at_10_top_decile"),
    )
    overall = per.groupBy("model", "split").agg(
        F.sum("represented_groups").alias("represented_groups"), F.avg("ndcg_at_10").alias("ndcg_at_10"),
        F.avg("recall_at_10_top_decile").alias("recall_at_10_top_decile"),
    ).select("model", "split", F.lit("ALL").alias("age_bucket"), "represented_groups", "ndcg_at_10", "recall_at_10_top_decile")
    return per.unionByName(overall)


def group_metrics_by_split(scored: DataFrame, models: list[tuple[str, str]]) -> DataFrame:
    """Per-group metrics of every (model, score column), with each group's split."""
    parts = []
    for name, col in models:
        m = ranking_group_metrics(scored, col, name)
        parts.append(m)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    splits = scored.select(*GROUP_KEY, "split").distinct()
    return out.join(splits, GROUP_KEY)

