"""How well text, history and business attributes predict stars, alone and together: linear models on the same rows.

Words are hashed where reviews are read, so that only sparse vectors of word numbers are joined and shuffled, never text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.sources.tables import distinct_reviews

HISTORY = ["user_prior_review_count", "user_prior_avg_stars", "user_prior_std_stars", "biz_prior_review_count", "biz_prior_avg_stars", "biz_prior_std_stars"]
BUSINESS = ["latitude", "longitude", "category_count", "price_range", "attribute_count"]
LENGTHS = ["text_char_count", "text_word_count"]
# For each feature set: its numbers, and whether words are used.
FEATURE_SETS = {"history": (HISTORY, False), "business": (BUSINESS, False), "text": (LENGTHS, True), "all": (HISTORY + BUSINESS + LENGTHS, True)}
WORD_BITS = 14
# Words in fewer training reviews than this carry no weight.
LEAST_REVIEWS = 3
PENALTY = 0.05


def word_vectors(review: DataFrame) -> DataFrame:
    """(review_id, words): the distinct words of each review as a sparse vector; NULL and blank texts have none."""
    words = F.coalesce(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1), F.array().cast("array<string>"))
    hashed = HashingTF(numFeatures=1 << WORD_BITS, binary=True, inputCol="_words", outputCol="words").transform(review.select("review_id", words.alias("_words")))
    return distinct_reviews(hashed.select("review_id", "words"))


def ablation_predictions(rows: DataFrame) -> DataFrame:
    """Predicted stars of each validation and test row by a linear model of each feature set.

    ``rows`` has split, review_stars, the numbers above and ``words``. Fill values (means), missing flags, word weights and models
    come from train rows only, with the same penalty for all sets. Returns feature_set, review_id, split, review_stars, predicted_stars.
    """
    numbers = FEATURE_SETS["all"][0]
    train = F.col("split") == "train"
    means = rows.where(train).agg(*[F.avg(c).alias(c) for c in numbers]).first()
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(float(means[c] or 0.0))).alias(c) for c in numbers]
    missing = [F.col(c).isNull().cast("double").alias(f"no_{c}") for c in numbers]
    rows = rows.select("review_id", "split", "review_stars", "words", *filled, *missing)
    rows = IDF(inputCol="words", outputCol="weighted", minDocFreq=LEAST_REVIEWS).fit(rows.where(train)).transform(rows).drop("words").persist()
    found = []
    for name, (own, with_words) in FEATURE_SETS.items():
        columns = [*own, *[f"no_{c}" for c in own], *(["weighted"] if with_words else [])]
        assembled = VectorAssembler(inputCols=columns, outputCol="features").transform(rows)
        model = LinearRegression(labelCol="review_stars", predictionCol="_p", regParam=PENALTY, solver="l-bfgs").fit(assembled.where(train))
        clipped = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("_p")))
        found.append(model.transform(assembled.where(~train)).select(F.lit(name).alias("feature_set"), "review_id", "split", "review_stars", clipped.alias("predicted_stars")))
    return reduce(DataFrame.unionByName, found)


def ablation_errors(predictions: DataFrame) -> DataFrame:
    """Rows, MAE and RMSE per feature set and split."""
    error = F.col("predicted_stars") - F.col("review_stars")
    return predictions.groupBy("feature_set", "split").agg(F.count(F.lit(1)).alias("row_count"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))
