"""Jobs that train recommenders for users and businesses with little history and compare them with popularity lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import coldstart as D
from ratewise.operators import recommend as R
from ratewise.operators.audits import GateFailure
from ratewise.plans.coldstart import ColdStart
from ratewise.session import cut_lineage, run_folder
from ratewise.sources.sinks import parquet_sink
from ratewise.sources.tables import Tables


def user_recommender_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recall and NDCG of learned and popularity lists for users without or with few interactions, at the second cut date.

    Learns from the first cut date and the time up to the second. Writes the ranked list of every evaluated user (``lists``) and
    the result (``quality``), and stops before the latter if a list holds a business that its user had reviewed.
    """
    out_dir = out_dir or run_folder(spark, "user_recommender_job")
    cs = ColdStart(Tables(spark, data_dir))
    t1, t2 = (r.as_of_date for r in cs.dates.orderBy("as_of_date").collect())
    users = cs.user_cohorts.where("cohort_label <> 'established'")
    labels = cut_lineage(D.next_reviews(cs.fact, cs.dates))
    profiles = cut_lineage(D.user_profiles(users, cs.fact, cs.dates).join(labels.select("user_id", "as_of_date"), ["user_id", "as_of_date"], "left_semi"))
    places = cs.t.business.select("business_id", "city", "categories")
    activity = cut_lineage(R.business_activity(cs.fact, cs.t.tip, places, cs.dates))
    at = lambda df, day: df.where(F.col("as_of_date") == F.lit(day))
    # The first window ends with the second cut date; nothing from that day on may be learned.
    earlier = D.next_reviews(cs.fact.where(F.col("review_date") < F.lit(t2)), cs.dates)
    weights = R.learn_weights(at(profiles, t1), at(activity, t1), earlier, cs.k)
    evaluated = at(profiles, t2)
    lists = R.recommend(evaluated, at(activity, t2), weights, cs.k).withColumn("model", F.lit("recommender")).unionByName(
        D.user_lists(evaluated, places, cs.pool, cs.k).withColumn("model", F.lit("popularity")))
    lists = parquet_sink(lists, f"{out_dir}/lists")
    if lists.where(F.arrays_overlap("candidates", "seen")).limit(1).count():
        raise GateFailure("a list holds a business that its user had reviewed before")
    return parquet_sink(R.ranking_quality(lists, labels), f"{out_dir}/quality")


def business_recommender_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well lists tell where the next customers of businesses with little history come from, at the second cut date.

    A list names the businesses whose customers a young business should address. It is right about a new customer when it holds the
    business that this customer had reviewed last. Learns from the first cut date and the time up to the second. Writes the learned
    and the popularity list of every business with up to ten reviews (``lists``) and recall and NDCG over its customers (``quality``).
    """
    out_dir = out_dir or run_folder(spark, "business_recommender_job")
    cs = ColdStart(Tables(spark, data_dir))
    t1, t2 = (r.as_of_date for r in cs.dates.orderBy("as_of_date").collect())
    at = lambda df, day: df.where(F.col("as_of_date") == F.lit(day))
    places = cs.t.business.select("business_id", "city", "categories", "attributes", "hours")
    young = cs.business_cohorts.where("cohort_label <> 'established'")
    profiles = cut_lineage(R.business_profiles(young, places))
    activity = R.business_activity(cs.fact, cs.t.tip, places, cs.dates).join(R.price_ranges(places), "business_id", "left")
    activity = cut_lineage(activity)
    # Nothing from the second cut date on may be learned.
    earlier = D.customer_origins(cs.fact.where(F.col("review_date") < F.lit(t2)), at(profiles, t1), cs.dates)
    weights = R.learn_weights(at(profiles, t1), at(activity, t1), earlier, cs.k, audience=R.BUSINESSES)
    evaluated = at(profiles, t2)
    popular = D.business_candidates(at(young, t2), cs.t.business, cs.pool, cs.fact, cs.dates, cs.k).where("candidate_business_id <> business_id")
    popular = popular.groupBy("business_id", "as_of_date").agg(F.array_sort(F.collect_list(F.struct("candidate_rank", "candidate_business_id"))).alias("_l"))
    popular = evaluated.join(popular, ["business_id", "as_of_date"], "left").select(
        "business_id", "as_of_date", "cohort_label", "seen", F.coalesce("_l.candidate_business_id", F.array().cast("array<string>")).alias("candidates"))
    lists = R.recommend(evaluated, at(activity, t2), weights, cs.k, R.BUSINESSES).withColumn("model", F.lit("recommender")).unionByName(
        popular.withColumn("model", F.lit("popularity")))
    lists = parquet_sink(lists, f"{out_dir}/lists")
    quality = R.ranking_quality(lists, D.customer_origins(cs.fact, evaluated, cs.dates), audience=R.BUSINESSES)
    return parquet_sink(quality.withColumnRenamed("user_count", "customer_count"), f"{out_dir}/quality")
