"""Track jobs that write every output of a track, guarded and gated, and the full refresh that runs intake,
curation and the five tracks in dependency order.

Each writer takes a data folder and an output folder. Outputs pass the track's banned-column guard before
they are written; hard gates (ranking labels, cold-start candidates) raise after their findings are written.
The full refresh records each finished stage with its input, so a rerun skips stages already done on the same input.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import audits as G
from ratewise.operators import coldstart as D
from ratewise.operators import curate
from ratewise.operators import disparity as E
from ratewise.operators import drift as C
from ratewise.operators import history as H
from ratewise.operators import usefulness as U
from ratewise.plans import curation, intake, ranking
from ratewise.plans.coldstart import ColdStart
from ratewise.plans.curation import saved_fact_of
from ratewise.plans.disparity import Audit
from ratewise.plans.drift import lifecycle_of, told_of
from ratewise.session import checkpoint_dir, cut_lineage, run_folder
from ratewise.sources.sinks import guarded_sink, parquet_sink
from ratewise.sources.tables import Tables

log = logging.getLogger(__name__)


def _write_all(tables: dict[str, DataFrame], out_dir: str, policy: str) -> dict[str, DataFrame]:
    banned = tuple(G.BANNED_BY_POLICY[policy])
    return {name: guarded_sink(df, f"{out_dir}/{name}", banned) for name, df in tables.items()}


def _tables(spark: SparkSession, data_dir: str, fact: DataFrame | None) -> Tables:
    """The tables of a folder, with a curated fact that was written before if there is one."""
    t = Tables(spark, data_dir)
    if fact is not None:
        t.shared("fact", lambda: fact)
    return t


def write_rating_track(spark: SparkSession, data_dir: str, out_dir: str, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """Profiles, split candidates and the recommended split, history, history depth, leakage findings and
    feature availability of the rating-history track."""
    t = _tables(spark, data_dir, fact)
    fact = saved_fact_of(t)
    # The model-facing history passes the track's lifetime-aggregate ban; profiles only the raw-text ban.
    history = guarded_sink(H.rating_history(fact), f"{out_dir}/rating_history", tuple(G.BANNED_BY_POLICY["A"]))
    candidates = parquet_sink(H.split_candidates(fact), f"{out_dir}/split_candidates")
    t1, t2 = H.choose_cut_dates(candidates, strict=True)
    splits = H.temporal_split(fact, t1, t2)
    tables = {
        "stars_by_month": H.stars_by_month(fact), "monthly_volume": H.monthly_volume(fact),
        "text_length_stats": H.text_length_stats(fact), "nonempty_text_rate": H.nonempty_text_rate(fact),
        "attribute_completeness_city": H.attribute_completeness(t.business, "city"),
        "attribute_completeness_category": H.attribute_completeness(t.business, "primary_category"),
        "split_star_balance": H.split_star_balance(fact, candidates), "temporal_split": splits,
        "history_depth": H.history_depth(history), "split_overlap": H.split_overlap(fact, splits),
        "banned_columns": G.banned_column_audit(spark, [("A", "review_fact_build", fact), ("A", "rating_history", history)]),
        "feature_availability": H.feature_availability(fact, splits, history),
    }
    out = _write_all(tables, out_dir, "C")
    return {"rating_history": history, "split_candidates": candidates, **out}


def write_ranking_track(spark: SparkSession, data_dir: str, out_dir: str, min_groups: int = ranking.MIN_GROUPS) -> dict[str, DataFrame]:
    """Vote, age and category profiles, ranking groups and bucket choice, labels, scheme summary and
    feasibility, then the hard leakage gate. Stops when no age bucket is recommended."""
    t = Tables(spark, data_dir)
    snap = ranking.snapshot_of(t)
    written = _write_all(ranking.vote_profile_tables(snap), out_dir, "B")
    groups = parquet_sink(U.ranking_groups(snap), f"{out_dir}/ranking_groups")
    buckets = parquet_sink(U.recommended_buckets(groups, min_groups), f"{out_dir}/recommended_buckets")
    if buckets.where("recommended_for_modeling").limit(1).count() == 0:
        raise ranking.NoRecommendedBucket(f"no age bucket has {min_groups} qualifying ranking groups")
    labels = guarded_sink(U.usefulness_labels(snap, groups), f"{out_dir}/usefulness_labels", tuple(G.BANNED_BY_POLICY["B"]))
    pairs = U.group_pair_counts(labels)
    written.update(_write_all({
        "label_scheme_summary": U.label_scheme_summary(labels), "group_pair_counts": pairs,
        "pairwise_stats": U.pairwise_stats(pairs, min_groups), "listwise_stats": U.listwise_stats(pairs, groups),
    }, out_dir, "B"))
    findings = U.label_scope_audit(labels).select(F.lit("B").alias("track"), "finding_name", "status").unionByName(
        G.banned_column_audit(spark, [("B", "usefulness_labels", labels)]).select(
            F.lit("B").alias("track"), F.concat_ws(":", "policy", "table_name").alias("finding_name"), "status")
    )
    gate = parquet_sink(G.findings_gate(findings), f"{out_dir}/leakage_gate")
    G.enforce_gate(gate)
    return {"labels": labels, "ranking_groups": groups, "recommended_buckets": buckets, **written}


def write_drift_track(spark: SparkSession, data_dir: str, out_dir: str, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """Coverage, spellings, volumes, text quality, language mix, sentiment and its drift, keyword trends
    and topic drift, closures, city events and check-in links; no output may carry text."""
    t = _tables(spark, data_dir, fact)
    fact = saved_fact_of(t)
    # One pass over the texts tells everything that the tables need of them.
    told = cut_lineage(told_of(t, [*C.quality_facts(F.col("text")), C.ascii_language(F.col("text")).alias("language"),
                                   C.lexicon_sentiment(F.col("text")).alias("sentiment"), *C.keyword_facts(F.col("text"))]))
    out: dict[str, DataFrame] = {}

    def written(name: str, df: DataFrame) -> DataFrame:
        """A table that later ones read as it was written, instead of working it out again."""
        out.update(_write_all({name: df}, out_dir, "C"))
        return out[name]

    cities = written("city_coverage", C.city_coverage(fact, t.business))
    monthly_volume = written("city_month_volume", C.city_month_volume(fact))
    sentiment = written("sentiment_by_city_month", C.sentiment_by_city_month(told, cities))
    trends = written("keyword_trends", C.keyword_trends(told, cities))
    drift = written("sentiment_drift", C.sentiment_drift(sentiment))
    lifecycle = written("closure_candidates", lifecycle_of(t))
    checkins = written("checkin_monthly", C.checkin_monthly(curate.checkin_expand(t.checkin), t.business))
    tables = {
        "state_coverage": C.state_coverage(cities), "city_variants": C.city_variants(fact),
        "city_quarter_volume": C.city_quarter_volume(monthly_volume),
        "text_quality": C.text_quality(told), "language_mix": C.language_mix(told),
        "sentiment_star_spearman": C.sentiment_star_spearman(told, sentiment), "topic_drift": C.topic_drift(trends),
        "city_events": C.city_events(lifecycle, drift), "open_close_timeline": C.open_close_timeline(lifecycle),
        "checkin_sentiment_corr": C.checkin_sentiment_corr(checkins, sentiment),
    }
    return out | _write_all(tables, out_dir, "C")


def write_cold_start_track(spark: SparkSession, data_dir: str, out_dir: str, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """Cohorts with early signals and warm-up profiles, popularity baselines, candidate sets and members,
    the evaluation summary, then the hard gate on contaminated candidates and banned columns."""
    cs = ColdStart(_tables(spark, data_dir, fact))
    written = _write_all({
        "business_cohorts": cs.business_cohorts, "user_cohorts": cs.user_cohorts, "business_early_signals": cs.early_signals,
        "user_warmup": cs.warmup, "popularity_asof": cs.popularity,
    }, out_dir, "D")
    business_members = guarded_sink(cs.business_candidates, f"{out_dir}/business_candidates", tuple(G.BANNED_BY_POLICY["D"]))
    user_members = guarded_sink(cs.user_candidates, f"{out_dir}/user_candidates", tuple(G.BANNED_BY_POLICY["D"]))
    evals = parquet_sink(D.eval_cohorts(business_members, user_members), f"{out_dir}/eval_cohorts")
    written["eval_summary"] = parquet_sink(D.eval_summary(evals), f"{out_dir}/eval_summary")
    findings = D.candidate_contamination(user_members, cs.fact).select(
        F.lit("D").alias("track"), F.lit("candidate_contamination").alias("finding_name"), "status"
    ).unionByName(G.banned_column_audit(spark, [("D", n, written[n]) for n in ("business_cohorts", "user_cohorts")]).select(
        F.lit("D").alias("track"), F.concat_ws(":", "policy", "table_name").alias("finding_name"), "status"))
    G.enforce_gate(parquet_sink(G.findings_gate(findings), f"{out_dir}/leakage_gate"))
    return written


def write_disparity_track(spark: SparkSession, data_dir: str, out_dir: str, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """Subgroup, coverage, star, usefulness, KS, Simpson, imbalance and proxy tables, fairness metrics,
    mitigation priorities and small-group findings; small groups are suppressed before any write."""
    a = Audit(_tables(spark, data_dir, fact))
    out = _write_all({"subgroup_sizes": E.subgroup_sizes(a.groups)}, out_dir, "E")
    # Each of these is read as it was written by those after it, instead of being worked out again.
    for name, table in (("subgroup_coverage", "coverage"), ("star_disparity", "stars"), ("usefulness_disparity", "useful"), ("pairwise_ks", "ks"),
                        ("imbalance", "imbalance"), ("proxy_correlations", "proxies"), ("fairness_metrics", "fairness")):
        out.update(_write_all({name: getattr(a, table)}, out_dir, "E"))
        setattr(a, table, out[name])
    tables = {
        "subgroups": a.groups, "subgroup_diagnostics": E.subgroup_diagnostics(a.groups),
        "coverage_retention": E.coverage_retention(a.coverage, a.fact, a.groups),
        "simpson_flags": E.simpson_flags(a.fact, a.groups, a.ks), "lorenz_curve": E.lorenz_curve(a.coverage),
        "mitigation_priority": E.mitigation_priority(a.fairness, a.proxies, a.imbalance),
        "small_group_audit": E.small_group_audit({"subgroup_sizes": out["subgroup_sizes"], "subgroup_coverage": a.coverage,
                                                  "star_disparity": a.stars, "usefulness_disparity": a.useful}),
    }
    return out | _write_all(tables, out_dir, "E")


def rating_history_track(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the rating-history track and returns every curated review's history from strictly earlier dates."""
    return write_rating_track(spark, data_dir, out_dir or run_folder(spark, "rating_history_track"))["rating_history"]


def usefulness_label_track(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_groups: int = ranking.LABEL_MIN_GROUPS) -> DataFrame:
    """Runs the usefulness-ranking track with its leakage gate and returns the labels of every review in a qualifying group."""
    return write_ranking_track(spark, data_dir, out_dir or run_folder(spark, "usefulness_label_track"), min_groups)["labels"]


def sentiment_drift_track(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the drift track and returns the linear drift of each city's monthly sentiment."""
    return write_drift_track(spark, data_dir, out_dir or run_folder(spark, "sentiment_drift_track"))["sentiment_drift"]


def cold_start_track(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the cold-start track with its gate and returns label rate and list size per subtrack, date and cohort."""
    return write_cold_start_track(spark, data_dir, out_dir or run_folder(spark, "cold_start_track"))["eval_summary"]


def disparity_audit_track(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the disparity audit and returns its fairness metrics."""
    return write_disparity_track(spark, data_dir, out_dir or run_folder(spark, "disparity_audit_track"))["fairness_metrics"]


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


ENTITIES = ("business", "reviewer", "review", "tip", "checkin")
# Stages of a full refresh, in dependency order: (name, stages it needs, tables it reads).
STAGES = [
    ("intake", [], ("ingest_lines",)), ("photo_intake", [], ("photo", "photo_file")), ("curation", ["intake"], ENTITIES),
    ("track_a", ["curation"], ENTITIES), ("track_b", ["curation"], ENTITIES), ("track_c", ["curation"], ENTITIES),
    ("track_d", ["track_a"], ENTITIES), ("track_e", ["curation"], ENTITIES),
]


def _run_stage(spark: SparkSession, name: str, data_dir: str, out: str, curated: str, max_loss: float, min_groups: int) -> DataFrame:
    """Writes all outputs of a stage and returns its main table; ``curated`` is the output folder of curation."""
    if name == "intake":
        return intake.load_delivery(spark, data_dir, out)
    if name == "photo_intake":
        return intake.photo_intake_job(spark, data_dir, out)
    if name == "curation":
        return curation.review_fact_build(spark, data_dir, out, max_loss=max_loss)
    if name == "track_b":
        return write_ranking_track(spark, data_dir, out, min_groups=min_groups)["labels"]
    write, table = {"track_a": (write_rating_track, "rating_history"), "track_c": (write_drift_track, "sentiment_drift"),
                    "track_d": (write_cold_start_track, "eval_summary"), "track_e": (write_disparity_track, "fairness_metrics")}[name]
    return write(spark, data_dir, out, spark.read.parquet(f"{curated}/fact"))[table]


def _next_attempt(spark: SparkSession, stage_dir: str) -> str:
    """The first ``attempt-N`` folder under ``stage_dir`` that does not exist yet."""
    n = 1
    while _exists(spark, f"{stage_dir}/attempt-{n}"):
        n += 1
    return f"{stage_dir}/attempt-{n}"


def _files_of(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    """Number and hash of the paths, sizes and times of the tables' files; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([f"{data_dir.rstrip('/')}/{t}.parquet" for t in tables])
    seen = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()
    return f"{seen[0]} {seen[1]}"


def full_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_loss: float = 0.1, min_groups: int = 1) -> DataFrame:
    """Runs every stage whose inputs are ready and which has not finished on them before; one row per stage.

    Each try of a stage writes into a new ``out_dir/<stage>/attempt-N`` folder, so nothing already written is
    ever deleted. A finished stage leaves a marker in ``out_dir/_done``, named after its input files, its parameters and
    the stages it needs; a rerun on the same input reports it 'reused', and changed input runs it again, with all stages
    that depend on it. Stages are 'completed', 'reused', 'failed' (the log has the error) or 'blocked' when a stage they need
    failed. output_rows counts the stage's main table. Without ``out_dir`` the run writes under the session's shared
    checkpoint folder, one sub-folder per data folder. ``max_loss`` is the curation row-loss gate (repeated, orphaned and
    incomplete rows count as lost) and ``min_groups`` the ranking track's bucket minimum.
    """
    if out_dir is None:
        if checkpoint_dir(spark) is None:
            raise ValueError("name an output folder, or set spark.checkpoint.dir")
        out_dir = f"{checkpoint_dir(spark)}/full_refresh/{hashlib.md5(data_dir.encode()).hexdigest()[:12]}"
    status: dict[str, tuple[str, int | None]] = {}
    keys: dict[str, str] = {}
    outputs: dict[str, str] = {"curation": ""}
    for name, needs, tables in STAGES:
        if any(status[n][0] not in ("completed", "reused") for n in needs):
            status[name] = ("blocked", None)
            continue
        try:
            given = [_files_of(spark, data_dir, tables), *(keys[n] for n in needs), str(max_loss), str(min_groups)]
            keys[name] = hashlib.md5("|".join(given).encode()).hexdigest()[:16]
            marker = f"{out_dir}/_done/{name}/{keys[name]}"
            if _exists(spark, marker):
                done = spark.read.parquet(marker).first()
                outputs[name], status[name] = done["output"], ("reused", done["output_rows"])
                continue
            outputs[name] = _next_attempt(spark, f"{out_dir}/{name}")
            rows = _run_stage(spark, name, data_dir, outputs[name], outputs["curation"], max_loss, min_groups).count()
            spark.createDataFrame([(name, outputs[name], rows)], "stage string, output string, output_rows long").write.mode("errorifexists").parquet(marker)
            status[name] = ("completed", rows)
        except Exception as exc:
            log.warning("stage %s failed: %s: %s", name, type(exc).__name__, exc)
            status[name] = ("failed", None)
    rows = [(name, k, *status[name]) for k, (name, _, _) in enumerate(STAGES, 1)]
    return spark.createDataFrame(rows, "stage string, stage_order int, status string, output_rows long")
