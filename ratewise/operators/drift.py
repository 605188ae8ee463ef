"""Text, sentiment and drift: city coverage, time bins, lexicon sentiment, keyword trends, topic clusters,
linear drift tests, closure candidates and check-in links.

A city is keyed by its raw spelling, its normalized name (lower-cased, spaces trimmed) and its state, so
raw spellings stay apart while filters can match on the normalized name. No output carries raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import first_category, normalized_city, year_month, year_quarter
from ratewise.functions.stats import corr_p
from ratewise.operators.curate import FACT_CTE
from ratewise.functions.windows import exact_percentile, spearman
from ratewise.session import cut_lineage

CITY_KEY = ["city", "normalized_city", "state"]

# Lexicon of the built-in sentiment scorer: ten positive and ten negative words.
POSITIVE_WORDS = ["amazing", "awesome", "best", "delicious", "excellent", "friendly", "good", "great", "love", "perfect"]
NEGATIVE_WORDS = ["awful", "bad", "dirty", "hate", "horrible", "poor", "rude", "slow", "terrible", "worst"]

# Topic keywords whose quarterly share of reviews is tracked.
TOPIC_KEYWORDS = ["delivery", "outdoor", "takeout", "mask", "covid", "wait", "service", "price", "parking", "reservation"]

# White space as Python's str.split and str.strip understand it.
WHITESPACE = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def with_city_key(df: DataFrame) -> DataFrame:
    """Adds the normalized city name."""
    return df.withColumn("normalized_city", normalized_city("city"))


def city_coverage(fact: DataFrame, business: DataFrame, min_reviews: int = 1000) -> DataFrame:
    """Review and catalogue coverage per city key; a city is analyzable with at least ``min_reviews`` reviews."""
    lat, lon = F.col("latitude"), F.col("longitude")
    has_lat, has_lon = lat.isNotNull(), lon.isNotNull()
    reviews = with_city_key(fact).groupBy(*CITY_KEY).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
        F.avg(F.when(has_lat, lat)).alias("latitude"),
        F.avg(F.when(has_lon, lon)).alias("longitude"),
    )
    catalogue = with_city_key(business).groupBy("normalized_city", "state").agg(F.count(F.lit(1)).alias("business_count"))
    out = reviews.join(catalogue, ["normalized_city", "state"], "left")
    return out.select(
        *CITY_KEY, "review_count", F.coalesce(F.col("business_count"), F.lit(0)).cast("long").alias("business_count"),
        (F.col("review_count") >= min_reviews).alias("is_analyzable"), "first_review_date", "last_review_date",
        "latitude", "longitude",
    )


def state_coverage(cities: DataFrame) -> DataFrame:
    """Cities, reviews and analyzable cities per state."""
    return cities.groupBy("state").agg(
        F.count(F.lit(1)).alias("city_count"),
        F.sum("review_count").alias("review_count"),
        F.count_if("is_analyzable").alias("analyzable_city_count"),
    )


def city_variants(fact: DataFrame) -> DataFrame:
    """Normalized cities written with several raw spellings, spellings ordered by reviews then name."""
    per = with_city_key(fact).groupBy("normalized_city", "city").agg(F.count(F.lit(1)).alias("_n"))
    out = per.groupBy("normalized_city").agg(
        F.count(F.lit(1)).alias("raw_variant_count"),
        F.array_sort(F.collect_list(F.struct((-F.col("_n")).alias("k"), F.col("city").alias("c")))).alias("_v"),
        F.sum("_n").alias("combined_review_count"),
    )
    return out.where(F.col("raw_variant_count") >= 2).select(
        "normalized_city", "raw_variant_count", F.array_join(F.transform("_v", lambda s: s["c"]), ", ").alias("raw_city_variants"),
        "combined_review_count",
    )


def city_month_volume(fact: DataFrame, min_n: int = 30) -> DataFrame:
    """Reviews per city key and month with the stable-bin flag."""
    out = with_city_key(fact).groupBy(*CITY_KEY, year_month("review_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("review_count")
    )
    return out.withColumn("is_stable_bin", F.col("review_count") >= min_n)


def city_quarter_volume(monthly: DataFrame, min_n: int = 30) -> DataFrame:
    """Monthly volumes summed to quarters with the stable-bin flag."""
    month_start = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    out = monthly.groupBy(*CITY_KEY, year_quarter(month_start).alias("year_quarter")).agg(
        F.sum("review_count").alias("review_count")
    )
    return out.withColumn("is_stable_bin", F.col("review_count") >= min_n)


def ws_strip(text: Column) -> Column:
    """Removes leading and trailing white space of any kind; only texts that begin or end with some are searched."""
    padded = F.substring(text, 1, 1).rlike(WHITESPACE) | F.substring(text, -1, 1).rlike(WHITESPACE)
    return F.when(padded, F.regexp_replace(text, f"^{WHITESPACE}+|{WHITESPACE}+$", "")).otherwise(text)


def ws_words(text: Column) -> Column:
    """Pieces of the text split on runs of white space; 0 for blank text."""
    stripped = ws_strip(text)
    return F.when(stripped == "", F.lit(0)).otherwise(F.size(F.split(stripped, f"{WHITESPACE}+", -1)))


def non_ascii_count(text: Column) -> Column:
    """Characters outside ASCII; there are none where every character is one byte."""
    return F.when(F.octet_length(text) == F.length(text), 0).otherwise(F.length(text) - F.length(F.regexp_replace(text, "[^\\x00-\\x7F]", "")))


HTML_ARTIFACT = "(?i)(<[^>]+>|&[a-z]+;)"


def quality_facts(text: Column) -> list[Column]:
    """Words, share of non-ASCII characters, and whether there is an HTML tag or entity."""
    rate = F.when(F.length(text) > 0, non_ascii_count(text) / F.length(text)).otherwise(F.lit(0.0))
    return [ws_words(text).cast("double").alias("words"), rate.alias("non_ascii_rate"), text.rlike(HTML_ARTIFACT).alias("has_html")]


def text_quality(texts: DataFrame) -> DataFrame:
    """Length, non-ASCII and HTML-artifact metrics of texts given by their ``quality_facts``, as (metric_name, metric_value) rows."""
    agg = texts.agg(
        F.count(F.lit(1)).cast("double").alias("sample_size"),
        F.avg("words").alias("mean_words"),
        F.median("words").alias("median_words"),
        F.percentile("words", 0.95).alias("p95_words"),
        F.avg("non_ascii_rate").alias("mean_non_ascii_rate"),
        F.avg(F.when(F.col("has_html"), 1.0).otherwise(0.0)).alias("html_artifact_rate"),
    )
    names = ["sample_size", "mean_words", "median_words", "p95_words", "mean_non_ascii_rate", "html_artifact_rate"]
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("metric_name"), F.col(n).cast("double").alias("metric_value")) for n in names]))
    return agg.select(stack.alias("_m")).select("_m.metric_name", "_m.metric_value")


def ascii_language(text: Column, min_ascii: float = 0.95) -> Column:
    """'en' when at least ``min_ascii`` of the stripped text is ASCII, 'unknown' otherwise or when blank."""
    s = ws_strip(text)
    ascii_share = (F.length(s) - non_ascii_count(s)) / F.length(s)
    return F.when(text.isNull() | (F.length(s) == 0), "unknown").when(ascii_share >= min_ascii, "en").otherwise("unknown")


def language_mix(texts: DataFrame) -> DataFrame:
    """Texts per ``language``, with their share."""
    per = texts.groupBy("language").agg(F.count(F.lit(1)).alias("review_count"))
    # At most one row per language.
    return per.withColumn("fraction", F.col("review_count") / F.sum("review_count").over(Window.partitionBy()))


def lexicon_sentiment(text: Column) -> Column:
    """(positive - negative) / tokens over runs of [a-z'] in the lower-cased text; 0 without tokens."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit("([a-z']+)"), 1)
    pos = F.size(F.filter(tokens, lambda w: w.isin(POSITIVE_WORDS)))
    neg = F.size(F.filter(tokens, lambda w: w.isin(NEGATIVE_WORDS)))
    n = F.size(tokens)
    return F.when(text.isNull() | (n <= 0), F.lit(0.0)).otherwise((pos - neg) / n)


def keyword_facts(text: Column, keywords: list[str] = TOPIC_KEYWORDS) -> list[Column]:
    """1 or 0 for each keyword that the lower-cased text contains or lacks."""
    low = F.lower(text)
    return [low.contains(k).cast("int").alias(f"mentions_{k}") for k in keywords]


def analyzable_filter(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows whose normalized city is that of an analyzable city; every row when no city is analyzable."""
    names = cities.where("is_analyzable").select("normalized_city").distinct()
    # A one-row count decides whether the filter applies at all.
    any_city = names.agg((F.count(F.lit(1)) > 0).alias("_any"))
    tagged = with_city_key(df).join(names.withColumn("_hit", F.lit(True)), "normalized_city", "left")
    return tagged.crossJoin(F.broadcast(any_city)).where(~F.col("_any") | F.col("_hit").isNotNull()).drop("_hit", "_any")


def sentiment_by_city_month(scored: DataFrame, cities: DataFrame) -> DataFrame:
    """Mean and spread of sentiment per analyzable city key and month."""
    rows = analyzable_filter(scored, cities)
    return rows.groupBy(*CITY_KEY, year_month("review_date").alias("year_month")).agg(
        F.avg("sentiment").alias("mean_sentiment"),
        F.stddev_samp("sentiment").alias("std_sentiment"),
        F.count(F.lit(1)).alias("review_count"),
        F.avg("review_stars").alias("mean_stars"),
    )


def sentiment_star_spearman(scored: DataFrame, monthly: DataFrame, min_corr: float = 0.3) -> DataFrame:
    """Spearman agreement of stars and sentiment per review (WARN under ``min_corr``) and per city-month."""
    review = spearman(scored, "review_stars", "sentiment").select(F.lit("review").alias("level"), "n", "spearman_corr")
    cm = spearman(monthly, "mean_stars", "mean_sentiment").select(F.lit("city_month").alias("level"), "n", "spearman_corr")
    out = review.unionByName(cm)
    status = F.when(F.col("level") == "city_month", "INFO").when(
        F.col("spearman_corr").isNull() | (F.col("spearman_corr") < min_corr), "WARN"
    ).otherwise("PASS")
    return out.select("level", F.col("n").cast("long").alias("n"), "spearman_corr", status.alias("status"))


def keyword_trends(texts: DataFrame, cities: DataFrame, keywords: list[str] = TOPIC_KEYWORDS) -> DataFrame:
    """Share of reviews mentioning each keyword per city key, category and quarter, for texts given by their ``keyword_facts``.

    One pass counts every keyword per cell; the cell rows are then unpivoted and empty hits dropped.
    """
    rows = analyzable_filter(texts, cities)
    cell = rows.select(
        *CITY_KEY, first_category("categories", blank="unknown").alias("category"),
        year_quarter("review_date").alias("year_quarter"),
        *[F.col(f"mentions_{k}").alias(f"_k{i}") for i, k in enumerate(keywords)],
    )
    agg = cell.groupBy(*CITY_KEY, "category", "year_quarter").agg(
        F.count(F.lit(1)).alias("review_count"), *[F.sum(f"_k{i}").alias(f"_f{i}") for i in range(len(keywords))]
    )
    stack = F.explode(F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"_f{i}").alias("frequency")) for i, k in enumerate(keywords)]))
    long = agg.select(*CITY_KEY, "category", "year_quarter", "review_count", stack.alias("_k")).select(
        *CITY_KEY, "category", "year_quarter", "_k.keyword", F.col("_k.frequency").cast("long").alias("frequency"), "review_count"
    )
    return long.where(F.col("frequency") >= 1).withColumn("relative_frequency", F.col("frequency") / F.col("review_count"))


def linear_drift(df: DataFrame, keys: list[str], order: list[str], y: str, period: str, alpha: float = 0.05) -> DataFrame:
    """Least-squares trend of ``y`` on row position per key, rows ordered by ``order``.

    x is the position 0..m-1, not calendar distance. With fewer than three rows or a constant series the
    statistics are NULL and nothing is significant. The window runs over one key's periods at a time.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    pos = (F.row_number().over(w) - 1).cast("double")
    rows = df.select(*keys, F.col(period).alias("_period"), F.col(y).cast("double").alias("_y"), pos.alias("_x"))
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_periods"),
        F.min("_period").alias("period_start"),
        F.max("_period").alias("period_end"),
        F.regr_slope("_y", "_x").alias("_slope"),
        F.regr_r2("_y", "_x").alias("_r2"),
        F.regr_sxy("_y", "_x").alias("_sxy"),
        F.regr_syy("_y", "_x").alias("_syy"),
        F.regr_sxx("_y", "_x").alias("_sxx"),
    )
    ok = (F.col("n_periods") >= 3) & (F.col("_syy") > 0) & (F.col("_sxx") > 0)
    r = F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))
    p = corr_p(F.when(ok, r), F.col("n_periods"))
    out = agg.select(
        *keys, "n_periods", "period_start", "period_end",
        F.when(ok, F.col("_slope")).alias("slope"), F.when(ok, p).alias("p_value"), F.when(ok, F.col("_r2")).alias("r_squared"),
    )
    return out.withColumn("is_significant", F.coalesce(F.col("p_value") < alpha, F.lit(False)))


def sentiment_drift(monthly: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per city key, the linear drift of monthly mean sentiment over month positions."""
    return linear_drift(monthly, CITY_KEY, ["year_month"], "mean_sentiment", "year_month", alpha)


def topic_drift(trends: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per city key and keyword, the linear drift of relative frequency over rows ordered by quarter, category."""
    out = linear_drift(trends, [*CITY_KEY, "keyword"], ["year_quarter", "category"], "relative_frequency", "year_quarter", alpha)
    return out.select(*CITY_KEY, "keyword", "n_periods", "period_start", "period_end", "slope", "p_value", "r_squared", "is_significant")


def closure_candidates(fact: DataFrame, business: DataFrame, snapshot: DataFrame, days: int = 180) -> DataFrame:
    """Reviewed businesses with their review span; a candidate is marked closed and idle for ``days`` or more."""
    per = fact.groupBy("business_id").agg(
        F.first("city").alias("city"), F.first("state").alias("state"),
        F.min("review_date").alias("first_review_date"), F.max("review_date").alias("last_review_date"),
        F.count(F.lit(1)).alias("review_count"),
    )
    snap = F.broadcast(snapshot.select(F.col("snapshot_reference_date").alias("_snap")))
    out = per.join(business.select("business_id", "is_open"), "business_id", "left").crossJoin(snap)
    idle = F.datediff(F.col("_snap"), F.col("last_review_date"))
    closed = F.coalesce(F.col("is_open"), F.lit(1)) == 0
    return out.select(
        "business_id", "city", "state", "first_review_date", "last_review_date", "review_count",
        idle.alias("days_since_last_review"), F.col("first_review_date").alias("opening_proxy_date"),
        (closed & (idle >= days)).alias("closure_candidate"),
    )


def city_events(lifecycle: DataFrame, drift: DataFrame) -> DataFrame:
    """Openings, closure candidates, idle days and significant drifts per city and state."""
    per = lifecycle.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("opening_count"),
        F.count_if("closure_candidate").alias("closure_candidate_count"),
        F.avg("days_since_last_review").alias("mean_days_since_last_review"),
    )
    sig = drift.where("is_significant").groupBy(F.col("city").alias("_c"), F.col("state").alias("_s")).agg(
        F.count(F.lit(1)).alias("_d")
    )
    joined = per.join(sig, F.col("city").eqNullSafe(F.col("_c")) & F.col("state").eqNullSafe(F.col("_s")), "left")
    return joined.select(
        "city", "state", "opening_count", "closure_candidate_count", "mean_days_since_last_review",
        F.coalesce(F.col("_d"), F.lit(0)).cast("long").alias("drift_significant_count"),
    )


def checkin_monthly(checkins: DataFrame, business: DataFrame) -> DataFrame:
    """Valid check-ins per city key and month."""
    biz = with_city_key(business.select("business_id", "city", "state"))
    per_biz = checkins.groupBy("business_id", year_month("checkin_date").alias("year_month")).agg(F.count(F.lit(1)).alias("_n"))
    return per_biz.join(biz, "business_id").groupBy(*CITY_KEY, "year_month").agg(F.sum("_n").alias("checkin_count"))


def _pair_stats(df: DataFrame, keys: list[str], x: str, y: str, prefix: str) -> DataFrame:
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    pear = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_sxy(F.col(y).cast("double"), F.col(x).cast("double")).alias("_sxy"),
        F.regr_sxx(F.col(y).cast("double"), F.col(x).cast("double")).alias("_sxx"),
        F.regr_syy(F.col(y).cast("double"), F.col(x).cast("double")).alias("_syy"),
    )
    r = F.when((F.col("_n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    pear = pear.select(*keys, F.col("_n").alias(f"{prefix}n"), r.alias(f"{prefix}pearson_corr"))
    spear = spearman(pairs, x, y, keys).select(*keys, F.col("spearman_corr").alias(f"{prefix}spearman_corr"))
    return pear.join(spear, keys, "left")


def checkin_sentiment_corr(checkins_monthly: DataFrame, sentiment_monthly: DataFrame) -> DataFrame:
    """Per city and state over months present in both series: same-month and one-step-lagged correlations."""
    keys = ["city", "state"]
    paired = checkins_monthly.select("city", "state", "year_month", "checkin_count").join(
        sentiment_monthly.select("city", "state", "year_month", "mean_sentiment"), ["city", "state", "year_month"]
    )
    w = Window.partitionBy(*keys).orderBy("year_month")
    lagged = paired.withColumn("_prev_checkins", F.lag("checkin_count").over(w))
    same = _pair_stats(paired, keys, "checkin_count", "mean_sentiment", "")
    lag = _pair_stats(lagged, keys, "_prev_checkins", "mean_sentiment", "lag1_")
    out = same.join(lag, keys, "left")
    return out.select(
        "city", "state", F.col("n").cast("long").alias("paired_months"), "pearson_corr", "spearman_corr",
        F.when(F.col("lag1_n") >= 2, F.col("lag1_pearson_corr")).alias("lag1_pearson_corr"),
        F.when(F.col("lag1_n") >= 2, F.col("lag1_spearman_corr")).alias("lag1_spearman_corr"),
    )


def open_close_timeline(lifecycle: DataFrame) -> DataFrame:
    """Monthly openings (first reviews) and closures (candidates' last reviews), zero-filled."""
    opens = lifecycle.groupBy(year_month("first_review_date").alias("year_month")).agg(F.count(F.lit(1)).alias("openings"))
    closes = lifecycle.where("closure_candidate").groupBy(year_month("last_review_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("closures")
    )
    out = opens.join(closes, "year_month", "full")
    return out.select(
        "year_month", F.coalesce("openings", F.lit(0)).cast("long").alias("openings"),
        F.coalesce("closures", F.lit(0)).cast("long").alias("closures"),
    ).where((F.col("openings") > 0) | (F.col("closures") > 0))


def top_city_series(monthly: DataFrame, n: int = 5) -> DataFrame:
    """Monthly volume and sentiment of the ``n`` heaviest city keys with their rank."""
    totals = monthly.groupBy(*CITY_KEY).agg(F.sum("review_count").alias("_total"))
    top = totals.orderBy(F.desc("_total"), "city", "state").limit(n)
    # The ranking window covers the n kept rows only.
    rank = F.row_number().over(Window.orderBy(F.desc("_total"), "city", "state")).cast("int")
    top = top.select(*CITY_KEY, rank.alias("city_rank"))
    # At most n city rows.
    return monthly.join(F.broadcast(top), CITY_KEY).select("city", "state", "city_rank", "year_month", "review_count", "mean_sentiment")


def top_keyword_series(trends: DataFrame, n: int = 4) -> DataFrame:
    """Quarterly frequency of the ``n`` most mentioned keywords of ``keyword_trends``.

    The mean share is plain: each city and category with a mention counts alike.
    """
    per = trends.groupBy("keyword", "year_quarter").agg(
        F.sum("frequency").alias("frequency"), F.avg("relative_frequency").alias("mean_relative_frequency"))
    # One row per keyword; at most n are kept and sent out.
    totals = per.groupBy("keyword").agg(F.sum("frequency").alias("_total"))
    rank = F.row_number().over(Window.orderBy(F.desc("_total"), "keyword")).cast("int")
    top = totals.select("keyword", rank.alias("keyword_rank")).where(F.col("keyword_rank") <= n)
    return per.join(F.broadcast(top), "keyword").select("keyword", "year_quarter", "keyword_rank", "frequency", "mean_relative_frequency")


def topic_clusters(texts: DataFrame, seed: int = 42, vocab: int = 1000, min_texts: int = 10) -> DataFrame:
    """TF-IDF over the most frequent terms and k-means with k = max(2, min(10, n // 100)).

    Tokenizing, counting, weighting and clustering are MLlib stages that run on the executors; only the k
    centroids (k x vocab numbers) reach the driver, to name each cluster's ten heaviest terms.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, RegexTokenizer, StopWordsRemover

    spark = texts.sparkSession
    schema = "cluster_id int, cluster_size long, top_terms string"
    docs = texts.select("review_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    n = docs.count()
    if n < min_texts:
        return spark.createDataFrame([], schema)
    k = max(2, min(10, n // 100))
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_tokens", pattern="\\b\\w\\w+\\b", gaps=False, toLowercase=True),
        StopWordsRemover(inputCol="_tokens", outputCol="_words"),
        CountVectorizer(inputCol="_words", outputCol="_tf", vocabSize=vocab),
    ]).fit(docs)
    # The texts are read to find the terms and to count them; all later passes read the counts.
    counts = cut_lineage(words.transform(docs).select("_tf"))
    pipe = Pipeline(stages=[
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="features", p=2.0),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id"),
    ])
    model = pipe.fit(counts)
    terms = words.stages[2].vocabulary
    centers = model.stages[-1].clusterCenters()
    rows = []
    for cid, c in enumerate(centers):
        top = sorted(range(len(c)), key=lambda i: (-c[i], terms[i]))[:10]
        rows.append((cid, ", ".join(terms[i] for i in top)))
    names = spark.createDataFrame(rows, "cluster_id int, top_terms string")
    sizes = model.transform(counts).groupBy(F.col("cluster_id").cast("int").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("cluster_size")
    )
    return names.join(sizes, "cluster_id", "left").select(
        "cluster_id", F.coalesce("cluster_size", F.lit(0)).cast("long").alias("cluster_size"), "top_terms"
    )


def sentiment_by_star(scored: DataFrame) -> DataFrame:
    """Lexicon sentiment per star rating: size, mean, exact median and sample deviation.

    Scores take many distinct values, so the median comes from bucketed value counts rather than from a
    per-group map of every distinct score.
    """
    stats = scored.groupBy("review_stars").agg(
        F.count(F.lit(1)).alias("sample_size"), F.avg("sentiment").alias("mean_polarity"), F.stddev_samp("sentiment").alias("std_polarity"),
    )
    median = exact_percentile(scored, ["review_stars"], "sentiment", 0.5, "median_polarity")
    out = stats.join(median, "review_stars", "left")
    return out.select("review_stars", "sample_size", "mean_polarity", "median_polarity", "std_polarity")


# Independent SQL (DuckDB dialect) over the raw tables for the coverage, volume, lifecycle and check-in
# tables, starting from the curated fact's common table expressions.
CITY_COVERAGE_SQL = "WITH " + FACT_CTE + """, rv AS (
    SELECT city, lower(trim(city)) AS normalized_city, state, count(*) AS review_count,
           min(review_date) AS first_review_date, max(review_date) AS last_review_date,
           avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM fact GROUP BY ALL
), cat AS (SELECT lower(trim(city)) AS normalized_city, state, count(*) AS business_count FROM business GROUP BY ALL)
SELECT rv.city, rv.normalized_city, rv.state, rv.review_count, coalesce(cat.business_count, 0) AS business_count,
       rv.review_count >= 1000 AS is_analyzable, rv.first_review_date, rv.last_review_date, rv.latitude, rv.longitude
FROM rv LEFT JOIN cat ON rv.normalized_city = cat.normalized_city AND rv.state = cat.state
"""

STATE_COVERAGE_SQL = CITY_COVERAGE_SQL.replace("\nSELECT rv.city,", "\n, cc AS (SELECT rv.city,", 1) + """)
SELECT state, count(*) AS city_count, sum(review_count) AS review_count, count(*) FILTER (WHERE is_analyzable) AS analyzable_city_count
FROM cc GROUP BY state
"""

CITY_VARIANTS_SQL = "WITH " + FACT_CTE + """, per AS (
    SELECT lower(trim(city)) AS normalized_city, city, count(*) AS n FROM fact GROUP BY ALL
)
SELECT normalized_city, count(*) AS raw_variant_count, string_agg(city, ', ' ORDER BY n DESC, city ASC) AS raw_city_variants,
       sum(n) AS combined_review_count
FROM per GROUP BY normalized_city HAVING count(*) >= 2
"""

CITY_MONTH_VOLUME_SQL = "WITH " + FACT_CTE + """
SELECT city, lower(trim(city)) AS normalized_city, state, strftime(review_date, '%Y-%m') AS year_month,
       count(*) AS review_count, count(*) >= 30 AS is_stable_bin
FROM fact GROUP BY ALL
"""

CITY_QUARTER_VOLUME_SQL = "WITH " + FACT_CTE + """
SELECT city, lower(trim(city)) AS normalized_city, state,
       CAST(year(review_date) AS VARCHAR) || '-Q' || CAST(quarter(review_date) AS VARCHAR) AS year_quarter,
       count(*) AS review_count, count(*) >= 30 AS is_stable_bin
FROM fact GROUP BY ALL
"""

CLOSURE_CANDIDATES_SQL = "WITH " + FACT_CTE + """, snapdate AS (
    SELECT greatest(coalesce((SELECT max(CAST(date AS DATE)) FROM review), DATE '1900-01-01'),
                    coalesce((SELECT max(CAST(date AS DATE)) FROM tip), DATE '1900-01-01')) AS d
), per AS (
    SELECT business_id, any_value(city) AS city, any_value(state) AS state, min(review_date) AS first_review_date,
           max(review_date) AS last_review_date, count(*) AS review_count
    FROM fact GROUP BY business_id
), lc AS (
    SELECT p.*, CAST((SELECT d FROM snapdate) - p.last_review_date AS INTEGER) AS days_since_last_review,
           p.first_review_date AS opening_proxy_date, coalesce(b.is_open, 1) AS is_open
    FROM per p LEFT JOIN business b USING (business_id)
)
SELECT business_id, city, state, first_review_date, last_review_date, review_count, days_since_last_review,
       opening_proxy_date, is_open = 0 AND days_since_last_review >= 180 AS closure_candidate
FROM lc
"""

OPEN_CLOSE_TIMELINE_SQL = CLOSURE_CANDIDATES_SQL.replace("\nSELECT business_id, city, state, first_review_date,", "\n, cl AS (SELECT business_id, city, state, first_review_date,", 1) + """)
, o AS (SELECT strftime(first_review_date, '%Y-%m') AS year_month, count(*) AS openings FROM cl GROUP BY 1)
, c AS (SELECT strftime(last_review_date, '%Y-%m') AS year_month, count(*) AS closures FROM cl WHERE closure_candidate GROUP BY 1)
SELECT coalesce(o.year_month, c.year_month) AS year_month, coalesce(openings, 0) AS openings, coalesce(closures, 0) AS closures
FROM o FULL JOIN c ON o.year_month = c.year_month
"""

CHECKIN_MONTHLY_SQL = """
WITH tok AS (
    SELECT business_id, regexp_replace(t, '^\\s+|\\s+$', '', 'g') AS token
    FROM (SELECT business_id, unnest(string_split(date, ',')) AS t FROM checkin)
), ok AS (
    SELECT business_id, try_strptime(token, '%Y-%m-%d %H:%M:%S') AS ts FROM tok WHERE token <> ''
)
SELECT b.city, lower(trim(b.city)) AS normalized_city, b.state, strftime(ok.ts, '%Y-%m') AS year_month, count(*) AS checkin_count
FROM ok JOIN business b USING (business_id) WHERE ok.ts IS NOT NULL GROUP BY ALL
"""


# Curated reviews with non-blank text, as SQL (DuckDB dialect) over the raw tables: white space as Python's
# str.strip understands it is listed character by character.
_WS_CHARS = ("' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || "
             "chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || "
             "chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || "
             "chr(8239) || chr(8287) || chr(12288)")
TEXTS_CTE = FACT_CTE + f""", texts AS (
    SELECT f.review_id, f.business_id, r.text, f.review_stars, f.review_date, f.city, f.state, f.categories,
           trim(r.text, {_WS_CHARS}) AS stripped
    FROM fact f JOIN r ON f.review_id = r.review_id
    WHERE r.text IS NOT NULL AND trim(r.text, {_WS_CHARS}) <> ''
)"""

_POS = ", ".join(f"'{w}'" for w in POSITIVE_WORDS)
_NEG = ", ".join(f"'{w}'" for w in NEGATIVE_WORDS)

# Lexicon sentiment of every curated text.
SENTIMENT_SCORE_SQL = "WITH " + TEXTS_CTE + f""", tok AS (
    SELECT *, regexp_extract_all(lower(text), '[a-z'']+') AS toks FROM texts
)
SELECT review_id, business_id, review_stars, review_date, city, state,
       CASE WHEN len(toks) = 0 THEN 0.0
            ELSE (len(list_filter(toks, lambda x: x IN ({_POS}))) - len(list_filter(toks, lambda x: x IN ({_NEG})))) / len(toks) END AS sentiment
FROM tok
"""

# Lexicon sentiment per star value.
SENTIMENT_BY_STAR_SQL = "WITH " + TEXTS_CTE + f""", tok AS (
    SELECT *, regexp_extract_all(lower(text), '[a-z'']+') AS toks FROM texts
), s AS (
    SELECT review_stars, CASE WHEN len(toks) = 0 THEN 0.0
        ELSE (len(list_filter(toks, lambda x: x IN ({_POS}))) - len(list_filter(toks, lambda x: x IN ({_NEG})))) / len(toks) END AS sentiment
    FROM tok
)
SELECT review_stars, count(*) AS sample_size, avg(sentiment) AS mean_polarity, quantile_cont(sentiment, 0.5) AS median_polarity,
       stddev_samp(sentiment) AS std_polarity
FROM s GROUP BY review_stars
"""

# Share of texts per language by the ASCII rule.
LANGUAGE_MIX_SQL = "WITH " + TEXTS_CTE + """, lang AS (
    SELECT CASE WHEN length(stripped) = 0 THEN 'unknown'
                WHEN length(regexp_replace(stripped, '[^\\x00-\\x7F]', '', 'g')) / length(stripped) >= 0.95 THEN 'en'
                ELSE 'unknown' END AS language
    FROM texts
)
SELECT language, count(*) AS review_count, count(*) / sum(count(*)) OVER () AS fraction FROM lang GROUP BY language
"""

# Length, non-ASCII and HTML-artifact metrics of the texts.
TEXT_QUALITY_SQL = "WITH " + TEXTS_CTE + f""", m AS (
    SELECT CAST(len(regexp_split_to_array(stripped, '[' || {_WS_CHARS} || ']+')) AS DOUBLE) AS words,
           CASE WHEN length(text) > 0 THEN (length(text) - length(regexp_replace(text, '[^\\x00-\\x7F]', '', 'g'))) / length(text)
                ELSE 0.0 END AS non_ascii,
           regexp_matches(text, '(?i)(<[^>]+>|&[a-z]+;)') AS html
    FROM texts
), a AS (
    SELECT count(*)::DOUBLE AS sample_size, avg(words) AS mean_words, quantile_cont(words, 0.5) AS median_words,
           quantile_cont(words, 0.95) AS p95_words, avg(non_ascii) AS mean_non_ascii_rate,
           avg(CASE WHEN html THEN 1.0 ELSE 0.0 END) AS html_artifact_rate
    FROM m
)
SELECT metric_name, metric_value FROM a
UNPIVOT (metric_value FOR metric_name IN (sample_size, mean_words, median_words, p95_words, mean_non_ascii_rate, html_artifact_rate))
"""

# Texts of analyzable cities (matched on normalized name; all texts when no city is analyzable).
_ANALYZABLE_TEXTS = TEXTS_CTE + """, names AS (
    SELECT DISTINCT lower(trim(city)) AS normalized_city FROM fact GROUP BY city, lower(trim(city)), state HAVING count(*) >= 1000
), kept AS (
    SELECT t.*, lower(trim(t.city)) AS normalized_city FROM texts t
    WHERE NOT EXISTS (SELECT 1 FROM names) OR lower(trim(t.city)) IN (SELECT normalized_city FROM names)
)"""

# Sentiment per analyzable city key and month.
SENTIMENT_BY_CITY_MONTH_SQL = "WITH " + _ANALYZABLE_TEXTS + f""", s AS (
    SELECT *, regexp_extract_all(lower(text), '[a-z'']+') AS toks FROM kept
), scored AS (
    SELECT city, normalized_city, state, strftime(review_date, '%Y-%m') AS year_month, review_stars,
           CASE WHEN len(toks) = 0 THEN 0.0
                ELSE (len(list_filter(toks, lambda x: x IN ({_POS}))) - len(list_filter(toks, lambda x: x IN ({_NEG})))) / len(toks) END AS sentiment
    FROM s
)
SELECT city, normalized_city, state, year_month, avg(sentiment) AS mean_sentiment, stddev_samp(sentiment) AS std_sentiment,
       count(*) AS review_count, avg(review_stars) AS mean_stars
FROM scored GROUP BY ALL
"""

_KEYWORDS = ", ".join(f"'{k}'" for k in TOPIC_KEYWORDS)

# Quarterly share of texts mentioning each topic keyword per city key and category.
KEYWORD_TRENDS_SQL = "WITH " + _ANALYZABLE_TEXTS + f""", cells AS (
    SELECT city, normalized_city, state,
           CASE WHEN categories IS NULL OR trim(split_part(categories, ',', 1)) = '' THEN 'unknown'
                ELSE trim(split_part(categories, ',', 1)) END AS category,
           CAST(year(review_date) AS VARCHAR) || '-Q' || CAST(quarter(review_date) AS VARCHAR) AS year_quarter,
           lower(text) AS low
    FROM kept
), sized AS (SELECT *, count(*) OVER (PARTITION BY city, normalized_city, state, category, year_quarter) AS review_count FROM cells)
SELECT city, normalized_city, state, category, year_quarter, k AS keyword, count(*) AS frequency, any_value(review_count) AS review_count,
       count(*) / any_value(review_count) AS relative_frequency
FROM sized CROSS JOIN (SELECT unnest([{_KEYWORDS}]) AS k) kw
WHERE contains(low, k)
GROUP BY city, normalized_city, state, category, year_quarter, k
"""

# Quarterly frequency of the four most mentioned keywords.
TOP_KEYWORD_SERIES_SQL = "WITH trends AS (" + KEYWORD_TRENDS_SQL + """), top AS (
    SELECT keyword, row_number() OVER (ORDER BY sum(frequency) DESC, keyword) AS keyword_rank FROM trends GROUP BY keyword
)
SELECT keyword, year_quarter, CAST(any_value(keyword_rank) AS INTEGER) AS keyword_rank, sum(frequency) AS frequency,
       avg(relative_frequency) AS mean_relative_frequency
FROM trends JOIN top USING (keyword) WHERE keyword_rank <= 4 GROUP BY keyword, year_quarter
"""

# Monthly volume and sentiment of the five heaviest city keys.
TOP_CITY_SERIES_SQL = SENTIMENT_BY_CITY_MONTH_SQL.replace(
    "\nSELECT city, normalized_city, state, year_month, avg(sentiment)", "\n, monthly AS (SELECT city, normalized_city, state, year_month, avg(sentiment)", 1
).replace("FROM scored GROUP BY ALL\n", "FROM scored GROUP BY ALL)\n", 1) + """, totals AS (
    SELECT city, normalized_city, state, sum(review_count) AS t FROM monthly GROUP BY ALL
), top AS (
    SELECT city, normalized_city, state, CAST(row_number() OVER (ORDER BY t DESC, city, state) AS INTEGER) AS city_rank
    FROM totals ORDER BY t DESC, city, state LIMIT 5
)
SELECT m.city, m.state, top.city_rank, m.year_month, m.review_count, m.mean_sentiment
FROM monthly m JOIN top ON m.city = top.city AND m.normalized_city = top.normalized_city AND m.state = top.state
"""

# Spearman correlation (average ranks) of stars and sentiment per review and over city-month means.
SENTIMENT_STAR_SPEARMAN_SQL = SENTIMENT_BY_CITY_MONTH_SQL.replace(
    "\nSELECT city, normalized_city, state, year_month, avg(sentiment)", "\n, monthly AS (SELECT city, normalized_city, state, year_month, avg(sentiment)", 1
).replace("FROM scored GROUP BY ALL\n", "FROM scored GROUP BY ALL)\n", 1) + f""", all_scores AS (
    SELECT review_stars AS x, CASE WHEN len(toks) = 0 THEN 0.0
        ELSE (len(list_filter(toks, lambda w: w IN ({_POS}))) - len(list_filter(toks, lambda w: w IN ({_NEG})))) / len(toks) END AS y
    FROM (SELECT review_stars, regexp_extract_all(lower(text), '[a-z'']+') AS toks FROM texts)
), pairs AS (
    SELECT 'review' AS level, x, y FROM all_scores WHERE x IS NOT NULL AND y IS NOT NULL
    UNION ALL SELECT 'city_month', mean_stars, mean_sentiment FROM monthly WHERE mean_stars IS NOT NULL AND mean_sentiment IS NOT NULL
), ranked AS (
    SELECT level, rank() OVER (PARTITION BY level ORDER BY x) + (count(*) OVER (PARTITION BY level, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY level ORDER BY y) + (count(*) OVER (PARTITION BY level, y) - 1) / 2.0 AS ry
    FROM pairs
), c AS (
    SELECT level, count(*) AS n, CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS spearman_corr
    FROM ranked GROUP BY level
)
SELECT level, n, spearman_corr,
       CASE WHEN level = 'city_month' THEN 'INFO' WHEN spearman_corr IS NULL OR spearman_corr < 0.3 THEN 'WARN' ELSE 'PASS' END AS status
FROM c
"""

# Same-month and one-step-lagged Pearson and Spearman correlations of check-ins and sentiment per city.
CHECKIN_SENTIMENT_CORR_SQL = SENTIMENT_BY_CITY_MONTH_SQL.replace(
    "\nSELECT city, normalized_city, state, year_month, avg(sentiment)", "\n, monthly AS (SELECT city, normalized_city, state, year_month, avg(sentiment)", 1
).replace("FROM scored GROUP BY ALL\n", "FROM scored GROUP BY ALL)\n", 1) + """, ctok AS (
    SELECT business_id, regexp_replace(t, '^\\\\s+|\\\\s+$', '', 'g') AS token
    FROM (SELECT business_id, unnest(string_split(date, ',')) AS t FROM checkin)
), cok AS (SELECT business_id, try_strptime(token, '%Y-%m-%d %H:%M:%S') AS ts FROM ctok WHERE token <> ''),
chk AS (
    SELECT b.city, b.state, strftime(cok.ts, '%Y-%m') AS year_month, count(*) AS checkin_count
    FROM cok JOIN business b USING (business_id) WHERE cok.ts IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT c.city, c.state, c.year_month, c.checkin_count, m.mean_sentiment,
           lag(c.checkin_count) OVER (PARTITION BY c.city, c.state ORDER BY c.year_month) AS prev
    FROM chk c JOIN monthly m ON m.city = c.city AND m.state = c.state AND m.year_month = c.year_month
), ranked AS (
    SELECT city, state, checkin_count AS x, mean_sentiment AS y, 'same' AS kind FROM paired
    UNION ALL SELECT city, state, prev, mean_sentiment, 'lag' FROM paired WHERE prev IS NOT NULL
), rr AS (
    SELECT *, rank() OVER (PARTITION BY city, state, kind ORDER BY x) + (count(*) OVER (PARTITION BY city, state, kind, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY city, state, kind ORDER BY y) + (count(*) OVER (PARTITION BY city, state, kind, y) - 1) / 2.0 AS ry
    FROM ranked
), stats AS (
    SELECT city, state, kind, count(*) AS n,
           CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS p,
           CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS s
    FROM rr GROUP BY ALL
)
SELECT a.city, a.state, a.n AS paired_months, a.p AS pearson_corr, a.s AS spearman_corr,
       CASE WHEN b.n >= 2 THEN b.p END AS lag1_pearson_corr, CASE WHEN b.n >= 2 THEN b.s END AS lag1_spearman_corr
FROM stats a LEFT JOIN stats b ON b.city = a.city AND b.state = a.state AND b.kind = 'lag'
WHERE a.kind = 'same'
"""
