"""Curation: the review fact table, its rejects and gates, check-in expansion, samples and attributes.

The fact keeps one row per distinct review whose business and reviewer exist and whose date and stars are
set. Text is reduced to its lengths before any join or shuffle, so the wide column never travels.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.columns import char_count, first_category, word_count, ws_trim
from ratewise.functions.windows import hash_unit, smallest_n, top_k_per_group
from ratewise.sources.tables import distinct_reviews

FACT_COLUMNS = [
    "review_id", "user_id", "business_id", "review_stars", "review_date", "useful", "text_char_count",
    "text_word_count", "city", "state", "categories", "latitude", "longitude", "member_since",
    "review_year", "review_month", "user_tenure_days",
]

# Distinct reviews and the curated fact as SQL common table expressions (DuckDB dialect) over tables
# registered under their own names; the independent statements below start from them.
FACT_CTE = """
r AS (
    SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id,
           any_value(stars) AS stars, any_value(useful) AS useful, any_value(text) AS text, any_value(date) AS date
    FROM review GROUP BY review_id
), fact AS (
    SELECT r.review_id, r.user_id, r.business_id, r.stars AS review_stars, CAST(r.date AS DATE) AS review_date,
           r.useful, CAST(length(r.text) AS INTEGER) AS text_char_count,
           CAST(len(string_split(trim(r.text, ' '), ' ')) AS INTEGER) AS text_word_count,
           b.city, b.state, b.categories, b.latitude, b.longitude, CAST(u.member_since AS DATE) AS member_since,
           CAST(year(r.date) AS INTEGER) AS review_year, CAST(month(r.date) AS INTEGER) AS review_month,
           CAST(CAST(r.date AS DATE) - CAST(u.member_since AS DATE) AS INTEGER) AS user_tenure_days
    FROM r JOIN business b ON r.business_id = b.business_id JOIN reviewer u ON r.user_id = u.user_id
    WHERE r.date IS NOT NULL AND r.stars IS NOT NULL
)"""

# The curated fact.
REVIEW_FACT_SQL = "WITH " + FACT_CTE + " SELECT * FROM fact"

# Dropped reviews with every reason that applies.
REVIEW_ORPHANS_SQL = """
WITH r AS (
    SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id,
           any_value(stars) AS stars, any_value(date) AS date
    FROM review GROUP BY review_id
), flagged AS (
    SELECT r.review_id, concat_ws(';',
        CASE WHEN b.business_id IS NULL THEN 'missing_business' END,
        CASE WHEN u.user_id IS NULL THEN 'missing_user' END,
        CASE WHEN r.date IS NULL THEN 'null_review_date' END,
        CASE WHEN r.stars IS NULL THEN 'null_review_stars' END) AS missing_reason
    FROM r LEFT JOIN business b ON r.business_id = b.business_id LEFT JOIN reviewer u ON r.user_id = u.user_id
)
SELECT review_id, missing_reason FROM flagged WHERE missing_reason <> ''
"""

# Raw, kept and dropped review counts with the loss gate.
ROW_LOSS_SQL = "WITH " + FACT_CTE + """
SELECT raw_rows, kept_rows, raw_rows - kept_rows AS dropped_rows,
       CASE WHEN raw_rows > 0 THEN (raw_rows - kept_rows) / raw_rows END AS loss_fraction, 0.001 AS max_loss,
       CASE WHEN raw_rows = 0 OR (raw_rows - kept_rows) / raw_rows > 0.001 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT (SELECT count(*) FROM review) AS raw_rows, (SELECT count(*) FROM fact) AS kept_rows)
"""

# Check-in tokens: trimmed, non-empty, with their parsed time (NULL when invalid).
_CHECKIN_TOKENS = """
WITH tok AS (
    SELECT business_id, regexp_replace(t, '^\\s+|\\s+$', '', 'g') AS token
    FROM (SELECT business_id, unnest(string_split(date, ',')) AS t FROM checkin)
), parsed AS (
    SELECT business_id, token, try_strptime(token, '%Y-%m-%d %H:%M:%S') AS ts FROM tok WHERE token <> ''
)
"""
CHECKIN_EXPAND_SQL = _CHECKIN_TOKENS + "SELECT business_id, ts AS checkin_date FROM parsed WHERE ts IS NOT NULL"
CHECKIN_REJECTS_SQL = _CHECKIN_TOKENS + "SELECT business_id, token AS raw_checkin_value FROM parsed WHERE ts IS NULL"

# The snapshot date: the later of the latest review and tip dates.
SNAPSHOT_REFERENCE_SQL = """
SELECT greatest(coalesce((SELECT max(CAST(date AS DATE)) FROM review), DATE '1900-01-01'),
                coalesce((SELECT max(CAST(date AS DATE)) FROM tip), DATE '1900-01-01')) AS snapshot_reference_date,
       'current' AS dataset_release_tag, 'MAX(review_date, tip_date)' AS computed_from
"""


def _review_lengths(review: DataFrame) -> DataFrame:
    """Distinct reviews with text replaced by its lengths (copies are identical, so lengths agree)."""
    slim = review.select(
        "review_id", "user_id", "business_id", "stars", "useful", "date",
        char_count("text").alias("text_char_count"), word_count("text").alias("text_word_count"),
    )
    return distinct_reviews(slim)


def _review_links(review: DataFrame, business: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Distinct reviews left-joined to their business and reviewer, with flags for the missing ones."""
    biz = business.select("business_id", "city", "state", "categories", "latitude", "longitude", F.lit(True).alias("_has_business"))
    usr = reviewer.select("user_id", F.to_date("member_since").alias("member_since"), F.lit(True).alias("_has_user"))
    return _review_lengths(review).join(biz, "business_id", "left").join(usr, "user_id", "left")


def _fact_projection(df: DataFrame) -> DataFrame:
    d = F.to_date("date")
    return df.select(
        "review_id", "user_id", "business_id", F.col("stars").alias("review_stars"), d.alias("review_date"), "useful",
        "text_char_count", "text_word_count", "city", "state", "categories", "latitude", "longitude", "member_since",
        F.year(d).alias("review_year"), F.month(d).alias("review_month"),
        F.datediff(d, F.col("member_since")).alias("user_tenure_days"),
    )


def review_fact(review: DataFrame, business: DataFrame, reviewer: DataFrame) -> DataFrame:
    """One row per distinct review with a known business and reviewer and a set date and star rating.

    Word counts split the space-trimmed text on single spaces; tenure is review date minus sign-up date
    and may be negative. The text itself is not carried.
    """
    r = _review_lengths(review.where(F.col("date").isNotNull() & F.col("stars").isNotNull()))
    biz = business.select("business_id", "city", "state", "categories", "latitude", "longitude")
    usr = reviewer.select("user_id", F.to_date("member_since").alias("member_since"))
    return _fact_projection(r.join(biz, "business_id").join(usr, "user_id"))


def fact_snapshot(fact: DataFrame, business: DataFrame, reviewer: DataFrame) -> DataFrame:
    """The fact plus the snapshot-time columns is_open, fans and elite that only the ranking track may read."""
    return fact.join(business.select("business_id", "is_open"), "business_id").join(
        reviewer.select("user_id", "fans", "elite"), "user_id"
    )


def review_orphans(review: DataFrame, business: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Every distinct review the fact drops, with all reasons that apply joined by ';' in a fixed order."""
    j = _review_links(review, business, reviewer)
    reason = F.concat_ws(
        ";",
        F.when(F.col("_has_business").isNull(), F.lit("missing_business")),
        F.when(F.col("_has_user").isNull(), F.lit("missing_user")),
        F.when(F.col("date").isNull(), F.lit("null_review_date")),
        F.when(F.col("stars").isNull(), F.lit("null_review_stars")),
    )
    return j.select("review_id", reason.alias("missing_reason")).where(F.col("missing_reason") != "")


def row_loss(review: DataFrame, fact: DataFrame, max_loss: float = 0.001) -> DataFrame:
    """Raw, kept and dropped review counts with the loss gate: FAIL on empty input or loss above max_loss."""
    raw = review.agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = fact.agg(F.count(F.lit(1)).alias("kept_rows"))
    # Both sides are single-row aggregates.
    both = raw.crossJoin(kept)
    loss = F.try_divide(F.col("dropped_rows").cast("double"), F.col("raw_rows").cast("double"))
    out = both.withColumn("dropped_rows", F.col("raw_rows") - F.col("kept_rows")).withColumn(
        "loss_fraction", F.when(F.col("raw_rows") > 0, loss)
    )
    status = F.when((F.col("raw_rows") == 0) | (F.col("loss_fraction") > F.lit(max_loss)), "FAIL").otherwise("PASS")
    return out.select("raw_rows", "kept_rows", "dropped_rows", "loss_fraction", F.lit(float(max_loss)).alias("max_loss"), status.alias("status"))


CHECKIN_STAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _checkin_tokens(checkin: DataFrame) -> DataFrame:
    tokens = checkin.select("business_id", F.explode(F.split("date", ",")).alias("_raw"))
    tokens = tokens.select("business_id", ws_trim("_raw").alias("token")).where(F.col("token") != "")
    parsed = F.when(F.col("token").rlike(CHECKIN_STAMP), F.col("token").try_cast("timestamp_ntz"))
    return tokens.withColumn("_ts", parsed)


def checkin_expand(checkin: DataFrame) -> DataFrame:
    """One row per valid check-in stamp; repeats stay and a NULL list gives nothing."""
    return _checkin_tokens(checkin).where(F.col("_ts").isNotNull()).select("business_id", F.col("_ts").alias("checkin_date"))


def checkin_rejects(checkin: DataFrame) -> DataFrame:
    """Non-empty check-in tokens that are not a real 'YYYY-MM-DD HH:MM:SS' time, trimmed."""
    return _checkin_tokens(checkin).where(F.col("_ts").isNull()).select("business_id", F.col("token").alias("raw_checkin_value"))


def snapshot_reference(review: DataFrame, tip: DataFrame, release_tag: str = "current") -> DataFrame:
    """The data set's snapshot date: the later of the latest review and tip dates (each 1900-01-01 if none)."""
    if not release_tag or not release_tag.strip():
        raise ValueError("dataset_release_tag must be non-empty")
    dates = review.select(F.to_date("date").alias("d")).unionByName(tip.select(F.to_date("date").alias("d")))
    latest = F.coalesce(F.max("d"), F.lit("1900-01-01").cast("date"))
    return dates.agg(latest.alias("snapshot_reference_date")).select(
        "snapshot_reference_date",
        F.lit(release_tag).alias("dataset_release_tag"),
        F.lit("MAX(review_date, tip_date)").alias("computed_from"),
    )


def checked_snapshot(snapshot: DataFrame) -> DataFrame:
    """The snapshot row, failing at run time if the date is missing or the tag is empty."""
    bad = F.col("snapshot_reference_date").isNull() | (F.trim(F.coalesce(F.col("dataset_release_tag"), F.lit(""))) == "")
    return snapshot.withColumn(
        "snapshot_reference_date",
        F.when(bad, F.raise_error(F.lit("snapshot metadata needs an ISO date and a non-empty release tag"))).otherwise(
            F.col("snapshot_reference_date")
        ).cast("date"),
    )


# Key columns and date column per entity table for the quality report.
ENTITY_QUALITY_SPEC = {
    "business": (["business_id"], None),
    "reviewer": (["user_id"], "member_since"),
    "review": (["review_id", "user_id", "business_id"], "date"),
    "tip": (["user_id", "business_id"], "date"),
    "checkin": (["business_id"], None),
}


def entity_quality(tables: dict[str, DataFrame], max_null: float = 0.01, spec: dict | None = None) -> DataFrame:
    """Row count, key null rate and date range per table and key column; FAIL above ``max_null``."""
    spec = spec or ENTITY_QUALITY_SPEC
    parts = []
    for name, (keys, date_col) in spec.items():
        df = tables[name]
        aggs = [F.count(F.lit(1)).alias("row_count")]
        aggs += [F.count_if(F.col(k).isNull()).alias(f"_null_{i}") for i, k in enumerate(keys)]
        if date_col:
            aggs += [F.min(F.to_date(date_col)).alias("min_date"), F.max(F.to_date(date_col)).alias("max_date")]
        else:
            aggs += [F.lit(None).cast("date").alias("min_date"), F.lit(None).cast("date").alias("max_date")]
        one = df.agg(*aggs)
        per_key = F.explode(
            F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(f"_null_{i}").alias("nulls")) for i, k in enumerate(keys)])
        )
        parts.append(
            one.select(F.lit(name).alias("table_name"), per_key.alias("k"), "row_count", "min_date", "max_date").select(
                "table_name", "k.key_column", "row_count",
                F.when(F.col("row_count") == 0, F.lit(0.0)).otherwise(F.col("k.nulls") / F.col("row_count")).alias("null_rate"),
                "min_date", "max_date",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("null_rate") > F.lit(max_null), "FAIL").otherwise("PASS"))


# Sampled rows (ids and fact columns, some hundred bytes each) that may be sent to all executors.
BROADCAST_SAMPLE = 1 << 17


def text_sample(review: DataFrame, fact: DataFrame, n: int | None = 100000, seed: int = 42) -> DataFrame:
    """A repeatable seeded sample of curated reviews with non-blank text, joined to fact columns.

    Ids are drawn first (by a seeded hash, so the same seed and input give the same rows) and the text is
    fetched only for them. ``n=None`` keeps every eligible review.
    """
    texts = review.select("review_id", "text").where(F.col("text").isNotNull() & (ws_trim("text") != ""))
    ids = fact.select("review_id", "business_id", "review_stars", "review_date", "city", "state", "categories").join(
        texts.select("review_id"), "review_id", "left_semi"
    )
    if n is not None:
        ids = smallest_n(ids.withColumn("_u", hash_unit(seed, "review_id")), int(n), "_u", "review_id").drop("_u")
        if n <= BROADCAST_SAMPLE:
            ids = F.broadcast(ids)
    return distinct_reviews(texts.join(ids, "review_id")).select(
        "review_id", "business_id", "text", "review_stars", "review_date", "city", "state", "categories"
    )


def text_facts(review: DataFrame, business: DataFrame, reviewer: DataFrame, facts: list[Column], n: int | None = None, seed: int = 42) -> DataFrame:
    """Curated reviews with non-blank text, the text replaced by what ``facts`` (named expressions over ``text``) tell of it.

    The scan of the reviews evaluates the facts, so texts take no part in joins, in the removal of repeated rows or in the
    sampling. ``n`` and ``seed`` draw the same reviews as ``text_sample``; by default all are kept.
    """
    told = review.where(F.col("date").isNotNull() & F.col("stars").isNotNull() & F.col("text").isNotNull() & (ws_trim("text") != "")).select(
        "review_id", "user_id", "business_id", F.col("stars").alias("review_stars"), F.to_date("date").alias("review_date"), *facts)
    rows = distinct_reviews(told).join(business.select("business_id", "city", "state", "categories"), "business_id")
    rows = rows.join(reviewer.select("user_id"), "user_id", "left_semi").drop("user_id")
    if n is None:
        return rows
    return smallest_n(rows.withColumn("_u", hash_unit(seed, "review_id")), n, "_u", "review_id").drop("_u")


def stratified_sample(
    fact: DataFrame, n: int = 20000, seed: int = 42, strata: tuple[str, ...] = ("review_year", "review_stars"), id_col: str = "review_id"
) -> DataFrame:
    """A repeatable stratified sample of exactly min(N, n) rows.

    Each stratum of size s keeps its min(s, ceil(s*n/N)) rows of smallest seeded hash, then the union is cut
    to n by a second hash. Rows with a NULL stratum are never drawn once N > n. Per-stratum ranks
    come from one global sort, so a dominant stratum is ranked by many tasks.
    """
    total = fact.count()
    if total <= n:
        return fact
    eligible = fact.where(F.lit(True) if not strata else F.expr(" AND ".join(f"{s} IS NOT NULL" for s in strata)))
    n_eligible = eligible.count()
    if n_eligible <= n:
        return eligible
    sizes = eligible.groupBy(*strata).agg(F.count(F.lit(1)).alias("_s"))
    quota = F.least(F.col("_s"), F.ceil(F.col("_s") * F.lit(n) / F.lit(n_eligible)))
    with_quota = eligible.join(F.broadcast(sizes.withColumn("_quota", quota).drop("_s")), list(strata))
    with_quota = with_quota.withColumn("_u", hash_unit(seed, id_col))
    picked = top_k_per_group(with_quota, list(strata), ["_u", id_col], F.col("_quota"))
    cut = smallest_n(picked.withColumn("_u2", hash_unit(seed + 1, id_col)), n, "_u2", id_col)
    return cut.drop("_quota", "_u", "_u2")


def sample_closure(sample: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Cuts the entity tables to a sample: businesses and check-ins by business, reviewers by user, and tips
    once by business and once by user. The sample is bounded by its size parameter."""
    biz_ids = sample.select("business_id").distinct()
    user_ids = sample.select("user_id").distinct()
    return {
        "business": tables["business"].join(biz_ids, "business_id", "left_semi"),
        "checkin": tables["checkin"].join(biz_ids, "business_id", "left_semi"),
        "reviewer": tables["reviewer"].join(user_ids, "user_id", "left_semi"),
        "tip_by_business": tables["tip"].join(biz_ids, "business_id", "left_semi"),
        "tip_by_user": tables["tip"].join(user_ids, "user_id", "left_semi"),
    }


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ATTRIBUTE_MAP = T.MapType(T.StringType(), T.StringType())
# Spark's JSON reader accepts single-quoted strings by default; strict JSON does not.
STRICT_JSON = {"allowSingleQuotes": "false"}


def lenient_attributes(raw: Column | str) -> Column:
    """Parses attribute text into a string map by trying: as is; ' turned into "; None/True/False turned
    into null/true/false; both changes; else an empty map."""
    text = F.col(raw) if isinstance(raw, str) else raw
    quoted = F.replace(text, F.lit("'"), F.lit('"'))

    def literals(c: Column) -> Column:
        c = F.replace(c, F.lit("None"), F.lit("null"))
        c = F.replace(c, F.lit("True"), F.lit("true"))
        return F.replace(c, F.lit("False"), F.lit("false"))

    tries = [text, quoted, literals(text), literals(quoted)]
    parsed = [F.from_json(t, ATTRIBUTE_MAP, STRICT_JSON) for t in tries]
    return F.coalesce(*parsed, F.create_map().cast(ATTRIBUTE_MAP))


def strict_attributes(raw: Column | str) -> Column:
    """Attribute text parsed as strict JSON; NULL when it is not a JSON object."""
    return F.from_json(F.col(raw) if isinstance(raw, str) else raw, ATTRIBUTE_MAP, STRICT_JSON)


def business_attributes(business: DataFrame) -> DataFrame:
    """Primary category, price range, attribute count and whether opening hours are listed, per business."""
    attrs = lenient_attributes("attributes")
    price_raw = F.trim(F.regexp_replace(F.element_at(F.col("_attrs"), F.lit("RestaurantsPriceRange2")), '^"+|"+$', ""))
    price = price_raw.try_cast("int")
    filled = F.size(F.map_filter(F.col("_attrs"), lambda k, v: v.isNotNull() & (v != "") & (v != "None")))
    hours = F.col("hours")
    has_hours = hours.isNotNull() & (hours != "") & (hours != "{}")
    return business.select("business_id", "categories", "hours", attrs.alias("_attrs")).select(
        "business_id",
        first_category("categories").alias("primary_category"),
        price.alias("price_range"),
        filled.alias("attribute_count"),
        has_hours.alias("has_hours"),
    )


# Primary category, price range, attribute count and listed hours per business, as independent SQL
# (DuckDB dialect): attribute text is tried as is, with ' as ", with None/True/False as JSON literals, and both.
ATTRIBUTES_CTE = """tries AS (
    SELECT business_id, categories, hours, attributes AS a1, replace(attributes, '''', '"') AS a2,
           replace(replace(replace(attributes, 'None', 'null'), 'True', 'true'), 'False', 'false') AS a3,
           replace(replace(replace(replace(attributes, '''', '"'), 'None', 'null'), 'True', 'true'), 'False', 'false') AS a4
    FROM business
), parsed AS (
    SELECT business_id, categories, hours,
           CASE WHEN json_valid(a1) AND json_type(a1::JSON) = 'OBJECT' THEN a1
                WHEN json_valid(a2) AND json_type(a2::JSON) = 'OBJECT' THEN a2
                WHEN json_valid(a3) AND json_type(a3::JSON) = 'OBJECT' THEN a3
                WHEN json_valid(a4) AND json_type(a4::JSON) = 'OBJECT' THEN a4 END AS attrs
    FROM tries
), business_attrs AS (
SELECT business_id,
       CASE WHEN categories IS NULL OR trim(split_part(categories, ',', 1)) = '' THEN NULL ELSE trim(split_part(categories, ',', 1)) END
           AS primary_category,
       TRY_CAST(trim(regexp_replace(json_extract_string(attrs, '$.RestaurantsPriceRange2'), '^"+|"+$', '', 'g')) AS INTEGER) AS price_range,
       CAST(coalesce(len(list_filter(json_keys(attrs), lambda k: coalesce(json_extract_string(attrs, '$."' || k || '"') NOT IN ('', 'None'), false))), 0)
            AS INTEGER) AS attribute_count,
       coalesce(hours IS NOT NULL AND hours NOT IN ('', '{}'), false) AS has_hours
FROM parsed
)"""
BUSINESS_ATTRIBUTES_SQL = "WITH " + ATTRIBUTES_CTE + " SELECT * FROM business_attrs"

# Row counts, key null rates and date ranges per entity table and key column.
ENTITY_QUALITY_SQL = """
WITH q AS (
    SELECT 'business' AS table_name, 'business_id' AS key_column, count(*) AS row_count, count(*) FILTER (WHERE business_id IS NULL) AS nulls,
           NULL::DATE AS min_date, NULL::DATE AS max_date FROM business
    UNION ALL SELECT 'reviewer', 'user_id', count(*), count(*) FILTER (WHERE user_id IS NULL), min(member_since)::DATE, max(member_since)::DATE FROM reviewer
    UNION ALL SELECT 'review', 'review_id', count(*), count(*) FILTER (WHERE review_id IS NULL), min(date)::DATE, max(date)::DATE FROM review
    UNION ALL SELECT 'review', 'user_id', count(*), count(*) FILTER (WHERE user_id IS NULL), min(date)::DATE, max(date)::DATE FROM review
    UNION ALL SELECT 'review', 'business_id', count(*), count(*) FILTER (WHERE business_id IS NULL), min(date)::DATE, max(date)::DATE FROM review
    UNION ALL SELECT 'tip', 'user_id', count(*), count(*) FILTER (WHERE user_id IS NULL), min(date)::DATE, max(date)::DATE FROM tip
    UNION ALL SELECT 'tip', 'business_id', count(*), count(*) FILTER (WHERE business_id IS NULL), min(date)::DATE, max(date)::DATE FROM tip
    UNION ALL SELECT 'checkin', 'business_id', count(*), count(*) FILTER (WHERE business_id IS NULL), NULL, NULL FROM checkin
)
SELECT table_name, key_column, row_count, CASE WHEN row_count = 0 THEN 0.0 ELSE nulls / row_count END AS null_rate, min_date, max_date,
       CASE WHEN row_count > 0 AND nulls / row_count > 0.01 THEN 'FAIL' ELSE 'PASS' END AS status
FROM q
"""
