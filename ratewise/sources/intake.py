"""Raw intake: NDJSON deliveries audited line by line and loaded into typed entity tables, and the photo
archive linked to photo metadata.

JSON is parsed by Spark's own JSON functions on the executors; no line is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared columns of each entity table, in order, with their types.
ENTITY_SCHEMAS = {
    "business": [
        ("business_id", "string"), ("name", "string"), ("address", "string"), ("city", "string"), ("state", "string"),
        ("postal_code", "string"), ("latitude", "double"), ("longitude", "double"), ("stars", "double"),
        ("review_count", "long"), ("is_open", "long"), ("attributes", "string"), ("categories", "string"), ("hours", "string"),
    ],
    "review": [
        ("review_id", "string"), ("user_id", "string"), ("business_id", "string"), ("stars", "double"), ("useful", "long"),
        ("funny", "long"), ("cool", "long"), ("text", "string"), ("date", "timestamp_ntz"),
    ],
    "reviewer": [
        ("user_id", "string"), ("name", "string"), ("review_count", "long"), ("member_since", "timestamp_ntz"), ("useful", "long"),
        ("funny", "long"), ("cool", "long"), ("elite", "string"), ("friends", "string"), ("fans", "long"),
        ("average_stars", "double"), ("compliment_hot", "long"), ("compliment_more", "long"), ("compliment_profile", "long"),
        ("compliment_cute", "long"), ("compliment_list", "long"), ("compliment_note", "long"), ("compliment_plain", "long"),
        ("compliment_cool", "long"), ("compliment_funny", "long"), ("compliment_writer", "long"), ("compliment_photos", "long"),
    ],
    "tip": [("user_id", "string"), ("business_id", "string"), ("text", "string"), ("date", "timestamp_ntz"), ("compliment_count", "long")],
    "checkin": [("business_id", "string"), ("date", "string")],
}

# Delivery file of each entity table.
ENTITY_FILES = {"business.json": "business", "review.json": "review", "user.json": "reviewer", "tip.json": "tip",
                "checkin.json": "checkin"}

# Keys a delivered object must carry, per file.
REQUIRED_KEYS = {
    "business.json": ["business_id", "name", "city", "state", "stars", "review_count", "is_open", "categories"],
    "review.json": ["review_id", "user_id", "business_id", "stars", "date", "text", "useful"],
    "user.json": ["user_id", "name", "review_count", "member_since", "fans", "average_stars"],
    "tip.json": ["user_id", "business_id", "text", "date", "compliment_count"],
    "checkin.json": ["business_id", "date"],
}

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
WHITESPACE = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def _lookup(mapping: dict[str, list[str]]) -> F.Column:
    """A literal map from file name to a string array, for per-row lookups."""
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.array(*[F.lit(c) for c in v]))])


def _object_keys(line: F.Column) -> F.Column:
    """The keys of a line that is one JSON object, else NULL.

    The parser ignores what follows an object. So the line is also read as a member between two others, which anything
    after the object would break.
    """
    between = F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit(',"end":1}')))
    return F.when(between == F.array(F.lit("line"), F.lit("end")), F.json_object_keys(line))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each non-blank line with its object keys (NULL when not one JSON object) and missing and extra keys."""
    columns = {f: [c for c, _ in ENTITY_SCHEMAS[e]] for f, e in ENTITY_FILES.items()}
    blank = F.regexp_replace(F.col("line"), f"{WHITESPACE}+", "") == ""
    keys = _object_keys(F.col("line"))
    parsed = F.from_json(F.col("line"), T.MapType(T.StringType(), T.StringType()), {"allowSingleQuotes": "false"})
    out = lines.where(~blank).select("file_name", "line_number", "line", keys.alias("keys"), parsed.alias("obj"))
    valid = F.col("keys").isNotNull() & F.col("obj").isNotNull()
    required = F.element_at(_lookup(REQUIRED_KEYS), F.col("file_name"))
    declared = F.element_at(_lookup(columns), F.col("file_name"))
    return out.select(
        "file_name", "line_number", "line", "obj", valid.alias("is_object"),
        F.when(valid, F.array_except(required, F.col("keys"))).alias("missing_keys"),
        F.when(valid & declared.isNotNull(), F.array_except(F.col("keys"), declared)).alias("extra_keys"),
    )


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Per delivery file: lines checked, invalid JSON, missing-key lines, extra keys seen and rows loaded."""
    c = classify_lines(lines)
    missing = F.col("is_object") & (F.size("missing_keys") > 0)
    counts = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_checked"),
        F.count_if(~F.col("is_object")).alias("invalid_json_lines"),
        F.count_if(missing).alias("missing_key_lines"),
        F.count_if(F.col("is_object") & (F.size("missing_keys") == 0)).alias("loaded_rows"),
    )
    extras = c.select("file_name", F.explode("extra_keys").alias("_k")).distinct().groupBy("file_name").agg(
        F.array_join(F.array_sort(F.collect_list("_k")), ", ").alias("extra_keys_observed")
    )
    files = lines.select("file_name").distinct()
    out = files.join(counts.join(extras, "file_name", "left"), "file_name", "left").fillna(0)
    status = F.when((F.col("invalid_json_lines") > 0) | (F.col("missing_key_lines") > 0), "WARN").otherwise("PASS")
    return out.select("file_name", "lines_checked", "invalid_json_lines", "missing_key_lines",
                      F.coalesce("extra_keys_observed", F.lit("")).alias("extra_keys_observed"), "loaded_rows", status.alias("status"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Blank, invalid and incomplete lines with the reason they were not loaded."""
    blank = F.regexp_replace(F.col("line"), f"{WHITESPACE}+", "") == ""
    blanks = lines.where(blank).select("file_name", "line_number", "line", F.lit("blank").alias("reason"))
    c = classify_lines(lines)
    bad = c.where(~F.col("is_object") | (F.size("missing_keys") > 0)).select(
        "file_name", "line_number", "line",
        F.when(~F.col("is_object"), "invalid_json").otherwise(F.concat(F.lit("missing_keys:"), F.array_join("missing_keys", ","))).alias("reason"),
    )
    return blanks.unionByName(bad)


def typed_entity(lines: DataFrame, file_name: str, numbered: bool = False) -> DataFrame:
    """The complete objects of one delivery file as a typed table with the declared columns only.

    Values are cast with ANSI semantics, so a value that cannot be cast fails the load; date text is parsed
    as 'YYYY-MM-DD HH:MM:SS'. With ``numbered``, line_number comes first.
    """
    entity = ENTITY_FILES[file_name]
    c = classify_lines(lines.where(F.col("file_name") == file_name))
    ok = c.where(F.col("is_object") & (F.size("missing_keys") == 0))
    cols = []
    for name, typ in ENTITY_SCHEMAS[entity]:
        raw = F.col("obj")[name]
        if typ == "timestamp_ntz":
            v = F.when(raw.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
                F.to_timestamp_ntz(raw, F.lit(DATE_FORMAT))
            )
        else:
            v = raw.cast(typ)
        cols.append(v.alias(name))
    return ok.select(*(["line_number"] if numbered else []), *cols)


PHOTO_STATUSES = [
    ("usable", "usable"), ("linked", "linked"), ("unreadable", "image_unreadable"),
    ("missing", "metadata_missing_keys"), ("missing", "archive_missing"), ("missing", "image_file_missing"),
]


def _ws_trim(c: F.Column) -> F.Column:
    return F.regexp_replace(c, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def photo_manifest(photo: DataFrame, files: DataFrame | None, archive_dir: str) -> DataFrame:
    """Each photo row linked to its archive file and classified; the first matching rule wins.

    Only the listing's path and length are read, never the file contents. ``files`` None means the archive
    folder itself is absent.
    """
    fields = ["photo_id", "business_id", "caption", "label"]
    p = photo.select(*[F.coalesce(_ws_trim(F.col(f)), F.lit("")).alias(f) for f in fields])
    path = F.concat(F.lit(archive_dir.rstrip("/") + "/"), F.col("photo_id"), F.lit(".jpg"))
    p = p.withColumn("_path", path)
    if files is not None:
        listing = files.select(F.col("path").alias("_path"), F.col("length").alias("_length"))
        p = p.join(listing, "_path", "left")
    else:
        p = p.withColumn("_length", F.lit(None).cast("long"))
    empty_id = F.col("photo_id") == ""
    no_file = F.col("_length").isNull()
    status = (
        F.when(empty_id, "missing").when(F.lit(files is None), "missing").when(no_file, "missing")
        .when(F.col("_length") == 0, "unreadable").when(F.col("label") != "", "usable").otherwise("linked")
    )
    reason = (
        F.when(empty_id, "metadata_missing_keys").when(F.lit(files is None), "archive_missing").when(no_file, "image_file_missing")
        .when(F.col("_length") == 0, "image_unreadable").when(F.col("label") != "", "usable").otherwise("linked")
    )
    return p.select(*fields, F.when(empty_id, F.lit("")).otherwise(F.col("_path")).alias("image_path"),
                    status.alias("image_status"), reason.alias("reason_code"))


def photo_contract(manifest: DataFrame) -> DataFrame:
    """Photos per allowed (status, reason) pair, zeros included; a pair outside the vocabulary fails the job."""
    spark = manifest.sparkSession
    vocab = spark.createDataFrame(PHOTO_STATUSES, "image_status string, reason_code string").withColumn("_known", F.lit(True))
    counts = manifest.groupBy("image_status", "reason_code").agg(F.count(F.lit(1)).alias("_n"))
    out = vocab.join(counts, ["image_status", "reason_code"], "full")
    bad = F.raise_error(F.concat(F.lit("photo manifest value outside the vocabulary: "),
                                 F.coalesce("image_status", F.lit("NULL")), F.lit("/"), F.coalesce("reason_code", F.lit("NULL"))))
    n = F.when(F.col("_known").isNull(), bad.cast("long")).otherwise(F.coalesce(F.col("_n"), F.lit(0)))
    return out.select("image_status", "reason_code", n.cast("long").alias("photo_count"))


PHOTO_TABLES = {
    "photo_metadata": ["photo_id", "business_id", "caption", "label"],
    "image_manifest": ["photo_id", "business_id", "image_path", "image_status", "reason_code"],
}
# Counted statuses and reasons of an intake; the reasons 'linked' and 'usable' are the statuses again.
PHOTO_COUNTERS = [("image_status", s) for s in ("linked", "missing", "unreadable", "usable")] + [
    ("reason_code", r) for r in ("archive_missing", "metadata_missing_keys", "image_file_missing", "image_unreadable")]


def photo_counts(metadata: DataFrame, manifest: DataFrame) -> DataFrame:
    """What an intake records of its two tables: (counter, count), with their rows and the photos per status and reason."""
    names = {"image_status": "status", "reason_code": "reason"}
    rows = metadata.agg(F.count(F.lit(1)).alias("count")).select(F.lit("photo_metadata_rows").alias("counter"), "count")
    found = manifest.agg(F.count(F.lit(1)).alias("image_manifest_rows"), *[F.count_if(F.col(c) == v).alias(f"{names[c]}:{v}") for c, v in PHOTO_COUNTERS])
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(f"`{c}`").alias("count")) for c in found.columns])).alias("_c")
    return rows.unionByName(found.select(each).select("_c.counter", "_c.count"))


def photo_checks(metadata: DataFrame, manifest: DataFrame, recorded: DataFrame) -> DataFrame:
    """Twelve checks of a finished intake: column names and order of its tables, and every recorded count against a recount.

    A counter missing from ``recorded`` counts as 0.
    """
    columns = [(f"{name}_columns", ",".join(PHOTO_TABLES[name]), ",".join(df.columns)) for name, df in (("photo_metadata", metadata), ("image_manifest", manifest))]
    checks = metadata.sparkSession.createDataFrame(columns, "check_name string, expected string, actual string")
    known = recorded.select("counter", F.col("count").alias("_expected"))
    text = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("string")
    counts = photo_counts(metadata, manifest).join(known, "counter", "left").select(F.col("counter").alias("check_name"), text("_expected").alias("expected"), text("count").alias("actual"))
    return checks.unionByName(counts).withColumn("status", F.when(F.col("expected") == F.col("actual"), "PASS").otherwise("FAIL"))


# Independent SQL (DuckDB dialect) for the photo manifest over the photo and photo_file tables.
PHOTO_MANIFEST_SQL = """
WITH p AS (
    SELECT coalesce(regexp_replace(photo_id, '^\\s+|\\s+$', '', 'g'), '') AS photo_id,
           coalesce(regexp_replace(business_id, '^\\s+|\\s+$', '', 'g'), '') AS business_id,
           coalesce(regexp_replace(caption, '^\\s+|\\s+$', '', 'g'), '') AS caption,
           coalesce(regexp_replace(label, '^\\s+|\\s+$', '', 'g'), '') AS label
    FROM photo
), j AS (
    SELECT p.*, 'file:/data/archive/photos/' || p.photo_id || '.jpg' AS path, f.length
    FROM p LEFT JOIN photo_file f ON f.path = 'file:/data/archive/photos/' || p.photo_id || '.jpg'
)
SELECT photo_id, business_id, caption, label, CASE WHEN photo_id = '' THEN '' ELSE path END AS image_path,
       CASE WHEN photo_id = '' THEN 'missing' WHEN length IS NULL THEN 'missing' WHEN length = 0 THEN 'unreadable'
            WHEN label <> '' THEN 'usable' ELSE 'linked' END AS image_status,
       CASE WHEN photo_id = '' THEN 'metadata_missing_keys' WHEN length IS NULL THEN 'image_file_missing'
            WHEN length = 0 THEN 'image_unreadable' WHEN label <> '' THEN 'usable' ELSE 'linked' END AS reason_code
FROM j
"""

# Review rows without their text column.
GUARDED_REVIEW_EXPORT_SQL = "SELECT review_id, user_id, business_id, stars, useful, funny, cool, date FROM review"


def read_entity_json(spark, path: str, entity: str, key_map: dict[str, str] | None = None) -> DataFrame:
    """Reads NDJSON files of one entity into its declared columns and types.

    Keys are renamed by ``key_map`` first (for example ``{"joined_at": "member_since"}``); extra keys are
    dropped and missing declared keys become NULL. Lines that are not JSON objects, or values that cannot be
    cast, fail the read (FAILFAST and ANSI casts).
    """
    key_map = key_map or {}
    declared = ENTITY_SCHEMAS[entity]
    source_names = {v: k for k, v in key_map.items()}
    # Every value is read as text and cast afterwards, so date text and numbers follow one rule.
    text_schema = T.StructType([T.StructField(source_names.get(c, c), T.StringType()) for c, _ in declared])
    raw = spark.read.schema(text_schema).option("mode", "FAILFAST").option("allowSingleQuotes", "false").json(path)
    cols = []
    for name, typ in declared:
        v = F.col(source_names.get(name, name))
        if typ == "timestamp_ntz":
            v = F.when(v.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(F.to_timestamp_ntz(v, F.lit(DATE_FORMAT)))
        else:
            v = v.cast(typ)
        cols.append(v.alias(name))
    return raw.select(*cols)


def photo_metadata(lines: DataFrame) -> DataFrame:
    """Photo metadata from JSON lines (column ``line``): the four fields trimmed, NULL as ''.

    Blank lines are skipped; a line that is not one JSON object fails the job.
    """
    blank = F.regexp_replace(F.col("line"), f"{WHITESPACE}+", "") == ""
    obj = F.from_json(F.col("line"), T.MapType(T.StringType(), T.StringType()), {"allowSingleQuotes": "false"})
    keys = _object_keys(F.col("line"))
    bad = F.raise_error(F.concat(F.lit("photo metadata line is not a JSON object: "), F.substring(F.col("line"), 1, 80)))
    rows = lines.where(~blank).select(F.when(keys.isNull(), bad.cast(T.MapType(T.StringType(), T.StringType()))).otherwise(obj).alias("_o"))
    fields = ["photo_id", "business_id", "caption", "label"]
    return rows.select(*[F.coalesce(_ws_trim(F.col("_o")[f]), F.lit("")).alias(f) for f in fields])

# Photos per allowed intake status and reason, zeros included.
PHOTO_CONTRACT_SQL = "WITH m AS (" + PHOTO_MANIFEST_SQL + """), vocab AS (
    SELECT * FROM (VALUES ('usable', 'usable'), ('linked', 'linked'), ('unreadable', 'image_unreadable'),
        ('missing', 'metadata_missing_keys'), ('missing', 'archive_missing'), ('missing', 'image_file_missing')) v(image_status, reason_code)
)
SELECT v.image_status, v.reason_code, count(m.photo_id) AS photo_count
FROM vocab v LEFT JOIN m ON m.image_status = v.image_status AND m.reason_code = v.reason_code GROUP BY ALL
"""

# The raw delivery's lines classified (DuckDB dialect): object keys, missing and extra keys.
_REQUIRED_VALUES = ", ".join(f"('{f}', [{', '.join(repr(k) for k in ks)}])" for f, ks in REQUIRED_KEYS.items())
_DECLARED_VALUES = ", ".join(
    f"('{f}', [{', '.join(repr(c) for c, _ in ENTITY_SCHEMAS[e])}])" for f, e in ENTITY_FILES.items()
)
INGEST_LINES_CTE = f"""req AS (SELECT * FROM (VALUES {_REQUIRED_VALUES}) v(file_name, required)),
decl AS (SELECT * FROM (VALUES {_DECLARED_VALUES}) v(file_name, declared)),
lines AS (
    SELECT l.file_name, l.line_number, l.line,
           CASE WHEN json_valid(l.line) AND json_type(l.line::JSON) = 'OBJECT' THEN json_keys(l.line::JSON) END AS keys
    FROM ingest_lines l WHERE regexp_replace(l.line, '\\s', '', 'g') <> ''
), classified AS (
    SELECT l.*, keys IS NOT NULL AS is_object, list_filter(r.required, lambda k: NOT list_contains(l.keys, k)) AS missing,
           list_filter(l.keys, lambda k: NOT list_contains(d.declared, k)) AS extra
    FROM lines l LEFT JOIN req r USING (file_name) LEFT JOIN decl d USING (file_name)
)"""

# Per delivery file: lines checked, invalid JSON, incomplete objects, extra keys and loaded rows.
RAW_INGEST_SQL = "WITH " + INGEST_LINES_CTE + """, extras AS (
    SELECT file_name, string_agg(DISTINCT k, ', ' ORDER BY k) AS extra_keys_observed
    FROM (SELECT file_name, unnest(extra) AS k FROM classified WHERE is_object) GROUP BY file_name
), counts AS (
    SELECT file_name, count(*) AS lines_checked, count(*) FILTER (WHERE NOT is_object) AS invalid_json_lines,
           count(*) FILTER (WHERE is_object AND len(missing) > 0) AS missing_key_lines,
           count(*) FILTER (WHERE is_object AND len(missing) = 0) AS loaded_rows
    FROM classified GROUP BY file_name
)
SELECT c.file_name, lines_checked, invalid_json_lines, missing_key_lines, coalesce(e.extra_keys_observed, '') AS extra_keys_observed, loaded_rows,
       CASE WHEN invalid_json_lines > 0 OR missing_key_lines > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM counts c LEFT JOIN extras e USING (file_name)
"""

# Blank, invalid and incomplete delivery lines with their reason.
INGEST_QUARANTINE_SQL = "WITH " + INGEST_LINES_CTE + """
SELECT file_name, line_number, line, 'blank' AS reason FROM ingest_lines WHERE regexp_replace(line, '\\s', '', 'g') = ''
UNION ALL
SELECT file_name, line_number, line, CASE WHEN NOT is_object THEN 'invalid_json' ELSE 'missing_keys:' || array_to_string(missing, ',') END
FROM classified WHERE NOT is_object OR len(missing) > 0
"""
