"""Window patterns that stay distributed when one group holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import col_or_name
from ratewise.session import cut_lineage


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    k: int | Column,
    rank_col: str | None = None,
) -> DataFrame:
    """Rows ranked 1..k inside each group by ``order_cols`` (ties must be broken by the order itself).

    A hot group never lands whole in one task. For a literal k up to Spark's window group limit threshold,
    the optimizer keeps each group's top k inside every map task before the shuffle (a partial
    WindowGroupLimit), so the plan is a single window. Larger limits, or a per-row limit given as a column,
    rank through one global range-partitioned sort (``rank_by_global_sort``), which spreads a dominant group
    over many tasks. ``rank_col`` names an output column with the rank.
    """
    orders = [col_or_name(c) for c in order_cols]
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if isinstance(k, int) and k <= threshold:
        w = Window.partitionBy(*group_cols).orderBy(*orders)
        out = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    else:
        limit = F.lit(k) if isinstance(k, int) else k
        out = rank_by_global_sort(df, group_cols, orders, "_rn").where(F.col("_rn") <= limit)
    if rank_col:
        return out.withColumnRenamed("_rn", rank_col)
    return out.drop("_rn")


def average_ranks(df: DataFrame, value_col: str, group_cols: list[str] | None = None, buckets: int = 1024) -> DataFrame:
    """Distinct values of ``value_col`` per group with their average rank (ties share the mean rank).

    Works on value counts, never on rows: rank = values below + (ties + 1) / 2. Without groups the
    distinct values are cut into equal-width buckets, whose offsets come from a window over at most
    ``buckets + 2`` rows, so no single task sorts all distinct values. Returns group columns,
    ``value_col``, ``_count`` and ``_avg_rank``.
    """
    groups = group_cols or []
    vc = df.where(F.col(value_col).isNotNull()).groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("_count"))
    if groups:
        w = Window.partitionBy(*groups).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
        below = F.coalesce(F.sum("_count").over(w), F.lit(0))
        return vc.withColumn("_avg_rank", below + (F.col("_count") + 1) / 2.0)
    v = F.col(value_col).cast("double")
    bounds = vc.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    vc = vc.crossJoin(F.broadcast(bounds)).withColumn(
        "_bucket",
        F.when(F.col("_hi") > F.col("_lo"), F.width_bucket(v, F.col("_lo"), F.col("_hi"), F.lit(buckets))).otherwise(F.lit(0)),
    ).drop("_lo", "_hi")
    per_bucket = vc.groupBy("_bucket").agg(F.sum("_count").alias("_bcount"))
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_bcount").over(wb), F.lit(0))).drop("_bcount")
    w = Window.partitionBy("_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = vc.join(F.broadcast(offsets), "_bucket").withColumn(
        "_avg_rank", F.col("_offset") + F.coalesce(F.sum("_count").over(w), F.lit(0)) + (F.col("_count") + 1) / 2.0
    )
    return ranked.drop("_bucket", "_offset")


def spearman(df: DataFrame, x: str, y: str, group_cols: list[str] | None = None) -> DataFrame:
    """Spearman correlation (Pearson of average ranks) of ``x`` and ``y`` over rows where both are present.

    Rows are first reduced to joint counts per distinct (x, y) pair, and ranks are joined to those pairs, not
    to rows: a value shared by a third of all rows is one weighted pair. Ranks are centred on their known
    mean (n + 1) / 2 before the weighted sums, which keeps the sums exact enough at any row count.
    Returns group columns, ``n`` and ``spearman_corr`` (NULL when a side is constant or n < 2).
    """
    groups = group_cols or []
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*groups, x, y)
    joint = pairs.groupBy(*groups, x, y).agg(F.count(F.lit(1)).alias("_w"))
    rx = average_ranks(pairs, x, groups).select(*groups, x, F.col("_avg_rank").alias("_rx"))
    ry = average_ranks(pairs, y, groups).select(*groups, y, F.col("_avg_rank").alias("_ry"))
    n = joint.groupBy(*groups).agg(F.sum("_w").alias("n")) if groups else joint.agg(F.sum("_w").alias("n"))
    ranked = joint.join(rx, [*groups, x]).join(ry, [*groups, y])
    ranked = ranked.join(n, groups) if groups else ranked.crossJoin(F.broadcast(n))
    mid = (F.col("n") + 1) / 2.0
    cx, cy, w = F.col("_rx") - mid, F.col("_ry") - mid, F.col("_w")
    agg = ranked.groupBy(*groups).agg(
        F.first("n").alias("n"), F.sum(w * cx * cy).alias("_sxy"), F.sum(w * cx * cx).alias("_sxx"), F.sum(w * cy * cy).alias("_syy"),
    )
    corr = F.when((F.col("n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    return agg.select(*groups, "n", corr.alias("spearman_corr"))


def hash_unit(seed: int, *cols: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) per row."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def smallest_n(df: DataFrame, n: int, key: str, tie: str, buckets: int = 1 << 20) -> DataFrame:
    """Exactly the min(n, rows) rows with the smallest ``key`` in [0, 1) (ties broken by ``tie``).

    No task ever holds n rows: ``key`` is cut into ``buckets`` equal ranges, counts per range (a small
    aggregate) locate the range where the running count reaches n, every row below it is kept, and only
    inside that one range are the missing rows chosen by a top-k. Two scalars reach the driver.
    """
    b = F.least(F.floor(F.col(key) * buckets), F.lit(buckets - 1)).cast("long")
    tagged = df.withColumn("_bucket", b)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    run = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    # The running count runs over at most ``buckets`` count rows.
    edge = counts.withColumn("_cum", F.sum("_c").over(run)).where(F.col("_cum") >= n).orderBy("_bucket").limit(1).collect()
    if not edge:
        return df
    boundary, below = edge[0]["_bucket"], edge[0]["_cum"] - edge[0]["_c"]
    inside = tagged.where(F.col("_bucket") < boundary)
    rest = tagged.where(F.col("_bucket") == boundary).orderBy(key, tie).limit(int(n - below))
    return inside.unionByName(rest).drop("_bucket")


def ecdf(df: DataFrame, value_col: str, by: list[str] | None = None) -> DataFrame:
    """Empirical distribution of ``value_col`` per group: each distinct value with its count and the share of
    the group's rows at or below it. Runs on value counts; the last value of each group has share 1."""
    by = by or []
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*by, value_col).agg(F.count(F.lit(1)).alias("count"))
    upto = Window.partitionBy(*by).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("ecdf", F.sum("count").over(upto) / F.sum("count").over(Window.partitionBy(*by)))


def metric_matrix(df: DataFrame, row: str, col: str, value: str, columns: list) -> DataFrame:
    """A wide matrix: one row per ``row`` value and one column per listed ``col`` value holding ``value``.

    The column values are given, so no extra job discovers them and the width is fixed by the caller.
    """
    return df.groupBy(row).pivot(col, columns).agg(F.first(value))


def rank_by_global_sort(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], rank_col: str = "rank") -> DataFrame:
    """Row numbers 1..n inside each group by ``order_cols`` (which must order rows uniquely), for groups of any size.

    A window would sort a whole group in one task. Here the rows are sorted globally by (group, order),
    which range partitioning spreads evenly even when one group holds a third of all rows; each row's
    position inside its partition comes from the partition-local part of ``monotonically_increasing_id``,
    and a small table of per-partition counts per group (at most partitions + groups rows) gives the offset
    of each partition's slice of a group. The positioned rows are materialised once, so both readers see the
    same partition ids and positions whatever a retried task or adaptive coalescing would do.
    """
    orders = [col_or_name(c) for c in order_cols]
    ordered = df.orderBy(*[F.col(c) for c in group_cols], *orders)
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    pos = cut_lineage(ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_local", local), needed=True)
    per = pos.groupBy("_pid", *group_cols).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keys = ["_pid", *group_cols]
    out = pos.alias("p").join(per.alias("q"), [F.col(f"p.{k}").eqNullSafe(F.col(f"q.{k}")) for k in keys])
    rank = (F.col("p._local") - F.col("q._first") + 1 + F.col("q._before")).cast("int")
    return out.select("p.*", rank.alias(rank_col)).drop("_pid", "_local")


def exact_percentile(df: DataFrame, group_cols: list[str], value_col: str, p: float, out_col: str,
                     buckets: int = 1 << 16) -> DataFrame:
    """The exact, linearly interpolated ``p`` percentile of ``value_col`` per group, without gathering a group.

    Values are reduced to counts per distinct value, then cut into ``buckets`` equal ranges per group. Running
    counts over the ranges (at most ``buckets`` rows per group) locate the two ranks the percentile needs, and
    only the distinct values inside those one or two ranges are ranked. NULL values are ignored; a group with
    no value is absent.
    """
    g = group_cols
    vc = df.where(F.col(value_col).isNotNull()).groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_c"))
    stats = vc.groupBy(*g).agg(F.sum("_c").alias("_n"), F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"))
    v, lo, hi = F.col(value_col).cast("double"), F.col("_lo").cast("double"), F.col("_hi").cast("double")
    bucket = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.floor((v - lo) / (hi - lo) * buckets), F.lit(buckets - 1))).cast("long")
    vcb = vc.join(stats, g) if g else vc.crossJoin(F.broadcast(stats))
    vcb = vcb.withColumn("_b", bucket)
    pos = (F.col("_n") - 1) * p
    per_b = vcb.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc"), F.first("_n").alias("_n"))
    run = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_b = per_b.withColumn("_before", F.coalesce(F.sum("_bc").over(run), F.lit(0)))
    k1, k2 = F.floor(pos), F.ceil(pos)
    def inside(k: Column) -> Column:
        return (F.col("_before") <= k) & (k < F.col("_before") + F.col("_bc"))

    need = per_b.where(inside(k1) | inside(k2)).select(*g, "_b", "_before")
    cand = vcb.join(need, [*g, "_b"])
    below = Window.partitionBy(*g, "_b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    cand = cand.withColumn("_start", F.col("_before") + F.coalesce(F.sum("_c").over(below), F.lit(0)))
    def holds(k: Column) -> Column:
        return (F.col("_start") <= k) & (k < F.col("_start") + F.col("_c"))

    picked = cand.groupBy(*g).agg(
        F.first("_n").alias("_n"),
        F.max(F.when(holds(k1), v)).alias("_v1"),
        F.max(F.when(holds(k2), v)).alias("_v2"),
    )
    frac = (F.col("_n") - 1) * p - F.floor((F.col("_n") - 1) * p)
    return picked.select(*g, (F.col("_v1") + frac * (F.col("_v2") - F.col("_v1"))).alias(out_col))
