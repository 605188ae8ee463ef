"""Boosted trees: the same splits as a plain search, missing values, and one pass over the rows per level of a tree."""

from __future__ import annotations

import gc

import numpy as np
import pytest

from ratewise.operators import boosting
from ratewise.operators import models as M

COLUMNS = "review_id string, a double, b double, c double, y double"


def made_up(spark, n: int = 3000):
    # Made-up rows: y follows a and whether b is missing; c is missing everywhere.
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 20, n).astype(float), rng.random(n)
    y = np.where(a > 12, 3.0, 1.0) + np.where(b < 0.2, 1.0, 0.0) + rng.normal(0, 0.1, n)
    return spark.createDataFrame([(f"r{k}", float(a[k]), None if b[k] < 0.2 else float(b[k]), None, float(y[k])) for k in range(n)], COLUMNS)


def test_each_further_tree_takes_one_pass_per_level(spark):
    df = made_up(spark).persist()
    tracker = spark.sparkContext.statusTracker()

    def jobs(most: int) -> int:
        spark.sparkContext.setJobGroup(f"trees-{most}", "")
        try:
            assert M.fit(df, ["a", "b", "c"], "y", 42, most) is not None
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(tracker.getJobIdsForGroup(f"trees-{most}"))

    # Six levels, and room for one more pass.
    assert jobs(12) - jobs(2) <= 10 * 7


def test_trees_find_values_and_gaps(spark):
    df = made_up(spark)
    found = M.score(M.fit(df, ["a", "b", "c"], "y", 42, 60), df, ["a", "b", "c"]).toPandas()
    assert np.abs(found["prediction"] - found["y"]).mean() < 0.2
    again = M.score(M.fit(df.repartition(7), ["a", "b", "c"], "y", 42, 60), df, ["a", "b", "c"]).toPandas()
    assert dict(zip(again["review_id"], again["prediction"])) == pytest.approx(dict(zip(found["review_id"], found["prediction"])), abs=1e-9)


def test_few_rows_grow_no_tree(spark):
    df = made_up(spark, 40)
    found = M.score(M.fit(df, ["a", "b", "c"], "y", 42, 60), df, ["a", "b", "c"]).toPandas()
    assert found["prediction"].to_numpy() == pytest.approx(np.full(40, found["y"].mean()), abs=0.2)
    assert M.score(M.fit(df.limit(0), ["a", "b", "c"], "y"), df, ["a", "b", "c"]).first()["prediction"] == 0


def test_workers_do_not_search_their_modules_for_garbage_after_each_pass(spark):
    # A made-up block of four rows with one feature.
    block = (np.zeros((1, 4), np.uint8), np.ones(4), 4)

    def kept(_) -> int:
        boosting._histogram(block, [], None, 2)
        return gc.get_freeze_count()

    assert spark.sparkContext.range(1, numSlices=1).map(kept).first() > 10_000
