"""Test aggregation with bounded task sizes against Spark's built-in aggregation."""

from __future__ import annotations

from tablewash.operators.spreading import (
    TASK_ROWS_SETTING,
    distinct_rows,
    summarise_by_key,
)
from tests.support import assert_same_rows


def test_task_size_is_bounded_with_high_cardinality_and_skew(
    spark, configure, shuffles_of
):
    configure({TASK_ROWS_SETTING: "2000"})
    df = spark.range(40_000).selectExpr("if(id % 2 = 0, NULL, id) AS key")
    rows, shuffle_metrics = shuffles_of(lambda: distinct_rows(df).collect())
    assert_same_rows(rows, df.distinct().collect())
    assert shuffle_metrics.largest_task < 3000


def test_equal_keys_with_different_bit_patterns_are_grouped_together(spark, configure):
    configure({TASK_ROWS_SETTING: "4"})
    numbers = [
        0.0,
        -0.0,
        float("nan"),
        -float("nan"),
        None,
        None,
        *map(float, range(1, 30)),
    ]
    df = spark.createDataFrame(
        [(x, {"a": 1}) for x in numbers], "x double, tags map<string, int>"
    )
    for keys, n_groups in ((["x", "tags"], 32), (["tags"], 1)):
        counts_df = summarise_by_key(
            df.select(keys), keys, lambda d: d.groupBy(d.columns).count()
        )
        assert counts_df.count() == n_groups
