"""Slowly changing dimension (SCD Type 2) history and as-of joins.

Both order their rows through ``windows``, so a key may have any number of snapshots or events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from tablewash.operators.joins import left_enrich
from tablewash.operators.windows import number_rows, running_total, with_lag


def version_history(
    snapshots: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, with a new version whenever a key's ``tracked_cols`` change.

    The comparison is null-safe. Each key must have at most one snapshot per ``time_col`` value,
    and a null time means an unbounded start. ``time_col`` becomes ``valid_from``, ``version``
    starts at 1, and ``valid_to`` is the start of the next version. The latest version has a null
    ``valid_to`` and is flagged ``is_current``.
    """
    packed = snapshots.withColumn("_state", struct(*tracked_cols)).drop(*tracked_cols)
    lagged = with_lag(packed, [key], [time_col], "_state", out="_before")
    changes = lagged.filter("NOT _state <=> _before").drop("_before")
    versions = number_rows(changes, [key], [time_col], "version")
    end_times = versions.select(
        key, expr("version - 1 AS version"), col(time_col).alias("valid_to")
    )
    return versions.join(end_times, [key, "version"], "left").select(
        key,
        col("version").cast("int"),
        col(time_col).alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *(
            name
            for name in snapshots.columns
            if name not in (key, time_col, *tracked_cols)
        ),
        "_state.*",
    )


def join_as_of(
    events: DataFrame, history: DataFrame, key: str, time_col: str, unique: str
) -> DataFrame:
    """Join each event to the ``version_history`` row that was valid at its ``time_col``.

    History columns are null if the event has a null time or precedes the first version.
    ``n_versions`` is the key's total version count. To avoid a range join, events and version
    starts are unioned into one timeline, where the running count of starts gives each event's
    version. ``unique`` is a column that uniquely identifies events, so that even those with the
    same key and timestamp can be distributed across tasks.
    """
    start_times = history.select(
        key, col("valid_from").alias(time_col), lit(1).alias("_opens")
    )
    timeline = events.withColumn("_opens", lit(0)).unionByName(
        start_times, allowMissingColumns=True
    )
    start_flag = col("_opens")
    running_counts = running_total(
        timeline,
        [key],
        [time_col, start_flag.desc(), unique],
        start_flag,
        "version",
        {"n_versions": start_flag},
    )
    version = when(
        col(time_col).isNotNull() & (col("version") > 0), col("version").cast("int")
    )
    versioned = (
        running_counts.filter(start_flag == 0)
        .drop("_opens")
        .withColumn("version", version)
    )
    return left_enrich(versioned, history, [key, "version"])
