"""Skew-tolerant equi-joins.

Adaptive query execution splits a skewed join partition across tasks, but only if both sides come
directly from a shuffle. A side that was just aggregated by the join key does not, which is the
usual case here. Null-safe equality hashes the key differently from an aggregation, so it forces a
separate shuffle of that side (the small one) and re-enables skew join optimization.

Broadcasts are never forced unconditionally: a side is broadcast only if measured to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tablewash.functions.basics import quoted
from tablewash.operators.columns import rename_columns
from tablewash.session import fits_broadcast


def as_lookup(lookup_df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized numeric table to avoid sorting the larger side."""
    if fits_broadcast(
        lookup_df.sparkSession, 8 * len(lookup_df.columns) * lookup_df.count()
    ):
        return broadcast(lookup_df)
    return lookup_df.hint("shuffle_hash")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"the left side must supply the key, which a {how} join does not ensure"
        )
    key_aliases = {key: f"_partner_{index}" for index, key in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = left.join(rename_columns(right, key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe join, adding suffixes to non-key columns present on both sides."""
    common_cols = [
        name for name in left.columns if name in right.columns and name not in on
    ]
    left, right = (
        rename_columns(side, {name: name + suffix for name in common_cols})
        for side, suffix in zip((left, right), suffixes, strict=True)
    )
    return join_null_safe(left, right, on, how)


def left_enrich(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str] | None = None,
) -> DataFrame:
    """Left join ``left`` to the lookup table ``right``, which must have one row per join key.

    Unmatched rows, including those with a null key, are kept with nulls in the added columns.
    """
    if right_on:
        right = rename_columns(right, dict(zip(right_on, left_on, strict=True)))
    lookup_df = right.filter(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in left_on)
    )
    return join_null_safe(left, lookup_df, left_on, "left")
