"""Suggest which scraped keys are synonyms of a more frequent key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    format_string,
    greatest,
    lit,
    lower,
    map_keys,
    regexp_extract_all,
    sqrt,
    transform_values,
)

from tablewash.functions import cells
from tablewash.functions.patterns import replace_all, shape
from tablewash.operators.dedupe import dedupe_keep_last
from tablewash.operators.joins import join_null_safe, left_enrich
from tablewash.operators.records import RECORD, explode_records
from tablewash.operators.windows import top_per_group
from tablewash.plans import wiki
from tablewash.plans.fields import SYNONYMS
from tablewash.workspace import materialize, create_small_dataframe

# Two signals indicate a synonym: the key's name is close to the target's, or pages use it instead
# of the target for the same kind of content. Content similarity alone is not enough, since the
# same people act, write and direct. Among the many rare keys, some names partially match by
# chance, so rarer targets require higher name similarity.
_NAME_SCORE_SQL = "pow(name_similarity, greatest(3, 5 - 20 * target_rate)) * (1 + shape_similarity) / 2"
_USAGE_SCORE_SQL = "sqrt(avoidance) * shape_similarity * (1 - (1 - name_similarity) * (1 - value_overlap))"
SCORE_SQL = f"1 - (1 - {_NAME_SCORE_SQL}) * (1 - {_USAGE_SCORE_SQL})"

_FEATURE_KEYS = ("aspect", "trait")


def compare_keys(records: DataFrame, targets_per_feature: int = 8) -> DataFrame:
    """Compare every key (``field``), however rare, with similar but more frequent keys.

    Blocking uses two kinds of feature: a key's name trigrams and its string values. Each key is
    paired with the ``targets_per_feature`` most frequent keys (``target``) of each of its features,
    so rare spellings match on rare features and no block needs an all-pairs comparison. The
    metrics range from 0 to 1:

    - ``name_similarity``: trigram similarity of the two names;
    - ``value_overlap``: fraction of the key's values for which the target is one of the top keys;
    - ``shape_similarity``: similarity of their value formats;
    - ``avoidance``: how much rarer the target is in the key's records than overall, beyond chance;
    - ``target_rate``: fraction of all records that contain the target.
    """
    strings = transform_values(RECORD, lambda _, cell: cells.texts(cell))
    records = materialize(records.select(strings.alias(RECORD)))
    key_counts = materialize(
        explode_records(records).groupBy("field").agg(count("*").alias("n_records"))
    )
    features = materialize(
        join_null_safe(_compute_feature_shares(records), key_counts, ["field"])
    )
    target_features = features.selectExpr(
        "field AS target",
        "n_records AS n_target",
        "aspect",
        "trait",
        "share AS target_share",
    )

    def sum_for_aspect(aspect: str, expr: str) -> Column:
        return F.expr(f"least(coalesce(sum(if(aspect = '{aspect}', {expr}, 0)), 0), 1)")

    is_blocking = col("aspect") != "shape"
    by_frequency = [desc("n_target"), desc("target")]
    top_targets = top_per_group(
        target_features.filter(is_blocking),
        _FEATURE_KEYS,
        by_frequency,
        targets_per_feature,
    )
    pairs = materialize(
        join_null_safe(features.filter(is_blocking), top_targets, _FEATURE_KEYS)
        .filter("(n_records, field) < (n_target, target)")
        .groupBy("field", "target", "n_records", "n_target")
        .agg(sum_for_aspect("value", "share").alias("value_overlap"))
    )

    source_features = (
        features.filter("aspect <> 'value'").drop("n_records").join(pairs, "field")
    )
    similarity_sql = "sqrt(share * target_share)"
    compared = (
        source_features.join(
            target_features.filter("aspect <> 'value'").drop("n_target"),
            ["target", *_FEATURE_KEYS],
            "left",
        )
        .groupBy(*pairs.columns)
        .agg(
            *(
                sum_for_aspect(aspect, similarity_sql).alias(f"{aspect}_similarity")
                for aspect in ("name", "shape")
            )
        )
        .join(_count_co_occurrences(records, pairs), ["field", "target"], "left")
    )
    expected_rate = col("n_target") / records.count()
    error_margin = 3 * sqrt(expected_rate * (1 - expected_rate) / col("n_records"))
    observed_rate = F.expr("coalesce(n_together, 0) / n_records")
    avoidance = greatest(1 - (observed_rate + error_margin) / expected_rate, lit(0))
    metrics = {"avoidance": avoidance, "target_rate": expected_rate}
    return compared.withColumns(metrics).drop("n_target", "n_together")


def suggest_key_synonyms(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Return each key's most likely synonym among more frequent keys, with metrics and a score.

    ``in_rules`` flags pairs that the synonym rules already merge. The rest are suggestions for
    manual review.
    """
    scored = compare_keys(wiki.load_records(spark, data_dir)).withColumn(
        "score", F.expr(SCORE_SQL)
    )
    above_threshold = scored.filter(col("score") >= min_score)
    best_matches = dedupe_keep_last(above_threshold, ["field"], ["score", "target"])
    rule_rows = [
        (key, [name, *keys]) for name, keys in SYNONYMS.items() for key in (name, *keys)
    ]
    rules = create_small_dataframe(
        spark, rule_rows, "field string, merged_with array<string>"
    )
    return left_enrich(best_matches, rules, ["field"]).selectExpr(
        "field",
        "target",
        "n_records",
        "name_similarity",
        "value_overlap",
        "shape_similarity",
        "avoidance",
        "score",
        "coalesce(array_contains(merged_with, target), false) AS in_rules",
    )


def _compute_feature_shares(records: DataFrame) -> DataFrame:
    """Compute the relative frequency (``share``) of each feature (``trait``).

    Frequencies are normalized per key and ``aspect`` ('name', 'value' or 'shape').
    """
    text = col("text")
    texts = explode_records(records).select("field", explode("cell").alias("text"))
    texts = texts.groupBy("field", text).count()
    aspects = create_map(lit("value"), text, lit("shape"), shape(text))
    value_features = texts.select(
        "field", explode(aspects).alias("aspect", "trait"), "count"
    )

    normalized_name = format_string(
        " %s ", replace_all(lower("field"), r"[^\p{L}\d]+", "")
    )
    trigrams = regexp_extract_all(normalized_name, lit("(?=(...))"))
    name_features = (
        texts.select("field")
        .distinct()
        .withColumns(
            {"aspect": lit("name"), "trait": explode(trigrams), "count": lit(1)}
        )
    )

    counts = value_features.unionByName(name_features).groupBy(
        "field", "aspect", "trait"
    )
    counts = materialize(counts.agg(F.sum("count").alias("count")))
    totals = counts.groupBy("field", "aspect").agg(F.sum("count").alias("total"))
    with_totals = join_null_safe(counts, totals, ["field", "aspect"])
    return with_totals.selectExpr("field", "aspect", "trait", "count / total AS share")


def _count_co_occurrences(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count records with both ``field`` and ``target`` as ``n_together``, omitting zero counts."""
    targets = pairs.groupBy("field").agg(collect_list("target").alias("targets"))
    keys = records.select(map_keys(RECORD).alias("keys")).withColumn(
        "field", explode("keys")
    )
    target_col = explode(array_intersect("keys", "targets")).alias("target")
    matches = join_null_safe(keys, materialize(targets), ["field"]).select(
        "field", target_col
    )
    return matches.groupBy("field", "target").agg(count("*").alias("n_together"))


JOBS = (suggest_key_synonyms,)
