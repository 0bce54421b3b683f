"""Link scraped records to catalogue rows by content when the ID is missing or wrong.

A logistic regression, trained on records with a matching ID, scores each pair by which fields
agree and disagree. Its weights are non-negative, so an extra matching field never lowers the score.

This monotonicity allows blocking to replace pairwise comparison. For each agreement pattern,
catalogue rows with the same blocking key and the same set of non-null fields are reduced to one
representative. That row scores at least as high as any row that matches on only that pattern. The
search is therefore exact, and its cost does not depend on how many movies share a title or a date.
"""

from __future__ import annotations

from itertools import chain, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_or,
    col,
    count,
    exp,
    explode,
    lit,
    struct,
    year,
)

from tablewash.functions.titles import title_key
from tablewash.models.linear import linear_score
from tablewash.operators.dedupe import dedupe_keep_last
from tablewash.operators.joins import join_null_safe, left_enrich
from tablewash.plans import wiki
from tablewash.plans.catalogue import load_catalogue
from tablewash.plans.fields import PARSED_FIELDS
from tablewash.session import run_concurrently
from tablewash.workspace import materialize, create_small_dataframe

# Comparison fields. Within a tuple, a match on one field implies a match on the preceding ones.
MATCH_FIELD_LEVELS = (
    ("title",),
    ("year", "date"),
    ("runtime",),
    ("budget",),
    ("rough_revenue", "revenue"),
)
MATCH_FIELDS = tuple(chain(*MATCH_FIELD_LEVELS))

# Minimum number of matching fields required to link two rows with different titles.
MIN_AGREEMENTS = 3


def content(title_cols: list[str], runtime: str, revenue: str) -> Column:
    """Build a struct of normalized comparison fields, treating zero as null.

    The input must also have ``release_date`` and ``budget`` columns.
    """
    title_keys = array(*(title_key(col(name)) for name in title_cols))
    numeric_exprs = {
        "runtime": runtime,
        "budget": "round(budget, 0)",
        "rough_revenue": f"round({revenue}, -5)",
        "revenue": f"round({revenue}, 0)",
    }
    return struct(
        array_distinct(array_compact(title_keys)).alias("titles"),
        year("release_date").alias("year"),
        col("release_date").alias("date"),
        *(
            F.expr(f"nullif(double({expr}), 0) AS {name}")
            for name, expr in numeric_exprs.items()
        ),
    ).alias("content")


def find_candidate_links(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return candidate pairs: the record's ``src_pos``, the catalogue ``row`` and ``features``.

    Both inputs need ``src_pos`` and ``content``. Ties are broken by the highest ``vote_count``.
    Each field's feature is 1 for a match, -1 for a mismatch and 0 if either side is null. The last
    feature decreases with the number of catalogue rows that match on the same fields.
    """
    row_sql = "struct(vote_count, xxhash64(content) AS digest, src_pos AS metadata_pos)"
    blocks = (
        _build_blocking_keys(catalogue.withColumn("row", F.expr(row_sql)))
        .groupBy("match_key", "known")
        .agg(F.max("row").alias("row"), count("*").alias("n"))
        .groupBy("match_key")
        .agg(
            F.expr("collect_list(struct(row, known AS its_known)) AS rows"),
            F.expr("sum(n) AS n"),
        )
    )
    # Prevent a broadcast join: Spark's size estimate ignores that each row has dozens of keys.
    pairs = (
        join_null_safe(
            _build_blocking_keys(records), blocks.hint("merge"), ["match_key"]
        )
        .selectExpr("src_pos", "known", "pattern", "n", "inline(rows)")
        .groupBy("src_pos", "row", F.expr("known & its_known AS comparable"))
        .agg(bit_or("pattern").alias("agreeing"), F.min("n").alias("n"))
    )
    features = (
        f"2 * getbit(agreeing, {i}) - getbit(comparable, {i})"
        for i in range(len(MATCH_FIELDS))
    )
    return pairs.selectExpr(
        "src_pos", "row", f"array({', '.join(features)}, -ln(n)) AS features"
    )


def select_best_links(
    candidates: DataFrame, examples: DataFrame, min_confidence: float
) -> DataFrame:
    """Train on labelled ``examples`` and return each record's most likely candidate.

    ``examples`` needs ``features`` and ``label``. Candidates below ``min_confidence`` are dropped.
    """
    # Add an all-match positive and an all-mismatch negative so both classes are always present.
    prior_rows = [
        ([sign] * len(MATCH_FIELDS) + [0.0], float(sign > 0)) for sign in (1.0, -1.0)
    ]
    prior_df = create_small_dataframe(
        candidates.sparkSession, prior_rows, "features array<double>, label double"
    )
    train_df = examples.unionByName(prior_df).groupBy("features", "label").count()
    n_features = len(MATCH_FIELDS) + 1
    model = LogisticRegression(
        weightCol="count",
        regParam=0.0001,
        tol=0.0001,
        lowerBoundsOnCoefficients=Matrices.dense(1, n_features, [0.0] * n_features),
    ).fit(train_df.withColumn("features", array_to_vector("features")))

    scored = candidates.withColumn(
        "confidence", 1 / (1 + exp(-linear_score(model, "features")))
    )
    above_threshold = scored.filter(col("confidence") >= min_confidence)
    best_links = dedupe_keep_last(above_threshold, ["src_pos"], ["confidence", "row"])
    return best_links.select("src_pos", "row.metadata_pos", "confidence")


def learn_record_links(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.5
) -> DataFrame:
    """Link each scraped record to the catalogue row for the same movie, if there is one.

    Records that pass screening and whose ID is in the catalogue are labelled. Those at every fifth
    source position are held out as 'test' and the rest are 'train'. IDs are used only for labels,
    never as features.
    """
    content_col = content(["title", "original_title"], "runtime", "revenue")
    movies = load_catalogue(spark, data_dir).select(
        "src_pos", "imdb_id", "vote_count", content_col
    )
    scraped = wiki.load_records(spark, data_dir)
    columns = ["title", *PARSED_FIELDS]
    catalogue, screened = run_concurrently(
        spark,
        [
            lambda: materialize(movies),
            lambda: wiki.with_screening_verdicts(scraped, columns),
        ],
    )
    catalogue_ids = catalogue.selectExpr("imdb_id", "true AS is_listed").distinct()
    split_sql = "if(verdict = 'kept' AND is_listed, if(src_pos % 5 = 0, 'test', 'train'), 'unlabelled')"
    records = materialize(
        left_enrich(screened, catalogue_ids, ["imdb_id"]).select(
            "src_pos",
            "imdb_id",
            F.expr(split_sql).alias("split"),
            content(["title"], "running_time", "box_office"),
        )
    )

    candidates = materialize(find_candidate_links(records, catalogue))
    examples = (
        candidates.select("src_pos", "row.metadata_pos", "features")
        .join(records.filter("split = 'train'").select("src_pos", "imdb_id"), "src_pos")
        .join(
            catalogue.selectExpr("src_pos AS metadata_pos", "imdb_id AS its_id"),
            "metadata_pos",
        )
        .selectExpr("features", "double(imdb_id <=> its_id) AS label")
    )
    links = select_best_links(candidates, examples, min_confidence)
    return records.select("src_pos", "split").join(links, "src_pos", "left")


def _blocking_patterns() -> list[int]:
    """Return a bitmask for each combination of matching fields that can produce a link."""
    levels = (
        [fields[:depth] for depth in range(len(fields) + 1)]
        for fields in MATCH_FIELD_LEVELS
    )
    field_sets = (list(chain(*combination)) for combination in product(*levels))
    return [
        sum(1 << MATCH_FIELDS.index(field) for field in fields)
        for fields in field_sets
        if "title" in fields or len(fields) >= MIN_AGREEMENTS
    ]


def _build_blocking_keys(movies: DataFrame) -> DataFrame:
    """Explode each movie into a hashed ``match_key`` per ``pattern`` of its non-null fields."""
    non_null_mask = " + ".join(
        f"if({field} IS NULL, 0, {1 << bit})" for bit, field in enumerate(MATCH_FIELDS)
    )
    values = (
        f"if(getbit(pattern, {bit}) = 1, {field}, NULL)"
        for bit, field in enumerate(MATCH_FIELDS)
    )
    uses_title = f"getbit(pattern, {MATCH_FIELDS.index('title')}) = 1"
    return (
        movies.selectExpr(
            "*", "content.*", "posexplode_outer(content.titles) AS (nth, title)"
        )
        .withColumn("known", F.expr(non_null_mask))
        .withColumn("pattern", explode(lit(_blocking_patterns())))
        .filter(f"pattern & known = pattern AND ({uses_title} OR coalesce(nth, 0) = 0)")
        .withColumn("match_key", F.expr(f"xxhash64(pattern, {', '.join(values)})"))
    )


JOBS = (learn_record_links,)
