"""Data profiling and parser coverage reports for the scraped records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_keys,
)

from tablewash.functions import cells
from tablewash.functions.free_text import (
    AMOUNT_IN_DIGITS_PATTERN,
    AMOUNT_IN_WORDS_PATTERN,
)
from tablewash.operators import filters, picking, profiling
from tablewash.operators.records import RECORD
from tablewash.operators.unions import labelled_union
from tablewash.plans import fields, wiki
from tablewash.plans.deliveries import load_archived_delivery
from tablewash.sources.tables import load_in_order
from tablewash.workspace import materialize

# Patterns used in the coverage report. Running time patterns are ordered from strict to loose;
# the loosest allows optional digits before an "m" anywhere, which simplifies to just "m".
MONEY_PATTERNS = {"words": AMOUNT_IN_WORDS_PATTERN, "digits": AMOUNT_IN_DIGITS_PATTERN}
MINUTE_PATTERNS = {
    "plain": r"^\d*+\s*+minutes\z",
    "starts": r"^\d*+\s*+m",
    "contains": "m",
}


def key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and first source position for each key and value type."""
    return profiling.schema_profile(wiki.load_records(spark, data_dir), order="src_pos")


def key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing the keys of newly delivered files and loaded records.

    An 'added' or 'gone' key often means that the site renamed a field and the synonym
    rules need another entry.
    """
    sides = {
        "old": wiki.load_records(spark, data_dir).select(RECORD),
        "new": load_archived_delivery(spark, data_dir, "wiki").records().select(RECORD),
    }
    # Append a null sentinel key to every record so the same aggregation yields record totals.
    keys = explode(array_append(map_keys(RECORD), lit(None).cast("string")))
    counts = materialize(
        labelled_union(sides, "side")
        .select("side", keys.alias("field"))
        .groupBy("field")
        .agg(*(count_if(col("side") == side).alias(f"n_{side}") for side in sides))
    )
    totals = counts.filter("field IS NULL")
    shares = {
        f"share_{side}": col(f"n_{side}")
        / totals.selectExpr(f"greatest(n_{side}, 1)").scalar()
        for side in sides
    }
    status = expr(
        "CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'gone' ELSE 'both' END"
    )
    return filters.filter_nulls(counts, "field").withColumns(
        {**shares, "status": status}
    )


def language_value_counts(
    spark: SparkSession, data_dir: str, key: str = "Language"
) -> DataFrame:
    """Return value counts for ``key`` (language by default), treating a list as one value."""
    return profiling.value_counts_mixed(
        wiki.load_records(spark, data_dir), wiki.cell(key)
    )


def wiki_value_counts(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return value counts for the film records' ``keys`` (all by default), most frequent first.

    Synonym keys are not merged and films are not deduplicated. A list or object is one value.
    """
    films = wiki.filter_film_records(wiki.load_records(spark, data_dir))
    return profiling.record_value_counts(films, "src_pos", keys)


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the amounts and running times matched by each pattern."""
    patterns = {
        "Box office": MONEY_PATTERNS,
        "Budget": MONEY_PATTERNS,
        "Running time": MINUTE_PATTERNS,
    }
    return profiling.pattern_coverage(_texts(spark, data_dir, patterns), patterns)


def unmatched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts that match no pattern and running times that do not start with minutes."""
    patterns = {
        "Box office": MONEY_PATTERNS.values(),
        "Budget": MONEY_PATTERNS.values(),
        "Running time": [MINUTE_PATTERNS["starts"]],
    }
    return profiling.unmatched_cells(
        _texts(spark, data_dir, patterns), patterns, keys=["src_pos"]
    )


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value formats of the free-text fields, with a count and example per format."""
    keys = list(fields.PARSED_FIELDS.values())
    return profiling.shape_counts(_texts(spark, data_dir, keys), keys, order="src_pos")


def non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return free-text field values that are lists, numbers, booleans or objects."""
    keys = list(fields.PARSED_FIELDS.values())
    cells_by_key = map_from_arrays(lit(keys), array(*map(wiki.cell, keys)))
    exploded = wiki.load_records(spark, data_dir).select(
        "src_pos", explode(cells_by_key).alias("field", "cell")
    )
    cell = col("cell")
    return filters.find_type_mismatches(exploded, "cell", expected="string").select(
        "src_pos",
        "field",
        cells.kind(cell).alias("kind"),
        array_size(cell.try_cast("array<variant>")).cast("bigint").alias("n_elements"),
        cells.texts(cell).alias("texts"),
    )


def records_with_field(
    spark: SparkSession, data_dir: str, key: str = "Arabic"
) -> DataFrame:
    """Return film records with a non-null ``key`` and their page URLs, to inspect rare keys."""
    films = wiki.filter_film_records(wiki.load_records(spark, data_dir)).withColumn(
        "cell", wiki.cell(key)
    )
    return filters.filter_nulls(films, "cell").select(
        "src_pos",
        cells.string(wiki.cell("url")).alias("url"),
        cells.texts(col("cell")).alias("texts"),
    )


def slice_records(
    spark: SparkSession, data_dir: str, length: int = 5, table: str = "wiki_records"
) -> DataFrame:
    """Return up to ``length`` consecutive raw records, starting at the midpoint of ``table``."""
    raw = load_in_order(spark, data_dir, table)
    midpoint = raw.count() // 2
    return picking.slice_rows(raw, midpoint, midpoint + length, order="src_pos")


def first_hyphenated_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first film box office value containing a hyphen, as an example of a range."""
    films = wiki.filter_film_records(wiki.load_records(spark, data_dir))
    amounts = films.select(
        "src_pos", "imdb_id", cells.text(wiki.cell("Box office")).alias("text")
    )
    return picking.first_match(
        wiki.deduplicate_films(amounts).drop("imdb_id"), "text", "-", "src_pos"
    )


def _texts(spark: SparkSession, data_dir: str, keys: Iterable[str]) -> DataFrame:
    text_cols = (cells.text(wiki.cell(key)).alias(key) for key in keys)
    return wiki.load_records(spark, data_dir).select("src_pos", *text_cols)


JOBS = (
    key_census,
    key_drift,
    language_value_counts,
    wiki_value_counts,
    pattern_coverage,
    unmatched_values,
    value_shapes,
    non_string_cells,
    records_with_field,
    slice_records,
    first_hyphenated_amount,
)
