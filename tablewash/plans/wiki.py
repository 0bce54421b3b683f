"""Transform scraped infobox records into one typed row per film.

``records`` always refers to parsed records with columns ``src_pos`` (source order) and ``rec``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    map_entries,
    parse_json,
    size,
    sort_array,
    struct,
    transform_values,
    when,
    zip_with,
)

from tablewash.functions import cells, free_text
from tablewash.functions.basics import column, quoted
from tablewash.operators import normalize, profiling
from tablewash.operators import records as shaping
from tablewash.operators.dedupe import dedupe_keep_first
from tablewash.operators.joins import join_null_safe
from tablewash.operators.records import RECORD
from tablewash.plans import fields
from tablewash.sinks.loading import write_replace_rows
from tablewash.sinks.targets import Target, open_table
from tablewash.sources.tables import load_for_parsing
from tablewash.workspace import materialize, create_small_dataframe


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse all scraped records."""
    return shaping.parse_records(
        load_for_parsing(spark, data_dir, "wiki_records", "src_pos")
    )


def cell(key: str) -> Column:
    """Return a record's value for an infobox key, checking its synonyms first in priority order."""
    return cells.first_present(column(RECORD), [*fields.SYNONYMS.get(key, ()), key])


def with_imdb_id(records: DataFrame) -> DataFrame:
    """Add ``imdb_id``, extracted from the IMDb link. Longer IDs are truncated to seven digits."""
    links = records.withColumn("imdb_id", cells.string(cell(fields.LINK_KEY)))
    return normalize.extract_key(links, "imdb_id", fields.IMDB_ID, out="imdb_id")


def rejection() -> Column:
    """Return the rejection reason ('no_director', 'no_link' or 'series'), or null for a film."""
    record = column(RECORD)
    return (
        when(shaping.has_keys(record, none_of=fields.DIRECTOR_KEYS), "no_director")
        .when(shaping.has_keys(record, none_of=[fields.LINK_KEY]), "no_link")
        .when(shaping.has_keys(record, all_of=[fields.SERIES_KEY]), "series")
    )


def filter_film_records(records: DataFrame) -> DataFrame:
    """Filter to film records and add ``imdb_id``. The result may contain duplicate films."""
    films = shaping.filter_by_keys(
        records,
        any_of=fields.DIRECTOR_KEYS,
        all_of=[fields.LINK_KEY],
        none_of=[fields.SERIES_KEY],
    )
    return with_imdb_id(films)


def deduplicate_films(films: DataFrame) -> DataFrame:
    """Keep the first record per ``imdb_id``. All records with a null ID count as one film."""
    return dedupe_keep_first(films, ["imdb_id"], ["src_pos"])


def with_typed_fields(
    records: DataFrame, columns: Collection[str], skip_citations: bool = False
) -> DataFrame:
    """Replace the record column with the requested typed columns from ``fields.WIKI_FIELDS``.

    ``skip_citations`` strips citation markers, as in ``$5[1] million``, before parsing the budget.
    """

    def select_fields(field_keys: Mapping[str, str]) -> dict[str, Column]:
        return {name: cell(key) for name, key in field_keys.items() if name in columns}

    strings = {
        name: cells.string(raw)
        for name, raw in select_fields(fields.STRING_FIELDS).items()
    }
    lists = {
        name: cells.texts(raw)
        for name, raw in select_fields(fields.LIST_FIELDS).items()
    }
    to_parse = select_fields(fields.PARSED_FIELDS)
    df = records.withColumns({**strings, **to_parse, **lists}).drop(RECORD)
    df = normalize.flatten_lists(df, list(to_parse))
    if "box_office" in to_parse:
        df = normalize.collapse_ranges(df, "box_office", free_text.HYPHEN)
        df = normalize.normalize_money(df, "box_office")
    if "budget" in to_parse:
        df = normalize.collapse_ranges(df, "budget", free_text.ANY_DASH)
        df = normalize.strip_citations(df, "budget") if skip_citations else df
        df = normalize.normalize_money(df, "budget")
    if "release_date" in to_parse:
        df = normalize.normalize_dates(df, "release_date")
    if "running_time" in to_parse:
        df = normalize.normalize_duration(df, "running_time")
    return df


def build_film_table(
    records: DataFrame,
    columns: Collection[str] = fields.WIKI_FIELDS,
    skip_citations: bool = False,
) -> DataFrame:
    """Build one row per film (``src_pos``, ``imdb_id``, typed ``columns``) in a single shuffle."""
    return deduplicate_films(
        with_typed_fields(filter_film_records(records), columns, skip_citations)
    )


def normalise_records(records: DataFrame) -> DataFrame:
    """Deduplicate films, merge synonym keys and nest alternative titles under ``alt_titles``."""
    merged = shaping.merge_synonym_keys(
        deduplicate_films(filter_film_records(records)), fields.SYNONYMS
    )
    with_alt_titles = shaping.move_keys_to_map(
        merged, fields.ALT_TITLE_KEYS, into="alt_titles"
    )
    return shaping.nest_column(with_alt_titles, "alt_titles")


def column_density(normalised: DataFrame) -> DataFrame:
    """Count nulls for each record key and ``imdb_id``, flagging dense fields as ``kept``."""
    key_profile = profiling.record_null_profile(normalised, normalised.count()).filter(
        col("field") != "imdb_id"
    )
    profile = key_profile.unionByName(
        profiling.null_profile(normalised.select("imdb_id"))
    )
    return profile.select(
        "field", "n_rows", "n_null", profiling.is_dense().alias("kept")
    )


def build_full_film_table(records: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Extend ``build_film_table`` with a JSON column per extra key populated in over 10% of films.

    Typed columns are kept regardless of sparsity because downstream steps depend on them. The raw
    release date is kept alongside its typed column, since it often lists several dates. Returns
    the DataFrame and a mapping from extra keys to column names, sorted by key.
    """
    normalised = materialize(normalise_records(records))
    excluded_keys = {"imdb_id", *fields.WIKI_FIELDS.values()} - {"Release date"}
    extra_keys = [
        key
        for key in _kept_keys(column_density(normalised))
        if key not in excluded_keys
    ]
    typed = with_typed_fields(
        normalised.withColumn("others", column(RECORD)), fields.WIKI_FIELDS
    )
    column_names = shaping.build_column_names(extra_keys, typed.columns)
    return shaping.records_to_columns(typed, column_names, "others"), column_names


def store_films(
    records: DataFrame, target: Target | None
) -> tuple[DataFrame, dict[str, str]]:
    """Write the output of ``build_full_film_table`` to ``wiki_films``.

    The key-to-column mapping is written to ``wiki_films_columns`` and returned with the table.
    """
    spark = records.sparkSession
    films, column_names = build_full_film_table(records)
    table = open_table(spark, target, "wiki_films")
    write_replace_rows(films, table)
    mapping = create_small_dataframe(
        spark, column_names.items(), "field string, column_name string"
    )
    write_replace_rows(mapping, open_table(spark, target, "wiki_films_columns"))
    return table.read(), column_names


def with_screening_verdicts(
    records: DataFrame, columns: Collection[str] = ()
) -> DataFrame:
    """Return every record with ``imdb_id``, typed ``columns``, ``verdict`` and ``kept_pos``.

    ``kept_pos`` is the source position of the film's record that deduplication retains.
    """
    screened = with_imdb_id(records).withColumn("verdict", rejection())
    screened = materialize(with_typed_fields(screened, columns))
    films = screened.filter("verdict IS NULL")
    first_positions = films.groupBy("imdb_id").agg(F.min("src_pos").alias("kept_pos"))
    verdict = expr("if(src_pos = kept_pos, 'kept', 'duplicate')")
    films = join_null_safe(films, first_positions, ["imdb_id"]).withColumn(
        "verdict", verdict
    )
    return films.unionByName(
        screened.filter("verdict IS NOT NULL"), allowMissingColumns=True
    )


def clean_wiki(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write one typed row per scraped film to ``wiki_films`` and return its fixed columns."""
    stored, _ = store_films(load_records(spark, data_dir), target)
    return stored.select("src_pos", "imdb_id", *fields.WIKI_FIELDS)


def store_full_wiki_table(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write ``wiki_films`` and read back each film's main columns and all extra fields.

    ``extras`` has one entry per extra column, sorted by original key, with the value's JSON
    ``kind``, ``texts`` and ``number``. Missing keys have the kind 'null'.
    """

    def build_entry(field: Column, value: Column) -> Column:
        getters = {"kind": cells.kind, "texts": cells.texts, "number": cells.number}
        return struct(
            field.alias("field"),
            *(fn(value).alias(name) for name, fn in getters.items()),
        )

    stored, column_names = store_films(load_records(spark, data_dir), target)
    keys = lit(list(column_names)).cast("array<string>")
    values = array(*(parse_json(column(name)) for name in column_names.values()))
    return stored.select(
        "src_pos",
        "imdb_id",
        "title",
        "box_office",
        "budget",
        "release_date",
        "running_time",
        "director",
        zip_with(keys, values.cast("array<variant>"), build_entry).alias("extras"),
    )


def screen_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record with 'kept', 'duplicate' or its rejection reason."""
    return with_screening_verdicts(load_records(spark, data_dir))


def merge_synonym_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge synonym keys and explode each record into one row per field."""
    merged = shaping.merge_synonym_keys(load_records(spark, data_dir), fields.SYNONYMS)
    value = column("cell")
    return shaping.explode_records(merged).select(
        "src_pos",
        "field",
        cells.kind(value).alias("kind"),
        cells.texts(value).alias("texts"),
    )


def fold_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's alternative titles, sorted by key, and its remaining key count."""
    records = shaping.move_keys_to_map(
        load_records(spark, data_dir), fields.ALT_TITLE_KEYS, "alt_titles"
    )
    entries = map_entries(
        transform_values("alt_titles", lambda _, title: cells.texts(title))
    )
    entries = entries.cast("array<struct<field:string,texts:array<string>>>")
    return records.select(
        "src_pos",
        sort_array(entries).alias("alt_titles"),
        size(RECORD).cast("bigint").alias("n_other_keys"),
    )


def records_to_columns(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write the records to ``wiki_wide`` with one column per key and return column statistics.

    The mapping from original keys to column names is written to ``wiki_wide_columns``.
    """
    records = load_records(spark, data_dir)
    column_names = shaping.build_column_names(
        shaping.discover_keys(records), taken=["src_pos"]
    )
    wide, mapping = (
        open_table(spark, target, name) for name in ("wiki_wide", "wiki_wide_columns")
    )
    write_replace_rows(shaping.records_to_columns(records, column_names), wide)
    mapping_rows = [(index, *entry) for index, entry in enumerate(column_names.items())]
    write_replace_rows(
        create_small_dataframe(
            spark, mapping_rows, "place int, field string, column_name string"
        ),
        mapping,
    )

    array_sql = (
        f"CAST(array({', '.join(map(quoted, column_names.values()))}) AS array<string>)"
    )
    stored_cells = wide.read().selectExpr(
        "src_pos", f"posexplode({array_sql}) AS (place, json)"
    )
    json = col("json")
    column_stats = stored_cells.groupBy("place").agg(
        count("*").alias("n_rows"),
        count(json).alias("n_filled"),
        count_if(json.startswith("[")).alias("n_lists"),
        F.min(when(json.isNotNull(), col("src_pos"))).alias("first_pos"),
    )
    return mapping.read().join(column_stats, "place").drop("place")


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write films to ``wiki_dense`` without sparse columns and return every column's null profile.

    Nulls are counted before records are expanded into columns, so sparse columns are never built.
    """
    normalised = materialize(normalise_records(load_records(spark, data_dir)))
    density = materialize(column_density(normalised))
    dense_keys = _kept_keys(density)
    column_names = shaping.build_column_names(
        [key for key in dense_keys if key != "imdb_id"], ["src_pos", "imdb_id"]
    )
    dense = shaping.records_to_columns(
        normalised if "imdb_id" in dense_keys else normalised.drop("imdb_id"),
        column_names,
    )
    write_replace_rows(dense, open_table(spark, target, "wiki_dense"))
    return density


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's box office and budget in dollars, using the upper bound of a range."""
    return with_typed_fields(load_records(spark, data_dir), ["box_office", "budget"])


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's first listed release date."""
    return with_typed_fields(load_records(spark, data_dir), ["release_date"])


def parse_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's running time in minutes: null if missing, 0 if unparseable."""
    return with_typed_fields(load_records(spark, data_dir), ["running_time"])


def strip_budget_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip citation markers from each budget and parse the amount before and after stripping."""
    budget = cells.text(cell("Budget"))
    budgets = (
        load_records(spark, data_dir)
        .select("src_pos", budget.alias("cleaned"))
        .dropna()
    )
    return (
        budgets.transform(normalize.collapse_ranges, "cleaned", free_text.ANY_DASH)
        .transform(normalize.normalize_money, "cleaned", "budget_before")
        .transform(normalize.strip_citations, "cleaned")
        .transform(normalize.normalize_money, "cleaned", "budget_after")
    )


def _kept_keys(density: DataFrame) -> list[str]:
    # Safe to collect: each key is populated in over 10% of records, so the result is smaller
    # than ten times the average number of keys per record.
    return sorted(row.field for row in density.filter("kept").collect())


JOBS = (
    clean_wiki,
    store_full_wiki_table,
    screen_film_records,
    merge_synonym_keys,
    fold_alt_titles,
    records_to_columns,
    drop_sparse_columns,
    parse_money,
    parse_release_dates,
    parse_running_times,
    strip_budget_citations,
)
