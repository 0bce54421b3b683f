"""Normalise the catalogue's list columns into bridge tables for relational joins and indexing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, struct, transform

from tablewash.functions import cells
from tablewash.functions.literals import parse_object_list
from tablewash.operators.columns import with_pushdown_barrier
from tablewash.operators.records import allow_duplicate_json_keys
from tablewash.operators.unions import labelled_union
from tablewash.plans import catalogue
from tablewash.session import run_concurrently
from tablewash.sinks.loading import write_replace_rows
from tablewash.sinks.targets import Target, open_table
from tablewash.workspace import materialize, release

LIST_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)


def parse_list_columns(films: DataFrame) -> DataFrame:
    """Parse each non-null list cell into a row with ``id``, ``field`` and ``entries``.

    If a cell is not a valid list of objects, ``entries`` is null and ``unreadable`` holds its text.
    """

    def to_entry_struct(record: Column) -> Column:
        string_fields = (
            cells.string(record[key]).alias(key) for key in ("code", "name")
        )
        return struct(cells.as_integer(record["id"]).alias("entry_id"), *string_fields)

    allow_duplicate_json_keys(films.sparkSession)
    unpivoted = films.unpivot("id", list(LIST_COLUMNS), "field", "text").dropna(
        subset="text"
    )
    entries = transform(parse_object_list(col("text")), to_entry_struct)
    return with_pushdown_barrier(unpivoted, "entries", entries).selectExpr(
        "id", "field", "entries", "if(entries IS NULL, text, NULL) AS unreadable"
    )


def catalogue_list_entries(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write each film's genres, companies, countries and languages to ``film_<field>`` tables.

    Uses the first valid row per catalogue ID. Each entry has a 1-based list position (``place``),
    an integer ``entry_id`` and string ``code`` and ``name``, each null if missing or mistyped.
    Unparseable cells produce no entries and are written to ``film_unreadable_lists``.
    """
    films = catalogue.deduplicate_by_id(catalogue.load_catalogue(spark, data_dir))
    parsed = materialize(parse_list_columns(films))
    entries = parsed.select("id", "field", posexplode("entries").alias("pos", "entry"))
    dfs = {
        name: entries.filter(col("field") == name).selectExpr(
            "id", "pos + 1 AS place", "entry.*"
        )
        for name in LIST_COLUMNS
    }
    dfs["unreadable_lists"] = parsed.selectExpr(
        "id", "field", "unreadable AS text"
    ).dropna()
    tables = {name: open_table(spark, target, f"film_{name}") for name in dfs}
    run_concurrently(
        spark, [partial(write_replace_rows, dfs[name], tables[name]) for name in dfs]
    )
    release(parsed)
    stored = labelled_union(
        {name: tables[name].read() for name in LIST_COLUMNS}, "field"
    )
    return stored.select("id", "field", "place", "entry_id", "code", "name")


JOBS = (catalogue_list_entries,)
