"""End-to-end ETL tests, from source files to target tables, via the library API and the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tablewash import cli
from tablewash.errors import (
    ConversionError,
    LoadError,
    MissingInputError,
    RejectedFileError,
)
from tablewash.plans import catalogue, movies_sql, refresh, refresh_sql, wiki
from tablewash.plans.fields import MOVIE_COLUMNS
from tablewash.sinks.folder import FolderTable
from tablewash.sinks.targets import Target, open_table
from tests import odd_tables
from tests.odd_tables import METADATA_HEADER, RATING_HEADER, page
from tests.support import assert_matches_sql, assert_same_rows, values, write_tables

# Synthetic input with a duplicate film, two malformed files and a row that fails type conversion.
SOURCE_FILES = {
    "wiki/1.jsonl": page(2) + "\n" + page(1, {"Budget": "$5 million", "Length": "1h"}),
    "wiki/2.json": f'[{page(1, {"Budget": "$9 million"})}]',
    "wiki/3.json": f"[{page(3)}",
    "metadata/1.csv": (
        f"{METADATA_HEADER}\nFalse,,0,,1,tt0000001\nFalse,,7,,2,tt0000002\nFalse,,7,,3,tt0000003"
    ),
    "metadata/2.csv": f"{METADATA_HEADER}\nFalse,,much,,4,tt0000001\nTrue,,junk,,5,tt0000001",
    "ratings/1.csv": f"{RATING_HEADER}\n1,1,4.0,5\n1,1,4.0,5\n,,,\n",
    "ratings/2.csv": f"{RATING_HEADER}\n1,2,4.0,5\n1,2,good,5\n",
}


@pytest.fixture
def paths(tmp_path):
    for name, body in SOURCE_FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body)
    return [str(tmp_path / source) for source in ("wiki", "metadata", "ratings")]


@pytest.fixture
def target(tmp_path):
    return Target(str(tmp_path / "target"))


@pytest.mark.parametrize("in_database", [False, True], ids=["folder", "jdbc"])
def test_etl_is_idempotent(spark, paths, target, in_database):
    if in_database:
        target = Target("jdbc:derby:memory:films;create=true")
    for outcome in ("created", "replaced"):
        result = refresh.run_etl(spark, *paths, target, with_rating_counts=True)
        assert [load[1:] for load in result.loads.values()] == [
            (outcome, n, n) for n in (2, 3, 2)
        ]

    movies_df, ratings_df, counts_df = (
        open_table(spark, target, name).read() for name in result.loads
    )
    director = '["Ann Alder"]' if in_database else ["Ann Alder"]
    assert tuple(movies_df.columns) == MOVIE_COLUMNS
    assert_same_rows(ratings_df, [(1, 1, 4.0, 5), (1, 1, 4.0, 5), (None,) * 4])
    assert_same_rows(
        counts_df.select("kaggle_id", "budget", "director", "rating_4_0"),
        [(1, 5e6, director, 2), (2, 7.0, director, 0)],
    )
    stored_df = refresh.stored_movies(spark, target).select(
        "kaggle_id", "stored_ratings"
    )
    assert_same_rows(stored_df, [(1, 2), (2, 0)])
    rejected_df = result.rejected_files.select("source", "file_name")
    assert_same_rows(rejected_df, [("wiki", "3.json"), ("ratings", "2.csv")])
    assert_same_rows(
        result.quarantined_rows.select("id", "failed_columns"), [("4", ["budget"])]
    )


def test_rerun_recovers_from_failure_between_table_writes(
    spark, odd, paths, target, monkeypatch
):
    refresh.refresh_database(spark, odd, target)
    original_write = refresh.write_replace_rows

    def fail_on_ratings(df, table):
        if table.name == "ratings":
            raise OSError("disk full")
        return original_write(df, table)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(refresh, "write_replace_rows", fail_on_ratings)
        refresh.run_etl(spark, *paths, target)
    refresh.run_etl(spark, *paths, target)
    stored_df = refresh.stored_movies(spark, target).select(
        "kaggle_id", "stored_ratings"
    )
    assert_same_rows(stored_df, [(1, 2), (2, 0)])


def test_refresh_scans_stored_ratings_once(spark, shuffles_of, target, tmp_path):
    ratings = [
        {"user_id": i, "movie_id": i % 9, "rating": i % 11 / 2} for i in range(20_000)
    ]
    data_dir = write_tables(tmp_path, **{**odd_tables.TABLES, "ratings": ratings})
    report, metrics = shuffles_of(
        lambda: refresh.refresh_database(spark, data_dir, target)
    )
    assert_matches_sql(report, refresh_sql.REFRESH_DATABASE, data_dir)
    assert metrics.rows_read < 2.1 * len(ratings)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_refresh_counts_ratings_with_missing_movie_or_value(
    spark, configure, target, tmp_path, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    rows = [
        (1, 1, 4.0),
        (1, 1, 4.0),
        (None, 1, 4.0),
        (1, None, 4.0),
        (None, None, None),
    ]
    rows += [(1, 2, None), (1, 3, float("nan")), (1, 4, 3.25), (None, 5, 5.0)]
    ratings = [
        dict(zip(("user_id", "movie_id", "rating"), row, strict=True)) for row in rows
    ]
    data_dir = write_tables(tmp_path, **{**odd_tables.TABLES, "ratings": ratings})
    assert ("ratings", 9, 9, 5) in refresh.refresh_database(
        spark, data_dir, target
    ).collect()
    stored_df = open_table(spark, target, "movies_with_ratings").read()
    assert_matches_sql(stored_df, movies_sql.MOVIES_WITH_RATINGS, data_dir)


def test_refresh_fails_on_ratings_row_count_mismatch(spark, odd, target, monkeypatch):
    original_replace = FolderTable.replace

    def replace_dropping_ratings(table, df):
        original_replace(table, df.limit(1) if table.name == "ratings" else df)
        return df.count()

    monkeypatch.setattr(FolderTable, "replace", replace_dropping_ratings)
    with pytest.raises(LoadError, match="ratings holds 1 rows"):
        refresh.refresh_database(spark, odd, target)
    assert not open_table(spark, target, "movies_with_ratings").exists()


def test_etl_writes_nothing_on_missing_input_or_strict_mode_failure(
    spark, paths, target
):
    wiki_dir, metadata_dir, ratings_dir = paths
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh.run_etl(spark, wiki_dir, metadata_dir, f"{ratings_dir}-absent", target)
    Path(f"{ratings_dir}-bare").mkdir()
    with pytest.raises(MissingInputError):
        refresh.run_etl(spark, wiki_dir, metadata_dir, f"{ratings_dir}-bare", target)
    with pytest.raises(RejectedFileError, match="3.json"):
        refresh.run_etl(spark, *paths, target, strict=True)
    with pytest.raises(ConversionError, match="budget: 'much'"):
        refresh.run_etl(
            spark,
            f"{wiki_dir}/1.*",
            metadata_dir,
            f"{ratings_dir}/1.csv",
            target,
            strict=True,
        )
    assert not Path(target.location).exists()


def test_refresh_fails_when_target_parent_is_a_file(spark, odd, paths):
    with pytest.raises(LoadError, match="lies below one"):
        refresh.refresh_database(spark, odd, Target(f"{paths[2]}/1.csv/target"))


def test_every_non_adult_row_is_either_cast_or_quarantined(spark, odd, target):
    valid_positions = values(catalogue.clean_metadata(spark, odd, target), "src_pos")
    quarantined_positions = values(
        open_table(spark, target, "catalogue_quarantine").read(), "src_pos"
    )
    input_positions = values(
        catalogue.filter_non_adult(catalogue.load_raw(spark, odd)), "src_pos"
    )
    assert quarantined_positions and sorted(
        valid_positions + quarantined_positions
    ) == sorted(input_positions)


def test_strict_mode_ignores_adult_rows(spark, odd):
    raw_df = catalogue.load_raw(spark, odd).filter("adult = 'True' OR id = '7'")
    assert values(catalogue.cast_catalogue(raw_df, strict=True), "id") == [7]


def test_command_line(spark, paths, target, odd, capsys):
    def run_cli(*args):
        status = cli.main(args, spark)
        return status, "".join(capsys.readouterr())

    source_args = ("--wiki", paths[0], "--metadata", paths[1], "--ratings", paths[2])
    target_args = ("--target", target.location)

    status, output = run_cli("validate", *source_args)
    assert status == 1 and "rejected files: 2" in output and "3.json" in output
    status, output = run_cli("refresh", *source_args, *target_args)
    assert status == 0 and "movies: created, 2 rows" in output
    status, output = run_cli("refresh", *source_args, *target_args, "--strict")
    assert status == 1 and "error: 3.json" in output
    status, output = run_cli("load-ratings", f"{paths[2]}/1.csv", *target_args)
    assert status == 0 and "ratings: replaced, 3 rows" in output
    status, output = run_cli("load-ratings", paths[2], *target_args)
    assert status == 1 and "2.csv" in output.splitlines()[-1]
    status, output = run_cli("run", "rating_histogram", odd, *target_args)
    assert status == 0 and "rating_histogram: created, 10 rows" in output
    status, output = run_cli("run", "describe_ratings", odd)
    assert status == 0 and "median" in output
    status, output = run_cli(
        "run", "catalogue_head_tail", odd, "--set", "table", "ratings"
    )
    assert status == 0 and "rated_at" in output and output.count("tail") == 5
    status, output = run_cli(
        "run", "language_value_counts", odd, "--set", "key", "Directed by"
    )
    assert status == 0 and "Ann Alder" in output
    status, output = run_cli("run", "sample_ratings", odd, "--set", "n", "few")
    assert status == 1 and "n (int)" in output


def test_clean_wiki_writes_additional_dense_columns(spark, sample, target):
    result_df = wiki.clean_wiki(spark, sample, target)
    stored_df = open_table(spark, target, "wiki_films").read()
    assert set(stored_df.columns) > {*result_df.columns, "year"}
