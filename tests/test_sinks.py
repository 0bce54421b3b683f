"""Tests for folder, Spark catalog and JDBC sinks. JDBC tests use embedded in-memory Derby."""

from __future__ import annotations

import json
import random
import uuid
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tablewash.errors import (
    LoadError,
    MissingInputError,
    RejectedFileError,
    SchemaMismatchError,
)
from tablewash.operators.dedupe import sum_by_key
from tablewash.sinks import loading
from tablewash.sinks.folder import Batch, FolderTable
from tablewash.sinks.merging import MergedTable
from tablewash.sinks.tallied import SummarisedTable
from tablewash.sinks.targets import Target, open_table
from tests.support import assert_same_rows

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


def derby() -> Target:
    return Target(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["folder", "plain", "catalog", "jdbc"])
def table(request, spark, tmp_path):
    targets = {
        "folder": Target(f"{tmp_path}/a [b]"),
        "plain": Target(f"parquet:{tmp_path}/a [b]"),
        "catalog": Target("catalog:default"),
    }
    return open_table(
        spark, targets.get(request.param) or derby(), f"t{uuid.uuid4().hex}"
    )


@pytest.fixture
def folder(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "table"))


@pytest.fixture
def load_csv(spark, tmp_path):
    """Return a function that bulk loads three two-row CSV files, one file per chunk."""
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for i in range(3):
        (csv_dir / f"[{i}].csv").write_text(f"k,x\n{i},0.5\n,\n")
    schema = StructType.fromDDL("k bigint, x double")
    return lambda table, **kwargs: loading.bulk_load(
        str(csv_dir), schema, table, chunk_bytes=1, **kwargs
    )


def stop(rows_done):
    if rows_done == 4:
        raise KeyboardInterrupt


def test_append_adds_rows_and_replace_overwrites_them(spark, table):
    rows = [(1, "é\n" * 20_000, 0.5, date(1925, 1, 1), True), (None,) * 5]
    df = spark.createDataFrame(
        rows, "k bigint, text string, x double, day date, flag boolean"
    )
    reordered_df = df.select(*reversed(df.columns))
    assert not table.exists()
    assert loading.write_append(df, table)[1:] == ("created", 2, 2)
    assert loading.write_append(reordered_df, table)[1:] == ("appended", 2, 4)
    assert loading.write_replace_rows(df.limit(0), table)[1:] == ("replaced", 0, 0)
    assert loading.write_replace_rows(reordered_df, table)[1:] == ("replaced", 2, 2)
    assert table.read().dtypes == df.dtypes
    assert_same_rows(table.read(), rows)


def test_write_rejects_schema_mismatch(spark, table):
    loading.write_append(spark.range(2), table)
    for columns in (["id", "1 AS more"], ["id AS other"], ["string(id) AS id"]):
        for write in (loading.write_append, loading.write_replace_rows):
            with pytest.raises(SchemaMismatchError):
                write(spark.range(5).selectExpr(*columns), table)
    assert loading.verify_load(table, 2) == 2
    with pytest.raises(LoadError, match="holds 2 rows instead of 3"):
        loading.verify_load(table, 3)


def test_write_upcasts_to_target_schema_but_rejects_narrowing(spark, table):
    wide_cols = [
        "id AS k",
        "timestamp'1999-01-01 12:00' AS day",
        "CAST(1 AS decimal(21, 2)) AS sum",
    ]
    table.replace(spark.range(1).selectExpr(*wide_cols))
    narrow_df = spark.range(3).selectExpr(
        "int(id DIV 2) AS k", "date'2000-05-17' AS day", "id AS sum"
    )
    assert loading.write_replace_rows(narrow_df, table).stored_rows == 3
    assert table.read().dtypes == spark.range(1).selectExpr(*wide_cols).dtypes
    assert table.read().selectExpr("string(day)").first()[0] == "2000-05-17 00:00:00"
    assert_same_rows(table.count_by("k"), [(0, 2), (1, 1)])
    assert table.count_distinct("k") == 2
    with pytest.raises(SchemaMismatchError):
        table.append(narrow_df.selectExpr("double(k) AS k", "day", "sum"))


def test_refresh_conforms_to_existing_schemas_or_writes_nothing(spark, table, folder):
    table.replace(spark.range(2).selectExpr("double(id) AS weight", "decimal(id) AS k"))
    folder.replace(spark.range(2).selectExpr("int(id) AS k"))
    for incompatible_col in ("int(id) AS other", "decimal(id) AS k"):
        with pytest.raises(SchemaMismatchError):
            loading.refresh_existing_tables(
                spark.range(5).selectExpr(incompatible_col), [table, folder]
            )
        assert (table.count(), folder.count()) == (2, 2)

    loading.refresh_existing_tables(
        spark.range(7, 8).selectExpr("int(id) AS k"), [table, folder]
    )
    assert table.read().dtypes == [("weight", "double"), ("k", "decimal(10,0)")]
    assert table.read().collect() == [(None, 7)]


def test_plain_parquet_folder_keeps_layout_and_archives_replaced_files(spark, tmp_path):
    path = tmp_path / "numbers"
    spark.range(90).write.parquet(str(path))
    table = open_table(spark, Target(str(tmp_path)), "numbers")
    assert loading.write_append(spark.range(3), table)[1:] == ("appended", 3, 93)
    with pytest.raises(SPARK_EXCEPTIONS):
        table.replace(spark.range(4).selectExpr("8 DIV (id - 2) AS id"))
    assert spark.read.parquet(str(path)).count() == 93

    loading.write_replace_rows(table.read().filter("id > 87"), table)
    assert_same_rows(
        spark.read.parquet(str(path), recursiveFileLookup=True), [(88,), (89,)]
    )
    replaced_files = path.glob("_replaced-*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in replaced_files) == 93


def test_write_rejects_partitioned_folder(spark, tmp_path):
    df = spark.range(4).selectExpr("id", "int(id % 2) AS half")
    df.write.parquet(str(tmp_path / "numbers"), partitionBy="half")
    for location in (str(tmp_path), f"parquet:{tmp_path}"):
        with pytest.raises(LoadError, match="catalog: target"):
            loading.write_replace_rows(
                df, open_table(spark, Target(location), "numbers")
            )


def test_plain_parquet_folder_rejects_versioned_writes_but_allows_catalog_writes(
    spark, folder
):
    spark.range(90).write.parquet(folder.path)
    files_before = sorted(Path(folder.path).iterdir())
    for write in (loading.write_append, loading.write_replace_rows):
        with pytest.raises(LoadError, match="other data"):
            write(spark.range(3), folder)
    assert sorted(Path(folder.path).iterdir()) == files_before

    spark.catalog.createTable("registered", folder.path)
    open_table(spark, Target("catalog:default"), "registered").replace(spark.range(3))
    assert spark.read.parquet(folder.path).count() == 3


def test_current_file_points_parquet_reader_to_latest_snapshot(spark, folder, load_csv):
    def read_current_snapshot():
        parts = spark.read.text(f"{folder.path}/CURRENT").first().value
        return spark.read.parquet(f"{folder.path}/{parts}")

    df = spark.range(2).selectExpr("id AS k", "0.5D AS x")
    for write in (
        folder.replace,
        folder.append,
        lambda _: load_csv(folder),
        folder.append,
    ):
        write(df)
        assert_same_rows(read_current_snapshot(), folder.read().collect())


def test_append_rejects_out_of_order_batch(spark, folder):
    batches = [Batch("a", 0), Batch("a", 2), Batch("a", 0), Batch("a", 2)]
    assert [folder.append(spark.range(1), batch) for batch in batches] == [1, 1, 0, 0]
    with pytest.raises(LoadError, match="batch 1 of a"):
        folder.append(spark.range(1), Batch("a", 1))


def test_small_merges_do_not_rewrite_large_table(spark, folder):
    merged_table = MergedTable(folder, ["id"], sum_by_key, max_pending=2)
    merged_table.load(spark.range(100).selectExpr("id", "1L AS n"))
    (base_part,) = folder.parts()
    for _ in range(3):
        merged_table.merge(spark.range(2).selectExpr("id", "1L AS n"))
    assert len(folder.parts()) == 2 and folder.parts()[0] == base_part
    assert_same_rows(merged_table.read().filter("n > 1"), [(0, 4), (1, 4)])


def test_jdbc_serializes_arrays_as_compact_json(spark):
    table = open_table(spark, derby(), "people")
    names = ['a "b" \\', "é\n🎬"]
    table.replace(
        spark.createDataFrame([(names,), ([],), (None,)], "names array<string>")
    )
    expected_json = json.dumps(names, ensure_ascii=False, separators=(",", ":"))
    assert_same_rows(table.read(), [(expected_json,), ("[]",), (None,)])


def test_jdbc_replace_preserves_varchar_length(spark):
    target = derby()
    df = spark.range(1).selectExpr("'x' AS name")
    df.write.option("createTableColumnTypes", "name VARCHAR(4)").jdbc(
        target.location, "people"
    )
    table = open_table(spark, target, "people")
    table.replace(df)
    with pytest.raises(SPARK_EXCEPTIONS, match="truncation"):
        table.append(df.selectExpr("repeat(name, 5) AS name"))


def test_catalog_replace_overwrites_all_partitions_and_rejects_dynamic_mode(
    spark, configure
):
    df = spark.range(4).selectExpr("id", "id AS part")
    df.write.partitionBy("part").saveAsTable("partitioned")
    table = open_table(spark, Target("catalog:default"), "partitioned")
    assert loading.write_replace_rows(df.limit(2), table).stored_rows == 2
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    with pytest.raises(LoadError, match="dynamic"):
        table.replace(df.limit(1))
    assert table.count() == 2


@pytest.mark.parametrize("location", ["jdbc:derby:memory:absent", "catalog:absent"])
def test_exists_raises_for_unreachable_target(spark, location):
    with pytest.raises((LoadError, Py4JJavaError)):
        open_table(spark, Target(location), "movies").exists()


def test_failed_write_leaves_folder_table_unchanged(spark, folder):
    folder.replace(spark.range(3))
    replaced_parts = folder.parts()
    folder.replace(spark.range(2))
    with pytest.raises(SPARK_EXCEPTIONS):
        folder.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert_same_rows(folder.read(), [(0,), (1,)])
    assert all(Path(part).exists() for part in replaced_parts)


def test_unused_paths_lists_obsolete_parts_and_versions(spark, folder):
    folder.replace(spark.range(3))
    (replaced_part,) = folder.parts()
    folder.replace(spark.range(2))
    Path(folder.path, "part-of-something-else").mkdir()
    assert folder.unused_paths() == [
        replaced_part,
        f"{folder.path}/_versions/000000000001.json",
    ]


def test_batch_append_is_idempotent(spark, folder):
    batches = [
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
    ]
    assert [folder.append(spark.range(2), batch) for batch in batches] == [
        2,
        2,
        0,
        2,
        0,
    ]
    assert folder.rows_written() == folder.count() == 6
    folder.compact()
    assert (len(folder.parts()), folder.count()) == (1, 6) and folder.holds(
        Batch("a", 0)
    )
    folder.replace(spark.range(1))
    assert not folder.holds(Batch("a", 0))


def test_bulk_load_resumes_after_interruption(spark, table, load_csv):
    table.replace(spark.createDataFrame([(9, 9.0)], "k bigint, x double"))
    with pytest.raises(KeyboardInterrupt):
        load_csv(table, on_progress=stop)
    assert_same_rows(table.read(), [(9, 9.0)])

    progress = []
    assert load_csv(table, on_progress=progress.append)[1:] == ("replaced", 6, 6)
    assert progress == [4, 4, 6]
    assert load_csv(table).stored_rows == 6
    assert_same_rows(table.read(), [(0, 0.5), (1, 0.5), (2, 0.5)] + [(None, None)] * 3)


def test_bulk_load_restarts_when_source_file_changes(folder, load_csv, tmp_path):
    with pytest.raises(KeyboardInterrupt):
        load_csv(folder, on_progress=stop)
    (tmp_path / "csv" / "[0].csv").write_text("k,x\n")
    assert load_csv(folder).stored_rows == 4


@pytest.mark.parametrize(
    "body",
    [
        "x,k\n1,1\n",
        "K,x\n1,1\n",
        "k,x\none,1\n",
        "k,x\n1,4d\n",
        "k,x\n1,1,1\n",
        "k,x\n1\n",
    ],
)
def test_bulk_load_commits_nothing_on_malformed_file(folder, load_csv, tmp_path, body):
    (tmp_path / "csv" / "[2].csv").write_text(body)
    with pytest.raises(SPARK_EXCEPTIONS):
        load_csv(folder)
    assert not folder.exists()


@pytest.mark.parametrize(
    ("name", "body"), [("no bytes.csv", ""), ("_late.csv", "k,x\n1,1\n")]
)
def test_bulk_load_rejects_files_spark_would_skip(
    folder, load_csv, tmp_path, name, body
):
    (tmp_path / "csv" / name).write_text(body)
    with pytest.raises(RejectedFileError, match=name):
        load_csv(folder)
    assert not folder.exists()


def test_bulk_load_accepts_subfolders_and_non_finite_values(folder, load_csv, tmp_path):
    (tmp_path / "csv" / "2020").mkdir()
    (tmp_path / "csv" / "2020" / "a.csv").write_text(
        "\N{BYTE ORDER MARK}k,x\n7,NaN\n7,-Infinity\n"
    )
    assert load_csv(folder).stored_rows == 8
    stored_df = folder.read().filter("k = 7").selectExpr("string(x)")
    assert_same_rows(stored_df, [("NaN",), ("-Infinity",)])


def test_bulk_load_accepts_non_canonical_number_formats(folder, load_csv, tmp_path):
    (tmp_path / "csv" / "a.csv").write_text("k,x\n007,4\n+7,.5\n 7 ,1e1\n")
    load_csv(folder)
    assert_same_rows(folder.read().filter("k = 7"), [(7, 4.0), (7, 0.5), (7, 10.0)])


def test_bulk_load_without_input_files_leaves_table_unchanged(
    folder, load_csv, tmp_path
):
    load_csv(folder)
    (tmp_path / "bare").mkdir()
    with pytest.raises(MissingInputError):
        loading.bulk_load(str(tmp_path / "bare"), folder.read().schema, folder)
    assert folder.count() == 6


def test_summarised_table_updates_counts_after_writes(spark, table):
    df = spark.createDataFrame([(1, 5), (1, 6), (None, 7)], "k bigint, x bigint")
    summarised = SummarisedTable(
        table, "k", lambda input_df: input_df.groupBy("k").count().toDF("k", "n_rows")
    )
    assert [loading.write_append(df, summarised).stored_rows for _ in range(2)] == [
        3,
        6,
    ]
    assert (summarised.count_distinct("k"), summarised.count_distinct("x")) == (1, 3)
    assert_same_rows(summarised.summary(), [(1,), (None,)])
    assert loading.write_replace_rows(df.limit(0), summarised).stored_rows == 0
    assert summarised.count_distinct("k") == 0


def test_compare_rows_accounts_for_duplicate_counts(spark):
    def create_df(*values):
        return spark.createDataFrame([(value,) for value in values], "x int")

    copies = {
        "same": create_df(None, 1, 1),
        "swapped": create_df(None, None, 1),
        "bare": create_df(),
    }
    assert_same_rows(
        loading.compare_rows(create_df(1, 1, None), copies),
        [
            ("same", 3, 3, 0, 0, True),
            ("swapped", 3, 3, 1, 1, False),
            ("bare", 3, 0, 3, 0, False),
        ],
    )


def test_merge_totals_stay_correct_across_compactions_and_replays(spark, folder):
    rng, expected = random.Random(4), Counter()
    merged_table = MergedTable(folder, ["k"], sum_by_key, max_pending=2)
    for day in range(5):
        keys = rng.choices([None, *range(9)], k=6)
        expected.update(keys)
        batch_df = spark.createDataFrame([(key, 1) for key in keys], "k int, n bigint")
        for batch in (Batch(f"day {day}"), Batch("day 0")):
            merged_table.merge(batch_df, batch)
        assert len(folder.parts()) <= 2
        assert_same_rows(merged_table.read(), expected.items())
    assert_same_rows(
        merged_table.lookup(batch_df), [(key, expected[key]) for key in set(keys)]
    )
