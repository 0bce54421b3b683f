"""Test file readers against Python's csv and json modules. Malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random

import pytest
from pyspark.sql.functions import to_json

from tablewash.errors import MissingInputError, RejectedFileError
from tablewash.plans import deliveries, deliveries_sql
from tablewash.plans.fields import RATING_FILE_SCHEMA
from tablewash.sources import files as file_sources
from tablewash.sources.files import WHOLE_FILE_BYTES, files_in_folder, files_in_table
from tablewash.sources.json_files import scan_json_records
from tablewash.sources.numeric_csv import scan_csv_numeric
from tablewash.sources.quoted_csv import scan_csv_raw
from tests.odd_tables import RATING_HEADER
from tests.support import assert_same_rows, run_duckdb_query, values


@pytest.fixture(params=["folder", "table"])
def deliver(request, spark, configure, tmp_path):
    """Return a factory that builds input files, split into many small blocks, and their IDs."""

    def make_files(bodies: list[str], suffix: str):
        names = [f"{index:03d}{suffix}" for index in range(len(bodies))]
        if request.param == "table":
            rows = list(zip(names, names, bodies))
            files_df = spark.createDataFrame(rows, ["file_id", "file_name", "body"])
            return files_in_table(files_df, block_lines=3), names
        configure({"spark.sql.files.maxPartitionBytes": "97"})
        configure({"spark.sql.files.maxPartitionNum": "5"})
        for name, body in zip(names, bodies):
            (tmp_path / name).write_bytes(body.encode())
        return files_in_folder(spark, str(tmp_path)), [
            f"file:{tmp_path}/{name}" for name in names
        ]

    return make_files


parametrize_whole_file_limit = pytest.mark.parametrize(
    "limit", [WHOLE_FILE_BYTES, 40], ids=["whole", "split"]
)


def serialize_records(df):
    return df.withColumn("rec", to_json("rec"))


def csv_records(body: str) -> list[list] | None:
    """Parse the data rows, or return None if a row has too many fields or an unclosed quote."""
    *records, sentinel = filter(
        None, csv.reader(io.StringIO(f"{body}\nend", newline=""))
    )
    if sentinel != ["end"] or any(len(record) > 3 for record in records):
        return None
    padded = ([*record, "", ""][:3] for record in records[1:])
    return [
        [None if field in ("", "NA") else field for field in record]
        for record in padded
    ]


@parametrize_whole_file_limit
def test_quoted_csv_matches_python_csv_module(deliver, limit):
    rng = random.Random(3)
    tokens = ['"', '""', ",", "\n", "\n", "\r\n", "NA", "é", " ", "\\", "text"]

    def fuzz(max_tokens: int) -> str:
        return "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))

    buffer = io.StringIO()
    csv.writer(buffer).writerows([fuzz(9), fuzz(9), fuzz(60)] for _ in range(40))
    bodies = [
        f'a,"b",c\n{text}'
        for text in [buffer.getvalue(), *(fuzz(50) for _ in range(80))]
    ]
    files, ids = deliver(bodies, ".csv")
    expected = dict(zip(ids, map(csv_records, bodies)))
    rejected_ids = {file_id for file_id, records in expected.items() if records is None}
    assert 10 < len(rejected_ids) < 70

    delivery = scan_csv_raw(files, ["a", "b", "c"], whole_file_bytes=limit)
    assert set(values(delivery.rejected, "file_id")) == rejected_ids
    assert_same_rows(
        delivery.records(),
        [
            (i, pos, *row)
            for i, rows in expected.items()
            for pos, row in enumerate(rows or [])
        ],
    )


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a "b",\n' * 200_000
    body = 'a\n"' + text.replace('"', '""') + '"'
    files_df = spark.createDataFrame(
        [(0, "long.csv", body)], ["file_id", "file_name", "body"]
    )
    assert values(
        scan_csv_raw(files_in_table(files_df), ["a"]).records(strict=True), "a"
    ) == [text]


@parametrize_whole_file_limit
def test_json_lines_preserve_record_order(deliver, limit):
    lines = [json.dumps({"n": n, "pad": "x" * (n % 7) * 30}) for n in range(40)]
    body = "".join(
        line + ("\n", "\r\n", "\n \n\n")[n % 3] for n, line in enumerate(lines)
    )
    files, ids = deliver([body, "{}", body + "[]"], ".jsonl")
    records = serialize_records(
        scan_json_records(files, whole_file_bytes=limit).records()
    ).collect()
    assert_same_rows(
        [(file_id, pos, json.dumps(json.loads(rec))) for file_id, pos, rec in records],
        [(ids[1], 0, "{}"), *((ids[0], pos, line) for pos, line in enumerate(lines))],
    )


@parametrize_whole_file_limit
def test_json_arrays_preserve_values_and_types(deliver, limit):
    objects = [
        {"a": "1", "b": 1, "c": [1.5, None, {"d": True}], "é": None, "f": "[]"},
        {},
        {},
    ]
    files, _ = deliver([json.dumps(objects, indent=2)], ".json")
    df = (
        scan_json_records(files, whole_file_bytes=limit)
        .records(strict=True)
        .orderBy("pos")
    )
    assert [
        json.loads(text) for text in values(serialize_records(df), "rec")
    ] == objects


def test_numeric_csv_is_rejected_for_malformed_line_in_any_block(deliver):
    rows = [(n, 2**62 + n, n / 2, -n) for n in range(40)]
    lines = [",".join(map(str, row)) for row in rows]
    bodies = [
        ["", ""] * 60 + [RATING_HEADER, *lines],
        [RATING_HEADER, *lines, "1,2,three,4"],
        [*lines[:20], RATING_HEADER, *lines[20:]],
    ]
    files, ids = deliver(["\r\n".join(body) for body in bodies], ".csv")
    delivery = scan_csv_numeric(files, RATING_FILE_SCHEMA)
    assert_same_rows(delivery.records(), [(ids[0], *row) for row in rows])
    assert values(delivery.report.orderBy("file_id"), "status") == [
        "ok",
        "malformed",
        "bad_header",
    ]
    with pytest.raises(RejectedFileError, match="001.csv"):
        delivery.records(strict=True)


@parametrize_whole_file_limit
def test_csv_readers_handle_bom_and_line_endings_consistently(deliver, limit):
    bom = "\N{BYTE ORDER MARK}"
    header = RATING_FILE_SCHEMA.names
    bodies = [
        f"{bom}{RATING_HEADER}\n1,2,3.0,4",
        f"{RATING_HEADER}\n1,2,3.0,4\r",
        f"{bom}\r\n{RATING_HEADER}\r\n\n1,2,3.0,4\n\r",
        bom,
        f"{bom}{bom}{RATING_HEADER}\n1,2,3.0,4",
    ]
    files, ids = deliver(bodies, ".csv")
    scans_by_expected_row = {
        ("1", "2", "3.0", "4"): scan_csv_raw(files, header, whole_file_bytes=limit),
        (1, 2, 3.0, 4): scan_csv_numeric(files, RATING_FILE_SCHEMA),
    }
    statuses = ["ok", "ok", "ok", "bad_header", "bad_header"]
    for row, delivery in scans_by_expected_row.items():
        assert_same_rows(
            delivery.records().drop("pos"), [(file_id, *row) for file_id in ids[:3]]
        )
        assert_same_rows(
            delivery.report.select("file_id", "status", "n_bytes"),
            zip(ids, statuses, (len(body.encode()) for body in bodies)),
        )


@parametrize_whole_file_limit
@pytest.mark.parametrize(("suffix", "form"), [(".json", "[%s]"), (".jsonl", "%s\r")])
def test_json_with_bom_parses_overflowing_number_as_double(
    deliver, limit, suffix, form
):
    body = (
        "\N{BYTE ORDER MARK}"
        + form % '{"title": 1e999, "padding": "to split the file"}'
    )
    df = scan_json_records(deliver([body], suffix)[0], limit).records(strict=True)
    assert_same_rows(
        df.selectExpr("pos", "schema_of_variant(rec.title)"), [(0, "DOUBLE")]
    )


def test_recursive_scan_reads_or_reports_every_file(spark, tmp_path):
    root = tmp_path / "_delivery"
    names = [
        "a.json",
        "2020/05/b.json",
        "day=1/c.json",
        "_d.json",
        "2020/_old/e.json",
        ".f.json",
    ]
    for name in (*names, "_SUCCESS", "nothing/_SUCCESS"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("[{}]")
    (root / "bare").mkdir()
    delivery = deliveries.folder_delivery(spark, str(root), "wiki")
    assert delivery.records().count() == 3
    assert_same_rows(
        delivery.rejected.select("file_name", "status"),
        [(name, "hidden") for name in names[3:]],
    )
    with pytest.raises(RejectedFileError, match="_d.json"):
        deliveries.read_wiki_files(spark, f"{root}/[a_]*.json", strict=True)
    for subdir in ("bare", "nothing"):
        with pytest.raises(MissingInputError):
            deliveries.folder_delivery(spark, str(root / subdir), "wiki")


@pytest.mark.parametrize("source", deliveries.READERS)
def test_raw_files_are_scanned_once(spark, tmp_path, monkeypatch, capsys, source):
    (tmp_path / "file").write_text("[]")
    original_materialize = file_sources.materialize

    def explain_and_materialize(df):
        df.explain()
        return original_materialize(df)

    monkeypatch.setattr(file_sources, "materialize", explain_and_materialize)
    deliveries.folder_delivery(spark, str(tmp_path), source).records().explain()
    plans = capsys.readouterr().out
    assert plans.count("FileScan text") == 1 and "to_json" not in plans


def test_reports_empty_files_and_names_with_special_characters(spark, tmp_path, caplog):
    (tmp_path / "a b+%é[1].json").write_text("[{}]")
    (tmp_path / "no bytes.json").touch()
    delivery = deliveries.folder_delivery(spark, str(tmp_path), "wiki")
    assert_same_rows(
        delivery.report.select("file_name", "status", "n_records", "n_bytes"),
        [("a b+%é[1].json", "ok", 1, 4), ("no bytes.json", "empty", 0, 0)],
    )
    assert delivery.records().count() == 1
    assert "no bytes.json" in caplog.text


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    ("source", "sql"),
    [
        ("wiki", deliveries_sql.WIKI_FILE_RECORDS),
        ("metadata", deliveries_sql.METADATA_FILE_RECORDS),
        ("ratings", deliveries_sql.RATING_FILE_ROWS),
    ],
    ids=list(deliveries.READERS),
)
def test_archived_files_match_sql(spark, request, tables, source, sql):
    data_dir = request.getfixturevalue(tables)
    actual = deliveries.load_archived_delivery(spark, data_dir, source).records()
    _, expected = run_duckdb_query(sql, data_dir)
    if source == "wiki":
        actual, expected = (
            [(*key, json.dumps(json.loads(rec), sort_keys=True)) for *key, rec in rows]
            for rows in (serialize_records(actual).collect(), expected)
        )
    assert_same_rows(actual, expected)
