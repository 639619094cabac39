"""Tests for table I/O, ingestion of delivered files and the shared checkpoint directory."""

import csv
import io
import itertools
import math
from types import SimpleNamespace

import pytest

from lodgelens import schemas
from lodgelens.plans.merge import queries
from lodgelens.plans.merge.job import ingest_exports, merge_tables
from lodgelens.sources import deliveries, files, workspace
from lodgelens.sources.tables import read_table, table_path, write_table
from tests.support.frames import (
    assert_same_rows,
    override_size_limits,
    read_stored_rows,
    table,
)

# Synthetic strings that exercise CSV quoting, escaping and encoding edge cases.
CSV_EDGE_CASES = [
    "".join(chars) for chars in itertools.product('a ,"\\\r\n#', repeat=3)
]
CSV_EDGE_CASES += [
    "NULL",
    "N/A",
    '""',
    '"',
    " ",
    "\t",
    "\ufeffa",
    "é\u0301 🏠",
    "a\u2028b",
    "x" * 100_000,
]


def cast_value(text, dtype):
    try:
        value = {"string": str, "double": float, "bigint": int}[dtype](text)
    except ValueError:
        return None
    return None if value == "" or value != value else value


def test_csv_round_trip_preserves_values_and_writes_standard_csv(spark, tmp_path):
    rows = [(text, 2**63 - 1 - i, i / 7, text) for i, text in enumerate(CSV_EDGE_CASES)]
    schema = "first string, id bigint, x double, last string"
    path = tmp_path / "new" / "stage.csv"
    write_table(table(spark, schema, [("stale", 1, 1.0, "")]), path)
    actual = write_table(
        table(spark, schema, [*rows, ("", None, math.nan, None)]), path
    )

    expected = [*rows, (None, None, None, None)]
    assert_same_rows(actual, expected)
    assert_same_rows(read_table(spark, path, dict(actual.dtypes)), expected)
    csv_rows = [
        row
        for part in path.glob("*.csv")
        for row in csv.DictReader(part.open(newline="", encoding="utf-8"))
    ]
    assert sorted(row["last"] for row in csv_rows) == sorted([*CSV_EDGE_CASES, ""])


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="not replaced"):
            write_table(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_csv_is_read_by_column_name_with_any_line_ending(spark, tmp_path):
    path = tmp_path / "source.csv"
    path.write_bytes('\ufeffextra,price,id\r\nx,junk,1\r\n"y\nz",2.5,2\r\n'.encode())
    assert_same_rows(
        read_table(spark, path, {"id": "bigint", "price": "double"}),
        [(1, None), (2, 2.5)],
    )
    assert read_table(spark, path).dtypes == [
        ("extra", "string"),
        ("price", "string"),
        ("id", "int"),
    ]


def test_error_names_missing_tables_and_columns(spark, tiny_dir, tmp_path):
    bulk_path = table_path(tiny_dir, "bulk_listings")
    scraped_path = table_path(tiny_dir, "scraped_listings")
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        merge_tables(spark, bulk_path, tmp_path / "absent.csv", tmp_path / "merged")
    with pytest.raises(
        ValueError, match="scraped_listings.parquet lacks the column.* id, log_price"
    ):
        merge_tables(spark, scraped_path, scraped_path, tmp_path / "merged")


def test_merge_reports_row_counts_when_one_source_is_empty(spark, tiny_dir, tmp_path):
    write_table(
        read_table(spark, table_path(tiny_dir, "scraped_listings")).limit(0),
        tmp_path / "none.csv",
    )
    merged = merge_tables(
        spark,
        table_path(tiny_dir, "bulk_listings"),
        tmp_path / "none.csv",
        tmp_path / "merged",
        True,
    )
    row_count = len(read_stored_rows(tiny_dir, "bulk_listings"))
    assert sorted(row.row_id for row in merged.table.collect()) == list(
        range(1, row_count + 1)
    )
    report = files.read_json(spark, tmp_path / "merged" / "_report.json")
    assert report == {
        "bulk_rows": row_count,
        "scraped_rows": 0,
        "total_rows": row_count,
    }


def test_stored_bulk_export_round_trips_through_csv(spark, data_dir):
    rows = read_stored_rows(data_dir, "bulk_listings")
    expected = [
        [None if value == "" or value != value else value for value in row.values()]
        for row in rows
    ]
    assert_same_rows(queries.stage_csv_roundtrip(spark, data_dir), expected)


def test_parse_deliveries_handles_csv_edge_cases_and_malformed_records(spark):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("name", "id"), *((text, i) for i, text in enumerate(CSV_EDGE_CASES))]
    )
    malformed_csv = '\ufeff"id",name,price\n\n1,5" nail,x\n9223372036854775808,"",1e2\nshort\n1,2,3,4\n\r\n2.5, a ,'
    contents = [buffer.getvalue(), malformed_csv, None, "", "id,name"]
    deliveries_df = table(spark, "file_id bigint, content string", enumerate(contents))
    schema = {"id": "bigint", "name": "string", "price": "double"}
    records, malformed = deliveries.split_by_status(
        deliveries.parse_deliveries(deliveries_df, schema)
    )

    expected = [(0, i, text, None) for i, text in enumerate(CSV_EDGE_CASES)]
    expected += [
        (1, 1, '5" nail', None),
        (1, None, None, 100.0),
        (1, None, " a ", None),
    ]
    assert_same_rows(records, expected)
    assert_same_rows(malformed, [(1, 3, 3, 1, "short"), (1, 4, 3, 4, "1,2,3,4")])


def test_parsed_deliveries_match_python_csv_module(spark, data_dir):
    accepted, rejected = [], []
    for delivery in read_stored_rows(data_dir, "export_files"):
        content = io.StringIO(
            (delivery["content"] or "").removeprefix("\ufeff"), newline=""
        )
        header, *body = [record for record in csv.reader(content) if record] or [[]]
        for record_no, record in enumerate(body, start=1):
            fields = dict(zip(header, record))
            if len(record) == len(header):
                accepted.append(
                    [
                        delivery["file_id"],
                        *(
                            cast_value(fields.get(name, ""), dtype)
                            for name, dtype in schemas.BULK.items()
                        ),
                    ]
                )
            else:
                rejected.append(
                    (delivery["file_id"], record_no, len(header), len(record))
                )
    assert_same_rows(queries.export_csv_ingest(spark, data_dir), accepted)
    assert_same_rows(
        queries.export_csv_rejects(spark, data_dir).drop("record"), rejected
    )


def test_accepted_deliveries_can_be_merged_and_rerun_overwrites_them(
    spark, tiny_dir, tmp_path
):
    deliveries_path = table_path(tiny_dir, "export_files")
    accepted_path = tmp_path / "parsed" / "status=accepted"
    row_count = ingest_exports(spark, deliveries_path, tmp_path).records.count()
    merged = merge_tables(
        spark,
        accepted_path,
        table_path(tiny_dir, "scraped_listings"),
        tmp_path / "merged",
    )
    assert merged.bulk_rows == row_count > 0

    write_table(read_table(spark, deliveries_path).limit(0), tmp_path / "nothing")
    rerun = ingest_exports(spark, tmp_path / "nothing", tmp_path)
    assert (rerun.records.count(), rerun.quarantine.count()) == (0, 0)


def test_write_refuses_to_overwrite_partition_with_unrelated_files(spark, tmp_path):
    df = table(spark, "id bigint, side string", [(1, "left"), (2, "right")])
    assert_same_rows(write_table(df, tmp_path, partition_by="side"), df)
    (tmp_path / "side=left" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(df, tmp_path, partition_by="side")


def test_table_is_small_only_within_both_row_and_byte_limits(spark):
    def stage_table(row_count, length):
        return workspace.stage(
            spark.range(row_count).selectExpr(
                f"array(struct(repeat('x', {length} + int(id)))) AS text"
            )
        )

    with override_size_limits(spark, small_table_rows=4, rows_per_task=100):
        tables = [
            stage_table(0, 1),
            stage_table(4, 1),
            stage_table(5, 1),
            stage_table(4, workspace.SMALL_TABLE_BYTES // 4),
        ]
    assert [(staged.rows, staged.is_small) for staged in tables] == [
        (0, True),
        (4, True),
        (5, False),
        (4, False),
    ]


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.app_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
