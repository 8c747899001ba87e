from collections import Counter
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException

from plumbline.sources.tables import READING_SCHEMA, SALE_SCHEMA
from plumbline.sources.versioned import VersionedTable
from plumbline.streaming.deliveries import ingest_raw_files
from tests.support import brute
from tests.support.compare import assert_rows_equal, to_records, collect_rows
from tests.support.files import to_line_records, load_table


def load_delivered_files(data_dir):
    """Return each file's lines, keyed by its path relative to the landing directory."""
    return {
        f"{table}/{file_id}.csv": [
            line["line_text"].replace("\r", "").replace("\n", "")
            for line in sorted_lines
        ]
        for table in ("house_csv", "temp_csv")
        for file_id, lines in brute.group_rows(
            load_table(data_dir, table), "file_id"
        ).items()
        for sorted_lines in [
            sorted(lines, key=lambda line: (line["line_no"], line["row_id"]))
        ]
    }


def write_landing_files(landing_dir, files):
    for relative_path, lines in files:
        (landing_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / relative_path).write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(landing_dir)


def expected_ledger_entry(file_path, lines):
    origin = Path(file_path).parent.name
    if origin == "house_csv":
        schema, labels = SALE_SCHEMA, [
            row["price"]
            for row in brute.parse_csv_rows(to_line_records([lines]), SALE_SCHEMA)
        ]
    else:
        parsed_rows = brute.parse_csv_rows(
            to_line_records([lines]), READING_SCHEMA, allow_gaps=False
        )
        schema, labels = READING_SCHEMA, [
            row["temp_c"] for row in brute.clean_readings(parsed_rows)
        ]
    has_valid_header = {field.split()[0] for field in schema.split(", ")} <= set(
        brute.parse_csv_line(lines[0]) or []
    )
    n_lines = sum(map(bool, lines[1:]))
    non_null_labels = [label for label in labels if label is not None]
    return (
        origin,
        file_path,
        has_valid_header,
        n_lines,
        len(labels),
        n_lines - len(labels),
        fmean(non_null_labels) if non_null_labels else None,
    )


def with_short_paths(table):
    return [
        row | {"file_path": "/".join(row["file_path"].split("/")[-2:])}
        for row in collect_rows(table)
    ]


def test_each_line_is_loaded_or_quarantined_exactly_once_across_restarts(
    spark, data_dir, tmp_path, monkeypatch, settings
):
    settings("spark.sql.files.maxPartitionBytes", "20000")
    settings("spark.sql.files.openCostInBytes", "0")
    files = load_delivered_files(data_dir)
    out_dir = tmp_path / "out"
    ingest_raw_files(
        spark, write_landing_files(tmp_path / "in", list(files.items())[:3]), out_dir
    )
    landing_dir = write_landing_files(tmp_path / "in", list(files.items())[3:])
    original_commit = VersionedTable.commit

    def fail_on_ledger_commit(table, *args):
        if table.folder.endswith("ledger"):
            raise OSError("stopped")
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "commit", fail_on_ledger_commit)
        ingest_raw_files(spark, landing_dir, out_dir)
    ledger = with_short_paths(ingest_raw_files(spark, landing_dir, out_dir))
    columns = "origin file_path accepted n_lines n_loaded n_set_aside label_mean"
    assert_rows_equal(
        ledger,
        to_records(columns, [expected_ledger_entry(*file) for file in files.items()]),
        "file_path",
    )

    output_dfs = (
        VersionedTable(spark, f"{out_dir}/{name}").read()
        for name in ("sales", "readings", "quarantine")
    )
    sales, readings, quarantine = map(with_short_paths, output_dfs)
    source_lines = {
        (file_path, line_no): line
        for file_path, lines in files.items()
        for line_no, line in enumerate(lines[1:], 2)
        if line
    }
    assert Counter(
        (row["file_path"], row["line_no"]) for row in sales + readings + quarantine
    ) == Counter(list(source_lines))
    assert all(
        row["reason"]
        and row["line_text"] == source_lines[row["file_path"], row["line_no"]]
        for row in quarantine
    )


def test_ledger_is_empty_without_input_files(spark, tmp_path):
    assert ingest_raw_files(spark, str(tmp_path), tmp_path / "out").collect() == []
