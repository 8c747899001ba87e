import gzip
import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from plumbline.sources import versioned
from plumbline.sources.csv_files import read_csv, write_csv
from plumbline.sources.deliveries import parse_lines, read_lines
from plumbline.sources.reports import ARCHIVE_DIR, Reports
from plumbline.sources.tables import LINE_SCHEMA
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.files import to_line_records


def totals(rows):
    return rows.groupBy("id").agg(F.sum("amount").alias("amount"))


@pytest.mark.parametrize(
    "name", ["Average Loss", "..", "../up", "_hidden", "a/b:c*[d]{e}", "São 100%"]
)
def test_report_name_maps_to_single_output_subdirectory(spark, tmp_path, name):
    report_df = Reports(spark, str(tmp_path / "out")).write(name, spark.range(3))
    assert report_df.count() == 3
    assert [child.name for child in tmp_path.iterdir()] == ["out"]
    assert [
        (child / "_SUCCESS").exists() for child in (tmp_path / "out").iterdir()
    ] == [True]


def test_overwritten_report_is_archived(spark, tmp_path):
    reports = Reports(spark, str(tmp_path))
    assert [reports.write("sizes", spark.range(size)).count() for size in (5, 2)] == [
        5,
        2,
    ]
    assert spark.read.parquet(f"{tmp_path}/sizes").count() == 2
    assert [
        spark.read.parquet(str(run_dir)).count()
        for run_dir in (tmp_path / ARCHIVE_DIR / "sizes").iterdir()
    ] == [5]


def test_failed_rerun_leaves_previous_report_readable(spark, tmp_path):
    reports = Reports(spark, str(tmp_path))
    reports.write("sizes", spark.range(5))
    with pytest.raises(SparkRuntimeException):
        reports.write(
            "sizes",
            spark.range(4).selectExpr("if(id < 3, id, raise_error('stopped')) AS id"),
        )
    assert reports.read("sizes").count() == 5


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = versioned.VersionedTable(spark, str(tmp_path), totals)
    table.commit(spark.range(4).selectExpr("id", "1L AS amount"))
    with pytest.raises(SparkRuntimeException):
        table.commit(
            spark.range(4).selectExpr(
                "id", "if(id < 3, 1L, raise_error('stopped')) AS amount"
            )
        )
    assert table.versions() == [0]
    assert dict(table.read().collect()) == dict.fromkeys(range(4), 1)


def test_changes_are_compacted_and_old_versions_stay_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_UNMERGED_CHANGES", 2)
    table = versioned.VersionedTable(spark, str(tmp_path), totals)
    for size in (1, 2, 3, 1):
        table.commit(spark.range(size).selectExpr("id", "1L AS amount"))
    reopened_table = versioned.VersionedTable(spark, str(tmp_path), totals)
    assert dict(reopened_table.read().collect()) == {0: 4, 1: 2, 2: 1}
    assert dict(reopened_table.read(1).collect()) == {0: 2, 1: 1}
    assert len(reopened_table.superseded()) == 3


def test_small_commits_do_not_rewrite_large_table(spark, tmp_path):
    table = versioned.VersionedTable(spark, str(tmp_path), totals)
    table.commit(spark.range(200_000).selectExpr("id", "1L AS amount"))
    for key in range(100):
        table.commit(
            spark.range(key, key + 1, numPartitions=1).selectExpr("id", "1L AS amount")
        )
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 201_000
    )
    assert (
        len({file.rpartition("/")[0] for file in table.read().inputFiles()})
        <= versioned.MAX_UNMERGED_CHANGES
    )
    assert dict(table.read().groupBy("amount").count().collect()) == {
        1: 199_900,
        2: 100,
    }


def test_update_reads_and_compacts_only_affected_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_UNMERGED_CHANGES", 2)
    table = versioned.VersionedTable(
        spark, str(tmp_path), totals, "id", lambda key: F.floor(F.col(key) / 10)
    )
    table.commit(spark.range(0, 40, numPartitions=1).selectExpr("id", "1L AS amount"))
    for version in (1, 2, 3):
        table.commit(spark.range(25, 26).selectExpr("id", "1L AS amount"))
        affected_df = table.read_touched(version)
        assert all(
            "partition=2" in file for file in affected_df.inputFiles()
        ) and "EqualTo(id,25)" in get_physical_plan(affected_df)
        assert dict(table.read().collect()) == dict.fromkeys(range(40), 1) | {
            25: version + 1
        }
    table.commit(table.read().limit(0))
    assert table.read_change(4).isEmpty() and table.read_touched(4).isEmpty()
    assert [folder.rpartition("/")[2] for folder in table.superseded()] == [
        "partition=2"
    ] * 3


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "300")
    files = [
        ["head", "", *(f"é,{i}" for i in range(400))],
        ["only"],
        ["zipped", "line"],
    ]
    (tmp_path / "a.csv").write_text("\n".join(files[0]), encoding="utf-8-sig")
    (tmp_path / "b.csv").write_bytes(b"only\r\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"zipped\nline\n"))
    assert_rows_equal(
        read_lines(spark, str(tmp_path)).drop("file_path"),
        to_line_records(files),
        "row_id",
    )


def test_numbers_parse_exactly_or_become_null(spark):
    cases = {
        "3.0": (3, 3.0),
        "-3e2": (-300, -300.0),
        "+.5E1": (5, 5.0),
        "1200e-2": (12, 12.0),
        "0e99": (0, 0.0),
        "3.5": (None, 3.5),
        "9007199254740993.0": (9007199254740993, 9007199254740992.0),
        "-9223372036854775808": (-(2**63), -(2.0**63)),
        "9223372036854775808": (None, 2.0**63),
        "0" * 60 + "7." + "0" * 60: (7, 7.0),
        "1." + "0" * 60 + "1": (None, 1.0),
        **dict.fromkeys(
            [
                "1e999",
                "1e99999999999",
                "inf",
                "NaN",
                " 3",
                "3f",
                "0x3",
                ".",
                "e3",
                "three",
            ],
            (None, None),
        ),
    }
    lines_df = spark.createDataFrame(
        to_line_records([["a,b", *(f"{text},{text}" for text in cases)]]), LINE_SCHEMA
    )
    parsed_df = (
        parse_lines(lines_df, "a bigint, b double").orderBy("row_id").select("a", "b")
    )
    assert dict(zip(cases, map(tuple, parsed_df.collect()))) == cases


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic data: every string of up to three characters that CSV parsers treat specially.
    special_chars = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\u2028",
        "\U0001f30d",
        "a",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, id int, last string")
    write_csv(df, f"{tmp_path}/csv")
    assert_rows_equal(read_csv(spark, f"{tmp_path}/csv", df.schema), df, "id")
