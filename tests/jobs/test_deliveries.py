import re
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from plumbline.plans.deliveries import (
    DATE_COLUMNS,
    DATE_FORMATS,
    validate_raw_files,
    infer_raw_types,
    parse_raw_dates,
    scan_raw_files,
)
from plumbline.plans.houses.file_models import fit_models_per_file
from plumbline.plans.houses.sales import load_raw_sales
from plumbline.plans.temperatures.readings import load_raw_readings, load_readings
from plumbline.sources.deliveries import find_extra_numeric_columns
from plumbline.sources.reports import Reports
from plumbline.sources.tables import LINE_SCHEMA, READING_SCHEMA, SALE_SCHEMA
from tests.support import brute
from tests.support.compare import assert_rows_equal, to_records
from tests.support.files import to_line_records, load_table, save


def get_column_names(schema):
    return [column_def.split()[0] for column_def in schema.split(", ")]


def test_load_raw_sales_reports_rejected_files_and_quarantined_lines(
    spark, data_dir, tmp_path
):
    lines = load_table(data_dir, "house_csv")
    assert_rows_equal(
        load_raw_sales(spark, data_dir, tmp_path),
        brute.parse_csv_rows(lines, SALE_SCHEMA),
        "row_id",
        rel=0,
    )

    rejected, quarantined = [], []
    for file_id, header, data_lines in brute.parse_csv_files(lines):
        if missing := sorted(set(get_column_names(SALE_SCHEMA)) - set(header)):
            rejected.append(
                {
                    "file_id": file_id,
                    "n_lines": len(data_lines),
                    "missing_columns": ",".join(missing),
                }
            )
            continue
        for line in data_lines:
            fields = brute.parse_csv_line(line["line_text"])
            if fields is None or len(fields) > len(header):
                quarantined.append(
                    line | {"problem": "surplus_fields" if fields else "bad_quoting"}
                )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected_files"), rejected, "file_id"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantined_lines"), quarantined, "row_id"
    )


@pytest.mark.filterwarnings("ignore:Dropped")
def test_load_raw_readings_drops_invalid_and_incomplete_rows(spark, data_dir, tmp_path):
    expected = brute.clean_readings(
        brute.parse_csv_rows(
            load_table(data_dir, "temp_csv"), READING_SCHEMA, allow_gaps=False
        )
    )
    assert_rows_equal(
        load_raw_readings(spark, data_dir, tmp_path), expected, "row_id", rel=0
    )
    assert spark.read.parquet(f"{tmp_path}/rejected_files").count() >= 2


def test_validate_raw_files_reports_status_per_file(spark, data_dir):
    expected = []
    for table, required in (
        ("house_csv", get_column_names(SALE_SCHEMA)),
        ("temp_csv", get_column_names(READING_SCHEMA)),
    ):
        for file_id, header, data_lines in brute.parse_csv_files(
            load_table(data_dir, table)
        ):
            missing = sorted(set(required) - set(header))
            extra = sorted(set(header) - set(required))
            positions = [header.index(name) for name in required if name in header]
            status = (
                "missing_columns"
                if missing
                else "empty" if not data_lines else "extra_columns" if extra else "ok"
            )
            in_order = positions == sorted(positions)
            expected.append(
                (
                    table,
                    file_id,
                    len(data_lines),
                    ",".join(missing),
                    ",".join(extra),
                    in_order,
                    status,
                )
            )
    columns = "origin file_id n_lines missing_columns extra_columns in_order verdict"
    assert_rows_equal(
        validate_raw_files(spark, data_dir),
        to_records(columns, expected),
        "origin file_id",
    )


def infer_expected_type(values):
    if values and all(
        re.fullmatch("[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63
        for value in values
    ):
        return "bigint"
    is_numeric = all(
        brute.DECIMAL_PATTERN.fullmatch(value) or value in ("inf", "-inf")
        for value in values
    )
    return "double" if is_numeric else "string"


def test_scan_preserves_values_with_inferred_types(spark, data_dir):
    raw_rows, column_values = {}, {}
    for _, header, data_lines in sorted(
        brute.parse_csv_files(load_table(data_dir, "house_csv"))
    ):
        column_values |= {name: [] for name in header if name not in column_values}
        for line in data_lines:
            if (fields := brute.parse_csv_line(line["line_text"])) and len(
                fields
            ) <= len(header):
                raw_rows[line["row_id"]] = dict(reversed(list(zip(header, fields))))
                for name, field in zip(header, fields):
                    column_values[name] += [] if field in brute.NULL_TOKENS else [field]
    parsers = {
        name: {"bigint": int, "double": float, "string": str}[
            infer_expected_type(values)
        ]
        for name, values in column_values.items()
    }
    expected = [
        (
            row_id,
            *(
                None if row.get(name, "") in brute.NULL_TOKENS else parse(row[name])
                for name, parse in parsers.items()
            ),
        )
        for row_id, row in raw_rows.items()
    ]
    scanned_df = scan_raw_files(spark, data_dir)
    assert [dtype for _, dtype in scanned_df.dtypes[1:]] == [
        infer_expected_type(values) for values in column_values.values()
    ]
    assert len({name.lower() for name in scanned_df.columns}) == len(scanned_df.columns)
    assert sorted(map(tuple, scanned_df.collect())) == sorted(expected)


def test_types_are_inferred_from_all_values(spark, data_dir):
    expected = []
    for file_id, header, data_lines in brute.parse_csv_files(
        load_table(data_dir, "house_csv")
    ):
        parsed_lines = [brute.parse_csv_line(line["line_text"]) for line in data_lines]
        parsed_lines = [
            fields for fields in parsed_lines if fields and len(fields) <= len(header)
        ]
        for i, name in enumerate(header):
            values = [
                fields[i]
                for fields in parsed_lines
                if i < len(fields) and fields[i] not in brute.NULL_TOKENS
            ]
            expected.append(
                (
                    file_id,
                    i + 1,
                    name,
                    infer_expected_type(values),
                    len(values),
                    len(parsed_lines) - len(values),
                )
            )
    columns = "file_id column_no column_name inferred_type n_values n_missing"
    assert_rows_equal(
        infer_raw_types(spark, data_dir),
        to_records(columns, expected),
        "file_id column_no",
    )


def test_scan_supports_wide_schemas(spark, tmp_path):
    lines = to_line_records(
        [[",".join(f"c{i}" for i in range(2001)), ",".join(map(str, range(2001)))]]
    )
    assert tuple(scan_raw_files(spark, save(tmp_path, "house_csv", lines)).first()) == (
        2,
        *range(2001),
    )


def test_scan_preserves_large_integer_precision(spark, tmp_path):
    large_id = 2**53 + 1
    lines = to_line_records(
        [
            ["id,code,small", f"{large_id},{large_id},7"],
            ["id,code,small", "3.0,3.5,3.0"],
        ]
    )
    scanned_df = scan_raw_files(spark, save(tmp_path, "house_csv", lines))
    assert [dtype for _, dtype in scanned_df.dtypes[1:]] == [
        "bigint",
        "string",
        "double",
    ]
    assert sorted(scanned_df.collect()) == [
        (2, large_id, str(large_id), 7.0),
        (4, 3, "3.5", 3.0),
    ]


def test_extra_numeric_columns_must_be_numeric_in_every_file(spark):
    files = [
        ["a,x,y,z,w", "1,2,3,4,NA"],
        ["w,y,x,a", "NA,three,2.5,1"],
        ["a"],
        ["q,x", "1,two"],
    ]
    assert find_extra_numeric_columns(
        spark.createDataFrame(to_line_records(files), LINE_SCHEMA), "a bigint"
    ) == ["x"]


def test_load_readings_supports_custom_date_formats(spark, tmp_path):
    date_strings = ["14/03/2021", "2021-03-15", "2021.03.16"]
    csv_lines = [
        ",".join(get_column_names(READING_SCHEMA)),
        *(f"A,B,{date_str},2021,3,14,20" for date_str in date_strings),
    ]
    lines_df = spark.createDataFrame(to_line_records([csv_lines]), LINE_SCHEMA)
    with pytest.warns(UserWarning, match="Dropped 1 lines"):
        readings_df = load_readings(
            lines_df,
            Reports(spark, str(tmp_path)),
            date_forms=["dd/MM/yyyy", "yyyy-MM-dd"],
        )
    assert sorted(row.obs_date for row in readings_df.collect()) == [
        date(2021, 3, 14),
        date(2021, 3, 15),
    ]
    with pytest.raises(ValueError, match="date form"):
        load_readings(lines_df, Reports(spark, str(tmp_path)), date_forms=["dd/MM/yy"])


def expected_date_result(header, line, column):
    fields = brute.parse_csv_line(line)
    if column not in header:
        return "no_column", None, None, None
    if fields is None or len(fields) > len(header):
        return "unreadable", None, None, None
    date_str = (fields + [""] * len(header))[header.index(column)]
    for date_format in DATE_FORMATS:
        if re.fullmatch(re.sub("[yMd]", "[0-9]", date_format), date_str):
            try:
                parsed = datetime.strptime(
                    date_str,
                    date_format.replace("yyyy", "%Y")
                    .replace("MM", "%m")
                    .replace("dd", "%d"),
                )
            except ValueError:
                continue
            return "ok", date_format, parsed.date(), parsed.timetuple().tm_yday
    return "missing" if date_str in brute.NULL_TOKENS else "bad_date", None, None, None


def test_parse_raw_dates_returns_date_or_failure_reason_per_line(
    spark, data_dir, tmp_path
):
    expected = [
        (
            table,
            line["row_id"],
            file_id,
            *expected_date_result(header, line["line_text"], column),
        )
        for table, column in DATE_COLUMNS.items()
        for file_id, header, data_lines in brute.parse_csv_files(
            load_table(data_dir, table)
        )
        for line in data_lines
    ]
    columns = "origin row_id file_id verdict date_form parsed_date day_of_year"
    assert_rows_equal(
        parse_raw_dates(spark, data_dir, tmp_path),
        to_records(columns, expected),
        "origin row_id",
    )
    counts = {
        row[:3]: row.n_lines
        for row in spark.read.parquet(f"{tmp_path}/date_verdicts").collect()
    }
    assert counts == Counter(
        (table, file_id, status) for table, _, file_id, status, *_ in expected
    )


def test_parse_raw_dates_uses_first_matching_format(spark, tmp_path):
    cases = {
        "03/04/2021": date(2021, 3, 4),
        "14/03/2021": date(2021, 3, 14),
        "20240229": date(2024, 2, 29),
    }
    cases |= {"1582/10/10": date(1582, 10, 10), "0001-01-01": date(1, 1, 1)}
    cases |= dict.fromkeys(
        [
            "2023-02-31",
            "0000-01-01",
            "2021-3-4",
            " 20240229",
            "2021-03/04",
            "２０２４0229",
        ]
    )
    input_dir = save(tmp_path, "temp_csv", to_line_records([["day", *cases]]))
    dates_df = parse_raw_dates(spark, input_dir, columns={"temp_csv": "day"}).orderBy(
        "row_id"
    )
    assert dates_df.toArrow()["parsed_date"].to_pylist() == list(cases.values())


def test_per_file_models_use_each_files_numeric_columns(spark, data_dir, tmp_path):
    expected, skip_reasons = [], {}
    for file_id, header, data_lines in brute.parse_csv_files(
        load_table(data_dir, "house_csv")
    ):
        parsed_lines = [brute.parse_csv_line(line["line_text"]) for line in data_lines]
        parsed_lines = [
            fields + [""] * len(header)
            for fields in parsed_lines
            if fields and len(fields) <= len(header)
        ]
        values = [
            [fields[i] for fields in parsed_lines if fields[i] not in brute.NULL_TOKENS]
            for i in range(len(header))
        ]
        candidate_indices = [
            i
            for i, name in enumerate(header)
            if name not in ("price", "house_id", "sale_date", "yr_renovated")
        ]
        feature_indices = [
            i
            for i in candidate_indices
            if values[i] and infer_expected_type(values[i]) != "string"
        ]
        if "price" not in header:
            skip_reasons[file_id] = "no_label" if header else "no_header"
            continue
        rows = (
            [
                1,
                *(
                    brute.parse_csv_value(fields[i], "double")
                    for i in [*feature_indices, header.index("price")]
                ),
            ]
            for fields in parsed_lines
        )
        samples = np.array([row for row in rows if None not in row])
        if not len(samples):
            skip_reasons[file_id] = "no_samples"
            continue
        coefs = brute.solve_least_squares(samples[:, :-1], samples[:, -1])
        mse = np.mean((samples @ [*coefs, -1]) ** 2)
        terms = [(0, "intercept"), *((i + 1, header[i]) for i in feature_indices)]
        expected += [
            (file_id, *term, coef, len(samples), mse)
            for term, coef in zip(terms, coefs)
        ]
    models_df = fit_models_per_file(spark, data_dir, tmp_path)
    key = "file_id column_no"
    assert_rows_equal(
        models_df,
        to_records(f"{key} term coef n mse", expected),
        key,
        rel=1e-6,
        absolute=1e-3,
    )
    assert (
        dict(spark.read.parquet(f"{tmp_path}/unfitted_files").collect()) == skip_reasons
    )


def test_per_file_models_match_hand_computed_example(spark, tmp_path):
    files = [
        [
            "note,rooms,price,empty,price",
            "a,1,5,NA,0",
            "b,2,7,,0",
            "c,3,9",
            "d,inf,1",
            "e,4,low",
        ],
        ["price", "4"],
    ]
    model_rows = sorted(
        fit_models_per_file(
            spark, save(tmp_path, "house_csv", to_line_records(files)), tmp_path
        ).collect()
    )
    assert [(*row[:3], round(row.coef, 9), row.n) for row in model_rows] == [
        (1, 0, "intercept", 3, 3),
        (1, 2, "rooms", 2, 3),
        (2, 0, "intercept", 4, 1),
    ]
    report_df = spark.read.parquet(f"{tmp_path}/left_out_columns").filter("file_id = 1")
    exclusion_reasons = {row.column_no: row.reason for row in report_df.collect()}
    assert exclusion_reasons == {
        1: "not_numeric",
        3: "not_a_feature",
        4: "no_values",
        5: "not_a_feature",
    }
