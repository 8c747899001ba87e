"""Parse and validate raw CSV deliveries, which may have inconsistent schemas and malformed lines.

The functions operate on a lines DataFrame: ``row_id``, ``file_id``, ``line_no`` (1 is the header) and ``line_text``.
Each line is joined to its file's header and parsed independently, so one huge file parallelizes as well as many
small ones. Multiline fields are not supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.functions import csv_fields
from plumbline.functions.conditions import quoted
from plumbline.functions.design import complex_literal
from plumbline.operators.joins import adaptive_join
from plumbline.runtime import materialize, ensure_min_partitions

# Maps source header names to target column names.
Renames = Mapping[str, str] | None
# Columns that `number_lines` requires from a text scan.
TEXT_COLUMNS = (
    "value AS line_text",
    "_metadata.file_path",
    "_metadata.file_block_start AS split",
)
# A double represents every integer up to this magnitude exactly.
MAX_EXACT_DOUBLE_INT = 1 << 53

# The generator blocks predicate pushdown, so downstream filters do not split the line a second time.
_FIELDS_EXPR = f"explode(array({csv_fields.split_fields('line_text')}))"
_PARSE_ERROR_EXPR = "CASE WHEN fields IS NULL THEN 'bad_quoting' WHEN size(fields) > n_names THEN 'surplus_fields' END"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a lines DataFrame, numbered in file path order."""
    return number_lines(spark.read.text(path).selectExpr(*TEXT_COLUMNS))


def number_lines(scan: DataFrame) -> DataFrame:
    """Build a lines DataFrame from the `TEXT_COLUMNS` of a text scan. The scan must not have been shuffled."""
    lines = materialize(scan.withColumn("place", F.monotonically_increasing_id()))
    # One row per input split, which is no more than Spark itself holds to plan the scan.
    splits = lines.groupBy("file_path", "split").agg(
        F.max("place").alias("last"), F.count("*").alias("size")
    )
    global_window = Window.orderBy("file_path", "split")
    file_window = Window.partitionBy("file_path").orderBy("split")
    offsets = splits.select(
        "file_path",
        "split",
        F.dense_rank()
        .over(Window.orderBy("file_path"))
        .cast("bigint")
        .alias("file_id"),
        (F.sum("size").over(global_window) - F.col("last")).alias("to_row_id"),
        (F.sum("size").over(file_window) - F.col("last")).alias("to_line_no"),
    )
    return adaptive_join(lines, offsets, ["file_path", "split"]).selectExpr(
        "place + to_row_id AS row_id",
        "file_id",
        "int(place + to_line_no) AS line_no",
        "line_text",
        "file_path",
    )


def parse_headers(lines: DataFrame, renames: Renames = None) -> DataFrame:
    """Return the column ``names`` of each file that has a parseable header."""
    first_lines = (
        lines.filter("line_no = 1")
        .groupBy("file_id")
        .agg(F.min_by("line_text", "row_id").alias("header"))
    )
    names = F.expr(csv_fields.split_fields("header"))
    if renames:
        rename_map = complex_literal(dict(renames), "map<string,string>")
        names = F.transform(
            names, lambda name: F.coalesce(F.try_element_at(rename_map, name), name)
        )
    return (
        first_lines.filter("header != ''")
        .select("file_id", names.alias("names"))
        .filter("names IS NOT NULL")
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and empty lines."""
    return lines.filter("line_no != 1 AND line_text != ''")


def split_lines(lines: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Join data lines to ``files`` and split them into ``fields``. A ``left`` join also keeps unmatched lines."""
    return adaptive_join(
        ensure_min_partitions(filter_data_lines(lines), "row_id"),
        files,
        ["file_id"],
        how,
    ).withColumn("fields", F.expr(_FIELDS_EXPR))


def validate_files(
    lines: DataFrame, expected_cols: Sequence[str], renames: Renames = None
) -> DataFrame:
    """Return each file's data line count, missing and extra columns, column order check and overall ``verdict``."""
    key_cols = [name for name in ("file_id", "file_path") if name in lines.columns]
    line_counts = lines.groupBy(*key_cols).agg(
        F.expr("count_if(line_no != 1 AND line_text != '') AS n_lines")
    )
    files = line_counts.join(
        parse_headers(lines, renames), "file_id", "left"
    ).withColumns(
        {
            "names": F.expr("coalesce(names, array())"),
            "expected": complex_literal(list(expected_cols), "array<string>"),
        }
    )
    schema_diff = files.withColumns(
        {
            "lacking": F.array_except("expected", "names"),
            "added": F.array_except("names", "expected"),
        }
    )
    return schema_diff.selectExpr(
        *key_cols,
        "n_lines",
        "array_join(sort_array(lacking), ',') AS missing_columns",
        "array_join(sort_array(added), ',') AS extra_columns",
        "array_except(names, added) = array_except(expected, lacking) AS in_order",
        """CASE WHEN size(lacking) > 0 THEN 'missing_columns' WHEN n_lines = 0 THEN 'empty'
                WHEN size(added) > 0 THEN 'extra_columns' ELSE 'ok' END AS verdict""",
    )


def find_rejected_files(
    lines: DataFrame, schema_ddl: str, renames: Renames = None
) -> DataFrame:
    """Return the files that `parse_lines` skips, along with their missing columns."""
    files = validate_files(lines, StructType.fromDDL(schema_ddl).names, renames)
    return files.filter("verdict = 'missing_columns'").drop(
        "extra_columns", "in_order", "verdict"
    )


def _extract_named_fields(
    lines: DataFrame, headers: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return the data lines with ``problem``, ``has_gaps`` and the raw text of each named field (null if absent)."""
    positions = F.transform(
        complex_literal(list(names), "array<string>"),
        lambda name: F.array_position("names", name) - 1,
    )
    layouts = headers.select(
        "file_id",
        F.size("names").alias("n_names"),
        positions.cast("array<int>").alias("positions"),
    )
    return split_lines(lines, layouts).selectExpr(
        *map(quoted, lines.columns),
        f"{_PARSE_ERROR_EXPR} AS problem",
        f"size(fields) < n_names OR arrays_overlap(fields, array({csv_fields.null_markers_sql()})) AS has_gaps",
        *(f"get(fields, positions[{i}]) AS field{i}" for i in range(len(names))),
    )


def find_malformed_lines(
    lines: DataFrame, schema_ddl: str, renames: Renames = None
) -> DataFrame:
    """Return the lines `parse_lines` flags with a ``problem``. Only lines with a quote or too many commas are split."""
    headers = materialize(
        _get_valid_headers(lines, StructType.fromDDL(schema_ddl).names, renames)
    )
    comma_count = "octet_length(line_text) - octet_length(replace(line_text, ','))"
    joined = adaptive_join(
        filter_data_lines(lines),
        headers.selectExpr("file_id", "size(names) AS n_names"),
        ["file_id"],
    )
    candidates = joined.filter(f"contains(line_text, '\"') OR {comma_count} >= n_names")
    parsed = candidates.withColumn("fields", F.expr(_FIELDS_EXPR)).withColumn(
        "problem", F.expr(_PARSE_ERROR_EXPR)
    )
    return parsed.filter("problem IS NOT NULL").drop("n_names", "fields")


def _get_valid_headers(
    lines: DataFrame, required_cols: Sequence[str], renames: Renames
) -> DataFrame:
    return parse_headers(lines, renames).filter(
        F.size(
            F.array_except(
                complex_literal(list(required_cols), "array<string>"), "names"
            )
        )
        == 0
    )


def parse_lines(
    lines: DataFrame,
    schema_ddl: str,
    renames: Renames = None,
    date_formats: Sequence[str] = csv_fields.ISO_DATES,
) -> DataFrame:
    """Parse data lines into the typed columns in ``schema_ddl``, skipping files that are missing any of them.

    Fields are matched by header name. Absent fields, null markers and uncastable values become null. The result keeps
    the input columns and adds two more: ``problem`` holds the parse error, if any, and ``has_gaps`` flags lines with
    too few fields or a null marker, even in an undeclared column.
    """
    schema = StructType.fromDDL(schema_ddl)
    raw_fields = _extract_named_fields(
        lines, _get_valid_headers(lines, schema.names, renames), schema.names
    )
    cast_exprs = ", ".join(
        f"{csv_fields.as_type(f'field{i}', field.dataType, date_formats)} AS {quoted(field.name)}"
        for i, field in enumerate(schema)
    )
    # As in `_FIELDS_EXPR`, the generator blocks predicate pushdown, so downstream filters do not repeat the casts.
    return raw_fields.selectExpr(
        *map(quoted, lines.columns),
        "problem",
        "has_gaps",
        f"inline(array(struct({cast_exprs})))",
    )


def infer_types(lines: DataFrame, renames: Renames = None) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) per file and column, with non-null and null counts."""
    return _profile_columns(lines, renames).drop("too_long", "all_whole")


def find_extra_numeric_columns(
    lines: DataFrame, schema_ddl: str, renames: Renames = None
) -> list[str]:
    """Return the undeclared columns that are numeric and not all null in every file `parse_lines` reads data from."""
    declared_cols = StructType.fromDDL(schema_ddl).names
    valid_files = _get_valid_headers(lines, declared_cols, renames).select("file_id")
    types = materialize(
        infer_types(lines, renames)
        .filter("n_values + n_missing > 0")
        .join(valid_files, "file_id")
    )
    numeric = types.filter("inferred_type != 'string' AND n_values > 0").filter(
        ~F.col("column_name").isin("", *declared_cols)
    )
    file_counts = numeric.groupBy("column_name").agg(
        F.count_distinct("file_id").alias("n_files")
    )
    return sorted(
        name
        for name, _ in file_counts.filter(
            F.col("n_files") == types.filter("column_no = 1").count()
        ).collect()
    )


def parse_dates(
    lines: DataFrame, date_col: str, date_formats: Sequence[str]
) -> DataFrame:
    """Return each data line's ``verdict`` and, if ``ok``, the first matching ``date_form`` and the ``parsed_date``."""
    layouts = parse_headers(lines).select(
        "file_id", F.size("names"), F.array_position("names", date_col).cast("int")
    )
    tokenized = split_lines(
        lines,
        layouts.toDF("file_id", "n_names", "column_no").filter("column_no > 0"),
        "left",
    )
    field_expr = f"if({_PARSE_ERROR_EXPR} IS NULL, {csv_fields.as_text('get(fields, column_no - 1)')}, NULL)"
    date_exprs = ", ".join(
        f"{csv_fields.as_date('field', fmt)} AS date{i}"
        for i, fmt in enumerate(date_formats)
    )
    format_cases = " ".join(
        f"WHEN date{i} IS NOT NULL THEN '{fmt}'" for i, fmt in enumerate(date_formats)
    )
    parsed_date = f"coalesce({', '.join(f'date{i}' for i in range(len(date_formats)))})"
    return (
        tokenized.withColumn("field", F.expr(field_expr))
        .selectExpr("*", f"inline(array(struct({date_exprs})))")
        .selectExpr(
            "row_id",
            "file_id",
            f"""CASE WHEN column_no IS NULL THEN 'no_column' WHEN {_PARSE_ERROR_EXPR} IS NOT NULL THEN 'unreadable'
                 WHEN field IS NULL THEN 'missing' WHEN {parsed_date} IS NULL THEN 'bad_date' ELSE 'ok' END AS verdict""",
            f"CASE {format_cases} END AS date_form",
            f"{parsed_date} AS parsed_date",
        )
    )


def _profile_columns(lines: DataFrame, renames: Renames = None) -> DataFrame:
    """Return `infer_types` output plus ``too_long`` (a double may round an integer) and ``all_whole`` (only integers)."""
    headers = materialize(parse_headers(lines, renames))
    valid_lines = split_lines(
        lines, headers.selectExpr("file_id", "size(names) AS n_names")
    ).filter("array_size(fields) <= n_names")
    values = valid_lines.selectExpr(
        "file_id", "fields", "explode(sequence(1, n_names)) AS column_no"
    ).selectExpr(
        "file_id",
        "column_no",
        f"{csv_fields.as_text('get(fields, column_no - 1)')} AS value",
    )
    type_rank = f"""CASE WHEN value IS NULL THEN NULL WHEN {csv_fields.is_bigint("value")} THEN 1
                       WHEN {csv_fields.is_decimal("value")} OR value IN ('inf', '-inf') THEN 2 ELSE 3 END"""
    bigint_expr = csv_fields.as_integer("value", "bigint")
    exceeds_precision = f"length(value) >= {len(str(MAX_EXACT_DOUBLE_INT))} AND {bigint_expr} NOT BETWEEN -{MAX_EXACT_DOUBLE_INT} AND {MAX_EXACT_DOUBLE_INT}"
    column_stats = values.groupBy("file_id", "column_no").agg(
        F.expr(f"max({type_rank}) AS breadth"),
        F.expr("count(value) AS n_values"),
        F.expr("count(*) AS n_fields"),
        F.expr(f"count_if({exceeds_precision}) > 0 AS too_long"),
        F.expr(f"count({bigint_expr}) = count(value) AS all_whole"),
    )
    columns = headers.selectExpr("file_id", "posexplode(names)").selectExpr(
        "file_id", "pos + 1 AS column_no", "col"
    )
    return columns.join(column_stats, ["file_id", "column_no"], "left").selectExpr(
        "file_id",
        "column_no",
        "col AS column_name",
        "elt(coalesce(breadth, 2), 'bigint', 'double', 'string') AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_fields - n_values, 0) AS n_missing",
        "too_long",
        "all_whole",
    )


def scan_lines(lines: DataFrame) -> DataFrame:
    """Parse all well-formed data lines with an inferred schema: ``row_id``, then the union of all files' columns.

    Each column gets the widest type that `infer_types` finds across the files where it has values. If that is double
    and a large integer would lose precision, the column is bigint when all its values are integers, otherwise string.
    """
    type_rank = "if(n_values > 0, array_position(array('bigint', 'double', 'string'), inferred_type), NULL)"
    types = (
        _profile_columns(lines)
        .groupBy("column_name")
        .agg(
            F.expr(
                f"elt(int(coalesce(max({type_rank}), 2)), 'bigint', 'double', 'string')"
            ),
            F.bool_or("too_long"),
            F.bool_and("all_whole"),
            F.expr("min(struct(file_id, column_no)) AS first_seen"),
        )
    )
    columns = types.orderBy("first_seen").drop("first_seen").collect()
    # Spark column names are case-insensitive, so suffix any colliding name with its position.
    select_exprs, used_names = [], {"row_id"}
    for i, (name, type_name, exceeds_precision, all_integers) in enumerate(columns):
        alias = f"{name}_{i + 1}" if not name or name.lower() in used_names else name
        used_names.add(alias.lower())
        value_expr = csv_fields.as_text(f"field{i}")
        if type_name != "double" or not exceeds_precision:
            value_expr = f"cast({value_expr} AS {type_name})"
        elif all_integers:
            value_expr = csv_fields.as_integer(f"field{i}", "bigint")
        select_exprs.append(f"{value_expr} AS {quoted(alias)}")
    raw_fields = _extract_named_fields(
        lines, parse_headers(lines), [column["column_name"] for column in columns]
    )
    return raw_fields.filter("problem IS NULL").selectExpr("row_id", *select_exprs)
