"""SQL expressions for strict CSV parsing and type casting.

Spark's CSV reader tolerates malformed quoting, and its casts accept strings such as ``' 7'``, ``'1d'`` or ``'2023-2'``.
Input files must match the stricter formats below. Each function takes and returns SQL expression strings.
"""

import re
from collections.abc import Sequence

from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers never backtrack, so fields of any length match in linear time without growing the stack.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_DIGITS = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d++))?\z"
# The regex for each date format token.
_DATE_PARTS = {"yyyy": r"(?!0000)\d{4}", "MM": r"\d{2}", "dd": r"\d{2}"}
ISO_DATES = ("yyyy-MM-dd",)


def split_fields(line: str) -> str:
    """Split a line into unquoted, untrimmed fields; null if a quote is unclosed or misplaced."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE r'{_LINE}' THEN transform(
            regexp_extract_all(concat({line}, ','), r'({_FIELD}),', 1),
            field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
    END"""


def null_markers_sql() -> str:
    """Format `NULL_MARKERS` as a comma-separated list of SQL literals."""
    return ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def as_text(field: str) -> str:
    """Return the field as a string, converting null markers to null."""
    return f"if({field} IN ({null_markers_sql()}), NULL, {field})"


def is_decimal(field: str) -> str:
    """Check that the field is a decimal number with an optional sign and exponent."""
    return f"{field} RLIKE r'{_DECIMAL}'"


def is_bigint(field: str) -> str:
    """Check that the field contains only digits with an optional sign, and fits in 64 bits."""
    return f"({field} RLIKE r'{_DIGITS}' AND try_cast({field} AS bigint) IS NOT NULL)"


def as_double(field: str) -> str:
    """Parse the field as a finite double; null if invalid."""
    value = f"try_cast({field} AS double)"
    return f"CASE WHEN {is_decimal(field)} AND abs({value}) < double('inf') THEN {value} END"


def as_integer(field: str, type_name: str) -> str:
    """Parse the field as an exact integer in any decimal notation (``3.0``, ``3e2``); null if invalid."""
    int_part, frac_part, exponent = (
        f"regexp_extract({field}, r'{_DECIMAL}', {group})" for group in (1, 2, 3)
    )
    digit_count = f"length(trim(TRAILING '0' FROM concat({int_part}, {frac_part})))"
    is_integral = f"{digit_count} <= length({int_part}) + coalesce(try_cast({exponent} AS double), 0)"
    return f"""CASE
        WHEN {field} RLIKE r'{_DIGITS}' THEN try_cast({field} AS {type_name})
        WHEN NOT {is_decimal(field)} THEN NULL
        WHEN {digit_count} = 0 THEN cast(0 AS {type_name})
        WHEN {is_integral} THEN try_cast(try_cast({field} AS decimal(38, 0)) AS {type_name})
    END"""


def as_date(field: str, date_format: str) -> str:
    """Parse the field as a date in a fixed-width format such as ``dd/MM/yyyy``; null if invalid."""
    tokens = re.findall("yyyy|MM|dd|.", date_format)
    if sorted(token for token in tokens if token not in "-/. ") != sorted(_DATE_PARTS):
        raise ValueError(
            f"A date form has yyyy, MM and dd once each, with any of '-/. ' between, unlike {date_format!r}"
        )
    pattern = "".join(_DATE_PARTS.get(token, f"[{token}]") for token in tokens)
    parts = ", ".join(
        f"substr({field}, {date_format.index(part) + 1}, {len(part)})"
        for part in _DATE_PARTS
    )
    return rf"CASE WHEN {field} RLIKE r'\A{pattern}\z' THEN try_cast(concat_ws('-', {parts}) AS date) END"


def as_type(
    field: str, data_type: DataType, date_formats: Sequence[str] = ISO_DATES
) -> str:
    """Parse the field as ``data_type``; null if it is missing or invalid."""
    match data_type:
        case StringType():
            return as_text(field)
        case DoubleType():
            return as_double(field)
        case IntegralType():
            return as_integer(field, data_type.simpleString())
        case DateType():
            return f"coalesce({', '.join(as_date(field, date_format) for date_format in date_formats)})"
    raise ValueError(
        f"CSV columns of type {data_type.simpleString()} are not supported"
    )
