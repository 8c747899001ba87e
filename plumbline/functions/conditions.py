"""Row predicates built as SQL strings, so rule sets can be printed, stored and replaced."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def all_finite(*columns: str) -> str:
    """Check that no column is null, NaN or infinite. Spark orders NaN above infinity, so one comparison covers both."""
    return all_of(f"abs(double({quoted(name)})) < double('inf')" for name in columns)


def is_finite_array(name: str) -> str:
    """Check that the array is non-empty and has no null, NaN or infinite elements."""
    # With no match, ``array_contains`` returns null if the array has a null element. This avoids an interpreted lambda.
    array_col = quoted(name)
    infinity = "double('inf')"
    return f"array_max({array_col}) < {infinity} AND NOT array_contains({array_col}, -{infinity})"


def all_positive(*columns: str) -> str:
    """Check that every column is positive and not NaN."""
    return all_of(
        f"{quoted(name)} > 0 AND NOT isnan({quoted(name)})" for name in columns
    )


def magnitude_below(name: str, limit: float) -> str:
    """Check that ``-limit < column < limit``, in a form that allows Parquet predicate pushdown."""
    return f"{quoted(name)} > {-limit} AND {quoted(name)} < {limit}"


def null_or_in_range(ranges: dict[str, tuple[int, int]]) -> str:
    """Check that each column is within its inclusive range. Nulls pass because `is_complete` handles them."""
    return all_of(
        f"{quoted(name)} IS NULL OR {quoted(name)} BETWEEN {low} AND {high}"
        for name, (low, high) in ranges.items()
    )


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can contain NaN and infinity."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def is_complete(df: DataFrame, ignore: Iterable[str] = ()) -> str:
    """Check that no column is null, NaN or infinite, excluding those in ``ignore``."""
    float_cols = set(floating_columns(df))
    ignored_cols = set(ignore)
    return all_of(
        all_finite(name) if name in float_cols else f"{quoted(name)} IS NOT NULL"
        for name in df.columns
        if name not in ignored_cols
    )
