"""Expressions that build design matrices and evaluate linear models."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.conditions import quoted


def number(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or struct from a single literal. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def vector(columns: Sequence[str]) -> Column:
    """Assemble the columns into an array of doubles."""
    return F.expr(
        f"cast(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS array<double>)"
    )


def with_intercept(features: Column) -> Column:
    """Prepend the constant 1 to a feature array."""
    return F.concat(F.expr("array(1D)"), features)


def check_degree(degree: int) -> None:
    """Raise ``ValueError`` if the polynomial degree is less than 1."""
    if degree < 1:
        raise ValueError(f"The degree must be at least 1, not {degree}")


def powers(column: str, degree: int) -> list[Column]:
    """Return powers 0..``degree`` of the column. Uses doubles because ``366 ** 8`` already overflows a bigint."""
    check_degree(degree)
    base = f"double({quoted(column)})"
    return [
        F.expr(" * ".join([base] * exponent) or "1D") for exponent in range(degree + 1)
    ]


def dot_product(values: Column, coefs: Column, initial_value: Column) -> Column:
    """Add the dot product of ``values`` and ``coefs`` to ``initial_value``, skipping the intercept in ``coefs[0]``."""
    return F.aggregate(
        F.transform(values, lambda value, i: value * coefs[i + 1]),
        initial_value,
        lambda acc, x: acc + x,
    )


def linear_prediction(feature_cols: Sequence[str], coefs: Sequence[float]) -> Column:
    """Return the intercept ``coefs[0]`` plus the weighted sum of the features; null if any feature is null."""
    terms = [
        f"{number(coef)} * {quoted(name)}"
        for name, coef in zip(feature_cols, coefs[1:], strict=True)
    ]
    return F.expr(" + ".join([number(coefs[0]), *terms]))
