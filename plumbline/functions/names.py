"""Temporary column names that do not collide with input columns."""

from pyspark.sql import DataFrame


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it differs from every column in ``dfs``, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
