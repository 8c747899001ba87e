"""Fail-fast validation checks with descriptive error messages."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.conditions import quoted


class InsufficientRowsError(ValueError):
    """Raised when a step receives fewer rows than it requires; ``found`` is the actual row count."""

    def __init__(self, description: str, found: int, required: int):
        super().__init__(
            f"Too few {description}: found {found}, need at least {required}"
        )
        self.found = found


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, raising if any required column is missing. Names are case-sensitive."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")
    return df


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, raising `InsufficientRowsError` if it is empty."""
    if df.isEmpty():
        raise InsufficientRowsError(description, 0, 1)
    return df


def require_same_features(
    training_features: Sequence[str], scoring_features: Sequence[str]
) -> None:
    """Raise if the scoring and training features differ. Order is ignored, as models match features by name."""
    missing = sorted(set(training_features) - set(scoring_features))
    extra = sorted(set(scoring_features) - set(training_features))
    if missing or extra:
        raise ValueError(
            f"Features differ from the training table's: missing {missing}, extra {extra}"
        )


def checksum(df: DataFrame) -> Column:
    """Return an aggregate checksum of all rows, which lets a resumed job detect whether its input has changed."""
    values = (
        part
        for name in df.columns
        for part in (F.col(quoted(name)), F.isnull(quoted(name)))
    )
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*values).cast("decimal(28)"))
    )
