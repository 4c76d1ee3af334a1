"""Data quality checks that fail a job before it publishes an invalid table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataCheckError(ValueError):
    """Raised when a table fails a data quality check."""


def require_unique(df: DataFrame, key: str, expected_rows: int | None = None) -> None:
    """Raise unless ``key`` is unique and non-null, and the row count matches ``expected_rows`` if given."""
    n_rows, n_keys = df.agg(F.count("*"), F.count_distinct(key)).first()
    if n_rows != n_keys:
        raise DataCheckError(
            f"{n_rows} rows have only {n_keys} different values of {key}"
        )
    if expected_rows not in (None, n_rows):
        raise DataCheckError(
            f"expected {expected_rows} values of {key}, found {n_rows}"
        )
