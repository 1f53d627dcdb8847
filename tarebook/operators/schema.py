"""DataFrame schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when a job's input is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Fail fast if required columns are missing, listing all of them in the error."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name
        for name in dict.fromkeys(required_columns)
        if name.lower() not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{description} lacks required columns: {', '.join(missing_columns)}"
        )
