"""SQL expressions on typed values: missing-value checks, drift scores and time buckets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tabprep.functions.sql import all_of, quoted


def is_finite(value: str) -> str:
    return f"abs(double({value})) < double('inf')"


def has_no_missing_values(columns: Iterable[str]) -> str:
    """Check that none of the columns is null, NaN or infinite in a row."""
    return all_of(is_finite(quoted(name)) for name in columns)


def present(value: str) -> str:
    """Cast a value to double, replacing NaN and infinities with null.

    Spark sorts NaN above infinity and propagates it through sums, so all statistics and bounds apply this first.
    """
    return f"if({is_finite(value)}, double({value}), NULL)"


def drift_score(mean: str, baseline: str, signed: bool = True) -> str:
    """Compute a mean's change relative to its baseline: 0 if the baseline is 0, null if either mean is null."""
    denominator = baseline if signed else f"abs({baseline})"
    return f"if({baseline} = 0 AND {mean} IS NOT NULL, 0D, try_divide(abs({mean} - {baseline}), {denominator}))"


def divide_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def hour_start(timestamp: str) -> str:
    """Truncate a ``timestamp_ntz`` to the hour; ``date_trunc`` would convert through the session time zone."""
    return f"timestampadd(HOUR, hour({timestamp}), CAST(CAST({timestamp} AS date) AS timestamp_ntz))"


def minute_start(timestamp: str) -> str:
    return f"timestampadd(MINUTE, minute({timestamp}), {hour_start(timestamp)})"


def spark_type_to_dtype(data_type: DataType) -> str:
    """Map a Spark type to the dtype name used in rules and reports."""
    if isinstance(data_type, IntegralType):
        return "int64"
    if isinstance(data_type, FractionalType):
        return "float64"
    if isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        return "datetime64"
    return "bool" if isinstance(data_type, BooleanType) else "object"


def is_numeric(dtype: str) -> str:
    return f"{dtype} IN ('int64', 'float64')"
