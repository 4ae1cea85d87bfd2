"""Row filters with explicit null rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows equal to ``value``; rows with a null ``column`` are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows equal to ``value``; rows with a null ``column`` are dropped."""
    return df.where(F.col(column) == F.lit(value))


def keep_members(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``."""
    return df.where(F.col(column).isin(list(values)))


def not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where none of ``columns`` is null."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)
