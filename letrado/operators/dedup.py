"""Distinct rows, distinct keys and repeat counts (nulls compare equal)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column, nulls being equal.

    Rows are shuffled before any are compared.  Few are equal, so comparing them within each
    task first would hold nearly all rows of its input files in memory and remove hardly any.
    """
    return df.repartition(*[F.col(f"`{c}`") for c in df.columns]).dropDuplicates()


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``."""
    return df.select(*columns).distinct()


def repeat_summary(df: DataFrame, name: str, keys: Sequence[str] | None = None, name_column: str = "table_name") -> DataFrame:
    """One row: ``rows``, ``distinct_rows`` and, with ``keys``, ``distinct_keys``.

    Rows are counted per distinct row, those counts per key, and these as a whole, so the table
    is read once.  Partial aggregation runs before each shuffle, so a key repeated a million
    times costs one row per task.
    """
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    totals = {"rows": F.sum("__n"), "distinct_rows": F.count(F.lit(1))}
    if keys:
        counts = counts.groupBy(*keys).agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__d"))
        totals = {"rows": F.sum("__n"), "distinct_rows": F.sum("__d"), "distinct_keys": F.count(F.lit(1))}
    out = counts.agg(*[F.coalesce(total, F.lit(0)).cast("bigint").alias(name) for name, total in totals.items()])
    return out.select(F.lit(name).alias(name_column), *totals)
