"""Projections: renames, case changes, typed casts and guarded casts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns in ``mapping`` that exist; absent names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def select_renamed(df: DataFrame, keys: Iterable[str], mapping: Mapping[str, str]) -> DataFrame:
    """Keep ``keys`` and the measures in ``mapping``, renamed, ahead of a join."""
    return df.select(*keys, *[F.col(old).alias(new) for old, new in mapping.items()])


def cast_columns(df: DataFrame, types: Mapping[str, str], required: Iterable[str] = ()) -> DataFrame:
    """Cast columns by name; a null in a ``required`` column fails the job.

    The failure is raised by the executors while the plan runs, so a write that
    hits it is aborted and leaves no output behind.
    """
    required = set(required)
    exprs = {}
    for name, dtype in types.items():
        value = F.col(name).cast(dtype)
        if name in required:
            value = F.when(
                F.col(name).isNull(),
                F.raise_error(F.lit(f"required column {name} is null")),
            ).otherwise(value).cast(dtype)
        exprs[name] = value
    return df.withColumns(exprs)


def order_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Put ``columns`` first, in that order, keeping any others after them."""
    columns = list(columns)
    rest = [c for c in df.columns if c not in columns]
    return df.select(*columns, *rest)
