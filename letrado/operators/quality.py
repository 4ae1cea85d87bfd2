"""Data-quality checks that report, as DataFrames, instead of failing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letrado.operators.dedup import repeat_summary
from letrado.operators.ranking import first_n_by_key


def duplicate_counts(df: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
    """One row: rows, surplus identical rows and surplus rows per key (nulls equal)."""
    s = repeat_summary(df, name, key)
    return s.select(
        "table_name",
        F.lit(",".join(key)).alias("key_columns"),
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        (F.col("rows") - F.col("distinct_keys")).alias("duplicate_keys"),
    )


def duplicate_audit(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """:func:`duplicate_counts` for several tables, one row each."""
    out = None
    for name, df in tables.items():
        row = duplicate_counts(df, name, keys[name])
        out = row if out is None else out.unionByName(row)
    return out


def repeated_key_examples(df: DataFrame, key: Sequence[str], n: int = 6) -> DataFrame:
    """Key columns of the first ``n`` rows, in key order (nulls last), among rows whose key repeats.

    Only key columns are returned, so rows sharing a key are interchangeable:
    each repeated key is expanded to ``min(count, n)`` rows from its count,
    without reading the rows back.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    expanded = counts.withColumn("__i", F.explode(F.sequence(F.lit(1), F.least(F.col("__n"), F.lit(n)))))
    return first_n_by_key(expanded, key, n).select(*key)


def first_failing_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else null."""
    expr = None
    for name, cond in reversed(rules):
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr
