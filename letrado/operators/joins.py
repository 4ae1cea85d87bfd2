"""Joins: size-checked broadcast, null-safe left join and its fan-out guard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.session import broadcast_row_limit


class JoinFanOutError(RuntimeError):
    """A join that must keep the left row count would multiply rows."""

    def __init__(self, expected: int, actual: int):
        super().__init__(
            f"join would multiply rows: expected {expected} rows, got {actual}"
        )
        self.expected = expected
        self.actual = actual


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads at most one row more."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    Beyond the bound the frame is returned unchanged, so Spark plans a shuffle
    join, which adaptive execution can still demote to a broadcast or split on
    skewed keys.
    """
    if max_rows is None:
        max_rows = broadcast_row_limit(spark or df.sparkSession)
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def _null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str):
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[prefix + k])
        cond = term if cond is None else cond & term
    return cond


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str], broadcast_right: bool | None = None) -> DataFrame:
    """Left join where a null key matches a null key; right-hand keys are dropped.

    ``broadcast_right``: True forces a broadcast, False forbids it, None checks
    the right side's size first.
    """
    prefix = "__r_"
    renamed = right.withColumnsRenamed({k: prefix + k for k in keys})
    if broadcast_right is None:
        renamed = sized_broadcast(renamed)
    elif broadcast_right:
        renamed = F.broadcast(renamed)
    joined = left.join(renamed, _null_safe_condition(left, renamed, keys, prefix), "left")
    return joined.drop(*[prefix + k for k in keys])


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once (null equal to null), with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)


def _left_with_repeats(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Keys repeated in ``right`` are the only ones that can add rows; that set is
    # small, unique per key, and joined to the left keys without a fan-out.
    prefix = "__r_"
    dup = repeated_keys(right, keys).withColumnsRenamed({k: prefix + k for k in keys})
    dup = sized_broadcast(dup)
    return left.select(*keys).join(dup, _null_safe_condition(left, dup, keys, prefix), "left")


def join_surplus(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with ``surplus``: rows a null-safe left join of ``right`` would add."""
    joined = _left_with_repeats(left, right, keys)
    return joined.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("surplus"))


def fanout_report(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: expected rows, rows after the left join, surplus and passed."""
    joined = _left_with_repeats(left, right, keys)
    counts = joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("expected_rows"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("surplus"),
    )
    return counts.select(
        "expected_rows",
        (F.col("expected_rows") + F.col("surplus")).alias("actual_rows"),
        "surplus",
        (F.col("surplus") == 0).alias("passed"),
    )


def ensure_no_fanout(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`JoinFanOutError` if a null-safe left join would add rows.

    The cheap test runs first: when ``right`` repeats no key, no pupil row is
    read at all.
    """
    if repeated_keys(right, keys).isEmpty():
        return
    surplus = join_surplus(left, right, keys).first()["surplus"]
    if surplus:
        expected = left.count()
        raise JoinFanOutError(expected, expected + surplus)


def guard_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> int:
    """Raise :class:`JoinFanOutError` if a null-safe left join would add rows; return the right side's rows.

    One aggregation of the right side gives both its size and whether any key
    repeats.  Only when a key repeats is the left side read, against the
    repeated keys alone.
    """
    stats = (
        right.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"), F.coalesce(F.max("__n"), F.lit(0)).alias("most"))
        .first()
    )
    if stats["most"] > 1:
        surplus = join_surplus(left, right, keys).first()["surplus"]
        if surplus:
            expected = left.count()
            raise JoinFanOutError(expected, expected + surplus)
    return int(stats["rows"])


def checked_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str], max_rows: int | None = None) -> DataFrame:
    """Null-safe left join that must keep the left row count.

    The guard runs first (see :func:`guard_left_join`); the right side is then
    broadcast when its row count is within ``max_rows``, otherwise Spark
    shuffles both sides.
    """
    if max_rows is None:
        max_rows = broadcast_row_limit(right.sparkSession)
    rows = guard_left_join(left, right, keys)
    return null_safe_left_join(left, right, keys, broadcast_right=rows <= max_rows)
