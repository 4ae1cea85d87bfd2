"""Competition ranks and top-k with ties, without funnelling a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(col: str, descending: bool):
    return F.col(col).desc() if descending else F.col(col).asc()


def competition_rank(df: DataFrame, partition: Sequence[str], order_col: str, descending: bool = True, alias: str = "posicao") -> DataFrame:
    """``alias`` = 1 + rows of the partition strictly ahead (ties share a rank).

    Use for partitions of bounded size, such as the municipalities of a state.
    """
    w = Window.partitionBy(*partition).orderBy(_order(order_col, descending))
    return df.withColumn(alias, F.rank().over(w).cast("int"))


def top_k_with_ties(
    df: DataFrame,
    partition: Sequence[str],
    order_col: str,
    k: int,
    descending: bool = True,
    alias: str = "posicao",
    tie_breaker: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Rows whose competition rank within ``partition`` is at most ``k``.

    Two stages keep a large partition from landing in one task: rows are ranked
    first inside ``buckets`` hash slices of each partition and only each slice's
    local top ``k`` (ties kept) survive; the global rank is then taken over the
    survivors.  A row in the global top ``k`` is in its slice's top ``k``, and
    every row ahead of it survives, so the final ranks are exact.
    """
    salt_src = F.col(tie_breaker) if tie_breaker else F.col(order_col)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], salt_src), F.lit(buckets))
    local = Window.partitionBy(*partition, "__bucket").orderBy(_order(order_col, descending))
    survivors = (
        df.withColumn("__bucket", bucket)
        .withColumn("__local", F.rank().over(local))
        .where(F.col("__local") <= k)
        .drop("__bucket", "__local")
    )
    ranked = competition_rank(survivors, partition, order_col, descending, alias)
    return ranked.where(F.col(alias) <= k)


def first_n_by_key(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows sorted ascending by ``keys``, nulls last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)
