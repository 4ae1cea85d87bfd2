"""Writing year-partitioned and unpartitioned Parquet tables, safely for their readers."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from letrado.sources.versions import new_folder, switch

# The one part of an unpartitioned table.
WHOLE = "all"


def observed_counts(obs: Observation) -> dict[str, int]:
    """Counts observed by a finished write, for reports only; empty if Spark observed nothing.

    Adaptive execution drops the rest of a plan that has no row left, the observation with it,
    and reading it fails.
    """
    try:
        return {k: int(v) for k, v in obs.get.items()}
    except Py4JJavaError:
        return {}


def write_year_partitions(df: DataFrame, path: str, year_col: str, years: Sequence[int], year_by_year: bool = False) -> dict[int, int]:
    """Replace exactly the listed years of a table with ``df``'s rows.

    ``year`` (bigint) is copied from ``year_col``; rows of other years are not written, and
    other years' files stay as they were.  The rows are counted where they were written before
    readers are pointed at them (see :mod:`letrado.sources.versions`), so a job that stops
    leaves the old rows.  A listed year without rows becomes empty.  Returns the rows per year.

    One write for all years sorts the rows of each task by year, in memory.  With
    ``year_by_year`` each year is written alone, unsorted, which suits rows that are cheap to
    read again.
    """
    spark, years, folder = df.sparkSession, [int(y) for y in years], new_folder(path)
    out = df.where(F.col(year_col).isin(years)).withColumn("year", F.col(year_col).cast("bigint"))
    if year_by_year:
        for year in dict.fromkeys(years):
            out.where(F.col("year") == year).drop("year").write.parquet(f"{folder}/year={year}")
    else:
        out.write.partitionBy("year").parquet(folder)
    written = spark.read.schema(out.schema).parquet(folder).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    counts = dict.fromkeys(years, 0) | {r["year"]: r["n"] for r in written.collect()}
    switch(spark, path, folder, {str(y): n for y, n in counts.items()})
    return counts


def write_table(df: DataFrame, path: str) -> int:
    """Replace an unpartitioned table as a whole; returns its rows."""
    spark, folder = df.sparkSession, new_folder(path)
    df.write.parquet(folder)
    rows = spark.read.schema(df.schema).parquet(folder).count()
    switch(spark, path, folder, {WHOLE: rows})
    return rows
