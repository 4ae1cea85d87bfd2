"""Reading the raw tables of a source folder and the stored tables of the lake."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letrado.sources.sinks import WHOLE
from letrado.sources.versions import current_parts


def raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw table stored as ``{source_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def raw_columns(spark: SparkSession, source_dir: str, name: str, columns: Sequence[str]) -> DataFrame:
    """Only the named columns of a raw table; the Parquet scan reads no others."""
    return raw_table(spark, source_dir, name).select(*columns)


def with_year_column(schema: T.StructType, name: str = "year", dtype: T.DataType = T.LongType()) -> T.StructType:
    """``schema`` plus a partition column."""
    fields = [f for f in schema.fields if f.name != name]
    return T.StructType(fields + [T.StructField(name, dtype, True)])


def scan_years(spark: SparkSession, path: str, years: Sequence[int], schema: T.StructType | None = None, keep_year: bool = False) -> DataFrame:
    """Rows of the listed years of a table written by ``write_year_partitions``.

    Each year is read from its current folder, and the filter is on the partition column, so
    only those years' files are listed and read.  Without a ``schema`` the stored one is used;
    a table without rows needs one.
    """
    parts = current_parts(spark, path)
    held: dict[str, list[int]] = {}
    for year in map(int, years):
        part = parts.get(str(year))
        if part and part.rows:
            held.setdefault(part.folder, []).append(year)
    reader = spark.read.schema(with_year_column(schema)) if schema is not None else spark.read
    slices = [reader.parquet(folder).where(F.col("year").isin(some)) for folder, some in held.items()]
    if not slices:
        if schema is None:
            raise ValueError(f"no rows of {list(years)} in {path}, and no schema given")
        slices = [spark.createDataFrame([], with_year_column(schema))]
    df = reduce(DataFrame.unionByName, slices)
    return df.withColumn("year", F.col("year").cast("bigint")) if keep_year else df.drop("year")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An unpartitioned table written by ``write_table``."""
    return spark.read.schema(schema).parquet(current_parts(spark, path)[WHOLE].folder)


def read_years_by_name(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read yearly slices stored apart and stack them by column name.

    Slices whose column order or types drift are aligned by name; a column
    missing from a slice is null there, integer against floating becomes
    double, and a stored pandas index column is dropped.
    """
    from letrado.operators.sets import union_by_name

    return union_by_name(*[spark.read.parquet(p) for p in paths])
