"""Data dictionary of the stored lake: type, gaps, distinct values and range of every column."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letrado import config
from letrado.plans import gold, pipeline, silver
from letrado.plans.lake import Lake
from letrado.sources.tables import raw_table, read_table, scan_years


def stored_tables(spark: SparkSession, source_dir: str, lake: Lake) -> Iterator[tuple[str, str, DataFrame]]:
    """Layer, name and rows of every stored table, all years together; also of tables without rows."""

    def empty(schema) -> DataFrame:
        return spark.createDataFrame([], schema)

    # A table without rows stores no schema, so schemas come from the jobs, run on nothing.
    raw = {name: empty(raw_table(spark, source_dir, name).schema) for name in config.RAW_YEAR_COLUMNS}
    clean = {name: pipeline.clean_table(name, df) for name, df in raw.items()}
    clean["integrado"] = silver.integrate(clean["alunos"], clean["municipio"])
    parts = empty(T.StructType.fromDDL(gold.PARTS_SCHEMA))
    built = gold.gold_from_parts(parts, clean["meta_alfabetizacao_municipio"], clean["uf"], clean["meta_alfabetizacao_uf"])
    layers = {"bronze": raw, "silver": clean, "gold": {name: getattr(built, name) for name in pipeline.GOLD_TABLES}}
    years = pipeline.held_years(spark, lake)
    for layer, tables in layers.items():
        for name, like in tables.items():
            path = lake.path(layer, name)
            yield layer, name, read_table(spark, path, like.schema) if name == "evolucao_temporal" else scan_years(spark, path, years, schema=like.schema)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, exact distinct values, and the range of numbers.

    Each column is counted by value on its own.  ``df`` should be a stored table, of which such
    a count reads this one column.  No task holds all values of a column.
    """
    counts = []
    for i, field in enumerate(df.schema.fields):
        values = df.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        size = F.col("value").cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
        counts.append(values.select(F.lit(i).alias("i"), "n", F.col("value").isNotNull().alias("filled"), size.alias("size")))
    columns = reduce(DataFrame.union, counts).groupBy("i").agg(
        F.sum("n").alias("linhas"), F.sum(F.when(~F.col("filled"), F.col("n"))).alias("nulos"), F.count_if("filled").alias("distintos"),
        F.min("size").alias("minimo"), F.max("size").alias("maximo"),
    )
    # One aggregate without groups, so that a table without rows has a row per column too.
    entries = []
    for i, field in enumerate(df.schema.fields):
        own = lambda name, i=i: F.max(F.when(F.col("i") == i, F.col(name)))
        entries.append(F.struct(
            F.lit(field.name).alias("coluna"), F.lit(field.dataType.simpleString()).alias("tipo"),
            *[F.coalesce(own(name), F.lit(0)).alias(name) for name in ("linhas", "nulos", "distintos")], *[own(name).alias(name) for name in ("minimo", "maximo")],
        ))
    return columns.agg(F.array(*entries).alias("columns")).select(F.inline("columns"))


def lake_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the lake and profile every column of its stored tables."""
    lake = Lake.for_source(spark, source_dir)
    pipeline.refresh(spark, source_dir, lake)
    profiles = [
        column_profile(df).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*")
        for layer, name, df in stored_tables(spark, source_dir, lake)
    ]
    return reduce(DataFrame.unionByName, profiles)
