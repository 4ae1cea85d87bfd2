"""Bronze: land each raw batch table unchanged, partitioned by assessment year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado import config
from letrado.plans.lake import Lake, report
from letrado.sources.sinks import write_table, write_year_partitions
from letrado.sources.tables import raw_table, read_table, scan_years


def land_years(raw: DataFrame, year_col: str, years: Sequence[int] = config.YEARS) -> DataFrame:
    """Rows of the listed years, unchanged, plus ``year`` (bigint) copied from ``year_col``."""
    return raw.where(F.col(year_col).isin([int(y) for y in years])).withColumn(
        "year", F.col(year_col).cast("bigint")
    )


def ingest(raw: DataFrame, path: str, year_col: str, years: Sequence[int] = config.YEARS, year_by_year: bool = False) -> dict[int, int]:
    """Write the listed years of ``raw`` to a bronze table; returns rows per year."""
    counts = write_year_partitions(raw, path, year_col, years, year_by_year)
    for year, n in sorted(counts.items()):
        report("bronze %s year=%s rows=%s", path, year, n)
    return counts


def read_bronze(spark: SparkSession, path: str, raw_schema, years: Sequence[int] = config.YEARS) -> DataFrame:
    """A bronze table read back with its stored types and ``year`` as bigint."""
    return scan_years(spark, path, years, schema=raw_schema, keep_year=True).select(
        *raw_schema.fieldNames(), "year"
    )


def land_table(spark: SparkSession, source_dir: str, name: str, lake: Lake | None = None, years: Sequence[int] = config.YEARS) -> DataFrame:
    """Land raw table ``name`` in ``{lake}/bronze/{name}`` and read it back."""
    lake = lake or Lake.for_source(spark, source_dir)
    raw = raw_table(spark, source_dir, name)
    path = lake.path("bronze", name)
    ingest(raw, path, config.RAW_YEAR_COLUMNS[name], years, year_by_year=True)
    return read_bronze(spark, path, raw.schema, years)


def land_csv_exports(spark: SparkSession, csv_dir: str, lake: Lake, years: Sequence[int] = config.YEARS) -> dict[str, dict[int, int]]:
    """Land the six raw CSV exports ``{csv_dir}/{name}.csv`` in bronze.

    Each file is read by header name with the declared types of its table
    (missing-value tokens become null); columns the declaration does not name
    are kept as text.  Returns rows written per table and year.
    """
    from letrado import schemas
    from letrado.sources.csv import read_csv_by_header

    written = {}
    for name, year_col in config.RAW_YEAR_COLUMNS.items():
        raw = read_csv_by_header(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schemas.RAW[name])
        written[name] = ingest(raw, lake.path("bronze", name), year_col, years)
    return written


def land_csv_with_rejects(spark: SparkSession, csv_path: str, name: str, keys: Sequence[str], lake: Lake, years: Sequence[int]) -> DataFrame:
    """Land the listed years of a raw CSV export, and keep its unreadable values in ``quarantine/{name}_csv``.

    Every line is landed, with null for an unreadable value.  Returns the rejected values.
    """
    from letrado import schemas
    from letrado.sources.csv import read_csv_by_header, rejected_values

    ingest(read_csv_by_header(spark, csv_path, schemas.RAW[name]), lake.path("bronze", name), config.RAW_YEAR_COLUMNS[name], years)
    rejects, path = rejected_values(spark, csv_path, schemas.RAW[name], keys), lake.path("quarantine", f"{name}_csv")
    report("bronze %s values rejected=%s", name, write_table(rejects, path))
    return read_table(spark, path, rejects.schema)


def bronze_alunos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pupil microdata landed by year (``bronze/alunos``)."""
    return land_table(spark, source_dir, "alunos")


def bronze_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Official state results landed by year (``bronze/uf``)."""
    return land_table(spark, source_dir, "uf")


def bronze_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Official municipal results landed by year (``bronze/municipio``)."""
    return land_table(spark, source_dir, "municipio")


def bronze_meta_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal targets landed by year (``bronze/meta_alfabetizacao_municipio``)."""
    return land_table(spark, source_dir, "meta_alfabetizacao_municipio")


def bronze_meta_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    """State targets landed by year (``bronze/meta_alfabetizacao_uf``)."""
    return land_table(spark, source_dir, "meta_alfabetizacao_uf")


def bronze_meta_brasil(spark: SparkSession, source_dir: str) -> DataFrame:
    """National targets landed by year (``bronze/meta_alfabetizacao_brasil``)."""
    return land_table(spark, source_dir, "meta_alfabetizacao_brasil")


# What each landing job returns, as one statement over the raw tables.
def _landing_sql(table: str, year_col: str) -> str:
    return f"SELECT *, CAST({year_col} AS BIGINT) AS year FROM {table} WHERE {year_col} IN (2023, 2024)"


BRONZE_ALUNOS_SQL = _landing_sql("alunos", "NU_ANO_AVALIACAO")
BRONZE_UF_SQL = _landing_sql("uf", "ano")
BRONZE_MUNICIPIO_SQL = _landing_sql("municipio", "ano")
BRONZE_META_MUNICIPIO_SQL = _landing_sql("meta_alfabetizacao_municipio", "ano")
BRONZE_META_UF_SQL = _landing_sql("meta_alfabetizacao_uf", "ano")
BRONZE_META_BRASIL_SQL = _landing_sql("meta_alfabetizacao_brasil", "ano")
