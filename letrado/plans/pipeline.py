"""The full refresh: bronze, then silver, then gold, each layer read back from storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from letrado import config
from letrado.plans import bronze, gold, silver
from letrado.plans.lake import Lake, report
from letrado.session import lake_root
from letrado.sources.sinks import WHOLE, write_table, write_year_partitions
from letrado.sources.tables import raw_table, scan_years
from letrado.sources.versions import current_parts

SILVER_TABLES = (
    "alunos",
    "uf",
    "municipio",
    "meta_alfabetizacao_municipio",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_brasil",
)
GOLD_TABLES = ("indicadores_municipio", "indicadores_uf", "indicadores_rede", "evolucao_temporal")

# Literacy counts and sums of each year's pupils, from which gold is built.
PARTS = ("parts", "integrado")


def clean_table(name: str, df: DataFrame) -> DataFrame:
    """The cleaned rows of a raw table."""
    if name == "alunos":
        return silver.clean_students(df)
    if name in ("uf", "municipio"):
        return silver.clean_official(df)
    if name == "meta_alfabetizacao_uf":
        return silver.clean_targets(df, float_columns=())
    return silver.clean_targets(df)


def _in_parallel(tasks: dict[str, Callable[[], object]], workers: int) -> dict[str, object]:
    # Independent tables are written as concurrent Spark jobs, so small tables do
    # not leave executors idle while they wait their turn.
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def load_years(spark: SparkSession, source_dir: str, lake: Lake, years: Sequence[int], parallel_jobs: int = 4) -> None:
    """Bring the listed years of the raw tables into bronze and silver, and sum up their pupils.

    Other years stay as they are.  Each layer is read back from storage by the next.  If the
    integration join would multiply pupil rows, the job fails before ``silver/integrado`` or
    the pupil parts of these years are written.
    """
    raws = {name: raw_table(spark, source_dir, name) for name in config.RAW_YEAR_COLUMNS}
    _in_parallel(
        {
            name: (lambda n=name: bronze.ingest(raws[n], lake.path("bronze", n), config.RAW_YEAR_COLUMNS[n], years, year_by_year=True))
            for name in raws
        },
        parallel_jobs,
    )

    def clean(name: str) -> DataFrame:
        landed = scan_years(spark, lake.path("bronze", name), years, schema=raws[name].schema)
        return silver.store(clean_table(name, landed.select(*raws[name].columns)), lake, name, years)

    cleaned = _in_parallel({name: (lambda n=name: clean(n)) for name in SILVER_TABLES}, parallel_jobs)
    integrado = silver.store(silver.integrate(cleaned["alunos"], cleaned["municipio"]), lake, "integrado", years)
    write_year_partitions(gold.integrated_parts(integrado), lake.path(*PARTS), "ano", years)


def rebuild_gold(spark: SparkSession, source_dir: str, lake: Lake, parallel_jobs: int = 4) -> None:
    """Write the four indicator tables from the pupil parts and side tables of all years in the lake.

    The parts have one row per year, state, municipality and network, so no pupil is read.
    """
    years = held_years(spark, lake)
    parts = scan_years(spark, lake.path(*PARTS), years, schema=T.StructType.fromDDL(gold.PARTS_SCHEMA))

    def side(name: str) -> DataFrame:
        schema = clean_table(name, raw_table(spark, source_dir, name)).schema
        return scan_years(spark, lake.path("silver", name), years, schema=schema)

    # A single year is compared with the next one, which has no rates yet.
    compared = years if len(years) > 1 else config.YEARS
    g = gold.gold_from_parts(parts, side("meta_alfabetizacao_municipio"), side("uf"), side("meta_alfabetizacao_uf"), compared)

    def store_gold(name: str) -> None:
        path = lake.path("gold", name)
        if name == "evolucao_temporal":
            rows = write_table(g.evolucao_temporal, path)
        else:
            rows = sum(write_year_partitions(getattr(g, name), path, "ano", years).values())
        report("gold %s rows=%s", name, rows)

    _in_parallel({name: (lambda n=name: store_gold(n)) for name in GOLD_TABLES}, parallel_jobs)


def refresh(spark: SparkSession, source_dir: str, lake: Lake, years: Sequence[int] = config.YEARS, parallel_jobs: int = 4) -> DataFrame:
    """Rebuild every stored table from the raw tables and report rows per table and year.

    Tables of one layer that do not depend on each other are written as concurrent jobs
    (``parallel_jobs`` at a time).  If the integration join would multiply pupil rows, the job
    fails before ``silver/integrado`` or any gold table is written.
    """
    load_years(spark, source_dir, lake, years, parallel_jobs)
    rebuild_gold(spark, source_dir, lake, parallel_jobs)
    return spark.createDataFrame(stored_row_counts(spark, lake, years), "layer string, table_name string, year bigint, rows bigint")


def add_year(spark: SparkSession, source_dir: str, lake: Lake, year: int, parallel_jobs: int = 4) -> DataFrame:
    """Add one year's raw rows to a lake, and report every table's rows before and after.

    Only this year is landed and cleaned; gold is rebuilt from the pupil parts of all years and
    ends as a full rebuild would.  Adding a year again changes nothing.
    """
    years = sorted({*held_years(spark, lake), int(year)})
    before = stored_row_counts(spark, lake, years)
    load_years(spark, source_dir, lake, [year], parallel_jobs)
    rebuild_gold(spark, source_dir, lake, parallel_jobs)
    after = stored_row_counts(spark, lake, years)
    rows = [(*old, new[-1]) for old, new in zip(before, after, strict=True)]
    return spark.createDataFrame(rows, "layer string, table_name string, year bigint, rows_before bigint, rows_after bigint")


def gold_tables(spark: SparkSession, lake: Lake) -> Iterator[tuple[str, DataFrame]]:
    """Name and rows of the stored indicator tables, all years together, for a publication."""
    for name in GOLD_TABLES:
        parts = {p.folder for p in current_parts(spark, lake.path("gold", name)).values() if p.rows}
        yield name, spark.read.parquet(*parts)


def held_years(spark: SparkSession, lake: Lake) -> list[int]:
    """Years whose pupils are in the lake."""
    return sorted(map(int, current_parts(spark, lake.path(*PARTS))))


def stored_row_counts(spark: SparkSession, lake: Lake, years: Sequence[int]) -> list[tuple[str, str, int | None, int]]:
    """Layer, table, year and rows of every stored table and listed year, 0 where it holds none.

    ``evolucao_temporal`` has one row, without a year.
    """
    names = [("bronze", n) for n in config.RAW_YEAR_COLUMNS] + [("silver", n) for n in (*SILVER_TABLES, "integrado")] + [("gold", n) for n in GOLD_TABLES]
    out = []
    for layer, name in names:
        parts = current_parts(spark, lake.path(layer, name))
        for year in [None] if name == "evolucao_temporal" else years:
            part = parts.get(WHOLE if year is None else str(year))
            out.append((layer, name, year, part.rows if part else 0))
    return out


def add_assessment_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a new lake of 2023 alone, then add 2024 to it."""
    first, added = config.YEARS
    lake = Lake(f"{lake_root(spark, source_dir)}/by_year/{uuid.uuid4().hex}")
    refresh(spark, source_dir, lake, [first])
    return add_year(spark, source_dir, lake, added)


def lakehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold for 2023 and 2024 and report rows per table and year."""
    return refresh(spark, source_dir, Lake.for_source(spark, source_dir))


# Rows per stored table and year after a refresh, as one statement over the raw tables.
def _refresh_sql() -> str:
    from letrado.plans import bronze as b
    from letrado.plans import gold as g
    from letrado.plans import silver as s

    partitioned = [
        ("bronze", "alunos", b.BRONZE_ALUNOS_SQL, "year"),
        ("bronze", "uf", b.BRONZE_UF_SQL, "year"),
        ("bronze", "municipio", b.BRONZE_MUNICIPIO_SQL, "year"),
        ("bronze", "meta_alfabetizacao_municipio", b.BRONZE_META_MUNICIPIO_SQL, "year"),
        ("bronze", "meta_alfabetizacao_uf", b.BRONZE_META_UF_SQL, "year"),
        ("bronze", "meta_alfabetizacao_brasil", b.BRONZE_META_BRASIL_SQL, "year"),
        ("silver", "alunos", s.SILVER_ALUNOS_SQL, "ano"),
        ("silver", "uf", s.SILVER_UF_SQL, "ano"),
        ("silver", "municipio", s.SILVER_MUNICIPIO_SQL, "ano"),
        ("silver", "meta_alfabetizacao_municipio", s.SILVER_META_MUNICIPIO_SQL, "ano"),
        ("silver", "meta_alfabetizacao_uf", s.SILVER_META_UF_SQL, "ano"),
        ("silver", "meta_alfabetizacao_brasil", s.SILVER_META_BRASIL_SQL, "ano"),
        ("silver", "integrado", s.INTEGRADO_SQL, "ano"),
        ("gold", "indicadores_municipio", g.MUNICIPAL_INDICATORS_SQL, "ano"),
        ("gold", "indicadores_uf", g.STATE_INDICATORS_SQL, "ano"),
        ("gold", "indicadores_rede", g.NETWORK_INDICATORS_SQL, "ano"),
    ]
    parts = [
        f"""SELECT '{layer}' AS layer, '{name}' AS table_name, y.year,
  CAST((SELECT COUNT(*) FROM ({body}) t WHERE t.{col} = y.year) AS BIGINT) AS rows
FROM (VALUES (CAST(2023 AS BIGINT)), (CAST(2024 AS BIGINT))) y(year)"""
        for layer, name, body, col in partitioned
    ]
    parts.append(
        f"SELECT 'gold', 'evolucao_temporal', CAST(NULL AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM ({g.YEAR_COMPARISON_SQL})"
    )
    return "\nUNION ALL\n".join(parts)


LAKEHOUSE_REFRESH_SQL = _refresh_sql()

# What adding 2024 to a lake of 2023 reports: the same tables from 2023 alone, and from both years.
ADD_ASSESSMENT_YEAR_SQL = f"""
SELECT a.layer, a.table_name, a.year, b.rows AS rows_before, a.rows AS rows_after
FROM ({LAKEHOUSE_REFRESH_SQL}) a
JOIN ({LAKEHOUSE_REFRESH_SQL.replace("IN (2023, 2024)", "IN (2023)")}) b
  ON a.layer = b.layer AND a.table_name = b.table_name AND a.year IS NOT DISTINCT FROM b.year"""
