"""Serving copies of the event data: compacted landing partitions and the pupil upsert."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado import config
from letrado.functions.expressions import literacy_flag
from letrado.plans.lake import Lake, report
from letrado.plans.silver import silver_tables
from letrado.streaming import jobs


def _partition_counts(df: DataFrame) -> dict[tuple[int, str], int]:
    # One row per (year, month): bounded by the months the stream has run.
    return {(r["year"], r["month"]): r["n"] for r in df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()}


def compact_partitions(spark: SparkSession, landed_path: str, compacted_path: str, files_per_partition: int = 1) -> DataFrame:
    """Rewrite (year, month) partitions of the landing into at most ``files_per_partition`` files each.

    The landing folder belongs to the streaming file sink (its commit log lists
    the files readers see), so it is never rewritten in place.  The compacted
    copy is written with dynamic partition overwrite: a partition's new files
    replace its old ones only when the job commits.  The landing only grows, so
    a partition whose row count differs from its compacted copy has new rows;
    only those partitions are rewritten, and rows landed after a compaction are
    picked up, with the rest of their partition, by the next one.
    """
    landed = jobs.read_landed(spark, landed_path)
    try:
        done = _partition_counts(jobs.read_landed(spark, compacted_path))
    except AnalysisException:
        done = {}
    todo = [key for key, n in _partition_counts(landed).items() if done.get(key) != n]
    if todo:
        wanted = F.struct("year", "month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in todo])
        rows = landed.where(wanted)
        bucket = F.pmod(F.xxhash64("seq"), F.lit(files_per_partition))
        spread = (
            rows.repartition("year", "month", bucket.alias("_b")).drop("_b")
            if files_per_partition > 1
            else rows.repartition("year", "month")
        )
        (
            spread.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(compacted_path)
        )
        report("compacted partitions=%s", len(todo))
    return jobs.read_landed(spark, compacted_path)


def compact_streaming_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land what the stream has waiting, then compact the landing into one file per partition."""
    lake = Lake.for_source(spark, source_dir)
    jobs.stream_land_events(spark, source_dir)
    return compact_partitions(spark, lake.path("bronze", "streaming"), lake.path("bronze", "streaming_compacted"))


UPSERT_COLUMNS = ("id_aluno", "ano", "sigla_uf", "id_municipio", "id_escola", "rede", "vl_proficiencia_lp", "in_alfabetizado", "origem")
STORED_PUPILS = (
    "id_aluno bigint, sigla_uf string, id_municipio bigint, id_escola bigint, rede string, "
    "vl_proficiencia_lp double, in_alfabetizado bigint, origem string, ano bigint"
)


def latest_event_per_pupil(deduped: DataFrame) -> DataFrame:
    """Clean events, one per (pupil, year): the one with the largest ``seq``."""
    low, high = config.EVENT_SCORE_RANGE
    complete = deduped
    for f in config.EVENT_FIELDS:
        complete = complete.where(F.col(f).isNotNull())
    complete = complete.where(F.col("VL_PROFICIENCIA_LP").between(low, high))
    latest = complete.groupBy("ID_ALUNO", "NU_ANO_AVALIACAO").agg(
        F.max_by(F.struct(*[F.col(c) for c in ("SG_UF", "CO_MUNICIPIO", "ID_ESCOLA", "VL_PROFICIENCIA_LP")]), F.col("seq")).alias("e")
    )
    return latest.select(
        F.col("ID_ALUNO").alias("id_aluno"),
        F.col("NU_ANO_AVALIACAO").alias("ano"),
        F.upper(F.trim(F.col("e.SG_UF"))).alias("sigla_uf"),
        F.col("e.CO_MUNICIPIO").alias("id_municipio"),
        F.col("e.ID_ESCOLA").alias("id_escola"),
        F.lit(None).cast("string").alias("rede"),
        F.col("e.VL_PROFICIENCIA_LP").alias("vl_proficiencia_lp"),
        literacy_flag(F.col("e.VL_PROFICIENCIA_LP")).alias("in_alfabetizado"),
        F.lit("evento").alias("origem"),
    )


def merge_into_stored(spark: SparkSession, path: str, updates: DataFrame) -> list[int]:
    """Merge ``updates`` into the pupil table at ``path``, stored by year; returns the years rewritten.

    Only partitions of years with updates are read and replaced; all other files stay as
    they are.  The merged rows are kept in the checkpoint folder before the old ones are
    replaced, since Spark cannot overwrite what it is reading.
    """
    updates = updates.checkpoint()
    years = sorted(r["ano"] for r in updates.select("ano").distinct().collect())
    if years:
        stored = spark.read.schema(STORED_PUPILS).parquet(path).where(F.col("ano").isin(years))
        unmatched = stored.join(updates.select("id_aluno", "ano"), ["id_aluno", "ano"], "left_anti")
        merged = unmatched.select(*UPSERT_COLUMNS).unionByName(updates.select(*UPSERT_COLUMNS)).checkpoint()
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ano").parquet(path)
    return years


def events_upsert_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cleaned pupils by year, merge clean streamed events into them, and return the table.

    The table starts from the cleaned pupils each time, so the result never depends on an
    earlier run; a team that keeps it calls :func:`merge_into_stored` alone.
    """
    lake = Lake.for_source(spark, source_dir)
    updates = latest_event_per_pupil(jobs.stream_dedup_events(spark, source_dir))
    path = lake.path("serving", "alunos_eventos_por_ano")
    pupils = silver_tables(spark, source_dir).alunos.withColumn("origem", F.lit("lote")).select(*UPSERT_COLUMNS)
    pupils.write.mode("overwrite").partitionBy("ano").parquet(path)
    report("serving alunos_eventos years merged=%s", merge_into_stored(spark, path, updates))
    return spark.read.schema(STORED_PUPILS).parquet(path).select(*UPSERT_COLUMNS)
