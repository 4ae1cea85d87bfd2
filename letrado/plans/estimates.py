"""Approximate aggregates that stay cheap at national scale (sketches, not exact counts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.operators.filters import not_null
from letrado.plans.silver import silver_tables, verified_students


def approx_distinct_pupils(alunos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pupils per year and state (relative sd ``rsd``)."""
    return (
        not_null(alunos, ("ano", "sigla_uf"))
        .groupBy("ano", "sigla_uf")
        .agg(F.approx_count_distinct("id_aluno", rsd).cast("double").alias("alunos_distintos_aprox"))
    )


def approx_median_score(integrado: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median score per year, municipality and network (rank error ``1/accuracy``)."""
    scored = not_null(integrado, ("ano", "id_municipio", "rede", "vl_proficiencia_lp"))
    return scored.groupBy("ano", "id_municipio", "rede").agg(
        F.count("vl_proficiencia_lp").cast("bigint").alias("n"),
        F.percentile_approx("vl_proficiencia_lp", 0.5, accuracy).alias("mediana_aprox"),
    )


def approx_distinct_students_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct pupils per year and state, estimated within a few percent."""
    return approx_distinct_pupils(silver_tables(spark, source_dir).alunos)


def approx_median_score_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median score per year, municipality and network, approximately."""
    return approx_median_score(verified_students(spark, source_dir))
