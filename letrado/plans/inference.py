"""Chance and expectation: which municipal changes are real, and what schools can expect next."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letrado.operators.filters import not_null
from letrado.operators.joins import null_safe_left_join
from letrado.plans.silver import silver_tables

FALSE_DISCOVERY_RATE = 0.05

SCHOOL = ("sigla_uf", "id_municipio", "id_escola", "rede", "tp_localizacao")
# Ever smaller groups of pupils, each judged against the one around it.
NESTED = ("sigla_uf", "id_municipio", "rede", "tp_localizacao", "id_escola")


def _in_year(year: int, value=None):
    inside = F.col("ano") == year
    return F.count_if(inside) if value is None else F.coalesce(F.sum(F.when(inside, F.col(value))), F.lit(0))


@F.pandas_udf(T.DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value lies at least as far from 0 as ``z``."""
    return z.map(lambda value: math.erfc(abs(value) / math.sqrt(2)))


def discoveries(tests: DataFrame, p_value: str, rate: float = FALSE_DISCOVERY_RATE) -> tuple[int, float]:
    """How many tests the Benjamini-Hochberg rule accepts, and the limit for their p-values.

    The largest rank i whose p-value is at most ``rate * i / m`` is found from above: of all m
    tests, count those within the limit of the present rank, and take that count as the next
    rank until it stays.  Only counts are taken, so the tests are never sorted in one task.
    """
    m = rank = tests.count()
    while rank:
        limit = rate * rank / m
        within = tests.where(F.col(p_value) <= limit).count()
        if within == rank:
            return rank, limit
        rank = within
    return 0, 0.0


def rate_changes(alunos: DataFrame, before: int = 2023, after: int = 2024) -> DataFrame:
    """Change of each municipal network's literacy rate, tested against chance.

    A two-sample test of proportions per municipality and network with pupils in both years;
    ``significativo`` keeps the share of false alarms among the changes it marks at 5 %.
    """
    counts = not_null(alunos, ("id_municipio", "rede")).groupBy("id_municipio", "rede").agg(
        _in_year(before).alias("n1"), _in_year(after).alias("n2"),
        _in_year(before, "in_alfabetizado").alias("h1"), _in_year(after, "in_alfabetizado").alias("h2"),
    ).where("n1 > 0 and n2 > 0")
    n1, n2, p1, p2 = F.col("n1"), F.col("n2"), F.col("h1") / F.col("n1"), F.col("h2") / F.col("n2")
    p = (F.col("h1") + F.col("h2")) / (n1 + n2)
    spread = F.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
    tests = counts.select(
        "id_municipio", "rede", n1.alias("alunos_2023"), n2.alias("alunos_2024"), (100 * (p2 - p1)).alias("variacao"),
        F.when((p == 0) | (p == 1), F.lit(0.0)).otherwise(F.try_divide(p2 - p1, spread)).alias("z"),
    ).withColumn("p_valor", two_sided_p("z")).checkpoint()
    found, limit = discoveries(tests, "p_valor")
    return tests.withColumn("significativo", (F.col("p_valor") <= limit) if found else F.lit(False))


def significant_rate_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal literacy changes from 2023 to 2024, and whether they exceed chance."""
    return rate_changes(silver_tables(spark, source_dir).alunos)


def school_forecast(alunos: DataFrame, known: int = 2023, year: int = 2024) -> DataFrame:
    """Chance of literacy of each school's pupils in ``year``, from the results of ``known`` alone.

    Small schools have chance results, so each group's rate is drawn towards the rate of the
    group around it: school, location, network, municipality, state, country.  How far depends
    on its pupils and on how much groups of its kind differ beyond chance.  A group without
    earlier results takes the estimate of the group around it, and one half if there are none.
    """
    schools = alunos.groupBy(*SCHOOL).agg(
        _in_year(known).alias("n"), _in_year(known, "in_alfabetizado").alias("hits"),
        _in_year(year).alias("alunos"), _in_year(year, "in_alfabetizado").alias("alfabetizados"),
    ).checkpoint()
    country = schools.agg(F.try_divide(F.sum("hits"), F.sum("n")).alias("rate")).first()["rate"]
    estimates = schools.withColumn("p", F.lit(0.5 if country is None else country))
    for depth in range(1, len(NESTED) + 1):
        keys = NESTED[:depth]
        groups = estimates.where("n > 0").groupBy(*keys).agg(F.sum("n").alias("gn"), F.sum("hits").alias("gh"), F.min("p").alias("around"))
        groups = groups.checkpoint()
        q = F.col("around")
        chance = q * (1 - q)
        # Squared distances exceed what chance explains by the variance between groups.
        found = groups.agg(F.sum(F.col("gn") * F.pow(F.col("gh") / F.col("gn") - q, 2) - chance).alias("excess"), F.sum("gn").alias("n")).first()
        between = max(0.0, (found["excess"] or 0.0) / (found["n"] or 1))
        weight = F.coalesce(F.try_divide(F.col("gn") * between, F.col("gn") * between + chance), F.lit(0.0))
        drawn = groups.select(*keys, (q + weight * (F.col("gh") / F.col("gn") - q)).alias("own"))
        estimates = null_safe_left_join(estimates, drawn, keys).withColumn("p", F.coalesce("own", "p")).drop("own")
    return estimates.where("alunos > 0").select(*SCHOOL, "alunos", "alfabetizados", F.col("p").alias("probabilidade"))


def school_literacy_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected literacy of each school's 2024 pupils, known before their test."""
    return school_forecast(silver_tables(spark, source_dir).alunos)
