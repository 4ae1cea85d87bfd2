"""Tests of change and forecast on small made-up pupils, and the column profile against plain SQL."""

from __future__ import annotations

import contextlib
import io
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from letrado.plans import bronze, gold, inference, profile, silver
from tests import support

PUPILS = "ano bigint, sigla_uf string, id_municipio bigint, id_escola bigint, rede string, tp_localizacao bigint, in_alfabetizado bigint"


def _networks(seed: int, moved: int) -> list[tuple]:
    """Pupils of 30 networks; the rates of the first ``moved`` rise from 20 to 80 %."""
    rng, rows = random.Random(seed), []
    for town in range(30):
        for year in (2023, 2024):
            chance = 0.5 if town >= moved else 0.2 if year == 2023 else 0.8
            rows += [(year, "SP", town, 1, "Municipal", 1, int(rng.random() < chance)) for _ in range(rng.randint(8, 40))]
    # All literate in both years; one year only; no network.
    rows += [(year, "SP", 100, 1, "Estadual", 1, 1) for year in (2023, 2024)]
    return [*rows, (2023, "SP", 101, 1, "Estadual", 1, 1), (2023, "SP", 102, 1, None, 1, 1), (2024, "SP", 102, 1, None, 1, 0)]


@pytest.mark.parametrize("moved", [0, 1, 6, 30])
def test_rate_changes_against_sorted_p_values(spark, moved):
    rows, want = _networks(moved, moved), {}
    for town, network in {(r[2], r[4]) for r in rows if r[4]}:
        years = [[r[6] for r in rows if r[2] == town and r[4] == network and r[0] == year] for year in (2023, 2024)]
        if all(years):
            (n1, h1), (n2, h2) = ((len(y), sum(y)) for y in years)
            p = (h1 + h2) / (n1 + n2)
            z = 0.0 if p in (0, 1) else (h2 / n2 - h1 / n1) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
            want[town] = (n1, n2, z, math.erfc(abs(z) / math.sqrt(2)))
    ordered = sorted(w[3] for w in want.values())
    accepted = [p for i, p in enumerate(ordered, 1) if p <= 0.05 * i / len(ordered)]
    got = {r.id_municipio: r for r in inference.rate_changes(spark.createDataFrame(rows, PUPILS)).collect()}
    assert got.keys() == want.keys() and 101 not in got and 102 not in got
    for town, (n1, n2, z, p) in want.items():
        r = got[town]
        assert (r.alunos_2023, r.alunos_2024) == (n1, n2) and r.z == pytest.approx(z) and r.p_valor == pytest.approx(p)
        assert r.significativo == (bool(accepted) and p <= accepted[-1])


def test_no_pupils(spark):
    none = spark.createDataFrame([], PUPILS)
    assert inference.rate_changes(none).count() == 0 and inference.school_forecast(none).count() == 0


def test_school_forecast_learns_from_the_earlier_year_alone(spark):
    rng, rows = random.Random(5), []
    for school in range(120):
        chance = min(0.95, max(0.05, rng.gauss(0.3 + 0.4 * (school % 2), 0.1)))
        for year in (2023, 2024):
            rows += [(year, "SP", school % 6, school, "Municipal", 1, int(rng.random() < chance)) for _ in range(rng.randint(5, 30))]
    # A school and a state without earlier results, and one without a municipality.
    rows += [(2024, "SP", 1, 900, "Municipal", 1, 1), (2024, "RJ", 90, 901, None, None, 0), (2023, None, None, 902, None, 1, 1), (2024, None, None, 902, None, 1, 1)]
    pupils = spark.createDataFrame(rows, PUPILS)
    got = inference.school_forecast(pupils).collect()
    chances = {r.id_escola: r.probabilidade for r in got}
    assert len(got) == len(chances) == 123 and all(0 <= p <= 1 for p in chances.values())
    tested = [r for r in rows if r[0] == 2024]
    constant = sum(r[6] for r in rows if r[0] == 2023) / sum(r[0] == 2023 for r in rows)
    error = sum((chances[r[3]] - r[6]) ** 2 for r in tested)
    assert error < 0.9 * sum((constant - r[6]) ** 2 for r in tested)
    assert chances[901] == pytest.approx(constant)
    # Other results in 2024 leave the forecast as it was.
    turned = pupils.withColumn("in_alfabetizado", F.when(F.col("ano") == 2024, 1 - F.col("in_alfabetizado")).otherwise(F.col("in_alfabetizado")))
    assert {r.id_escola: r.probabilidade for r in inference.school_forecast(turned).collect()} == pytest.approx(chances)


def test_column_profile_of_odd_columns(spark):
    rows = [(1, "a", 0.5), (1, "A", None), (None, "a ", -2.0), (3, None, 0.5)]
    got = profile.column_profile(spark.createDataFrame(rows, "`n.x` bigint, t string, d double")).collect()
    assert [tuple(r) for r in got] == [("n.x", "bigint", 4, 1, 2, 1.0, 3.0), ("t", "string", 4, 1, 3, None, None), ("d", "double", 4, 1, 2, -2.0, 0.5)]
    empty = profile.column_profile(spark.createDataFrame([], "n bigint, t string")).collect()
    assert [tuple(r) for r in empty] == [("n", "bigint", 0, 0, 0, None, None), ("t", "string", 0, 0, 0, None, None)]


def test_lake_profile_matches_statements(spark, fresh_lake):
    source = support.source("sf0.001")
    got = profile.lake_column_profile(spark, source).collect()
    assert len({(r.layer, r.table_name) for r in got}) == 17
    statements = {
        ("bronze", "alunos"): bronze.BRONZE_ALUNOS_SQL, ("silver", "integrado"): silver.INTEGRADO_SQL,
        ("gold", "indicadores_uf"): gold.STATE_INDICATORS_SQL, ("gold", "evolucao_temporal"): gold.YEAR_COMPARISON_SQL,
    }
    con = support.duck(source)
    for (layer, table), sql in statements.items():
        rows = [r for r in got if (r.layer, r.table_name) == (layer, table)]
        columns = [d[0] for d in con.execute(sql).description if d[0] != "year"]
        assert sorted(r.coluna for r in rows) == sorted(columns)
        for r in rows:
            ends = f'CAST(MIN("{r.coluna}") AS DOUBLE), CAST(MAX("{r.coluna}") AS DOUBLE)' if r.tipo != "string" else "NULL, NULL"
            want = con.execute(f'SELECT COUNT(*), COUNT(*) - COUNT("{r.coluna}"), COUNT(DISTINCT "{r.coluna}"), {ends} FROM ({sql})').fetchone()
            assert (r.linhas, r.nulos, r.distintos, r.minimo, r.maximo) == want, (layer, table, r.coluna)


def test_column_profile_reads_one_column_at_a_time(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, "b")], "n bigint, t string").write.parquet(str(tmp_path / "t"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        profile.column_profile(spark.read.parquet(str(tmp_path / "t"))).explain("formatted")
    assert "Expand" not in out.getvalue()
    assert sorted(re.findall("ReadSchema: (.*)", out.getvalue())) == ["struct<n:bigint>", "struct<t:string>"]
