"""A hand-worked lake: fifteen pupils and a few official rows, with every gold value checked."""

from __future__ import annotations

import os
import tempfile

import pytest

from letrado import schemas
from letrado.operators.joins import JoinFanOutError
from letrado.plans import gold, silver

# Made-up pupils, all in state AA, grade 2:
# (year, municipality, network, id, present, score, literate)
PUPILS = [
    (2023, 101, 3, 1, 1, 750.0, 1.0),
    (2023, 101, 3, 2, 1, 700.0, 0.0),
    (2023, 101, 3, 3, 1, 720.0, 0.0),
    (2023, 101, 3, 3, 1, 720.0, 0.0),  # exact repeat
    (2024, 101, 3, 1, 1, 760.0, 1.0),
    (2024, 101, 3, 2, 1, 743.0, 1.0),  # on the cutoff
    (2024, 101, 3, 3, 1, None, 0.0),  # in the rate, not in the mean
    (2024, 102, 3, 4, 1, 800.0, 1.0),
    (2024, 102, 3, 5, 1, 600.0, 0.0),  # rate exactly 50
    (2024, 101, 2, 5, 1, 690.0, 0.0),  # repeated pupil key
    (2024, 101, 1, 6, 1, 810.0, 1.0),  # federal: in gold, not in the public aggregate
    (2024, 101, 4, 7, 1, 820.0, 1.0),  # private: dropped
    (2024, 101, 9, 8, 1, 730.0, 0.0),  # unknown network: in silver, in no gold table
    (2024, 101, 3, 9, 0, None, None),  # absent: dropped before the cast
    (2022, 101, 3, 10, 1, 770.0, 1.0),  # outside the years
]


def _levels(n=9):
    return [None] * n


def build_lake(spark, extra_municipio=()):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    alunos = [
        (i, y, "AA", m, 900 + i, net, 1, 2, p, 1 if p else None, s, f, 1.0, "AB")
        for (y, m, net, i, p, s, f) in PUPILS
    ]
    municipio = [
        (2023, "AA", 101, 3, 33.0, None, *_levels()),
        (2024, "AA", 101, 3, 67.0, None, *_levels()),
        (2024, "AA", 101, 0, 1.0, None, *_levels()),
        (2024, "AA", 101, 6, 55.0, None, *_levels()),
        *extra_municipio,
    ]
    uf = [
        (2024, "AA", 5, 51.0, None, *_levels()),
        (2024, "AA", 3, 61.0, None, *_levels()),
        (2024, "AA", 0, 1.0, None, *_levels()),
    ]
    meta_mun = [
        (2023, "AA", 101, "Municipal", 30.0, None, None, None, None, None, 80),
        (2024, "AA", 101, "Municipal", 60.0, None, None, None, None, None, 80),
    ]
    meta_uf = [(2024, "AA", "Pública", 55.0, None, None, None, None, None, 80.0)]
    meta_br = [(2024, "Pública", 60.0, None, None, None, None, None, 80)]
    for name, rows in [
        ("alunos", alunos), ("municipio", municipio), ("uf", uf),
        ("meta_alfabetizacao_municipio", meta_mun), ("meta_alfabetizacao_uf", meta_uf),
        ("meta_alfabetizacao_brasil", meta_br),
    ]:
        spark.createDataFrame(rows, schemas.RAW[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def lake(spark):
    return build_lake(spark)


def test_cleaning_counts(spark, lake):
    f = {r.step: r.rows for r in silver.cleaning_funnel(spark, lake).collect()}
    assert f == {"raw": 15, "bronze": 14, "not_private": 13, "present": 12, "distinct": 11, "integrated": 11}


def test_null_network_matches_null_network(spark, lake):
    s = silver.silver_tables(spark, lake)
    rows = silver.integrate(s.alunos, s.municipio).where("id_aluno = 8").collect()
    assert [(r.rede, r.mun_taxa_alfabetizacao) for r in rows] == [(None, 55.0)]


def test_municipal_indicators(spark, lake):
    rows = gold.gold_tables(spark, lake).indicadores_municipio.collect()
    got = {
        (r.ano, r.id_municipio, r.rede): (
            r.taxa_real_calculada, r.media_proficiencia_lp, r.total_alunos_avaliados, r.mun_taxa_alfabetizacao,
            r.gap_meta_2024, r.flag_risco, r.crescimento_anual_necessario,
        )
        for r in rows
    }
    assert got == {
        (2023, 101, "Municipal"): (33.33, 723.33, 3, 33.0, 3.33, 1, 6.67),
        (2024, 101, "Municipal"): (66.67, 751.5, 3, 67.0, 6.67, 0, 2.22),
        (2024, 101, "Estadual"): (0.0, 690.0, 1, None, None, 1, None),
        (2024, 101, "Federal"): (100.0, 810.0, 1, None, None, 0, None),
        (2024, 102, "Municipal"): (50.0, 700.0, 2, None, None, 0, None),
    }


def test_state_indicators(spark, lake):
    rows = gold.gold_tables(spark, lake).indicadores_uf.collect()
    got = {
        (r.ano, r.rede): (r.taxa_real_calculada, r.media_proficiencia_lp, r.total_alunos_avaliados, r.uf_taxa_alfabetizacao, r.gap_meta_2024, r.desigualdade_interna)
        for r in rows
    }
    assert got == {
        (2023, "Municipal"): (33.33, 723.33, 3, None, None, 0.0),
        (2023, "Pública"): (33.33, 723.33, 3, None, None, None),
        (2024, "Estadual"): (0.0, 690.0, 1, None, None, 0.0),
        (2024, "Federal"): (100.0, 810.0, 1, None, None, 0.0),
        (2024, "Municipal"): (60.0, 725.75, 5, 61.0, None, 16.67),
        (2024, "Pública"): (50.0, 718.6, 6, 51.0, -5.0, None),
    }


def test_year_comparison_uses_rounded_rates(spark, lake):
    rows = gold.gold_tables(spark, lake).evolucao_temporal.collect()
    got = {(r.id_municipio, r.rede): (r.taxa_2023, r.taxa_2024, r.meta_mun_alf_2024, r.variacao, r.atingiu_meta_2023, r.atingiu_meta_2024, r.melhorou) for r in rows}
    assert got == {
        (101, "Municipal"): (33.33, 66.67, 60.0, 33.34, 0, 1, 1),
        (101, "Estadual"): (None, 0.0, None, None, 0, 0, 0),
        (101, "Federal"): (None, 100.0, None, None, 0, 0, 0),
        (102, "Municipal"): (None, 50.0, None, None, 0, 0, 0),
    }


def test_network_indicators(spark, lake):
    rows = gold.gold_tables(spark, lake).indicadores_rede.collect()
    assert {(r.ano, r.rede): r.total_alunos_avaliados for r in rows} == {
        (2023, "Municipal"): 3, (2024, "Municipal"): 5, (2024, "Estadual"): 1, (2024, "Federal"): 1,
    }


def test_public_count_is_state_plus_municipal(spark, lake):
    rows = {(r.ano, r.rede): r.total_alunos_avaliados for r in gold.gold_tables(spark, lake).indicadores_uf.collect()}
    for year in (2023, 2024):
        assert rows[(year, "Pública")] == rows.get((year, "Estadual"), 0) + rows.get((year, "Municipal"), 0)


def test_integration_refuses_a_fanout(spark):
    # A second official row for the unknown network: pupil 8 would match twice.
    extra = [(2024, "AA", 101, 7, 56.0, None, *_levels())]
    folder = build_lake(spark, extra)
    with pytest.raises(JoinFanOutError) as err:
        silver.silver_integrado(spark, folder)
    assert (err.value.expected, err.value.actual) == (11, 12)


def test_rerun_leaves_same_tables(spark, lake):
    first = sorted(map(tuple, gold.gold_indicadores_municipio(spark, lake).collect()), key=str)
    second = sorted(map(tuple, gold.gold_indicadores_municipio(spark, lake).collect()), key=str)
    assert first == second and len(first) == 5


def test_csv_exports_land_like_parquet(spark, lake):
    import tempfile as _tf

    from letrado.plans import bronze
    from letrado.plans.lake import Lake

    csv_dir = _tf.mkdtemp(prefix="run-", dir="/tmp")
    for name in schemas.RAW:
        df = spark.read.parquet(os.path.join(lake, f"{name}.parquet"))
        df.select(*reversed(df.columns)).write.option("header", True).option("escape", '"').csv(os.path.join(csv_dir, f"{name}.csv"))
    out = Lake(_tf.mkdtemp(prefix="run-", dir="/tmp"))
    written = bronze.land_csv_exports(spark, csv_dir, out)
    assert written["alunos"] == {2023: 4, 2024: 10}
    landed = bronze.read_bronze(spark, out.path("bronze", "alunos"), schemas.ALUNOS)
    expected = bronze.land_years(spark.read.parquet(os.path.join(lake, "alunos.parquet")), "NU_ANO_AVALIACAO")
    assert sorted(map(tuple, landed.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
