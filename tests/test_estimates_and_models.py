"""Approximate aggregates against exact answers, and the models' defining properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from letrado.plans import estimates, gold, models
from letrado.plans.silver import integrated, silver_tables
from letrado.streaming import jobs
from tests import support


@pytest.fixture(scope="module")
def src():
    return support.source("sf0.01")


def test_approx_distinct_within_five_percent(spark, src):
    alunos = silver_tables(spark, src).alunos
    exact = {(r.ano, r.sigla_uf): r.n for r in alunos.where("sigla_uf IS NOT NULL").groupBy("ano", "sigla_uf").agg(F.count_distinct("id_aluno").alias("n")).collect()}
    approx = {(r.ano, r.sigla_uf): r.alunos_distintos_aprox for r in estimates.approx_distinct_students_by_state(spark, src).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def _rank_window_ok(values, answer, q, tol):
    values = sorted(values)
    n = len(values)
    lo = max(1, math.floor((q - tol) * n))
    hi = min(n, math.ceil((q + tol) * n))
    return answer in values[lo - 1:hi]


def test_approx_median_rank_error(spark, src):
    i = integrated(spark, src).where("ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IS NOT NULL AND vl_proficiencia_lp IS NOT NULL")
    groups = {}
    for r in i.select("ano", "id_municipio", "rede", "vl_proficiencia_lp").collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    out = estimates.approx_median_score_by_municipality(spark, src).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.ano, r.id_municipio, r.rede)]
        assert r.n == len(vals)
        assert _rank_window_ok(vals, r.mediana_aprox, 0.5, 0.01)


def test_lag_quantiles_rank_error(spark, src):
    from letrado.streaming import events as ev

    log = ev.read_event_log(spark, src).where("produzido_em IS NOT NULL").withColumn("d", ev.delay_seconds())
    rows = log.select(jobs.arrival_year("recebido_em").alias("y"), jobs.arrival_month("recebido_em").alias("m"), "d").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.y, r.m), []).append(r.d)
    for r in jobs.approx_lag_quantiles(spark, src).collect():
        vals = groups[(r.year, r.month)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_window_ok(vals, v, q, 0.01)


def test_heavy_municipalities_thresholds(spark, fresh_lake, src):
    events = jobs.stream_parse_events(spark, src).where("CO_MUNICIPIO IS NOT NULL")
    total = events.count()
    exact = {r.CO_MUNICIPIO: r.n for r in events.groupBy("CO_MUNICIPIO").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.CO_MUNICIPIO: r.eventos_aprox for r in jobs.approx_top_municipalities_by_events(spark, src).collect()}
    for m, n in exact.items():
        if n >= 0.01 * total:
            assert m in got
        if n < 0.009 * total:
            assert m not in got
    for m, v in got.items():
        assert abs(v - exact[m]) <= 0.001 * total


def test_clusters_are_a_fixed_point(spark, src):
    rows = models.cluster_municipal_vulnerability(spark, src).collect()
    feats = models.CLUSTER_FEATURES
    centres = {r.cluster: (r.c1, r.c2, r.c3) for r in rows}
    assert len(centres) == min(4, len({tuple(r[f] for f in feats) for r in rows}))
    for c, centre in centres.items():
        members = [r for r in rows if r.cluster == c]
        for j, f in enumerate(feats):
            assert math.isclose(centre[j], sum(r[f] for r in members) / len(members), rel_tol=1e-9, abs_tol=1e-9)
    for r in rows:
        d = {c: sum((r[f] - v) ** 2 for f, v in zip(feats, centre)) for c, centre in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9


def test_trend_is_least_squares(spark, src):
    rows = models.predict_rate_next_year(spark, src).collect()
    xs = [r.taxa_2023 for r in rows]
    ys = [r.taxa_2024 for r in rows]
    n = len(rows)
    mx, my = sum(xs) / n, sum(ys) / n
    b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    a = my - b * mx
    assert rows[0].n == n
    assert math.isclose(rows[0].b, b, rel_tol=1e-9) and math.isclose(rows[0].a, a, rel_tol=1e-7, abs_tol=1e-9)
    for r in rows:
        assert math.isclose(r.previsao_2025, r.a + r.b * r.taxa_2024, rel_tol=1e-12)


def test_flat_trend_has_zero_slope(spark):
    # Made-up rates with no spread in 2023.
    df = spark.createDataFrame([(1, "M", 40.0, 50.0), (2, "M", 40.0, 70.0)], "id_municipio long, rede string, taxa_2023 double, taxa_2024 double")
    a, b, n = models.fit_line(df, "taxa_2023", "taxa_2024")
    assert (a, b, n) == (60.0, 0.0, 2)


def test_scenarios_cover_every_network(spark, src):
    g = gold.gold_tables(spark, src)
    proj = models.scenario_projections(g.indicadores_municipio, g.evolucao_temporal)
    assert proj.where("projecao_2030 < 0 OR projecao_2030 > 100").count() == 0
    summary = models.scenario_summary(proj).collect()
    assert {r.cenario for r in summary} == {s[0] for s in models.SCENARIOS}
    five = {r.rede: r.atingem_meta for r in summary if r.cenario == "ganho_5pp"}
    two = {r.rede: r.atingem_meta for r in summary if r.cenario == "ganho_2pp"}
    assert all(five[k] >= two[k] for k in two)


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_distinct_students_by_state,
        estimates.approx_median_score_by_municipality,
        models.cluster_municipal_vulnerability,
        models.policy_scenarios_2030,
        jobs.approx_lag_quantiles,
        jobs.approx_top_municipalities_by_events,
    ],
    ids=lambda f: f.__name__,
)
def test_jobs_without_statement_run_on_odd_rows(spark, fresh_lake, job):
    src = support.odd_with_flags()
    df = job(spark, src)
    rows = df.collect()
    assert len(rows) > 0
    key_columns = {
        "approx_distinct_students_by_state": ("ano", "sigla_uf"),
        "approx_median_score_by_municipality": ("ano", "id_municipio", "rede"),
        "cluster_municipal_vulnerability": ("id_municipio", "taxa_real_calculada", "gap_meta_2024", "crescimento_anual_necessario"),
        "policy_scenarios_2030": ("cenario", "rede"),
        "approx_lag_quantiles": ("year", "month"),
        "approx_top_municipalities_by_events": ("CO_MUNICIPIO",),
    }[job.__name__]
    keys = [tuple(r[k] for k in key_columns) for r in rows]
    assert len(keys) == len(set(keys))
