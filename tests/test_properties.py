"""Properties: idempotent cleaning, independence from partitioning, stable reruns, rounding."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from letrado.functions.expressions import round2
from letrado.operators.dedup import dedup_rows
from letrado.plans import gold, pipeline, silver
from letrado.plans.lake import Lake
from letrado.sources.tables import scan_years
from tests import support


def _bag(df):
    return support.bag([tuple(r) for r in df.collect()])


def test_dedup_is_idempotent(spark):
    s = silver.silver_tables(spark, support.source("sf0.001"))
    once = dedup_rows(s.alunos)
    assert _bag(dedup_rows(once)) == _bag(once)


def test_gold_does_not_depend_on_partitioning(spark):
    src = support.source("sf0.001")
    s = silver.silver_tables(spark, src)
    integ = silver.integrate(s.alunos, s.municipio)
    a = gold.gold_from_parts(gold.stored_parts(gold.joined_parts(s.alunos, s.municipio)), s.meta_municipio, s.uf, s.meta_uf)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = integ.repartition(13, F.rand(seed=3))
        b = gold.gold_from_parts(gold.stored_parts(gold.integrated_parts(shuffled)), s.meta_municipio, s.uf, s.meta_uf)
        for name in ("indicadores_municipio", "indicadores_uf", "evolucao_temporal", "indicadores_rede"):
            assert _bag(getattr(a, name)) == _bag(getattr(b, name)), name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_refresh_twice_gives_same_tables(spark, fresh_lake):
    src = support.source("sf0.001")
    first = _bag(pipeline.lakehouse_refresh(spark, src))
    lake = Lake.for_source(spark, src)
    gold_first = _bag(scan_years(spark, lake.path("gold", "indicadores_uf"), [2023, 2024]))
    second = _bag(pipeline.lakehouse_refresh(spark, src))
    assert first == second and len(first) == 33
    assert _bag(scan_years(spark, lake.path("gold", "indicadores_uf"), [2023, 2024])) == gold_first


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-200_000, max_value=200_000), min_size=1, max_size=40))
def test_round2_equals_numpy_on_three_decimals(spark, thousandths):
    values = [v / 1000 for v in thousandths]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(round2("x")).collect()]
    assert got == [float(np.round(v, 2)) + 0.0 for v in values]
