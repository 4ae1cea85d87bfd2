"""Physical plans: broadcasts where sizes are checked, pruned scans, no Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from letrado.operators.dedup import dedup_rows
from letrado.plans import audit, gold, indicators, silver
from letrado.sources.tables import scan_years
from tests import support

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def src():
    return support.source("sf0.001")


def test_integration_is_a_null_safe_broadcast_join(spark, src):
    plan = _plan(silver.integrated(spark, src))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "isnull(" in plan  # null-safe keys


def test_gold_reads_pupils_once_and_runs_no_python(spark, src):
    g = gold.gold_tables(spark, src)
    for df in (g.indicadores_municipio, g.indicadores_uf, g.evolucao_temporal, g.indicadores_rede):
        df.collect()
        plan = _plan(df)
        assert "alunos.parquet" not in plan  # the checkpointed parts are read instead
        assert not any(node in plan for node in PYTHON_NODES)


def test_indicators_run_no_python(spark, src):
    for job in (indicators.rate_rollup_job, indicators.item_response_distribution, indicators.top_improvers_by_network):
        df = job(spark, src)
        df.collect()
        assert not any(node in _plan(df) for node in PYTHON_NODES)


def test_year_scan_prunes_partitions(spark, src, fresh_lake):
    out = silver.silver_uf(spark, src)
    # The table's folder holds one folder per version, which holds the years.
    path = out.inputFiles()[0].split("/year=")[0].rsplit("/", 1)[0]
    plan = _plan(scan_years(spark, path, [2023]))
    assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters: [year" in plan
    assert "2023" in plan.split("PartitionFilters:")[1].split("\n")[0]


def test_lookup_reads_two_columns(spark, src):
    df = audit.municipalities_by_state(spark, src)
    df.collect()
    plan = _plan(df)
    assert "ReadSchema: struct<SG_UF:string,CO_MUNICIPIO:bigint>" in plan


def test_official_figures_join_the_aggregated_parts(spark, src):
    s = silver.silver_tables(spark, src)
    lines = _plan(gold.joined_parts(s.alunos, s.municipio), "simple").splitlines()
    join = next(i for i, line in enumerate(lines) if "HashJoin" in line or "SortMergeJoin" in line)
    # The join's first input is the aggregate of pupils, not the pupil rows.
    assert "HashAggregate(keys=[ano" in lines[join + 1]


def test_repeated_rows_are_compared_after_one_shuffle(spark):
    rows = spark.createDataFrame([(1, 0.0, "a"), (1, -0.0, "a"), (None, None, None), (None, None, None), (2, 1.5, "b")], "`n.x` bigint, d double, t string")
    distinct = dedup_rows(rows)
    plan = _plan(distinct, "simple")
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert distinct.count() == 3


def test_pupils_are_routed_without_sorting_them(spark, tmp_path, monkeypatch):
    schema = (
        "ID_ALUNO bigint, NU_ANO_AVALIACAO bigint, SG_UF string, CO_MUNICIPIO bigint, TP_DEPENDENCIA bigint, "
        "IN_PRESENCA_LP bigint, VL_PROFICIENCIA_LP double, IN_ALFABETIZADO double"
    )
    rows = [(1, 2023, "SP", 1, 3, 1, 800.0, 1.0), (2, 2023, " ", 1, 3, 1, 800.0, 1.0), (3, 2024, "SP", 1, 3, 1, 700.0, 1.0)]
    raw = spark.createDataFrame(rows, schema)

    def refused(*columns):
        raise AssertionError("a write partitioned by a column sorts the rows of each task")

    monkeypatch.setattr(type(raw.write), "partitionBy", refused)
    assert audit.route_students(raw, str(tmp_path)) == {"valid": 1, "quarantined": 2}
    stored = spark.read.parquet(str(tmp_path)).collect()
    assert {(r.ID_ALUNO, r.status, r.reason) for r in stored} == {(1, "valid", None), (2, "quarantined", "state"), (3, "quarantined", "flag_score")}


def test_answers_are_counted_from_rows_compared_after_the_shuffle(spark, src):
    plan = _plan(indicators.item_response_distribution(spark, src), "simple")
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")


def test_flags_are_checked_on_rows_compared_after_the_shuffle(spark, src):
    plan = _plan(audit.literacy_flag_consistency(spark, src), "simple")
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")
