"""Each job against its plain-SQL statement, run on DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from letrado.operators.joins import JoinFanOutError
from letrado.plans import audit, bronze, gold, indicators, models, pipeline, silver
from letrado.streaming import jobs as stream_jobs
from letrado.streaming import results, running, serving
from tests import support

CASES = [
    ("bronze_alunos", bronze.bronze_alunos, bronze.BRONZE_ALUNOS_SQL),
    ("bronze_uf", bronze.bronze_uf, bronze.BRONZE_UF_SQL),
    ("bronze_municipio", bronze.bronze_municipio, bronze.BRONZE_MUNICIPIO_SQL),
    ("bronze_meta_municipio", bronze.bronze_meta_municipio, bronze.BRONZE_META_MUNICIPIO_SQL),
    ("bronze_meta_uf", bronze.bronze_meta_uf, bronze.BRONZE_META_UF_SQL),
    ("bronze_meta_brasil", bronze.bronze_meta_brasil, bronze.BRONZE_META_BRASIL_SQL),
    ("silver_alunos", silver.silver_alunos, silver.SILVER_ALUNOS_SQL),
    ("silver_uf", silver.silver_uf, silver.SILVER_UF_SQL),
    ("silver_municipio", silver.silver_municipio, silver.SILVER_MUNICIPIO_SQL),
    ("silver_meta_municipio", silver.silver_meta_municipio, silver.SILVER_META_MUNICIPIO_SQL),
    ("silver_meta_uf", silver.silver_meta_uf, silver.SILVER_META_UF_SQL),
    ("silver_meta_brasil", silver.silver_meta_brasil, silver.SILVER_META_BRASIL_SQL),
    ("silver_integrado", silver.silver_integrado, silver.INTEGRADO_SQL),
    ("integration_fanout_check", silver.integration_fanout_check, silver.INTEGRATION_FANOUT_SQL),
    ("cleaning_funnel", silver.cleaning_funnel, silver.CLEANING_FUNNEL_SQL),
    ("gold_indicadores_municipio", gold.gold_indicadores_municipio, gold.MUNICIPAL_INDICATORS_SQL),
    ("gold_indicadores_uf", gold.gold_indicadores_uf, gold.STATE_INDICATORS_SQL),
    ("gold_evolucao_temporal", gold.gold_evolucao_temporal, gold.YEAR_COMPARISON_SQL),
    ("gold_indicadores_rede", gold.gold_indicadores_rede, gold.NETWORK_INDICATORS_SQL),
    ("gold_summary_counts", gold.gold_summary_counts, gold.SUMMARY_COUNTS_SQL),
    ("predict_rate_next_year", models.predict_rate_next_year, models.TREND_SQL),
    ("lakehouse_refresh", pipeline.lakehouse_refresh, pipeline.LAKEHOUSE_REFRESH_SQL),
    ("add_assessment_year", pipeline.add_assessment_year, pipeline.ADD_ASSESSMENT_YEAR_SQL),
    ("compact_streaming_partitions", serving.compact_streaming_partitions, stream_jobs.EVENT_SQL["compact_streaming_partitions"]),
    ("events_upsert_students", serving.events_upsert_students, stream_jobs.EVENT_SQL["events_upsert_students"]),
]

_INDICATOR_JOBS = {
    "school_indicators": indicators.school_indicators_job,
    "state_rate_ranking": indicators.state_rate_ranking,
    "municipal_rank_within_state": indicators.municipal_rank_within_state,
    "worst_gap_municipalities": indicators.worst_gap_municipalities,
    "top_improvers_by_network": indicators.top_improvers_by_network,
    "persistent_risk_municipalities": indicators.persistent_risk_municipalities,
    "students_in_risk_municipalities": indicators.students_in_risk_municipalities,
    "target_attainment_by_state": indicators.target_attainment_by_state,
    "network_gap_by_municipality": indicators.network_gap_by_municipality,
    "state_year_change": indicators.state_year_change_job,
    "rate_rollup": indicators.rate_rollup_job,
    "score_distribution_by_network": indicators.score_distribution_by_network,
    "network_share_by_state": indicators.network_share_by_state,
    "state_rate_dispersion": indicators.state_rate_dispersion,
    "distinct_students_by_year": indicators.distinct_students_by_year,
    "level_share_check": indicators.level_share_check,
    "location_gap_by_state": indicators.location_gap_by_state,
    "weighted_rate_by_state": indicators.weighted_rate_by_state,
    "item_response_distribution": indicators.item_response_distribution,
    "national_target_gap": indicators.national_target_gap_job,
    "official_rate_reconciliation": indicators.official_rate_reconciliation,
    "state_official_reconciliation": indicators.state_official_reconciliation_job,
    "municipal_targets_long": indicators.municipal_targets_long,
    "extraordinary_effort_municipalities": indicators.extraordinary_effort_municipalities,
    "participation_by_municipality": indicators.participation_by_municipality,
    "score_inequality_by_level": indicators.score_inequality_by_level,
    "school_year_change": indicators.school_year_change_job,
    "municipal_target_trajectory": indicators.municipal_target_trajectory,
    "school_network_inequality": indicators.school_network_inequality_job,
    "answer_pattern_by_score_band": indicators.answer_pattern_by_score_band,
}
CASES += [(n, fn, indicators.INDICATOR_SQL[n]) for n, fn in _INDICATOR_JOBS.items()]
CASES += [(n, getattr(audit, n), sql) for n, sql in audit.AUDIT_SQL.items()]
CASES += [
    (n, getattr(stream_jobs, n), sql)
    for n, sql in stream_jobs.EVENT_SQL.items()
    if n not in ("compact_streaming_partitions", "events_upsert_students", "stream_running_rate_by_state")
]
CASES += [
    ("stream_running_rate_by_state", running.stream_running_rate_by_state, stream_jobs.EVENT_SQL["stream_running_rate_by_state"]),
    ("stream_risk_alerts", running.stream_risk_alerts, running.RISK_ALERTS_SQL),
]


CASES += [(n, getattr(results, n), sql) for n, sql in results.RESULT_SQL.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "odd_with_flags"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, fresh_lake, scale, name, job, sql):
    if not os.path.isdir(support.source("odd" if scale.startswith("odd") else scale)):
        pytest.skip(f"no {scale} tables in the test data folder")
    src = support.odd_with_flags() if scale == "odd_with_flags" else support.source(scale)
    con = support.duck(src)
    try:
        df = job(spark, src)
        got = df.collect()
    except JoinFanOutError:
        # Integration refuses a join that multiplies pupil rows.
        assert support.fanout_surplus(src) > 0
        return
    except Exception as exc:
        # Cleaning refuses present pupils without a literacy flag: a job that
        # reads cleaned pupils must fail on such input, and only then.
        assert "in_alfabetizado is null" in str(exc), exc
        assert support.missing_flags(src) > 0
        return
    support.assert_same_bag(df, con, sql, rows=got)
