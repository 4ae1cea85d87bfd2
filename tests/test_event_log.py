"""The event log as a folder of part files, with old files, and the rules for reading messages."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from letrado import schemas
from letrado.functions.expressions import arrival_month, arrival_stamp, arrival_year
from letrado.plans import indicators, models, silver
from letrado.streaming import events as ev
from letrado.streaming import jobs, serving

NOW = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)


def log(spark, payloads, first=0, when=NOW):
    rows = [(first + i, None, p, when, when) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.EVENT_MESSAGES)


def test_folder_table_and_old_second_delivery(spark, tmp_path):
    source, out, progress = (str(tmp_path / x) for x in ("raw", "landed", "progress"))
    log(spark, ['{"SG_UF":"SP"}'] * 5).repartition(3).write.parquet(f"{source}/eventos_avaliacao.parquet")
    assert ev.read_event_log(spark, source).count() == 5
    jobs.land_events(ev.read_event_stream(spark, source), out, progress)
    assert jobs.read_landed(spark, out).count() == 5
    late = f"{source}/eventos_avaliacao_2.parquet"
    log(spark, ['{"SG_UF":"RJ"}'] * 4, first=5).coalesce(1).write.parquet(late)
    for name in os.listdir(late):
        os.utime(f"{late}/{name}", (1_000_000_000, 1_000_000_000))
    jobs.land_events(ev.read_event_stream(spark, source), out, progress)
    assert sorted(r.seq for r in jobs.read_landed(spark, out).collect()) == list(range(9))


# Deliberately odd messages, made up for this test: payload, readable, state, score.
MESSAGES = [
    ('{"SG_UF":"SP","VL_PROFICIENCIA_LP":700}', True, "SP", 700.0),
    ('{"a":1}xyz', False, None, None),
    ('{"a":1}{"b":2}', False, None, None),
    ('{"a":1},{"b":2}', False, None, None),
    ("{'SG_UF':'SP'}", False, None, None),
    ("[1]", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
    ('{"VL_PROFICIENCIA_LP":"1E3"}', True, None, None),
    ('{"VL_PROFICIENCIA_LP":1E3}', True, None, 1000.0),
    ('{"VL_PROFICIENCIA_LP":"12\\n"}', True, None, None),
    ('{"VL_PROFICIENCIA_LP":"12.5"}', True, None, 12.5),
    ('{"X":{"SG_UF":"a"},"SG_UF":12}', True, None, None),
    ('{"SG_UF":"12"}', True, "12", None),
    ('{"SG_UF":"SP"}}', False, None, None),
    ('{"SG_UF":"A","SG_UF":"B"}', True, "B", None),
]


def test_reading_rules(spark):
    got = ev.parse_messages(log(spark, [m[0] for m in MESSAGES])).orderBy("seq").collect()
    assert [(r.readable, r.SG_UF, r.VL_PROFICIENCIA_LP) for r in got] == [m[1:] for m in MESSAGES]


def test_arrival_columns(spark):
    (row,) = log(spark, ["x"]).select(*[f("recebido_em") for f in (arrival_year, arrival_month, arrival_stamp)]).collect()
    assert tuple(row) == (2026, "03", "20260305_120000_000000")


def test_each_message_is_parsed_once(spark):
    plan = ev.parse_messages(log(spark, ["{}"]).checkpoint())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1 and "from_json" not in plan


def test_state_with_line_break_is_set_aside(spark):
    full = '{"NU_ANO_AVALIACAO":2025,"SG_UF":"%s","CO_MUNICIPIO":1,"ID_ALUNO":2,"ID_ESCOLA":3,"VL_PROFICIENCIA_LP":800,"IN_ALFABETIZADO":1}'
    parsed = ev.parse_messages(log(spark, [full % "SP\\n", full % "SP"]))
    assert [r.reason for r in ev.with_quarantine_reason(parsed).orderBy("seq").collect()] == ["bad_state", None]


def test_redelivery_shares(spark):
    a, b = '{"ORIGEM":"x"}', '{"ORIGEM":7}'
    april = NOW.replace(month=4)
    rows = log(spark, [a, a, b]).unionByName(log(spark, [a, b, "broken"], first=3, when=april).withColumn("produzido_em", ev.F.lit(NOW)))
    got = {(r.origem, r.month): (r.mensagens, r.reenviadas, r.share) for r in jobs.redelivery_shares(rows).collect()}
    assert got == {("x", "03"): (2, 1, 50.0), ("x", "04"): (1, 1, 100.0), (None, "03"): (1, 0, 0.0), (None, "04"): (1, 1, 100.0)}


PUPIL = "id_aluno bigint, ano bigint, sigla_uf string, id_municipio bigint, id_escola bigint, rede string, vl_proficiencia_lp double, in_alfabetizado bigint, origem string"


def test_merge_rewrites_only_years_with_updates(spark, tmp_path):
    path = str(tmp_path / "pupils")
    stored = [(1, 2023, "SP", 1, 1, "Municipal", 700.0, 0, "lote"), (1, 2024, "SP", 1, 1, "Municipal", 700.0, 0, "lote"), (1, 2024, "SP", 1, 2, "Municipal", 710.0, 0, "lote"), (2, 2024, "SP", 1, 1, None, 800.0, 1, "lote")]
    spark.createDataFrame(stored, PUPIL).write.partitionBy("ano").parquet(path)
    before = sorted(os.listdir(f"{path}/ano=2023"))
    news = [(1, 2024, "SP", 1, 1, None, 750.0, 1, "evento"), (3, 2024, "RJ", 2, 5, None, 600.0, 0, "evento"), (3, 2025, "RJ", 2, 5, None, 650.0, 0, "evento")]
    updates = spark.createDataFrame(news, PUPIL)
    want = sorted([stored[0], stored[3], *news], key=str)
    for _ in range(2):  # the second merge is a replay
        assert serving.merge_into_stored(spark, path, updates) == [2024, 2025]
        rows = spark.read.schema(serving.STORED_PUPILS).parquet(path).select(*serving.UPSERT_COLUMNS).collect()
        assert sorted(map(tuple, rows), key=str) == want
    assert sorted(os.listdir(f"{path}/ano=2023")) == before


RAW = {"silver_alunos": "alunos", "silver_uf": "uf", "silver_municipio": "municipio", "silver_meta_municipio": "meta_alfabetizacao_municipio", "silver_meta_uf": "meta_alfabetizacao_uf", "silver_meta_brasil": "meta_alfabetizacao_brasil"}


@pytest.mark.parametrize("job", RAW)
def test_cleaning_that_leaves_no_row(spark, fresh_lake, tmp_path, job):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{RAW[job]}.parquet")
    target = str(tmp_path / f"{RAW[job]}.parquet")
    raw = spark.read.parquet(source)
    raw.write.parquet(target)
    assert getattr(silver, job)(spark, str(tmp_path)).count() > 0
    raw.limit(0).write.mode("overwrite").parquet(target)
    assert getattr(silver, job)(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("points", [[], [(1, 50.0, 5.0, 1.0), (2, 50.0, 5.0, 1.0)]])
def test_clusters_of_none_and_of_one_distinct_point(spark, points):
    df = spark.createDataFrame(points, "id_municipio bigint, " + ", ".join(f"{f} double" for f in models.CLUSTER_FEATURES))
    assert [r.cluster for r in models.kmeans_fixed_point(df).collect()] == [0] * len(points)


def test_equity_gaps_by_hand(spark):
    rows = [(2024, 1, 1, "Estadual", 1), (2024, 1, 2, "Municipal", 0), (2024, 2, 1, "Municipal", 1), (2024, 2, 1, None, 0), (2024, 3, 2, "Estadual", 0), (2024, 3, 1, "Municipal", 1)]
    pupils = spark.createDataFrame(rows, "ano bigint, id_municipio bigint, tp_localizacao bigint, rede string, in_alfabetizado bigint")
    got = {r.id_municipio: tuple(r)[2:] for r in indicators.equity_gaps(pupils).collect()}
    assert got == {
        1: (100.0, 0.0, 100.0, 100.0, 0.0, 100.0, 100.0, 1),
        2: (50.0, None, None, None, 100.0, None, None, None),
        3: (100.0, 0.0, 100.0, 0.0, 100.0, -100.0, 100.0, 1),
    }
