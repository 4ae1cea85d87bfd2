"""Event stream jobs on messages built here, and restarts of the landing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from letrado import schemas
from letrado.streaming import events as ev
from letrado.streaming import jobs, running

UTC = dt.timezone.utc


def _t(day, hour=12):
    return dt.datetime(2025, 1, day, hour, 0, 0, tzinfo=UTC)


# Made-up messages covering each reading rule and quarantine reason.
MESSAGES = [
    (1, "k1", '{"NU_ANO_AVALIACAO": 2025, "SG_UF": "SP", "CO_MUNICIPIO": 3550000, "ID_ALUNO": 11, "ID_ESCOLA": 21, "VL_PROFICIENCIA_LP": 743.0, "IN_ALFABETIZADO": 1}', _t(1), _t(1)),
    (2, "k2", '{"IN_ALFABETIZADO": "0", "VL_PROFICIENCIA_LP": "512.5", "ID_ESCOLA": "22", "ID_ALUNO": "12", "CO_MUNICIPIO": "3100100", "SG_UF": "MG", "NU_ANO_AVALIACAO": "2026", "OBS": "x"}', _t(2), _t(2)),
    (3, None, None, _t(3), _t(3)),
    (4, "k4", "ping", _t(3), _t(3)),
    (5, "k5", '{"NU_ANO_AVALIACAO": 2025, "SG_UF": "SP"', _t(3), _t(3)),
    (6, "k6", '{"NU_ANO_AVALIACAO": 2025.5, "SG_UF": " sp", "CO_MUNICIPIO": 1, "ID_ALUNO": 13, "ID_ESCOLA": 23, "VL_PROFICIENCIA_LP": 600, "IN_ALFABETIZADO": 0}', _t(4), _t(4)),
    (7, "k7", '{"NU_ANO_AVALIACAO": 2025, "SG_UF": " sp", "CO_MUNICIPIO": 1, "ID_ALUNO": 14, "ID_ESCOLA": 23, "VL_PROFICIENCIA_LP": 600, "IN_ALFABETIZADO": 0}', _t(4), _t(4)),
    (8, "k8", '{"NU_ANO_AVALIACAO": 2025, "SG_UF": "RJ", "CO_MUNICIPIO": 1, "ID_ALUNO": 15, "ID_ESCOLA": 23, "VL_PROFICIENCIA_LP": 9999, "IN_ALFABETIZADO": 1}', _t(5), _t(5)),
    (9, "k9", '{"NU_ANO_AVALIACAO": 2025, "SG_UF": "RJ", "CO_MUNICIPIO": 1, "ID_ALUNO": 16, "ID_ESCOLA": 23, "VL_PROFICIENCIA_LP": 800, "IN_ALFABETIZADO": 0}', _t(5), _t(9)),
    (10, "k1", '{"NU_ANO_AVALIACAO": 2025, "SG_UF": "SP", "CO_MUNICIPIO": 3550000, "ID_ALUNO": 11, "ID_ESCOLA": 21, "VL_PROFICIENCIA_LP": 743.0, "IN_ALFABETIZADO": 1}', _t(1), _t(20)),
]


def _write(spark, folder, rows, name):
    # One Parquet file per delivery, named like the event log, as a producer drops them.
    table = pa.table(
        {
            "seq": pa.array([r[0] for r in rows], pa.int64()),
            "chave": pa.array([r[1] for r in rows], pa.string()),
            "payload": pa.array([r[2] for r in rows], pa.string()),
            "produzido_em": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
            "recebido_em": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


@pytest.fixture()
def source(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(spark, folder, MESSAGES[:6], "eventos_avaliacao-part1.parquet")
    return folder


def test_parse_reads_fields_by_name(spark):
    df = spark.createDataFrame(MESSAGES, schemas.EVENT_MESSAGES)
    rows = {r.seq: r for r in ev.readable_events(ev.parse_messages(df)).collect()}
    assert set(rows) == {1, 2, 6, 7, 8, 9, 10}
    assert (rows[2].NU_ANO_AVALIACAO, rows[2].SG_UF, rows[2].VL_PROFICIENCIA_LP, rows[2].IN_ALFABETIZADO) == (2026, "MG", 512.5, 0)
    assert rows[6].NU_ANO_AVALIACAO is None and rows[6].SG_UF == " sp"
    assert rows[8].VL_PROFICIENCIA_LP == 9999.0


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(MESSAGES, schemas.EVENT_MESSAGES)
    got = {r.seq: r.reason for r in ev.with_quarantine_reason(ev.parse_messages(df)).collect()}
    assert got == {1: None, 2: None, 3: "unreadable", 4: "unreadable", 5: "unreadable", 6: "missing_field",
                   7: "bad_state", 8: "score_range", 9: "flag_mismatch", 10: None}


def test_dedup_keeps_smallest_seq_in_any_order(spark):
    df = spark.createDataFrame(list(reversed(MESSAGES)), schemas.EVENT_MESSAGES)
    kept = {r.seq for r in jobs.dedup_copies(ev.parse_messages(df)).collect()}
    assert 1 in kept and 10 not in kept


def test_landing_is_exactly_once_across_restarts(spark, source, fresh_lake):
    first = jobs.stream_land_events(spark, source)
    assert sorted(r.seq for r in first.collect()) == [1, 2, 6]
    again = jobs.stream_land_events(spark, source)
    assert again.count() == 3
    _write(spark, source, MESSAGES[6:], "eventos_avaliacao-part2.parquet")
    rows = jobs.stream_land_events(spark, source).collect()
    assert sorted(r.seq for r in rows) == [1, 2, 6, 7, 8, 9, 10]
    assert {(r.seq, r.year, r.month) for r in rows if r.seq in (1, 10)} == {(1, 2025, "01"), (10, 2025, "01")}
    landed = os.path.join(fresh_lake)
    months = {d for _, dirs, _ in os.walk(landed) for d in dirs if d.startswith("month=")}
    assert months == {"month=01"}


def test_late_and_daily_counts(spark, source, fresh_lake):
    _write(spark, source, MESSAGES[6:], "eventos_avaliacao-part2.parquet")
    late = {r.seq: r.atraso_segundos for r in jobs.stream_late_events(spark, source).collect()}
    assert late == {9: 4 * 86400.0, 10: 19 * 86400.0}
    days = {r.dia.day: (r.mensagens, r.legiveis) for r in jobs.stream_arrivals_by_day(spark, source).collect()}
    assert days[3] == (3, 0) and days[4] == (2, 2)


def test_running_rate_counts_copies_once(spark, source, fresh_lake):
    _write(spark, source, MESSAGES[6:], "eventos_avaliacao-part2.parquet")
    rows = {(r.NU_ANO_AVALIACAO, r.sigla_uf): (r.eventos, r.alfabetizados, r.taxa) for r in running.stream_running_rate_by_state(spark, source).collect()}
    assert rows[(2025, "SP")] == (2, 1, 50.0)
    assert rows[(2025, "RJ")] == (1, 1, 100.0)
    assert rows[(2026, "MG")] == (1, 0, 0.0)


def test_compaction_keeps_rows_and_limits_files(spark, source, fresh_lake):
    from letrado.streaming import serving

    before = sorted(map(tuple, jobs.stream_land_events(spark, source).collect()))
    after = serving.compact_streaming_partitions(spark, source)
    assert sorted(map(tuple, after.collect())) == before
    again = serving.compact_streaming_partitions(spark, source)
    assert sorted(map(tuple, again.collect())) == before
    for root, _, files in os.walk(fresh_lake):
        if "streaming_compacted" in root and "month=" in root:
            assert len([f for f in files if f.endswith(".parquet")]) <= 1
    # Rows landed after a compaction are added by the next one.
    _write(spark, source, MESSAGES[6:], "eventos_avaliacao-part2.parquet")
    later = serving.compact_streaming_partitions(spark, source)
    assert sorted(r.seq for r in later.collect()) == [1, 2, 6, 7, 8, 9, 10]


def test_arrival_time_can_be_injected(spark, source, fresh_lake):
    stream = ev.read_event_stream(spark, source)
    path, ckpt = os.path.join(fresh_lake, "landed"), os.path.join(fresh_lake, "ckpt")
    jobs.land_events(stream, path, ckpt, arrival=F.col("recebido_em") + F.expr("INTERVAL 40 DAYS"))
    assert {(r.year, r.month) for r in jobs.read_landed(spark, path).collect()} == {(2025, "02")}


# ---- reading rules against a plain-Python reading of the same messages

import json as _json
import re as _re
from decimal import Decimal as _Decimal

from hypothesis import given as _given
from hypothesis import settings as _settings
from hypothesis import strategies as _st

_PLAIN = _re.compile(r"-?[0-9]+(\.[0-9]+)?")
_INTS = ("NU_ANO_AVALIACAO", "CO_MUNICIPIO", "ID_ALUNO", "ID_ESCOLA", "IN_ALFABETIZADO")


def _expected_field(name, present, value):
    if not present or value is None:
        return None
    if name == "SG_UF":
        return value if isinstance(value, str) else None
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        number = _Decimal(repr(value)) if isinstance(value, float) else _Decimal(value)
    elif isinstance(value, str) and _PLAIN.fullmatch(value):
        number = _Decimal(value)
    else:
        return None
    if name in _INTS:
        if number != number.to_integral_value() or not (-(2**63) <= number < 2**63):
            return None
        return int(number)
    return float(number)


_values = _st.one_of(
    _st.none(),
    _st.booleans(),
    _st.integers(min_value=-(10**12), max_value=10**12),
    _st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
    _st.from_regex(r"-?[0-9]{1,6}(\.[0-9]{1,3})?", fullmatch=True),
    _st.sampled_from(["SP", " sp", "", "12a", "1e3", "true", " 7"]),
)
_fields = ("NU_ANO_AVALIACAO", "SG_UF", "CO_MUNICIPIO", "ID_ALUNO", "ID_ESCOLA", "VL_PROFICIENCIA_LP", "IN_ALFABETIZADO")
_message = _st.tuples(*[_st.tuples(_st.booleans(), _values) for _ in _fields])


@_settings(max_examples=15, deadline=None)
@_given(_st.lists(_message, min_size=1, max_size=25))
def test_reading_rules_match_plain_python(spark, messages):
    # Made-up payloads: each field present or absent, with numbers, numerals, text or junk.
    rows, expected = [], {}
    for i, fields in enumerate(messages):
        doc = {name: value for name, (present, value) in zip(_fields, fields) if present}
        rows.append((i, None, _json.dumps(doc), None, None))
        expected[i] = tuple(_expected_field(name, present, value) for name, (present, value) in zip(_fields, fields))
    df = spark.createDataFrame(rows, schemas.EVENT_MESSAGES)
    got = {r.seq: tuple(r[f] for f in _fields) for r in ev.parse_messages(df).collect()}
    for i, want in expected.items():
        assert got[i] == want, (rows[i][2], got[i], want)


# Made-up results of three pupils: one moves and improves, one event comes again after a later one.
def _result(seq, pupil, place, score, day):
    payload = f'{{"NU_ANO_AVALIACAO": 2025, "SG_UF": "SP", "CO_MUNICIPIO": {place}, "ID_ALUNO": {pupil}, "ID_ESCOLA": 5, "VL_PROFICIENCIA_LP": {score}, "IN_ALFABETIZADO": 0}}'
    return (seq, str(pupil), payload, _t(day), _t(day))


RESULTS = [
    _result(1, 1, 10, 700.0, 1), _result(2, 2, 10, 600.0, 2), _result(3, 1, 20, 800.0, 3),
    _result(4, 3, 10, 743.0, 4), _result(5, 2, 10, 750.0, 5), _result(6, 2, 10, 600.0, 2), _result(7, 3, 10, 9999, 6),
]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5, 6], [6, 5, 4, 3, 2, 1, 0], [2, 5, 0, 6, 4, 1, 3]])
def test_running_results_take_earlier_events_back(spark, fresh_lake, order):
    from letrado.streaming import results

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path, checkpoint = os.path.join(fresh_lake, "results"), os.path.join(fresh_lake, "checkpoint")
    for n, some in enumerate((order[:3], order[3:5], order[5:])):
        _write(spark, folder, [RESULTS[i] for i in some], f"eventos_avaliacao-{n}.parquet")
        # Each run starts anew from what the last one stored.
        results.store_results(ev.read_event_stream(spark, folder), path, checkpoint)
    parts = {(r.ano, r.id_municipio): (r._rows, r._hits, float(r._score_sum)) for r in results.running_parts(spark, path).collect()}
    assert parts == {(2025, 10): (2, 2, 1493.0), (2025, 20): (1, 1, 800.0)}


# Made-up results of one municipality: nine literate pupils and 22 others, then literate ones again.
SCORES = [800] * 9 + [600] * 22 + [800] * 15 + [600] * 4


@pytest.mark.parametrize("cuts", [[50], [5, 19, 20, 50], [10, 18, 31, 45, 50]])
def test_risk_alerts_are_the_same_however_the_stream_is_cut(spark, fresh_lake, monkeypatch, cuts):
    monkeypatch.setattr(running, "SLICE", 7)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = [_result(i, i, 10, score, 1 + i % 20) for i, score in enumerate(SCORES)]
    want, hits, risk = [], 0, False
    for i, score in enumerate(SCORES):
        hits, before = hits + (score > 743), risk
        risk = i + 1 >= 10 and 2 * hits < i + 1
        if risk and not before:
            want.append((i, i + 1, round(100 * hits / (i + 1), 2)))
    assert len(want) == 2
    for n, (start, end) in enumerate(zip([0, *cuts], cuts)):
        # Each delivery also repeats the events just before it.
        again = [(1000 + 100 * n + e[0], *e[1:]) for e in events[max(0, start - 4):start]]
        _write(spark, folder, events[start:end] + again, f"eventos_avaliacao-{n}.parquet")
        got = running.stream_risk_alerts(spark, folder)
        stored = [(r.seq, r.eventos, r.taxa) for r in got.orderBy("seq").collect()]
        assert stored == [w for w in want if w[0] < end]


def test_school_register_entries_in_force(spark):
    from letrado.streaming import results

    schools = spark.createDataFrame(
        [(1, 2020, None, 2, 1), (1, 2025, None, 3, 1), (2, 2024, None, 2, 1), (2, 2024, None, 3, 1), (3, 2026, None, 2, 2), (4, 2024, None, 9, None)],
        schemas.T.StructType.fromDDL("ID_ESCOLA bigint, NU_ANO_INICIO bigint, CO_MUNICIPIO bigint, TP_DEPENDENCIA bigint, TP_LOCALIZACAO bigint"),
    )
    years = spark.createDataFrame([(i, y) for i in (1, 2, 3, 4) for y in (2024, 2025)], "id_escola bigint, ano bigint")
    got = {(r.id_escola, r.ano): (r.rede, r.tp_localizacao) for r in results.register_entries(years, schools).collect()}
    assert got == {
        (1, 2024): ("Estadual", 1), (1, 2025): ("Municipal", 1), (2, 2024): (None, 1), (2, 2025): (None, 1), (4, 2024): (None, None), (4, 2025): (None, None),
    }


def test_daily_counts_are_stored_without_moving_the_aggregation_into_one_task(spark, tmp_path):
    path = str(tmp_path / "counts")
    jobs._overwrite_each_batch(path)(spark.range(0, 8, 1, 4).select(F.spark_partition_id().alias("task")), 0)
    assert sorted(r.task for r in spark.read.parquet(path).collect()) == [0, 0, 1, 1, 2, 2, 3, 3]
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1
