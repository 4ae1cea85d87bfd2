"""Required columns of the raw tables (extra columns are kept as they come)."""

from __future__ import annotations

from pyspark.sql import types as T

from letrado import config

L, D, S = T.LongType(), T.DoubleType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ALUNOS = _struct(
    ("ID_ALUNO", L),
    ("NU_ANO_AVALIACAO", L),
    ("SG_UF", S),
    ("CO_MUNICIPIO", L),
    ("ID_ESCOLA", L),
    ("TP_DEPENDENCIA", L),
    ("TP_LOCALIZACAO", L),
    ("TP_SERIE", L),
    ("IN_PRESENCA_LP", L),
    ("IN_PREENCHIMENTO_LP", L),
    ("VL_PROFICIENCIA_LP", D),
    ("IN_ALFABETIZADO", D),
    ("PESO_ALUNO_LP", D),
    ("TX_RESP_LP", S),
)

_LEVELS = tuple((f"proporcao_aluno_nivel_{i}", D) for i in range(9))

MUNICIPIO = _struct(
    ("ano", L), ("sigla_uf", S), ("id_municipio", L), ("rede", L),
    ("taxa_alfabetizacao", D), ("media_portugues", D), *_LEVELS,
)

UF = _struct(
    ("ano", L), ("sigla_uf", S), ("rede", L),
    ("taxa_alfabetizacao", D), ("media_portugues", D), *_LEVELS,
)

_TARGETS_DOUBLE = tuple((f"meta_alfabetizacao_{y}", D) for y in config.TARGET_YEARS[:-1])

META_MUNICIPIO = _struct(
    ("ano", L), ("sigla_uf", S), ("id_municipio", L), ("rede", S),
    *_TARGETS_DOUBLE, ("meta_alfabetizacao_2030", L),
)

META_UF = _struct(
    ("ano", L), ("sigla_uf", S), ("rede", S), *_TARGETS_DOUBLE, ("meta_alfabetizacao_2030", D),
)

META_BRASIL = _struct(
    ("ano", L), ("rede", S), *_TARGETS_DOUBLE, ("meta_alfabetizacao_2030", L),
)

RAW = {
    "alunos": ALUNOS,
    "uf": UF,
    "municipio": MUNICIPIO,
    "meta_alfabetizacao_municipio": META_MUNICIPIO,
    "meta_alfabetizacao_uf": META_UF,
    "meta_alfabetizacao_brasil": META_BRASIL,
}

# Event messages as they arrive from the stream.
EVENT_MESSAGES = _struct(
    ("seq", L),
    ("chave", S),
    ("payload", S),
    ("produzido_em", T.TimestampType()),
    ("recebido_em", T.TimestampType()),
)
