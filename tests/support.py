"""Helpers shared by the tests: DuckDB views over the raw tables and bag comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = (
    "alunos",
    "uf",
    "municipio",
    "meta_alfabetizacao_municipio",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_brasil",
    "eventos_avaliacao",
    "escolas",
)


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def source(scale: str = "sf0.01") -> str:
    return os.path.join(data_dir(), scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return (2, tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, datetime.date):
        return (3, v.isoformat())
    return (4, v)


def bag(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_bag(df, con, sql: str, rows=None) -> None:
    """The Spark frame and the SQL return the same rows, as bags, same column names."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = [tuple(r) for r in rel.fetchall()]
    assert list(df.columns) == names, (df.columns, names)
    got = [tuple(r) for r in rows] if rows is not None else spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    b1, b2 = bag(got), bag(expected)
    if b1 != b2:
        diff = [(a, b) for a, b in zip(b1, b2) if a != b][:5]
        raise AssertionError(f"rows differ, first: {diff}")


_DERIVED: dict[str, str] = {}


def odd_with_flags() -> str:
    """A copy of the odd tables the cleaning and integration jobs accept.

    Present pupils without a literacy flag are dropped, and official municipal
    rows are cut to one per cleaned key, since the jobs rightly refuse both;
    every later step then runs on the remaining odd rows (nulls, repeats,
    repeated pupil keys, labels that do not match).
    """
    if "odd_flags" in _DERIVED:
        return _DERIVED["odd_flags"]
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = source("odd")
    con = duckdb.connect()
    for name in os.listdir(src):
        if not name.endswith(".parquet"):
            continue
        table = name[: -len(".parquet")]
        where = ""
        if table == "alunos":
            where = " WHERE NOT (IN_PRESENCA_LP IS NOT DISTINCT FROM 1 AND IN_ALFABETIZADO IS NULL)"
        if table == "municipio":
            where = (
                " QUALIFY row_number() OVER (PARTITION BY ano, id_municipio,"
                " CASE WHEN rede IN (2, 3, 5) THEN rede WHEN rede = 0 THEN 0 END"
                " ORDER BY taxa_alfabetizacao NULLS LAST, media_portugues NULLS LAST) = 1"
            )
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{os.path.join(src, name)}'){where}) "
            f"TO '{os.path.join(out, name)}' (FORMAT PARQUET)"
        )
    _DERIVED["odd_flags"] = out
    return out


def missing_flags(source_dir: str) -> int:
    """Present pupils of the assessed years, outside private schools, without a literacy flag."""
    con = duck(source_dir)
    return con.execute(
        "SELECT COUNT(*) FROM alunos WHERE IN_PRESENCA_LP = 1 AND IN_ALFABETIZADO IS NULL "
        "AND NU_ANO_AVALIACAO IN (2023, 2024) AND TP_DEPENDENCIA IS DISTINCT FROM 4"
    ).fetchone()[0]


def fanout_surplus(source_dir: str) -> int:
    """Rows the integration join would add on these tables."""
    from letrado.plans.silver import INTEGRATION_FANOUT_SQL

    return duck(source_dir).execute(INTEGRATION_FANOUT_SQL).fetchone()[2]
