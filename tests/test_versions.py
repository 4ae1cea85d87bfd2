"""Replacing stored tables: stopped jobs, earlier versions, and adding a year to a lake."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame

from letrado import config
from letrado.operators.joins import JoinFanOutError
from letrado.plans import pipeline
from letrado.plans.lake import Lake
from letrado.sources import sinks, versions
from letrado.sources.tables import read_table, scan_years
from tests import support


@pytest.fixture()
def path():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")


def rows(df: DataFrame) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_a_stopped_write_leaves_the_old_rows(spark, path, monkeypatch):
    old = spark.createDataFrame([(2023, "a"), (2024, "b")], "ano long, v string")
    sinks.write_year_partitions(old, path, "ano", [2023, 2024])
    new = old.selectExpr("ano", "v || '!' AS v")

    def stop(*_):
        raise RuntimeError("stopped")

    # The new rows are on disk, but readers were not pointed at them yet.
    monkeypatch.setattr(sinks, "switch", stop)
    with pytest.raises(RuntimeError):
        sinks.write_year_partitions(new, path, "ano", [2023, 2024])
    assert rows(scan_years(spark, path, [2023, 2024])) == [(2023, "a"), (2024, "b")]
    monkeypatch.undo()
    broken = old.selectExpr("ano", "CASE WHEN v = 'b' THEN raise_error('bad row') ELSE v END AS v")
    with pytest.raises(Exception, match="bad row"):
        sinks.write_year_partitions(broken, path, "ano", [2023, 2024])
    assert rows(scan_years(spark, path, [2023, 2024])) == [(2023, "a"), (2024, "b")]
    sinks.write_year_partitions(new, path, "ano", [2024])
    assert rows(scan_years(spark, path, [2023, 2024])) == [(2023, "a"), (2024, "b!")]


def test_unpartitioned_table(spark, path):
    for n in (3, 0, 2):
        df = spark.range(n)
        assert sinks.write_table(df, path) == n
        assert read_table(spark, path, df.schema).count() == n


def test_sets_of_tables_switch_together(spark, path):
    def tables(n: int, stop: bool = False):
        yield "a", spark.range(n)
        yield "b", spark.range(2 * n)
        if stop:
            raise RuntimeError("stopped")

    assert versions.publish(spark, path, tables(1)) == 1
    assert versions.publish(spark, path, tables(5)) == 2
    with pytest.raises(RuntimeError):
        versions.publish(spark, path, tables(7, stop=True))
    assert [versions.read_published(spark, path, n).count() for n in ("a", "b")] == [5, 10]
    assert [versions.read_published(spark, path, n, 1).count() for n in ("a", "b")] == [1, 2]
    assert versions.publish(spark, path, tables(9)) == 3


def contents(spark, lake: Lake) -> dict[str, list]:
    names = [("bronze", n) for n in config.RAW_YEAR_COLUMNS] + [("silver", n) for n in (*pipeline.SILVER_TABLES, "integrado")]
    names += [("gold", n) for n in pipeline.GOLD_TABLES[:-1]]
    out = {"/".join(n): support.bag(scan_years(spark, lake.path(*n), config.YEARS).collect()) for n in names}
    change = lake.path("gold", "evolucao_temporal")
    return out | {"change": support.bag(spark.read.parquet(versions.current_parts(spark, change)[sinks.WHOLE].folder).collect())}


def test_adding_a_year_equals_a_full_rebuild(spark, path):
    source = support.source("sf0.001")
    whole, grown = Lake(f"{path}/whole"), Lake(f"{path}/grown")
    pipeline.refresh(spark, source, whole)
    pipeline.refresh(spark, source, grown, [2023])
    files = {layer: sorted(scan_years(spark, grown.path(layer, "alunos"), [2023]).inputFiles()) for layer in ("bronze", "silver")}
    expected = contents(spark, whole)
    for before in (0, expected["bronze/alunos"]):
        report = {tuple(r)[:3]: (r.rows_before, r.rows_after) for r in pipeline.add_year(spark, source, grown, 2024).collect()}
        assert len(report) == 33 and report["bronze", "alunos", 2024][0] == (len([r for r in before if r[1][1] == 2024]) if before else 0)
        assert contents(spark, grown) == expected
    for layer, old in files.items():
        assert sorted(scan_years(spark, grown.path(layer, "alunos"), [2023]).inputFiles()) == old


def test_a_join_that_multiplies_pupils_leaves_gold_as_it_was(spark, path):
    source, lake = f"{path}/raw", Lake(f"{path}/lake")
    for name in config.RAW_YEAR_COLUMNS:
        df = spark.read.parquet(os.path.join(support.source("sf0.001"), f"{name}.parquet"))
        if name == "municipio":
            df = df.unionByName(df.where("ano = 2024").selectExpr("* EXCEPT (media_portugues)", "1.0D AS media_portugues"))
        df.write.parquet(f"{source}/{name}.parquet")
    pipeline.refresh(spark, source, lake, [2023])
    before = versions.current_parts(spark, lake.path("gold", "indicadores_municipio"))
    with pytest.raises(JoinFanOutError):
        pipeline.add_year(spark, source, lake, 2024)
    assert versions.current_parts(spark, lake.path("gold", "indicadores_municipio")) == before
    assert pipeline.held_years(spark, lake) == [2023]
