"""Operators on small rows built here, odd ones included."""

from __future__ import annotations

import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from letrado.functions.expressions import decode_codes, exact_mean, rate_pct, round2
from letrado.operators.columns import cast_columns
from letrado.operators.filters import exclude_value, keep_equal
from letrado.operators.joins import JoinFanOutError, ensure_no_fanout, fanout_report, null_safe_left_join
from letrado.operators.quality import repeated_key_examples
from letrado.operators.ranking import top_k_with_ties
from letrado.operators.sets import union_by_name
from letrado.sources.csv import read_csv_by_header
from letrado.sources.sinks import write_year_partitions
from letrado.sources.tables import scan_years


def test_round2_matches_numpy_half_even(spark):
    values = [3.125, 1.015, 0.545, -0.004, 2.675, 33.335, -2.5e-3, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    for v, g in zip(values, got):
        if v is None:
            assert g is None
            continue
        want = float(np.round(v, 2)) + 0.0
        assert g == want, (v, g, want)
        assert math.copysign(1.0, g) == 1.0 or g != 0.0


def test_rate_and_exact_mean(spark):
    df = spark.createDataFrame([(1, 750.0), (0, 700.0), (0, 720.0)], "f long, s double")
    row = df.agg(
        rate_pct(F.sum("f"), F.count(F.lit(1))).alias("r"),
        round2(exact_mean(F.sum(F.col("s").cast("decimal(28,6)")), F.count("s"))).alias("m"),
    ).first()
    assert row["r"] == 33.33 and row["m"] == 723.33
    empty = spark.createDataFrame([(1, None)], "f long, s double")
    assert empty.agg(exact_mean(F.sum(F.col("s").cast("decimal(28,6)")), F.count("s")).alias("m")).first()["m"] is None


def test_decode_and_null_rules(spark):
    df = spark.createDataFrame([(1,), (4,), (9,), (None,)], "c long")
    labels = df.select(decode_codes("c", {1: "Federal", 4: "Privada"}).alias("rede"))
    assert sorted([r[0] for r in labels.collect()], key=str) == sorted(["Federal", "Privada", None, None], key=str)
    assert exclude_value(labels, "rede", "Privada").count() == 3
    assert keep_equal(df, "c", 1).count() == 1


def test_required_cast_fails_on_null(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "x double")
    with pytest.raises(Exception, match="required column x is null"):
        cast_columns(df, {"x": "bigint"}, required=["x"]).collect()
    assert cast_columns(df, {"x": "bigint"}).where(F.col("x").isNull()).count() == 1


def test_null_safe_join_and_fanout_guard(spark):
    left = spark.createDataFrame([(2024, 101, None), (2024, 101, "Municipal"), (2024, 102, "Municipal")], "ano long, id long, rede string")
    right = spark.createDataFrame([(2024, 101, None, 55.0), (2024, 101, "Municipal", 67.0)], "ano long, id long, rede string, v double")
    out = {(r["rede"], r["id"]): r["v"] for r in null_safe_left_join(left, right, ["ano", "id", "rede"]).collect()}
    assert out == {(None, 101): 55.0, ("Municipal", 101): 67.0, ("Municipal", 102): None}
    ensure_no_fanout(left, right, ["ano", "id", "rede"])
    # Repeated right-hand keys that no left row has must pass.
    unused = right.unionByName(spark.createDataFrame([(2020, 1, "x", 1.0), (2020, 1, "x", 2.0)], right.schema))
    ensure_no_fanout(left, unused, ["ano", "id", "rede"])
    twice = right.unionByName(spark.createDataFrame([(2024, 101, None, 56.0)], right.schema))
    with pytest.raises(JoinFanOutError) as err:
        ensure_no_fanout(left, twice, ["ano", "id", "rede"])
    assert (err.value.expected, err.value.actual) == (3, 4)
    report = fanout_report(left, twice, ["ano", "id", "rede"]).first()
    assert (report.expected_rows, report.actual_rows, report.surplus, report.passed) == (3, 4, 1, False)


def test_top_k_with_ties_equals_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), i, float(rng.randint(0, 30))) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = {(r.g, r.id, r.posicao) for r in top_k_with_ties(df, ["g"], "v", 10, buckets=7).collect()}
    ranked = df.withColumn("posicao", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    want = {(r.g, r.id, r.posicao) for r in ranked.where("posicao <= 10").collect()}
    assert got == want


def test_repeated_key_examples_nulls_last(spark):
    # Made-up keys: one key three times, a null key twice, one single key.
    rows = [(5, 2024), (5, 2024), (5, 2024), (None, 2024), (None, 2024), (1, 2023), (3, 2023), (3, 2023)]
    df = spark.createDataFrame(rows, "id_aluno long, ano long")
    got = [tuple(r) for r in repeated_key_examples(df, ["id_aluno", "ano"], 6).collect()]
    assert got == [(3, 2023), (3, 2023), (5, 2024), (5, 2024), (5, 2024), (None, 2024)]


def test_year_partitions_rewrite_and_empty_year(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    df = spark.createDataFrame([(2023, "a"), (2023, "a"), (2024, "b"), (2022, "z")], "ano long, v string")
    assert write_year_partitions(df, path, "ano", [2023, 2024]) == {2023: 2, 2024: 1}
    new = spark.createDataFrame([(2023, "c")], "ano long, v string")
    write_year_partitions(new, path, "ano", [2023])
    rows = sorted(tuple(r) for r in scan_years(spark, path, [2022, 2023, 2024], schema=df.schema).collect())
    assert rows == [(2023, "c"), (2024, "b")]
    assert write_year_partitions(new.limit(0), path, "ano", [2023]) == {2023: 0}
    rows = sorted(tuple(r) for r in scan_years(spark, path, [2023, 2024], schema=df.schema).collect())
    assert rows == [(2024, "b")]


def test_years_written_one_by_one_are_not_sorted(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    df = spark.createDataFrame([(2023, "a"), (2023, "a"), (2024, "b"), (2022, "z"), (None, "n")], "ano long, v string")

    def refused(*columns):
        raise AssertionError("a write partitioned by a column sorts the rows of each task")

    monkeypatch.setattr(type(df.write), "partitionBy", refused)
    assert write_year_partitions(df, path, "ano", [2023, 2024, 2025], year_by_year=True) == {2023: 2, 2024: 1, 2025: 0}
    rows = sorted(tuple(r) for r in scan_years(spark, path, [2023, 2024, 2025], schema=df.schema, keep_year=True).collect())
    assert rows == [(2023, "a", 2023), (2023, "a", 2023), (2024, "b", 2024)]


def test_csv_by_header(spark):
    from pyspark.sql import types as T

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up export: reordered header, null tokens, '1.0' as an integer, doubled quotes.
    text = 'nome,id,peso\n"Pública",1.0,NA\n"say ""hi""",2,2.5\n  x ,N/A,NaN\n,NULL,\n'
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("nome", T.StringType()), T.StructField("peso", T.DoubleType())])
    rows = sorted((tuple(r) for r in read_csv_by_header(spark, folder, schema).collect()), key=str)
    assert rows == sorted([(1, "Pública", None), (2, 'say "hi"', 2.5), (None, "  x ", None), (None, None, None)], key=str)


def test_union_by_name_widens_and_drops_index(spark):
    a = spark.createDataFrame([(1, 2, 0)], "x long, y long, __index_level_0__ long")
    b = spark.createDataFrame([(1.5, "t")], "x double, z string")
    out = union_by_name(a, b)
    assert out.schema.simpleString() == "struct<x:double,y:bigint,z:string>"
    assert sorted(tuple(r) for r in out.collect()) == [(1.0, 2, None), (1.5, None, "t")]


def test_flags_treat_nan_and_null_as_missing(spark):
    from letrado.functions.expressions import improved_flag, literacy_flag, risk_flag, target_met

    df = spark.createDataFrame([(float("nan"), 50.0), (None, 50.0), (60.0, float("nan")), (49.99, 50.0)], "r double, t double")
    rows = df.select(
        target_met("r", "t").alias("met"), risk_flag("r").alias("risk"),
        improved_flag("r").alias("up"), literacy_flag("r").alias("lit"),
    ).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 1, 0), (0, 1, 1, 0)]


def test_nested_variance_by_hand(spark):
    from letrado.operators.aggregates import nested_variance

    # Group means: a1 2, a2 6, b1 10; a 4, b 10; all 6.
    rows = [(1, "a", 1, 1.0), (1, "a", 1, 3.0), (1, "a", 2, 6.0), (1, "a", 2, 6.0), (1, "b", 1, 10.0), (1, "b", 1, 10.0), (2, "a", 1, 0.1), (2, "b", 1, 0.1)]
    df = spark.createDataFrame(rows, "year int, outer string, inner int, x double")
    got = {(r.year, r.nivel): (r.grupos, r.variancia) for r in nested_variance(df, "year", {"o": "outer", "i": "inner"}, "x", "row").collect()}
    assert got[1, "o"] == (2, 8.0) and got[1, "i"] == (3, pytest.approx(16 / 6)) and got[1, "row"] == (6, pytest.approx(2 / 6))
    assert sum(v for (year, _), (_, v) in got.items() if year == 1) == pytest.approx(np.var([r[3] for r in rows[:6]]))
    assert {v for (year, _), (_, v) in got.items() if year == 2} == {0.0}


def test_unreadable_csv_values_are_reported(spark):
    from pyspark.sql import types as T

    from letrado.sources.csv import rejected_values

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up export with misspelt numbers.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('peso,id,n,nome\n"1,5",1,2.5,x\n2.5,2.0,NA,y\nabc,3x,4,\n')
    schema = T.StructType.fromDDL("id bigint, n bigint, peso double, nome string")
    got = sorted((tuple(r) for r in rejected_values(spark, folder, schema, ["id"]).collect()), key=str)
    assert got == [(1, "n", "2.5", "not_whole"), (1, "peso", "1,5", "not_a_number"), (None, "id", "3x", "not_a_number"), (None, "peso", "abc", "not_a_number")]
