"""Audits of the raw and cleaned tables: repeats, conflicts, unmatched rows, rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from letrado import config
from letrado.functions.expressions import literacy_flag
from letrado.operators.aggregates import members_by_group
from letrado.operators.dedup import repeat_summary
from letrado.operators.quality import duplicate_audit, first_failing_rule, repeated_key_examples
from letrado.operators.aggregates import PART_ROWS
from letrado.plans.gold import UNMATCHED, joined_parts, parts_from_raw, stored_parts
from letrado.plans.lake import Lake, report
from letrado.plans.silver import clean_students, landed, silver_tables
from letrado.sources.sinks import observed_counts
from letrado.sources.tables import raw_columns, raw_table


def silver_duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated rows and repeated keys in the six cleaned tables.

    It reports whatever it finds: a present pupil without a literacy flag, on whom the cleaning
    job fails, counts here with a null flag.
    """
    s = silver_tables(spark, source_dir)
    pupils = clean_students(landed(spark, source_dir, "alunos"), flag_required=False)
    tables = {"alunos": pupils, "uf": s.uf, "municipio": s.municipio, "meta_alfabetizacao_brasil": s.meta_brasil}
    tables |= {"meta_alfabetizacao_uf": s.meta_uf, "meta_alfabetizacao_municipio": s.meta_municipio}
    return duplicate_audit(tables, config.SILVER_KEYS)


def duplicate_key_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """First six cleaned pupil rows, in key order, among rows whose pupil-year key repeats."""
    return repeated_key_examples(silver_tables(spark, source_dir).alunos, config.SILVER_KEYS["alunos"], 6)


def conflicting_records(raw: DataFrame, key=("ID_ALUNO", "NU_ANO_AVALIACAO"), place="CO_MUNICIPIO") -> DataFrame:
    """Keys carried by at least two differing rows: rows, versions and distinct places."""
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = versions.groupBy(*key).agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.count_distinct(place).cast("bigint").alias("municipalities"),
    )
    return per_key.where(F.col("versions") > 1)


def conflicting_student_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pupil-year keys the raw file carries with differing values."""
    return conflicting_records(raw_table(spark, source_dir, "alunos"))


def raw_duplicate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows in each raw batch table, before any cleaning."""
    out = None
    for name in config.RAW_YEAR_COLUMNS:
        s = repeat_summary(raw_table(spark, source_dir, name), name).select(
            "table_name", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("surplus_rows")
        )
        out = s if out is None else out.unionByName(s)
    return out


def state_conflicts(parts: DataFrame) -> DataFrame:
    """Municipalities recorded with more than one state value (a null counting as one)."""
    pairs = parts.where(F.col("id_municipio").isNotNull()).select("id_municipio", "sigla_uf").distinct()
    agg = pairs.groupBy("id_municipio").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_states"),
        F.sort_array(F.collect_set("sigla_uf")).alias("states"),
        F.max(F.col("sigla_uf").isNull()).alias("has_null_state"),
    )
    return agg.where(F.col("n_states") > 1)


def municipality_state_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities with several (or missing) states in the integrated table."""
    return state_conflicts(parts_from_raw(spark, source_dir))


def unmatched_students(parts: DataFrame) -> DataFrame:
    """Per year, municipality and network (nulls as groups): pupils and those without official figures."""
    agg = parts.groupBy("ano", "id_municipio", "rede").agg(
        F.sum(PART_ROWS).cast("bigint").alias("pupils"),
        F.sum(UNMATCHED).cast("bigint").alias("unmatched"),
    )
    return agg.where(F.col("unmatched") > 0)


def unmatched_students_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrated pupil rows that found no official municipal figure."""
    return unmatched_students(parts_from_raw(spark, source_dir))


def unused_targets(targets: DataFrame, parts: DataFrame) -> DataFrame:
    """Target keys that no pupil group uses; labels compare exactly."""
    keys = ["ano", "id_municipio", "rede"]
    used = parts.select(*keys).where(F.col("id_municipio").isNotNull() & F.col("rede").isNotNull()).distinct()
    counted = targets.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("target_rows"))
    return counted.join(used, keys, "left_anti")


def targets_without_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal target rows that no assessed pupil group uses."""
    s = silver_tables(spark, source_dir)
    return unused_targets(s.meta_municipio, stored_parts(joined_parts(s.alunos, s.municipio)))


def flag_consistency(alunos: DataFrame) -> DataFrame:
    """Per year: scored rows whose flag disagrees with the cutoff, and unscored rows."""
    scored = F.col("vl_proficiencia_lp").isNotNull()
    expected = literacy_flag("vl_proficiencia_lp")
    return alunos.groupBy("ano").agg(
        F.count_if(scored).cast("bigint").alias("scored_rows"),
        F.count_if(scored & ~F.col("in_alfabetizado").eqNullSafe(expected)).cast("bigint").alias("mismatched_rows"),
        F.count_if(~scored).cast("bigint").alias("unscored_rows"),
        F.count_if(~scored & (F.col("in_alfabetizado") == 1)).cast("bigint").alias("unscored_flagged"),
    )


def literacy_flag_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source literacy flag against the score cutoff on cleaned pupil rows."""
    return flag_consistency(silver_tables(spark, source_dir).alunos)


def municipalities_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted municipalities seen with each state, reading only those two columns."""
    pairs = raw_columns(spark, source_dir, "alunos", ["SG_UF", "CO_MUNICIPIO"])
    return members_by_group(pairs, "SG_UF", "CO_MUNICIPIO", "municipios")


def pupil_rules():
    """Validation rules for raw pupil rows, in the order they are checked."""
    year, net = F.col("NU_ANO_AVALIACAO"), F.col("TP_DEPENDENCIA")
    presence, flag_col, score = F.col("IN_PRESENCA_LP"), F.col("IN_ALFABETIZADO"), F.col("VL_PROFICIENCIA_LP")
    expected = F.when(score >= config.LITERACY_CUTOFF, F.lit(1.0)).otherwise(F.lit(0.0))
    return [
        ("year", year.isNull() | ~year.isin(list(config.YEARS))),
        ("network", net.isNull() | ~net.isin(list(config.PUPIL_NETWORKS))),
        ("municipality", F.col("CO_MUNICIPIO").isNull()),
        ("state", F.col("SG_UF").isNull() | (F.trim(F.col("SG_UF")) == "")),
        ("presence", presence.isNull() | ~presence.isin(0, 1)),
        ("flag_missing", (presence == 1) & flag_col.isNull()),
        ("flag_score", score.isNotNull() & ~flag_col.eqNullSafe(expected)),
    ]


def with_reason(raw: DataFrame) -> DataFrame:
    """Raw pupil rows with ``reason``, the first rule they break (null when valid)."""
    return raw.withColumn("reason", first_failing_rule(pupil_rules()))


def route_students(raw: DataFrame, path: str) -> dict[str, int]:
    """Write raw pupil rows: invalid ones with their reason to ``{path}/status=quarantined``,
    valid ones (the input cleaning should take) to ``{path}/status=valid``.  Returns the rows
    written per status.

    Each status is a write of its own.  One write partitioned by status would sort the rows of
    each task first, and hold them all in memory for it.
    """
    checked, rows = with_reason(raw), {}
    for status, chosen in (("valid", F.col("reason").isNull()), ("quarantined", F.col("reason").isNotNull())):
        obs = Observation(status)
        routed = checked.where(chosen).observe(obs, F.count(F.lit(1)).alias("rows"))
        routed.write.mode("overwrite").parquet(f"{path}/status={status}")
        rows[status] = observed_counts(obs).get("rows", 0)
    return rows


def quarantine_invalid_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside raw pupil rows that break a rule, with the reason; pass the valid ones on."""
    raw = raw_table(spark, source_dir, "alunos")
    path = Lake.for_source(spark, source_dir).path("quarantine", "alunos")
    counts = route_students(raw, path)
    report("quarantine alunos valid=%s quarantined=%s", counts["valid"], counts["quarantined"])
    schema = with_reason(raw).schema
    return spark.read.schema(schema).option("basePath", path).parquet(path).where(F.col("status") == "quarantined").select(
        *schema.fieldNames()
    )


def valid_students(raw: DataFrame) -> DataFrame:
    """Raw pupil rows that break no rule, passed on to cleaning."""
    return with_reason(raw).where(F.col("reason").isNull()).drop("reason")


# What these audits return, as statements over the raw tables.
def _audit_sql() -> dict[str, str]:
    from letrado.plans.silver import (
        INTEGRADO_SQL as I,
        SILVER_ALUNOS_SQL,
        SILVER_META_BRASIL_SQL,
        SILVER_META_MUNICIPIO_SQL,
        SILVER_META_UF_SQL,
        SILVER_MUNICIPIO_SQL,
        SILVER_UF_SQL,
    )

    silver = {
        "alunos": SILVER_ALUNOS_SQL,
        "uf": SILVER_UF_SQL,
        "municipio": SILVER_MUNICIPIO_SQL,
        "meta_alfabetizacao_brasil": SILVER_META_BRASIL_SQL,
        "meta_alfabetizacao_uf": SILVER_META_UF_SQL,
        "meta_alfabetizacao_municipio": SILVER_META_MUNICIPIO_SQL,
    }
    sql = {}
    sql["silver_duplicate_audit"] = "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS table_name, '{",".join(config.SILVER_KEYS[name])}' AS key_columns,
  CAST((SELECT COUNT(*) FROM ({body})) AS BIGINT) AS rows,
  CAST((SELECT COUNT(*) FROM ({body})) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ({body}))) AS BIGINT) AS duplicate_rows,
  CAST((SELECT COUNT(*) FROM ({body})) - (SELECT COUNT(*) FROM (SELECT DISTINCT {", ".join(config.SILVER_KEYS[name])} FROM ({body}))) AS BIGINT) AS duplicate_keys"""
        for name, body in silver.items()
    )
    sql["duplicate_key_examples"] = f"""
SELECT id_aluno, ano FROM (
  SELECT id_aluno, ano, COUNT(*) OVER (PARTITION BY id_aluno, ano) AS n FROM ({SILVER_ALUNOS_SQL}))
WHERE n > 1 ORDER BY id_aluno ASC NULLS LAST, ano ASC NULLS LAST LIMIT 6"""
    sql["conflicting_student_records"] = """
SELECT ID_ALUNO, NU_ANO_AVALIACAO, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS versions,
  CAST(COUNT(DISTINCT CO_MUNICIPIO) AS BIGINT) AS municipalities
FROM (SELECT *, COUNT(*) AS n FROM alunos GROUP BY ALL)
GROUP BY ID_ALUNO, NU_ANO_AVALIACAO HAVING COUNT(*) > 1"""
    sql["raw_duplicate_counts"] = "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS table_name, CAST((SELECT COUNT(*) FROM {name}) AS BIGINT) AS rows,
  CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS distinct_rows,
  CAST((SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS surplus_rows"""
        for name in config.RAW_YEAR_COLUMNS
    )
    sql["municipality_state_conflicts"] = f"""
SELECT id_municipio, CAST(COUNT(*) AS BIGINT) AS n_states,
  list_sort(list(sigla_uf) FILTER (WHERE sigla_uf IS NOT NULL)) AS states,
  bool_or(sigla_uf IS NULL) AS has_null_state
FROM (SELECT DISTINCT id_municipio, sigla_uf FROM ({I}) WHERE id_municipio IS NOT NULL)
GROUP BY id_municipio HAVING COUNT(*) > 1"""
    sql["unmatched_students_by_municipality"] = f"""
SELECT ano, id_municipio, rede, CAST(COUNT(*) AS BIGINT) AS pupils,
  CAST(COUNT(*) FILTER (WHERE mun_taxa_alfabetizacao IS NULL AND mun_media_portugues IS NULL) AS BIGINT) AS unmatched
FROM ({I}) GROUP BY ano, id_municipio, rede
HAVING COUNT(*) FILTER (WHERE mun_taxa_alfabetizacao IS NULL AND mun_media_portugues IS NULL) > 0"""
    sql["targets_without_students"] = f"""
SELECT ano, id_municipio, rede, CAST(COUNT(*) AS BIGINT) AS target_rows FROM ({SILVER_META_MUNICIPIO_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM ({I}) i WHERE i.ano = m.ano AND i.id_municipio = m.id_municipio AND i.rede = m.rede)
GROUP BY ano, id_municipio, rede"""
    sql["literacy_flag_consistency"] = f"""
SELECT ano,
  CAST(COUNT(*) FILTER (WHERE vl_proficiencia_lp IS NOT NULL) AS BIGINT) AS scored_rows,
  CAST(COUNT(*) FILTER (WHERE vl_proficiencia_lp IS NOT NULL AND in_alfabetizado IS DISTINCT FROM
       (CASE WHEN vl_proficiencia_lp >= 743 THEN 1 ELSE 0 END)) AS BIGINT) AS mismatched_rows,
  CAST(COUNT(*) FILTER (WHERE vl_proficiencia_lp IS NULL) AS BIGINT) AS unscored_rows,
  CAST(COUNT(*) FILTER (WHERE vl_proficiencia_lp IS NULL AND in_alfabetizado = 1) AS BIGINT) AS unscored_flagged
FROM ({SILVER_ALUNOS_SQL}) GROUP BY ano"""
    sql["municipalities_by_state"] = """
SELECT SG_UF, list_sort(list(DISTINCT CO_MUNICIPIO) FILTER (WHERE CO_MUNICIPIO IS NOT NULL)) AS municipios
FROM alunos WHERE SG_UF IS NOT NULL GROUP BY SG_UF"""
    sql["quarantine_invalid_students"] = """
SELECT * FROM (
  SELECT *, CASE
    WHEN NU_ANO_AVALIACAO IS NULL OR NU_ANO_AVALIACAO NOT IN (2023, 2024) THEN 'year'
    WHEN TP_DEPENDENCIA IS NULL OR TP_DEPENDENCIA NOT IN (1, 2, 3, 4) THEN 'network'
    WHEN CO_MUNICIPIO IS NULL THEN 'municipality'
    WHEN SG_UF IS NULL OR trim(SG_UF) = '' THEN 'state'
    WHEN IN_PRESENCA_LP IS NULL OR IN_PRESENCA_LP NOT IN (0, 1) THEN 'presence'
    WHEN IN_PRESENCA_LP = 1 AND IN_ALFABETIZADO IS NULL THEN 'flag_missing'
    WHEN VL_PROFICIENCIA_LP IS NOT NULL AND IN_ALFABETIZADO IS DISTINCT FROM
         (CASE WHEN VL_PROFICIENCIA_LP >= 743 THEN 1.0 ELSE 0.0 END) THEN 'flag_score'
  END AS reason FROM alunos)
WHERE reason IS NOT NULL"""
    return sql


AUDIT_SQL = _audit_sql()
