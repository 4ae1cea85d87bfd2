"""Gold: literacy indicators per municipality, state and network, and their change.

The integrated pupil table is aggregated once, at the grain (year, state,
municipality, network), into additive parts.  Every indicator table sums those
parts at its own grain, so the pupil rows are shuffled once for all of them
and Spark reuses that exchange inside one plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from letrado import config
from letrado.functions.expressions import (
    improved_flag,
    required_growth,
    risk_flag,
    target_gap,
    target_met,
    year_change,
    years_remaining,
)
from letrado.operators.aggregates import PART_COLUMNS, PART_ROWS, RATE, flag_counts, group_spread, literacy_measures, literacy_parts, pivot_years
from letrado.operators.columns import select_renamed
from letrado.operators.filters import keep_members, not_null
from letrado.operators.sets import union_by_name
from letrado.plans.lake import Lake, report
from letrado.operators.joins import null_safe_left_join
from letrado.plans.silver import SilverTables, silver_tables
from letrado.session import broadcast_row_limit
from letrado.sources.sinks import observed_counts, write_table, write_year_partitions
from letrado.sources.tables import read_table, scan_years

PART_GRAIN = ("ano", "sigla_uf", "id_municipio", "rede")
MUNICIPAL_KEYS = ("ano", "id_municipio", "rede")
STATE_KEYS = ("ano", "sigla_uf", "rede")
OFFICIAL = "_official"
UNMATCHED = "_unmatched"

# The stored parts of a year's pupils.
PARTS_SCHEMA = (
    "ano bigint, sigla_uf string, id_municipio bigint, rede string, _rows bigint, _hits bigint, "
    "_score_sum decimal(38,6), _score_n bigint, _official double, _unmatched bigint"
)


def integrated_parts(integrado: DataFrame) -> DataFrame:
    """Additive literacy parts per (year, state, municipality, network), null keys kept.

    Also carries the group's official municipal rate (constant within a
    municipality, year and network, so ``max`` picks it deterministically) and
    its pupils without any official figure.
    """
    missing = F.col("mun_taxa_alfabetizacao").isNull() & F.col("mun_media_portugues").isNull()
    return literacy_parts(
        integrado,
        PART_GRAIN,
        extra=[F.max("mun_taxa_alfabetizacao").alias(OFFICIAL), F.count_if(missing).alias(UNMATCHED)],
    )


def joined_parts(alunos: DataFrame, municipio: DataFrame) -> DataFrame:
    """The parts of :func:`integrated_parts`, with the official figures joined after aggregating.

    Every pupil of a group shares the group's (year, municipality, network)
    key, so joining the official row to the group gives what joining it to each
    pupil and aggregating would -- without a join of the pupil table.  The
    integration guard still runs first, so inputs that :func:`integrate`
    refuses are refused here too.
    """
    from letrado.plans.silver import JOIN_KEYS, guard_integration, municipal_figures

    official_rows = guard_integration(alunos, municipio)
    parts = literacy_parts(alunos, PART_GRAIN)
    figures = municipal_figures(municipio)
    with_figures = null_safe_left_join(
        parts, figures, JOIN_KEYS, broadcast_right=official_rows <= broadcast_row_limit(alunos.sparkSession)
    )
    missing = F.col("mun_taxa_alfabetizacao").isNull() & F.col("mun_media_portugues").isNull()
    return with_figures.select(
        *PART_GRAIN, *PART_COLUMNS,
        F.col("mun_taxa_alfabetizacao").alias(OFFICIAL),
        F.when(missing, F.col(PART_ROWS)).otherwise(F.lit(0)).cast("bigint").alias(UNMATCHED),
    )


def stored_parts(parts: DataFrame) -> DataFrame:
    """The additive parts, computed once and cut from their lineage.

    Every indicator table reads them several times with different filters,
    which would otherwise make Spark scan and deduplicate the pupils once per
    branch.  The parts are small (one row per year, state, municipality and
    network) and are checkpointed in the shared checkpoint folder, so a lost
    executor does not send the job back to the pupil table.
    """
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
    # Writing a checkpoint reruns its plan; the persisted copy serves that rerun.
    stored = parts.checkpoint()
    parts.unpersist()
    return stored


def parts_from_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored parts of the cleaned pupils of ``source_dir``, official figures attached."""
    s = silver_tables(spark, source_dir)
    return stored_parts(joined_parts(s.alunos, s.municipio))


def municipal_rates(parts: DataFrame) -> DataFrame:
    """Rate, mean score, pupils and official rate per year, municipality and network."""
    return literacy_measures(
        parts, MUNICIPAL_KEYS, extra=[F.max(OFFICIAL).alias("mun_taxa_alfabetizacao")]
    )


def municipal_targets(targets: DataFrame) -> DataFrame:
    """Municipal targets keyed for the indicator join, renamed ``meta_mun_alf_*``."""
    return select_renamed(
        targets,
        MUNICIPAL_KEYS,
        {f"meta_alfabetizacao_{y}": f"meta_mun_alf_{y}" for y in config.TARGET_YEARS},
    )


def municipal_indicators(parts: DataFrame, targets: DataFrame) -> DataFrame:
    """``indicadores_municipio``: one row per group, state pairing and target row.

    A municipality recorded with two states, or a key with two target rows,
    repeats the group's row once per match, as the tables are defined.
    """
    rates = municipal_rates(parts)
    states = parts.select("id_municipio", "sigla_uf").distinct()
    out = rates.join(states, "id_municipio", "left")
    out = out.join(municipal_targets(targets), list(MUNICIPAL_KEYS), "left")
    out = out.withColumns(
        {
            "gap_meta_2024": target_gap(RATE, "meta_mun_alf_2024"),
            "flag_risco": risk_flag(RATE),
            "anos_restantes": years_remaining("ano"),
        }
    ).withColumn(
        "crescimento_anual_necessario",
        required_growth(RATE, "meta_mun_alf_2030", "anos_restantes"),
    )
    return out.select(
        "ano", "id_municipio", "rede", "taxa_real_calculada", "media_proficiencia_lp",
        "total_alunos_avaliados", "mun_taxa_alfabetizacao", "sigla_uf",
        *[f"meta_mun_alf_{y}" for y in config.TARGET_YEARS],
        "gap_meta_2024", "flag_risco", "anos_restantes", "crescimento_anual_necessario",
    )


def public_network(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measures of the state and municipal networks together, labelled ``Pública``."""
    members = keep_members(parts, "rede", config.PUBLIC_MEMBERS)
    return literacy_measures(members, keys).withColumn("rede", F.lit(config.PUBLIC_NETWORK))


def municipal_spread(parts: DataFrame) -> DataFrame:
    """Highest and lowest municipal rate per year, state and network, and their gap."""
    members = parts.select(*PART_GRAIN).distinct()
    rates = municipal_rates(parts).select(*MUNICIPAL_KEYS, RATE)
    joined = members.join(rates, list(MUNICIPAL_KEYS), "inner")
    return group_spread(
        not_null(joined, STATE_KEYS), STATE_KEYS, RATE, "max_taxa_municipio", "min_taxa_municipio", "desigualdade_interna"
    )


def state_indicators(parts: DataFrame, uf: DataFrame, state_targets: DataFrame) -> DataFrame:
    """``indicadores_uf``: per year, state and network, plus the ``Pública`` aggregate."""
    by_network = literacy_measures(parts, STATE_KEYS)
    public = public_network(parts, ("ano", "sigla_uf"))
    rows = union_by_name(by_network, public.select(*by_network.columns))
    # State results and state targets hold at most a few rows per state, network
    # and year, whatever the number of pupils, so they are always broadcast.
    official = F.broadcast(
        select_renamed(uf, STATE_KEYS, {"taxa_alfabetizacao": "uf_taxa_alfabetizacao", "media_portugues": "uf_media_portugues"})
    )
    goals = F.broadcast(
        select_renamed(state_targets, STATE_KEYS, {"meta_alfabetizacao_2024": "meta_uf_alf_2024", "meta_alfabetizacao_2030": "meta_uf_alf_2030"})
    )
    out = rows.join(official, list(STATE_KEYS), "left").join(goals, list(STATE_KEYS), "left")
    out = out.withColumn("gap_meta_2024", target_gap(RATE, "meta_uf_alf_2024"))
    out = out.join(municipal_spread(parts), list(STATE_KEYS), "left")
    return out.select(
        "ano", "sigla_uf", "rede", "taxa_real_calculada", "media_proficiencia_lp",
        "total_alunos_avaliados", "uf_taxa_alfabetizacao", "uf_media_portugues",
        "meta_uf_alf_2024", "meta_uf_alf_2030", "gap_meta_2024",
        "max_taxa_municipio", "min_taxa_municipio", "desigualdade_interna",
    )


def year_comparison(municipal: DataFrame, targets: DataFrame, years: Sequence[int] = config.YEARS, reference_year: int = 2024) -> DataFrame:
    """``evolucao_temporal``: first and last year's rate against the reference-year target."""
    first, last = int(years[0]), int(years[-1])
    rates = municipal.select("ano", "id_municipio", "rede", RATE).distinct()
    wide = pivot_years(rates, ("id_municipio", "rede"), "ano", RATE, (first, last), name="taxa_{year}")
    goal = targets.where(F.col("ano") == reference_year).select(
        "id_municipio", "rede", F.col(f"meta_alfabetizacao_{reference_year}").alias(f"meta_mun_alf_{reference_year}")
    )
    out = wide.join(goal, ["id_municipio", "rede"], "left")
    t0, t1, g = f"taxa_{first}", f"taxa_{last}", f"meta_mun_alf_{reference_year}"
    out = out.withColumn("variacao", year_change(t0, t1)).withColumns(
        {
            f"atingiu_meta_{first}": target_met(t0, g),
            f"atingiu_meta_{last}": target_met(t1, g),
            "melhorou": improved_flag("variacao"),
        }
    )
    return out.select(
        "id_municipio", "rede", t0, t1, g, "variacao",
        f"atingiu_meta_{first}", f"atingiu_meta_{last}", "melhorou",
    )


def network_indicators(parts: DataFrame) -> DataFrame:
    """``indicadores_rede``: national rate, mean score and pupils per year and network."""
    return literacy_measures(parts, ("ano", "rede"))


@dataclass
class GoldTables:
    """The four indicator tables as lazy plans sharing one pupil aggregation."""

    indicadores_municipio: DataFrame
    indicadores_uf: DataFrame
    evolucao_temporal: DataFrame
    indicadores_rede: DataFrame


def gold_from_parts(parts: DataFrame, municipal_targets_df: DataFrame, uf: DataFrame, state_targets: DataFrame, years: Sequence[int] = config.YEARS) -> GoldTables:
    """Build the four indicator tables from the pupil parts and the cleaned side tables."""
    municipal = municipal_indicators(parts, municipal_targets_df)
    return GoldTables(
        indicadores_municipio=municipal,
        indicadores_uf=state_indicators(parts, uf, state_targets),
        evolucao_temporal=year_comparison(municipal, municipal_targets_df, years),
        indicadores_rede=network_indicators(parts),
    )


def gold_from_silver(integrado: DataFrame, silver: SilverTables) -> GoldTables:
    """Build the four indicator tables from the integrated and cleaned tables."""
    return gold_from_parts(integrated_parts(integrado), silver.meta_municipio, silver.uf, silver.meta_uf)


def gold_tables(spark: SparkSession, source_dir: str) -> GoldTables:
    """Indicator tables from the raw tables of ``source_dir`` (pupil parts computed once)."""
    s = silver_tables(spark, source_dir)
    parts = stored_parts(joined_parts(s.alunos, s.municipio))
    return gold_from_parts(parts, s.meta_municipio, s.uf, s.meta_uf)


def summary_counts(g: GoldTables) -> DataFrame:
    """Headline counts: rows, rows at risk, improved and not improved."""
    m = flag_counts(g.indicadores_municipio, {"at_risk": F.col("flag_risco") == 1}).select(F.lit("indicadores_municipio").alias("t"), F.stack(F.lit(2), F.lit("rows"), "rows", F.lit("at_risk"), "at_risk"))
    u = g.indicadores_uf.agg(F.count(F.lit(1)).alias("v")).select(F.lit("indicadores_uf").alias("t"), F.lit("rows").alias("col0"), F.col("v").alias("col1"))
    e = flag_counts(
        g.evolucao_temporal, {"improved": F.col("melhorou") == 1, "not_improved": F.col("melhorou") == 0}, total=None
    ).select(F.lit("evolucao_temporal").alias("t"), F.stack(F.lit(2), F.lit("improved"), "improved", F.lit("not_improved"), "not_improved"))
    r = g.indicadores_rede.agg(F.count(F.lit(1)).alias("v")).select(F.lit("indicadores_rede").alias("t"), F.lit("rows").alias("col0"), F.col("v").alias("col1"))
    out = m.unionByName(u).unionByName(e).unionByName(r)
    return out.select(F.col("t").alias("table_name"), F.col("col0").alias("measure"), F.col("col1").cast("bigint").alias("value"))


def _store_years(df: DataFrame, lake: Lake, name: str, observe_risk: bool = False) -> DataFrame:
    path = lake.path("gold", name)
    risk = Observation(f"{name}_risk")
    src = df.observe(risk, F.count_if(F.col("flag_risco") == 1).alias("at_risk")) if observe_risk else df
    counts = write_year_partitions(src, path, "ano", config.YEARS)
    report("gold %s rows=%s", name, sum(counts.values()))
    if observe_risk:
        report("gold %s rows at risk=%s", name, observed_counts(risk).get("at_risk", 0))
    return scan_years(df.sparkSession, path, config.YEARS, schema=df.schema).select(*df.columns)


def store_evolution(df: DataFrame, lake: Lake) -> DataFrame:
    """Write ``evolucao_temporal`` unpartitioned, report improved counts, read it back."""
    path = lake.path("gold", "evolucao_temporal")
    obs = Observation("evolucao")
    observed = df.observe(
        obs,
        F.count_if(F.col("melhorou") == 1).alias("improved"),
        F.count_if(F.col("melhorou") == 0).alias("not_improved"),
    )
    write_table(observed, path)
    seen = observed_counts(obs)
    report("gold evolucao_temporal improved=%s not_improved=%s", seen.get("improved", 0), seen.get("not_improved", 0))
    return read_table(df.sparkSession, path, df.schema)


def gold_indicadores_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal indicators (``gold/indicadores_municipio``)."""
    g = gold_tables(spark, source_dir)
    return _store_years(g.indicadores_municipio, Lake.for_source(spark, source_dir), "indicadores_municipio", True)


def gold_indicadores_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    """State indicators with the public aggregate (``gold/indicadores_uf``)."""
    g = gold_tables(spark, source_dir)
    return _store_years(g.indicadores_uf, Lake.for_source(spark, source_dir), "indicadores_uf")


def gold_evolucao_temporal(spark: SparkSession, source_dir: str) -> DataFrame:
    """2023 against 2024 per municipality and network (``gold/evolucao_temporal``)."""
    g = gold_tables(spark, source_dir)
    return store_evolution(g.evolucao_temporal, Lake.for_source(spark, source_dir))


def gold_indicadores_rede(spark: SparkSession, source_dir: str) -> DataFrame:
    """National indicators per network (``gold/indicadores_rede``)."""
    g = gold_tables(spark, source_dir)
    return _store_years(g.indicadores_rede, Lake.for_source(spark, source_dir), "indicadores_rede")


def gold_summary_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline counts over the four indicator tables."""
    return summary_counts(gold_tables(spark, source_dir))



# What the indicator tables hold, as statements over the raw tables.
def _gold_sql():
    from letrado.plans.silver import INTEGRADO_SQL, SILVER_META_MUNICIPIO_SQL, SILVER_META_UF_SQL, SILVER_UF_SQL
    from letrado.plans.sqltext import measures, r2, rate, with_ctes

    targets = ", ".join(f"m.meta_alfabetizacao_{y} AS meta_mun_alf_{y}" for y in config.TARGET_YEARS)
    target_cols = ", ".join(f"meta_mun_alf_{y}" for y in config.TARGET_YEARS)
    municipal = with_ctes(
        {
            "integrado": INTEGRADO_SQL,
            "meta": SILVER_META_MUNICIPIO_SQL,
            "g": f"""
SELECT ano, id_municipio, rede, {measures()}, MAX(mun_taxa_alfabetizacao) AS mun_taxa_alfabetizacao
FROM integrado WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IS NOT NULL
GROUP BY ano, id_municipio, rede""",
            "pairs": "SELECT DISTINCT id_municipio, sigla_uf FROM integrado",
            "j": f"""
SELECT g.*, p.sigla_uf, {targets}
FROM g LEFT JOIN pairs p ON g.id_municipio = p.id_municipio
LEFT JOIN meta m ON g.ano = m.ano AND g.id_municipio = m.id_municipio AND g.rede = m.rede""",
        },
        f"""
SELECT ano, id_municipio, rede, taxa_real_calculada, media_proficiencia_lp, total_alunos_avaliados,
  mun_taxa_alfabetizacao, sigla_uf, {target_cols},
  {r2("taxa_real_calculada - meta_mun_alf_2024")} AS gap_meta_2024,
  CAST(CASE WHEN taxa_real_calculada < 50 THEN 1 ELSE 0 END AS BIGINT) AS flag_risco,
  CAST(2030 - ano AS BIGINT) AS anos_restantes,
  {r2("CASE WHEN 2030 - ano = 0 THEN NULL ELSE (meta_mun_alf_2030 - taxa_real_calculada) / (2030 - ano) END")} AS crescimento_anual_necessario
FROM j""",
    )
    state = with_ctes(
        {
            "integrado": INTEGRADO_SQL,
            "uf": SILVER_UF_SQL,
            "meta_uf": SILVER_META_UF_SQL,
            "r": f"""
SELECT ano, sigla_uf, rede, {measures()} FROM integrado
WHERE ano IS NOT NULL AND sigla_uf IS NOT NULL AND rede IS NOT NULL GROUP BY ano, sigla_uf, rede
UNION ALL
SELECT ano, sigla_uf, 'Pública' AS rede, {measures()} FROM integrado
WHERE rede IN ('Estadual', 'Municipal') AND ano IS NOT NULL AND sigla_uf IS NOT NULL GROUP BY ano, sigla_uf""",
            "gm": f"""
SELECT ano, id_municipio, rede, {rate()} AS taxa FROM integrado
WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IS NOT NULL GROUP BY ano, id_municipio, rede""",
            "spread": """
SELECT m.ano, m.sigla_uf, m.rede, MAX(gm.taxa) AS mx, MIN(gm.taxa) AS mn
FROM (SELECT DISTINCT ano, sigla_uf, id_municipio, rede FROM integrado) m
JOIN gm ON m.ano = gm.ano AND m.id_municipio = gm.id_municipio AND m.rede = gm.rede
WHERE m.sigla_uf IS NOT NULL GROUP BY m.ano, m.sigla_uf, m.rede""",
        },
        f"""
SELECT r.ano, r.sigla_uf, r.rede, r.taxa_real_calculada, r.media_proficiencia_lp, r.total_alunos_avaliados,
  u.taxa_alfabetizacao AS uf_taxa_alfabetizacao, u.media_portugues AS uf_media_portugues,
  t.meta_alfabetizacao_2024 AS meta_uf_alf_2024, t.meta_alfabetizacao_2030 AS meta_uf_alf_2030,
  {r2("r.taxa_real_calculada - t.meta_alfabetizacao_2024")} AS gap_meta_2024,
  s.mx AS max_taxa_municipio, s.mn AS min_taxa_municipio, {r2("s.mx - s.mn")} AS desigualdade_interna
FROM r
LEFT JOIN uf u ON r.ano = u.ano AND r.sigla_uf = u.sigla_uf AND r.rede = u.rede
LEFT JOIN meta_uf t ON r.ano = t.ano AND r.sigla_uf = t.sigla_uf AND r.rede = t.rede
LEFT JOIN spread s ON r.ano = s.ano AND r.sigla_uf = s.sigla_uf AND r.rede = s.rede""",
    )
    evolution = with_ctes(
        {
            "g": municipal,
            "meta": SILVER_META_MUNICIPIO_SQL,
            "w": """
SELECT id_municipio, rede,
  AVG(CASE WHEN ano = 2023 THEN taxa_real_calculada END) AS taxa_2023,
  AVG(CASE WHEN ano = 2024 THEN taxa_real_calculada END) AS taxa_2024
FROM (SELECT DISTINCT ano, id_municipio, rede, taxa_real_calculada FROM g) GROUP BY id_municipio, rede""",
            "j": f"""
SELECT w.*, m.meta_alfabetizacao_2024 AS meta_mun_alf_2024, {r2("w.taxa_2024 - w.taxa_2023")} AS variacao
FROM w LEFT JOIN (SELECT * FROM meta WHERE ano = 2024) m ON w.id_municipio = m.id_municipio AND w.rede = m.rede""",
        },
        """
SELECT id_municipio, rede, taxa_2023, taxa_2024, meta_mun_alf_2024, variacao,
  CAST(CASE WHEN taxa_2023 >= meta_mun_alf_2024 THEN 1 ELSE 0 END AS BIGINT) AS atingiu_meta_2023,
  CAST(CASE WHEN taxa_2024 >= meta_mun_alf_2024 THEN 1 ELSE 0 END AS BIGINT) AS atingiu_meta_2024,
  CAST(CASE WHEN variacao > 0 THEN 1 ELSE 0 END AS BIGINT) AS melhorou
FROM j""",
    )
    network = with_ctes(
        {"integrado": INTEGRADO_SQL},
        f"SELECT ano, rede, {measures()} FROM integrado WHERE ano IS NOT NULL AND rede IS NOT NULL GROUP BY ano, rede",
    )
    summary = f"""
SELECT 'indicadores_municipio' AS table_name, 'rows' AS measure, CAST(COUNT(*) AS BIGINT) AS value FROM ({municipal})
UNION ALL SELECT 'indicadores_municipio', 'at_risk', CAST(COUNT(*) FILTER (WHERE flag_risco = 1) AS BIGINT) FROM ({municipal})
UNION ALL SELECT 'indicadores_uf', 'rows', CAST(COUNT(*) AS BIGINT) FROM ({state})
UNION ALL SELECT 'evolucao_temporal', 'improved', CAST(COUNT(*) FILTER (WHERE melhorou = 1) AS BIGINT) FROM ({evolution})
UNION ALL SELECT 'evolucao_temporal', 'not_improved', CAST(COUNT(*) FILTER (WHERE melhorou = 0) AS BIGINT) FROM ({evolution})
UNION ALL SELECT 'indicadores_rede', 'rows', CAST(COUNT(*) AS BIGINT) FROM ({network})
"""
    return municipal, state, evolution, network, summary


(
    MUNICIPAL_INDICATORS_SQL,
    STATE_INDICATORS_SQL,
    YEAR_COMPARISON_SQL,
    NETWORK_INDICATORS_SQL,
    SUMMARY_COUNTS_SQL,
) = _gold_sql()
