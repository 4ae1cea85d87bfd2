"""Further literacy indicators for dashboards and follow-up, built on silver and gold.

Each function takes the tables it reads as DataFrames; the ``(spark, source_dir)``
wrappers at the end build those inputs from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from letrado import config
from letrado.functions.expressions import (
    exact_mean,
    flag,
    improved_flag,
    rate_pct,
    round2,
    share_pct,
    year_change,
    years_remaining,
    required_growth,
    target_gap,
)
from letrado.operators.aggregates import (
    MEASURES,
    PART_ROWS,
    RATE,
    group_measures,
    measures_from_parts,
    nested_variance,
    summed_parts,
)
from letrado.operators.filters import not_null
from letrado.operators.ranking import competition_rank, top_k_with_ties
from letrado.plans import gold
from letrado.plans.silver import SILVER_ALUNOS_SQL, landed, silver_tables, verified_students
from letrado.operators.dedup import dedup_rows

# Rates carry two decimals, so a decimal with two places holds them exactly.
RATE_DECIMAL = "decimal(12,2)"
# Pupil sampling weights are summed exactly in decimal.
WEIGHT_DECIMAL = "decimal(38,12)"


# ---------------------------------------------------------------- from pupils

def school_indicators(integrado: DataFrame) -> DataFrame:
    """Rate, mean score and pupils per year, municipality, school and network."""
    return group_measures(integrado, ("ano", "id_municipio", "id_escola", "rede"))


def score_distribution(integrado: DataFrame, band: float = 50.0) -> DataFrame:
    """Pupils per score band (``band`` points wide) per year and network, with shares."""
    scored = not_null(integrado, ("ano", "rede", "vl_proficiencia_lp"))
    counts = (
        scored.withColumn("faixa", (F.lit(band) * F.floor(F.col("vl_proficiencia_lp") / F.lit(band))).cast("double"))
        .groupBy("ano", "rede", "faixa")
        .agg(F.count(F.lit(1)).alias("alunos"))
    )
    total = F.sum("alunos").over(Window.partitionBy("ano", "rede"))
    return counts.withColumn("share", share_pct("alunos", total)).select("ano", "rede", "faixa", "alunos", "share")


def network_share(parts: DataFrame) -> DataFrame:
    """Share of assessed pupils in each network per year and state."""
    counts = (
        not_null(parts, ("ano", "sigla_uf", "rede"))
        .groupBy("ano", "sigla_uf", "rede")
        .agg(F.sum(PART_ROWS).cast("bigint").alias("alunos"))
    )
    total = F.sum("alunos").over(Window.partitionBy("ano", "sigla_uf"))
    return counts.withColumn("share", share_pct("alunos", total))


def rate_rollup(parts: DataFrame) -> DataFrame:
    """Measures nationally, per state, per network and per state and network, per year.

    One grouping-sets aggregation over the additive parts; a group whose own key
    is null is left out of its level only.
    """
    g = parts.groupingSets(
        [["ano"], ["ano", "sigla_uf"], ["ano", "rede"], ["ano", "sigla_uf", "rede"]],
        "ano", "sigla_uf", "rede",
    ).agg(*summed_parts(), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 3, "nacional")
        .when(F.col("_gid") == 1, "estado")
        .when(F.col("_gid") == 2, "rede")
        .otherwise("estado_rede")
    )
    keep = (
        F.col("ano").isNotNull()
        & (F.col("sigla_uf").isNotNull() | F.col("_gid").isin(2, 3))
        & (F.col("rede").isNotNull() | F.col("_gid").isin(1, 3))
    )
    return g.where(keep).withColumn("nivel", level).withColumns(measures_from_parts()).select(
        "nivel", "ano", "sigla_uf", "rede", *MEASURES
    )


def distinct_students(alunos: DataFrame) -> DataFrame:
    """Rows, distinct pupils and repeated pupil keys per assessment year."""
    return (
        alunos.groupBy("ano")
        .agg(F.count(F.lit(1)).alias("linhas"), F.count_distinct("id_aluno").alias("alunos_distintos"))
        .withColumn("chaves_repetidas", F.col("linhas") - F.col("alunos_distintos"))
        .select("ano", F.col("linhas").cast("bigint"), F.col("alunos_distintos").cast("bigint"), F.col("chaves_repetidas").cast("bigint"))
    )


def location_gap(integrado: DataFrame) -> DataFrame:
    """Urban against rural literacy rate per year and state."""
    df = not_null(integrado, ("ano", "sigla_uf"))
    urban, rural = F.col("tp_localizacao") == 1, F.col("tp_localizacao") == 2
    hit = F.col("in_alfabetizado")
    agg = df.groupBy("ano", "sigla_uf").agg(
        F.sum(F.when(urban, hit)).alias("_u"), F.count_if(urban).alias("_nu"),
        F.sum(F.when(rural, hit)).alias("_r"), F.count_if(rural).alias("_nr"),
    )
    agg = agg.withColumns({"taxa_urbana": rate_pct("_u", "_nu"), "taxa_rural": rate_pct("_r", "_nr")})
    return agg.withColumn("diferenca", round2(F.col("taxa_urbana") - F.col("taxa_rural"))).select(
        "ano", "sigla_uf", "taxa_urbana", "taxa_rural", "diferenca"
    )


def weighted_rate(integrado: DataFrame) -> DataFrame:
    """Literacy rate weighted by sampling weights per year, state and network."""
    df = not_null(integrado, ("ano", "sigla_uf", "rede")).where(F.col("peso_aluno_lp") > 0)
    w = F.col("peso_aluno_lp").cast(WEIGHT_DECIMAL)
    agg = df.groupBy("ano", "sigla_uf", "rede").agg(
        F.count(F.lit(1)).cast("bigint").alias("alunos"),
        F.sum(w).alias("_w"),
        F.sum(F.when(F.col("in_alfabetizado") == 1, w).otherwise(F.lit(0).cast(WEIGHT_DECIMAL))).alias("_wl"),
    )
    return agg.select(
        "ano", "sigla_uf", "rede", "alunos",
        F.col("_w").cast("double").alias("peso_total"),
        share_pct(F.col("_wl").cast("double"), F.col("_w").cast("double")).alias("taxa_ponderada"),
    )


def item_responses(alunos: DataFrame) -> DataFrame:
    """Share of each answer mark per item position and year, from the answer strings."""
    marks = (
        alunos.where(F.length("tx_resp_lp") > 0)
        .select("ano", F.posexplode(F.split("tx_resp_lp", "")).alias("pos", "marca"))
        .withColumn("item", (F.col("pos") + 1).cast("int"))
    )
    counts = marks.groupBy("ano", "item", "marca").agg(F.count(F.lit(1)).alias("respostas"))
    reached = F.sum("respostas").over(Window.partitionBy("ano", "item"))
    return counts.withColumn("share", share_pct("respostas", reached)).select("ano", "item", "marca", "respostas", "share")


def participation(bronze_alunos: DataFrame) -> DataFrame:
    """Enrolled, present and answering pupils per year and municipality, with rates."""
    rows = dedup_rows(bronze_alunos.drop("year") if "year" in bronze_alunos.columns else bronze_alunos)
    present = F.col("IN_PRESENCA_LP") == 1
    agg = rows.groupBy("NU_ANO_AVALIACAO", "CO_MUNICIPIO").agg(
        F.count(F.lit(1)).cast("bigint").alias("enrolled"),
        F.count_if(present).cast("bigint").alias("present"),
        F.count_if(present & (F.col("IN_PREENCHIMENTO_LP") == 1)).cast("bigint").alias("answered"),
    )
    return agg.withColumns(
        {
            "taxa_participacao": share_pct("present", "enrolled"),
            "taxa_preenchimento": share_pct("answered", "present"),
        }
    )


def national_target_gap(parts: DataFrame, targets_brasil: DataFrame) -> DataFrame:
    """Public-network national rate per year against the national targets."""
    public = gold.public_network(parts, ("ano",))
    # National targets: a few rows per year, so always broadcast.
    goals = F.broadcast(
        targets_brasil.where(F.col("rede") == config.PUBLIC_NETWORK).select(
            "ano",
            F.col("meta_alfabetizacao_2024").cast("double").alias("meta_br_alf_2024"),
            F.col("meta_alfabetizacao_2030").cast("double").alias("meta_br_alf_2030"),
        )
    )
    out = public.join(goals, "ano", "left").withColumn("anos_restantes", years_remaining("ano"))
    out = out.withColumns(
        {
            "gap_meta_2024": target_gap(RATE, "meta_br_alf_2024"),
            "crescimento_anual_necessario": required_growth(RATE, "meta_br_alf_2030", "anos_restantes"),
        }
    )
    return out.select(
        "ano", "rede", *MEASURES, "meta_br_alf_2024", "meta_br_alf_2030", "gap_meta_2024",
        "anos_restantes", "crescimento_anual_necessario",
    )


# --------------------------------------------------------- from official data

def level_shares(municipio: DataFrame, uf: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Sum of the nine proficiency-level shares of official rows that have all nine."""
    levels = [f"proporcao_aluno_nivel_{i}" for i in range(9)]

    def checked(df: DataFrame, source: str) -> DataFrame:
        total = F.col(levels[0])
        for c in levels[1:]:
            total = total + F.col(c)
        muni = F.col("id_municipio") if "id_municipio" in df.columns else F.lit(None).cast("bigint")
        return not_null(df, levels).select(
            F.lit(source).alias("fonte"), "ano", "sigla_uf", muni.alias("id_municipio"), "rede",
            total.alias("soma"),
        )

    both = checked(municipio, "municipio").unionByName(checked(uf, "uf"))
    return both.withColumn("consistente", F.abs(F.col("soma") - F.lit(100.0)) <= F.lit(tolerance))


def targets_long(targets: DataFrame) -> DataFrame:
    """One row per municipality, network, revision year and target year with a target."""
    entries = F.array(
        *[
            F.struct(F.lit(y).cast("int").alias("ano_meta"), F.col(f"meta_alfabetizacao_{y}").cast("double").alias("meta"))
            for y in config.TARGET_YEARS
        ]
    )
    return (
        targets.select("ano", "sigla_uf", "id_municipio", "rede", F.explode(entries).alias("e"))
        .select("ano", "sigla_uf", "id_municipio", "rede", "e.ano_meta", "e.meta")
        .where(F.col("meta").isNotNull())
    )


# -------------------------------------------------------------- from gold data

def _municipal_rates(municipal: DataFrame) -> DataFrame:
    return municipal.where(F.col("sigla_uf").isNotNull()).select(
        "ano", "sigla_uf", "rede", "id_municipio", RATE
    ).distinct()


def municipal_rank(municipal: DataFrame) -> DataFrame:
    """Rank of each municipality's rate within its state, year and network."""
    rates = _municipal_rates(municipal)
    part = ("ano", "sigla_uf", "rede")
    ranked = competition_rank(rates, part, RATE, descending=True)
    return ranked.withColumn(
        "n_municipios", F.count(F.lit(1)).over(Window.partitionBy(*part)).cast("int")
    ).select("ano", "sigla_uf", "rede", "id_municipio", RATE, "posicao", "n_municipios")


def state_ranking(state: DataFrame) -> DataFrame:
    """Rank of each state's rate within year and network, public aggregate included."""
    rates = state.select("ano", "rede", "sigla_uf", RATE).distinct()
    ranked = competition_rank(rates, ("ano", "rede"), RATE, descending=True)
    return ranked.withColumn(
        "n_estados", F.count(F.lit(1)).over(Window.partitionBy("ano", "rede")).cast("int")
    ).select("ano", "rede", "sigla_uf", RATE, "posicao", "n_estados")


def worst_gaps(municipal: DataFrame, k: int = 5) -> DataFrame:
    """Per year and state, the ``k`` municipal networks furthest below their 2024 target."""
    gaps = (
        municipal.where((F.col("rede") == "Municipal") & F.col("sigla_uf").isNotNull() & F.col("gap_meta_2024").isNotNull())
        .groupBy("ano", "sigla_uf", "id_municipio")
        .agg(F.min("gap_meta_2024").alias("gap_meta_2024"))
    )
    return top_k_with_ties(gaps, ("ano", "sigla_uf"), "gap_meta_2024", k, descending=False, tie_breaker="id_municipio").select(
        "ano", "sigla_uf", "id_municipio", "gap_meta_2024", "posicao"
    )


def top_improvers(evolution: DataFrame, k: int = 10) -> DataFrame:
    """Per network, the ``k`` municipalities whose rate rose most (ties included)."""
    rows = evolution.where(F.col("variacao").isNotNull()).select(
        "rede", "id_municipio", "taxa_2023", "taxa_2024", "variacao"
    ).distinct()
    return top_k_with_ties(rows, ("rede",), "variacao", k, descending=True, tie_breaker="id_municipio").select(
        "rede", "id_municipio", "taxa_2023", "taxa_2024", "variacao", "posicao"
    )


def persistent_risk(evolution: DataFrame, threshold: float = config.RISK_THRESHOLD) -> DataFrame:
    """Municipal networks below the risk line in both years."""
    return evolution.where(
        (F.col("taxa_2023") < threshold) & (F.col("taxa_2024") < threshold)
    ).select("id_municipio", "rede", "taxa_2023", "taxa_2024", "variacao").distinct()


def students_in_risk(municipal: DataFrame) -> DataFrame:
    """Pupils per year and state in municipal networks flagged at risk."""
    rows = municipal.where(F.col("sigla_uf").isNotNull()).select(
        "ano", "sigla_uf", "id_municipio", "rede", "total_alunos_avaliados", "flag_risco"
    ).distinct()
    agg = rows.groupBy("ano", "sigla_uf").agg(
        F.sum("total_alunos_avaliados").cast("bigint").alias("alunos_total"),
        F.coalesce(F.sum(F.when(F.col("flag_risco") == 1, F.col("total_alunos_avaliados"))), F.lit(0)).cast("bigint").alias("alunos_em_risco"),
    )
    return agg.withColumn("share_em_risco", share_pct("alunos_em_risco", "alunos_total"))


def target_attainment(municipal: DataFrame) -> DataFrame:
    """Per year, state and network: municipalities with a 2024 target and those meeting it."""
    per_muni = (
        municipal.where(F.col("sigla_uf").isNotNull() & F.col("meta_mun_alf_2024").isNotNull())
        .groupBy("ano", "sigla_uf", "rede", "id_municipio")
        .agg(F.max("meta_mun_alf_2024").alias("_goal"), F.max(RATE).alias("_rate"))
    )
    agg = per_muni.groupBy("ano", "sigla_uf", "rede").agg(
        F.count(F.lit(1)).cast("bigint").alias("com_meta"),
        F.count_if(F.col("_rate") >= F.col("_goal")).cast("bigint").alias("atingiram"),
    )
    return agg.withColumn("share_atingiram", share_pct("atingiram", "com_meta"))


def network_gap(municipal: DataFrame) -> DataFrame:
    """State-network minus municipal-network rate inside each municipality and year."""
    rates = municipal.select("ano", "id_municipio", "rede", RATE).distinct()
    agg = rates.groupBy("ano", "id_municipio").agg(
        F.max(F.when(F.col("rede") == "Estadual", F.col(RATE))).alias("taxa_estadual"),
        F.max(F.when(F.col("rede") == "Municipal", F.col(RATE))).alias("taxa_municipal"),
        F.count_if(F.col("rede") == "Estadual").alias("_e"),
        F.count_if(F.col("rede") == "Municipal").alias("_m"),
    )
    return agg.where((F.col("_e") > 0) & (F.col("_m") > 0)).select(
        "ano", "id_municipio", "taxa_estadual", "taxa_municipal",
        round2(F.col("taxa_estadual") - F.col("taxa_municipal")).alias("diferenca"),
    )


def state_year_change(state: DataFrame, years=config.YEARS) -> DataFrame:
    """Change of each state's rate from the first to the last year, per network."""
    first, last = int(years[0]), int(years[-1])
    rates = state.select("ano", "sigla_uf", "rede", RATE).distinct()
    wide = rates.groupBy("sigla_uf", "rede").agg(
        F.max(F.when(F.col("ano") == first, F.col(RATE))).alias(f"taxa_{first}"),
        F.max(F.when(F.col("ano") == last, F.col(RATE))).alias(f"taxa_{last}"),
    )
    wide = wide.withColumn("variacao", year_change(f"taxa_{first}", f"taxa_{last}"))
    return wide.withColumn("melhorou", improved_flag("variacao"))


def state_dispersion(municipal: DataFrame) -> DataFrame:
    """Count, plain mean and population standard deviation of municipal rates per state.

    Sums are exact decimals, so the figures do not depend on row order.
    """
    x = F.col(RATE).cast(RATE_DECIMAL)
    agg = _municipal_rates(municipal).groupBy("ano", "sigla_uf", "rede").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_municipios"),
        F.sum(x).alias("_s"),
        F.sum(x * x).alias("_s2"),
    )
    n = F.col("n_municipios")
    numerator = (n * F.col("_s2") - F.col("_s") * F.col("_s")).cast("double")
    return agg.select(
        "ano", "sigla_uf", "rede", "n_municipios",
        exact_mean("_s", "n_municipios").alias("media_taxas"),
        F.sqrt(F.greatest(numerator, F.lit(0.0)) / (n * n).cast("double")).alias("desvio_padrao"),
    )


def official_reconciliation(municipal: DataFrame) -> DataFrame:
    """Computed against official municipal rate per year, municipality and network."""
    rows = municipal.where(F.col("mun_taxa_alfabetizacao").isNotNull()).select(
        "ano", "id_municipio", "rede", RATE, "mun_taxa_alfabetizacao"
    ).distinct()
    return rows.withColumn("diferenca", round2(F.col(RATE) - F.col("mun_taxa_alfabetizacao")))


def state_official_reconciliation(state: DataFrame) -> DataFrame:
    """Computed against official state rate per year, state and network."""
    rows = state.where(F.col("uf_taxa_alfabetizacao").isNotNull()).select(
        "ano", "sigla_uf", "rede", RATE, "uf_taxa_alfabetizacao"
    ).distinct()
    return rows.withColumn("diferenca", round2(F.col(RATE) - F.col("uf_taxa_alfabetizacao")))


def extraordinary_effort(evolution: DataFrame, municipal: DataFrame, horizon_years: int = 6) -> DataFrame:
    """Projects the 2030 rate from the yearly change and flags a pace short of the target."""
    both = evolution.where(F.col("taxa_2023").isNotNull() & F.col("taxa_2024").isNotNull())
    finals = municipal.where((F.col("ano") == 2024) & F.col("meta_mun_alf_2030").isNotNull()).select(
        "id_municipio", "rede", "meta_mun_alf_2030"
    ).distinct()
    out = both.join(finals, ["id_municipio", "rede"], "inner")
    out = out.withColumn("projecao_2030", round2(F.col("taxa_2024") + F.lit(float(horizon_years)) * F.col("variacao")))
    return out.select(
        "id_municipio", "rede", "taxa_2023", "taxa_2024", "variacao", "projecao_2030", "meta_mun_alf_2030",
        flag(F.col("projecao_2030") < F.col("meta_mun_alf_2030")).alias("precisa_intervencao"),
    )


def school_year_change(integrado: DataFrame, evolution: DataFrame) -> DataFrame:
    """Each school's rate in both years, its change, and its municipal network's change."""
    schools = school_indicators(integrado)
    wide = schools.groupBy("id_municipio", "id_escola", "rede").agg(
        F.max(F.when(F.col("ano") == 2023, F.col(RATE))).alias("taxa_2023"),
        F.max(F.when(F.col("ano") == 2024, F.col(RATE))).alias("taxa_2024"),
        F.max(F.when(F.col("ano") == 2023, F.col("total_alunos_avaliados"))).alias("alunos_2023"),
        F.max(F.when(F.col("ano") == 2024, F.col("total_alunos_avaliados"))).alias("alunos_2024"),
    )
    wide = wide.withColumn("variacao", year_change("taxa_2023", "taxa_2024"))
    municipal = evolution.select("id_municipio", "rede", F.col("variacao").alias("variacao_municipio")).distinct()
    out = wide.join(municipal, ["id_municipio", "rede"], "left")
    against = (F.col("variacao") * F.col("variacao_municipio")) < 0
    return out.select(
        "id_municipio", "id_escola", "rede", "taxa_2023", "taxa_2024", "alunos_2023", "alunos_2024",
        "variacao", "variacao_municipio", flag(against).alias("contra_tendencia"),
    )


def target_trajectory(municipal: DataFrame, evolution: DataFrame, year: int = 2024) -> DataFrame:
    """Per municipal network and target year, the target next to the rate its trend projects."""
    base = municipal.where(F.col("ano") == year).select(
        "id_municipio", "rede", RATE, *[f"meta_mun_alf_{y}" for y in config.TARGET_YEARS]
    ).distinct()
    trend = evolution.select("id_municipio", "rede", "variacao").distinct()
    rows = base.join(trend, ["id_municipio", "rede"], "left")
    entries = F.array(
        *[F.struct(F.lit(y).cast("int").alias("ano_meta"), F.col(f"meta_mun_alf_{y}").alias("meta")) for y in config.TARGET_YEARS]
    )
    long = rows.select("id_municipio", "rede", RATE, "variacao", F.explode(entries).alias("e")).select(
        "id_municipio", "rede", RATE, "variacao", "e.ano_meta", "e.meta"
    ).where(F.col("meta").isNotNull())
    projected = round2(F.col(RATE) + F.col("variacao") * (F.col("ano_meta") - F.lit(year)).cast("double"))
    return long.withColumn("projecao", projected).withColumn("gap", round2(F.col("projecao") - F.col("meta")))


def school_network_inequality(integrado: DataFrame) -> DataFrame:
    """Spread of school rates inside each year, municipality and network.

    Count, exact mean, population standard deviation, highest and lowest school
    rate; sums are exact decimals, so the figures do not depend on row order.
    """
    schools = school_indicators(integrado)
    x = F.col(RATE).cast(RATE_DECIMAL)
    agg = schools.groupBy("ano", "id_municipio", "rede").agg(
        F.count(F.lit(1)).cast("bigint").alias("escolas"),
        F.sum(x).alias("_s"),
        F.sum(x * x).alias("_s2"),
        F.max(RATE).alias("maior_taxa"),
        F.min(RATE).alias("menor_taxa"),
    )
    n = F.col("escolas")
    numerator = (n * F.col("_s2") - F.col("_s") * F.col("_s")).cast("double")
    return agg.select(
        "ano", "id_municipio", "rede", "escolas",
        exact_mean("_s", "escolas").alias("media_taxas"),
        F.sqrt(F.greatest(numerator, F.lit(0.0)) / (n * n).cast("double")).alias("desvio_padrao"),
        "maior_taxa", "menor_taxa",
        round2(F.col("maior_taxa") - F.col("menor_taxa")).alias("amplitude"),
    )


def answer_patterns(alunos: DataFrame, band: float = 50.0, blank: str = ".", double: str = "*") -> DataFrame:
    """Per year, score band and item: answers, blanks and double marks, with their shares."""
    scored = alunos.where(F.col("vl_proficiencia_lp").isNotNull() & (F.length("tx_resp_lp") > 0))
    marks = scored.select(
        "ano",
        (F.lit(band) * F.floor(F.col("vl_proficiencia_lp") / F.lit(band))).cast("double").alias("faixa"),
        F.posexplode(F.split("tx_resp_lp", "")).alias("pos", "marca"),
    )
    agg = marks.groupBy("ano", "faixa", (F.col("pos") + 1).cast("int").alias("item")).agg(
        F.count(F.lit(1)).cast("bigint").alias("respostas"),
        F.count_if(F.col("marca") == blank).cast("bigint").alias("brancos"),
        F.count_if(F.col("marca") == double).cast("bigint").alias("duplas"),
    )
    return agg.withColumns(
        {"share_brancos": share_pct("brancos", "respostas"), "share_duplas": share_pct("duplas", "respostas")}
    )


# -------------------------------------------------------------------- jobs

def _parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.parts_from_raw(spark, source_dir)


def school_indicators_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literacy measures per year and school."""
    return school_indicators(verified_students(spark, source_dir))


def state_rate_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """States ranked by rate within year and network."""
    return state_ranking(gold.gold_tables(spark, source_dir).indicadores_uf)


def municipal_rank_within_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities ranked by rate within state, year and network."""
    return municipal_rank(gold.gold_tables(spark, source_dir).indicadores_municipio)


def worst_gap_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five municipal networks furthest below target per year and state."""
    return worst_gaps(gold.gold_tables(spark, source_dir).indicadores_municipio)


def top_improvers_by_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten biggest improvements per network."""
    return top_improvers(gold.gold_tables(spark, source_dir).evolucao_temporal)


def persistent_risk_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal networks at risk in both years."""
    return persistent_risk(gold.gold_tables(spark, source_dir).evolucao_temporal)


def students_in_risk_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pupils in networks at risk per year and state."""
    return students_in_risk(gold.gold_tables(spark, source_dir).indicadores_municipio)


def target_attainment_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities meeting their 2024 target per year, state and network."""
    return target_attainment(gold.gold_tables(spark, source_dir).indicadores_municipio)


def network_gap_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-network against municipal-network rate inside each municipality."""
    return network_gap(gold.gold_tables(spark, source_dir).indicadores_municipio)


def state_year_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly change of each state's rate per network."""
    return state_year_change(gold.gold_tables(spark, source_dir).indicadores_uf)


def rate_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures at four grains in one result."""
    return rate_rollup(_parts(spark, source_dir))


def score_distribution_by_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score bands per year and network."""
    return score_distribution(verified_students(spark, source_dir))


def network_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of pupils per network in each state and year."""
    return network_share(_parts(spark, source_dir))


def state_rate_dispersion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of municipal rates inside each state."""
    return state_dispersion(gold.gold_tables(spark, source_dir).indicadores_municipio)


def distinct_students_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct pupils per year."""
    return distinct_students(silver_tables(spark, source_dir).alunos)


def level_share_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Official level shares that should add up to 100."""
    s = silver_tables(spark, source_dir)
    return level_shares(s.municipio, s.uf)


def location_gap_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Urban against rural rate per year and state."""
    return location_gap(verified_students(spark, source_dir))


def weighted_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted literacy rate per year, state and network."""
    return weighted_rate(verified_students(spark, source_dir))


def item_response_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer marks per item position and year."""
    return item_responses(silver_tables(spark, source_dir).alunos)


def national_target_gap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """National public-network rate against national targets."""
    s = silver_tables(spark, source_dir)
    return national_target_gap(gold.stored_parts(gold.joined_parts(s.alunos, s.municipio)), s.meta_brasil)


def official_rate_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Computed against official municipal rates."""
    return official_reconciliation(gold.gold_tables(spark, source_dir).indicadores_municipio)


def state_official_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Computed against official state rates."""
    return state_official_reconciliation(gold.gold_tables(spark, source_dir).indicadores_uf)


def municipal_targets_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal targets, one row per target year."""
    return targets_long(silver_tables(spark, source_dir).meta_municipio)


def extraordinary_effort_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities whose pace falls short of their 2030 target."""
    g = gold.gold_tables(spark, source_dir)
    return extraordinary_effort(g.evolucao_temporal, g.indicadores_municipio)


def participation_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Participation and answer rates per year and municipality."""
    return participation(landed(spark, source_dir, "alunos"))


# What these indicators return, as statements over the raw tables.
def _indicator_sql() -> dict[str, str]:
    from letrado.plans.gold import MUNICIPAL_INDICATORS_SQL as G1, STATE_INDICATORS_SQL as G2, YEAR_COMPARISON_SQL as G3
    from letrado.plans.silver import (
        INTEGRADO_SQL as I,
        SILVER_ALUNOS_SQL as A,
        SILVER_META_BRASIL_SQL as B,
        SILVER_META_MUNICIPIO_SQL as M,
        SILVER_MUNICIPIO_SQL as MU,
        SILVER_UF_SQL as U,
    )
    from letrado.plans.sqltext import measures, r2, share

    levels = [f"proporcao_aluno_nivel_{i}" for i in range(9)]
    level_sum = " + ".join(levels)
    all_levels = " AND ".join(f"{c} IS NOT NULL" for c in levels)
    sql = {}
    sql["school_indicators"] = f"""
SELECT ano, id_municipio, id_escola, rede, {measures()} FROM ({I})
WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND id_escola IS NOT NULL AND rede IS NOT NULL
GROUP BY ano, id_municipio, id_escola, rede"""
    sql["score_distribution_by_network"] = f"""
SELECT ano, rede, faixa, alunos, {share("alunos", "SUM(alunos) OVER (PARTITION BY ano, rede)")} AS share FROM (
  SELECT ano, rede, CAST(50 * floor(vl_proficiencia_lp / 50) AS DOUBLE) AS faixa, CAST(COUNT(*) AS BIGINT) AS alunos
  FROM ({I}) WHERE ano IS NOT NULL AND rede IS NOT NULL AND vl_proficiencia_lp IS NOT NULL GROUP BY 1, 2, 3)"""
    sql["network_share_by_state"] = f"""
SELECT ano, sigla_uf, rede, alunos, {share("alunos", "SUM(alunos) OVER (PARTITION BY ano, sigla_uf)")} AS share FROM (
  SELECT ano, sigla_uf, rede, CAST(COUNT(*) AS BIGINT) AS alunos FROM ({I})
  WHERE ano IS NOT NULL AND sigla_uf IS NOT NULL AND rede IS NOT NULL GROUP BY 1, 2, 3)"""
    sql["rate_rollup"] = f"""
WITH i AS ({I})
SELECT 'nacional' AS nivel, ano, CAST(NULL AS VARCHAR) AS sigla_uf, CAST(NULL AS VARCHAR) AS rede, {measures()}
FROM i WHERE ano IS NOT NULL GROUP BY ano
UNION ALL SELECT 'estado', ano, sigla_uf, NULL, {measures()} FROM i
WHERE ano IS NOT NULL AND sigla_uf IS NOT NULL GROUP BY ano, sigla_uf
UNION ALL SELECT 'rede', ano, NULL, rede, {measures()} FROM i
WHERE ano IS NOT NULL AND rede IS NOT NULL GROUP BY ano, rede
UNION ALL SELECT 'estado_rede', ano, sigla_uf, rede, {measures()} FROM i
WHERE ano IS NOT NULL AND sigla_uf IS NOT NULL AND rede IS NOT NULL GROUP BY ano, sigla_uf, rede"""
    sql["distinct_students_by_year"] = f"""
SELECT ano, CAST(COUNT(*) AS BIGINT) AS linhas, CAST(COUNT(DISTINCT id_aluno) AS BIGINT) AS alunos_distintos,
  CAST(COUNT(*) - COUNT(DISTINCT id_aluno) AS BIGINT) AS chaves_repetidas
FROM ({A}) GROUP BY ano"""
    sql["level_share_check"] = f"""
SELECT 'municipio' AS fonte, ano, sigla_uf, id_municipio, rede, {level_sum} AS soma,
  abs(({level_sum}) - 100.0) <= 0.1 AS consistente FROM ({MU}) WHERE {all_levels}
UNION ALL
SELECT 'uf', ano, sigla_uf, CAST(NULL AS BIGINT), rede, {level_sum}, abs(({level_sum}) - 100.0) <= 0.1
FROM ({U}) WHERE {all_levels}"""
    sql["location_gap_by_state"] = f"""
SELECT ano, sigla_uf, taxa_urbana, taxa_rural, {r2("taxa_urbana - taxa_rural")} AS diferenca FROM (
  SELECT ano, sigla_uf,
    {r2("CASE WHEN COUNT(*) FILTER (WHERE tp_localizacao = 1) = 0 THEN NULL ELSE CAST(SUM(in_alfabetizado) FILTER (WHERE tp_localizacao = 1) AS DOUBLE) / COUNT(*) FILTER (WHERE tp_localizacao = 1) * 100 END")} AS taxa_urbana,
    {r2("CASE WHEN COUNT(*) FILTER (WHERE tp_localizacao = 2) = 0 THEN NULL ELSE CAST(SUM(in_alfabetizado) FILTER (WHERE tp_localizacao = 2) AS DOUBLE) / COUNT(*) FILTER (WHERE tp_localizacao = 2) * 100 END")} AS taxa_rural
  FROM ({I}) WHERE ano IS NOT NULL AND sigla_uf IS NOT NULL GROUP BY ano, sigla_uf)"""
    sql["weighted_rate_by_state"] = f"""
SELECT ano, sigla_uf, rede, CAST(COUNT(*) AS BIGINT) AS alunos,
  CAST(SUM(CAST(peso_aluno_lp AS DECIMAL(38,12))) AS DOUBLE) AS peso_total,
  {share("CAST(SUM(CASE WHEN in_alfabetizado = 1 THEN CAST(peso_aluno_lp AS DECIMAL(38,12)) ELSE 0 END) AS DOUBLE)", "CAST(SUM(CAST(peso_aluno_lp AS DECIMAL(38,12))) AS DOUBLE)")} AS taxa_ponderada
FROM ({I}) WHERE ano IS NOT NULL AND sigla_uf IS NOT NULL AND rede IS NOT NULL AND peso_aluno_lp > 0
GROUP BY ano, sigla_uf, rede"""
    sql["item_response_distribution"] = f"""
SELECT ano, item, marca, respostas, {share("respostas", "SUM(respostas) OVER (PARTITION BY ano, item)")} AS share FROM (
  SELECT ano, CAST(i AS INTEGER) AS item, substr(tx_resp_lp, CAST(i AS BIGINT), 1) AS marca, CAST(COUNT(*) AS BIGINT) AS respostas
  FROM ({A}) a, range(1, length(tx_resp_lp) + 1) r(i)
  WHERE tx_resp_lp IS NOT NULL GROUP BY 1, 2, 3)"""
    sql["national_target_gap"] = f"""
WITH p AS (
  SELECT ano, 'Pública' AS rede, {measures()} FROM ({I})
  WHERE rede IN ('Estadual', 'Municipal') AND ano IS NOT NULL GROUP BY ano),
b AS (SELECT ano, meta_alfabetizacao_2024, meta_alfabetizacao_2030 FROM ({B}) WHERE rede = 'Pública')
SELECT p.ano, p.rede, p.taxa_real_calculada, p.media_proficiencia_lp, p.total_alunos_avaliados,
  b.meta_alfabetizacao_2024 AS meta_br_alf_2024, b.meta_alfabetizacao_2030 AS meta_br_alf_2030,
  {r2("p.taxa_real_calculada - b.meta_alfabetizacao_2024")} AS gap_meta_2024,
  CAST(2030 - p.ano AS BIGINT) AS anos_restantes,
  {r2("CASE WHEN 2030 - p.ano = 0 THEN NULL ELSE (b.meta_alfabetizacao_2030 - p.taxa_real_calculada) / (2030 - p.ano) END")} AS crescimento_anual_necessario
FROM p LEFT JOIN b ON p.ano = b.ano"""
    sql["participation_by_municipality"] = f"""
SELECT NU_ANO_AVALIACAO, CO_MUNICIPIO, enrolled, present, answered,
  {share("present", "enrolled")} AS taxa_participacao, {share("answered", "present")} AS taxa_preenchimento
FROM (
  SELECT NU_ANO_AVALIACAO, CO_MUNICIPIO, CAST(COUNT(*) AS BIGINT) AS enrolled,
    CAST(COUNT(*) FILTER (WHERE IN_PRESENCA_LP = 1) AS BIGINT) AS present,
    CAST(COUNT(*) FILTER (WHERE IN_PRESENCA_LP = 1 AND IN_PREENCHIMENTO_LP = 1) AS BIGINT) AS answered
  FROM (SELECT DISTINCT * FROM alunos WHERE NU_ANO_AVALIACAO IN (2023, 2024)) GROUP BY 1, 2)"""
    sql["municipal_targets_long"] = f"""
SELECT ano, sigla_uf, id_municipio, rede, ano_meta, meta FROM (
  {" UNION ALL ".join(f"SELECT ano, sigla_uf, id_municipio, rede, CAST({y} AS INTEGER) AS ano_meta, CAST(meta_alfabetizacao_{y} AS DOUBLE) AS meta FROM ({M})" for y in config.TARGET_YEARS)}
) WHERE meta IS NOT NULL"""
    mrates = f"SELECT DISTINCT ano, sigla_uf, rede, id_municipio, taxa_real_calculada FROM ({G1}) WHERE sigla_uf IS NOT NULL"
    sql["municipal_rank_within_state"] = f"""
SELECT ano, sigla_uf, rede, id_municipio, taxa_real_calculada,
  CAST(rank() OVER (PARTITION BY ano, sigla_uf, rede ORDER BY taxa_real_calculada DESC) AS INTEGER) AS posicao,
  CAST(COUNT(*) OVER (PARTITION BY ano, sigla_uf, rede) AS INTEGER) AS n_municipios
FROM ({mrates})"""
    sql["state_rate_ranking"] = f"""
SELECT ano, rede, sigla_uf, taxa_real_calculada,
  CAST(rank() OVER (PARTITION BY ano, rede ORDER BY taxa_real_calculada DESC) AS INTEGER) AS posicao,
  CAST(COUNT(*) OVER (PARTITION BY ano, rede) AS INTEGER) AS n_estados
FROM (SELECT DISTINCT ano, rede, sigla_uf, taxa_real_calculada FROM ({G2}))"""
    sql["worst_gap_municipalities"] = f"""
SELECT * FROM (
  SELECT ano, sigla_uf, id_municipio, gap_meta_2024,
    CAST(rank() OVER (PARTITION BY ano, sigla_uf ORDER BY gap_meta_2024) AS INTEGER) AS posicao
  FROM (SELECT ano, sigla_uf, id_municipio, MIN(gap_meta_2024) AS gap_meta_2024 FROM ({G1})
        WHERE rede = 'Municipal' AND sigla_uf IS NOT NULL AND gap_meta_2024 IS NOT NULL GROUP BY 1, 2, 3))
WHERE posicao <= 5"""
    sql["top_improvers_by_network"] = f"""
SELECT * FROM (
  SELECT rede, id_municipio, taxa_2023, taxa_2024, variacao,
    CAST(rank() OVER (PARTITION BY rede ORDER BY variacao DESC) AS INTEGER) AS posicao
  FROM (SELECT DISTINCT rede, id_municipio, taxa_2023, taxa_2024, variacao FROM ({G3}) WHERE variacao IS NOT NULL))
WHERE posicao <= 10"""
    sql["persistent_risk_municipalities"] = f"""
SELECT DISTINCT id_municipio, rede, taxa_2023, taxa_2024, variacao FROM ({G3})
WHERE taxa_2023 < 50 AND taxa_2024 < 50"""
    sql["students_in_risk_municipalities"] = f"""
SELECT ano, sigla_uf, alunos_total, alunos_em_risco, {share("alunos_em_risco", "alunos_total")} AS share_em_risco FROM (
  SELECT ano, sigla_uf, CAST(SUM(total_alunos_avaliados) AS BIGINT) AS alunos_total,
    CAST(COALESCE(SUM(total_alunos_avaliados) FILTER (WHERE flag_risco = 1), 0) AS BIGINT) AS alunos_em_risco
  FROM (SELECT DISTINCT ano, sigla_uf, id_municipio, rede, total_alunos_avaliados, flag_risco FROM ({G1}) WHERE sigla_uf IS NOT NULL)
  GROUP BY ano, sigla_uf)"""
    sql["target_attainment_by_state"] = f"""
SELECT ano, sigla_uf, rede, com_meta, atingiram, {share("atingiram", "com_meta")} AS share_atingiram FROM (
  SELECT ano, sigla_uf, rede, CAST(COUNT(*) AS BIGINT) AS com_meta, CAST(COUNT(*) FILTER (WHERE r >= g) AS BIGINT) AS atingiram
  FROM (SELECT ano, sigla_uf, rede, id_municipio, MAX(meta_mun_alf_2024) AS g, MAX(taxa_real_calculada) AS r
        FROM ({G1}) WHERE sigla_uf IS NOT NULL AND meta_mun_alf_2024 IS NOT NULL GROUP BY 1, 2, 3, 4)
  GROUP BY ano, sigla_uf, rede)"""
    sql["network_gap_by_municipality"] = f"""
SELECT ano, id_municipio, e AS taxa_estadual, m AS taxa_municipal, {r2("e - m")} AS diferenca FROM (
  SELECT ano, id_municipio,
    MAX(taxa_real_calculada) FILTER (WHERE rede = 'Estadual') AS e,
    MAX(taxa_real_calculada) FILTER (WHERE rede = 'Municipal') AS m,
    COUNT(*) FILTER (WHERE rede = 'Estadual') AS ne, COUNT(*) FILTER (WHERE rede = 'Municipal') AS nm
  FROM (SELECT DISTINCT ano, id_municipio, rede, taxa_real_calculada FROM ({G1})) GROUP BY 1, 2)
WHERE ne > 0 AND nm > 0"""
    sql["state_year_change"] = f"""
SELECT sigla_uf, rede, taxa_2023, taxa_2024, variacao, CAST(CASE WHEN variacao > 0 THEN 1 ELSE 0 END AS BIGINT) AS melhorou FROM (
  SELECT sigla_uf, rede, t23 AS taxa_2023, t24 AS taxa_2024, {r2("t24 - t23")} AS variacao FROM (
    SELECT sigla_uf, rede, MAX(taxa_real_calculada) FILTER (WHERE ano = 2023) AS t23,
      MAX(taxa_real_calculada) FILTER (WHERE ano = 2024) AS t24
    FROM (SELECT DISTINCT ano, sigla_uf, rede, taxa_real_calculada FROM ({G2})) GROUP BY 1, 2))"""
    sql["state_rate_dispersion"] = f"""
SELECT ano, sigla_uf, rede, CAST(n AS BIGINT) AS n_municipios, CAST(s AS DOUBLE) / n AS media_taxas,
  sqrt(greatest(CAST(n * s2 - s * s AS DOUBLE), 0.0) / CAST(n * n AS DOUBLE)) AS desvio_padrao
FROM (
  SELECT ano, sigla_uf, rede, COUNT(*) AS n, SUM(CAST(taxa_real_calculada AS DECIMAL(12,2))) AS s,
    SUM(CAST(taxa_real_calculada AS DECIMAL(12,2)) * CAST(taxa_real_calculada AS DECIMAL(12,2))) AS s2
  FROM ({mrates}) GROUP BY 1, 2, 3)"""
    sql["official_rate_reconciliation"] = f"""
SELECT ano, id_municipio, rede, taxa_real_calculada, mun_taxa_alfabetizacao,
  {r2("taxa_real_calculada - mun_taxa_alfabetizacao")} AS diferenca
FROM (SELECT DISTINCT ano, id_municipio, rede, taxa_real_calculada, mun_taxa_alfabetizacao FROM ({G1})
      WHERE mun_taxa_alfabetizacao IS NOT NULL)"""
    sql["state_official_reconciliation"] = f"""
SELECT ano, sigla_uf, rede, taxa_real_calculada, uf_taxa_alfabetizacao,
  {r2("taxa_real_calculada - uf_taxa_alfabetizacao")} AS diferenca
FROM (SELECT DISTINCT ano, sigla_uf, rede, taxa_real_calculada, uf_taxa_alfabetizacao FROM ({G2})
      WHERE uf_taxa_alfabetizacao IS NOT NULL)"""
    sql["extraordinary_effort_municipalities"] = f"""
SELECT id_municipio, rede, taxa_2023, taxa_2024, variacao, projecao_2030, meta_mun_alf_2030,
  CAST(CASE WHEN projecao_2030 < meta_mun_alf_2030 THEN 1 ELSE 0 END AS BIGINT) AS precisa_intervencao
FROM (
  SELECT e.id_municipio, e.rede, e.taxa_2023, e.taxa_2024, e.variacao,
    {r2("e.taxa_2024 + 6.0 * e.variacao")} AS projecao_2030, f.meta_mun_alf_2030
  FROM ({G3}) e
  JOIN (SELECT DISTINCT id_municipio, rede, meta_mun_alf_2030 FROM ({G1})
        WHERE ano = 2024 AND meta_mun_alf_2030 IS NOT NULL) f
    ON e.id_municipio = f.id_municipio AND e.rede = f.rede
  WHERE e.taxa_2023 IS NOT NULL AND e.taxa_2024 IS NOT NULL)"""
    return sql


INDICATOR_SQL = _indicator_sql()


def school_year_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools whose rate moved, next to their municipal network's change."""
    s = silver_tables(spark, source_dir)
    parts = gold.stored_parts(gold.joined_parts(s.alunos, s.municipio))
    g = gold.gold_from_parts(parts, s.meta_municipio, s.uf, s.meta_uf)
    return school_year_change(s.alunos, g.evolucao_temporal)


def municipal_target_trajectory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly targets to 2030 next to each municipal network's trend projection."""
    g = gold.gold_tables(spark, source_dir)
    return target_trajectory(g.indicadores_municipio, g.evolucao_temporal)


def equity_gaps(pupils: DataFrame) -> DataFrame:
    """Urban-rural and state-municipal gaps in literacy inside each municipality and year, ranked.

    A rate without pupils is null, and so is a difference with such a rate.
    ``posicao`` ranks municipalities of a year by their larger difference; ties share a rank.
    """
    sides = {
        "taxa_urbana": F.col("tp_localizacao") == 1,
        "taxa_rural": F.col("tp_localizacao") == 2,
        "taxa_estadual": F.col("rede") == "Estadual",
        "taxa_municipal": F.col("rede") == "Municipal",
    }
    sums = []
    for name, inside in sides.items():
        sums += [F.sum(F.when(inside, F.col("in_alfabetizado"))).alias(f"{name}_sim"), F.count_if(inside).alias(f"{name}_n")]
    rows = pupils.where(F.col("ano").isNotNull() & F.col("id_municipio").isNotNull()).groupBy("ano", "id_municipio").agg(*sums)
    rates = rows.select("ano", "id_municipio", *[rate_pct(f"{n}_sim", f"{n}_n").alias(n) for n in sides])
    gaps = rates.withColumns({
        "diferenca_localizacao": round2(F.col("taxa_urbana") - F.col("taxa_rural")),
        "diferenca_rede": round2(F.col("taxa_estadual") - F.col("taxa_municipal")),
    }).withColumn("maior_diferenca", F.greatest(F.abs("diferenca_localizacao"), F.abs("diferenca_rede")))
    # Ranks come from the counts of equal values, of which a year has 10,001 at most.
    values = gaps.where("maior_diferenca is not null").groupBy("ano", "maior_diferenca").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("ano").orderBy(F.desc("maior_diferenca")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select("ano", "maior_diferenca", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("posicao"))
    return gaps.join(ranks, ["ano", "maior_diferenca"], "left").select(
        "ano", "id_municipio", "taxa_urbana", "taxa_rural", "diferenca_localizacao",
        "taxa_estadual", "taxa_municipal", "diferenca_rede", "maior_diferenca", "posicao",
    )


def municipal_equity_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where inequality inside a municipality is largest, by location and by network."""
    return equity_gaps(silver_tables(spark, source_dir).alunos)


def school_network_inequality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uneven schools inside each municipal network."""
    return school_network_inequality(verified_students(spark, source_dir))


def answer_pattern_by_score_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank and double-marked answers per item and score band."""
    return answer_patterns(silver_tables(spark, source_dir).alunos)


def score_inequality(alunos: DataFrame) -> DataFrame:
    """How much of each year's variance of scores lies between states, municipalities, schools and pupils.

    Pupils without a score, state or municipality are left out.
    """
    levels = {"uf": "sigla_uf", "municipio": "id_municipio", "escola": "id_escola"}
    scored = not_null(alunos, ("vl_proficiencia_lp", "sigla_uf", "id_municipio"))
    parts = nested_variance(scored, "ano", levels, "vl_proficiencia_lp", "aluno")
    whole = F.sum("variancia").over(Window.partitionBy("ano"))
    return parts.withColumn("share", share_pct("variancia", F.nullif(whole, F.lit(0.0)))).withColumn("variancia", round2("variancia"))


def score_inequality_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of score inequality between states, municipalities, schools and pupils."""
    return score_inequality(silver_tables(spark, source_dir).alunos)


def _added_sql() -> dict[str, str]:
    from letrado.plans.gold import MUNICIPAL_INDICATORS_SQL as G1, YEAR_COMPARISON_SQL as G3
    from letrado.plans.sqltext import r2

    sql = {}
    sql["school_year_change"] = f"""
WITH s AS ({INDICATOR_SQL["school_indicators"]}),
w AS (
  SELECT id_municipio, id_escola, rede,
    MAX(taxa_real_calculada) FILTER (WHERE ano = 2023) AS taxa_2023,
    MAX(taxa_real_calculada) FILTER (WHERE ano = 2024) AS taxa_2024,
    MAX(total_alunos_avaliados) FILTER (WHERE ano = 2023) AS alunos_2023,
    MAX(total_alunos_avaliados) FILTER (WHERE ano = 2024) AS alunos_2024
  FROM s GROUP BY 1, 2, 3),
m AS (SELECT DISTINCT id_municipio, rede, variacao AS variacao_municipio FROM ({G3}))
SELECT w.id_municipio, w.id_escola, w.rede, taxa_2023, taxa_2024, alunos_2023, alunos_2024,
  {r2("taxa_2024 - taxa_2023")} AS variacao, m.variacao_municipio,
  CAST(CASE WHEN {r2("taxa_2024 - taxa_2023")} * m.variacao_municipio < 0 THEN 1 ELSE 0 END AS BIGINT) AS contra_tendencia
FROM w LEFT JOIN m ON w.id_municipio = m.id_municipio AND w.rede = m.rede"""
    years = list(config.TARGET_YEARS)
    unions = " UNION ALL ".join(
        f"SELECT id_municipio, rede, taxa_real_calculada, variacao, CAST({y} AS INTEGER) AS ano_meta, meta_mun_alf_{y} AS meta FROM b"
        for y in years
    )
    sql["municipal_target_trajectory"] = f"""
WITH g AS (SELECT DISTINCT id_municipio, rede, taxa_real_calculada, {", ".join(f"meta_mun_alf_{y}" for y in years)}
           FROM ({G1}) WHERE ano = 2024),
t AS (SELECT DISTINCT id_municipio, rede, variacao FROM ({G3})),
b AS (SELECT g.*, t.variacao FROM g LEFT JOIN t ON g.id_municipio = t.id_municipio AND g.rede = t.rede),
l AS ({unions})
SELECT id_municipio, rede, taxa_real_calculada, variacao, ano_meta, meta,
  {r2("taxa_real_calculada + variacao * CAST(ano_meta - 2024 AS DOUBLE)")} AS projecao,
  {r2(r2("taxa_real_calculada + variacao * CAST(ano_meta - 2024 AS DOUBLE)") + " - meta")} AS gap
FROM l WHERE meta IS NOT NULL"""
    sql["school_network_inequality"] = f"""
SELECT ano, id_municipio, rede, CAST(n AS BIGINT) AS escolas, CAST(s AS DOUBLE) / n AS media_taxas,
  sqrt(greatest(CAST(n * s2 - s * s AS DOUBLE), 0.0) / CAST(n * n AS DOUBLE)) AS desvio_padrao,
  mx AS maior_taxa, mn AS menor_taxa, {r2("mx - mn")} AS amplitude
FROM (
  SELECT ano, id_municipio, rede, COUNT(*) AS n, SUM(CAST(taxa_real_calculada AS DECIMAL(12,2))) AS s,
    SUM(CAST(taxa_real_calculada AS DECIMAL(12,2)) * CAST(taxa_real_calculada AS DECIMAL(12,2))) AS s2,
    MAX(taxa_real_calculada) AS mx, MIN(taxa_real_calculada) AS mn
  FROM ({INDICATOR_SQL["school_indicators"]}) GROUP BY 1, 2, 3)"""
    from letrado.plans.silver import SILVER_ALUNOS_SQL

    sql["answer_pattern_by_score_band"] = f"""
SELECT ano, faixa, item, respostas, brancos, duplas,
  {r2("CASE WHEN respostas = 0 THEN NULL ELSE 100.0 * brancos / respostas END")} AS share_brancos,
  {r2("CASE WHEN respostas = 0 THEN NULL ELSE 100.0 * duplas / respostas END")} AS share_duplas
FROM (
  SELECT ano, CAST(50 * floor(vl_proficiencia_lp / 50) AS DOUBLE) AS faixa, CAST(i AS INTEGER) AS item,
    CAST(COUNT(*) AS BIGINT) AS respostas,
    CAST(COUNT(*) FILTER (WHERE substr(tx_resp_lp, CAST(i AS BIGINT), 1) = '.') AS BIGINT) AS brancos,
    CAST(COUNT(*) FILTER (WHERE substr(tx_resp_lp, CAST(i AS BIGINT), 1) = '*') AS BIGINT) AS duplas
  FROM ({SILVER_ALUNOS_SQL}) a, range(1, length(tx_resp_lp) + 1) r(i)
  WHERE vl_proficiencia_lp IS NOT NULL AND tx_resp_lp IS NOT NULL GROUP BY 1, 2, 3)"""
    return sql


INDICATOR_SQL.update(_added_sql())

# Each pupil's distance from the mean of the groups around it.
INDICATOR_SQL["score_inequality_by_level"] = f"""
WITH m AS (
  SELECT ano, vl_proficiencia_lp AS x, sigla_uf AS u, id_municipio AS c, id_escola AS e,
    AVG(vl_proficiencia_lp) OVER (PARTITION BY ano) AS m0,
    AVG(vl_proficiencia_lp) OVER (PARTITION BY ano, sigla_uf) AS m1,
    AVG(vl_proficiencia_lp) OVER (PARTITION BY ano, sigla_uf, id_municipio) AS m2,
    AVG(vl_proficiencia_lp) OVER (PARTITION BY ano, sigla_uf, id_municipio, id_escola) AS m3
  FROM ({SILVER_ALUNOS_SQL}) WHERE vl_proficiencia_lp IS NOT NULL AND sigla_uf IS NOT NULL AND id_municipio IS NOT NULL),
p AS (
  SELECT ano, 'uf' AS nivel, COUNT(DISTINCT u) AS grupos, AVG((m1 - m0) ** 2) AS v FROM m GROUP BY ano
  UNION ALL SELECT ano, 'municipio', COUNT(DISTINCT (u, c)), AVG((m2 - m1) ** 2) FROM m GROUP BY ano
  UNION ALL SELECT ano, 'escola', COUNT(DISTINCT (u, c, e)), AVG((m3 - m2) ** 2) FROM m GROUP BY ano
  UNION ALL SELECT ano, 'aluno', COUNT(*), AVG((x - m3) ** 2) FROM m GROUP BY ano)
SELECT ano, nivel, grupos, round_even(v * 100, 0) / 100 AS variancia,
  round_even(10000 * v / nullif(SUM(v) OVER (PARTITION BY ano), 0), 0) / 100 AS share FROM p"""
