"""Assessment results from the event stream, as cleaned pupils and as municipal indicators.

A pupil's latest event counts.  :func:`store_results` keeps running sums per year and
municipality: when a later event of a pupil arrives, it takes the earlier one back.  Every
micro-batch adds the events it brought and the changes they make; both appear at once, and a
repeated micro-batch takes the place of its first attempt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from letrado import config
from letrado.functions.expressions import decode_codes, literacy_flag, required_growth, risk_flag, target_gap, year_change, years_remaining
from letrado.operators.aggregates import MEASURES, PART_COLUMNS, PART_ROWS, RATE, literacy_parts, measures_from_parts, summed_parts
from letrado.operators.filters import exclude_value
from letrado.plans.lake import Lake
from letrado.plans.silver import silver_tables
from letrado.sources.sinks import write_year_partitions
from letrado.sources.tables import raw_table, scan_years
from letrado.sources.versions import current_parts, new_folder, switch
from letrado.streaming import events as ev
from letrado.streaming import jobs
from letrado.streaming.serving import latest_event_per_pupil

PUPIL = ("ID_ALUNO", "NU_ANO_AVALIACAO")
RESULT_SCHEMA = (
    "ID_ALUNO bigint, NU_ANO_AVALIACAO bigint, CO_MUNICIPIO bigint, VL_PROFICIENCIA_LP double, "
    "copy string, produzido_em timestamp, seq bigint"
)
CHANGE_SCHEMA = "ano bigint, id_municipio bigint, _rows bigint, _hits bigint, _score_sum decimal(38,6), _score_n bigint"

# Streamed years extend the yearly series from here on.
FIRST_STREAMED_YEAR = 2025


def usable_results(parsed: DataFrame) -> DataFrame:
    """Readable events with all seven fields and a possible score, and the digest that their copies share."""
    low, high = config.EVENT_SCORE_RANGE
    complete = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in config.EVENT_FIELDS])
    usable = parsed.where(F.col("readable") & complete & F.col("VL_PROFICIENCIA_LP").between(low, high))
    return usable.select(*PUPIL, "CO_MUNICIPIO", "VL_PROFICIENCIA_LP", F.sha2("payload", 256).alias("copy"), "produzido_em", "seq")


def latest_results(results: DataFrame) -> DataFrame:
    """The latest result of every pupil and year.  Copies of an event count at their first arrival."""
    once = results.groupBy(*PUPIL, "copy", "produzido_em").agg(
        F.min("seq").alias("seq"), F.first("CO_MUNICIPIO").alias("CO_MUNICIPIO"), F.first("VL_PROFICIENCIA_LP").alias("VL_PROFICIENCIA_LP")
    )
    return once.groupBy(*PUPIL).agg(F.max_by(F.struct("CO_MUNICIPIO", "VL_PROFICIENCIA_LP"), "seq").alias("r")).select(*PUPIL, "r.*")


def municipal_parts(latest: DataFrame) -> DataFrame:
    """Additive literacy parts per year and municipality; the sent flag is ignored."""
    named = latest.select(
        F.col("NU_ANO_AVALIACAO").alias("ano"), F.col("CO_MUNICIPIO").alias("id_municipio"),
        literacy_flag("VL_PROFICIENCIA_LP").alias("in_alfabetizado"), F.col("VL_PROFICIENCIA_LP").alias("vl_proficiencia_lp"),
    )
    return literacy_parts(named, ["ano", "id_municipio"])


def changed_parts(known: DataFrame, new: DataFrame) -> DataFrame:
    """What ``new`` results change in the municipal parts, given all ``known`` ones.

    Only pupils with a new result are looked at: their old latest result is taken back and
    their new one added.
    """
    old = known.join(new.select(*PUPIL).distinct(), list(PUPIL), "left_semi")
    minus = municipal_parts(latest_results(old)).withColumns({c: -F.col(c) for c in PART_COLUMNS})
    both = minus.unionByName(municipal_parts(latest_results(old.unionByName(new))))
    return both.groupBy("ano", "id_municipio").agg(*summed_parts())


def _read(spark: SparkSession, path: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    parts = current_parts(spark, path).items()
    folders = [f"{p.folder}/{table}" for batch, p in parts if before is None or int(batch) < before]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def store_results(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Add the waiting events of a stream to the results stored at ``path``."""

    def add(batch: DataFrame, number: int) -> None:
        spark, folder = batch.sparkSession, new_folder(path)
        usable_results(ev.parse_messages(batch)).write.parquet(f"{folder}/events")
        new = spark.read.schema(RESULT_SCHEMA).parquet(f"{folder}/events")
        changed_parts(_read(spark, path, "events", RESULT_SCHEMA, number), new).write.parquet(f"{folder}/changes")
        switch(spark, path, folder, {str(number): new.count()})

    jobs.run_until_drained(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), "results")


def running_parts(spark: SparkSession, path: str) -> DataFrame:
    """Current municipal parts: the sum of all stored changes."""
    changes = _read(spark, path, "changes", CHANGE_SCHEMA)
    return changes.groupBy("ano", "id_municipio").agg(*summed_parts()).where(F.col(PART_ROWS) > 0)


def target_of_year(year: str = "ano"):
    """The municipal target for a row's year; null outside the years with targets."""
    return F.coalesce(*[F.when(F.col(year) == y, F.col(f"meta_alfabetizacao_{y}")) for y in config.TARGET_YEARS])


def event_indicators(parts: DataFrame, targets: DataFrame) -> DataFrame:
    """Municipal indicators of streamed years against the public network's target of the year.

    A municipality appears once per row of 2024 targets, or once without any.
    """
    goals = targets.where((F.col("ano") == 2024) & (F.col("rede") == config.PUBLIC_NETWORK)).drop("ano", "rede", "sigla_uf")
    out = parts.withColumns(measures_from_parts()).join(goals, "id_municipio", "left")
    out = out.withColumns({"meta_mun_alf_ano": target_of_year(), "meta_mun_alf_2030": F.col("meta_alfabetizacao_2030"), "anos_restantes": years_remaining("ano")})
    return out.select(
        "ano", "id_municipio", "total_alunos_avaliados", "taxa_real_calculada", "media_proficiencia_lp", "meta_mun_alf_ano", "meta_mun_alf_2030",
        target_gap(RATE, "meta_mun_alf_ano").alias("gap_meta_ano"), risk_flag(RATE).alias("flag_risco"), "anos_restantes",
        required_growth(RATE, "meta_mun_alf_2030", "anos_restantes").alias("crescimento_anual_necessario"),
    )


def _stored(df: DataFrame, lake: Lake, layer: str, name: str) -> DataFrame:
    # The years of a table are few.
    df = df.checkpoint()
    years = [r["ano"] for r in df.select("ano").distinct().collect()]
    write_year_partitions(df, lake.path(layer, name), "ano", years)
    return scan_years(df.sparkSession, lake.path(layer, name), years, schema=df.schema)


def gold_indicadores_eventos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal indicators from the event stream (``gold/indicadores_eventos``)."""
    lake = Lake.for_source(spark, source_dir)
    path = lake.path("stream", "results")
    store_results(ev.read_event_stream(spark, source_dir), path, lake.checkpoint("results"))
    indicators = event_indicators(running_parts(spark, path), silver_tables(spark, source_dir).meta_municipio)
    return _stored(indicators, lake, "gold", "indicadores_eventos")


def register_entries(years: DataFrame, schools: DataFrame) -> DataFrame:
    """Network and location of every school and year in ``years`` (id_escola, ano), from the school register.

    The latest entries that began by that year hold.  A value that is missing in one of them,
    or differs between them, is null.
    """
    entries = schools.select(F.col("ID_ESCOLA").alias("id_escola"), "NU_ANO_INICIO", "TP_DEPENDENCIA", "TP_LOCALIZACAO")
    held = years.distinct().join(entries, "id_escola").where(F.col("NU_ANO_INICIO") <= F.col("ano"))

    def agreed(name: str):
        return F.when((F.count(name) == F.count(F.lit(1))) & (F.min(name) == F.max(name)), F.min(name))

    per_entry = held.groupBy("id_escola", "ano", "NU_ANO_INICIO").agg(agreed("TP_DEPENDENCIA").alias("code"), agreed("TP_LOCALIZACAO").alias("tp_localizacao"))
    last = per_entry.groupBy("id_escola", "ano").agg(F.max_by(F.struct("code", "tp_localizacao"), "NU_ANO_INICIO").alias("e"))
    return last.select("id_escola", "ano", decode_codes("e.code", config.PUPIL_NETWORKS).alias("rede"), "e.tp_localizacao")


def event_pupils(deduped: DataFrame, schools: DataFrame) -> DataFrame:
    """Streamed results with the columns of the cleaned pupils; private schools are dropped."""
    latest = latest_event_per_pupil(deduped).drop("rede")
    found = latest.join(register_entries(latest.select("id_escola", "ano"), schools), ["id_escola", "ano"], "left")
    one = F.lit(1).cast("bigint")
    return exclude_value(found, "rede", config.PRIVATE_NETWORK).select(
        "id_aluno", "ano", "sigla_uf", "id_municipio", "id_escola", "rede", "tp_localizacao", F.lit(2).cast("bigint").alias("serie"),
        one.alias("in_presenca_lp"), one.alias("in_preenchimento_lp"), "vl_proficiencia_lp", "in_alfabetizado",
        F.lit(None).cast("double").alias("peso_aluno_lp"), F.lit(None).cast("string").alias("tx_resp_lp"),
    )


def silver_eventos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed results in the cleaned pupil layer (``silver/eventos``)."""
    pupils = event_pupils(jobs.stream_dedup_events(spark, source_dir), raw_table(spark, source_dir, "escolas"))
    return _stored(pupils, Lake.for_source(spark, source_dir), "silver", "eventos")


def yearly_series(pupils: DataFrame, targets: DataFrame) -> DataFrame:
    """Rate per year, municipality and network with its change since the year before it in the series.

    A group appears once per row of 2024 targets with its municipality and network, or once
    without any.
    """
    keys = ["ano", "id_municipio", "rede"]
    rates = literacy_parts(pupils.dropna(subset=keys), keys).withColumns(measures_from_parts())
    before = Window.partitionBy("id_municipio", "rede").orderBy("ano")
    rates = rates.withColumns({"ano_anterior": F.lag("ano").over(before), "variacao": year_change(F.lag(RATE).over(before), RATE)})
    goals = targets.where(F.col("ano") == 2024).drop("ano", "sigla_uf")
    out = rates.join(goals, ["id_municipio", "rede"], "left").withColumn("meta_mun_alf_ano", target_of_year())
    return out.select(*keys, *MEASURES, "ano_anterior", "variacao", "meta_mun_alf_ano", target_gap(RATE, "meta_mun_alf_ano").alias("gap_meta_ano"))


def gold_serie_anual(spark: SparkSession, source_dir: str) -> DataFrame:
    """One series over the batch years and the streamed years (``gold/serie_anual``)."""
    s = silver_tables(spark, source_dir)
    streamed = silver_eventos(spark, source_dir).where(F.col("ano") >= FIRST_STREAMED_YEAR)
    series = yearly_series(s.alunos.unionByName(streamed), s.meta_municipio)
    return _stored(series, Lake.for_source(spark, source_dir), "gold", "serie_anual")


# What these jobs return, as statements over the raw tables.
def _result_sql() -> dict[str, str]:
    from letrado.plans.silver import SILVER_ALUNOS_SQL, SILVER_META_MUNICIPIO_SQL
    from letrado.plans.sqltext import measures, r2, with_ctes

    complete = " AND ".join(f"{f} IS NOT NULL" for f in config.EVENT_FIELDS)
    latest = f"""
SELECT * FROM ({jobs.EVENT_SQL["stream_dedup_events"]}) WHERE {complete} AND VL_PROFICIENCIA_LP BETWEEN 400 AND 950
QUALIFY row_number() OVER (PARTITION BY ID_ALUNO, NU_ANO_AVALIACAO ORDER BY seq DESC) = 1"""
    goal = "CASE ano " + " ".join(f"WHEN {y} THEN meta_alfabetizacao_{y}" for y in config.TARGET_YEARS) + " END"
    goals = f"SELECT * EXCLUDE (ano, sigla_uf) FROM ({SILVER_META_MUNICIPIO_SQL}) WHERE ano = 2024"
    indicators = with_ctes(
        {
            "g": f"""
SELECT NU_ANO_AVALIACAO AS ano, CO_MUNICIPIO AS id_municipio, {measures("alfabetizado", "VL_PROFICIENCIA_LP")}
FROM (SELECT *, CASE WHEN VL_PROFICIENCIA_LP >= 743 THEN 1 ELSE 0 END AS alfabetizado FROM ({latest})) GROUP BY 1, 2""",
            "j": f"SELECT g.*, m.* EXCLUDE (id_municipio, rede), {goal} AS meta_mun_alf_ano FROM g LEFT JOIN ({goals} AND rede = 'Pública') m ON g.id_municipio = m.id_municipio",
        },
        f"""
SELECT ano, id_municipio, total_alunos_avaliados, taxa_real_calculada, media_proficiencia_lp, meta_mun_alf_ano,
  meta_alfabetizacao_2030 AS meta_mun_alf_2030, {r2("taxa_real_calculada - meta_mun_alf_ano")} AS gap_meta_ano,
  CAST(CASE WHEN taxa_real_calculada < 50 THEN 1 ELSE 0 END AS BIGINT) AS flag_risco, CAST(2030 - ano AS BIGINT) AS anos_restantes,
  {r2("CASE WHEN ano = 2030 THEN NULL ELSE (meta_alfabetizacao_2030 - taxa_real_calculada) / (2030 - ano) END")} AS crescimento_anual_necessario
FROM j""",
    )
    pupils = with_ctes(
        {
            "e": latest,
            "r": """
SELECT e.seq, s.TP_DEPENDENCIA AS code, s.TP_LOCALIZACAO AS place FROM e JOIN escolas s ON s.ID_ESCOLA = e.ID_ESCOLA AND s.NU_ANO_INICIO <= e.NU_ANO_AVALIACAO
QUALIFY rank() OVER (PARTITION BY e.seq ORDER BY s.NU_ANO_INICIO DESC) = 1""",
            "a": """
SELECT seq, CASE WHEN COUNT(code) = COUNT(*) AND COUNT(DISTINCT code) = 1 THEN MIN(code) END AS code,
  CASE WHEN COUNT(place) = COUNT(*) AND COUNT(DISTINCT place) = 1 THEN MIN(place) END AS place FROM r GROUP BY seq""",
        },
        """
SELECT ID_ALUNO AS id_aluno, NU_ANO_AVALIACAO AS ano, upper(trim(SG_UF)) AS sigla_uf, CO_MUNICIPIO AS id_municipio, ID_ESCOLA AS id_escola,
  CASE code WHEN 1 THEN 'Federal' WHEN 2 THEN 'Estadual' WHEN 3 THEN 'Municipal' END AS rede, place AS tp_localizacao, CAST(2 AS BIGINT) AS serie,
  CAST(1 AS BIGINT) AS in_presenca_lp, CAST(1 AS BIGINT) AS in_preenchimento_lp, VL_PROFICIENCIA_LP AS vl_proficiencia_lp,
  CAST(CASE WHEN VL_PROFICIENCIA_LP >= 743 THEN 1 ELSE 0 END AS BIGINT) AS in_alfabetizado, CAST(NULL AS DOUBLE) AS peso_aluno_lp, CAST(NULL AS VARCHAR) AS tx_resp_lp
FROM e LEFT JOIN a ON e.seq = a.seq WHERE code IS DISTINCT FROM 4""",
    )
    series = with_ctes(
        {
            "p": f"SELECT * FROM ({SILVER_ALUNOS_SQL}) UNION ALL SELECT * FROM ({pupils}) WHERE ano >= 2025",
            "g": f"SELECT ano, id_municipio, rede, {measures()} FROM p WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IS NOT NULL GROUP BY 1, 2, 3",
            "w": """
SELECT *, lag(ano) OVER b AS ano_anterior, lag(taxa_real_calculada) OVER b AS antes
FROM g WINDOW b AS (PARTITION BY id_municipio, rede ORDER BY ano)""",
            "j": f"SELECT w.*, {goal} AS meta_mun_alf_ano FROM w LEFT JOIN ({goals}) m ON w.id_municipio = m.id_municipio AND w.rede = m.rede",
        },
        f"""
SELECT ano, id_municipio, rede, taxa_real_calculada, media_proficiencia_lp, total_alunos_avaliados, ano_anterior,
  {r2("taxa_real_calculada - antes")} AS variacao, meta_mun_alf_ano, {r2("taxa_real_calculada - meta_mun_alf_ano")} AS gap_meta_ano FROM j""",
    )
    return {"gold_indicadores_eventos": indicators, "silver_eventos": pupils, "gold_serie_anual": series}


RESULT_SQL = _result_sql()
