"""Structured Streaming jobs over the event log, and the batch views built on their outputs.

Every streaming job processes what is available and stops
(``trigger(availableNow=True)``), keeping its progress in a checkpoint folder
so a restart lands no message twice and skips none.  File sinks and
``foreachBatch`` writes keyed by the micro-batch make the outputs exactly-once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letrado import config
from letrado.functions.expressions import arrival_month, arrival_year, literacy_flag, share_pct, utc_date
from letrado.plans.lake import Lake
from letrado.streaming import events as ev

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("chave", T.StringType()),
        T.StructField("produzido_em", T.TimestampType()),
        T.StructField("recebido_em", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("NU_ANO_AVALIACAO", T.LongType()),
        T.StructField("SG_UF", T.StringType()),
        T.StructField("CO_MUNICIPIO", T.LongType()),
        T.StructField("ID_ALUNO", T.LongType()),
        T.StructField("ID_ESCOLA", T.LongType()),
        T.StructField("VL_PROFICIENCIA_LP", T.DoubleType()),
        T.StructField("IN_ALFABETIZADO", T.LongType()),
    ]
)

LANDED_SCHEMA = T.StructType(
    [f for f in PARSED_SCHEMA.fields if f.name in ("seq", "recebido_em", *config.EVENT_FIELDS)]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.StringType())]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("recebido_em", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def run_until_drained(writer, name: str) -> None:
    """Start a stream writer that processes what is available, and wait for it."""
    query = writer.trigger(availableNow=True).queryName(name).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_events(stream: DataFrame, path: str, checkpoint: str, arrival: Column | None = None) -> None:
    """Append readable events to ``path`` partitioned by arrival year and two-digit month.

    ``arrival`` defaults to the recorded arrival time; tests may inject another.
    """
    arrival = F.col("recebido_em") if arrival is None else arrival
    rows = ev.readable_events(ev.parse_messages(stream)).select(
        "seq", "recebido_em", *config.EVENT_FIELDS,
        arrival_year(arrival).alias("year"), arrival_month(arrival).alias("month"),
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "month")
        .outputMode("append")
    )
    run_until_drained(writer, "land_events")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed events, read back with ``year`` int and ``month`` text."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path).select(*LANDED_SCHEMA.fieldNames())


def store_parsed(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append every message, parsed, to ``path`` (the base of the batch views)."""
    writer = (
        ev.parse_messages(stream)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_until_drained(writer, "parse_events")


def store_quarantine(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append unusable messages with their reason to ``path``."""
    rows = ev.with_quarantine_reason(ev.parse_messages(stream)).where(F.col("reason").isNotNull())
    writer = (
        rows.select("seq", "recebido_em", "payload", "reason")
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_until_drained(writer, "quarantine_events")


def store_late(stream: DataFrame, path: str, checkpoint: str, threshold_seconds: float = 86_400.0) -> None:
    """Append messages that arrived more than ``threshold_seconds`` after production."""
    delay = ev.delay_seconds()
    rows = stream.where(F.col("produzido_em").isNotNull() & (delay > threshold_seconds)).select(
        "seq", "produzido_em", "recebido_em", delay.alias("atraso_segundos")
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_until_drained(writer, "late_events")


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # coalesce(1) would move the whole aggregation, with the state of every partition, into one task.
        batch.repartition(1).write.mode("overwrite").parquet(path)

    return write


def store_daily_arrivals(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Keep per-day message counts (one-day tumbling windows on arrival time).

    A stateful aggregation whose state is one row per day; each micro-batch
    rewrites the complete table, so a replayed batch writes the same result.
    """
    parsed = ev.parse_messages(stream)
    counts = parsed.groupBy(F.window("recebido_em", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("mensagens"), F.count_if(F.col("readable")).alias("legiveis")
    )
    out = counts.select(utc_date(F.col("w.start")).alias("dia"), "mensagens", "legiveis")
    writer = (
        out.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(path))
    )
    run_until_drained(writer, "daily_arrivals")


# ------------------------------------------------------------- batch views

def dedup_copies(parsed: DataFrame) -> DataFrame:
    """Readable events with redelivered copies removed, keeping each set's smallest ``seq``.

    Copies share payload text and producer time (null equal to null).  They are
    grouped by a digest of the payload, so long texts are neither sorted nor
    compared, whatever order the copies arrived in.
    """
    readable = parsed.where(F.col("readable"))
    kept = readable.groupBy(F.sha2("payload", 256).alias("copy"), "produzido_em").agg(
        F.min_by(F.struct(*ev.EVENT_COLUMNS), F.col("seq")).alias("e")
    )
    return kept.select("e.*")


def flag_disagreements(events: DataFrame) -> DataFrame:
    """Events whose sent literacy flag is null or differs from the flag recomputed from the score."""
    scored = events.where(F.col("VL_PROFICIENCIA_LP").isNotNull()).withColumn(
        "flag_calculado", literacy_flag("VL_PROFICIENCIA_LP")
    )
    return scored.where(~F.col("IN_ALFABETIZADO").eqNullSafe(F.col("flag_calculado"))).select(
        "seq", "VL_PROFICIENCIA_LP", "IN_ALFABETIZADO", "flag_calculado"
    )


def monthly_summary(landed: DataFrame) -> DataFrame:
    """Per arrival month: events, distinct pupils, scored events and literate ones."""
    low, high = config.EVENT_SCORE_RANGE
    score = F.col("VL_PROFICIENCIA_LP")
    scored = score.between(low, high)
    agg = landed.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("eventos"),
        F.count_distinct("ID_ALUNO").cast("bigint").alias("alunos_distintos"),
        F.count_if(scored).cast("bigint").alias("com_nota"),
        F.count_if(scored & (score >= config.LITERACY_CUTOFF)).cast("bigint").alias("alfabetizados"),
    )
    return agg.withColumn("taxa", share_pct("alfabetizados", "com_nota"))


# ------------------------------------------------------------- jobs

def _paths(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    lake = Lake.for_source(spark, source_dir)
    return lake.path("stream", name), lake.checkpoint(name)


def parsed_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the parsed-message store up to date and read it."""
    path, ckpt = _paths(spark, source_dir, "parsed")
    store_parsed(ev.read_event_stream(spark, source_dir), path, ckpt)
    return spark.read.schema(PARSED_SCHEMA).parquet(path)


def stream_parse_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed seven-field events of every readable message, redeliveries included."""
    return ev.readable_events(parsed_store(spark, source_dir))


def stream_quarantine_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusable messages with the first reason that applies."""
    lake = Lake.for_source(spark, source_dir)
    path = lake.path("quarantine", "eventos")
    store_quarantine(ev.read_event_stream(spark, source_dir), path, lake.checkpoint("quarantine_events"))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def stream_land_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable events landed in ``bronze/streaming`` by arrival year and month."""
    lake = Lake.for_source(spark, source_dir)
    path = lake.path("bronze", "streaming")
    land_events(ev.read_event_stream(spark, source_dir), path, lake.checkpoint("land_events"))
    return read_landed(spark, path)


def stream_dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable events with redelivered copies removed."""
    return dedup_copies(parsed_store(spark, source_dir))


def stream_late_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages that arrived more than a day after they were produced."""
    path, ckpt = _paths(spark, source_dir, "late")
    store_late(ev.read_event_stream(spark, source_dir), path, ckpt)
    schema = "seq bigint, produzido_em timestamp, recebido_em timestamp, atraso_segundos double"
    return spark.read.schema(schema).parquet(path)


def stream_arrivals_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and readable messages per UTC day of arrival."""
    path, ckpt = _paths(spark, source_dir, "arrivals_by_day")
    store_daily_arrivals(ev.read_event_stream(spark, source_dir), path, ckpt)
    return spark.read.schema("dia date, mensagens bigint, legiveis bigint").parquet(path)


def event_flag_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed events whose sent flag disagrees with the score cutoff."""
    return flag_disagreements(stream_parse_events(spark, source_dir))


def event_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly summary of the landed events."""
    return monthly_summary(stream_land_events(spark, source_dir))


def redelivery_shares(messages: DataFrame) -> DataFrame:
    """Per producer and arrival month (UTC): readable messages, redelivered ones and their share.

    A message is a redelivery if a copy of it (same payload and producer time) has a
    smaller ``seq``, in whatever month that one arrived.  The producer is the payload's
    ORIGEM when it is a JSON string; other messages form a group of their own.
    """
    copy = [F.sha2("payload", 256).alias("copy"), "produzido_em"]
    readable = messages.withColumn("_doc", ev.document("payload")).where(ev.is_object("_doc"))
    month = [arrival_year(F.col("recebido_em")).alias("year"), arrival_month(F.col("recebido_em")).alias("month")]
    rows = readable.select("seq", *copy, ev.text_field("_doc", "ORIGEM").alias("origem"), *month)
    sent = rows.groupBy("copy", "produzido_em", "origem", "year", "month").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("seq"))
    # Of all months a message arrived in, the one with its first copy has one redelivery fewer.
    first = sent.groupBy("copy", "produzido_em").agg(
        F.min_by(F.struct("origem", "year", "month"), "seq").alias("first")
    ).groupBy("first").agg(F.count(F.lit(1)).alias("firsts")).select("first.*", "firsts")
    totals = sent.groupBy("origem", "year", "month").agg(F.sum("n").alias("mensagens"))
    both = totals.withColumn("firsts", F.lit(0)).unionByName(first.withColumn("mensagens", F.lit(0)))
    out = both.groupBy("origem", "year", "month").agg(F.sum("mensagens").alias("mensagens"), (F.sum("mensagens") - F.sum("firsts")).alias("reenviadas"))
    return out.withColumn("share", share_pct("reenviadas", "mensagens"))


def event_duplicate_rate_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of redelivered messages per producer and arrival month."""
    return redelivery_shares(ev.read_event_log(spark, source_dir))


def lag_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentiles of delivery delay per arrival month."""
    timed = messages.where(F.col("produzido_em").isNotNull()).withColumn("_d", ev.delay_seconds())
    q = F.percentile_approx("_d", [0.5, 0.95, 0.99], accuracy)
    agg = timed.groupBy(
        arrival_year("recebido_em").alias("year"), arrival_month("recebido_em").alias("month")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return agg.select("year", "month", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def approx_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery delay percentiles per arrival month, with bounded rank error."""
    return lag_quantiles(ev.read_event_log(spark, source_dir))


def heavy_municipalities(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Municipalities sending at least ``share`` of the events, with their counts.

    Counting per municipality is one partially aggregated shuffle; the total is
    a single number brought to the driver, not a row set.
    """
    located = events.where(F.col("CO_MUNICIPIO").isNotNull())
    counts = located.groupBy("CO_MUNICIPIO").agg(F.count(F.lit(1)).alias("_n"))
    total = located.count()
    return counts.where(F.col("_n") >= F.lit(share * total)).select(
        "CO_MUNICIPIO", F.col("_n").cast("double").alias("eventos_aprox")
    )


def approx_top_municipalities_by_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities that send the most events."""
    return heavy_municipalities(stream_parse_events(spark, source_dir))



def latency_by_state(parsed: DataFrame, threshold_seconds: float = 86_400.0) -> DataFrame:
    """Per state and arrival month: readable messages with a producer time, and the late share."""
    timed = parsed.where(F.col("readable") & F.col("produzido_em").isNotNull() & F.col("SG_UF").isNotNull())
    agg = timed.groupBy(
        F.upper(F.trim(F.col("SG_UF"))).alias("sigla_uf"),
        arrival_year("recebido_em").alias("year"),
        arrival_month("recebido_em").alias("month"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("mensagens"),
        F.count_if(ev.delay_seconds() > threshold_seconds).cast("bigint").alias("atrasadas"),
    )
    return agg.withColumn("share_atrasadas", share_pct("atrasadas", "mensagens"))


def event_latency_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of late messages per state and arrival month."""
    return latency_by_state(parsed_store(spark, source_dir))


# What the event jobs return, as statements over the raw message table.
def _event_sql() -> dict[str, str]:
    from letrado.plans.silver import SILVER_ALUNOS_SQL
    from letrado.plans.sqltext import r2

    def text(name: str) -> str:
        return f"json_extract_string(doc, '$.{name}')"

    def kind(name: str) -> str:
        return f"json_type(json_extract(doc, '$.{name}'))"

    numeric_kinds = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
    numeral = "'-?[0-9]+(\\.[0-9]+)?'"

    def accepted(name: str) -> str:
        return f"({kind(name)} IN {numeric_kinds} OR ({kind(name)} = 'VARCHAR' AND regexp_full_match({text(name)}, {numeral})))"

    def number(name: str) -> str:
        return f"CASE WHEN {accepted(name)} THEN TRY_CAST({text(name)} AS DOUBLE) END"

    def whole(name: str) -> str:
        d = f"TRY_CAST({text(name)} AS DECIMAL(38,10))"
        x = f"TRY_CAST({text(name)} AS DOUBLE)"
        return f"CASE WHEN {accepted(name)} AND {d} = floor({d}) AND {x} = floor({x}) THEN TRY_CAST({d} AS BIGINT) END"

    def field(name: str) -> str:
        if name == "SG_UF":
            return f"CASE WHEN {kind(name)} = 'VARCHAR' THEN {text(name)} END"
        return whole(name) if name in config.EVENT_INTEGER_FIELDS else number(name)

    fields = ",\n  ".join(f"{field(n)} AS {n}" for n in config.EVENT_FIELDS)
    parsed = f"""
SELECT seq, chave, produzido_em, recebido_em, payload, doc IS NOT NULL AS readable,
  {fields}
FROM (
  SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS doc
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS valid FROM eventos_avaliacao))"""
    cols = ", ".join(ev.EVENT_COLUMNS)
    seven = ", ".join(config.EVENT_FIELDS)
    utc = "timezone('UTC', recebido_em)"
    sql = {}
    sql["stream_parse_events"] = f"SELECT {cols} FROM ({parsed}) WHERE readable"
    any_missing = " OR ".join(f"{f} IS NULL" for f in config.EVENT_FIELDS)
    sql["stream_quarantine_events"] = f"""
SELECT seq, recebido_em, payload, reason FROM (
  SELECT *, CASE
    WHEN NOT readable THEN 'unreadable'
    WHEN {any_missing} THEN 'missing_field'
    WHEN NOT regexp_full_match(SG_UF, '[A-Z]{{2}}') THEN 'bad_state'
    WHEN VL_PROFICIENCIA_LP < 400 OR VL_PROFICIENCIA_LP > 950 THEN 'score_range'
    WHEN IN_ALFABETIZADO <> (CASE WHEN VL_PROFICIENCIA_LP >= 743 THEN 1 ELSE 0 END) THEN 'flag_mismatch'
  END AS reason FROM ({parsed}))
WHERE reason IS NOT NULL"""
    landed = f"""
SELECT seq, recebido_em, {seven}, CAST(year({utc}) AS INTEGER) AS year, strftime({utc}, '%m') AS month
FROM ({parsed}) WHERE readable"""
    sql["stream_land_events"] = landed
    sql["compact_streaming_partitions"] = landed
    dedup = f"""
SELECT {cols} FROM ({parsed}) WHERE readable
QUALIFY row_number() OVER (PARTITION BY payload, produzido_em ORDER BY seq) = 1"""
    sql["stream_dedup_events"] = dedup
    delay = "(epoch_us(recebido_em) - epoch_us(produzido_em)) / 1000000.0"
    sql["stream_late_events"] = f"""
SELECT seq, produzido_em, recebido_em, CAST({delay} AS DOUBLE) AS atraso_segundos FROM eventos_avaliacao
WHERE produzido_em IS NOT NULL AND {delay} > 86400"""
    sql["stream_arrivals_by_day"] = f"""
SELECT CAST({utc} AS DATE) AS dia, CAST(COUNT(*) AS BIGINT) AS mensagens,
  CAST(COUNT(*) FILTER (WHERE readable) AS BIGINT) AS legiveis
FROM ({parsed}) GROUP BY 1"""
    sql["stream_running_rate_by_state"] = f"""
SELECT NU_ANO_AVALIACAO, sigla_uf, eventos, alfabetizados,
  {r2("100.0 * alfabetizados / eventos")} AS taxa FROM (
  SELECT NU_ANO_AVALIACAO, upper(trim(SG_UF)) AS sigla_uf, CAST(COUNT(*) AS BIGINT) AS eventos,
    CAST(COUNT(*) FILTER (WHERE VL_PROFICIENCIA_LP >= 743) AS BIGINT) AS alfabetizados
  FROM ({dedup}) WHERE NU_ANO_AVALIACAO IS NOT NULL AND SG_UF IS NOT NULL
    AND VL_PROFICIENCIA_LP BETWEEN 400 AND 950 GROUP BY 1, 2)"""
    sql["event_flag_check"] = f"""
SELECT seq, VL_PROFICIENCIA_LP, IN_ALFABETIZADO, flag_calculado FROM (
  SELECT *, CAST(CASE WHEN VL_PROFICIENCIA_LP >= 743 THEN 1 ELSE 0 END AS BIGINT) AS flag_calculado
  FROM ({parsed}) WHERE readable AND VL_PROFICIENCIA_LP IS NOT NULL)
WHERE IN_ALFABETIZADO IS DISTINCT FROM flag_calculado"""
    sql["event_monthly_summary"] = f"""
SELECT year, month, eventos, alunos_distintos, com_nota, alfabetizados,
  {r2("CASE WHEN com_nota = 0 THEN NULL ELSE 100.0 * alfabetizados / com_nota END")} AS taxa FROM (
  SELECT year, month, CAST(COUNT(*) AS BIGINT) AS eventos, CAST(COUNT(DISTINCT ID_ALUNO) AS BIGINT) AS alunos_distintos,
    CAST(COUNT(*) FILTER (WHERE VL_PROFICIENCIA_LP BETWEEN 400 AND 950) AS BIGINT) AS com_nota,
    CAST(COUNT(*) FILTER (WHERE VL_PROFICIENCIA_LP BETWEEN 400 AND 950 AND VL_PROFICIENCIA_LP >= 743) AS BIGINT) AS alfabetizados
  FROM ({landed}) GROUP BY 1, 2)"""
    complete = " AND ".join(f"{f} IS NOT NULL" for f in config.EVENT_FIELDS)
    sql["events_upsert_students"] = f"""
WITH e AS (
  SELECT * FROM ({dedup}) WHERE {complete} AND VL_PROFICIENCIA_LP BETWEEN 400 AND 950
  QUALIFY row_number() OVER (PARTITION BY ID_ALUNO, NU_ANO_AVALIACAO ORDER BY seq DESC) = 1),
s AS ({SILVER_ALUNOS_SQL})
SELECT ID_ALUNO AS id_aluno, NU_ANO_AVALIACAO AS ano, upper(trim(SG_UF)) AS sigla_uf, CO_MUNICIPIO AS id_municipio,
  ID_ESCOLA AS id_escola, CAST(NULL AS VARCHAR) AS rede, VL_PROFICIENCIA_LP AS vl_proficiencia_lp,
  CAST(CASE WHEN VL_PROFICIENCIA_LP >= 743 THEN 1 ELSE 0 END AS BIGINT) AS in_alfabetizado, 'evento' AS origem
FROM e
UNION ALL
SELECT id_aluno, ano, sigla_uf, id_municipio, id_escola, rede, vl_proficiencia_lp, in_alfabetizado, 'lote'
FROM s WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.ID_ALUNO = s.id_aluno AND e.NU_ANO_AVALIACAO = s.ano)"""
    sql["event_latency_by_state"] = f"""
SELECT sigla_uf, year, month, mensagens, atrasadas,
  {r2("100.0 * atrasadas / mensagens")} AS share_atrasadas FROM (
  SELECT upper(trim(SG_UF)) AS sigla_uf, CAST(year({utc}) AS INTEGER) AS year, strftime({utc}, '%m') AS month,
    CAST(COUNT(*) AS BIGINT) AS mensagens, CAST(COUNT(*) FILTER (WHERE {delay} > 86400) AS BIGINT) AS atrasadas
  FROM ({parsed}) WHERE readable AND produzido_em IS NOT NULL AND SG_UF IS NOT NULL GROUP BY 1, 2, 3)"""
    return sql


EVENT_SQL = _event_sql()
