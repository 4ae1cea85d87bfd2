"""Running figures over the event stream in which every produced event counts once.

Copies of an event share payload and producer time.  Each micro-batch stores digests of the
events it is the first to bring, in folders by producer time, and the next ones read only the
folders of the times they hold.  So no state grows in memory with the events.  What a
micro-batch stores appears at once, and a repeated one takes the place of its first attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from letrado import config
from letrado.functions.expressions import literacy_flag, share_pct
from letrado.plans import sqltext
from letrado.plans.lake import Lake
from letrado.sources.versions import current_parts, new_folder, switch
from letrado.streaming import events as ev
from letrado.streaming import jobs

# Digests are stored by stretches of this many seconds of producer time.
STRETCH_SECONDS = 30 * 86_400
DIGESTS = "copy binary, produzido_em timestamp"

RATES = "NU_ANO_AVALIACAO bigint, sigla_uf string, eventos bigint, alfabetizados bigint"

PLACE = ("NU_ANO_AVALIACAO", "CO_MUNICIPIO")
PLACE_COUNTS = "NU_ANO_AVALIACAO bigint, CO_MUNICIPIO bigint, eventos bigint, alfabetizados bigint"
ALERTS = "seq bigint, recebido_em timestamp, NU_ANO_AVALIACAO bigint, CO_MUNICIPIO bigint, eventos bigint, taxa double"
# A place is judged from this many events on.
FIRST_JUDGED_EVENT = 10
# Running counts are taken in slices of this many sequence numbers, so that a large place has many tasks.
SLICE = 100_000


def scored(parsed: DataFrame) -> DataFrame:
    """Readable events with a possible score."""
    return parsed.where(F.col("readable") & F.col("VL_PROFICIENCIA_LP").between(*config.EVENT_SCORE_RANGE))


def _stretch() -> Column:
    return F.coalesce(F.floor(F.unix_seconds("produzido_em") / STRETCH_SECONDS).cast("string"), F.lit("none"))


def read_stored(spark: SparkSession, path: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    """A table that the micro-batches (those ``before`` one, or all) stored at ``path``."""
    parts = [(name.split("/", 1), part.folder) for name, part in current_parts(spark, path).items()]
    folders = [f"{folder}/{table}" for (batch, kind), folder in parts if kind == table and (before is None or int(batch) < before)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def store_once(
    stream: DataFrame, path: str, checkpoint: str,
    select: Callable[[DataFrame], DataFrame],
    derive: Callable[[DataFrame, int], dict[str, DataFrame]],
) -> None:
    """Store the tables that ``derive`` makes of each micro-batch's new events.

    ``select`` picks events from parsed messages.  ``derive`` gets those that no earlier
    micro-batch brought, once each, and the number of the micro-batch.
    """

    def add(batch: DataFrame, number: int) -> None:
        spark, folder = batch.sparkSession, new_folder(path)
        # One value per month or so of producer time.
        stretches = [r[0] for r in batch.select(_stretch()).distinct().collect()]
        events = select(ev.parse_messages(batch)).withColumn("copy", F.unhex(F.sha2("payload", 256))).drop("payload")
        others = [c for c in events.columns if c not in ("copy", "produzido_em")]
        once = events.groupBy("copy", "produzido_em").agg(F.min_by(F.struct(*others), "seq").alias("e")).select("copy", "produzido_em", "e.*")
        known = reduce(DataFrame.unionByName, [read_stored(spark, path, f"events/stretch={s}", DIGESTS, number) for s in stretches] or [spark.createDataFrame([], DIGESTS)])
        same = (F.col("n.copy") == F.col("k.copy")) & F.col("n.produzido_em").eqNullSafe(F.col("k.produzido_em"))
        new = once.alias("n").join(known.alias("k"), same, "left_anti").withColumn("stretch", _stretch())
        new.write.partitionBy("stretch").parquet(f"{folder}/events")
        new = spark.read.schema(new.schema).parquet(f"{folder}/events")
        rows = {f"{number}/events/stretch={r['stretch']}": r["count"] for r in new.groupBy("stretch").count().collect()}
        for name, table in derive(new, number).items():
            table.write.parquet(f"{folder}/{name}")
            rows[f"{number}/{name}"] = spark.read.schema(table.schema).parquet(f"{folder}/{name}").count()
        switch(spark, path, folder, rows)

    jobs.run_until_drained(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), "count_once")


def state_counts(events: DataFrame) -> DataFrame:
    """Events and literate ones, by score, per assessment year and state."""
    return events.groupBy("NU_ANO_AVALIACAO", F.upper(F.trim("SG_UF")).alias("sigla_uf")).agg(
        F.count(F.lit(1)).alias("eventos"), F.sum(literacy_flag("VL_PROFICIENCIA_LP")).alias("alfabetizados")
    )


def stream_running_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running literacy rate per assessment year and state, from scores; each event counts once."""
    lake = Lake.for_source(spark, source_dir)
    path = lake.path("stream", "state_rates")

    def select(parsed: DataFrame) -> DataFrame:
        named = F.col("NU_ANO_AVALIACAO").isNotNull() & F.col("SG_UF").isNotNull()
        return scored(parsed).where(named).select("seq", "payload", "produzido_em", "NU_ANO_AVALIACAO", "SG_UF", "VL_PROFICIENCIA_LP")

    store_once(ev.read_event_stream(spark, source_dir), path, lake.checkpoint("state_rates"), select, lambda new, number: {"rates": state_counts(new)})
    sums = [F.sum(c).alias(c) for c in ("eventos", "alfabetizados")]
    rates = read_stored(spark, path, "rates", RATES).groupBy("NU_ANO_AVALIACAO", "sigla_uf").agg(*sums)
    return rates.withColumn("taxa", share_pct("alfabetizados", "eventos"))


def place_counts(events: DataFrame) -> DataFrame:
    """Events and literate ones, by score, per assessment year and municipality."""
    return events.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("eventos"), F.sum(literacy_flag("VL_PROFICIENCIA_LP")).alias("alfabetizados"))


def risk_alerts(events: DataFrame, earlier: DataFrame) -> DataFrame:
    """Events, in order of ``seq``, that take their municipality's running rate below the risk line.

    ``earlier`` has the municipal counts of all events before these.  Whether a municipality
    was at risk before an event follows from the same counts without that event.
    """
    rows = events.withColumns({"hit": literacy_flag("VL_PROFICIENCIA_LP"), "slice": F.floor(F.col("seq") / SLICE)})
    sums = rows.groupBy(*PLACE, "slice").agg(F.count(F.lit(1)).alias("eventos"), F.sum("hit").alias("alfabetizados"))
    # Counts of earlier events have no slice and so come first.
    before = Window.partitionBy(*PLACE).orderBy(F.asc_nulls_first("slice")).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.unionByName(earlier, allowMissingColumns=True).select(
        *PLACE, "slice", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_antes") for c in ("eventos", "alfabetizados")]
    )
    so_far = Window.partitionBy(*PLACE, "slice").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.join(starts, [*PLACE, "slice"]).withColumns({
        "eventos": F.col("eventos_antes") + F.count(F.lit(1)).over(so_far),
        "alfabetizados": F.col("alfabetizados_antes") + F.sum("hit").over(so_far),
    })

    def at_risk(n: Column, hits: Column) -> Column:
        return (n >= FIRST_JUDGED_EVENT) & (100 * hits < config.RISK_THRESHOLD * n)

    n, hits = F.col("eventos"), F.col("alfabetizados")
    entered = at_risk(n, hits) & ~at_risk(n - 1, hits - F.col("hit"))
    return counted.where(entered).select("seq", "recebido_em", *PLACE, "eventos", share_pct("alfabetizados", "eventos").alias("taxa"))


def store_risk_alerts(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append the alerts of a stream's waiting events to those stored at ``path``.

    Events are taken in ascending ``seq`` within a micro-batch.  An event that arrives after
    events with a higher ``seq`` counts from its arrival; alerts already given stay.
    """

    def select(parsed: DataFrame) -> DataFrame:
        complete = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in config.EVENT_FIELDS])
        return scored(parsed).where(complete).select("seq", "recebido_em", "payload", "produzido_em", *PLACE, "VL_PROFICIENCIA_LP")

    def derive(new: DataFrame, number: int) -> dict[str, DataFrame]:
        earlier = read_stored(new.sparkSession, path, "places", PLACE_COUNTS, number)
        return {"alerts": risk_alerts(new, earlier.groupBy(*PLACE).agg(*[F.sum(c).alias(c) for c in ("eventos", "alfabetizados")])), "places": place_counts(new)}

    store_once(stream, path, checkpoint, select, derive)


def stream_risk_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row each time a municipality's running literacy rate in the event stream falls below the risk line."""
    lake = Lake.for_source(spark, source_dir)
    path = lake.path("stream", "risk_alerts")
    store_risk_alerts(ev.read_event_stream(spark, source_dir), path, lake.checkpoint("risk_alerts"))
    return read_stored(spark, path, "alerts", ALERTS)


RISK_ALERTS_SQL = f"""
WITH e AS (
  SELECT *, CASE WHEN VL_PROFICIENCIA_LP >= {config.LITERACY_CUTOFF} THEN 1 ELSE 0 END AS hit
  FROM ({jobs.EVENT_SQL["stream_dedup_events"]})
  WHERE {" AND ".join(f"{f} IS NOT NULL" for f in config.EVENT_FIELDS)} AND VL_PROFICIENCIA_LP BETWEEN 400 AND 950),
n AS (
  SELECT *, COUNT(*) OVER w AS eventos, SUM(hit) OVER w AS hits FROM e
  WINDOW w AS (PARTITION BY NU_ANO_AVALIACAO, CO_MUNICIPIO ORDER BY seq ROWS UNBOUNDED PRECEDING)),
r AS (SELECT *, eventos >= 10 AND 1.0 * hits / eventos < 0.5 AS risk FROM n)
SELECT seq, recebido_em, NU_ANO_AVALIACAO, CO_MUNICIPIO, CAST(eventos AS BIGINT) AS eventos, {sqltext.r2("100.0 * hits / eventos")} AS taxa
FROM r
QUALIFY risk AND NOT COALESCE(LAG(risk) OVER (PARTITION BY NU_ANO_AVALIACAO, CO_MUNICIPIO ORDER BY seq), false)"""
