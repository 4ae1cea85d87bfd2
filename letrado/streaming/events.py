"""Turning raw event messages into typed seven-field events, or a quarantine reason.

Everything here is a ``DataFrame -> DataFrame`` function that works the same on
a batch and on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado import config, schemas
from letrado.functions.expressions import literacy_flag
from letrado.operators.quality import first_failing_rule

EVENTS_TABLE = "eventos_avaliacao"

# A plain decimal numeral, as a string may hold it.
_NUMERAL = r"^-?[0-9]+(\.[0-9]+)?\z"

MESSAGE_COLUMNS = ("seq", "chave", "produzido_em", "recebido_em")
EVENT_COLUMNS = (*MESSAGE_COLUMNS, *config.EVENT_FIELDS)


# Spark otherwise skips files a week older than the newest it has seen.
ANY_AGE = "36500d"


def _log_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}*.parquet"


def read_event_stream(spark: SparkSession, source_dir: str, table: str = EVENTS_TABLE, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of the event log as a stream, from files or folders named ``{table}*.parquet``.

    Files added later are picked up by the next run, however old they are.  On a
    cluster the same plan can read ``format("kafka")`` instead; only this scan
    changes.
    """
    reader = spark.readStream.schema(schemas.EVENT_MESSAGES).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_log_path(source_dir, table))


def read_kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Messages from a Kafka topic, shaped like the event log.

    ``seq`` is unique per record: the topic partition in the high bits and the
    offset (ordered within that partition) in the low 40 bits; ``chave`` the
    key, ``payload`` the value as UTF-8 text, ``produzido_em`` the record's
    producer timestamp and ``recebido_em`` the time Spark read it.  Needs the
    Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
        F.col("key").cast("string").alias("chave"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("produzido_em"),
        F.current_timestamp().alias("recebido_em"),
    )


def read_event_log(spark: SparkSession, source_dir: str, table: str = EVENTS_TABLE) -> DataFrame:
    """The same messages as a batch table."""
    return spark.read.schema(schemas.EVENT_MESSAGES).parquet(_log_path(source_dir, table))


def document(payload: str) -> Column:
    """A message text parsed as JSON, for :func:`is_object` and the field readers; null if it can't be.

    The parser stops after the first value.  A digest of the text, placed behind it, is read
    back only if the text was one whole value with nothing after it.
    """
    digest = F.xxhash64(payload).cast("string")
    return F.try_parse_json(F.concat(F.lit('{"message":'), payload, F.lit(',"digest":'), digest, F.lit("}")))


def _kind(doc: str, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(F.col(doc), path, "variant"))


def is_object(doc: str, payload: str = "payload") -> Column:
    """Whether a parsed message text is one JSON object."""
    whole = F.try_variant_get(F.col(doc), "$.digest", "bigint") == F.xxhash64(payload)
    return F.coalesce(whole & _kind(doc, "$.message").startswith("OBJECT"), F.lit(False))


def text_field(doc: str, name: str) -> Column:
    """A top-level field of a parsed message if it is a JSON string, else null."""
    path = f"$.message.{name}"
    return F.when(_kind(doc, path) == "STRING", F.try_variant_get(F.col(doc), path, "string"))


def numeral_field(doc: str, name: str) -> Column:
    """The digits of a top-level field that is a JSON number or a string holding a plain numeral, else null."""
    path = f"$.message.{name}"
    kind, text = _kind(doc, path), F.try_variant_get(F.col(doc), path, "string")
    number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(number | ((kind == "STRING") & text.rlike(_NUMERAL)), text)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``readable`` and the seven fields read by name.

    A message is readable when its payload is a JSON object.  Numeric fields
    take a JSON number or a string holding a plain decimal numeral; integer
    fields need a whole value; the state takes the text as sent.  Anything
    else, or an absent field, is null.  Extra fields are ignored.  An object
    that names a field twice is read by its last value where the session sets
    ``spark.sql.variant.allowDuplicateKeys``, as :func:`build_session` does;
    elsewhere it is unreadable.

    Each payload is parsed once.  Each step is its own projection, so the
    optimizer does not copy the parse into every field that uses it.
    """
    numbers = [name for name in config.EVENT_FIELDS if name != "SG_UF"]
    parsed = messages.select(*MESSAGE_COLUMNS, "payload", document("payload").alias("_doc"))
    fields = parsed.select(
        *MESSAGE_COLUMNS, "payload", is_object("_doc").alias("readable"),
        text_field("_doc", "SG_UF").alias("SG_UF"), *[numeral_field("_doc", name).alias(name) for name in numbers],
    )

    def typed(name: str) -> Column:
        if name == "SG_UF":
            value = F.col(name)
        elif name in config.EVENT_INTEGER_FIELDS:
            # An exact decimal keeps every digit of large ids; the double sees fractions beyond its scale.
            exact, near = F.col(name).try_cast("decimal(38,10)"), F.col(name).try_cast("double")
            value = F.when((near == F.floor(near)) & (exact == F.floor(exact)), exact.try_cast("bigint"))
        else:
            value = F.col(name).try_cast("double")
        return F.when(F.col("readable"), value).alias(name)

    return fields.select(*MESSAGE_COLUMNS, "payload", "readable", *[typed(name) for name in config.EVENT_FIELDS])


def readable_events(parsed: DataFrame) -> DataFrame:
    """Typed events of the readable messages."""
    return parsed.where(F.col("readable")).select(*EVENT_COLUMNS)


def quarantine_rules():
    """Reasons to set a message aside, in the order they are checked."""
    score = F.col("VL_PROFICIENCIA_LP")
    low, high = config.EVENT_SCORE_RANGE
    missing = None
    for f in config.EVENT_FIELDS:
        term = F.col(f).isNull()
        missing = term if missing is None else missing | term
    return [
        ("unreadable", ~F.col("readable")),
        ("missing_field", missing),
        ("bad_state", ~F.col("SG_UF").rlike(r"^[A-Z]{2}\z")),
        ("score_range", (score < low) | (score > high)),
        ("flag_mismatch", F.col("IN_ALFABETIZADO") != literacy_flag(score)),
    ]


def with_quarantine_reason(parsed: DataFrame) -> DataFrame:
    """Parsed messages with ``reason``, the first rule they break (null when usable)."""
    return parsed.withColumn("reason", first_failing_rule(quarantine_rules()))


def delay_seconds(produced: str = "produzido_em", received: str = "recebido_em") -> Column:
    """Seconds from production to arrival, with microsecond precision."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(produced))).cast("double") / F.lit(1_000_000.0)
