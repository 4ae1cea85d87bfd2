"""From raw documents to token ids: rules, line and document deduplication, decontamination, BPE.

Each stage takes the session, the documents its predecessor kept and the folder of source
tables, and returns a DataFrame.  :func:`run` writes every stage's result to the shared
checkpoint folder and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.llm import bpe, contamination, line_templates, near_copies, rules
from letrado.llm.tables import DOCUMENT_COLUMNS, documents, shared_folder, stored
from letrado.sources.tables import raw_table

SHORT_ITEMS_SHARE = 0.5


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return rules.keep_good(docs, raw_table(spark, source_dir, "labels")).select(*DOCUMENT_COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that recur across them; ``n_chars`` follows the text."""
    kept = line_templates.drop_recurring_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*DOCUMENT_COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs).select(*DOCUMENT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item.

    An item shorter than a passage, such as a one-word answer, stands in many clean documents.
    It counts only where such items make up at least ``SHORT_ITEMS_SHARE`` of the document.
    """
    whole = F.size(contamination.words("text")) >= contamination.WINDOW
    kinds = raw_table(spark, source_dir, "benchmark").select(F.when(whole, "passage").otherwise("short").alias("item_id"), "text")
    clean = ~F.array_contains("item_ids", "passage") & ((F.col("n_hit") == 0) | (F.col("n_hit") < SHORT_ITEMS_SHARE * F.col("n_words")))
    return contamination.hits(docs, kinds).where(clean).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.read_ranks())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a source folder."""
    docs, folder = documents(spark, source_dir), shared_folder(spark)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"{folder}/{name}")
    return docs
