"""Token totals per source, language and tokenizer version, kept up to date by signed changes.

A batch of changes inserts, revises or deletes documents.  It is turned into signed
differences from what the ledger last knew of each document, so that totals only ever add
up: nothing is recounted.  Each batch writes its own folders once; a batch that is sent
again changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.llm.bpe import RANK_FILE, read_ranks, vocabulary
from letrado.llm.tables import documents, map_texts, shared_folder

KEYS = ("source", "lang", "tokenizer")
LEDGER = "doc_id string, source string, lang string, tokenizer string, n_tokens bigint, batch bigint"
TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_tokens(docs: DataFrame, ranks: bytes, tokenizer: str) -> DataFrame:
    """Replace the text by ``n_tokens`` and the tokenizer's name; a null text has no tokens."""

    def make():
        words = vocabulary(ranks)
        return lambda texts: [pa.array(np.diff(words.encode(texts)[1]))]

    return map_texts(docs, make, "n_tokens bigint").withColumn("tokenizer", F.lit(tokenizer))


@dataclass(frozen=True)
class TokenTotals:
    """Totals stored under ``root``: a folder per batch with its differences and its ledger rows."""

    spark: SparkSession
    root: str

    def _complete(self, part: str) -> dict[int, str]:
        """The finished folder of each committed batch."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{part}/*/*/_SUCCESS")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        found: dict[int, str] = {}
        for folder in sorted(f.getPath().getParent().toString() for f in files or ()):
            found.setdefault(int(folder.split("/")[-2]), folder)
        return found

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Apply one batch; False if it was applied before.

        ``changes`` has doc_id, source, lang, tokenizer, n_tokens and ``op``: 'upsert' states
        a document's present values, 'delete' removes it.  Batches come in rising order; a new
        one with a number below a committed one is refused, since later differences
        already build on what was known without it.  Of
        repeated rows of a document the one with the most tokens counts, and a delete
        before any.  A null doc_id, source or language is a value like any other.
        """
        # The differences are written last: with them the batch counts.
        committed = self._complete("totals")
        if batch in committed:
            return False
        if committed and batch < max(committed):
            raise ValueError(f"batch {batch} comes after batch {max(committed)} was committed")
        earlier = {b: f for b, f in self._complete("ledger").items() if b in committed}
        now = (
            changes.withColumn("n", F.when(F.col("op") == "delete", None).otherwise(F.coalesce("n_tokens", F.lit(0))))
            .groupBy(F.col("doc_id").cast("string").alias("doc_id"), "tokenizer")
            .agg(F.max_by(F.struct("source", "lang", "n"), F.struct(F.col("n").isNull(), "n", "source", "lang")).alias("new"))
            .select("doc_id", "new.source", "new.lang", "tokenizer", F.col("new.n").alias("n_tokens"), F.lit(batch).cast("bigint").alias("batch"))
        )
        attempt = uuid.uuid4().hex
        path = f"{self.root}/ledger/{batch}/{attempt}"
        now.write.parquet(path)
        now = self.spark.read.schema(LEDGER).parquet(path)
        signed = now.withColumn("sign", F.lit(1))
        if earlier:
            same = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("doc_id", "tokenizer")]
            known = self._read(list(earlier.values()), LEDGER).alias("o").join(now.select("doc_id", "tokenizer").alias("n"), same, "left_semi")
            last = known.groupBy("doc_id", "tokenizer").agg(F.max_by(F.struct("source", "lang", "n_tokens"), "batch").alias("old"))
            signed = signed.unionByName(last.select("doc_id", "old.*", "tokenizer", F.lit(-1).alias("sign")), allowMissingColumns=True)
        (
            signed.where(F.col("n_tokens").isNotNull())
            .groupBy(*KEYS)
            .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
            .where("documents != 0 or tokens != 0")
            .write.parquet(f"{self.root}/totals/{batch}/{attempt}")
        )
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer over all committed batches."""
        rows = self._read(list(self._complete("totals").values()), TOTALS)
        sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")


def corpus_token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commit all documents as one batch of inserts and return the totals.

    A row without a doc_id, and each different text under one doc_id, is a document of its own.
    """
    named = F.concat_ws(" ", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))
    unnamed = F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string"))
    docs = documents(spark, source_dir).select(F.when(F.col("doc_id").isNull(), unnamed).otherwise(named).alias("doc_id"), "source", "lang", "text")
    counted = count_tokens(docs, read_ranks(), RANK_FILE.removesuffix(".tiktoken"))
    store = TokenTotals(spark, shared_folder(spark))
    store.commit(1, counted.withColumn("op", F.lit("upsert")))
    return store.totals()
