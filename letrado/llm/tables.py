"""Helpers the text operators share: reading, stored intermediate tables, bounded text chunks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.session import checkpoint_dir
from letrado.sources.tables import raw_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Bytes of text that one vectorised step inside a Python task works on.
CHUNK_BYTES = 1_000_000


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table of a source folder."""
    return raw_table(spark, source_dir, "documents")


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the cluster's checkpoint folder; a local one only where none is set."""
    base = checkpoint_dir(spark)
    if not base:
        base = tempfile.mkdtemp(prefix="letrado-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base}/letrado-llm/{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return it read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and a frame that several later steps read is computed once.
    """
    path = folder or shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``max_rows`` rows.

    Beyond that it is returned unchanged and Spark joins by shuffling, with the
    same result.  ``df`` should be a stored table, since counting reads it.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def column_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts with about ``max_bytes``, each with the index of its first; null reads as empty.

    A longer text makes a run of its own and is never cut.  Only one run at a time becomes
    Python strings.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, [text or "" for text in texts.slice(start, stop - start).to_pylist()]
        start, before = stop, int(ends[stop - 1])


def release_memory() -> None:
    """Give freed memory back to the system, since Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    make: Callable[[], Callable[[list[str]], list[pa.Array]]],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Replace ``text_col`` by columns computed from whole texts; the other columns pass through.

    A column of ``df`` that is named like a computed one, in whatever case, gives way to it.
    ``make`` runs once per task and returns a function from a list of texts to
    one Arrow array per column of ``schema`` (a DDL string).
    """
    spark = df.sparkSession
    out = spark.createDataFrame([], schema).schema
    replaced = {name.lower() for name in (text_col, *out.names)}
    keep = [f for f in df.schema.fields if f.name.lower() not in replaced]
    names = [f.name for f in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            chunk = kept = None
            for start, chunk in column_chunks(batch.column(len(names))):
                kept = [batch.column(i).slice(start, len(chunk)) for i in range(len(names))]
                yield pa.RecordBatch.from_arrays(kept + work(chunk), names=names + out.names)
            del batch, chunk, kept
            release_memory()

    full = type(out)(keep + out.fields)
    return df.select(*[F.col(f"`{n}`") for n in names], F.col(f"`{text_col}`")).mapInArrow(run, full)
