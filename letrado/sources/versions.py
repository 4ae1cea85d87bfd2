"""Tables whose readers never see a half-written state.

Rows are written to a new folder, counted there, and only then named in the table's log: one
small file, which appears as a whole.  Readers follow the log, so a job that stops at any
point leaves the rows that were there before.  Older versions stay readable, and their
folders stay until someone removes them.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, part string, folder string, rows bigint"


@dataclass(frozen=True)
class Part:
    """Where one part of a table (a year, or a table of a set) lies, and how many rows it has."""

    version: int
    folder: str
    rows: int


def _log(path: str) -> str:
    return f"{path.rstrip('/')}/log"


def new_folder(path: str) -> str:
    """A folder for the rows of a version to come, which no reader knows yet."""
    return f"{path.rstrip('/')}/{uuid.uuid4().hex}"


def current_parts(spark: SparkSession, path: str, version: int | None = None) -> dict[str, Part]:
    """The parts of a table as of ``version`` (by default the last); none if it was never written."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(_log(path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    known = log if version is None else log.where(F.col("version") <= version)
    last = known.groupBy("part").agg(F.max(F.struct("version", "folder", "rows")).alias("last")).select("part", "last.*")
    return {r["part"]: Part(r["version"], r["folder"], r["rows"]) for r in last.collect()}


def switch(spark: SparkSession, path: str, folder: str, rows: Mapping[str, int]) -> int:
    """Make ``folder`` the place of the named parts, all at once; returns the new version's number."""
    version = 1 + max((p.version for p in current_parts(spark, path).values()), default=0)
    entries = [(version, part, folder, n) for part, n in rows.items()]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log(path))
    return version


def publish(spark: SparkSession, path: str, tables: Iterable[tuple[str, DataFrame]]) -> int:
    """Publish a set of named tables as one version; readers see all of them or none."""
    folder, rows = new_folder(path), {}
    for name, df in tables:
        df.write.parquet(f"{folder}/{name}")
        rows[name] = spark.read.schema(df.schema).parquet(f"{folder}/{name}").count()
    return switch(spark, path, folder, rows)


def read_published(spark: SparkSession, path: str, name: str, version: int | None = None) -> DataFrame:
    """A published table as of ``version``, by default the current one."""
    return spark.read.parquet(f"{current_parts(spark, path, version)[name].folder}/{name}")
