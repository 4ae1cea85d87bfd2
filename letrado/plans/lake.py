"""Locations of the stored tables and a small report logger."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from letrado.session import lake_root

log = logging.getLogger("letrado")


@dataclass(frozen=True)
class Lake:
    """Folder layout ``{root}/{layer}/{table}`` of one lake."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> Lake:
        """The lake that holds the outputs of jobs reading ``source_dir``."""
        return cls(lake_root(spark, source_dir))


def report(message: str, *args) -> None:
    """Log a job figure (rows written, rows removed, rows at risk...)."""
    log.info(message, *args)
