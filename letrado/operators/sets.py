"""Bag unions aligned by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

# Column that pandas writes when it stores a DataFrame's index in Parquet.
STORED_INDEX_COLUMN = "__index_level_0__"


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name.

    A column missing from a frame is null in its rows, and a column that is
    integer in one frame and floating in another becomes double.
    """
    cleaned = [f.drop(STORED_INDEX_COLUMN) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cleaned)
