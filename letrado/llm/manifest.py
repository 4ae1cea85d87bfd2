"""Merkle manifest of a dataset: a digest per row, per group of rows and of the whole, with proofs.

Leaves of one group form a binary tree in key order, and the groups' roots form the tree
above.  Trees are cut into superblocks, subtrees of ``BLOCK_LEVELS`` levels.  On the way up each
superblock becomes one node of the next, much smaller table.  On the way down the nodes of a
superblock meet the siblings they need from outside it, and one task rebuilds the block, joins
the proofs and folds the received rows.  No task holds more than a superblock.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from letrado.llm.tables import documents, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Levels of a superblock, which then holds 4,096 nodes: whole subtrees that fit any task.
BLOCK_LEVELS = 12

NODE = "tree string, at bigint, size bigint, node string"
PATH = "tree string, at bigint, path array<string>, subroot string, root string"


def digest(text: str) -> str:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return sha256(text.encode()).hexdigest()


def row_digest(columns: Iterable[str | Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256)


def levels_of(size: int, most: int) -> int:
    """Levels a superblock of a tree with ``size`` nodes is reduced by, ``most`` at the most."""
    return min(most, (size - 1).bit_length())


def reduce_levels(nodes: list[str], levels: int) -> list[list[str]]:
    """``nodes`` and the levels above them; a last node without a neighbour is hashed alone."""
    out = [nodes]
    for _ in range(levels):
        below = out[-1]
        out.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return out


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """Siblings of node ``at`` from its level up: side (L or R) and digest, empty without a sibling."""
    out = []
    for level in levels[:-1]:
        other = at ^ 1
        out.append(("L" if other < at else "R") + level[other] if other < len(level) else "")
        at >>= 1
    return out


def fold(node: str, path: Iterable[str]) -> str:
    """The root that ``node`` leads to along its siblings."""
    for sibling in path:
        other = sibling[1:]
        node = digest(other + node if sibling[:1] == "L" else node + other)
    return node


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Stored ``nodes`` with their position ``at`` (from 0) in their ``tree`` by ``order``, and its ``size``.

    Rows are dealt to sorted ranges; positions follow from the rows of earlier ranges, so
    that a tree with most rows is spread over many tasks.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranges.withColumn("row", F.monotonically_increasing_id()))
    # Spark puts the number of the task above the lower 33 bits.
    placed = placed.withColumn("range", F.shiftright("row", 33))
    parts = placed.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "range", F.sum("rows").over(tree).alias("size"),
        (F.sum("rows").over(tree.orderBy("range")) - F.col("rows") - F.col("first")).alias("shift"),
    )
    joined = placed.join(parts, ["tree", "range"])
    return stored(joined.withColumn("at", F.col("row") + F.col("shift")).drop("row", "range", "shift"))


def _by_block(nodes: DataFrame, height: int):
    return nodes.groupBy("tree", F.shiftright("at", height).alias("block"))


def block_nodes(nodes: DataFrame, height: int) -> DataFrame:
    """One node per superblock: the next table up, numbered by superblock."""

    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = reduce_levels(block.sort_values("at")["node"].tolist(), levels_of(size, height))[-1][0]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "size": [((size - 1) >> height) + 1], "node": [top]})

    return _by_block(nodes.select("tree", "at", "size", "node"), height).applyInPandas(reduce, NODE)


def climb(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Tables from ``nodes`` up to the last but one, and the last: the root of every tree."""
    tables = []
    while not tables or (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        tables.append(nodes)
        nodes = stored(block_nodes(nodes, height))
    return tables, nodes


def _paths(block: pd.DataFrame, outer: pd.DataFrame, height: int) -> tuple[pd.DataFrame, list[list[str]]]:
    # The nodes of a superblock in order, with their siblings inside it and above.
    block = block.sort_values("at", ignore_index=True)
    levels = reduce_levels(block["node"].tolist(), levels_of(int(block["size"].iloc[0]), height))
    above = list(outer["path"].iloc[0])
    return block, [siblings(levels, i) + above for i in range(len(block))]


def descend(tables: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """Sibling paths for the nodes of the lowest table, from those of the trees' roots."""

    def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, paths = _paths(block, above, height)
        return pd.DataFrame({"tree": block["tree"], "at": block["at"], "path": paths, "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0]})

    for nodes in reversed(tables):
        outer = stored(_by_block(nodes, height).cogroup(outer.groupBy("tree", "at")).applyInPandas(extend, PATH))
    return outer


def prove(rows: DataFrame, key: str = "doc_id", group: str = "lang", fields: Iterable[str] = FIELDS, received: Mapping[str, str] | None = None, height: int = BLOCK_LEVELS) -> DataFrame:
    """Digests and proofs for every row, and whether the received row leads to the manifest's root.

    ``fields`` are hashed, rows of one ``group`` value (null is one) ordered by ``key``, nulls
    first, equal keys by digest.  ``received`` names, for fields that may have changed on the
    way, the column that holds the received value.  Returns ``key``, ``leaf``, ``subroot`` (of
    the group), ``root`` (of all), ``proof_sha256`` (digest of all siblings), ``folded_root``
    (from the received row and the original siblings) and ``verified``.  Other columns are
    ignored; no rows give no rows.
    """
    fields, received = list(fields), received or {}
    leaves = stored(rows.select(
        # The prefix tells an empty group name from a null one, which sorts first.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        row_digest(fields).alias("node"),
        row_digest([received.get(f, f) for f in fields]).alias("arrived"),
    ))
    tables, subroots = climb(numbered(leaves, ["key", "node"]), height)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    tops, root = climb(numbered(groups, ["name"]), height)
    above = root.select("tree", "at", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    above = descend(tops, above, height).join(tops[0].select("at", "name", "node"), "at")
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("at"), "path", F.col("node").alias("subroot"), "root")
    outer = descend(tables[1:], above, height)

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, paths = _paths(block, above, height)
        root = above["root"].iloc[0]
        folded = [fold(leaf, path) for leaf, path in zip(block["arrived"], paths, strict=True)]
        return pd.DataFrame({
            "key": block["key"], "leaf": block["node"], "subroot": above["subroot"].iloc[0], "root": root,
            "proof_sha256": [digest("".join(s[1:] for s in path)) for path in paths],
            "folded_root": folded, "verified": [f == root for f in folded],
        })

    # As text, since pandas turns whole numbers beside nulls into floating ones.
    leaves = _by_block(tables[0].withColumn("key", F.col("key").cast("string")), height)
    schema = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    proofs = leaves.cogroup(outer.groupBy("tree", "at")).applyInPandas(finish, schema)
    return proofs.withColumn("key", F.col("key").cast(rows.schema[key].dataType)).withColumnRenamed("key", key)


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of all documents, each checked against its own proof."""
    return prove(documents(spark, source_dir))
