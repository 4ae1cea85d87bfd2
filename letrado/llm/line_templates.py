"""Line deduplication with a tree of line templates.

Lines are sorted into the leaves of a tree of fixed depth: first by their number of words,
then by their leading words, where a word with a digit counts as a variable field.  Within a
leaf, words that few documents have at their position are variable fields too.  A line whose
template recurs across documents is boilerplate and is dropped.

Copies of a document count once.  Documents are copies for a line if most of what they hold
besides this line is the same, so a shared line never makes its documents copies.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from letrado.llm.near_copies import ODD, mix, word_hashes
from letrado.llm.tables import documents, map_texts, small_side, stored

FIELD = "*"
DIGIT = re.compile("[0-9]")
LEADING_WORDS = 3
# Different documents that make a line of up to SHORT_LINE words boilerplate.  Longer lines hardly
# recur by chance and need fewer, in proportion to their length; two from 50 words on.
MIN_DOCUMENTS = 10
SHORT_LINE = 10
# A template keeps at least this share of its words; with fewer a line stands for itself.
MIN_CONSTANT = 0.7

# A sketch has the smallest shingle of each of so many parts of all shingles; -1 where a text has none.
PARTS = 16
SHINGLE = 3
# Allows for rounding where the shares of copies add up to one document.
ROUNDING = 0.001


def _hash(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def template_words(line: str) -> list[str]:
    """Words of a line; one with a digit is a variable field."""
    words = line.split()
    return [FIELD if DIGIT.search(w) else w for w in words] if DIGIT.search(line) else words


def needed_documents(words: Column, min_documents: int) -> Column:
    """Different documents that make a line of so many words boilerplate."""
    fewer = F.greatest(F.lit(2), F.ceil(min_documents * SHORT_LINE / words))
    return F.least(F.lit(min_documents), fewer).cast("int")


def text_lines(text: str) -> list[tuple[int, int, int, int, str]]:
    """Number, words, leaf and hash of each line with a word, and the line."""
    out = []
    for number, line in enumerate(text.split("\n")):
        if words := template_words(line):
            leaf = f"{len(words)} {' '.join(words[:LEADING_WORDS])}"
            out.append((number, len(words), _hash(leaf.encode()), _hash(" ".join(words).encode()), line))
    return out


def short(lines: np.ndarray) -> np.ndarray:
    """Line hashes in 31 bits, enough to tell the lines of one text apart."""
    return (lines & 0x7FFFFFFF).astype(np.int32)


def sketches(texts: int, text: np.ndarray, lines: list[str], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of ``PARTS`` per text: the smallest shingles, their lines, and the smallest ones from any other line.

    ``text`` and ``hashes`` belong to ``lines``.  Shingles run across line ends, so copies with
    other line breaks have nearly the same ones.
    """
    low, origin, second = (np.full(texts * PARTS, -1, np.int32) for _ in range(3))
    word, line = word_hashes(lines)
    own = text[line]
    total = mix(word)
    for i in range(1, SHINGLE):
        total[:-i] += np.where(own[i:] == own[:-i], mix(word[i:] + ODD[i]) * ODD[i], np.uint64(0))
    total = mix(total)
    part = own * PARTS + (total >> np.uint64(65 - PARTS.bit_length())).astype(np.int64)
    value = (total & np.uint64(0x7FFFFFFF)).astype(np.int64)
    order = np.argsort((part << 31) | value)
    part, value, source = part[order], value[order], short(hashes)[line[order]]
    found, first = np.unique(part, return_index=True)
    low[found], origin[found] = value[first], source[first]
    other = source != origin[part]
    found, first = np.unique(part[other], return_index=True)
    second[found] = value[other][first]
    return low, origin, second


def split_lines(docs: DataFrame) -> DataFrame:
    """Per document its ``key``, its sketch (``low``, ``origin``, ``second``) and ``lines``: number from 0, words, leaf and line (hashes)."""

    def make():
        def work(texts: list[str]) -> list[pa.Array]:
            found = [text_lines(t) for t in texts]
            sizes = np.array([len(f) for f in found])
            number, words, leaf, line = np.array([row[:4] for f in found for row in f], np.int64).reshape(-1, 4).T
            sketch = sketches(len(texts), np.repeat(np.arange(len(texts)), sizes), [row[4] for f in found for row in f], line)
            parts = pa.array(np.arange(len(texts) + 1) * PARTS, pa.int32())
            ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
            columns = [pa.array(number).cast(pa.int32()), pa.array(words).cast(pa.int32()), pa.array(leaf), pa.array(line)]
            rows = pa.StructArray.from_arrays(columns, ["number", "words", "leaf", "line"])
            return [*(pa.ListArray.from_arrays(parts, pa.array(s)) for s in sketch), pa.ListArray.from_arrays(ends, rows)]

        return work

    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key"), "text")
    schema = "low array<int>, origin array<int>, second array<int>, lines array<struct<number int, words int, leaf bigint, line bigint>>"
    return map_texts(keyed, make, schema)


def different_documents(judged: DataFrame) -> DataFrame:
    """``template``, ``needed`` and ``n``, the number of different documents the template stands in.

    ``judged`` has the sketch of each document and ``templates``: template, needed and line.
    A document counts as one over the size of its group of copies, so each group adds up to
    about one.  Its size is the median, over the parts of its sketch, of how many documents
    have the same part.  Nothing depends on the order of rows.
    """
    own = F.col("line").bitwiseAND(0x7FFFFFFF).cast("int")
    besides = F.transform("low", lambda part, i: F.when(F.get("origin", i) == own, F.get("second", i)).otherwise(part))
    found = F.filter(besides, lambda part: part >= 0)
    sketch = F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(-1))).alias("sketch")
    pairs = judged.select("low", "origin", "second", F.inline("templates")).select("template", "needed", sketch)
    # Exact copies become one row here, so that a large group of them stays small below.
    groups = stored(pairs.groupBy("template", "needed", "sketch").agg(F.count(F.lit(1)).alias("copies")))
    parts = groups.select("template", "needed", "copies", F.xxhash64("sketch").alias("group"), F.explode("sketch").alias("part"))
    shared = stored(parts.groupBy("template", "part").agg(F.sum("copies").alias("same"), F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups"))
    sizes = parts.join(small_side(shared), ["template", "part"], "left").groupBy("template", "needed", "group", "copies")
    same = F.sort_array(F.collect_list(F.coalesce("same", "copies")))
    share = (F.col("copies") / F.get("same", F.floor(F.size("same") / 2).cast("int"))).cast("decimal(18,12)")
    return sizes.agg(same.alias("same")).groupBy("template", "needed").agg(F.sum(share).alias("n"))


def line_templates(docs: DataFrame, seen: DataFrame, leaves: DataFrame) -> DataFrame:
    """The ``template`` (a hash) of every distinct line in the given ``leaves`` (leaf, needed), and ``n``, how often the line stands in texts."""
    own = seen.join(small_side(leaves), "leaf").groupBy("leaf", "needed", "line")
    distinct = own.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "number")).alias("one"))
    row = F.struct("leaf", "needed", "line", "n", F.col("one.number").alias("number"))
    wanted = stored(distinct.groupBy("one.key").agg(F.collect_list(row).alias("rows")).select(F.col("key.doc_id").alias("__doc"), F.col("key.digest").alias("__digest"), "rows"))
    same = docs["doc_id"].eqNullSafe(wanted["__doc"]) & (F.xxhash64(docs["text"]) == wanted["__digest"])
    lines = docs.join(small_side(wanted), same).select(F.split("text", "\n").alias("lines"), F.explode("rows").alias("row"))
    texts = lines.select("row.leaf", "row.needed", "row.line", "row.n", F.get("lines", F.col("row.number")).alias("text"))

    def make():
        return lambda lines: [pa.array(list(map(template_words, lines)), pa.list_(pa.string()))]

    words = stored(map_texts(texts, make, "words array<string>").dropDuplicates(["leaf", "line"]))
    # Lines of a leaf share their leading words, so only later places can be fields.
    later = F.posexplode(F.slice("words", LEADING_WORDS + 1, F.size("words"))).alias("place", "word")
    spots = words.select("leaf", "line", "n", "needed", later)
    # Rows of hashes and small numbers, shuffled once for the count and not joined back to it.
    spots = spots.select(F.xxhash64("leaf", "place", "word").alias("spot"), "line", "n", "needed", (F.col("word") == FIELD).alias("field"))
    common = spots.withColumn("n", F.sum("n").over(Window.partitionBy("spot"))).where("n >= needed")
    made = common.groupBy("line").agg(F.bit_xor(F.when(~F.col("field"), F.col("spot"))).alias("t"), F.count(F.lit(1)).alias("constant"))
    lines = words.select("leaf", "needed", "line", "n", F.size("words").alias("size")).join(made, "line", "left")
    whole = LEADING_WORDS + F.coalesce("constant", F.lit(0)) >= MIN_CONSTANT * F.col("size")
    template = F.when(whole, F.xxhash64("leaf", F.coalesce("t", F.lit(0)))).otherwise(F.xxhash64("leaf", "line"))
    return lines.select("leaf", "needed", "line", "n", template.alias("template"))


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``key`` and ``numbers`` of the lines whose template stands in enough different documents.

    Short lines need ``min_documents``, longer ones fewer (see :func:`needed_documents`).
    Copies of a document count once, so copying a page does not make its lines boilerplate.
    """
    texts = stored(split_lines(docs))
    seen = texts.select("key", F.inline("lines"))
    # All lines of a leaf have the same number of words.
    sizes = seen.groupBy("leaf").agg(needed_documents(F.first("words"), min_documents).alias("needed"), F.min("line").alias("line"), F.max("line").alias("last"), F.count(F.lit(1)).alias("n"))
    leaves = stored(sizes.where("n >= needed"))
    # A line without others in its leaf has no variable fields to find.
    alone = leaves.where("line = last").select("leaf", "needed", "line", "n", F.xxhash64("leaf", "line").alias("template"))
    templates = stored(alone.unionByName(line_templates(docs, seen, stored(leaves.where("line <> last").select("leaf", "needed")))))
    often = templates.groupBy("template", "needed").agg(F.sum("n").alias("often")).where("often >= needed").select("template")
    candidates = stored(templates.join(often, "template").select("leaf", "line", "template", "needed"))
    found = stored(seen.join(small_side(candidates), ["leaf", "line"]).select("key", "number", "line", "template", "needed"))
    judged = found.groupBy("key").agg(F.collect_set(F.struct("template", "needed", "line")).alias("templates"))
    counted = different_documents(texts.select("key", "low", "origin", "second").join(judged, "key"))
    recurring = stored(counted.where(F.col("n") >= F.col("needed") - ROUNDING).select("template"))
    return found.join(small_side(recurring), "template").groupBy("key").agg(F.collect_set("number").alias("numbers"))


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without lines that recur across documents, and ``n_dropped``, the lines each row lost.

    ``docs`` has doc_id, text and any others.  Lines without words stay, and so do rows:
    one that loses all its lines keeps an empty text.  A null text stays null.
    """
    found = recurring_lines(docs.select("doc_id", "text"), min_documents)
    drop = small_side(stored(found.select(F.col("key.doc_id").alias("__doc"), F.col("key.digest").alias("__digest"), F.col("numbers").alias("__numbers"))))
    joined = docs.join(drop, docs["doc_id"].eqNullSafe(drop["__doc"]) & (F.xxhash64(docs["text"]) == drop["__digest"]), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__numbers", i)), "\n")
    text = F.when(F.col("__numbers").isNull(), F.col("text")).otherwise(kept)
    return joined.withColumns({"text": text, "n_dropped": F.coalesce(F.size("__numbers"), F.lit(0))}).drop("__doc", "__digest", "__numbers")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(documents(spark, source_dir).select("doc_id", "text")).select("doc_id", "n_dropped", "text")
