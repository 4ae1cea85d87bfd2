"""Exact removal of long repeated strings, found on a Burrows-Wheeler transform.

A suffix array of a whole corpus fits no single machine, but only suffixes that share a long
prefix need to meet.  Every string of 200 bytes picks an anchor by its content alone, so
equal strings pick equal anchors.  Stretches of text are grouped by anchor, equal stretches
count once, and for each group a Burrows-Wheeler transform is searched breadth-first:
backward extension finds the common prefixes of neighbouring suffixes by rising length and
stops at 200.  Suffixes still undivided then begin a repeated string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.llm.near_copies import ODD, mix
from letrado.llm.tables import documents, map_texts, stored

LENGTH = 200
# An anchor is the string's run of 32 bytes with the smallest hash.
GRAM = 32
# Bytes that one transform takes; a group of stretches is never divided between two.
BLOCK_BYTES = 1_000_000
# Groups of more stretches are settled by the hashes of their strings, which need no common task.
LARGE_GROUP = 2_000

PLACE_BITS = np.uint64((1 << 28) - 1)


def anchors(data: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """Stretches of the texts whose strings share an anchor.

    Arrays: text index, anchor and stretch (hashes), first string's start in the text, the
    number of strings, and the anchor's place in the stretch.  A stretch ends ``length - 1`` bytes after its last string's start.
    """
    ends = np.cumsum([len(d) for d in data])
    raw = np.frombuffer(b"".join(data), np.uint8)
    n, gram = len(raw), min(GRAM, length)
    if n < length:
        return [np.empty(0, np.int64)] * 6
    up = np.cumprod(np.full(n, ODD[0]))
    down = np.cumprod(np.full(n, np.uint64(pow(int(ODD[0]), -1, 1 << 64))))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up)])
    grams = mix((sums[gram:] - sums[:-gram]) * down[: n - gram + 1])
    low = (grams & ~PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    span, window = 1, length - gram + 1
    while 2 * span <= window:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if window > span:
        low = np.minimum(low[: span - window], low[window - span :])
    place = (low & PLACE_BITS).astype(np.int64)
    start = np.arange(n - length + 1)
    text = np.searchsorted(ends, start, side="right")
    whole = start + length <= ends[text]
    start, place, text = start[whole], place[whole], text[whole]
    if not len(start):
        return [np.empty(0, np.int64)] * 6
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    count = np.diff(np.append(first, len(start)))
    a, text = start[first], text[first]
    stretch = mix((sums[a + count - 1 + length] - sums[a]) * down[a] + count.astype(np.uint64))
    return [text, grams[place[first]].view(np.int64), stretch.view(np.int64), a - (ends - [len(d) for d in data])[text], count, place[first] - a]


def find_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All stretches of ``docs`` (key, text): key, anchor, stretch, start, strings, lead."""
    names = ("anchor", "stretch", "start", "strings", "lead")

    def make():
        def work(texts: list[str]) -> list[pa.Array]:
            text, *columns = anchors([t.encode() for t in texts], length)
            ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))]).astype(np.int32))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            return [pa.ListArray.from_arrays(ends, pa.array(c).cast(k)) for c, k in zip(columns, kinds, strict=True)]

        return work

    lists = map_texts(docs, make, "anchor array<bigint>, stretch array<bigint>, start array<int>, strings array<int>, lead array<int>")
    return lists.select("key", F.inline(F.arrays_zip(*names)))


def repeated_suffixes(data: np.ndarray, length: int) -> np.ndarray:
    """For each position of a cyclic text, whether its next ``length`` symbols also start elsewhere.

    ``data`` holds small non-negative integers.  The suffixes are sorted by twice as many
    symbols again and again, until at least ``length`` count.
    """
    n = len(data)
    rank, depth = np.cumsum(np.bincount(data) > 0)[data] - 1, 1
    while True:
        # Ranks of as many symbols as fit into one number are joined before each sort.
        while depth < length and rank.max() < 1 << 31:
            rank = rank * (rank.max() + 1) + np.roll(rank, -depth)
            depth *= 2
        order = np.argsort(rank)
        own = rank[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], own[1:] != own[:-1]]))
        if depth >= length or rank[order[-1]] == n - 1:
            break
    transform = data[order - 1].astype(np.uint16)
    # Last-to-first mapping: where the suffix one symbol earlier stands.
    earlier = np.empty(n, np.int64)
    by_symbol = np.argsort(transform, kind="stable")
    earlier[by_symbol] = np.arange(n)
    same = transform[by_symbol[1:]] == transform[by_symbol[:-1]]
    following = np.full(n, n)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    # divided[i]: the common prefix of suffixes i - 1 and i is known, and shorter than `length`.
    divided = np.zeros(n + 1, bool)
    divided[[0, n]] = True
    new = np.array([n])
    for _ in range(length):
        # Every interval that ends at a boundary found last is extended backward by each of
        # its symbols; where such an extension ends, the common prefix is one longer.
        known = np.flatnonzero(divided)
        left = known[np.searchsorted(known, new) - 1]
        sizes = new - left
        at = np.repeat(left - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        last = at[following[at] >= np.repeat(new, sizes)]
        found = earlier[last] + 1
        new = found[~divided[found]]
        if not len(new):
            break
        divided[new] = True
    out = np.empty(n, bool)
    out[order] = ~divided[:-1] | ~divided[1:]
    return out


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """Per piece, the starts of the strings that occur elsewhere in the pieces too."""
    sizes = np.array([len(p) + 1 for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    text[ends - 1] = 0
    again = repeated_suffixes(text, length)
    return [np.flatnonzero(again[end - size : end - length]) for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]


def search_groups(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Ranges of repeated strings (from, to) in each of the ``pieces`` (anchor, stretch, bytes)."""

    def settle(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        out = []
        for (anchor, stretch, _), starts in zip(rows, repeated_starts([r[2] for r in rows], length), strict=True):
            if len(starts):
                cut = np.flatnonzero(np.diff(starts) > 1)
                firsts, lasts = starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]
                out += [(anchor, stretch, a, b) for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True)]
        columns = list(zip(*out, strict=True)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["anchor", "stretch", "from", "to"])

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > BLOCK_BYTES and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield settle(rows)

    grouped = pieces.select("anchor", "stretch", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(run, "anchor bigint, stretch bigint, `from` int, `to` int")


def with_equal_side(pieces: DataFrame, length: int) -> DataFrame:
    """The ``pieces`` that can share a string with another of their group, ``members`` being how many those are.

    A string holds its anchor and at least half of its other bytes on one side of it, so
    the bytes on that side must be equal in two pieces.
    """
    gram = min(GRAM, length)
    half = (length - gram + 1) // 2
    lead = F.col("lead")
    right = F.when(lead + gram + half <= F.length("bytes"), F.xxhash64(F.lit(1), F.substring("bytes", lead + 1, F.lit(gram + half))))
    left = F.when(lead >= half, F.xxhash64(F.lit(0), F.substring("bytes", lead + 1 - half, F.lit(gram + half))))
    sides = pieces.select("anchor", "stretch", F.explode(F.array_compact(F.array(left, right))).alias("side"))
    equal = sides.groupBy("anchor", "side").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    able = sides.join(equal, ["anchor", "side"]).select("anchor", "stretch").distinct()
    members = able.groupBy("anchor").agg(F.count(F.lit(1)).alias("members"))
    return pieces.join(able, ["anchor", "stretch"]).join(members, "anchor")


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per ``key`` of ``docs`` (key, text, with distinct keys) the ``ranges`` of bytes that repeated strings cover."""
    found = stored(find_stretches(docs, length))
    shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
    rows = stored(found.join(shared, "anchor"))
    distinct = stored(
        rows.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "strings", "lead")).alias("one"))
    )
    # Stretches that differ from others with their anchor need their bytes compared.
    groups = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    open_ = distinct.join(groups, "anchor").select("one.key", "anchor", "stretch", F.col("one.start").alias("start"), F.col("one.strings").alias("strings"), F.col("one.lead").alias("lead"))
    wanted = open_.groupBy("key").agg(F.collect_list(F.struct("anchor", "stretch", "start", "strings", "lead")).alias("cuts"))
    texts = docs.join(wanted, "key").select(F.encode("text", "UTF-8").alias("data"), F.explode("cuts").alias("c"))
    pieces = stored(texts.select("c.*", F.substring("data", F.col("c.start") + 1, F.col("c.strings") + length - 1).alias("bytes")))
    pieces = stored(with_equal_side(pieces, length))
    small = search_groups(pieces.where(F.col("members") <= LARGE_GROUP), length)
    strings = pieces.where(F.col("members") > LARGE_GROUP).select("anchor", "stretch", "bytes", F.explode(F.sequence(F.lit(0), F.col("strings") - 1)).alias("from"))
    strings = strings.select("anchor", "stretch", "from", F.xxhash64(F.substring("bytes", F.col("from") + 1, F.lit(length))).alias("string"))
    again = strings.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    large = strings.join(again, ["anchor", "string"]).select("anchor", "stretch", "from", F.col("from").alias("to"))
    whole = distinct.where("n > 1").select("anchor", "stretch", F.lit(0).alias("from"), (F.col("one.strings") - 1).alias("to"))
    ranges = stored(whole.unionByName(small).unionByName(large))
    places = rows.select("key", "anchor", "stretch", "start").join(ranges, ["anchor", "stretch"])
    covered = F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to") + length).alias("to"))
    return places.groupBy("key").agg(F.collect_set(covered).alias("ranges"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its bytes without any that a repeated string covers.

    Returns doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary, since a cut may
    divide a character).  A string repeats if it also starts anywhere else, in the same text
    or another; all its occurrences go.  A null text has no bytes.
    """
    # Repeated rows repeat each other, so every row needs a key of its own.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text")))
    ranges = stored(repeated_ranges(rows.select("key", "text"), length))
    joined = rows.join(ranges, "key", "left").select("doc_id", "text", "ranges")

    def run(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_py().encode()
                gone, runs, end, kept = 0, 0, 0, []
                own = sorted((s["from"], s["to"]) for s in spans.as_py() or ())
                for a, b in own:
                    if a > end or not runs:
                        kept.append(data[end:a])
                        runs += 1
                        gone += b - a
                        end = b
                    elif b > end:
                        gone += b - end
                        end = b
                kept.append(data[end:])
                out.append((len(data), gone, runs, b"".join(kept)))
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)] if out else [pa.array([], k) for k in (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = joined.select("doc_id", *(F.lit(0).cast("bigint").alias(c) for c in ("n_bytes", "n_removed", "n_spans")), F.lit(b"").alias("kept")).schema
    return joined.mapInArrow(run, schema)


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings of 200 bytes."""
    kept = remove_repeats(documents(spark, source_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
