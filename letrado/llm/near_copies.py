"""Near-duplicate documents by BagMinHash.

A text is the multiset of its five-word shingles.  Each shingle's weight axis is cut into
levels that double in width; on every level runs a Poisson process whose points fall on
random parts of the signature.  A text sees the points below its shingles' counts and keeps
the earliest on each part, so that two signatures agree on a part with the probability of
their weighted Jaccard similarity.  Texts that agree on a band of parts are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.llm.tables import documents, map_texts, release_memory, small_side, stored

SHINGLE = 5
SIMILARITY = 0.8
# Texts with similarity 0.8 share one of these bands with probability 0.9996.
BANDS, ROWS = 20, 5
PARTS = BANDS * ROWS

# Texts, and shingles in all, that one side of a comparison of two blocks holds on average.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 2_000_000

# A-Z in lower case; letters, digits and bytes of non-ASCII characters stay; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256))
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of its text."""
    data = [t.encode() for t in texts]
    ends = np.cumsum([len(d) + 1 for d in data])
    raw = np.frombuffer((b"\0".join(data) + b"\0").translate(WORD_BYTES), np.uint8)
    inside = np.concatenate([[False], raw != 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    up = np.cumprod(np.full(len(raw), ODD[0]))
    down = np.cumprod(np.full(len(raw), np.uint64(pow(int(ODD[0]), -1, 1 << 64))))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(raw * up)])
    return mix((sums[stops] - sums[starts]) * down[starts]), np.searchsorted(ends, starts, side="right")


def bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, shingle (47 bits) and count of every distinct shingle of each text, ordered.

    A text with fewer than five words has one shingle of all of them; one without has none.
    """
    word, text = word_hashes(texts)
    counts = np.bincount(text, minlength=len(texts))
    first = np.cumsum(counts) - counts
    size = np.minimum(counts, SHINGLE)
    begins = np.arange(len(word)) + size[text] <= (first + counts)[text]
    at = np.flatnonzero(begins)
    total = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        there = i < size[text[at]]
        total[there] += mix(word[at[there] + i] + ODD[i]) * ODD[i]
    # 17 bits for the text: an Arrow batch holds far fewer rows.
    keys, n = np.unique((text[at].astype(np.uint64) << np.uint64(47)) | (mix(total) >> np.uint64(17)), return_counts=True)
    return (keys >> np.uint64(47)).astype(np.int64), keys & np.uint64((1 << 47) - 1), n


def signatures(texts: int, text: np.ndarray, shingle: np.ndarray, count: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """BagMinHash signatures, a row of ``parts`` times per text; infinite for texts without shingles."""
    best = np.full((texts, parts), np.inf)
    levels = 1 + int(np.ceil(np.log2(max(1, count.max(initial=1)))))
    # Level 0 holds weight 1, level k the weights from 2 ** (k - 1) + 1 to 2 ** k.
    for level in range(levels):
        below, width = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
        some = np.flatnonzero(count > below)
        own, reach = text[some], (count[some] - below) / width
        seed, time = mix(shingle[some] * ODD[3] + np.uint64(level)), np.zeros(len(some))
        while len(own):
            seed = mix(seed + ODD[0])
            time = time - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width
            draw = mix(seed ^ ODD[3])
            part = ((draw >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            weight = np.floor((draw & np.uint64(0xFFFFFFFF)).astype(float) * width / 2.0**32) / width
            seen = weight < reach
            np.minimum.at(best.reshape(-1), own[seen] * parts + part[seen], time[seen])
            go_on = time < best.max(1)[own]
            own, reach, seed, time = own[go_on], reach[go_on], seed[go_on], time[go_on]
    return best


def sign(docs: DataFrame) -> DataFrame:
    """Replace the text by ``bag``, equal for equal multisets of shingles, and ``bands``; null both without words."""

    def make():
        def work(texts: list[str]) -> list[pa.Array]:
            text, shingle, count = bags(texts)
            has = np.bincount(text, minlength=len(texts)) > 0
            whole = np.zeros(len(texts), np.uint64)
            np.add.at(whole, text, mix(mix(shingle + ODD[4]) + count.astype(np.uint64)))
            # Equal bags have equal bands, so one text of each distinct bag is signed.
            _, first, same = np.unique(whole, return_index=True, return_inverse=True)
            place = np.full(len(texts), -1)
            place[first] = np.arange(len(first))
            own = place[text] >= 0
            best = signatures(len(first), place[text[own]], shingle[own], count[own])[same]
            keys = np.full((len(texts), BANDS), np.arange(BANDS), np.uint64)
            for row in range(ROWS):
                keys = mix(keys * ODD[0] + best[:, row::ROWS].copy().view(np.uint64))
            ends = pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32())
            bands = pa.ListArray.from_arrays(ends, pa.array(keys.reshape(-1).view(np.int64)), mask=pa.array(~has))
            return [pa.array(whole.view(np.int64), mask=~has), bands]

        return work

    return map_texts(docs, make, "bag bigint, bands array<bigint>")


def shingle_lists(texts: DataFrame) -> DataFrame:
    """Replace the text by ``shingles``, one distinct value for every occurrence, and their number ``length``.

    The nth occurrence of a shingle has the same value in every text, so that the overlap
    of two multisets is the number of values their lists share.
    """

    def make():
        def work(texts: list[str]) -> list[pa.Array]:
            text, shingle, count = bags(texts)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            values = np.repeat(shingle, count) + nth.astype(np.uint64) * ODD[0]
            lengths = np.bincount(text, count, len(texts)).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64))), pa.array(lengths)]

        return work

    return map_texts(texts, make, "shingles array<bigint>, length bigint")


def _overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle lists."""
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def similarities(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Exact ``similarity`` of the pairs (a, b) of bags whose ``lists`` (bag, shingles) are given."""
    left, right = (lists.select(F.col("bag").alias(s), F.col("shingles").alias(f"list_{s}")) for s in "ab")
    rows = pairs.join(left, "a").join(right, "b").select("a", "b", "list_a", "list_b")

    def run(batches):
        for batch in batches:
            values = [_overlap(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values, pa.float64())], names=["a", "b", "similarity"])
            del batch
            release_memory()

    return rows.mapInArrow(run, "a bigint, b bigint, similarity double")


def overlaps(left: pa.ListArray, right: pa.ListArray, width: int = 4096) -> np.ndarray:
    """Weighted Jaccard similarity of every list of ``left`` with every one of ``right``."""
    sizes = [side.value_lengths().to_numpy() for side in (left, right)]
    values = [side.flatten().to_numpy() for side in (left, right)]
    common = np.intersect1d(*values)
    shared = np.zeros((len(left), len(right)))
    spots = []
    for size, value in zip(sizes, values, strict=True):
        row, column = np.repeat(np.arange(len(size)), size), np.searchsorted(common, value)
        there = common[np.minimum(column, len(common) - 1)] == value if len(common) else np.zeros(len(value), bool)
        order = np.argsort(column[there], kind="stable")
        spots.append((row[there][order], column[there][order]))
    # Products of 0/1 matrices count shared values, for some thousand values at a time.
    for start in range(0, len(common), width):
        marks = []
        for size, (row, column) in zip(sizes, spots, strict=True):
            some = slice(*np.searchsorted(column, [start, start + width]))
            mark = np.zeros((len(size), width), np.float32)
            mark[row[some], column[some] - start] = 1
            marks.append(mark)
        shared += marks[0] @ marks[1].T
    return shared / np.maximum(sizes[0][:, None] + sizes[1][None, :] - shared, 1)


def _joined_labels(rows: pa.Table) -> pa.Table:
    """Links between the groups of two blocks: each label that a similar text ties to a smaller one."""
    sides = [rows.filter(pc.equal(rows["side"], i)) for i in (0, 1)]
    old = [side["label"].to_numpy() for side in sides]
    new = [label.copy() for label in old]
    if len(old[0]) and len(old[1]):
        linked = overlaps(*[side["shingles"].combine_chunks() for side in sides]) >= SIMILARITY
        x, y = np.nonzero(linked)
        before = None
        while before is None or any((n != b).any() for n, b in zip(new, before, strict=True)):
            before = [n.copy() for n in new]
            np.minimum.at(new[0], x, new[1][y])
            np.minimum.at(new[1], y, new[0][x])
    ties = np.unique(np.stack([np.concatenate(old), np.concatenate(new)], 1), axis=0)
    ties = ties[ties[:, 0] != ties[:, 1]]
    return pa.table({"a": pa.array(ties[:, 0], pa.int64()), "b": pa.array(ties[:, 1], pa.int64())})


def links_in_blocks(placed: DataFrame, lists: DataFrame) -> DataFrame:
    """Links (a, b) between groups whose texts share a bucket and are similar, found without a row per pair.

    ``placed`` has each bucket's texts (band, bag) but its center, their similarity ``s`` to
    the center and their group's ``label``.  Texts outside the bucket's largest group (``apart``)
    are held against all others.  Both are cut into blocks of bounded size, and two blocks
    are compared inside one task.  Texts whose similarities to the center differ by more
    than 0.2 cannot be similar; strips of that width keep them from meeting.
    """
    strip = F.floor(F.col("s") / (1 - SIMILARITY + 1e-6))
    members = placed.join(lists.select("bag", "length"), "bag").withColumn("strip", strip)
    home = ["band", "strip", "apart"]
    most = F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("length") / BLOCK_SHINGLES)
    counts = members.groupBy(*home).agg(F.ceil(most).alias("blocks"))
    part = F.expr("pmod(xxhash64(bag), blocks)")
    members = stored(members.join(counts, home).select(*home, part.alias("part"), "bag", "label"))
    block = F.struct("apart", "strip", "part")
    blocks = members.select("band", "strip", "apart", block.alias("block")).distinct()
    near = F.explode(F.array(*[F.col("strip") + i for i in (-1, 0, 1)]))
    pairs = blocks.where("apart").select("band", near.alias("strip"), F.col("block").alias("x"))
    pairs = pairs.join(blocks.withColumnRenamed("block", "y"), ["band", "strip"]).where("not y.apart or x <= y")
    sides = F.explode(F.array(*[F.struct(F.col(c).alias("block"), F.lit(i).alias("side")) for i, c in enumerate("xy")]))
    rows = pairs.select("band", "x", "y", sides.alias("at")).select("band", F.xxhash64("x", "y").alias("pair"), "at.block", "at.side")
    rows = rows.join(members.select("band", block.alias("block"), "bag", "label"), ["band", "block"])
    rows = rows.join(lists.select("bag", "shingles"), "bag").select("band", "pair", "side", "label", "shingles")
    return rows.groupBy("band", "pair").applyInArrow(_joined_labels, "a bigint, b bigint")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one label and no label is a node itself."""
    ends = links.select(F.col("node").alias("end"), F.lit(1).alias("up")).unionByName(links.select(F.col("label").alias("end"), F.lit(0).alias("up")))
    ends = ends.groupBy("end").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return ends.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Smallest member (``label``) of each connected group, for every ``node`` of the edges (a, b).

    Each round links every node to the smallest one among its neighbours, until every
    group is a star around its smallest member; the rounds needed grow with the logarithm
    of a group's extent.
    """
    links = stored(edges.selectExpr("greatest(a, b) as node", "least(a, b) as label").where("node != label").distinct())
    while not _are_stars(links):
        # Larger neighbours move to the node's smallest neighbour, then smaller ones do.
        both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
        low = both.groupBy("node").agg(F.least("node", F.min("label")).alias("low"))
        large = both.where("label > node").join(low, "node").select(F.col("label").alias("node"), F.col("low").alias("label"))
        large = stored(large.where("node != label").distinct())
        low = large.groupBy("node").agg(F.min("label").alias("low"))
        small = large.join(low, "node").select(F.col("label").alias("node"), F.col("low").alias("label")).unionByName(low.select("node", F.col("low").alias("label")))
        links = stored(small.where("node != label").distinct())
    return links


def linked_bags(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Group ``label`` of every bag (``node``) that is similar to another one."""
    nodes = signed.where("bag is not null").groupBy("bag").agg(F.min(F.struct("doc_id", "digest")).alias("one"), F.first("bands").alias("bands"))
    members = stored(nodes.select("bag", "one", F.explode("bands").alias("band")))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(sizes, "band"))
    # The center of a bucket is the text that shares most bands with others: among the near
    # copies of one text that is the text itself, which they resemble more than each other.
    known = members.groupBy("bag").agg(F.sum("n").alias("shared"))
    centers = members.join(known, "bag").groupBy("band").agg(F.max_by("bag", F.struct("shared", "bag")).alias("center"))
    members = stored(members.drop("n").join(centers, "band"))
    wanted = stored(members.select("bag", "one.*").distinct().withColumnsRenamed({"doc_id": "__doc", "digest": "__digest"}))
    texts = docs.join(small_side(wanted), docs["doc_id"].eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__digest"))).select("bag", "text")
    lists = stored(shingle_lists(texts))
    # Every text of a bucket is held against the bucket's center ...
    pairs = members.where("bag != center").select(F.col("bag").alias("a"), F.col("center").alias("b")).distinct()
    known = stored(similarities(pairs, lists))
    edges = known.where(F.col("similarity") >= SIMILARITY).select("a", "b")
    first = components(edges)
    # ... and texts of one bucket that are still in different groups against each other.
    # Distances to the center rule out most: they differ by no more than the two texts do.
    placed = (
        members.select("band", "bag", "center")
        .join(known.select(F.col("a").alias("bag"), F.col("b").alias("center"), "similarity"), ["bag", "center"], "left")
        .join(first.withColumnRenamed("node", "bag"), "bag", "left")
        .select("band", "bag", "center", F.coalesce("similarity", F.lit(1.0)).alias("s"), F.coalesce("label", "bag").alias("label"))
    )
    placed = stored(placed)
    groups = placed.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("bag").cast("decimal(20)")).alias("texts"))
    groups = groups.groupBy("band").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("n"), F.sum("texts").alias("texts"))
    # Buckets of the same texts need one comparison.
    groups = groups.where("n > 1").groupBy("texts").agg(F.min(F.struct("band", "main")).alias("one")).select("one.*")
    rest = placed.where("bag != center").join(groups, "band").select("band", "bag", "s", "label", (F.col("label") != F.col("main")).alias("apart"))
    late = stored(links_in_blocks(rest, lists))
    if late.isEmpty():
        return first
    return components(first.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(late))


def labelled(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text ``digest`` and its group's ``label``.

    Documents are in one group if a similarity of 0.8 or more links them, directly or
    through others.  One without words (null, empty or punctuation only) has no label.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(sign(docs.withColumn("digest", F.xxhash64("text"))))
    groups = linked_bags(docs, signed)
    joined = signed.drop("bands").join(groups, signed["bag"] == groups["node"], "left")
    return stored(joined.select("doc_id", "digest", F.coalesce("label", "bag").alias("label")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the row of smallest doc_id of every group; rows without words stay."""
    rows = labelled(docs).where("label is not null")
    sizes = rows.groupBy("label", "doc_id", "digest").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct("doc_id", "digest", "n"))
    chosen = stored(sizes.groupBy("label").agg(first.alias("one")).select("label", "one.*"))
    names = {"doc_id": "__doc", "digest": "__digest"}

    def same(side: DataFrame):
        return docs["doc_id"].eqNullSafe(side["__doc"]) & (F.xxhash64(docs["text"]) == side["__digest"])

    on = [sizes["label"] == chosen["label"], sizes["doc_id"].eqNullSafe(chosen["doc_id"]), sizes["digest"] == chosen["digest"]]
    # A chosen row that is repeated exactly is taken out too, and put back once.
    again = chosen.where("n > 1").select("doc_id", "digest").withColumnsRenamed(names)
    out = sizes.join(chosen, on, "left_anti").select("doc_id", "digest").withColumnsRenamed(names).unionByName(again)
    out = small_side(stored(out))
    kept = docs.join(out, same(out), "left_anti")
    if again.isEmpty():
        return kept
    return kept.unionByName(docs.join(again, same(again), "left_semi").dropDuplicates(["doc_id", "text"]))


def classes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its doc_id, ``class_id`` (the smallest doc_id of its group) and ``class_size``.

    A document without words is a class of its own.
    """
    rows = labelled(docs)
    ids = stored(rows.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size")))
    return rows.join(ids, "label", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def near_copy_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return classes(documents(spark, source_dir))
