"""Benchmark decontamination with a positional inverted index, in DataFrame operations only.

A window is a run of words from a benchmark item.  The index lists where every word of any
window stands in the documents.  To find a window, the lists of its rarest words are
intersected first, each shifted by the word's offset, then those of its other words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from letrado.llm.tables import documents, small_side, stored
from letrado.sources.tables import raw_table

WINDOW = 10
DOCUMENT = ("doc_id", "digest")
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_OF_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | Column) -> Column:
    """Words of a text, A-Z in lower case; null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # lower() also changes letters beyond A-Z, but is much faster where there are none.
    small = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))
    return F.regexp_extract_all(small, F.lit(WORD), F.lit(0))


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of the items (item_id, text): ``words`` and ``item_ids``.

    A shorter item is one window; an item without words has none.  A null ``item_id`` reads
    as an empty one.
    """
    item = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    tokens = items.select(item, words("text").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    rows = tokens.select("item_id", "w", F.explode(starts).alias("at")).select("item_id", F.slice("w", F.col("at"), F.lit(size)).alias("words"))
    return rows.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))


def vocabulary(windows: DataFrame) -> DataFrame:
    """The windows' words as ``word`` with a number, ``term``, from 1; an empty word has number 0."""
    distinct = windows.select(F.explode("words").alias("word")).distinct()
    numbers = distinct.select("word", (F.monotonically_increasing_id() + 1).alias("term"))
    return numbers.union(windows.sparkSession.range(1).select(F.lit(""), "id"))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Positional index of ``docs`` (doc_id, text) for the ``terms`` of :func:`vocabulary`.

    A row per occurrence: ``doc_id``, ``digest`` (of id and text), ``n_words``, ``term`` and
    its position ``at`` from 1.  Term 0 at position 0 stands for the document itself.
    """
    tokens = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("digest"), F.concat(F.array(F.lit("")), words("text")).alias("w"))
    found = tokens.select("doc_id", "digest", (F.size("w") - 1).alias("n_words"), F.posexplode("w").alias("at", "found"))
    # Hashes make the lookup fast; words are compared where they agree.  As a plain equality
    # the comparison would become part of the lookup.
    same = F.nullif(F.col("word"), F.col("found")).isNull()
    numbered = small_side(terms.withColumn("hash", F.xxhash64("word")))
    return found.join(numbered, (F.xxhash64("found") == F.col("hash")) & same).select("doc_id", "digest", "n_words", "term", "at")


def ranked_terms(windows: DataFrame, terms: DataFrame, index: DataFrame) -> DataFrame:
    """A row per word of every window: ``window``, ``size``, ``offset`` (from 0), ``term`` and ``rank``, 0 for the rarest in the index."""
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    places = windows.select("window", F.size("words").alias("size"), F.posexplode("words").alias("offset", "word")).join(terms, "word").join(counts, "term", "left")
    order = Window.partitionBy("window").orderBy(F.coalesce("n", F.lit(0)), "term", "offset")
    return places.select("window", "size", "offset", "term", (F.row_number().over(order) - 1).alias("rank"))


def _candidates(index: DataFrame, places: DataFrame, ranks: int) -> DataFrame:
    # Occurrences of the windows' rarest words, and where the window would then start.
    rare = small_side(stored(places.where(F.col("rank") < ranks)))
    return index.join(rare, "term").select(*DOCUMENT, "window", "size", "rank", "at", (F.col("at") - F.col("offset")).alias("start"))


def _lists_of(index: DataFrame, found: DataFrame) -> DataFrame:
    # The index of the documents with candidates.
    return index.join(small_side(stored(found.select("digest").distinct())), "digest", "left_semi")


def phrases(index: DataFrame, places: DataFrame) -> DataFrame:
    """Where windows occur word for word: document, ``window``, ``size`` and ``start`` (from 1).

    The lists of a window's two rarest words are intersected first, each shifted by the
    word's offset; what is left is intersected with the lists of all its words.
    """
    pairs = _candidates(index, places, 2).groupBy(*DOCUMENT, "window", "size", "start").agg(F.count(F.lit(1)).alias("n"))
    found = stored(pairs.where(F.col("n") >= F.least(F.lit(2), "size")).drop("n"))
    wanted = found.join(places.select("window", "offset", "term"), "window").withColumn("at", F.col("start") + F.col("offset")).drop("doc_id", "offset")
    agreed = _lists_of(index, found).dropDuplicates(["digest", "at"]).join(wanted, ["digest", "at", "term"])
    return agreed.groupBy(*DOCUMENT, "window", "size", "start").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.col("size")).drop("n")


def proximities(index: DataFrame, places: DataFrame, reach: int = WINDOW) -> DataFrame:
    """Where all words of a window stand near its rarest one, in any order: document, ``window``, ``size`` and the rarest word's ``at``.

    Near is less than ``reach`` words away.  Phrases of up to ``reach`` words are among them.
    """
    apart = F.abs(F.col("at") - F.col("other"))
    rare = _candidates(index, places, 2)
    first, second = rare.where("rank = 0").drop("rank", "start"), rare.where(F.col("rank") == F.least(F.lit(1), F.col("size") - 1))
    second = second.select("digest", "window", F.col("at").alias("other"))
    found = stored(first.join(second, ["digest", "window"]).where(apart < reach).drop("other").distinct())
    wanted = found.join(places.select("window", "term").distinct(), "window")
    lists = _lists_of(index, found).select("digest", "term", F.col("at").alias("other"))
    seen = wanted.join(lists, ["digest", "term"], "left").groupBy(*DOCUMENT, "window", "size", "at", "term").agg(F.min(apart).alias("apart"))
    return seen.groupBy(*DOCUMENT, "window", "size", "at").agg(F.max(F.coalesce("apart", F.lit(reach))).alias("apart")).where(F.col("apart") < reach).drop("apart")


def indexed(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored windows of the items (numbered ``window``), their words by rarity, and the index of ``docs`` for them."""
    windows = stored(item_windows(items, size).withColumn("window", F.monotonically_increasing_id()))
    terms = stored(vocabulary(windows))
    index = stored(postings(docs, terms))
    return windows, stored(ranked_terms(windows, terms, index)), index


def hit_documents(index: DataFrame, places: DataFrame, windows: DataFrame) -> DataFrame:
    """Documents with a phrase match: ``n_hit`` (words inside any) and ``item_ids`` (sorted as strings)."""
    found = stored(phrases(index, places))
    inside = found.select(*DOCUMENT, F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("at")).distinct()
    named = found.select("digest", "window").distinct().join(windows, "window").select("digest", F.explode("item_ids").alias("item"))
    named = named.groupBy("digest").agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    return stored(inside.groupBy(*DOCUMENT).agg(F.count(F.lit(1)).alias("n_hit")).join(named, "digest"))


def hits(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text and others) with the benchmark items they contain.

    Adds ``n_words``, ``n_hit`` (words inside any phrase match) and ``item_ids`` (sorted as
    strings; empty if none), which replace columns of these names.  Repeated rows get equal
    results; a null text has no words.
    """
    windows, places, index = indexed(docs, items, size)
    hit = hit_documents(index, places, windows)
    hit = small_side(hit.select(F.col("digest").alias("__digest"), F.col("n_hit").alias("__hit"), F.col("item_ids").alias("__items")))
    joined = docs.join(hit, F.xxhash64(docs["doc_id"], docs["text"]) == hit["__digest"], "left")
    return joined.withColumns({
        "n_words": F.coalesce(F.regexp_count("text", F.lit(WORD_OF_ANY_CASE)), F.lit(0)).cast("bigint"),
        "n_hit": F.coalesce("__hit", F.lit(0)).cast("bigint"),
        "item_ids": F.coalesce("__items", F.array().cast("array<string>")),
    }).drop("__digest", "__hit", "__items")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats a passage of a benchmark item, and of which items."""
    windows, places, index = indexed(documents(spark, source_dir), raw_table(spark, source_dir, "benchmark"))
    hit = small_side(hit_documents(index, places, windows).drop("doc_id"))
    found = index.where("term = 0").join(hit, "digest", "left")
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
