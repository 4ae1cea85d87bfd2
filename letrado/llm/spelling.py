"""Spelling variants of the words of a corpus, found on permuterm rotations.

Every word gets a terminator and is rotated at each of its characters.  In a rotation the
character to edit stands last, so words that differ in that character alone share the rest
of the rotation as a prefix, and a word that lacks the character has that prefix as a whole
rotation.  Sorting rotations by prefix puts all neighbours by one edit side by side.  A group
has at most one word per letter of the alphabet and one more, however large the corpus is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.llm.tables import column_chunks, documents, stored

# Runs of Latin letters, from U+00C0 on with accents.
LETTERS = r"[A-Za-zÀ-ÿ]"
TERMINATOR = "$"
MIN_LENGTH, MIN_COUNT = 7, 2

# A variant's usual form is at least this many times as frequent.
DOMINANCE = 10


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_length`` letters in the ``text`` column with their occurrences ``n``.

    A word is a maximal run of letters with A-Z in lower case.  A null text has none.  Tasks
    count chunk by chunk, so a frequent word costs one row per chunk in the shuffle.
    """
    run = re.compile(f"{LETTERS}{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in column_chunks(batch.column(0)):
                # Lower-casing bytes changes A-Z alone.
                small = "\n".join(texts).encode().lower().decode()
                found = Counter(run.findall(small))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    parts = docs.select("text").mapInArrow(count, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """Rotations of ``words`` (word, n) as ``prefix`` and ``role``.

    ``role`` says how the word meets the prefix: 0 as a whole, 1 or 2 without the character
    that follows the prefix.  In a run of equal characters only the first has role 1, so that
    two words one letter apart meet as whole and part in one group only.
    """
    word, at = F.col("word"), F.col("at")
    rest = F.concat(F.substr(word, at + 1), F.lit(TERMINATOR), F.substr(word, F.lit(1), at - 1))
    whole = F.concat(F.substr(word, at), F.lit(TERMINATOR), F.substr(word, F.lit(1), at - 1))
    repeats = F.substr(word, at, F.lit(1)) == F.substr(word, at - 1, F.lit(1))
    role = F.when((at > 1) & repeats, 2).otherwise(1)
    cuts = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.char_length("word") + 1)).alias("at"))
    both = cuts.select("word", "n", F.inline(F.array(
        F.struct(whole.alias("prefix"), F.lit(0).alias("role")),
        F.struct(F.when(at <= F.char_length("word"), rest).alias("prefix"), role.alias("role")),
    )))
    return both.where(F.col("prefix").isNotNull())


def neighbours(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (word, n): ``n``, ``n_near`` (words one edit away) and the most frequent of these.

    An edit inserts, deletes or replaces one character.  ``near`` is a struct of the neighbour's
    negated count and the word, the smallest word among equally frequent ones; null without
    neighbours.
    """
    member = F.struct((-F.col("n")).alias("less"), "word", "role")
    groups = rotations(words).groupBy("prefix").agg(F.array_sort(F.collect_list(member)).alias("group")).where(F.size("group") > 1)

    def partners(me):
        # The whole word pairs with role 1 alone; parts pair with each other.
        return F.filter("group", lambda other: (other.word != me.word) & ~(((me.role == 0) & (other.role == 2)) | ((me.role == 2) & (other.role == 0))))

    seen = groups.select(F.inline(F.transform("group", lambda me: F.struct(me.word.alias("word"), partners(me).alias("others")))))
    best = F.get("others", F.lit(0))
    found = seen.select(
        "word", F.lit(None).cast("bigint").alias("n"), F.size("others").cast("bigint").alias("n_near"),
        F.when(F.size("others") > 0, F.struct(best.less.alias("less"), best.word.alias("word"))).alias("near"),
    )
    alone = words.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast(found.schema["near"].dataType).alias("near"))
    return alone.unionByName(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def roots(forms: DataFrame, most: int) -> DataFrame:
    """The last word reached from each word of ``forms`` (word, form) by following forms.

    Every step leads to a word ``DOMINANCE`` times as frequent, so ``most``, the largest
    count, bounds the steps; each join doubles how many have been followed.
    """
    steps = max(1, math.ceil(math.log(max(most, DOMINANCE), DOMINANCE)))
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        on = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = stored(reached.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return reached


def variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of ``docs`` (column text; others are ignored) with their usual spelling.

    ``form`` is the most frequent word one edit away if it is at least ``DOMINANCE`` times as
    frequent, else null, and ``form_n`` its count; ``root`` is where following forms ends, the
    word itself without a form.  ``n_near`` counts the words one edit away.  Documents
    without words, or none at all, give no rows.
    """
    words = stored(word_counts(docs, min_length, min_count))
    common = (-F.col("near.less")) >= DOMINANCE * F.col("n")
    found = stored(neighbours(words).select(
        "word", "n", "n_near", F.when(common, F.col("near.word")).alias("form"), F.when(common, -F.col("near.less")).alias("form_n"),
    ))
    most = found.agg(F.max("n")).first()[0] or 0
    last = roots(found.where(F.col("form").isNotNull()), most)
    return found.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of all documents with their usual spelling."""
    return variants(documents(spark, source_dir))
