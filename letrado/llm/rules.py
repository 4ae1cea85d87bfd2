"""Quality rules: statistics of whole texts, judged by an isolation forest.

Two fixed rules reject short and repetitive documents.  For the rest, each rule states how
far a statistic lies outside the range of good documents, and an isolation forest judges
these distances together: the fewer random splits isolate a document, the odder it is.
The deciding score is calibrated on labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.llm.tables import documents, map_texts, small_side, stored
from letrado.sources.tables import raw_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
STOPS = b".,;:"
CALLS = b"!?"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower", "n_digits", "n_stops", "n_calls", "n_distinct", "n_top_word")
RATIOS = ("word_length", "symbols", "dup_lines", "repeats", "upper", "digits", "stops", "calls", "distinct", "top_word")


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one whole text."""
    data = text.encode()
    words = data.split()
    n = len(words)
    seen: dict[bytes, int] = {}
    codes = np.fromiter([seen.setdefault(w, len(seen)) for w in words], np.int64, n)
    repeated = 0
    if n >= 6 or (n > 3 and len(seen) < n):
        pairs = codes[:-1] * len(seen) + codes[1:]
        if len(seen) > 1 << 20:
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * len(seen) + codes[2:]
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        if same.any():
            covered = np.zeros(n, bool)
            at = np.concatenate([order[1:][same], order[:-1][same]])
            covered[at] = covered[at + 1] = covered[at + 2] = True
            repeated = int(covered.sum())
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    without = lambda some: len(data) - len(data.translate(None, some))
    return (
        n,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        without(UPPER),
        without(LOWER),
        without(DIGITS),
        without(STOPS),
        without(CALLS),
        len(seen),
        int(np.bincount(codes).max()) if n else 0,
    )


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its counts; a null text has no words."""

    def make():
        def work(texts: list[str]) -> list[pa.Array]:
            return [pa.array(c, pa.int64()) for c in zip(*map(text_counts, texts), strict=True)]

        return work

    return map_texts(docs, make, ", ".join(f"{c} bigint" for c in COUNTS), text_col)


def ratios() -> list:
    """Columns with the ratios named in ``RATIOS``, from the counts; 0 where there is nothing to divide by."""
    per = lambda a, b: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0))
    letters = F.col("n_upper") + F.col("n_lower")
    return [
        per("word_chars", "n_words").alias("word_length"),
        per("n_symbols", "n_words").alias("symbols"),
        per("n_dup_lines", "n_lines").alias("dup_lines"),
        per("n_repeat_words", "n_words").alias("repeats"),
        F.coalesce(F.col("n_upper") / F.nullif(letters, F.lit(0)), F.lit(0.0)).alias("upper"),
        per("n_digits", "word_chars").alias("digits"),
        per("n_stops", "n_words").alias("stops"),
        per("n_calls", "n_words").alias("calls"),
        per("n_distinct", "n_words").alias("distinct"),
        per("n_top_word", "n_words").alias("top_word"),
    ]


def labelled_sample(measured: DataFrame, labels: DataFrame, label: str, columns: list[str], max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``max_rows`` labelled rows, those with the lowest hashes of doc_id, as (values, labels).

    Higher hashes than so many rows can need are left out first, so that what the tasks send
    to the driver does not grow with the table.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias("__label"))
    rows = measured.join(known, "doc_id").select(F.xxhash64("doc_id").alias("__hash"), *columns, "__label")
    # Hashes are spread evenly from -2**63 on; ten standard deviations are added to the rows wanted.
    share = (max_rows + 10 * max_rows**0.5) / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.col("__hash") < int((share - 0.5) * 2**64))
    rows = rows.orderBy("__hash", *columns).limit(max_rows).drop("__hash").toPandas().to_numpy(float)
    return rows[:, :-1], rows[:, -1]


def usual_range(rows: DataFrame, tail: float = 0.001) -> tuple[np.ndarray, np.ndarray]:
    """Per ratio the range that all but a share ``tail`` of ``rows`` keep on either side; of few rows, all do.

    All rows are counted; ranks are exact up to a ten-thousandth of them.
    """
    ends = [F.percentile_approx(sign * F.col(r), F.lit(tail), F.lit(10_000)) for sign in (1, -1) for r in RATIOS]
    low, high = np.array(rows.agg(*ends).first(), float).reshape(2, -1)
    return low, -high


def excess(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each statistic lies outside its usual range; 0 inside."""
    return np.maximum(values - high, 0) + np.maximum(low - values, 0)


def grow_tree(values: np.ndarray, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, split and path length per node of a random tree that isolates the rows of ``values``.

    Node i has children 2i + 1 and 2i + 2.  Lengths are relative to the mean path among so many
    rows.  The order of rows does not matter.
    """
    rng, size = np.random.default_rng(seed), 2 ** (depth + 1) - 1
    feature, split, length = np.zeros(size, np.int32), np.full(size, np.inf), np.zeros(size)
    rows = {0: values}
    for node in range(size):
        own = rows.pop(node, None)
        if own is None:  # below a leaf: reached by rows that always go left
            length[node] = length[(node - 1) // 2]
            continue
        level = int(np.log2(node + 1))
        length[node] = level + _mean_path(len(own))
        spread = np.flatnonzero(own.max(0) > own.min(0)) if len(own) > 1 else []
        if level == depth or not len(spread):
            continue
        f = rng.choice(spread)
        s = rng.uniform(own[:, f].min(), own[:, f].max())
        feature[node], split[node] = f, s
        rows[2 * node + 1], rows[2 * node + 2] = own[own[:, f] <= s], own[own[:, f] > s]
    return feature, split, length / (_mean_path(len(values)) or 1.0)


@dataclass(frozen=True)
class IsolationForest:
    """Random split trees over what lies outside the usual ranges, one row of each array per tree."""

    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray

    @staticmethod
    def fit(rows: DataFrame, n: int, low: np.ndarray, high: np.ndarray, trees: int = 200, least: int = 256, seed: int = 7) -> IsolationForest:
        """Grow the trees from all ``n`` rows, each tree in a task.

        Every row takes part in at least one tree, and in as many as it takes to give each tree
        about ``least`` rows.
        """
        parts = min(trees, -(-trees * least // n))
        places = np.random.default_rng(seed).permutation(trees)[:parts].tolist()
        depth = max(1, int(np.ceil(np.log2(max(2, min(least, n))))))
        tree = F.pmod(F.col("__hash") + F.col("__place"), F.lit(trees)).cast("int")
        dealt = rows.select(F.pmod(F.xxhash64("doc_id", *RATIOS), F.lit(trees)).alias("__hash"), *RATIOS, F.explode(F.array(*map(F.lit, places))).alias("__place"))

        def grow(key, group):
            grown = grow_tree(excess(group[list(RATIOS)].to_numpy(float), low, high), depth, seed + int(key[0]))
            return pd.DataFrame([[int(key[0]), *grown]], columns=["tree", "feature", "split", "length"])

        schema = "tree int, feature array<int>, split array<double>, length array<double>"
        grown = dealt.select(tree.alias("tree"), *RATIOS).groupBy("tree").applyInPandas(grow, schema).toPandas().sort_values("tree")
        return IsolationForest(low, high, *(np.stack(grown[c].to_list()) for c in ("feature", "split", "length")))

    def score(self, ratios: np.ndarray) -> np.ndarray:
        """Between 0 and 1, in steps of 0.00001; the fewer splits isolate a row, the higher."""
        values = excess(ratios, self.low, self.high)
        total, rows = np.zeros(len(values)), np.arange(len(values))
        depth = self.feature.shape[1].bit_length() - 1
        for feature, split, length in zip(self.feature, self.split, self.length, strict=True):
            node = np.zeros(len(values), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (values[rows, feature[node]] > split[node])
            total += length[node]
        return np.round(2 ** (-total / len(self.feature)), 5)

    def scored(self, rows: DataFrame, names: list[str]) -> DataFrame:
        """The named columns of ``rows``, which also has the ratios, and ``anomaly``, the score."""
        out = rows.select(*names, F.lit(0.0).alias("anomaly"))

        def run(batches):
            for batch in batches:
                scores = self.score(np.column_stack([batch.column(r).to_numpy() for r in RATIOS]))
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(scores)], names=[*names, "anomaly"])

        return rows.mapInArrow(run, out.schema)


def _mean_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a random binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


def calibrated_limit(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, loss: float = 0.005) -> float:
    """The score above which a document is rejected, from the good and bad documents of each distinct score.

    Of the limits that reject at most the share ``loss`` of the good documents, the one
    that misjudges fewest; infinite without labels of both kinds.
    """
    if not good.sum() or not bad.sum():
        return np.inf
    order = np.argsort(-scores)
    bad_caught, good_lost = np.cumsum(bad[order]), np.cumsum(good[order])
    gain = np.where(good_lost <= loss * good.sum(), bad_caught - good_lost, -1)
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return np.inf
    after = scores[order][min(best + 1, len(order) - 1)]
    return float((scores[order][best] + after) / 2)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` its counts, ``base_failed``, ``anomaly`` and ``kept``.

    ``docs`` has doc_id and text; further columns pass through, except those named like a
    statistic or verdict of the rules, which give way to it.  ``labels`` has doc_id
    and quality (1 good, 0 bad); the usual ranges, the forest and its limit are fitted on all
    labelled documents that pass the fixed rules.  Without usable labels
    only the fixed rules reject.  Null and empty texts have no words and are rejected.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    docs = docs.drop(*RATIOS, "anomaly", "kept")
    measured = stored(with_counts(docs).withColumn("base_failed", failed).select("*", *ratios()))
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.min("quality") > 0).alias("__good"))
    fitted = stored(measured.where("not base_failed").select("doc_id", *RATIOS).join(known, "doc_id"))
    n, n_good = fitted.agg(F.count(F.lit(1)), F.count_if("__good")).first()
    if not n_good:
        return measured.drop(*RATIOS).withColumns({"anomaly": F.lit(0.0), "kept": ~F.col("base_failed")})
    forest = IsolationForest.fit(fitted, n, *usual_range(fitted.where("__good")))
    # Scores have steps, so the driver gets a bounded number of rows, whatever the number of labels.
    found = forest.scored(fitted, ["__good"]).groupBy("anomaly").agg(F.count_if("__good").alias("good"), F.count_if(~F.col("__good")).alias("bad"))
    limit = calibrated_limit(*found.toPandas().to_numpy(float).T)
    scored = forest.scored(measured, [f.name for f in measured.schema.fields if f.name not in RATIOS])
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) without the rows that the rules reject."""
    judged = judge(docs.select("doc_id", "text", F.xxhash64("text").alias("digest")), labels)
    bad = judged.where("not kept").select(F.col("doc_id").alias("__doc"), F.col("digest").alias("__digest")).distinct()
    bad = small_side(stored(bad))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["__doc"]) & (F.xxhash64(docs["text"]) == bad["__digest"]), "left_anti")


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule statistics and verdict for every document."""
    judged = judge(documents(spark, source_dir).select("doc_id", "text"), raw_table(spark, source_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
