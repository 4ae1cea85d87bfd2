"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature has a lookup table over value bins, grown by boosting shallow trees on one
feature after another; then the most useful pairs of features get tables of their own.  A
score is the sum of the looked-up values, so that scoring is a few array additions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.llm.rules import COUNTS, RATIOS, labelled_sample, ratios, with_counts
from letrado.llm.tables import documents, stored
from letrado.sources.tables import raw_table

FEATURES = [*RATIOS, "log_words", "log_lines"]
GOOD_SCORE = 0.7


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values per bin of a tree of ``depth`` levels on ordered bins, by Newton steps."""
    g, h = gradient.cumsum(), weight.cumsum()
    value = np.full(len(g), g[-1] / (h[-1] + 1.0))
    if depth and len(g) > 1:
        left = g[:-1] ** 2 / (h[:-1] + 1.0)
        right = (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1.0)
        cut = int(np.argmax(left + right)) + 1
        if left[cut - 1] + right[cut - 1] > g[-1] ** 2 / (h[-1] + 1.0) + 1e-9:
            value[:cut] = _tree(gradient[:cut], weight[:cut], depth - 1)
            value[cut:] = _tree(gradient[cut:], weight[cut:], depth - 1)
    return value


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AdditiveModel:
    """Tables of one and of two features, and the cuts between their bins."""

    cuts: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @staticmethod
    def fit(values: np.ndarray, good: np.ndarray, rounds: int = 200, pairs: int = 6, bins: int = 64, rate: float = 0.1) -> AdditiveModel:
        """Fit on rows of features and their 0/1 labels.

        With labels of one kind only, every score is the smoothed share of good rows;
        without any, it is one half.
        """
        share = (good.sum() + 0.5) / (len(good) + 1)
        edges = lambda n: [np.unique(np.quantile(v, np.linspace(0, 1, n + 1)[1:-1])) for v in values.T]
        if len(good) == 0 or good.min() == good.max():
            empty = [np.empty(0)] * values.shape[1]
            return AdditiveModel(empty, empty, float(np.log(share / (1 - share))), [np.zeros(1)] * values.shape[1])
        model = AdditiveModel(edges(bins), edges(8), float(np.log(share / (1 - share))))
        model.single = [np.zeros(len(c) + 1) for c in model.cuts]
        binned, coarse = model._bins(values, model.cuts), model._bins(values, model.coarse)
        total = np.full(len(good), model.base)
        for _ in range(rounds):
            for table, own in zip(model.single, binned, strict=True):
                p = _sigmoid(total)
                tree = _tree(np.bincount(own, good - p, len(table)), np.bincount(own, p * (1 - p), len(table)), 2)
                table += rate * tree
                total += rate * tree[own]
        # A pair is as useful as its cells still explain what the single tables leave over.
        p, gain = _sigmoid(total), {}
        sizes = [len(c) + 1 for c in model.coarse]
        for i, j in combinations(range(values.shape[1]), 2):
            cell = coarse[i] * sizes[j] + coarse[j]
            g, h = np.bincount(cell, good - p), np.bincount(cell, p * (1 - p))
            gain[i, j] = (g**2 / (h + 1.0)).sum()
        for i, j in sorted(gain, key=gain.get, reverse=True)[:pairs]:
            model.pairs[i, j] = np.zeros((sizes[i], sizes[j]))
        for _ in range(rounds // 4):
            for (i, j), table in model.pairs.items():
                p, cell = _sigmoid(total), coarse[i] * sizes[j] + coarse[j]
                g = np.bincount(cell, good - p, table.size).reshape(table.shape)
                h = np.bincount(cell, p * (1 - p), table.size).reshape(table.shape)
                # One cut on the first feature, then a tree on the second on either side.
                rows = _tree(g.sum(1), h.sum(1), 1)
                step = np.empty_like(table)
                for side in np.unique(rows):
                    step[rows == side] = _tree(g[rows == side].sum(0), h[rows == side].sum(0), 1)
                table += rate * step
                total += rate * step[coarse[i], coarse[j]]
        return model

    @staticmethod
    def _bins(values: np.ndarray, cuts: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(c, v, side="right") for c, v in zip(cuts, values.T, strict=True)]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        total = np.full(len(values), self.base)
        for table, own in zip(self.single, self._bins(values, self.cuts), strict=True):
            total += table[own]
        coarse = self._bins(values, self.coarse)
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return _sigmoid(total)


def score_quality(docs: DataFrame, labels: DataFrame, max_fit_rows: int = 20_000) -> DataFrame:
    """Replace the text of ``docs`` by ``score``; other columns pass through.

    Columns named like the score or a text statistic it is made of are left out.
    ``docs`` has doc_id and text.  ``labels`` (doc_id, quality) names the rows to learn
    from, of which at most ``max_fit_rows`` are used.  Only text statistics enter the
    score.  Null and empty texts are scored like any other.
    """
    logs = [F.log1p("n_words").alias("log_words"), F.log1p("n_lines").alias("log_lines")]
    computed = {"text", "score", "log_words", "log_lines", *COUNTS, *RATIOS}
    names = [c for c in docs.columns if c.lower() not in computed]
    measured = stored(with_counts(docs).select(*names, *ratios(), *logs))
    values, label = labelled_sample(measured, labels, "quality", FEATURES, max_fit_rows)
    model = AdditiveModel.fit(values, (label > 0).astype(float))
    out = measured.select(*names, F.lit(0.0).alias("score"))

    def run(batches):
        for batch in batches:
            values = np.column_stack([batch.column(f).to_numpy() for f in FEATURES])
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(model.score(values))], names=[*names, "score"])

    return measured.mapInArrow(run, out.schema)


def held_out() -> F.Column:
    """True for the quarter of documents that no label is learned from; false without a doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out quarter's labels."""
    labels = raw_table(spark, source_dir, "labels").where(~held_out())
    scored = score_quality(documents(spark, source_dir).select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
