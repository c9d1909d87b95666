"""Text quality by gradient-boosted trees over statistics of each document.

Trees are grown on histograms of the binned statistics, each to the same depth, and laid
out as arrays, so that all texts of a slice walk down every tree together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.apply import map_texts
from sensorflow.llm.samples import held_out, sample_by_class, with_text
from sensorflow.llm.text import find_words, mix, span_hashes
from sensorflow.sources.tables import read_table

#: Labelled documents of each class that the trees are fitted on.
EXAMPLES = 15_000
TREES, DEPTH, RATE, BINS, SMOOTHING = 80, 4, 0.15, 64, 5.0

# Kinds of bytes whose share of a text is a statistic.
_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" ", "line": b"\n", "other": bytes(range(128, 256)), "stop": b".", "comma": b",", "mark": b"!?",
    "sign": b"#$%&*^~+=", "bar": b"|\\/", "bracket": b"()[]{}<>", "quote": b"'\"`", "dash": b"-_", "colon": b":;@",
}
_KIND = np.zeros((256, len(_KINDS)), np.float64)
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND[list(_bytes), _i] = 1


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of statistics for each text; an empty text has zeros."""
    texts, sizes = len(bounds) - 1, np.diff(bounds)
    row = np.repeat(np.arange(texts), sizes)
    shares = np.bincount(row * 256 + data, minlength=texts * 256).reshape(texts, 256) @ _KIND / np.maximum(1, sizes)[:, None]
    starts, ends, firsts = find_words(data, bounds)
    words, length = np.maximum(1, np.diff(firsts)), (ends - starts).astype(np.float64)
    owner = np.repeat(np.arange(texts), np.diff(firsts))
    share = lambda values: np.bincount(owner, values, texts) / words
    hashes = span_hashes(data, starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    distinct = lambda h, o: np.bincount(o[np.unique(h ^ mix(o.astype(np.uint64)), return_index=True)[1]], minlength=texts)
    # A line is what stands between line feeds.
    cuts = np.unique(np.concatenate([bounds[:-1][sizes > 0], np.flatnonzero(data[:-1] == 10) + 1])) if len(data) else np.zeros(0, np.int64)
    line_owner = np.searchsorted(bounds, cuts, side="right") - 1
    line_hash = span_hashes(data, cuts, np.append(cuts[1:], len(data))) if len(cuts) else np.zeros(0, np.uint64)
    lines = np.maximum(1, np.bincount(line_owner, minlength=texts))
    mean = share(length)
    spread = np.sqrt(np.maximum(0, share(length**2) - mean**2))
    whole = [np.log1p(sizes), np.log1p(np.diff(firsts)), mean, spread, share(again), distinct(hashes, owner) / words]
    return np.column_stack([shares, *whole, distinct(line_hash, line_owner) / lines, np.log1p(sizes / lines), share(length == 1), share(length > 20)])


@dataclass
class Trees:
    """Full binary trees: node i has children 2i + 1 and 2i + 2, the right one above the threshold."""

    base: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray
    leaves: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 of each row."""
        total, at = np.full(len(rows), self.base), np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (rows[at, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Trees:
    """Boost trees for the logistic loss on rows of statistics with labels 0 and 1."""
    inner = 2**DEPTH - 1
    base = np.log((weights[labels == 1].sum() + 0.5) / (weights[labels == 0].sum() + 0.5))
    trees = Trees(float(base), np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if len(set(labels.tolist())) < 2:
        return trees
    count = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T  # of each statistic
    binned = np.column_stack([np.searchsorted(e, rows[:, i], side="left") for i, e in enumerate(edges)])
    place = binned + np.arange(count) * BINS
    total, grown = np.full(len(rows), base), ([], [], [])
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = weights * (labels - chance), weights * chance * (1 - chance)
        node, features, thresholds, cuts = np.zeros(len(rows), np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf), np.full(inner, BINS)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            flat = ((node - first)[:, None] * (count * BINS) + place).ravel()
            g, h = (np.bincount(flat, np.repeat(v, count), nodes * count * BINS).reshape(nodes, count, BINS).cumsum(2) for v in (slope, bend))
            gain = g**2 / (h + SMOOTHING) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + SMOOTHING) - g[..., -1:] ** 2 / (h[..., -1:] + SMOOTHING)
            gain = gain[..., :-1].reshape(nodes, -1)
            best = gain.argmax(1)
            split = np.flatnonzero(gain[np.arange(nodes), best] > 1e-6)
            features[first + split], cuts[first + split] = best[split] // (BINS - 1), best[split] % (BINS - 1)
            thresholds[first + split] = edges[features[first + split], cuts[first + split]]
            node = 2 * node + 1 + (binned[np.arange(len(rows)), features[node]] > cuts[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + SMOOTHING)
        total += value[leaf]
        for kept, new in zip(grown, (features, thresholds, value)):
            kept.append(new)
    return Trees(float(base), *map(np.array, grown))


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", examples: int = EXAMPLES) -> Trees:
    """Fit on the labelled documents, up to ``examples`` of each class; a label other than 0 or 1 is left out."""
    sample = sample_by_class(labels.where(F.col(label).isin(0, 1)), "doc_id", label, examples)
    fields = ", ".join(f"s{i} double" for i in range(statistics(np.zeros(0, np.uint8), np.zeros(1, np.int64)).shape[1]))
    rows = map_texts(with_text(docs, sample), "text", ["doc_id", "label", "weight"], fields, lambda: lambda d, b: list(statistics(d, b).T)).toArrow()
    table = np.column_stack([rows.column(i).to_numpy() for i in range(1, rows.num_columns)]).astype(np.float64)
    table = table[np.lexsort(table.T[::-1])]  # the same trees whatever the order of the tasks
    return fit_trees(table[:, 2:], table[:, 0], table[:, 1])


def score_quality(docs: DataFrame, text: str, keep: list[str], trees: Trees, name: str = "score") -> DataFrame:
    """``keep`` with the chance that each text is of good quality."""
    return map_texts(docs, text, keep, f"{name} double", lambda: lambda data, bounds: [trees.score(statistics(data, bounds))])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones.

    Poor texts are rare, so a text passes at 0.3.
    """
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    trees = train_quality(docs, labels.where(~held_out("doc_id", 5, 0)))
    scored = score_quality(docs.withColumn("held_out", held_out("doc_id", 5, 0)), "text", ["doc_id", "held_out"], trees)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
