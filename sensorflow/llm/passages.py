"""Removal of passages that an earlier document has already.

A window is a run of consecutive words of one document.  A word is removed if a window
that covers it also stands in a document with a smaller id.  Every window has an anchor:
the shorter run inside it with the least hash, so equal windows have equal anchors.
Anchors are few, and those of one document alone rule out all windows around them; only
the other windows are gathered to find the first document of each.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.apply import map_texts
from sensorflow.llm.text import find_words, ragged, run_hashes, span_hashes
from sensorflow.session import written
from sensorflow.sources.tables import read_table

WINDOW = 13
#: Words of an anchor at most; of short windows, half the window.
ANCHOR = 8
#: Shared anchors up to this number are broadcast; more are joined by a shuffle.
BROADCAST_ANCHORS = 4_000_000


def _windows(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``(owner, position, hash, anchor)`` of the windows of texts, with positions in words of the text."""
    starts, ends, firsts = find_words(data, bounds)
    words = span_hashes(data, starts, ends)
    length = max(1, min(ANCHOR, window // 2))
    least, covered, needed = run_hashes(words, length), 1, window - length + 1
    while covered < needed:
        step = min(covered, needed - covered)
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        covered += step
    counts = np.maximum(0, np.diff(firsts) - window + 1)
    at = ragged(firsts[:-1], counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, at - firsts[owner], run_hashes(words, window)[at], least[at]


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, row_key, positions``: where windows begin that an earlier document has too.

    ``docs`` has ``doc_id``, ``row_key`` and ``text``; the key tells rows with one id apart.
    """

    def anchors():
        def run(data, bounds):
            owner, _, _, anchor = _windows(data, bounds, window)
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (anchor[1:] != anchor[:-1])
            return owner[new], [anchor[new].view(np.int64)]

        return run

    def runs():
        def run(data, bounds):
            owner, position, value, anchor = _windows(data, bounds, window)
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (anchor[1:] != anchor[:-1])
            first = np.flatnonzero(new)
            edges = pa.array(np.append(first, len(owner)), pa.int32())
            return owner[first], [anchor[first].view(np.int64), position[first], pa.ListArray.from_arrays(edges, pa.array(value.view(np.int64)))]

        return run

    seen = map_texts(docs, "text", ["doc_id"], "anchor long", anchors).groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = written(seen.where("low != high").select("anchor"), "anchors")
    if shared.count() <= BROADCAST_ANCHORS:
        shared = F.broadcast(shared)
    near = map_texts(docs, "text", ["doc_id", "row_key"], "anchor long, start int, hashes array<long>", runs).join(shared, "anchor", "left_semi")
    near = written(near.drop("anchor"), "windows")
    each = near.select("doc_id", "row_key", "start", F.posexplode("hashes").alias("step", "hash"))
    first = each.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last").select("hash", "first")
    again = each.join(first, "hash").where("doc_id > first")
    return again.groupBy("doc_id", "row_key").agg(F.collect_list((F.col("start") + F.col("step")).cast("int")).alias("positions"))


def _covered(data: np.ndarray, bounds: np.ndarray, positions: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """``(starts, ends, firsts, removed)`` of the words of texts."""
    starts, ends, firsts = find_words(data, bounds)
    lists = positions.fill_null([])
    counts = lists.value_lengths().to_numpy(zero_copy_only=False)
    at = lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(firsts[:-1], counts)
    change = np.bincount(at, minlength=len(starts) + window + 1).astype(np.int64)
    change[window:] -= np.bincount(at, minlength=len(starts) + window + 1)[:-window]
    return starts, ends, firsts, np.cumsum(change)[: len(starts)] > 0


def _marked(docs: DataFrame, doc_id: str, text: str, window: int) -> DataFrame:
    keyed = docs.withColumn("__row", F.xxhash64(F.col(doc_id), F.col(text)))
    source = keyed.select(F.col(doc_id).cast("long").alias("doc_id"), F.col("__row").alias("row_key"), F.col(text).alias("text"))
    found = repeated_windows(source.where("doc_id is not null"), window)
    found = written(found, "repeats").select(F.col("doc_id").alias("__id"), F.col("row_key").alias("__row"), F.col("positions").alias("__positions"))
    return keyed.withColumn("__id", F.col(doc_id).cast("long")).join(found, ["__id", "__row"], "left")


def passage_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256``: what is left of each text without repeated windows.

    The digest is over the kept words joined by one space.  Rows without an id neither
    lose words nor make others lose any; rows with one id do not make each other lose any.
    """

    def make():
        def run(data, bounds, positions):
            starts, ends, firsts, removed = _covered(data, bounds, positions, window)
            kept = np.flatnonzero(~removed)
            sizes = ends[kept] - starts[kept] + 1
            # Each kept word with the byte behind it, which becomes the space between words.
            joined = np.append(data, np.uint8(32))[ragged(starts[kept], sizes)]
            stops = np.cumsum(sizes)
            joined[stops - 1] = 32
            edges = np.concatenate([[0], stops])[np.searchsorted(kept, firsts)]
            raw = joined.tobytes()
            digests = [hashlib.sha256(raw[a : max(a, b - 1)]).hexdigest() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            words = np.diff(firsts)
            return [words, words - np.diff(np.searchsorted(kept, firsts)), digests]

        return run

    marked = _marked(docs.select(doc_id, text), doc_id, text, window)
    return map_texts(marked, text, [doc_id], "n_words long, n_removed long, kept_sha256 string", make, "__positions")


def without_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all else of the text stays as it was.

    The white space behind a removed word goes with it.  A NULL text stays NULL.
    """

    def make():
        def run(data, bounds, positions):
            starts, ends, firsts, removed = _covered(data, bounds, positions, window)
            cut = np.zeros(len(data) + 1, np.int64)
            gone = np.flatnonzero(removed)
            nexts = np.append(starts, len(data))[gone + 1]
            nexts = np.minimum(nexts, bounds[np.searchsorted(firsts, gone, side="right")])
            np.add.at(cut, starts[gone], 1)
            np.add.at(cut, nexts, -1)
            stay = np.cumsum(cut)[:-1] == 0
            edges = np.concatenate([[0], np.cumsum(stay)])[bounds]
            raw = data[stay].tobytes()
            return [pa.array([raw[a:b].decode("utf-8") for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.string())]

        return run

    marked = _marked(docs, doc_id, text, window)
    cut = map_texts(marked, text, docs.columns, "__cut string", make, "__positions")
    return cut.withColumn(text, F.when(F.col(text).isNotNull(), F.col("__cut"))).drop("__cut")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats runs of 13 words of earlier ones, and a digest of the rest."""
    return passage_digests(read_table(spark, tables_dir, "documents"))
