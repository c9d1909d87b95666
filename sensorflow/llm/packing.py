"""Pack tokenized documents into sequences of a fixed length.

How well a document fits depends on its length alone, so the packing is decided on the
number of pieces of each length, a table as long as a sequence whatever the corpus.  Each
combination found there stands for many sequences at once, and pieces take their places
by their rank among those of their length.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorflow.llm.apply import map_texts
from sensorflow.llm.text import ragged
from sensorflow.llm.tokens import UnitEncoder, cut_units
from sensorflow.session import job_path
from sensorflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE = 2048
#: Parts that the pieces of one length are ranked in, so that a common length is no single task.
PARTS = 64


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> UnitEncoder:
    return UnitEncoder(Tokenizer.from_file(path), lower=True)


def token_pieces(docs: DataFrame, text: str, keep: list[str], tokenizer: str, capacity: int = SEQUENCE, end: int = 0) -> DataFrame:
    """``keep`` with the pieces of each document: its ids and the id ``end``, cut every ``capacity`` ids.

    ``tokenizer`` is the path, on every machine, of a lower-casing ``tokenizers`` file that
    drops white space.  A NULL or empty text is the id ``end`` alone.
    """

    def make():
        coder = _encoder(tokenizer)

        def run(data, bounds):
            starts, ends, first_unit = cut_units(data, bounds, spaces=False)
            ids, counts, _ = coder.encode(data, starts, ends)
            firsts = np.concatenate([[0], np.cumsum(counts)])[first_unit]
            ids = np.insert(ids, firsts[1:], end).astype("<u4")
            firsts = firsts + np.arange(len(firsts))
            sizes = np.diff(firsts)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            number = ragged(np.zeros(len(sizes), np.int64), pieces)
            start = number * capacity
            length = np.minimum(capacity, sizes[row] - start)
            raw = memoryview(ids).cast("B")
            at = (4 * (firsts[row] + start)).tolist()
            sums = [zlib.crc32(raw[a : a + 4 * n]) for a, n in zip(at, length.tolist())]
            return row, [number.astype(np.int32), start, length, np.asarray(sums, np.int64)]

        return run

    return map_texts(docs, text, keep, "piece int, start long, length long, ids_crc32 long", make)


class _Stock:
    """How many pieces of each length are left, less those taken for the sequence being filled."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)

    def complement(self, gap: int) -> list[int] | None:
        """One, two or three lengths that fill the gap exactly."""
        left = self.left
        if left[gap]:
            return [gap]
        pair = self._pair(gap)
        if pair:
            return pair
        for a in np.flatnonzero(left[1 : gap // 3 + 1])[::-1] + 1:
            left[a] -= 1
            pair = self._pair(gap - int(a))
            left[a] += 1
            if pair:
                return [int(a), *pair]
        return None

    def _pair(self, gap: int) -> list[int] | None:
        half = gap // 2
        if half < 1:
            return None
        both = np.minimum(self.left[1 : half + 1], self.left[gap - 1 : gap - half - 1 : -1])
        if gap % 2 == 0:
            both[-1] = self.left[half] // 2
        best = int(np.argmax(both))
        return [best + 1, gap - best - 1] if both[best] > 0 else None


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Combinations of lengths and how many sequences take each; ``counts[n]`` pieces have length n.

    The longest piece left opens a sequence.  One to three pieces that fill the gap
    exactly are taken if there are any, else the longest that fits, and again.  A
    combination is repeated as often as its pieces last, so that each uses up a length
    and their number depends on ``len(counts)`` alone.
    """
    capacity = len(counts) - 1
    stock, plan = _Stock(counts), []
    for longest in range(capacity, 0, -1):
        while stock.left[longest]:
            taken, gap = [longest], capacity - longest
            stock.left[longest] -= 1
            while gap:
                found = stock.complement(gap)
                if not found:
                    fits = np.flatnonzero(stock.left[1 : gap + 1])
                    found = [int(fits[-1]) + 1] if len(fits) else []
                if not found:
                    break
                for n in found:
                    stock.left[n] -= 1
                taken += found
                gap -= sum(found)
            lengths, uses = np.unique(taken, return_counts=True)
            more = int(np.min(stock.left[lengths] // uses))
            stock.left[lengths] -= more * uses
            plan.append((more + 1, taken))
    return plan


def _places(plan: list[tuple[int, list[int]]], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """``(length, first rank, last rank, first sequence, offset)`` of each place of the plan."""
    used, sequence, places = np.zeros(capacity + 1, np.int64), 0, []
    for times, lengths in plan:
        offset = 0
        for n in lengths:
            places.append((n, int(used[n]), int(used[n]) + times - 1, sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return places


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE) -> DataFrame:
    """``pieces``, a written table with a ``length`` of 1 to ``capacity``, with ``sequence_id`` and ``offset``.

    ``order`` names the columns that tell pieces apart.  Full pieces are sequences of
    their own, numbered below zero; the others take places by rank.
    """
    spark = pieces.sparkSession
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-F.monotonically_increasing_id() - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    part = F.pmod(F.xxhash64(*order), F.lit(PARTS))
    rest = pieces.where(F.col("length") < capacity).withColumn("__part", part)
    # At most PARTS rows for each length.
    sizes = rest.groupBy("length", "__part").agg(F.count(F.lit(1)).alias("n")).orderBy("length", "__part").collect()
    counts, before = np.zeros(capacity + 1, np.int64), []
    for row in sizes:
        before.append((row["length"], row["__part"], int(counts[row["length"]])))
        counts[row["length"]] += row["n"]
    places = _places(plan_sequences(counts), capacity)
    before = spark.createDataFrame(before, "length long, __part long, __before long")
    places = spark.createDataFrame(places, "length long, __first long, __last long, __sequence long, offset long")
    ranked = rest.withColumn("__row", F.row_number().over(Window.partitionBy("length", "__part").orderBy(*order)) - 1)
    ranked = ranked.join(F.broadcast(before), ["length", "__part"]).withColumn("__rank", F.col("__row") + F.col("__before"))
    placed = ranked.join(F.broadcast(places), "length").where(F.col("__rank").between(F.col("__first"), F.col("__last")))
    placed = placed.withColumn("sequence_id", F.col("__sequence") + F.col("__rank") - F.col("__first"))
    return placed.select(*full.columns).unionByName(full)


def pack_texts(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """Documents (``doc_id``, ``text``) as pieces with their places in sequences of ``capacity`` ids.

    Repeated rows are packed as often as they occur; a NULL ``doc_id`` is packed too.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    written = job_path(spark, "pieces", uuid.uuid4().hex)
    token_pieces(docs, "text", ["doc_id"], path, capacity).write.parquet(written)  # texts are encoded once
    return pack_pieces(spark.read.parquet(written), ["doc_id", "piece", "ids_crc32"], capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_texts(read_table(spark, tables_dir, "documents"))
