"""Removal of lines that several documents have, such as menus, licences and footers.

Lines are compared by a digest of their normal form: without white space at both ends and
with A-Z in lower case.  The documents of each digest are counted, and a line found in too
many stays in the first of them only.  Few lines can be very frequent, so those are looked
up from a broadcast list of bounded length; all others meet their list by a shuffle.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.apply import column, map_texts
from sensorflow.llm.text import LOWER, SEPARATOR, ragged
from sensorflow.session import written
from sensorflow.sources.tables import read_table

#: Shorter lines are never removed, in code points of the normal form.
LEAST_CHARS = 10
#: A line in this many documents or more stays in the first only.
DOCUMENTS = 2
#: Lines with more than one in so many of all repeats are looked up by broadcast: there are fewer than this.
FREQUENT = 10_000

ADDED = ("n_lines", "n_dropped")


def line_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, firsts)``: the lines' byte ranges; text i has lines ``firsts[i]:firsts[i + 1]``."""
    breaks = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.concatenate([bounds[:-1], breaks + 1])), np.sort(np.concatenate([breaks, bounds[1:]]))
    return starts, ends, np.searchsorted(breaks, bounds) + np.arange(len(bounds))


def long_lines(data: np.ndarray, bounds: np.ndarray, least_chars: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """``(text, position, digest)`` of the lines whose normal form has enough code points."""
    starts, ends, firsts = line_ends(data, bounds)
    solid = np.flatnonzero(~SEPARATOR[data])
    # The first and last byte of each line that is no white space.
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # bytes that begin a code point
    some = np.flatnonzero(last > first)
    a, b = solid[first[some]], solid[last[some] - 1] + 1
    enough = chars[b] - chars[a] >= least_chars
    some, raw = some[enough], LOWER[data].tobytes()
    digests = [hashlib.blake2b(raw[x:y], digest_size=16).digest() for x, y in zip(a[enough].tolist(), b[enough].tolist())]
    owner = np.searchsorted(firsts, some, side="right") - 1
    return owner, some - firsts[owner], digests


def _digests(docs: DataFrame, least_chars: int) -> DataFrame:
    """``id, row, at, line``: position and digest of every line that is long enough."""

    def make():
        def run(data, bounds):
            owner, position, digests = long_lines(data, bounds, least_chars)
            return owner, [position, pa.array(digests, pa.binary())]

        return run

    return map_texts(docs.where("id is not null"), "text", ["id", "row"], "at int, line binary", make)


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, documents: int = DOCUMENTS, frequent: int = FREQUENT) -> DataFrame:
    """``id, row, positions``: which lines of each of ``id, row, text`` an earlier document has, counted from 0."""
    each = written(_digests(docs, least_chars), "lines")
    holders = each.groupBy("line").agg(F.count_distinct("id").alias("n"), F.min("id").alias("first"))
    shared = written(holders.where(F.col("n") >= documents), "shared-lines")
    total = shared.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * frequent > total
    # Lines in no frequent list go on to the shuffle, where no line has a large share of the rows.
    marked = each.join(F.broadcast(shared.where(often).select("line", F.col("first").alias("known"))), "line", "left")
    rare = marked.where("known is null").drop("known").join(shared.where(~often).select("line", "first"), "line")
    found = marked.where("id > known").select("id", "row", "at").unionByName(rare.where("id > first").select("id", "row", "at"))
    return found.groupBy("id", "row").agg(F.collect_set("at").alias("positions"))


def _cut() -> object:
    """Texts without the lines at given positions, and how many lines they had and lost."""

    def run(data: np.ndarray, bounds: np.ndarray, positions: pa.Array) -> list:
        starts, ends, firsts = line_ends(data, bounds)
        lists = positions.fill_null([])
        counts = lists.value_lengths().to_numpy(zero_copy_only=False)
        stay = np.ones(len(starts), bool)
        stay[lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(firsts[:-1], counts)] = False
        kept = np.flatnonzero(stay)
        sizes = ends[kept] - starts[kept] + 1
        joined = np.append(data, np.uint8(10))[ragged(starts[kept], sizes)]  # each line with the byte behind it
        stops = np.cumsum(sizes)
        joined[stops - 1] = 10
        edges = np.concatenate([[0], stops])[np.searchsorted(kept, firsts)]
        raw = joined.tobytes()
        texts = [raw[a : max(a, b - 1)].decode("utf-8") for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        return [pa.array(texts, pa.string()), np.diff(firsts), counts]

    return run


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS, documents: int = DOCUMENTS, frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with lines that an earlier document has taken out of ``text``, then ``n_lines, n_dropped``.

    A line in ``documents`` documents or more stays in the one with the smallest id only,
    as often as it stands there; lines of fewer than ``least_chars`` code points stay.  A
    NULL text stays NULL and counts, like an empty one, as one empty line.  Rows without an
    id neither lose lines nor make others lose any, and rows with one id are one document.
    Columns of ``docs`` that have the names of the added ones are replaced.
    """
    others = [c for c in docs.columns if c != text and c not in ADDED]
    rest = F.struct(*[column(c).alias(f"c{i}") for i, c in enumerate(others)], column(text).isNull().alias("none"))
    body, identity = F.coalesce(column(text).cast("string"), F.lit("")), column(doc_id).cast("long")
    rows = docs.select(rest.alias("rest"), identity.alias("id"), F.xxhash64(identity, body).alias("row"), body.alias("text"))
    found = written(repeated_lines(rows.select("id", "row", "text"), least_chars, documents, frequent), "repeated-lines")
    marked = rows.join(found, ["id", "row"], "left")
    cut = map_texts(marked, "text", ["rest"], "kept string, n_lines long, n_dropped long", _cut, "positions")
    back = {c: F.col(f"rest.c{i}") for i, c in enumerate(others)} | {text: F.when(~F.col("rest.none"), F.col("kept"))}
    return cut.select(*[back[c].alias(c) for c in docs.columns if c in back], *ADDED)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document an earlier one has, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = without_repeated_lines(docs)
    return kept.select("doc_id", *ADDED, F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
