"""Near-duplicate documents by banded SetSketch registers, confirmed on whole shingle sets.

Documents with equal sets are one class.  Classes that share a band are candidates.  As
groups of copies can be large, pairs of a band are not listed: twice, one member of each
band is compared with those not yet grouped with it, which groups most copies.  In bands that
still hold several groups the members then meet block by block; there all members of
different groups are compared, and only links leave the task.  So every pair of candidates
is either compared or already in one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.apply import map_texts
from sensorflow.llm.components import components
from sensorflow.llm.sketches import REGISTER, band_keys, registers, shingles, similarity
from sensorflow.llm.text import LOWER, mix, ragged
from sensorflow.session import written
from sensorflow.sources.tables import read_table

#: Percent of the union of two sets that they must share.
ALIKE = 80
#: Candidates whose registers tell a similarity this far below are not compared; the
#: estimate is off by more in about one of a million pairs.
MARGIN = 0.16
#: Rounds in which one member of each band is compared with the rest.
ROUNDS = 2
#: Members of a band that a task holds of each of two blocks.
BLOCK = 1024
#: Ids up to this number are broadcast to pick documents; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000


def _set_keys(hashes: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    """16 bytes for each set, equal for equal sets."""
    sums = [np.concatenate([hashes[:0], np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)]) for x in (hashes, mix(hashes + np.uint64(1)))]
    both = np.column_stack([mix(s[firsts[1:]] - s[firsts[:-1]]) for s in sums])
    return [r.tobytes() for r in both]


def sketch_texts(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, registers, bands`` of each row; an empty text has no bands."""

    def make():
        def run(data, bounds):
            hashes, firsts = shingles(LOWER[data], bounds, words)
            powers, sizes = registers(hashes, firsts), np.diff(firsts)
            keys = band_keys(powers)[sizes > 0].view(np.int64)
            edges = np.concatenate([[0], np.cumsum(sizes > 0)]) * keys.shape[1]
            bands = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys.ravel()))
            return [sizes, pa.array(_set_keys(hashes, firsts), pa.binary()), pa.array([p.tobytes() for p in powers], pa.binary()), bands]

        return run

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_texts(source, "text", ["doc_id"], "n_shingles long, set_key binary, registers binary, bands array<long>", make)


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def make():
        def run(data, bounds):
            hashes, firsts = shingles(LOWER[data], bounds, words)
            lists = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(hashes.view(np.int64)))
            powers = [p.tobytes() for p in registers(hashes, firsts)]
            return [pa.array(_set_keys(hashes, firsts), pa.binary()), lists, pa.array(powers, pa.binary())]

        return run

    return map_texts(docs, "text", [], "set_key binary, shingles array<long>, registers binary", make)


def _probable(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs whose registers tell a similarity of ``least`` or more."""
    keep = ["key_a", "key_b", "a", "b"]

    def run(batches):
        for batch in batches:
            rows = lambda name: np.frombuffer(b"".join(batch.column(name).to_pylist()), REGISTER).reshape(batch.num_rows, -1)
            told = similarity(rows("r_a"), rows("r_b"), batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy())
            yield batch.select(keep).filter(pa.array(told >= least))

    return pairs.mapInArrow(run, "key_a binary, key_b binary, a long, b long")


def near_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 2, alike: int = ALIKE, rounds: int = ROUNDS, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """``doc_id, n_shingles`` of every row, and ``node, component`` of linked documents.

    Texts are compared as sets of runs of ``words`` words, A-Z in lower case.  A text with
    fewer words has them all as one run; NULL texts and texts without words link with
    nothing, nor do rows without an id.  Rows with one id are one document: what links
    with one of them links with all.
    """
    sketches = written(sketch_texts(docs, doc_id, text, words), "sketches")
    known = sketches.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy("set_key").agg(F.min("doc_id").alias("id"))
    links = known.select("set_key", "doc_id").join(classes, "set_key").where("doc_id != id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    links = written(links, "copies")
    one = known.join(classes.withColumnRenamed("id", "doc_id"), ["set_key", "doc_id"])  # a row for each class, or equal ones
    spread = one.select(F.explode("bands").alias("band"), "set_key", F.col("doc_id").alias("id")).distinct()
    shared = spread.groupBy("band").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low != high").select("band")
    bands = written(spread.join(shared, "band"), "bands")
    members = written(bands.select("set_key", "id").distinct(), "members")

    ids = members.select(F.col("id").alias("__id")).distinct()
    if members.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    source = docs.select(F.col(doc_id).cast("long").alias("__id"), F.col(text).alias("text")).join(ids, "__id", "left_semi")
    sets = written(_shingle_sets(source, words).join(members.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Of ``key_a, a, key_b, b``, the pairs that are alike."""
        side = lambda x: sets.select(F.col("set_key").alias(f"key_{x}"), F.size("shingles").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))
        probable = written(_probable(pairs.join(side("a"), "key_a").join(side("b"), "key_b"), alike / 100 - MARGIN), "probable")
        whole = lambda x: sets.select(F.col("set_key").alias(f"key_{x}"), F.col("shingles").alias(f"s_{x}"))
        both = probable.join(whole("b"), "key_b").join(whole("a"), "key_a")
        common = F.size(F.array_intersect("s_a", "s_b"))
        return both.where(100 * common >= alike * (F.size("s_a") + F.size("s_b") - common)).select("a", "b")

    ends = lambda x, y: [F.col(f"{x}.set_key").alias("key_a"), F.col(f"{x}.id").alias("a"), F.col(f"{y}.set_key").alias("key_b"), F.col(f"{y}.id").alias("b")]
    groups = None
    for turn in range(rounds + 1):
        # Members with their groups so far; bands that hold one group need no more work.
        grouped = bands.withColumn("group", F.col("id"))
        if groups is not None:
            grouped = bands.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
        order: Column = F.col("id") if turn == 0 else F.xxhash64("set_key", F.lit(turn))
        chief = grouped.groupBy("band").agg(F.min(F.struct(order.alias("o"), "set_key", "id", "group")).alias("chief"), F.min("group").alias("low"), F.max("group").alias("high"))
        apart = written(grouped.join(chief.where("low != high").select("band", "chief"), "band"), "open-bands")
        if groups is not None and apart.isEmpty():
            break
        if turn < rounds:
            own, other = [F.col("chief.set_key").alias("key_a"), F.col("chief.id").alias("a")], [F.col("set_key").alias("key_b"), F.col("id").alias("b")]
            found = written(confirmed(apart.where("group != chief.group").select(*own, *other).distinct()), "links")
        else:
            found = written(_band_links(apart, sets, alike, block), "links")
        before = links if groups is None else groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = components(before.unionByName(found))
    return sketches.select("doc_id", "n_shingles"), groups


def _band_links(apart: DataFrame, sets: DataFrame, alike: int, block: int) -> DataFrame:
    """``a, b``: links that join all groups of ``apart`` that any alike members of a band join."""
    rows = apart.select("band", "set_key", "id", "group")
    blocks = rows.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    rows = rows.join(blocks, "band").join(sets, "set_key").withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("other", "blocks", "set_key")

    def compare(part: pa.Table) -> pa.Table:
        first, last = part["i"][0].as_py(), part["j"][0].as_py()
        lists = part["shingles"].combine_chunks()
        powers = np.frombuffer(b"".join(part["registers"].to_pylist()), REGISTER).reshape(part.num_rows, -1)
        second = np.ones(part.num_rows, bool) if first == last else part["own"].to_numpy() != first
        keys = band_keys(powers)
        earlier = keys[:, : int((keys[0].view(np.int64) == part["band"][0].as_py()).argmax())]
        pairs = block_links(part["group"].to_numpy(), lists.flatten().to_numpy(), lists.value_lengths().to_numpy(), earlier, second, first == last, alike)
        ids = part["id"].to_numpy()
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return rows.groupBy("band", "i", "j").applyInArrow(compare, "a long, b long")


def block_links(group: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, earlier: np.ndarray, second: np.ndarray, alone: bool, alike: int) -> np.ndarray:
    """Row pairs of alike sets that join groups, among the rows of one band.

    Rows of the first block meet those of the ``second``, or with ``alone`` all rows each
    other.  Pairs that share one of the ``earlier`` bands are left to that one.  Groups that
    a pair joins are one from then on.
    """
    group, firsts = group.copy(), np.cumsum(sizes) - sizes
    codes = np.unique(shingles, return_inverse=True)[1]
    held, found = np.zeros(len(codes) + 1, bool), []
    for x in range(len(group)) if alone else np.flatnonzero(~second).tolist():
        near = np.flatnonzero(second & (group != group[x]))
        near = near[near > x] if alone else near
        near = near[np.minimum(sizes[near], sizes[x]) * 100 >= alike * np.maximum(sizes[near], sizes[x])]
        near = near[~(earlier[near] == earlier[x]).any(1)] if len(near) else near
        if not len(near):
            continue
        own = codes[firsts[x] : firsts[x] + sizes[x]]
        held[own] = True
        common = np.add.reduceat(held[codes[ragged(firsts[near], sizes[near])]].astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        held[own] = False
        for y in near[100 * common >= alike * (sizes[near] + sizes[x] - common)].tolist():
            if group[y] != group[x]:
                found.append((x, y))
                group[group == group[y]] = group[x]
    return np.array(found, np.int64).reshape(-1, 2)


def with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with ``component_id`` and ``kept``, true for the least id of each group.

    A row without an id is its own group, NULL, and kept.
    """
    joined = rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return joined.withColumns({"component_id": component, "kept": F.coalesce(component == F.col("doc_id"), F.lit(True))}).drop("component")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its set of two-word shingles and its group of near-duplicates."""
    rows, groups = near_texts(read_table(spark, tables_dir, "documents"))
    return with_groups(rows, groups)
