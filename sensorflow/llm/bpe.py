"""Byte-level BPE: texts to token ids with their character offsets, and back.

A rank file lists every token's bytes and rank.  Bytes are written as printable
characters, which makes each rank list a vocabulary for the ``tokenizers`` library; ids
are turned back into bytes by the reverse table, so that characters whose bytes fall into
different tokens come back whole.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from sensorflow.llm.apply import column, map_texts
from sensorflow.llm.text import ragged
from sensorflow.llm.tokens import UnitEncoder, byte_characters, cut_units
from sensorflow.sources.tables import read_table

#: Where a text may be cut before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a Base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def tokenizer_of(ranks: dict[bytes, int], pattern: str = PATTERN) -> str:
    """A ``tokenizers`` description that merges as the ranks say.

    Any two neighbours whose joined bytes are a token may merge, the lowest rank first;
    a piece that is a token itself is taken whole.
    """
    characters = byte_characters()
    written = {token: "".join(map(characters.__getitem__, token)) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        merges += [(written[token[:i]], written[token[i:]]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    made = Tokenizer(models.BPE({written[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return made.to_str()


class ByteCodec:
    """Encodes and decodes slices of texts; made once per Python worker."""

    def __init__(self, description: str):
        self.units = UnitEncoder(Tokenizer.from_str(description))
        back = {c: b for b, c in byte_characters().items()}
        vocabulary = json.loads(description)["model"]["vocab"]
        tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(map(back.__getitem__, token))
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, firsts)``: text i has ids ``firsts[i]:firsts[i + 1]``."""
        starts, ends, first_unit = cut_units(data, bounds, spaces=True)
        ids, counts, open_ended = self.units.encode(data, starts, ends)
        firsts = np.concatenate([[0], np.cumsum(counts)])[first_unit]
        # White space outside ASCII that meets ASCII white space is one run: such texts are encoded whole.
        whole = np.unique(np.searchsorted(first_unit, np.flatnonzero(open_ended), side="right") - 1)
        if len(whole):
            parts = np.split(ids, firsts[1:-1])
            for i in whole.tolist():
                text = data[bounds[i] : bounds[i + 1]].tobytes().decode("utf-8")
                parts[i] = np.asarray(self.units.whole.encode(text, add_special_tokens=False).ids, np.int32)
            ids, firsts = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, firsts

    def decode(self, ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(bytes, bounds)`` of texts from their ids."""
        lengths = self.lengths[ids]
        return self.bytes[ragged(self.firsts[ids], lengths)], np.concatenate([[0], np.cumsum(lengths)])[firsts]

    def offsets(self, data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first character of each token in its text, and the one behind its last.

        A token that holds part of a character counts as holding it.
        """
        begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        ends = np.cumsum(self.lengths[ids])
        origin = np.repeat(begun[bounds[:-1]], np.diff(firsts))
        return begun[ends - self.lengths[ids] + 1] - 1 - origin, begun[ends] - origin


@functools.lru_cache(maxsize=2)
def codec(description: str) -> ByteCodec:
    return ByteCodec(description)


def _lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(values, pa.int32()))


def encode_texts(docs: DataFrame, text: str, keep: list[str], description: str) -> DataFrame:
    """``keep`` with ``ids``, ``starts`` and ``ends``: token ids and character offsets of each text.

    NULL and empty texts have empty lists.  ``keep`` must not hold these three names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(description)  # a vocabulary, whatever the number of texts

    def make():
        coder = codec(shared.value)

        def run(data, bounds):
            ids, firsts = coder.encode(data, bounds)
            starts, ends = coder.offsets(data, bounds, ids, firsts)
            return [_lists(ids, firsts), _lists(starts, firsts), _lists(ends, firsts)]

        return run

    return map_texts(docs, text, keep, "ids array<int>, starts array<int>, ends array<int>", make)


def decode_ids(tokens: DataFrame, ids: str, keep: list[str], description: str) -> DataFrame:
    """``keep`` with ``text``: the texts of lists of token ids.

    NULL and empty lists give empty texts; bytes that are no whole character, as at a
    cut inside one, give U+FFFD.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(description)
    source = tokens.select(*[column(k) for k in keep], column(ids).cast("array<int>").alias("__ids"))
    schema = StructType([tokens.schema[k] for k in keep]).add("text", "string")

    def run(batches):
        coder = codec(shared.value)
        for batch in batches:
            lists = batch.column(len(keep)).fill_null([])
            firsts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            data, bounds = coder.decode(lists.flatten().to_numpy(zero_copy_only=False), firsts)
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(texts, pa.string())], names=[*keep, "text"])

    return source.mapInArrow(run, schema)


def round_trip(docs: DataFrame, text: str, keep: list[str], description: str) -> DataFrame:
    """``keep`` with the number of tokens of each text and SHA-256 digests of its ids and of the decoded bytes.

    The digest of the ids is over little-endian unsigned 32-bit integers.  Ids and texts
    stay in the task, which passes on only the digests.
    """
    shared = docs.sparkSession.sparkContext.broadcast(description)

    def make():
        coder = codec(shared.value)

        def digests(values, firsts):
            raw = memoryview(np.ascontiguousarray(values)).cast("B")
            size = values.itemsize
            return [hashlib.sha256(raw[a * size : b * size]).hexdigest() for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]

        def run(data, bounds):
            ids, firsts = coder.encode(data, bounds)
            back, ends = coder.decode(ids, firsts)
            return [np.diff(firsts), digests(ids.astype("<u4"), firsts), digests(back, ends)]

        return run

    return map_texts(docs, text, keep, "n_tokens long, ids_sha256 string, decoded_sha256 string", make)


def document_tokens(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests that show both.

    ``ranks``: a rank file, by default the 50k one in the folder that TOKENIZER_DIR names.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return round_trip(read_table(spark, tables_dir, "documents"), "text", ["doc_id"], tokenizer_of(read_ranks(path)))
