"""Language identification by string kernels.

Two texts are as alike as the share of byte n-grams of one to three bytes that both hold
(the blended-spectrum presence kernel).  Kernel ridge regression, one language against
the rest, is fitted on a few landmark texts by the Nyström method.  As the kernel is an
inner product, the fitted model folds into one weight for each n-gram and language, and
texts are scored by products of their presence matrix with these weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.apply import map_texts
from sensorflow.llm.samples import held_out, sample_by_class, with_text
from sensorflow.llm.text import LOWER
from sensorflow.sources.tables import read_table

#: N-grams share this many places by their hash.
PLACES = 1 << 15
#: Texts of each language that the regression is fitted on, and how many of them are landmarks.
EXAMPLES, LANDMARKS = 600, 60
#: The same for all languages together: with many, each has fewer, so that fitting needs under 1 GB.
ALL_EXAMPLES, ALL_LANDMARKS = 12_000, 1_200
RIDGE = 1e-3
UNKNOWN = "und"
_TOGETHER = 64

# Letters and bytes of longer characters stay, all else is a space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[65:91] = LOWER[65:91]
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def presence(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``(first text, matrix)``: which n-grams some texts hold, a row for each text."""
    if len(data) == 0:
        data, bounds = np.full(1, 32, np.uint8), np.minimum(bounds, 0)
    codes = _LETTERS[data].astype(np.uint32)
    for first in range(0, len(bounds) - 1, _TOGETHER):
        edges = bounds[first : first + _TOGETHER + 1]
        part = codes[edges[0] : edges[-1]]
        row = np.repeat(np.arange(len(edges) - 1, dtype=np.int64) * PLACES, np.diff(edges))
        held = np.zeros((len(edges) - 1, PLACES), bool)
        flat, value = held.reshape(-1), np.zeros(len(part), np.uint32)
        for n in range(3):
            if len(part) <= n:
                break
            value = part if n == 0 else (value[:-1] << np.uint32(8)) | part[n:]
            same = row[: len(row) - n] == row[n:] if n else slice(None)
            place = ((value + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(17)
            flat[(row[: len(row) - n] + place)[same]] = True
        yield first, held


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram places x languages

    def score(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the likeliest language of each text, and how clear it is, from 0 to 1."""
        best, sure = np.zeros(len(bounds) - 1, np.int64), np.zeros(len(bounds) - 1)
        for first, held in presence(data, bounds):
            values = held.astype(np.float32) @ self.weights / np.sqrt(np.maximum(1, held.sum(1)))[:, None]
            best[first : first + len(held)] = values.argmax(1)
            sure[first : first + len(held)] = np.clip((1 + values.max(1)) / 2, 0, 1)
        return best, sure


def fit_languages(names: list[str], packed: list[bytes], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel | None:
    """A model from the packed presence rows of texts in known languages."""
    languages = sorted(set(names))
    if not languages:
        return None
    landmarks = min(landmarks, max(1, ALL_LANDMARKS // len(languages)))
    bits = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
    seen = dict.fromkeys(languages, 0)
    chosen = []
    for i, name in enumerate(names):
        if seen[name] < landmarks:
            seen[name] += 1
            chosen.append(i)
    rows = lambda which: np.unpackbits(bits[which], axis=1).astype(np.float32)
    scale = lambda x: x / np.sqrt(np.maximum(1, x.sum(1)))[:, None]
    marks = scale(rows(chosen))
    kernel = np.concatenate([scale(rows(slice(i, i + _TOGETHER))) @ marks.T for i in range(0, len(bits), _TOGETHER)]).astype(np.float64)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel @ root
    each = np.array([languages.index(n) for n in names])
    target = np.where(each[:, None] == np.arange(len(languages)), 1.0, -1.0)
    balance = (1 / np.bincount(each))[each][:, None]
    gram = features.T @ (balance * features) + ridge * np.eye(features.shape[1])
    dual = np.linalg.solve(gram, features.T @ (balance * target))
    return LanguageModel(languages, (marks.T @ (root @ dual)).astype(np.float32))


def train_languages(docs: DataFrame, examples: int = EXAMPLES) -> LanguageModel | None:
    """Fit on ``doc_id, text, lang``: up to ``examples`` texts of each language; None if there are none.

    With more than 20 languages these share ``ALL_EXAMPLES`` texts.
    """
    languages = docs.agg(F.count_distinct("lang")).first()[0]
    sample = sample_by_class(docs, "doc_id", "lang", min(examples, max(1, ALL_EXAMPLES // max(1, languages))))

    def make():
        return lambda data, bounds: [pa.array([r.tobytes() for _, held in presence(data, bounds) for r in np.packbits(held, axis=1)], pa.binary())]

    rows = map_texts(with_text(docs, sample), "text", ["doc_id", "label"], "held binary", make).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["held"])))
    return fit_languages([r["label"] for r in rows], [bytes(r["held"]) for r in rows])


def _has_letter(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    kinds = _LETTERS[data]
    count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])
    found = count((kinds != 32) & (data < 128)) > 0
    for i in np.flatnonzero(~found & (count(data >= 128) > 0)):
        found[i] = any(map(str.isalpha, data[bounds[i] : bounds[i + 1]].tobytes().decode("utf-8")))
    return found


def identify_languages(docs: DataFrame, text: str, keep: list[str], model: LanguageModel | None, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``keep`` with the likeliest language of each text and a score from 0 to 1.

    A text that is NULL or has no letter is ``und`` with score 0, as is any text if
    nothing could be learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as PLACES x languages

    def make():
        languages = np.array([*(shared.value.languages if shared.value else []), UNKNOWN], object)

        def run(data, bounds):
            known = _has_letter(data, bounds) if shared.value else np.zeros(len(bounds) - 1, bool)
            best, sure = shared.value.score(data, bounds) if known.any() else (np.zeros(len(known), np.int64), np.zeros(len(known)))
            return [pa.array(languages[np.where(known, best, -1)], pa.string()), np.where(known, sure, 0.0)]

        return run

    return map_texts(docs, text, keep, f"{names[0]} string, {names[1]} double", make)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that state theirs."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out("doc_id", 3, 1))
    model = train_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, "text", ["doc_id", "held_out"], model)
