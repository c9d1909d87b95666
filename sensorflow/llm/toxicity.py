"""Toxicity of texts whose insults may be disguised.

Writers hide words by look-alike signs (``1d10t``), by spacing (``i d i o t``) and by
repetition (``idiiiot``).  Such words are taken for words sent through a noisy channel:
a lattice holds what each sign may have been, and the Viterbi path under a character
model of the corpus restores the word.  Texts are then scored by the words and word
beginnings that labelled toxic texts have and others lack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.apply import map_texts
from sensorflow.llm.samples import held_out, sample_by_class, with_text
from sensorflow.llm.text import LOWER, byte_sums, find_words, mix, range_hashes
from sensorflow.sources.tables import read_table

#: Labelled documents of each class that the model is fitted on, and the marks it keeps.
EXAMPLES, MARKS = 3_000, 1_024
#: Lengths in bytes of the word beginnings that may be marks.
BEGINNINGS = range(3, 9)

#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = ".-_*"
#: Costs of the channel: a look-alike, a repeated letter or separator left out, a sign that ends a word.
LOOKALIKE, LEFT_OUT, WORD_END = 0.5, 0.2, 6.0

# Symbols of the character model: 0 no letter, 1 to 26 the letters a to z, 27 any other character.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27
_SYMBOLS = 28

_LETTER = (_SYMBOL > 0) & (np.arange(256) < 128)
_flags = lambda text: np.isin(np.arange(256), list(text.encode()))
_SIGN, _SEPARATOR = _flags("".join(LOOKALIKES)), _flags(SEPARATORS)
# Letters, digits and bytes of longer characters: all but punctuation.
_SOLID = _LETTER | _flags("0123456789") | (np.arange(256) > 127)


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The cost of each symbol after two others, counted over all texts: 28 x 28 x 28."""

    def make():
        def run(data, bounds):
            symbols = _SYMBOL[np.insert(data, bounds[1:-1], 10)]
            symbols = symbols[np.insert((data & 0xC0) != 0x80, bounds[1:-1], True)]
            codes = (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]
            counts = np.bincount(codes, minlength=1)
            found = np.flatnonzero(counts)
            return np.zeros(len(found), np.int64), [found, counts[found]]

        return run

    sums = map_texts(docs, text, [], "code long, n long", make).groupBy("code").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(_SYMBOLS**3)
    counts[[r["code"] for r in sums]] = [r["n"] for r in sums]
    three = counts.reshape((_SYMBOLS,) * 3)
    share = lambda x: x / np.maximum(1, x.sum(-1, keepdims=True))
    return -np.log(0.7 * share(three) + 0.2 * share(three.sum(0)) + 0.09 * share(three.sum((0, 1))) + 0.01 / _SYMBOLS)


@cache
def _options(char: str) -> tuple[str, list[tuple[float, str, int]]]:
    """The letters that a sign may be, and ``(cost, output, symbol)`` of all that it may stand for."""
    if char.isalpha():
        return char, [(0.0, char, ord(char) - 96 if "a" <= char <= "z" else 27)]
    alike = LOOKALIKES.get(char, "")
    return alike, [(WORD_END if alike or char in SEPARATORS else 0.0, " ", 0), *((LOOKALIKE, c, ord(c) - 96) for c in alike)]


def restore(token: str, cost: list, squeeze: bool = True) -> str:
    """The likeliest words behind a disguised token, by the Viterbi path of its lattice.

    With ``squeeze``, signs that repeat the letter before them may be left out.
    """
    paths = {(0, 0): (0.0, None)}
    before = ""
    for char in token.lower() + "\n":
        meant, options = _options(char)
        between = char in SEPARATORS or char == " "
        may_go = between or squeeze and before and not set(meant).isdisjoint(before)
        found = {state: (total + LEFT_OUT, path) for state, (total, path) in paths.items()} if may_go else {}
        for (a, b), (total, path) in paths.items():
            row = cost[a][b]
            for price, out, symbol in options:
                state, value = (b, symbol), total + price + row[symbol]
                if state not in found or value < found[state][0]:
                    found[state] = (value, (path, out))
        paths, before = found, before if between else meant
    path, letters = min(paths.values(), key=lambda p: p[0])[1], []
    while path:
        path, out = path
        letters.append(out)
    return "".join(reversed(letters)).strip()


def readings(token: str, cost: list) -> str:
    """The words that a token may stand for, one after another.

    Repeated signs may be meant (``a$$``) or not (``idi11ot``), and an exclamation mark at
    the end may be a letter or none.
    """
    signs = any(c in LOOKALIKES for c in token)
    forms = dict.fromkeys([token, token.rstrip("!")])
    return " ".join(dict.fromkeys(restore(t, cost, squeeze) for t in forms for squeeze in ([True, False] if signs else [True])))


def disguised(data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, bytes]]:
    """``(text number, token)`` of words with look-alikes, separators or repetition, and of spaced-out words."""
    starts, ends, firsts = find_words(data, bounds)
    if not len(starts):
        return []
    low = LOWER[data]
    letter, sign, between = _LETTER[low], _SIGN[low], _SEPARATOR[low]
    held = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[np.stack([starts, ends], 1)], axis=1)[:, 0]
    letters = held(letter)
    legible = letter | sign
    twice, parting = np.zeros(len(low), bool), np.zeros(len(low), bool)
    twice[1:] = letter[1:] & (low[1:] == low[:-1])
    parting[1:-1] = between[1:-1] & legible[:-2] & legible[2:]
    twice[starts] = parting[starts] = parting[ends - 1] = False
    words = np.flatnonzero((held(sign | twice | parting) > 0) & (letters > 0))
    owner = np.searchsorted(firsts, words, side="right") - 1
    raw = data.tobytes()
    found = [(o, raw[a:b]) for o, a, b in zip(owner.tolist(), starts[words].tolist(), ends[words].tolist())]
    # Three or more words of one letter or look-alike in a row, punctuation aside.
    solid = held(_SOLID[low])
    single = (ends - starts <= 3) & ((solid == 1) & (held(legible & _SOLID[low]) == 1) | (solid == 0) & (ends - starts == 1) & sign[starts])
    single = np.concatenate([[False], single, [False]])
    opens = single[1:] & ~single[:-1]
    cut = firsts[firsts < len(starts)]
    opens[cut] |= single[1:][cut]
    begin = np.flatnonzero(opens)
    stop = np.flatnonzero(single[1:-1] & (~single[2:] | opens[1:])) + 1
    for a, b in zip(begin.tolist(), stop.tolist()):
        owner = int(np.searchsorted(firsts, a, side="right")) - 1
        for first in (a, a + 1):  # the first may be a word of its own, as in "a 1 d 1 0 t"
            if b - first >= 3 and letters[first:b].any():
                found.append((owner, b" ".join(raw[starts[i] : ends[i]] for i in range(first, b))))
    return found


def word_marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text numbers, hashes)`` of the words and word beginnings of texts."""
    low = LOWER[data]
    inside = np.concatenate([[False], _SYMBOL[low] > 0, [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    sums, owner = byte_sums(low), np.searchsorted(bounds, starts, side="right") - 1
    owners, hashes = [owner], [range_hashes(sums, starts, ends)]
    for n in BEGINNINGS:
        longer = ends - starts > n
        owners.append(owner[longer])
        hashes.append(~range_hashes(sums, starts[longer], starts[longer] + n))
    return np.concatenate(owners), np.concatenate(hashes)


@dataclass
class Restorer:
    """Marks of texts with their disguised words restored; remembers restored words."""

    cost: np.ndarray
    known: dict[bytes, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.table = self.cost.tolist()

    def marks(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > 200_000:
            self.known.clear()
        owners, words = [], []
        for owner, token in disguised(data, bounds):
            if token not in self.known:
                self.known[token] = readings(token.decode("utf-8"), self.table).encode()
            owners.append(owner)
            words.append(self.known[token])
        owner, hashes = word_marks(data, bounds)
        if words:
            edges = np.concatenate([[0], np.cumsum([len(w) for w in words])])
            which, more = word_marks(np.frombuffer(b"".join(words), np.uint8), edges)
            owner, hashes = np.concatenate([owner, np.asarray(owners)[which]]), np.concatenate([hashes, more])
        return owner, hashes


@dataclass
class ToxicityModel:
    cost: np.ndarray
    marks: np.ndarray  # hashes in order
    weights: np.ndarray
    base: float

    def scorer(self) -> Callable:
        find, weights = finder(self.cost, self.marks), self.weights

        def run(data, bounds):
            owner, mark = find(data, bounds)
            return 1 / (1 + np.exp(-(self.base + np.bincount(owner, weights[mark], len(bounds) - 1))))

        return run


def finder(cost: np.ndarray, marks: np.ndarray) -> Callable:
    """``function(data, bounds)``: the texts and numbers of the marks that they hold, each once."""
    restorer, likely = Restorer(cost), np.zeros(1 << 20, bool)
    likely[marks >> np.uint64(44)] = True

    def run(data, bounds):
        owner, hashes = restorer.marks(data, bounds)
        near = np.flatnonzero(likely[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(marks, hashes[near]), len(marks) - 1) if len(marks) else near[:0]
        hit = marks[at] == hashes[near] if len(marks) else np.zeros(0, bool)
        both = np.unique(owner[near[hit]] * (len(marks) + 1) + at[hit]) if len(marks) else np.zeros(0, np.int64)
        return both // (len(marks) + 1), both % (len(marks) + 1)

    return run


def _choose_marks(sample: DataFrame, cost: np.ndarray, most: int) -> np.ndarray:
    """Hashes of the marks that best tell toxic texts from others, each in three toxic texts at least."""

    def make():
        restorer = Restorer(cost)

        def run(data, bounds):
            owner, hashes = restorer.marks(data, bounds)
            once = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True)[1]
            return owner[once], [hashes[once].view(np.int64)]

        return run

    counts = map_texts(sample, "text", ["label"], "mark long", make).groupBy("mark").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")
    )
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    odds = F.log((F.col("toxic") + 0.5) / (F.col("other") + 0.5)) + float(np.log((sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1)))
    best = counts.where("toxic >= 3").withColumn("worth", odds * F.sqrt("toxic")).where(odds > 1)
    rows = best.orderBy(F.desc("worth"), "mark").limit(most).collect()
    return np.sort(np.array([r["mark"] for r in rows], np.int64).view(np.uint64))


def fit_weights(held: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on which marks (columns) each text (row) holds."""
    x = np.column_stack([held, np.ones(len(held), np.float32)]).astype(np.float32)
    share = (weights / max(weights.sum(), 1e-9)).astype(np.float32)
    value = np.zeros(x.shape[1], np.float32)
    value[-1] = np.log((weights[labels == 1].sum() + 0.5) / (weights[labels == 0].sum() + 0.5))
    ridge = np.full(len(value), 1e-4, np.float32)
    ridge[-1] = 0
    ahead, pace = value.copy(), 4 / max(1.0, float(share @ (x**2).sum(1)))
    for step in range(steps):
        slope = x.T @ (share * (1 / (1 + np.exp(-(x @ ahead))) - labels)) + ridge * ahead
        new = ahead - pace * slope
        ahead, value = new + step / (step + 3) * (new - value), new
    return value[:-1].astype(np.float64), float(value[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", examples: int = EXAMPLES, most: int = MARKS) -> ToxicityModel:
    """The character model of all ``docs``, and marks and weights from the labelled ones.

    ``examples`` documents of each class take part at most; labels other than 0 and 1 are
    left out.
    """
    cost = character_model(docs)
    sample = with_text(docs, sample_by_class(labels.where(F.col(label).isin(0, 1)), "doc_id", label, examples))
    marks = _choose_marks(sample, cost, most)

    def make():
        find = finder(cost, marks)

        def run(data, bounds):
            owner, mark = find(data, bounds)
            edges = np.searchsorted(owner, np.arange(len(bounds)))
            return [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(mark, pa.int32()))]

        return run

    rows = map_texts(sample, "text", ["doc_id", "label", "weight"], "marks array<int>", make).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["marks"]))
    held = np.zeros((len(rows), len(marks)), bool)
    for i, r in enumerate(rows):
        held[i, r["marks"]] = True
    weights, base = fit_weights(held, np.array([r["label"] for r in rows], np.float32), np.array([r["weight"] for r in rows]))
    return ToxicityModel(cost, marks, weights, base)


def score_toxicity(docs: DataFrame, text: str, keep: list[str], model: ToxicityModel, name: str = "score") -> DataFrame:
    """``keep`` with the chance that each text is toxic; empty and NULL texts have the base chance."""

    def make():
        score = model.scorer()
        return lambda data, bounds: [score(data, bounds)]

    return map_texts(docs, text, keep, f"{name} double", make)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = train_toxicity(docs, labels.where(~held_out("doc_id", 5, 0)))
    scored = score_toxicity(docs.withColumn("held_out", held_out("doc_id", 5, 0)), "text", ["doc_id", "held_out"], model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
