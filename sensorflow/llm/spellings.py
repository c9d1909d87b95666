"""Grouping of spelling variants: words that differ by one inserted, deleted or replaced letter.

Two words are one edit apart if their common prefix and common suffix together are at
least as long as the longer word less one.  So one of the two holds at least half of the
shorter word, and only words with an equal half need to be compared.  Words with one half
in common are laid out as dense matrices of code points, cut into tiles of bounded size,
and each pair of tiles is compared in a few numpy passes.  Pairs stay inside the task: a
word leaves it with the number of its near words and the most frequent of them.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.apply import column
from sensorflow.session import written

#: A run of letters: A to Z and the Latin-1 letters behind U+00C0.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
#: Code points and occurrences that a word needs to take part.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word is a variant of a near one that occurs this many times as often.
RATIO = 5
#: Words of a tile.
TILE = 512


def word_counts(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: runs of letters in whole texts, A-Z in lower case, and how often they occur.

    NULL texts have none.  Counting starts before the shuffle, however frequent a word is.
    """
    runs = F.regexp_extract_all(column(text).cast("string"), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).where(F.char_length("run") >= least_length)
    written_so = words.groupBy("run").agg(F.count(F.lit(1)).alias("n"))  # few, so that few need a change of case
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return written_so.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _halves(words: DataFrame) -> DataFrame:
    """``word, n, side, size, half``: each word's first and last letters, as many as half of ``size``.

    ``size`` is the length of the shorter word of a pair: a word's own, and one less for
    pairs in which it is the longer one.
    """
    sizes = F.array(F.char_length("word"), F.char_length("word") - 1)
    each = words.select("word", "n", F.explode(sizes).alias("size")).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    length = F.floor(F.col("size") / 2).cast("int")
    half = F.when(F.col("side") == 0, F.left("word", length)).otherwise(F.right("word", length))
    return each.select("word", "n", "side", "size", half.alias("half"))


def code_points(words: list[str], width: int, last: bool) -> np.ndarray:
    """Words as rows of code points, padded with zeros at the end, or with ``last`` at the start."""
    padded = [w.rjust(width, "\0") if last else w.ljust(width, "\0") for w in words]
    return np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).reshape(len(words), width)


def near_in_tiles(a: list[str], b: list[str], size: int, side: int) -> np.ndarray:
    """``[i, j]``: whether word i of ``a`` and word j of ``b`` are one edit apart and belong here.

    The shorter word of a pair has ``size`` letters.  Pairs with equal first halves belong
    to side 0 and all others to side 1, so that no pair counts twice.
    """
    if not a or not b:
        return np.zeros((len(a), len(b)), bool)
    width = size + 1
    lengths = [np.array([len(w) for w in words]) for words in (a, b)]
    prefix, suffix = (np.zeros((len(a), len(b)), np.int32) for _ in range(2))
    for last, common in ((False, prefix), (True, suffix)):
        x, y = code_points(a, width, last), code_points(b, width, last)
        same = np.ones((len(a), len(b)), bool)
        for place in reversed(range(width)) if last else range(width):
            same &= (x[:, place, None] == y[:, place]) & (x[:, place, None] > 0)
            if not same.any():
                break
            common += same
    longer, shorter = np.maximum.outer(*lengths), np.minimum.outer(*lengths)
    near = (prefix + suffix >= longer - 1) & (shorter == size) & (prefix < longer)
    return near & ((prefix >= size // 2) == (side == 0))


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """``word, n_near, form, form_n`` of words with near ones; the last two are the most frequent of these.

    ``words`` is ``word, n`` with every word once.  Of equally frequent ones the first in
    the order of code points counts.
    """
    halves = written(_halves(words), "halves")
    keys = ["side", "size", "half"]
    groups = halves.groupBy(*keys).agg(F.count(F.lit(1)).alias("members"), F.max(F.char_length("word")).alias("longest"), F.min(F.char_length("word")).alias("shortest"))
    # Words that are all longer than the size are no pairs of it, nor is a word alone.
    groups = groups.where((F.col("members") > 1) & (F.col("shortest") == F.col("size"))).select(*keys, F.ceil(F.col("members") / tile).alias("tiles"))
    rows = halves.join(groups, keys).withColumn("own", F.pmod(F.xxhash64("word"), F.col("tiles")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    rows = rows.select("word", "n", *keys, "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(part: pa.Table) -> pa.Table:
        words, counts, own = part["word"].to_pylist(), part["n"].to_numpy(), part["own"].to_numpy()
        first, last = part["i"][0].as_py(), part["j"][0].as_py()
        a, b = np.flatnonzero(own == first), np.flatnonzero(own == last)
        pick = lambda which: [words[i] for i in which.tolist()]
        near = near_in_tiles(pick(a), pick(b), part["size"][0].as_py(), part["side"][0].as_py())
        x, y = np.nonzero(near)
        x, y = a[x], b[y]
        if first != last:
            x, y = np.concatenate([x, y]), np.concatenate([y, x])
        order = np.argsort(np.array(words, dtype=object), kind="stable")
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        ranked = np.lexsort((place[y], -counts[y], x))
        x, y = x[ranked], y[ranked]
        found, at, times = np.unique(x, return_index=True, return_counts=True)
        return pa.table({"word": part["word"].take(pa.array(found)), "k": times, "form_n": counts[y[at]], "form": part["word"].take(pa.array(y[at]))})

    met = rows.groupBy(*keys, "i", "j").applyInArrow(compare, "word string, k long, form_n long, form string")
    best = F.min_by(F.struct("form", "form_n"), F.struct((-F.col("form_n")).alias("o"), "form"))
    return met.groupBy("word").agg(F.sum("k").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", "best.form_n")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that is reached from each by following ``word, form``.

    Each round doubles the steps that are taken, so a few rounds follow any chain.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(reached.join(further, "root", "left"), "roots")
        if joined.where("next is not null").isEmpty():
            return reached
        reached = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_groups(words: DataFrame, ratio: int = RATIO, tile: int = TILE) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every row of ``word, n``.

    ``form`` is the most frequent word one edit away, if it occurs ``ratio`` times as often,
    and ``root`` the end of the chain of forms: the word itself if it has none.  ``n_near``
    counts all words one edit away.
    """
    words = written(words, "words")
    near = words.join(near_words(words, tile), "word", "left")
    enough = F.col("form_n") >= ratio * F.col("n")
    near = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *[F.when(enough, F.col(c)).alias(c) for c in ("form", "form_n")]), "near-words")
    ends = roots(near.where("form is not null"))
    return near.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
