"""Repeated lines, spelling variants and hard negatives against brute force, on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from sensorflow.llm import lines, negatives, spellings

BLANK = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def made_pages() -> list:
    pick = random.Random(4)
    menu = ["Home | About us", "  HOME | about US\t", "short", "ÄÖÜ äöü ÄÖÜ", "ÄÖÜ ÄÖÜ ÄÖÜ", "Copyright 2025 nobody", "x" * 3000]
    texts = [None, "", "\n", "\n\n\n", "Home | About us", "one\r\ntwo lines here\r\n", "no newline at all ☃ here"]
    for _ in range(120):
        own = ["".join(pick.choice("abc dé") for _ in range(pick.randint(0, 14))) for _ in range(pick.randint(0, 8))]
        own += pick.choices(menu, k=pick.randint(0, 4))
        pick.shuffle(own)
        texts.append("\n".join(own))
    return texts


def brute_lines(rows: list, documents: int) -> dict:
    keys = lambda text: [lower(line.strip(BLANK)) for line in (text or "").split("\n")]
    holders = {}
    for i, text, *_ in rows:
        for key in keys(text) if i is not None else []:
            if len(key) >= 10:
                holders.setdefault(key, set()).add(i)
    out = []
    for i, text, *_ in rows:
        gone = [i is not None and len(holders.get(k, ())) >= documents and i > min(holders[k]) for k in keys(text)]
        kept = "\n".join(line for line, g in zip((text or "").split("\n"), gone) if not g)
        out.append((i, None if text is None else kept, len(gone), sum(gone)))
    return Counter(out)


@pytest.mark.parametrize("documents, frequent", [(2, 10_000), (2, 1), (5, 20)])
def test_repeated_lines_equal_brute_force(spark, documents, frequent):
    rows = [(i, t, "old", "old") for i, t in enumerate(made_pages())]
    rows += [rows[20], (21, "Home | About us\nmore of one id", "old", "old"), (None, "Home | About us", "old", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string, `a.b` string").repartition(3)
    cut = lines.without_repeated_lines(docs, documents=documents, frequent=frequent)
    assert cut.columns == ["doc_id", "text", "a.b", "n_lines", "n_dropped"]
    assert Counter((r[0], r[1], r[3], r[4]) for r in cut.collect()) == brute_lines(rows, documents)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("tile", [512, 3])
def test_spelling_groups_equal_brute_force(spark, tile):
    pick = random.Random(8)
    words = {"".join(pick.choice("abé") for _ in range(pick.randint(6, 8))): pick.choice([5, 6, 30, 31, 200, 1000]) for _ in range(160)}
    words |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "zzzzzzzz": 9}
    near = {a: sorted((-words[b], b) for b in words if b != a and abs(len(a) - len(b)) < 2 and edits(a, b) == 1) for a in words}
    form = {a: near[a][0][1] if near[a] and -near[a][0][0] >= 5 * words[a] else None for a in words}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spellings.spelling_groups(table, tile=tile).collect()}
    assert got == {a: (form[a], root(a), n, len(near[a]), words.get(form[a])) for a, n in words.items()}
    assert any(form.values()) and any(form[f] for f in form.values() if f)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straßen straßen, STRASSEN? ÀÉÎÕÜ× àéîõü÷"] * 3 + ["a1straßen-Straßen ŁStraßen", None, "", "x" * 100_000]
    docs = spark.createDataFrame([(t,) for t in texts], "`my text` string")
    expected = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    assert {r["word"]: r["n"] for r in spellings.word_counts(docs, "my text", least_count=1).collect()} == expected


def brute_negatives(ids, labels, rows) -> set:
    found, scores = set(), rows @ rows.T
    for a in np.flatnonzero(ids % 100 == 0):
        best = [i for i in np.lexsort((ids, -scores[a])) if i != a]
        for p in [i for i in best if labels[i] == labels[a]][:5]:
            s = scores[a, p]
            fit = [i for i in best if labels[i] != labels[a] and 30 * s <= 100 * scores[a, i] <= 90 * s][:10]
            found |= {(ids[a], ids[p], r, ids[i], s, scores[a, i]) for r, i in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("leaf, block", [(1024, 16_384), (20, 7)])
def test_hard_negatives_equal_brute_force(spark, leaf, block):
    draw = np.random.default_rng(2)
    middles = draw.normal(size=(6, 8)) * 2
    rows = np.round((middles[draw.integers(0, 6, 900)] + draw.normal(size=(900, 8)) * 0.4) * 2) / 2  # coarse steps make ties
    labels = draw.integers(0, 4, 900)
    labels[:5] = 9  # an anchor with four positives only
    labels[100] = 17  # and one with none
    table = [(i, r.tolist(), int(n)) for i, (r, n) in enumerate(zip(rows, labels))]
    odd = [(1000, None, 1), (1100, [float("nan")] * 8, 1), (1200, rows[0].tolist(), None), (None, rows[0].tolist(), 1), (1300, [None] * 8, 1), table[200], (5000, [1.0, 2.0], 1)]
    source = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int")
    got = negatives.hard_negatives(negatives.labelled_vectors(source), leaf=leaf, block=block).collect()
    expected = brute_negatives(np.arange(900), labels, np.floor(rows * 256).astype(np.int64))
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_tree_leaves_out_what_windows_cannot_reach():
    """On clustered vectors most leaves are out of reach, and none that holds a row in the window."""
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(40, 16)) * 10
    rows = middles[draw.integers(0, 40, 4000)] + draw.normal(size=(4000, 16)) * 0.1
    length = float(np.sqrt((rows * rows).sum(1).max()))
    nodes, leaves = negatives.fit_tree(negatives.lifted(rows[:1000], length), 2)
    leaf, seen = negatives.descend(nodes, negatives.lifted(rows, length))
    for number, ranges in seen.items():
        nodes[number].ranges = ranges
    queries = np.column_stack([rows[:50], np.zeros(50)])
    scores = rows[:50] @ rows.T
    low, high = scores.max(1, keepdims=True) * 0.6, scores.max(1, keepdims=True) * 0.9
    radius = lambda s: np.sqrt((rows[:50] ** 2).sum(1)[:, None] + length**2 - 2 * s)
    held = negatives.reachable(nodes, leaves, queries, radius(high), radius(low))
    q, r = np.nonzero((scores >= low) & (scores <= high))
    assert held[q, leaf[r]].all() and held.mean() < 0.5


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, vec_id long, embedding array<double>, label int")
    assert lines.without_repeated_lines(none).count() == 0
    assert spellings.spelling_groups(spellings.word_counts(none)).count() == 0
    assert negatives.hard_negatives(negatives.labelled_vectors(none)).count() == 0
