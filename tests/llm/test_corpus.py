"""Operators on training data against brute force, on small rows made up here.

The insults, the web page and the disguised words are invented for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sensorflow.llm import bpe, language, near_texts, near_vectors, packing, passages, quality, samples, sketches, text, top_vectors, toxicity, warc
from sensorflow.llm.components import components
from sensorflow.llm.vectors import usable_vectors

DOCS = "doc_id long, text string, score string"  # the last clashes with what operators add
ODD = [None, "", " \n\t", "a", "Ünï ☃ çödé  x  y\r\n\r\n", "don't 12345 !!?", "　 wide", "x" * 50_000, "<|endoftext|> end"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_texts(seed, count):
    """Random texts with exact copies, near copies and shared passages."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 4)))
    shared = [word() for _ in range(20)]
    texts = []
    for _ in range(count):
        own = [word() for _ in range(pick.randint(5, 60))]
        kind = pick.random()
        if texts and kind < 0.2:
            own = words_of(pick.choice(texts))
        elif texts and kind < 0.5:
            own = words_of(pick.choice(texts))
            own[pick.randrange(len(own))] = word()
        elif kind < 0.7:
            own[3:3] = shared
        texts.append(" ".join(own))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + make_texts(1, 150)
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS).repartition(3)


def test_byte_codec_equals_tiktoken_and_comes_back(spark, docs):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS))
    truth = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    description = bpe.tokenizer_of(ranks)
    coded = bpe.encode_texts(docs, "text", ["doc_id", "text"], description)
    rows = coded.collect()
    for r in rows:
        text = r["text"] or ""
        assert r["ids"] == truth.encode_ordinary(text)
        assert all(truth.decode_single_token_bytes(i).decode("utf-8", "ignore") in text[a:b] for i, a, b in zip(r["ids"], r["starts"], r["ends"]))
    back = bpe.decode_ids(coded.drop("text"), "ids", ["doc_id"], description).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {r["doc_id"]: r["text"] or "" for r in rows}


def test_packing_places_every_piece_once(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    truth, capacity = Tokenizer.from_file(path), 64
    truth.encode_special_tokens = True  # such strings are ordinary text
    pieces = packing.pack_texts(docs, path, capacity).collect()
    ids = {r["doc_id"]: [*truth.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    assert sum(r["length"] for r in pieces) == sum(map(len, ids.values()))
    places = {}
    for r in pieces:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == r["piece"] * capacity and r["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
    for taken in places.values():
        taken.sort()
        assert [o for o, _ in taken] == [sum(n for _, n in taken[:i]) for i in range(len(taken))]
        assert sum(n for _, n in taken) <= capacity
    assert len(places) <= 1.02 * sum(r["length"] for r in pieces) / capacity + 1  # no packing can use fewer than the total over the capacity


@pytest.fixture(params=["broadcast", "shuffled"])
def joins(request, spark, monkeypatch):
    """Runs a test with its bounded tables broadcast, and again as if they were too large for that."""
    if request.param == "shuffled":
        monkeypatch.setattr(near_texts, "BROADCAST_IDS", 0)
        monkeypatch.setattr(passages, "BROADCAST_ANCHORS", 0)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_near_texts_equal_brute_force(spark, docs, joins):
    sets = {}
    for r in docs.collect():
        words = words_of(re.sub("[A-Z]+", lambda m: m[0].lower(), r["text"] or ""))
        sets[r["doc_id"]] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] < group[b]:
                    group[b], changed = group[a], True
    rows, groups = near_texts.near_texts(docs)
    got = near_texts.with_groups(rows, groups).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_bands_of_several_blocks_equal_brute_force(spark):
    """Without the first rounds, all links come from members of a band that meet in blocks."""
    pick = random.Random(7)
    base = [f"w{pick.randrange(10**6)}" for _ in range(60)]
    texts = [" ".join(w if pick.random() > 0.02 else f"x{pick.randrange(10**6)}" for w in base) for _ in range(90)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    truth = {r["node"]: r["component"] for r in near_texts.near_texts(table)[1].collect()}
    for block in (7, 1024):
        assert {r["node"]: r["component"] for r in near_texts.near_texts(table, rounds=0, block=block)[1].collect()} == truth
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    linked = {i for i, a in enumerate(sets) for b in sets if a is not b and 100 * len(a & b) >= 80 * len(a | b)}
    assert linked == set(truth) | set(truth.values()) and len(linked) > 20


def test_unrelated_sets_share_no_band():
    draw = np.random.default_rng(8)
    hashes = draw.integers(0, 2**64, 20_000 * 100, dtype=np.uint64)
    keys = sketches.band_keys(sketches.registers(hashes, np.arange(20_001) * 100))
    assert len(np.unique(keys)) == keys.size


def test_crafted_long_words_have_hashes_of_their_own():
    """Of these two words of a and b, one is the other with both letters swapped; plain polynomial sums agree on them."""
    one = np.array([bin(i).count("1") % 2 for i in range(4096)], np.uint8) + 97
    data = np.concatenate([one, 195 - one])
    starts = np.array([0, len(one)])
    assert len(set(text.range_hashes(text.byte_sums(data), starts, starts + len(one)).tolist())) == 1
    assert len(set(text.span_hashes(data, starts, starts + len(one)).tolist())) == 2


def test_sample_is_the_same_as_ranking_all(spark):
    labels = spark.range(40_000).selectExpr("id as doc_id", "id % 50 = 0 as label")
    got = samples.sample_by_class(labels, "doc_id", "label", 30).collect()
    ranked = labels.selectExpr("label", "doc_id", "xxhash64(doc_id) as h").collect()
    for label, size in ((True, 800), (False, 39_200)):
        least = sorted((r["h"], r["doc_id"]) for r in ranked if r["label"] == label)[:30]
        assert {(r["doc_id"], r["weight"]) for r in got if r["label"] == label} == {(i, size / 30) for _, i in least}


def test_many_languages_fit_in_bounded_memory():
    """200 made-up languages, each with letters of its own."""
    pick = random.Random(9)
    names, packed = [], []
    for i in range(200):
        letters = "".join(chr(0x4E00 + 40 * i + j) for j in range(12))
        for _ in range(60):
            raw = np.frombuffer(" ".join("".join(pick.choices(letters, k=4)) for _ in range(12)).encode(), np.uint8)
            names.append(f"l{i}")
            packed += [row.tobytes() for _, held in language.presence(raw, np.array([0, len(raw)])) for row in np.packbits(held, axis=1)]
    tracemalloc.start()
    model = language.fit_languages(names, packed)
    assert tracemalloc.get_traced_memory()[1] < 10**9
    tracemalloc.stop()
    assert len(model.languages) == 200


def test_passages_equal_brute_force(spark, docs, joins):
    seen, expected = {}, {}
    texts = {r["doc_id"]: words_of(r["text"]) for r in docs.collect()}
    for i, words in sorted(texts.items()):
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                gone[k : k + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    got = {r["doc_id"]: tuple(r)[1:] for r in passages.passage_digests(docs).collect()}
    assert got == {i: e[:3] for i, e in expected.items()} and sum(e[1] for e in expected.values())
    cut = passages.without_passages(docs)
    assert cut.columns == docs.columns
    assert {r["doc_id"]: words_of(r["text"]) for r in cut.collect()} == {i: words_of(e[3]) for i, e in expected.items()}


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(300, 16))
    rows[100:160] = rows[7] + draw.normal(size=(60, 16)) * 0.1
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (7, rows[7].tolist())]
    return rows, spark.createDataFrame(table, "vec_id long, embedding array<double>")


def test_top_vectors_are_exact(spark, vectors):
    rows = np.floor(256 * vectors[0]).astype(int)
    steps = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, vector array<long>")
    got = top_vectors.top_vectors(steps.where("vec_id % 50 = 0"), steps, 5, block=64).collect()
    for q in range(0, 300, 50):
        scores = rows @ rows[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == [(i, scores[i]) for i in best]


def test_near_vectors_find_nine_tenths_and_nothing_else(spark, vectors):
    unit = vectors[0] / np.linalg.norm(vectors[0], axis=1, keepdims=True)
    true = ((unit @ unit.T) >= 0.95).sum(1) - 1
    links, _ = near_vectors.near_vectors(usable_vectors(vectors[1]))
    found = {r["vec_id"]: r["n_links"] for r in links.collect()}
    assert all(n <= true[i] for i, n in found.items()) and sum(found.values()) >= 0.9 * true.sum() > 0


def test_components_follow_long_paths(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_classifiers_on_held_out_texts(spark):
    pick = random.Random(3)
    rows = []
    for i in range(400):
        lang = "ab"[i % 2]
        words = ["".join(pick.choice({"a": "lomena", "b": "krtzuy"}[lang]) for _ in range(5)) for _ in range(30)]
        toxic = i % 5 == 0
        if toxic:
            words[4:4] = pick.choice([["blockhead"], ["bl0ckh3ad"], ["b l o c k h e a d"]]) + ["blockhead"]
        rows.append((i, " ".join(words) if i % 3 else " ".join(words).upper() + "!!!", lang, int(toxic), int(i % 3 != 0)))
    table = spark.createDataFrame(rows + [(900, None, None, None, None), (901, "", "a", 0, 1), (902, "12 34", "b", 0, 0)], "doc_id long, text string, lang string, toxic int, quality int")
    train, test = table.where("doc_id < 300"), table.where("doc_id >= 300")
    told = language.identify_languages(test, "text", ["doc_id", "lang"], language.train_languages(train)).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 900 else "und") and 0 <= r["score"] <= 1 for r in told) and len(told) == 103
    model = toxicity.train_toxicity(table.select("doc_id", "text"), train)
    scored = toxicity.score_toxicity(test, "text", ["doc_id", "toxic"], model).collect()
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored)
    trees = quality.train_quality(table.select("doc_id", "text"), train)
    good = quality.score_quality(test.where("doc_id < 900"), "text", ["doc_id", "quality"], trees).collect()
    assert all((r["score"] >= 0.5) == (r["quality"] == 1) for r in good)


def test_disguised_words_are_restored(spark):
    plain = spark.createDataFrame([(i, "the blockhead saw a blockhead and the block") for i in range(50)], "doc_id long, text string")
    cost = toxicity.character_model(plain).tolist()
    assert [toxicity.restore(t, cost) for t in ("bl0ckh3ad", "b l o c k h e a d", "b.l.o.c.k", "blooock")] == ["blockhead", "blockhead", "block", "block"]


def test_every_kind_of_disguise_reaches_the_decoder(spark):
    words = {"idiot": ["1 d 1 0 t", "you i d 1 o t.", "a 1 d 1 0 t", "id107", "1d10t!", "idiiot", "idi11ot", "id-iot"], "ass": ["a$$"], "loser": ["l0$3r"]}
    plain = spark.createDataFrame([(i, "you are a loser, an ass and the idiot as I said") for i in range(50)], "doc_id long, text string")
    restorer = toxicity.Restorer(toxicity.character_model(plain))
    marks = lambda text: set(restorer.marks(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))[1].tolist())
    missed = [(word, text) for word, texts in words.items() for text in texts if not marks(word) <= marks(text)]
    assert missed == []


@pytest.mark.parametrize("labels", [[], [(i, None) for i in range(20)], [(i, 1) for i in range(20)], [(0, 0), (1, 1)]])
def test_pipeline_keeps_documents_if_nothing_can_be_learned(spark, tmp_path, labels):
    texts = [" ".join(random.Random(i).choices("lorem ipsum dolor sit amet tempor magna aliqua erat".split(), k=40)) for i in range(20)]
    rows = [(i, t, None, "s", len(t or "")) for i, t in enumerate([*texts, "12 34", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(20))


def test_archive_records_refer_to_their_response(spark):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T &amp; t</title><script>var x='</p>'</script><p>One <b>two</b><br>three"
    source = spark.createDataFrame(
        [({"WARC-Type": "response", "WARC-Record-ID": "<urn:1>", "WARC-Target-URI": "http://a"}, page), ({"WARC-Type": "response"}, None), ({"WARC-Type": "request"}, b"")],
        "headers map<string,string>, block binary",
    )
    rows = warc.derive_records(source).collect()
    assert len(rows) == 4
    text = next(r for r in rows if r["warc_type"] == "conversion" and r["headers"]["WARC-Refers-To"] == "<urn:1>")
    assert text["content"] == "T & t\nOne two\nthree" and text["headers"]["WARC-Target-URI"] == "http://a"
    assert text["headers"]["WARC-Block-Digest"] == warc.digest(text["content"].encode())


@pytest.mark.parametrize("part", ["<!--", "<a ", "<script>", "<title", "<a href='", "<p =", "< ", "<title>", "&#", "</script", "<!"])
def test_page_text_takes_linear_time(part):
    page = "<p>hi</p>" + part * (1_000_000 // len(part))
    start = time.perf_counter()
    assert warc.plain_text(page).startswith("hi") and warc.title_of(page) == ""
    assert time.perf_counter() - start < 3


def test_what_is_cut_off_stays_hidden():
    pages = {
        "<p>hi</p><script>var secret=1;": "hi", "<p>hi</p><style>p {": "hi", "hi<!-- a <b>": "hi", "hi <a href='x": "hi", "hi<a title=\"a > b\">there</a>": "hithere",
        "<script>a</SCRIPT >b<noscript>c</noscript>d": "b d", "1 < 2 <3": "1 < 2 <3", "<P CLASS=x>a<BR/>b<td>c": "a\nb\nc", "<p don't>a</p>b's": "a\nb's", "<?xml x?><!doctype html>a": "a",
    }
    assert {p: warc.plain_text(p) for p in pages} == pages


def test_unpacking_is_bounded():
    body = gzip.compress(b"word " * 10**6)
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\nContent-Encoding: gzip\r\n\r\n"
    for largest, size, mark in ((1000, 1000, "length"), (10**7, 5 * 10**6, None)):
        for _, headers, content in warc.derive({"WARC-Type": "response"}, head + body, largest):
            assert headers.get("WARC-Truncated") == mark
        assert len(content) == size


def test_archive_records_keep_source_headers_and_read_coded_bodies():
    page = "<p>Grüße</p>".encode() * 900
    chunks = lambda b: b"".join(b"%x\r\n%s\r\n" % (len(b[i : i + 700]), b[i : i + 700]) for i in range(0, len(b), 700)) + b"0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)
    bodies = [("gzip", "", gzip.compress(page)), ("gzip", "chunked", chunks(gzip.compress(page))), ("", "gzip, chunked", chunks(gzip.compress(page)))]
    bodies += [("deflate", "", zlib.compress(page)), ("deflate", "", raw.compress(page) + raw.flush()), ("", "chunked", chunks(page)), ("gzip", "chunked", page)]
    bodies += [(name, "", pa.compress(page, codec, asbytes=True)) for name, codec in (("br", "brotli"), ("zstd", "zstd"))]
    source = {"WARC-Type": "response", "WARC-Block-Digest": "sha1:B", "WARC-Payload-Digest": "sha1:P", "WARC-IP-Address": "192.0.2.1"}
    for content, transfer, body in bodies:
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: {content}\r\nTransfer-Encoding: {transfer}\r\n\r\n"
        metadata, text = (r[2] for r in warc.derive(source, head.encode() + body))
        assert text == "\n".join(["Grüße"] * 900), (content, transfer)
        assert all(f"warc-header-{n.lower()}: {v}\r\n" in metadata for n, v in source.items())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int, quality int")
    rows, groups = near_texts.near_texts(none)
    assert near_texts.with_groups(rows, groups).count() == 0
    assert passages.passage_digests(none).count() == 0 == packing.pack_texts(none).count()
    assert language.identify_languages(none, "text", ["doc_id"], language.train_languages(none)).count() == 0
    assert toxicity.score_toxicity(none, "text", ["doc_id"], toxicity.train_toxicity(none, none)).count() == 0
    assert quality.score_quality(none, "text", ["doc_id"], quality.train_quality(none, none)).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert near_vectors.near_vectors(usable_vectors(empty))[0].count() == 0
    assert top_vectors.top_vectors(usable_vectors(empty), usable_vectors(empty), 5).count() == 0
