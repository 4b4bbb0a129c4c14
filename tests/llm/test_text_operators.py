"""Each operator against a plain-Python version, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import bpe, chat, exact_dedup, mixing, near_dedup, neighbours, quality, queries, repeated_spans, token_files, url_filter
from shelfwise.llm.graph import connected_components

DOCS = "doc_id bigint, text string, source string, rank string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, a shared passage, empty, null and very long ones."""
    draw = random.Random(3)
    words = lambda n: [draw.choice(["red", "blé", "sky", "оак", "sun", "tin", "fog", "ash"]) + str(draw.randrange(60)) for _ in range(n)]
    base, passage = words(120), " ".join(words(40))
    texts = [None, "", " ", "one two", "one\ttwo", "one two", " ".join(base), " ".join(base), passage, "x" * 5000, " ".join(words(9000))]
    for _ in range(12):
        near = base[:]
        near[draw.randrange(120)] = "changed"
        texts.append(" ".join(near))
    texts += [f"{' '.join(words(30))} {passage} {' '.join(words(30))}" for _ in range(5)]
    draw.shuffle(texts)
    return spark.createDataFrame([(i * 3, t, draw.choice(["a", "b", None]), "other") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_equal_texts(docs, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    found = exact_dedup.group_equal_texts(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        group = [i for i in plain if plain[i] == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()


def test_near_duplicates(docs, texts):
    bags = {}
    for i, t in texts.items():
        w = t.split()
        bags[i] = Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter()
    of = {i: i for i in bags}
    for a in sorted(bags):
        for b in sorted(bags):
            if a < b and (both := (bags[a] & bags[b]).total()) and both >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((of[a], of[b]))
                of = {i: low if c == high else c for i, c in of.items()}
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()} == of


@pytest.mark.parametrize(("rows", "size"), [(3, 4 << 20), (1_024, 2_000)])
def test_crowded_buckets_in_blocks(spark, monkeypatch, rows, size):
    """Made-up texts in a ring: each is near the next two only, so one comparison for all in a bucket isn't enough."""
    monkeypatch.setattr(near_dedup, "BLOCK", rows)
    monkeypatch.setattr(near_dedup, "BYTES", size)
    words = [f"w{i}" for i in range(400)]
    ring = [(i, " ".join((words * 2)[9 * i : 9 * i + 200])) for i in range(40)]
    apart = [(100 + i, " ".join(f"{i}v{k}" for k in range(50))) for i in range(5)]
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(ring + apart, "doc_id int, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: 0 for i, _ in ring} | {i: i for i, _ in apart}


def test_pairs_meet_although_bytes_of_another_band_agree():
    """Made-up rows of one bucket, that of the second band; the first band's bytes agree in two rows, its keys don't."""
    def row(i, text, first_bytes):
        sketch = bytes([first_bytes] * near_dedup.ROWS + [0] * (near_dedup.SIZE - near_dedup.ROWS))
        return {"doc_id": i, "of": i, "sketch": sketch, "bands": [i, 99, *range(100 * i, 100 * i + near_dedup.BANDS - 2)], "text": text}

    rows = [row(1, "a b c d e f", 0), row(2, "a b c d e f", 0), row(3, "u v w x y z", 7)]
    batch = pa.RecordBatch.from_pylist([{"strays": rows[:1], "others": rows}])
    assert [r for found in near_dedup.join_strays(iter([batch])) for r in found.to_pylist()] == [{"a": 1, "b": 2}]


def test_signatures_estimate_weighted_overlap():
    found, count = np.arange(1, 41, dtype=np.uint64), np.r_[np.full(20, 7), np.full(20, 1)]
    agree = []
    for salt in range(40):
        keys = np.tile(found + np.uint64(1000 * salt), 2)
        s = near_dedup.signatures(near_dedup.mix(keys), np.repeat([0, 1], 40), np.r_[count, np.full(40, 3)], 2)
        agree.append((s[0] == s[1]).mean())
    expected = np.minimum(count, 3).sum() / np.maximum(count, 3).sum()
    assert abs(np.mean(agree) - expected) < 0.02


def test_repeated_spans(docs, texts):
    seen = set()
    found = {r.doc_id: r for r in repeated_spans.cut_repeated_spans(docs).collect()}
    assert found.keys() == texts.keys()
    for i in sorted(texts):
        data = texts[i].encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        assert bytes(found[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (found[i].n_removed, found[i].n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))


def test_mix_meets_targets(docs, texts):
    mix = mixing.taken_words(mixing.mix_sources(docs, block_words=4)).collect()
    assert {r.doc_id for r in mix} == texts.keys()
    assert all(r.taken <= 2 * r.size for r in mix)
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40


def test_tokens_match_the_library_and_survive_files(spark, docs, texts):
    file = queries.word_bpe()
    library = Tokenizer.from_str(file)
    odd = ["İΣ <|endoftext|>x", "it's 12³", "a" * 4000, "the" * 700, "x\x1cy", "日本語" * 30]
    more = spark.createDataFrame([(-i - 1, t, None, None) for i, t in enumerate(odd)], DOCS)
    every = docs.unionByName(more).select("doc_id", "text")
    ids = bpe.encode_text(every, file)
    want = {i: library.encode(t, add_special_tokens=False).ids for i, t in [*texts.items(), *((-i - 1, t) for i, t in enumerate(odd))]}
    assert {r.doc_id: r.ids for r in ids.collect()} == want
    assert {r.doc_id: r.ids for r in bpe.encode_text(every, file, library=True).collect()} == want
    for r in bpe.decode_ids(ids, file).collect():
        assert r.decoded == library.decode(want[r.doc_id], skip_special_tokens=False)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(ids, path)
    start = 0
    for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        assert (r.start, r.ids) == (start, want[r.doc_id])
        start += len(r.ids)


def test_new_words_are_merged_in_one_call():
    file, draw = queries.word_bpe(), random.Random(7)
    library, encode, calls = Tokenizer.from_str(file), bpe.LibraryEncoder(file), []
    merger = encode.merger
    encode.merger = SimpleNamespace(encode_batch_fast=lambda words: calls.append(words) or merger.encode_batch_fast(words))
    # Corrupted text, made up for the test: marks, apostrophes, digits, rare spaces and characters in any order.
    signs = [*"aaeirsstlmvd'\"'\"'..,!<| \t\n\x1c\x85\xa0\u2003\u3000\u0301é日Σİ½²12AZ😀\x00", "'s", "'re", "'ll"]
    odd = ["", "  ", "'", *("".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(3000)), ""]
    (ids, counts), = encode.encode_all(odd, np.int32(1).tobytes())
    ends = np.cumsum(counts)
    assert [ids[e - n : e].tolist() for e, n in zip(ends, counts)] == [[*library.encode(t, add_special_tokens=False).ids, 1] for t in odd]
    assert len(calls) == 1
    assert [len(x) for x in next(encode.encode_all(["", " "]))] == [0, 2]


def test_token_file_checksums(spark, docs, texts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.write.parquet(f"{folder}/documents.parquet")
    library, start = Tokenizer.from_str(queries.word_bpe()), 0
    found = queries.token_file_checksums(spark, folder).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == sorted(texts)
    for r in found:
        ids = np.array([*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_lookahead_suffices():
    draw = random.Random(5)
    encode = bpe.encoder(queries.word_bpe())
    for _ in range(20):
        symbols = [encode.inner[ord(draw.choice("theanrios"))] for _ in range(3000)]
        assert list(encode.stream(symbols)) == encode.merge(symbols)


def test_best_branch_becomes_a_conversation(spark):
    tricky = "<|end|> <\\|user|> |> </s>"
    rows = [(1, 1, None, 0.0, "user", "hi"), (1, 2, 1, 5.0, "assistant", tricky), (1, 3, 1, 1.0, "assistant", "no"), (1, 4, 2, 0.0, None, None)]
    messages = spark.createDataFrame([*rows, rows[0]], "tree int, id int, parent int, score double, role string, text string")
    best = chat.format_conversations(messages, branches=1)
    r = best.first()
    assert best.count() == 1 and [chat.unescape(r.formatted[a:b]) for a, b in r.loss] == [tricky]
    assert chat.read_back(best).first().n_turns == 3
    assert chat.format_conversations(messages).count() == 2
    with pytest.raises(ValueError, match="circle"):
        chat.format_conversations(spark.createDataFrame([(1, 1, 2, 0.0, "", ""), (1, 2, 1, 0.0, "", "")], messages.schema))


def test_blocks_spread_to_aliases(spark):
    urls = ["http://a.bad.com/x", "http://mirror.org/x", "http://good.bad.com/ok/1", "HTTP://Else.org", None, "no address", "http://far.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = spark.createDataFrame([("bad.com", "/", "block"), ("good.bad.com", "/ok/", "allow")], "host string, path string, action string")
    links = spark.createDataFrame([(urls[0], urls[1]), (urls[2], "http://via/"), ("http://via/", urls[6]), (urls[0], None)], "src string, dst string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, links).collect()}
    assert found == {
        0: ("a.bad.com", "bad.com/", "block"), 1: ("mirror.org", None, "block"), 2: ("good.bad.com", "good.bad.com/ok/", "allow"),
        3: ("else.org", None, "allow"), 4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("far.org", None, "allow"),
    }


def test_links_in_any_spelling(spark):
    html = [
        '<link rel="canonical" href="http://a/">', "<link href='http://a/' rel='canonical'>", '<LINK HREF="http://a/" REL="CANONICAL"/>', "<link rel=canonical href=http://a/>",
        '<meta http-equiv="refresh" content="0; url=http://a/">', "<META content='0;URL=http://a/' HTTP-EQUIV='Refresh'>", """<meta content="0; url='http://a/'" http-equiv=refresh>""",
        f"<link {'x ' * 50_000}rel=canonical href=http://a/>",
        '<link rel="icon" title="a > b rel=canonical" href="http://b/">', '<meta name="refresh" content="url=http://b/">', "canonical", None,
    ]
    pages = spark.createDataFrame([(str(i), h and f"<p>x</p>{h}<a href='http://c/'>") for i, h in enumerate(html)], "url string, html string")
    assert sorted((int(r.src), r.dst) for r in url_filter.canonical_links(pages).collect()) == [(i, "http://a/") for i in range(8)]


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 101)], "a bigint, b bigint"))
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(400, 16))
    x[5] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0 or vec_id = 5")).collect()
    hits = 0
    for q in {r.query_id for r in found}:
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert len(own) == 10 and all(abs(far[v] - s) < 1e-12 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(np.argsort(far)[:10]))
    assert hits >= 0.9 * len(found)
    few = table.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few).count() == 6


def test_queries_far_from_all_vectors(spark, monkeypatch):
    """Queries whose buckets are empty meet all vectors, whatever the number of blocks."""
    monkeypatch.setattr(neighbours, "BLOCK", 16)
    x = np.random.default_rng(3).normal(size=(90, 8))
    away = np.full((20, 8), 1e3) * np.arange(1, 21)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    queries = spark.createDataFrame([(100 + i, v.tolist()) for i, v in enumerate(away)], table.schema)
    found = neighbours.nearest_neighbours(table, queries, k=4).collect()
    expected = {(100 + i, rank, v) for i, q in enumerate(away) for rank, v in enumerate(np.argsort(((x - q) ** 2).sum(axis=1))[:4].tolist(), 1)}
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == expected


def test_odd_input_tables(spark):
    """Empty tables, and columns that operators use for themselves."""
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>, score int")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
    messages = spark.createDataFrame([], "tree int, id int, parent int, score double, role string, text string")
    assert chat.format_conversations(messages).count() == 0
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id int, url string").selectExpr("*", "1 as host", "2 as verdict")
    rules = spark.createDataFrame([], "host string, path string, action string")
    links = spark.createDataFrame([], "src string, dst string")
    assert [r.verdict for r in url_filter.judge_urls(pages, rules, links).collect()] == ["allow"]
    assert url_filter.judge_urls(pages.limit(0), rules, links).count() == 0


def test_quality_on_held_out_texts(spark):
    draw = random.Random(4)
    text = lambda g: " ".join(draw.choice(["calm", "clear", "prose"] if draw.random() < g / 2 else ["spam!!", "BUY", "$$$"]) for _ in range(60))
    rows = [(i, text(i % 3)) for i in range(600)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    ratings = docs.where("doc_id < 300").selectExpr("doc_id", "doc_id % 3 as grade")
    found = quality.score_documents(docs, quality.fit_ratings(docs, ratings, grades=3)).collect()
    assert len(found) == 602
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in found if 300 <= r.doc_id < 600]) > 0.9


def test_toxic_words_in_good_prose(spark):
    """Made-up prose of random words, junk, and prose with one made-up insult in one of its inflections."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("aeinorst") for _ in range(draw.randrange(2, 7)))
    rows = []
    for i in range(1200):
        kind, words = ("toxic", "junk", *["clean"] * 6)[i % 8], [word() for _ in range(300)]
        if kind == "toxic":
            words[draw.randrange(300)] = draw.choice(["Zubbot", "quorfle"]) + word()
        rows.append((i, "$$$ BUY!! " * 90 if kind == "junk" else " ".join(words), kind))
    docs = spark.createDataFrame(rows, "doc_id int, text string, kind string")
    labels = docs.where("doc_id < 800").selectExpr("doc_id", "int(kind <> 'junk') as quality", "int(kind = 'toxic') as toxic")
    kept = Counter((r.kind, r.kept) for r in queries.quality_grades(docs, labels).where("doc_id >= 800").collect())
    assert kept == {("clean", True): 300, ("toxic", False): 50, ("junk", False): 50}
    assert queries.quality_grades(docs, labels.limit(0)).where("kept").count() == 1200


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.group_equal_texts(none).count() == 0
    assert near_dedup.near_duplicate_classes(none).count() == 0
    assert repeated_spans.cut_repeated_spans(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(bpe.encode_text(none, queries.word_bpe()), path)
    assert token_files.read_token_files(spark, path).count() == 0
    assert os.path.isdir(path)
