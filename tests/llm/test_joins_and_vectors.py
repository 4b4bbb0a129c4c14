"""The n-gram join, hard negatives and whitening against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfwise.llm import hard_negatives, ngram_join, whitening


def sets_of_runs(texts, words):
    runs = {}
    for i, text in texts.items():
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        runs[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    return runs


def linked(sets, percent):
    of = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((of[a], of[b]))
                of = {i: low if c == high else c for i, c in of.items()}
    return of


@pytest.mark.parametrize("percent", [85, 60])
def test_similar_texts(spark, percent):
    """Made-up texts: several drifting chains of near copies, copies, shared passages, short, empty, null and very long ones."""
    draw = random.Random(8)
    words = lambda n: [draw.choice("red Blé sky оак sun tin fog ash".split()) + str(draw.randrange(40)) for _ in range(n)]
    texts, passage = [None, "", "\t ", "one", "ONE", "one Two", "É a b", "é a b", " ".join(words(20_000)), "x" * 9000], words(25)
    for _ in range(6):
        base = words(draw.choice([30, 80]))
        for _ in range(12):
            base[draw.randrange(len(base))] = words(1)[0]
            texts.append(" ".join(base))
    texts += [" ".join(passage + words(draw.randrange(6))) for _ in range(30)]
    texts += texts[-20:] + [texts[8] + " end"]
    draw.shuffle(texts)
    rows = [(7 * i, t, "made up", i, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1], (None, "one", "", 0, 0)], "doc_id bigint, text string, gram string, size int, component_id int")
    sets = sets_of_runs({r[0]: r[1] for r in rows}, 4)
    of = linked(sets, percent)
    assert len(set(of.values())) < len(of) - 20
    found = ngram_join.link_similar_texts(docs, percent=percent).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), of[i]) for i in of}


def test_columns_with_many_groups_in_blocks(spark, monkeypatch):
    """Made-up texts that share their rarest runs in columns longer than a block."""
    monkeypatch.setattr(ngram_join, "BLOCK", 5)
    draw = random.Random(9)
    common = [f"w{i}" for i in range(40)]
    texts = {i: " ".join([*common[: 30 + i % 9], *(f"e{draw.randrange(3)}" for _ in range(i % 5))]) for i in range(120)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.link_similar_texts(docs, percent=95).collect()}
    assert found == linked(sets_of_runs(texts, 4), 95)


def plain_negatives(rows, anchors):
    """One anchor after the other, straight from the definition."""
    found = set()
    for a, va, la in anchors:
        scored = sorted((-sum(x * y for x, y in zip(va, v, strict=True)), i, label) for i, v, label in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == la][:5]:
            window = [r for r in scored if r[2] != la and 30 * -s <= 100 * -r[0] <= 90 * -s]
            found |= {(a, p, n + 1, r[1], -s, -r[0]) for n, r in enumerate(window[:10])}
    return found


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    draw = random.Random(1)
    rows = [(i, [draw.randrange(-3, 4) / 2 for _ in range(4)], draw.randrange(3)) for i in range(400)]
    # Many equal vectors, zero ones, whose scores all tie, and labels of their own.
    rows += [(i, [1.0, 0.5, 0.0, -1.0], i % 3) for i in range(400, 500)] + [(i, [0.0] * 4, i % 2) for i in range(500, 540)] + [(540, [1.0] * 4, 77)]
    odd = [(600, None, 1), (601, [1.0, None, 0.0, 0.0], 1), (602, [float("nan")] * 4, 1), (603, [float("inf")] * 4, 1), (604, [9.0] * 4, None), (None, [9.0] * 4, 1)]
    schema = "vec_id bigint, embedding array<double>, label int, score string"
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *odd, rows[20]]], schema)
    whole = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in rows]
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, table.where("vec_id % 20 = 0")).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(whole, [r for r in whole if r[0] % 20 == 0])
    assert any(r[4] == 0 for r in found)
    none = table.limit(0)
    assert hard_negatives.mine_hard_negatives(none, none).count() == hard_negatives.mine_hard_negatives(table, none).count() == 0


def test_scores_beyond_doubles_are_exact(spark):
    big = 2.0**29
    table = spark.createDataFrame([(0, [big, 1.0], 1), (1, [big, 2.0], 1), (2, [big / 2, 3.0], 0)], "vec_id int, embedding array<double>, label int")
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id = 0"), steps=1).first()
    assert (found.positive_score, found.negative_score) == (2**58 + 2, 2**57 + 3)


def test_whitening(spark):
    draw = np.random.default_rng(3)
    x = np.floor(draw.normal(size=(700, 9)) @ np.diag([90, 70, 50, 40, 30, 20, 10, 5, 0.1]) @ draw.normal(size=(9, 9))).astype(np.int64) + 1_000_000
    x[:, 4] = x[:, 2]  # a direction without variance
    x[600:] = x[600]
    rows = [(i, v.tolist(), "made up") for i, v in enumerate(x)]
    table = spark.createDataFrame([*rows, (900, None, ""), (901, [1, None] + [0] * 7, "")], "vec_id int, embedding array<bigint>, component string")
    fit = whitening.fit_whitening(table)
    centred = x - x.mean(axis=0)
    value, vector = np.linalg.eigh(centred.T @ centred / len(x))
    value, vector = value[::-1][:8], vector[:, ::-1][:, :8]
    assert fit.n == 700 and np.allclose(fit.variances, value, rtol=1e-9) and np.isclose(fit.trace, value.sum())
    found = whitening.whiten(table, fit).toPandas()
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = centred @ vector / np.sqrt(value)
    assert white.shape == want.shape and np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-6)
    exact = [sum((700 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0), strict=True)) for v in x]
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == exact
    assert whitening.identity_error(table, fit) < 1e-8


def test_whitening_of_next_to_nothing(spark):
    table = spark.createDataFrame([(1, [5, 7]), (2, [5, 7])], "vec_id int, embedding array<bigint>")
    fit = whitening.fit_whitening(table)
    assert len(fit.variances) == 0 and whitening.whiten(table, fit).count() == 0 and whitening.identity_error(table, fit) == 0
    assert whitening.fit_whitening(table.limit(0)) is None


def test_whitening_ends_early(spark):
    """Few wanted components of many dimensions need few steps."""
    draw = np.random.default_rng(4)
    x = np.floor(draw.normal(size=(300, 60)) * 1e6 * 0.3 ** np.arange(60)).astype(np.int64)
    fit = whitening.fit_whitening(spark.createDataFrame([(v.tolist(),) for v in x], "embedding array<bigint>"), components=2)
    value = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(fit.variances, value[:2], rtol=1e-12)
