"""The pipeline's steps on made-up documents with odd rows and with columns named like the steps' own."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pytest
from tokenizers import Tokenizer

from shelfwise.llm import mixing, queries, stages
from shelfwise.llm.staging import stage, staged_for_now

COLUMNS = ["doc_id", "text", "source", "kept", "times", "expected_grade", "ids", "slot", "odd.name", "odd name"]


@pytest.fixture(scope="module")
def folder(spark):
    """Labels for a third of the documents, half of them made-up junk."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    labels = [(i, int(i % 2), 0) for i in range(0, 300, 3)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(12)
    text = lambda i: " ".join(draw.choice(["calm", "clear", "prose", "river"] if i % 2 else ["$$$", "BUY!!", "w1n"]) + str(draw.randrange(30)) for _ in range(50))
    texts = [text(i) for i in range(300)]
    texts[11], texts[13] = texts[9], texts[9].rsplit(" ", 1)[0]
    rows = [(i, t) for i, t in enumerate(texts)] + [(300, None), (301, ""), (302, None)]
    return spark.createDataFrame([(*r, "ab"[r[0] % 2], "mine", r[0], "x", "y", None, "z", "") for r in rows], ", ".join(f"`{c}` {k}" for c, k in zip(COLUMNS, ["bigint", "string", "string", "string", "int", "string", "string", "string", "string", "string"], strict=True)))


def test_steps_keep_whole_rows(spark, docs, folder):
    whole = {r.doc_id: tuple(r) for r in docs.collect()}
    good = stages.keep_good(spark, docs, folder)
    ids = [r.doc_id for r in good.collect()]
    assert all(tuple(r) == whole[r.doc_id] for r in good.collect()) and good.columns == COLUMNS
    assert sum(i % 2 for i in ids) >= 145 and sum(i % 2 == 0 for i in ids if i < 300) <= 5 and len({300, 301, 302} & set(ids)) in (0, 3)
    once = stages.keep_one_of_equals(spark, docs, folder)
    assert {r.doc_id for r in once.collect()} == whole.keys() - {11, 301, 302} and once.columns == COLUMNS
    near = stages.keep_one_of_similar(spark, docs, folder)
    assert {r.doc_id for r in near.where("doc_id < 300").collect()} == {*range(300)} - {11, 13} and near.columns == COLUMNS


def test_mix_repeats_whole_rows(spark, docs, folder):
    mixed = stages.mix(spark, docs, folder)
    begun = mixing.mix_sources(docs).where("slot is not null and first_word = 0").groupBy("doc_id").count()
    assert Counter(r.doc_id for r in mixed.collect()) == {r["doc_id"]: r["count"] for r in begun.collect()}
    assert mixed.columns == COLUMNS and max(Counter(r.doc_id for r in mixed.collect()).values()) == 2


def test_tokens_replace_texts(spark, docs, folder):
    library = Tokenizer.from_str(queries.word_bpe())
    found = {r.doc_id: r.ids for r in stages.tokens(spark, docs, folder).collect()}
    assert found == {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


@pytest.mark.parametrize("step", [stages.keep_good, stages.keep_one_of_equals, stages.keep_one_of_similar, stages.mix, stages.tokens])
def test_no_documents(spark, docs, folder, step):
    assert step(spark, docs.limit(0), folder).count() == 0


def test_staged_tables_go_once_written(spark):
    kept = stage(spark.range(3), "test")
    with staged_for_now(spark):
        gone = stage(spark.range(3), "test")
        paths = [f.split(":", 1)[1] for f in gone.inputFiles()]
        assert all(map(os.path.exists, paths))
    assert not any(map(os.path.exists, paths)) and kept.count() == 3


def targets(sizes: dict, weights=(3, 1, 2)) -> dict:
    """What each source gets of 1.5 times all words: by weight, never over twice its size, the excess reshared."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    left, given = 1.5 * sum(sizes.values()), {}
    while open_sources := [s for s in sizes if s not in given]:
        level = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * level > 2 * sizes[s]]
        for s in full or open_sources:
            given[s] = 2 * sizes[s] if full else weight[s] * level
        left -= sum(given[s] for s in full)
        if not full:
            break
    return given


def test_targets_of_sources(spark):
    """Made-up sources: one with most words, small ones that fill up, one without words, and a null one."""
    sizes = {"a": 40, "b": 6000, "c": 90, "d": 700, "e": 0, None: 300}
    rows = [(i, " ".join(["w"] * (n // 10)), s) for i, (s, n) in enumerate((s, n) for s, n in sizes.items() for _ in range(10))]
    mix = mixing.taken_words(mixing.mix_sources(spark.createDataFrame(rows, "doc_id int, text string, source string"), block_words=4)).collect()
    want = targets(sizes)
    for source in sizes:
        own = [r for r in mix if r.source == source]
        assert own[0].target == pytest.approx(want[source]) and abs(sum(r.taken for r in own) - want[source]) <= 40
