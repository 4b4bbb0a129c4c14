"""Quality scores from graded ratings: one weight per hashed token, and ordered thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.hashing import SPACES, Texts, mix, stretches

#: Hashed features: 2 to this power.
BITS = 18
#: Rated documents that the weights are fitted on, at most; the sample is by hash of their ids.
RATED = 8_000
PASSES, RATE, SHRINKAGE = 150, 0.5, 1e-4
#: A token counts by whether it occurs, and by its share of all tokens.
PRESENCE, PORTION = 0.1, 3.0
LETTERS = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
#: Marks for a word in capitals, and for a token that repeats the one before.
CAPITALS, AGAIN = np.uint64(0x5EED << 46), np.uint64(0xFACE << 46)
#: Bytes of a word's beginning, which its inflections share.
STEM = 4
#: Least G-test statistic of a term that marks the lowest grade; chance gives it once in 20 million terms.
TELLING = 30


class Features(NamedTuple):
    """Sparse rows: feature ``at``, of document ``doc``, with ``value``; ``docs`` in all."""

    at: np.ndarray
    doc: np.ndarray
    value: np.ndarray
    docs: int


class Model(NamedTuple):
    """``terms`` are the sorted hashes that the first weights belong to; without them, weights are of hashed tokens."""

    weights: np.ndarray
    thresholds: np.ndarray
    terms: np.ndarray | None = None


def tokens_of(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters and digits, lower-cased in A-Z, or of other signs: the new texts, which bytes
    were capitals, and starts, ends and text of each run."""
    upper = (texts.data >= 65) & (texts.data <= 90)
    texts = Texts(np.where(upper, texts.data | 32, texts.data).astype(np.uint8), texts.offsets)
    kind = np.where(SPACES[texts.data], 0, np.where(LETTERS[texts.data], 1, 2))
    edge = np.ones(len(kind) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[texts.offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    starts, ends = starts[kind[starts] > 0], ends[kind[starts] > 0]
    return texts, upper, starts, ends, np.searchsorted(texts.offsets, starts, "right") - 1


def features(texts: Texts) -> Features:
    """Each token's presence and share, with marks for capitals and repeats."""
    texts, upper, starts, ends, doc = tokens_of(texts)
    total = np.bincount(doc, minlength=len(texts.offsets) - 1)
    tokens = texts.hashes(starts, ends)
    capitals = upper[starts] & upper[ends - 1] & (ends - starts > 1)
    again = np.zeros(len(tokens), bool)
    again[1:] = (tokens[1:] == tokens[:-1]) & (doc[1:] == doc[:-1])
    tokens = np.concatenate([tokens, np.full(capitals.sum(), CAPITALS), np.full(again.sum(), AGAIN)])
    doc = np.concatenate([doc, doc[capitals], doc[again]])
    key, count = np.unique(doc << BITS | (tokens >> np.uint64(64 - BITS)).astype(np.int64), return_counts=True)
    doc, at = key >> BITS, key & ((1 << BITS) - 1)
    value = np.concatenate([np.full(len(at), PRESENCE), PORTION * count / total[doc]])
    return Features(np.concatenate([at, at ^ 1]), np.concatenate([doc, doc]), value, len(total))


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and beginnings of words in each text: hash and text."""
    texts, _, starts, ends, doc = tokens_of(texts)
    word = LETTERS[texts.data[starts]]
    starts, ends, doc = starts[word], ends[word], doc[word]
    long = ends - starts >= STEM
    stems = mix(texts.hashes(starts[long], starts[long] + STEM) + np.uint64(STEM))
    found, doc = np.concatenate([texts.hashes(starts, ends), stems]), np.concatenate([doc, doc[long]])
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], doc[new]


def telling_terms(found: np.ndarray, doc: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Terms that texts of the lowest grade, ``low``, have more often than chance allows; the clearest ones, if over two to the ``BITS``."""
    terms, at = np.unique(found, return_inverse=True)
    n, k = np.bincount(at, minlength=len(terms)), np.bincount(at, weights=low[doc], minlength=len(terms))
    docs, lows = len(low), low.sum()
    statistic = np.zeros(len(terms))
    for seen, having, graded in ((k, n, lows), (n - k, n, docs - lows), (lows - k, docs - n, lows), (docs - lows - n + k, docs - n, docs - lows)):
        statistic += 2 * seen * np.log(np.maximum(seen, 1) * docs / np.maximum(having * graded, 1))
    telling = np.flatnonzero((statistic > TELLING) & (k * docs > n * lows))
    return terms[np.sort(telling[np.argsort(-statistic[telling], kind="stable")[: 1 << BITS]])]


def term_features(terms: np.ndarray, found: np.ndarray, doc: np.ndarray, docs: int) -> Features:
    """Presence of ``terms`` only."""
    at = np.searchsorted(terms, found)
    hit = np.append(terms, np.uint64(0))[at] == found
    hit &= at < len(terms)
    return Features(at[hit], doc[hit], np.ones(hit.sum()), docs)


def scores(weights: np.ndarray, x: Features) -> np.ndarray:
    return np.bincount(x.doc, weights=weights[x.at] * x.value, minlength=x.docs)


def above(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probabilities that the grade is at least 0, 1, ... and, as a last column, over the highest."""
    tails = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30)))
    return np.hstack([np.ones((len(score), 1)), tails, np.zeros((len(score), 1))])


def fit(x: Features, grade: np.ndarray, grades: int) -> Model:
    """Maximise the likelihood of the grades, with a step per weight that shrinks as its gradients add up."""
    weights, thresholds = np.zeros(1 << BITS), np.linspace(-2, 0, grades - 1)
    seen, seen_t = np.full(1 << BITS, 1e-8), np.full(grades - 1, 1e-8)
    rows, level = np.arange(x.docs), np.arange(1, grades)
    for _ in range(PASSES):
        p = above(scores(weights, x), thresholds)
        slope = p * (1 - p)
        chance = np.maximum(p[rows, grade] - p[rows, grade + 1], 1e-12)
        by_score = (slope[rows, grade] - slope[rows, grade + 1]) / chance
        step = np.bincount(x.at, weights=x.value * by_score[x.doc], minlength=1 << BITS) - SHRINKAGE * x.docs * weights
        seen += step**2
        weights += RATE * step / np.sqrt(seen)
        sign = (grade[:, None] + 1 == level).astype(float) - (grade[:, None] == level)
        step_t = (sign * slope[:, 1:-1] / chance[:, None]).sum(axis=0)
        seen_t += step_t**2
        thresholds = np.maximum.accumulate(thresholds + 0.4 * RATE * step_t / np.sqrt(seen_t))
    return Model(weights, thresholds)


def fit_ratings(docs: DataFrame, ratings: DataFrame, grades: int, rows: int = RATED, by_terms: bool = False) -> Model:
    """Fit on ``ratings`` (``doc_id, grade`` from 0 to ``grades`` - 1) of at most ``rows`` documents.

    The sample is small by its bound, so it is joined by broadcast and fitted in one
    task; only the weights, a fixed number, come to the driver. Ratings with a null or
    without a document are passed over. Without any, every text gets the same score,
    and is likely of the highest grade.

    Weights of all tokens suit grades that show throughout a text. Where a word or two in a
    long text decide, the many other tokens drown them: ``by_terms`` gives weights only
    to words, and beginnings of words, that mark the lowest grade.
    """
    sample = ratings.where("doc_id is not null and grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rows)
    rated = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", F.col("grade").cast("int").alias("grade"))), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, grade, at = [], [], 0
        for batch in batches:
            for _, texts in stretches(batch["text"]):
                if by_terms:
                    found, doc = terms_of(texts)
                    parts.append((found, doc + at))
                else:
                    x = features(texts)
                    parts.append((x.at, x.doc + at, x.value))
                at += len(texts.offsets) - 1
            grade.append(batch["grade"].to_numpy())
        if parts:
            columns, grade = [np.concatenate(column) for column in zip(*parts, strict=True)], np.concatenate(grade)
            terms = telling_terms(*columns, grade == 0) if by_terms else np.empty(0, np.uint64)
            model = fit(term_features(terms, *columns, at) if by_terms else Features(*columns, at), grade, grades)
            weights = model.weights[: len(terms)] if by_terms else model.weights
            yield pa.record_batch([pa.array([v]) for v in (weights.tolist(), model.thresholds.tolist(), terms.view(np.int64).tolist())], schema)

    schema = pa.schema([("weights", pa.list_(pa.float64())), ("thresholds", pa.list_(pa.float64())), ("terms", pa.list_(pa.int64()))])
    kinds = "weights array<double>, thresholds array<double>, terms array<bigint>"
    found = rated.repartition(1).sortWithinPartitions("doc_id", "text", "grade").mapInArrow(run, kinds).first()
    if not found:
        return Model(np.zeros(1 << BITS), np.full(grades - 1, -2.0))
    return Model(np.array(found.weights, float), np.array(found.thresholds), np.array(found.terms, np.int64).view(np.uint64) if by_terms else None)


def tails_of(model: Model, texts: Texts) -> np.ndarray:
    """Probabilities that each text's grade is at least 1, 2, ..."""
    x = features(texts) if model.terms is None else term_features(model.terms, *terms_of(texts), len(texts.offsets) - 1)
    return above(scores(model.weights, x), model.thresholds)[:, 1:-1]


def score_documents(docs: DataFrame, model: Model, **others: Model) -> DataFrame:
    """Add ``expected_grade`` and ``top_probability``, the chance of the highest grade, to every document.

    Each of ``others`` adds its own chance of the highest grade, in a column of its name.
    Whole texts are scored where they are read, without a shuffle. A null or empty
    text has no tokens and a score of 0; repeated rows get equal scores; an empty table
    stays empty. Columns of the new names are replaced.
    """
    new = ["expected_grade", "top_probability", *others]
    docs = docs.drop(*new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, texts in stretches(batch["text"]):
                tails = tails_of(model, texts)
                parts.append([tails.sum(axis=1), tails[:, -1], *(tails_of(other, texts)[:, -1] for other in others.values())])
            columns = [np.concatenate(column) for column in zip(*parts, strict=True)] if parts else [np.zeros(0)] * len(new)
            yield pa.record_batch([*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *new])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields] + [f"`{name}` double" for name in new]
    return docs.mapInArrow(run, ", ".join(kinds))
