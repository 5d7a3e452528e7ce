"""Severity of toxic language by cumulative-link ordinal regression.

One set of word weights gives every document a position on a line, and
ordered thresholds cut that line into grades: P(grade > k) rises with the
position and falls from threshold to threshold. The reported severity is the
expected grade.

Features are hashed words and word beginnings, which also catch words derived
from those seen in training. Labels only tell toxic from clean, so the toxic
training documents are graded by how many different telltale features they
hold; grade 0 is clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolens.llm.quality_rules import FOLD
from recolens.llm.sampling import held_out, sample_ids
from recolens.llm.tables import read_table
from recolens.llm.textarrays import Words, ranges_hash, word_blocks

BITS = 20
PREFIXES = (5, 6)  # bytes at the start of longer words
_ALNUM = np.zeros(256, bool)
_ALNUM[[c for c in range(128) if chr(c).isalnum()]] = True
_ALNUM[128:] = True


def word_features(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash bucket of every word and word beginning, in small letters, without marks around the word."""
    letters = np.concatenate(([0], np.cumsum(_ALNUM[w.data])))
    places = np.append(np.flatnonzero(_ALNUM[w.data]), len(w.data))
    start, end = places[letters[w.start]], places[letters[w.end] - 1] + 1
    full = letters[w.end] > letters[w.start]
    start, end, row = start[full], end[full], w.row[full]
    folded = FOLD[w.data]
    found = [(row, ranges_hash(folded, start, end))]
    for n in PREFIXES:
        long = end - start > n
        found.append((row[long], ranges_hash(folded, start[long], start[long] + n) ^ np.uint64(n)))
    rows, hashes = (np.concatenate(x) for x in zip(*found))
    return rows, (hashes & np.uint64(2**BITS - 1)).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """Weights by hash bucket (most are zero) and the ordered thresholds between grades."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, position: np.ndarray) -> np.ndarray:
        """For each position and threshold, the probability of a grade above it."""
        return 1 / (1 + np.exp(-np.clip(position[:, None] - self.thresholds, -30, 30)))


def cumulative_link(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, importance: np.ndarray, n_columns: int, steps: int = 1500, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that fit the grades of sparse 0/1 rows.

    The loss is the sum over thresholds of the logistic loss of "the grade
    lies above". Thresholds are a first one plus positive steps, so they stay
    in order.
    """
    n, levels = len(grades), max(1, int(grades.max(initial=1)))
    above = (grades[:, None] > np.arange(levels)).astype(float)
    importance = importance / importance.sum()
    weights, cuts = np.zeros(n_columns), np.concatenate(([2.0], np.zeros(levels - 1)))
    first, second = np.zeros(n_columns + levels), np.zeros(n_columns + levels)
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:]))))
        position = np.bincount(rows, weights[columns], minlength=n)
        error = (1 / (1 + np.exp(-np.clip(position[:, None] - thresholds, -30, 30))) - above) * importance[:, None]
        by_cut = -error.sum(0)[::-1].cumsum()[::-1]  # a step moves its own threshold and all later ones
        by_cut[1:] *= np.exp(cuts[1:])
        grad = np.concatenate((np.bincount(columns, error.sum(1)[rows], minlength=n_columns) + 3e-6 * weights, by_cut))
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, cuts = weights - move[:n_columns], cuts - move[n_columns:]
    return weights, np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:]))))


def fit(texts: np.ndarray, buckets: np.ndarray, toxic: np.ndarray, toxic_share: float, levels: int = 3, max_features: int = 4096) -> Model:
    """Choose telltale features, grade the toxic texts by them and fit the model.

    ``texts`` and ``buckets`` list each text's different features; ``toxic``
    says which texts are toxic, and ``toxic_share`` how common they are
    outside this sample. A sample with one kind of text only gives a model
    that finds nothing (or everything) toxic.
    """
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_clean:
        return Model(np.zeros(0, np.int64), np.zeros(0), np.full(levels, -30.0 if n_toxic else 30.0))
    bad, good = (np.bincount(buckets[toxic[texts] == side], minlength=2**BITS) for side in (True, False))
    # How unlikely a feature's split between the sides is by chance, against as many features as were tried.
    expected = (bad + good) * n_toxic / (n_toxic + n_clean)
    surprise = bad * np.log(np.maximum(bad, 1) / np.maximum(expected, 1e-9)) + good * np.log(np.maximum(good, 1) / np.maximum(bad + good - expected, 1e-9))
    tried = max(1, int((bad + good >= 3).sum()))
    evidence = np.where((bad * n_clean > 3 * good * n_toxic) & (surprise > np.log(tried)), surprise, 0)
    chosen = np.sort(np.argsort(-evidence, kind="stable")[: min(max_features, int((evidence > 0).sum()))])
    number = np.full(2**BITS, -1)
    number[chosen] = np.arange(len(chosen))
    inside = number[buckets] >= 0
    rows, columns = texts[inside], number[buckets[inside]]
    hits = np.bincount(rows, minlength=len(toxic))
    bounds = np.quantile(hits[toxic], np.arange(1, levels) / levels)
    grades = np.where(toxic, 1 + (hits[:, None] > bounds).sum(1), 0)
    importance = np.where(toxic, toxic_share / n_toxic, (1 - toxic_share) / n_clean)
    weights, thresholds = cumulative_link(rows, columns, grades, importance, len(chosen))
    return Model(chosen, weights, thresholds)


def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different features of each text of (toxic, text) batches."""
    for batch in batches:
        for w in word_blocks(batch.column("text")):
            rows, buckets = word_features(w)
            keys = np.unique((rows << BITS) | buckets)
            ends = np.searchsorted(keys, np.arange(len(w.first)) << BITS).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array((keys & (2**BITS - 1)).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic")[w.rows], lists], ["toxic", "features"])


def train(documents: DataFrame, labels: DataFrame, max_per_class: int = 6_000) -> Model:
    """Fit the model on at most ``max_per_class`` toxic and as many clean labelled documents."""
    usable = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    share = usable.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    sides = [sample_ids(usable.where(F.col("toxic") == side), max_per_class, 3) for side in (True, False)]
    # At most 2 * max_per_class ids, so their size is bounded.
    chosen = documents.select("doc_id", "text").join(F.broadcast(sides[0].union(sides[1])), "doc_id").select("toxic", "text")
    rows = chosen.mapInArrow(features, "toxic boolean, features array<int>").toArrow()
    lists = rows["features"].combine_chunks()
    texts = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
    toxic = np.asarray(rows["toxic"].combine_chunks().to_numpy(zero_copy_only=False), bool)
    return fit(texts, np.asarray(lists.flatten()), toxic, float(share))


def toxicity(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Severity of every document.

    ``severity`` is the expected grade (0: clean), ``grade`` the most
    probable number of thresholds exceeded, and ``toxic`` says whether a grade
    above 0 is at least as likely as ``threshold``. Null and empty texts hold
    no features and are clean. Repeated rows give a row each.
    """
    number = np.full(2**BITS, -1)
    number[model.buckets] = np.arange(len(model.buckets))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in word_blocks(batch.column("text")):
                rows, buckets = word_features(w)
                inside = number[buckets] >= 0
                keys = np.unique((rows[inside] << BITS) | buckets[inside])
                position = np.bincount(keys >> BITS, model.weights[number[keys & (2**BITS - 1)]], minlength=len(w.first) - 1)
                above = model.exceeds(position)
                columns = [batch.column("doc_id")[w.rows], pa.array(above.sum(1)), pa.array((above >= 0.5).sum(1).astype(np.int32)), pa.array(above[:, 0] >= threshold)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "grade", "toxic"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, severity double, grade int, toxic boolean")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled part of the corpus and grade every document."""
    documents = read_table(spark, folder, "documents")
    return toxicity(documents, train(documents, read_table(spark, folder, "labels")))
