"""Quality classifier learned from trusted good texts and unlabelled web text.

Good examples are easy to come by, bad ones come in ever new kinds. So the
model sees only positives and unlabelled documents. With the share of good
documents (the class prior) known, the risk on the unseen negatives is the
risk on unlabelled text minus that of the positives in it; where a flexible
model drives this difference below zero it overfits, and the estimate is kept
from falling further (non-negative risk).

Features describe the form of a text, not its words: which kinds of
characters it is made of, how long its words are and how much it repeats. They
carry over between languages and need no vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolens.llm.sampling import held_out, sample_ids
from recolens.llm.tables import read_table
from recolens.llm.textarrays import Words, repeats, word_blocks

# Character classes: each ASCII punctuation mark has its own, letters, digits,
# white space, control and non-ASCII bytes share one each.
CLASSES = np.full(256, 3, np.int64)
CLASSES[ord("a") : ord("z") + 1] = 0
CLASSES[ord("A") : ord("Z") + 1] = 1
CLASSES[ord("0") : ord("9") + 1] = 2
CLASSES[128:] = 4
CLASSES[[0x20, 0x0A]] = [5, 6]
_MARKS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
CLASSES[_MARKS] = range(7, 7 + len(_MARKS))
N_CLASSES = 7 + len(_MARKS)
N_FEATURES = N_CLASSES + 7


def form_features(w: Words) -> np.ndarray:
    """A row of features for each text of a block; zeros for texts without words."""
    n = len(w.first) - 1
    text = np.repeat(np.arange(n), np.diff(w.text_start))
    size = np.maximum(1, np.diff(w.text_start))[:, None]
    chars = np.bincount(text * N_CLASSES + CLASSES[w.data], minlength=n * N_CLASSES).reshape(n, N_CLASSES) / size
    row, words = w.row, np.diff(w.first)
    some = np.maximum(1, words)
    length = (w.end - w.start).astype(float)
    share = lambda flags, rows: np.bincount(rows, flags, minlength=n) / some
    mean = share(length, row)
    capital = CLASSES[w.data[w.start]] == 1 if len(w.start) else np.zeros(0, bool)
    letter = CLASSES[w.data[w.end - 1]] if len(w.end) else np.zeros(0, int)
    _, again = repeats(w.hash, row)
    same = np.concatenate(([False], (w.hash[1:] == w.hash[:-1]) & (row[1:] == row[:-1]))) if len(row) else again
    grams, whole = w.windows(3)
    at = np.flatnonzero(whole)
    return np.column_stack([
        np.sqrt(chars),
        mean / 10,
        np.sqrt(np.maximum(0, share(length**2, row) - mean**2)) / 10,
        share(capital, row),
        share((letter > 6) | (letter == 2), row),
        share(same, row),
        share(repeats(grams[at], row[at])[1], row[at]),
        share(again, row) / np.sqrt(np.log(2 + words)),
    ]).astype(np.float32) * (words > 0)[:, None]


@dataclass(frozen=True)
class Model:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    bias: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.tanh(z @ self.hidden + self.hidden_bias) @ self.out + self.bias

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 12, steps: int = 600, rate: float = 0.02) -> Model:
    """Minimise the non-negative positive-unlabelled risk of the logistic loss.

    ``prior`` is the share of positives in unlabelled text. Without any
    positive or unlabelled row the model scores every text with the prior.
    """
    rng = np.random.default_rng(7)
    both = np.concatenate([positive, unlabelled])
    prior = min(max(prior, 0.01), 0.99)
    logit = float(np.log(prior / (1 - prior)))
    if not len(positive) or not len(unlabelled):
        flat = np.zeros(N_FEATURES)
        return Model(flat, flat + 1, np.zeros((N_FEATURES, 1)), np.zeros(1), np.zeros(1), logit)
    mean, scale = both.mean(0), both.std(0) + 1e-3
    xp, xu = (np.clip((x - mean) / scale, -6, 6) for x in (positive, unlabelled))
    weights = [rng.normal(0, both.shape[1] ** -0.5, (both.shape[1], units)), np.zeros(units), rng.normal(0, units**-0.5, units), np.array(logit)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    sigmoid = lambda g: 1 / (1 + np.exp(-np.clip(g, -30, 30)))

    def run(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = np.tanh(x @ weights[0] + weights[1])
        return h, h @ weights[2] + weights[3]

    def gradient(x: np.ndarray, h: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        back = slope[:, None] * weights[2] * (1 - h * h)
        return [x.T @ back, back.sum(0), h.T @ slope, slope.sum()]

    for step in range(1, steps + 1):
        (hp, gp), (hu, gu) = run(xp), run(xu)
        # Loss of taking a row for negative: log(1 + exp(g)); for positive: log(1 + exp(-g)).
        negative = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        slope_u = sigmoid(gu) / len(xu)
        slope_p = -prior * sigmoid(gp) / len(xp)
        if negative < 0:  # overfitted: climb back on this part alone
            slopes = -slope_p, -slope_u
        else:
            slopes = slope_p - prior * sigmoid(-gp) / len(xp), slope_u
        grads = [a + b for a, b in zip(gradient(xp, hp, slopes[0]), gradient(xu, hu, slopes[1]))]
        for i, grad in enumerate(grads):
            grad = grad + 1e-3 * weights[i] * (i % 2 == 0)
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.999 * second[i] + 0.001 * grad**2
            weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, weights[0], weights[1], weights[2], float(weights[3]))


def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in word_blocks(batch.column("text")):
            rows = list(form_features(w))
            yield pa.RecordBatch.from_arrays([batch.column("trusted")[w.rows], pa.array(rows, pa.list_(pa.float32()))], ["trusted", "features"])


def train(documents: DataFrame, labels: DataFrame, max_positives: int = 20_000, max_unlabelled: int = 20_000) -> Model:
    """Fit the model on at most so many trusted positives and unlabelled documents.

    The prior is the share of label 1 among all training labels. Held-out
    documents are used in neither role.
    """
    usable = labels.where(~held_out() & F.col("quality").isNotNull())
    prior = usable.agg(F.avg("quality")).first()[0]
    positive = sample_ids(usable.where("quality = 1").select("doc_id"), max_positives, 1).withColumn("trusted", F.lit(True))
    unlabelled = sample_ids(documents.where(~held_out()).select("doc_id"), max_unlabelled, 2).withColumn("trusted", F.lit(False))
    # At most max_positives + max_unlabelled ids, so their size is bounded.
    chosen = documents.select("doc_id", "text").join(F.broadcast(positive.union(unlabelled)), "doc_id")
    rows = chosen.select("trusted", "text").mapInArrow(features, "trusted boolean, features array<float>").toArrow()
    x = np.asarray(rows["features"].combine_chunks().flatten(), np.float32).reshape(-1, N_FEATURES).astype(float)
    trusted = np.asarray(rows["trusted"].combine_chunks().to_numpy(zero_copy_only=False), bool)
    return fit(x[trusted], x[~trusted], 0.5 if prior is None else float(prior))


def quality_scores(documents: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from the threshold on) of every document.

    Null texts are scored like empty ones. Repeated rows give a row each.
    """
    rows = documents.select("doc_id", held_out().alias("held_out"), "text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in word_blocks(batch.column("text")):
                score = pa.array(model.score(form_features(w)).astype(float))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[w.rows], batch.column("held_out")[w.rows], score], ["doc_id", "held_out", "score"])

    found = rows.mapInArrow(scored, "doc_id bigint, held_out boolean, score double")
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(documents: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(form_features(w)) for w in word_blocks(batch.column("text"))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= threshold))

    return documents.mapInArrow(chosen, documents.schema)


def quality_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled part of the corpus and score every document."""
    documents = read_table(spark, folder, "documents")
    return quality_scores(documents, train(documents, read_table(spark, folder, "labels")))
