"""Learned operators: held-out accuracy on the shared tables, and recall against brute force."""

from __future__ import annotations

import os

import numpy as np

from recolens.llm.nearest_vectors import balanced_parts, learn, nearest, nearest_vectors
from recolens.llm.quality_classifier import quality_scores, train as train_quality
from recolens.llm.sampling import held_out
from recolens.llm.tables import read_table
from recolens.llm.toxicity import cumulative_link, toxicity, train as train_toxicity

ODD = [(1, None), (2, ""), (3, " "), (3, " "), (4, "x" * 50_000)]


def test_quality_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_quality(documents, labels)
    rows = quality_scores(documents, model).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.97
    assert rows[rows.quality == 1].score.mean() > rows[rows.quality == 0].score.mean() + 0.4
    odd = spark.createDataFrame(ODD, "doc_id bigint, text string")
    assert quality_scores(odd, model).where("score between 0 and 1").count() == len(ODD)
    empty = train_quality(odd.where("false"), labels.where("false"))
    assert quality_scores(odd, empty).count() == len(ODD)


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_toxicity(documents, labels)
    rows = toxicity(documents, model).withColumnRenamed("toxic", "found").where(held_out()).join(labels, "doc_id").toPandas()
    assert rows[rows.toxic == 1].found.mean() > 0.8 and rows[rows.toxic == 0].found.mean() < 0.03
    assert (np.diff(model.thresholds) > 0).all()
    odd = spark.createDataFrame(ODD, "doc_id bigint, text string")
    assert toxicity(odd, model).where("not toxic").count() == len(ODD)
    assert toxicity(odd, train_toxicity(odd.where("false"), labels.where("false"))).count() == len(ODD)


def test_cumulative_link_orders_grades():
    rng = np.random.default_rng(0)
    x = rng.random((600, 5)) < 0.4
    grades = np.minimum(3, (x @ np.array([1, 1, 1, 0, 0])))
    rows, columns = np.nonzero(x)
    weights, thresholds = cumulative_link(rows, columns, grades, np.ones(600), 5)
    assert (np.diff(thresholds) > 0).all() and weights[:3].min() > 2 and abs(weights[3:]).max() < 1
    assert (((x @ weights)[:, None] > thresholds).sum(1) == grades).mean() > 0.95


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3_000, 8)).round(3)
    x[1_000:2_000] = x[7]  # a vector that a third of all rows share
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(3_000, None), (3_020, [0.0] * 8), (3_040, [float("nan")] * 8), (3_060, [None] * 8), (3_080, [1.0]), (3_100, [])]
    vectors = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>")
    got = nearest_vectors(vectors, part_size=300).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, group in got.groupby("query_id"):
        score = (x * x[query]).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(3_000), -score))[:20]
        hits += len(set(best) & set(group.vec_id))
        assert list(group["rank"]) == list(range(1, 21)) and np.allclose(group.score, score[group.vec_id])
        assert list(zip(-group.score, group.vec_id)) == sorted(zip(-group.score, group.vec_id))
    assert got.query_id.nunique() == 150 and hits / (150 * 20) >= 0.9
    assert nearest_vectors(vectors.where("false")).count() == 0
    few = nearest_vectors(vectors.where("vec_id < 5"))
    assert few.count() == 4


def test_vectors_of_every_length_find_as_many_neighbours_as_there_are(spark):
    rng = np.random.default_rng(5)
    x = {i: rng.normal(size=8 if i % 7 else 5 if i % 2 else 11) for i in range(1_200)}
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in x.items()] + [(1_300, [1.0])], "vec_id bigint, embedding array<double>")
    got = nearest_vectors(vectors, every=5, k=60, part_size=50, recall=0.01).toPandas()
    scores = [x[q] @ x[v] for q, v in zip(got.query_id, got.vec_id)]
    assert np.allclose(got.score, scores)
    assert got.groupby("query_id").size().to_dict() == {i: 60 for i in range(0, 1_200, 5)}


def test_partitions_are_balanced_and_follow_the_graph():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 16)) * 5
    x = np.concatenate([c + rng.normal(size=(100, 16)) for c in centres])
    graph = nearest(x, x, 11)
    part = balanced_parts(graph, x, 4)
    assert np.bincount(part).max() == 100 and (part[graph] == part[:, None]).mean() > 0.7
    assert learn(x, 4, 10, 0.95).visits <= 3
