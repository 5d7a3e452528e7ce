"""Approximate nearest neighbours through learned partitions.

On a bounded sample, vectors are linked to their nearest neighbours and the
graph is cut into parts of equal size with few links between them. A small
classifier learns to tell a vector's part. It then places every row of the
table in its most probable part and sends each query to the several most
probable ones, as many as the sample shows to be needed for the wanted
recall; there all vectors are compared with the query exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolens.llm.jaccard_join import groups
from recolens.llm.tables import read_table
from recolens.session import cut_lineage

CELL = 5_000
SPARE = 28  # candidates beyond the wanted number that are scored exactly
SCORES = 1_000_000  # inner products held at once


def nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the k vectors with the largest inner product with each query, in no order."""
    k, step = min(k, len(vectors)), max(1, SCORES // max(1, len(vectors)))
    far = -vectors.T
    # Copies, as a slice would keep the whole matrix of places in memory.
    found = [np.argpartition(queries[i : i + step] @ far, k - 1, axis=1)[:, :k].copy() for i in range(0, len(queries), step)]
    return np.concatenate(found) if found else np.zeros((0, k), int)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph (a row of neighbours per vertex) into parts of equal size.

    Vertices start with the closest of a few random vectors. In each round
    they ask for the part most of their neighbours are in, and those with the
    clearest wish get in first, until a part is full.
    """
    n, rng = len(graph), np.random.default_rng(3)
    room = -(-n // parts)
    votes = vectors @ vectors[rng.choice(n, parts, replace=False)].T
    for turn in range(rounds + 1):
        part, open_ = np.full(n, -1), np.arange(n)
        wish = votes + 1e-6 * rng.random(votes.shape)
        while len(open_):
            best = wish[open_].argmax(axis=1)
            order = np.lexsort((-wish[open_, best], best))
            rank = np.arange(len(open_)) - np.searchsorted(best[order], best[order])
            free = room - np.bincount(part[part >= 0], minlength=parts)
            part[open_[order[rank < free[best[order]]]]] = best[order[rank < free[best[order]]]]
            wish[:, np.bincount(part[part >= 0], minlength=parts) >= room] = -np.inf
            open_ = np.flatnonzero(part < 0)
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(np.arange(n), graph.shape[1]), part[graph].ravel()), 1.0)
        votes[np.arange(n), part] += 0.5
    return part


@dataclass(frozen=True)
class Router:
    """A linear classifier from vectors to parts, and how many parts a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
        return np.argsort(-(unit @ self.weights + self.bias), axis=1, kind="stable")


def classifier(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 300, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial logistic regression."""
    x = np.column_stack([vectors, np.ones(len(vectors))])
    w, first, second = (np.zeros((x.shape[1], parts)) for _ in range(3))
    for step in range(1, steps + 1):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(x)), part] -= 1
        grad = x.T @ p / len(x) + 1e-5 * w
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return w[:-1], w[-1]


def learn(sample: np.ndarray, parts: int, k: int, recall: float) -> Router:
    """Partition the sample, fit the classifier and count the visits that the recall takes.

    Neighbours lie further apart in a sample than in the whole table, so the
    number of visits errs on the safe side.
    """
    parts = min(parts, len(sample))
    if parts <= 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1), 1)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    part = balanced_parts(nearest(unit, unit, 11), unit, parts)
    router = Router(*classifier(unit, part, parts), parts)
    order = router.order(sample)
    asked = slice(0, 2_000)
    true = nearest(sample[asked], sample, k + 1)
    place = np.argsort(order[asked], axis=1)  # of each part in a query's order
    needed = np.take_along_axis(place, order[true, 0], axis=1).ravel() + 1
    return Router(router.weights, router.bias, int(np.quantile(needed, recall, method="higher")))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding, in double precision, of the vectors that can be compared.

    Null and zero vectors and those that hold nulls or non-finite values take
    no part.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null and size(embedding) > 0")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(~bad & F.exists("embedding", lambda x: x != 0))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(rows, -1)


def fitted(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of any length as rows of one width, cut or filled with zeros. Only the choice of parts looks at them."""
    lengths = np.asarray(column.value_lengths())
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    x = np.zeros((len(lengths), width))
    x[row[at < width], at[at < width]] = np.asarray(column.flatten(), float)[at < width]
    return x


def enough_parts(order: str, sizes: str, least: int, wanted: int) -> F.Column:
    """The first ``least`` parts of a query's order, and as many more as it takes to hold the wanted number of vectors."""
    start = F.struct(F.lit(0).cast("bigint").alias("held"), F.lit(0).alias("parts"))
    visit = lambda so_far, part: F.struct((so_far["held"] + F.coalesce(F.col(sizes)[part], F.lit(0))).alias("held"), (so_far["parts"] + 1).alias("parts"))
    needed = F.aggregate(order, start, lambda so_far, part: F.when(so_far["held"] < wanted, visit(so_far, part)).otherwise(so_far))["parts"]
    return F.slice(order, F.lit(1), F.greatest(needed, F.lit(least)))


def search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k nearest vectors of each query within its cell, nearest first."""
    for cell in groups(batches, "cell"):
        ids, asks = cell["vec_id"].to_numpy(), cell["asks"].to_numpy(zero_copy_only=False)
        x = matrix(cell["embedding"].combine_chunks(), len(ids))
        # Of equal vectors only the first k + 1 ids can be among the k nearest of anything.
        order = np.lexsort((ids, *x.T, asks))
        x, ids, asks = x[order], ids[order], asks[order]
        new = np.concatenate(([True], (x[1:] != x[:-1]).any(axis=1) | (asks[1:] != asks[:-1])))
        rank = np.arange(len(ids)) - np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
        stay = ~asks & (rank <= k)
        vectors, vector_ids, queries, query_ids = x[stay], ids[stay], x[asks], ids[asks]
        if not len(vectors) or not len(queries):
            continue
        for at in range(0, len(queries), 512):
            q, q_ids = queries[at : at + 512], query_ids[at : at + 512]
            near = nearest(q, vectors, k + 1 + SPARE)
            # Summed in one fixed order, so that equal vectors have equal scores.
            score = (q[:, None] * vectors[near]).sum(axis=2)
            near_ids = vector_ids[near]
            score[near_ids == q_ids[:, None]] = -np.inf
            best = np.lexsort((near_ids, -score), axis=1)[:, :k]
            score, near_ids = np.take_along_axis(score, best, 1).ravel(), np.take_along_axis(near_ids, best, 1).ravel()
            found = score > -np.inf
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(q_ids, best.shape[1])[found]), pa.array(near_ids[found]), pa.array(score[found])], ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20, recall: float = 0.95, sample: int = 20_000, part_size: int = 4_000) -> DataFrame:
    """The k nearest other vectors, by inner product, of each vector whose id is divisible by ``every``.

    Columns: query_id, rank (from 1, ties to the smaller id), vec_id and
    score. Vectors are compared with those of their own length. At most
    ``sample`` vectors, of the commonest length, are used for learning; every
    vector is indexed. A query whose parts hold too few vectors visits more of
    them. Large parts are searched in blocks of about CELL vectors and as many
    queries, so a vector that very many rows share is no special load.
    """
    rows = cut_lineage(usable(vectors).withColumn("length", F.size("embedding")), "vectors")
    common = rows.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    width, total = (common["length"], common["count"]) if common else (0, 0)
    # Only about twice the wanted number take part in the sort.
    drawn = rows.where(F.col("length") == width).where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000_007)) <= 1_000_000_007 * min(1.0, 2 * sample / max(1, total)))
    learned = drawn.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()["embedding"].combine_chunks()
    parts = max(1, min(256, -(-total // part_size)))
    router = learn(matrix(learned, len(learned)), parts, k, recall) if len(learned) else Router(np.zeros((0, 1)), np.zeros(1), 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = router.order(fitted(batch.column("embedding"), width)).astype(np.int32)
                n = np.where(np.asarray(batch.column("vec_id")) % every == 0, order.shape[1], 1)  # only queries need more than the first
                ends = np.concatenate(([0], np.cumsum(n))).astype(np.int32)
                yield batch.append_column("parts", pa.ListArray.from_arrays(pa.array(ends), pa.array(order[np.arange(order.shape[1]) < n[:, None]])))

    routed = cut_lineage(rows.mapInArrow(route, "vec_id bigint, embedding array<double>, length int, parts array<int>"), "routed")
    index = routed.select("vec_id", "embedding", "length", F.col("parts")[0].alias("part"))
    sizes = index.groupBy("length", "part").agg(F.count("*").alias("n")).groupBy("length").agg(F.map_from_entries(F.collect_list(F.struct("part", "n"))).alias("sizes"))
    queries = routed.where(F.col("vec_id") % every == 0).join(sizes, "length")
    # One more than wanted, as a query finds itself too.
    queries = queries.select("vec_id", "embedding", "length", F.explode(enough_parts("parts", "sizes", router.visits, k + 1)).alias("part"))
    place = ["part", "length"]
    blocks = lambda side, name: side.groupBy(*place).agg(F.ceil(F.count("*") / CELL).alias(name))
    grid = blocks(index, "blocks").join(blocks(queries, "query_blocks"), place)  # one row per part and length
    own, other = F.pmod(F.xxhash64("vec_id"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("query_blocks") - 1))
    stored = index.join(grid, place).select("vec_id", "embedding", F.lit(False).alias("asks"), *place, own.alias("block"), other.alias("query_block"))
    own, other = F.pmod(F.xxhash64("vec_id"), F.col("query_blocks")), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    asking = queries.join(grid, place).select("vec_id", "embedding", F.lit(True).alias("asks"), *place, own.alias("query_block"), other.alias("block"))
    cells = stored.unionByName(asking).select(F.xxhash64(*place, "block", "query_block").alias("cell"), "vec_id", "asks", "embedding")
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda b: search(b, k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding among all others."""
    return nearest_vectors(read_table(spark, folder, "embeddings"))
