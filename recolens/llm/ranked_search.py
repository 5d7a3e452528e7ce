"""Ranked search: the documents that fit a text's words best.

The index keeps each document's counts of the words that are asked for. It is
searched block by block, word by word with the rarest first. A document gets
an accumulator for a query when one of its words turns up. As soon as all
words still to come cannot lift a new document above the k-th best
accumulator, no more are created; those that can still get there are updated
with the remaining words, so their scores are exact. The best of all blocks
are then ranked together.

All scores are whole numbers, so the order of adding changes nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolens.llm.tables import read_table
from recolens.session import cut_lineage

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")  # ASCII letters and digits, and all beyond ASCII, as UTF-8
LONG_TEXT = 1 << 22
QUERIES = 1_000  # queries that are searched for in one pass
FOUND = "query int, doc_id bigint, score bigint"


def terms(text: str | None) -> Counter:
    """How often each term occurs in a text; only A to Z are made small."""
    data = (text or "").encode(errors="replace").lower()
    if len(data) < LONG_TEXT:
        return Counter(TERM.findall(data))
    return Counter(m[0] for m in TERM.finditer(data))


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How much a term counts in a document, from its occurrences and the document's length factor."""
    return (1_000_000_000 * tf) // (1_000 * tf + 12 * m)


@dataclass(frozen=True)
class Step:
    """A term of a query: its number, its weight times its occurrences in the query, and the most that all later terms can add."""

    term: int
    weight: int
    later: int


def weight(documents: int, df: int) -> int:
    """Weight of a term that ``df`` of all documents hold."""
    return math.floor(1_000 * math.log((2 * documents + 2) / (2 * df + 1)))


def steps(query: Counter, weights: dict[int, int], df: dict[int, int], most: dict[int, int]) -> list[Step]:
    """The query's terms that documents hold, the rarest first."""
    order = sorted((t for t in query if df.get(t)), key=lambda t: (df[t], t))
    later, found = 0, []
    for t in reversed(order):
        found.append(Step(t, weights[t] * query[t], later))
        later += weights[t] * query[t] * most[t]
    return found[::-1]


def best_of_block(plan: list[Step], postings: dict[int, tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k best documents of a block for one query."""
    scores = np.zeros(len(ids), np.int64)
    open_ = True  # whether new accumulators are created
    alive = np.zeros(0, bool)
    for step in plan:
        if step.term in postings:
            at, value = postings[step.term]
            if not open_:
                kept = alive[at]
                at, value = at[kept], value[kept]
            scores[at] += step.weight * value
        if open_ and len(ids) > k:
            least = np.partition(scores, -k)[-k]
            if step.later < least:
                open_, alive = False, scores + step.later >= least
    if not open_:
        scores[~alive] = 0
    found = np.flatnonzero(scores > 0)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    order = np.lexsort((ids[found], -scores[found]))[:k]
    return found[order], scores[found[order]]


def search(documents: DataFrame, queries: list[str], k: int) -> DataFrame:
    """The k best documents (query, doc_id, score) of each text in a bounded list."""
    asked = [terms(text) for text in queries]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    asked = [Counter({numbers[t]: n for t, n in query.items()}) for query in asked]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lengths, held, often = [], [], [], []
            for text in batch.column("text").to_pylist():
                found = terms(text)
                known = [(numbers[t], n) for t, n in found.items() if t in numbers]
                sizes.append(found.total())
                lengths.append(len(known))
                held += [t for t, _ in known]
                often += [n for _, n in known]
            offsets = pa.array(np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (held, often)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "tf"])

    indexed = documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(index, "doc_id bigint, n bigint, terms array<int>, tf array<int>")
    indexed = cut_lineage(indexed.where("n > 0"), "search-index")
    count, length = indexed.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # As decimals, since the product can pass 64 bits.
    relative = F.expr(f"(cast(25 * n as decimal(19, 0)) * cast({count} as decimal(19, 0))) div cast({max(1, length)} as decimal(19, 0))")
    indexed = indexed.withColumn("m", 100 - 25 + relative)
    posting = indexed.select("m", F.explode(F.arrays_zip("terms", "tf")).alias("p")).select("m", "p.*")
    value = F.expr("(1000000000L * tf) div (1000L * tf + 12 * m)")
    held = posting.groupBy("terms").agg(F.count("*").alias("df"), F.max(value).alias("most")).collect()  # one row a term of the queries
    df, most = {r.terms: r.df for r in held}, {r.terms: r.most for r in held}
    weights = {t: weight(count, n) for t, n in df.items()}
    plans = [steps(query, weights, df, most) for query in asked]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, m = batch.column("doc_id").to_numpy(), batch.column("m").to_numpy()
            held, tf = (np.asarray(batch.column(c).flatten()) for c in ("terms", "tf"))
            document = np.repeat(np.arange(len(ids)), np.diff(np.asarray(batch.column("terms").offsets)))
            order = np.argsort(held, kind="stable")
            held, document, values = held[order], document[order], impact(tf.astype(np.int64), m[document])[order]
            first = np.flatnonzero(np.concatenate(([True], held[1:] != held[:-1]))) if len(held) else np.zeros(0, int)
            postings = {int(held[a]): (document[a:b], values[a:b]) for a, b in zip(first, np.append(first[1:], len(held)))}
            rows = [(i, *best_of_block(plan, postings, ids, k)) for i, plan in enumerate(plans)]
            rows = rows or [(0, np.zeros(0, np.int64), np.zeros(0, np.int64))]
            found = [np.concatenate([np.full(len(at), i, np.int32) for i, at, _ in rows]), np.concatenate([ids[at] for _, at, _ in rows]), np.concatenate([s for *_, s in rows])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query", "doc_id", "score"])

    return indexed.select("doc_id", "m", "terms", "tf").mapInArrow(score, FOUND)


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents of each query (item_id, text): item_id, rank (from 1), doc_id and score.

    Equal scores go by ascending doc_id; only scores above 0 count. Queries
    are taken in blocks of about QUERIES, each with one pass over all
    documents. Rows that share an item_id are one query with the terms of
    all; null texts have no terms, and a null item_id is an item like others.
    Documents without an id or without terms take no part.
    """
    items = queries.groupBy("item_id").agg(F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text"))
    items = cut_lineage(items, "queries")
    blocks = max(1, -(-items.count() // QUERIES))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        names = documents.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = search(documents, [r.text for r in rows], k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
