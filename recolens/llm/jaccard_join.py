"""Near duplicates: a self-join of documents on the Jaccard similarity of their word shingles.

Candidates come from a chosen-path join. Every document is represented by a
fixed number of min-hash tokens. A run puts documents that share a sampled
token into one bucket and splits buckets that are still large on further
sampled tokens, chosen by the path that led there; small buckets are compared
in full. Similar documents stay together on most paths, others part soon.
There are as many runs as it takes for a pair at the threshold to be met with
the wanted probability.

Documents with equal shingles are one text from the start. Candidates are
then compared exactly, block by block, which counts every link without ever
listing the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolens.llm.components import components
from recolens.llm.tables import read_table
from recolens.llm.textarrays import Words, mix, word_blocks
from recolens.session import cut_lineage

TOKENS = 64
DEPTH = 6
SMALL_BUCKET = 64
BLOCK_TEXTS = 1_000  # texts of a block at most, on average
BLOCK_SHINGLES = 150_000  # and their shingles, which bounds a task's memory however long the texts are
BITS = 44
_FACTORS = np.random.default_rng(5).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(w: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The different word shingles of each text, in order, and where each text's begin.

    A text with fewer words than a shingle has one, made of all its words.
    """
    hashes, whole = w.windows(width)
    at = np.flatnonzero(whole)
    keys = (w.row[at].astype(np.uint64) << np.uint64(BITS)) | (hashes[at] >> np.uint64(64 - BITS))
    words = np.diff(w.first)
    for text in np.flatnonzero((words > 0) & (words < width)):
        value = np.uint64(words[text])
        for h in w.hash[w.first[text] : w.first[text + 1]]:
            value = mix(np.array([value ^ h]))[0]
        keys = np.append(keys, np.uint64(text << BITS) | (value >> np.uint64(64 - BITS)))
    keys = np.unique(keys)
    starts = np.searchsorted(keys, np.arange(len(w.first), dtype=np.uint64) << np.uint64(BITS))
    return keys & np.uint64(2**BITS - 1), starts


def signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """For each text: its number of shingles, a hash of their set, and its min-hash tokens."""
    for batch in batches:
        for w in word_blocks(batch.column("text")):
            values, starts = shingles(w, width)
            n = np.diff(starts)
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(mix(values), out=sums[1:])
            same = mix(sums[starts[1:]] - sums[starts[:-1]] + n.astype(np.uint64))
            tokens, full = np.zeros((len(n), TOKENS), np.int32), np.flatnonzero(n)
            if len(full):
                spread = mix(values)
                for i, factor in enumerate(_FACTORS):
                    lowest = np.minimum.reduceat(((spread * factor) >> np.uint64(32)).astype(np.uint32), starts[full])
                    tokens[full, i] = lowest.view(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * TOKENS), pa.array(tokens.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[w.rows], pa.array(n.astype(np.int64)), pa.array(same.view(np.int64)), lists], ["doc_id", "n", "same", "tokens"])


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with one key at a time, from batches sorted by it."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if kept and kept[-1].column(key)[-1].as_py() != keys[start]:
                yield pa.Table.from_batches(kept)
                kept = []
            kept.append(batch.slice(start, end - start))
    if kept:
        yield pa.Table.from_batches(kept)


def linked(similar: np.ndarray) -> np.ndarray:
    """For each row of a square matrix of links, the first row of its component."""
    label = np.arange(len(similar))
    while True:
        lowest = np.minimum(label, np.where(similar, label, len(label)).min(axis=1, initial=len(label)))
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def compare_buckets(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Edges within small buckets between texts of which enough tokens agree."""
    edges: list[tuple[np.ndarray, np.ndarray]] = []
    for bucket in groups(batches, "path"):
        ids = bucket["doc_id"].to_numpy()
        tokens = np.asarray(bucket["tokens"].combine_chunks().flatten()).reshape(len(ids), TOKENS)
        label = linked((tokens[:, None] == tokens[None]).mean(axis=2) >= least)
        other = np.flatnonzero(label != np.arange(len(ids)))
        edges.append((ids[other], ids[label[other]]))
        if len(edges) >= 5_000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*edges)], ["a", "b"])
            edges = []
    if edges:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*edges)], ["a", "b"])


def runs_for(recall: float, threshold: float) -> int:
    """Runs after which two texts at the threshold have met in a small bucket with the wanted probability.

    The worst case is a pair whose buckets stay large at every depth. A path
    goes on with one further token, every fourth time with two, and the pair
    stays together on each with a chance of its similarity.
    """
    together = 1.0
    for _ in range(DEPTH - 1):
        apart = 1 - threshold * together
        together = 1 - (0.75 * apart + 0.25 * apart**2)
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold * together)))


def chosen_paths(texts: DataFrame, least: float, runs: int) -> DataFrame:
    """Edges (a, b) that connect the texts which may be similar."""
    token = lambda number: F.element_at("tokens", (F.pmod(number, F.lit(TOKENS)) + 1).cast("int"))
    step = lambda path, number: F.xxhash64(path, number, token(number))
    started = texts.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    paths = started.select("doc_id", step(F.col("run"), F.col("run") * 7 + 3).alias("path"))
    found: list[DataFrame] = []
    for depth in range(DEPTH):
        paths = cut_lineage(paths, "paths")
        sizes = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("doc_id").alias("b")).where("n > 1")
        sized = cut_lineage(paths.join(sizes, "path"), "buckets")
        small = sized.where(F.col("n") <= SMALL_BUCKET).select("path", "doc_id").join(texts.select("doc_id", "tokens"), "doc_id")
        sorted_rows = small.repartition("path").sortWithinPartitions("path", "doc_id").select("path", "doc_id", "tokens")
        found.append(sorted_rows.mapInArrow(partial(compare_buckets, least=least), "a bigint, b bigint"))
        large = sized.where(F.col("n") > SMALL_BUCKET)
        if depth == DEPTH - 1:
            # What shares this many tokens is similar almost surely; one edge each holds the bucket together.
            found.append(large.where("doc_id <> b").select(F.col("doc_id").alias("a"), "b"))
        elif large.isEmpty():
            break
        else:
            # The path itself samples the next tokens: one always and a second one every fourth time.
            second = F.when(F.pmod(F.xxhash64("path"), F.lit(4)) == 0, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
            chosen = large.select("doc_id", "path", F.explode(second).alias("turn")).join(texts.select("doc_id", "tokens"), "doc_id")
            paths = chosen.select("doc_id", step(F.col("path"), F.xxhash64("path", "turn")).alias("path"))
    edges = found[0]
    for more in found[1:]:
        edges = edges.union(more)
    return edges


def similar_in_cell(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of the left and right list have at least the threshold's Jaccard similarity."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    often = np.bincount(column) > 1  # a shingle of one set alone is in no intersection
    number = np.cumsum(often) - 1
    rows = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    kept = often[column]
    rows, columns = rows[kept], number[column[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(often.sum()), 1_024):
        part = slice(*np.searchsorted(columns, (start, start + 1_024)))
        table = np.zeros((len(left) + len(right), min(1_024, int(often.sum()) - start)), np.float32)
        table[rows[part], columns[part] - start] = 1
        common += table[: len(left)] @ table[len(left) :].T
    return common >= threshold * (sizes[0][:, None] + sizes[1][None] - common) - 1e-4


def compare_cells(batches: Iterator[pa.RecordBatch], width: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Exact links within each cell: how many documents each text is linked to, and an edge that keeps it connected."""
    for cell in groups(batches, "cell"):
        ids, copies, row = (cell[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "copies", "left"))
        sets: list[np.ndarray] = []
        for w in word_blocks(cell["text"].combine_chunks()):
            values, starts = shingles(w, width)
            sets += np.split(values, starts[1:-1])
        first, second = np.flatnonzero(row), np.flatnonzero(~row)
        diagonal = not len(second)
        second = first if diagonal else second
        similar = similar_in_cell([sets[i] for i in first], [sets[i] for i in second], threshold)
        if diagonal:
            np.fill_diagonal(similar, False)
        both = np.zeros((len(ids), len(ids)), bool)
        both[np.ix_(first, second)] = similar
        both |= both.T
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[linked(both)]), pa.array((both @ copies.astype(np.float64)).astype(np.int64))], ["a", "b", "links"])


def blocks_of(candidates: DataFrame) -> DataFrame:
    """Candidates (doc_id, copies, n, component), their component's number of blocks, and the block of each."""
    count = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)
    sizes = candidates.groupBy("component").agg(F.ceil(count).alias("blocks"))
    return candidates.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))


def exact_links(documents: DataFrame, blocked: DataFrame, width: int, threshold: float, across: bool = True) -> DataFrame:
    """Links between the texts of ``blocks_of``, compared in cells of two blocks at most.

    Each pair of a component's blocks is a cell of its own; without
    ``across``, texts are compared within their block alone.
    """
    rows = documents.select("doc_id", "text").join(blocked, "doc_id")
    others = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1) if across else F.array("block")
    cells = rows.select("doc_id", "text", "copies", "component", "block", F.explode(others).alias("other")).select(
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
        "doc_id", "copies", (F.col("block") <= F.col("other")).alias("left"), "text",
    )
    return cells.repartition("cell").sortWithinPartitions("cell", "doc_id").mapInArrow(
        partial(compare_cells, width=width, threshold=threshold), "a bigint, b bigint, links bigint"
    )


def classes_of(documents: DataFrame, candidates: DataFrame, width: int, threshold: float) -> DataFrame:
    """Edges (a, b) that connect exactly the candidates which links connect, without counting all links.

    Texts are first compared within their blocks. Where a component has
    several, one text of each class found so far is compared with those of
    other blocks, which joins a large group of copies at once. Only components
    that still fall apart are compared in full.
    """
    blocked = cut_lineage(blocks_of(candidates), "blocks")
    near = cut_lineage(exact_links(documents, blocked, width, threshold, across=False).select("a", "b"), "links")
    large = blocked.where("blocks > 1")
    if large.isEmpty():
        return near
    firsts = large.join(near.where("a = b").select(F.col("a").alias("doc_id")), "doc_id", "left_semi").drop("blocks", "block")
    near = near.union(cut_lineage(exact_links(documents, blocks_of(firsts), width, threshold).select("a", "b"), "links"))
    joined = components(near).withColumnRenamed("component", "class")
    classes = large.join(joined, F.col("doc_id") == F.col("vertex"), "left").select("component", F.coalesce("class", "doc_id").alias("class"))
    apart = classes.groupBy("component").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first < last")
    rest = cut_lineage(large.join(apart, "component", "left_semi"), "blocks")
    return near if rest.isEmpty() else near.union(exact_links(documents, rest, width, threshold).select("a", "b"))


def similar_texts(documents: DataFrame, width: int, threshold: float, recall: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Which text each document has (doc_id, same, n), the different texts, and those that may be similar, by component."""
    signed = documents.select("doc_id", "text").mapInArrow(partial(signatures, width=width), "doc_id bigint, n bigint, same bigint, tokens array<int>")
    signed = cut_lineage(signed, "signatures")
    members = signed.select("doc_id", F.when(F.col("n") > 0, F.col("same")).alias("same"), "n").distinct()
    texts = members.where("same is not null").groupBy("same", "n").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))
    texts = cut_lineage(texts, "texts")
    tokens = cut_lineage(signed.join(texts.select(F.col("text_id").alias("doc_id"), "same", "n"), ["doc_id", "same", "n"], "left_semi").select("doc_id", "tokens").dropDuplicates(["doc_id"]), "tokens")
    # Of TOKENS tokens, a pair at the threshold shares far more than this but for one case in thousands.
    found = components(chosen_paths(tokens, threshold - 0.2, runs_for(recall, threshold)))
    candidates = found.join(texts.select(F.col("text_id").alias("vertex"), "copies", "n"), "vertex").withColumnRenamed("vertex", "doc_id")
    return members, texts, candidates


def jaccard_join(documents: DataFrame, width: int = 5, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    ``n_links`` counts the other documents whose word shingles have at least
    the threshold's Jaccard similarity with this one's, copies included. A
    pair at the threshold is found with a chance of ``recall`` at least; more
    similar ones, and those linked through others, hardly ever escape.
    Documents connected by links form a class, named by its smallest id. Null
    texts and texts without words have no links. Rows that repeat an id count
    as one document.
    """
    members, texts, candidates = similar_texts(documents, width, threshold, recall)
    exact = cut_lineage(exact_links(documents, blocks_of(candidates), width, threshold), "links")
    links = exact.groupBy("a").agg(F.sum("links").alias("links"))
    classes = components(exact).join(links, F.col("vertex") == F.col("a")).select(F.col("vertex").alias("text_id"), "component", "links")
    by_text = texts.join(classes, "text_id", "left").select("same", "n", "text_id", "component", "copies", "links")
    return members.join(by_text, ["same", "n"], "left").select(
        "doc_id",
        F.coalesce("component", "text_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )


def without_near_duplicates(documents: DataFrame, width: int = 5, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """The documents, of each class of ``jaccard_join`` only the one with the smallest id; all columns stay as they are.

    Rows without an id stay, and so do rows that repeat the id of one that stays.
    """
    members, texts, candidates = similar_texts(documents, width, threshold, recall)
    classes = components(classes_of(documents, candidates, width, threshold))
    # A text's first document stands for it unless its class has a smaller id.
    kept = texts.join(classes, F.col("text_id") == F.col("vertex"), "left").where("component is null or component = text_id")
    dropped = members.where("same is not null").join(kept.select(F.col("text_id").alias("doc_id")), "doc_id", "left_anti").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def jaccard_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return jaccard_join(read_table(spark, folder, "documents"))
