"""Removal of passages that a corpus has held before.

A passage counts as repeated when a window of ``length`` words also starts
earlier in the corpus. Comparing all windows of all documents would move many
times the corpus through the network, so they are compared in two steps:

1. Every window has an anchor, the run of ANCHOR words in it with the lowest
   hash. Equal windows have equal anchors, and neighbouring windows mostly
   share one, so there are few. Windows whose anchor occurs once are unique.
2. The remaining windows are hashed to 128 bits, and the earliest place of each is found.
   All others repeat it, and their words go.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolens.llm.tables import read_table
from recolens.llm.textarrays import Words, wide_windows, word_blocks
from recolens.session import cut_lineage

ANCHOR = 8
SHARE, PARTS = 2_000, 256


def anchored_runs(w: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: the anchor's hash, the first window, and how many there are."""
    grams, _ = w.windows(ANCHOR)
    _, whole = w.windows(length)
    n, row = len(whole), w.row
    at, lowest = np.arange(n), grams[:n].copy()
    for shift in range(1, length - ANCHOR + 1):
        lower = grams[shift : shift + n] < lowest
        lowest[lower] = grams[shift : shift + n][lower]
        at[lower] = np.flatnonzero(lower) + shift
    windows = np.flatnonzero(whole)
    if not len(windows):
        return np.zeros(0, np.int64), windows, windows
    new = np.flatnonzero(np.concatenate(([True], (np.diff(at[windows]) != 0) | (np.diff(row[windows]) != 0))))
    return lowest[windows[new]].view(np.int64), windows[new], np.diff(np.append(new, len(windows)))


def anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Anchor, document, first window and number of windows of every run."""
    for batch in batches:
        for w in word_blocks(batch.column("text")):
            anchor, first, n = anchored_runs(w, length)
            text = w.row[first]
            ids = batch.column("doc_id")[w.rows].take(pa.array(text))
            start = (first - w.first[text]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), ids, pa.array(start), pa.array(n.astype(np.int32))], ["anchor", "doc_id", "start", "n"])


def spread(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each run, one run after the other."""
    ends = np.cumsum(n)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - n), n)


def listed_values(lists: pa.Array) -> tuple[np.ndarray | pa.StructArray, np.ndarray]:
    """Values of a list column, and the row each belongs to."""
    counts = np.diff(np.asarray(lists.offsets)) if lists.null_count == 0 else np.array([len(x) if x is not None else 0 for x in lists.to_pylist()])
    values = lists.flatten()
    return values if pa.types.is_struct(values.type) else np.asarray(values), np.repeat(np.arange(len(lists)), counts)


def listed(column: pa.Array, w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column for the texts of a block, and the text each belongs to."""
    return listed_values(column[w.rows])


def run_windows(w: Words, runs: pa.Array) -> np.ndarray:
    """Index of the first word of every window of the listed runs, each packed as start * 64 + n."""
    packed, text = listed(runs, w)
    return spread(w.first[text] + (packed >> 6), packed & 63)


def window_hashes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Both halves of the hash, and the place, of every window in the documents' runs."""
    for batch in batches:
        for w in word_blocks(batch.column("text")):
            at = run_windows(w, batch.column("runs"))
            halves = [pa.array(h[at].view(np.int64)) for h in wide_windows(w, length)]
            text = w.row[at]
            ids = batch.column("doc_id")[w.rows].take(pa.array(text))
            yield pa.RecordBatch.from_arrays([*halves, ids, pa.array((at - w.first[text]).astype(np.int32))], ["window", "check", "doc_id", "start"])


def cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The words of each document outside windows that stand in its runs and are not the first of their kind."""
    for batch in batches:
        for w in word_blocks(batch.column("text")):
            again = np.zeros(len(w.hash), bool)
            again[run_windows(w, batch.column("runs"))] = True
            start, text = listed(batch.column("first"), w)
            again[w.first[text] + start] = False
            edge = np.zeros(len(w.hash) + length, np.int32)
            edge[: len(again)] += again
            edge[length:] -= again
            removed = np.cumsum(edge)[: len(w.hash)] > 0
            # Kept words with one space after each, but for the last of a text.
            kept = np.flatnonzero(~removed)
            size = w.end[kept] - w.start[kept] + 1
            data = np.append(w.data, np.uint8(0x20))[np.minimum(spread(w.start[kept], size), len(w.data))]
            ends = np.cumsum(size)
            data[ends - 1] = 0x20
            per_text = np.searchsorted(kept, w.first)
            bounds = np.concatenate(([0], ends))[per_text]
            raw = data.tobytes()
            texts = [raw[a : max(a, b - 1)].decode() for a, b in zip(bounds, bounds[1:])]
            n = np.diff(w.first)
            columns = [batch.column("doc_id")[w.rows], pa.array(n), pa.array(n - np.diff(per_text)), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])


def with_repeated_anchor(runs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The runs whose anchor is in ``repeated`` (anchor, times), in any number of tasks for one anchor.

    Anchors that hold over a SHARE-th of all repeated runs, of which there can
    be no more than SHARE, are broadcast; their runs are dealt by document into PARTS parts.
    """
    total = repeated.agg(F.sum("times")).first()[0] or 0
    common = repeated.where(F.col("times") > total / SHARE).select("anchor", F.lit(PARTS).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    dealt = runs.join(F.broadcast(common), "anchor", "left").select(*runs.columns, part)
    parts = F.when(F.col("times") > total / SHARE, PARTS).otherwise(1)
    wanted = repeated.select("anchor", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    return dealt.join(wanted, ["anchor", "part"], "left_semi")


def remove_repeated_passages(documents: DataFrame, length: int = 20) -> DataFrame:
    """Every document without the words that stand in a repeated window of ``length`` words.

    A window is repeated if its words also start earlier: in a document with
    a smaller id, or further up in the same one. Windows are judged on the
    texts as given, not on what is left of them. Columns: doc_id, n_words,
    n_removed and text (the kept words, with one space between). Null texts
    have no words. Ids must be unique; rows that share one are judged as if
    each held the repeated windows of all.
    """
    if not ANCHOR <= length < ANCHOR + 63:
        raise ValueError(f"length must lie between {ANCHOR} and {ANCHOR + 62}")
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    runs = texts.mapInArrow(partial(anchors, length=length), "anchor bigint, doc_id bigint, start int, n int")
    repeated = cut_lineage(runs.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1"), "anchor-counts")
    packed = (F.col("start").cast("bigint") * 64 + F.col("n")).alias("run")
    suspect = cut_lineage(with_repeated_anchor(runs, repeated).select("doc_id", packed).groupBy("doc_id").agg(F.collect_list("run").alias("runs")), "repeated-anchors")

    # One exchange of the texts serves both the hashing and the cutting.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    joined = texts.repartition(partitions, "doc_id").join(suspect, "doc_id", "left")
    joined = joined.withColumn("runs", F.coalesce("runs", F.array().cast("array<bigint>")))
    windows = joined.mapInArrow(partial(window_hashes, length=length), "window bigint, check bigint, doc_id bigint, start int")
    first = windows.groupBy("window", "check").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("first.*")
    first = first.groupBy("doc_id").agg(F.collect_list("start").alias("first"))
    marked = joined.join(first, "doc_id", "left").withColumn("first", F.coalesce("first", F.array().cast("array<int>")))
    return marked.select("doc_id", "text", "runs", "first").mapInArrow(partial(cut, length=length), "doc_id bigint, n_words bigint, n_removed bigint, text string")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to repeated passages, and a fingerprint of what it keeps."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
