"""Removal of strings that documents with smaller ids also hold, by sorting suffixes.

Sorting every suffix of a corpus would move many times its size, so only
suffixes at anchors are sorted. The anchor of a window of ``length`` bytes is
the run of GRAM bytes in it with the lowest hash, those that begin with a space first. Equal
windows have equal anchors, and neighbouring windows mostly share one.

1. Texts that are whole copies of an earlier one need no search, and windows
   whose anchor stands in one document alone are not repeated.
2. The suffixes that start at the remaining anchors, each with the bytes
   before it that its windows reach back to, are dealt into ranges by splitters
   that Spark samples, and each range is sorted.
3. A range is compared block by block. Neighbours in the sorted order share
   their longest beginnings; the bytes before the anchors are sorted backwards
   in the same way. Both orders together tell equal windows.
4. Suffixes with one anchor can reach beyond a block. What a block cannot
   decide by itself, at most one document for each different window at its two
   ends, is compared with what the other blocks left open.

Hashes only choose what is compared; windows are compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolens.llm.repeated_passages import listed_values, spread
from recolens.llm.tables import read_table
from recolens.llm.textarrays import BLOCK_BYTES, mix, text_buffers
from recolens.session import cut_lineage

GRAM = 16
BLOCK_SUFFIXES = 20_000
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3

ANCHORS = "key bigint, doc_id bigint, run bigint"
SUFFIXES = "suffix binary, before binary, doc_id bigint, version bigint, start int"
FOUND = "key bigint, window binary, doc_id bigint, version bigint, first int, n int"


def blocks(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Whole texts of a column, about BLOCK_BYTES at a time: their places, bytes, and where each text starts (and the last ends)."""
    offsets, data = text_buffers(column)
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield slice(at, to), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM (a power of two) bytes at every place."""
    h, size = _CODES[data], 1
    while size < GRAM:
        h = h[:-size] * np.uint64(pow(_BASE, size, 2**64)) + h[size:]
        size *= 2
    return mix(h)


def anchored(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: hash of its gram, text, first window, number of windows, and how far in the anchor is."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    hashes = gram_hashes(data)
    inner = data[: len(hashes)] > 0x20  # not the space before a word
    place = np.arange(len(hashes), dtype=np.uint64)
    lowest = (hashes >> np.uint64(33) | inner.astype(np.uint64) << np.uint64(31)) << np.uint64(32) | place
    width, size = length - GRAM + 1, 1
    while 2 * size <= width:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
    lowest = np.minimum(lowest[: len(lowest) - (width - size)], lowest[width - size :])
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(lowest)]
    window = np.flatnonzero(np.arange(len(lowest)) + length <= starts[1:][text])
    anchor, text = (lowest[window] & np.uint64(2**32 - 1)).astype(np.int64), text[window]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(text) != 0)))) if len(window) else window
    return hashes[anchor[new]].view(np.int64), text[new], window[new], np.diff(np.append(new, len(window))), anchor[new] - window[new]


def groups_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups of equal neighbours begin, and the group of each."""
    new = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
    return np.flatnonzero(new), np.cumsum(new) - 1


def anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Anchors and their runs, packed as start, number of windows, place of the anchor, and whether the anchor is known to be repeated.

    Anchors that several documents of a block share need no comparison with
    others. They are dealt out evenly, and one witness without a run tells
    the other blocks. So a very common passage is no special load.
    """
    for batch in batches:
        for rows, data, starts in blocks(batch.column("text")):
            key, text, first, n, place = anchored(data, starts, length)
            if not len(key):
                continue
            doc = batch.column("doc_id")[rows].to_numpy()[text]
            run = (first - starts[text]) << 13 | n << 7 | place << 1
            order = np.argsort(key, kind="stable")
            key, doc, run = key[order], doc[order], run[order]
            begin, group = groups_of(key)
            several = np.minimum.reduceat(doc, begin) != np.maximum.reduceat(doc, begin)
            known, witness = several[group], key[begin[several]]
            spread_out = mix(key.view(np.uint64) + run.astype(np.uint64) * np.uint64(_BASE)).view(np.int64)
            key, run = np.where(known, spread_out, key), run | known
            columns = [np.concatenate(x) for x in ((key, witness), (doc, np.zeros(len(witness), np.int64)), (run, np.full(len(witness), -1)))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc_id", "run"])


def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of anchors sorted by key, the runs of those that stand in several documents."""

    def chosen(key: np.ndarray, doc: np.ndarray, run: np.ndarray) -> pa.RecordBatch:
        begin, group = groups_of(key)
        several = (np.minimum.reduceat(doc, begin) != np.maximum.reduceat(doc, begin)) | (np.minimum.reduceat(run, begin) < 0)
        kept = (several[group] | (run & 1 == 1)) & (run >= 0)
        return pa.RecordBatch.from_arrays([pa.array(doc[kept]), pa.array(run[kept])], ["doc_id", "run"])

    rest = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        rest = [np.concatenate(x) for x in zip(rest, (batch.column(c).to_numpy() for c in ("key", "doc_id", "run")))]
        cut = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0  # the last group may go on
        if cut:
            yield chosen(*(x[:cut] for x in rest))
            rest = [x[cut:] for x in rest]
    if len(rest[0]):
        yield chosen(*rest)


def binary(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """Byte ranges of ``data`` as an Arrow column."""
    offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[spread(start, size)]))])


def suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The suffix at each listed anchor as far as its windows reach, and the bytes before it."""
    for batch in batches:
        for rows, data, starts in blocks(batch.column("text")):
            runs, text = listed_values(batch.column("runs")[rows])
            first, n, place = runs >> 13, runs >> 7 & 63, runs >> 1 & 63
            inside = first + n - 1 + length <= np.diff(starts)[text]  # rows that share an id share its runs
            first, n, place, text = (x[inside] for x in (first, n, place, text))
            for at in range(0, len(first), 100_000):
                part = slice(at, at + 100_000)
                begin = starts[text[part]] + first[part]
                ids, versions = (batch.column(c)[rows].take(pa.array(text[part])) for c in ("doc_id", "version"))
                anchor, size = begin + place[part], n[part] - 1 + length - place[part]
                columns = [binary(data, anchor, size), binary(data, begin, place[part]), ids, versions, pa.array(first[part].astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["suffix", "before", "doc_id", "version", "start"])


def padded(column: pa.Array, width: int, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of ``width`` bytes, zeros behind, and their lengths."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data, size = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), np.diff(offsets)
    table = np.zeros((len(size), width), np.uint8)
    row, at = np.repeat(np.arange(len(size)), size), spread(np.zeros(len(size), np.int64), size)
    table[row, np.repeat(size, size) - 1 - at if backwards else at] = data[offsets[0] : offsets[-1]]
    return table, size


def multikey_order(table: np.ndarray) -> np.ndarray:
    """Order of the rows, sorted eight bytes at a time; only rows that are still equal go on to the next eight."""
    digits = table.view(">u8").astype(np.uint64)
    order, tied, group = np.arange(len(table)), np.arange(len(table)), np.zeros(len(table), np.int64)
    for digit in range(digits.shape[1]):
        value = digits[order[tied], digit]
        inner = np.lexsort((value, group))
        order[tied], value, group = order[tied][inner], value[inner], group[inner]
        new = np.concatenate(([True], (value[1:] != value[:-1]) | (group[1:] != group[:-1])))
        alone = new & np.append(new[1:], True)
        tied, group = tied[~alone], np.cumsum(new)[~alone]
        if not len(tied):
            break
    return order


def shared(table: np.ndarray) -> np.ndarray:
    """How many bytes each row has in common with the row before it, from the first byte on."""
    differs = np.ones((len(table), table.shape[1] + 1), bool)
    differs[1:, :-1] = table[1:] != table[:-1]
    common = differs.argmax(axis=1)
    common[:1] = 0
    return common


def compare_block(block: pa.Table, length: int) -> pa.RecordBatch:
    """Windows of sorted suffixes that also stand in a smaller document, as ranges, and those that other blocks have to decide."""
    suffix, before = block["suffix"].combine_chunks(), block["before"].combine_chunks()
    doc, version, start = (block[c].to_numpy() for c in ("doc_id", "version", "start"))
    reach = length - GRAM + 1
    right, right_size = padded(suffix, length)
    left, left_size = padded(before, -(-reach // 8) * 8, backwards=True)
    right_common, left_order = shared(right), multikey_order(left)
    left_common, left_class = shared(left[left_order]), np.zeros(len(doc), np.int64)
    gram = np.cumsum(right_common < GRAM)
    at_end = (gram == gram[0]) | (gram == gram[-1])

    # By the window's place in its run: 1 for one that is repeated, 2 for one left open.
    state = np.zeros((len(doc), reach + 1), np.int8)
    for back in range(reach):  # windows that begin this many bytes before their anchor
        row = np.flatnonzero((left_size >= back) & (right_size >= length - back))
        if not len(row):
            continue
        left_class[left_order] = np.cumsum(left_common < back)
        key = np.cumsum(right_common < length - back)[row] << 32 | left_class[row]
        order = np.argsort(key, kind="stable")
        row = row[order]
        begin, group = groups_of(key[order])
        later = doc[row] > np.minimum.reduceat(doc[row], begin)[group]
        state[row, left_size[row] - back] = np.where(later, 1, np.where(at_end[row], 2, 0))

    edge = np.diff((state == 1).astype(np.int8), axis=1, prepend=0)
    row, first = np.nonzero(edge == 1)
    n = np.nonzero(edge == -1)[1] - first
    open_row, open_at = np.nonzero(state == 2)
    whole = np.concatenate([left[:, ::-1], right], axis=1)  # the bytes before an anchor end where its suffix begins
    begin = open_row * whole.shape[1] + left.shape[1] - left_size[open_row] + open_at
    windows = binary(whole.ravel(), begin, np.full(len(begin), length))
    rows = np.concatenate([row, open_row])
    spread_out = mix(doc[row].astype(np.uint64) * np.uint64(_BASE) + (start[row] + first).astype(np.uint64)).view(np.int64)
    columns = [
        pa.array(np.concatenate([spread_out, np.zeros(len(open_row), np.int64)])),
        pa.concat_arrays([pa.nulls(len(row), pa.binary()), windows]),
        pa.array(doc[rows]), pa.array(version[rows]),
        pa.array((start[rows] + np.concatenate([first, open_at])).astype(np.int32)),
        pa.array(np.concatenate([n, np.ones(len(open_row), np.int64)]).astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["key", "window", "doc_id", "version", "first", "n"])


def compare(batches: Iterator[pa.RecordBatch], length: int, size: int) -> Iterator[pa.RecordBatch]:
    """``compare_block`` over a sorted range, at most twice ``size`` suffixes at a time."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            kept.append(batch.slice(at, size))
            if sum(x.num_rows for x in kept) >= size:
                yield compare_block(pa.Table.from_batches(kept), length)
                kept = []
    if kept:
        yield compare_block(pa.Table.from_batches(kept), length)


def cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each text outside its repeated windows."""
    for batch in batches:
        for rows, data, starts in blocks(batch.column("text")):
            found, text = listed_values(batch.column("found")[rows])
            versions, first, n = (found.field(c).to_numpy() for c in ("version", "first", "n"))
            own = versions == batch.column("version")[rows].to_numpy()[text]
            begin = starts[text[own]] + first[own]
            edge = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + n[own] - 1 + length, minlength=len(data) + 1)
            gone = np.cumsum(edge)[: len(data)] > 0
            opens = gone & np.concatenate(([True], ~gone[:-1])) if len(data) else gone
            opens[starts[:-1][starts[:-1] < len(data)]] |= gone[starts[:-1][starts[:-1] < len(data)]]
            kept, spans = (np.concatenate(([0], np.cumsum(x)))[starts] for x in (~gone, opens))
            size, left = np.diff(starts), pa.py_buffer(np.ascontiguousarray(data[~gone]))
            texts = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(kept.astype(np.int32)), left])
            columns = [batch.column("doc_id")[rows], pa.array(size), pa.array(size - np.diff(kept)), pa.array(np.diff(spans)), texts]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Every document without the bytes that stand in a string of ``length`` bytes which a document with a smaller id also holds.

    Strings are judged on the texts as given, as UTF-8. Columns: doc_id,
    n_bytes, n_removed, n_spans (stretches removed) and kept (the remaining
    bytes, which can begin or end within a character). Null texts are empty.
    Rows that share an id take nothing from each other, and rows without one
    stay whole and take nothing from others.
    """
    if not 2 * GRAM <= length < GRAM + 63:
        raise ValueError(f"length must lie between {2 * GRAM} and {GRAM + 62}")
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    digests = texts.where("doc_id is not null and octet_length(text) > 0").select("doc_id", "version", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = cut_lineage(digests.join(firsts, "digest").where("doc_id > first").select("doc_id", "version").distinct(), "copies")
    own = ["doc_id", "version"]
    originals = texts.join(copies, own, "left_anti")

    runs = originals.where("doc_id is not null").select("doc_id", "text").mapInArrow(partial(anchors, length=length), ANCHORS)
    runs = runs.repartition("key").sortWithinPartitions("key").mapInArrow(repeated, "doc_id bigint, run bigint")
    suspect = cut_lineage(runs.groupBy("doc_id").agg(F.collect_list("run").alias("runs")), "repeated-anchors")

    # One exchange of the texts serves both the suffixes and the cutting.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = originals.repartition(partitions, "doc_id")
    listed = dealt.join(suspect, "doc_id", "left").select("doc_id", "version", "text", F.coalesce("runs", F.array().cast("array<bigint>")).alias("runs"))
    sorted_suffixes = listed.mapInArrow(partial(suffixes, length=length), SUFFIXES)
    sorted_suffixes = sorted_suffixes.repartitionByRange(partitions, "suffix", "before", "doc_id").sortWithinPartitions("suffix")
    found = sorted_suffixes.mapInArrow(partial(compare, length=length, size=BLOCK_SUFFIXES), FOUND)
    least = F.min("doc_id").over(Window.partitionBy("key", "window"))
    found = found.withColumn("least", least).where("window is null or doc_id > least")
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("version", "first", "n")).alias("found"))
    none = F.array().cast("array<struct<version: bigint, first: int, n: int>>")
    marked = dealt.join(found, "doc_id", "left").select("doc_id", "version", "text", F.coalesce("found", none).alias("found"))
    searched = marked.mapInArrow(partial(cut, length=length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")

    size, long_enough = F.octet_length("text").cast("bigint"), F.octet_length("text") >= length
    whole = texts.join(copies, own, "left_semi").select(
        "doc_id", size.alias("n_bytes"), F.when(long_enough, size).otherwise(0).alias("n_removed"),
        F.when(long_enough, 1).otherwise(0).cast("bigint").alias("n_spans"), F.when(long_enough, F.lit("")).otherwise(F.col("text")).cast("binary").alias("kept"),
    )
    return searched.union(whole)


def repeated_strings_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes each document loses to strings of earlier ones, and a fingerprint of what it keeps."""
    kept = remove_repeated_strings(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
