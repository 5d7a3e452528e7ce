"""Mixing sources to target weights.

The words of each source are packed, document after document, into blocks of
a fixed length. The mix is a list of slots, dealt over output shards: each
shard draws how many of its slots every source fills. The slots of a source
run through its blocks in a pseudorandom order, pass after pass, so that a
block comes back only when all others of its source were used as often; slots
and blocks meet in a join on the block's index. Nothing but one row per
source, and one per source and shard, is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolens.llm.tables import read_table
from recolens.llm.textarrays import few_rows, mix, word_blocks
from recolens.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENTS_PER_GROUP = 20_000
SLOTS_PER_SHARD = 20_000


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> dict[str | None, float]:
    """Words that each source should give.

    The sources share the sum of all sizes by weight. Weights repeat over the
    sources by code point, null last. No source gives more than ``most``
    times its size; what it would give beyond is shared by the others.
    """
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    open_, found, left = set(order), {}, float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = [s for s in order if s in open_ and unit * weight[s] > most * sizes[s]]
        if not over:
            return found | {s: unit * weight[s] for s in open_}
        for s in over:
            found[s] = float(most * sizes[s])
            left -= found[s]
            open_.remove(s)
    return found


def draw_shards(slots: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    """For each shard in turn, how many of its slots every source fills.

    Counts are multinomial with the chances of what each source still has to
    give; a source never gives more than that, so all come out as planned.
    """
    rng, left = np.random.default_rng(seed), slots.astype(np.int64)
    while (total := int(left.sum())) > 0:
        need, counts = min(SLOTS_PER_SHARD, total), np.zeros_like(left)
        while (missing := need - int(counts.sum())) > 0:
            rest = left - counts
            counts += np.minimum(rest, rng.multinomial(missing, rest / rest.sum()))
        left = left - counts
        yield counts


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each index in a pseudorandom permutation of range(size) chosen by ``key``.

    A four-round Feistel network permutes the next power of four; places
    beyond ``size`` are permuted again until they fall inside.
    """
    half = ((np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], low[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + k + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, block_words: int = 128, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in the mix, and the mix itself.

    The first table has a row per document: row, doc_id, source, size (words),
    source_size and target. The second has a row for every piece of a document
    in a slot: shard, slot, pass (0 is the first use of a block), row, doc_id,
    from_word and n_words. Null and empty texts have no words and no pieces.
    Repeated rows are documents of their own. The same rows give the same mix.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = cut_lineage(documents.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")).withColumn("row", F.monotonically_increasing_id()), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()  # one row per source
    sizes = {r["source"]: r["size"] for r in totals}
    target = targets(sizes, weights, most)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    blocks = np.array([-(-sizes[s] // block_words) for s in order])
    slots = np.array([round(target[s] * b / sizes[s]) if b else 0 for s, b in zip(order, blocks)])
    sources = spark.createDataFrame(
        [(i, s, int(sizes[s]), float(target[s]), int(b)) for i, (s, b) in enumerate(zip(order, blocks))],
        "source_number int, source string, source_size bigint, target double, blocks bigint",
    )
    placed = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])

    # Where each document starts among the words of its source: sums over groups of documents, then within a group.
    groups = max(1, -(-sum(r["n"] for r in totals) // DOCUMENTS_PER_GROUP))
    grouped = placed.where("size > 0").withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    before = Window.partitionBy("source_number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    bases = grouped.groupBy("source_number", "group").agg(F.sum("size").alias("words")).withColumn("base", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    within = Window.partitionBy("source_number", "group").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("size").over(within), F.lit(0))
    starts = grouped.join(bases, ["source_number", "group"]).withColumn("start", start)
    pieces = starts.withColumn("block", F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))))
    begin = F.greatest(F.lit(0), F.col("block") * block_words - F.col("start"))
    end = F.least("size", (F.col("block") + 1) * block_words - F.col("start"))
    pieces = pieces.select("source_number", "block", "row", "doc_id", begin.alias("from_word"), (end - begin).alias("n_words"))

    dealt, given = [], np.zeros_like(slots)
    for shard, counts in enumerate(draw_shards(slots, seed)):
        dealt += [(shard, i, int(given[i]), int(n), int(blocks[i])) for i, n in enumerate(counts) if n]
        given = given + counts
    shards = spark.createDataFrame(dealt, "shard int, source_number int, first bigint, n bigint, blocks bigint")

    @F.pandas_udf("bigint")
    def block_of(index: pd.Series, size: pd.Series, source: pd.Series, turn: pd.Series) -> pd.Series:
        key = mix((source.to_numpy(np.int64) * 1_000_003 + turn.to_numpy(np.int64) * 7_919 + seed).astype(np.uint64))
        return pd.Series(permute(index.to_numpy(np.int64), size.to_numpy(np.int64), key))

    slot_rows = shards.repartition("shard", "source_number").withColumn("slot", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)))
    slot_rows = slot_rows.withColumn("pass", F.expr("slot div blocks")).withColumn("block", block_of(F.col("slot") % F.col("blocks"), "blocks", "source_number", "pass"))
    # The planner takes the slots for as small as the shards they are listed from; they grow with the documents.
    mixed = slot_rows.select("shard", "source_number", "slot", "pass", "block").hint("merge").join(pieces, ["source_number", "block"])
    return placed, mixed


def cut_pieces(text: str, pieces: list[dict]) -> str:
    """The words of a text that the pieces name, with the white space between them; gaps become line breaks."""
    starts = next(word_blocks(pa.array([text], pa.string())))
    data, runs = starts.data, []
    for piece in sorted(pieces, key=lambda x: x["from_word"]):
        if runs and runs[-1][1] == piece["from_word"]:
            runs[-1][1] += piece["n_words"]
        else:
            runs.append([piece["from_word"], piece["from_word"] + piece["n_words"]])
    if runs and runs[0][0] == 0 and runs[0][1] >= len(starts.start):
        return text
    return "\n".join(data[starts.start[a] : starts.end[min(b, len(starts.end)) - 1]].tobytes().decode() for a, b in runs if a < len(starts.start))


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix as documents: for each pass over a source, what it takes of each document, with all columns.

    A pass that takes a whole document gives its text unchanged. A column
    ``n_chars`` is brought up to date. Rows that share a ``doc_id`` each get
    the pieces of all of them.
    """
    _, mixed = mix_sources(documents, **settings)
    taken = mixed.groupBy("doc_id", "pass").agg(F.collect_list(F.struct("from_word", "n_words")).alias("__pieces")).drop("pass")
    # Whole texts meet in as many tasks as the session has partitions: merged by size, a task would hold too many of them.
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = documents.where("text is not null").repartition(n, "doc_id").join(taken, "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            at, n = batch.schema.get_field_index("text"), batch.schema.get_field_index("n_chars")
            texts = [cut_pieces(*x) for x in zip(batch.column("text").to_pylist(), batch.column("__pieces").to_pylist())]
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            if n >= 0:
                batch = batch.set_column(n, batch.schema.field(n), pa.array([len(x) for x in texts]).cast(batch.schema.field(n).type))
            yield batch.drop_columns(["__pieces"])

    return joined.select(*documents.columns, "__pieces").mapInArrow(cut, documents.schema)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its size and its source's size and target."""
    placed, mixed = mix_sources(read_table(spark, folder, "documents"))
    taken = mixed.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return placed.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
