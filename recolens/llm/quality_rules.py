"""Quality rules: counts over each document, and lines that a host repeats across documents.

A page's navigation, licence and notice lines come back on many documents of
its host. The operator hashes every normalised line, counts on how many
different documents of the host it stands, takes out the lines above the
limit and rejects documents of which too little is left. Documents with the
same text count once, so a much copied article is not mistaken for
boilerplate; whether to drop copies is not decided here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolens.llm.tables import read_table
from recolens.llm.textarrays import mix, ranges_hash, repeats, word_blocks
from recolens.session import cut_lineage

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

# Normalised lines ignore case, the amount of white space and which digits stand where.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32
FOLD[ord("0") : ord("9") + 1] = ord("0")

PROFILE = (
    "doc_id bigint, host string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, signature bigint, lines array<struct<line bigint, number int, words int>>"
)


def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and line hashes of each document of (doc_id, host, text) batches."""
    for batch in batches:
        for w in word_blocks(batch.column("text"), FOLD):
            n, per_text = len(w.first) - 1, lambda flags, w=w: np.diff(np.concatenate(([0], np.cumsum(flags)))[w.text_start])
            inside = np.zeros(len(w.data) + 1, np.int8)
            inside[w.start] += 1
            np.subtract.at(inside, w.end, 1)
            in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
            raw = ranges_hash(w.data, w.start, w.end)  # counts compare words and lines as written
            exact = type(w)(w.rows, w.data, w.text_start, w.start, w.end, raw, w.first)
            grams, whole = exact.windows(3)
            at = np.flatnonzero(whole)
            found, _ = repeats(grams[at], w.row[at])
            covered = np.zeros(len(raw) + 3, np.int64)
            np.add.at(covered, at[found], 1)
            np.subtract.at(covered, at[found] + 3, 1)
            repeated = np.concatenate(([0], np.cumsum(np.cumsum(covered)[: len(raw)] > 0)))
            signature = ranges_hash(w.data, w.text_start[:-1], w.text_start[1:])  # equal for equal texts only

            # Lines: between line feeds and the borders of texts.
            feeds = np.flatnonzero(w.data == 0x0A)
            line_start = np.union1d(feeds + 1, w.text_start[:-1])
            line_start = line_start[line_start < len(w.data)]
            line_end = np.minimum(np.append(line_start[1:], len(w.data)), len(w.data))
            has_feed = (line_end > line_start) & (w.data[line_end - 1] == 0x0A) if len(line_start) else np.zeros(0, bool)
            first_word = np.searchsorted(w.start, np.append(line_start, len(w.data)))
            words = np.diff(first_word)
            text = np.searchsorted(w.text_start, line_start, "right") - 1
            number = np.arange(len(line_start)) - np.searchsorted(text, text)
            full = np.flatnonzero(words)
            line = ranges_hash(w.data, line_start[full], line_end[full] - has_feed[full])
            _, again = repeats(line, text[full])
            place = np.arange(len(w.hash)) - np.repeat(first_word[:-1], words)
            sums = np.zeros(len(w.hash) + 1, np.uint64)
            np.cumsum(mix(w.hash + place.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)), out=sums[1:])
            normal = mix((sums[first_word[1:]] - sums[first_word[:-1]])[full])
            offsets = np.searchsorted(text[full], np.arange(n + 1)).astype(np.int32)
            lines = pa.StructArray.from_arrays(
                [pa.array(normal.view(np.int64)), pa.array(number[full].astype(np.int32)), pa.array(words[full].astype(np.int32))],
                ["line", "number", "words"],
            )
            long = lambda x: pa.array(np.asarray(x).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[w.rows],
                    batch.column("host")[w.rows],
                    long(np.diff(w.first)),
                    long(per_text(in_word & ((w.data & 0xC0) != 0x80))),
                    long(per_text(SYMBOLS[w.data])),
                    long(np.bincount(text[full][again], minlength=n)),
                    long(np.diff(repeated[w.first])),
                    pa.array(signature.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), lines),
                ],
                ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "signature", "lines"],
            )


def quality_rules(
    documents: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_line_share: float = 0.005,
    min_line_documents: int = 10,
    min_left_percent: int = 30,
) -> DataFrame:
    """One row per document with its counts, the lines to take out and whether to keep it.

    * ``base_failed``: fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` percent of them in repeated three-word windows.
    * A line is taken out (``removed_lines``, line numbers from 0) if it
      stands on more than ``min_line_documents`` different documents of its
      host and on more than the share ``max_line_share`` of them.
    * ``kept``: false if ``base_failed``, or if less than ``min_left_percent``
      percent of the words are left without those lines.

    Null texts count as empty and fail. Documents without a host are one
    host. Repeated rows are each judged and give a row each.
    """
    rows = documents.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    stored = cut_lineage(rows.mapInArrow(profile, PROFILE).withColumn("host", F.coalesce("host", F.lit("\0"))).withColumn("row", F.monotonically_increasing_id()), "line-profile")
    lines = stored.select("row", "host", "signature", F.explode("lines").alias("x")).select("row", "host", "signature", "x.*")
    limits = stored.groupBy("host").agg(F.greatest(F.lit(min_line_documents), F.count_distinct("signature") * max_line_share).alias("most"))
    frequent = (
        lines.groupBy("host", "line", "signature").agg(F.lit(1).alias("one"))
        .groupBy("host", "line").agg(F.count("*").alias("documents"))
        .where(F.col("documents") > min_line_documents)
        .join(limits, "host").where(F.col("documents") > F.col("most")).select("host", "line")
    )
    removed = lines.join(frequent, ["host", "line"], "left_semi").groupBy("row").agg(
        F.sum("words").alias("removed_words"), F.array_sort(F.collect_list("number")).alias("removed_lines")
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return stored.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (100 * left >= min_left_percent * F.col("n_words"))).alias("kept"),
        left.alias("n_words_left"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )


def without_lines(text: str, removed: str) -> F.Column:
    """Column ``text`` without the lines whose numbers column ``removed`` lists."""
    kept = F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains(F.col(removed), i))
    return F.array_join(kept, "\n")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over every document."""
    return quality_rules(read_table(spark, folder, "documents"))
