"""Spelling variants: words that differ from a commoner word by one letter.

Words that one edit apart are found without comparing all pairs. The shorter
word of a pair (or, of equal length, the first in order) is cut into two
disjoint chunks. One edit touches only one of them, so the other still stands
in the longer word, moved by one place at most. The longer word therefore
contributes the grams it has at the chunks' places, and an equi-join of
chunks and grams gives the candidates, which are then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recolens.session import cut_lineage

LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")  # A to Z and U+00C0 to U+00FF, as UTF-8
FLUSH = 500_000  # different words that a task holds before it passes their counts on
LONG_TEXT = 1 << 22


def runs(text: str | None) -> Counter:
    """How often each run of letters occurs; only A to Z are made small."""
    data = (text or "").encode(errors="replace").lower()
    if len(data) < LONG_TEXT:
        return Counter(LETTERS.findall(data))
    return Counter(m[0] for m in LETTERS.finditer(data))


def count_words(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Words of at least ``least`` letters and how often they occur, summed within a task as far as memory allows."""
    total: Counter = Counter()

    def flush() -> pa.RecordBatch:
        words = [(run.decode(), n) for run, n in total.items()]
        total.clear()
        words = [(word, n) for word, n in words if len(word) >= least]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text").to_pylist():
            total.update(runs(text))
            if len(total) > FLUSH:
                yield flush()
    yield flush()


def words_of(documents: DataFrame, least_letters: int = 5, least_uses: int = 3) -> DataFrame:
    """word and n, its number of occurrences, of all words in ``text`` that are long and common enough.

    A word is a run of the letters A to Z and U+00C0 to U+00FF, with A to Z
    made small. Null texts have none.
    """
    counted = documents.select("text").mapInArrow(partial(count_words, least=least_letters), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of words that differ by exactly one inserted, deleted or replaced letter, each pair once."""
    sized = words.select("word", F.char_length("word").alias("length"))
    part = lambda length, side, at, size: F.struct(length.alias("length"), F.lit(side).alias("side"), F.substring("word", at + 1, size).alias("part"))
    half = lambda length: F.floor(length / 2).cast("int")

    own = F.col("length")
    chunks = sized.select(F.col("word").alias("a"), F.explode(F.array(part(own, 0, F.lit(0), half(own)), part(own, 1, half(own), own - half(own)))).alias("key"))
    grams = []
    for longer in (0, 1):  # by how much this word is longer than the other one
        other = F.col("length") - longer
        for shift in range(longer + 1):
            grams += part(other, 0, F.lit(shift), half(other)), part(other, 1, half(other) + shift, other - half(other))
    grams = sized.select(F.col("word").alias("b"), F.col("length").alias("own"), F.explode(F.array(*grams)).alias("key"))
    on = ["length", "side", "part"]
    pairs = chunks.select("a", "key.*").join(grams.select("b", "own", "key.*"), on).where((F.col("own") > F.col("length")) | (F.col("a") < F.col("b")))
    return pairs.where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """For each word that has a form, the end of the chain of forms that starts there, as (word, root).

    A form is at least twice as common as its word, so chains are short and
    free of circles. Every round doubles the way that is covered.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each word (word, n) with its near words and the form it is a variant of.

    Two words are near if one letter inserted, deleted or replaced turns one
    into the other. ``form`` is a word's most common near word (ties: the
    first in code-point order) if that is at least twice as common, else
    null; ``form_n`` is its count. ``root`` is where a chain of forms ends,
    the word itself if it has none. ``n_near`` counts the near words. Words
    must be different; null ones take no part.
    """
    words = cut_lineage(words.select("word", "n").where("word is not null"), "words")
    pairs = cut_lineage(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "a"))
    counted = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    best = counted.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("best"))
    common = -F.col("best.less") >= 2 * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.b")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")
    )
    found = cut_lineage(found, "forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
