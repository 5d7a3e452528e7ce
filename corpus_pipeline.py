"""From raw documents to token ids: the stages of a training corpus, one after the other.

Each stage takes the session, the documents that the stage before it kept
and the folder of the source tables, and returns documents again; the last
one returns token ids. ``run`` stores what each stage returns before the next
begins, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recolens.llm.bpe import encode_documents
from recolens.llm.jaccard_join import without_near_duplicates
from recolens.llm.quality_classifier import keep_good, train
from recolens.llm.secret_scan import mask_secrets
from recolens.llm.source_mix import mixed_documents
from recolens.llm.tables import read_table
from recolens.session import cut_lineage


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, train(docs, read_table(spark, sf_dir, "labels")))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets, encoded ones too, in the texts."""
    return mask_secrets(docs)


def weighted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source as many words as its weight asks for."""
    return mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return encode_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", good_documents),
    ("near_duplicates", different_documents),
    ("secret_scan", masked_documents),
    ("source_mix", weighted_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
