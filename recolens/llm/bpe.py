"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that stand side by side inside no token of the
vocabulary can never end up in one token, so a text may be cut between them.
The operator cuts each word at those places, encodes the fragments on their
own and puts the ids together again. Fragments are short and come back often,
so each is merged once per worker and then looked up.

The tokenizer is a ``tokenizers`` JSON file of the kind with word ends: BPE
merges over byte characters, ``</w>`` on the last one of a word, texts in
small letters and composed form, white space dropped.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from recolens.llm.tables import read_table

WORD_END = "</w>"
CACHED_WORDS = 600_000
BLOCK_TEXTS = 256
SHORT = 500
NEVER = (1 << 60, -1)
ENCODED = "doc_id bigint, n_tokens bigint, ids array<int>"


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary(dict):
    """Token ids of words as they stand between white space, filled in as words are met.

    Ids are kept as the bytes of 32-bit integers: texts join them at once, and
    they give the garbage collector nothing to walk through.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.library = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        ids = spec["model"]["vocab"]
        self.characters = byte_characters()
        self.alphabet = {end: {c: ids[c + end] for c in self.characters} for end in ("", WORD_END)}
        self.tokens = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.find_pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.inner = {pair for token in ids for pair in self.neighbours(self.symbols(token))}
        self.fragments: dict[tuple[int, ...], bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def symbols(self, token: str) -> list[int]:
        """Ids of the single bytes of a vocabulary token."""
        if not token.endswith(WORD_END) or token == WORD_END:
            return [self.alphabet[""][c] for c in token if c in self.alphabet[""]]
        *start, last = token.removesuffix(WORD_END)
        return [self.alphabet[""][c] for c in start] + [self.alphabet[WORD_END][last]]

    @staticmethod
    def neighbours(symbols: list[int]) -> Iterator[tuple[int, int]]:
        return zip(symbols, symbols[1:])

    def split(self, word: str) -> list[str]:
        """Pieces that the tokenizer encodes apart, in byte characters.

        Characters from U+0370 on are left to the library, whose Unicode
        tables may be newer or older than Python's.
        """
        if not word.isascii():
            if max(word) >= "\u0370":
                normal = self.library.normalizer.normalize_str(word)
                return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
            word = "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        else:
            word = word.lower()
            if word.isprintable():
                return self.find_pieces(word)
        return ["".join([self.characters[b] for b in piece.encode()]) for piece in self.find_pieces(word)]

    def __missing__(self, word: str) -> bytes:
        """Ids of a word that was not met before (or not lately)."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self.pieces.clear()
            self.fragments.clear()
        found = b""
        for piece in self.split(word):
            if (ids := self.pieces.get(piece)) is None:
                ids = self.pieces[piece] = self.encode_piece(piece)
            found += ids
        self[word] = found
        return found

    def encode_piece(self, piece: str) -> bytes:
        """Cut a piece at its forced boundaries, encode the fragments and put them together."""
        ids = self.symbols(piece + WORD_END)
        cuts = [i for i, pair in enumerate(self.neighbours(ids), 1) if pair not in self.inner]
        out = []
        for start, end in zip([0, *cuts], [*cuts, len(ids)]):
            fragment = tuple(ids[start:end])
            if (merged := self.fragments.get(fragment)) is None:
                merged = self.fragments[fragment] = array("I", self.merge(list(fragment))).tobytes()
            out.append(merged)
        return b"".join(out)

    def merge(self, ids: list[int]) -> list[int]:
        """Merge neighbours by rank, leftmost first, until no merge applies."""
        n, merges = len(ids), self.merges
        if n <= SHORT:  # for a few symbols, searching a list beats keeping a heap
            found = [merges.get(pair, NEVER) for pair in self.neighbours(ids)]
            while found and (best := min(found)) is not NEVER:
                i = found.index(best)
                ids[i : i + 2] = best[1:]
                del found[i]
                if i:
                    found[i - 1] = merges.get((ids[i - 1], ids[i]), NEVER)
                if i < len(found):
                    found[i] = merges.get((ids[i], ids[i + 1]), NEVER)
            return ids
        heap = [(m[0], i, ids[i], ids[i + 1], m[1]) for i in range(n - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            _, i, left, right, new = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j] = new, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if m := merges.get((new, ids[k])):
                    heapq.heappush(heap, (m[0], i, new, ids[k], m[1]))
            if (h := before[i]) >= 0 and (m := merges.get((ids[h], new))):
                heapq.heappush(heap, (m[0], h, ids[h], new, m[1]))
        return [x for x in ids if x >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers; the strings of special tokens stand for those tokens."""
        if not self.special or not self.special_pattern.search(text):
            return b"".join(map(self.__getitem__, words_of(text)))
        parts = self.special_pattern.split(text)
        return b"".join(
            array("I", [self.special[part]]).tobytes() if i % 2 else b"".join(map(self.__getitem__, words_of(part)))
            for i, part in enumerate(parts)
        )


_SEPARATORS = re.compile("[\x1c-\x1f]")


def words_of(text: str) -> list[str]:
    """Runs without white space; the information separators, white space to Python alone, belong to words."""
    return re.findall(r"(?:[\x1c-\x1f]|\S)+", text) if _SEPARATORS.search(text) else text.split()


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's content, once per worker."""
    return Vocabulary(definition)


def encode(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Token ids of the texts of (doc_id, text) batches."""
    words = vocabulary(definition)
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_TEXTS):
            part = batch.slice(at, BLOCK_TEXTS)
            ids = [words.encode(text or "") for text in part.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            columns = [part.column("doc_id"), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), flat)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])


def decode(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Adds the text of the tokens to encoded batches: their strings, with a space between them."""
    tokens = vocabulary(definition).tokens
    for batch in batches:
        texts = [" ".join(map(tokens.__getitem__, ids or ())) for ids in batch.column("ids").to_pylist()]
        yield batch.append_column("text", pa.array(texts, pa.string()))


def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each document's ids, as little-endian 32-bit integers, and of its decoded text."""
    for batch in batches:
        ids, texts = batch.column("ids"), batch.column("text")
        flat, ends = np.asarray(ids.values, "<u4"), np.asarray(ids.offsets)
        columns = [
            batch.column("doc_id"), batch.column("n_tokens"),
            pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in texts.to_pylist()], pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def tokenizer_file(path: str | None = None) -> str:
    """Content of a tokenizer file, by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.

    It is read once where the job is started and travels to the tasks with
    the plan (1.7 MB), so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, n_tokens and token ids of every document; null and empty texts have no tokens.

    Texts are encoded whole, without any shuffle; other columns are ignored
    and repeated rows give a row each.
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))
    return documents.select("doc_id", "text").mapInArrow(lambda batches: encode(batches, definition.value), ENCODED)


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Adds the decoded ``text`` to the result of ``encode_documents``."""
    definition = encoded.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(lambda batches: decode(batches, definition.value), ENCODED + ", text string")


def round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with fingerprints of its ids and of the text they decode to.

    Encoding, decoding and fingerprints run one after the other on the same
    batch, so ids and decoded texts never leave the task.
    """
    definition = spark.sparkContext.broadcast(tokenizer_file())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return digest(decode(encode(batches, definition.value), definition.value))

    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return documents.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
