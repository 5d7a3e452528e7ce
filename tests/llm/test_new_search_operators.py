"""Repeated strings, spelling variants and ranked search against brute force on made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from recolens.llm import ranked_search as ranking
from recolens.llm import repeated_strings as strings
from recolens.llm.ranked_search import ranked_search
from recolens.llm.repeated_strings import multikey_order, remove_repeated_strings
from recolens.llm.spelling_variants import spelling_variants, words_of

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up_texts() -> list[str | None]:
    """Random letters with shared passages, near copies, copies, long runs of one letter and odd texts."""
    rng = np.random.default_rng(8)
    draw = lambda n: "".join(rng.choice(list("abcdé 中\n\0"), n))
    passage, base = draw(90), draw(400)
    texts: list[str | None] = [None, "", " ", "short", "short", "y" * 3_000, "y" * 70, "ab" * 300]
    for i in range(60):
        text = draw(int(rng.integers(1, 400)))
        at = int(rng.integers(0, len(text)))
        texts.append(text[:at] + (passage if i % 2 else passage[i % 9 : 60]) + text[at:])
    for i in range(40):
        at = int(rng.integers(0, 400))
        texts.append(base[:at] + "#" + base[at + i % 2 :])
    return texts + [texts[20]] * 5 + [base]


@pytest.mark.parametrize("block", [20_000, 64])
def test_repeated_strings(spark, block, monkeypatch):
    monkeypatch.setattr(strings, "BLOCK_SUFFIXES", block)
    texts = made_up_texts()
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)] + [(None, texts[30], "x", 1, 2)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, key string, version int, first int").repartition(3)
    got = {r.doc_id: r for r in remove_repeated_strings(documents).collect()}
    assert len(got) == len(rows)
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = True
        seen |= set(windows)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if len(data) else 0
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(data), int(gone.sum()), spans, kept), i
    assert bytes(got[None].kept).decode() == texts[30]
    assert remove_repeated_strings(documents.where("false")).count() == 0


def test_rows_that_share_an_id_take_nothing_from_each_other(spark):
    a, b = ("".join(np.random.default_rng(i).choice(list("abcdef "), 200)) for i in (1, 2))
    rows = [(1, a), (1, a), (1, b + a), (2, "z" + b)]
    got = remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in got) == [(1, 200, 0), (1, 200, 0), (1, 400, 0), (2, 201, 200)]


def test_multikey_order_sorts_bytes():
    table = np.random.default_rng(3).integers(0, 2, (500, 24)).astype(np.uint8)
    assert [bytes(x) for x in table[multikey_order(table)]] == sorted(bytes(x) for x in table)


def edits(word: str, letters: str) -> set[str]:
    cuts = range(len(word) + 1)
    out = {word[:i] + word[i + 1 :] for i in cuts[:-1]} | {word[:i] + c + word[i:] for i in cuts for c in letters}
    return (out | {word[:i] + c + word[i + 1 :] for i in cuts[:-1] for c in letters}) - {word}


def test_spelling_variants(spark):
    rng = np.random.default_rng(5)
    letters = "abcé"
    words = {"".join(rng.choice(list(letters), int(rng.integers(5, 9)))): int(rng.integers(1, 2_000) ** 0.7) for _ in range(1_500)} | {"x" * 5_000: 9, "x" * 4_999: 4}
    found = {r.word: r for r in spelling_variants(spark.createDataFrame([*words.items(), (None, 5)], "word string, n bigint")).collect()}
    assert len(found) == len(words)
    forms = {}
    for word, n in words.items():
        near = edits(word, letters + "x") & words.keys() if len(word) < 100 else {w for w in words if len(w) > 100} - {word}
        best = min(near, key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= 2 * n:
            forms[word] = best
        assert (found[word].n_near, found[word].form, found[word].form_n) == (len(near), forms.get(word), words.get(forms.get(word)))
    for word in words:
        root = word
        while root in forms:
            root = forms[root]
        assert found[word].root == root
    assert spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_words_of_documents(spark):
    texts = [None, "", "Hello HELLO hello, Éclair éclair", "hello-éclair éclair éclair 5hello5", "Āhello tiny " * 4, "x" * 30_000]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n int")
    assert {tuple(r) for r in words_of(documents).collect()} == {("hello", 9), ("éclair", 4)}


@pytest.mark.parametrize("queries_at_once", [1_000, 7])
def test_ranked_search(spark, queries_at_once, monkeypatch):
    monkeypatch.setattr(ranking, "QUERIES", queries_at_once)
    rng = np.random.default_rng(6)
    vocabulary = [f"Wörd{i}" if i % 3 else f"w{i}" for i in range(300)]
    odds = 1 / np.arange(1, 301)
    draw = lambda n: " ".join(rng.choice(vocabulary, n, p=odds / odds.sum()))
    texts = [None, "", "...", *(draw(int(rng.integers(1, 200))) for _ in range(300))]
    texts += [texts[-1]] * 30
    items = [(i, draw(15)) for i in range(20)] + [(20, None), (21, "unknown"), (22, texts[-1]), (22, "w0 w0"), (None, "w3 w6")]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "w3", 0)], "doc_id bigint, text string, rank int").repartition(4)
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, score int")
    got = sorted(map(tuple, ranked_search(documents, queries, k=10).collect()), key=str)

    split = lambda text: Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(SMALL)))
    held = {i: c for i, t in enumerate(texts) if (c := split(t))}
    count, total, df = len(held), sum(c.total() for c in held.values()), Counter(t for c in held.values() for t in c)
    asked: dict = {}
    for item, text in items:
        asked[item] = asked.get(item, Counter()) + split(text)
    want = []
    for item, query in asked.items():
        scores = []
        for doc, c in held.items():
            m = 75 + 25 * c.total() * count // total
            score = sum(n * math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, n in query.items() if t in c)
            scores += [(-score, doc)] if score else []
        want += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10])]
    assert got == sorted(want, key=str)
    assert ranked_search(documents.where("false"), queries).count() == ranked_search(documents, queries.where("false")).count() == 0
