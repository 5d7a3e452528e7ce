"""Text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import gzip
import os
import re
import time
from collections import Counter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest

from recolens.llm.bpe import decode_documents, encode_documents, tokenizer_file, vocabulary
from recolens.llm import jaccard_join as joining
from recolens.llm.jaccard_join import jaccard_join, runs_for, without_near_duplicates
from recolens.llm.page_text import main_text, page_texts
from recolens.llm.quality_rules import quality_rules, without_lines
from recolens.llm import repeated_passages
from recolens.llm.repeated_passages import remove_repeated_passages
from recolens.llm.secret_scan import inflated, mask, mask_secrets, scan, secret_scan
from recolens.llm.source_mix import mix_sources, mixed_documents, permute, targets
from recolens.llm.textarrays import few_rows

WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, near copies, copies and odd texts."""
    rng = np.random.default_rng(1)
    draw = lambda n: [f"w{int(x)}" for x in rng.integers(0, 3_000, n)]
    passage = draw(30)
    texts: list[str | None] = [None, "", " \n\t ", "one two", "one two", "é ü same\nsame\nsame", "x " * 60, "y" * 30_000]
    for i in range(40):
        words = draw(int(rng.integers(5, 300)))
        at = int(rng.integers(0, len(words)))
        texts.append(" ".join(words[:at] + (passage if i % 3 == 0 else []) + words[at:]))
    base = draw(200)
    for i in range(30):
        words = list(base)
        words[int(rng.integers(0, 200))] = f"edit{i}"
        texts.append("\n".join([" ".join(words[:100]), " ".join(words[100:])]))
    return texts + [texts[-1]] * 5


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "row", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, path string, size int").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def test_repeated_passages(documents, nothing, texts):
    got = {r.doc_id: r for r in remove_repeated_passages(documents).collect()}
    seen: set = set()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert remove_repeated_passages(nothing).count() == 0


def test_runs_of_common_and_rare_anchors(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARE", 3)
    anchors = [1] * 50 + [2] * 2 + [3] + [4] * 5
    runs = spark.createDataFrame([(a, i, 0, 1) for i, a in enumerate(anchors)], "anchor bigint, doc_id bigint, start int, n int")
    repeated = runs.groupBy("anchor").count().withColumnRenamed("count", "times").where("times > 1")
    got = sorted(r.doc_id for r in repeated_passages.with_repeated_anchor(runs, repeated).collect())
    assert got == [i for i, a in enumerate(anchors) if a != 3]


def test_jaccard_join(documents, nothing, texts):
    sets = []
    for text in texts:
        words = WORD.findall(text or "")
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = {i: {j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    classes = list(range(len(sets)))
    for _ in sets:
        classes = [min([classes[i], *(classes[j] for j in links[i])]) for i in range(len(sets))]
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join(documents).collect()}
    assert got == {i: (classes[i], len(links[i])) for i in range(len(sets))}
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(classes))
    assert jaccard_join(nothing).count() == 0


def test_classes_without_link_counts_in_small_blocks(spark, monkeypatch):
    """A large group over many blocks, a chain that only its middle holds together, and unlike texts."""
    monkeypatch.setattr(joining, "BLOCK_SHINGLES", 4_000)
    rng = np.random.default_rng(2)
    draw = lambda n: [f"w{int(x)}" for x in rng.integers(0, 100_000, n)]
    base, chain, texts = draw(300), draw(400), []
    for i in range(150):
        texts.append(base[:i] + [f"edit{i}"] + base[i + 1 :])
    texts += [chain[at : at + 200] for at in range(0, 200, 10)] + [draw(100) for _ in range(50)] + [None]
    rows = [(i, t and " ".join(t), 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (None, "no id", 1)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, component int")
    classes = {r.doc_id: r.class_id for r in jaccard_join(documents).where("doc_id is not null").collect()}
    kept = [r.doc_id for r in without_near_duplicates(documents).collect()]
    assert kept.count(None) == 2 and {i for i in kept if i is not None} == {i for i, c in classes.items() if i == c}
    assert len(set(classes.values())) == 1 + 1 + 50 + 1


def test_recall_of_pairs_at_the_threshold(spark):
    """Pairs just above 0.8 whose texts all share a passage, so that their buckets stay large."""
    assert runs_for(0.5, 0.8) < runs_for(0.99, 0.8) < runs_for(0.999, 0.8) and runs_for(0.99, 0.95) < runs_for(0.99, 0.8)
    rng = np.random.default_rng(3)
    draw = lambda n: [f"w{int(x)}" for x in rng.integers(0, 10**9, n)]
    passage, rows = draw(100), []
    for i in range(400):
        own, edits = draw(100), [4, 9]
        other = [f"edit{i}-{k}" if k in edits else w for k, w in enumerate(own)]
        rows += [(2 * i, " ".join(passage + own)), (2 * i + 1, " ".join(passage + other + draw(8)))]
    got = jaccard_join(spark.createDataFrame(rows, "doc_id bigint, text string")).where("n_links = 1").count()
    assert got >= 0.99 * 800


def test_quality_rules(spark, documents, nothing, texts):
    for r in quality_rules(documents).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality_rules(nothing).count() == 0
    body = lambda i, n: " ".join(f"{'d' * (i + 1)}w{k}" for k in range(n))  # lines that differ only in digits count as equal
    notice = " ".join(f"Notice{k}" for k in range(200))
    rows = [(i, body(i, 500 if i % 2 else 20) + "\n" + notice, "host") for i in range(40)]
    judged = quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {r.doc_id: r.kept for r in judged.collect()} == {i: i % 2 == 1 for i in range(40)}
    left = judged.join(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), "doc_id").select("doc_id", without_lines("text", "removed_lines").alias("t"))
    assert all("Notice" not in r.t for r in left.collect())


def test_lines_count_on_every_different_document(spark):
    """Documents that are mostly the same notice are different documents; copies of one text are not."""
    notice = " ".join(f"Notice{k}" for k in range(200))
    rows = [(i, " ".join(f"{'d' * (i + 1)}w{k}" for k in range(20)) + "\n" + notice, "host") for i in range(40)]
    rows += [(i, " ".join(f"article{k}" for k in range(100)), "host") for i in range(40, 80)]
    judged = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all((judged[i].removed_lines, judged[i].n_words_left, judged[i].kept) == ([1], 20, False) for i in range(40))
    assert all((judged[i].removed_lines, judged[i].kept) == ([], True) for i in range(40, 80))


def test_bpe_equals_the_library_and_decodes(documents, nothing, texts):
    library = vocabulary(tokenizer_file()).library
    encoded = encode_documents(documents)
    for r in decode_documents(encoded).collect():
        expected = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert list(r.ids) == expected and r.n_tokens == len(expected)
        assert r.text == library.decode(expected, skip_special_tokens=False)
    assert encode_documents(nothing).count() == 0
    odd = ["it's 123 <|endoftext|>foo'sbar'S\x85x\xa0y\x1cz", "İstanbul ΣΑΣ é 한국어 😀👍🏽 Ᲊ<|startoftext|>", "\x00\x01", "don't've'll''s", "zq" * 3_000]
    odd += ["".join(map(chr, range(a, a + 200))) for a in range(0, 0x3000, 200)]
    for text in odd:
        assert np.frombuffer(vocabulary(tokenizer_file()).encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("end", [" 5%25", " a&lt;", " \\x", "%zz"])
def test_secret_scan_of_long_runs_without_spaces(end):
    """Takes hours where the time grows with the square of a run's length."""
    secret = "token=abcdefgh12"  # made up for this test
    assert scan("\u4e2d" * 1_000_000 + end + " " + secret)[-1][:1] == ("assign",)


def test_secrets_in_layers(documents, nothing):
    secret = 'password = "hunter2hunter2"'  # made up for this test, as are all credentials here
    encode = lambda data: base64.b64encode(data).decode()
    layers = [secret, quote(secret), quote(quote(secret)), encode(secret.encode()), encode(encode(secret.encode()).encode()), encode(gzip.compress(secret.encode())), "".join(f"\\u{ord(c):04x}" for c in secret)]
    for depth, text in enumerate(layers):
        found = scan(f"é before {text} after")
        assert [x[0] for x in found] == ["assign"] and found[0][1] == 9 and 9 < found[0][2] <= 9 + len(text)
        assert (found[0][3] > 0) == (depth > 0)
    assert scan("%25" * 50 + " AKIA" + "A" * 12 + " " + "ab" * 16 + " token: short")[0][0] == "access"
    assert [x[:3] for x in scan("x" + "0a" * 16)] == [("hex", 1, 33)]
    assert secret_scan(documents).count() == documents.count() and secret_scan(nothing).count() == 0
    assert mask_secrets(documents).columns == documents.columns


@pytest.mark.parametrize(
    "text",
    [  # all made up for this test
        r'{"api_key": "abc\u002Fdefghijkl", "n": 1}',
        r'{"token": "abcdefgh\u002Fijklmnop", "n": 1}',
        r'{\"token\": \"abcdefghijklmnop\", 1}',
        "secret = abc%2Fdefghijkl, 100 %",
        "token&#x3d; abcdefgh&#47;ijklmnop, a",
    ],
)
def test_secrets_with_escapes_and_spaces(text):
    masked = mask(text, scan(text))
    assert "[assign]" in masked and not re.search("def|ijkl", masked)


def test_every_copy_of_an_encoded_secret():
    text = base64.b64encode(b"token=abcdefgh1234").decode()  # made up for this test
    assert len(scan(f"{text} and {text}")) == 2


def test_secrets_in_any_decoded_bytes():
    secret = "token = abcdefgh1234"  # made up for this test
    wrapped = lambda data, width=76: re.sub(f"(.{{{width}}})", r"\1\n", base64.b64encode(data).decode())
    noise = np.random.default_rng(1).bytes(600)
    letters = "".join(f"{x:x}, " for x in noise).encode()
    datas = [b"\0" + secret.encode(), b"\x1b[1m" + secret.encode(), b"\xff\xfe\x80" + secret.encode() + b"\xe9", f"\ufeff\u200b{secret}".encode()]
    datas += [secret.encode(code) for code in ("utf-16", "utf-16-be", "utf-16-le", "utf-32")]
    datas += [gzip.compress(letters + secret.encode()), gzip.compress(gzip.compress(secret.encode())), gzip.compress(b"a") + gzip.compress(secret.encode())]
    datas += [b"," * 45 + secret.encode() + b"," * 80, gzip.compress(b"some text, " * 6_500_000 + secret.encode())]
    for data in datas:
        for text in (wrapped(data), "Some words before\nkey: " + wrapped(data) + "\nand after"):
            assert "assign" in [x[0] for x in scan(text)], (data[:40], text[:80])


def test_compressed_words_come_in_bounded_parts():
    words = b"plain words without marks " * 1_000_000
    parts = list(inflated(gzip.compress(words + b"token = abcdefgh1234")))  # made up for this test
    assert max(map(len, parts)) < 3_000_000 and "".join(parts).startswith("plain words") and "token = abcdefgh1234" in parts[-1]


def test_source_mix(documents, nothing, texts):
    assert targets({"a": 10, "b": 10, None: 10}) == {"a": 5.0, "b": 10.0, None: 15.0}
    assert targets({"a": 100, "b": 1}) == {"b": 3.0, "a": 98.0}
    for n in (1, 2, 5, 1_000):
        assert sorted(permute(np.arange(n), np.full(n, n), np.full(n, 9, np.uint64))) == list(range(n))
    placed, mixed = mix_sources(documents, block_words=16)
    taken = Counter()
    for r in mixed.collect():
        taken[r.doc_id] += r.n_words
    by_source: Counter = Counter()
    target = {}
    for r in placed.collect():
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and taken[r.doc_id] <= 3 * r.size
        by_source[r.source] += taken[r.doc_id]
        target[r.source] = r.target
    assert all(abs(by_source[s] - t) <= 32 for s, t in target.items())
    again = Counter()
    for r in mix_sources(documents.repartition(5), block_words=16)[1].collect():
        again[r.doc_id] += r.n_words
    assert again == taken
    words = Counter()
    for r in mixed_documents(documents, block_words=16).collect():
        words[r.doc_id] += len(WORD.findall(r.text))
    assert words == taken and mix_sources(nothing)[1].count() == 0


def test_long_batches_are_worked_on_in_parts():
    batch = pa.record_batch({"text": [f"made-up text {i}" for i in range(600)]})
    parts = list(few_rows([batch]))
    assert max(part.num_rows for part in parts) <= 256 and pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))


def test_slots_of_the_mix_are_not_broadcast(documents):
    plan = mix_sources(documents, block_words=16)[1]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[source_number#.*block#", plan)


def test_texts_of_the_mix_are_not_merged_into_few_tasks(documents):
    plan = mixed_documents(documents, block_words=16)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(doc_id#.*REPARTITION_BY_NUM", plan)


def test_page_text(spark):
    page = (
        '<html><head><title>T</title></head><body class="has-sidebar"><header>Top</header><div class="cookie-notice">We use</div>'
        '<div id=content><h2>Ti&eacute;tle</h2><p>One  two<p>Three <a href="x>y">link</a>.</p><div class=comments><p>bad</p></div><ul><li>a<li>b</ul></div>'
        '<div class="sidebar">S</div><form>f</form><script>var a="</p>"</script></body>'
    )
    assert main_text(page) == "Tiétle\nOne two\nThree link.\na\nb"
    assert main_text("<p>a < b</p> tail <!-- open") == "a < b\ntail"
    rows = [(i, f"https://h{i % 2}.example/{i}", f"<body><nav>menu {i}</nav><article><h1>Head</h1><p>text {i}</article><footer>end</footer>") for i in range(20)]
    rows += [(20, None, None), (21, "no address", ""), (22, "https://alone.example", "plain")]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Head\ntext {i}" for i in range(20)} | {20: "", 21: "", 22: "plain"}


@pytest.mark.parametrize("body", ["<article>{}</article>", '<div id="content">{}</div><div id="site-footer">end</div>'])
def test_article_text_under_names_of_other_parts(body):
    parts = [
        '<h2 id="search-algorithms">one</h2>', '<section id="related-work"><p>two</section>', '<h2 id="comment-syntax">three</h2>',
        '<div style="overflow:hidden">four</div>', '<div aria-hidden="false">five</div>', '<div data-id="menu">six</div>', "<div hidden>gone</div>",
    ]
    assert main_text(body.format("".join(parts))) == "one\ntwo\nthree\nfour\nfive\nsix"
    assert main_text('<article><header><h1>Head</h1></header><p>text<div class="search">more</div></article>') == "Head\ntext"


def test_comments_and_adverts_within_and_beside_the_article():
    parts = '<div class="comments"><p>so true</div><div class="advert">buy</div><section id="related-work">kept</section>'
    assert main_text(f"<article><h1>Head</h1><p>text{parts}</article>") == "Head\ntext\nkept"
    comments = '<article class="comment"><p>a very long comment, longer than the article</article>' * 3
    assert main_text(f'<main><article class="has-comments"><h1>Head</h1><p>text</article>{comments}</main>') == "Head\ntext"


def test_text_that_all_articles_of_a_host_share_stays(spark):
    byline = lambda i: f"<nav>menu</nav><article><h1>Head {i}</h1><p class=by>By Ann Lee<p>text {i}</article>"
    notice = lambda i: f"<div class=top>Our site</div><div class=story><h1>Day {i}</h1><p>No trains today.</div>"
    rows = [(i, f"https://a.example/{i}", byline(i)) for i in range(20)] + [(i, f"https://b.example/{i}", notice(i)) for i in range(20, 40)]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Head {i}\nBy Ann Lee\ntext {i}" for i in range(20)} | {i: f"Day {i}\nNo trains today." for i in range(20, 40)}


def test_two_layouts_of_one_host(spark):
    news = lambda i: f"<div class=bar>All news</div><div class=story><h1>News {i}</h1><p>{'word ' * 30}{i}</div>"
    shop = lambda i: f"<div class=bar>All news</div><div class=item><h1>Item {i}</h1><p>{'good ' * 30}{i}</div>"
    rows = [(i, f"https://a.example/{i}", (news if i % 2 else shop)(i)) for i in range(20)]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all(got[i].startswith(f"{'News' if i % 2 else 'Item'} {i}\n") for i in range(20))


@pytest.mark.parametrize("page", ["<div>" * 20_000 + "text", "<div>" * 20_000 + "</p>" * 20_000 + "text", "<span class=ad>" * 20_000 + "<div>x</div>" * 20_000])
def test_time_does_not_depend_on_nesting(page):
    start = time.perf_counter()
    main_text(page)
    assert time.perf_counter() - start < 1.5


def test_text_that_a_host_repeats_within_its_articles(spark):
    promo = '<div class="box7"><h3>Our app</h3><p>Get it now.</div>'
    article = lambda i: f'<article><h1>Head</h1><p>text {i}<p>more {i}<section class="s"><h2>Summary</h2><p>short {i}</section>{promo}</article>'
    rows = [(i, f"https://host.example/{i}", article(i)) for i in range(20)]
    rows += [(i, f"https://copies.example/{i}", article(0)) for i in range(20, 40)]
    rows += [(i, f"https://same.example/{i}", "<article><h1>Head</h1><p>only text</article>") for i in range(40, 60)]
    rows += [(i, f"https://host.example/{i}", "<article><h1>Head</h1><p>copied<blockquote>quoted</blockquote></article>") for i in range(60, 70)]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all(got[i] == "Head\ncopied\nquoted" for i in range(60, 70))
    assert all(got[i] == f"Head\ntext {i}\nmore {i}\nSummary\nshort {i}" for i in range(20))
    assert all(got[i].startswith("Head\ntext 0\nmore 0\nSummary\nshort 0") for i in range(20, 40))
    assert all(got[i] == "Head\nonly text" for i in range(40, 60))


def test_pipeline_gives_token_ids(spark, data_dir):
    import corpus_pipeline

    encoded = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    rows = encoded.collect()
    assert rows and all(r.n_tokens == len(r.ids) for r in rows)
