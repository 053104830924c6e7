"""Filter orders, token alignment and page text, against plain versions."""

import collections
import hashlib
import html
import itertools
import os
import random
import re

import duckdb
import numpy as np
import pytest

from vaani.llm import filter_audit, page_text, token_alignment
from vaani.llm.block_labeller import Features
from vaani.llm.page_blocks import text_blocks
from vaani.llm.page_layouts import layouts

DOCS = "doc_id long, text string, lang string, extra int"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filter_orders_match_sql(spark, data_dir, scale):
    root, con = f"{data_dir}/{scale}", duckdb.connect()
    for table in ("documents", "labels"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")
    got = filter_audit.filter_order_report(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(con.sql(filter_audit.FILTER_ORDER_SQL).fetchall())


def test_filter_orders_match_a_simulation(spark):
    rng = random.Random(4)  # made-up texts: a very frequent one, nulls, empty ones, repeated rows and a row without id
    texts = ["the same text", None, "", "A B C D", "x " * 120, " ".join(f"w{i}" for i in range(120)), "a|b"]
    rows = [(i, rng.choice([texts[0], *texts]), rng.choice(["en", None, ""]), 1) for i in range(90)]
    rows += [rows[3], rows[3], (None, texts[0], "en", 1)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)}
    first = {}
    for doc, text, *_ in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    checked = []
    for doc, text, lang, _ in rows:
        text = text or ""
        words = text.split()
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "D": bool(set("#$%&*|") & set(text)),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                 "E": doc is not None and first[text] < doc}
        checked.append((lang or "", fails, *((x == 1) for x in labels.get(doc, (0, 0)))))
    want, totals = {}, collections.Counter()
    for part in {lang for lang, *_ in checked}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [c for c in checked if c[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [c for c in left if c[1][name]]
                left = [c for c in left if not c[1][name]]
                alone = sum(c[1][name] and sum(c[1].values()) == 1 for c in checked if c[0] == part)
                want[part, order, step] = (len(left), len(removed), sum(c[1][name] for c in gone), alone,
                                           sum(c[2] for c in removed), sum(c[3] for c in removed))
                totals[part, name] += len(removed)
                gone += removed
    counts = filter_audit.failure_counts(
        spark.createDataFrame(rows, DOCS),
        spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.order_effects(counts, "ABCDE").collect()}
    assert got == {key: (*row, totals[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def test_filter_orders_of_an_empty_table(spark):
    counts = filter_audit.failure_counts(spark.createDataFrame([], DOCS), spark.createDataFrame(
        [], "doc_id long, quality int, toxic int"))
    assert filter_audit.order_effects(counts, "ABCDE").count() == 0


def aligned_plainly(aligner, text):
    """Groups and links of a whole text, by walking along both token rows."""
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    a_ends, b_ends = (list(itertools.accumulate(map(len, tokens))) for tokens in (a_bytes, b_bytes))
    links, groups, i, j, start = collections.Counter(), [], 0, 0, (0, 0)
    while i < len(a):
        links[a[i], b[j]] += 1
        left, right = a_ends[i], b_ends[j]
        i, j = i + (left <= right), j + (right <= left)
        if left == right:
            groups.append("|".join(",".join(map(str, ids[m:n])) for ids, m, n in ((a, start[0], i), (b, start[1], j))))
            start = i, j
    return len(a), len(b), ";".join(groups), links


def test_token_alignment_matches_a_plain_walk(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner, rng = token_alignment.Aligner(*files, max_words=500), random.Random(8)
    # Made-up texts of parts that tokenizers treat in special ways.
    parts = ["a", "the", "The", " ", " ", "  ", "\n", "\t", "é", "漢", "🎉", "क्", "1", "'s", ".", "▁", "<|endoftext|>", "<s>",
             "<0x41>", " ", "\x00", "\x1c", "　", "\r\n"]
    texts = [None, "", "x" * 5000, "漢" * 3000] + ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]
    plain = [aligned_plainly(aligner, text or "") for text in texts]
    rows = [(i, text, "en", 1) for i, text in enumerate(texts)]
    found = token_alignment.aligned_documents(spark.createDataFrame(rows, DOCS).repartition(3), *files).collect()
    assert len(found) == len(texts) and None in plain[2:]
    for row in found:
        n_a, n_b, groups, links = plain[row.doc_id] or (0, 0, "", {})
        assert (row.n_a, row.n_b, row.groups, row.n_links) == (n_a, n_b, groups, sum(links.values()))
        assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(row.pairs, row.times)} == links


def test_token_links_are_weighed_by_their_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner = token_alignment.Aligner(*files)
    plain = {doc: aligned_plainly(aligner, text or "") for doc, text in texts.items()}
    held = collections.Counter(pair for found in plain.values() if found for pair in found[3])
    most = collections.Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for row in token_alignment.alignment_report(spark, root).collect():
        n_a, _, groups, links = plain.pop(row.doc_id) or (0, 0, "", {})
        assert row.n_a == n_a and row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
        assert row.n_best == sum(n for pair, n in links.items() if held[pair] == most[pair[0]])
        assert row.count_sum == sum(n * held[pair] for pair, n in links.items())
    assert not plain


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return page_text.train_labeller(spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet"))


def test_page_text_is_the_article(spark, data_dir, labeller):
    pages = spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")  # ten times the pages that the labeller saw
    found = {r.page_id: r.text for r in page_text.main_text(pages, labeller).collect()}
    for page in pages.collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert found[page.page_id] == "\n".join(filter(None, blocks))


def test_unseen_layouts_are_told_apart(labeller):
    features = Features()
    unseen = layouts([f"line {i} of several words about nothing" for i in range(200)], 300, seed=1234)
    found = np.concatenate(labeller.main_blocks([features.page(blocks) for blocks, _ in unseen]))
    labels = np.concatenate([labels for _, labels in unseen]) > 0
    assert (found == labels).mean() > 0.97


def test_odd_pages(spark, labeller):
    # Made-up pages: none, empty ones, cut-off and unclosed markup, and text inside scripts.
    article = "<article><p>One&nbsp;&amp; two<br>\n three<p>Four <b>fi</b>ve and some more words here.<script>x='</p>'</script>"
    rows = [(1, "u", None, 1), (2, None, "", 1), (None, "u", "<p", 1), (4, "u", article + "</article><footer>© x</foot", 1),
            (4, "u", article, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = page_text.main_text(pages, labeller).collect()
    assert sorted(r.page_id or 0 for r in found) == [0, 1, 2, 4, 4]
    for row in found:
        assert row.text == ("One & two three\nFour five and some more words here." if row.page_id == 4 else "")
        assert row.n_chars == len(row.text)
    assert page_text.main_text(pages.limit(0), labeller).count() == 0


@pytest.mark.parametrize("part", ["<!--", "<a ", "<div>", "<b><li>", '<a href="', "<script>", "&amp", "<div></p>"])
def test_long_broken_pages_take_linear_time(part):
    assert sum(1 for _ in text_blocks(part * 50_000)) <= 1
