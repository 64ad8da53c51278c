"""Main text of web pages: held-out practice pages, the shared pages, and pages with a known result."""

import random
import re

import pyarrow.parquet as pq
import pytest

from csvtide.llm import block_reader, page_text, queries
from csvtide.llm.html_blocks import split_page
from csvtide.llm.practice_pages import MAIN, invent_words, practice_page

# The texts and pages below are made up for these tests.
BODY = "<p>The river rose during the night and reached the old mill.</p><p>By noon the water had fallen again.</p>"
TEXT = "The river rose during the night and reached the old mill.\n\nBy noon the water had fallen again."
PAGES = {
    "cookies": f'<div class="cookie-notice"><p>We use cookies.</p><button>Accept</button></div><main>{BODY}</main>',
    "comments": f'<article>{BODY}</article><section class="comments"><h3>Comments</h3><p>I saw it too, it was high.</p></section>',
    "sidebar": f'<header><div class="logo">Daily</div></header><div class="content">{BODY}</div><aside><h3>Related</h3><p>More on rivers</p></aside>',
    "form": f'<article>{BODY}</article><form><p>Your name</p><input name="a"><p>Send</p></form><footer>© Daily</footer>',
    "advert": f'<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy boats now.</div><article>{BODY}</article>',
}


@pytest.fixture(scope="module")
def weights():
    return block_reader.train()


def test_held_out_practice_pages(weights):
    rng = random.Random(77)
    words = invent_words(rng)
    pages = [split_page(practice_page(rng, words)) for _ in range(400)]
    want = [[b.text.lstrip(MAIN) for b in page if b.text.startswith(MAIN)] for page in pages]
    found = block_reader.main_blocks(weights, [[b._replace(text=b.text.lstrip(MAIN)) for b in page] for page in pages])
    assert sum(map(list.__eq__, want, found)) >= 0.95 * len(pages)


def test_shared_pages(spark, tables_dir):
    found = {row["page_id"]: row for row in queries.page_texts(spark, tables_dir).collect()}
    right, pages = 0, pq.read_table(f"{tables_dir}/pages.parquet").to_pylist()
    for page in pages:
        article = re.search("<article>.*</article>", page["html"] or "", re.S)
        text = "\n\n".join(block.text for block in split_page(article and article[0]))
        row = found[page["page_id"]]
        assert row["n_chars"] == len(row["text"]) and row["url"] == page["url"]
        right += row["text"] == text
    assert right >= 0.99 * len(pages)


def test_known_pages(spark):
    table = spark.createDataFrame([*PAGES.items(), ("null", None), ("empty", ""), ("markup", "<br><p></p>")], "name string, page string")
    found = dict(table.select("name", page_text.main_text(spark, "page")).collect())
    assert found == dict.fromkeys(PAGES, TEXT) | dict.fromkeys(["null", "empty", "markup"], "")
    assert table.limit(0).select(page_text.main_text(spark, "page")).isEmpty()


@pytest.mark.parametrize("page, blocks", [
    ("<p>a<p>b &amp; c&nbsp; d<br>e</p>x", ["a", "b & c d e", "x"]),
    ("a<!-- b --> c<!-- d", ["a c"]),
    ("1 < 2 <b>k", ["1 < 2 k"]),
    ("<script>var t='<p>'</script>z<script>q", ["z"]),
    ("<ul><li>x<li>y</ul>z", ["x", "y", "z"]),
    ("<p title='>'>q<p title=\">r", ["q", "r"]),
    ("a<select><option>b</select>c", ["a c"]),
])
def test_blocks(page, blocks):
    assert [block.text for block in split_page(page)] == blocks


def test_broken_pages_take_linear_time():
    for piece in ["<div>", "<svg>", "<a href='", "<!-", "<p '><p \">", "<b>", "</p>", "<li>x"]:
        split_page(piece * 40_000)
