"""All pages in this file, including the malformed ones, are synthetic test data."""

import html
import random
import re

import pytest

from runlens.llm import queries
from runlens.llm.page_layout import extract_article_text, parse
from runlens.llm.site_templates import extract_articles, find_templates
from tests.llm.corpus import documents, random_text
from tests.support.compare import assert_same_rows, read_parquet_records

PAGES_SCHEMA = "page_id bigint, url string, html string"
SINGLE_PAGES = {
    "": "",
    "bare  text\n1 < 2": "bare text 1 < 2",
    "<p>a<b>b</b> <i>c<p>d<br>e</p>f": "ab c\nd\ne\nf",
    "<P>&amp;lt; &#233;&#x1F3B2;&nbsp;&bogus; &#"
    + "9" * 5000
    + ";": "&lt; é🎲 &bogus; �",
    '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">text': "text",
    "<ul><li>one<li>two<ul><li>three</ul></ul><table><tr><td>a<td>b<tr><td>c</table>": "one\ntwo\nthree\na\nb\nc",
    "<header>h</header><nav>n</nav><p>text<button>b</button></p><aside>a</aside><form>f</form><footer>f": "text",
    '<div class="cookie-notice">c</div><div id=sideBar class=ad2>s</div><div class="read">text</div>': "text",
    "x<article><header><h1>T</h1></header><p>a</p><div id=comments><p>a longer remark</div></article>y": "T\na",
    "<form><div class='has-sidebar'><h1>T</h1><p>the article</p></div></form>": "T\nthe article",
    "<main><p>the long main text</p></main><section class=comments><article>a much longer remark</article>": (
        "the long main text"
    ),
    '<div><a href="/">Home</a> | <a href="/a">About</a></div><div><p>See <a href="/b">this</a> page.</div>': (
        "See this page."
    ),
    '<p hidden>h</p><p style="display: none">h</p><p>shown</p><script>never closed': "shown",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
}


@pytest.mark.parametrize(
    ("page", "text"), SINGLE_PAGES.items(), ids=range(len(SINGLE_PAGES))
)
def test_extracts_article_text_without_templates(page, text):
    assert extract_article_text(parse(page), (), ()) == (text, 0)


def test_removes_unmarked_templates_by_per_host_frequency(spark, no_broadcasts):
    rng, rows, expected = random.Random(0), [], []

    def add_page(url, page_html, expected_text):
        rows.append((len(rows), url, page_html))
        expected.append((*rows[-1][:2], expected_text))

    def render_page(page_number, article_html):
        sidebar = f"<div class=x{page_number}><div>Welcome to our site</div></div><div>Offer {page_number % 4}</div>"
        return f"{sidebar}<div>{article_html}<div>Tell your friends</div></div><div>Site footer</div>"

    for i in range(24):
        blocks = [
            random_text(rng, 30),
            *(["A quote that many articles share."] if i % 3 == 0 else []),
            random_text(rng, 9),
        ]
        url = f"{('http://', 'https://me@')[i % 2]}{('big.test', 'BIG.test:80')[i % 3 % 2]}/{i}"
        add_page(
            url,
            render_page(i, "".join(f"<p>{block}" for block in blocks)),
            "\n".join(blocks),
        )
    for i in range(30):
        add_page(
            f"https://copies.test/?ref={i}",
            f"<nav>{i}</nav><p>The one story.",
            "The one story.",
        )
    for url in ("https://other.test/", None, ""):
        add_page(url, "<div>Site footer</div>", "Site footer")
    long_text = random_text(rng, 400_000)
    add_page("https://big.test/long", render_page(0, f"<p>{long_text}"), long_text)
    add_page("https://big.test/null", None, "")
    rows += [rows[0], (None, None, None)]
    expected += [expected[0], (None, None, "")]

    pages_df = documents(spark, rows, PAGES_SCHEMA)
    assert_same_rows(
        extract_articles(pages_df, find_templates(pages_df)).drop("n_template_blocks"),
        expected,
    )


def test_page_articles_returns_article_text_blocks(spark, sample_folder):
    expected = []
    for page in read_parquet_records(sample_folder, "pages"):
        article = re.search("(?s)<article>(.*?)(</article>|$)", page["html"])[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.page_articles(spark, sample_folder).drop("n_template_blocks"), expected
    )
