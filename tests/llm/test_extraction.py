"""Tests for main text extraction from HTML. All pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytypes.frames import create_local_dataframe
from skytypes.llm import jobs
from skytypes.llm.extraction import extract_main_text, main_text
from tests.llm.corpora import read_column_by_id, make_prose

FULL_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p > b {}</style></head>
<body class="has-sidebar comments-open"><header><h1>Site</h1></header>
<div id="cookieNotice">We use cookies.</div>
<ul><li><a href="/">Home</a><li><a href=/a/>About</a></ul>
<div class="page with-sidebar"><ARTICLE data-x="a > b"><header><h1>Rain &amp; wind</h1></header>
<p>It <b>rained</b>,\n  then&nbsp;it <a href="#">blew</a>.<span class="ad">Buy</span>
<div class="ad-slot"><p>Buy more</div><script>let a = "</p></article>";</script><!-- <p>no -->
<p>1 < 2 &lt;b&gt; &#233;<br>next<ul><li>one<li>two</ul><p hidden>unseen</p>
<form><label>Mail</label><input></form><section id="comments"><article><p>First!</article></section>
</ARTICLE><aside><p>Elsewhere</p></aside></div><footer>&copy; us</footer>"""


def make_ambiguous_page(seed, num_article_words, num_comment_words):
    """Build a page where only the host's other pages distinguish the article from the comments."""
    article = make_prose(seed, num_article_words, 999)
    comments = make_prose(-seed - 99, num_comment_words, 999)
    html = f'<div class="w post-{seed}"><div class=k><p>{article}</div><div class=m>{comments}'
    return html, article


def run_extraction(spark, rows):
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    extracted_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS host", "2 AS paths", "3 AS text")
    )
    return [row.text for row in extracted_df.sort("page_id").collect()]


def test_page_texts_extracts_article_from_each_sample_page(spark, sample_dir):
    pages = read_column_by_id(sample_dir, "pages", "html")
    rows = jobs.page_texts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", re.sub("</?b>", "", article))
        lines = filter(None, (" ".join(unescape(block).split()) for block in blocks))
        assert (row.text, row.n_chars) == ("\n".join(lines), len(row.text))


def test_removes_boilerplate_and_markup():
    lines = [
        "Rain & wind",
        "It rained, then it blew.",
        "1 < 2 <b> é",
        "next",
        "one",
        "two",
    ]
    assert main_text(FULL_PAGE) == ("\n".join(lines), "body > div.page > article")


@pytest.mark.parametrize(
    "html, text",
    [
        ("just words", "just words"),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("<form><article><p>wrapped</article><p>search</form>", "wrapped"),
        (
            "<p>x<div class=sidebar-left><main><p>laid out</main><p>side</div>",
            "laid out",
        ),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", "\N{REPLACEMENT CHARACTER} A"),
        ("<p>kept<script>never closed", "kept"),
        ("<p>kept<a href='cut", "kept"),
        (
            "<div class=text>first part</div><div>x</div><div class=text>b</div>",
            "first part\nb",
        ),
        (
            "<div class=row>top</div><div class=row>the whole story</div>",
            "the whole story",
        ),
        ("<table><tr><td><a href=a>menu</a><td>the story</table>", "the story"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_malformed_and_minimal_html(html, text):
    assert main_text(html)[0] == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(re.findall("<[^<]*", FULL_PAGE) + ["<", "'", "&#", "</"]))
)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text, _ = main_text("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_host_level_vote_selects_article_over_long_comments(spark):
    pages = [make_ambiguous_page(i, 200, 10) for i in range(5)] + [
        make_ambiguous_page(5, 10, 300)
    ] * 9
    rows = [(i, f"http://A.example.org/{i}", html) for i, (html, _) in enumerate(pages)]
    *texts_with_host, text_without_host = run_extraction(
        spark, [*rows, (99, None, pages[-1][0])]
    )
    assert texts_with_host == [article for _, article in pages]
    assert text_without_host == make_prose(-104, 300, 999)


def test_selects_content_path_per_host_template(spark):
    minimal_pages = [
        (f"<p>{make_prose(i, 50, 999)}", make_prose(i, 50, 999)) for i in range(20, 30)
    ]
    pages = [
        *minimal_pages,
        *(make_ambiguous_page(i, 200, 10) for i in range(4)),
        make_ambiguous_page(5, 10, 300),
    ]
    rows = [(i, "http://example.org/", html) for i, (html, _) in enumerate(pages)]
    assert run_extraction(spark, rows) == [article for _, article in pages]


def test_handles_nulls_duplicates_long_pages_and_empty_input(spark):
    long_text = make_prose(0, 100_000)
    rows = [
        (None, "x", "<p>no id"),
        (1, "http://a/", None),
        (2, "", ""),
        *[(3, None, "twice")] * 2,
    ]
    rows.append((4, "http://a/", "<p>" + long_text.replace("\n", "<p>")))
    assert run_extraction(spark, rows) == ["no id", "", "", "twice", "twice", long_text]
    assert run_extraction(spark, []) == []
