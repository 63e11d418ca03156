"""Main text of pages; the markup is made up for the test."""

import pytest

from keyflow.llm.pages import Page, extract_main_text


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("plain  words", "plain words"),
        ("<body><header>Site</header><nav>Menu</nav><article><header><h1>Title</h1></header><p>One <b>b</b>old<br>line &amp; more<p>Two</article><footer>x</footer>", "Title One bold line & more Two"),
        ("<article>a<script>if (a < b) '</p>'</script><style>p{}</style><!-- no -->b</article>", "ab"),
        ("<div class='ad'>Buy<article><p>Kept</p><section class='comments'>First!</section></article></div>", "Kept"),
        ("<div id=cookie-notice>ok?</div><div><p>a &lt;b&gt;</p><aside>s</aside><form>f</form></div>", "a <b>"),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", "a b c d"),
        ("<p>cut off <a href=\"x", "cut off <a href=\"x"),
        ("<article><p>a</p><section id='search-methods'>b</section><h2 id='related-work'>c</h2></article>", "a b c"),
        ("<div class='has-sidebar'><p>a</p></div>", "a"),
        ("<article class='post social'>long text</article><div>x</div>", "long text"),
        ("<article><p>One.</p><svg class='icon'/><p>Two.</p><div class=clear /><p>Three.</p></article>", "One. Two. Three."),
        ("<article><a href=http://a.example/>link</a> text</article>", "link text"),
        ("<article>Text<ol class='comment-list'><li>Comments that are longer than the text</ol></article>", "Text"),
        ("<article>Long text<div class='ad-slot'>Buy</div><div id=readerComments>No!</div><h2 id=search>Search</h2></article>", "Long text Search"),
        ("<article>Text</article><div id=comments><article>A longer comment</article></div>", "Text"),
        ("<article>never closed <!-- comment", "never closed"),
    ],
)
def test_single_pages(markup, text):
    assert Page(markup).main_text(set()) == text


def test_long_page_is_linear():
    assert len(Page("<div>" * 20_000 + "<p>a &amp; b</p>" * 20_000).main_text(set())) == 20_000 * 6 - 1


def test_site_frame_is_learnt_from_the_host(spark):
    page = lambda i: f"<body><div class=top><b>The Daily Page</b></div><div class=story><h2>Story {i}</h2><p>{'word ' * (i % 5)}number {i}.</p></div><div class=end>All rights kept</div></body>"
    rows = [(i, f"http://daily.example/{i}", page(i)) for i in range(40)] + [(99, "http://other.example/", page(99)), (100, None, None)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "Story 7 word word number 7."
    assert got[99] == "The Daily Page Story 99 word word word word number 99. All rights kept"
    assert got[100] == ""


def test_frames_and_notices_within_articles_are_cut(spark):
    page = lambda i: f"<body><article><p>{'Long story. ' * 5}{i}</p><div class=box>Write to us</div><div class=notice>Notice {i}</div></article></body>"
    rows = [(i, f"http://daily.example/{i}", page(i)) for i in range(20)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "Long story. " * 5 + "7"


def test_frames_of_small_sections_are_cut(spark):
    page = lambda i: f"<body><div class=top{i % 10}>Section menu</div><div class=story><p>Number {i}.</p></div></body>"
    rows = [(i, f"http://daily.example/{i}", page(i)) for i in range(100)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Number {i}." for i in range(100)}


def test_repeated_pages_keep_their_text(spark):
    page = lambda i: f"<body><div class=top>Menu</div><div class=story><p>Number {i}.</p></div></body>"
    rows = [(i, "http://daily.example/", page(i % 20)) for i in range(60)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Number {i % 20}." for i in range(60)}


def test_clashing_names_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "u", "<p>x", "old", "h")], "page_id long, url string, html string, text string, host string")
    got = extract_main_text(rows)
    assert got.columns == [*rows.columns, "_text"] and tuple(got.first()) == (1, "u", "<p>x", "old", "h", "x")
    assert extract_main_text(rows.limit(0)).count() == 0
