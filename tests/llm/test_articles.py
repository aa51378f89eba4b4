"""Tests that extraction returns the full article without boilerplate. All pages are synthetic."""

import re
import time

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, with_conflicting_columns
from tickfold.llm import steps
from tickfold.llm.article import ContentSlots, Template
from tickfold.llm.html_tree import Page, parse_page
from tickfold.llm.templates import infer_templates, extract_articles


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df.coalesce(3))


def extract_without_template(html: str) -> str:
    return ContentSlots(parse_page(html), Template()).article()


def unmarked_page(
    page_num: int, paragraph_words: int = 40, comments: int = 1
) -> tuple[str, str]:
    """Return the HTML and expected article text for a page with no semantic markup."""
    lines = [
        generate_text(10 * page_num + n, paragraph_words)
        for n in range(2 + page_num % 3)
    ]
    lines.insert(1, "A line that every article has.")
    comments_html = "".join(
        f"<div class=r><p>{generate_text(-page_num - n, 30)}</div>"
        for n in range(comments)
    )
    html = f"""<div class=a><a href=/>Home</a> <b>The Daily Example</b></div>
        <div class=b>{generate_text(1000, 150)}</div>
        <div class=c><h1>Title {page_num}</h1><div class=d><p>{"<p>".join(lines)}
            <div class=e>Support our work.</div></div></div>
        <div class=f>{comments_html}</div><div class=g>Buy {generate_text(page_num + 500, 8)}</div>"""
    return html, "\n".join([f"Title {page_num}", *lines])


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("plain &amp;lt; 1 < 2 &#x1F600; &eacute;", "plain &lt; 1 < 2 😀 é"),
        ("<p> a \n\t b<b>c</b> <i>d<p>e<br>f<p>&nbsp;</p>", "a bc d\ne\nf"),
        (
            "<title>t</title><script>a='</p>'</SCRIPT><p title='>'>x<!-- <p>y -->z</p><!--",
            "xz",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a\nb\nc\nd",
        ),
        ("<p>a<span class='ad'>b<span>c</span>d</span>e<p hidden>f", "ae"),
        ("<nav>a</nav><footer>b</footer><form>c</form>", ""),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>body</div><aside>x</aside></form>",
            "T\nbody",
        ),
        (
            "<div class='page with-sidebar'><p>body<div class=sidebar2>x</div></div>",
            "body",
        ),
        (
            "<div><div class=post-header><h1>T</h1>by me</div><p>the story</div>",
            "T\nthe story",
        ),
        (
            "<div><section><p>a long part</section><section><p>b</section>",
            "a long part\nb",
        ),
        (
            "<table><tr><td><p>aside<p>more<td><h1>T</h1><p>the story<td>an offer",
            "T\nthe story",
        ),
        (
            "<div><p>a story<div><h3>2 Comments</h3><p>first<p>second</div></div>",
            "a story",
        ),
        (
            "<header><h1>Site</h1></header><div id=cookieNotice>We use cookies.</div>"
            "<article><header><h1>T</h1></header><p>short<p><a href=/x>a link</a>"
            "<ul><li><a href=1>x</a><li><a href=2>y</a><li><a href=3>z</a></ul>"
            "<section class=comments><article><p>a much longer remark</article></section>"
            "</article><div>and an unmarked but far longer text below</div>",
            "T\nshort\na link",
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=range(15),
)
def test_extracts_article_without_template(html, text):
    assert extract_without_template(html) == text


def test_equivalence_classes_must_be_ordered_and_nested():
    classes = {"outer": (1, 2, 3), "inner": (4, 5)}
    template = Template(
        {"class_id": class_id, "token": token, "weight": 0}
        for class_id, tokens in classes.items()
        for token in tokens
    )
    assert template.misfits(Page(tokens=[1, 4, 9, 5, 4, 5, 2, 3])) == set()
    assert template.misfits(Page(tokens=[1, 4, 2, 5, 3])) == {"inner"}
    assert template.misfits(Page(tokens=[2, 1, 4, 5, 3])) == {"outer"}


@pytest.mark.parametrize("broadcast_bytes", [0, steps.BROADCAST_BYTES])
def test_template_succeeds_where_single_page_extraction_fails(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(steps, "BROADCAST_BYTES", broadcast_bytes)
    site = [unmarked_page(n, comments=n % 4) for n in range(20)] + [
        unmarked_page(20, 2, 9)
    ]
    assert (
        extract_without_template(site[0][0]) != site[0][1]
        and extract_without_template(site[-1][0]) != site[-1][1]
    )
    rows = [(n, f"https://News.example/{n}", html) for n, (html, _) in enumerate(site)]
    articles_df = extract_articles(pages(spark, rows)).drop("url")
    assert_rows_equal(articles_df, [(n, text) for n, (_, text) in enumerate(site)])


def section_page(section: str, page_num: int) -> tuple[str, str]:
    """Return the HTML and expected text for a short article in a section-specific layout.

    The page's boilerplate has no semantic markup.
    """
    lines = [generate_text(2000 + 2 * page_num + n, 8) for n in range(2)]
    html = f"""<div class={section}a>{generate_text(3000, 150)}</div>
        <div class={section}b><h1>Brief {page_num}</h1><div class={section}c><p>{"<p>".join(lines)}
            <div class={section}d>Write to desk {section}.</div></div></div>"""
    return html, "\n".join([f"Brief {page_num}", *lines])


@pytest.mark.parametrize("is_looked_up", [False, True])
def test_small_site_sections_get_separate_equivalence_classes(
    spark, monkeypatch, is_looked_up
):
    if is_looked_up:
        monkeypatch.setattr("tickfold.llm.templates._WHOLE_ENTRIES", 20)
    site = [unmarked_page(n) for n in range(60)]
    site += [section_page(section, n) for section in "xy" for n in range(3)]
    rows = [("http://large.example", *page) for page in [*site, site[0]]]
    rows += [("http://small.example", *section_page("x", n)) for n in range(3)]
    rows += [(None, "<p>a", "a")]
    input_df = pages(spark, [(n, url, html) for n, (url, html, _) in enumerate(rows)])
    assert_rows_equal(
        extract_articles(input_df),
        [(n, url, text) for n, (url, _, text) in enumerate(rows)],
    )


def test_duplicate_articles_with_rare_markup_are_not_treated_as_a_section(spark):
    html, text = unmarked_page(70, paragraph_words=5)
    html = html.replace(
        "<div class=e>", "<blockquote>A saying.</blockquote><div class=e>"
    )
    site = [unmarked_page(n) for n in range(40)] + [(html, f"{text}\nA saying.")] * 3
    rows = [(n, "http://a.example", html) for n, (html, _) in enumerate(site)]
    assert_rows_equal(
        extract_articles(pages(spark, rows)).select("text"),
        [(text,) for _, text in site],
    )


def test_existing_templates_apply_to_new_pages_from_same_host(spark):
    train_rows = [
        (n, f"http://news.example/{n}", unmarked_page(n)[0]) for n in range(5)
    ]
    html, text = unmarked_page(99)
    new_pages_df = pages(spark, [(99, "https://news.example:8/new", html)])
    templates = infer_templates(pages(spark, train_rows))
    assert_rows_equal(
        extract_articles(new_pages_df, templates).select("text"), [(text,)]
    )


def test_containers_without_css_classes_are_distinguished_by_position(spark):
    site = [unmarked_page(n, comments=n % 3) for n in range(8)]
    rows = [(0, "http://a.example", re.sub(" class=.", "", html)) for html, _ in site]
    assert_rows_equal(
        extract_articles(pages(spark, rows)).select("text"),
        [(text,) for _, text in site],
    )


def test_extracts_articles_from_edge_case_rows_and_duplicate_only_hosts(spark):
    duplicate_html = "<nav>menu</nav><div><h1>T</h1><p>the same story</p></div>"
    long_text = generate_text(0, 200_000)
    rows = [(1, "http://copies.example/", duplicate_html)] * 4
    rows += [
        (None, None, "<p>a"),
        (2, "no address", None),
        (3, "http://x.example", f"<p>{long_text}"),
    ]
    expected = [(1, "T\nthe same story")] * 4 + [(None, "a"), (2, ""), (3, long_text)]
    assert_rows_equal(extract_articles(pages(spark, rows)).drop("url"), expected)


def test_decodes_numeric_character_references_of_any_length():
    assert (
        extract_without_template(f"<p>&#{'0' * 5000}65; &#{'1' * 5000}; &#0; &#128512;")
        == "A \ufffd \ufffd 😀"
    )


@pytest.mark.parametrize(
    "damage",
    ["<span class=ad>" * 40_000 + "<b>" * 40_000, "<script>" + "</script " * 40_000],
    ids=["nested adverts", "unfinished end tags"],
)
def test_malformed_html_does_not_take_quadratic_time(damage):
    start_time = time.process_time()
    assert extract_without_template(f"<p>the story</p>{damage}") == "the story"
    assert time.process_time() - start_time < 5


def test_empty_input_returns_no_articles(spark):
    assert_rows_equal(extract_articles(pages(spark, [])), [])
