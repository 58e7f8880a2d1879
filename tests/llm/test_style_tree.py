"""Tests for main text extraction on pages with known article text, with and without semantic markup."""

import html

from plugcast.llm import queries
from plugcast.llm.style_tree import extract_main_text, prune
from tests.llm.support import (
    assert_colliding_columns_preserved,
    pages,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows


def extract_texts(spark, rows: list[tuple[str | None, str | None]]) -> list[str]:
    extracted_df = extract_main_text(
        pages(spark, [(n, *row) for n, row in enumerate(rows)])
    )
    return [text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")]


def make_non_semantic_page(article: list[str], page_number: int = 0) -> str:
    """Build a page of plain divs whose boilerplate can only be detected by comparison with other pages."""
    title, *paragraphs = article
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"""<div><div>The Daily Example, all the news</div><div><div><h1>{title}</h1>{body}
        <div>Enjoying this? Tell a friend.</div></div><div>{generate_text(page_number % 2, 12)}</div></div>
        <div><p>{generate_text(7, 70)}</p><div>{page_number}</div></div></div>"""


def test_extracts_title_and_body_from_sample_pages(spark, corpus_dir):
    texts = dict(
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    html_by_page_id = dict(
        queries.read_table(spark, corpus_dir, "pages")
        .select("page_id", "html")
        .collect()
    )
    extracted_df = queries.page_main_text(spark, corpus_dir)
    rows = extracted_df.selectExpr(
        "*", "bigint(regexp_extract(url, '/([0-9]+)', 1)) AS doc_id"
    ).collect()
    assert len(rows) == len(html_by_page_id)
    for row in rows:
        title = html.unescape(
            html_by_page_id[row.page_id].partition("<h1>")[2].partition("</h1>")[0]
        )
        blocks = [
            " ".join(line.split()) for line in [title, *texts[row.doc_id].split("\n")]
        ]
        assert row.text == "\n\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )


def test_templates_are_detected_per_host(no_broadcasts):
    shared_paragraph = "The same closing words."
    articles = [
        [
            f"Title {n}",
            generate_text(100 + n, 40),
            shared_paragraph,
            generate_text(200 + n, 5),
        ]
        for n in range(30)
    ]
    articles += [*[articles[0]] * 15, [""]]
    rows = [
        (f"http://news.example/{n}", make_non_semantic_page(article, n))
        for n, article in enumerate(articles)
    ]
    *texts, other_host_text = extract_texts(
        no_broadcasts, [*rows, ("http://lone.example/", rows[0][1])]
    )
    assert texts == ["\n\n".join(article) for article in articles]
    assert texts[0] in other_host_text and "The Daily Example" in other_host_text


def test_markup_identifies_boilerplate_on_single_page_hosts(spark):
    body = generate_text(1, 30)
    boilerplate = generate_text(2, 300)
    cases = {
        f"""<header><h1>Site</h1></header><nav>Home</nav><div class="cookieNotice">{boilerplate}</div><main><article>
        <header><h1>Title</h1></header><p>{body}<span class="ad">Buy</span><div id="ad-3">{boilerplate}</div>
        <ul><li>one<li>two</ul><aside>{boilerplate}</aside><form><label>Mail<input><button>Send</button></form>
        <p hidden>unseen<p style="display: none">unseen</article><section class="comments"><article>{boilerplate}
        </article></section></main><div>{boilerplate}</div><footer>Legal</footer>""": f"Title|{body}|one|two",
        f"""<form><div class="page has-sidebar"><h1>Title</h1><p>{body}</p><div class="sidebar">Popular</div>
        <ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></div></form>""": f"Title|{body}",
        f"<div><h1>Title</h1></div><article>{body}</article>": f"Title|{body}",
        """<title>No</title><style>p{}</style><script>x = "</p><p>no"</script><!-- <p>no -->
        <P>A&amp;B &lt;i&gt; &#x1F600;&nbsp;<b>bo</b>ld<br>on <a href="/">a link</a></i></div>
        <p> <p>1 < 2<table><tr><td>x<td>y""": "A&B <i> 😀 bold on a link|1 < 2|x|y",
        f"<div><h1>Title</h1><p>{body}</div><div><p>Ann: well said</div>": f"Title|{body}",
        f"<section><h1>Title</h1><p>{body}</section><section><p>The end</section>": f"Title|{body}|The end",
        f"<div class=post><header><h1>Title</h1></header><div>{body}</div></div>": f"Title|{body}",
        "plain text": "plain text",
        "<nav>only a menu</nav>": "",
    }
    texts = extract_texts(
        spark, [(f"http://host{n}.example/", page) for n, page in enumerate(cases)]
    )
    assert [text.replace("\n\n", "|") for text in texts] == list(cases.values())


def test_preserves_article_when_all_host_pages_are_duplicates(spark):
    page = f"<div><a href='/'>Home</a></div><div><p>{generate_text(1, 30)}<ul><li>item</ul></div>"
    assert (
        extract_texts(spark, [("http://mirror.example/", page)] * 20)
        == [f"{generate_text(1, 30)}\n\nitem"] * 20
    )


def test_prune_keeps_branch_with_varied_presentation():
    def make_node(
        parent: int, content: float | None, presentation: float = 0.0
    ) -> dict:
        metrics = {
            "chars": 100,
            "content": content,
            "presentation": presentation,
            "site_content": 1,
        }
        flags = {
            "has_headline": False,
            "is_one_of_several": False,
            "filled": parent >= 0,
        }
        return {"parent": parent, "role": None, **flags, **metrics}

    assert prune(
        [make_node(-1, 0), make_node(0, 1), make_node(0, 0.3), make_node(0, 0.3, 0.6)],
        0.5,
    )[1:] == [True, False, True]


def test_handles_malformed_deeply_nested_and_long_pages(spark):
    paragraphs = [generate_text(n, 20) for n in range(20_000)]
    cases = {
        None: "",
        "": "",
        "<p>cut <a href='": "cut",
        "<![bad <p>": "",
        "<svg/><script src=x /><p title='a>b'>seen" + "<a " * 100_000: "seen",
        "&#xD800;&#0;&#" + "9" * 5000 + "; end": "��� end",
        "<div>" * 5000 + "deep" + "</span>" * 5000: "deep",
        "<article><p><b>" + "<p><b>".join(paragraphs): "\n\n".join(paragraphs),
    }
    pages_df = pages(spark, [(n or None, None, page) for n, page in enumerate(cases)])
    pages_df = with_colliding_columns(pages_df, "text", "page")
    rows = extract_main_text(pages_df).orderBy("page_id").collect()
    assert_colliding_columns_preserved(rows)
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in cases.values()
    ]
