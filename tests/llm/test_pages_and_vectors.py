"""Pages, URLs and vectors."""

from __future__ import annotations

import time

import numpy as np

from jerarca.llm.html_text import extract_text, main_text
from jerarca.llm.url_filter import judge_urls
from jerarca.llm.vector_search import nearest


def test_article_without_what_surrounds_it():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
    <nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">We use cookies, as all do.</div>
    <article><h1>Fish &amp; chips</h1><p>First,&nbsp;with  <b>bold</b>.<br><p>Second, and last.</article>
    <aside>More, and more.</aside><div id="comments"><p>I liked it, really.</div><form>Mail: <input></form>
    <footer>&copy; us.</footer>"""
    assert main_text(page) == "Fish & chips\n\nFirst, with bold.\n\nSecond, and last."
    assert main_text("") == main_text("<nav>x</nav>") == "" and main_text("a<!-- b") == "a"


def test_names_do_not_hide_the_article():
    text = "<p>First, with a comma.<p>Second, and last."
    comments = '<div class="comments"><article class="comment"><p>I liked it, really.</article></div>'
    for page in (f'<body class="no-sidebar">{text}', f'<body class="sidebar">{text}',
                 f'<article class="comments-open">{text}</article>{comments}',
                 f'<article class="social">{text}{comments}</article>', f'<main id=header>{text}</main>',
                 f'<div class="widget"><div class="login"><article>{text}</article></div></div>{comments}'):
        assert main_text(page) == "First, with a comma.\n\nSecond, and last.", page


def test_forms_and_widgets_around_the_article():
    text = '<h1 class="header">Title</h1><p>First, with a comma.<p>Second, and last.'
    form = "<form><label>Your mail:</label><input><p>Subscribe, please.</p><button>Go, now.</button></form>"
    menu = "<div class=menu><a href=x>Home, sweet home.</a></div>"
    for page in (f"<form>{menu}<article>{text}</article></form>", f"<form>{menu}<div>{text}</div><select><option>a, b.</select></form>",
                 f'<div class="widget">{text}</div>{menu}', f"<div>{text}</div>{form}{menu}",
                 f'<div class="widget"><form>{text}</form></div><div class="comments"><p>{"I liked it, really. " * 30}</div>'):
        assert main_text(page) == "Title\n\nFirst, with a comma.\n\nSecond, and last.", page


def test_broken_markup_takes_linear_time():
    started = time.process_time()
    for part in ("<b ", '<b a="x ', "<!--", "</b ", "<b '>", "<!x "):
        main_text("<p>One, two.</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - started < 20
    assert main_text("<p>One, two.</p><!-- a > b") == "One, two."


def test_lists_tables_and_code_stay_in_the_article():
    prose = [f"Paragraph {i}, with a comma, and some more words to read; it ends here." for i in range(10)]
    items, cells = [f"item {i}" for i in range(40)], [f"cell {i}" for i in range(30)]
    inner = ("".join(f"<p>{text}</p>" for text in prose[:5]) + "<ul>" + "".join(f"<li>{text}" for text in items)
             + "</ul><table>" + "".join(f"<tr><td>{text}" for text in cells) + "</table><pre>x = 1</pre>"
             + "".join(f"<p>{text}</p>" for text in prose[5:]))
    expected = "\n\n".join([*prose[:5], *items, *cells, "x = 1", *prose[5:]])
    menu = "<div>" + "".join(f"<div><a href=x>Page {i}</a></div>" for i in range(20)) + "</div>"
    for tag in ("article", "div"):
        assert main_text(f"<body>{menu}<{tag}>{inner}</{tag}>{menu}") == expected
    assert main_text(f"<body>{menu}{inner}{menu}") == expected


def test_pages_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, "u", "<p>a, b", "x"), (None, "", "", None)],
                                  "page_id long, url string, html string, text string")
    assert sorted((r["text"], r["n_chars"]) for r in extract_text(pages).collect()) == [("", 0), ("", 0), ("a, b", 4)]
    assert extract_text(pages.where("false")).count() == 0


def test_longest_rule_decides(spark):
    urls = ["http://A.Example.ORG/es/1", "https://example.org/en/12?x", "https://example.org/en/2",
            "http://notexample.com/de/", "http://com/fr/", "http://x.net/de/#a", "no scheme", None, "http://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages).collect()}
    assert [found[i][2] for i in range(9)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", "com/fr/",
                                              None, None, None, None]
    assert [found[i][3] for i in range(5)] == ["block", "block", "allow", "block", "allow"]
    assert found[0][:2] == ("a.example.org", "/es/1") and found[6][:2] == found[7][:2] == ("", "")
    assert judge_urls(pages.where("page_id = 7")).first()["verdict"] == "allow"


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(900, 6)).astype(np.float32)
    vectors[100:400] = vectors[100]  # a common vector, so that many scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 6), (940, [float("nan")] * 6), (960, [None] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    products = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    assert sorted(found.query_id.unique()) == list(range(0, 900, 20))
    for query, own in found.groupby("query_id"):
        scores = np.round(products[query], 9)
        scores[query] = -np.inf
        assert own.sort_values("rank").vec_id.tolist() == np.lexsort((np.arange(900), -scores))[:20].tolist()
    assert nearest(table.where("false"), table.where("false")).count() == 0
