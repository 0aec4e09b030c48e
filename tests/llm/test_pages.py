"""Main text of made-up pages."""

from __future__ import annotations

import html
import re
import time

import pytest

from arrearage.llm.pages import fit, main_texts, page_tokens
from tests.llm.conftest import prose


def page(rng, article, tag="article"):
    links = "".join(f"<li><a href='/{i}'>{prose(rng, 2)}</a></li>" for i in range(8))
    return (f"<!DOCTYPE html><html><head><title>{prose(rng, 8)}</title><style>p{{}}</style><script>var a='</p>';</script></head>"
            f"<body><nav><ul>{links}</ul></nav><div class=\"ad\">{prose(rng, 14)}</div><{tag}>{article}</{tag}>"
            f"<footer>&copy; {prose(rng, 9)}</footer></body></html>")


@pytest.fixture()
def model(rng):
    return fit([page(rng, "".join(f"<p>{prose(rng, rng.randrange(1, 60))}</p>" for _ in range(rng.randrange(1, 9))))
                for _ in range(200)])


def test_articles_come_out_whole(rng, model):
    for words in (1, 5, 40, 3000):
        text = prose(rng, words)
        assert model.text(page(rng, f"<h1>Title</h1>\n<p><b>{text}<br><p>End&amp;<i>s</i>  here")) == f"Title {text} End&s here"


def test_other_markup(rng, model):
    body = " ".join(f"<p>{prose(rng, 40)}</p>" for _ in range(4))
    plain = " ".join(body.replace("<p>", "").replace("</p>", "").split())
    inner = body + "<form><p>Sign up now please</p></form><div class='comments'><p>First! " + prose(rng, 30) + "</p></div>"
    assert model.text(page(rng, inner)) == plain
    assert model.text(page(rng, f"<div>{body}</div>", "div")) == plain


def test_elements_around_the_article_are_no_asides(rng, model):
    body = f"<h2 id='share-prices'>Share prices</h2><p>{prose(rng, 60)}</p><section id='related-work'><p>{prose(rng, 40)}</p></section>"
    plain = " ".join(re.sub("<[^>]*>", " ", body).split())
    whole = page(rng, body)
    assert model.text(whole) == plain
    assert model.text(whole.replace("<body>", "<body><form>").replace("</body>", "</form></body>")) == plain
    card = f"<aside><article><p>{prose(rng, 30)}</p></article></aside>"
    assert model.text(whole.replace("<footer>", card + "<footer>")) == plain
    for opening, closing in (("<form>", "</form>"), ("<div class='content with-sidebar'>", "</div>"), ("<div class='sidebar'>", "</div>")):
        assert model.text(page(rng, f"{opening}{body}{closing}")) == plain
        assert model.text(page(rng, f"{opening}{body}{closing}", "div")) == plain


PARTS = ["<table><tr><th>Year<th>Price<tr><td>1990<td>5</table>", "<ul><li>One<li>Two <a href='/x'>linked</a></ul>", "<h2>Head</h2><dl><dt>Term<dd>Sense</dl>",
         "<h2>Pictures</h2><img src=a><img src=b><img src=c>", "<table>" + "<tr><td>1</td><td>2</td></tr>" * 80 + "</table>", "<pre>x = 1</pre>"]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("part", PARTS)
def test_tables_lists_and_headings_stay(rng, model, tag, part):
    """At the beginning, in the middle and at the end."""
    first, second = f"<p>{prose(rng, 50)}</p>", f"<p>{prose(rng, 60)}"
    for article in (part + first + second, first + part + second, first + second + part):
        assert model.text(page(rng, article, tag)) == " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def test_end_tags_may_be_left_out(rng, model):
    text = prose(rng, 50)
    assert model.text(page(rng, f"<p class=ad>Buy now<p>{text}<p class=promo>Buy more<table><tr><td class=ad>Buy<td>It</table>")) == f"{text} It"
    assert model.text(page(rng, f"<ul><li class=ad>Buy now<li>{text}</ul>")) == text


def test_parts_of_an_article_without_a_mark_go_together(rng, model):
    blocks = [prose(rng, 40) for _ in range(5)]
    divs = "".join(f"<div class=block><p>{b}</p></div>" for b in blocks)
    assert model.text(page(rng, f"<h1>Title</h1><div><div>{divs}</div></div>", "div")) == " ".join(["Title", *blocks])
    menu = "<div>" + "<a href='/'>Some other page</a> " * 9 + "</div>"
    assert model.text(f"<body>{menu}<div>{divs}</div>{menu}<div>(c) us</div></body>") == " ".join(blocks)


def test_the_best_stretch_is_the_best_of_all(rng, model):
    for _ in range(60):
        pieces = [rng.choice(["<p>", "</p>", "<li>", "<div>", "<a>", "</a>", "<b>", "<td>", prose(rng, rng.randrange(1, 6))]) for _ in range(rng.randrange(1, 25))]
        tokens = page_tokens("".join(pieces))
        scores = [model.score(t) for t in tokens]
        best = max((sum(scores[i:j]) for i in range(len(tokens)) for j in range(i + 1, len(tokens) + 1)), default=0)
        first, last = model.region(tokens)
        assert sum(scores[first:last]) == pytest.approx(max(best, 0))


def test_time_grows_with_the_page():
    for repeated in ("<p>x</i>", "<b>x</i>", "<table><td><b><div>", "</p>", "<div class=ad>"):
        started = time.perf_counter()
        page_tokens(repeated * 30_000)
        assert time.perf_counter() - started < 10


def test_tokens_survive_broken_markup():
    for text in ("", "<", "a < b", "<p", "<p class='x", "<!-- open", "<script>x", "</div></div>x", '<a href="' + "<" * 3000, "<" * 5000):
        assert isinstance(page_tokens(text), list)


def test_odd_rows(spark, rng):
    rows = [(1, "u", None, 1), (2, None, "", 2), (None, "u", page(rng, "<p>Some words</p>"), 3), (4, "u", "<p></p>", 4)]
    df = spark.createDataFrame([*rows, rows[2]], "page_id long, url string, html string, text int")
    assert sorted((str(r.page_id), r.text) for r in main_texts(df).collect()) == [
        ("1", ""), ("2", ""), ("4", ""), ("None", "Some words"), ("None", "Some words")]
    assert main_texts(df.limit(0)).count() == 0
