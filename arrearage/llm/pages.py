"""Main text of web pages: the contiguous stretch of a page that scores best.

A page is a sequence of words and tags.  Words score positive and tags negative, so menus
and footers, which are mostly tags, pull a stretch down and running text pulls it up.  A
linear scan finds the best stretch.  The weights are learned from pages whose markup says
where their article is.

The stretch shows where the article is, not where it ends: a table or a list has many tags.
So the text is that of the element that holds the stretch, without its asides.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 2_000

_TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<[/!?]?[a-zA-Z](?:[^>"']|"[^"]*"|'[^']*')*+>|<[/!?]?[a-zA-Z][^>]*>?|[^<]+|<""", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that don't part the text around them.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup "
                   "time tt u var wbr".split())
# Elements that running text is made of.  Those not met in training cost little.
PROSE = INLINE | frozenset("p br h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption section".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and whole names in class, id or role, that mark what is no part of an article.
ASIDE = frozenset("nav aside footer form button head dialog menu".split())
ASIDE_NAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|comments?|respond|sidebar|menu|nav\w*|breadcrumbs?|footer|cookies?|notice|consent|"
    r"newsletter|subscribe|share|social|related|popup|contentinfo|complementary|"
    r"(?:ad|advert|promo|sponsor)[_-](?:banner|box|container|slot|unit|wrapper)|"
    r"(?:site|page|main|global|top|primary|secondary|left|right)[_-](?:nav\w*|menu|footer|sidebar)|"
    r"(?:nav\w*|menu|footer|sidebar)[_-](?:bar|area|container|inner|items?|links?|list|menu|widgets?|wrapper|primary|secondary|left|right)|"
    r"comments?[_-](?:area|body|form|list|section|thread|wrapper)|(?:cookies?|consent)[_-](?:banner|bar|consent|notice|popup)|"
    r"(?:newsletter|subscribe)[_-](?:box|form|signup)|(?:share|social)[_-](?:bar|buttons?|icons?|links?|media)|"
    r"related[_-](?:articles?|content|links|posts?|stories)", re.I)
# An element with this share of the running text or more holds the article, whatever its name.
WRAPS = 0.8
ARTICLE = frozenset(("article", "main"))
# Elements that hold an article or part of it, not just a block of its text.
CONTAINERS = frozenset("div section form td center fieldset body".split())
# A part of a page with this share of the text beside it goes with it.
BELONGS = 0.25

# End tags that HTML lets authors leave out: an element ends where one of these begins, unless
# it lies outside the nearest of the last ones.
_CELLS = ("td", "th", "caption", "table")
_LEFT_OUT = {
    **{name: (("p",), ("button", *_CELLS)) for name in (
        "address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
        "main menu nav ol p pre section table ul").split()},
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr", "caption"), ("table",)),
    **{name: (("thead", "tbody", "tfoot", "caption"), ("table",)) for name in ("thead", "tbody", "tfoot")}}


@dataclass(eq=False)
class Element:
    """An element, by the tokens between its tags; one that is never closed goes on to its parent's end."""

    name: str
    parent: Element | None
    first: int
    last: int = -1

    def __post_init__(self) -> None:
        inline = self.parent and self.name in INLINE and self.name != "a"
        self.block: str = self.parent.block if inline else self.name
        outer = self.parent and self.parent.article
        self.article: Element | None = outer or (self if self.name in ARTICLE else None)  # the outermost around it


@dataclass
class Token:
    """A tag, or a text between tags with the element that holds it."""

    feature: str
    text: str | None = None
    words: int = 0
    parts: bool = False
    aside: bool = False
    article: bool = False
    element: Element | None = None


class _Open:
    """The elements open at a point of the page, found by name without a search."""

    def __init__(self) -> None:
        self.stack: list[Element] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def last(self, names: Iterable[str]) -> int:
        return max((self.places[name][-1] for name in names if self.places[name]), default=-1)

    def open(self, name: str, at: int) -> Element:
        if name in _LEFT_OUT:
            ended, outside = _LEFT_OUT[name]
            if (place := self.last(ended)) > self.last(outside):
                self.close(place, at)
        self.places[name].append(len(self.stack))
        self.stack.append(Element(name, self.stack[-1] if self.stack else None, at))
        return self.stack[-1]

    def end(self, name: str, at: int) -> None:
        """An end tag.  It has no effect without its element, or from a table cell on what is around the table."""
        place = self.last((name,))
        if place >= 0 and (name in ("table", "tr", "tbody", "thead", "tfoot", *_CELLS) or place > self.last(_CELLS)):
            self.close(place, at)

    def close(self, place: int, at: int) -> None:
        for element in self.stack[place:]:
            element.last = at
            self.places[element.name].pop()
        del self.stack[place:]


def _mark_asides(tokens: list[Token], asides: list[Element], articles: list[Element]) -> None:
    """Mark the texts of asides.  An element is none if it holds the longest article, or nearly
    all running text (that of the articles, where the page marks any)."""
    marked = any(t.article and t.words for t in tokens)
    running = [0]
    for token in tokens:
        counts = (token.article or not marked) and token.feature not in ("text in a", "text in title")
        running.append(running[-1] + token.words * counts)

    def words(element: Element) -> int:
        return running[element.last] - running[element.first]

    longest = max(articles, key=words, default=None)
    depth = [0] * (len(tokens) + 1)
    for element in asides:
        holds = longest is not None and element.first <= longest.first and longest.last <= element.last
        if not holds and (not words(element) or words(element) < WRAPS * running[-1]):
            depth[element.first] += 1
            depth[element.last] -= 1
    for token, inside in zip(tokens, accumulate(depth)):
        token.aside = token.text is not None and inside > 0


def page_tokens(page: str) -> list[Token]:
    """The page's tags and texts in order.  Scripts, styles and comments are left out."""
    out: list[Token] = []
    elements = _Open()
    asides: list[Element] = []
    outer_articles: list[Element] = []
    for match in _TOKENS.finditer(page):
        piece = match[0]
        tag = _TAG.match(piece)
        in_article = any(elements.places[name] for name in ARTICLE)
        if tag is None:
            if piece[:2] in ("<!", "<?"):
                continue
            text = html.unescape(piece)
            holder = elements.stack[-1] if elements.stack else None
            out.append(Token(f"text in {holder.block if holder else ''}", text, len(text.split()), article=in_article, element=holder))
            continue
        if match[1]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if closing:
            elements.end(name, len(out))
        elif name not in VOID:
            element = elements.open(name, len(out))
            names = " ".join(filter(None, (x for found in _NAMED.findall(piece) for x in found))).split()
            if name in ASIDE or (name == "header" and not in_article) or (
                    name not in ("html", "body", *ARTICLE) and any(map(ASIDE_NAMES.fullmatch, names))):
                asides.append(element)
            elif name in ARTICLE and not in_article:
                outer_articles.append(element)
        out.append(Token(("/" if closing else "") + name, parts=name not in INLINE))
    elements.close(0, len(out))
    _mark_asides(out, asides, outer_articles)
    return out


def holder_of(tokens: list[Token], first: int, last: int) -> tuple[int, int]:
    """Bounds of the element that holds the article of which ``first`` to ``last`` is the best stretch.

    That is the marked article with most of the stretch.  On pages that mark none it is the
    smallest container around the stretch, and then each one further out whose own text
    belongs to it: much running text, or a heading, and not mostly links.
    """
    texts = [t for t in tokens[first:last] if t.words and not t.aside]
    running, links, headings = [0], [0], [0]
    for t in tokens:
        words = 0 if t.aside else t.words
        is_link = t.feature == "text in a"
        running.append(running[-1] + words * (not is_link))
        links.append(links[-1] + words * is_link)
        headings.append(headings[-1] + words * (t.feature in ("text in h1", "text in h2")))

    def within(sums: list[int], element: Element) -> int:
        return sums[element.last] - sums[element.first]

    in_articles: Counter[Element] = Counter()
    for t in texts:
        if t.element and t.element.article:
            in_articles[t.element.article] += t.words
    for article, words in in_articles.most_common(1):
        if 2 * words >= sum(t.words for t in texts):
            return article.first, article.last
    element = texts[0].element if texts else None
    while element and element.last < last and running[last] + links[last] > running[element.last] + links[element.last]:
        element = element.parent
    while element and element.parent and element.name != "body":
        outer = element.parent
        more, more_links = (within(sums, outer) - within(sums, element) for sums in (running, links))
        belongs = more >= BELONGS * within(running, element) or within(headings, outer) > within(headings, element)
        if element.name in CONTAINERS and (more or more_links) and not (belongs and more > more_links):
            break
        element = outer
    return (element.first, element.last) if element else (first, last)


class RegionModel:
    """What a word of each kind of text adds to a stretch, and what each tag takes off."""

    def __init__(self, words: dict[str, float], tags: dict[str, float]) -> None:
        self.words, self.tags = words, tags

    def score(self, token: Token) -> float:
        if token.text is None:
            return -self.tags.get(token.feature, 0.1 if token.feature.strip("/") in PROSE else 1.0)
        return 0.0 if token.aside else token.words * self.words.get(token.feature, 0.5)

    def region(self, tokens: list[Token]) -> tuple[int, int]:
        """Bounds of the stretch with the highest score; the first of equals, or nothing."""
        best, bounds, total, begin = 0.0, (0, 0), 0.0, 0
        for at, token in enumerate(tokens):
            if total <= 0:
                total, begin = 0.0, at
            total += self.score(token)
            if total > best:
                best, bounds = total, (begin, at + 1)
        return bounds

    def text(self, page: str) -> str:
        """The main text: white space made single, blocks in page order."""
        tokens = page_tokens(page)
        first, last = self.region(tokens)
        if first < last:
            first, last = holder_of(tokens, first, last)
        parts = [" " if t.parts else "" if t.text is None or t.aside else t.text for t in tokens[first:last]]
        return " ".join("".join(parts).split())


def fit(pages: list[str], rounds: int = 5) -> RegionModel:
    """Learn weights from the pages that mark their article.

    Tags start with the share of their uses that lie outside articles.  Then, wherever the
    best stretch of a page is not its article, weights move towards the stretch that it
    should have been (a structured perceptron), each keeping its sign.
    """
    labelled = []
    for page in pages:
        tokens = page_tokens(page)
        inside = [i for i, t in enumerate(tokens) if t.article and not t.aside and t.words]
        if inside:
            labelled.append((tokens, (inside[0], inside[-1] + 1)))
    used, outside = Counter(), Counter()
    for tokens, (first, last) in labelled:
        used.update(t.feature for t in tokens)
        outside.update(t.feature for t in (*tokens[:first], *tokens[last:]))
    model = RegionModel({f: 1.05 - outside[f] / n for f, n in used.items() if f.startswith("text in ")},
                        {f: 0.05 + 5 * outside[f] / n for f, n in used.items() if not f.startswith("text in ")})
    for _ in range(rounds):
        wrong = 0
        for tokens, right in labelled:
            found = model.region(tokens)
            if found == right:
                continue
            wrong += 1
            for (first, last), sign in ((right, 1), (found, -1)):
                for feature, n in Counter(t.feature for t in tokens[first:last]).items():
                    if feature in model.tags:
                        model.tags[feature] = max(0.01, model.tags[feature] - 0.1 * sign * min(n, 5))
                    elif feature in model.words:
                        model.words[feature] = max(0.01, model.words[feature] + 0.02 * sign * min(n, 5))
        if not wrong:
            break
    return model


def labelled_sample(marked: DataFrame) -> list[str]:
    """The ``LABELLED_PAGES`` pages of lowest hash, repeats included.

    Hashes alone are ranked first, so only the pages chosen leave their tasks, each once.
    """
    hashed = marked.select("html", F.xxhash64("html").alias("hash"))
    last = hashed.select("hash").orderBy("hash").limit(LABELLED_PAGES).agg(F.max("hash")).first()[0]
    chosen = hashed.where(F.col("hash") <= F.lit(last)).groupBy("hash", "html").agg(F.count("*").alias("copies")).collect()
    pages = [[row.html] * min(row.copies, LABELLED_PAGES) for row in sorted(chosen, key=lambda row: (row.hash, row.html))]
    return [page for copies in pages for page in copies][:LABELLED_PAGES]


def main_texts(pages: DataFrame, model: RegionModel | None = None, id_column: str = "page_id", url_column: str = "url",
               html_column: str = "html") -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``.

    Without a ``model`` one is fitted to at most ``LABELLED_PAGES`` pages that mark their
    article, taken by a hash of the page.  Null and empty pages, and pages without words,
    have an empty text.  Repeated rows are read like any others.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    if model is None:
        marked = rows.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
        model = fit(labelled_sample(marked))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.text(page.as_py() or "") for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
