"""The main text of web pages, without menus, adverts, comments and other surroundings.

A page is read as a flat row of text blocks. Each block is described by its number of
words and the share of them that lies in links, by the same two figures of the block
before and after it, by whether its element is made for running text, and by what its
surroundings in the page are marked as. A decision tree decides which blocks belong to the main text. It is trained on LABELLED_PAGES,
a small table of made-up page layouts, each time a task starts.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One tag, comment or declaration. Quotes count only where an attribute's value begins.
TAG = re.compile(
    r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>=]++|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""",
                       re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")

#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
SKIPPED = frozenset("""script style title noscript template iframe object svg math canvas audio video
    textarea select button noembed noframes""".split())
#: Elements that end when the next one of their kind begins.
REPEATED = frozenset("p li dt dd tr td th option".split())

#: Elements made for running text and its headings.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())

#: Elements and roles of the page that hold the main text, or something else.
MAIN_ELEMENTS = frozenset("article main".split())
OTHER_ELEMENTS = frozenset("nav aside footer dialog menu".split())
OTHER_ROLES = frozenset("""navigation banner contentinfo complementary search form dialog alert alertdialog menu
    menubar toolbar status""".split())
#: Parts of class names and ids that tell the same.
MAIN_NAMES = frozenset("article content entry main post story".split())
OTHER_NAMES = frozenset("""ad ads adsbygoogle adsense advert advertisement advertising adverts alert aside banner
    breadcrumb breadcrumbs comment comments consent cookie cookies copyright discussion disqus footer gdpr login
    menu menubar modal nav navbar navigation newsletter notice notification overlay pager pagination paywall
    popular popup promo promotion recommended related replies reply respond share sharing sidebar signup
    skip social sponsor sponsored subscribe subscription toolbar trending widget""".split())
#: With one of these, a name such as has-sidebar describes the page and not the element.
DESCRIBING = frozenset("has is no open with without".split())

#: What the surroundings of a block are marked as. A form may wrap the whole page.
FORM, OTHER, UNMARKED, MAIN = -2, -1, 0, 1

#: Made-up page layouts: +12 stands for a block of 12 words of main text, -3 for one of 3 other words.
LABELLED_PAGES = [
    "<nav><a>-1</a><a>-1</a></nav><article><h1>+7</h1><p>+60</p><p>+2</p><p>+1</p></article><footer>-9</footer>",
    "<header><div>-3</div></header><main><h1>+5</h1><p>+9</p><p><a>+6</a></p><p>+35</p></main><aside>-40</aside>",
    "<article><h2>+4</h2><p>+25</p><div class=ad>-12</div><p>+30</p></article><div class=comments><p>-45</p></div>",
    "<div class=cookie-notice>-30</div><article><p>+3</p><ul><li>+2</li><li><a>+4</a> +1</li></ul></article>",
    "<article><p>+2</p></article><div>-2</div>", "<div>-1</div><div>-9</div><main>+1</main>", "<article>+8</article>",
    "<div>-3</div><article><h1>+4</h1><p>+3</p><p>+1</p><p>+7</p><p>+1</p><p>+3</p></article><div>-9</div><div>-2</div>",
    "<div>-12</div><main><p>+1</p><p>+12</p><p>+2</p><p>+15</p><p>+6</p><p>+1</p><p>+9</p></main><div>-6</div>",
    "<div>-5</div><div>-8</div><article><p><a>+3</a></p><p><a>+9</a></p><p>+2 <a>+2</a></p><p>+4</p></article>",
    "<form>-3</form><article><p>+80</p><p>+5</p></article><form><p>-20</p></form><footer><p>-60</p></footer>",
    "<ul><li><a>-1</a></li><li><a>-2</a></li><li><a>-1</a></li></ul><h1>+6</h1><p>+50</p><p>+70</p><div>-4</div>",
    "<div><a>-2</a> -1 <a>-1</a></div><div>-3</div><div><a>-5</a></div><h1>+8</h1><p>+40</p><p>+12</p><p>+33</p>",
    "<table><tr><td><a>-2</a></td><td><a>-3</a></td></tr></table><p>+45</p><p>+6</p><p>+90</p><p><a>-3</a></p>",
    "<div>-2</div><div><a>-1</a></div><h1>+9</h1><div>+120</div><div><a>-4</a></div><div><a>-6</a></div><div>-5</div>",
    "<h1>+5</h1><p>+30</p><h2>+3</h2><p>+25 <a>+3</a> +20</p><p>+28</p><ul><li><a>-7</a></li><li><a>-9</a></li></ul>",
    "<div><a>-1</a></div><div>-2</div><h1>+5</h1><p>+40</p><p>+3</p><p>+2</p><p>+60</p><p>+4</p><div>-8</div>",
    "<div>-14</div><div>-6</div><h1>+3</h1><p>+8</p><p>+12</p><p>+5</p><div><a>-2</a> -3</div><div>-11</div>",
    "<p><a>-12</a></p><p><a>-15</a></p><h1>+4</h1><p>+22</p><p>+18</p><p>+26</p><p><a>-2</a> -1</p><div>-2</div>",
]


def marked_as(tag: str, attributes: str, around: int) -> int | None:
    """What an element's content is marked as, given what is around it; None if it is hidden."""
    names, role = [], ""
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "style" and HIDDEN.search(value) or name == "aria-hidden" and value == "true":
            return None
        if name == "role":
            role = value.lower()
        elif name in ("class", "id"):
            names += value.split()
    if around == OTHER or tag in ("html", "body"):
        return around
    parts = [{p.lower() for p in NAME_PART.findall(name)} for name in names]
    parts = set().union(*(p for p in parts if not p & DESCRIBING))
    if tag in OTHER_ELEMENTS or role in OTHER_ROLES or parts & OTHER_NAMES:
        return OTHER
    if tag in MAIN_ELEMENTS or role in MAIN_ELEMENTS or parts & MAIN_NAMES:
        return MAIN
    if around != MAIN and (tag == "header" or "header" in parts):
        return OTHER
    return FORM if tag == "form" else around


def text_blocks(html: str) -> list[tuple[str, int, int, int, bool]]:
    """(text, words, words in links, marked as, in PROSE) of each block of a page that has a word."""
    blocks, parts, linked = [], [], 0
    open_, state, in_link, at, skip_to = [], UNMARKED, False, 0, None

    def text_to(end: int) -> None:
        nonlocal linked
        if end > at:
            text = html[at:end]
            if "&" in text:
                text = unescape(text)
            parts.append(text)
            if in_link:
                linked += len(text.split())

    def close_block() -> None:
        nonlocal parts, linked
        if parts:
            words = "".join(parts).split()
            if words:
                blocks.append((" ".join(words), len(words), min(linked, len(words)), state,
                               bool(open_) and open_[-1][0] in PROSE))
            parts, linked = [], 0

    while found := TAG.search(html, at):
        text_to(found.start())
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append("\n")
            if closing or tag in VOID or not attributes or marked_as(tag, attributes, OTHER) is not None:
                continue
            skip_to = tag  # a hidden part of a line
        elif not closing and tag in SKIPPED:
            skip_to = tag
            if tag == "title":
                close_block()
        else:
            close_block()
            if closing:
                for i in range(len(open_) - 1, -1, -1):
                    if open_[i][0] == tag:
                        state = open_[i][1]
                        del open_[i:]
                        break
                continue
            if tag in VOID:
                continue
            if open_ and (open_[-1][0] == "p" or open_[-1][0] == tag and tag in REPEATED):
                state = open_.pop()[1]
            inside = marked_as(tag, attributes, state)
            if inside is not None:
                open_.append((tag, state))
                state = inside
                continue
            skip_to = tag
        at = end_of_element(html, at, skip_to)
    text_to(len(html))
    close_block()
    return blocks


def end_of_element(html: str, at: int, tag: str) -> int:
    """Where the element whose start tag ends at `at` ends, with other elements of its name inside it."""
    depth = 1
    for found in re.compile(rf"<(/?){re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).finditer(html, at):
        if tag in ("script", "style", "title", "textarea"):
            if found[1]:
                return found.end()
            continue
        depth += -1 if found[1] else 1
        if not depth:
            return found.end()
    return len(html)


def features(words: np.ndarray, linked: np.ndarray, marks: np.ndarray, prose: np.ndarray,
             pages: np.ndarray) -> np.ndarray:
    """One row per block: mark, prose, words and share of words in links, then these two of its neighbours."""
    own = np.stack((words, linked / np.maximum(words, 1)), axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = pages[1:] == pages[:-1]
    before[1:][same] = own[:-1][same]
    after[:-1][same] = own[1:][same]
    return np.column_stack((marks, prose, own, before, after))


class DecisionTree:
    """A binary classification tree that splits where the Gini impurity falls most."""

    def __init__(self, x: np.ndarray, y: np.ndarray, depth: int = 6):
        self.nodes: list[tuple[int, float, int, int, bool]] = []  # (feature, limit, left, right, verdict)
        self._grow(x, y, depth)

    def _grow(self, x: np.ndarray, y: np.ndarray, depth: int) -> int:
        node = len(self.nodes)
        self.nodes.append((0, np.inf, node, node, bool(2 * y.sum() >= len(y))))
        if depth and 0 < y.sum() < len(y):
            impurity, feature, limit = min(self._splits(x, y), default=(np.inf, 0, 0.0))
            if impurity < np.inf:
                low = x[:, feature] <= limit
                left, right = self._grow(x[low], y[low], depth - 1), self._grow(x[~low], y[~low], depth - 1)
                self.nodes[node] = (feature, limit, left, right, self.nodes[node][4])
        return node

    @staticmethod
    def _splits(x: np.ndarray, y: np.ndarray):
        for feature in range(x.shape[1]):
            values = np.unique(x[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                low = x[:, feature] <= limit
                yield sum(len(p) * p.mean() * (1 - p.mean()) for p in (y[low], y[~low])), feature, float(limit)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """The verdict on each row of x."""
        feature, limit, left, right, verdict = (np.array(c) for c in zip(*self.nodes))
        at = np.zeros(len(x), np.int64)
        while True:
            to = np.where(x[np.arange(len(x)), feature[at]] <= limit[at], left[at], right[at])
            if (to == at).all():
                return verdict[at]
            at = to


def trained_tree() -> DecisionTree:
    """The tree that tells main text from the rest, trained on LABELLED_PAGES."""
    x, y = [], []
    for page in LABELLED_PAGES:
        spelled = re.sub(r"([+-])(\d+)", lambda m: " ".join([m[1]] * int(m[2])), page)
        texts, *figures = zip(*text_blocks(spelled))
        x.append(features(*map(np.array, figures), np.zeros(len(texts))))
        y += [t[0] == "+" for t in texts]
    return DecisionTree(np.concatenate(x), np.array(y))


FOUND = "page_id bigint, url string, text string, n_chars bigint, n_blocks bigint, n_kept bigint"


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page with its main text.

    Columns: page_id, url, text (blocks in page order, joined by one space; white space
    within a block is one space and character references are decoded), n_chars (its
    characters), n_blocks (text blocks of the page) and n_kept (those in the text).

    Null and empty pages have an empty text. Cut-off tags, unclosed elements and stray end
    tags do no harm. Repeated rows and rows without an id each give a row; other columns are ignored.
    """

    def extracted(parts):
        is_main = trained_tree()
        for part in parts:
            if not len(part):
                continue
            blocks = [text_blocks(html or "") for html in part["html"].to_pylist()]
            count = np.array([len(b) for b in blocks])
            first = np.concatenate(([0], np.cumsum(count)))
            flat = [b for own in blocks for b in own]
            figures = np.array([b[1:] for b in flat], np.float64).reshape(-1, 4)
            keep = is_main(features(*figures.T, np.repeat(np.arange(len(count)), count)))
            texts = [" ".join(flat[i][0] for i in range(a, b) if keep[i]) for a, b in zip(first, first[1:])]
            kept = np.diff(np.concatenate(([0], np.cumsum(keep)))[first])
            yield pa.record_batch({
                "page_id": part["page_id"], "url": part["url"], "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64()), "n_blocks": pa.array(count, pa.int64()),
                "n_kept": pa.array(kept, pa.int64())})

    return pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                        F.col(html_col).alias("html")).mapInArrow(extracted, FOUND)
