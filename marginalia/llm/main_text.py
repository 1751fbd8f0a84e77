"""Extract the main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one for each block element. A line's length counts as 0
where it can't belong to the article (menus, adverts, forms and so on). Sums of lengths
over sliding windows of lines then rise steeply where an article begins (a surge) and
fall to nothing where it ends (a dive); the text between these points is kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter

from pyspark.sql import DataFrame

from marginalia.llm.columns import add_column

#: Lines before and after a line that its window holds.
REACH = 1
#: Characters in a window that make a surge.
SURGE = 60

# HTML elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# HTML elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# HTML elements whose content is not markup and not text to read.
RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
# HTML elements that never hold an article's text.
ASIDE = frozenset("aside button dialog footer form menu nav object select svg".split())
# Names in class, id and role that mark what stands beside an article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer header login menu modal nav navbar navigation newsletter notice notification popup promo promotion"
    " related share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""\shidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true""", re.I)


class PageLines:
    """The lines of a page: text, whether an element puts it beside the article, marks around it, marks around its article element, characters in links.

    A mark is the number of an element that stands beside the article by its class, id or role.
    """

    def __init__(self, page: str):
        self.lines: list[tuple[str, bool, tuple[int, ...], tuple[int, ...] | None, int]] = []
        self.text: list[str] = []
        self.linked = 0
        self.open: list[tuple[str, bool, tuple[int, ...], tuple[int, ...] | None]] = []  # element, then as in lines
        self.marks = 0
        self.count: Counter[str] = Counter()
        at = 0
        while tag := TAG.search(page, at):
            self._add(page[at : tag.start()])
            at = tag.end()
            if name := (tag[2] or "").lower():
                if tag[1]:
                    self._close(name)
                elif name in RAW:
                    end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at)
                    at = end.end() if end else len(page)
                else:
                    self._open(name, tag[3])
        self._add(page[at:])
        self._end_line()

    def _inside(self) -> tuple[bool, tuple[int, ...], tuple[int, ...] | None]:
        return self.open[-1][1:] if self.open else (False, (), None)

    def _add(self, text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            self.text.append(text)
            self.linked += len(text) if self.count["a"] else 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, *self._inside(), self.linked))
        self.text, self.linked = [], 0

    def _open(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self._end_line()
            if self.count["p"] and name != "body":  # a block ends an open paragraph
                self._close("p")
        elif name == "br":
            self.text.append(" ")
        if name in VOID:
            return
        aside, marks, article = self._inside()
        names = {w for m in NAMED.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()} if attributes else ()
        if name not in ("html", "body", "main"):
            aside = aside or name in ASIDE or (name == "header" and article is None) or bool(attributes and HIDDEN.search(attributes))
            if not ASIDE_WORDS.isdisjoint(names):
                self.marks += 1
                marks = (*marks, self.marks)
        self.open.append((name, aside, marks, marks if name in ("article", "main") else article))
        self.count[name] += 1

    def _close(self, name: str) -> None:
        if name in BLOCKS:
            self._end_line()
        if self.count[name]:
            while True:
                last = self.open.pop()[0]
                self.count[last] -= 1
                if last == name:
                    break


def _article_lines(page: str) -> list[tuple[str, bool, bool, int]]:
    """The lines of a page: text, whether it stands beside the article, whether it is in an article element, characters in links.

    A class, id or role doesn't count on an element with most of the page's text. If all article
    elements still stand aside by one, the outermost of these don't count either, unless they only hold
    a teaser. As such articles may be comments, they then are text like any other.
    """
    lines = PageLines(page).lines
    held: Counter[int] = Counter()
    for text, aside, marks, _, _ in lines:
        held.update({} if aside else dict.fromkeys((0, *marks), len(text)))
    void = {mark for mark, n in held.items() if 2 * n > held[0]}
    articles = {(marks, around) for _, aside, marks, around, _ in lines if around is not None and not aside}
    free = any(void.issuperset(marks) for marks, _ in articles)
    while not any(void.issuperset(marks) for marks, _ in articles) and (outermost := {min(rest) for _, around in articles if (rest := {m for m in around if held[m] >= SURGE} - void)}):
        void |= outermost
    return [(text, aside or not void.issuperset(marks), free and around is not None, linked) for text, aside, marks, around, linked in lines]


def main_text(page: str | None) -> str:
    """The article's lines, joined by line feeds; empty for a null or a page without text.

    If the page has article elements, all their lines are kept but those that stand aside, and
    no others. Else lines that are mostly links don't count, and if no window makes a surge,
    the longest stretch is kept.
    """
    lines = _article_lines(page or "")
    if in_article := [text for text, aside, article, _ in lines if article and not aside]:
        return "\n".join(in_article)
    size = [0 if aside or 2 * linked > len(text) else len(text) for text, aside, _, linked in lines]
    sums = [0] * (len(size) + 1)
    for i, n in enumerate(size):
        sums[i + 1] = sums[i] + n
    window = [sums[min(len(size), i + REACH + 1)] - sums[max(0, i - REACH)] for i in range(len(size))]
    stretches, start = [], None
    for i, n in enumerate([*window, 0]):
        if n and start is None:
            start = i
        elif not n and start is not None:
            stretches.append((start, i))
            start = None
    kept = [(a, b) for a, b in stretches if max(window[a:b]) >= SURGE] or sorted(stretches, key=lambda s: sums[s[0]] - sums[s[1]])[:1]
    return "\n".join(lines[i][0] for a, b in kept for i in range(a, b) if size[i])


def extract_main_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page; a column of that name is replaced."""
    return add_column(pages, into, "string", lambda: lambda batch: [main_text(page.as_py()) for page in batch.column(html_column)])
