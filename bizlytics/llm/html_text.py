"""Main text of web pages by tree scoring.

Every paragraph gives points for its length and commas to the elements around
it, fewer the further away they are, discounted by the share of its text that
lies in links.  The element with the most points holds the article; it is kept
with those of its siblings that are not mostly links.  Menus, notices,
adverts, forms, reader comments and the like give and get no points and are
never part of the text, however long they are.

Often only a class, id or role says what an element is, and such names also occur
on containers of the article.  A name such as "has-sidebar" or "comments-open" says
what an element has, not what it is, and marks nothing.  Nor is an element dropped
that the page's article stands in: its first article or main element that
fewest marked elements surround, or its heading if all paragraphs are surrounded.

The time grows in proportion to the page, however deeply its elements are nested.

Defined results: null, empty or text-free pages give an empty text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCK = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol option p pre section summary table
tbody td tfoot th thead tr ul""".split())
#: Elements that never hold article text.
UNWANTED = set("""aside button canvas datalist dialog embed footer form head iframe input label menu nav noscript object
script select style svg template textarea title""".split())
#: Words in a class, id or role that mark such an element.
UNWANTED_WORDS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar
navigation newsletter notice notices outbrain overlay pager pagination popup privacy promo promoted promotion related
reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription taboola
toolbar widget""".split())
#: Words that turn such a name into a property of the element.
PROPERTY_WORDS = set("closed disabled enabled free has no non off on open with without".split())
#: A new element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPE = set("article aside blockquote body div footer header main nav ol section table td th ul".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACES = re.compile(r"\s+")


class PageTree(HTMLParser):
    """Elements with their parents, and the blocks of text between block elements.

    An element has a higher number than its parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["page"], [-1]
        # of each element: is it unwanted, marked by name, in a link, in an article; the block element around it
        self.unwanted, self.marked, self.in_link, self.in_article, self.block = [False], [False], [False], [False], [0]
        self.open = [0]
        self.depths: dict[str, list[int]] = {"page": [0]}  # where in ``open`` each tag stands
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.parts: list[str] = []
        self.in_links = 0

    def end_block(self) -> None:
        text = SPACES.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append((self.block[self.open[-1]], text, min(self.in_links, len(text))))
        self.parts, self.in_links = [], 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def close_until(self, tags: set[str], scope: set[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``scope`` is nearer."""
        nearest = lambda kinds: max((self.depths[tag][-1] for tag in kinds if self.depths.get(tag)), default=0)
        depth = nearest(tags)
        if depth and depth >= nearest(scope):
            closed = self.open[depth:]
            if any(self.tags[i] in BLOCK for i in closed):
                self.end_block()
            for i in closed:
                self.depths[self.tags[i]].pop()
            del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag in BLOCK:
            self.close_until({"p"}, SCOPE)
            if tag in ENDS:
                self.close_until(ENDS[tag], SCOPE - ENDS[tag])
            self.end_block()
        if tag in VOID:
            return
        inside, element = self.open[-1], len(self.tags)
        marked = self.is_marked(tag, attrs)
        self.marked.append(marked and tag in BLOCK)
        self.unwanted.append(self.unwanted[inside] or self.is_unwanted(tag, attrs) or marked and tag not in BLOCK)
        self.tags.append(tag)
        self.parents.append(inside)
        self.in_link.append(self.in_link[inside] or tag == "a")
        self.in_article.append(self.in_article[inside] or tag in ("article", "main"))
        self.block.append(element if tag in BLOCK else self.block[inside])
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(element)

    def is_unwanted(self, tag: str, attrs: list) -> bool:
        if tag in UNWANTED:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        if tag == "header":
            return not self.in_article[self.open[-1]]
        return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)

    def is_marked(self, tag: str, attrs: list) -> bool:
        if tag in ("html", "body", "header"):
            return False
        names = [{part.lower() for part in NAME_PARTS.findall(name)} for kind, value in attrs
                 if kind in ("class", "id", "role") and value for name in value.split()]
        return any(name & UNWANTED_WORDS and not name & PROPERTY_WORDS for name in names)

    def drop_marked(self) -> None:
        """Drop the blocks in marked elements, but for those that the article stands in."""
        marks = [0]
        for element in range(1, len(self.tags)):
            marks.append(marks[self.parents[element]] + self.marked[element])
        filled = {at for at, _, _ in self.blocks}
        for at in range(len(self.tags) - 1, 0, -1):
            if at in filled:
                filled.add(self.parents[at])
        homes = [i for i in filled if self.tags[i] in ("article", "main") and not self.marked[i]]
        if not homes and all(marks[at] for at, _, _ in self.blocks if self.tags[at] == "p"):
            homes = [i for i in filled if self.tags[i] == "h1"]
        home = min(homes, key=lambda i: (marks[i], i), default=0)
        around = set()
        while home > 0:
            around.add(home)
            home = self.parents[home]
        dropped = [False]
        for element in range(1, len(self.tags)):
            dropped.append(dropped[self.parents[element]] or self.marked[element] and element not in around)
        self.blocks = [block for block in self.blocks if not dropped[block[0]]]

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self.close_until({tag}, SCOPE - {tag} if tag not in SCOPE else {"page"})

    def handle_data(self, data: str) -> None:
        if not self.unwanted[self.open[-1]]:
            self.parts.append(data)
            if self.in_link[self.open[-1]]:
                self.in_links += len(data.strip())


def worth(text: str, in_links: int) -> float:
    """Points that a block of text gives."""
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - in_links / len(text))


def main_text(html: str | None) -> str:
    if not html:
        return ""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    tree.drop_marked()
    if not tree.blocks:
        return ""
    elements = range(len(tree.tags))
    points, nearer, size, linked = ([0.0] * len(elements) for _ in range(4))
    for at, text, in_links in tree.blocks:
        # a paragraph's own element is skipped: what stands around it is scored
        inner = tree.tags[at] in ("p", "pre", "li", "td", "dd", "h1", "h2", "h3")
        nearer[tree.parents[at] if inner else at] += worth(text, in_links)
        size[at] += len(text)
        linked[at] += in_links
    for i in reversed(elements[1:]):
        above = tree.parents[i]
        # all of the points to the nearest element, a half to the next, then two thirds of the last
        points[above] += nearer[i] / 2 + points[i] * 2 / 3
        size[above] += size[i]
        linked[above] += linked[i]
    points = [a + b for a, b in zip(points, nearer)]
    best = max(elements, key=lambda i: (points[i] * (1 - linked[i] / max(size[i], 1)), -i))
    # a section of an article stands for the whole article
    above = best
    while above >= 0:
        if tree.tags[above] in ("article", "main"):
            best = above
        above = tree.parents[above]
    kept = {best}
    if tree.tags[best] not in ("article", "main", "page"):
        kept |= {i for i in elements if tree.parents[i] == tree.parents[best] and 2 * linked[i] <= size[i]}
    for i in elements[1:]:
        if tree.parents[i] in kept:
            kept.add(i)
    return "\n\n".join(text for at, text, _ in tree.blocks if at in kept)


def page_text(html: str | Column = "html") -> Column:
    """Main text of each page: blocks in page order, an empty line between them."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extracted(html)
