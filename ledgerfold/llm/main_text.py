"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, each with its path of tags from the root.
Text length and punctuation outside links are summed per path and divided by the
number of its blocks. The ratios are smoothed along the page, fused into one
score per path, and paths that score well against the best one hold the
article; headings, lists and quotes beside them belong to it. Parts that pages
mark as menus, adverts, comments and the like don't count, nor do forms, unless
they turn out to wrap the article.

A null or empty page has an empty text. Repeated rows are read alike; columns
other than page_id, url and html are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.text import read_table

#: Tags that run inside a line of text and so don't end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose text is never part of an article.
OUTSIDE = set("aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea "
              "title video audio".split())
#: Names that mark such parts as a class, id or role, also in front of a hyphen or underscore.
MARKS = set("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
            "disqus footer menu nav navbar navigation newsletter notice notices pagination popup promo promoted related reply replies "
            "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = {"article", "main"}
#: Tags that an opening tag closes, and the tags that stop the search for them.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Tags that hold running text; only a whole name marks them as something else.
TEXT_TAGS = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
#: Tags that group parts of an article, such as lists.
GROUPS = set("blockquote dl figure ol section table tbody thead tr ul".split())
PUNCTUATION = re.compile("[.,;:!?。，、]")
UNFINISHED = re.compile("<[A-Za-z/!?]")
#: Elements nested deeper than this count as siblings, as browsers treat them.
MAX_DEPTH = 512
#: Share of the best path's score that makes a path content.
THRESHOLD = 0.25


class _Blocks(HTMLParser):
    """Collects (path, text, link characters) of every block outside the excluded parts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, tuple[int, ...]]] = []
        #: Marked elements and forms: whether the whole name is a mark, and their depth.
        self.marked: list[tuple[bool, int]] = []
        #: The marked elements around each block found.
        self.around: list[tuple[int, ...]] = []
        self.found: list[tuple[tuple[str, ...], str, int]] = []
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((tuple(tag for tag, _, _ in self.open), text, self.linked))
            self.around.append(self.open[-1][2] if self.open else ())
        self.parts, self.linked = [], 0

    def _close(self, tags: set[str], stops: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in stops:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "a":
                self.in_link = True
            elif tag in ("br", "img", "wbr"):
                self.parts.append(" " if tag == "br" else "")
            return
        self.end_block()
        if tag in VOID:
            return
        self._close({"p"}, {"table", "td", "th", "button"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        inside = any(t in ARTICLE for t, _, _ in self.open)
        names = {w for name, value in attrs if name in ("class", "id", "role") for w in (value or "").lower().split()}
        outside = tag in OUTSIDE or (tag == "header" and not inside) or bool(self.open and self.open[-1][1])
        marks = self.open[-1][2] if self.open else ()
        del self.open[MAX_DEPTH - 1:]
        whole = bool(names & MARKS)
        begun = tag not in TEXT_TAGS and any(re.split("[-_]", name)[0] in MARKS for name in names)
        if tag not in ARTICLE | {"html", "body"} and (whole or begun or tag == "form"):
            marks += (len(self.marked),)
            self.marked.append((whole, len(self.open)))
        self.open.append((tag, outside, marks))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in INLINE:
            self.end_block()
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            self.linked += len(data.strip()) * self.in_link

    def blocks(self) -> list[tuple[tuple[str, ...], str, int]]:
        """The blocks found, without marked elements and forms that don't wrap the article.

        An element wraps it if it holds the page's only article or main tags, or
        most of its text while no whole name marks it.
        """
        held: dict[int, int] = defaultdict(int)
        tagged, free = set(), False
        for (path, text, _), marks in zip(self.found, self.around):
            free = free or (not marks and not ARTICLE.isdisjoint(path))
            last = max((i for i, tag in enumerate(path) if tag in ARTICLE), default=-1) if marks else -1
            for m in marks:
                held[m] += len(text)
                if last > self.marked[m][1]:
                    tagged.add(m)
        total = sum(len(text) for _, text, _ in self.found)
        wraps = {m for m in held if (m in tagged and not free) or (not self.marked[m][0] and 2 * held[m] > total)}
        return [block for block, marks in zip(self.found, self.around) if wraps.issuperset(marks)]


def content_paths(blocks: list[tuple[tuple[str, ...], str, int]]) -> set[tuple[str, ...]]:
    """The paths whose smoothed and fused text and punctuation ratios reach THRESHOLD of the best."""
    sums: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0, 0, 0])
    for path, text, linked in blocks:
        own = max(0, len(text) - linked)
        for k, x in enumerate((1, own, len(PUNCTUATION.findall(text)) * own / len(text))):
            sums[path][k] += x
    ratios = [(sums[path][1] / sums[path][0], sums[path][2] / sums[path][0]) for path, _, _ in blocks]
    scores: dict[tuple[str, ...], list[float]] = defaultdict(list)
    for i, (path, _, _) in enumerate(blocks):
        around = ratios[max(0, i - 1):i + 2] + [ratios[i]] * 2
        length, marks = (sum(r[k] for r in around) / len(around) for k in (0, 1))
        scores[path].append(length * (1 + marks))
    means = {path: sum(x) / len(x) for path, x in scores.items() if sums[path][1]}
    return {path for path, score in means.items() if score >= THRESHOLD * max(means.values())}


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space inside a block as single spaces."""
    parser, html = _Blocks(), html or ""
    # Behind the last ">" no tag is complete; what an unfinished one holds is markup.
    end = html.rfind(">") + 1
    parser.feed(html[:end] + UNFINISHED.split(html[end:], maxsplit=1)[0])
    parser.close()
    parser.end_block()
    blocks = parser.blocks()
    if any(ARTICLE & set(path) for path, _, _ in blocks):
        blocks = [b for b in blocks if ARTICLE & set(b[0])]
    chosen = content_paths(blocks)

    def holder(path: tuple[str, ...]) -> tuple[str, ...]:
        path = path[:-1]
        while path and path[-1] in GROUPS:
            path = path[:-1]
        return path

    holders = {holder(path) for path in chosen}

    def beside(path: tuple[str, ...]) -> bool:
        return holder(path) in holders or any(path[:i] in holders and path[i - 1] in ARTICLE for i in range(1, len(path)))

    return "\n".join(text for path, text, linked in blocks if path in chosen or (beside(path) and 2 * linked <= len(text)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``."""
    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None).astype(object)

    out = pages.select("page_id", "url", texts(F.coalesce("html", F.lit(""))).alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))
