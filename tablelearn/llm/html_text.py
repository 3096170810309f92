"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Aligning the DOM trees of some of them by
simple tree matching shows which nodes never change and which slots vary
(content).  A constant text belongs to the template if most pages of the host
hold it in that place.  A page's text is what its varying slots hold, without the
parts that HTML itself marks as menus, notices, adverts, forms and the like.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.common import table, written
from tablelearn.llm.urls import host_and_path

#: Pages of a host that its template is learnt from, and the fewest that can show one.
SAMPLE_PAGES, FEWEST_PAGES = 6, 3
#: Sibling elements that are aligned with each other at a time, where their runs differ.
WINDOW = 64
#: Elements below this depth hang from the one above, so that broken pages cannot nest without end.
DEEPEST = 150

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr br".split())
_ASIDE = set("nav footer aside form script style noscript template head title button select textarea iframe object svg "
             "canvas dialog menu audio video".split())
#: Asides that stand within a line of text and do not end it.
_WITHIN = set("button select textarea script style noscript template svg canvas iframe object audio video".split())
_ASIDE_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|sidebar|comments?|disqus|repl(?:y|ies)|"
    r"nav\w*|menu|footer|masthead|breadcrumbs?|share|sharing|social|related|newsletter|subscribe|popup|modal|widget)(?=$|[\s_-])", re.I)


#: Class names that say how a page is laid out, not what an element is.
_LAYOUT_NAMES = re.compile(r"\S*(?<![a-z])(?:has|no|with)[-_]\S+", re.I)


class Node:
    """An element with its children: elements and pieces of text, in page order."""

    __slots__ = ("tag", "aside", "children")

    def __init__(self, tag: str, aside: bool = False):
        self.tag, self.aside, self.children = tag, aside, []


class _Builder(HTMLParser):
    """Builds a tree from any markup; end tags that a page leaves out are implied."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("page")
        self.open = [self.root]
        self.wrappers: set[int] = set()  # elements that only their class or id, or being a form, sets aside
        self.articles: list[list[Node]] = []  # what is set aside around each article

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE and tag not in _WITHIN:
            self._imply(tag)
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")}
        inside = any(x.tag in ("article", "main") for x in self.open)
        aside = (tag in _ASIDE and tag != "form" or tag == "header" and not inside or "hidden" in named
                 or named.get("aria-hidden") == "true" or named.get("role", "").lower() in _ASIDE_ROLES)
        called = tag == "form" or tag not in ("html", "body", "article", "main") and any(
            _ASIDE_NAMES.search(_LAYOUT_NAMES.sub(" ", named.get(x, ""))) for x in ("class", "id"))
        node = Node(tag, aside or called)
        if called and not aside:
            self.wrappers.add(id(node))
        if tag in ("article", "main") and not aside:
            around = [x for x in self.open if x.aside]
            if all(id(x) in self.wrappers for x in around):
                self.articles.append(around)
        self.open[-1].children.append(node)
        if tag not in _VOID and len(self.open) < DEEPEST:
            self.open.append(node)

    def _imply(self, tag):
        """A new block ends an open paragraph, and a list item or cell ends the one before it."""
        ends = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}.get(tag, set()) | {"p"}
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in ends:
                del self.open[k:]
                return
            if self.open[k].tag not in _INLINE:
                return

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def parse_marked_section(self, i, report=1):
        """Browsers read ``<![...>`` as a comment, whatever stands in it."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str | None) -> Node:
    """The page's tree.  What lies around the outermost article is never set aside by its name alone."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    for node in min(builder.articles, key=len, default=[]):
        node.aside = False
    return builder.root


def blocks(root: Node) -> Iterator[tuple[str, bool, str]]:
    """Each text block as (tag path, whether it lies in an article, text with single spaces), without asides."""
    held: list[str] = []

    def take(path, inside):
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            yield path, inside, text

    def walk(node, path, inside):
        for child in node.children:
            if isinstance(child, str):
                held.append(child)
            elif child.aside:
                if child.tag not in _INLINE and child.tag not in _WITHIN:
                    yield from take(path, inside)
            elif child.tag == "br":
                held.append(" ")
            elif child.tag in _INLINE:
                yield from walk(child, path, inside)
            else:
                yield from take(path, inside)
                own = inside or child.tag in ("article", "main")
                yield from walk(child, f"{path}/{child.tag}", own)
                yield from take(f"{path}/{child.tag}", own)

    yield from walk(root, "", False)
    yield from take("", False)


def _elements(node: Node) -> list[Node]:
    return [x for x in node.children if isinstance(x, Node) and not x.aside and x.tag not in _INLINE]


def align(one: Node, two: Node) -> list[tuple[Node, Node]]:
    """Pairs of elements that simple tree matching puts in the same place of two trees.

    Siblings of equal shape at both ends of two lists belong together.  What is
    left between them is matched ``WINDOW`` elements at a time, so time and
    memory grow in proportion to the pages.
    """
    sizes: dict[tuple[int, int], int] = {}
    shapes: dict[int, int] = {}

    def shape(node):
        if id(node) not in shapes:
            shapes[id(node)] = hash((node.tag, *map(shape, _elements(node))))
        return shapes[id(node)]

    def size(a, b):
        """Elements that a matching of the two subtrees joins."""
        if a.tag != b.tag:
            return 0
        key = id(a), id(b)
        if key not in sizes:
            sizes[key] = 1 + sum(size(x, y) for x, y in matched(a, b))
        return sizes[key]

    def matched(a, b):
        left, right = _elements(a), _elements(b)
        same = lambda pairs: sum(1 for _ in itertools.takewhile(lambda xy: shape(xy[0]) == shape(xy[1]), pairs))
        head = same(zip(left, right))
        tail = same(zip(reversed(left[head:]), reversed(right[head:])))
        yield from zip(left[:head], right[:head])
        left_mid, right_mid = left[head:len(left) - tail], right[head:len(right) - tail]
        for at in range(0, min(len(left_mid), len(right_mid)), WINDOW):
            yield from best(left_mid[at:at + WINDOW], right_mid[at:at + WINDOW])
        yield from zip(left[len(left) - tail:], right[len(right) - tail:])

    def best(left, right):
        grid = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                grid[i + 1][j + 1] = max(grid[i][j + 1], grid[i + 1][j], grid[i][j] + size(x, y))
        i, j = len(left), len(right)
        while i and j:
            if grid[i][j] == grid[i - 1][j]:
                i -= 1
            elif grid[i][j] == grid[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                yield left[i], right[j]

    pairs, todo = [], [(one, two)]
    while todo:
        pairs.append(todo.pop())
        todo += matched(*pairs[-1])
    return pairs


def _own_texts(node: Node) -> set[str]:
    """The blocks of text directly in an element, inline elements included."""
    alone = Node(node.tag)
    alone.children = [x if isinstance(x, str) or x.aside or x.tag in _INLINE else Node("br") for x in node.children]
    return {text for _, _, text in blocks(alone)}


def template_blocks(pages: list[str]) -> list[str]:
    """Texts, with their tag paths, that fill the same slot of every page."""
    first, *others = [parse(x) for x in pages]
    same: dict[int, list[set[str]]] = defaultdict(list)
    for other in others:
        for a, b in align(first, other):
            same[id(a)].append(_own_texts(b))
    constant, todo = set(), [(first, "")]
    while todo:
        node, path = todo.pop()
        if len(same[id(node)]) == len(others):
            constant |= {f"{path}\n{text}" for text in _own_texts(node).intersection(*same[id(node)])}
        todo += [(x, f"{path}/{x.tag}") for x in _elements(node)]
    return sorted(constant)


def main_text(html: str | None, template: set[str]) -> str:
    """The page's content blocks, one a line.

    Where a page marks an article, its blocks are the content, otherwise all
    blocks are.  Those of the template go, unless they are most of an article:
    then the pages are copies of one another, not forms filled with other texts.
    """
    found = list(blocks(parse(html)))
    marked = any(inside for _, inside, _ in found)
    if marked:
        found = [x for x in found if x[1]]
    varying = [x for x in found if f"{x[0]}\n{x[2]}" not in template]
    length = lambda part: sum(len(text) for _, _, text in part)
    if not marked or 2 * length(varying) > length(found):
        found = varying
    return "\n".join(text for _, _, text in found)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to ``page_id`` and ``url`` of every page; null and empty pages have an empty text.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Possible template texts of a host are found by aligning up to
    ``SAMPLE_PAGES`` of its different pages, and kept if more than half of all
    its pages hold them in that place.  Hosts with fewer than ``FEWEST_PAGES``
    different pages have no template.  Repeated rows each get their text; an
    empty table gives no rows.
    """
    rows = pages.select("page_id", "url", "html", host_and_path()[0].alias("host"))
    usable = rows.filter("html is not null and host <> ''")
    # Equal pages share a spot, so the sample holds different ones.
    spots = usable.select("host", F.xxhash64("html").alias("spot")).distinct()
    chosen = (spots.withColumn("place", F.row_number().over(Window.partitionBy("host").orderBy("spot")))
              .filter(F.col("place") <= SAMPLE_PAGES).drop("place"))
    sample = (usable.select("host", "html", F.xxhash64("html").alias("spot")).join(chosen, ["host", "spot"], "left_semi")
              .dropDuplicates(["host", "spot"]))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        known = template_blocks(list(group["html"])) if len(group) >= FEWEST_PAGES else []
        return pd.DataFrame({"host": [group["host"].iloc[0]], "template": [known]})

    possible = written(sample.select("host", "html").groupBy("host").applyInPandas(
        learn, "host string, template array<string>").filter("size(template) > 0"), "possible_templates")

    @F.pandas_udf("array<string>")
    def held(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([sorted({f"{path}\n{text}" for path, _, text in blocks(parse(h))}.intersection(t))
                          for h, t in zip(html, template)], dtype=object)

    seen = usable.join(possible, "host").select("host", held("html", "template").alias("held"))
    most = (seen.select("host", F.explode(F.concat("held", F.array(F.lit("")))).alias("text")).groupBy("host", "text").count()
            .groupBy("host").agg(F.max(F.when(F.col("text") == "", F.col("count"))).alias("pages"),
                                 F.collect_list(F.struct("text", "count")).alias("texts")))
    templates = written(most.select("host", F.transform(F.filter(
        "texts", lambda x: (x["text"] != "") & (2 * x["count"] > F.col("pages"))), lambda x: x["text"]).alias("template")), "templates")

    @F.pandas_udf("string")
    def read(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set() if t is None else set(t)) for h, t in zip(html, template)], dtype=object)

    return rows.join(templates, "host", "left").select("page_id", "url", read("html", "template").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
