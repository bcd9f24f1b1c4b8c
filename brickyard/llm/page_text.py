"""Main text of web pages by wrapper induction.

Pages of one host are built from one template. Each page is reduced to the tree
of its containers, and simple tree matching aligns these trees, page by page,
into one tree for the host. Containers whose text stays the same while the page
around them changes are template if pages with different articles hold them; the
others are slots that hold content. The host's wrapper keeps both, so that pages
align with it, and each page is read without what equals the template.

Menus, headers, footers, sidebars, notices, adverts, forms and comments are
left out by their tags, classes and ids too, because they often change from
page to page. Where a page marks its article, only the article is read.

Hosts are folded into trees in every task before they meet, so a host with very
many pages sends one tree a task. A null or empty page has no text.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.html import Element, parse
from brickyard.runtime import run_dir, ship_package

CONTAINERS = frozenset("body div section article main nav aside header footer form".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = frozenset("head nav aside footer form script style noscript template iframe object svg button select textarea dialog menu".split())
# What the classes and ids of containers without article text name.
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
LEFT_OUT_NAMES = COMMENTS | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer header login masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# An article may have these of its own.
OF_ARTICLES = frozenset(["header", "banner"])
# Last words that say only that something is a container: a comment list holds comments, a header caption is a caption.
VAGUE = frozenset(
    "area articles bar block body bottom box buttons container content holder inner items left link links list main media outer posts primary right "
    "secondary section slot thread top unit wrap wrapper".split()
)
# First words of classes that tell something of an element but don't name it, as in has-sidebar.
DESCRIBING = frozenset("category format has no tag type with without".split())
ARTICLES = ("article", "main")
# The ids of these are often made from titles.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# Calls within calls that the deepest pages take: each container takes a few.
DEEP = 1_000_000
# Different articles of a host whose pages must agree before a container counts as template.
LEAST_ARTICLES = 4
# A host with more than this share of all pages' bytes is dealt over several tasks.
HOT_SHARE = 1 / 1000


def _names(names: str) -> set[str]:
    """What each class or id in a list names: its last word that isn't vague."""
    found = set()
    for name in names.split():
        words = re.findall(r"[a-z]{2,}", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        if words and words[0] not in DESCRIBING:
            found.add(next((w for w in reversed(words) if w not in VAGUE), words[-1]))
    return found


def _left_out(el: Element, in_article: bool) -> bool:
    if el.tag == "header":
        return not in_article
    if el.tag in LEFT_OUT:
        return True
    if el.tag == "body" or el.tag in INLINE:
        return False
    classes, own_id = _names(el.attrs.get("class") or ""), _names(el.attrs.get("id") or "")
    if el.tag in ARTICLES:
        return not COMMENTS.isdisjoint(classes | own_id)
    if el.tag in TITLED:
        own_id = set()
    elif el.tag == "section":
        own_id &= COMMENTS
    return not (LEFT_OUT_NAMES - OF_ARTICLES if in_article else LEFT_OUT_NAMES).isdisjoint(classes | own_id)


class Node:
    """A container in a page or template.

    ``text`` is a hash of its text, or None where pages differ; ``articles``
    are hashes of the articles around it, the least few of them.
    """

    __slots__ = ("label", "articles", "text", "children", "element")

    def __init__(self, label: str, articles: list[int], text: int | None, children: list["Node"], element: Element | None = None):
        self.label, self.articles, self.text, self.children, self.element = label, articles, text, children, element

    def packed(self) -> str:
        """The tree as text: its nodes in page order, each with its number of children."""
        rows, stack = [], [self]
        while stack:
            node = stack.pop()
            rows.append([node.label, node.articles, node.text, len(node.children)])
            stack.extend(reversed(node.children))
        return json.dumps(rows)

    @staticmethod
    def unpacked(stored: str) -> "Node":
        done: list[Node] = []
        for label, articles, text, size in reversed(json.loads(stored)):
            children = [done.pop() for _ in range(size)]
            done.append(Node(label, articles, text, children))
        return done[0]


def outline(root: Element, articles: list[int]) -> Node:
    """The tree of containers below an element of a page with these articles."""

    def node(el: Element) -> Node:
        return Node(f"{el.tag}.{el.attrs.get('class') or ''}", articles, None, [], el)

    found: list[tuple[Node, list]] = [(node(root), [])]
    stack = [(child, 0) for child in reversed(root.children)]
    while stack:
        item, at = stack.pop()
        if isinstance(item, str):
            found[at][1].append(item)
        elif item.tag not in LEFT_OUT:
            if item.tag in CONTAINERS:
                inner = node(item)
                found[at][0].children.append(inner)
                found[at][1].append(inner)
                at = len(found)
                found.append((inner, []))
            stack.extend((child, at) for child in reversed(item.children))
    for made, parts in reversed(found):
        text = "".join(p if isinstance(p, str) else f" \0{p.text} " for p in parts)
        made.text = crc32(" ".join(text.split()).encode())
    return found[0][0]


Known = dict[tuple[int, int], tuple[int, list[tuple[int, int]]]]


def matched(a: Node, b: Node, known: Known) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: how much of two trees aligns, and which of their children do, in order.

    ``known`` keeps what was found for pairs of nodes.
    """
    if (id(a), id(b)) in known:
        return known[id(a), id(b)]
    left, right = a.children, b.children
    size = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(1, len(left) + 1):
        for j in range(1, len(right) + 1):
            both = 0
            if left[i - 1].label == right[j - 1].label:
                both = size[i - 1][j - 1] + matched(left[i - 1], right[j - 1], known)[0]
            size[i][j] = max(size[i - 1][j], size[i][j - 1], both)
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if size[i][j] == size[i - 1][j]:
            i -= 1
        elif size[i][j] == size[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    same = a.text is not None and a.text == b.text
    known[id(a), id(b)] = found = (1 + same + size[-1][-1], pairs[::-1])
    return found


def merged(a: Node, b: Node, known: Known | None = None) -> Node:
    """One tree of both: aligned containers become one, the others stay in place."""
    known = {} if known is None else known
    children, i, j = [], 0, 0
    for k, l in [*matched(a, b, known)[1], (len(a.children), len(b.children))]:
        children += a.children[i:k] + b.children[j:l]
        if k < len(a.children):
            children.append(merged(a.children[k], b.children[l], known))
        i, j = k + 1, l + 1
    return Node(a.label, sorted({*a.articles, *b.articles})[:LEAST_ARTICLES], a.text if a.text == b.text else None, children)


def wrapper(tree: Node) -> Node | None:
    """The template of a host: containers whose text never changes while their parent's does, and slots in place of the others."""
    kept, any_constant = [], False
    for child in tree.children:
        constant = tree.text is None and child.text is not None and len(child.articles) >= LEAST_ARTICLES
        if constant and child.label.split(".")[0] not in ARTICLES:
            kept.append(Node(child.label, [], child.text, []))
        else:
            inner = wrapper(child)
            constant = inner is not None
            kept.append(inner or Node(child.label, [], None, []))
        any_constant |= constant
    return Node(tree.label, [], None, kept) if any_constant else None


def _template_elements(page: Node, template: Node) -> set[int]:
    """The elements of a page that align with the template's constant containers and hold the same text."""
    found, stack, known = set(), [(page, template)], {}
    while stack:
        a, b = stack.pop()
        for i, j in matched(a, b, known)[1]:
            if b.children[j].text is None:
                stack.append((a.children[i], b.children[j]))
            elif b.children[j].text == a.children[i].text:
                found.add(id(a.children[i].element))
    return found


def _tree(html: str | None) -> Element:
    root = parse(re.sub(r"<!\[[^>]*>", "", html or ""))
    return next((el for el in root.iter() if el.tag == "body"), root)


def main_text(html: str | None, template: Node | None = None) -> str:
    """The article of a page, its blocks joined by single spaces."""
    body = _tree(html)
    return _article(body, _template_elements(outline(body, []), template) if template else set())


def _article(body: Element, constant: set[int]) -> str:
    for tag in ARTICLES:
        if found := _outermost(body, tag):
            return " ".join(" ".join(_words(el, True, constant)) for el in found).strip()
    return " ".join(_words(body, False, constant))


def _outermost(body: Element, tag: str) -> list[Element]:
    """The page's articles, without those in others, in comments or beside the main text."""
    found, stack = [], [body]
    while stack:
        el = stack.pop()
        names = _names(f"{el.attrs.get('class') or ''} {el.attrs.get('id') or ''}")
        if el.tag in ("aside", "nav", "footer", "template") or (el is not body and not (COMMENTS | {"related"}).isdisjoint(names)):
            continue
        if el.tag == tag:
            found.append(el)
        else:
            stack.extend(c for c in reversed(el.children) if isinstance(c, Element))
    return found


def _words(root: Element, in_article: bool, constant: set[int]) -> list[str]:
    parts: list[str] = []
    stack: list = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node is root or not (_left_out(node, in_article) or id(node) in constant):
            if node.tag in INLINE:
                stack.extend(reversed(node.children))
            else:
                stack.extend([" ", *reversed(node.children), " "])
    return "".join(parts).split()


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One tree for each host in the task, and the size of its pages."""
    sys.setrecursionlimit(DEEP)
    trees: dict[str, Node] = {}
    sizes: Counter[str] = Counter()
    for batch in batches:
        for host, html in zip(batch["host"], batch["html"]):
            if html:
                body = _tree(html)
                page = outline(body, [crc32(_article(body, set()).encode())])
                trees[host] = merged(trees[host], page) if host in trees else page
                sizes[host] += len(html)
    yield pd.DataFrame([(h, t.packed(), sizes[h]) for h, t in trees.items()], columns=["host", "tree", "size"])


def _finish(trees: pd.DataFrame) -> pd.DataFrame:
    sys.setrecursionlimit(DEEP)
    whole = None
    for stored in trees["tree"]:
        tree = Node.unpacked(stored)
        whole = merged(whole, tree) if whole else tree
    found = wrapper(whole)
    return pd.DataFrame({"host": trees["host"][:1], "template": [found.packed() if found else None], "size": [trees["size"].sum()]})


def _read(html: pd.Series, template: pd.Series) -> pd.Series:
    sys.setrecursionlimit(DEEP)
    known: dict[str, Node] = {}
    texts = []
    for page, stored in zip(html, template):
        if stored and stored not in known:
            known[stored] = Node.unpacked(stored)
        texts.append(main_text(page, known.get(stored)))
    return pd.Series(texts, dtype=object)


def extract(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """``row`` (the input row without its html) and ``text`` for every page.

    Repeated rows each give their text; an empty table gives an empty one.
    """
    spark, folder = pages.sparkSession, run_dir(pages.sparkSession, "templates")
    ship_package(spark)
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[^/]*//([^/:?#]*)", 1))
    parts = pages.select(host.alias("host"), F.col(html_col).alias("html")).mapInPandas(_fold, "host string, tree string, size long")
    parts.groupBy("host").applyInPandas(_finish, "host string, template string, size long").write.parquet(f"{folder}/hosts")
    hosts = spark.read.parquet(f"{folder}/hosts")

    # At most 1 / HOT_SHARE hosts are hot, so their list is small at every scale.
    whole = hosts.agg(F.sum("size")).first()[0] or 1
    share = F.col("size") / (whole * HOT_SHARE)
    hot = hosts.where(share > 1).select("host", F.ceil(share).alias("spread"))
    copies = F.explode(F.sequence(F.lit(0), F.when(share > 1, F.ceil(share) - 1).otherwise(0)))
    templates = hosts.where(F.col("template").isNotNull()).select("host", "template", copies.alias("part"))

    kept = [c for c in pages.columns if c != html_col]
    rows = pages.select(F.struct(*kept).alias("row"), F.col(html_col).alias("html"), host.alias("host"), F.monotonically_increasing_id().alias("number"))
    dealt = rows.join(F.broadcast(hot), "host", "left").withColumn("part", F.pmod("number", F.coalesce("spread", F.lit(1))))
    return dealt.join(templates, ["host", "part"], "left").select("row", F.pandas_udf(_read, "string")("html", "template").alias("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    found = extract(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"), "url", "html")
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
