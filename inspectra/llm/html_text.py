"""Extract the main text of web pages with boosted trees over the nodes of their markup.

A page is read into blocks: runs of text with the element that holds them. Each
element gets features: text and link density of its subtree, words in its tag
and attributes, depth, and place among its siblings. Gradient-boosted trees,
fitted on pages laid out from known parts, score whether an element belongs to
the article. Decoding goes down the tree: what an ancestor excludes, no
descendant can bring back, so choices never contradict each other.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.shared import prepare_python

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>"
                   r".*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"""(?:class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WHITE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time u var wbr img".split())
#: Elements that an opening tag of the same group ends.
CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "d", "dd": "d", "tr": "tr", "td": "t", "th": "t", "option": "option"}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main nav ol p pre section table ul".split())

#: Words of tags and attributes that pages use for their parts, one feature for each group.
PARTS = ["nav navigation navbar menu breadcrumb breadcrumbs toc", "header masthead banner topbar", "footer copyright colophon",
         "aside sidebar related recommended widget rail", "ad ads advert advertisement adbox sponsor sponsored promo",
         "comment comments disqus replies reply respond discussion", "form login signup subscribe newsletter search",
         "cookie consent notice alert gdpr popup modal overlay", "share social follow buttons toolbar",
         "article main post entry story content body text articlebody", "h1 h2 h3 h4 h5 h6", "p blockquote pre",
         "head script style button select input"]
PART_OF = {word: k for k, words in enumerate(PARTS) for word in words.split()}
N_FEATURES = len(PARTS) * 2 + 9
#: Share of training pages without telling names, and the mark of those whose article is bare text.
PLAIN_SHARE, BARE = 0.35, "<!--bare-->"


class Element:
    """A node of the page; ``parts`` lists its text, child elements and line breaks in order."""

    __slots__ = ("tag", "names", "parent", "parts", "depth", "place", "chars", "linked", "nodes", "label")

    def __init__(self, tag: str, names: frozenset[int], parent: Element | None, place: int = 0):
        self.tag, self.names, self.parent, self.place = tag, names, parent, place
        self.parts: list[str | Element] = []
        self.depth = parent.depth + 1 if parent else 0
        self.chars = self.linked = self.nodes = 0
        self.label = 0


def read_page(page: str) -> tuple[Element, list[Element]]:
    """The root and all block elements of a page in order; unclosed and stray tags are tolerated."""
    root = top = Element("html", frozenset(), None)
    found, links, at = [root], 0, 0

    def text(raw: str) -> None:
        if raw:
            top.parts.append(html.unescape(raw))
            size = len(raw.strip())
            top.chars += size
            top.linked += size * (links > 0)

    for m in TOKEN.finditer(page):
        text(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        if not tag or tag in INLINE or tag in ("html", "body"):
            continue
        if tag in VOID:
            top.parts.append(" ")
            continue
        if m[2]:
            node = top
            while node.parent and node.tag != tag:
                node = node.parent
            top = node.parent or top
            continue
        if top.tag == "p" and tag in ENDS_PARAGRAPH and top.parent:
            top = top.parent
        elif tag in CLOSED_BY_NEXT and CLOSED_BY_NEXT.get(top.tag) == CLOSED_BY_NEXT[tag] and top.parent:
            top = top.parent
        words = {tag, *(w for x in NAMES.findall(m[4] or "") for w in re.split(r"[^a-z0-9]+", "".join(x).lower()))}
        child = Element(tag, frozenset(PART_OF[w] for w in words if w in PART_OF), top, len(top.parts))
        top.parts.append(child)
        found.append(child)
        top = child
    text(page[at:])
    for node in reversed(found):
        node.nodes += 1
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.nodes += node.nodes
    return root, found


def node_features(nodes: list[Element]) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers per element."""
    out = np.zeros((len(nodes), N_FEATURES))
    total = max(1, nodes[0].chars)
    above: dict[int, frozenset[int]] = {}
    for row, node in zip(out, nodes):
        inherited = above[id(node.parent)] if node.parent else frozenset()
        above[id(node)] = inherited | node.names
        row[list(node.names)] = 1
        row[[len(PARTS) + k for k in inherited]] = 1
        around = node.parent or node
        row[-9:] = (node.depth, node.place, len(around.parts), np.log1p(node.chars), node.chars / total,
                    node.linked / max(1, node.chars), np.log1p(node.chars / node.nodes), np.log1p(node.nodes),
                    node.chars / max(1, around.chars))
    return out


def training_pages(count: int, seed: int = 11) -> Iterator[tuple[str, None]]:
    """Pages laid out at random from parts whose role is known; article elements carry ``data-main``.

    Some are plain: their article stands in unnamed or unknown wrappers, in a table or in none at all, and so may their
    menu and footer. A page that begins with ``BARE`` has its article as text outside any element.
    """
    rng = np.random.default_rng(seed)

    def words(low: int, high: int) -> str:
        return " ".join("x" * int(k) for k in rng.integers(1, 10, int(rng.integers(low, high))))

    def part(tags: str, names: str, inside: str) -> str:
        tag, name = rng.choice(tags.split()), rng.choice(names.split())
        return f'<{tag} {rng.choice(["class", "id"])}="{name}">{inside}</{tag}>' if rng.random() < .8 or tag == "div" \
            else f"<{tag}>{inside}</{tag}>"

    def items(low: int, high: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(rng.integers(low, high))) + "</ul>"

    for _ in range(count):
        blocks = [f"<h1 data-main>{words(2, 14)}</h1>"] * int(rng.random() < .85)
        for _ in range(rng.integers(1, 12)):
            kind = rng.random()
            blocks.append(f"<h2 data-main>{words(1, 8)}</h2>" if kind < .1 else
                          f"<ul data-main><li data-main>{words(3, 30)}</li><li data-main>{words(3, 30)}</li></ul>"
                          if kind < .17 else f"<blockquote data-main>{words(5, 60)}</blockquote>" if kind < .2 else
                          f"<p data-main>{words(1, 180)}</p>")
        odd = [part("div aside section", "ad advert sponsored promo", f"<p>{words(2, 30)}</p>"),
               part("div section", "cookie-notice consent alert notice", f"<p>{words(4, 40)}</p>"),
               part("div section", "share social", items(2, 5)),
               part("form", "newsletter subscribe login search", f"<p>{words(2, 20)}</p><label>{words(1, 3)}</label>")]
        for extra in odd:
            if rng.random() < .2:
                blocks.insert(int(rng.integers(0, len(blocks) + 1)), extra)
        tag, name = rng.choice(["article", "main", "div", "section"]), rng.choice(
            ["post", "entry-content", "article-body", "story", "content", "main"])
        body = f'<{tag} data-main{f" class={name}" if tag in ("div", "section") or rng.random() < .4 else ""}>' \
            + "".join(blocks) + f"</{tag}>"
        said = "".join(f"<div class=reply><p>{words(3, 80)}</p></div>" for _ in range(rng.integers(1, 9)))
        before = [part("nav div", "nav menu navbar breadcrumbs", items(2, 14)),
                  part("header div", "header masthead topbar", f"<p>{words(1, 14)}</p>"), *odd]
        after = [part("section div", "comments discussion", said), part("footer div", "footer copyright", words(2, 40)),
                 part("aside div", "sidebar related widget", f"<h3>{words(1, 4)}</h3><p>{words(3, 50)}</p>" + items(2, 9)),
                 *odd]
        if rng.random() < PLAIN_SHARE:
            menu, foot = f"<div>{items(3, 14)}</div>", f"<div>{words(2, 9)} {items(0, 3)}</div>"
            inside = "".join(b for b in blocks if "data-main" in b) or f"<p data-main>{words(5, 180)}</p>"
            text = words(4, 200)
            body = [inside, f"<div data-main>{inside}</div>", f"<div class=page data-main><div class=col data-main>{inside}</div></div>",
                    f"<table><tr><td>{items(3, 12)}</td><td data-main>{inside}</td></tr></table>",
                    f"<table><tr><td data-main>{text}</td></tr></table>", f"<div data-main>{text}</div>", text][rng.integers(0, 7)]
            before, after = [*before[:2], menu], [*after[:3], foot]
            lone = rng.random() < .5
            yield (BARE if body == text else "") + "".join(x for x in [*([] if lone else before), body, *([] if lone else after)]
                                                           if x == body or rng.random() < .4)
            continue
        yield "".join(x for x in before if rng.random() < .5) + body + "".join(x for x in after if rng.random() < .5)


class BoostedTrees:
    """The trees of a fitted Spark model as arrays, to score many elements at once inside a task."""

    def __init__(self, model):
        self.trees = [(weight, np.array(self._nodes(tree))) for weight, tree in zip(model.treeWeights, model.trees)]

    @staticmethod
    def _nodes(tree) -> list[tuple[int, float, int, int]]:
        """(feature, threshold, left, right) per node, or (-1, value, 0, 0), read from the model's description."""
        lines = [x.strip() for x in tree.toDebugString.splitlines()[1:] if x.strip()]
        out: list = []

        def grow(at: int) -> int:
            line, mine = lines[at], len(out)
            out.append(None)
            if line.startswith("Predict:"):
                out[mine] = (-1, float(line.split()[1]), 0, 0)
                return at + 1
            feature, threshold = re.match(r"If \(feature (\d+) <= ([-\d.Ee]+)\)", line).groups()
            left = len(out)
            at = grow(at + 1)
            right = len(out)
            at = grow(at + 1)
            out[mine] = (int(feature), float(threshold), left, right)
            return at

        grow(0)
        return out

    def margins(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        for weight, table in self.trees:
            at = np.zeros(len(features), np.int64)
            for _ in range(len(table)):
                feature = table[at, 0].astype(np.int64)
                inner = feature >= 0
                if not inner.any():
                    break
                low = features[np.arange(len(at)), np.maximum(feature, 0)] <= table[at, 1]
                at = np.where(inner, np.where(low, table[at, 2], table[at, 3]).astype(np.int64), at)
            total += weight * table[at, 1]
        return total


def fit_main_text_model(spark: SparkSession, pages: int = 1800) -> BoostedTrees:
    """Fit on elements of laid-out pages; their number bounds the work whatever is extracted later."""
    rows = []
    for page in training_pages(pages):
        marks = [m for m in TOKEN.finditer(page) if m[3] and not m[2] and m[3].lower() not in INLINE | VOID]
        _, nodes = read_page(page)
        main = [page.startswith(BARE), *("data-main" in (m[4] or "") for m in marks)]
        rows += [(float(label), values.tolist()) for label, values in zip(main, node_features(nodes))]
    data = spark.createDataFrame(rows, "label double, numbers array<double>").select(
        "label", array_to_vector("numbers").alias("features")).repartition(4).cache()
    model = GBTClassifier(maxIter=25, maxDepth=6, stepSize=0.3, seed=5).fit(data)
    data.unpersist()
    return BoostedTrees(model)


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The article of each page: its blocks in order, joined by an empty line."""
    read = [read_page(page or "") for page in pages]
    if not read:
        return []
    good = model.margins(np.concatenate([node_features(nodes) for _, nodes in read])) > 0
    ends = np.cumsum([len(nodes) for _, nodes in read])
    return [_decoded(root, nodes, own) for (root, nodes), own in zip(read, np.split(good, ends[:-1]))]


def _decoded(root: Element, nodes: list[Element], good: np.ndarray) -> str:
    """The text below elements that were chosen together with all their ancestors."""
    # the root and plain wrappers around a chosen element stay open; every other element needs its own vote
    opened = {id(n) for n, g in zip(nodes, good) if g}
    wraps = {id(root)}
    for node, g in zip(nodes, good):
        above = node.parent
        while g and above and id(above) not in wraps and not above.names:
            wraps.add(id(above))
            above = above.parent
    blocks: list[str] = []
    run: list[str] = []
    stack = [(root, iter(root.parts))]

    def close() -> None:
        text = WHITE.sub(" ", "".join(run)).strip()
        if text:
            blocks.append(text)
        run.clear()

    while stack:
        node, parts = stack[-1]
        part = next(parts, None)
        if part is None:
            close()
            stack.pop()
        elif isinstance(part, str):
            if id(node) in opened:
                run.append(part)
        else:
            close()
            if id(part) in opened or id(part) in wraps:
                stack.append((part, iter(part.parts)))
    return "\n\n".join(blocks)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    ``text`` is the main text of the whole ``html``; empty if that is NULL, empty
    or without an article. Repeated rows and NULL ids or addresses stay as they are.
    """
    spark = pages.sparkSession
    prepare_python(spark)
    model = fit_main_text_model(spark)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages_read = batch.column("html").to_pylist()
            texts = [t for k in range(0, len(pages_read), 500) for t in main_texts(pages_read[k:k + 500], model)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
