"""Extract the main text of web pages.

A page is parsed to a tree of blocks. Gradient-boosted trees give each block the probability
of being main text. The choice is then made for whole subtrees at once: a subtree is kept,
dropped, or entered, whichever is most probable, so a block is never kept against a dropped
ancestor or dropped from a kept one.

The trees are trained on pages that mark their article. So that they learn more than that
one mark and the elements these pages happen to use, each training page is also used with its
telling elements renamed or left without a name, with subheadings, lists, tables, quotations
and captions among its paragraphs, and with side matter put into the article.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from basketlake.llm.page_tree import FEATURES, Page, block_features, parse_page
from basketlake.llm.stored import stored, with_columns

#: Most training pages; the pages with the smallest hashed address are taken.
TRAINING_PAGES = 200
#: What entering a subtree costs, so that it is done only where its parts clearly differ.
ENTER_COST = 1.0

_MAIN_NAMES = ("article-body", "entry-content", "post", "story-text", "", "")
_SIDE_NAMES = {"nav": ("menu", "navbar", "nav-links"), "footer": ("footer", "site-footer"),
               "header": ("header", "masthead"), "aside": ("sidebar", "widget")}
_ADDED = ("comments", "related", "share", "newsletter form", "cookie notice", "ad", "sidebar",
          "author byline", "promo")
#: What stands among the paragraphs of an article, with places for two short texts and a long one.
_PARTS = ("<h2>{0}</h2>", "<ul><li>{0}</li><li>{1}</li><li>{2}</li></ul>", "<div>{2}</div>",
          "<table><tr><th>{0}</th><th>{1}</th></tr><tr><td>{1}</td><td>{0}</td></tr></table>",
          "<blockquote><p>{2}</p></blockquote>", "<pre>{1}</pre>", "<h3>{1}</h3><div><p>{2}</p></div>",
          "<figure><img><figcaption>{1}</figcaption></figure>",
          "<ol><li><a href=x>{0}</a></li><li>{1} <a href=x>{0}</a></li></ol>",
          "<dl><dt>{0}</dt><dd>{2}</dd></dl>", "<section><h2>{0}</h2><p>{2}</p></section>")


class BoostedTrees(NamedTuple):
    """Decision trees as arrays with one row for each tree; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray      # the node for values up to the threshold
    above: np.ndarray
    value: np.ndarray      # weighted prediction of a leaf
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        margin = np.zeros(len(rows))
        for tree in range(len(self.feature)):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                low = rows[np.arange(len(rows)), self.feature[tree][node]] <= self.threshold[tree][node]
                node = np.where(low, self.below[tree][node], self.above[tree][node])
            margin += self.value[tree][node]
        return 1 / (1 + np.exp(-2 * margin))


def _variants(html: str) -> list[str]:
    """A training page as it is, and changed in ways that keep its main text known.
    ``data-main`` and ``data-side`` mark what is main text and what is not."""
    seed = zlib.crc32(html.encode())

    def with_part(paragraph: re.Match) -> str:
        text = paragraph[1]
        words, pick = text.split(), zlib.crc32(text.encode(), seed)
        part = _PARTS[pick % len(_PARTS)].format(" ".join(words[:1 + pick % 4]),
                                                 " ".join(words[2:4 + pick % 9]), text)
        return f"{part}<p>{text}"

    start = re.search("<(article|main)[ >]", html).start()
    varied = html[:start] + re.sub("<p>([^<]+)", with_part, html[start:])
    paragraphs = re.findall("<p>[^<]+", html)[:6] or ["<p>-"]
    added = "".join(
        f'<{tag} data-side="1" class="{kind}"><div class="{kind.split()[-1]}-content">'
        f'{"".join(paragraphs[:1 + (seed >> i) % 4])}</p></div></{tag}>'
        for i, kind in enumerate(_ADDED) if (seed >> i) % 3 == 0
        for tag in ["section" if kind == "comments" else "div"])
    side_inside = re.sub("</(article|main)>", lambda end: added + end[0], varied, count=1)

    def renamed(page: str, name: str, tag: str) -> str:
        page = re.sub(r"<(article|main)\b", f'<{tag} data-main="1" class="{name}"', page)
        page = re.sub("</(article|main)>", f"</{tag}>", page)
        for side, names in _SIDE_NAMES.items():
            page = page.replace(f"<{side}>", f'<div class="{names[seed % len(names)]}">')
            page = page.replace(f"</{side}>", "</div>")
        return page

    name = _MAIN_NAMES[seed % len(_MAIN_NAMES)]
    return [html, varied, side_inside, renamed(html, name, "div"), renamed(side_inside, name, "div"),
            renamed(varied, "", "td" if seed % 2 else "div")]


def _labelled(html: str) -> Iterator[list[float]]:
    """Features and label of each block with text, from the marks of a training page."""
    for variant in _variants(html):
        marked = re.sub(r'<(article|main)\b(?! data)', r'<\1 data-main="1"', variant)
        page = parse_page(re.sub(r'<(\w+) data-(main|side)="1"( class="([^"]*)")?',
                                 r'<\1 class="xx\2 \4"', marked))
        label = [0.0]
        for block in page.blocks[1:]:
            label.append(0.0 if "xxside" in block.tokens else 1.0 if "xxmain" in block.tokens
                         else label[block.parent])
        for row, y, block in zip(block_features(page), label, page.blocks, strict=True):
            if row[FEATURES.index("letters")] and block.tag not in ("", "html", "body"):
                yield [*row, y]


def train_extractor(pages: DataFrame, html_col: str = "html",
                    most_pages: int = TRAINING_PAGES) -> BoostedTrees | None:
    """Train on at most ``most_pages`` pages that mark an article; none if there are none."""
    marked = (pages.where(F.col(html_col).rlike("<(article|main)[ >]")).select(html_col)
              .orderBy(F.xxhash64(html_col)).limit(most_pages).coalesce(1))
    names = [*FEATURES, "label"]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for html in batch.column(0).to_pylist() for row in _labelled(html)]
            columns = np.array(rows, np.float64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    rows = stored(marked.mapInArrow(features, ", ".join(f"`{n}` double" for n in names)), "blocks")
    if rows.select("label").distinct().count() < 2:
        return None
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    depth = 4
    model = GBTClassifier(maxIter=8, maxDepth=depth, stepSize=0.5, seed=1, maxMemoryInMB=64).fit(
        data.select("features", "label").coalesce(2).cache())
    return _as_arrays(model, depth)


def _as_arrays(model, depth: int) -> BoostedTrees:
    width = 2 ** (depth + 1) - 1
    shape = (len(model.trees), width)
    feature, threshold = np.zeros(shape, np.int64), np.zeros(shape)
    below, above = (np.tile(np.arange(width), (shape[0], 1)) for _ in range(2))
    value = np.zeros(shape)

    def fill(tree: int, place: int, node, weight: float) -> None:
        value[tree, place] = node.prediction() * weight
        if node.subtreeDepth():
            split = node.split()
            feature[tree, place], threshold[tree, place] = split.featureIndex(), split.threshold()
            below[tree, place], above[tree, place] = 2 * place + 1, 2 * place + 2
            fill(tree, 2 * place + 1, node.leftChild(), weight)
            fill(tree, 2 * place + 2, node.rightChild(), weight)

    for i, (tree, weight) in enumerate(zip(model.trees, model.treeWeights, strict=True)):
        fill(i, 0, tree._call_java("rootNode"), weight)
    return BoostedTrees(feature, threshold, below, above, value, depth)


def kept_blocks(page: Page, probability: list[float]) -> list[bool]:
    """The most probable choice of blocks in which subtrees are kept or dropped whole, or
    entered at a cost."""
    n = len(page.blocks)
    has_text = [False] * n
    for i, _ in page.texts:
        has_text[i] = True
    keep, drop, enter = [0.0] * n, [0.0] * n, [0.0] * n
    for i in range(n - 1, -1, -1):
        if has_text[i]:
            p = min(max(probability[i], 1e-6), 1 - 1e-6)
            yes, no = math.log(p), math.log(1 - p)
            keep[i] += yes
            drop[i] += no
            enter[i] += max(yes, no)
        if i:
            parent = page.blocks[i].parent
            keep[parent] += keep[i]
            drop[parent] += drop[i]
            enter[parent] += max(keep[i], drop[i], enter[i] - ENTER_COST)
    chosen: list[bool | None] = [None] * n
    for i in range(n):
        above = chosen[page.blocks[i].parent] if i else None
        if above is not None:
            chosen[i] = above
        elif max(keep[i], drop[i]) >= enter[i] - ENTER_COST:
            chosen[i] = keep[i] >= drop[i]
    return [probability[i] >= 0.5 if c is None else c for i, c in enumerate(chosen)]


def extract_text(pages: DataFrame, model: BoostedTrees | None, html_col: str = "html",
                 out_col: str = "text") -> DataFrame:
    """``pages`` plus the main text of each page's whole HTML.

    White space within a block becomes one space; blocks are joined by line breaks. A null or
    empty page, and one without main text, gives an empty string. Without a model all visible
    text is kept.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def main_text(html: str | None) -> str:
        page = parse_page(html)
        if shared.value is not None and page.texts:
            probability = shared.value.probability(np.array(block_features(page)))
            kept = kept_blocks(page, probability.tolist())
            return "\n".join(text for i, text in page.texts if kept[i])
        return "\n".join(text for _, text in page.texts)

    return with_columns(pages, [StructField(out_col, StringType())], lambda batch: [
        pa.array([main_text(html) for html in batch[html_col].to_pylist()], pa.string())])
