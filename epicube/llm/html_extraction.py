"""Main text of web pages.

The standard library's streaming parser turns a page into lines of text, one per block
element. Each line has a ratio of text to tags; the ratios are smoothed along the page with
a Gaussian, and a threshold between the sparse and the dense lines picks the parts of the
page that hold the content. A part is kept whole, so short paragraphs stay."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epicube.llm.texts import append, read_table, slices, with_columns

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACES = frozenset("br td th img".split())
#: Elements that never hold an article's text.
DROPPED = frozenset(
    "script style noscript template head title nav footer aside button select textarea iframe object svg canvas menu dialog".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
#: Classes and ids, as a whole, that mark what surrounds an article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo promotion banner sidebar menu nav navigation navbar breadcrumb "
    "breadcrumbs footer comment comments disqus respond cookie cookies consent notice notices popup modal newsletter subscribe "
    "share sharing social related recommended widget".split()
)
#: First parts of names that say what an element has inside, not what it is.
WRAPPERS = frozenset("has with no without".split())
#: Closing these end tags' elements may not reach beyond the element that holds them.
PARTS = frozenset("article main section div td body form".split())


def suspicious(names: list[str]) -> bool:
    """Whether a part of a class or id, as in comment-list, names what surrounds an article."""
    parts = [re.split("[-_]+", name) for name in names]
    return any(p[0] not in WRAPPERS and not DROPPED_NAMES.isdisjoint(p) for p in parts)


class PageLines(HTMLParser):
    """Lines of a page as (text, tags in it, part of the page it stands in, suspicious elements
    around it)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, bool, int, tuple[int, ...]]] = []  # tag, dropped, part, suspicious elements
        self.suspects = 0
        self.ranks = [0]  # by part: 1 for an article or the page's main element
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.tags, *(self.open[-1][2:] if self.open else (0, ()))))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.close_implied(tag)
        elif tag in SPACES:
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        _, dropped, part, suspects = self.open[-1] if self.open else ("", False, 0, ())
        if not dropped:
            given = {k: v or "" for k, v in attrs}
            names = f"{given.get('class', '')} {given.get('id', '')}".lower().split()
            dropped = (
                tag in DROPPED
                or tag == "header" and not self.ranks[part]
                or tag == "form" and self.ranks[part]  # elsewhere it may hold the whole page
                or given.get("role", "").lower() in DROPPED_ROLES
                or tag not in ("html", "body", "article", "main") and not DROPPED_NAMES.isdisjoint(names)
                or tag == "article" and not {"comment", "comments"}.isdisjoint(names)
                or "hidden" in given
            )
            if tag not in ("html", "body", "main") and suspicious(names):
                self.suspects += 1
                suspects = (*suspects, self.suspects)
            if tag in PARTS and not self.ranks[part]:
                self.ranks.append(int(tag in ("article", "main")))
                part = len(self.ranks) - 1
        self.open.append((tag, dropped, part, suspects))

    def close_implied(self, tag: str) -> None:
        """A paragraph ends where the next block begins, a list item at the next item."""
        ends = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",)}.get(tag, ()) + ("p",)
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in ends:
                del self.open[k:]
                return
            if self.open[k][0] in BLOCKS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in SPACES:
            self.text.append(" ")
        self.tags += 1
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if self.open[k][0] in PARTS and tag not in PARTS and tag not in ("html", "header", "footer", "nav", "aside"):
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(values, kernel, "full")[reach : reach + len(values)] / np.convolve(np.ones(len(values)), kernel, "full")[reach : reach + len(values)]


def dense_threshold(values: np.ndarray) -> float:
    """Halfway between the means of the sparse and the dense lines (two-means clustering)."""
    low, high = float(values.min()), float(values.max())
    for _ in range(20):
        middle = (low + high) / 2
        upper = values >= middle
        if upper.all() or not upper.any():
            break
        low, high = float(values[~upper].mean()), float(values[upper].mean())
    return (low + high) / 2


def without_suspects(lines: list[tuple], dense: np.ndarray, ranks: list[int]) -> np.ndarray:
    """Marks the lines outside suspicious elements. Such an element stays if it holds most of the
    dense text and no article stands outside it."""
    kept, sizes = np.ones(len(lines), bool), np.array([len(text) for text, *_ in lines])
    rank = np.array([ranks[part] for _, _, part, _ in lines])
    for suspect in sorted({s for *_, suspects in lines for s in suspects}):
        inside = np.array([suspect in suspects for *_, suspects in lines]) & kept
        outside = kept & ~inside
        if outside.any() and (rank[outside].any() or sizes[outside & dense].sum() >= sizes[inside & dense].sum()):
            kept &= ~inside
    return kept


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """Text of the page's content, one line per block; empty if it has none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    ratios = smoothed(np.array([len(text) / (tags + 1) for text, tags, *_ in page.lines]), sigma)
    dense = ratios >= dense_threshold(ratios)
    kept = without_suspects(page.lines, dense, page.ranks)
    lines = [(text, part, full) for (text, _, part, _), full, k in zip(page.lines, dense, kept) if k]
    best = max(page.ranks[part] for _, part, _ in lines)
    found = {part for _, part, full in lines if full and page.ranks[part] == best} or {part for _, part, _ in lines if page.ranks[part] == best}
    return "\n".join(text for text, part, _ in lines if part in found)


def extract_main_text(pages: DataFrame, html: str = "html", sigma: float = 1.0) -> DataFrame:
    """``pages`` without ``html``, with ``text`` (the main text) and ``n_chars`` (its code
    points). A null or empty page has an empty text. Rows keep their other columns; an input
    column called ``text`` or ``n_chars`` is replaced."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html):
            texts = [main_text(page, sigma) for page in batch.column(html).to_pylist()]
            rest = batch.select([n for n in batch.schema.names if n != html])
            yield append(rest, {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.mapInArrow(extract, with_columns(pages.drop(html), "text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    return extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
