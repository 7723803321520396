"""The main text of web pages, by text-to-tag ratios.

Parser events cut a page into lines, one for each block of text.  A line's ratio is its characters
outside links over its tags; ratios are smoothed with a Gaussian along the page, and a threshold parts
dense lines from thin ones.  A region is what one article, or else one container, holds directly: a
region with a dense line is content and is kept as a whole, so its short lines stay.

Navigation, headers, footers, asides, forms, scripts and styles are never content, nor are elements
whose class, id or role names such a part, an advert, a notice or reader comments.  A header inside an
article introduces it and stays.  Where a page marks its article or main part, nothing outside is content.

A null or empty page has an empty text.  Tags that are never closed are closed by what holds them, and
markup that a page breaks off in is dropped.  The time taken grows with the length of a page.  An
existing column of the result's name is replaced.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.corpus import read_table, texts

SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines

ARTICLE = {"article", "main"}
CONTAINERS = ARTICLE | {"body", "div", "section", "table", "td", "th", "ul", "ol", "dl", "blockquote", "details", "figure"}
NOISE_BLOCKS = {"head", "title", "nav", "footer", "aside", "menu", "dialog"}
BLOCKS = CONTAINERS | NOISE_BLOCKS | {
    "header", "form", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "pre", "address", "figcaption", "summary",
    "caption", "fieldset", "legend", "hgroup", "center"}
# These may stand within a sentence, which goes on behind them.
NOISE_INSIDE = {"script", "style", "noscript", "template", "iframe", "object", "svg", "select", "textarea", "button"}
REPEATED = {"li", "td", "th", "tr", "dt", "dd"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "alert"}
# Words of class names and ids.
NOISE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "banner",
               "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "newsletter", "subscribe",
               "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar",
               "sidebar", "footer", "masthead", "comment", "comments", "share", "sharing", "social", "related", "login"}
# In "has-sidebar" or "with-ads" the words tell of another element.
ELSEWHERE = {"has", "with", "no", "without"}

CONTENT, IN_FORM, NOISE = 0, 1, 2


@lru_cache(1 << 14)
def _names_noise(names: str, whole: bool) -> bool:
    """Whether a class or id names a part that is not content; ``whole`` compares undivided names only."""
    for name in names.split():
        words = [name.lower()] if whole else re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower().replace("_", "-").split("-")
        if words[0] not in ELSEWHERE and (not NOISE_WORDS.isdisjoint(words) or words in (["header"], ["page", "header"], ["site", "header"])):
            return True
    return False


class _Lines(HTMLParser):
    """Collects ``(region, text, ratio)`` of each line; the region is None where a line can't be content."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[int | None, str, float]] = []
        self.open: list[tuple[str, int, int, bool]] = [("", CONTENT, 0, False)]  # tag, kind, region, whether in an article
        self.counts: dict[str, int] = {}
        self.regions = 0
        self.parts: list[str] = []
        self.noise = False
        self.tags = self.link_chars = 0
        self.in_link = False

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, _, region, in_article = self.open[-1]
            self.lines.append((region if not in_article else -region, text, max(0, len(text) - self.link_chars) / max(1, self.tags)))
        elif self.noise:
            self.lines.append((None, "", 0.0))
        self.parts, self.noise, self.tags, self.link_chars, self.in_link = [], False, 0, 0, False

    def push(self, tag: str, kind: int, region: int, in_article: bool) -> None:
        self.open.append((tag, kind, region, in_article))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def pop(self) -> None:
        self.counts[self.open.pop()[0]] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            # A new block ends a paragraph, and a new item the one before it.
            while self.open[-1][0] == "p" or (self.open[-1][0] == tag and tag in REPEATED):
                self.pop()
            if self.open[-1][0] == "head" and tag != "title":
                self.pop()
            self.push(tag, *self.kind_of(tag, dict(attrs)))
        elif tag in NOISE_INSIDE:
            self.push(tag, NOISE, *self.open[-1][2:])
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "hr":
            self.end_line()
        elif tag == "a":
            self.in_link = True
        self.tags += 1

    def kind_of(self, tag: str, attrs: dict[str, str | None]) -> tuple[int, int, bool]:
        _, kind, region, in_article = self.open[-1]
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        if (tag in NOISE_BLOCKS or (tag == "header" and not in_article) or "hidden" in attrs or attrs.get("role") in ROLES
                or (tag not in ("body", "main") and _names_noise(names, tag == "article"))):
            kind = NOISE
        elif tag == "form":
            kind = max(kind, IN_FORM)
        elif tag in ARTICLE and kind == IN_FORM:
            kind = CONTENT  # some pages are one form from top to bottom
        if tag in ARTICLE or (tag in CONTAINERS and not in_article):
            self.regions += 1
            region, in_article = self.regions, in_article or tag in ARTICLE
        return kind, region, in_article

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.counts.get(tag):
            if tag in BLOCKS:
                self.end_line()
            while self.open[-1][0] != tag:
                self.pop()
            self.pop()

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] == CONTENT:
            self.parts.append(data)
            if self.in_link:
                self.link_chars += len(data)
        elif not self.noise:
            self.noise = not data.isspace()

    # Comments and declarations that never end, or name no known section, need no second look.
    def parse_comment(self, i: int, report: bool = True) -> int:
        end = self.rawdata.find("-->", i + 2)
        return end + 3 if end >= 0 else len(self.rawdata)

    def parse_html_declaration(self, i: int) -> int:
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)


def page_lines(html: str) -> list[tuple[int | None, str, float]]:
    # Behind the last > there is text up to the first tag that the page breaks off in.
    tail = html.rfind(">") + 1
    cut = re.compile(r"<[A-Za-z/!?]").search(html, tail)
    parser = _Lines()
    parser.feed(html[:cut.start()] if cut else html)
    parser.close()
    parser.end_line()
    return parser.lines


def smoothed(ratios: np.ndarray, width: float = SMOOTHING) -> np.ndarray:
    reach = int(np.ceil(3 * width))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    return np.convolve(ratios, weights / weights.sum())[reach:reach + len(ratios)]


def main_text(html: str) -> str:
    """The page's main text, one line for each block."""
    lines = page_lines(html)
    in_article = any(region is not None and region < 0 for region, _, _ in lines)
    open_to_choice = np.array([region is not None and (region < 0 or not in_article) for region, _, _ in lines], dtype=bool)
    if not open_to_choice.any():
        return ""
    density = smoothed(np.array([ratio for _, _, ratio in lines]))
    threshold = min(density.std(), density[open_to_choice].max())
    content = {lines[i][0] for i in np.flatnonzero(open_to_choice & (density >= threshold))}
    return "\n".join(text for region, text, _ in lines if region is not None and region in content)


def main_text_column(html: Column | str) -> Column:
    @F.arrow_udf("string")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in texts(column)], pa.string())

    return of(html)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in the column ``into``."""
    return pages.withColumn(into, main_text_column(F.col(html)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
