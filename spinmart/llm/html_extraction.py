"""Extract the main text of web pages using tag-path ratios.

This follows Wu et al., "Web News Extraction via Path Ratios" (CIKM 2013). Text blocks that share
a path from the root are assumed to have the same role. Each path's text and punctuation counts are
aggregated, smoothed over the path tree and combined into a score. Paths near the best score are
kept as content. Smoothing preserves an article's headings, lists and short lines. Pages are
processed independently, so no shuffle is needed.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from math import cbrt, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.llm import tables
from spinmart.llm.batches import map_texts
from spinmart.llm.html_blocks import HEADINGS, Block, Element, Page
from spinmart.llm.html_furniture import (
    BOILERPLATE_TAGS,
    is_comments_heading,
    is_promo_heading,
    find_boilerplate_markers,
    tokenize_names,
)

CONTENT_THRESHOLD = 0.5

_REGION_TAGS = BOILERPLATE_TAGS | {"article", "center", "div", "main", "td"}
_LIST_TAGS = {"dl", "ol", "table", "ul"}
_ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}
# Sibling regions that share a name containing one of these words belong to the same text.
_PART_WORDS = {"chapter", "paragraph", "paragraphs", "part", "prose", "richtext"}
_PUNCTUATION = re.compile("[.,;:!?…。、，！？؟،।]")

# Fraction of a path's ratios propagated to an adjacent path when leaving or entering a region.
_OUTWARD, _INWARD = 0.2, 0.7
# Text weights for markup that hints at the main content, or declares it and includes its title.
_HINT, _TITLED_STORY = 3, 50


def main_text(html: Column | str, threshold: float = CONTENT_THRESHOLD) -> Column:
    """Return each page's content blocks in order, joined by blank lines.

    Expects whole pages, and returns '' for null input or a page without content. A path is content
    if it scores at least `threshold` times the best score. Character references are decoded, and
    whitespace within a block is collapsed to single spaces.
    """
    return map_texts(html, partial(_extract_batch, threshold=threshold), "string")


def _extract_batch(pages: pa.Array, threshold: float) -> pa.Array:
    return pa.array(
        [extract_main_text(html, threshold) for html in pages.to_pylist()], pa.string()
    )


@dataclass(eq=False)
class _Path:
    parent: "_Path | None"
    first: Element
    weight: float
    in_article: bool
    elements: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0


class _SubtreeStats:
    """Block and character counts for each element, including its descendants.

    `titled` elements contain an `h1`, `main` elements contain a `main` tag or a titled `article`,
    and `nested` elements have a multi-block child, which distinguishes layout table rows from
    data rows.
    """

    def __init__(self, page: Page):
        self.blocks = Counter()
        self.chars = Counter()
        self.link_chars = Counter()
        self.titled = set()
        self.main = set()
        self.nested = set()
        for element, text, link_chars in page.blocks:
            self.blocks[element] += 1
            self.chars[element] += len(text) - link_chars
            self.link_chars[element] += link_chars
        for element in reversed(page.elements):
            self.blocks[element.parent] += self.blocks[element]
            self.chars[element.parent] += self.chars[element]
            self.link_chars[element.parent] += self.link_chars[element]
            if self.blocks[element] > 1:
                self.nested.add(element.parent)
            if element.tag == "h1" or element in self.titled:
                self.titled |= {element, element.parent}
            is_titled_article = element.tag == "article" and element in self.titled
            if is_titled_article or element.tag == "main" or element in self.main:
                self.main |= {element, element.parent}

    def share(self, element: Element) -> float:
        """Return the fraction of the page's non-link text contained in an element."""
        return self.chars[element] / max(self.chars[None], 1)

    def wraps_content(self, element: Element) -> bool:
        """Return whether an element marked as boilerplate actually wraps the page content."""
        text_share = self.share(element)
        is_page_wrapper = (
            self.blocks[element] == self.blocks[None] and element in self.nested
        )
        if (
            element.tag == "form"
            and text_share > 0.8
            and (self.chars[element] > 500 or is_page_wrapper)
        ):
            return True
        has_title = element in self.titled and element.tag != "header"
        return (has_title and text_share > 0.5) or (
            element in self.main and element.tag != "aside"
        )


def extract_main_text(html: str, threshold: float = CONTENT_THRESHOLD) -> str:
    """Extract the main text of a single page. See `main_text` for details."""
    page = Page(html.removeprefix("\ufeff"))
    stats = _SubtreeStats(page)
    path_by_element = _build_tag_paths(_remove_boilerplate(page, stats), stats)
    blocks = [block for block in page.blocks if block.element in path_by_element]
    for element, text, link_chars in blocks:
        path = path_by_element[element]
        path.blocks += 1
        path.chars += len(text) - link_chars
        path.link_chars += link_chars
        path.marks += len(_PUNCTUATION.findall(text))

    paths = list(dict.fromkeys(path_by_element.values()))
    text_ratios = _smooth_ratios(
        {path: _path_ratio(path, path.chars) for path in paths}, stats
    )
    punct_ratios = _smooth_ratios(
        {path: _path_ratio(path, path.marks + 1) for path in paths}, stats
    )
    scores = {path: cbrt(text_ratios[path] ** 2 * punct_ratios[path]) for path in paths}
    min_score = threshold * max(scores.values())
    content_paths = {
        path
        for path in paths
        if scores[path] >= min_score > 0 and not _is_link_list(path)
    }
    return "\n\n".join(
        _with_headings(
            blocks, [path_by_element[b.element] in content_paths for b in blocks]
        )
    )


def _find_boilerplate_sections(page: Page, stats: _SubtreeStats) -> set[Element]:
    """Find comment and promo headings, and the elements in their sections.

    A comment section extends to the end of its parent, or to a sibling heading of equal or higher
    rank. Promos can appear mid-article, so only the heading, or a container that starts with it,
    is included.
    """
    boilerplate = set()
    comment_headings = {}
    first_block_index = {}
    for index, (element, text, _) in enumerate(page.blocks):
        ancestor = element
        while ancestor and ancestor not in first_block_index:
            first_block_index[ancestor], ancestor = index, ancestor.parent
        if element.tag not in HEADINGS or element.tag == "h1":
            continue
        if (is_comments := is_comments_heading(text)) or is_promo_heading(text):
            heading = element
            while heading.parent.parent and stats.blocks[heading.parent] == 1:
                heading = heading.parent
            container = heading.parent
            is_section = (
                first_block_index[container] == index and stats.share(container) < 0.5
            )
            boilerplate.add(
                container if is_section and container not in stats.titled else heading
            )
            if is_comments:
                comment_headings[heading] = element.tag

    open_section_rank = {}
    for element in page.elements if comment_headings else ():
        if element in comment_headings:
            open_section_rank[element.parent] = comment_headings[element]
        elif element.tag in HEADINGS and element.tag <= open_section_rank.get(
            element.parent, ""
        ):
            del open_section_rank[element.parent]
        elif element.parent in open_section_rank:
            boilerplate.add(element)
    return boilerplate


def _find_nested_articles(page: Page, stats: _SubtreeStats) -> set[Element]:
    """Find articles nested in a titled, multi-paragraph article, HTML's convention for comments."""
    nearest_article = {None: None}
    for element in page.elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    paragraph_counts = Counter(
        nearest_article[b.element] for b in page.blocks if b.element.tag == "p"
    )
    main_articles = {
        article for article, n in paragraph_counts.items() if article and n > 1
    } & stats.titled
    return {
        e
        for e in page.elements
        if e.tag == "article" and nearest_article[e.parent] in main_articles
    }


def _remove_boilerplate(page: Page, stats: _SubtreeStats) -> list[Element]:
    body, *descendants = page.elements
    boilerplate = _find_boilerplate_sections(page, stats) | _find_nested_articles(
        page, stats
    )
    in_article = {body: False}
    for element in (element for element in descendants if element.parent in in_article):
        words = tokenize_names(element.names if element.tag not in HEADINGS else "")
        markers = find_boilerplate_markers(words) | {element.tag} & BOILERPLATE_TAGS
        is_article = element.tag in ("article", "main") or not words.isdisjoint(
            _ARTICLE_WORDS
        )
        if is_article or in_article[element.parent]:
            markers -= {"header"}
        if not (markers or element in boilerplate) or stats.wraps_content(element):
            in_article[element] = is_article or in_article[element.parent]
    return list(in_article)


def _compute_markup_weights(
    elements: list[Element], stats: _SubtreeStats
) -> dict[Element, float]:
    """Return weights for the title's container and the best `main` and `article` candidates."""
    weights = {}
    if title_containers := [
        e for e in elements if e in stats.titled and stats.blocks[e] > 1
    ]:
        weights[title_containers[-1]] = _HINT
    for tag in ("main", "article"):
        if candidates := [element for element in elements if element.tag == tag]:
            best = max(candidates, key=lambda e: (e in stats.titled, stats.chars[e]))
            weights[best] = _TITLED_STORY if best in stats.titled else _HINT
    return weights


def _build_tag_paths(
    elements: list[Element], stats: _SubtreeStats
) -> dict[Element, _Path]:
    """Map each element to its path. A segment is a tag with its names, or a multi-block region."""
    weights = _compute_markup_weights(elements, stats)
    path_by_element, path_by_segment = {}, {}
    for element in elements:
        parent = path_by_element.get(element.parent)
        names = re.sub("[0-9]+", "", element.names)
        is_region = element.tag in _REGION_TAGS and stats.blocks[element] > 1
        has_own_path = (is_region or element in weights) and tokenize_names(
            names
        ).isdisjoint(_PART_WORDS)
        # Give link lists a separate path so the article's own lists are not dropped with them.
        is_menu = (
            element.tag in _LIST_TAGS
            and stats.link_chars[element] > stats.chars[element]
        )
        segment = element if has_own_path else (element.tag, names, is_menu)
        if (parent, segment) not in path_by_segment:
            weight = weights.get(element, 1) * (parent.weight if parent else 1)
            in_article = element.tag == "article" or bool(parent and parent.in_article)
            path_by_segment[parent, segment] = _Path(
                parent, element, weight, in_article
            )
        path_by_element[element] = path_by_segment[parent, segment]
        path_by_element[element].elements += 1
    return path_by_element


def _is_link_list(path: _Path) -> bool:
    tag = path.first.tag
    return tag not in HEADINGS and path.link_chars > path.chars * (
        3 if tag == "p" else 1
    )


def _path_ratio(path: _Path, total: int) -> float:
    """Return the geometric mean of `total` and its per-block average, scaled by the path weight."""
    return (
        path.weight * total / sqrt(path.blocks)
        if path.chars and not _is_link_list(path)
        else 0
    )


def _propagation_weights(path: _Path, stats: _SubtreeStats) -> tuple[float, float]:
    """Return the weights for propagating ratios from a path to its parent, and from the parent back."""
    element = path.first
    is_region = element.tag in _REGION_TAGS or (
        element.tag == "section" and element.names
    )
    is_data_cell = (
        element.tag == "td" and path.elements > 3 and element.parent not in stats.nested
    )
    if not is_region or is_data_cell:
        return 1, 1
    if path.parent.in_article and element.tag != "article":
        return 1, 1
    wraps_paragraphs = path.elements > 1 and stats.blocks[element] <= 1
    is_standalone = path.parent.parent is None or element.tag == "article"
    return 1 if wraps_paragraphs else _OUTWARD, _OUTWARD if is_standalone else _INWARD


def _smooth_ratios(
    ratios: dict[_Path, float], stats: _SubtreeStats
) -> dict[_Path, float]:
    """Raise each ratio to the maximum propagated from other paths. Parents must be listed first."""
    weights = {
        path: _propagation_weights(path, stats) for path in ratios if path.parent
    }
    for path, (upward, _) in reversed(weights.items()):
        ratios[path.parent] = max(ratios[path.parent], upward * ratios[path])
    for path, (_, downward) in weights.items():
        ratios[path] = max(ratios[path], downward * ratios[path.parent])
    return ratios


def _with_headings(blocks: list[Block], is_content: list[bool]) -> list[str]:
    """Return the text of content blocks and their directly preceding headings, back to the `h1`."""
    for i in reversed(range(len(blocks) - 1)):
        precedes_content = is_content[i + 1] and blocks[i + 1].element.tag != "h1"
        is_content[i] |= precedes_content and blocks[i].element.tag in HEADINGS
    return [block.text for block, is_kept in zip(blocks, is_content) if is_kept]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page, with its length in characters."""
    pages_df = tables.pages(spark, data_dir)
    texts_df = pages_df.select("page_id", "url", main_text("html").alias("text"))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))
