"""Extracts the main content of web pages using tag-path ratios (Wu, Li, Hu and Wu, CIKM 2013).

Article blocks share a few tag paths with high character and punctuation counts, both in total and per block.
Boilerplate such as menus and notices is low on both. The two features are aggregated per path, smoothed over the path
tree so that headlines and short lists benefit from nearby paragraphs, combined into one score and thresholded.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from buyerlens.llm.documents import TEXT, apply_text_udf
from buyerlens.llm.html_blocks import HEADING_TAGS, REGION_TAGS, Page, TagPath

# Minimum score for a path to be kept, as a fraction of the best path's score.
SCORE_THRESHOLD = 0.25

# Decay factors for propagating a score to the parent region, to a nested region, and to an article or child of <body>.
_OUTWARDS, _INWARDS, _APART = 0.2, 0.6, 0.1
# Headlines are boosted because they are often just outside the region that contains the paragraphs.
_HEADLINE_BONUS = 2.0
# Weight of paths outside the content container, if the page has a single trusted <article> or <main> element.
_OUTSIDE_WEIGHT = 0.001
# A container is trusted if it has a headline or at least this fraction of the page's text.
_MIN_TEXT_SHARE = 0.25
# A list with at least this link density is treated as a menu.
_MAX_LINK_SHARE = 0.8

_PUNCTUATION = ".,;:!?。、，！？؟،।"


@dataclass
class _PathStats:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0


def extract_main_text(
    pages: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    Null, empty or boilerplate-only HTML yields an empty string. Malformed markup is parsed on a best-effort basis, and
    tied paths are all kept. Ids and URLs pass through, including nulls and duplicates; other columns are ignored. Pages
    are never truncated, and empty input returns no rows.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_from_html(html, threshold) for html in documents.to_pylist()],
            pa.string(),
        )

    extracted = pages.select(
        "page_id", "url", apply_text_udf(extract_batch, "string", "html").alias(TEXT)
    )
    return extracted.withColumn("n_chars", length(TEXT).cast("long"))


def extract_text_from_html(html: str, threshold: float = SCORE_THRESHOLD) -> str:
    page = Page(html)
    scores = score_paths(page)
    return " ".join(
        block.text for block in page.blocks if scores.get(block.path, 0) >= threshold
    )


def score_paths(page: Page) -> dict[TagPath, float]:
    """Return the combined score of each non-menu path with text, normalized so that the best is about 1."""
    path_stats: dict[TagPath, _PathStats] = defaultdict(_PathStats)
    for block in page.blocks:
        stats = path_stats[block.path]
        stats.blocks += 1
        stats.chars += len(block.text)
        stats.link_chars += block.link_chars
        stats.punctuation += sum(map(block.text.count, _PUNCTUATION))
    path_stats = {
        path: stats for path, stats in path_stats.items() if not _is_menu(path, stats)
    }

    regions = _map_paths_to_regions(page)
    weights = _compute_path_weights(page, path_stats)
    text_scores, punctuation_scores = {}, {}
    for path, stats in path_stats.items():
        # Each feature is the total count multiplied by the mean count per block.
        text_scores[path] = (
            weights[path] * (stats.chars - stats.link_chars + 1) ** 2 / stats.blocks
        )
        punctuation_scores[path] = (
            weights[path] * (stats.punctuation + 1) ** 2 / stats.blocks
        )
    text_scores, punctuation_scores = _smooth_scores(
        text_scores, regions
    ), _smooth_scores(punctuation_scores, regions)
    scores = {
        path: math.sqrt(text_scores[path] * punctuation_scores[path])
        for path in path_stats
    }
    max_score = max(scores.values(), default=1)
    headlines = {path for path in path_stats if path.tag == "h1" and weights[path] == 1}
    return {
        path: score / max_score * (_HEADLINE_BONUS if path in headlines else 1)
        for path, score in scores.items()
    }


def _is_menu(path: TagPath, stats: _PathStats) -> bool:
    return (
        stats.link_chars >= _MAX_LINK_SHARE * stats.chars
        and path.tag != "p"
        and path.tag not in HEADING_TAGS
    )


def _map_paths_to_regions(page: Page) -> dict[TagPath, TagPath]:
    """Map each path to its innermost region (possibly itself), with parents ordered before children.

    Within an article, only a nested article starts a new region.
    """
    regions = {}
    for path in page.paths:
        is_article_part = path.tag != "article" and (
            path.in_article or path.heads_article
        )
        is_region = (
            path.parent is None or path.tag in REGION_TAGS and not is_article_part
        )
        regions[path] = path if is_region else regions[path.parent]
    return regions


def _compute_path_weights(
    page: Page, path_stats: dict[TagPath, _PathStats]
) -> dict[TagPath, float]:
    for tag in ("article", "main"):
        containers: dict[TagPath | None, TagPath | None] = {None: None}
        for path in page.paths:
            containers[path] = containers[path.parent] or (
                path if path.tag == tag else None
            )
        chars = Counter()
        for path, stats in path_stats.items():
            chars[containers[path]] += stats.chars
        with_h1, cutoff = {containers[p] for p in path_stats if p.tag == "h1"} - {
            None
        }, _MIN_TEXT_SHARE * chars.total()
        large = {
            element for element, count in chars.items() if element and count >= cutoff
        }
        # With multiple containers and no headline, the main one is ambiguous, so none is trusted.
        trusted = (
            (with_h1 & large or with_h1 | large)
            if with_h1 or len(chars.keys() - {None}) == 1
            else set()
        )
        if len(trusted) == 1:
            return {
                path: 1 if containers[path] in trusted else _OUTSIDE_WEIGHT
                for path in path_stats
            }
    return dict.fromkeys(path_stats, 1)


def _smooth_scores(
    scores: dict[TagPath, float], regions: dict[TagPath, TagPath]
) -> dict[TagPath, float]:
    """Propagate scores through the region tree, decaying at each boundary, and return the maximum for each path."""
    region_scores: dict[TagPath, float] = defaultdict(float)
    for path, score in scores.items():
        region_scores[regions[path]] = max(region_scores[regions[path]], score)
    edges = [
        (path, regions[path.parent])
        for path, region in regions.items()
        if path is region and path.parent
    ]
    for child, parent in reversed(edges):
        region_scores[parent] = max(
            region_scores[parent], _OUTWARDS * region_scores[child]
        )
    for child, parent in edges:
        decay = _INWARDS if parent.parent and child.tag != "article" else _APART
        region_scores[child] = max(region_scores[child], decay * region_scores[parent])
    return {path: region_scores[regions[path]] for path in scores}
