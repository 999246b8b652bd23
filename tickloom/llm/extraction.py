"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized by the proportion of link characters and
link tags. The container with the highest density sum (the sum of its children's densities) is
marked as content, and the minimum density on its path to the body becomes the threshold. Within
every container that meets the threshold, the subtree with the highest density sum is also marked
as content, so an article can span several subtrees.

Density alone cannot distinguish a long user comment or notice from an article, so elements marked
up as boilerplate contribute their tags and links to the counts, but not their other text.
"""

import math
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.markup import CONTAINER_TAGS, Page
from tickloom.llm.texts import apply_text_udf

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "replies share sidebar social sponsor sponsored subscribe".split()
)
# A class or id with one of these prefixes describes an element's state, e.g. "has-sidebar".
_MODIFIER_PREFIXES = frozenset("category has no tag with without".split())
_LINK_TAGS = frozenset("a button select".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Counts(NamedTuple):
    """Character and tag counts for an element's contents, in total and for links only."""

    chars: int
    link_chars: int
    tags: int
    link_tags: int

    def density(self, body: "Counts") -> float:
        """Return the composite text density, replacing zero denominators with one."""
        if not self.chars:
            return 0.0
        chars, link_chars, tags, link_tags = (max(count, 1) for count in self)
        expected_link_chars = chars * body.link_chars / body.chars
        base = (
            chars / max(chars - self.link_chars, 1) * link_chars
            + expected_link_chars
            + math.e
        )
        return (
            chars
            / tags
            * math.log(chars / link_chars * tags / link_tags, math.log(base))
        )

    def is_menu(self) -> bool:
        """Return whether the element has several links that make up most of its text."""
        return self.link_tags > 2 and self.link_chars > 0.8 * self.chars


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Replace the HTML column with its main ``text``, overwriting any existing ``text`` column.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. ``<br>`` is treated as whitespace. Ties between subtrees
    with equal density sums are broken by document order.

    Null or empty HTML produces an empty string. Long or deeply nested pages are not truncated.
    Duplicate rows and all other columns are preserved, and empty input returns no rows. Does not
    trigger a shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        decoded = (
            (markup.as_py() or b"").decode("utf-8-sig", "replace")
            for markup in html_batch
        )
        return pa.array([main_text(markup) for markup in decoded], pa.string())

    text = apply_text_udf(pages, extract_batch, "STRING", column=column)
    return pages.withColumn("text", text).drop(*{column} - {"text"})


def main_text(markup: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(markup)
    is_content = _content_mask(page)
    content_nodes = (node for node in page.texts if is_content[node[0]])
    blocks = (
        "".join(text for *_, text in block)
        for _, block in groupby(content_nodes, itemgetter(1))
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def subtree_counts(page: Page, is_boilerplate: list[bool]) -> list[Counts]:
    """Return character and tag counts aggregated over each element's subtree."""
    in_link = _propagate_to_descendants(page, [tag in _LINK_TAGS for tag in page.tags])
    chars, link_chars, tags, link_tags = ([0] * len(page.tags) for _ in range(4))
    for element, _, text in page.texts:
        n_chars = len(text.strip())
        chars[element] += n_chars * (in_link[element] or not is_boilerplate[element])
        link_chars[element] += n_chars * in_link[element]
    for element, parent in _iter_bottom_up(page):
        chars[parent] += chars[element]
        link_chars[parent] += link_chars[element]
        tags[parent] += tags[element] + 1
        link_tags[parent] += link_tags[element] + (page.tags[element] in _LINK_TAGS)
    return list(map(Counts, chars, link_chars, tags, link_tags))


def _content_mask(page: Page) -> list[bool]:
    """Flag the elements whose direct text is part of the main text."""
    articles = _find_enclosing_articles(page)
    is_boilerplate = _boilerplate_mask(page, articles)
    counts = subtree_counts(page, is_boilerplate)
    densities = [stats.density(counts[0]) for stats in counts]
    densest = _find_densest_containers(page, densities, is_boilerplate)

    path = [densest[0]]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold = min(densities[element] for element in path)
    is_pruned = _propagate_to_descendants(
        page, [density < threshold for density in densities]
    )
    is_selected = [False] * len(densities)
    for element, tag in enumerate(page.tags):
        if tag in CONTAINER_TAGS and not is_pruned[element]:
            # Prefer the enclosing <article>, which includes the title outside the densest subtree.
            is_selected[articles[densest[element]] or densest[element]] = True

    is_menu = [
        stats.is_menu() and not in_article
        for stats, in_article in zip(counts, articles)
    ]
    for element in path:
        is_menu[element] = False
    flags = zip(
        _propagate_to_descendants(page, is_selected),
        is_boilerplate,
        _propagate_to_descendants(page, is_menu),
    )
    return [
        selected and not boilerplate and not menu
        for selected, boilerplate, menu in flags
    ]


def _find_densest_containers(
    page: Page, densities: list[float], is_boilerplate: list[bool]
) -> list[int]:
    """Return the container with the highest density sum in each element's subtree.

    A container's direct text counts as a child whose density is the text length.
    """
    density_sums = [0.0 if tag in CONTAINER_TAGS else -math.inf for tag in page.tags]
    for element, _, text in page.texts:
        density_sums[element] += len(text.strip()) * (not is_boilerplate[element])
    for element, parent in _iter_bottom_up(page):
        density_sums[parent] += densities[element] * (not is_boilerplate[element])
    densest = list(range(len(density_sums)))
    for element, parent in _iter_bottom_up(page):
        densest[parent] = max(
            sorted((densest[parent], densest[element])), key=density_sums.__getitem__
        )
    return densest


def _boilerplate_mask(page: Page, articles: list[int]) -> list[bool]:
    """Flag the elements marked up as boilerplate, along with their descendants."""
    is_marked = []
    for tag, attributes, parent in zip(page.tags, page.attributes, page.parents):
        words = _extract_name_words(attributes) if attributes else set()
        # Inside an article, a header contains the title and a nested article is a user comment.
        in_article = parent >= 0 and articles[parent]
        is_marked.append(
            tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or "display:none" in attributes.get("style", "").replace(" ", "")
            or not words.isdisjoint(_BOILERPLATE_WORDS)
            or (
                tag == "article" if in_article else tag == "header" or "header" in words
            )
        )
    flags = zip(is_marked, _wrapper_mask(page))
    return _propagate_to_descendants(
        page, [marked and not wrapper for marked, wrapper in flags]
    )


def _wrapper_mask(page: Page) -> list[bool]:
    """Flag the elements that contain ``<main>``, or an ``<h1>`` and most of the page's text.

    These wrappers can look like boilerplate: they are often named after their other contents, or
    are a single form that wraps the whole page.
    """
    has_main, has_title = (
        [tag == target for tag in page.tags] for target in ("main", "h1")
    )
    chars = [0] * len(page.tags)
    in_title = _propagate_to_descendants(page, has_title)
    for element, _, text in page.texts:
        chars[element] += len(text.strip()) * (not in_title[element])
    for element, parent in _iter_bottom_up(page):
        has_main[parent] |= has_main[element]
        has_title[parent] |= has_title[element]
        chars[parent] += chars[element]
    stats = zip(has_main, has_title, chars)
    return [
        main or (title and 2 * n_chars > chars[0]) for main, title, n_chars in stats
    ]


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    split_names = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return {
        word
        for words in split_names
        if _MODIFIER_PREFIXES.isdisjoint(words[:1])
        for word in words
    }


def _find_enclosing_articles(page: Page) -> list[int]:
    """Return each element's closest ``<article>`` (itself or an ancestor), or 0 if it has none."""
    articles = [0]
    for element in range(1, len(page.tags)):
        is_article = page.tags[element] == "article"
        articles.append(element if is_article else articles[page.parents[element]])
    return articles


def _propagate_to_descendants(page: Page, mask: list[bool]) -> list[bool]:
    """Extend a mask to include all descendants of the flagged elements."""
    result = mask[:1]
    for is_flagged, parent in zip(mask[1:], page.parents[1:]):
        result.append(is_flagged or result[parent])
    return result


def _iter_bottom_up(page: Page) -> Iterator[tuple[int, int]]:
    """Iterate over ``(element, parent)`` for the body's descendants, children before parents."""
    return zip(range(len(page.tags) - 1, 0, -1), reversed(page.parents))
