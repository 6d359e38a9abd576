"""Classify a page's lines from its markup, catching boilerplate that differencing misses because it varies by page."""

import re
from collections.abc import Iterable
from itertools import accumulate

from fieldclock.llm.markup import HEADING_TAGS, Page, Region, parse_attributes

# Line roles: boilerplate, undecided (left to differencing), or prose inside a semantic article or main element.
FURNITURE, UNDECIDED, ARTICLE = range(3)

_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
# Keywords that indicate boilerplate in a class, id or ARIA role.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog discussion footer header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" and "tag-social" describe the content's layout or topic, so they don't mark boilerplate.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_LINK_SHARE = 0.5
_MAX_PARAGRAPH_LINK_SHARE = 0.75


def classify_lines(page: Page) -> list[int]:
    """Return the role of each line in ``page``."""
    n_lines = len(page.lines)
    parsed_regions = [
        (region, parse_attributes(region.attributes) if region.attributes else {})
        for region in page.regions
    ]
    content_regions = [
        region
        for region, attributes in parsed_regions
        if _is_content_element(region, attributes)
    ]
    text_lengths = [len(line.text) - line.linked for line in page.lines]
    title_cumsum = [0, *accumulate(line.tag == "h1" for line in page.lines)]
    text_cumsum = [0, *accumulate(text_lengths)]
    content_starts = {region.start for region in content_regions}
    content_start_cumsum = [
        0,
        *accumulate(index in content_starts for index in range(n_lines)),
    ]
    content_mask = _region_line_mask(content_regions, n_lines)

    def contains_article(region: Region) -> bool:
        """Check whether ``region`` contains the article, since a form or misnamed div may wrap the whole page."""
        has_most_text = (
            2 * _region_sum(text_cumsum, region) > text_cumsum[-1]
            and region.tag != "header"
        )
        return bool(_region_sum(title_cumsum, region)) and (
            has_most_text
            or (_region_sum(content_start_cumsum, region) and region.tag != "header")
        )

    boilerplate_regions = [
        region
        for region, attributes in parsed_regions
        if _is_boilerplate(region, attributes)
    ]
    boilerplate_mask = _region_line_mask(
        (region for region in boilerplate_regions if not contains_article(region)),
        n_lines,
    )
    for index, line in enumerate(page.lines):
        boilerplate_mask[index] &= not (line.tag == "h1" and content_mask[index])

    filtered_cumsum = [
        0,
        *accumulate(
            0 if excluded else length
            for length, excluded in zip(text_lengths, boilerplate_mask, strict=True)
        ),
    ]
    main = _find_article_region(content_regions, filtered_cumsum, title_cumsum)
    has_article_region = main is not None
    main = (
        main
        or _find_titled_region(page.regions, filtered_cumsum, title_cumsum)
        or Region("", "", 0, n_lines)
    )
    # An article nested in the main article is a reader comment or a teaser.
    nested_articles = [
        inner
        for inner in content_regions
        if inner.tag == main.tag == "article" and main.start < inner.start
    ]
    nested_mask = _region_line_mask(nested_articles, n_lines)

    def classify_line(index: int) -> int:
        line = page.lines[index]
        is_prose = has_article_region and line.tag in _PROSE_TAGS
        max_link_density = (
            _MAX_PARAGRAPH_LINK_SHARE if line.tag == "p" else _MAX_LINK_SHARE
        )
        is_link = line.linked > max_link_density * len(line.text) and (
            line.tag == "li" or not (is_prose or line.tag == "h1")
        )
        if (
            is_link
            or boilerplate_mask[index]
            or nested_mask[index]
            or not main.start <= index < main.stop
        ):
            return FURNITURE
        return ARTICLE if is_prose else UNDECIDED

    return [classify_line(index) for index in range(n_lines)]


def _is_content_element(region: Region, attributes: dict[str, str]) -> bool:
    return region.tag in ("article", "main") or attributes.get("role") in (
        "article",
        "main",
    )


def _is_boilerplate(region: Region, attributes: dict[str, str]) -> bool:
    if region.tag in _BOILERPLATE_TAGS:
        return True
    if not attributes or region.tag in ("body", "main"):
        return False
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return True
    names = _DESCRIPTIVE_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    return any(
        word.lower() in _BOILERPLATE_KEYWORDS
        for word in _NAME_TOKEN_PATTERN.findall(names)
    )


def _find_article_region(
    content_regions: list[Region], text_cumsum: list[int], title_cumsum: list[int]
) -> Region | None:
    """Return the innermost content element with a title and over 10% of the text, or else one with over half of it."""
    for min_fraction, needs_title in ((0.1, True), (0.5, False)):
        for region in content_regions:
            if _region_sum(text_cumsum, region) > min_fraction * text_cumsum[-1] and (
                _region_sum(title_cumsum, region) or not needs_title
            ):
                return region
    return None


def _find_titled_region(
    regions: list[Region], text_cumsum: list[int], title_cumsum: list[int]
) -> Region | None:
    """Return the innermost element with a title, at least one non-title line, and over two thirds of the text."""
    titled_regions = (
        region
        for region in regions
        if 0 < _region_sum(title_cumsum, region) < region.stop - region.start
    )
    return next(
        (
            region
            for region in titled_regions
            if 3 * _region_sum(text_cumsum, region) > 2 * text_cumsum[-1]
        ),
        None,
    )


def _region_sum(cumsum: list[int], region: Region) -> int:
    return cumsum[region.stop] - cumsum[region.start]


def _region_line_mask(regions: Iterable[Region], n_lines: int) -> list[bool]:
    depth_deltas = [0] * (n_lines + 1)
    for region in regions:
        depth_deltas[region.start] += 1
        depth_deltas[region.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]
