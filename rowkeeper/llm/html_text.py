"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, stop word density and link density
(based on Pomikálek, 2011). The second labels blocks that are too short or have too few stop words
using their nearest classified neighbours. Article markup acts as a prior: it takes stronger
evidence to reject a block inside the article, or to accept one outside it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass
from enum import Enum
from functools import partial
from itertools import accumulate, compress, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from rowkeeper.llm.batches import derive_struct_column, with_struct_fields
from rowkeeper.llm.html_blocks import HEADING_TAGS, WORD, Block, split_blocks

# Frequent function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the their
    they this to was we were which will with you
    auch auf das dem den der des die ein eine einen er es für im ist mit nicht sich sie und von zu
    au avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une à
    al como con del el las lo los no para pero por su una y
    """.split())
# Whole-block patterns for ad labels, comment headings and comment bylines in the same languages.
ADVERT_LABEL = re.compile(
    r"\W*(?:advertisement|sponsored(?: content| links?)?|anzeige|werbung|publicité|publicidad)\W*",
    re.IGNORECASE,
)
COMMENTS_HEADING = re.compile(
    r"(?:\d+ |(?:reader|user)s?'? )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|(?:1|one) comment|\d+ (?:replies|responses)|(?:leave|add|post) a (?:comment|reply)",
    re.IGNORECASE,
)
COMMENT_BYLINE = re.compile(
    r"\S+(?: \S+)? (?:says|wrote|sagt|schrieb|dit|a écrit|dice|escribió) ?:"
)
# Headings, code, table cells and quotations can be main text without containing stop words.
NON_PROSE_TAGS = HEADING_TAGS | {"pre", "td", "th", "blockquote"}


class BlockLabel(Enum):
    GOOD = "main text"
    BAD = "boilerplate"
    LIKELY = "prose, but too little to be sure"
    UNSURE = "too short or too plain to judge"


@dataclass(frozen=True)
class ExtractionRules:
    """Thresholds for block classification.

    Lengths are in code points, and densities are fractions of a block's words or characters.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.15
    keyword_list_words: int = 40
    max_link_density: float = 0.5
    article_share: float = 0.25
    stop_words: Set[str] = STOP_WORDS


def with_main_text(
    pages: DataFrame, rules: ExtractionRules = ExtractionRules()
) -> DataFrame:
    """Add a `text` column by applying `extract_main_text` to each full `html`, without a shuffle.

    Null or empty pages produce an empty string. All rows, including duplicates, and all other
    columns are preserved. An existing `text` column is replaced.
    """
    extracted = derive_struct_column(
        pages, "html", partial(_extract_batch, rules), pa.schema({"text": pa.string()})
    )
    return with_struct_fields(pages, extracted)


def extract_main_text(html: str, rules: ExtractionRules = ExtractionRules()) -> str:
    """Return the content blocks in order, one per line. Tolerates malformed or truncated HTML."""
    blocks, is_article = _select_candidate_blocks(split_blocks(html), rules)
    blocks = list(
        _skip_ads_and_comments(blocks[: _find_comments_start(blocks, rules)], rules)
    )
    labels = [_classify_context_free(block, is_article, rules) for block in blocks]
    content_indices = list(
        compress(
            range(len(blocks)), _classify_by_neighbours(blocks, labels, is_article)
        )
    )
    # Keep keyword lists in a mostly UNSURE article: it is itself a list, or in another language.
    unsure_indices = {
        index for index in content_indices if labels[index] is BlockLabel.UNSURE
    }
    if (
        sum(
            len(blocks[i].text) * (-1 if i in unsure_indices else 1)
            for i in content_indices
        )
        > 0
    ):
        content_indices = [
            i
            for i in content_indices
            if i not in unsure_indices or not _is_keyword_list(blocks[i], rules)
        ]
    # Drop trailing headings, such as "Read more", that introduce removed boilerplate.
    while (
        len(content_indices) > 1
        and content_indices[-1] + 1 < len(blocks)
        and blocks[content_indices[-1]].element in HEADING_TAGS
    ):
        content_indices.pop()
    return "\n".join(blocks[index].text for index in content_indices)


def _select_candidate_blocks(
    blocks: list[Block], rules: ExtractionRules
) -> tuple[list[Block], bool]:
    """Return the blocks to classify and whether they are known to be the article.

    Marked-up articles qualify if they have a headline or at least `rules.article_share` of the
    text. If there are several, those without a headline are treated as teasers or replies unless
    they hold nearly all the text. Without article markup, fall back to the headline's smallest
    ancestor that has the required share of the text.
    """
    prose_lengths = [len(block.text) * (1 - block.link_density) for block in blocks]
    min_length = rules.article_share * sum(prose_lengths)
    article_lengths = Counter()
    for block, length in zip(blocks, prose_lengths):
        article_lengths[block.article] += length
    headline_indices = [
        index for index, block in enumerate(blocks) if block.element == "h1"
    ]
    titled_articles = {blocks[index].article for index in headline_indices} - {None}
    all_articles = article_lengths.keys() - {None}
    titled_length, total_length = (
        sum(map(article_lengths.get, articles))
        for articles in (titled_articles, all_articles)
    )
    if titled_articles or all_articles and total_length >= min_length:
        selected = (
            titled_articles
            if titled_articles and titled_length >= rules.article_share * total_length
            else all_articles
        )
        return (
            _include_surrounding_prose(
                blocks, selected, sum(map(article_lengths.get, selected)), rules
            ),
            True,
        )
    is_link_dense = [
        *(block.link_density > rules.max_link_density for block in blocks),
        True,
    ]
    # A headline directly above a menu is the site name.
    headline_indices = [
        index for index in headline_indices if not is_link_dense[index + 1]
    ]
    if len(headline_indices) != 1:
        return blocks, False
    article_slice = _find_enclosing_range(
        blocks, prose_lengths, headline_indices[0], min_length
    )
    return blocks[article_slice], len(blocks[article_slice]) < len(blocks) and not any(
        is_link_dense[article_slice]
    )


def _include_surrounding_prose(
    blocks: list[Block],
    articles: Set[int],
    length_threshold: float,
    rules: ExtractionRules,
) -> list[Block]:
    """Return the blocks in `articles`, plus surrounding content longer than `length_threshold`.

    Outside blocks are classified as if the page had no article markup. Each other article is
    measured separately, so many teasers or replies cannot add up to the threshold. Reader comments
    are not counted.
    """
    body_blocks = set(
        _skip_ads_and_comments(blocks[: _find_comments_start(blocks, rules)], rules)
    )
    blocks = [
        block for block in blocks if block.article in articles or block in body_blocks
    ]
    keep_mask, article_lengths = [], Counter()
    for in_article, group in groupby(blocks, lambda block: block.article in articles):
        group_blocks = list(group)
        if in_article:
            keep_mask += [True] * len(group_blocks)
            continue
        labels = [_classify_context_free(block, False, rules) for block in group_blocks]
        keep_mask += _classify_by_neighbours(group_blocks, labels, False)
        for block, label in zip(group_blocks, labels):
            article_lengths[block.article] += len(block.text) * (
                label is BlockLabel.GOOD
            )
    accepted = articles | {
        article
        for article, length in article_lengths.items()
        if length > length_threshold
    }
    return [block for block in compress(blocks, keep_mask) if block.article in accepted]


def _find_enclosing_range(
    blocks: list[Block], prose_lengths: list[float], index: int, min_length: float
) -> slice:
    """Return the range of a block's smallest ancestor with at least `min_length` of other text."""
    shared_depths = [*(block.shared_depth for block in blocks), 0]
    start, end, length = index, index + 1, 0.0
    while length < min_length and (
        depth := max(shared_depths[start], shared_depths[end])
    ):
        while shared_depths[start] >= depth:
            start, length = start - 1, length + prose_lengths[start - 1]
        while shared_depths[end] >= depth:
            end, length = end + 1, length + prose_lengths[end]
    return slice(start, end)


def _find_comments_start(blocks: list[Block], rules: ExtractionRules) -> int:
    """Return the index of a heading like "3 Comments" that ends the article, or `len(blocks)`.

    The heading must follow some prose. If a non-comment heading of the same or a higher level
    comes later, it is treated as an ordinary section heading.
    """
    start, later_heading_tags = len(blocks), set()
    prose_indices = (
        index for index, block in enumerate(blocks) if _is_prose_candidate(block, rules)
    )
    for index in range(len(blocks) - 1, next(prose_indices, len(blocks)), -1):
        tag = blocks[index].element
        if tag not in HEADING_TAGS:
            continue
        if not COMMENTS_HEADING.fullmatch(blocks[index].text):
            later_heading_tags.add(tag)
        elif all(tag < later_tag for later_tag in later_heading_tags):
            start = index
    return start


def _skip_ads_and_comments(
    blocks: list[Block], rules: ExtractionRules
) -> Iterator[Block]:
    """Skip labels of adverts and, below some prose, elements that open like "Ann wrote:"."""
    shared_depths = [*(block.shared_depth for block in blocks), 0]
    comment_depth, follows_prose = math.inf, False
    for block, (depth_before, depth_after) in zip(blocks, pairwise(shared_depths)):
        if depth_before >= comment_depth:
            continue
        comment_depth = math.inf
        is_short = len(block.text) < rules.short_length
        if (
            is_short
            and follows_prose
            and depth_after > depth_before
            and COMMENT_BYLINE.fullmatch(block.text)
        ):
            comment_depth = depth_after
        elif (
            not is_short
            or block.element in HEADING_TAGS
            or not ADVERT_LABEL.fullmatch(block.text)
        ):
            follows_prose = follows_prose or _is_prose_candidate(block, rules)
            yield block


def _is_prose_candidate(block: Block, rules: ExtractionRules) -> bool:
    return len(block.text) >= rules.short_length and block.element not in HEADING_TAGS


def _classify_context_free(
    block: Block, is_article: bool, rules: ExtractionRules
) -> BlockLabel:
    if block.link_density > rules.max_link_density and block.element != "h1":
        return BlockLabel.BAD
    if not is_article and block.text.startswith("©"):
        return BlockLabel.BAD
    if len(block.text) < rules.short_length:
        return BlockLabel.UNSURE
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    is_long = len(block.text) >= rules.long_length
    if stop_density >= rules.high_stop_density and (is_long or is_article):
        return BlockLabel.GOOD
    if stop_density >= rules.low_stop_density:
        return BlockLabel.LIKELY
    return BlockLabel.BAD if is_long and not is_article else BlockLabel.UNSURE


def _is_keyword_list(block: Block, rules: ExtractionRules) -> bool:
    """Return whether a block has no stop words and is too long to lack them by chance."""
    if len(block.text) < rules.long_length or block.element in NON_PROSE_TAGS:
        return False
    words = WORD.findall(block.text.lower())
    return len(words) >= rules.keyword_list_words and rules.stop_words.isdisjoint(words)


def _classify_by_neighbours(
    blocks: list[Block], labels: list[BlockLabel], is_article: bool
) -> list[bool]:
    """Return a mask of blocks to keep. Article boundaries count as GOOD, page boundaries as BAD.

    A block between a GOOD and a BAD neighbour is kept if it is in an article, or is a sibling of
    the GOOD block, a heading above it, or adjacent prose with the same tag.
    """
    if BlockLabel.GOOD not in labels:
        labels = [
            BlockLabel.GOOD if label is BlockLabel.LIKELY else label for label in labels
        ]
    classified_indices = [
        i if label in (BlockLabel.GOOD, BlockLabel.BAD) else None
        for i, label in enumerate(labels)
    ]
    prev_indices = _forward_fill(classified_indices)
    next_indices = _forward_fill(reversed(classified_indices))[::-1]
    keep_mask = []
    for index, (block, *neighbours) in enumerate(
        zip(blocks, prev_indices, next_indices)
    ):
        good_neighbours = [
            i
            for i in neighbours
            if (is_article if i is None else labels[i] is BlockLabel.GOOD)
        ]
        if len(good_neighbours) != 1 or is_article:
            keep_mask.append(bool(good_neighbours))
            continue
        is_heading = block.element in HEADING_TAGS and good_neighbours[0] > index
        is_adjacent_prose = (
            labels[index] is BlockLabel.LIKELY and abs(good_neighbours[0] - index) == 1
        )
        has_same_tag = block.element == blocks[good_neighbours[0]].element
        keep_mask.append(
            block.parent == blocks[good_neighbours[0]].parent
            or is_heading
            or is_adjacent_prose
            and has_same_tag
        )
    return keep_mask


def _forward_fill(indices: Iterable[int | None]) -> list[int | None]:
    return list(
        accumulate(
            indices, lambda previous, index: previous if index is None else index
        )
    )


def _extract_batch(rules: ExtractionRules, pages: pa.Array) -> list[list[str]]:
    return [[extract_main_text(html, rules) for html in pages.to_pylist()]]
