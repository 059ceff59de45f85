"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first pass classifies
each block independently by stop-word density, length and link density. The second resolves ambiguous blocks from
their nearest confidently labelled neighbours, because both content and boilerplate tend to occur in runs.

Semantic markup is also used when available. Page chrome such as a footer is boilerplate. If an article container is
identified, by its markup or by the amount of prose in it, its boundaries count as content neighbours. This retains
articles made of verse, code or tables, and excludes reader comments below them, which otherwise look like content.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import accumulate
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.arrays import slice_text_batches
from pedalflow.llm.corpus import sanitise_utf8
from pedalflow.llm.html_blocks import Block, Region, parse_blocks
from pedalflow.llm.word_lists import STOP_WORDS


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Densities are fractions of a block's characters (links) or words (stop words).

    Text length is multiplied by `markup_weight` when the text is marked up as the article or starts within
    `headline_reach` blocks of a top-level heading.
    """

    max_link_density: float = 0.33
    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    markup_weight: int = 4
    headline_reach: int = 4
    stop_words: frozenset[str] = STOP_WORDS


DEFAULT_RULES = BlockRules()


class BlockLabel(Enum):
    """Classification of a block. `LIKELY` and `UNSURE` are provisional labels from the first pass."""

    CONTENT = auto()
    LIKELY = auto()
    UNSURE = auto()
    BOILERPLATE = auto()


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the main text of each (page_id, url, html) row, returning (page_id, url, text, n_chars).

    Null HTML or HTML without content yields an empty string. Invalid UTF-8 bytes become replacement characters.
    Null and duplicate IDs and URLs are preserved. Other columns are dropped, and no shuffle is required.
    """
    html_df = pages_df.select("page_id", "url", sanitise_utf8("html").alias("text"))
    extracted_df = html_df.mapInArrow(
        partial(_extract_text_batches, rules=rules), html_df.schema
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = DEFAULT_RULES) -> str:
    """Return a page's content blocks in document order, joined by blank lines."""
    blocks = parse_blocks(html)
    marked_blocks = _find_article_blocks(blocks, rules)
    article_blocks = (
        _find_main_content_blocks(marked_blocks or blocks, rules) or marked_blocks
    )
    blocks, in_article = article_blocks or blocks, bool(article_blocks)
    mostly_paragraphs = 2 * _total_text_length(
        block for block in blocks if block.tag == "p"
    ) > _total_text_length(blocks)
    labels = [
        _classify_block(block, rules, in_article, mostly_paragraphs) for block in blocks
    ]
    boundary_label = (
        BlockLabel.CONTENT
        if in_article or BlockLabel.CONTENT not in labels
        else BlockLabel.BOILERPLATE
    )
    labels = _reclassify_by_neighbours(blocks, labels, boundary_label, in_article)
    return "\n\n".join(
        block.text
        for block, label in zip(blocks, labels, strict=True)
        if label is BlockLabel.CONTENT
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch], rules: BlockRules
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        extracted = pa.array(
            [extract_page_text(html, rules) for html in batch["text"].to_pylist()],
            batch["text"].type,
        )
        yield batch.drop_columns("text").append_column("text", extracted)


def _total_text_length(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _find_article_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the blocks with the strongest article markup, ignoring markup that excludes most of the content."""
    for min_region in (Region.ARTICLE, Region.MAIN, Region.NAMED_AS_ARTICLE):
        included = [
            block for block in blocks if min_region <= block.region <= Region.ARTICLE
        ]
        excluded = (
            block
            for block in blocks
            if block.region < min_region
            and _classify_block(block, rules) is BlockLabel.CONTENT
        )
        if included and _total_text_length(
            included
        ) * rules.markup_weight >= _total_text_length(excluded):
            return included
    return []


def _find_main_content_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the blocks from the headline to the end of the container with the most prose, or [] if that is the root.

    The range extends into subsequent containers as long as they have the same style and contain content.
    """
    containers = [block.column() for block in blocks]
    labels = [_classify_block(block, rules) for block in blocks]
    text_lengths = Counter()
    headline_indices = {}
    headline_index = None
    for index, (block, container, label) in enumerate(
        zip(blocks, containers, labels, strict=True)
    ):
        if label in (BlockLabel.CONTENT, BlockLabel.LIKELY) or (
            label is BlockLabel.UNSURE and block.tag == "p"
        ):
            text_lengths[container] += len(block.text)
            if (
                headline_index is not None
                and index - headline_index <= rules.headline_reach
            ):
                headline_indices.setdefault(container, headline_index)
        if label is not BlockLabel.UNSURE or block.tag == "h1":
            headline_index = index if label is BlockLabel.UNSURE else None
    main = max(
        text_lengths,
        key=lambda container: text_lengths[container]
        * (rules.markup_weight if container in headline_indices else 1),
        default=None,
    )
    if main is None or main.parent is None:
        return []
    content_containers = {
        container
        for container, label in zip(containers, labels, strict=True)
        if label is BlockLabel.CONTENT
    }
    end = len(containers) - containers[::-1].index(main)
    while (
        end < len(containers)
        and containers[end].style == main.style
        and containers[end] in content_containers
    ):
        end += 1
    return blocks[min(containers.index(main), headline_indices.get(main, end)) : end]


def _classify_block(
    block: Block,
    rules: BlockRules,
    in_article: bool = False,
    mostly_paragraphs: bool = False,
) -> BlockLabel:
    """Assign a first-pass label. If most text is in `p` elements, short text directly in a `div` is boilerplate."""
    if (
        block.region is Region.FURNITURE
        or block.link_density > rules.max_link_density * (2 if in_article else 1)
    ):
        return BlockLabel.BOILERPLATE
    is_long = len(block.text) >= rules.long_chars
    if not is_long and (
        (mostly_paragraphs and block.tag == "div")
        or (not in_article and "©" in block.text)
    ):
        return BlockLabel.BOILERPLATE
    is_paragraph = block.tag == "p" and (in_article or mostly_paragraphs)
    if len(block.text) < rules.short_chars or block.is_heading:
        return BlockLabel.LIKELY if is_paragraph else BlockLabel.UNSURE
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(punctuation) in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and is_long:
        return BlockLabel.CONTENT
    is_likely_content = (
        stop_density >= rules.low_stop_density or in_article or is_paragraph or is_long
    )
    return BlockLabel.LIKELY if is_likely_content else BlockLabel.BOILERPLATE


def _reclassify_by_neighbours(
    blocks: list[Block],
    labels: list[BlockLabel],
    boundary_label: BlockLabel,
    in_article: bool,
) -> list[BlockLabel]:
    """Resolve `LIKELY` blocks, which need a content neighbour or boundary, and then `UNSURE` blocks.

    An `UNSURE` block needs content on both sides. Inside an article one side is enough, and a heading only needs
    content after it.
    """
    labels = [
        (
            _to_label(BlockLabel.CONTENT in (prev_label, next_label, boundary_label))
            if label is BlockLabel.LIKELY
            else label
        )
        for label, prev_label, next_label in _iter_with_neighbours(
            labels, boundary_label
        )
    ]
    final_labels = []
    for block, (label, prev_label, next_label) in zip(
        blocks, _iter_with_neighbours(labels, boundary_label), strict=True
    ):
        if label is BlockLabel.UNSURE:
            side_is_content = [
                prev_label is BlockLabel.CONTENT or block.is_heading,
                next_label is BlockLabel.CONTENT,
            ]
            label = _to_label(
                any(side_is_content) if in_article else all(side_is_content)
            )
        final_labels.append(label)
    return final_labels


def _to_label(is_content: bool) -> BlockLabel:
    return BlockLabel.CONTENT if is_content else BlockLabel.BOILERPLATE


def _iter_with_neighbours(
    labels: list[BlockLabel], boundary_label: BlockLabel
) -> Iterator[tuple[BlockLabel, BlockLabel, BlockLabel]]:
    """Pair each label with the nearest `CONTENT` or `BOILERPLATE` label before and after it."""

    def get_preceding_labels(ordered_labels: list[BlockLabel]) -> list[BlockLabel]:
        confident_labels = (BlockLabel.CONTENT, BlockLabel.BOILERPLATE)
        return list(
            accumulate(
                ordered_labels,
                lambda prev, label: label if label in confident_labels else prev,
                initial=boundary_label,
            )
        )[:-1]

    return zip(
        labels,
        get_preceding_labels(labels),
        get_preceding_labels(labels[::-1])[::-1],
        strict=True,
    )
