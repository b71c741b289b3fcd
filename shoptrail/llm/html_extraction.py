"""Extract the main text of web pages with a block-level decision tree (Kohlschütter et al., 2010)."""

import functools
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches, lengths_to_offsets
from shoptrail.llm.columns import text_or_empty, with_struct_fields
from shoptrail.llm.html_blocks import (
    ARTICLE,
    DECLARED,
    HINTED,
    NAMED,
    UNCLAIMED,
    UNMARKED,
    Block,
    MarkupSignal,
    MarkupContext,
    text_blocks,
)
from shoptrail.llm.html_examples import generate_labelled_pages
from shoptrail.llm.trees import Tree, fit_decision_tree

BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 2_000

FEATURES = (
    "previous_words",
    "previous_link_density",
    "words",
    "link_density",
    "next_words",
    "next_link_density",
    "part_words",
    "part_link_density",
    "furniture_claim",
    "outside_article",
    "in_article",
    "is_title",
    "is_heading",
    "is_paragraph",
    "is_running_text",
)

_PROSE_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
_TREE_DEPTH = 12
_MIN_LEAF = 8

# Multipliers for a section's main-content score, by the strength of its boilerplate signal.
_BOILERPLATE_WEIGHTS = {UNCLAIMED: 1.0, HINTED: 0.7, NAMED: 0.15, DECLARED: 0.0}
_MIN_FLAGGED_CONTENT_WORDS = 20
_TITLE_BONUS = 100
_TEASER_RATIO = 1 / 2


def extract_block_features(blocks: list[Block]) -> list[tuple]:
    """Compute the ``FEATURES`` for each block of a page.

    Word count and link density can't distinguish a short paragraph from an advert of the same
    length, so markup signals are included too. Because markup is unreliable, boilerplate signals
    that enclose the main content are ignored, and a container with little prose is not treated as
    an article. The remaining signals are paired with their section's word count and link density
    so the classifier can weigh them.
    """
    main_context, main_words = _find_main_content(blocks)
    signals = [
        max(set(b.setting.claims) - set(main_context.claims), default=MarkupSignal())
        for b in blocks
    ]
    section_keys = [
        (signal, block.setting.container) for signal, block in zip(signals, blocks)
    ]
    section_words = Counter()
    link_words = Counter()
    prose_words = Counter()
    for (signal, container), block in zip(section_keys, blocks):
        section_words[signal, container] += block.words
        link_words[signal, container] += block.words * block.link_density
        prose_words[container] += (
            _count_prose_words(block) if signal.strength < NAMED else 0
        )
    content_containers = {
        container
        for container in prose_words
        if prose_words[container] > _TEASER_RATIO * main_words
    }
    article_strength = max({main_context.container, *content_containers}).strength
    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]

    def build_feature_row(index: int, context: MarkupContext) -> tuple:
        is_heading = context.tag[1:].isdigit()
        strength = context.container.strength
        is_byline = context.article_header and not is_heading
        is_teaser = (
            strength == ARTICLE
            and context.container not in content_containers
            and main_words > 0
        )
        is_outside_article = strength < article_strength or is_teaser
        return (
            *padded_stats[index],
            *padded_stats[index + 1],
            *padded_stats[index + 2],
            section_words[section_keys[index]],
            link_words[section_keys[index]] / section_words[section_keys[index]],
            NAMED if is_byline else min(signals[index].strength, NAMED),
            is_outside_article,
            not is_outside_article and article_strength > UNMARKED,
            context.tag == "h1",
            is_heading,
            context.tag == "p",
            context.tag in _PROSE_TAGS,
        )

    return [
        build_feature_row(index, block.setting) for index, block in enumerate(blocks)
    ]


def _count_prose_words(block: Block) -> int:
    return block.words if block.link_density < 0.5 else 0


def _find_main_content(blocks: list[Block]) -> tuple[MarkupContext, int]:
    """Return the markup context and prose word count of the page's highest-scoring section."""

    def get_section_key(block: Block) -> tuple:
        return block.setting.claims, block.setting.container

    sections = defaultdict(list)
    for block in blocks:
        sections[get_section_key(block)].append(block)
    titled_section_keys = {
        get_section_key(block)
        for previous, block in pairwise(blocks)
        if previous.setting.tag == "h1"
        and previous.setting.claims == block.setting.claims
    }

    def score_section(section: list[Block]) -> float:
        word_count = sum(map(_count_prose_words, section))
        signal = max(section[0].setting.claims, default=MarkupSignal())
        has_title = get_section_key(section[0]) in titled_section_keys
        in_container = any(
            block.setting.innermost >= max(signal.element, 0) for block in section
        )
        base_score = word_count + _TITLE_BONUS * (has_title and in_container)
        if signal.strength >= NAMED and (
            base_score < _MIN_FLAGGED_CONTENT_WORDS or not (has_title or in_container)
        ):
            return 0.0
        return (
            base_score
            * (4 if has_title else 1)
            * (2 if in_container else 1)
            * _BOILERPLATE_WEIGHTS[signal.strength]
        )

    best_section = max(
        (section for section in sections.values() if score_section(section)),
        key=score_section,
        default=[],
    )
    return best_section[0].setting if best_section else MarkupContext(), sum(
        map(_count_prose_words, best_section)
    )


def train_block_classifier(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> Tree:
    """Train the classifier on at most ``max_pages`` rows of ``html`` and ground-truth ``text``."""
    pages = labelled_pages.select("html", "text").dropna()
    return _fit(pages.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect())


@functools.cache
def default_classifier() -> Tree:
    """Return the classifier trained on the built-in example page layouts."""
    return _fit(generate_labelled_pages())


def _fit(pages: Iterable[tuple[str, str]]) -> Tree:
    features, labels = [], []
    for html, text in pages:
        blocks, content_texts = text_blocks(html), set(text.split(BLOCK_SEPARATOR))
        features += extract_block_features(blocks)
        labels += [block.text in content_texts for block in blocks]
    return fit_decision_tree(
        np.array(features, float), np.array(labels), _TREE_DEPTH, _MIN_LEAF
    )


def extract_page_texts(html_pages: Iterable[str], classifier: Tree) -> list[str]:
    """Return each page's main text: the blocks classified as content, joined in page order."""
    pages = list(map(text_blocks, html_pages))
    features = np.array(
        [row for blocks in pages for row in extract_block_features(blocks)], float
    )
    is_content = classifier.predict(features.reshape(-1, len(FEATURES))) >= 0.5
    return [
        BLOCK_SEPARATOR.join(
            block.text for block in compress(blocks, is_content[offset:])
        )
        for blocks, offset in zip(pages, lengths_to_offsets(list(map(len, pages))))
    ]


def extract_main_text(
    pages: DataFrame, classifier: Tree | None = None, html: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and hidden content are
    removed. Null or empty pages, and pages without content, produce an empty string. Malformed
    markup is parsed on a best-effort basis, and long pages are not truncated. Rows are processed
    independently, without deduplication. Other columns pass through unless an output column has
    the same name. Empty input produces an empty result.
    """
    classifier = classifier or default_classifier()

    def extract_batch(batch: pa.Array) -> list[list]:
        texts = extract_page_texts(batch.to_pylist(), classifier)
        return [texts, list(map(len, texts))]

    schema = "text string, n_chars long"
    return with_struct_fields(
        pages, map_batches(text_or_empty(html), schema, lambda: extract_batch)
    )
