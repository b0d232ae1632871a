"""Main content extraction from web pages using a minimum cut.

Each text block is a graph node. A classifier's log odds connect it to the source (content) or the
sink (boilerplate), and smoothness edges connect it to the next block and to nearby blocks in the
DOM tree. The minimum cut is the labelling that best fits both signals: a short line inside an
article is kept, while a long teaser among menus is dropped. Pages are processed independently, so
no shuffle is needed.
"""

import bisect
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from cubemill.llm.frames import (
    Batches,
    bounded_sample,
    with_derived_columns,
    map_batches,
    map_texts,
)
from cubemill.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    NO_LANDMARK,
    Block,
    Element,
    extract_text_blocks,
)
from cubemill.llm.logistic import fit_logistic
from cubemill.llm.mincut import min_cut_source_side

# Prior weight of each feature in a block's log odds of being content.
PRIOR_WEIGHTS = {
    "bias": -2.2,
    "log_length": 0.9,
    "link_share": -5.0,
    "ends_sentence": 0.8,
    "is_prose": 0.8,
    "is_heading": 1.2,
    "is_legal": -4.0,
}
_PROSE_TAGS = frozenset({"blockquote", "p", "pre"})
_TEXT_STRUCTURE_TAGS = frozenset({"blockquote", "dl", "figure", "li", "ol", "ul"})
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_SENTENCE_ENDS = (".", "!", "?", "…", "。", '."', ".”")
_LEGAL_PHRASES = (
    "©",
    "all rights reserved",
    "privacy policy",
    "use cookies",
    "uses cookies",
)

# Feature log odds are clipped, then offset by landmark for blocks inside or outside the main body.
_MAX_FEATURE_LOG_ODDS = 3.0
_IN_BODY_LOG_ODDS = {ARTICLE: 4.0, MAIN: 2.0, NO_LANDMARK: 0.5, FURNITURE: -8.0}
_OUTSIDE_BODY_LOG_ODDS = {ARTICLE: -3.2, MAIN: -3.2, NO_LANDMARK: -4.0, FURNITURE: -8.0}
# Per-character weights for scoring containers as candidates for the main body.
_LANDMARK_WEIGHTS = {ARTICLE: 25, MAIN: 5, NO_LANDMARK: 1, FURNITURE: 0}
_ADJACENCY, _KINSHIP = 1.6, 0.8
_MAX_TREE_DISTANCE = 8
_CAPACITY_SCALE = 100


@dataclass(frozen=True)
class BlockClassifier:
    """Scores blocks by location and features. ``weights`` follows :data:`PRIOR_WEIGHTS` order."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(cls, pages: DataFrame, sample_size: int = 1000) -> "BlockClassifier":
        """Fit the weights on at most ``sample_size`` unlabelled pages.

        Blocks marked up as article or boilerplate provide weak labels, so the model can classify
        blocks on pages without semantic markup.
        """
        sample = bounded_sample(
            pages.select(col("html").cast("string")), ["html"], sample_size
        )
        examples = (
            map_batches(
                sample,
                _extract_labelled_blocks,
                "looks array<double>, is_content boolean",
            )
            .distinct()
            .collect()
        )
        examples.sort()
        features = np.array([example.looks for example in examples]).reshape(
            -1, len(PRIOR_WEIGHTS)
        )
        labels = np.array([example.is_content for example in examples], float)
        fitted = fit_logistic(
            lambda w: (features @ w, features), labels, np.array(cls().weights), 0.1
        )
        return cls(tuple(fitted.tolist()))

    def log_odds(self, blocks: list[Block]) -> Iterator[float]:
        """Yield the log odds that each block of a page is content, before smoothing."""
        for block, is_in_body in zip(blocks, _flag_body_blocks(blocks)):
            score = sum(
                weight * value
                for weight, value in zip(self.weights, _block_features(block))
            )
            offset = (_IN_BODY_LOG_ODDS if is_in_body else _OUTSIDE_BODY_LOG_ODDS)[
                block.landmark
            ]
            # Discount a positive offset by link density so link lists get no location boost.
            offset = min(offset, offset * (1 - _link_density(block)))
            yield max(
                -_MAX_FEATURE_LOG_ODDS, min(_MAX_FEATURE_LOG_ODDS, score)
            ) + offset


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, and its length in code points as ``n_chars``.

    Content blocks are joined with newlines in document order. Within a block, HTML entities are
    decoded and whitespace is collapsed. Null HTML, empty HTML and pages without content produce an
    empty string. Each row is processed independently.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, classifier) for page in batch.to_pylist()],
            pa.string(),
        )

    return with_derived_columns(
        pages,
        map_texts(col("html"), extract, "string"),
        lambda text: {"text": text, "n_chars": length(text).cast("long")},
    )


def extract_page_text(
    page: str, classifier: BlockClassifier = BlockClassifier()
) -> str:
    """Extract the main text from a single HTML page."""
    blocks = extract_text_blocks(page)
    terminal_weights = [_capacity(log_odds) for log_odds in classifier.log_odds(blocks)]
    is_content = min_cut_source_side(terminal_weights, _smoothness_edges(blocks))
    return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _flag_body_blocks(blocks: list[Block]) -> list[bool]:
    """Flag the page title and each block inside a container from :func:`_find_body_containers`."""
    containers = _find_body_containers(blocks)
    starts = [container.number for container in containers]
    is_in_body = []
    for block in blocks:
        position = bisect.bisect_right(starts, block.element.number)
        is_in_body.append(
            position > 0 and block.element.number <= containers[position - 1].end
        )

    title_indices = [
        index for index, block in enumerate(blocks) if block.element.tag == "h1"
    ]
    if containers and not any(is_in_body[index] for index in title_indices):
        for index in title_indices[
            : bisect.bisect(title_indices, is_in_body.index(True))
        ][-1:]:
            is_in_body[index] = True
    return is_in_body


def _find_body_containers(blocks: list[Block]) -> list[Element]:
    """Return the top-scoring container (or its enclosing article) and any matching siblings.

    Containers are scored by the length of their non-link text, weighted by landmark.
    """
    block_counts = Counter(block.element for block in blocks)
    scores = Counter()
    for block in blocks:
        element = block.element
        is_container = block_counts[element] > 1 and element.tag not in _PROSE_TAGS
        container = element if is_container else element.outer_block or element
        scores[container] += (
            len(block.text) * (1 - block.link_share) * _LANDMARK_WEIGHTS[block.landmark]
        )
    if not scores:
        return []

    body = ancestor = max(scores, key=scores.get)
    while ancestor is not None and body.tag != "article":
        if ancestor.landmark == ARTICLE or body.tag in _TEXT_STRUCTURE_TAGS:
            body = ancestor
        ancestor = ancestor.parent
    signature = (body.parent, body.tag, body.classes)
    include_siblings = body.tag != "article" and (body.classes or body.tag == "section")
    siblings = (
        node for node in scores if (node.parent, node.tag, node.classes) == signature
    )
    return (
        sorted({body, *siblings}, key=lambda node: node.number)
        if include_siblings
        else [body]
    )


def _link_density(block: Block) -> float:
    """Return the block's link density, or 0 for an article title, which may be a permalink."""
    return (
        0.0
        if block.element.tag == "h1" and block.landmark == ARTICLE
        else block.link_share
    )


def _block_features(block: Block) -> list[float]:
    """Return features in :data:`PRIOR_WEIGHTS` order, quantized to keep cardinality low."""
    text, tag = block.text, block.element.tag
    lowered = text.lower() if len(text) < 300 else ""
    return [
        1.0,
        round(math.log1p(len(text) / 6), 1),
        round(_link_density(block), 1),
        float(text.endswith(_SENTENCE_ENDS)),
        float(tag in _PROSE_TAGS),
        float(tag in _HEADING_TAGS),
        float(any(phrase in lowered for phrase in _LEGAL_PHRASES)),
    ]


def _extract_labelled_blocks(batches: Batches) -> Batches:
    row_type = pa.struct({"looks": pa.list_(pa.float64()), "is_content": pa.bool_()})
    for batch in batches:
        examples = {
            (tuple(_block_features(block)), block.landmark == ARTICLE)
            for page in batch["html"].drop_null()
            for block in extract_text_blocks(page.as_py())
            if block.landmark in (ARTICLE, FURNITURE)
        }
        yield pa.RecordBatch.from_struct_array(pa.array(list(examples), row_type))


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges to the previous block, decaying with tree distance, and to the previous sibling.

    Edges only connect blocks with the same landmark, so they skip an ad embedded in an article.
    """
    last_block: dict[int, int] = {}
    last_child: dict[tuple[int, Element | None], int] = {}
    for index, block in enumerate(blocks):
        sibling_key = (block.landmark, block.element.parent)
        if (previous := last_block.get(block.landmark)) is not None:
            distance = _tree_distance(blocks[previous].element, block.element)
            yield previous, index, _capacity(2 * _ADJACENCY / max(distance, 2))
        if (sibling := last_child.get(sibling_key)) is not None:
            yield sibling, index, _capacity(_KINSHIP)
        last_block[block.landmark] = last_child[sibling_key] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _capacity(log_odds: float) -> int:
    return round(log_odds * _CAPACITY_SCALE)
