"""Extract the main text of web pages by minimum-cut labelling.

Each text block is a graph node. A logistic classifier scores it from text features and page layout,
and its log-odds of being content become its source or sink capacity. Adjacent and sibling blocks
are connected by edges whose weight increases with DOM proximity. The minimum cut therefore keeps a
short line surrounded by prose and drops a long one surrounded by menus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from corpuslake.llm.additive_model import sigmoid
from corpuslake.llm.html_blocks import TextBlock, text_blocks
from corpuslake.llm.min_cut import min_cut_source_side
from corpuslake.llm.page_layout import Zone, classify_block_zones
from corpuslake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    string_column,
    iter_text_chunks,
    with_text_columns,
)
from corpuslake.llm.texts import Texts

# In log-odds: the cap on the text feature score, and the score of each layout zone.
_MAX_TEXT_LOG_ODDS = 3.0
_ZONE_LOG_ODDS = {
    Zone.ARTICLE: 8,
    Zone.UNDECIDED: 0,
    Zone.BESIDE_ARTICLE: -6,
    Zone.FURNITURE: -12,
}
# In log-odds: the penalty for labelling neighbours differently, and the extra for DOM proximity.
_ADJACENCY, _KINSHIP = 0.2, 1.2
_MAX_DOM_DISTANCE = 8
_CAPACITY_SCALE = 100

_PROSE_TAGS = frozenset(["blockquote", "p", "pre"])


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression on a block's text features. The default weights are the fitting prior.

    Features, in order: intercept, log2 word count, link density in quarters, and flags for ending
    like a sentence, being in a prose tag and being a heading.
    """

    weights: tuple[float, ...] = (-2.8, 0.6, -1.0, 0.8, 0.8, 1.6)

    def log_odds(self, blocks: list[TextBlock]) -> list[float]:
        """Return the log-odds that each block of a page is content, given its text and zone."""
        scores = []
        for block, zone in zip(blocks, classify_block_zones(blocks), strict=True):
            terms = zip(self.weights, _block_features(block), strict=True)
            text_score = sum(weight * value for weight, value in terms)
            zone_score = _ZONE_LOG_ODDS[zone]
            if zone is Zone.ARTICLE and not block.is_headline:
                zone_score *= 1 - block.link_share
            scores.append(
                zone_score
                + max(-_MAX_TEXT_LOG_ODDS, min(text_score, _MAX_TEXT_LOG_ODDS))
            )
        return scores


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 5_000, prior_strength: float = 0.05
) -> BlockClassifier:
    """Fit the text feature weights, using article and boilerplate layout zones as weak labels.

    About ``sample_pages`` distinct pages are sampled by hash, so duplicates carry no extra weight.
    Their blocks are counted by feature values (a few thousand combinations at most), and the
    weights are fitted to those counts with L2 regularisation towards the defaults. Returns the
    defaults if no blocks can be labelled.
    """
    n_buckets = max(1, math.ceil(pages.count() / sample_pages))
    sample = pages.select(string_column("html").alias("text"))
    sample = sample.filter(pmod(xxhash64("text"), lit(n_buckets)) == 0).distinct()
    blocks = map_batches(sample, _label_blocks, "wording array<int>, content boolean")
    count_rows = sorted(blocks.groupBy("wording", "content").count().collect())
    if not count_rows:
        return BlockClassifier()
    features, labels, counts = (
        np.array(column, float) for column in zip(*count_rows, strict=True)
    )
    sample_weights = counts / counts.sum()
    prior = np.array(BlockClassifier().weights)

    # This is an upper bound on the Hessian of the logistic loss, so the steps cannot overshoot.
    hessian_bound = (
        features.T * sample_weights @ features / 4 + prior_strength * np.eye(len(prior))
    )
    weights = prior
    for _ in range(200):
        errors = sample_weights * (sigmoid(features @ weights) - labels)
        gradient = features.T @ errors + prior_strength * (weights - prior)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return BlockClassifier(tuple(weights.tolist()))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add ``text``, the content blocks of ``html`` joined by spaces, and its length ``n_chars``.

    Character references are decoded and runs of Unicode whitespace collapse to one space. Null,
    empty and contentless pages produce empty text; malformed and very long ones are parsed in full.
    A block is dropped if both labels have the same cost. Rows are processed independently, so
    duplicates have no effect. Extra columns and empty tables follow the package conventions.
    """
    extract = partial(_extract_pages, classifier=classifier)
    return with_text_columns(pages, extract, "text string, n_chars bigint", text="html")


def extract_page_text(
    html: str, classifier: BlockClassifier = BlockClassifier()
) -> str:
    """Extract the main text of a single HTML page."""
    blocks = text_blocks(html)
    capacities = [
        round(_CAPACITY_SCALE * score) for score in classifier.log_odds(blocks)
    ]
    labels = min_cut_source_side(capacities, _smoothness_edges(blocks))
    return " ".join(
        block.text
        for block, is_content in zip(blocks, labels, strict=True)
        if is_content
    )


def _block_features(block: TextBlock) -> tuple[int, ...]:
    return (
        1,
        block.words.bit_length() - 1,
        round(4 * block.link_share),
        int(block.ends_sentence),
        int(block.element.tag in _PROSE_TAGS),
        int(block.is_heading),
    )


def _smoothness_edges(blocks: list[TextBlock]) -> Iterator[tuple[int, int, int]]:
    latest_child = {}
    for index, block in enumerate(blocks):
        if index:
            distance = block.element.steps_to(
                blocks[index - 1].element, _MAX_DOM_DISTANCE
            )
            weight = _ADJACENCY + _KINSHIP / 2 ** max(distance - 2, 0)
            yield index - 1, index, round(_CAPACITY_SCALE * weight)
        # Connect siblings even when nested content, such as an advert, separates them.
        sibling = latest_child.get(block.element.parent, index - 1)
        if sibling < index - 1:
            yield sibling, index, round(_CAPACITY_SCALE * _KINSHIP)
        latest_child[block.element.parent] = index


def _decode_pages(pages: Texts) -> list[str]:
    return [page.decode(errors="replace") for page in pages.to_arrow().to_pylist()]


def _extract_pages(pages: Texts, classifier: BlockClassifier) -> Columns:
    texts = [extract_page_text(html, classifier) for html in _decode_pages(pages)]
    return {
        "text": pa.array(texts, pa.string()),
        "n_chars": [len(text) for text in texts],
    }


def _label_blocks(batches: Batches) -> Iterator[Columns]:
    for _, pages in iter_text_chunks(batches):
        labelled = [
            (block, zone)
            for blocks in map(text_blocks, _decode_pages(pages))
            for block, zone in zip(blocks, classify_block_zones(blocks), strict=True)
            if zone in (Zone.ARTICLE, Zone.FURNITURE)
        ]
        yield {
            "wording": [_block_features(block) for block, _ in labelled],
            "content": [zone is Zone.ARTICLE for _, zone in labelled],
        }
