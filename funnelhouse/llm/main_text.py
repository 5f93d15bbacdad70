"""Main text extraction from web pages by maximum subsequence segmentation (after Pasternack and Roth, WWW 2009).

A word scores its probability of being main text, and a tag is penalised in proportion to its probability of being
outside it. The probabilities are estimated from labelled pages, per token kind and zone. A single linear scan then
finds the contiguous run of tokens with the highest total score.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.batches import map_rows, make_text_udf
from funnelhouse.llm.frames import text_of
from funnelhouse.llm.markup import (
    ARTICLE,
    BESIDE,
    BLOCK_TAGS,
    FURNITURE,
    LINK_WORD,
    OUTLYING,
    PROSE_BLOCK_TAGS,
    UNMARKED,
    WORD,
    get_block_texts,
    tokenise_html,
)

Weights = dict[tuple[str, str], float]

# Maximum number of pages that `label_by_markup` samples for training.
MAX_LABELLED_PAGES = 4000

# Penalty, measured in words, for a tag that is certain to be outside the main text.
TAG_COST = 3.25

# Smoothing pseudo-count: the prior counts as this many labelled tokens. Unseen token kinds use the prior alone.
_PRIOR_TOKENS = 20
_ZONE_PRIORS = {ARTICLE: 0.98, OUTLYING: 0.2, BESIDE: 0.05, FURNITURE: 1e-6}


def label_by_markup(pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES) -> DataFrame:
    """Build training rows for `fit` from unlabelled pages, using the text that their markup identifies as main.

    At most ``max_pages`` ids are sampled, by hash. ``content`` is null if a page has no article markup, or if the
    marked region is too broad to separate the article from its surroundings.
    """

    def extract_marked_text(html: str) -> str | None:
        tokens = tokenise_html(html)
        if get_block_texts(token for token in tokens if token.zone == OUTLYING):
            return None
        return (
            "\n".join(
                get_block_texts(
                    token for token in tokens if token.zone == ARTICLE
                ).values()
            )
            or None
        )

    def label_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_marked_text(html) for html in html_batch.to_pylist()], pa.string()
        )

    sampled_ids = (
        pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(max_pages)
    )
    sample = pages.select("page_id", text_of("html")).join(
        F.broadcast(sampled_ids), "page_id", "left_semi"
    )
    return sample.select(
        "html", make_text_udf(lambda: label_batch, "string")("html").alias("content")
    )


def fit(labelled_pages: DataFrame) -> Weights:
    """Estimate token weights from rows of ``html`` and its main ``content``, one block per line.

    Rows with a null in either column are skipped; if no rows remain, the weights come from the priors. Each page is
    counted twice, the second time ignoring its article markup, to learn weights for pages without such markup.
    """

    def count_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        token_counts = Counter()
        for html, content in rows:
            for use_article_hints in (True, False) if html and content else ():
                for *key, size in _labelled_tokens(
                    html, set(content.split("\n")), use_article_hints
                ):
                    token_counts[tuple(key)] += size
        return ((*key, size) for key, size in token_counts.items())

    pages = labelled_pages.select(text_of("html"), text_of("content"))
    partial_counts = map_rows(
        pages, count_tokens, "zone string, kind string, inside boolean, n bigint"
    )
    counts = Counter(
        {
            row[:3]: row[3]
            for row in partial_counts.groupBy("zone", "kind", "inside")
            .sum("n")
            .collect()
        }
    )

    def compute_weight(zone: str, kind: str) -> float:
        n_inside = counts[zone, kind, True]
        n_outside = counts[zone, kind, False]
        probability = (n_inside + _PRIOR_TOKENS * _prior(zone, kind)) / (
            n_inside + n_outside + _PRIOR_TOKENS
        )
        return (
            probability if kind in (WORD, LINK_WORD) else -TAG_COST * (1 - probability)
        )

    kinds = (WORD, LINK_WORD, "a", "inline", *BLOCK_TAGS)
    return {
        (zone, kind): compute_weight(zone, kind)
        for zone in (UNMARKED, *_ZONE_PRIORS)
        for kind in kinds
    }


def extract(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of the full ``html`` (one block per line) for each input row.

    Character references are decoded and whitespace within a block is collapsed to one space. Null pages and pages
    without main text yield an empty string. Ties between regions go to the first. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, weights) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.select(
        "page_id",
        "url",
        make_text_udf(lambda: extract_batch, "string")(text_of("html")).alias("text"),
    )


def main_text(html: str, weights: Weights) -> str:
    """Return the full text of every block that overlaps the highest-scoring region."""
    tokens = tokenise_html(html)
    region = tokens[
        max_sum_region(weights[token.zone, token.kind] * token.size for token in tokens)
    ]
    if not region:
        return ""
    return "\n".join(
        get_block_texts(
            token
            for token in tokens
            if region[0].block <= token.block <= region[-1].block
        ).values()
    )


def max_sum_region(scores: Iterable[float]) -> slice:
    """Find the first maximum-sum subarray with Kadane's algorithm. The slice is empty if no sum is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, position + 1)
            best_sum = running_sum
    return best_region


def _prior(zone: str, kind: str) -> float:
    if zone != UNMARKED:
        return _ZONE_PRIORS[zone]
    if kind in PROSE_BLOCK_TAGS or kind in (WORD, "inline"):
        return 0.9
    return 0.1 if kind == LINK_WORD else 0.4


def _labelled_tokens(
    html: str, content_lines: set[str], use_article_hints: bool
) -> Iterator[tuple[str, str, bool, int]]:
    """Yield (zone, kind, is main text, size) per token, skipping the ambiguous tags at both ends of the main text."""
    tokens = tokenise_html(html, use_article_hints)
    main_blocks = {
        block
        for block, line in get_block_texts(tokens).items()
        if line in content_lines
    }
    word_positions = [
        position for position, token in enumerate(tokens) if token.text and token.size
    ]
    main_positions = [
        position for position in word_positions if tokens[position].block in main_blocks
    ]
    if not main_positions:
        return
    prev_word_position = max(
        (position for position in word_positions if position < main_positions[0]),
        default=-1,
    )
    next_word_position = min(
        (position for position in word_positions if position > main_positions[-1]),
        default=len(tokens),
    )
    for position, token in enumerate(tokens):
        if token.text:
            yield token.zone, token.kind, token.block in main_blocks and token.zone != FURNITURE, token.size
        elif not (
            prev_word_position < position < main_positions[0]
            or main_positions[-1] < position < next_word_position
        ):
            yield token.zone, token.kind, main_positions[0] < position < main_positions[
                -1
            ], 1
