"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive weights and tags have negative weights, so the maximum-sum span is where text is dense and
markup is sparse. A single linear scan finds it.

The weights are log odds estimated from labelled pages. They depend on the kind of tag, on whether the block is
prose or links, and on the zone: inside or outside the page's article element, or unmarked if the page has none.
Each labelled page is also counted as if it had no article markup, to train the weights of the unmarked zone.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaymill.llm.frames import (
    bounded_sample,
    column,
    packed,
    map_texts,
    unpack_with_results,
    sanitize_text,
)
from assaymill.llm.page_blocks import Block, parse_blocks
from assaymill.sources.workspace import checkpoint

MAIN = "main"
OUTSIDE = "outside"
UNMARKED = "unmarked"
# (zone, is_menu, kind), where kind is "word" or a kind of tag.
Feature = tuple[str, bool, str]

# Minimum weight magnitude. Keeps word weights positive and tag weights negative regardless of the counts.
_EPSILON = 0.001
# Penalties for tag kinds unseen in training. Unlisted kinds default to 0.25, and a word scores 1.
_DEFAULT_TAG_COSTS = {"container": 2.0, "table": 0.5, "link": 0.1, "format": 0.05}
_TAG_SCALES = (0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0)


@dataclass(frozen=True)
class ContentModel:
    """Learned ``log_odds`` that a feature is content. Tag weights are multiplied by ``tag_scale`` because the
    words in a block are not independent evidence. The defaults give an untrained model.
    """

    log_odds: Mapping[Feature, float] = field(default_factory=dict)
    tag_scale: float = 1.0

    def weight(self, zone: str, is_menu: bool, kind: str) -> float:
        learned = self.log_odds.get((zone, is_menu, kind))
        if kind == "word":
            default = zone == MAIN or zone == UNMARKED and not is_menu
            return max(float(default) if learned is None else learned, _EPSILON)
        default = {
            MAIN: 0.0,
            OUTSIDE: 2.0,
            UNMARKED: _DEFAULT_TAG_COSTS.get(kind, 0.25),
        }[zone]
        return min(-default if learned is None else learned * self.tag_scale, -_EPSILON)

    def best_region(self, blocks: Sequence[Block], zones: Sequence[str]) -> range:
        """Return the range of blocks with the maximum total weight (Kadane's algorithm). Ties go to the first."""
        best_range = range(0)
        best_sum = 0.0
        start = 0
        running_sum = 0.0
        for position, (block, zone) in enumerate(zip(blocks, zones)):
            running_sum += sum(
                self.weight(zone, block.is_menu, kind) for kind in block.before
            )
            if running_sum <= 0:
                start, running_sum = position, 0.0
            running_sum += block.words * self.weight(zone, block.is_menu, "word")
            running_sum += sum(
                self.weight(zone, block.is_menu, kind) for kind in block.inside
            )
            if running_sum > best_sum:
                best_range = range(start, position + 1)
                best_sum = running_sum
        return best_range

    def main_text(self, html: str) -> str:
        blocks = parse_blocks(html)
        # Words in blocks marked up as boilerplate score zero, but a region can still span those blocks.
        scored_blocks = [
            replace(block, words=0) if block.is_furniture else block for block in blocks
        ]
        region = self.best_region(scored_blocks, _assign_zones(blocks))
        return "\n".join(
            block.text
            for block in blocks[region.start : region.stop]
            if not block.is_furniture
        )


def extract_main_text(
    pages_df: DataFrame, model: ContentModel, html: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` (newline-separated blocks) and its length ``n_chars``, without truncating pages.

    These replace input columns of the same names. Menus, ads, forms and comments inside the best region are
    excluded when the markup identifies them. Null, empty and boilerplate-only pages produce empty text. Malformed
    HTML is parsed on a best-effort basis. Pages are processed independently, in linear time and without a shuffle,
    so duplicate rows get identical results and empty input produces empty output.
    """
    text = map_texts(
        lambda batch: pa.array(map(model.main_text, batch.to_pylist()), pa.string()),
        "string",
        html,
    )
    return unpack_with_results(
        packed(pages_df, text=text),
        {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")},
    )


def fit_content_model(
    pages_df: DataFrame,
    *,
    html: str = "html",
    main_text: str | None = None,
    key: Sequence[str] = ("page_id",),
    max_pages: int = 2000,
) -> ContentModel:
    """Fit the weights on at most ``max_pages`` pages, sampled by a hash of ``key``.

    Labels come from the ``main_text`` column, one line per block. If that column is not given or is null, they are
    inferred from ``<article>``, ``<main>`` or their ARIA roles. Pages with neither source of labels are ignored.
    """
    label = (
        column(main_text).cast("string") if main_text else F.lit(None).cast("string")
    )
    examples_df = pages_df.select(
        F.xxhash64(*map(column, key)), sanitize_text(html), label
    ).toDF("key", "html", "label")
    sample_df = bounded_sample(examples_df, ["key"], max_pages).repartition(
        pages_df.sparkSession.sparkContext.defaultParallelism
    )
    sample_df = checkpoint(sample_df)

    counts_df = sample_df.mapInArrow(
        _count_features,
        "zone string, is_menu boolean, kind string, content long, rest long",
    )
    totals = (
        counts_df.groupBy("zone", "is_menu", "kind")
        .sum("content", "rest")
        .toArrow()
        .to_pydict()
        .values()
    )
    log_odds = {
        (*feature,): math.log((positives + 1) / (negatives + 1))
        for *feature, positives, negatives in zip(*totals)
    }
    models = [ContentModel(log_odds, scale) for scale in _TAG_SCALES]

    def count_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = [0] * len(models)
        for blocks, true_region in _iter_labelled_pages(batches):
            for index, model in enumerate(models):
                errors[index] += (
                    model.best_region(blocks, [UNMARKED] * len(blocks)) != true_region
                )
        yield pa.record_batch({"model": range(len(models)), "errors": errors})

    errors_df = (
        sample_df.mapInArrow(count_errors, "model bigint, errors bigint")
        .groupBy("model")
        .sum("errors")
    )
    best_row = errors_df.orderBy("sum(errors)", "model").first()
    return models[best_row["model"]] if best_row else ContentModel()


def _assign_zones(blocks: Sequence[Block]) -> list[str]:
    default_zone = OUTSIDE if any(block.in_main for block in blocks) else UNMARKED
    return [MAIN if block.in_main else default_zone for block in blocks]


def _iter_labelled_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[Block], range]]:
    """Yield each labelled page's blocks and the range from its first to its last content block."""
    for batch in batches:
        for html, label in zip(batch["html"].to_pylist(), batch["label"].to_pylist()):
            blocks = parse_blocks(html)
            label_lines = {" ".join(line.split()) for line in (label or "").split("\n")}
            content_positions = [
                position
                for position, block in enumerate(blocks)
                if not block.is_furniture
                and (block.in_main if label is None else block.text in label_lines)
            ]
            if content_positions:
                yield blocks, range(content_positions[0], content_positions[-1] + 1)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[bool, Counter[Feature]] = {True: Counter(), False: Counter()}
    for blocks, true_region in _iter_labelled_pages(batches):
        for position, (block, block_zone) in enumerate(
            zip(blocks, _assign_zones(blocks))
        ):
            for zone in {block_zone, UNMARKED}:
                counts[position in true_region][
                    zone, block.is_menu, "word"
                ] += block.words
                counts[position in true_region].update(
                    (zone, block.is_menu, kind) for kind in block.inside
                )
                # Tags preceding the article's first block count as outside the article.
                is_first_block = position == true_region.start
                gap_zone = OUTSIDE if is_first_block and zone == MAIN else zone
                counts[position in true_region and not is_first_block].update(
                    (gap_zone, block.is_menu, k) for k in block.before
                )
    rows = [
        (*feature, counts[True][feature], counts[False][feature])
        for feature in counts[True] | counts[False]
    ]
    if rows:
        yield pa.record_batch(
            [list(values) for values in zip(*rows)],
            ["zone", "is_menu", "kind", "content", "rest"],
        )
