"""Language identification using averaged subword embeddings and a linear softmax (Joulin et al., 2016).

Subwords are the character n-grams of each lowercased word, including word boundaries, hashed into a fixed-size table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaymill.llm.arrays import (
    build_alphabet,
    to_code_points,
    distinct,
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    owners,
    ranges,
    runs,
)
from assaymill.llm.frames import (
    bounded_sample,
    column,
    packed,
    map_texts,
    unpack_with_results,
)

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Subwords are counted in chunks of this many characters to bound array sizes for very long texts.
_CHUNK_SIZE = 1 << 16
# Examples per SGD minibatch and subwords per example. Both are resampled at every step.
_STEP_EXAMPLES, _STEP_SUBWORDS = 128, 16
# Every nth example is held out for calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size does not depend on the corpus, only on the number of languages.

    The logits of a text with n subwords are multiplied by ``sharpness * n ** growth``, since a longer text is
    stronger evidence. A text is rejected if it scores below ``min_score``, or if the fraction of its subwords seen
    in training is below ``min_familiar``, which indicates a language absent from the training data.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0
    min_familiar: float = 0.0

    def evidence(
        self, bags: Iterator[tuple[np.ndarray, ...]], texts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean-embedding logits, subword count and fraction of subwords seen in training."""
        sums = np.zeros((texts, self.embeddings.shape[1]))
        sizes, seen_counts = np.zeros((2, texts))
        for text_ids, buckets, counts in bags:
            vectors = self.embeddings.take(buckets, axis=0)
            weights = counts.astype(np.float32)
            for start, size in zip(*(part.tolist() for part in runs(text_ids))):
                sums[text_ids[start]] += (
                    weights[start : start + size] @ vectors[start : start + size]
                )
            sizes += np.bincount(text_ids, counts, texts)
            seen_counts += np.bincount(text_ids, counts * (vectors[:, 0] != 0), texts)
        return (
            sums @ self.output / np.maximum(sizes, 1)[:, None],
            sizes,
            seen_counts / np.maximum(sizes, 1),
        )

    def probabilities(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * np.maximum(sizes, 1) ** self.growth)[:, None]
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        logits, sizes, coverage = self.evidence(_iter_subword_counts(texts), len(texts))
        probabilities = self.probabilities(logits, sizes)
        is_classifiable = (sizes > 0) & bool(self.languages)
        score = np.where(is_classifiable, probabilities.max(axis=1), 0.0).round(4)
        fields = {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                (probabilities.argmax(axis=1) + 1) * is_classifiable
            ),
            "score": score,
            "rejected": ~is_classifiable
            | (score < self.min_score)
            | (coverage < self.min_familiar),
        }
        return pa.record_batch(fields).to_struct_array()


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` of each full text, its probability ``score`` and a ``rejected`` flag.

    These replace input columns of the same names. A text that is null or has no letters is rejected as ``und`` with
    score 0, as is every text if the model is untrained. A rejected text with letters still gets the top prediction.
    Ties go to the first language in code point order. Rows are classified independently, without a shuffle, so
    duplicate rows get identical results and empty input produces empty output.
    """
    predictions_df = packed(
        documents_df,
        guess=map_texts(
            model.classify, "lang_pred string, score double, rejected boolean", text
        ),
    )
    return unpack_with_results(
        predictions_df,
        {
            name: F.col("guess")[name]
            for name in predictions_df.schema["guess"].dataType.names
        },
    )


def fit_language_model(
    examples_df: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    key: Sequence[str] = ("doc_id",),
    max_examples: int = 4000,
    precision: float = 0.99,
    dimensions: int = 16,
    steps: int = 1500,
    seed: int = 0,
) -> LanguageModel:
    """Fit on at most ``max_examples`` full texts, sampled by a hash of ``key`` with an equal quota per language.

    Executors reduce each text to its subword counts. A fifth are held out to calibrate the scores and to find the
    minimum score at which accepted predictions reach the target ``precision``. Rows with no language label or no
    letters are ignored.
    """
    labelled_df = examples_df.filter(column(language).isNotNull()).select(
        F.xxhash64(*map(column, key)).alias("key"),
        column(language).cast("string").alias("language"),
        column(text).alias("text"),
    )
    sample_df = bounded_sample(labelled_df, ["key"], max_examples, "language")
    sample_df = sample_df.repartition(
        examples_df.sparkSession.sparkContext.defaultParallelism
    )
    bag = map_texts(
        _build_subword_bags, "buckets array<int>, counts array<int>", "text"
    )
    table = (
        sample_df.select(
            "language", F.xxhash64("key", "text").alias("key"), bag.alias("bag")
        )
        .toArrow()
        .flatten()
    )
    table = table.filter(pc.greater(pc.list_value_length(table["bag.buckets"]), 0))
    dataset = _TrainingSet(
        table.sort_by([("language", "ascending"), ("key", "ascending")])
    )

    rng = np.random.default_rng(seed)
    output_weights = rng.normal(
        0, 1, (dimensions, max(len(dataset.languages), 1))
    ).astype(np.float32)
    model = LanguageModel(
        dataset.languages,
        np.zeros((_NUM_BUCKETS, dimensions), np.float32),
        output_weights,
    )
    is_holdout = ranges(1, np.bincount(dataset.labels)) % _CALIBRATION_STRIDE == 0
    if dataset.languages:
        _train_sgd(model, dataset, np.flatnonzero(~is_holdout), steps, rng)
    return (
        _calibrate(model, dataset, np.flatnonzero(is_holdout), precision, rng)
        if is_holdout.any()
        else model
    )


def _iter_subword_counts(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text ids, buckets, counts) for the subwords that start in each chunk, sorted by text id."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    characters = build_alphabet(code_points)
    letters = characters.view(np.uint32) * np.strings.isalpha(characters)
    for start in range(0, len(code_points), _CHUNK_SIZE):
        size = min(_CHUNK_SIZE, len(code_points) - start)
        codes = np.pad(
            letters.take(code_points[start : start + size + _MAX_SUBWORD_LENGTH]),
            (0, _MAX_SUBWORD_LENGTH),
        )
        text_id_bits = (
            owners(np.diff(np.clip(offsets, start, start + size))).astype(np.uint32)
            << _BUCKET_BITS
        )
        hashes = codes[:size] * _MULTIPLIER
        is_subword = (codes[:size] | codes[1 : size + 1]) > 0
        keys = []
        for position in range(1, _MAX_SUBWORD_LENGTH):
            hashes = (
                (hashes ^ hashes >> 15)
                + codes[position : position + size]
                + np.uint32(position << 24)
            ) * _MULTIPLIER
            keys.append((text_id_bits | hashes >> (32 - _BUCKET_BITS))[is_subword])
            is_subword &= codes[position : position + size] > 0
        unique_keys, counts = distinct(np.concatenate(keys))
        yield (unique_keys >> _BUCKET_BITS).astype(np.int64), (
            unique_keys % _NUM_BUCKETS
        ).astype(np.int64), counts


def _build_subword_bags(texts: pa.Array) -> pa.Array:
    """Return each text's buckets and counts, aggregated across chunks so that a bucket appears once per text."""
    text_ids, buckets, counts = map(np.concatenate, zip(*_iter_subword_counts(texts)))
    keys, inverse = np.unique(text_ids << _BUCKET_BITS | buckets, return_inverse=True)
    sizes = np.bincount(keys >> _BUCKET_BITS, minlength=len(texts))
    fields = {"buckets": keys % _NUM_BUCKETS, "counts": np.bincount(inverse, counts)}
    return pa.record_batch(
        {name: to_list_array(sizes, v.astype(np.int32)) for name, v in fields.items()}
    ).to_struct_array()


class _TrainingSet:
    """The sampled texts as bags of subwords, sorted by language."""

    def __init__(self, table: pa.Table) -> None:
        encoded = table["language"].combine_chunks().dictionary_encode()
        self.languages = encoded.dictionary.to_pylist()
        self.labels = encoded.indices.to_numpy()
        self.buckets = flatten_lists(table["bag.buckets"])
        self.counts = flatten_lists(table["bag.counts"])
        self.offsets = sizes_to_offsets(
            pc.list_value_length(table["bag.buckets"]).to_numpy()
        )
        self.running = sizes_to_offsets(self.counts)

    def draw(
        self, example_ids: np.ndarray, size: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample ``size`` subwords with replacement from each given example and return their buckets."""
        low = self.running[self.offsets[example_ids], None]
        high = self.running[self.offsets[example_ids + 1], None]
        return self.buckets[
            np.searchsorted(
                self.running, rng.integers(low, high, (len(example_ids), size)), "right"
            )
            - 1
        ]

    def bags(
        self, example_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for position, example_id in enumerate(example_ids):
            entries = slice(self.offsets[example_id], self.offsets[example_id + 1])
            yield np.full(entries.stop - entries.start, position), self.buckets[
                entries
            ], self.counts[entries]


def _train_sgd(
    model: LanguageModel,
    dataset: _TrainingSet,
    train_ids: np.ndarray,
    steps: int,
    rng: np.random.Generator,
):
    """Train the model in place with SGD on the cross-entropy loss, decaying the learning rate linearly to zero.

    The mean of a few sampled subwords estimates the full text's mean embedding, and also trains for short texts.
    """
    embeddings = model.embeddings
    output_weights = model.output
    for learning_rate in np.linspace(1, 0, steps, endpoint=False, dtype=np.float32):
        batch_ids = rng.choice(train_ids, _STEP_EXAMPLES)
        buckets = dataset.draw(batch_ids, _STEP_SUBWORDS, rng)
        hidden = embeddings[buckets].mean(axis=1)
        error = _softmax(hidden @ output_weights)
        error[np.arange(_STEP_EXAMPLES), dataset.labels[batch_ids]] -= 1
        flat_indices = buckets[:, :, None] * len(output_weights) + np.arange(
            len(output_weights)
        )
        updates = np.repeat(
            -learning_rate / _STEP_SUBWORDS * (error @ output_weights.T),
            _STEP_SUBWORDS,
            axis=0,
        )
        np.add.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        output_weights -= learning_rate / _STEP_EXAMPLES * (hidden.T @ error)


def _calibrate(
    model: LanguageModel,
    dataset: _TrainingSet,
    holdout_ids: np.ndarray,
    precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit the temperature and both rejection thresholds on the held-out texts and short subsamples of them."""
    logits, sizes, coverage = model.evidence(
        dataset.bags(holdout_ids), len(holdout_ids)
    )
    for size in (4, 16, 64):
        subsample_logits = (
            model.embeddings[dataset.draw(holdout_ids, size, rng)].mean(axis=1)
            @ model.output
        )
        logits, sizes = np.vstack([logits, subsample_logits]), np.append(
            sizes, np.full(len(holdout_ids), size)
        )
    labels = np.resize(dataset.labels[holdout_ids], len(sizes))

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, sizes)[np.arange(len(labels)), labels]
            + 1e-9
        ).mean()

    param_grid = [
        (scale, growth)
        for growth in np.linspace(0, 1, 11)
        for scale in np.geomspace(0.1, 4, 17)
    ]
    model = min(
        (
            replace(model, sharpness=s / _STEP_SUBWORDS**g, growth=g)
            for s, g in param_grid
        ),
        key=log_loss,
    )
    probabilities = model.probabilities(logits, sizes)
    order = np.argsort(-probabilities.max(axis=1), kind="stable")
    cumulative_correct = np.cumsum(probabilities.argmax(axis=1)[order] == labels[order])
    accepted = order[cumulative_correct >= precision * np.arange(1, len(order) + 1)]
    min_score = probabilities[accepted[-1]].max().round(4) if len(accepted) else 1.0
    return replace(
        model,
        min_score=float(min_score),
        min_familiar=float(np.quantile(coverage, 1 - precision)) / 2,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
