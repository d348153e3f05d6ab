"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents across the cluster. A single task fits the weights on a
bounded sample with FTRL-Proximal (McMahan et al., 2013) and calibrates the temperature on a holdout from that sample.
Model size is bounded by the number of hash buckets, and prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    inline,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from pixelyard.llm.batches import (
    to_list_array,
    code_points,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    text_blocks,
    text_slices,
)
from pixelyard.llm.columns import sanitize_utf8
from pixelyard.operators.partitioning import spread, with_column_computed_once
from pixelyard.sources import hadoop

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
BUCKET_BITS = 18
N_BUCKETS = 1 << BUCKET_BITS
# Together with the bucket count, this bounds the size of the model sent to every executor.
MAX_LANGUAGES = 256
# Keeps blocks small enough to pack a row index and a bucket into 32 bits.
BLOCK_BYTES = 1 << 18
CALIBRATION_INTERVAL = 5
TEMPERATURES = np.geomspace(0.02, 20, 121)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingSettings:
    """Training sample limits, split evenly across languages, and FTRL-Proximal hyperparameters.

    The sample is capped at ``max_examples`` untruncated texts or about ``max_example_bytes``, whichever comes first.
    """

    max_examples: int = 10_000
    max_example_bytes: int = 32 << 20
    epochs: int = 4
    batch_size: int = 16
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


class SparseRows(NamedTuple):
    """A sparse matrix stored as per-row entry counts, plus column indices and values in row-major order."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row. Rows are never empty, because even an empty text is padded."""
        return np.add.reduceat(entries, lengths_to_offsets(self.lengths)[:-1])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's class scores from a weight matrix with one row per class."""
        return np.stack(
            [self.row_sums(self.values * row[self.columns]) for row in weights], axis=1
        )

    def take(self, rows: np.ndarray) -> SparseRows:
        entry_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return SparseRows(
            self.lengths[rows], self.columns[entry_indices], self.values[entry_indices]
        )

    def tf_idf(self, idf: np.ndarray) -> SparseRows:
        """Convert counts to L2-normalized sublinear TF-IDF vectors."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf[self.columns]
        return self._replace(
            values=values / np.repeat(np.sqrt(self.row_sums(values**2)), self.lengths)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``weights`` has a row per language and a column for each of the ``buckets`` not pruned by L1."""

    languages: tuple[str, ...]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file so that it can be applied to unlabelled corpora later."""
        buffer = BytesIO()
        np.savez_compressed(buffer, **vars(self))
        hadoop.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        with np.load(BytesIO(hadoop.read_bytes(spark, path))) as archive:
            languages = tuple(archive["languages"].tolist())
            temperature = archive["temperature"].item()
            return cls(
                languages,
                archive["idf"],
                archive["buckets"],
                archive["weights"],
                temperature,
            )

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and its calibrated probability ``score``, based only on the full text.

        Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @arrow_udf("lang_pred string, score double")
        @releasing_memory
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros((len(self.languages), N_BUCKETS), np.float32)
            language_codes = pa.array(self.languages)
            weights[:, self.buckets] = self.weights
            for texts in batches:
                probabilities = np.empty((len(texts), len(language_codes)))
                for rows in text_slices(texts, BLOCK_BYTES):
                    logits = count_ngrams(texts[rows]).tf_idf(self.idf).times(weights)
                    probabilities[rows] = _softmax(logits / self.temperature)
                columns = [
                    language_codes.take(probabilities.argmax(axis=1)),
                    pa.array(probabilities.max(axis=1)),
                ]
                yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return when(_has_letter(text), predict_batches(text)).otherwise(undetermined)


def train_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    The result is deterministic regardless of partitioning. Duplicate texts count towards document frequencies but
    form a single training example. If no rows qualify, the model has no languages.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitize_utf8("text").alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & _has_letter(col("text")))
    language_stats = labelled.groupBy("lang").agg(
        F.count("*"), F.sum(octet_length("text")), F.min(_text_hash_fraction())
    )
    language_stats = sorted(language_stats.limit(MAX_LANGUAGES + 1).collect())
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    if not language_stats:
        return LanguageModel((), np.empty(0), np.empty(0, int), np.empty((0, 0)), 1.0)

    languages = tuple(language for language, *_ in language_stats)
    n_docs = sum(count for _, count, *_ in language_stats)
    idf = (
        1 + np.log((1 + n_docs) / (1 + _document_frequencies(spread(labelled))))
    ).astype(np.float32)

    @releasing_memory
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _fit(pa.concat_batches(list(batches)), len(languages), settings)

    sample = _build_training_sample(labelled, language_stats, idf, settings).coalesce(1)
    model_row = sample.mapInArrow(
        fit_partition, "buckets binary, weights binary, temperature double"
    ).collect()[0]
    buckets = np.frombuffer(model_row.buckets, np.int64)
    weights = np.frombuffer(model_row.weights, np.float32)
    return LanguageModel(
        languages,
        idf,
        buckets,
        weights.reshape(len(languages), len(buckets)),
        model_row.temperature,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, duplicates included. See ``LanguageModel.predict``."""
    return docs.select("doc_id", inline(array(model.predict(sanitize_utf8("text")))))


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` (default: any) with a score of at least ``min_score``.

    All columns are preserved. Texts without letters are always dropped. A model with no languages drops nothing else.
    """
    if not model.languages:
        return docs.filter(_has_letter(sanitize_utf8("text")))
    rows = docs.select(struct("*").alias("row"))
    predictions = with_column_computed_once(
        rows, "guess", model.predict(sanitize_utf8("row.text"))
    )
    is_allowed_language = col("guess.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.filter(
        is_allowed_language & (col("guess.score") >= min_score)
    ).select("row.*")


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count each text's n-grams per hash bucket, ignoring case and treating non-letter ASCII characters as spaces."""
    chars, offsets = code_points(
        [f" {text.lower()} " for text in texts.fill_null("").to_pylist()]
    )
    chars = np.where(
        (chars > 127) | ((chars >= ord("a")) & (chars <= ord("z"))),
        chars,
        np.uint32(ord(" ")),
    )
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS, np.diff(offsets)
    )
    keys = []
    hashes = np.ones(len(chars) + 1, np.uint32)
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] + chars[size - 1 :]) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            start_row_bits = row_bits[: len(hashes)]
            keys.append(
                (start_row_bits | hashes >> (32 - BUCKET_BITS))[
                    start_row_bits == row_bits[size - 1 :]
                ]
            )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return SparseRows(
        np.bincount(unique_keys >> BUCKET_BITS),
        (unique_keys % N_BUCKETS).astype(np.int32),
        counts,
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _text_hash_fraction() -> Column:
    """Hash the text to a value between 0 and 1 for deterministic sampling."""
    return xxhash64("text") / 2.0**64 + 0.5


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    @releasing_memory
    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(N_BUCKETS, np.int64)
        for block in text_blocks(batches, BLOCK_BYTES):
            np.add.at(frequencies, count_ngrams(block["text"]).columns, 1)
        buckets = np.flatnonzero(frequencies)
        yield pa.record_batch([buckets, frequencies[buckets]], ["bucket", "n_docs"])

    partial_counts = labelled.select("text").mapInArrow(
        count_frequencies, "bucket bigint, n_docs bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n_docs"].to_numpy(), N_BUCKETS
    )


def _build_training_sample(
    labelled: DataFrame,
    language_stats: list[tuple],
    idf: np.ndarray,
    settings: TrainingSettings,
) -> DataFrame:
    """Return a stratified sample of TF-IDF vectors and label indices in a deterministic, hash-based order."""

    def get_sample_fraction(
        n_docs: int, n_bytes: int, min_hash_fraction: float
    ) -> float:
        balanced_fraction = min(
            settings.max_examples / n_docs, settings.max_example_bytes / n_bytes
        ) / len(language_stats)
        return max(balanced_fraction, min_hash_fraction)

    @releasing_memory
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            lengths, buckets, values = count_ngrams(block["text"]).tf_idf(idf)
            columns = [
                block["label"],
                block["rank"],
                to_list_array(buckets, lengths),
                to_list_array(values, lengths),
            ]
            yield pa.record_batch(columns, ["label", "rank", "buckets", "values"])

    label = (
        array_position(lit([language for language, *_ in language_stats]), col("lang"))
        - 1
    )
    fractions = lit([get_sample_fraction(*stats) for _, *stats in language_stats])
    sample = labelled.select(
        label.alias("label"),
        (_text_hash_fraction() / fractions[label.cast("int")]).alias("rank"),
        "text",
    )
    sample = sample.filter(col("rank") <= 1).distinct()
    vectors = sample.mapInArrow(
        vectorize, "label bigint, rank double, buckets array<int>, values array<float>"
    )
    return vectors.orderBy("rank", "label").limit(settings.max_examples)


def _fit(
    sample: pa.RecordBatch, n_languages: int, settings: TrainingSettings
) -> pa.RecordBatch:
    """Fit the weights on a stratified training split and calibrate the temperature on the holdout."""
    buckets = sample["buckets"]
    labels = sample["label"].to_numpy()
    columns = buckets.value_lengths(), buckets.flatten(), sample["values"].flatten()
    examples = SparseRows(*(column.to_numpy() for column in columns))
    is_holdout = np.zeros(len(labels), bool)
    for label in range(n_languages):
        is_holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_INTERVAL - 1 :: CALIBRATION_INTERVAL
            ]
        ] = True

    weights = _fit_ftrl(
        examples, labels, np.flatnonzero(~is_holdout), n_languages, settings
    )
    temperature = 1.0
    if is_holdout.any():
        temperature = _fit_temperature(
            examples.take(np.flatnonzero(is_holdout)).times(weights), labels[is_holdout]
        )
    nonzero_buckets = np.flatnonzero(weights.any(axis=0))
    model = {
        "buckets": nonzero_buckets.tobytes(),
        "weights": weights[:, nonzero_buckets].tobytes(),
        "temperature": temperature,
    }
    return pa.RecordBatch.from_pylist([model])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_ftrl(
    examples: SparseRows,
    labels: np.ndarray,
    train_rows: np.ndarray,
    n_languages: int,
    settings: TrainingSettings,
) -> np.ndarray:
    """Run FTRL-Proximal with per-coordinate learning rates. Each step touches only the columns in its batch."""
    linear_terms, grad_sq_sums = np.zeros((2, n_languages, N_BUCKETS), np.float32)

    def compute_weights(linear_term: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        quadratic_term = (
            settings.smoothing + np.sqrt(grad_sq_sum)
        ) / settings.learning_rate + settings.l2
        return (
            -np.sign(linear_term)
            * np.maximum(np.abs(linear_term) - settings.l1, 0)
            / quadratic_term
        )

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for rows in np.array_split(
            rng.permutation(train_rows), -(-len(train_rows) // settings.batch_size)
        ):
            batch = examples.take(rows)
            active_buckets, columns = np.unique(batch.columns, return_inverse=True)
            grad_sq_sum = grad_sq_sums[:, active_buckets]
            weights = compute_weights(linear_terms[:, active_buckets], grad_sq_sum)
            errors = _softmax(batch._replace(columns=columns).times(weights))
            errors[np.arange(len(rows)), labels[rows]] -= 1
            entry_gradients = batch.values * np.repeat(errors.T, batch.lengths, axis=1)
            gradient = np.stack([np.bincount(columns, row) for row in entry_gradients])
            sigma = (
                np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)
            ) / settings.learning_rate
            linear_terms[:, active_buckets] += gradient - sigma * weights
            grad_sq_sums[:, active_buckets] += gradient**2
    return compute_weights(linear_terms, grad_sq_sums)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss. Platt-style label smoothing stops it collapsing to zero."""
    label_smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - label_smoothing)
        + label_smoothing / logits.shape[1]
    )
    return float(
        min(
            TEMPERATURES,
            key=lambda temperature: -(
                targets * np.log(_softmax(logits / temperature) + 1e-300)
            ).sum(),
        )
    )
