"""Language identification using a recurrent network's per-byte predictions, pooled per document.

Each text is processed in full as consecutive windows of ``WINDOW`` bytes, so windows can be batched
and a very long text costs no more per byte than a short one.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    isnotnull,
    lit,
    xxhash64,
)

from airshed.llm import arrays, gru
from airshed.llm.corpus import configure_corpus_session, texts, sanitized_text

UNDETERMINED = "und"
WINDOW = 64
_LETTER = r"\p{L}"
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the trained network; empty and ``None`` if there was no training data."""

    languages: list[str]
    network: gru.BidirectionalGru | None


def fit_language_model(
    labelled: DataFrame,
    per_language: int = 1000,
    sample_size: int = 20_000,
    excerpt: int = 512,
    hidden: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of labelled rows that contain at least one letter.

    The training sample is bounded: about ``per_language`` distinct texts per label and at most
    ``sample_size`` in total, sampled by hash. Each text contributes ``excerpt`` characters from a
    hash-derived offset. If there are more than ``sample_size`` labels, the most frequent are used.
    """
    configure_corpus_session(labelled.sparkSession)
    rows = (
        labelled.select(col("lang").cast("string"), sanitized_text())
        .filter(isnotnull("lang") & col("text").rlike(_LETTER))
        .withColumn("draw", xxhash64(lit(seed), "text") / 2.0**64 + 0.5)
    )
    label_counts = rows.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts")
    )
    label_counts = broadcast(
        label_counts.orderBy(desc("texts"), "lang").limit(sample_size)
    )
    # Estimate each text's rank as a uniform draw times the text count, avoiding a per-label sort.
    start = f"1 + pmod(hash(text), greatest(1, length(text) - {excerpt - 1}))"
    excerpts = rows.join(label_counts, "lang").selectExpr(
        "lang", "draw * texts AS turn", f"substring(text, {start}, {excerpt}) AS text"
    )
    sample = excerpts.filter(col("turn") < per_language).distinct()
    sample = sample.orderBy("turn", "lang").limit(sample_size).toArrow()
    if not len(sample):
        return LanguageModel([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, row_indices = zip(*_iter_window_batches(sample["text"].combine_chunks()))
    network = gru.train(
        np.hstack(windows), labels[np.hstack(row_indices)], hidden, steps, seed
    )
    return LanguageModel(languages.tolist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score`` (mean probability over all bytes).

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the
    model is untrained. Ties are broken alphabetically by label. Rows are processed independently
    without a shuffle, so null and duplicate ids pass through. Empty input gives empty output.
    """

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([UNDETERMINED, *model.languages])
        for batch in batches:
            probabilities = np.zeros((len(batch), len(labels)))
            if model.network is not None:
                probabilities[:, 1:] = _mean_pool_probabilities(
                    batch["text"], model.network
                )
                probabilities[~batch["has_letter"].to_numpy(zero_copy_only=False)] = 0
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(probabilities.argmax(axis=1)),
                    "score": np.minimum(probabilities.max(axis=1), 1).round(6),
                }
            )

    rows = texts(docs).withColumn("has_letter", col("text").rlike(_LETTER))
    return rows.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _iter_window_batches(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of padded byte windows, with each window's source row index."""
    data, offsets = arrays.flatten_bytes(column)
    window_counts = -(-np.diff(offsets) // WINDOW)
    row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = offsets[row_indices] + WINDOW * arrays.concat_ranges(0, window_counts)
    for batch_start in range(0, len(row_indices), _WINDOW_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        positions = starts[batch_slice] + np.arange(WINDOW)[:, None]
        windows = data.take(positions, mode="clip").astype(np.int16)
        windows[positions >= offsets[row_indices[batch_slice] + 1]] = gru.PADDING
        yield windows, row_indices[batch_slice]


def _mean_pool_probabilities(
    column: pa.Array, network: gru.BidirectionalGru
) -> np.ndarray:
    totals = np.zeros((len(column), len(network.bias)))
    for windows, row_indices in _iter_window_batches(column):
        probabilities = network.probabilities(windows) * (windows != gru.PADDING)
        np.add.at(totals, row_indices, probabilities.sum(axis=1).T)
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)
