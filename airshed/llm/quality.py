"""Document quality classification using a rule ensemble trained on document-level statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from airshed.llm import arrays, words
from airshed.llm.corpus import packed, configure_corpus_session, sanitized_text
from airshed.llm.rule_ensemble import RuleEnsemble, fit_rules

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "prose_mark_share": _PROSE_PUNCTUATION,
    "symbol_share": set(string.punctuation) - set(_PROSE_PUNCTUATION),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_length",
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "log_words_per_line",
    "repeated_line_share",
)


def text_statistics() -> Column:
    """Return a struct of ``STATISTICS`` for the ``text`` column, all 0 for null or empty text."""

    @arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics_udf(column: pa.Array) -> pa.Array:
        batches = arrays.slice_batches([pa.record_batch({"text": column})])
        return pa.concat_arrays(
            [_compute_statistics(batch["text"]) for batch in batches]
        )

    return statistics_udf(sanitized_text()).alias("statistics")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000, seed: int = 0
) -> RuleEnsemble:
    """Train on ``labels`` with ``doc_id`` and a ``quality`` of 0 or 1; other rows are ignored.

    At most ``sample_size`` labelled documents, sampled by id hash, are collected to the driver for
    fitting. An id with both labels counts as an example of each class. With no training examples,
    every score is 0.5.
    """
    configure_corpus_session(docs.sparkSession)
    sample_key = xxhash64(lit(seed), "doc_id")
    valid_labels = labels.select("doc_id", col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = valid_labels.orderBy(sample_key, "quality").limit(sample_size)
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.select("doc_id", "quality", text_statistics()).distinct()
    sample = (
        examples.orderBy(sample_key, "quality", "statistics")
        .limit(sample_size)
        .toArrow()
        .flatten()
    )
    features = {name: sample[f"statistics.{name}"].to_numpy() for name in STATISTICS}
    return fit_rules(features, sample["quality"].to_numpy(), seed=seed)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` (the probability of label 1) without a shuffle.

    Null text is scored as an empty string. Rows are scored independently, so identical texts get
    the same score, null and duplicate ids pass through, and empty input gives empty output.
    """
    configure_corpus_session(docs.sparkSession)
    with_stats = docs.select(col("doc_id").cast("long"), text_statistics())
    return with_stats.select(
        "doc_id", model.probability(col("statistics")).alias("score")
    )


def filter_quality(docs: DataFrame, model: RuleEnsemble, threshold: float) -> DataFrame:
    """Return the documents whose ``score_quality`` score is at least ``threshold``."""
    configure_corpus_session(docs.sparkSession)
    with_stats = packed(docs, text_statistics())
    return with_stats.filter(model.probability(col("statistics")) >= threshold).select(
        "doc.*"
    )


def _compute_statistics(column: pa.Array) -> pa.StructArray:
    def ratio(numerator: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(np.diff(offsets), 1)

    def duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return ratio(
            np.diff(offsets - words.count_values_per_row(hashes, offsets)[2]), offsets
        )

    data, byte_offsets = arrays.flatten_bytes(column)
    contents = np.split(data, byte_offsets[1:-1])
    histograms = np.array([np.bincount(content, minlength=256) for content in contents])
    features = {
        name: ratio(histograms[:, list(map(ord, chars))].sum(axis=1), byte_offsets)
        for name, chars in _BYTE_CLASSES.items()
    }

    data, starts, ends, offsets = words.find_word_spans(pc.ascii_lower(column))
    hashes = words.hash_spans(data, starts, ends)
    _, counts, distinct_offsets = words.count_values_per_row(hashes, offsets)
    top_counts = np.zeros(len(column), np.int64)
    np.maximum.at(top_counts, arrays.offsets_to_row_indices(distinct_offsets), counts)
    line_hashes, line_offsets = words.hash_words(column, b"\n\r")
    features |= {
        "log_words": np.log1p(np.diff(offsets)),
        "mean_word_length": ratio(arrays.row_sums(ends - starts, offsets), offsets),
        "short_word_share": ratio(
            arrays.row_sums(ends - starts <= 3, offsets), offsets
        ),
        "top_word_share": ratio(np.maximum(top_counts - 1, 0), offsets),
        "repeated_word_share": ratio(np.diff(offsets - distinct_offsets), offsets),
        "repeated_trigram_share": duplicate_ratio(
            *words.hash_ngrams(hashes, offsets, 3)
        ),
        "log_words_per_line": np.log1p(ratio(np.diff(offsets), line_offsets)),
        "repeated_line_share": duplicate_ratio(line_hashes, line_offsets),
    }
    return pa.StructArray.from_arrays(
        [features[name] for name in STATISTICS], STATISTICS
    )
