"""Detect verbatim or edited benchmark items in training text using rare n-gram seeds and alignment.

An alignment's score only increases when a word matches at most two positions after the previous
match in both texts. A leak therefore shares skip-bigrams (pairs with at most one word in between)
with its item, and their *gains* account for its score after the first word. An item's *seeds* are
all its skip-bigrams except the most frequent, whose combined gain is capped at half of what a leak
requires. The remainder must come from seeds, so there are no false negatives, however a leak was
edited or however often it occurs. Passages whose seeds can supply that remainder are scored against
the item with word-level Smith-Waterman alignment.

Tasks receive two fixed-size tables: word frequencies and a Bloom filter of the seeds. The benchmark
itself is only used in joins, so it can be any size. Long items are aligned in overlapping windows,
so passage length and alignment cost do not grow with the longest item.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_distinct,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    md5,
    pmod,
    to_json,
    xxhash64,
)

from airshed.llm import arrays, words
from airshed.llm.corpus import (
    ROW_KEY,
    materialize_lookup,
    packed,
    configure_corpus_session,
    row_key,
    sanitized_text,
)
from airshed.operators.joins import join_group_summary
from airshed.runtime import settings
from airshed.runtime.scratch import ScratchDir

MATCH, MISMATCH, GAP = 2, -1, -1
_WORD_SLOTS = 1 << 20
_FILTER_WORDS = 1 << 20
_ASCII_SEPARATORS = b" " + bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Each Han character is a separate word; non-ASCII punctuation, symbols and spaces are separators.
_OTHER_SEPARATORS = r"(\p{Han})|[^\x00-\x7f\pL\pM\pN]"
_PASSAGE_KEY = [*ROW_KEY, "offset"]
_ALIGNMENT_SCHEMA = "item_id long, score long, similarity double, start long, end long"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying an alignment as a leak."""

    phrase_words: int = 3
    """Items with fewer words than this must match an entire document."""
    min_similarity: float = 0.5
    """Fraction of an item's maximum score required to count as a leak."""
    long_words: int = 13
    """A score equivalent to this many matching words is a leak regardless of item length."""
    min_words: int = 5
    """Scores below this many matching words are treated as noise unless the entire item matches."""
    window_words: int = 256
    """Longer items are aligned in sliding windows of this many words, with 50% overlap."""

    def __post_init__(self) -> None:
        if min(self.phrase_words, self.min_words, self.long_words) < 2:
            raise ValueError("a leak within a text needs two words")
        if self.window_words < 2 * max(self.phrase_words, self.long_words):
            raise ValueError("half a window must hold a phrase and a leak")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, leaked item count (``n_items``) and best match.

    The match consists of the ``item_id``, alignment ``score``, ``similarity`` from 0 to 1, and the
    ``start`` and exclusive ``end`` word offsets in the document. Ties are broken by lowest item ID,
    then earliest position. For items longer than ``window_words``, these columns describe the best
    window. Clean rows have zero scores and nulls. Words are alphanumeric and case-insensitive.

    Null and empty texts are clean, and items with fewer than ``phrase_words`` words must match an
    entire document. Rows with duplicate or null IDs are each evaluated on their own text. Duplicate
    items count once, and items with a null ID still count. An empty corpus returns no rows; an
    empty benchmark leaves every row clean.
    """
    sort_key = "struct(-score, item_id, start, item, end)"
    min_by_args = f"struct(item_id, score, similarity, start, end), {sort_key}"
    leaks = (
        _find_leaks(docs, benchmark, criteria)
        .groupBy(*ROW_KEY)
        .agg(
            count_distinct("item").alias("n_items"),
            expr(f"min_by({min_by_args}) AS best"),
        )
    )
    joined = docs.select(col("doc_id").cast("long"), *row_key()).join(
        leaks, ROW_KEY, "left"
    )
    result = joined.select(
        "doc_id", isnotnull("best").alias("contaminated"), "n_items", "best.*"
    )
    return result.fillna(0, ["n_items", "score", "similarity"])


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the documents that ``detect_contamination`` flags as contaminated."""
    contaminated_keys = materialize_lookup(
        _find_leaks(docs, benchmark, criteria).select(*ROW_KEY).distinct()
    )
    return (
        packed(docs, *row_key())
        .join(contaminated_keys, ROW_KEY, "left_anti")
        .select("doc.*")
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and exclusive end in the passage.

    Each cell packs its score into the high bits and its alignment's start column into the low bits.
    With a linear gap penalty, gaps along a row reduce to a running maximum, so rows are vectorized.
    """
    scale = 1 << 32
    columns = np.arange(len(passage) + 1)
    gap_penalties = -GAP * scale * columns
    row, best_cell, end = columns, 0, 0
    for word in item:
        cells = columns.copy()
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        np.maximum(
            cells[1:], np.maximum(diagonal, row[1:] + GAP * scale), out=cells[1:]
        )
        row = np.maximum.accumulate(cells + gap_penalties) - gap_penalties
        best_column = int((row // scale).argmax())
        if row[best_column] // scale > best_cell // scale:
            best_cell = int(row[best_column])
            end = best_column
    return *divmod(best_cell, scale), end


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(texts, _OTHER_SEPARATORS, r" \1 ")
    return words.hash_words(pc.utf8_lower(normalized), _ASCII_SEPARATORS)


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return one row per alignment of a passage and a benchmark item that meets the criteria."""
    spark = configure_corpus_session(docs.sparkSession)
    with ScratchDir(spark) as scratch:
        items = _split_item_windows(
            _tokenize_benchmark(benchmark), criteria.window_words
        )
        items, metrics = scratch.measure(items, longest="max(size(item_words))")
        seeds = scratch.keep(
            _select_seeds(items, _compute_surprisals(docs, items), criteria)
        )
        # Gap penalties would cancel the entire score of an alignment spanning more words than this.
        max_span = (1 + MATCH // -GAP) * (metrics["longest"] or 1)
        keyed_docs = docs.select(*row_key(), sanitized_text())
        candidates = scratch.keep(
            _find_candidates(keyed_docs, seeds, criteria.phrase_words, max_span)
        )
        candidate_keys = materialize_lookup(candidates.select(*ROW_KEY).distinct())
        passages = scratch.keep(
            _build_passages(
                keyed_docs.join(candidate_keys, ROW_KEY, "left_semi"), max_span
            )
        )

        unique_passages = passages.select("passage", "words").dropDuplicates(
            ["passage"]
        )
        pairs = (
            passages.join(candidates, _PASSAGE_KEY)
            .select("passage", "window")
            .distinct()
        )
        pairs = pairs.join(items, "window").join(unique_passages, "passage")
        # Alignment is CPU-heavy relative to its input size, so AQE must not coalesce partitions.
        pairs = pairs.repartition(
            settings.get_shuffle_partitions(spark), "passage", "window"
        )
        aligned = pairs.mapInArrow(
            _align_pairs, f"passage string, item long, {_ALIGNMENT_SCHEMA}"
        )
        score = col("score")
        similarity = col("similarity")
        is_leak = (
            (similarity == 1)
            | (score >= MATCH * criteria.long_words)
            | (score >= MATCH * criteria.min_words)
            & (similarity >= criteria.min_similarity)
        )
        leaks = join_group_summary(
            passages.drop("words"), aligned.filter(is_leak), ["passage"]
        )
        doc_positions = {name: col(name) + col("offset") for name in ("start", "end")}
        return ScratchDir(spark).keep(
            leaks.withColumns(doc_positions).drop("passage", "offset")
        )


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            item_words = arrays.to_list_array(*_hash_words(batch["text"]))
            yield batch.drop_columns("text").append_column("item_words", item_words)

    items = benchmark.select(col("item_id").cast("long"), sanitized_text()).distinct()
    items = items.withColumn("item", xxhash64("item_id", "text"))
    return items.mapInArrow(
        tokenize_batches, "item_id long, item long, item_words array<long>"
    )


def _split_item_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Split each item into overlapping windows, with the last ending at the item's final word."""
    last_start = f"greatest(size(item_words) - {window_size}, 0)"
    starts = f"explode(array_union(sequence(0, {last_start}, {window_size // 2}), array({last_start}))) AS start"
    return items.selectExpr("*", starts).selectExpr(
        "item_id",
        "item",
        "xxhash64(item, start) AS window",
        f"slice(item_words, start + 1, {window_size}) AS item_words",
    )


def _compute_surprisals(docs: DataFrame, items: DataFrame) -> np.ndarray:
    """Compute the corpus-wide surprisal, in bits, of each hash slot containing a benchmark word."""
    slots = items.select(explode("item_words").alias("word"))
    slots = (
        slots.select(pmod("word", lit(_WORD_SLOTS))).distinct().toArrow()[0].to_numpy()
    )

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_SLOTS + 1, np.int64)
        for batch in arrays.slice_batches(batches):
            np.add.at(counts, _hash_words(batch["text"])[0] & (_WORD_SLOTS - 1), 1)
        counts[_WORD_SLOTS] = counts.sum()
        output_slots = np.append(slots[counts[slots] > 0], _WORD_SLOTS)
        yield pa.record_batch({"slot": output_slots, "n": counts[output_slots]})

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_words, "slot long, n long"
    )
    totals = partial_counts.groupBy("slot").sum("n").toArrow()
    counts = np.ones(_WORD_SLOTS + 1)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return np.log2(counts[-1] / counts[:-1]).astype(np.float16)


def _extract_skip_bigrams(
    hashes: np.ndarray, offsets: np.ndarray, phrase_words: int
) -> list[np.ndarray]:
    """Return the hash, start index, distance to the second word and gain of each skip-bigram.

    A bigram has the same hash whether or not it skips a word. Texts with fewer than
    ``phrase_words`` words also produce a full-text hash with zero gain.
    """
    row_indices = arrays.offsets_to_row_indices(offsets)
    lengths = np.diff(offsets)
    parts = []
    unsigned = hashes.view(np.uint64)
    mixed = arrays.mix64(unsigned)
    for distance, gain in (1, MATCH), (2, MATCH + max(MISMATCH, GAP)):
        starts = np.flatnonzero(row_indices[:-distance] == row_indices[distance:])
        bigrams = arrays.mix64(mixed[:-distance] + unsigned[distance:]).view(np.int64)
        parts.append(
            np.broadcast_arrays(
                bigrams[starts], starts, np.int8(distance), np.int8(gain)
            )
        )
    short_rows = np.flatnonzero((lengths > 0) & (lengths < phrase_words))
    short_row_words = hashes[
        arrays.concat_ranges(offsets[short_rows], lengths[short_rows])
    ]
    text_hashes, _ = words.hash_ngrams(
        short_row_words, arrays.lengths_to_offsets(lengths[short_rows]), phrase_words
    )
    parts.append(
        np.broadcast_arrays(text_hashes, offsets[short_rows], np.int8(0), np.int8(0))
    )
    return [np.concatenate(column) for column in zip(*parts)]


def _min_leak_scores(item_lengths: np.ndarray, criteria: LeakCriteria) -> np.ndarray:
    """Return a lower bound on the score of a leak for each item length, given in words."""
    similarity_threshold = np.floor(
        MATCH * item_lengths * criteria.min_similarity
    ).astype(np.int64)
    sufficient_score = MATCH * np.minimum(item_lengths, criteria.long_words)
    return np.minimum(
        np.maximum(similarity_threshold, MATCH * criteria.min_words), sufficient_score
    )


def _select_seeds(
    items: DataFrame, surprisals: np.ndarray, criteria: LeakCriteria
) -> DataFrame:
    """Return each window's seeds, their maximum gain (``worth``) and the total gain ``needed``."""

    def extract_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = arrays.flatten_lists(batch["item_words"])
            bigrams, starts, distances, gains = _extract_skip_bigrams(
                hashes, offsets, criteria.phrase_words
            )
            word_surprisals = surprisals[hashes & (_WORD_SLOTS - 1)]
            row_indices = arrays.offsets_to_row_indices(offsets)[starts]
            order = np.lexsort(
                [
                    word_surprisals[starts] + word_surprisals[starts + distances],
                    row_indices,
                ]
            )
            bigrams = bigrams[order]
            gains = gains[order]
            row_indices = row_indices[order]
            bigram_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))

            lengths = np.diff(offsets)
            cum_gains = arrays.lengths_to_offsets(gains)
            is_phrase = lengths >= criteria.phrase_words
            min_gain = _min_leak_scores(lengths, criteria) - MATCH
            is_common = (
                cum_gains[1:] - cum_gains[bigram_offsets[row_indices]]
                <= min_gain[row_indices] // 2
            )
            min_seed_gain = np.where(
                is_phrase,
                min_gain - arrays.row_sums(gains * is_common, bigram_offsets),
                0,
            )
            is_seed = np.where(is_phrase[row_indices], ~is_common, gains == 0)
            yield pa.record_batch(
                [
                    bigrams[is_seed],
                    gains[is_seed],
                    batch["window"].take(row_indices[is_seed]),
                    min_seed_gain[row_indices[is_seed]],
                ],
                names=["seed", "worth", "window", "needed"],
            )

    return items.mapInArrow(
        extract_seeds, "seed long, worth byte, window long, needed long"
    )


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets two bits of one 64-bit word."""
    seed_masks = seeds.selectExpr(
        f"seed & {_FILTER_WORDS - 1} AS slot",
        "shiftleft(1L, int(shiftright(seed, 32) & 63)) "
        "| shiftleft(1L, int(shiftright(seed, 40) & 63)) AS bits",
    )
    slot_masks = seed_masks.groupBy("slot").agg(bit_or("bits")).toArrow()
    bloom_filter = np.zeros(_FILTER_WORDS, np.int64)
    bloom_filter[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return bloom_filter


def _split_passages(
    batch: pa.RecordBatch, max_span: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Split texts into passages and return their ``_PASSAGE_KEY``, word hashes and offsets.

    Passages overlap so that any ``max_span`` consecutive words fall within a single passage.
    """
    hashes, offsets = _hash_words(batch["text"])
    doc_lengths = np.diff(offsets)
    stride = 3 * max_span
    passage_counts = np.maximum(-((max_span - doc_lengths) // stride), 1)
    row_indices = np.repeat(np.arange(len(batch)), passage_counts)
    starts = stride * arrays.concat_ranges(0, passage_counts)
    passage_lengths = np.minimum(doc_lengths[row_indices] - starts, stride + max_span)
    passage_keys = (
        batch.select(ROW_KEY)
        .take(row_indices)
        .append_column("offset", pa.array(starts))
    )
    return (
        passage_keys,
        hashes[arrays.concat_ranges(offsets[row_indices] + starts, passage_lengths)],
        arrays.lengths_to_offsets(passage_lengths),
    )


def _find_candidates(
    keyed_docs: DataFrame, seeds: DataFrame, phrase_words: int, max_span: int
) -> DataFrame:
    """Return the (``_PASSAGE_KEY``, ``window``) pairs whose shared seeds reach the required gain."""
    seed_filter = _build_seed_filter(seeds)

    def probe_seed_filter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            passage_keys, hashes, offsets = _split_passages(batch, max_span)
            bigrams, starts, _, gains = _extract_skip_bigrams(
                hashes, offsets, phrase_words
            )
            masks = seed_filter.take(bigrams & (_FILTER_WORDS - 1))
            hits = np.flatnonzero(
                masks >> (bigrams >> 32 & 63) & masks >> (bigrams >> 40 & 63) & 1
            )
            if not len(hits):
                continue
            passage_indices = np.searchsorted(offsets, starts[hits], side="right") - 1
            bigrams, gains = bigrams[hits], gains[hits]
            order = np.lexsort([-gains, bigrams, passage_indices])
            best_hits = order[
                arrays.run_offsets(passage_indices[order], bigrams[order])[:-1]
            ]
            yield pa.record_batch(
                [
                    *passage_keys.take(passage_indices[best_hits]).columns,
                    bigrams[best_hits],
                    gains[best_hits],
                ],
                names=[*_PASSAGE_KEY, "seed", "gain"],
            )

    hits = keyed_docs.mapInArrow(
        probe_seed_filter, "id long, version long, offset long, seed long, gain byte"
    )
    grouped_hits = hits.join(seeds, "seed").groupBy(*_PASSAGE_KEY, "window", "needed")
    total_gains = grouped_hits.agg(F.sum(least("gain", "worth")).alias("gained"))
    return total_gains.filter("gained >= needed").select(*_PASSAGE_KEY, "window")


def _build_passages(keyed_docs: DataFrame, max_span: int) -> DataFrame:
    """Return the ``_PASSAGE_KEY``, ``words`` and content hash (``passage``) of each passage."""

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            passage_keys, hashes, offsets = _split_passages(batch, max_span)
            yield passage_keys.append_column(
                "words", arrays.to_list_array(hashes, offsets)
            )

    passages = keyed_docs.mapInArrow(
        extract_passages, "id long, version long, offset long, words array<long>"
    )
    return passages.withColumn("passage", md5(to_json("words")))


def _align_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, passages = batch["item_words"], batch["words"]
        alignments = [
            align(a.values.to_numpy(), b.values.to_numpy())
            for a, b in zip(items, passages)
        ]
        scores, starts, ends = np.array(alignments, np.int64).reshape(-1, 3).T
        similarities = scores / (MATCH * items.value_lengths().to_numpy())
        key_columns = ["passage", "item", "item_id"]
        yield pa.record_batch(
            [*batch.select(key_columns).columns, scores, similarities, starts, ends],
            names=[*key_columns, "score", "similarity", "start", "end"],
        )
