"""Exact substring deduplication using run-length indexes over shards of the corpus.

The corpus is too large to index in one task, so Spark first co-locates identical substrings:

1. Each *window* of ``min_length`` bytes selects an *anchor*, a content-defined substring. Identical
   windows select the same anchor, so a window with a unique anchor cannot be a duplicate.
2. Each shared anchor gets a partition key, ``home``, from its first occurrence. Adjacent windows
   with the same key are merged into one passage, so duplicated text is shuffled roughly once.
3. Tasks index the passages of a few keys at a time, stream their matching statistics and flag the
   windows that match elsewhere. Hashes are only used for routing; matching compares actual bytes.
4. Skewed (``crowded``) anchors are salted across multiple shards. Each shard flags its local
   duplicates and forwards one copy of each distinct window. These are reprocessed with longer
   anchors, up to the full window, until no skewed anchors remain.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from airshed.llm import arrays
from airshed.llm.corpus import (
    ROW_KEY,
    materialize_lookup,
    configure_corpus_session,
    row_key,
)
from airshed.llm.run_length_index import RunLengthIndex, concat_passages
from airshed.operators.joins import join_group_summary
from airshed.runtime import settings
from airshed.runtime.scratch import ScratchDir, materialize

_PASSAGE_KEY = [*ROW_KEY, "offset"]
_SHARD_BYTES = 1 << 16
_SCAN_BYTES = 1 << 16
_HOME_BYTES = 1 << 12
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(
    docs: DataFrame, min_length: int = 400, crowd: int = 48
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Returns each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (byte ``start`` and
    exclusive ``end``) and ``kept`` bytes, which may split a multibyte character. Matches may
    overlap or occur within one document, but never cross document boundaries. All occurrences are
    removed, so no tie-breaking is needed. Null text is treated as empty. Each row is a separate
    document even if its id is null or duplicated, so duplicate rows match each other. Empty input
    gives empty output.

    ``crowd`` is the skew threshold: roughly the maximum occurrences of an anchor per shard. It does
    not affect the result.
    """
    if min_length < 1 or crowd < 4:
        raise ValueError("min_length must be positive and crowd at least 4")
    configure_corpus_session(docs.sparkSession)
    content = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    rows = docs.select(col("doc_id").cast("long"), *row_key(), content)
    spans = _find_repeated_spans(
        _keep_two_per_key(rows.drop("doc_id")), min_length, crowd
    )
    with_spans = rows.join(spans, ROW_KEY, "left").select("doc_id", "text", "spans")
    return with_spans.mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _keep_two_per_key(rows: DataFrame) -> DataFrame:
    """Keep at most two copies of each row.

    Salting cannot separate rows with the same key, and two copies yield the same spans as many.
    """
    frequent_ids = materialize_lookup(
        rows.groupBy("id").count().filter("count > 2").select("id")
    )
    counts = (
        rows.join(frequent_ids, "id", "left_semi").groupBy(*ROW_KEY, "text").count()
    )
    capped = counts.selectExpr(
        *ROW_KEY, "explode(array_repeat(text, int(least(count, 2)))) text"
    )
    return rows.join(frequent_ids, "id", "left_anti").unionByName(materialize(capped))


def _find_repeated_spans(rows: DataFrame, length: int, crowd: int) -> DataFrame:
    spark = rows.sparkSession
    pending = rows.withColumn("offset", lit(0).cast("long"))
    has_pending = True
    choices, span_dfs = max(1, length * 2 // 3), []
    with ScratchDir(spark) as results_dir:
        while has_pending:
            with ScratchDir(spark) as scratch:
                anchors = pending.mapInArrow(
                    partial(
                        _extract_anchors,
                        length=length,
                        choices=choices,
                        seed=len(span_dfs),
                    ),
                    "id long, version long, offset long, anchor long, start long, end long, n long",
                )
                passages = _route(pending, scratch.keep(anchors), length, crowd)
                results = passages.mapInArrow(
                    partial(_search_shards, length=length),
                    "id long, version long, start long, end long, text binary",
                )
                results, metrics = results_dir.measure(results, waiting="count(text)")
            span_dfs.append(results.filter("text IS NULL"))
            pending = results.filter("text IS NOT NULL")
            pending = pending.selectExpr(*ROW_KEY, "start AS offset", "text")
            choices, has_pending = max(1, choices // 17), metrics["waiting"]
        grouped = _group_overlapping_intervals(
            reduce(DataFrame.union, span_dfs), ROW_KEY
        ).groupBy(*ROW_KEY, "island")
        spans = grouped.agg(
            expr("struct(min(start) AS start, max(end) AS end) AS span")
        )
        doc_spans = spans.groupBy(*ROW_KEY).agg(
            sort_array(collect_list("span")).alias("spans")
        )
        return ScratchDir(spark).keep(doc_spans)


def _group_overlapping_intervals(intervals: DataFrame, key: list[str]) -> DataFrame:
    """Assign an ``island`` id to adjacent or overlapping ``[start, end)`` intervals per key."""
    window = Window.partitionBy(*key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_group = coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    return intervals.withColumn("opens", is_new_group).withColumn(
        "island", F.sum("opens").over(window)
    )


def _route(
    pending: DataFrame, anchors: DataFrame, length: int, crowd: int
) -> DataFrame:
    """Extract the passages around shared anchors and repartition to co-locate candidate matches."""
    location_expr = (
        f"shiftleft(xxhash64(id, version), 20) | (offset + start) div {_HOME_BYTES}"
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            expr("sum(n) AS n"),
            expr(f"min({location_expr}) AS home"),
            expr(f"ceil(sum(end - start + {length - 1}) / {crowd * length}) AS shards"),
        )
        .filter("n > 1")
        .drop("n")
    )
    windows = join_group_summary(anchors.drop("n"), shared_anchors, ["anchor"])
    windows = windows.selectExpr(
        "*", "shards > 1 AS crowded", f"start div {_SHARD_BYTES} AS part"
    )
    group_key = [*_PASSAGE_KEY, "home", "crowded", "part"]
    passage_bounds = (
        _group_overlapping_intervals(windows.repartition(*_PASSAGE_KEY), group_key)
        .groupBy(*group_key, "island")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max(struct("shards", "anchor")).alias("top"),
        )
    )
    salt = "pmod(xxhash64(id, version, offset + start, top.anchor), top.shards)"
    passages = pending.join(passage_bounds, _PASSAGE_KEY).selectExpr(
        *ROW_KEY,
        "offset + start AS offset",
        f"substring(text, int(start + 1), int(end - start + {length - 1})) AS text",
        "crowded",
        f"if(crowded, xxhash64(top.anchor, {salt}), home) AS home",
    )
    # Indexing is expensive per byte, so set the partition count to stop AQE coalescing by size.
    n_partitions = settings.get_shuffle_partitions(pending.sparkSession)
    return passages.repartition(n_partitions, "home").sortWithinPartitions("home")


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], length: int, choices: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per ``[start, end)`` run of windows with the same anchor.

    ``n`` is the number of occurrences of the anchor in the run.
    """
    anchor_bytes = length - choices + 1
    gram_bytes = min(anchor_bytes, 8)
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["text"])
        keys = batch.select(_PASSAGE_KEY)
        start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        bounds = np.union1d(offsets, start_limits)
        for base in range(0, len(data) - length + 1, _SCAN_BYTES):
            chunk = data[base : base + _SCAN_BYTES + length - 1]
            grams = arrays.pack_uint64_windows(chunk) << (64 - 8 * gram_bytes)
            minimizers = _find_minimizer_positions(
                grams[: len(chunk) - anchor_bytes + 1], choices
            )
            chunk_bounds = bounds[
                slice(*np.searchsorted(bounds, [base, base + len(minimizers)]))
            ]
            edges = np.union1d(arrays.run_offsets(minimizers) + base, chunk_bounds)
            rows = np.searchsorted(offsets, edges[:-1], side="right") - 1
            in_bounds = edges[:-1] < start_limits[rows]
            rows = rows[in_bounds]
            starts = edges[:-1][in_bounds]
            ends = edges[1:][in_bounds]

            gram_offsets = np.append(
                np.arange(0, anchor_bytes - gram_bytes, 8), anchor_bytes - gram_bytes
            )
            salts = arrays.mix64((gram_offsets + seed * length + 1).astype(np.uint64))
            hashes = arrays.mix64(
                grams[minimizers[starts - base, None] + gram_offsets] ^ salts
            ).sum(axis=1)
            runs = arrays.run_offsets(rows, hashes)
            first_idx, last_idx = runs[:-1], runs[1:] - 1
            row_starts = offsets[rows[first_idx]]
            columns = [
                hashes[first_idx].view(np.int64),
                starts[first_idx] - row_starts,
                ends[last_idx] - row_starts,
            ]
            yield pa.record_batch(
                [*keys.take(rows[first_idx]).columns, *columns, np.diff(runs)],
                names=[*_PASSAGE_KEY, "anchor", "start", "end", "n"],
            )


def _find_minimizer_positions(grams: np.ndarray, choices: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each window of ``choices`` n-grams."""
    minima = arrays.mix64(grams + 1) << 32 | np.arange(len(grams), dtype=np.uint64)
    window_size = 1
    while window_size < choices:
        step = min(window_size, choices - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _pack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack passages sorted by the ``home`` key into shards, never splitting a key across shards."""
    buffer, buffer_bytes, prev_key = [], 0, None
    for batch in batches:
        keys = batch["home"].to_numpy()
        _, offsets = arrays.flatten_bytes(batch["text"])
        for start, end in pairwise(arrays.run_offsets(keys)):
            if buffer_bytes >= _SHARD_BYTES and keys[start] != prev_key:
                yield pa.concat_batches(buffer)
                buffer, buffer_bytes = [], 0
            buffer.append(batch.slice(start, end - start))
            buffer_bytes = buffer_bytes + offsets[end] - offsets[start]
            prev_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _search_shards(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's duplicate spans (null text) and passages to reprocess (non-null text)."""
    for shard in _pack_shards(batches):
        encoded = shard["text"].dictionary_encode()
        row_to_passage = encoded.indices.to_numpy()
        _, first_rows, copy_counts = np.unique(
            row_to_passage, return_index=True, return_counts=True
        )
        data, offsets = arrays.flatten_bytes(encoded.dictionary)
        symbols, bounds = concat_passages(data, offsets)
        match_before, match_after = RunLengthIndex.build(symbols).matching_statistics(
            symbols
        )
        passage_ids = arrays.offsets_to_row_indices(bounds)
        is_window = np.arange(len(symbols)) + length < bounds[passage_ids + 1]

        is_duplicate = (np.maximum(match_before, match_after) >= length) | (
            copy_counts > 1
        )[passage_ids]
        starts, ends = arrays.find_true_runs(is_window & is_duplicate)
        span_offsets = np.searchsorted(starts, bounds)
        span_counts = np.diff(span_offsets)[row_to_passage]
        span_ids = arrays.concat_ranges(span_offsets[row_to_passage], span_counts)
        rows = np.repeat(np.arange(len(shard)), span_counts)
        local_starts = starts - bounds[passage_ids[starts]]
        sizes = ends - starts + length - 1
        yield _build_span_batch(
            shard,
            rows,
            local_starts[span_ids],
            sizes[span_ids],
            pa.nulls(len(rows), pa.binary()),
        )

        is_skewed = shard["crowded"].to_numpy(zero_copy_only=False)[first_rows]
        if is_skewed.any():
            starts, ends = arrays.find_true_runs(
                is_window & (match_before < length) & is_skewed[passage_ids]
            )
            source_passages = passage_ids[starts]
            sizes = ends - starts + length - 1
            local_starts = starts - bounds[source_passages]
            content = data[
                arrays.concat_ranges(offsets[source_passages] + local_starts, sizes)
            ]
            text = arrays.to_binary_array(content, arrays.lengths_to_offsets(sizes))
            yield _build_span_batch(
                shard, first_rows[source_passages], local_starts, sizes, text
            )


def _build_span_batch(
    shard: pa.RecordBatch,
    rows: np.ndarray,
    local_starts: np.ndarray,
    sizes: np.ndarray,
    text: pa.Array,
) -> pa.RecordBatch:
    starts = shard["offset"].to_numpy()[rows] + local_starts
    return pa.record_batch(
        [*shard.select(ROW_KEY).take(rows).columns, starts, starts + sizes, text],
        names=[*ROW_KEY, "start", "end", "text"],
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        contents = batch["text"].to_pylist()
        spans = [doc_spans or [] for doc_spans in batch["spans"].to_pylist()]
        deduplicated = []
        for content, doc_spans in zip(contents, spans):
            starts = [0, *(span["end"] for span in doc_spans)]
            ends = [*(span["start"] for span in doc_spans), len(content)]
            deduplicated.append(
                b"".join(content[start:end] for start, end in zip(starts, ends))
            )
        yield pa.record_batch(
            [
                batch["doc_id"],
                list(map(len, contents)),
                pa.array(spans, _SPANS),
                deduplicated,
            ],
            names=["doc_id", "n_bytes", "spans", "kept"],
        )
