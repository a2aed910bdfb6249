"""Exact Jaccard self-join on word shingles using prefix trees, grouped by connected component.

1. Documents with identical shingle sets are deduplicated, so each distinct set is joined once.
2. Sets with too many unique shingles cannot match. A prefilter eliminates most of the corpus using
   only part of the hash range; the remaining candidates continue with all their shingles.
3. With shingles ordered rarest first, similar sets share a shingle in their prefixes. Each prefix
   shingle maps to a blocking key (``home``), and a set is replicated to each of its few blocks.
4. Within a block, sets are indexed in a prefix tree and probed against it. An oversized block is
   split into partitions, each with a copy of the same pivot. Sets connected to the pivot are in
   one component and need no further comparison with each other; only the remaining sets are
   compared with the rest of the block, tile by tile.

Tasks return a spanning forest, never all pairs. Shingles are compared by 64-bit hashes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    struct,
    xxhash64,
)

from airshed.llm import arrays, words
from airshed.llm.corpus import (
    ROW_KEY,
    filter_by_ids,
    materialize_lookup,
    packed,
    configure_corpus_session,
    row_key,
    sanitized_text,
)
from airshed.llm.prefix_tree import PrefixTree
from airshed.llm.shingle_order import order_shared
from airshed.operators.components import find_connected_components
from airshed.operators.joins import join_group_summary
from airshed.runtime import settings
from airshed.runtime.scratch import ScratchDir, materialize

_SHINGLES_PER_TILE_SET = 2048
_TILE = ["home", "row", "column"]
_MEMBER = ["home", "digest", "size", "shingles", "rarity", "copies", "homes"]


def find_similarity_groups(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    tile_sets: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Shingles are distinct word ``n``-grams, split on ASCII whitespace with A-Z lowercased; a shorter
    text is a single shingle. Rows match if their Jaccard similarity is at least ``threshold``. Text
    that is null or has no words matches nothing. Rows that share an id are compared by their own
    text, so repeated rows count as duplicates. Rows with null ids match like any other, and
    ``component_id`` is null only if every id in the group is null. Empty input gives empty output.

    ``count_links`` adds each row's match count as ``n_links``. This verifies every matching pair,
    so run time is quadratic in the size of a near-duplicate group. ``tile_sets`` is roughly how
    many sets of a block a task processes at once; it does not affect the result.
    """
    groups = _build_groups(docs, n, Fraction(str(threshold)), count_links, tile_sets)
    return groups.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``find_similarity_groups`` group.

    Duplicates are removed with a single anti-join. Only retained rows that have exact duplicates
    need to be shuffled together, and each task deduplicates those locally first.
    """
    groups = _build_groups(docs, n, Fraction(str(threshold))).filter("group_size > 1")
    with ScratchDir(docs.sparkSession) as scratch:
        members = scratch.keep(groups.groupBy("component", "doc_id", *ROW_KEY).count())
        first = F.min(struct(isnull("doc_id"), *ROW_KEY, "count")).alias("first")
        canonical = members.groupBy("component").agg(first).select("first.*")
        drop_keys = members.join(canonical.filter("count = 1"), ROW_KEY, "left_anti")
        drop_keys = materialize_lookup(drop_keys.select(*ROW_KEY))
        repeated_keys = materialize_lookup(
            canonical.filter("count > 1").select(*ROW_KEY)
        )
    rows = packed(docs, *row_key())
    deduplicated = rows.join(repeated_keys, ROW_KEY, "left_semi").dropDuplicates(
        ROW_KEY
    )
    return (
        rows.join(drop_keys, ROW_KEY, "left_anti")
        .unionByName(deduplicated)
        .select("doc.*")
    )


def _build_groups(
    docs: DataFrame,
    n: int,
    threshold: Fraction,
    count_links: bool = False,
    tile_sets: int = 256,
) -> DataFrame:
    """Build similarity groups, including row keys and each matched row's ``component`` and size."""
    if n < 1 or not 0 < threshold <= 1 or threshold.denominator > 10**6:
        raise ValueError(
            "n must be positive, and threshold in (0, 1] with at most six decimals"
        )
    rows, candidate_ids = _prefilter_sets(docs, n, threshold)
    with ScratchDir(docs.sparkSession) as scratch:
        set_stats = scratch.keep(
            rows.filter("size > 0")
            .groupBy("digest")
            .agg(count("*").alias("copies"), F.min("doc_id").alias("first"))
        )
        full_sets = _build_shingle_sets(
            filter_by_ids(docs, candidate_ids), n, 1
        ).dropDuplicates(["digest"])
        members = _members(full_sets, set_stats, threshold, scratch)
        if count_links:
            edges = scratch.keep(
                _search_tiles(_build_tiles(members, members, tile_sets), threshold)
            )
            match_counts = edges.groupBy("digest").agg(
                F.sum("partners").alias("partners")
            )
            set_stats = set_stats.join(match_counts, "digest", "left")
        else:
            edges = _find_spanning_edges(members, threshold, tile_sets, scratch)
        groups = rows.join(
            materialize(_assign_components(set_stats, edges, scratch)), "digest", "left"
        )

    groups = groups.withColumn("component_id", coalesce("component_id", "doc_id"))
    if count_links:
        groups = groups.withColumn(
            "n_links", expr("nvl(copies - 1, 0) + nvl(partners, 0)")
        )
    return groups.withColumnRenamed("size", "n_shingles")


def _prefilter_sets(
    docs: DataFrame, n: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set digest and size, and a representative ``id`` per candidate set.

    The count of unshared shingles in part of the hash range is a lower bound on the full count.
    """
    with ScratchDir(configure_corpus_session(docs.sparkSession)) as scratch:
        share = min(1, 2 * (1 - threshold))
        sets, ordered = _order_shared_shingles(
            _build_shingle_sets(docs, n, share), threshold, scratch
        )
        representatives = ordered.groupBy("digest").agg(F.min("id").alias("id"))
        return materialize(sets.drop("shingles")), materialize_lookup(
            representatives.select("id")
        )


def _members(
    sets: DataFrame, set_stats: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Order each set's shingles and return one row per set and blocking key."""
    ordered = scratch.keep(_order_shared_shingles(sets, threshold, scratch)[1])
    block_keys = _assign_blocking_keys(ordered, threshold).join(
        set_stats.select("digest", "copies"), "digest"
    )
    members = ordered.join(block_keys, "digest").withColumn("home", explode("homes"))
    return scratch.keep(members.select(*_MEMBER))


def _assign_components(
    set_stats: DataFrame, edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the sets in multi-document groups, with ``component_id`` and ``group_size``."""
    labels = find_connected_components(
        edges.selectExpr("digest AS a", "root AS b"), scratch
    )
    set_stats = set_stats.join(
        labels.withColumnRenamed("node", "digest"), "digest", "left"
    )
    set_stats = set_stats.withColumn("component", coalesce("component", "digest"))
    group_stats = set_stats.groupBy("component").agg(
        F.min("first").alias("component_id"), F.sum("copies").alias("group_size")
    )
    return join_group_summary(
        set_stats, group_stats.filter("group_size > 1"), ["component"]
    )


def _build_shingle_sets(docs: DataFrame, n: int, share: Fraction | int) -> DataFrame:
    """Compute each row's set ``digest``, ``size`` and ``shingles``.

    ``shingles`` holds only the hashes in the lowest ``share`` of the hash range.
    """
    max_hash = int((share * (2**64 - 1)) - 2**63)

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            hashes = words.hash_words(pc.ascii_lower(batch["text"]))
            shingles, _, offsets = words.count_values_per_row(
                *words.hash_ngrams(*hashes, n)
            )
            sets = np.split(shingles, offsets[1:-1])
            digests = [
                blake2b(elements, digest_size=16).hexdigest() for elements in sets
            ]
            in_range = shingles <= max_hash
            shingle_lists = arrays.to_list_array(
                shingles[in_range], arrays.lengths_to_offsets(in_range)[offsets]
            )
            yield pa.record_batch(
                [
                    *batch.drop_columns("text").columns,
                    digests,
                    np.diff(offsets),
                    shingle_lists,
                ],
                names=["doc_id", *ROW_KEY, "digest", "size", "shingles"],
            )

    return docs.select(
        col("doc_id").cast("long"), *row_key(), sanitized_text()
    ).mapInArrow(
        shingle_batches,
        "doc_id long, id long, version long, digest string, size long, shingles array<long>",
    )


def _order_shared_shingles(
    sets: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized sets and the ordered shared shingles of the candidate sets."""
    sets, metrics = scratch.measure(sets, total="sum(size(shingles))")
    keyed_sets = sets.withColumn(
        "place", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    return sets, order_shared(
        keyed_sets.filter("size > 0"), metrics["total"] or 0, threshold
    )


def _assign_blocking_keys(ordered: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's blocking keys as ``homes``.

    The key for a shared prefix shingle is the minimum hash of the sets whose prefix contains it.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = f"(size * {numerator} + {denominator - 1}) div {denominator}"
    prefix = f"slice(shingles, 1, int(size(shingles) - {min_overlap} + 1))"
    postings = ordered.selectExpr("digest", f"explode({prefix}) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        F.min(xxhash64("digest")).alias("home"), count("*").alias("n")
    )
    keyed_postings = join_group_summary(
        postings, shingle_stats.filter("n > 1"), ["shingle"]
    )
    return keyed_postings.groupBy("digest").agg(collect_set("home").alias("homes"))


def _num_partitions(tile_sets: int) -> Column:
    """Build an aggregate expression for a block's partition count. Large sets count as several."""
    return expr(
        f"ceil(sum(1 + size(shingles) div {_SHINGLES_PER_TILE_SET}) / {tile_sets})"
    )


def _find_spanning_edges(
    members: DataFrame, threshold: Fraction, tile_sets: int, scratch: ScratchDir
) -> DataFrame:
    """Find enough edges to span the connected components within each block."""
    # A set whose shingles are all common best approximates the original of a duplicate cluster.
    centrality = "struct(size(shingles) - size, substring(rarity, 1, 1), digest)"
    blocks = members.groupBy("home").agg(
        _num_partitions(tile_sets).alias("parts"),
        expr(f"max_by(digest, {centrality}) AS pivot"),
    )
    blocks, metrics = scratch.measure(blocks, crowded="count_if(parts > 1)")
    partition_ids = "if(digest = pivot, sequence(0, parts - 1), array(pmod(xxhash64(digest, home), parts)))"
    tiles = members.join(blocks, "home").selectExpr(
        *_MEMBER,
        f"explode({partition_ids}) AS row",
        "0L AS column",
        "true AS stored",
        "true AS probes",
        "digest = pivot AS pivot",
    )
    local_edges = scratch.keep(_search_tiles(tiles, threshold))
    if not metrics["crowded"]:
        return local_edges

    split_blocks = materialize_lookup(blocks.filter("parts > 1").select("home"))
    split_members = scratch.keep(members.join(split_blocks, "home", "left_semi"))
    resolved = local_edges.filter("settled")
    unresolved = scratch.keep(
        split_members.join(resolved, ["home", "digest"], "left_anti")
    )
    return local_edges.union(
        _search_tiles(_build_tiles(unresolved, split_members, tile_sets), threshold)
    )


def _build_tiles(build_df: DataFrame, probe_df: DataFrame, tile_sets: int) -> DataFrame:
    """Tile each block so that every pair of build and probe sets appears in exactly one tile."""
    rows = build_df.groupBy("home").agg(_num_partitions(tile_sets).alias("rows"))
    columns = probe_df.groupBy("home").agg(_num_partitions(tile_sets).alias("columns"))
    grid = materialize_lookup(rows.join(columns, "home"))

    def assign_tiles(
        members: DataFrame, hash_axis: str, replica_axis: str, is_build: bool
    ) -> DataFrame:
        return members.join(grid, "home").selectExpr(
            *_MEMBER,
            f"pmod(xxhash64(digest, home), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}",
            f"{is_build} AS stored",
            f"{not is_build} AS probes",
            "false AS pivot",
        )

    return assign_tiles(build_df, "row", "column", True).unionByName(
        assign_tiles(probe_df, "column", "row", False)
    )


def _search_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each tile's matched sets with ``root``, the minimum digest in their local component.

    ``settled`` marks sets connected to the pivot. ``partners`` counts the documents that match a
    build-side set. To avoid double counting, a pair counts only under its lowest shared block key.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        digests, nodes = np.unique(tile["digest"].to_numpy(), return_inverse=True)
        block_key = tile["home"][0].as_py()
        doc_counts = tile["copies"].to_numpy()
        lower_keys = [
            [k for k in keys if k < block_key] for keys in tile["homes"].to_pylist()
        ]
        block_masks = defaultdict(lambda: np.zeros(len(tile), bool))
        for member, keys in enumerate(lower_keys):
            for other_key in keys:
                block_masks[other_key][member] = True

        roots = np.arange(len(digests))
        match_counts = np.zeros(len(digests), np.int64)
        for member, matches in _find_similar_members(tile, threshold):
            matches = matches[nodes[matches] != nodes[member]]
            merge_mask = np.zeros(len(digests), bool)
            merge_mask[roots[nodes[np.append(matches, member)]]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
            for other_key in lower_keys[member]:
                matches = matches[~block_masks[other_key][matches]]
            match_counts[nodes[member]] += doc_counts[matches].sum()

        reaches_pivot = np.isin(roots, roots[nodes[tile["pivot"].to_numpy()]])
        columns = [
            np.full(len(digests), block_key),
            digests,
            digests[roots],
            match_counts,
            reaches_pivot,
        ]
        result = pa.table(
            columns, names=["home", "digest", "root", "partners", "settled"]
        )
        return result.filter(reaches_pivot | (np.bincount(roots)[roots] > 1))

    # Repartition explicitly, or Spark would reuse the shuffle on ``home`` and send all of a
    # block's tiles to one task.
    tiles = tiles.repartition(
        settings.get_shuffle_partitions(tiles.sparkSession), *_TILE
    )
    return tiles.groupBy(*_TILE).applyInArrow(
        search_tile,
        "home long, digest string, root string, partners long, settled boolean",
    )


def _find_similar_members(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each build-side row index in the tile with the indices of its matching probe rows."""
    shingles, offsets = arrays.flatten_lists(tile["shingles"])
    order = np.lexsort(
        [shingles, arrays.flatten_bytes(tile["rarity"].combine_chunks())[0]]
    )
    ranks = np.empty_like(order)
    ranks[order] = arrays.offsets_to_row_indices(arrays.run_offsets(shingles[order]))
    sizes = tile["size"].to_numpy()
    tree = PrefixTree()
    for member in np.flatnonzero(tile["stored"].to_numpy()):
        tree.insert(member, ranks[offsets[member] : offsets[member + 1]], sizes[member])
    probes = np.flatnonzero(tile["probes"].to_numpy())
    lengths = np.diff(offsets)[probes]
    elements = ranks[arrays.concat_ranges(offsets[probes], lengths)]
    probe_offsets = arrays.lengths_to_offsets(lengths)
    for member, matches in tree.join(elements, probe_offsets, sizes[probes], threshold):
        yield member, probes[matches]
