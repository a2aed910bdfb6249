"""An inverted trigram index, and translation of regular expressions into Boolean index queries.

Trigrams are lowercased ASCII. Queries may return false positives but never false negatives.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
)

from airshed.llm import arrays
from airshed.llm.corpus import doc_join_key, configure_corpus_session, sanitized_text

SEGMENT_IDS = 1024
_MAX_VARIANTS = 8


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: tuple["Query | str", ...] = ()

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        parts = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*parts)


MATCH_ALL = Query(needs_all=True)


def regex_to_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that matches the ASCII-mode pattern."""
    return _analyze_sequence(syntax.parse(pattern, re.ASCII))[1]


def build_postings(
    docs: DataFrame, allowed_trigrams: set[str] | None = None
) -> DataFrame:
    """Build a posting list of document ``ids`` per ``trigram`` and id range ``segment``.

    Segments bound the size of each list, however frequent a trigram or id is. ``allowed_trigrams``
    restricts the index to the trigrams that will be queried. Omit it to build a full index that can
    be stored and reused for any rule.
    """
    allowed_codes = (
        None
        if allowed_trigrams is None
        else [int.from_bytes(t.encode(), "little") for t in allowed_trigrams]
    )

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_allowed = np.zeros((256, 256, 256), bool)
        is_allowed[:128, :128, :128] = allowed_codes is None
        is_allowed.put(allowed_codes or [], True)
        for batch in arrays.slice_batches(batches):
            data, offsets = arrays.flatten_bytes(pc.ascii_lower(batch["text"]))
            codes = (arrays.pack_uint64_windows(data)[:-1] & 0xFFFFFF).view(np.int64)
            hits = np.flatnonzero(is_allowed.take(codes))
            rows = np.searchsorted(offsets, hits, side="right") - 1
            unique_ids, inverse = np.unique(batch["id"].to_numpy(), return_inverse=True)
            entries = np.unique(
                (codes[hits] << 32 | inverse[rows])[hits + 3 <= offsets[rows + 1]]
            )
            codes, ids = entries >> 32, unique_ids[entries & 0xFFFFFFFF]
            posting_offsets = arrays.run_offsets(codes, ids // SEGMENT_IDS)
            trigram_bytes = [
                code.to_bytes(3, "little")
                for code in codes[posting_offsets[:-1]].tolist()
            ]
            yield pa.record_batch(
                {
                    "trigram": pa.array(trigram_bytes, pa.string()),
                    "segment": ids[posting_offsets[:-1]] // SEGMENT_IDS,
                    "ids": arrays.to_list_array(ids, posting_offsets),
                }
            )

    configure_corpus_session(docs.sparkSession)
    partial_postings = docs.select(doc_join_key(), sanitized_text()).mapInArrow(
        index_batches, "trigram string, segment long, ids array<long>"
    )
    merged_ids = sort_array(array_distinct(flatten(collect_set("ids"))))
    return partial_postings.groupBy("trigram", "segment").agg(merged_ids.alias("ids"))


def find_candidates(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each ``id`` that satisfies any query, with the matching query ids in ``numbers``."""

    def get_matching_ids(term: Query | str) -> Column:
        if isinstance(term, str):
            return coalesce(
                try_element_at("lists", lit(term)), array().cast("array<long>")
            )
        return reduce(
            array_intersect if term.needs_all else array_union,
            map(get_matching_ids, term.terms),
        )

    postings = index.filter(
        col("trigram").isin(sorted(Query(True, (*queries.values(),)).trigrams()))
    )
    ids_by_trigram = map_from_entries(collect_list(struct("trigram", "ids"))).alias(
        "lists"
    )
    results = [
        struct(lit(query_id), get_matching_ids(query))
        for query_id, query in queries.items()
    ]
    return (
        postings.groupBy("segment")
        .agg(ids_by_trigram)
        .select(
            inline(array(*results).cast("array<struct<number: int, ids: array<long>>>"))
        )
        .select("number", explode("ids").alias("id"))
        .groupBy("id")
        .agg(collect_set("number").alias("numbers"))
    )


# Analysis of a subpattern: the exact strings it matches (None unless few), and its trigram query.
_RegexInfo = tuple[set[str] | None, Query]


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    variants, required, is_exact = {""}, [], True
    for node in nodes:
        node_variants, query = _analyze_node(*node)
        if node_variants and len(variants) * len(node_variants) <= _MAX_VARIANTS:
            variants = {
                prefix + suffix for prefix in variants for suffix in node_variants
            }
        else:
            required += [_variants_to_query(variants), query]
            variants, is_exact = node_variants or {""}, False
    return variants if is_exact else None, _combine_queries(
        True, [*required, _variants_to_query(variants)]
    )


def _analyze_node(opcode: int, operand) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL if operand < 128:
            return {chr(operand).lower()}, MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}, MATCH_ALL
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in operand])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.SUBPATTERN if not operand[1] & re.UNICODE:
            return _analyze_sequence(operand[3])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = operand
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation(
                    [_analyze_sequence(body), _analyze_sequence([])]
                )
            return None, _analyze_sequence(body)[1] if min_repeats else MATCH_ALL
    return None, MATCH_ALL


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    variants, queries = zip(*branches)
    return set().union(*variants) if all(variants) else None, _combine_queries(
        False, queries
    )


def _variants_to_query(variants: set[str]) -> Query:
    variant_trigrams = [
        [text[i : i + 3] for i in range(len(text) - 2)] for text in sorted(variants)
    ]
    return _combine_queries(
        False, [_combine_queries(True, trigrams) for trigrams in variant_trigrams]
    )


def _combine_queries(needs_all: bool, terms: Iterable[Query | str]) -> Query:
    terms = list(dict.fromkeys(terms))
    if MATCH_ALL in terms and not needs_all:
        return MATCH_ALL
    terms = [term for term in terms if term != MATCH_ALL]
    if len(terms) == 1 and isinstance(terms[0], Query):
        return terms[0]
    return Query(needs_all, tuple(terms))
