import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import jaccard, queries
from airshed.llm.arrays import lengths_to_offsets
from airshed.llm.jaccard import drop_near_duplicates, find_similarity_groups
from airshed.llm.prefix_tree import PrefixTree
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    same_rows,
)


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_components(rows, n, threshold_pct):
    """Yield each row's id, shingle count, connected component id and degree."""
    shingle_sets = [shingles(text, n) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    for (doc_id, _), shingle_set, component, degree in zip(
        rows, shingle_sets, components, degrees
    ):
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield doc_id, len(shingle_set), min(ids, default=None), degree


def make_near_duplicate_rows():
    """Build a near-duplicate cluster with outliers, an edit chain, copies and a shared passage."""
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    chain = [generate_text(3, 150)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    texts = (
        [apply_random_edits(base, seed, 1 + seed % 5) for seed in range(90)]
        + chain
        + [generate_text(4, 50)] * 20
    )
    texts += [f"{generate_text(100 + n, n % 12)} {passage}" for n in range(40)]
    texts += [
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a a",
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (9009, apply_random_edits(generate_text(905, 60_000), 0, 50)),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_prefix_tree_join_matches_brute_force(sets, threshold):
    tree = PrefixTree()
    sizes = np.array([len(elements) for elements in sets])
    paths = [np.array(sorted(elements)) for elements in sets]
    for set_id, path in enumerate(paths):
        tree.insert(set_id, path, len(path))
    matches = tree.join(
        np.concatenate(paths), lengths_to_offsets(sizes), sizes, threshold
    )
    assert {(a, b) for a, probes in matches for b in probes} == {
        (a, b)
        for a, set_a in enumerate(sets)
        for b, set_b in enumerate(sets)
        if len(set_a & set_b) >= threshold * len(set_a | set_b)
    }


@pytest.mark.parametrize(
    ("tile_sets", "count_links"), [(256, False), (8, False), (8, True)]
)
def test_matches_brute_force_regardless_of_tile_size(spark, tile_sets, count_links):
    rows = make_near_duplicate_rows()
    groups_df = find_similarity_groups(
        documents(spark, rows), 4, 0.85, count_links, tile_sets
    )
    assert same_rows(
        groups_df.collect(),
        [row[: 3 + count_links] for row in brute_force_components(rows, 4, 85)],
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    rows = [(1, make_text("a", 100)), (2, make_text("a", 85)), (3, make_text("b", 100))]
    rows.append((4, make_text("b", 84)))
    actual = find_similarity_groups(documents(spark, rows), 4, 0.85).collect()
    assert same_rows(actual, [(1, 100, 1), (2, 85, 1), (3, 100, 3), (4, 84, 4)])


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    text_c = generate_text(3, 200)
    expected = [
        (3, apply_random_edits(text_a, 0, 1)),
        (5, text_b),
        (None, text_c),
        (8, None),
        (9, None),
    ]
    docs = documents(
        spark, [(5, text_a), (None, text_a), (5, text_b), (None, text_c), *expected]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert same_rows(deduplicated_df.collect(), documents(spark, expected).collect())


def test_identical_rows_get_distinct_keys_and_are_deduplicated(spark, monkeypatch):
    original_order_shared = jaccard.order_shared
    distinct_key_counts = []

    def order_shared_spy(sets_df, *args):
        distinct_key_counts.append(sets_df.select("place").distinct().count())
        return original_order_shared(sets_df, *args)

    monkeypatch.setattr(jaccard, "order_shared", order_shared_spy)
    rows = [
        (None, generate_text(1, 50)),
        (4, generate_text(2, 50)),
        (5, generate_text(2, 50)),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows * 1000))
    assert same_rows(deduplicated_df.collect(), documents(spark, rows[:2]).collect())
    assert distinct_key_counts[0] == 3000


def test_empty_input(spark):
    assert find_similarity_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.01/documents.parquet").to_pydict()
    expected = brute_force_components(list(zip(table["doc_id"], table["text"])), 4, 85)
    actual = queries.jaccard_groups(spark, str(sample_data / "sf0.01")).collect()
    assert same_rows(actual, [row[:3] for row in expected])
