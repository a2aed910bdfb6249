import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import queries, repeats
from airshed.llm.arrays import flatten_bytes
from airshed.llm.repeats import remove_repeats
from airshed.llm.run_length_index import RunLengthIndex, concat_passages
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    same_rows,
)


def brute_force_repeated_spans(rows, length):
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(c[i : i + length]) for c in contents for i in range(len(c) - length + 1)
    )
    for (doc_id, _), content in zip(rows, contents):
        spans = []
        for i in range(len(content) - length + 1):
            if window_counts[hash(content[i : i + length])] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + length))
        deduplicated = bytearray(content)
        for start, end in reversed(spans):
            del deduplicated[start:end]
        yield doc_id, len(content), spans, bytes(deduplicated)


def removed(spark, rows, length, **options):
    results = remove_repeats(documents(spark, rows), length, **options).collect()
    return [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in results
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00", max_size=40), min_size=1, max_size=5))
def test_index_stores_bwt_runs_and_finds_longest_non_self_match(passages):
    symbols, _ = concat_passages(*flatten_bytes(pa.array(passages)))
    index = RunLengthIndex.build(symbols)
    text = symbols.tolist()
    suffix_array = sorted(range(len(text)), key=lambda i: text[i:])
    runs = [
        (head, list(run)) for head, run in groupby(suffix_array, lambda i: text[i - 1])
    ]
    stored_runs = zip(
        index.heads, index.lengths, index.first_samples, index.last_samples
    )
    assert list(stored_runs) == [
        (head, len(run), run[0], run[-1]) for head, run in runs
    ]
    longest_match_lengths = [
        max(
            (len(commonprefix([text[i:], text[j:]])) for j in suffix_array if j != i),
            default=0,
        )
        for i in range(len(text))
    ]
    assert (
        np.maximum(*index.matching_statistics(symbols)).tolist()
        == longest_match_lengths
    )


@pytest.mark.parametrize("crowd", [4, 48, 256])
def test_matches_brute_force_regardless_of_split_threshold(spark, crowd):
    base = generate_text(1, 300)
    passage = generate_text(2, 30)
    texts = [apply_random_edits(base, seed, 4) for seed in range(25)] + [base] * 12
    texts += [
        f"{generate_text(100 + n, n)} {passage} {generate_text(200 + n % 30, 25)}"
        for n in range(40)
    ]
    texts += [generate_text(300 + n, 10) + " la" * (20 + 7 * n) for n in range(12)]
    rows = [*enumerate(texts), *make_edge_case_rows(30_000), (77, "z" * 150_000)]
    assert same_rows(
        removed(spark, rows, 100, crowd=crowd), brute_force_repeated_spans(rows, 100)
    )


@pytest.mark.parametrize("length", [1, 12])
def test_short_windows_over_a_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("abé", k=rng.randrange(200)))) for n in range(60)]
    rows.append((60, "q"))
    assert same_rows(
        removed(spark, rows, length, crowd=16), brute_force_repeated_spans(rows, length)
    )


def test_match_requires_minimum_length_within_one_document(spark):
    shared = generate_text(5, 200).replace("é", "e")
    rows = [
        (1, f"1{shared[:399]}2"),
        (2, f"3{shared[:399]}"),
        (3, "2 goes on like the first"),
    ]
    rows += [(4, f"5{shared[500:900]}6"), (5, f"7{shared[500:900]}8")]
    spans_by_doc = {doc_id: spans for doc_id, _, spans, _ in removed(spark, rows, 400)}
    assert spans_by_doc == {1: [], 2: [], 3: [], 4: [(1, 401)], 5: [(1, 401)]}


def test_handles_empty_input(spark):
    assert removed(spark, [], 400) == []


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.001/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeated_spans(
            list(zip(table["doc_id"], table["text"])), 400
        )
    ]
    result_df = queries.repeat_removal(spark, str(sample_data / "sf0.001"))
    assert same_rows(result_df.collect(), expected)


def test_heavily_duplicated_rows_do_not_cause_shard_skew(spark, monkeypatch):
    original_route, shard_sizes = repeats._route, []

    def spy_route(*args):
        passages_df = original_route(*args)
        shard_sizes.extend(
            row["count"] for row in passages_df.groupBy("home").count().collect()
        )
        return passages_df

    monkeypatch.setattr(repeats, "_route", spy_route)
    duplicate_rows = [(None, generate_text(1, 100)), (7, generate_text(2, 100))]
    unique_rows = [(None, "a"), (7, generate_text(3, 100))]
    result_df = remove_repeats(
        documents(spark, duplicate_rows * 2000 + unique_rows)
    ).select("doc_id", "kept")
    expected = [(None, b""), (7, b"")] * 2000 + [
        (n, text.encode()) for n, text in unique_rows
    ]
    assert same_rows(
        [(row.doc_id, bytes(row.kept)) for row in result_df.collect()], expected
    )
    assert max(shard_sizes) <= 48
