from itertools import cycle, product

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import queries
from airshed.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    detect_contamination,
    decontaminate,
)
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    same_rows,
)

BENCHMARK_ITEMS = [
    (1, generate_text(1, 40)),
    (2, generate_text(2, 200)),
    (3, "of the of the " + generate_text(3, 20)),
]
BENCHMARK_ITEMS += [(4, "天地玄黄宇宙")]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if a == b else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=20)] * 2)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


def test_detects_only_verbatim_edited_and_partial_copies(spark):
    item = BENCHMARK_ITEMS[0][1]
    long_item_words = BENCHMARK_ITEMS[1][1].split()
    every_fourth_replaced = " ".join(
        "other" if i % 4 == 3 else w for i, w in enumerate(item.split())
    )
    contaminated_texts = {
        1: item,
        2: item.upper().replace(" ", ",” "),
        3: apply_random_edits(item, 0, 6),
        4: every_fourth_replaced,
        5: " ".join(long_item_words[50:65]),
        6: "甲天地玄黄宇宙乙",
    }
    clean_texts = {10: " ".join(long_item_words[50:58]), 11: "of the " * 300}
    clean_texts[12] = " ".join(sorted(item.split()))
    passages = (contaminated_texts | clean_texts).items()
    rows = [
        (n, f"{generate_text(n + 50, 300)} {text} {generate_text(n + 90, 300)}")
        for n, text in passages
    ]
    rows += [*make_edge_case_rows(), (7, f"{generate_text(7, 200_000)} {item}")]
    actual = detect_contamination(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()

    assert len(actual) == len(rows)
    flagged_by_id = {row.doc_id: row for row in actual if row.contaminated}
    matched_item_ids = {n: row.item_id for n, row in flagged_by_id.items()}
    assert matched_item_ids == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 4, 7: 1}
    assert (
        flagged_by_id[1][1:] == flagged_by_id[2][1:] == (True, 1, 1, 80, 1.0, 300, 340)
    )
    assert flagged_by_id[3].score == best_alignment_score(
        item.split(), dict(rows)[3].split()
    )


def test_handles_widespread_contamination_edge_case_items_and_duplicate_ids(spark):
    item = BENCHMARK_ITEMS[0][1]
    other_item = generate_text(8, 30)
    items = [
        (1, item),
        (1, item),
        (0, item),
        (None, other_item),
        (5, None),
        (6, ""),
        (7, "?"),
    ]
    clean_rows = [(0, generate_text(9, 50)), (None, generate_text(10, 50)), (500, None)]
    docs = documents(
        spark, [*((n, item) for n in range(300)), (None, other_item), *clean_rows]
    )
    actual = (
        detect_contamination(docs, benchmark(spark, items))
        .filter("contaminated")
        .collect()
    )
    assert len(actual) == 301
    assert {(row.n_items, row.item_id) for row in actual} == {(2, 0), (1, None)}
    decontaminated_df = decontaminate(docs, benchmark(spark, items))
    assert same_rows(
        decontaminated_df.collect(), documents(spark, clean_rows).collect()
    )


def test_detects_excerpt_shared_by_a_third_of_documents(spark):
    item = generate_text(30, 60)
    excerpt = " ".join(item.split()[16:29])
    rows = [
        (n, f"{generate_text(n + 100, 20)} {'' if n % 3 else excerpt}")
        for n in range(300)
    ]
    docs = documents(spark, rows)
    benchmark_df = benchmark(spark, [(1, item)])
    actual = detect_contamination(docs, benchmark_df).filter("contaminated").collect()
    assert len(actual) == 100
    assert {(row.doc_id % 3, row.score, row.start, row.end) for row in actual} == {
        (0, 26, 20, 33)
    }
    assert decontaminate(docs, benchmark_df).count() == 200


def test_periodic_edits_match_brute_force_alignment(spark):
    # Templates for synthetic edited copies: keep, replace, delete or append to each word.
    edit_templates = {"k": "{}", "r": "other", "d": "", "a": "{} other"}
    patterns = [
        "kkr",
        "kkd",
        "ka",
        "a",
        "kr",
        "kd",
        "kkrr",
        "kkrrr",
        "krr",
        "akd",
        "ar",
    ]
    items = [
        (size, generate_text(size + 200, size)) for size in (3, 5, 9, 15, 26, 49, 60)
    ]
    rows, expected = [], []
    for n, ((_, item), pattern) in enumerate(product(items, patterns)):
        edited_text = " ".join(
            edit_templates[op].format(w) for op, w in zip(cycle(pattern), item.split())
        )
        rows.append((n, f"{'before ' * (490 + 3 * n)} {edited_text} {'after ' * 200}"))
        for size, text in items:
            score = int(best_alignment_score(text.split(), edited_text.split()))
            if score >= min(MATCH * size, MATCH * 13, max(MATCH * 5, size)):
                expected.append((n, size, score))
    actual = detect_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).filter("contaminated")
    actual = actual.select("doc_id", "item_id", "score").collect()
    assert len(actual) == len(expected) > 0
    assert same_rows(actual, expected)


def test_one_or_two_word_item_matches_only_entire_document(spark):
    rows = list(enumerate(["Yes!", "no way", "yes yes", "there is no way", "way no"]))
    result_df = detect_contamination(
        documents(spark, rows), benchmark(spark, [(1, "yes"), (2, "No way.")])
    )
    contaminated_df = result_df.filter("contaminated").select("doc_id", "item_id")
    assert same_rows(contaminated_df.collect(), [(0, 1), (1, 2)])


def test_detects_any_excerpt_of_long_item_with_bounded_alignments(spark):
    item_words = generate_text(20, 50_003).split()
    excerpts = [
        item_words[:13],
        item_words[250:263],
        item_words[-13:],
        item_words,
        item_words[900:908],
        [BENCHMARK_ITEMS[0][1]],
    ]
    rows = [
        (n, " ".join(["before", *words, "after"])) for n, words in enumerate(excerpts)
    ]
    benchmark_df = benchmark(spark, [*BENCHMARK_ITEMS, (9, " ".join(item_words))])
    actual = sorted(
        detect_contamination(documents(spark, rows), benchmark_df).collect()
    )
    assert [(row.n_items, row.item_id, row.score // MATCH) for row in actual] == [
        *[(1, 9, 13)] * 3,
        (1, 9, 256),
        (0, None, 0),
        (1, 1, 40),
    ]


def test_empty_tables(spark):
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    actual = detect_contamination(
        documents(spark, [(1, "a b c")]), benchmark(spark, [])
    ).collect()
    assert same_rows(actual, [(1, False, 0, None, 0, 0.0, None, None)])


def test_query_detects_contamination_in_sample_data(spark, sample_data):
    items = pq.read_table(sample_data / "sf0.01/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist()
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    contaminated_df = queries.benchmark_leaks(
        spark, str(sample_data / "sf0.01")
    ).filter("contaminated")
    flagged_ids = {row.doc_id for row in contaminated_df.collect()}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < len(docs) / 10
    )
