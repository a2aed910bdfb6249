from hashlib import sha256

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from airshed.llm import corpus
from airshed.llm.piece_codec import decode
from airshed.llm.vocabulary import Vocabulary
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    same_rows,
)

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = [(n, generate_text(n, 120)) for n in range(40)]
# The low-quality text and the credential are synthetic test data.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 120).replace(" ", "### ")) for n in range(40, 60)
]
DUPLICATE_DOCS = [
    (60, CLEAN_DOCS[0][1]),
    (61, apply_random_edits(CLEAN_DOCS[1][1], 0, 1)),
]
CONTAMINATED_DOC = (
    62,
    f"{generate_text(62, 60)} {apply_random_edits(BENCHMARK_ITEM, 0, 2)} {generate_text(63, 60)}",
)
DOC_WITH_SECRET = (63, f"{generate_text(64, 120)} password=made-up-1")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n < 40)) for n in range(5, 55)]
    tables = {
        "documents": documents(
            spark,
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
                DOC_WITH_SECRET,
            ],
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize("broadcast", [True, False])
def test_pipeline_applies_all_stages(spark, folder, broadcast, monkeypatch, request):
    if not broadcast:
        monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", -1)
        request.getfixturevalue("as_if_large")
    decoded_df = decode(corpus_pipeline.run(spark, folder), Vocabulary.load())
    assert same_rows(
        decoded_df.collect(),
        [*CLEAN_DOCS, (63, DOC_WITH_SECRET[1].replace("made-up-1", "<SECRET>"))],
    )


def test_redaction_updates_n_chars(spark, folder):
    docs = documents(spark, [DOC_WITH_SECRET]).withColumn(
        "n_chars", length("text").cast("long")
    )
    (row,) = corpus_pipeline.redact(spark, docs, folder).collect()
    assert row.n_chars == len(row.text) == len(DOC_WITH_SECRET[1]) - 1


def test_tokenize_adds_sha256_of_decoded_text(spark, folder):
    rows = [CLEAN_DOCS[0], (1, "ÄÖ 漢字 🙂"), (2, None), (3, "a▁b")]
    decoded = [CLEAN_DOCS[0][1], "ÄÖ 漢字 🙂", "", "a b"]
    tokenized_df = corpus_pipeline.tokenize(spark, documents(spark, rows), folder)
    expected = [
        (n, sha256(text.encode()).hexdigest()) for n, text in enumerate(decoded)
    ]
    assert same_rows(
        tokenized_df.select("doc_id", "decoded_sha256").collect(), expected
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_stages_preserve_edge_case_rows_and_extra_columns(spark, folder, rows):
    docs = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, folder)
        assert result_df.dtypes == docs.dtypes
        docs = spark.createDataFrame(result_df.toArrow())
    assert same_rows(
        docs.collect(), documents(spark, list(dict.fromkeys(rows))).collect()
    )
    assert corpus_pipeline.tokenize(spark, docs, folder).count() == docs.count()


def test_unlabelled_batch_is_filtered_with_model_trained_on_corpus(spark, folder):
    clean_doc, low_quality_doc = (1000, generate_text(1000, 120)), (
        1001,
        generate_text(1001, 120).replace(" ", "### "),
    )
    filtered_df = corpus_pipeline.keep_quality(
        spark, documents(spark, [clean_doc, low_quality_doc]), folder
    )
    assert same_rows(filtered_df.select("doc_id", "text").collect(), [clean_doc])
