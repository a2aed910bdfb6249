"""Queries with a ``(spark, data_dir)`` signature that run each operator on its full input table.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` Parquet
tables. Large outputs are reduced to digests so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from airshed.llm.corpus import in_fold, read_table
from airshed.llm.decontamination import detect_contamination
from airshed.llm.jaccard import find_similarity_groups
from airshed.llm.language import fit_language_model, identify_language
from airshed.llm.neighbours import find_nearest_neighbours
from airshed.llm.piece_codec import encode
from airshed.llm.pseudonyms import pseudonymize
from airshed.llm.quality import fit_quality_model, score_quality
from airshed.llm.repeats import remove_repeats
from airshed.llm.rule_ensemble import RuleEnsemble
from airshed.llm.secret_scan import BASE_RULES, find_secrets
from airshed.llm.token_counts import count_tokens
from airshed.llm.vocabulary import Vocabulary

QUALITY_THRESHOLD = 0.3
PSEUDONYM_SECRET = "spark.airshed.pseudonymSecret"
_QUALITY_TEST_FOLD = (5, 0)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base kinds.

    Spans cover the full match. ``value_sha256`` hashes only the spans of the secret values,
    excluding the names they are assigned to.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def to_value_span(finding: Column) -> Column:
        return struct(
            finding["value_start"].alias("start"),
            array_position(lit(base_kinds), finding["kind"]),
            finding["kind"].alias("kind"),
            finding["value_end"].alias("end"),
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    value_spans = sort_array(transform(filter_findings(*base_kinds), to_value_span))
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        sha2(format_spans(value_spans), 256).alias("value_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or edited."""
    docs = read_table(spark, data_dir, "documents")
    return detect_contamination(docs, read_table(spark, data_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and summarize the result for each document."""
    return remove_repeats(read_table(spark, data_dir, "documents"), 400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its SentencePiece ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode(docs, Vocabulary.load(), round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(replace(replace(to_json(ids), '['), ']'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return find_similarity_groups(
        read_table(spark, data_dir, "documents"), n=4, threshold=0.85
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    return count_tokens(read_table(spark, data_dir, "documents"), Vocabulary.load())


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labelled documents, holding out 20% for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*_QUALITY_TEST_FOLD))
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the 20% marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*_QUALITY_TEST_FOLD)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, quality_model(spark, data_dir))
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms.

    The key is read from the ``PSEUDONYM_SECRET`` session config. If unset, a hardcoded trial key is
    used, so anyone with access to this source can reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_SECRET, "trial")
    pseudonymized = pseudonymize(read_table(spark, data_dir, "documents"), key)
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(kinds)) AS n_replaced", "kinds"
    )
