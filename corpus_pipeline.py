"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds ``documents``,
``labels`` and ``benchmark`` as Parquet. Every stage except the last preserves its input columns.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from airshed.llm.corpus import read_table
from airshed.llm.decontamination import decontaminate
from airshed.llm.jaccard import drop_near_duplicates
from airshed.llm.piece_codec import encode
from airshed.llm.quality import filter_quality
from airshed.llm.queries import QUALITY_THRESHOLD, quality_model
from airshed.llm.secret_scan import redact_secrets
from airshed.llm.vocabulary import Vocabulary
from airshed.runtime.scratch import ScratchDir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier for ``sf_dir``; ``docs`` need no labels."""
    return filter_quality(docs, quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` if present."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, SentencePiece ``ids`` and token count ``n_tokens``.

    ``decoded_sha256`` is the digest of the text after an encode/decode round trip.
    """
    return encode(docs, Vocabulary.load(), round_trip=True).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_leaks),
    ("secrets", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents, materializing each result in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchDir(spark)
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
