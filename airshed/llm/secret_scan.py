"""Credential detection and redaction, using a trigram index to prefilter texts for each rule."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from airshed.llm import arrays, trigrams
from airshed.llm.corpus import doc_join_key, materialize_lookup, packed, sanitized_text

PLACEHOLDER = "<SECRET>"
_POSITION_FIELDS = ("start", "end", "value_start", "value_end")
_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string()} | dict.fromkeys(_POSITION_FIELDS, pa.int64()))
)


@dataclass(frozen=True)
class Rule:
    """An ASCII-mode regex whose ``group`` captures a secret of at least ``min_length`` chars."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of widely used credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([A-Za-z0-9+/=\r\n]+)",
        16,
        1,
    ),
    Rule("repository_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
    Rule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]+)", 16, 1),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@<>]+)@", 3, 1),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, the leftmost non-overlapping matches per rule.

    A finding contains its ``kind``, the ``start`` and exclusive ``end`` of the match, and the
    ``value_start`` and ``value_end`` of the secret, all in code points. Findings are sorted by
    start, then by rule order. Null or empty texts have no findings. Rows are scanned independently,
    even when ids are duplicated or null. Empty input produces empty output.

    A rule runs only on texts that satisfy its trigram query, or on all texts if it has no required
    trigram. ``index`` may be the stored output of ``trigrams.build_postings`` for these documents.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            findings = pa.array(
                [matches for _, matches in _verify_candidates(batch, rules, unindexed)],
                _FINDINGS_TYPE,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "findings": findings})

    candidates, unindexed = _find_candidate_rules(docs, rules, index)
    df = docs.select(col("doc_id").cast("long"), doc_join_key(), sanitized_text())
    position_ddl = ", ".join(f"{name}: long" for name in _POSITION_FIELDS)
    return df.join(candidates, "id", "left").mapInArrow(
        scan_batches,
        f"doc_id long, findings array<struct<kind: string, {position_ddl}>>",
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace each secret detected by ``find_secrets`` with ``PLACEHOLDER``.

    Overlapping secrets are merged into one placeholder. All rows are kept and null texts stay null.
    """

    def redact_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            redacted_texts = [
                _redact_text(*result)
                for result in _verify_candidates(batch, rules, unindexed)
            ]
            yield pa.record_batch(
                {"doc": batch["doc"], "changed": pa.array(redacted_texts, pa.string())}
            )

    candidates, unindexed = _find_candidate_rules(docs, rules, index)
    df = packed(docs, doc_join_key(), sanitized_text()).join(candidates, "id", "left")
    df = df.mapInArrow(
        redact_batches, StructType([df.schema["doc"]]).add("changed", "string")
    )
    redacted_doc = col("doc").withField("text", coalesce("changed", "doc.text"))
    return df.select(redacted_doc.alias("doc")).select("doc.*")


def _find_candidate_rules(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> tuple[DataFrame, list[int]]:
    """Return the candidate rule ids per document id, and the ids of rules to run on every text."""
    queries = {
        rule_id: trigrams.regex_to_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed = {
        rule_id: query
        for rule_id, query in queries.items()
        if query != trigrams.MATCH_ALL
    }
    if index is None:
        index = trigrams.build_postings(
            docs, {t for query in indexed.values() for t in query.trigrams()}
        )
    return materialize_lookup(trigrams.find_candidates(index, indexed)), sorted(
        queries.keys() - indexed.keys()
    )


def _verify_candidates(
    batch: pa.RecordBatch, rules: Sequence[Rule], unindexed: list[int]
) -> Iterator[tuple[str, list[tuple]]]:
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    for text, rule_ids in zip(batch["text"].to_pylist(), batch["numbers"].to_pylist()):
        findings = []
        for rule_id in sorted([*unindexed, *(rule_ids or ())]):
            rule = rules[rule_id]
            for match in patterns[rule_id].finditer(text):
                start, end = match.span(rule.group)
                if end - start >= rule.min_length:
                    findings.append((rule.kind, *match.span(), start, end))
        yield text, sorted(findings, key=lambda finding: finding[1])


def _redact_text(text: str, findings: list[tuple]) -> str | None:
    """Return the redacted text, or ``None`` if it contains no secrets."""
    parts, cursor = [], 0
    for start, end in sorted(finding[3:] for finding in findings):
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None
