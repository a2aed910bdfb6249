"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "an ble ch de er fo gi ha in jo ku ly me nt ou pa qui re st tion ul vo wh zé".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "id version doc score spans ids offset size digest component words stats a.b".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_words = [generate_text(rng.getrandbits(30), 1)]
        words[index : index + 1] = rng.choice(
            [new_words, [], [words[index], *new_words]]
        )
    return " ".join(words)


def make_edge_case_rows(
    long_text_length: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, duplicates, and one id with two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (None, generate_text(901, 90)),
        (None, None),
        (9004, generate_text(902, 90)),
        (9004, generate_text(902, 90)),
        (9005, generate_text(903, 90)),
        (9005, generate_text(904, 90)),
        (-9006, "ÄÖ 漢字 🙂 \x00 a\u0301 ▁x"),
        (9007, generate_text(905, long_text_length)),
        (9008, "z" * long_text_length),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a ``(doc_id, text, ...)`` DataFrame with a few partitions and conflicting columns."""
    df = spark.createDataFrame(
        rows, "doc_id long, text string" + extra_schema
    ).coalesce(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def same_rows(actual: list, expected: list) -> bool:
    assert sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, map(tuple, expected))
    )
    return True
