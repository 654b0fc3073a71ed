"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.sources.workspace import create_local_dataframe

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "version",
    "start",
    "spans",
    "node",
    "batch",
    "digest",
    "col",
    "given",
    "_0",
    "odd.name",
)


def make_random_text(
    rng: Random, n_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def apply_word_edits(rng: Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = make_random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_corpus(seed: int, n_copies: int = 25) -> list[Document]:
    """Build a corpus of edge cases.

    Covers exact and near duplicates, shared passages, long and periodic texts, null and blank texts, and null and
    duplicate ids.
    """
    rng = Random(seed)
    common_text = make_random_text(rng, 90)
    passage = make_random_text(rng, 70)
    long_text = make_random_text(rng, 2600)
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        "One",
        "two words",
        passage,
        long_text,
        apply_word_edits(rng, long_text, 6),
        common_text,
        common_text,
    ]
    texts += [
        apply_word_edits(rng, common_text, rng.randint(1, 5)) for _ in range(n_copies)
    ]
    texts += [
        f"{make_random_text(rng, rng.randint(0, 30))}\n{passage} {make_random_text(rng, 9)}"
        for _ in range(6)
    ]
    texts += [make_random_text(rng, rng.randint(1, 80)) for _ in range(15)]
    texts += [
        "la " * 130,
        "ti " + "la " * 70 + "do",
        "x" * 5000,
        "x" * 120,
        "日本語の文。\0" * 40,
        "の文。\0日本語" * 25,
    ]
    texts += [
        passage.replace(" ", " \t"),
        f"{make_random_text(rng, 60)} " * 2,
        long_text[9000:12000],
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    duplicate_id_text = make_random_text(rng, 64)
    return [
        *rows,
        rows[5],
        (500, duplicate_id_text),
        (500, duplicate_id_text + " more"),
        (501, passage),
        (501, passage),
        (None, common_text),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], *conflicting_columns: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, the passthrough columns and any ``conflicting_columns``."""
    docs_df = create_local_dataframe(spark, rows, "doc_id long, text string")
    return docs_df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*PASSTHROUGH_COLUMNS, *conflicting_columns)
        ),
    )


def collect_results(df: DataFrame, *columns: str) -> Counter:
    """Collect a multiset of ``(doc_id, text, *columns)``, asserting that the passthrough columns are unchanged."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == "mine" for row in rows for name in PASSTHROUGH_COLUMNS)
    return Counter(
        to_hashable([row[name] for name in ("doc_id", "text", *columns)])
        for row in rows
    )
