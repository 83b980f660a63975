"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "tö", "vi", "ña", "be", "dra", "pol"]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "score",
    "label",
    "matches",
    "n_tokens",
    "start",
    "turn",
    "block_id",
    "wins",
    "a.b",
    "spans",
]


def words(n_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    ]


def prose(n_words: int, seed: object) -> str:
    return " ".join(words(n_words, seed))


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    edited_words = text.split()
    for index, word in zip(
        rng.sample(range(len(edited_words)), n_edits), words(n_edits, seed)
    ):
        edited_words[index] = word
    return " ".join(edited_words)


def make_edge_case_rows(long_text_words: int = 30_000) -> Rows:
    """Return rows covering null and duplicate IDs, duplicate rows, and null, empty, blank, Unicode and long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "one"),
        (904, "Ünï çödé 漢字 😀 no break é İ \x00 <|endoftext|> it's"),
        (905, prose(long_text_words, "long")),
        (906, "x" * 3000),
        (907, prose(60, "twice")),
        (907, prose(60, "twice")),
        (908, prose(50, "first")),
        (908, prose(50, "second")),
        (None, prose(40, "unnamed")),
        (None, None),
        (-(2**63), prose(10, "least")),
        (2**63 - 1, prose(10, "greatest")),
    ]


def documents(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra, partly null columns named after ``CONFLICTING_COLUMN_NAMES``."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES),
        ]
    )
    extended_rows = [
        (*row, *(name if row[0] else None for name in CONFLICTING_COLUMN_NAMES))
        for row in rows
    ]
    return spark.createDataFrame(extended_rows, schema).coalesce(partitions)


def read_document_rows(data_dir: str) -> Rows:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sorted_tuples(rows: object) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
