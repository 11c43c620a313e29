"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "distance",
    "vector",
    "cohort",
    "words",
    "n_words",
    "ids",
    "n_tokens",
    "n_bytes",
    "giant",
    "chunk",
    "piece",
    "start",
    "length",
    "offset",
    "row",
    "node",
    "group",
    "tokens",
    "fingerprint",
    "class_id",
    "span",
    "seen",
    "other",
    "n_removed",
    "version",
    "anchor",
    "cuts",
    "shard",
    "count",
    "toxic",
    "held_out",
    "rank",
    "place",
)

_SYLLABLES = [
    "ka",
    "to",
    "mi",
    "ren",
    "sol",
    "e",
    "qua",
    "vi",
    "lun",
    "ö",
    "da",
    "ist",
    "ne",
    "pha",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text averaging about nine words per sentence and four sentences per line."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" \n,.") + "."


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, blanks, unusual characters, very long texts and words, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "one"),
        (5, "ÄÖ Straße x   漢字のテキスト 🙂🙂  \x00 <|endoftext|> it's   \n\n  end "),
        (6, "z" * 70_000),
        (7, generate_text(7, 12_000)),
        (8, "la " * 3_000),
        (9, generate_text(9, 80)),
        (9, generate_text(9, 80)),
        (10, generate_text(10, 70)),
        (10, generate_text(9, 80)),
        (None, generate_text(9, 80)),
        (-(2**63), generate_text(11, 60)),
        (2**63 - 1, generate_text(11, 60)),
    ]


def make_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, adding columns to expose name collisions."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})
    )


def read_stored_rows(
    data_dir: str, table: str = "documents", column: str = "text"
) -> list[tuple]:
    """Read ``doc_id`` and the given column from a test data table."""
    return [
        (row["doc_id"], row[column])
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )
