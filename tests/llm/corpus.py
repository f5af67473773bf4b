"""Synthetic test documents and reference implementations of the operators' shared helpers."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from runlens.sources.sinks import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size row_key owner node component places count rank task score statistics doc bucket `a.b`".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "words two",
    "no break wide\x1cspace \x00 nul",
    "É é 🎲 雪\r\n\r\nÉ é 🎲 雪\r\n",
    "again " * 90,
    "tick tock " * 45,
    "x" * 5000,
]

_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, num_words: int, vocabulary: int = 3000) -> str:
    """Generate a text of ``num_words`` random words, each with two or more syllables."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]

    def make_word(word_id: int) -> str:
        return (
            syllables[word_id % 65]
            + syllables[word_id // 65 % 65]
            + "n" * (word_id // 65**2)
        )

    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = random_text(
            rng, rng.randrange(2), vocabulary=2
        ).split()
    return " ".join(tokens)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return ``EDGE_CASE_TEXTS`` with IDs, plus a duplicate row, a duplicate ID and two rows with null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate_text = random_text(random.Random(first_id), 60)
    return [
        *rows,
        (-7, duplicate_text),
        (-7, duplicate_text),
        (-7, "the same id with another text"),
        (None, "no id"),
        (None, None),
    ]


def documents(spark, rows, schema: str = "doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def write_data_folder(folder: Path, **tables) -> str:
    """Write the tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=False)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)
