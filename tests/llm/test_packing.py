import os
import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runlens.llm import queries
from runlens.llm.arrays import ArrayMemoizer
from runlens.llm.packing import pack_documents
from runlens.llm.tokenizing import Encoder
from tests.llm.corpus import documents, make_edge_case_rows, random_text
from tests.support.compare import assert_same_rows, collect_records

FRAGMENTS = [
    *" \n\t\r.,'1aZé×ßΣ΢я雪🎲 \u0085 　\x1c\x00",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name: str = queries.TOKENIZER_FILE) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(tokenizer_file(name)), Encoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8")
    )


def pieces(rows, max_length: int):
    for doc_id, text in rows:
        token_ids = [*both()[0].encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(token_ids), np.array(
                token_ids[start : start + length], "<u4"
            ).tobytes()
            start += length


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = both(name)
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_memoizer_clears_cache_when_full():
    memoizer = ArrayMemoizer(max_bytes=100)
    cache_misses = []

    def double_values(values):
        cache_misses.extend(values.to_pylist())
        return pa.array(2 * values.to_numpy())

    for values in ([1, 2, 1], [2, 3], list(range(20)), [1]):
        assert memoizer.apply(double_values, pa.array(values)).to_pylist() == [
            2 * value for value in values
        ]
    assert cache_misses == [1, 2, 3, 0, *range(4, 20), 1]


def test_packs_each_token_once_and_batches_sequences_by_length(spark):
    rng = random.Random(0)
    rows = [
        *enumerate(random_text(rng, size) for size in (*range(40), 100_000)),
        *make_edge_case_rows(),
    ]
    packed_df = pack_documents(
        documents(spark, rows),
        tokenizer_file(),
        end_id=0,
        max_length=16,
        batch_tokens=64,
    )
    assert_same_rows(packed_df.drop("sequence_id", "batch"), pieces(rows, 16))

    sequences = sorted(
        collect_records(packed_df.drop("ids")), key=lambda row: row["sequence_id"]
    )
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    length_counts = Counter(row["length"] for row in sequences)
    expected = [
        (length, rank * length // 64)
        for length in (16, 8, 4, 2, 1)
        for rank in range(length_counts[length])
    ]
    assert [(row["length"], row["batch"]) for row in sequences] == expected


def test_job_returns_checksum_for_each_sequence(spark, sample_folder, sample_rows):
    expected = [
        (*metadata[:3], zlib.crc32(token_bytes), metadata[3], 0)
        for *metadata, token_bytes in pieces(sample_rows, 1024)
    ]
    assert_same_rows(
        queries.packed_sequences(spark, sample_folder).drop("sequence_id", "batch"),
        expected,
    )


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            documents(spark, []), tokenizer_file(), end_id=0, max_length=1000
        )
