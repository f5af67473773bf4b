"""Pack documents into training sequences by decomposing their lengths into powers of two.

A document of 1,300 tokens is split into sequences of 1,024, 256, 16 and 4 tokens. Sequences are bucketed by
length and each batch is drawn from one bucket, so no sequence spans two documents or needs padding. The tokens
are written once; only the sequence counts per task and bucket are shuffled.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from runlens.llm.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    concat_ranges,
    releasing_memory,
    slice_batches,
    to_binary,
)
from runlens.llm.tokenizing import Encoder
from runlens.llm.words import sanitize_utf8
from runlens.operators.salting import broadcast_if_small
from runlens.sources.workspace import stage

_SEQUENCE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, task bigint, rank bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 1024,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the token ids into sequences, longest first.

    Returns one row per sequence: ``doc_id``, ``start`` (token offset in the document), ``length`` (also the bucket
    key), ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``batch``. Sequence
    ids are consecutive from 0, ordered by descending length and then by input partition. Within a bucket, every
    ``batch`` except the last holds ``batch_tokens`` tokens. ``tokenizer_file`` is read where the application is
    submitted.

    A null or empty text yields only the end id. Duplicate rows are packed independently, ``doc_id`` may be null,
    and other columns are ignored.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < max_length
        or batch_tokens % max_length
    ):
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    @releasing_memory
    def split_into_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        bucket_totals = np.zeros_like(bucket_lengths)
        for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            doc_tokens = np.diff(offsets) + 1
            # One row per document and one column per bucket: the binary decomposition of the document's length.
            counts = doc_tokens[:, None] // bucket_lengths
            counts[:, 1:] %= 2
            doc_idx, bucket_idx = np.divmod(
                np.repeat(np.arange(counts.size), counts.ravel()), len(bucket_lengths)
            )
            sequence_offsets = sizes_to_offsets(bucket_lengths[bucket_idx])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": sequence_offsets[:-1]
                    - sizes_to_offsets(doc_tokens)[doc_idx],
                    "length": bucket_lengths[bucket_idx],
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary(ids, sequence_offsets),
                    "task": np.full(len(doc_idx), TaskContext.get().partitionId()),
                    "rank": concat_ranges(
                        (bucket_totals + counts.cumsum(axis=0) - counts).ravel(),
                        counts.ravel(),
                    ),
                }
            )
            bucket_totals += counts.sum(axis=0)

    texts = docs.select(
        docs["doc_id"].cast("bigint"), sanitize_utf8("text").alias("text")
    )
    chunks = stage(texts.mapInArrow(split_into_sequences, _SEQUENCE_SCHEMA))
    return chunks.join(
        broadcast_if_small(stage(_compute_sequence_offsets(chunks))), ["length", "task"]
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        "first_id + rank AS sequence_id",
        f"(first_rank + rank) * length div {batch_tokens} AS batch",
    )


def _compute_sequence_offsets(chunks: DataFrame) -> DataFrame:
    """Compute the starting sequence offset of each (bucket, task) pair, within the bucket and globally."""
    counts = chunks.groupBy("length", "task").count()
    return counts.selectExpr(
        "length",
        "task",
        "sum(count) OVER (PARTITION BY length ORDER BY task) - count AS first_rank",
        "sum(count) OVER (ORDER BY length DESC, task) - count AS first_id",
    )
