"""Remove passages that occur more than once in a corpus.

Recompression assigns every window of words an anchor of high-level symbols, shared by identical windows. If an
anchor occurs once in the corpus, all its windows are unique, which rules out most of the text with one short key
per several words. The remaining candidate windows are partitioned by anchor and compared by 64-bit fingerprints
of the full window. The text itself is shuffled once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.sql import exprs
from runlens.llm.arrays import (
    sizes_to_offsets,
    range_mask,
    from_binary,
    group_sums,
    run_offsets,
    slice_batches,
    to_binary,
)
from runlens.llm.lone_keys import KeyOccurrences, find_unique_key_positions
from runlens.llm.recompression import window_anchors
from runlens.llm.words import Words, hash_windows
from runlens.sources.workspace import stage

# Each ``places`` entry encodes a range of windows: their count in this many low bits, the start in the text above.
_COUNT_BITS = 16
_BYTES_PER_WORD = 6
# Maximum number of hot keys (fingerprints of the most duplicated rows) to broadcast.
_HOT_KEY_ROWS = 100_000


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every span of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document, and duplicates are detected on the original
    input. Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text``, and
    ``removed``, the spans as word positions ``start`` and ``end`` (exclusive). Whitespace after a span is removed too.

    A null text is treated as empty, and a text shorter than a window is unchanged. Windows in duplicate rows count
    as repeated. Ids may be null or duplicated, and other columns are ignored.
    """
    if not 1 <= window < 1 << _COUNT_BITS:
        raise ValueError(f"window must be from 1 to {(1 << _COUNT_BITS) - 1} words")

    def extract_anchors(batch: pa.RecordBatch) -> KeyOccurrences:
        words = Words.of(batch["text"])
        positions, anchors = window_anchors(words.hashes(), window)
        window_starts = words.window_starts(window)
        run_bounds = run_offsets(positions[window_starts])
        starts = window_starts[run_bounds[:-1]]
        return _build_occurrences(
            batch, words, anchors[starts], anchors[starts], starts, np.diff(run_bounds)
        )

    def extract_candidates(batch: pa.RecordBatch) -> KeyOccurrences:
        words = Words.of(batch["text"])
        batch = batch.filter(
            np.diff(
                np.searchsorted(
                    _find_candidate_windows(batch, words, window), words.bounds
                )
            )
            > 0
        )
        words = Words.of(batch["text"])
        hashes = words.hashes()
        starts = _find_candidate_windows(batch, words, window)
        _, anchors = window_anchors(hashes, window)
        return _build_occurrences(
            batch,
            words,
            hash_windows(hashes, window)[starts],
            anchors[starts],
            starts,
            1,
        )

    def remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _remove_candidate_windows(batch, window)
            for batch in slice_batches(batches, "text")
        )

    texts = docs.selectExpr(
        "CAST(doc_id AS bigint)", "text", "xxhash64(doc_id, text) AS owner"
    )
    stats = stage(
        texts.groupBy("owner").agg(
            *exprs("count(*) AS copies", "sum(octet_length(text)) AS bytes")
        )
    )
    n_rows, n_windows = stats.selectExpr(
        "nvl(sum(copies), 0)", f"nvl(sum(bytes), 0) div {_BYTES_PER_WORD}"
    ).first()
    # Duplicate rows have no unique windows, so hot keys skip the joins to avoid skew. Their windows are still counted.
    regular, hot = _split_by_owner(
        texts,
        stats.filter(F.col("copies") > max(1, n_rows // _HOT_KEY_ROWS)).select("owner"),
    )
    hot = hot.withColumn("places", F.lit(b""))

    unique_anchors = find_unique_key_positions(
        texts, extract_anchors, 2 * n_windows // (window // 3 + 2), np.uint32
    )
    screened = regular.join(unique_anchors, "owner", "left")
    unique_windows = find_unique_key_positions(
        screened.unionByName(hot), extract_candidates, n_windows
    )
    unique_positions = F.expr("concat(coalesce(places, X''), coalesce(verified, X''))")
    return (
        screened.join(
            unique_windows.withColumnRenamed("places", "verified"), "owner", "left"
        )
        .select("doc_id", "text", unique_positions.alias("places"))
        .unionByName(hot.drop("owner"))
        .mapInArrow(
            remove_passages,
            "doc_id bigint, n_words bigint, n_removed bigint, text string, "
            "removed array<struct<start: bigint, end: bigint>>",
        )
    )


def _split_by_owner(texts: DataFrame, owners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``texts`` into (unmatched, matched) rows against ``owners``, which must be small enough to broadcast."""
    if owners.isEmpty():
        return texts, texts.filter("false")
    return texts.join(F.broadcast(owners), "owner", "anti"), texts.join(
        F.broadcast(owners), "owner", "semi"
    )


def _build_occurrences(
    batch: pa.RecordBatch,
    words: Words,
    keys: np.ndarray,
    partition_keys: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray | int,
) -> KeyOccurrences:
    """Build key occurrences, each covering ``counts`` consecutive windows from its word index in ``starts``."""
    text_idx = words.texts()[starts]
    positions = (starts - words.bounds[text_idx]) << _COUNT_BITS | counts
    return KeyOccurrences(
        keys, partition_keys, batch["owner"].to_numpy()[text_idx], positions
    )


def _find_candidate_windows(
    batch: pa.RecordBatch, words: Words, window: int
) -> np.ndarray:
    """Return the starting word index of each window that the ``places`` column does not mark as unique."""
    positions, offsets = from_binary(batch["places"].fill_null(b""), np.int64)
    starts = np.repeat(words.bounds[:-1], np.diff(offsets)) + (positions >> _COUNT_BITS)
    is_unique = range_mask(
        starts, starts + positions % (1 << _COUNT_BITS), len(words.starts)
    )
    window_starts = words.window_starts(window)
    return window_starts[~is_unique[window_starts]]


def _remove_candidate_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    dup_starts = _find_candidate_windows(batch, words, window)
    text_idx = words.texts()
    is_removed = range_mask(dup_starts, dup_starts + window, len(text_idx))
    run_bounds = run_offsets(is_removed, text_idx)
    starts = run_bounds[:-1][is_removed[run_bounds[:-1]]]
    ends = run_bounds[1:][is_removed[run_bounds[:-1]]]
    row_idx = text_idx[starts]
    span_bounds = np.searchsorted(starts, words.bounds)

    text_ends = words.text_bounds[1:] - 1
    start_bytes = words.starts[starts]
    end_bytes = np.where(
        ends < words.bounds[row_idx + 1],
        words.starts.take(ends, mode="clip"),
        text_ends[row_idx],
    )
    byte_bounds = np.concatenate(
        ([0], np.column_stack([start_bytes, end_bytes]).ravel(), [len(words.data)])
    )
    keep_mask = np.repeat(
        np.arange(len(byte_bounds) - 1) % 2 == 0, np.diff(byte_bounds)
    )
    keep_mask[text_ends] = False
    sizes = (
        text_ends
        - words.text_bounds[:-1]
        - group_sums(end_bytes - start_bytes, span_bounds)
    )

    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[row_idx], ends - words.bounds[row_idx]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": group_sums(ends - starts, span_bounds),
            "text": to_binary(words.data[keep_mask], sizes_to_offsets(sizes)).view(
                pa.string()
            ),
            "removed": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
        }
    )
