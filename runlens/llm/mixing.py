"""Mix sources to target weights in fixed-size word blocks, using only built-in Spark functions.

Each source's documents are concatenated in pseudorandom order and split into blocks. The output is a set of
shards with one slot per block. Every block in a source's quota is assigned to a random shard, so the counts
per shard are multinomial while each source's total is exact. A source's slots, numbered across all shards,
are mapped to block indexes by a new permutation for each epoch (pass over the source), and joined to the
blocks on that index. Blocks are therefore sampled without replacement within an epoch.

Only document and block metadata is shuffled until ``build_mixed_blocks`` or ``build_mixed_documents`` joins
in the text.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.sql import exprs, let, literal, quoted
from runlens.llm.words import WHITESPACE, WORD, word_count
from runlens.operators.ordering import with_row_number
from runlens.operators.salting import broadcast_if_small, join_lookup_table
from runlens.sources.workspace import repartition_across_cores, stage

_ROW_KEY = "xxhash64(doc_id, source, source IS NULL, text)"
# Null-safe join key: unlike the source name, it also matches when the source is null.
_SOURCE_KEY = "xxhash64(source, source IS NULL)"
_ROWS_PER_BUCKET = 100_000
_REPEATS_PER_CHUNK = 10_000
_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a weighted mix of documents.

    ``sources`` has ``source``, ``source_size`` and ``target``. ``documents`` has one row per input row, with
    ``doc_id``, ``source`` and ``size``. ``pieces`` maps document spans to the output: ``length`` words of
    ``doc_id``, from word ``start``, are sampled in ``epoch`` and placed at word ``offset`` of the block at
    ``shard`` and ``slot``. ``row_key`` and ``copy`` join spans to their document, even with null ids or
    duplicate rows.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def measure(docs: DataFrame) -> DataFrame:
    """Compute and stage the word count, ``size``, of each row of ``docs`` (``doc_id``, ``source``, ``text``)."""
    keys = exprs(f"{_ROW_KEY} AS row_key", f"{_SOURCE_KEY} AS source_key")
    return stage(
        docs.select("doc_id", "source", word_count("text").alias("size"), *keys)
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Mix the documents returned by ``measure`` according to ``weights``, which has one ``weight`` per ``source``.

    The mix has ``share`` times the word count of the corpus. Each source is capped at ``max_epochs`` times its
    word count, and the excess is redistributed by weight. Each source contributes its target, rounded to a
    whole word.

    A null source is treated like any other. Sources without a positive weight or without words contribute
    nothing, nor do null or empty texts. Duplicate rows are separate documents. The result depends only on the
    rows and the ``seed``, not on row order or partitioning.
    """
    if min(block_words, shard_blocks) < 1 or min(share, max_epochs) < 0:
        raise ValueError(
            "blocks and shards must not be empty, and share and max_epochs must not be negative"
        )
    sources = stage(_compute_source_targets(sizes, weights, share, max_epochs))
    n_rows, n_words = sources.selectExpr(
        "coalesce(sum(n_rows), 0)", "coalesce(sum(quota), 0)"
    ).first()
    n_shards = max(1, -(-n_words // (block_words * shard_blocks)))
    documents = _explode_copies(stage(_assign_word_offsets(sizes, n_rows, seed)))

    blocks = documents.filter("size > 0").withColumn(
        "block",
        F.expr(
            f"explode(sequence(position div {block_words}, (position + size - 1) div {block_words}))"
        ),
    )
    block_start = f"block * {block_words}"
    spans = blocks.join(
        _assign_slots(sources, n_shards, block_words, seed), ["source_key", "block"]
    ).selectExpr(
        "shard",
        "slot",
        f"greatest(position - {block_start}, 0) AS offset",
        "source",
        "epoch",
        "block",
        "doc_id",
        f"greatest({block_start} - position, 0) AS start",
        f"least(position + size, {block_start} + slot_words) - greatest(position, {block_start}) AS length",
        "row_key",
        "copy",
    )
    return Mix(sources, documents, spans.filter("length > 0"))


def count_sampled_words(mix: Mix) -> DataFrame:
    """Count the words sampled from each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the sampled word count) and ``source``.
    """
    sampled_counts = mix.pieces.groupBy("row_key", "copy").agg(
        F.sum("length").alias("taken")
    )
    targets = mix.sources.select("source_key", "source_size", "target")
    documents = join_lookup_table(
        mix.documents, targets, ["source_key"], "row_key, copy"
    )
    return documents.join(sampled_counts, ["row_key", "copy"], "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def build_mixed_blocks(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the blocks of a ``mix`` of ``docs``, with one row per ``shard`` and ``slot``.

    Each row has the block's ``source``, ``epoch``, ``n_words``, ordered ``doc_ids`` and ``text``, which has one
    line of single-spaced words per document. ``docs`` must be the DataFrame that was passed to ``measure``.
    """
    span_expr = "struct(shard, slot, epoch, offset, start, length)"
    doc_spans = mix.pieces.groupBy("row_key", "copy").agg(
        F.expr(f"collect_list({span_expr}) AS parts")
    )
    lines_expr = _slice_words_expr(
        WORD, "struct(part, array_join(chosen, ' ') AS line)"
    )
    spans = _join_documents(docs, mix, doc_spans).selectExpr(
        "doc.doc_id", "doc.source", f"inline_outer({lines_expr})"
    )
    blocks = spans.groupBy("part.shard", "part.slot", "source", "part.epoch").agg(
        *exprs(
            "sum(part.length) AS n_words",
            "sort_array(collect_list(struct(part.offset, doc_id, line))) AS lines",
        )
    )
    return blocks.selectExpr(
        "* EXCEPT (lines)",
        "lines.doc_id AS doc_ids",
        r"array_join(lines.line, '\n') AS text",
    )


def build_mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of ``docs`` once per epoch in which ``mix`` samples any of its words.

    If a source's last epoch samples only some blocks of a document, ``text`` contains only the sampled words.
    ``docs`` must be the DataFrame that was passed to ``measure``.
    """
    doc_spans = mix.pieces.groupBy("row_key", "copy", "epoch").agg(
        *exprs(
            "sum(length) AS taken",
            "sort_array(collect_list(struct(start, length))) AS parts",
        )
    )
    doc_spans = doc_spans.join(
        mix.documents.select("row_key", "copy", "size"), ["row_key", "copy"]
    )
    text_expr = f"if(taken = size, doc.text, array_join(flatten({_slice_words_expr(f'{WORD}{WHITESPACE}*', 'chosen')}), '')) AS text"
    return _join_documents(docs, mix, doc_spans).selectExpr(
        *(
            text_expr if name == "text" else f"doc.{quoted(name)}"
            for name in docs.columns
        )
    )


def permute_index(index: str, size: str, key: str) -> str:
    """Return SQL for the position of ``index`` in a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which needs no lookup table and works for any size.
    """
    partner_expr = f"pmod(pmod(xxhash64({key}, turn), {size}) - here, {size})"
    swap_expr = let(
        "there",
        partner_expr,
        f"if(xxhash64({key}, turn, greatest(here, there)) < 0, there, here)",
    )
    return f"aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), (here, turn) -> {swap_expr})"


def _join_documents(docs: DataFrame, mix: Mix, doc_spans: DataFrame) -> DataFrame:
    """Join each row of ``doc_spans`` to its row of ``docs``, added as the struct ``doc``.

    Rows with the same id, source and text are numbered first, which preserves each row's other columns and
    avoids skewed join keys.
    """
    keyed_docs = docs.selectExpr(f"{_ROW_KEY} AS row_key", "struct(*) AS doc")
    duplicate_keys = stage(mix.documents.filter("copy = 1").select("row_key"))
    if duplicate_keys.isEmpty():
        return keyed_docs.join(doc_spans, "row_key")
    unique_docs, duplicates = (
        keyed_docs.join(broadcast_if_small(duplicate_keys), "row_key", how)
        for how in ("anti", "semi")
    )
    duplicates = stage(
        duplicates.selectExpr(
            "*",
            "xxhash64(string(doc)) AS lot",
            "monotonically_increasing_id() AS serial",
        )
    )
    numbered = with_row_number(duplicates, ["row_key"], ["lot", "serial"]).selectExpr(
        *keyed_docs.columns, "position - 1 AS copy"
    )
    return (
        unique_docs.selectExpr("*", "0L AS copy")
        .union(numbered)
        .join(doc_spans, ["row_key", "copy"])
    )


def _slice_words_expr(word_pattern: str, result_expr: str) -> str:
    """Return SQL that evaluates ``result_expr`` for each ``part`` of ``parts``.

    Within ``result_expr``, ``chosen`` is bound to that part's slice of the words of ``doc.text``.
    """
    words_expr = f"regexp_extract_all(doc.text, {literal(word_pattern)}, 0)"
    part_expr = let(
        "chosen", "slice(words, int(part.start + 1), int(part.length))", result_expr
    )
    return let("words", words_expr, f"transform(parts, part -> {part_expr})")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Each source is filled to a common level of words per unit weight, or to its cap if that is lower. With sources
    sorted by cap per weight, assuming that all preceding sources are capped gives a lower bound on the level.
    The maximum of these bounds is the level itself.
    """
    totals = sizes.groupBy("source_key", "source").agg(
        *exprs("sum(size) AS source_size", "count(*) AS n_rows")
    )
    weighted = totals.join(
        weights.selectExpr(f"{_SOURCE_KEY} AS source_key", "weight"),
        "source_key",
        "left",
    )
    capped = weighted.selectExpr(
        "* EXCEPT (weight)",
        "greatest(double(weight), 0D) AS weight",
        f"if(weight > 0, {max_epochs}D * source_size, 0D) AS cap",
    )
    window_spec = "ORDER BY try_divide(cap, weight) {0}, source_key {0} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    remaining_expr = f"{float(share)}D * sum(source_size) OVER () - (sum(cap) OVER ({window_spec.format('ASC')}) - cap)"
    level_expr = (
        f"try_divide({remaining_expr}, sum(weight) OVER ({window_spec.format('DESC')}))"
    )
    return (
        capped.selectExpr("*", f"{level_expr} AS level")
        .selectExpr("*", "least(cap, weight * max(level) OVER ()) AS target")
        .selectExpr("* EXCEPT (level, cap)", "bigint(round(target)) AS quota")
    )


def _assign_word_offsets(sizes: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Return each distinct row with its ``copies`` and ``position``, its word offset in the hash-ordered source.

    Rows are bucketed by the leading bits of the hash, so no window partition spans a whole source's documents.
    """
    bucket_bits = max(8, (n_rows // _ROWS_PER_BUCKET).bit_length())
    bucketed = sizes.selectExpr("*", f"xxhash64(row_key, {seed}L) AS lot").selectExpr(
        "*", f"shiftright(lot, {64 - bucket_bits}) AS stretch"
    )
    bucket_sizes = bucketed.groupBy("source_key", "stretch").agg(
        F.sum("size").alias("words")
    )
    bucket_offsets = bucket_sizes.selectExpr(
        "source_key",
        "stretch",
        "sum(words) OVER (PARTITION BY source_key ORDER BY stretch) - words AS before",
    )
    preceding_window = (
        Window.partitionBy("source_key", "stretch")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.groupBy(*bucketed.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("in_stretch", F.expr("sum(size * copies)").over(preceding_window))
        .join(broadcast_if_small(stage(bucket_offsets)), ["source_key", "stretch"])
        .selectExpr(
            *sizes.columns, "copies", "before + coalesce(in_stretch, 0) AS position"
        )
    )


def _explode_copies(distinct_docs: DataFrame) -> DataFrame:
    """Explode the staged ``distinct_docs`` into one row per ``copy``, numbered from 0, at consecutive offsets."""
    extra_copies = stage(
        _explode_range(
            distinct_docs.filter("copies > 1"),
            "row_key",
            "copy",
            first=1,
            last="copies - 1",
        )
    )
    copies = distinct_docs.selectExpr("*", "0L AS copy").unionByName(extra_copies)
    return copies.withColumn("position", F.expr("position + copy * size")).drop(
        "copies"
    )


def _explode_range(
    df: DataFrame, key: str, index_col: str, first: int, last: str
) -> DataFrame:
    """Repeat each row with ``index_col`` from ``first`` to ``last``, spreading a large ``key`` across tasks."""
    batches = df.selectExpr(
        "*", f"explode(sequence({first}L, {last}, {_REPEATS_PER_CHUNK}L)) AS batch"
    )
    range_expr = f"sequence(batch, least(batch + {_REPEATS_PER_CHUNK - 1}, {last}))"
    return repartition_across_cores(batches, key, "batch").selectExpr(
        "* EXCEPT (batch)", f"explode({range_expr}) AS {index_col}"
    )


def _count_blocks_per_shard(
    sources: DataFrame, n_shards: int, block_words: int, seed: int
) -> DataFrame:
    """Assign each block in a source's quota to a random shard, and return the ``count`` per source and shard."""
    draws = _explode_range(
        sources, "source_key", "draw", first=0, last=f"(quota - 1) div {block_words}"
    )
    shard = F.expr(f"pmod(xxhash64(source_key, {seed}L, draw), {n_shards}) AS shard")
    return draws.groupBy("source_key", "source_size", "quota", shard).count()


def _assign_slots(
    sources: DataFrame, n_shards: int, block_words: int, seed: int
) -> DataFrame:
    """Return one staged row per ``shard`` and ``slot``, with its source, ``epoch``, ``block`` and ``slot_words``.

    A source's partial block comes last in each full epoch, and its final slot is truncated to meet the quota.
    """
    epoch_words = (
        f"((source_size + {block_words - 1}) div {block_words} * {block_words})"
    )
    padded = sources.filter("quota > 0").withColumn(
        "quota",
        F.expr(
            f"quota div greatest(source_size, 1) * {epoch_words} + quota % greatest(source_size, 1)"
        ),
    )
    counts = _count_blocks_per_shard(padded, n_shards, block_words, seed).selectExpr(
        "*", "sum(count) OVER (PARTITION BY source_key ORDER BY shard) AS drawn"
    )
    draws = repartition_across_cores(counts, "shard").selectExpr(
        "*", "explode(sequence(drawn - count, drawn - 1)) AS draw"
    )
    draws_with_epoch = draws.selectExpr(
        "*",
        f"draw * {block_words} div {epoch_words} AS epoch",
        f"draw * {block_words} % {epoch_words} div {block_words} AS step",
        f"source_size div {block_words} AS full_blocks",
    )
    block_expr = permute_index("step", "full_blocks", f"source_key, {seed}L, epoch")
    slot_order = f"xxhash64(draw, {seed}L, source_key), source_key, draw"
    slots = draws_with_epoch.selectExpr(
        "shard",
        f"row_number() OVER (PARTITION BY shard ORDER BY {slot_order}) - 1 AS slot",
        "source_key",
        "epoch",
        f"if(step < full_blocks, {block_expr}, step) AS block",
        f"least(quota - draw * {block_words}, {block_words}) AS slot_words",
    )
    # Stage the slots so the planner sees their real size. Otherwise it would estimate it from the small
    # sources table and broadcast them.
    return stage(slots)
