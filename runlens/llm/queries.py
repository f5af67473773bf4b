"""Corpus jobs. Each applies one operator, with its production settings, to full tables in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``embeddings`` (``vec_id``, ``embedding``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.sql import literal
from runlens.llm.labelled import assign_fold
from runlens.llm.language_model import score_documents, train_language_model
from runlens.llm.mixing import Mix, measure, mix_sources, count_sampled_words
from runlens.llm.near_duplicates import near_duplicate_groups
from runlens.llm.neighbours import build_index, nearest_neighbours
from runlens.llm.packing import pack_documents
from runlens.llm.quality import apply_quality_rules, learn_quality_rules
from runlens.llm.repeated_passages import remove_repeated_passages
from runlens.llm.secret_scan import BASE_KINDS, find_secrets
from runlens.llm.site_templates import extract_articles, find_templates
from runlens.llm.toxicity import score_toxicity, train_toxicity_model
from runlens.llm.words import WHITESPACE
from runlens.sources.tables import read_table

__all__ = [
    "embedding_neighbours",
    "language_model_scores",
    "near_duplicate_components",
    "packed_sequences",
    "page_articles",
    "passage_removals",
    "quality_verdicts",
    "secret_findings",
    "source_mix",
    "toxicity_scores",
]

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return read_table(spark, source, "documents", spread_by="doc_id")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels for model evaluation."""
    docs = read_documents(spark, source)
    held_out = assign_fold(5).eqNullSafe(0)
    model = train_toxicity_model(
        docs, read_table(spark, source, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        F.expr("int(toxicity >= 0.5) AS predicted"),
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a connected component, linking those that share 85% of their four-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, source), shingle_words=4, similarity=0.85
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, source, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words sampled from each document by the weighted source mix."""
    return count_sampled_words(build_weighted_mix(read_documents(spark, source)))


def build_weighted_mix(docs: DataFrame) -> Mix:
    """Build a corpus-sized mix weighted by ``SOURCE_WEIGHTS``, with at most three epochs per source."""
    sizes = measure(docs)
    index = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(SOURCE_WEIGHTS)}"
    )
    weights = (
        sizes.select("source")
        .distinct()
        .selectExpr("source", f"array{SOURCE_WEIGHTS}[{index}] AS weight")
    )
    return mix_sources(sizes, weights, share=1.0, max_epochs=3)


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """List the secrets in each document as ``kind:start:end``, with counts and a digest of the base findings."""

    def format_spans(findings: str) -> str:
        return f"array_join(transform({findings}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_findings = (
        f"filter(secrets, s -> s.kind IN ({', '.join(map(literal, BASE_KINDS))}))"
    )
    return find_secrets(
        read_documents(spark, source).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans(base_findings)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document against the fixed thresholds and the rules learned from the quality labels."""
    stat_names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    docs = read_documents(spark, source).select("doc_id", "text")
    results = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, source, "labels"))
    )
    return results.select(
        "doc_id",
        *(f"statistics.{name}" for name in stat_names),
        "base_failed",
        "kept",
        "rule",
    )


def packed_sequences(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """List the packed sequences, each with a checksum of its token ids."""
    return build_training_sequences(read_documents(spark, source), tokenizer_dir).drop(
        "ids"
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into sequences of up to 1,024 tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunk_columns = "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    sequences = pack_documents(docs, tokenizer_file, end_id=0, max_length=1024)
    return sequences.selectExpr(
        *chunk_columns, "sequence_id", "0L AS offset", "batch", "ids"
    )


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the article from every page, removing its host's templates."""
    pages = read_table(spark, source, "pages", spread_by="page_id")
    return extract_articles(pages, find_templates(pages)).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(char_length(text)) AS n_chars",
        "n_template_blocks",
    )


def passage_removals(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in duplicated 35-word windows, and compute a digest of the remaining words."""
    single_spaced = F.trim(
        F.regexp_replace("text", rf"{WHITESPACE}{{2,}}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_documents(spark, source), window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on six of seven folds."""
    docs = read_documents(spark, source)
    held_out = assign_fold(7).eqNullSafe(2)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
