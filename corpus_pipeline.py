"""Turn raw documents into training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the last preserve
their input columns. Each result is materialized to shared storage before the next stage reads it, so losing an
executor never recomputes an earlier stage. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.mixing import build_mixed_documents
from runlens.llm.near_duplicates import drop_near_duplicates
from runlens.llm.quality import apply_quality_rules, learn_quality_rules
from runlens.llm.queries import (
    read_documents,
    build_training_sequences,
    build_weighted_mix,
)
from runlens.llm.secret_scan import redact_secrets
from runlens.sources.tables import read_table
from runlens.sources.workspace import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Filter documents with quality rules learned from the ``labels`` table. Null and empty texts are dropped."""
    rules = learn_quality_rules(docs, read_table(spark, source, "labels"))
    return (
        apply_quality_rules(docs.selectExpr("text", "struct(*) AS doc"), rules)
        .filter("kept")
        .select("doc.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def redact_credentials(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Redact secrets without dropping rows. Texts with no secrets are unchanged."""
    return _refresh_n_chars(redact_secrets(docs))


def mix_by_weight(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Repeat, truncate or drop documents so that each source meets its target. Repeated documents keep their ids."""
    return _refresh_n_chars(build_mixed_documents(docs, build_weighted_mix(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Split each row's tokens into sequences with power-of-two lengths."""
    return build_training_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_credentials),
    ("source_mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``source`` and return the packed sequences."""
    docs = read_documents(spark, source)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, source))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, since the text may have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
