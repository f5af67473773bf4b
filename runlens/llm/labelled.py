"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_fold(n_folds: int) -> Column:
    """Assign each row a fold from 0 to ``n_folds - 1`` by the CRC32 of its ``doc_id``; null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, per_class: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for at most ``per_class`` ids of each class.

    ``labels`` has ``doc_id`` and a 0/1 column named by ``label_column``. The ids with the lowest hashes are
    selected, so the sample is deterministic. Null ids, null labels and ids with conflicting labels are ignored.
    If an id has several texts, the greatest in code point order is kept.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("boolean").alias("label")
    ).dropna()
    consensus = valid_labels.groupBy("doc_id").agg(
        F.expr("if(min(label) = max(label), min(label), NULL) AS label")
    )
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    positive, negative = (
        consensus.filter(cond).orderBy(*sort_keys).limit(per_class)
        for cond in ("label", "NOT label")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(positive.unionByName(negative)), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
