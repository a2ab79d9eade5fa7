"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. Every stage except the last filters ``docs`` and passes all of its columns
through unchanged, regardless of their names.

All stages treat null text as empty, process long texts without truncation, drop rows with a null
``doc_id``, and return empty output for empty input. Duplicate rows are kept or dropped together,
except in ``drop_exact_copies``, which keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.corpus import settle, exclude_doc_ids
from kerbline.llm.decontamination import find_benchmark_overlaps
from kerbline.llm.exact_dedup import drop_exact_duplicates
from kerbline.llm.near_dedup import find_near_duplicates
from kerbline.llm.queries import (
    DECISION_SCORE,
    compute_piece_digests,
    read_table,
    read_training_labels,
)
from kerbline.llm.toxicity import fit_toxicity, toxicity_column


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Null and empty texts are kept, and a score of exactly 0.5 counts as toxic. If there are no
    labels, all documents are kept.
    """
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    is_clean = toxicity_column(F.col("text"), model)["score"] < DECISION_SCORE
    return docs.filter(F.isnotnull("doc_id") & is_clean)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ID.

    Null and empty texts are equal. One row is kept per distinct text, even if several share an ID.
    """
    return drop_exact_duplicates(docs, keep="largest", fold_ascii_case=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    The similarity threshold of 0.8 is inclusive. Null, empty and blank texts form one cluster.
    """
    return exclude_doc_ids(docs, find_near_duplicates(docs).filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item.

    Null and empty texts are kept, and benchmark items shorter than five words are ignored.
    """
    return exclude_doc_ids(
        docs, find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum.

    A null or empty text yields one piece containing only the end-of-document token. Duplicate rows
    are each packed separately.
    """
    return compute_piece_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
