"""Query functions ``(spark, data_dir)`` that run each operator on ``<name>.parquet`` tables.

documents  doc_id, text, lang, source
labels     doc_id, quality and toxic as 0 or 1, for a subset of the documents
benchmark  item_id, text
pages      page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.corpus import fold
from kerbline.llm.decontamination import (
    find_benchmark_overlaps,
    summarize_contamination,
)
from kerbline.llm.exact_dedup import find_exact_duplicates
from kerbline.llm.html_text import render_pages
from kerbline.llm.language import fit_language_model, identify_languages
from kerbline.llm.lattice import Vocabulary
from kerbline.llm.near_dedup import find_near_duplicates
from kerbline.llm.packing import pack_sequences, explode_pieces
from kerbline.llm.quality import score_quality
from kerbline.llm.quality_classifier import fit_quality_classifier
from kerbline.llm.substring_dedup import find_repeated_passages, remove_passages
from kerbline.llm.token_files import read_token_files, write_token_files
from kerbline.llm.token_ids import vocabulary_path
from kerbline.llm.toxicity import fit_toxicity, score_toxicity
from kerbline.runtime.scratch import scratch_path

# File names in the TOKENIZER_DIR directory.
TOKENIZER_FILE = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# The minimum score for classifying a document as toxic or as high quality.
DECISION_SCORE = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels. One fifth is held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(fold(5) != 0)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order."""
    docs = read_table(spark, data_dir, "documents")
    return summarize_contamination(
        docs, find_benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= DECISION_SCORE).cast("int").alias("predicted"),
        "passages",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 2,048 tokens."""
    return compute_piece_digests(read_table(spark, data_dir, "documents"))


def compute_piece_digests(docs: DataFrame) -> DataFrame:
    """Pack documents with end token id 1, and return each piece's position and checksum."""
    sequences = pack_sequences(docs, vocabulary_path(TOKENIZER_FILE), end_id=1)
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, keep="largest", fold_ascii_case=True)


def words_left_by_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in an earlier document, and return word counts and text hashes."""
    docs = read_table(spark, data_dir, "documents")
    return remove_passages(docs, find_repeated_passages(docs)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster texts at a similarity threshold of 0.8, marking each cluster's smallest id kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether to keep it.

    Documents have no URL, so the source is used as the host and the language as the path,
    since sites commonly have one directory per language.
    """
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_quality_classifier(docs, read_training_labels(spark, data_dir))
    scores = score_quality(docs, classifier, host=F.col("source"), path=F.col("lang"))
    return scores.withColumn("keep", F.col("score") >= DECISION_SCORE)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return render_pages(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to scratch space, and read back each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "tokens")
    write_token_files(docs, output_dir, vocabulary_path(TOKENIZER_FILE), end_id=0)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold(4) == 2
    vocabulary = Vocabulary.from_rank_file(vocabulary_path(LANGUAGE_VOCABULARY_FILE))
    model = fit_language_model(docs.filter(~is_held_out), vocabulary)
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
