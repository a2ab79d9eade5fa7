"""Helpers for reading a corpus and passing its texts to vectorized functions.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Every operator selects
the columns it needs before adding its own, which avoids name collisions with other columns. Null
texts are treated as empty strings, and rows with a null id are dropped.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.llm.arrays import iter_chunk_slices
from kerbline.runtime.scratch import materialize

Columns = Mapping[str, Any]

# Bytes of text per chunk. Vectorized functions need tens of times this much memory.
CHUNK_BYTES = 2 * 1024**2

# Spark's default 64 MB batch is buffered off-heap several times per task, so use a smaller one.
_BATCH_BYTES = 5_500_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maximum size of a broadcast Bloom filter, in 64-bit words. Enough for about 20 million ids.
_FILTER_WORDS = 2**21

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks of text, unless the session already sets a size."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def sanitize_text(text: Column) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and any ``extra_cols`` from rows with a non-null id."""
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        sanitize_text(F.col("text")).alias("text"),
        *extra_cols,
    )


def bloom_filter_texts(texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Prefilter texts with a Bloom filter on ``doc_id`` so that a later join shuffles less data.

    All matching texts are kept. The filter's size is bounded, so more ids only raise the false
    positive rate.
    """
    id_hash = F.xxhash64("doc_id")
    word_index = F.pmod(F.shiftright(id_hash, 18), F.lit(_FILTER_WORDS)).alias("_word")
    positions = (
        F.shiftright(id_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    one = F.lit(1).cast("long")
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = doc_ids.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = texts.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return probed.where(F.col("_bits").bitwiseAND(mask) == mask).select(*texts.columns)


def exclude_doc_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in ``rejected``, keeping all columns.

    The ids are materialized first so that Spark can tell if they are small enough to broadcast.
    """
    ids = settle(rejected.select("doc_id"))
    return docs.where(F.isnotnull("doc_id")).join(
        ids, docs["doc_id"] == ids["doc_id"], "left_anti"
    )


def fold(num_folds: int) -> Column:
    """Return a document's zero-based fold, using CRC32 so that other systems can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` labelled documents as ``doc_id``, ``text`` and a boolean ``label``.

    Documents are sampled by a hash of the id, and ``size`` bounds the broadcast. Null labels are
    ignored, and conflicting labels resolve to positive.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return select_texts(
        docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id"), "label"
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder and clean up its shuffle files.

    Otherwise, Spark would keep a shuffle of the whole corpus on disk until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], budget: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of at most ``budget`` bytes of ``text``. An oversized text gets its own."""
    for batch in batches:
        for chunk in iter_chunk_slices(_estimate_row_bytes(batch["text"]), budget):
            yield batch[chunk]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to array or list."""
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(result, schema)

    return df.mapInArrow(process_partition, schema_ddl)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``, which must have a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, budget)), schema_ddl
    )


def apply_text_udf(
    text: Column,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    budget: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as a struct-valued Arrow UDF. It must return one row per input text."""
    schema = arrow_schema(schema_ddl)

    @F.arrow_udf(StructType.fromDDL(schema_ddl))
    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk])
            for chunk in iter_chunk_slices(_estimate_row_bytes(texts), budget)
        ]
        batches = [pa.RecordBatch.from_pydict(result, schema) for result in results]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    return process_texts(sanitize_text(text))


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    """Return each text's byte length plus row overhead, so empty texts count toward chunk size."""
    return pc.binary_length(texts).to_numpy() + 128
