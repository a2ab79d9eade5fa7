"""Exact deduplication with Patricia tries.

Texts are partitioned by length and content hash, and each partition inserts their full bytes into
a radix trie whose terminals track the smallest ID. The hash is only used for partitioning: texts
are duplicates when they map to the same terminal.

Each key is prefixed with its length and hash, so every (length, hash) bucket is one subtree. Spark
sorts each partition by bucket, keeping pending buckets on disk, and a trie that exceeds its memory
budget spills completed subtrees to its output. Memory use is thus independent of partition size.

The same tries first run on the input partitions as a map-side combine. Each shuffles a text once,
under its local representative (``owner``), so a text is shuffled at most once per input partition
regardless of how many duplicates it has.
"""

import hashlib
import string
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.corpus import (
    Columns,
    iter_chunks,
    map_partitions,
    sanitize_text,
    settle,
    select_texts,
    exclude_doc_ids,
)
from kerbline.llm.radix_trie import RadixTrie, Terminal
from kerbline.operators.ranking import first_per_group

_BUCKET_FORMAT = ">iq"
_BUCKET_BYTES = struct.calcsize(_BUCKET_FORMAT)
_COMBINED_SCHEMA = (
    "length int, hash long, owner long, rank long, rows long, text binary"
)
_RESOLVED_SCHEMA = "hash long, owner long, rank long, smallest long, group_size long, text_sha256 string"

_Spill = Iterable[tuple[bytes, Terminal]]


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    fold_ascii_case: bool = False,
    trie_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Null and empty texts form one group, and texts are compared in full regardless of length.
    Repeated rows are treated as ordinary duplicates: each gets an output row, and exactly one row
    per group is ``kept``. Rows with a null ID are dropped, other columns are ignored, and empty
    input produces empty output.

    Args:
        keep: Which ID to retain from each duplicate group.
        fold_ascii_case: Whether to lowercase A-Z before comparing and hashing texts.
        trie_bytes: The size threshold at which a task's trie spills its completed subtrees.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    # Terminals track the smallest rank. Bitwise NOT reverses the ID order and is its own inverse.
    rank_transform = F.col if keep == "smallest" else F.bitwise_not
    hashed_df = select_texts(docs).select(
        F.octet_length("text").alias("length"),
        F.xxhash64(F.lower("text") if fold_ascii_case else "text").alias("hash"),
        rank_transform("doc_id").alias("rank"),
        F.lit(1).alias("rows"),
        "text",
    )
    combine = partial(
        _combine_partition, fold_ascii_case=fold_ascii_case, budget=trie_bytes
    )
    combined_df = map_partitions(
        hashed_df.sortWithinPartitions("length", "hash"), combine, _COMBINED_SCHEMA
    )
    # Local duplicates carry no text. They are salted by their local owner and bypass the tries.
    salt = F.when(F.col("rows") == 0, F.col("owner"))
    bucketed_df = combined_df.repartition("length", "hash", salt).sortWithinPartitions(
        "length", "hash"
    )
    resolved_df = map_partitions(
        bucketed_df, partial(_resolve_duplicates, budget=trie_bytes), _RESOLVED_SCHEMA
    )

    owner_window = Window.partitionBy("hash", "owner").orderBy(
        F.asc_nulls_last("smallest")
    )
    result_cols = ["smallest", "group_size", "text_sha256"]
    filled_df = resolved_df.select(
        "rank",
        F.row_number().over(owner_window).alias("place"),
        *[
            F.coalesce(name, F.first(name).over(owner_window)).alias(name)
            for name in result_cols
        ],
    )
    return filled_df.select(
        rank_transform("rank").alias("doc_id"),
        rank_transform("smallest").alias("keep_id"),
        "group_size",
        ((F.col("rank") == F.col("smallest")) & (F.col("place") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    fold_ascii_case: bool = False,
) -> DataFrame:
    """Return one row per distinct text, as chosen by ``find_exact_duplicates``, with all columns.

    Different texts that share an ID are deduplicated independently. Ties between matching texts
    with the same ID are broken by a hash of the text. Rows are dropped by ID, and texts are only
    reread for IDs that have both retained and dropped rows.
    """
    groups_df = find_exact_duplicates(docs, keep=keep, fold_ascii_case=fold_ascii_case)
    key_cols = ["doc_id", "text_sha256"]
    keep_flags_df = settle(groups_df.select(*key_cols, "kept"))
    duplicates_df = keep_flags_df.filter(~F.col("kept"))
    unambiguous_df = exclude_doc_ids(docs, duplicates_df)
    ambiguous_df = settle(
        keep_flags_df.filter("kept").join(duplicates_df, "doc_id", "left_semi")
    )
    if ambiguous_df.isEmpty():
        return unambiguous_df

    text = sanitize_text(F.col("row.text"))
    if fold_ascii_case:
        text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    candidates_df = (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(ambiguous_df, "doc_id", "left_semi")
        .withColumn("text_sha256", F.sha2(text, 256))
    )
    deduped_df = first_per_group(candidates_df, key_cols, [F.xxhash64("row.text")])
    return unambiguous_df.union(
        deduped_df.join(ambiguous_df, key_cols, "left_semi").select("row.*")
    )


class _SpillingTrie:
    """A trie with a memory budget. Input rows must be sorted by bucket."""

    def __init__(self, budget: int) -> None:
        self._trie = RadixTrie()
        self._budget = budget
        self._bucket = b""

    def insert(self, rows: pa.RecordBatch, texts: pa.Array) -> Iterator[_Spill]:
        """Insert rows, yielding the completed subtrees whenever they exceed the memory budget."""
        columns = [
            *rows.select(["length", "hash", "rank", "rows"]),
            texts.cast(pa.binary()),
        ]
        for length, content_hash, rank, count, text in zip(
            *(c.to_pylist() for c in columns)
        ):
            bucket = struct.pack(_BUCKET_FORMAT, length, content_hash)
            if bucket != self._bucket and self._trie.footprint > self._budget:
                yield self.spill()
            self._bucket = bucket
            self._trie.insert(bucket + text, rank, count)

    def spill(self) -> _Spill:
        return list(self._trie.spill())


def _combine_partition(
    batches: Iterator[pa.RecordBatch], fold_ascii_case: bool, budget: int
) -> Iterator[Columns]:
    trie = _SpillingTrie(budget)
    for batch in iter_chunks(batches):
        texts = pc.ascii_lower(batch["text"]) if fold_ascii_case else batch["text"]
        yield from map(_spill_to_combined_columns, trie.insert(batch, texts))
    yield _spill_to_combined_columns(trie.spill())


def _spill_to_combined_columns(spill: _Spill) -> Columns:
    rows = []
    for key, terminal in spill:
        (length, content_hash), text = (
            struct.unpack_from(_BUCKET_FORMAT, key),
            key[_BUCKET_BYTES:],
        )
        # Spark also lowercases non-ASCII letters, so its hash alone may not distinguish texts
        # that share an owner.
        group_key = length, content_hash ^ zlib.crc32(text), terminal.smallest
        rows.append((*group_key, terminal.smallest, terminal.rows, text))
        terminal.holders.remove(terminal.smallest)
        rows.extend(
            (*group_key, duplicate_rank, 0, b"") for duplicate_rank in terminal.holders
        )
    return _rows_to_columns(rows, _COMBINED_SCHEMA)


def _resolve_duplicates(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[Columns]:
    trie = _SpillingTrie(budget)
    for batch in iter_chunks(batches):
        is_duplicate = pc.equal(batch["rows"], 0)
        duplicates, owners = batch.filter(is_duplicate), batch.filter(
            pc.invert(is_duplicate)
        )
        null_cols = dict.fromkeys(
            ["smallest", "group_size", "text_sha256"], pa.nulls(len(duplicates))
        )
        yield {name: duplicates[name] for name in ("hash", "owner", "rank")} | null_cols
        yield from map(_spill_to_resolved_columns, trie.insert(owners, owners["text"]))
    yield _spill_to_resolved_columns(trie.spill())


def _spill_to_resolved_columns(spill: _Spill) -> Columns:
    rows = []
    for key, terminal in spill:
        _, content_hash = struct.unpack_from(_BUCKET_FORMAT, key)
        result = (
            terminal.smallest,
            terminal.rows,
            hashlib.sha256(key[_BUCKET_BYTES:]).hexdigest(),
        )
        rows.extend((content_hash, owner, owner, *result) for owner in terminal.holders)
    return _rows_to_columns(rows, _RESOLVED_SCHEMA)


def _rows_to_columns(rows: list[tuple], schema: str) -> Columns:
    names = [field.split()[0] for field in schema.split(",")]
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}
