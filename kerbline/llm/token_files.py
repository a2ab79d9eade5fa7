"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by ``doc_id``.

Each task streams one ``doc_id`` range into a ``.s8b`` file. A file is a sequence of frames, each
holding whole documents that total about a million token ids. All numbers are little-endian, and
frames are aligned to 64-bit words:

    header    "S8B1", CRC-32 of the rest, then as 32-bit integers: documents, blocks + 1, words,
              escapes, bytes per escape, and the body size in bytes
    int64     document ids
    int64     token offset of each document, followed by the total
    uint64    encoded words
    uint32    word offset of each block, followed by the total
    uint32    escape offset of each block, followed by the total
    escapes   zero-padded to a word boundary

The Parquet table ``index`` lists the frames. Spark commits it last and only includes rows from
successful tasks, so files left by failed or speculative attempts are never read.
"""

import posixpath
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import to_binary_array
from kerbline.llm.corpus import Columns, iter_chunks, map_partitions, select_texts
from kerbline.llm.simple8b import EncodedBlocks, decode, encode
from kerbline.llm.token_ids import Encoder, make_encoder_getter
from kerbline.runtime.folder import Folder

_MAGIC = b"S8B1"
_SEAL, _SEAL_BYTES = "<4sI", 8
_SIZES, _HEADER_BYTES = "<6I", 32
_INDEX_SCHEMA = """part int, file string, offset long, size long, start long, n_ids long,
    first_doc_id long, last_doc_id long"""
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, *, end_id: int
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new or empty folder.

    A null or empty text is written as just ``end_id``, and long texts are never truncated. Rows
    that share an id are all written, ordered by text. Rows with a null id are dropped, extra
    columns are ignored, and empty input gives an empty index.
    """
    target = Folder(docs.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    get_encoder = make_encoder_getter(docs.sparkSession, tokenizer_path, end_id)
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_partition = partial(
        _write_part, folder_uri=target.uri, own_encoder=get_encoder
    )
    map_partitions(sorted_docs, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )


def read_frame_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each frame's file location, ``doc_id`` range and global token offset (``start``)."""
    frames = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    # One row per writer task, so the unpartitioned window and the broadcast stay small.
    part_totals = frames.groupBy("part").agg(F.sum("n_ids").alias("total"))
    part_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    return (
        frames.join(
            F.broadcast(part_totals.select("part", part_offset.alias("before"))), "part"
        )
        .withColumn("start", F.col("before") + F.col("start"))
        .drop("before")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids`` per document.

    ``ids`` holds little-endian 32-bit integers. A corrupt frame fails the job.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frames = read_frame_index(spark, folder).repartition(n_partitions, "start")
    read_partition = partial(_read_frames, folder_uri=Folder(spark, folder).uri)
    return map_partitions(frames, read_partition, _DOCUMENTS_SCHEMA)


class Frame(NamedTuple):
    """The encoded token ids of a batch of documents.

    The token ids of document ``doc_ids[i]`` are ``decode(coded, bounds[i], bounds[i + 1])``.
    """

    doc_ids: np.ndarray
    bounds: np.ndarray
    coded: EncodedBlocks

    def to_bytes(self) -> bytes:
        _, words, escapes, word_offsets, escape_offsets = self.coded
        sizes = (
            len(self.doc_ids),
            len(word_offsets),
            len(words),
            len(escapes),
            escapes.itemsize,
        )
        sections = (
            self.doc_ids,
            self.bounds,
            words,
            word_offsets,
            escape_offsets,
            escapes,
        )
        body = b"".join(
            section.astype(dtype)
            for section, (dtype, _) in zip(sections, _frame_layout(*sizes))
        )
        body += bytes(-len(body) % 8)
        payload = struct.pack(_SIZES, *sizes, len(body)) + body
        return struct.pack(_SEAL, _MAGIC, zlib.crc32(payload)) + payload

    @classmethod
    def from_bytes(cls, data: bytes) -> "Frame":
        if not data.startswith(
            struct.pack(_SEAL, _MAGIC, zlib.crc32(data[_SEAL_BYTES:]))
        ):
            raise ValueError("Not a frame of token ids, or a damaged one")
        *sizes, _ = struct.unpack_from(_SIZES, data, _SEAL_BYTES)
        sections, offset = [], _HEADER_BYTES
        for dtype, length in _frame_layout(*sizes):
            sections.append(np.frombuffer(data, dtype, length, offset))
            offset += sections[-1].nbytes
        doc_ids, bounds, words, *block_offsets, escapes = sections
        return cls(
            doc_ids,
            bounds,
            EncodedBlocks(int(bounds[-1]), words, escapes, *block_offsets),
        )


def _frame_layout(
    n_docs: int, n_offsets: int, n_words: int, n_escapes: int, escape_bytes: int
) -> list[tuple[str, int]]:
    """Return the dtype and length of each section of a frame."""
    return [
        ("<i8", n_docs),
        ("<i8", n_docs + 1),
        ("<u8", n_words),
        ("<u4", n_offsets),
        ("<u4", n_offsets),
        (f"<u{escape_bytes}", n_escapes),
    ]


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    own_encoder: Callable[[], Encoder],
) -> Iterator[Columns]:
    chunks = iter_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.s8b"
    encoder, start = own_encoder(), 0
    with fs.open_output_stream(posixpath.join(folder, file_name)) as stream:
        for rows in chain([first_chunk], chunks):
            doc_ids = rows["doc_id"].to_numpy()
            ids, bounds = encoder.encode(rows["text"])
            entry = {
                "part": partition_id,
                "file": file_name,
                "offset": stream.tell(),
                "start": start,
            }
            entry["size"] = stream.write(Frame(doc_ids, bounds, encode(ids)).to_bytes())
            entry |= {
                "n_ids": len(ids),
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
            }
            start += len(ids)
            yield {column: [value] for column, value in entry.items()}


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[Columns]:
    fs, folder = FileSystem.from_uri(folder_uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(posixpath.join(folder, entry["file"])) as stream:
            frame = Frame.from_bytes(stream.read_at(entry["size"], entry["offset"]))
        yield {
            "doc_id": frame.doc_ids,
            "start": frame.bounds[:-1] + entry["start"],
            "n_tokens": np.diff(frame.bounds),
            "ids": to_binary_array(decode(frame.coded), frame.bounds),
        }
