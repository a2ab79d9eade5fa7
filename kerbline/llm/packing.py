"""Harmonic bin packing of documents into training sequences.

See Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (JACM 1985). A piece of more than
1/(k+1) and at most 1/k of the capacity is in size class k, and a bin of class k holds exactly k
pieces. No bin search is needed, so each task packs its partition in one pass, with one open bin
per size class and no shuffle.

This alone leaves about a sixth of the capacity unused. A piece that would waste too much of its
slot is therefore split to fill a slot of the next class, and the remainder is packed the same way.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.corpus import Columns, iter_chunks, map_partitions, select_texts
from kerbline.llm.token_ids import ID_TYPE, Encoder, make_encoder_getter

_SEQUENCES_SCHEMA = """sequence_id long, n_tokens int, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    pad_id: int = 0,
    capacity: int = 2048,
    max_padding: float = 0.03,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` holds little-endian 32-bit integers. It is padded to the capacity unless its length
    is already a power of two. Sequence ids are unique but not consecutive.

    Every token belongs to exactly one piece: a null or empty text produces only the end token, a
    long text fills whole sequences, and duplicate rows are packed separately. Pieces in a size
    class are packed in order of document id, then text. Rows with a null id are dropped, other
    columns are ignored, and empty input returns an empty result.

    Args:
        end_id: The end-of-document token id appended to each document.
        max_padding: The maximum padding a document may cause, as a fraction of its length. Lower
            values split documents more often; at 1 only those exceeding the capacity are split.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive, and max_padding must not be negative"
        )
    pack_fn = partial(
        _pack_partition,
        own_encoder=make_encoder_getter(docs.sparkSession, tokenizer_path, end_id),
        capacity=capacity,
        max_padding=max_padding,
        pad_id=pad_id,
    )
    # Sort so that a retried task produces the same sequences.
    return map_partitions(
        select_texts(docs).sortWithinPartitions("doc_id", "text"),
        pack_fn,
        _SEQUENCES_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    piece_ids = F.col("ids").substr(
        F.col("offset") * bytes_per_id + 1, F.col("length") * bytes_per_id
    )
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at ``start``."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split at ``length``, copying the head so an open bin does not pin a batch in memory."""
        doc_id, doc_tokens, start, ids = self
        head = Piece(doc_id, doc_tokens, start, ids[:length].copy())
        return head, Piece(doc_id, doc_tokens, start + length, ids[length:])


class HarmonicBins:
    """An online bin packer that keeps one open bin per size class."""

    def __init__(self, capacity: int, max_padding: float) -> None:
        self._capacity = capacity
        self._max_padding = max_padding
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Pack a document, and yield any bins that become full."""
        remainder = Piece(doc_id, len(ids), 0, ids)
        while len(remainder.ids):
            piece, remainder = remainder.cut(self._next_length(remainder))
            n_slots = self._capacity // len(piece.ids)
            self._open[n_slots].append(piece)
            if len(self._open[n_slots]) == n_slots:
                yield self._open.pop(n_slots)

    def close(self) -> list[list[Piece]]:
        """Repack the partially filled bins, at most one per class, using first-fit decreasing."""
        bins, free_space = [], []
        for n_slots in sorted(self._open):
            for piece in self._open.pop(n_slots):
                length = len(piece.ids)
                bin_index = next(
                    (i for i, free in enumerate(free_space) if free >= length),
                    len(bins),
                )
                if bin_index == len(bins):
                    bins.append([])
                    free_space.append(self._capacity)
                bins[bin_index].append(piece)
                free_space[bin_index] -= length
        return bins

    def _next_length(self, remainder: Piece) -> int:
        length = min(len(remainder.ids), self._capacity)
        n_slots = self._capacity // length
        if (
            self._capacity / n_slots - length
            <= self._max_padding * remainder.doc_tokens
        ):
            return length
        return self._capacity // (n_slots + 1)


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    own_encoder: Callable[[], Encoder],
    capacity: int,
    max_padding: float,
    pad_id: int,
) -> Iterator[Columns]:
    encoder = own_encoder()
    bins = HarmonicBins(capacity, max_padding)
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    padding = np.full(capacity, pad_id, ID_TYPE)
    for chunk in iter_chunks(batches):
        ids, bounds = encoder.encode(chunk["text"])
        documents = zip(chunk["doc_id"].to_pylist(), np.split(ids, bounds[1:-1]))
        full_bins = [pieces for document in documents for pieces in bins.add(*document)]
        yield _bins_to_sequences(full_bins, sequence_ids, padding)
    yield _bins_to_sequences(bins.close(), sequence_ids, padding)


def _bins_to_sequences(
    bins: list[list[Piece]], sequence_ids: Iterable[int], padding: np.ndarray
) -> Columns:
    sequences = {"n_tokens": [], "ids": [], "pieces": []}
    for pieces in bins:
        *offsets, n_tokens = accumulate((len(piece.ids) for piece in pieces), initial=0)
        tail_padding = b"" if n_tokens.bit_count() == 1 else padding[n_tokens:]
        sequences["n_tokens"].append(n_tokens)
        sequences["ids"].append(
            b"".join([*(piece.ids for piece in pieces), tail_padding])
        )
        sequences["pieces"].append(
            [
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
                for piece, offset in zip(pieces, offsets)
            ]
        )
    return sequences | {"sequence_id": list(islice(sequence_ids, len(bins)))}
