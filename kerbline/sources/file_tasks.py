"""Bucket file operations outside the JVM: listing files, splitting CSV records and writing bytes.

This module is pickled by value for the executors, so it must not import other package modules.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem

Batches = Iterable[pa.RecordBatch]

# Maximum size of a single value in Spark and Arrow.
LONGEST_VALUE_BYTES = 2**31 - 64

# Sentinel for ``closes_at``: the range is not a valid continuation of an open quoted field.
MALFORMED = -1

_SEARCH_BYTES = 64 * 1024


class RecordFraming(NamedTuple):
    """A regex for a correctly quoted record, and whether a bare CR terminates a line."""

    record_pattern: str
    ends_at_cr: bool


class ByteRange:
    """The lines that start within a byte range of a file, grouped into records.

    A record is one line, unless a quoted field contains line breaks. A multiline record spans from
    a line with an odd number of quotes to the next such line, provided that its quoting is valid.
    Otherwise the first line is its own record, so a stray quote never corrupts later records.
    """

    def __init__(
        self,
        files: FileSystem,
        path: str,
        start: int,
        stop: int,
        framing: RecordFraming,
    ) -> None:
        self._is_record = re.compile(framing.record_pattern.encode()).fullmatch
        line_end = re.compile(rb"\r\n?|\n" if framing.ends_at_cr else rb"\n")
        with files.open_input_file(path) as file:
            self._start, stop = (
                _find_next_line_start(file, offset, line_end)
                for offset in (start, stop)
            )
            if stop - self._start > LONGEST_VALUE_BYTES:
                raise ValueError(
                    f"{path}: the record that ends at byte {stop} is too long to hold"
                )
            self._data = file.read_at(stop - self._start, self._start)
        self._size = len(self._data)
        if self._data and not line_end.fullmatch(self._data[-1:]):
            self._data += b"\n"
        self._bounds, self._odd_lines = _index_lines(self._data, framing.ends_at_cr)

    def records(self) -> pa.Array:
        """Return the records, each without the last byte of its line terminator."""
        bounds, _ = self._split(first_line=0)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self._data)]
        raw_records = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        return pc.binary_slice(raw_records, 0, -1).cast(pa.binary())

    def outline(self) -> dict:
        """Return the summary needed to align this range with adjacent ranges.

        ``closes_at`` is the end offset of a record that enters the range with an open quote. It is
        ``MALFORMED`` if the quoting is invalid, or null if the quote stays open.

        ``records`` and ``open_lines`` each hold two counts: for the whole range, and for the part
        after that record. ``open_lines`` counts the trailing lines in an unclosed quote, each of
        which is also counted as a record.
        """
        resume_line = (
            self._odd_lines[0] + 1 if self._odd_lines else len(self._bounds) - 1
        )
        head = self._data[: self._bounds[resume_line]]
        closes_at = (
            self._start + min(len(head), self._size) if self._odd_lines else None
        )
        is_valid = self._is_record(
            b'"\n' + (head[:-1] if self._odd_lines else head + b'"')
        )
        splits = [self._split(first_line) for first_line in (0, resume_line)]
        return {
            "closes_at": closes_at if is_valid else MALFORMED,
            "records": [len(bounds) - 1 for bounds, _ in splits],
            "open_lines": [open_lines for _, open_lines in splits],
        }

    def _split(self, first_line: int) -> tuple[np.ndarray, int]:
        bounds = self._bounds
        is_bound = np.arange(len(self._bounds)) >= first_line
        for first, last in pairwise(self._odd_lines):
            if is_bound[first] and self._is_record(
                self._data, bounds[first], bounds[last + 1] - 1
            ):
                is_bound[first + 1 : last + 1] = False
        for last in self._odd_lines[-1:]:
            if is_bound[last] and self._is_record(self._data[bounds[last] :] + b'"'):
                return bounds[is_bound], len(bounds) - 1 - last
        return bounds[is_bound], 0


def list_entries(files: FileSystem, root: str, batches: Batches, deep: bool) -> Batches:
    """Pass file rows through and expand each prefix row (null size) into its matching entries.

    The listing is recursive if ``deep`` is set. Otherwise, subdirectories become new prefix rows.
    """
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        for prefix in batch["file_name"].filter(batch["size"].is_null()).to_pylist():
            base_dir = posixpath.dirname(f"{root}/{prefix}")
            entries = [
                {
                    "file_name": name if entry.is_file else f"{name}/",
                    "size": entry.size if entry.is_file else None,
                    "modified_ns": entry.mtime_ns,
                }
                for entry in files.get_file_info(
                    FileSelector(base_dir, True, recursive=deep)
                )
                if (name := entry.path.removeprefix(root).lstrip("/")).startswith(
                    prefix
                )
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def outline_ranges(
    files: FileSystem, root: str, batches: Batches, framing: RecordFraming
) -> Batches:
    """Add the summary columns from ``ByteRange.outline`` to each byte range."""
    counts_type = pa.list_(pa.int64())
    new_fields = [
        ("closes_at", pa.int64()),
        ("records", counts_type),
        ("open_lines", counts_type),
    ]
    for batch in batches:
        rows = [
            row | _open(files, root, row, framing).outline()
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([*batch.schema, *new_fields]))


def read_records(
    files: FileSystem, root: str, batches: Batches, framing: RecordFraming
) -> Batches:
    """Read numbered records, as bytes, from ranges already aligned to record boundaries."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        records = _open(files, root, row, framing).records()
        yield pa.record_batch(
            {
                "file_name": pa.repeat(row["file_name"], len(records)),
                "record_no": np.arange(len(records)) + row["first_record_no"],
                "record_text": records,
            }
        )


def write_files(files: FileSystem, root: str, batches: Batches) -> Batches:
    """Write each file's ``content`` to a temporary path and rename it once complete.

    The input must be sorted by file.
    """
    for name, runs in groupby(
        _split_contiguous_runs(batches), key=lambda run: run["file_name"][0]
    ):
        temp_path = f"{root}/.unfinished-{uuid.uuid4().hex}"
        files.create_dir(root)
        with files.open_output_stream(temp_path) as stream:
            for run in runs:
                stream.write(_concat_content(run))
        _commit_file(files, temp_path, _resolve_path(root, name.as_py()))
        yield pa.record_batch({"file_name": [name]})


def write_in_place(
    files: FileSystem, root: str, batches: Batches, draft: str
) -> Batches:
    """Write each ``content`` chunk at its file ``offset``, under the staging directory ``draft``.

    Requires a mounted file system.
    """
    for run in _split_contiguous_runs(batches):
        path = _resolve_path(f"{root}/{draft}", run["file_name"][0].as_py())
        files.create_dir(posixpath.dirname(path))
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
            file.seek(run["offset"][0].as_py())
            file.write(_concat_content(run))
        yield run.select(["file_name"])[:1]


def publish_drafts(
    files: FileSystem, root: str, batches: Batches, draft: str
) -> Batches:
    """Move the named files from the staging directory ``draft`` into the bucket."""
    for batch in batches:
        for name in batch["file_name"].to_pylist():
            # An earlier attempt of this task may have moved it already.
            if files.get_file_info(f"{root}/{draft}/{name}").is_file:
                _commit_file(files, f"{root}/{draft}/{name}", _resolve_path(root, name))
        yield batch


def _commit_file(files: FileSystem, temp_path: str, path: str) -> None:
    files.create_dir(posixpath.dirname(path))
    files.move(temp_path, path)


def _resolve_path(root: str, name: str) -> str:
    if any(part in ("", ".", "..") for part in name.split("/")):
        raise ValueError(f"{name!r} is not a plain path inside the bucket")
    return f"{root}/{name}"


def _split_contiguous_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the file changes or the offsets, if present, are not contiguous."""
    for batch in filter(len, batches):
        is_new_run = np.asarray(
            pc.not_equal(batch["file_name"][1:], batch["file_name"][:-1])
        )
        if "offset" in batch.column_names:
            lengths = pc.binary_length(batch["content"]).to_numpy()
            is_new_run = is_new_run | (np.diff(batch["offset"]) != lengths[:-1])
        bounds = [0, *np.flatnonzero(is_new_run) + 1, len(batch)]
        yield from (batch[begin:end] for begin, end in pairwise(bounds))


def _concat_content(run: pa.RecordBatch) -> bytes:
    return b"".join(run["content"].to_numpy(zero_copy_only=False))


def _open(files: FileSystem, root: str, row: dict, framing: RecordFraming) -> ByteRange:
    return ByteRange(
        files, f"{root}/{row['file_name']}", row["start"], row["stop"], framing
    )


def _find_next_line_start(
    file: pa.NativeFile, offset: int, line_end: re.Pattern
) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if not offset:
        return 0
    for position in range(offset - 1, file.size(), _SEARCH_BYTES):
        match = line_end.search(file.read_at(_SEARCH_BYTES + 1, position))
        if match and match.start() < _SEARCH_BYTES:
            return position + match.end()
    return file.size()


def _index_lines(data: bytes, ends_at_cr: bool) -> tuple[np.ndarray, list[int]]:
    """Return the line boundary offsets and the indices of lines with an odd number of quotes."""
    raw = np.frombuffer(data, np.uint8)
    is_line_end = raw == ord("\n")
    if ends_at_cr:
        is_line_end |= (raw == ord("\r")) & ~np.append(is_line_end[1:], False)
    bounds = np.concatenate(([0], np.flatnonzero(is_line_end) + 1))
    cumulative_quotes = np.searchsorted(np.flatnonzero(raw == ord('"')), bounds)
    return bounds, np.flatnonzero(np.diff(cumulative_quotes) & 1).tolist()
