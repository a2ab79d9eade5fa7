"""Exact substring deduplication across documents using seed-and-extend matching.

A *window* is ``min_words`` consecutive words. Winnowing (Schleimer et al., SIGMOD 2003) selects
the n-gram with the lowest hash in each window as its *anchor*, so identical windows have identical
anchors and neighbouring windows usually share one. Only anchors are shuffled.

1. Join each anchor to its first occurrence in the corpus. This produces one seed per occurrence
   instead of one per pair of occurrences.
2. Join an excerpt around each first occurrence to the documents it seeds. Extend the seeds word by
   word in both directions and keep the matches that are long enough.
3. A seed whose extension ends early may still match further in another earlier document. Expand it
   to each unmatched window it anchors, and join those few windows on a 128-bit fingerprint.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    iter_chunk_slices,
    concat_ranges,
    find_run_starts,
    sum_runs,
)
from kerbline.llm.corpus import (
    Columns,
    iter_chunks,
    map_partitions,
    map_chunks,
    settle,
    select_texts,
)
from kerbline.llm.words import TokenizedTexts, ngram_hashes, tokenize_whitespace
from kerbline.operators.slices import Slices, skew_join

_ANCHORS_SCHEMA = "anchor long, doc_id long, at int, begin int, end int"
_EXTENDED_SCHEMA = (
    "doc_id long, start int, length int, source_id long, anchor long, window long"
)
_TRIMMED_SCHEMA = "doc_id long, n_words long, n_removed long, text string"

# Source positions are bucketed by this many words. Seeds in the same bucket share one excerpt.
_EXCERPT_WORDS = 512
_COMPARISONS_PER_BATCH = 1_000_000


def find_repeated_passages(
    docs: DataFrame, *, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Return the maximal spans covered by windows that also occur in a document with a lower id.

    The output columns are ``doc_id``, ``start`` and ``length`` in words, and the ``source_id`` of a
    document containing part of the span. Words are split on ASCII whitespace and compared exactly.

    Null, empty and short texts have no passages, and long texts are searched in full. Repeats
    within a document are ignored, and rows that share an id are treated as one document. Rows with
    a null id are dropped, extra columns are ignored, and empty input gives an empty result.

    Args:
        anchor_words: Anchor length in words. Lower values produce fewer anchors but more
            false-positive seeds. Does not affect the result.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    texts = select_texts(docs)
    params = {"min_words": min_words, "anchor_words": anchor_words}
    anchors = settle(
        map_chunks(texts, partial(_extract_anchors, **params), _ANCHORS_SCHEMA)
    )
    seeded = _with_excerpts(_find_seeds(anchors), texts, reach=min_words - anchor_words)
    extended = settle(
        map_partitions(seeded, partial(_extend_seeds, **params), _EXTENDED_SCHEMA)
    )
    matches = extended.filter(F.isnotnull("source_id"))
    unmatched = extended.filter(F.isnull("source_id")).drop("source_id")
    return _merge_overlapping_matches(
        matches.unionByName(_find_repeated_windows(unmatched))
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove passages from each row and return ``doc_id``, ``n_words``, ``n_removed`` and ``text``.

    The remaining words are joined with single spaces, and a null text becomes an empty string. If
    rows share an id, that id's passages are removed from each, clipped to the row's word count.
    """
    spans = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )
    return map_chunks(
        select_texts(docs).join(spans, "doc_id", "left"),
        _trim_passages,
        _TRIMMED_SCHEMA,
    )


def _find_seeds(anchors: DataFrame) -> DataFrame:
    """Group later occurrences of shared anchors by document and the first occurrence's bucket."""
    first_occurrences = settle(
        anchors.groupBy("anchor")
        .agg(
            F.min(F.struct("doc_id", "at", "begin", "end")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .filter(F.col("first.doc_id") < F.col("last_id"))
        .drop("last_id")
    )
    occurrences = anchors.select("anchor", "doc_id", "at")
    shift = F.col("at") - F.col("first.at")
    return settle(
        skew_join(occurrences, first_occurrences, "anchor", split_by=["doc_id", "at"])
        .filter((F.col("doc_id") != F.col("first.doc_id")) | (shift != 0))
        .groupBy(
            "doc_id",
            F.col("first.doc_id").alias("source_id"),
            F.floor(F.col("first.at") / _EXCERPT_WORDS).alias("stretch"),
        )
        .agg(
            F.collect_set("at").alias("places"),
            F.collect_set(shift).alias("shifts"),
            F.min("first.at").alias("first_at"),
            F.min("first.begin").alias("begin"),
            F.max("first.end").alias("end"),
        )
    )


def _with_excerpts(seeds: DataFrame, texts: DataFrame, reach: int) -> DataFrame:
    """Return each seeded text with its seed positions (``places``) and source ``excerpts``.

    An excerpt's ``alignments`` are the candidate positions of its first word in the text.
    """
    sources = texts.withColumnRenamed("doc_id", "source_id")
    n_bytes = F.when(
        F.col("source_id") < F.col("doc_id"), F.col("end") - F.col("begin")
    ).otherwise(0)
    first_word = F.greatest(F.col("first_at") - reach, F.lit(0))
    excerpt = F.struct(
        "source_id",
        F.col("text").cast("binary").substr(F.col("begin") + 1, n_bytes).alias("text"),
        F.transform("shifts", lambda shift: first_word + shift).alias("alignments"),
    )
    return (
        skew_join(seeds, sources, "source_id", split_by=["doc_id"])
        .groupBy("doc_id")
        .agg(
            F.flatten(F.collect_list("places")).alias("places"),
            F.collect_list(excerpt).alias("excerpts"),
        )
        .join(texts, "doc_id")
    )


def _find_repeated_windows(windows: DataFrame) -> DataFrame:
    join_keys = ["anchor", "window"]
    first_occurrences = settle(
        windows.groupBy(*join_keys)
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .filter(F.col("source_id") < F.col("last_id"))
        .drop("last_id")
    )
    joined = Slices.measure(windows, join_keys, ["doc_id", "start"]).join(
        windows, first_occurrences
    )
    return joined.filter(F.col("source_id") < F.col("doc_id"))


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    end = F.col("start") + F.col("length")
    length = F.col("end") - F.col("start")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    return (
        matches.withColumn("opening", span_start)
        .withColumns({"end": end, "start": F.max("opening").over(window_spec)})
        .groupBy("doc_id", "start")
        .agg(F.max(length).alias("length"), F.min("source_id").alias("source_id"))
    )


def _winnow(
    ngrams: np.ndarray, window_starts: np.ndarray, ngrams_per_window: int
) -> np.ndarray:
    """Return the position of the lowest n-gram hash in each window, taking the leftmost on ties."""
    minima = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima[window_starts] & 0xFFFFFFFF).view(np.int64)


def _extract_anchors(
    rows: pa.RecordBatch, min_words: int, anchor_words: int
) -> Columns:
    """Return each anchor with its word position and the byte range its windows can span."""
    words = tokenize_whitespace(rows["text"])
    reach = min_words - anchor_words
    ngrams = ngram_hashes(words.hashes(), anchor_words)
    text_indices, starts = words.grams(min_words)
    anchor_positions = _winnow(ngrams, starts, reach + 1)
    run_starts = find_run_starts(anchor_positions)
    text_indices = text_indices[run_starts]
    positions = anchor_positions[run_starts]
    first_words = words.bounds[text_indices]
    first_bytes = to_byte_buffer(rows["text"])[1][text_indices]
    last_words = np.minimum(positions + min_words, words.bounds[text_indices + 1]) - 1
    return {
        "anchor": ngrams[positions].view(np.int64),
        "doc_id": rows["doc_id"].take(text_indices),
        "at": positions - first_words,
        "begin": words.begins[np.maximum(positions - reach, first_words)] - first_bytes,
        "end": words.ends[last_words] - first_bytes,
    }


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[Columns]:
    """Extend seeds, yielding matches with their source ids and unmatched windows with their hashes."""
    for rows in iter_chunks(batches):
        excerpts = rows["excerpts"].flatten()
        text_arrays = [
            texts.cast(pa.large_binary())
            for texts in (rows["text"], excerpts.field("text"))
        ]
        words = tokenize_whitespace(pa.concat_arrays(text_arrays))
        is_matched = np.zeros(words.bounds[len(rows)], bool)
        for text_indices, source_indices, starts, lengths in _find_matches(
            words, rows["excerpts"], min_words
        ):
            is_matched[concat_ranges(starts, lengths - min_words + 1)] = True
            yield {
                "doc_id": rows["doc_id"].take(text_indices),
                "start": starts - words.bounds[text_indices],
                "length": lengths,
                "source_id": excerpts.field("source_id").take(source_indices),
            } | dict.fromkeys(["anchor", "window"], pa.nulls(len(starts)))
        doc_words = words._replace(
            codes=words.codes[: len(is_matched)], bounds=words.bounds[: len(rows) + 1]
        )
        yield _find_unmatched_windows(
            rows, doc_words, is_matched, min_words, anchor_words
        )


def _find_matches(
    words: TokenizedTexts, excerpts: pa.ListArray, min_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Find matches of at least ``min_words`` between each excerpt and its text at each alignment.

    ``words`` contains the texts followed by the excerpts. Yields the text indices, excerpt indices,
    start positions and lengths of the matches.
    """
    source_indices, alignments = _explode_lists(excerpts.flatten().field("alignments"))
    text_indices = _explode_lists(excerpts)[0][source_indices]
    alignments = alignments.to_numpy()
    counts = words.counts
    excerpt_indices = source_indices + len(excerpts)
    starts = np.maximum(alignments, 0)
    sizes = np.maximum(
        np.minimum(alignments + counts[excerpt_indices], counts[text_indices]) - starts,
        0,
    )
    text_starts = words.bounds[text_indices] + starts
    excerpt_starts = words.bounds[excerpt_indices] + starts - alignments
    for chunk in iter_chunk_slices(sizes, _COMPARISONS_PER_BATCH):
        text_pos = concat_ranges(text_starts[chunk], sizes[chunk])
        excerpt_pos = concat_ranges(excerpt_starts[chunk], sizes[chunk])
        pair_indices = np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk])
        is_equal = words.codes[text_pos] == words.codes[excerpt_pos]
        run_starts = find_run_starts(is_equal, pair_indices)
        lengths = np.diff(run_starts, append=len(text_pos))
        is_match = is_equal[run_starts] & (lengths >= min_words)
        matched_pairs = pair_indices[run_starts[is_match]]
        yield text_indices[matched_pairs], source_indices[matched_pairs], text_pos[
            run_starts[is_match]
        ], lengths[is_match]


def _find_unmatched_windows(
    rows: pa.RecordBatch,
    words: TokenizedTexts,
    is_matched: np.ndarray,
    min_words: int,
    anchor_words: int,
) -> Columns:
    seed_text_indices, seed_positions = _explode_lists(rows["places"])
    is_seed = _build_coverage_mask(
        words, seed_text_indices, seed_positions.to_numpy(), 1
    )
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, anchor_words)
    text_indices, starts = words.grams(min_words)
    anchor_positions = _winnow(ngrams, starts, min_words - anchor_words + 1)
    is_candidate = is_seed[anchor_positions] & ~is_matched[starts]
    text_indices = text_indices[is_candidate]
    starts = starts[is_candidate]
    return {
        "doc_id": rows["doc_id"].take(text_indices),
        "start": starts - words.bounds[text_indices],
        "length": np.full(len(starts), min_words),
        "source_id": pa.nulls(len(starts)),
        "anchor": ngrams[anchor_positions[is_candidate]].view(np.int64),
        "window": ngram_hashes(hashes, min_words)[starts].view(np.int64),
    }


def _trim_passages(rows: pa.RecordBatch) -> Columns:
    words = tokenize_whitespace(rows["text"])
    text_indices, spans = _explode_lists(rows["spans"])
    keep_mask = ~_build_coverage_mask(
        words, text_indices, *(column.to_numpy() for column in spans.flatten())
    )
    retained_counts = sum_runs(keep_mask, words.bounds, np.int64)
    retained_words = words.distinct.take(words.codes[keep_mask])
    word_lists = pa.LargeListArray.from_arrays(
        sizes_to_offsets(retained_counts), retained_words
    )
    joined = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
    return {
        "doc_id": rows["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - retained_counts,
        "text": joined.view(pa.large_string()),
    }


def _build_coverage_mask(
    words: TokenizedTexts,
    text_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
) -> np.ndarray:
    """Return a mask of the words covered by the spans, clipping each span to the end of its text."""
    sizes = np.clip(words.counts[text_indices] - starts, 0, lengths)
    covered = np.zeros(len(words.codes), bool)
    covered[concat_ranges(words.bounds[text_indices] + starts, sizes)] = True
    return covered


def _explode_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the parent row indices and the flattened values of a list array."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()
