"""Weighted shingle sets, exact weighted Jaccard similarity, and DartMinHash signatures.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element defines random
points (*darts*) in the weight-rank plane, drawn from a Poisson process seeded only by that element.
A dart *hits* a set if it lies below its element's weight in the set. Each dart hashes to one
signature bucket, and the signature keeps the lowest-ranked hit per bucket. Two signatures then
match in a bucket with probability equal to the sets' weighted Jaccard similarity.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    find_run_starts,
    sum_runs,
)
from kerbline.llm.words import ngram_hashes, tokenize_whitespace

# The increment of the SplitMix64 generator, which turns a region's seed into a stream of darts.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_NO_HIT = np.iinfo(np.uint64).max
_COLUMNS_AT_ONCE = 2048


class WeightedSets(NamedTuple):
    """A batch of weighted sets. Set ``i`` is ``elements[bounds[i]:bounds[i + 1]]``, ascending."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return sum_runs(self.weights, self.bounds)

    def similarities(self) -> np.ndarray:
        """Return pairwise weighted Jaccard similarities: sum(min weights) / sum(max weights).

        An element of weight w expands to w distinct features, so the intersections are a product
        of incidence matrices. Only features shared by multiple sets get a column.
        """
        totals = self.totals
        copy_indices = concat_ranges(np.zeros_like(self.weights), self.weights).view(
            np.uint64
        )
        features = np.repeat(self.elements, self.weights) + copy_indices * _STRIDE
        order = np.argsort(features)
        counts = np.diff(find_run_starts(features[order]), append=len(features))
        set_ids = np.repeat(np.arange(len(totals)), totals)[order][
            np.repeat(counts > 1, counts)
        ]
        column_offsets = sizes_to_offsets(counts[counts > 1])
        intersections = np.zeros((len(totals), len(totals)))
        for start in range(0, len(column_offsets) - 1, _COLUMNS_AT_ONCE):
            offsets = column_offsets[start : start + _COLUMNS_AT_ONCE + 1]
            columns = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            incidence = np.zeros((len(totals), len(offsets) - 1), np.float32)
            incidence[set_ids[offsets[0] : offsets[-1]], columns] = 1
            intersections += incidence @ incidence.T
        np.fill_diagonal(intersections, totals)
        return intersections / (totals[:, None] + totals - intersections)


def build_shingle_sets(texts: pa.Array, length: int) -> WeightedSets:
    """Build each text's set of lowercased ``length``-word shingles, weighted by frequency.

    A text with fewer words, including an empty text, produces a single shingle.
    """
    words = tokenize_whitespace(texts)
    padded_offsets = sizes_to_offsets(np.maximum(words.counts, length))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes(
        fold_case=True
    )
    sizes = np.diff(padded_offsets) - length + 1
    shingles = ngram_hashes(padded, length)[concat_ranges(padded_offsets[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    run_starts = find_run_starts(shingles, np.repeat(np.arange(len(sizes)), sizes))
    weights = np.diff(run_starts, append=len(shingles))
    return WeightedSets(
        shingles[run_starts], weights, np.searchsorted(run_starts, offsets)
    )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one row of ``num_hashes`` 32-bit dart fingerprints per set. Sets must be non-empty.

    Darts are generated only up to a rank limit expected to fill all buckets, so a set costs about
    ``elements + num_hashes * log(num_hashes)`` steps. Sets with an empty bucket are retried with
    double the limit.
    """
    sizes = np.diff(sets.bounds)
    min_hits = np.full((len(sizes), num_hashes), _NO_HIT, np.uint64)
    rank_limits = num_hashes * (math.log(num_hashes) + 2) / sets.totals
    pending = np.arange(len(sizes))
    while len(pending):
        indices = concat_ranges(sets.bounds[pending], sizes[pending])
        set_ids = np.repeat(pending, sizes[pending])
        _throw_darts(
            min_hits,
            rank_limits,
            set_ids,
            sets.elements[indices],
            sets.weights[indices],
        )
        pending = pending[(min_hits[pending] == _NO_HIT).any(axis=1)]
        rank_limits = rank_limits * 2
    return min_hits.astype(np.uint32)


def _throw_darts(
    min_hits: np.ndarray,
    rank_limits: np.ndarray,
    set_ids: np.ndarray,
    seeds: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Generate darts in the weight regions [0, 1), [1, 3), [3, 7), ... that each element spans."""
    width = 1
    while len(set_ids):
        seeds = mix64(seeds + _STRIDE)
        _throw_darts_in_region(
            min_hits, rank_limits, set_ids, seeds, (weights - width + 1) / width, width
        )
        width *= 2
        active = np.flatnonzero(weights > width - 1)
        set_ids = set_ids[active]
        seeds = seeds[active]
        weights = weights[active]


def _throw_darts_in_region(
    min_hits: np.ndarray,
    rank_limits: np.ndarray,
    set_ids: np.ndarray,
    states: np.ndarray,
    coverage: np.ndarray,
    width: int,
) -> None:
    """Generate each region's darts in rank order, updating ``min_hits`` in place.

    A dart is a hit if it falls within ``coverage``, the fraction of the region below the weight.
    """
    num_hashes = min_hits.shape[1]
    ranks = np.zeros(len(set_ids))
    while len(set_ids):
        states = states + _STRIDE
        draws = mix64(states)
        ranks = ranks - np.log1p((draws >> 11).view(np.int64) * -(2.0**-53)) / width
        active = np.flatnonzero(ranks <= rank_limits[set_ids])
        set_ids = set_ids[active]
        states = states[active]
        coverage = coverage[active]
        ranks = ranks[active]
        # Dart bit layout: 16 for the weight position, 16 for the bucket, 32 for the fingerprint.
        darts = mix64(draws[active])
        buckets = ((darts >> 32) & 0xFFFF).view(np.int64) * num_hashes >> 16
        packed_hits = ranks.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        packed_hits |= darts & 0xFFFFFFFF
        packed_hits[(darts >> 48).view(np.int64) >= coverage * 2**16] = _NO_HIT
        np.minimum.at(min_hits.reshape(-1), set_ids * num_hashes + buckets, packed_hits)
