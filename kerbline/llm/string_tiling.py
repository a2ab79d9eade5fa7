"""Greedy string tiling with running Karp-Rabin matching.

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
Tiles are common token sequences that do not overlap in either string. The longest match is always
marked first. Tiles may appear in any order, so matching is robust to sentence reordering.
"""

import heapq
from collections import defaultdict
from itertools import groupby
from typing import NamedTuple

import numpy as np

from kerbline.llm.arrays import sizes_to_offsets

# Base of the rolling hash. It must be odd to have an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class RollingHashes:
    """Karp-Rabin hashes for any window over a sequence of 64-bit tokens."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        powers = np.full(len(tokens), _HASH_BASE, np.uint64).cumprod()
        self._inverses = np.full(
            len(tokens), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), (tokens * powers).cumsum())
        )

    def unmarked(self, length: int, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of every window of ``length`` unmarked tokens."""
        cumulative_marks = sizes_to_offsets(marks)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._inverses[starts],
        )


def find_greedy_tiles(
    pattern: RollingHashes, text: RollingHashes, min_match: int
) -> list[Tile]:
    """Return tiles of at least ``min_match`` tokens.

    Ties are broken by earliest position in the pattern, then in the text. The search length starts
    at the pattern length and is halved once no matches of that length remain.
    """
    tiling = _Tiling(pattern, text)
    length = len(pattern.tokens)
    while length >= min_match and not tiling.pattern_marks.all():
        tiling.mark(tiling.scan(length), length)
        length = max(length // 2, min_match) if length > min_match else 0
    return tiling.tiles


class _Tiling:
    def __init__(self, pattern: RollingHashes, text: RollingHashes) -> None:
        self.pattern, self.text = pattern, text
        self.pattern_marks = np.zeros(len(pattern.tokens), bool)
        self.text_marks = np.zeros(len(text.tokens), bool)
        self.tiles: list[Tile] = []

    def scan(self, length: int) -> list[Tile]:
        """Match unmarked windows of ``length`` tokens by hash and chain them into maximal matches."""
        pattern_starts, pattern_hashes = self.pattern.unmarked(
            length, self.pattern_marks
        )
        text_starts, text_hashes = self.text.unmarked(length, self.text_marks)
        starts_by_hash = defaultdict(list)
        for start, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
            starts_by_hash[window_hash].append(start)
        hits = np.isin(text_hashes, pattern_hashes)
        matches, last_match_by_diagonal = [], {}
        for text_start, window_hash in zip(
            text_starts[hits].tolist(), text_hashes[hits].tolist()
        ):
            for start in starts_by_hash[window_hash]:
                match = last_match_by_diagonal.get(text_start - start)
                if match and match[0] + match[2] == start + length - 1:
                    match[2] += 1
                else:
                    matches.append([start, text_start, length])
                    last_match_by_diagonal[text_start - start] = matches[-1]
        return [Tile(*match) for match in matches]

    def mark(self, matches: list[Tile], min_length: int) -> None:
        """Mark matches as tiles, longest first, and requeue the usable parts of occluded matches."""
        queue = sorted(
            (-length, start, text_start) for start, text_start, length in matches
        )
        while queue and np.count_nonzero(~self.pattern_marks) >= min_length:
            priority, start, text_start = heapq.heappop(queue)
            pattern_span = slice(start, start - priority)
            text_span = slice(text_start, text_start - priority)
            usable = self.pattern.tokens[pattern_span] == self.text.tokens[text_span]
            usable &= ~(self.pattern_marks[pattern_span] | self.text_marks[text_span])
            if usable.all():
                self.pattern_marks[pattern_span] = self.text_marks[text_span] = True
                self.tiles.append(Tile(start, text_start, -priority))
                continue
            for is_usable, run in groupby(usable.tolist()):
                length = len(list(run))
                if is_usable and length >= min_length:
                    heapq.heappush(queue, (-length, start, text_start))
                start, text_start = start + length, text_start + length
