"""Marginalize over all segmentations of byte strings into the subword pieces of a vocabulary.

See Kudo, "Subword Regularization" (ACL 2018). A string's byte boundaries are the states of a
lattice, and each occurrence of a piece is an edge. The forward algorithm sums over all paths in
one pass. Each step is vectorized across all strings in a batch.
"""

import base64
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import sizes_to_offsets, to_byte_buffer
from kerbline.llm.words import TokenizedTexts, split_into_chunks


class Lattice(NamedTuple):
    """Lattice edges for a batch of strings, sorted by start offset within their string.

    Attributes:
        steps: The slice of edges starting at each offset. Target states are unique within a step.
        state_bounds: String ``i`` has states in ``[state_bounds[i], state_bounds[i + 1])``.
    """

    strings: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    steps: list[slice]
    state_bounds: np.ndarray

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each string under each model.

        ``log_probs`` has one row per piece and one column per model.
        """
        return self._forward(log_probs.take(self.pieces, axis=0))[
            self.state_bounds[1:] - 1
        ]

    def posteriors(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability using the forward-backward algorithm."""
        forward = self._forward(edge_log_probs)
        final_states = self.state_bounds[1:] - 1
        backward = np.full(len(forward), -np.inf)
        backward[final_states] = 0
        for step in reversed(self.steps):
            outgoing_scores = edge_log_probs[step] + backward[self.targets[step]]
            np.logaddexp.at(backward, self.sources[step], outgoing_scores)
        log_joint = forward[self.sources] + edge_log_probs + backward[self.targets]
        return np.exp(log_joint - forward[final_states][self.strings])

    def _forward(self, edge_log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((self.state_bounds[-1], *edge_log_probs.shape[1:]), -np.inf)
        forward[self.state_bounds[:-1]] = 0
        for step in self.steps:
            incoming_scores = (
                forward.take(self.sources[step], axis=0) + edge_log_probs[step]
            )
            targets = self.targets[step]
            forward[targets] = np.logaddexp(
                forward.take(targets, axis=0), incoming_scores
            )
        return forward


class Vocabulary:
    """A trie of byte-level pieces. All single bytes are added so that any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        single_bytes = [bytes([value]) for value in range(256)]
        piece_ids = {
            piece: i for i, piece in enumerate(dict.fromkeys([*pieces, *single_bytes]))
        }
        self.size = len(piece_ids)
        # Nodes are numbered breadth-first: node b is byte b, and siblings have consecutive IDs.
        prefixes = {
            piece[:end] for piece in piece_ids for end in range(1, len(piece) + 1)
        }
        node_ids = {
            prefix: i for i, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        multibyte_prefixes = list(node_ids)[256:]
        self._piece_at = np.array(
            [piece_ids.get(prefix, -1) for prefix in node_ids], np.int32
        )
        self._parents = np.array(
            [node_ids[prefix[:-1]] for prefix in multibyte_prefixes], np.int32
        )
        self._last_pairs = np.array(
            [int.from_bytes(prefix[-2:]) for prefix in multibyte_prefixes], np.uint16
        )
        self._children: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, where each line holds a base64-encoded piece and its rank."""
        return cls(
            [base64.b64decode(piece) for piece in Path(path).read_bytes().split()[::2]]
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into word-like chunks at byte pairs that do not occur in any piece.

        Every segmentation shares these boundaries, so a text's likelihood is the product of its
        chunks' likelihoods.
        """
        data, bounds = to_byte_buffer(texts)
        is_boundary = np.ones(2**16, bool)
        is_boundary[self._last_pairs] = False
        return split_into_chunks(
            data, bounds, is_boundary[data[:-1].astype(np.uint16) << 8 | data[1:]]
        )

    def lattice(self, strings: pa.Array) -> Lattice:
        data, bounds = to_byte_buffer(strings)
        string_ids = np.repeat(np.arange(len(strings)), np.diff(bounds))
        starts, ends, piece_ids = self._occurrences(data, bounds[string_ids + 1])
        offsets = np.arange(len(data)) - bounds[string_ids]
        offsets = offsets.astype(np.min_scalar_type(offsets.max(initial=0)))[starts]
        order = np.argsort(offsets, kind="stable")
        steps = [
            slice(*step)
            for step in pairwise(sizes_to_offsets(np.bincount(offsets)).tolist())
        ]
        starts = starts[order]
        string_ids = string_ids[starts]
        state_bounds = bounds + np.arange(len(bounds))
        states = starts + string_ids, ends[order] + string_ids
        return Lattice(string_ids, *states, piece_ids[order], steps, state_bounds)

    def _occurrences(
        self, data: np.ndarray, string_ends: np.ndarray
    ) -> list[np.ndarray]:
        """Return each match's start, end and piece ID by traversing the trie from every offset."""
        first_child, child_ranks = self._child_tables()
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        length = 1
        matches = []
        while not matches or len(starts):
            piece_ids = self._piece_at[nodes]
            ends = starts + length
            match_indices = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (starts[match_indices], ends[match_indices], piece_ids[match_indices])
            )
            ranks = child_ranks[nodes << 8 | data.take(ends, mode="clip")]
            active = np.flatnonzero((ranks > 0) & (ends < string_ends[starts]))
            starts = starts[active]
            nodes = first_child[nodes[active]] + ranks[active] - 1
            length += 1
        return [np.concatenate(column) for column in zip(*matches)]

    def _child_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's first child and a (node, byte) lookup table of 1-based child ranks.

        The tables are large and sparse, so each task builds them lazily to avoid serializing them.
        """
        if self._children is None:
            child_offsets = np.searchsorted(
                self._parents, np.arange(len(self._piece_at))
            )
            ranks = np.arange(len(self._parents)) - child_offsets[self._parents] + 1
            table = np.zeros(
                (len(child_offsets), 256), np.min_scalar_type(ranks.max(initial=0))
            )
            table[self._parents, self._last_pairs & 0xFF] = ranks
            self._children = child_offsets + 256, table.reshape(-1)
        return self._children
