"""Simple-8b encoding of token ids, with escapes and independently decodable blocks.

See Anh and Moffat, "Index Compression Using 64-Bit Words" (2010). The top four bits of a word
select how its other 60 are divided into equal slots, with the first id in the lowest bits.

One rare token would force wide slots on its neighbours, so a slot of all ones is an escape code
that refers to the next id in a separate list. Words never cross a block boundary, and each
block's word and escape offsets are stored, so any range of blocks can be decoded independently
in a few array operations.
"""

from typing import NamedTuple

import numpy as np

from kerbline.llm.arrays import sizes_to_offsets, sum_runs

# Slot count and bit width for selectors 0 to 15. Zero-width slots decode to 0.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)

BLOCK_IDS = 512

_MASKS = (np.uint64(1) << WIDTHS) - np.uint64(1)
_MAX_ESCAPES = 2


class EncodedBlocks(NamedTuple):
    """Block ``i`` starts at ``words[word_offsets[i]]`` and ``escapes[escape_offsets[i]]``."""

    n_ids: int
    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode unsigned 32-bit ids. Escapes use 16 bits if all ids fit, and 32 bits otherwise."""
    escape_dtype = np.dtype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
    best_selectors = _choose_selectors(ids, escape_dtype.itemsize)
    starts = _find_word_starts(best_selectors)
    starts = starts[starts < len(ids)]
    selectors = best_selectors.reshape(-1)[starts]
    sizes = np.diff(starts, append=len(ids))

    masks = np.repeat(_MASKS[selectors], sizes)
    slots = np.minimum(ids, masks)
    escape_indices = np.flatnonzero((slots == masks) & (masks > 0))
    slots <<= _slot_bit_offsets(selectors, sizes)
    words = np.bitwise_or.reduceat(slots, starts) | selectors.astype(np.uint64) << 60
    block_bounds = _block_bounds(len(ids))
    offsets = np.searchsorted(starts, block_bounds), np.searchsorted(
        escape_indices, block_bounds
    )
    return EncodedBlocks(
        len(ids), words, ids[escape_indices].astype(escape_dtype), *offsets
    )


def decode(
    encoded: EncodedBlocks, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the ids in ``[start, stop)``, decoding only the blocks that contain them."""
    stop = encoded.n_ids if stop is None else stop
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    offsets = encoded.word_offsets[start_block : stop_block + 1].astype(np.int64)
    words = encoded.words[offsets[0] : offsets[-1]]
    selectors = (words >> 60).astype(np.int64)
    # The last word of a block may have unused slots.
    sizes = SLOTS[selectors]
    word_bounds = offsets - offsets[0]
    block_sizes = np.diff(_block_bounds(encoded.n_ids)[start_block : stop_block + 1])
    sizes[word_bounds[1:] - 1] -= sum_runs(sizes, word_bounds) - block_sizes

    masks = np.repeat(_MASKS[selectors], sizes)
    ids = np.repeat(words, sizes)
    ids >>= _slot_bit_offsets(selectors, sizes)
    ids &= masks
    escape_indices = np.flatnonzero((ids == masks) & (masks > 0))
    ids[escape_indices] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
    ]
    return ids[start - start_block * BLOCK_IDS :][: stop - start].astype("<u4")


def _block_bounds(n_ids: int) -> np.ndarray:
    return np.append(np.arange(0, n_ids, BLOCK_IDS), n_ids)


def _choose_selectors(ids: np.ndarray, escape_bytes: int) -> np.ndarray:
    """Choose the selector with the fewest bytes per id for a word starting at each position."""
    blocks = np.pad(ids, (0, -len(ids) % BLOCK_IDS)).reshape(-1, BLOCK_IDS)
    # Pack cost and selector into one integer so a minimum picks both. One id always fits a word.
    best = np.full(blocks.shape, 0xFFFF, np.uint16)
    active_indices = np.arange(len(blocks))
    for selector in reversed(range(15)):
        n_slots = int(SLOTS[selector])
        mask = int(_MASKS[selector])
        overflows = (blocks >= max(mask, 1)).view(np.uint8)
        escape_counts = overflows.copy()
        for offset in range(1, n_slots):
            escape_counts[:, :-offset] += overflows[:, offset:]
        is_invalid = escape_counts > (_MAX_ESCAPES if mask else 0)
        # Near the end of a block, the previously tried selector already covers all remaining ids.
        is_invalid[:, BLOCK_IDS - SLOTS[selector + 1] :] = True
        if is_invalid.all():
            break
        cost = (escape_counts * np.uint16(escape_bytes) + 8) * np.uint16(
            480 // n_slots << 4
        ) | selector
        best[active_indices] = np.minimum(
            best[active_indices], cost | is_invalid * np.uint16(0xFFFF)
        )
        # Prune blocks where this slot width fits nowhere, since narrower slots won't fit either.
        has_fit = ~is_invalid.all(axis=1)
        blocks = blocks[has_fit]
        active_indices = active_indices[has_fit]
    return (best & 15).astype(np.uint8)


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word, stepping through all blocks at once."""
    steps = SLOTS.astype(np.uint8).take(selectors.reshape(-1))
    is_start = np.zeros(len(steps), bool)
    block_starts = np.arange(0, len(steps), BLOCK_IDS)
    positions = block_starts
    block_ends = block_starts + BLOCK_IDS
    while len(positions):
        is_start[positions] = True
        positions = positions + steps[positions]
        in_bounds = positions < block_ends
        positions = positions[in_bounds]
        block_ends = block_ends[in_bounds]
    return np.flatnonzero(is_start)


def _slot_bit_offsets(selectors: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each id's bit offset in its word. uint8 suffices, as only small differences matter."""
    bounds = sizes_to_offsets(sizes)
    positions = np.resize(np.arange(256, dtype=np.uint8), bounds[-1])
    slot_indices = positions - np.repeat(bounds[:-1].astype(np.uint8), sizes)
    return slot_indices * np.repeat(WIDTHS[selectors], sizes)
