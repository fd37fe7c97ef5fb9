"""Vectorised Simple-8b encoding of token ids (Anh and Moffat, 2010).

The top four bits of a 64-bit word select how the other 60 are split into equal-width slots. A slot
stores an id plus one, lowest slot first. Zero is the escape code: the id is the next entry in a
separate list, so a very large id does not force wide slots on its neighbours. No word spans two
blocks of ``BLOCK_IDS`` ids, so each block can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

# Per selector, the number of slots and their width in bits.
SELECTORS = (
    (240, 0),
    (120, 0),
    (60, 1),
    (30, 2),
    (20, 3),
    (15, 4),
    (12, 5),
    (10, 6),
    (8, 7),
    (7, 8),
    (6, 10),
    (5, 12),
    (4, 15),
    (3, 20),
    (2, 30),
    (1, 60),
)
SLOTS = np.array([slots for slots, _ in SELECTORS])
PAYLOAD_BITS = 60
BLOCK_IDS = 1024
# Ids at or above this threshold would take at least half a word, which is the cost of an escape.
ESCAPE_THRESHOLD = (1 << 20) - 1


class EncodedBlocks(NamedTuple):
    """Encoded ids, with per-block word and escape counts."""

    words: np.ndarray
    escapes: np.ndarray
    word_counts: np.ndarray
    escape_counts: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode unsigned 32-bit ``ids``, padding the last block with empty slots."""
    num_blocks = -(-len(ids) // BLOCK_IDS)
    escape_indices = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    codes = np.zeros(num_blocks * BLOCK_IDS, np.uint32)
    codes[: len(ids)] = ids + 1
    codes[escape_indices] = 0

    densest = _densest_selectors(codes.reshape(num_blocks, BLOCK_IDS)).ravel()
    starts = _word_starts(densest)
    selectors = densest[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for slots, bits, word_indices in _group_by_selector(selectors):
        offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(slots):
            packed |= codes[slot:][offsets].astype(np.uint64) << (slot * bits)
        words[word_indices] = packed
    return EncodedBlocks(
        words,
        ids[escape_indices],
        np.bincount(starts // BLOCK_IDS, minlength=num_blocks),
        np.bincount(escape_indices // BLOCK_IDS, minlength=num_blocks),
    )


def decode(words: np.ndarray, escapes: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` ids from the ``words`` and ``escapes`` of any run of blocks."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    sizes = SLOTS[selectors]
    starts = np.cumsum(sizes) - sizes
    codes = np.zeros(sizes.sum(), np.uint32)
    for slots, bits, word_indices in _group_by_selector(selectors):
        offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(slots):
            codes[slot:][offsets] = packed >> (slot * bits) & ((1 << bits) - 1)
    escape_indices = np.flatnonzero(codes[:count] == 0)
    ids = codes[:count] - 1
    ids[escape_indices] = escapes[: len(escape_indices)]
    return ids


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """Return (slot count, bit width, word indices) for each used selector that has a payload."""
    used = np.flatnonzero(np.bincount(selectors))
    return [
        (*SELECTORS[i], np.flatnonzero(selectors == i)) for i in used if SELECTORS[i][1]
    ]


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most codes starting at each position in each block."""
    selectors = np.full(codes.shape, len(SELECTORS) - 1, np.uint8)
    bits_in_use, window_size = codes, 1
    for slots, bits in reversed(SELECTORS[:-1]):
        extra_slots = slots - window_size
        window_size = slots
        bits_in_use = bits_in_use[:, :-extra_slots] | bits_in_use[:, extra_slots:]
        fits = bits_in_use < 1 << bits
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return word start positions under greedy packing, processing all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        positions = positions[positions % BLOCK_IDS != 0]
    return np.flatnonzero(is_start)
