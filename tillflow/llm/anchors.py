"""Cut texts into runs of neighbouring substrings that share an anchor.

Equal substrings have equal anchors, wherever they stand, so substrings that
repeat need only be sought among those whose anchor repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

LENGTH = 200  # bytes of the substrings that count as repeated
GRAM = 32  # bytes of an anchor; a power of two
CHOICES = LENGTH - GRAM + 1  # grams in a substring, of which the smallest hash is the anchor
PIECE = 1 << 20  # substrings looked at together


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each place on, built up by doubling."""
    hashes, width, factor = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1, 0xD6E8FEB86659FD93
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % (1 << 64) | 1, width * 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def anchor_runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run: its anchor's hash, its bytes' hash, its first substring's place and its number of substrings."""
    for start in range(0, len(text) - LENGTH + 1, PIECE):
        piece = text[start : start + PIECE + LENGTH - 1]
        hashes = gram_hashes(np.frombuffer(piece, np.uint8))
        low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= CHOICES:
            low, width = np.minimum(low[:-width], low[width:]), width * 2
        rest = CHOICES - width
        low = np.minimum(low[: len(low) - rest], low[rest:]) if rest else low
        anchors = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        firsts = np.flatnonzero(np.diff(anchors, prepend=-1))
        counts = np.diff(firsts, append=len(anchors))
        ends = firsts + counts + LENGTH - 1
        contents = [xxhash.xxh3_64_intdigest(piece[a:b]) for a, b in zip(firsts.tolist(), ends.tolist())]
        yield hashes[anchors[firsts]].view(np.int64), np.array(contents, np.uint64).view(np.int64), firsts + start, counts
