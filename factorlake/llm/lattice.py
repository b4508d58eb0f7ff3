"""All segmentations of many words at once.

The words of a batch lie in one byte array, each after a space that marks its start.
An arc is a vocabulary piece found at a position. Forward and backward sums go
over the arcs of all words together, offset by offset, and hold one column for
each of several sets of piece probabilities.
"""

from __future__ import annotations

import numpy as np

from factorlake.llm.words import byte_hashes

LONGEST_WORD = 48
WORDS_AT_ONCE = 2000  # keeps the arcs of a batch in the processor's cache
PER_BYTE = 300.0  # sums grow by this factor a byte, which keeps them within the range of a double


class Lattice:
    """Pieces in a fixed order; probabilities are arrays of shape (pieces, sets)."""

    def __init__(self, pieces: list[bytes]):
        lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(lengths)
        hashes = byte_hashes(np.frombuffer(b"".join(pieces), dtype=np.uint8), ends - lengths, ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.lengths = lengths
        self.longest = min(LONGEST_WORD + 1, int(lengths.max()))
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[hashes >> np.uint64(44)] = True

    def arcs(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """Start offset in the word, first and last position, and piece of every arc; then the words' first and last positions."""
        data = np.frombuffer(b"".join(b" " + w + b" " for w in words), dtype=np.uint8)
        sizes = np.array([len(w) + 2 for w in words])
        lasts = np.cumsum(sizes) - 1
        firsts = lasts - sizes + 1
        places = np.arange(len(data))
        room = np.repeat(lasts, sizes) - places
        begins, ends = [], []
        for length in range(1, self.longest + 1):
            places = places[room[places] >= length]
            begins.append(places)
            ends.append(places + length)
        begin, end = np.concatenate(begins), np.concatenate(ends)
        hashes = byte_hashes(data, begin, end)
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[likely]
        begin, end, piece = begin[likely[hit]], end[likely[hit]], self.order[at[hit]]
        return begin - np.repeat(firsts, sizes)[begin], begin, end, piece, firsts, lasts

    def _forward(self, arcs: tuple[np.ndarray, ...], scaled: np.ndarray) -> np.ndarray:
        offset, begin, end, piece, firsts, lasts = arcs
        sums = np.zeros((lasts[-1] + 1, scaled.shape[1]))
        sums[firsts] = 1.0
        order = np.argsort(offset, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(offset[order])) + 1):  # no two of these arcs end at one position
            sums[end[own]] += sums[begin[own]] * scaled[piece[own]]
        return sums

    def scaled(self, probabilities: np.ndarray) -> np.ndarray:
        return probabilities * PER_BYTE ** self.lengths[:, None]

    def log10(self, words: list[bytes], scaled: np.ndarray) -> np.ndarray:
        """log10 of each word's probability over all segmentations, one column per set. Words have at most ``LONGEST_WORD`` bytes."""
        if not words:
            return np.zeros((0, scaled.shape[1]))
        arcs = self.arcs(words)
        firsts, lasts = arcs[4:]
        return np.log10(self._forward(arcs, scaled)[lasts]) - np.log10(PER_BYTE) * (lasts - firsts)[:, None]

    def uses(self, words: list[bytes], weights: np.ndarray, scaled: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, summed with the words' weights in each set."""
        total = np.zeros(scaled.shape)
        if not words:
            return total
        arcs = self.arcs(words)
        offset, begin, end, piece, firsts, lasts = arcs
        sums = self._forward(arcs, scaled)
        after = np.zeros(sums.shape)
        after[lasts] = weights / sums[lasts]
        to_end = offset + end - begin
        order = np.argsort(-to_end, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(to_end[order])) + 1):  # no two of these arcs begin at one position
            after[begin[own]] += scaled[piece[own]] * after[end[own]]
        expected = sums[begin] * scaled[piece] * after[end]
        for k in range(total.shape[1]):
            total[:, k] = np.bincount(piece, expected[:, k], len(total))
        return total
