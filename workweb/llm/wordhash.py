"""Words and word shingles of many texts at once, as 64-bit hashes.

Texts are hashed as UTF-8 bytes with numpy: a running polynomial hash over
the bytes gives the hash of any word from two prefix sums, so no Python
object is made per word.  Two ways to cut words are offered: at white space
only (``SPACED``), and at everything but letters and digits (``PLAIN``).
The first ignores the case of A-Z, the second of all letters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LANE = np.uint64(0xD6E8FEB86659FD93)

#: Texts are hashed in pieces of about this many bytes; one longer text is one piece.
PIECE_BYTES = 1 << 20


def _table(is_word) -> np.ndarray:
    """Byte to letter code: 0 between words, else the lower-cased byte."""
    codes = np.arange(256, dtype=np.uint8)
    codes[65:91] += 32
    return np.where([is_word(b) for b in range(256)], codes, 0).astype(np.uint8)


SPACED = _table(lambda b: b != 32 and not 9 <= b <= 13 and b != 0)
SPACED[0] = 1  # a NUL character is part of a word
PLAIN = _table(lambda b: b >= 128 or chr(b).isalnum())


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES + 1)
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64))]).astype(np.uint64)
                for b in (_BASE, _BASE_INVERSE)
            )
        return self.up[:n], self.down[:n]


powers = _Powers()


def word_hashes(
    texts: Sequence[str | None], table: np.ndarray = SPACED, first: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start.

    The second array has one more entry than there are texts.  A text that is
    null or empty has no words.  With ``first``, only so many leading bytes of
    each word count.
    """
    texts = [(t or "").lower() if table is PLAIN else t or "" for t in texts]
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    codes = table[data]
    inside = codes != 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if first:
        ends = np.minimum(ends, starts + first)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    text_starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, in order; fewer words give one hash of them all."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * _LANE + words[i : len(words) - width + 1 + i]
    return mixed(total + np.uint64(width))


def pieces(texts: Sequence[str | None]) -> Iterator[slice]:
    """Slices of ``texts`` of about PIECE_BYTES each, so that memory stays bounded."""
    begin = held = 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if held and held + length > PIECE_BYTES:
            yield slice(begin, i)
            begin, held = i, 0
        held += length + 1
    if begin < len(texts):
        yield slice(begin, len(texts))
