"""Distinct word shingles of whole texts as 64-bit hashes.

Texts are hashed many at a time with numpy: a running sum of keyed byte values
gives the hash of any byte range by one subtraction, so no Python object is
made per word. Work is done in slices of about ``SLICE_BYTES`` of text, so memory does not
grow with the size of a Spark batch; one longer text is a slice of its own.

Equal shingles always have equal hashes. Two different shingles share a hash
with a probability of about 1 in 2**64 per pair, which is what "distinct" and
"shared" mean in the functions built on these.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SLICE_BYTES = 1 << 20

_U = np.uint64
_BYTE_KEYS = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

# The ASCII white space that separates words: space and the controls 9 to 13.
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
# For normalised words every ASCII character but letters and digits separates.
_NOT_WORD = np.zeros(256, bool)
_NOT_WORD[:128] = [not chr(c).isalnum() for c in range(128)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int, kept: dict = {}) -> np.ndarray:
    have = kept.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES * 2), base, np.uint64)
        factors[0] = 1
        have = np.cumprod(factors, dtype=np.uint64)
        if n <= SLICE_BYTES * 2:
            kept[base] = have
    return have[:n]


def slices(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, UTF-8 texts) in slices of about ``SLICE_BYTES``; None is empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > SLICE_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield first, held


def word_hashes(texts: list[bytes], normalise: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word (plus the end).

    Words are what ASCII white space separates, with A-Z lower-cased. With
    ``normalise``, punctuation separates words too.
    """
    data = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    gap = (_NOT_WORD if normalise else _SPACE)[data]
    if normalise:  # dashes, quotes and ellipses are E2 80 xx in UTF-8, the no-break space is C2 A0
        for at in (np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80)) if len(data) > 2 else ()):
            gap[at:at + 3] = True
        for at in np.flatnonzero((data[:-1] == 0xC2) & (data[1:] == 0xA0)):
            gap[at:at + 2] = True
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap)).view(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _powers(_BASE, len(data)), out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts] if len(starts) else np.zeros(0, np.uint64))
    return words, np.concatenate(([0], np.searchsorted(starts, ends_of_texts)))


def shingle_sets(texts: Iterable[str | None], width: int, normalise: bool = False,
                 short_as_one: bool = False, also: Iterable[int] = ()) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``width`` words of each text, in the order of the texts.

    A text with fewer words has none, or with ``short_as_one`` its whole word
    sequence as one shingle. A text without words has none either way. ``also`` lists smaller
    widths whose shingles are added, each hashed like a text of just these words.
    """
    keys = mix(np.arange(1, width + 1, dtype=np.uint64)) | _U(1)
    for _, part in slices(texts):
        words, at = word_hashes(part, normalise)
        n = max(0, len(words) - width + 1)
        joined = np.zeros(n, np.uint64)
        for k in range(width):
            joined += words[k:k + n] * keys[k]
        joined = mix(joined)
        shorter = [(k, mix(sum(words[j:len(words) - k + 1 + j] * keys[j] for j in range(k)) + _U(k))) for k in also if k <= len(words)]
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= width:
                own = np.sort(joined[a:b - width + 1])
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif short_as_one and b > a:
                own = mix((words[a:b] * keys[:b - a]).sum(keepdims=True) + _U(b - a))
            else:
                own = np.zeros(0, np.uint64)
            yield np.unique(np.concatenate((own, *(found[a:max(a, b - k + 1)] for k, found in shorter)))) if shorter else own
