"""Byte n-grams of whole texts as integers, computed a slice of texts at a time in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from surveyloom.llm.shingles import slices

# ASCII letters and all bytes of other scripts' letters count; everything else becomes a space.
_FOLDED = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def gram_slices(texts: Iterable[str | None], n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, grams, bounds): text ``i`` of the slice has ``grams[bounds[i]:bounds[i + 1]]``.

    A gram packs ``n`` (at most 8) lower-cased bytes, with digits and punctuation
    as spaces. Each text is padded with spaces, so no gram spans two texts and the first and
    last letters have grams of their own. Grams of spaces alone are 0.
    """
    pad = b" " * n
    blank = int.from_bytes(pad, "little")
    for first, part in slices(texts):
        data = _FOLDED[np.frombuffer(pad + pad.join([*part, b""]).lower(), np.uint8)].astype(np.uint64)
        size = len(data) - n
        grams = data[:size].copy()
        for k in range(1, n):
            grams |= data[k:k + size] << np.uint64(8 * k)
        grams[grams == blank] = 0
        yield first, grams, np.concatenate(([0], np.cumsum([len(t) + n for t in part])))
