"""Word-aligned packing of unsigned integers: the top four bits of a 64-bit word say how many values share its rest."""

from __future__ import annotations

import numpy as np

#: Values per word for selectors 0 to 13; each takes 60 // n bits. Selector 14 points to an escaped value.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = len(COUNTS)

#: Words in a block. The number of values before each block is kept, so that readers can start there.
BLOCK = 1024

_STEPS = np.array([*COUNTS, 1])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (words, number of values before each block, values too large for a word)."""
    n_values = len(values)
    padded = np.concatenate([values.astype(np.uint64), np.zeros(COUNTS[0], np.uint64)])
    # bits of a value from its exponent as a float; those beyond 2**53 may count one bit more, which does no harm
    bits = ((padded.astype(np.float64).view(np.uint64) >> np.uint64(52)).astype(np.int64) - 1022).clip(0).astype(np.uint8)
    best, widest, n = np.full(n_values, ESCAPE, np.uint8), bits[:n_values].copy(), 1
    for selector in range(ESCAPE - 1, -1, -1):  # ever more values, so later finds replace earlier ones
        while n < COUNTS[selector]:
            np.maximum(widest, bits[n : n + n_values], out=widest)
            n += 1
        fits = widest <= 60 // n
        if not fits.any():
            break
        best[fits] = selector
    steps, starts, at = _STEPS[best].tolist(), [], 0
    while at < n_values:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = best[starts]
    words, escapes = selectors.astype(np.uint64) << np.uint64(60), np.zeros(0, np.uint64)
    for selector in np.unique(selectors):
        here = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            escapes = padded[starts[here]]
            words[here] |= np.arange(len(here), dtype=np.uint64)
            continue
        n, first, word = COUNTS[selector], starts[here], words[here]
        for k in range(n):
            word |= padded[first + k] << np.uint64(k * (60 // n))
        words[here] = word
    return words, starts[::BLOCK].astype(np.uint64), escapes


def decode(words: np.ndarray, firsts: np.ndarray, escapes: np.ndarray, n_values: int, block: int = 0) -> np.ndarray:
    """The values again, from the given block on. Each selector's words are unpacked together."""
    words, n_values = words[block * BLOCK :], n_values - int(firsts[block]) if len(firsts) else 0
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    starts = np.cumsum(_STEPS[selectors]) - _STEPS[selectors]
    out = np.zeros(n_values + COUNTS[0], np.uint64)
    for selector in np.unique(selectors):
        here = np.flatnonzero(selectors == selector)
        first, word = starts[here], words[here]
        if selector == ESCAPE:
            out[first] = escapes[(word & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        n = COUNTS[selector]
        mask = np.uint64((1 << 60 // n) - 1)
        for k in range(n):
            out[first + k] = (word >> np.uint64(k * (60 // n))) & mask
    return out[:n_values]
