"""64-bit hashes of the words of many texts at once, with numpy.

Words are runs of characters other than space and tab to carriage return (0x09-0x0D).  All of
these are single bytes in UTF-8, so words are found on the raw bytes of an Arrow string column.
A word's hash is a polynomial over its bytes, taken from one running sum per block of texts;
no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes, which bounds the memory of a task.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NO_LETTER = np.arange(256) < 128
_NO_LETTER[65:91] = _NO_LETTER[97:123] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit numbers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mixed(np.arange(1, 257, dtype=np.uint64))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _hash_block(
    data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = _SEPARATOR, widths: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts ``data[bounds[i]:bounds[i + 1]]`` and each text's first word.

    With ``widths`` the hashes have a row per word: its first ``width`` bytes for each of them.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separator[data]
    starts = np.flatnonzero(np.diff(inside) == 1)
    ends = np.flatnonzero(np.diff(inside) == -1)
    # a word also ends where its text ends
    cuts = bounds[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    up, down = _powers(max(2 * BLOCK_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=sums[1:])
    firsts = np.searchsorted(starts, bounds)
    if widths:
        starts = starts[:, None]
        ends = np.minimum(ends[:, None], starts + np.array(widths))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), firsts


def word_hashes(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks ``(first text, hashes, firsts)``; text ``first + i`` has ``hashes[firsts[i]:firsts[i + 1]]``.

    Null texts have no words.  With ``lower`` the letters A-Z count as a-z.  A text longer than
    a block makes a block of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        block = data[offsets[first] : offsets[last]]
        hashes, firsts = _hash_block(_LOWER[block] if lower else block, offsets[first : last + 1] - offsets[first])
        yield first, hashes, firsts
        first = last


def stem_hashes(text: bytes, widths: tuple[int, ...]) -> np.ndarray:
    """Distinct hashes of the first ``widths`` bytes of every run of letters, letters A-Z as a-z.

    A run shorter than a width counts whole.  Long texts are hashed in blocks cut at spaces.
    """
    found, start = [], 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK_BYTES // 4)
        end = len(text) if end < 0 else end
        data = _LOWER[np.frombuffer(text[start:end], np.uint8)]
        found.append(np.unique(_hash_block(data, np.array([0, len(data)]), _NO_LETTER, widths)[0]))
        start = end
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive words (none if there are fewer words)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return mixed(total)
