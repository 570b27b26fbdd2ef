"""Encoding texts through a table of distinct chunks.

Where no token can cross a boundary, a text's ids are the ids of its chunks one after another.
Words repeat a lot, so each distinct chunk is encoded once and looked up afterwards.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

#: Distinct chunks kept per Python worker (about 200 bytes each); a full table starts afresh.
MAX_CHUNKS = 500_000


class ChunkTable(dict):
    """Maps a chunk to its ids as little-endian unsigned 32-bit numbers, encoding it when new.

    ``prefix`` is put before a key to give the chunk; ``encode`` returns a chunk's ids.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], prefix: str = ""):
        super().__init__()
        self._encode, self._prefix = encode, prefix

    def __missing__(self, key: str) -> bytes:
        if len(self) >= MAX_CHUNKS:
            self.clear()
        value = self[key] = array("I", self._encode(self._prefix + key)).tobytes()
        return value
