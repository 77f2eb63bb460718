"""Words of UTF-8 texts that are split at ASCII characters, a bounded piece at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

PIECE_BYTES = 4_000_000
_WHITE = re.compile(rb"[ \t-\r]")


def pieces(data: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes, cut at white space, so never inside a word."""
    start = 0
    while len(data) - start > size:
        gap = _WHITE.search(data, start + size)
        if gap is None:
            break
        yield data[start:gap.start()]
        start = gap.start()
    yield data[start:] if start else data
