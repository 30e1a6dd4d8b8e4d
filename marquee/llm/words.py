"""The plain word rule shared by the scanners that work inside Arrow batches.

A word is a longest run of ASCII letters, digits and non-ASCII characters, with
A-Z lower-cased.  In UTF-8 every byte of a non-ASCII character is 0x80 or more, so
one byte table states the rule and no text needs decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

_ROWS = 64  # texts taken out of an Arrow batch at a time

_WORD_BYTES = bytes(
    c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 0x20
    for c in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, in order; none for a null."""
    return text.translate(_WORD_BYTES).split() if text else []


def utf8(texts: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow batch as UTF-8 bytes, few of them in memory at once."""
    for at in range(0, len(texts), _ROWS):
        yield from texts.slice(at, _ROWS).cast(pa.large_binary()).to_pylist()
