"""Vectorised 64-bit hashes of the words of whole texts, shared by the text operators.

Texts arrive as UTF-8 bytes whose separators have been turned into spaces. One pass of
prefix sums hashes every word of a block of texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))


def word_table(separators: bytes) -> bytes:
    """A ``bytes.translate`` table: A-Z in lower case, each of ``separators`` as a space."""
    return bytes.maketrans(UPPER + separators, LOWER + b" " * len(separators))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if size > 16 * BLOCK_BYTES:  # a giant word: use the table once, keep the small one
            return table
        _powers[name] = table
    return _powers[name]


def _hash_block(data: bytes) -> np.ndarray:
    """Hashes of the space-separated words of one block, in order."""
    octets = np.frombuffer(data, dtype=np.uint8)
    inside = np.concatenate(([False], octets != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(octets) + 1, dtype=np.uint64)
    np.cumsum((octets.astype(np.uint64) + np.uint64(1)) * _power_table("up", _BASE, len(octets))[:len(octets)],
              out=sums[1:])
    value = (sums[ends] - sums[starts]) * _power_table("down", _BASE_INVERSE, len(octets))[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text cut at spaces, so that memory follows the block size, not the text."""
    start = 0
    while len(text) - start > BLOCK_BYTES:
        cut = text.rfind(b" ", start, start + BLOCK_BYTES)
        cut = cut if cut > start else text.find(b" ", start + BLOCK_BYTES)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def word_hashes(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """For each text in turn, the hashes of its words in order."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        if len(text) > BLOCK_BYTES // 4:
            yield from _split_block(block)
            block, size = [], 0
            yield np.concatenate([_hash_block(piece) for piece in _pieces(text)])
            continue
        block.append(text)
        size += len(text) + 1
        if size > BLOCK_BYTES:
            yield from _split_block(block)
            block, size = [], 0
    yield from _split_block(block)


def _split_block(block: list[bytes]) -> Iterator[np.ndarray]:
    if not block:
        return
    hashes = _hash_block(b" ".join(block))
    ends = np.cumsum([len(text.split()) for text in block])
    yield from np.split(hashes, ends[:-1])
