"""Byte-level text helpers shared by the operators: word hashes, word shingles and Arrow plumbing.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.  Words are
hashed to 64 bits with array operations, so no Python object is made per word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
#: Short texts are hashed together up to this size, at which the arrays still fit the processor's cache.
TOGETHER_BYTES = 1 << 15
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=np.int8)
_SPACE[[0x20, *range(0x09, 0x0E)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE_BYTES = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x + np.uint64((seed * 0xA0761D6478BD642F + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(256, dtype=np.uint64), 7)


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        out = np.full(n, base % 2**64, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = _powers(_BASE, 1 << 12)
    down = _powers(pow(_BASE, -1, 2**64), 1 << 12)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        return cls.up, cls.down


def _chunks(raw: bytes) -> Iterator[bytes]:
    """Cut a very long text at white space, so that arrays stay small."""
    at = 0
    while len(raw) - at > CHUNK_BYTES:
        cut = _SPACE_BYTES.search(raw, at + CHUNK_BYTES)
        if not cut:
            break
        yield raw[at:cut.start()]
        at = cut.end()
    yield raw[at:] if at else raw


def _word_codes(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, hash and ending of every word in order."""
    data = _LOWER[np.frombuffer(raw, dtype=np.uint8)]
    space = np.ones(len(data) + 2, dtype=np.int8)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64), np.empty(0, np.int32)
    up, down = _Powers.upto(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    before = np.where(ends - starts > 1, data[ends - 2], 0)
    return starts, hashes, data[ends - 1].astype(np.int32) * 256 + before


def words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and a code of each word's last two bytes."""
    _, hashes, endings = zip(*map(_word_codes, _chunks(raw)))
    return np.concatenate(hashes), np.concatenate(endings)


def words_of_each(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`words` of every text; short texts are hashed together, which takes far fewer array operations."""
    held, size = [], 0
    for raw in texts:
        if held and size + len(raw) > TOGETHER_BYTES:
            yield from _words_together(held)
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield from _words_together(held)


def _words_together(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if len(texts) == 1:
        yield words(texts[0])
        return
    starts, hashes, endings = _word_codes(b" ".join(texts))
    cuts = np.searchsorted(starts, np.cumsum([0, *(len(raw) + 1 for raw in texts)])).tolist()
    for at, end in zip(cuts, cuts[1:]):
        yield hashes[at:end], endings[at:end]


def shingle_set(raw: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run, an empty one none."""
    w, _ = words(raw)
    if not len(w):
        return w
    size = min(size, len(w))
    run = np.zeros(len(w) - size + 1, dtype=np.uint64)
    for k in range(size):
        run = run * np.uint64(_BASE) + w[k:len(w) - size + 1 + k]
    return np.unique(mix(run, size))


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    for value in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()):
        yield value.as_py() or b""


def arrow_map(rows: Callable[[pa.RecordBatch], dict], schema: pa.Schema):
    """A ``mapInArrow`` function from one that turns a batch into a dict of columns."""
    def apply(batches):
        for batch in batches:
            if batch.num_rows:
                made = rows(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[f.name], type=f.type) for f in schema], schema=schema)
    return apply
