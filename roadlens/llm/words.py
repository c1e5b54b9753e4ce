"""Hashes of all words of many texts in a few array passes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000     # text handled at one time; a longer text makes a chunk of its own

_DRAW = np.random.default_rng(20240229)
BYTE_CODES = _DRAW.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)                # odd, so it has an inverse modulo 2^64
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as UTF-8, null as empty, in lists of about CHUNK_BYTES."""
    chunk, size = [], 0
    for value in texts.cast(pa.large_binary()):
        chunk.append(value.as_py() or b"")
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def powers(n: int, of: np.uint64 = BASE) -> np.ndarray:
    """The first ``n`` powers, from 1 on, modulo 2^64."""
    found = np.full(n, of)
    found[:1] = 1
    return np.multiply.accumulate(found, out=found)


def run_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``values[begin:end]``, equal for equal runs wherever they lie."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(len(values)))])
    return mixed((sums[end] - sums[begin]) * powers(len(values) + 1, INVERSE)[begin])


@dataclass
class Words:
    """Words of several texts that lie one after the other, a line feed after each."""

    data: np.ndarray            # all bytes, lower-cased
    begin: np.ndarray           # each word's first byte
    end: np.ndarray             # the byte after it
    sizes: np.ndarray           # number of words in each text
    offsets: np.ndarray         # where each text begins

    def hashes(self) -> np.ndarray:
        return run_hashes(BYTE_CODES[self.data], self.begin, self.end)


def find_words(texts: list[bytes]) -> Words:
    """Words are runs of bytes other than ASCII white space; A-Z are lower-cased."""
    data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    edge = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True))
    begin, ends = edge[::2], np.cumsum([len(t) + 1 for t in texts])
    return Words(data, begin, edge[1::2], np.diff(np.searchsorted(begin, ends), prepend=0),
                 np.concatenate([[0], ends[:-1]]))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all texts' words in order, and each text's number of words."""
    words = find_words(texts)
    return words.hashes(), words.sizes
