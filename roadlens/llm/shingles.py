"""Hashes of runs of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import chunks, mixed, word_hashes

WORDS = 5
_WEIGHTS = np.random.default_rng(5).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` words, and each text's number of runs.

    A shorter text is one run of all its words; an empty text has none.
    """
    hashes, sizes = word_hashes(texts)
    runs = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    starts = np.repeat(np.cumsum(sizes) - sizes, runs)
    starts += np.arange(len(starts)) - np.repeat(np.cumsum(runs) - runs, runs)
    lengths = np.repeat(np.minimum(sizes, words), runs)
    found = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for k in range(words):
        found += np.where(k < lengths, padded[starts + k] * _WEIGHTS[k], np.uint64(0))
    return mixed(found), runs


def shingle_set(text: Column, words: int = WORDS) -> Column:
    """The distinct shingles of a text as ``array<int>`` of 32-bit hashes."""

    @F.arrow_udf("array<int>")
    def sets(texts: pa.Array) -> pa.Array:
        found = []
        for chunk in chunks(texts):
            hashes, runs = shingle_hashes(chunk, words)
            found += [np.unique(part.astype(np.uint32)).view(np.int32)
                      for part in np.split(hashes, np.cumsum(runs)[:-1])]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return sets(text)
