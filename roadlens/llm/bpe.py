"""Byte-level BPE encoding and decoding in batches.

Texts are cut into words by array passes over their code points.  The symbols
of all new words lie in one flat numpy array.  Each round finds every word's
lowest-ranked adjacent pair by binary search over the sorted pair keys and
merges all its occurrences, so a round costs a few array passes for a whole
batch instead of a loop per word.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table
from .words import run_hashes

LETTER, NUMBER, SPACE, MARK = 1, 2, 3, 4        # kinds of characters; 0 is any other
END, SPECIAL = "\ud800", "\ud801"               # stand for a text's end and a special token; no text holds them


def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds, every = np.zeros(0x110000, np.uint8), "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    kinds[0xD800:0xE000] = MARK
    return kinds


KINDS = _kinds()


def word_starts(codes: np.ndarray) -> np.ndarray:
    """Where byte-level BPE cuts a text, given as code points, into words before merging.

    Words are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    Every mark is a word of its own, and the last code point must be one.
    """
    kinds = KINDS[codes]
    starts = kinds == MARK
    starts[:1] = True
    starts[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before a word stands apart from the rest; a blank begins that word.
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] < SPACE))
    starts[last] = True
    starts[last[codes[last] == ord(" ")] + 1] = False
    quotes = np.flatnonzero((codes == ord("'")) & starts)
    after = [codes[np.minimum(quotes + n, len(codes) - 1)] for n in (1, 2)]
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        short = quotes[np.all([a == ord(c) for a, c in zip(after, ending)], axis=0)]
        starts[short + 1] = False
        starts[short + 1 + len(ending)] = True
    return starts


NO_MERGE = np.int64(1) << 40
CHUNK_CHARS = 1_000_000     # text that is cut into words at one time
MOST_WORDS = 500_000        # encoded words that a worker remembers


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """Arrays of one vocabulary: merges by sorted pair key, and tokens' bytes."""

    byte_ids: np.ndarray        # id of each single byte
    pair_keys: np.ndarray       # left id << 32 | right id, sorted
    pair_ranks: np.ndarray      # rank of each key's merge
    merged_ids: np.ndarray      # id that the merge of a rank makes
    token_bytes: np.ndarray     # all tokens' bytes in order of id
    token_starts: np.ndarray    # where each token's bytes begin; one more at the end
    special: dict[str, int]
    digest: str                 # of the file, to tell vocabularies apart

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file of a byte-level BPE."""
        with open(path, "rb") as file:
            saved = json.loads(content := file.read())
        ids, letters = saved["model"]["vocab"], _byte_letters()
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" "))
                  for m in saved["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        texts = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        texts |= {i: token.encode() for token, i in special.items()}
        pieces = [texts.get(i, b"") for i in range(max(texts) + 1)]
        single = {letters[token]: i for token, i in ids.items() if len(token) == 1}
        return cls(np.array([single[b] for b in range(256)], np.int64), keys[order], order,
                   np.array([ids[a + b] for a, b in merges], np.int64),
                   np.frombuffer(b"".join(pieces), np.uint8),
                   np.concatenate([[0], np.cumsum([len(p) for p in pieces])]), special,
                   hashlib.sha256(content).hexdigest())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, NO_MERGE where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``words`` (none empty) in one array, and each word's token count."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), lengths)
    done_symbols, done_words = [], []
    ranks = np.full(len(symbols), NO_MERGE)
    inside = np.flatnonzero(word[:-1] == word[1:])
    ranks[inside] = vocabulary.ranks(symbols[inside], symbols[inside + 1])
    while len(symbols):
        first = np.concatenate([[True], word[1:] != word[:-1]])
        lowest = np.minimum.reduceat(ranks, np.flatnonzero(first))[np.cumsum(first) - 1]
        if (over := lowest == NO_MERGE).any():
            done_symbols.append(symbols[over])
            done_words.append(word[over])
            symbols, word, ranks, lowest = (x[~over] for x in (symbols, word, ranks, lowest))
            if not len(symbols):
                break
        # In a run such as "aaa" the pairs overlap: every other one merges, from the left.
        chosen, place = ranks == lowest, np.arange(len(symbols))
        begins = chosen & ~np.concatenate([[False], chosen[:-1]])
        run = np.maximum.accumulate(np.where(begins, place, 0))
        left = np.flatnonzero(chosen & ((place - run) % 2 == 0))
        symbols[left] = vocabulary.merged_ids[ranks[left]]
        keep = np.ones(len(symbols), bool)
        keep[left + 1] = False
        left = left - np.arange(len(left))
        symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
        changed = np.concatenate([left, left[left > 0] - 1])
        ranks[changed] = NO_MERGE
        changed = changed[changed + 1 < len(word)]
        changed = changed[word[changed] == word[changed + 1]]
        ranks[changed] = vocabulary.ranks(symbols[changed], symbols[changed + 1])
    word = np.concatenate(done_words or [word])
    order = np.argsort(word, kind="stable")
    return (np.concatenate(done_symbols or [symbols])[order].astype(np.int32),
            np.bincount(word, minlength=len(words)))


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` that begin at ``starts``, joined; and their sizes."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + sizes, sizes)], sizes


def totals(counts: np.ndarray, groups: list[int]) -> np.ndarray:
    """Sums of ``counts`` over consecutive groups of the given lengths."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    return np.diff(ends[np.cumsum([0, *groups])])


class Encoder:
    """Encodes texts and remembers the words that it has met, each by a 64-bit hash."""

    def __init__(self, vocabulary: Vocabulary, most: int = MOST_WORDS):
        self.special, self.vocabulary, self.most = vocabulary.special, vocabulary, most
        self.marks = regex.compile("|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self._forget()

    def _forget(self) -> None:
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)     # sorted hashes; their words
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)        # all words' ids; where each begins

    def _missing(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the sorted ``hashes`` to add now; forgets everything rather than hold over ``most``."""
        at = np.searchsorted(self.known, hashes)
        missing = np.append(self.known, np.uint64(0))[at] != hashes
        missing |= at == len(self.known)
        if len(self.known) and len(self.known) + missing.sum() > self.most:
            self._forget()
            missing[:] = True
        return np.flatnonzero(missing)

    def _add(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, counts = merge_words(words, self.vocabulary)
        at = np.searchsorted(self.known, hashes)
        self.places = np.insert(self.places, at, np.arange(len(words)) + len(self.known))
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's number of ids."""
        special = []

        def marked(found: regex.Match) -> str:
            special.append(self.special[found[0]])
            return SPECIAL

        joined = "".join([part for text in texts for part in (self.marks.sub(marked, text), END)])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        begin = np.flatnonzero(word_starts(codes))
        first, end = codes[begin], np.append(begin[1:], len(codes))
        plain = np.flatnonzero(KINDS[first] != MARK)
        hashes, some, which = np.unique(run_hashes(codes + np.uint64(1), begin[plain], end[plain]),
                                        return_index=True, return_inverse=True)
        if len(new := self._missing(hashes)):
            spans = zip(begin[plain[some[new]]].tolist(), end[plain[some[new]]].tolist())
            self._add(hashes[new], [joined[a:b].encode() for a, b in spans])
        words = self.places[np.searchsorted(self.known, hashes)][which]
        starts, sizes = np.zeros((2, len(begin)), np.int64)
        starts[plain], sizes[plain] = self.starts[words], self.starts[words + 1] - self.starts[words]
        is_special = first == ord(SPECIAL)
        starts[is_special], sizes[is_special] = len(self.ids) + np.arange(len(special)), 1
        ids, _ = gathered(np.append(self.ids, np.array(special, np.int32)), starts, sizes)
        return ids, np.diff(np.cumsum(sizes)[first == ord(END)], prepend=0)


def _chunks(texts: pa.Array):
    """Lists of texts, null as empty, of about CHUNK_CHARS each."""
    chunk, chars = [], 0
    for value in texts:
        chunk.append(value.as_py() or "")
        chars += len(chunk[-1])
        if chars >= CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk


_encoders: dict[str, Encoder] = {}


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of a text column as ``array<int>``; null and empty texts give no ids.

    Special tokens' strings inside a text become their ids.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoders.setdefault(vocabulary.digest, Encoder(vocabulary))
        parts = [encoder.encode(chunk) for chunk in _chunks(texts)]
        ids = np.concatenate([np.zeros(0, np.int32), *(p[0] for p in parts)])
        counts = np.concatenate([np.zeros(1, np.int64), *(p[1] for p in parts)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(ids))

    return encoded(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of an id array; broken UTF-8 becomes U+FFFD, null and empty arrays the empty text."""

    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        starts, sizes = vocabulary.token_starts[:-1], np.diff(vocabulary.token_starts)
        texts = []
        for value in arrays:
            own = value.values.to_numpy() if value.is_valid else np.zeros(0, np.int64)
            content, _ = gathered(vocabulary.token_bytes, starts[own], sizes[own])
            texts.append(content.tobytes().decode("utf-8", "replace"))
        return pa.array(texts, pa.string())

    return decoded(ids)


def id_bytes(ids: Column) -> Column:
    """An id array as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def packed(arrays: pa.Array) -> pa.Array:
        return pa.array([v.values.to_numpy().astype("<u4").tobytes() if v.is_valid else b""
                         for v in arrays], pa.binary())

    return packed(ids)


def vocabulary_path() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the ids' text) for each row of ``docs``."""
    return (docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
            .select("doc_id", "ids", decode(F.col("ids"), vocabulary).alias("decoded")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    One row per row of ``documents``, repeated rows included.
    """
    coded = encode_documents(read_table(spark, folder, "documents"),
                             Vocabulary.read(vocabulary_path()))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(id_bytes(F.col("ids")), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
