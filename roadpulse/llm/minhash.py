"""Document fingerprints by one-permutation MinHash, to estimate how alike two texts are.

Every shingle is hashed once. The upper bits of the hash choose one of the bins and
the bin keeps the least hash. An empty bin takes its value from another, tried in an
order that is the same for all texts (optimal densification), so short texts can be
compared as well. Only the lowest bits of each bin are stored; chance makes some of
them equal, which the likeness is corrected for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.llm.tables import slabs

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
LOW_BITS = 4
SLAB_CHARS = 1 << 18
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: First and last characters of scripts written without spaces; each of their characters is a word.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x9FFF), (0xF900, 0xFAFF),
            (0x20000, 0x323AF)]
BASE, STEP = 0xD1342543DE82EF95, np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


@lru_cache
def _char_kinds() -> np.ndarray:
    """For each character: 0 white space, 1 part of a word, 2 a word of its own."""
    kinds = np.ones(0x110000, np.int8)
    for first, last in UNSPACED:
        kinds[first: last + 1] = 2
    kinds[[code for code in range(0x3001) if chr(code).isspace()]] = 0
    return kinds


@lru_cache(maxsize=4)
def _powers(bits: int) -> np.ndarray:
    """The first 2^``bits`` powers of the polynomials' base, and of its inverse."""
    powers = np.full((2, 1 << bits), 1, np.uint64)
    powers[0, 1:], powers[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return np.multiply.accumulate(powers, axis=1, out=powers)


def _hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in a row, and the number of each text's words."""
    chars = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _char_kinds()[chars]
    first = kinds != 0
    first[1:] &= (kinds[1:] == 2) | (kinds[:-1] != 1)
    starts = np.flatnonzero(first)
    # A word's hash is a polynomial of its characters, taken from running sums over all of them.
    powers = _powers(len(chars).bit_length())
    terms = (chars + np.uint64(1)) * powers[0, : len(chars)]
    terms[kinds == 0] = 0
    words = _mixed(np.add.reduceat(terms, starts) * powers[1, starts]) if len(starts) else np.zeros(0, np.uint64)
    return words, np.diff(np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)])))


def _parts(text: str) -> Iterator[str]:
    """Cut a long text at white space; words longer than a slab are cut as well."""
    at = 0
    while len(text) - at > SLAB_CHARS:
        cut = max(text.rfind(" ", at, at + SLAB_CHARS), text.rfind("\n", at, at + SLAB_CHARS))
        cut = cut if cut > at else at + SLAB_CHARS
        yield text[at:cut]
        at = cut
    yield text[at:]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in a row, and where each text's words begin, with the end as last entry."""
    owners, parts = zip(*((i, p) for i, t in enumerate(texts) for p in _parts(t.lower())), strict=True)
    words, counts = zip(*(_hash_words(parts[a:b]) for a, b in slabs([len(p) for p in parts], SLAB_CHARS)), strict=True)
    sizes = np.bincount(owners, weights=np.concatenate(counts), minlength=len(texts)).astype(np.int64)
    return np.concatenate(words), np.concatenate([[0], np.cumsum(sizes)])


def shingle_hashes(texts: list[str], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every run of ``size`` words and the text that it is in; fewer words make one shingle."""
    words, begins = word_hashes(texts)
    counts = np.diff(begins)
    text = np.repeat(np.arange(len(texts)), counts)
    left = begins[text + 1] - np.arange(len(words))
    padded, sums = np.append(words, np.zeros(size, np.uint64)), np.zeros(len(words), np.uint64)
    for i in range(size):
        sums = sums * STEP + np.where(left > i, padded[i: i + len(words)], np.uint64(0))
    whole = (left >= size) | (left == counts[text])
    return _mixed(sums[whole]), text[whole]


@lru_cache(maxsize=4096)
def _donors(attempt: int) -> np.ndarray:
    """The bin that each empty bin tries at this attempt."""
    return (_mixed(np.arange(BINS, dtype=np.uint64) * STEP + np.uint64(attempt + 1)) >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def fingerprint_texts(texts: list[str], size: int = SHINGLE_WORDS) -> list[str]:
    """The fingerprint of each text as hexadecimal digits; zeros for texts without words."""
    hashes, text = shingle_hashes(texts, size)
    bins = np.full(len(texts) * BINS, EMPTY)
    np.minimum.at(bins, text * BINS + (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64), hashes)
    bins = bins.reshape(-1, BINS)
    filled, full = bins != EMPTY, bins.copy()
    rows, at = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(rows):
        donor = _donors(attempt)[at]
        found = filled[rows, donor]
        full[rows[found], at[found]] = bins[rows[found], donor[found]]
        rows, at, attempt = rows[~found], at[~found], attempt + 1
    # Bins with one source would agree by chance all at once, so each bin takes its bits from a hash of its own.
    own = _mixed(full + np.arange(BINS, dtype=np.uint64) * STEP)
    low = (own & np.uint64((1 << LOW_BITS) - 1)).astype(np.uint8)
    packed = np.where(filled.any(axis=1)[:, None], low[:, ::2] << LOW_BITS | low[:, 1::2], 0).astype(np.uint8)
    return [row.tobytes().hex() for row in packed]


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a column of texts over shingles of ``size`` words, as text of a fixed length.

    Words are runs of characters other than white space, in lower case; in scripts
    without spaces each character is a word. A text of fewer words is one shingle.
    Null, empty and blank texts have a fingerprint of zeros.
    """
    @F.pandas_udf("string")
    def minhash(column: pd.Series) -> pd.Series:
        texts = [t or "" for t in column]
        return pd.Series([f for a, b in slabs([len(t) + BINS for t in texts], SLAB_CHARS)
                          for f in fingerprint_texts(texts[a:b], size)], dtype=object)
    return minhash(text)


def likeness(a: Column, b: Column) -> Column:
    """The share of shingles that two fingerprinted texts have in common, from 0 to 1, corrected for chance.

    Texts without words are wholly alike, and not at all like any other. Null if a fingerprint is null.
    """
    digits = 64 // LOW_BITS
    every = int("1" * digits, 16)  # the lowest bit of each hexadecimal digit
    unequal = F.lit(0)
    for first in range(1, BINS, digits):
        left, right = (F.conv(F.substring(side, first, digits), 16, -10).cast("long") for side in (a, b))
        bits = left.bitwiseXOR(right)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        unequal += F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(every)))
    chance, blank = 0.5 ** LOW_BITS, F.lit("0" * BINS)
    return (F.when((a == blank) | (b == blank), (a == b).cast("double"))
            .otherwise(F.greatest((1 - unequal / BINS - chance) / (1 - chance), F.lit(0.0))))
