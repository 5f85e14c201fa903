"""Near-duplicate detection by SimHash fingerprints and anchor points.

The anchors are the words of a covering code: the perfect binary Golay code of
length 23, taken twice, on the first 46 bits of a fingerprint. Every 23 bits lie
within 3 bits of exactly one word. A fingerprint's home is its nearest anchor; it
also visits every anchor within the covering radius plus the distance threshold.
If two fingerprints differ in no more bits than the threshold, each visits the
other's home, so comparing visitors with residents per anchor finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.tables import written

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCK = 23
RADIUS = 3
GENERATOR = 0b101011100011
SEED = 42


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text over shingles of ``words`` words; 0 without words.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. A bit is
    set if it is set in more than half of the shingles' XXH64 values.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    body = b" ".join(parts)
    ends = np.append(np.flatnonzero(np.frombuffer(body, np.uint8) == 32), len(body))
    starts = np.append(0, ends[:-1] + 1)
    last = min(words, len(parts)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(body[a:b], SEED) for a, b in
                       zip(starts[: len(starts) - last].tolist(), ends[last:].tolist(), strict=True)], dtype=">u8")
    ones = sum(np.unpackbits(hashes[i: i + 8192].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), 8192))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Column form of ``text_fingerprint``."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")
    return simhash(text)


@lru_cache
def _syndromes() -> np.ndarray:
    """Remainder by the code's generator for each value of the upper 12 of 23 bits."""
    powers = []
    for bit in range(11, BLOCK):
        rest = 1 << bit
        for shift in range(bit - 11, -1, -1):
            if rest >> (shift + 11) & 1:
                rest ^= GENERATOR << shift
        powers.append(rest)
    upper = np.arange(1 << 12)
    return np.bitwise_xor.reduce([np.where(upper >> i & 1, p, 0) for i, p in enumerate(powers)])


def _syndrome(block: np.ndarray) -> np.ndarray:
    return _syndromes()[block >> 11] ^ (block & 2047)


@lru_cache
def _steps_to_anchors(excess: int) -> np.ndarray:
    """For each syndrome, the bit patterns that lead to the anchors ``excess`` bits beyond the radius.

    With excess 0 there is the nearest anchor alone. Rows are padded with -1.
    """
    weights = range(RADIUS + 1) if excess == 0 else [RADIUS + excess]
    steps = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(BLOCK), w)])
    at = _syndrome(steps)
    order = np.argsort(at, kind="stable")
    at, steps = at[order], steps[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    table = np.full((2048, place.max() + 1), -1, dtype=np.int64)
    table[at, place] = steps
    return table


def anchors(fingerprints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``fingerprints`` and the anchors within the radius plus ``reach`` bits, in pairs."""
    bits = fingerprints.astype(np.int64)
    upper, lower = bits >> 41 & (1 << BLOCK) - 1, bits >> 18 & (1 << BLOCK) - 1
    rows, found = [], []
    for a in range(reach + 1):
        for b in range(reach + 1 - a):
            left, right = _steps_to_anchors(a)[_syndrome(upper)], _steps_to_anchors(b)[_syndrome(lower)]
            near = (left >= 0)[:, :, None] & (right >= 0)[:, None, :]
            words = (upper[:, None] ^ left)[:, :, None] << BLOCK | (lower[:, None] ^ right)[:, None, :]
            rows.append(np.nonzero(near)[0])
            found.append(words[near])
    return np.concatenate(rows), np.concatenate(found)


def _visits(nodes: DataFrame, reach: int) -> DataFrame:
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 2000):
                part = batch.iloc[i: i + 2000]
                rows, words = anchors(part["bits"].to_numpy(), reach)
                yield pd.DataFrame({"anchor": words, "bits": part["bits"].to_numpy()[rows],
                                    "node": part["node"].to_numpy()[rows]})
    return nodes.mapInPandas(spread, "anchor long, bits long, node long")


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Each pair of distinct fingerprints at most ``max_bits`` bits apart, once, as columns a and b.

    ``nodes`` has node and bits, no value of bits twice. A pair is found at the home
    of the smaller fingerprint. There are many visits for each fingerprint, which the
    size of ``nodes`` does not show, so they are shuffled, never broadcast.
    """
    homes = _visits(nodes, 0).select("anchor", F.col("bits").alias("home_bits"), F.col("node").alias("a"))
    visits = _visits(nodes, max_bits).withColumnRenamed("node", "b").hint("merge")
    close = F.bit_count(F.col("home_bits").bitwiseXOR(F.col("bits"))) <= max_bits
    return homes.join(visits, (homes["anchor"] == visits["anchor"]) & (F.col("home_bits") < F.col("bits")) & close
                      ).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    of the group. Equal fingerprints are reduced to one node first, so thousands of
    copies cost no comparisons. Texts without words, null ones included, have
    fingerprint zero and are linked like any other. Repeated rows are each
    returned; other columns are ignored; an empty table gives an empty result.
    """
    marked = written(docs.select(docs["doc_id"].alias("doc_id"), fingerprint(docs["text"], words).alias("bits")),
                     "fingerprints")
    nodes = written(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(nodes, max_bits))
    grouped = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(grouped, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
