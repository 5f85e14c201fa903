"""Removal of documents that hold passages of a benchmark, by suffix arrays.

Every slab of documents gets a suffix array over its words: the positions from
which a match can start, sorted by the words that follow. Each suffix of each
benchmark item is binary-searched in it. Neighbouring hits join into the longest
verbatim matches, with their places in the document and in the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import slabs, written

WINDOW = 10
SLAB_BYTES = 1 << 21
BENCHMARK_BYTES = 32 << 20
BASE = 0x9E3779B97F4A7C15
MATCHES = "array<struct<item_id:string,item_start:int,doc_start:int,length:int>>"


class Suffixes(NamedTuple):
    """The benchmark's suffixes that must match, word by word, and the words' hashes."""
    vocabulary: np.ndarray
    words: np.ndarray
    needed: np.ndarray
    item: np.ndarray
    start: np.ndarray
    item_ids: list


@lru_cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(BASE, -1, 1 << 64))
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, np.uint64))])
                 for b in (np.uint64(BASE), inverse))


def _word_bytes() -> np.ndarray:
    """Which bytes belong to words once A-Z are lower-cased: digits, a to z and all of non-ASCII characters."""
    table = np.zeros(256, bool)
    table[0x30:0x3A] = table[0x61:0x7B] = table[0x80:] = True
    return table


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts in turn, and the number of words in each text."""
    body = b" " + b" ".join(texts).lower() + b" "
    chars = np.frombuffer(body, np.uint8)
    edges = np.flatnonzero(np.diff(_word_bytes()[chars])) + 1
    starts, ends = edges[::2], edges[1::2]
    forward, back = _powers(max(SLAB_BYTES * 2, 1 << len(body).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(chars * forward[: len(chars)])])
    limits = np.cumsum([len(t) + 1 for t in texts]) + 1
    return (sums[ends] - sums[starts]) * back[starts], np.diff(np.searchsorted(starts, limits), prepend=0)


def benchmark_suffixes(benchmark: DataFrame, window: int = WINDOW) -> Suffixes:
    """Index the items of ``benchmark`` (item_id, text) for the search.

    An item of fewer words than ``window`` must match as a whole; one without words
    never matches. Items are sent to every task, so their size is checked first;
    search a larger benchmark in the parts that ``benchmark_parts`` gives.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of {BENCHMARK_BYTES}")
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").collect()
    hashes, lengths = _words([r["text"].encode("utf-8", "surrogatepass") for r in items])
    vocabulary = np.unique(hashes)
    needed = np.minimum(lengths, window)
    suffixes = np.where(lengths > 0, lengths - needed + 1, 0)
    item = np.repeat(np.arange(len(items)), suffixes)
    start = np.arange(len(item)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    first = (np.cumsum(lengths) - lengths)[item] + start
    ids = np.concatenate([np.searchsorted(vocabulary, hashes) + 1, np.zeros(window, np.int64)])
    return Suffixes(vocabulary, ids[first[:, None] + np.arange(window)].astype(np.int32), needed[item], item, start,
                    [r["item_id"] for r in items])


def _bound(column: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in many ranges of ``column`` at once: the first place not before (or after) ``value``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        at = column[np.minimum(middle, len(column) - 1)]
        right = open_ & ((at <= value) if after else (at < value))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def _search(words: np.ndarray, tests: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """All (test suffix, position) pairs where the suffix's needed words stand in ``words``.

    Words unknown to the benchmark are 0 and end any match, so the suffix array
    leaves out positions with too few known words ahead.
    """
    depth = tests.words.shape[1]
    places = np.arange(len(words))
    gap = np.minimum.accumulate(np.where(words == 0, places, len(words))[::-1])[::-1]
    able = np.flatnonzero(gap - places >= tests.needed.min())
    if not len(able):
        return able, able
    padded = np.concatenate([words, np.zeros(depth, words.dtype)])
    array = able[np.lexsort([padded[able + d] for d in range(depth - 1, -1, -1)])]
    row, low = np.arange(len(tests.item)), np.zeros(len(tests.item), np.int64)
    high = np.full(len(row), len(array))
    for d in range(depth):
        column, wanted = padded[array + d], tests.words[row, d]
        ends = tests.needed[row] <= d
        new_low = np.where(ends, low, _bound(column, low, high, wanted, after=False))
        high = np.where(ends, high, _bound(column, new_low, high, wanted, after=True))
        found = new_low < high
        row, low, high = row[found], new_low[found], high[found]
    sizes = high - low
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(row, sizes), array[np.repeat(low, sizes) + within]


def find(texts: list[str | None], tests: Suffixes) -> tuple[np.ndarray, list[list[dict]]]:
    """For each text its number of words and its longest matches with benchmark items."""
    bodies = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    counts, matches = np.zeros(len(texts), np.int64), [[] for _ in texts]
    for first, last in slabs([len(b) for b in bodies], SLAB_BYTES):
        hashes, lengths = _words(bodies[first:last])
        counts[first:last] = lengths
        if not len(tests.item) or not len(hashes):
            continue
        known = pd.Index(tests.vocabulary).get_indexer(hashes) + 1
        owner = np.repeat(np.arange(last - first), lengths)
        words = np.zeros(len(known) + last - first, np.int32)
        words[np.arange(len(known)) + owner] = known
        test, place = _search(words, tests)
        item, offset = tests.item[test], tests.start[test]
        order = np.lexsort([place, place - offset, item])
        item, offset, place, needed = item[order], offset[order], place[order], tests.needed[test][order]
        new = np.ones(len(item) + 1, bool)
        new[1:-1] = (np.diff(item) != 0) | (np.diff(place - offset) != 0) | (np.diff(place) != 1)
        begins = np.flatnonzero(new)
        text_starts = np.cumsum(lengths + 1) - lengths - 1
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
            text = int(np.searchsorted(text_starts, place[a], side="right")) - 1
            matches[first + text].append({
                "item_id": tests.item_ids[item[a]], "item_start": int(offset[a]),
                "doc_start": int(place[a] - text_starts[text]), "length": int(place[b - 1] - place[a] + needed[a])})
    return counts, matches


def contamination(text: Column, tests: Suffixes, spark) -> Column:
    """Struct of a text's n_words and its matches with the benchmark."""
    shared = spark.sparkContext.broadcast(tests)

    @F.pandas_udf(f"n_words long, matches {MATCHES}")
    def search(texts: pd.Series) -> pd.DataFrame:
        counts, matches = find(texts.tolist(), shared.value)
        return pd.DataFrame({"n_words": counts, "matches": matches})
    return search(text)


def covered_words(matches: Column) -> Column:
    """Words of the document inside any match, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_start"].alias("start"), (m["doc_start"] + m["length"]).alias("end"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(spans, start, lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("n")))["n"]


def benchmark_parts(benchmark: DataFrame) -> Iterator[DataFrame]:
    """Split a benchmark of any size into parts that each fit in a task."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 2 * size // BENCHMARK_BYTES + 1
    for part in range(parts):
        yield benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Search every whole document for passages of the benchmark.

    Returns doc_id, n_words, n_hit (words inside a passage of ``window`` words that
    an item holds too), matches (the longest ones, with their places in words) and
    contaminated. Null texts have no words; repeated rows each get a row; an empty
    benchmark matches nothing. Other columns are ignored. A large benchmark is
    searched in parts, and each row's matches are put together.
    """
    parts = list(benchmark_parts(benchmark))
    rows = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    if len(parts) > 1:
        rows = written(rows.withColumn("key", F.monotonically_increasing_id()), "keyed-documents")
    search = lambda part: rows.withColumn("found", contamination(
        F.col("text"), benchmark_suffixes(part, window), docs.sparkSession)).drop("text")
    found = search(parts[0])
    if len(parts) > 1:
        found = written(found, "matches")
        for part in parts[1:]:
            found = found.unionByName(written(search(part), "matches"))
        found = found.groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.struct(
            F.first("found.n_words").alias("n_words"),
            F.flatten(F.collect_list("found.matches")).alias("matches")).alias("found"))
    return (found.select("doc_id", "found.n_words", covered_words(F.col("found.matches")).cast("long").alias("n_hit"),
                    "found.matches")
            .withColumn("contaminated", F.col("n_hit") > 0))


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with all their columns.

    A benchmark of any size is searched in parts that each fit in a task.
    """
    for part in benchmark_parts(benchmark):
        found = contamination(docs["text"], benchmark_suffixes(part, window), docs.sparkSession)
        docs = docs.where(F.size(found["matches"]) == 0)
    return docs
