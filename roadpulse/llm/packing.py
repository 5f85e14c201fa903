"""Packing of variable-length sequences into padded batches with optimal length buckets.

Dynamic programming over the histogram of all lengths chooses the bucket widths
that need the least padding. Inside a bucket, every batch holds as many
sequences as the token budget allows at the bucket's width.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import number_rows, written

MAX_LENGTH = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536


def best_widths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket widths that minimise padding, for ascending distinct ``lengths`` with their ``counts``.

    best[j] is the least cost of covering the first j lengths with the buckets used
    so far; a bucket over lengths i..j-1 costs its width times its rows. The tokens
    themselves are the same for every choice, so least cost is least padding.
    """
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    best = np.full(len(lengths) + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        following, cut = best.copy(), np.full(len(best), -1)
        for j in range(1, len(best)):
            cost = best[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            i = int(np.argmin(cost))
            if cost[i] < following[j]:
                following[j], cut[j] = cost[i], i
        cuts.append(cut)
        best = following
    widths, end = [], len(lengths)
    for cut in reversed(cuts):
        if end > 0 and cut[end] >= 0:
            widths.append(int(lengths[end - 1]))
            end = int(cut[end])
    return sorted(widths)


def segments(docs: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Cut documents of ``n_tokens`` tokens into sequences of at most ``max_length``; nothing is dropped."""
    pieces = F.greatest(F.ceil(F.col("n_tokens") / max_length), F.lit(1)).cast("int")
    return (docs.select("doc_id", "n_tokens", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("segment"))
            .withColumn("first_token", F.col("segment").cast("long") * max_length)
            .withColumn("length", F.least(F.col("n_tokens") - F.col("first_token"), F.lit(max_length)).cast("int")))


def pack(docs: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Give every sequence a bucket and a batch within the token budget.

    ``docs`` has doc_id and n_tokens (null counts as 0). Returns one row per
    sequence: doc_id, segment, first_token, length, width (of its bucket, the
    padded length), batch (from 0 within the bucket) and place (from 0 within the
    batch). A batch padded to its width holds at most ``batch_tokens`` tokens,
    which must be at least ``max_length``. The histogram has at most
    ``max_length`` + 1 rows, whatever the size of the table. Repeated rows are
    packed as often as they occur; an empty table gives an empty result.
    """
    if not 1 <= max_length <= batch_tokens:
        raise ValueError("max_length must be from 1 to batch_tokens")
    counted = docs.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))
    cut = written(segments(counted, max_length), "sequences")
    histogram = cut.groupBy("length").count().orderBy("length").toPandas()
    widths = best_widths(histogram["length"].to_numpy(), histogram["count"].to_numpy(), buckets) or [max_length]
    width = F.element_at(F.filter(F.array(*map(F.lit, widths)), lambda w: w >= F.col("length")), 1)
    numbered = number_rows(cut.withColumn("width", width), "width", F.struct("doc_id", "segment"),
                           ["doc_id", "segment"], "number")
    per_batch = F.floor(F.lit(batch_tokens) / F.greatest("width", F.lit(1)))
    return numbered.select("doc_id", "segment", "first_token", "length", "width",
                           F.floor(F.col("number") / per_batch).alias("batch"),
                           F.pmod("number", per_batch).cast("int").alias("place"))


def pack_texts(docs: DataFrame, **limits: int) -> DataFrame:
    """Pack documents for a byte-level model: a token per UTF-8 byte and one that ends the document."""
    text = F.coalesce(docs["text"], F.lit(""))
    return pack(docs.select(docs["doc_id"].alias("doc_id"),
                            (F.octet_length(text) + 1).cast("long").alias("n_tokens")), **limits)
