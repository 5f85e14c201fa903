"""Toxicity scoring by a linear classifier over character n-grams.

Each n-gram's presence in a text is a feature, scaled by its naive Bayes
log-count ratio: how much more often toxic training texts hold it than others.
Logistic regression on the scaled features gives the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import slabs, written

ORDERS = (3, 4, 5, 6)
CELLS = 1 << 21
TRAIN_DOCS = 20_000
LEAST_Z = 5.0
THRESHOLD = 0.3
SLAB_CHARS = 1 << 20


class Model(NamedTuple):
    """A weight for each hashed n-gram and the score's starting point."""
    weights: np.ndarray
    bias: float


def _ngram_cells(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, the text number and the hash cell of every n-gram.

    Texts are lower-cased and framed by single spaces; no n-gram crosses into the
    next text.
    """
    framed = [f" {t.lower()} " for t in texts]
    chars = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(framed), dtype=np.int32), [len(t) for t in framed])
    rolled = chars.copy()
    for order in range(2, max(ORDERS) + 1):
        if len(chars) < order:
            return
        rolled = rolled[:-1] * np.uint32(0x01000193) + chars[order - 1:]
        if order in ORDERS:
            mixed = (rolled ^ rolled >> np.uint32(15)) * np.uint32(0x9E3779B1)
            cells = mixed >> np.uint32(32 - CELLS.bit_length() + 1)
            inside = owner[: len(cells)] == owner[order - 1:]
            yield owner[: len(cells)][inside], cells[inside]


def _present(texts: list[str], chosen: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of texts with the distinct (text, cell) pairs among the chosen cells."""
    for first, last in slabs([len(t) for t in texts], SLAB_CHARS):
        keys = [np.zeros(0, np.int64)]
        for owner, cells in _ngram_cells(texts[first:last]):
            hit = chosen[cells]
            keys.append(owner[hit].astype(np.int64) * CELLS + cells[hit])
        pairs = np.unique(np.concatenate(keys))
        yield first, last, pairs // CELLS, pairs % CELLS


def _count_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many clean and toxic texts of this task each cell occurs."""
    counts = np.zeros((2, CELLS), np.int32)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            counts[toxic][np.unique(np.concatenate([np.zeros(0, np.uint32), *(c for _, c in _ngram_cells([text]))]))] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"cell": seen, "clean": counts[0][seen], "toxic": counts[1][seen]})


def _fit(rows: np.ndarray, columns: np.ndarray, ratios: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse features of value ``ratios[column]``, with a light L2 penalty."""
    values, weights = ratios[columns], np.zeros(len(ratios))
    share = labels.mean()
    bias = float(np.log(share / (1 - share)))
    speed, bias_speed = np.full(len(ratios), 1e-8), 1e-8
    for _ in range(300):
        margin = bias + np.bincount(rows, values * weights[columns], len(labels))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.bincount(columns, values * error[rows], len(ratios)) / len(labels) + 1e-5 * weights
        speed += slope ** 2
        bias_speed += error.mean() ** 2
        weights -= 0.2 * slope / np.sqrt(speed)
        bias -= 0.2 * error.mean() / np.sqrt(bias_speed)
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> Model:
    """Learn from the texts of ``docs`` whose doc_id has a toxic label of 0 or 1 in ``labels``.

    At most ``train_docs`` labelled documents are used, chosen by a hash of their
    id; their ids are small enough to send to every task. Texts never pass through
    the driver, only which of the n-grams that tell the classes apart each of them
    holds. With labels of one kind only, every text gets that label's score; with
    none, 0.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_docs))
    texts = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")).where("text is not null")
    sample = written(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("toxic").cast("int")),
                     "labelled-texts").repartition(8, "doc_id")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return Model(np.zeros(CELLS, np.float32), 30.0 if toxic else -30.0)
    rate = (F.col("toxic") + F.col("clean")) / (clean + toxic)
    gap = F.abs(F.col("toxic") / toxic - F.col("clean") / clean)
    telling = (sample.mapInPandas(_count_cells, "cell int, clean long, toxic long")
               .groupBy("cell").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where("clean + toxic >= 3")
               .withColumn("z", gap / F.sqrt(F.greatest(rate * (1 - rate), F.lit(1e-12)) * (1 / clean + 1 / toxic)))
               .where(F.col("z") >= LEAST_Z)
               .select("cell", F.log((F.col("toxic") + 1) / (toxic + 2) / ((F.col("clean") + 1) / (clean + 2)))
                       .alias("ratio")).toPandas().sort_values("cell", ignore_index=True))
    weights = np.zeros(CELLS, np.float32)
    cells, ratios = telling["cell"].to_numpy(), telling["ratio"].to_numpy()
    used = np.zeros(CELLS, bool)
    used[cells] = True

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [np.zeros(0, np.int32)] * len(batch)
            for first, last, rows, found in _present(batch["text"].tolist(), used):
                held[first:last] = np.split(found.astype(np.int32), np.searchsorted(rows, np.arange(1, last - first)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "cells": held})

    def fit(seen: pd.DataFrame) -> pd.DataFrame:
        seen = seen.sort_values("doc_id")
        rows = np.repeat(np.arange(len(seen)), seen["cells"].map(len))
        columns = np.searchsorted(cells, np.concatenate([*seen["cells"], np.zeros(0, np.int32)]).astype(np.int64))
        fitted, bias = _fit(rows, columns, ratios, seen["toxic"].to_numpy(np.float64))
        return pd.DataFrame({"cell": np.append(cells, -1), "weight": np.append(fitted * ratios, bias)})

    # The sample is bounded, so one task can hold what it needs of it.
    found = (sample.mapInPandas(presence, "doc_id long, toxic int, cells array<int>")
             .groupBy().applyInPandas(fit, "cell int, weight double").toPandas().sort_values("cell"))
    weights[cells] = found["weight"].to_numpy()[1:]
    return Model(weights, float(found["weight"].iloc[0]))


def score(text: Column, model: Model, spark) -> Column:
    """The probability that a text is toxic. Whole texts are read; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        weights, bias = shared.value
        margins = np.full(len(texts), bias)
        for first, last, rows, cells in _present([t or "" for t in texts], weights != 0):
            margins[first:last] += np.bincount(rows, weights[cells], last - first)
        return pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))
    return toxicity(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a quarter of all ids, by their checksum."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Train on the labels that are not held out and score every document.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold``
    on). Null and empty texts get the score of a text without telling n-grams,
    repeated rows each get a row, and other columns are ignored.
    """
    model = train(docs, labels.where(~held_out(labels["doc_id"])))
    return (docs.select(docs["doc_id"].alias("doc_id"), held_out(docs["doc_id"]).alias("held_out"),
                        score(docs["text"], model, docs.sparkSession).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
