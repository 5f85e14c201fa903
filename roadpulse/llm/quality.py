"""Quality filtering by word-pair perplexity and by repetition.

The language model is an interpolated modified Kneser-Ney model over pairs of
neighbouring words, trained on trusted text without a limit on its vocabulary. Its
tables grow with the text, so they stay sharded: the log-probability of a text is
a sum of one weight per word and per pair that it holds, and a join of the texts'
counted words and pairs with the sharded weights finds it.

Perplexity alone does not show that a text repeats itself, as frequent words are
probable wherever they stand. So a document is rejected if its perplexity or its
share of repeated pairs is above a high quantile of the trusted documents in its
language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import slabs, written

QUANTILE = 0.998
SLAB_CHARS = 1 << 20
LEAST_BACKOFF = 1e-9
SPACE, LETTER, ALONE = 0, 1, 2
#: First and last characters of scripts written without spaces; each of their characters is a word.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x9FFF), (0xF900, 0xFAFF)]
#: Stands before the first and after the last word of a text.
BREAK = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD1342543DE82EF95


class Model(NamedTuple):
    """Perplexity and repetition by text, and the highest accepted ones by language."""
    scores: DataFrame
    thresholds: DataFrame


@lru_cache
def _char_kinds() -> np.ndarray:
    """Whether a character below 2^16 is white space, part of a word or a word of its own."""
    kinds = np.full(1 << 16, ALONE, np.int8)
    for code in range(1 << 16):
        char = chr(code)
        if char.isspace():
            kinds[code] = SPACE
        elif char.isalnum() or unicodedata.category(char)[0] == "M":
            kinds[code] = LETTER
    for first, last in UNSPACED:
        kinds[first: last + 1][kinds[first: last + 1] == LETTER] = ALONE
    return kinds


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in a row, with a break before each text and after the last, and the breaks' places.

    A word is a run of letters, marks and digits; any other character but white
    space is a word of its own. A word's hash is a polynomial of its characters.
    """
    chars = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.where(chars < 1 << 16, _char_kinds()[np.minimum(chars, 0xFFFF)], ALONE)
    first = kinds != SPACE
    first[1:] &= (kinds[1:] == ALONE) | (kinds[:-1] != LETTER)
    starts = np.flatnonzero(first)
    powers = np.full((2, len(chars)), 1, np.uint64)
    powers[0, 1:], powers[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    np.multiply.accumulate(powers, axis=1, out=powers)
    terms = np.where(kinds == SPACE, np.uint64(0), _mixed(chars.astype(np.uint64) + BREAK) * powers[0])
    words = _mixed(np.add.reduceat(terms, starts) * powers[1, starts]) if len(starts) else np.zeros(0, np.uint64)
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    places = np.searchsorted(starts, ends)
    return np.insert(words, places, BREAK), places + np.arange(len(places))


def _pair_hashes(words: np.ndarray) -> np.ndarray:
    before = words[:-1]
    return (before << np.uint64(1) | before >> np.uint64(63)) ^ words[1:]


def _pair_column(before: str, word: str) -> Column:
    """Column form of ``_pair_hashes``."""
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(F.col(word))


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for first, last in slabs([len(t) for t in texts], SLAB_CHARS):
            words, _ = word_hashes(texts[first:last])
            _, at, n = np.unique(_pair_hashes(words), return_index=True, return_counts=True)
            words = words.view(np.int64)
            yield pd.DataFrame({"before": words[at], "word": words[at + 1], "n": n})


def _count_by_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's distinct words and pairs with their counts.

    The row of the break, which every text has, also holds how many pairs the text
    has and how many of them repeat an earlier one.
    """
    for batch in batches:
        texts, keys = batch["text"].tolist(), batch["key"].to_numpy()
        for first, last in slabs([len(t) for t in texts], SLAB_CHARS):
            words, breaks = word_hashes(texts[first:last])
            pairs = _pair_hashes(words)
            parts = []
            for key, a, b in zip(keys[first:last], breaks[:-1], breaks[1:], strict=True):
                own, times = np.unique(words[a:b], return_counts=True)
                own_pairs, pair_times = np.unique(pairs[a:b], return_counts=True)
                at_break = own == BREAK
                nothing = np.zeros(len(own_pairs), np.int64)
                parts.append((np.full(len(own) + len(own_pairs), key), np.concatenate([own, own_pairs]),
                              np.concatenate([times, pair_times]), np.concatenate([at_break * (b - a), nothing]),
                              np.concatenate([at_break * (b - a - len(own_pairs)), nothing])))
            key, gram, times, size, repeated = map(np.concatenate, zip(*parts, strict=True))
            yield pd.DataFrame({"key": key, "gram": gram.view(np.int64), "times": times, "size": size,
                                "repeated": repeated})


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for n-grams seen once, twice and more often."""
    times = counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in range(1, 5)]).first()
    once = times[0] / max(times[0] + 2 * times[1], 1)
    return [min(max(i - (i + 1) * once * times[i] / times[i - 1], 0.0), i) if times[i - 1] else 0.5 * i
            for i in range(1, 4)]


def _cut(counts: DataFrame) -> Column:
    return F.element_at(F.array(*map(F.lit, _discounts(counts))), F.least("n", F.lit(3)).cast("int"))


def estimate(pairs: DataFrame) -> tuple[DataFrame, float]:
    """The weight of each word and pair, and the log-probability of an unseen word.

    ``pairs`` has before, word and n. Single words count the distinct words before
    them. A text's log-probability is that of as many unseen words as it has pairs,
    plus the weights of its words and pairs. A word's weight holds its own
    probability and its back-off weight for the next word; a pair's weight replaces
    both by the pair's probability. Returns gram, uses (how often it was seen),
    sign (1 for pairs, -1 for words) and weight.
    """
    words = written(pairs.groupBy("word").agg(F.count("*").alias("n"), F.sum("n").alias("uses")), "word-counts")
    cut = _cut(words)
    types, total, left = words.agg(F.count("*"), F.sum("n"), F.sum(cut)).first()
    unseen = max((left or 0) / (total or 1), LEAST_BACKOFF) / (types + 1)
    counted = pairs.withColumn("cut", _cut(pairs))
    followed = counted.groupBy(F.col("before").alias("word")).agg(
        F.sum("n").alias("total"), F.greatest(F.sum("cut") / F.sum("n"), F.lit(LEAST_BACKOFF)).alias("backoff"))
    # Every word has a successor, if only the break, so each is in both tables.
    known = written(words.withColumn("p", (F.col("n") - cut) / F.lit(total or 1) + F.lit(unseen)).drop("n")
                    .join(followed, "word"), "vocabulary")
    before = known.select(F.col("word").alias("before"), "total", "backoff")
    p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("backoff") * F.col("p")
    weights = (counted.join(before, "before").join(known.select("word", "p"), "word")
               .select(_pair_column("before", "word").alias("gram"), F.col("n").alias("uses"), F.lit(1).alias("sign"),
                       F.ln(p / F.col("backoff") / F.col("p")).cast("float").alias("weight"))
               .unionByName(known.select(F.col("word").alias("gram"), "uses", F.lit(-1).alias("sign"),
                                         F.ln(F.col("p") / F.lit(unseen) * F.col("backoff")).cast("float").alias("weight"))))
    return written(weights, "ngram-weights"), float(np.log(unseen))


def score_texts(texts: DataFrame, weights: DataFrame, unseen: float) -> DataFrame:
    """Perplexity per word and share of repeated pairs by ``key``, from columns key and text.

    Texts with the same key must be equal; their sums grow alike, so the ratios stay.
    ``perplexity_apart`` is close to what a training text would score had it not been
    trained on: words and pairs that stand in no other text are unseen, and the
    text's own uses are taken from the pairs' counts and from their contexts' totals.
    """
    part = F.col("times") * F.col("weight").cast("double")
    others = F.ln((F.col("uses") - F.col("times")) / F.col("uses")) * F.col("sign") * F.col("times")
    return (texts.mapInPandas(_count_by_text, "key long, gram long, times int, size int, repeated int")
            .join(weights, "gram").groupBy("key")
            .agg(F.sum(part).alias("all"), F.sum(F.when(F.col("uses") > F.col("times"), part + others).otherwise(0.0)).alias("apart"),
                 F.sum("size").alias("size"), F.sum("repeated").alias("repeated"))
            .select("key", F.exp(-F.col("all") / F.col("size") - unseen).alias("perplexity"),
                    F.exp(-F.col("apart") / F.col("size") - unseen).alias("perplexity_apart"),
                    (F.col("repeated") / F.col("size")).alias("repetition")))


def train(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> Model:
    """Train on the texts of all documents whose doc_id is in ``trusted``, score all texts and set the thresholds.

    Languages without trusted documents share the thresholds over all of them. Without
    trusted text there are no scores or thresholds, and only empty texts are rejected.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    texts = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")).where("text <> ''")
    # The ids grow with the corpus, so texts and ids are dealt by id; hashing the ids spares the texts a sort.
    pairs = written(texts.join(ids.hint("shuffle_hash"), "doc_id", "left_semi").select("text")
                    .mapInPandas(_count_pairs, "before long, word long, n long")
                    .groupBy("before", "word").agg(F.sum("n").alias("n")), "pair-counts")
    scores = score_texts(texts.select(F.xxhash64("text").alias("key"), "text"), *estimate(pairs))
    known = written(docs.select(docs["doc_id"].alias("doc_id"), docs["lang"].alias("lang"), docs["text"].alias("text"))
                    .where("text <> ''").select("doc_id", "lang", F.xxhash64("text").alias("key"))
                    .join(ids, "doc_id", "left_semi"), "trusted-texts")
    own = known.select("key", F.lit(True).alias("trained")).distinct()
    scores = written(scores.join(own, "key", "left").select(
        "key", F.when(F.col("trained"), F.col("perplexity_apart")).otherwise(F.col("perplexity")).alias("perplexity"),
        "repetition"), "text-scores")
    limits = [F.percentile_approx(c, quantile, 10_000).alias(to)
              for c, to in (("perplexity", "threshold"), ("repetition", "most_repetition"))]
    good = known.join(scores, "key")
    by_lang = good.where("lang is not null").groupBy("lang").agg(*limits)
    overall = good.agg(*limits).withColumn("lang", F.lit(None).cast("string"))
    return Model(scores, written(by_lang.unionByName(overall), "thresholds"))


def judge(docs: DataFrame, model: Model, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add perplexity, repetition, their thresholds and keep to ``docs``, whose texts ``model`` has scored.

    ``text`` and ``lang`` name columns or fields of ``docs``. Null and empty texts
    have nothing to learn from and are rejected.
    """
    own = model.thresholds.select(F.col("lang").alias("_lang"), F.struct("threshold", "most_repetition").alias("_own"))
    overall = own.where("_lang is null").select(F.col("_own").alias("_overall"))
    filled = F.coalesce(F.col(text) != "", F.lit(False))
    scores = model.scores.withColumnRenamed("key", "_key").hint("shuffle_hash")
    return (docs.withColumn("_filled", filled)
            .withColumn("_key", F.xxhash64(text))
            .join(scores, "_key", "left")
            .join(own.where("_lang is not null"), F.col(lang) == F.col("_lang"), "left")
            .crossJoin(F.broadcast(overall))
            .withColumn("_limits", F.coalesce("_own", "_overall"))
            .withColumns({"threshold": F.col("_limits.threshold"), "most_repetition": F.col("_limits.most_repetition")})
            .withColumn("keep", F.col("_filled") & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
                        & F.coalesce(F.col("repetition") <= F.col("most_repetition"), F.lit(True)))
            .drop("_lang", "_own", "_overall", "_limits", "_filled", "_key"))


def accepted(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` to keep, with all their columns, whatever these are called."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return judge(rows, model, "row.text", "row.lang").where("keep").select("row.*")


def judge_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Train on the trusted documents and judge all.

    Returns doc_id, lang, perplexity, threshold, repetition, most_repetition and keep.
    """
    narrow = docs.select(docs["doc_id"].alias("doc_id"), docs["lang"].alias("lang"), docs["text"].alias("text"))
    return judge(narrow, train(docs, trusted)).select("doc_id", "lang", "perplexity", "threshold", "repetition",
                                                      "most_repetition", "keep")
