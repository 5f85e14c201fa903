"""MinHash fingerprints against exact overlaps of shingles, with texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm import minhash


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _text(words: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(1, 6))) for _ in range(words))


def test_likeness_estimates_the_share_of_common_shingles(spark):
    pairs = []
    for i, words in enumerate([8, 30, 200, 1000] * 25):
        text = _text(words, i)
        kept = text.split()[: words * (i % 5) // 4]
        pairs.append((text, " ".join(kept + _text(words - len(kept) + 1, i + 1000).split())))
    table = spark.createDataFrame(pairs, "a string, b string")
    found = table.select("a", "b", minhash.likeness(minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b"))).alias("near"))
    errors = np.array([r["near"] - len(_shingles(r["a"]) & _shingles(r["b"])) / len(_shingles(r["a"]) | _shingles(r["b"]))
                       for r in found.collect()])
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.05 and np.abs(errors).max() < 0.2


def test_fingerprints_do_not_depend_on_the_texts_beside_them():
    texts = ["", " \n", "one", "One", "a b c d", "漢字かな交じり文", _text(5000, 1), "x" * 50, "one"]
    together = minhash.fingerprint_texts(texts)
    assert together == [minhash.fingerprint_texts([t])[0] for t in texts]
    assert together[0] == together[1] == "0" * minhash.BINS and together[2] == together[3] == together[8]
    assert len(set(together)) == 6


def test_long_texts_are_hashed_in_parts(monkeypatch):
    texts = [_text(3000, 2), "z" * 5000 + " end", ""]
    whole = minhash.fingerprint_texts(texts[:1])
    monkeypatch.setattr(minhash, "SLAB_CHARS", 700)
    assert minhash.fingerprint_texts(texts)[:1] == whole


def test_missing_and_blank_texts(spark):
    rows = [(None, "a b"), ("", None), (None, None), ("a b", "a b"), ("a b", "c d")]
    table = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    near = minhash.likeness(minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b")))
    got = [r["near"] for r in table.select(near.alias("near")).collect()]
    assert got[:4] == [0.0, 1.0, 1.0, 1.0] and got[4] < 0.15
    assert table.select(minhash.likeness(F.lit(None).cast("string"), minhash.fingerprint(F.col("a"))).alias("n")).first()["n"] is None
    assert table.limit(0).select(near).collect() == []
