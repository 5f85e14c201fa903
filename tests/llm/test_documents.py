"""Sharding, packing, deduplication, classifiers and decontamination on small made-up documents."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from roadpulse.llm import components, decontamination, packing, quality, sharding, simhash, tables, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, slot string, keep string, bits string"
WORDS = ["rain", "falls", "on", "the", "quiet", "harbour", "while", "ships", "wait", "for", "morning", "tide", "and", "gulls"]
# Stand-ins for insults, made up for these tests.
INSULTS = ["zorkface", "grubling", "snotwick"]


def make_docs(spark, texts, langs=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, (langs or ["en"] * len(texts))[i], "s", None, "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, repeated, non-Latin and very long texts, a repeated row and a null language."""
    rng = random.Random(1)
    texts = [None, "", "  \n\t ", "one", "one", "Ünïcode 漢字 Σ", prose(rng, 60_000), prose(rng, 30), "\x00\x1f", None]
    docs = make_docs(spark, texts, ["en", None, "en", "de", "de", "zh", "en", "en", None, None])
    return docs.unionByName(docs.where("doc_id = 7"))


def test_shards_hold_nearly_equal_bytes_in_gapless_places(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(600)]
    rows = sharding.shard_records(make_docs(spark, texts), 7).collect()
    loads, places = np.zeros(7), {}
    for r in rows:
        body = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 1, zlib.crc32(body))
        loads[r["shard"]] += r["size"]
        places.setdefault(r["shard"], []).append(r["slot"])
    assert loads.max() - loads.min() <= max(map(len, texts)) + 1
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_for_one_more_shard_moves_little_more_than_its_share(spark):
    sizes = spark.range(512).select(F.col("id").cast("int").alias("virtual_slot"), F.lit(100).alias("bytes"))
    before = sharding.even_slot_map(spark, 4, 512)
    after = sharding.rebalance(before, sizes, 5)
    moved = before.join(after.withColumnRenamed("shard", "to"), "virtual_slot").where("shard <> to")
    assert after.count() == 512
    assert moved.where("to = 4").count() == 102 and moved.count() <= 102 + 4
    held = [r["count"] for r in after.groupBy("shard").count().collect()]
    assert max(held) - min(held) <= 3


def test_bucket_widths_need_the_least_padding():
    rng = np.random.default_rng(3)
    lengths = np.array([3, 4, 9, 10, 17, 30, 31, 64])
    counts = rng.integers(1, 50, len(lengths))

    def cost(widths):
        return sum(n * min(w for w in widths if w >= length) for length, n in zip(lengths, counts, strict=True))

    best = min(cost([*c, 64]) for c in itertools.combinations(lengths[:-1], 2))
    widths = packing.best_widths(lengths, counts, 3)
    assert len(widths) == 3 and cost(widths) == best


def test_batches_cover_every_token_within_the_budget(spark):
    docs = spark.createDataFrame([(i, n) for i, n in enumerate([0, 1, 5, 64, 65, 1000, None] + [20] * 90)],
                                 "doc_id long, n_tokens long")
    rows = packing.pack(docs, max_length=64, buckets=4, batch_tokens=256).collect()
    batches, tokens = {}, {}
    for r in rows:
        assert r["length"] <= r["width"]
        batches.setdefault((r["width"], r["batch"]), []).append(r["place"])
        tokens[r["doc_id"]] = tokens.get(r["doc_id"], 0) + r["length"]
    assert all(width * len(p) <= 256 and sorted(p) == list(range(len(p))) for (width, _), p in batches.items())
    assert tokens == {r["doc_id"]: r["n_tokens"] or 0 for r in docs.collect()}


def naive_fingerprint(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i: i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in [None, "", "One", "one TWO", "a b c", "É é\x0bÀ  à A\n\na \x85 b", prose(random.Random(4), 9000)]:
        assert simhash.text_fingerprint(text) % (1 << 64) == naive_fingerprint(text)


def test_anchors_find_every_pair_within_the_distance(spark):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(150)}
    for value in list(bits):
        for flips in range(1, 5):
            other = value
            for bit in rng.sample(range(64), flips):
                other ^= 1 << bit
            bits.add(other)
    bits = sorted(bits)
    nodes = spark.createDataFrame([(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)], "node long, bits long")
    for most in (0, 1, 2, 3):
        found = [tuple(sorted(r)) for r in simhash.fingerprint_links(nodes, most).collect()]
        near = {(i, j) for i, j in itertools.combinations(range(len(bits)), 2) if (bits[i] ^ bits[j]).bit_count() <= most}
        assert len(found) == len(set(found)) and set(found) == near


def test_visits_of_anchors_are_never_broadcast(spark):
    nodes = tables.written(spark.range(100).select(F.xxhash64("id").alias("bits"), F.col("id").alias("node")), "nodes")
    plan = simhash.fingerprint_links(nodes)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(6)
    chain = [(i, i + 1) for i in range(100, 160)]
    rng.shuffle(chain)
    edges = chain + [(500, 500 + i) for i in range(1, 50)] + [(7, 7), (9, 8), (8, 9), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    expected = {i: 100 for i in range(101, 161)} | {500 + i: 500 for i in range(1, 50)} | {9: 8}
    assert found == expected


def test_near_copies_share_a_component(spark, odd_docs):
    rng = random.Random(7)
    base = prose(rng, 4000)
    docs = make_docs(spark, [prose(rng, 400), base, base, base + " tide", prose(rng, 400), "", None])
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}
    assert simhash.near_duplicates(odd_docs).count() == odd_docs.count()


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(13)
    alone, unnamed, copied, other = (prose(rng, 400) for _ in range(4))
    rows = [(None, alone), (None, unnamed), (None, unnamed), (4, copied), (4, copied), (3, copied), (None, copied),
            (4, other), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert len(kept) == 5 and {(None, alone), (None, unnamed), (3, copied), (4, other)} < set(kept)
    assert corpus_pipeline.keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_toxicity_is_learnt_and_holds_for_unseen_documents(spark):
    rng = random.Random(8)
    labels = [(i, i % 5 == 0) for i in range(600)]
    texts = []
    for _, bad in labels:
        words = prose(rng, 120).split()
        if bad:
            words[rng.randrange(120)] = rng.choice(INSULTS)
        texts.append(" ".join(words))
    table = spark.createDataFrame([(i, int(bad)) for i, bad in labels] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = toxicity.score_documents(make_docs(spark, texts), table).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    unseen = [r for r in rows if r["held_out"]]
    assert len(unseen) > 100 and all(r["predicted"] == int(labels[r["doc_id"]][1]) for r in unseen)


def test_toxicity_without_usable_labels(spark, odd_docs):
    for labels, expected in (([], 0), ([(1, 0)], 0), ([(3, 1), (5, 1), (7, 1), (4, 1)], 1)):
        table = spark.createDataFrame(labels, "doc_id long, toxic int")
        rows = toxicity.score_documents(odd_docs, table).collect()
        assert len(rows) == odd_docs.count() and {r["predicted"] for r in rows} == {expected}


def test_perplexity_matches_a_plain_kneser_ney_model(spark):
    texts = ["the cat sat on the mat. the rat sat on a hat, the end", "a cat, a hat and the the mat", "on a cat"]
    unseen_text = "the dog sat on the the mat, 漢字"
    split = lambda t: ["|", *re.findall(r"[a-z]+|[^a-z\s]", t), "|"]
    pairs = [p for t in texts for p in itertools.pairwise(split(t))]
    counts = {2: {p: pairs.count(p) for p in pairs}, 1: {}}
    for _, word in counts[2]:
        counts[1][word] = counts[1].get(word, 0) + 1

    def cut(order, n):
        times = [sum(v == i for v in counts[order].values()) for i in range(1, 5)]
        i = min(n, 3)
        once = times[0] / max(times[0] + 2 * times[1], 1)
        return min(max(i - (i + 1) * once * times[i] / times[i - 1], 0), i) if times[i - 1] else i / 2

    def word_prob(word):
        own, total = counts[1].get(word, 0), len(counts[2])
        rest = sum(cut(1, n) for n in counts[1].values()) / total
        return (own - cut(1, own) if own else 0) / total + rest / (len(counts[1]) + 1)

    def prob(before, word):
        after = [n for p, n in counts[2].items() if p[0] == before]
        if not after:
            return word_prob(word)
        own = counts[2].get((before, word), 0)
        return ((own - cut(2, own) if own else 0) + sum(cut(2, n) for n in after) * word_prob(word)) / sum(after)

    assert sum(map(word_prob, [*counts[1], "unseen"])) == pytest.approx(1)
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, unseen_text])], "key long, text string")
    counted = table.where("key < 3").select("text").mapInPandas(quality._count_pairs, "before long, word long, n long")
    model = quality.estimate(counted.groupBy("before", "word").agg(F.sum("n").alias("n")))
    found = {r["key"]: r for r in quality.score_texts(table, *model).collect()}
    for key, text in enumerate([*texts, unseen_text]):
        own = list(itertools.pairwise(split(text)))
        assert found[key]["perplexity"] == pytest.approx(np.exp(-np.mean([np.log(prob(*p)) for p in own])), rel=1e-4)
        assert found[key]["repetition"] == pytest.approx(1 - len(set(own)) / len(own))


def test_quality_rejects_repeated_words_and_keeps_what_the_model_has_not_seen(spark):
    rng = random.Random(12)
    texts = [prose(rng, 60) if i % 5 else " ".join([rng.choice(WORDS)] * 60) for i in range(300)]
    docs = make_docs(spark, texts)
    rows = quality.judge_documents(docs, docs.where("doc_id % 5 > 2").select("doc_id")).collect()
    assert not any(r["keep"] for r in rows if r["doc_id"] % 5 == 0)
    assert sum(r["keep"] for r in rows if r["doc_id"] % 5) >= 225


def test_quality_keeps_prose_and_rejects_noise(spark, odd_docs):
    rng = random.Random(9)
    texts = [prose(rng, 100) if i % 4 else "".join(rng.choice("#$%&XQZ*") for _ in range(400)) for i in range(200)]
    docs = make_docs(spark, texts)
    trusted = docs.where("doc_id % 4 > 1").select("doc_id")
    rows = quality.judge_documents(docs, trusted).collect()
    assert all(not r["keep"] for r in rows if r["doc_id"] % 4 == 0)
    assert sum(r["keep"] for r in rows) >= 145
    kept = quality.accepted(docs, quality.train(docs, trusted))
    assert kept.columns == docs.columns and kept.first()["keep"] == "b"
    odd = {r["doc_id"]: r["keep"] for r in quality.judge_documents(odd_docs, trusted.limit(0)).collect()}
    assert odd == {i: i not in (0, 1, 9) for i in range(10)}


def naive_hits(text, items, window=10):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    split = lambda t: re.findall(pattern, (t or "").translate({c: c + 32 for c in range(65, 91)}))
    words, hit, found = split(text), set(), set()
    for item, body in items:
        own = split(body)
        size = min(window, len(own))
        for j in range(len(own) - size + 1 if own else 0):
            for p in range(len(words) - size + 1):
                if words[p: p + size] == own[j: j + size]:
                    hit.update(range(p, p + size))
                    found.add(str(item))
    return len(words), len(hit), found


def test_benchmark_passages_are_found_word_for_word(spark, odd_docs):
    rng = random.Random(10)
    items = [(i, prose(rng, rng.choice([3, 8, 10, 11, 25]))) for i in range(12)]
    items += [(12, items[4][1]), (13, ""), (14, None), (15, "漢字")]
    texts = [prose(rng, 200) for _ in range(10)]
    texts += [f"{prose(rng, 5)}, {body.upper()}! {prose(rng, 5)}" for _, body in items[:13]]
    texts += [f"{items[2][1]} {items[2][1]}", items[3][1][:-1], "x 漢字-漢字", None, "", "...", prose(rng, 60_000) + items[5][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_contamination(make_docs(spark, texts), benchmark).collect()
    for r in rows:
        if r["doc_id"] < len(texts) - 1:
            expected = naive_hits(texts[r["doc_id"]], items)
            assert (r["n_words"], r["n_hit"], {m["item_id"] for m in r["matches"]}) == expected
        for m in r["matches"]:
            own, doc = dict(items)[int(m["item_id"])].split(), re.findall(r"\w+", texts[r["doc_id"]].lower())
            assert doc[m["doc_start"]: m["doc_start"] + m["length"]] == own[m["item_start"]: m["item_start"] + m["length"]]
    clean = {r["doc_id"] for r in decontamination.decontaminated(make_docs(spark, texts), benchmark).collect()}
    assert clean == {r["doc_id"] for r in rows if not r["contaminated"]}
    assert decontamination.find_contamination(odd_docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_a_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    rng = random.Random(14)
    items = [(i, prose(rng, 12)) for i in range(12)]
    texts = [f"{items[i][1]} x {items[(i + 5) % 12][1]}" for i in range(12)] + [prose(rng, 5), None]
    docs = make_docs(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 3"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    search = lambda: sorted((r["doc_id"], r["n_words"], r["n_hit"], sorted(map(tuple, r["matches"])), r["contaminated"])
                            for r in decontamination.find_contamination(docs, benchmark).collect())
    whole = search()
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 700)
    assert search() == whole and len(whole) == 15


def test_empty_and_odd_tables_pass_through_every_operator(spark, odd_docs):
    none = odd_docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, "one")], "item_id long, text string")
    for docs in (none, odd_docs):
        assert sharding.shard_records(docs, 16).count() == docs.count()
        assert packing.pack_texts(docs).where("segment = 0").count() == docs.count()
        assert decontamination.find_contamination(docs, benchmark).count() == docs.count()
        assert quality.judge_documents(docs, labels).count() == docs.count()
    assert simhash.near_duplicates(none).count() == toxicity.score_documents(none, labels).count() == 0
