"""Archives, URL decisions, vector search and token-id files on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm import idcoder, tokenids, urlrules, vectorgraph, warc

PAGES = "page_id long, url string, html string, record_type string, host string, verdict string"


def make_pages(spark, rows):
    """Pages with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], PAGES)


def test_archived_pages_come_back_with_revisits(spark, scratch):
    html = ["<p>one</p>", None, "", "<p>one</p>", "é漢\r\n\r\nWARC/1.1\r\n", "x" * 3_000_000, "<p>one</p>"]
    pages = make_pages(spark, [(i, f"http://a.example/{i}" if i else None, h) for i, h in enumerate(html)])
    rows = {r["page_id"]: r for r in warc.archive_pages(pages, scratch).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        body = (text or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert rows[i]["payload_bytes"] == len(body)
        assert rows[i]["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (rows[i]["record_type"], rows[i]["refers_to"]) == (("response", None) if i == last else ("revisit", last))
    full = warc.read_archives(spark, scratch).where("record_id = 'urn:page:4'").first()
    assert bytes(full["payload"]).decode() == html[4] and full["target_uri"] == "http://a.example/4"


def test_empty_table_of_pages_gives_no_records(spark, scratch):
    assert warc.archive_pages(make_pages(spark, []), scratch).count() == 0


def test_archives_are_plain_zstandard_with_a_leading_dictionary():
    dictionary = warc.header_dictionary()
    record = warc.render_record("urn:page:1", "http://a.example/", b"body", None)
    frame = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress(record)
    for stored in (dictionary, zstandard.compress(dictionary)):
        archive = warc.DICTIONARY_MAGIC.to_bytes(4, "little") + len(stored).to_bytes(4, "little") + stored + frame + frame
        assert list(warc.split_frames(archive)) == [record, record]
        with pytest.raises(ValueError):
            list(warc.split_frames(archive[:-5]))


def test_damaged_records_say_what_is_wrong():
    good = warc.render_record("urn:page:1", None, b"body", None)
    cases = {good: None, good[:-1]: "wrong length", good.replace(b"body", b"dody"): "wrong payload digest",
             good.replace(b"WARC/1.1", b"HTTP/1.1"): "missing or malformed header", b"": "missing or malformed header"}
    assert [warc.parse_record(r)["problem"] for r in cases] == list(cases.values())


def test_the_longest_rule_decides(spark):
    urls = {"http://Shop.Example.COM/en/1": ("example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com/en/", "allow"),
            "http://www.example.com/de/?q=/en/": ("com/", "allow"), "http://notexample.com/en/": ("com/", "allow"),
            "https://a.b.net/es/x": ("net/es/", "block"), "http://net/fr/": ("net/fr/", "block"), "http://a.com": (None, "allow"),
            "no scheme": (None, "allow"), "http://": (None, "allow"), None: (None, "allow"), "http://a.org/fr/#://b.net/fr/": (None, "allow")}
    pages = make_pages(spark, [(i, u, None) for i, u in enumerate(urls)])
    rules = spark.createDataFrame(urlrules.RULES, urlrules.RULES_SCHEMA)
    rows = sorted(urlrules.judge_pages(pages, rules).collect())
    assert [(r["rule"], r["verdict"]) for r in rows] == list(urls.values())
    assert [(r["host"], r["path"]) for r in rows[:3]] == [
        ("shop.example.com", "/en/1"), ("www.example.com", "/en/"), ("www.example.com", "/de/")]
    assert urlrules.judge_pages(pages.limit(0), rules).count() == 0


def test_blocks_spread_to_equivalent_addresses_but_not_over_an_allow_rule(spark):
    canonical = '<head><LINK href="{}" rel=canonical></head>'
    refresh = "<meta http-equiv='refresh' content='0; url={}'>"
    pages = make_pages(spark, [
        (1, "http://a.org/1", canonical.format("http://bad.net/fr/1")),
        (2, "http://b.org/2", refresh.format("http://a.org/1")),
        (3, "http://b.org/2#part", None),
        (4, "http://good.com/", canonical.format("http://b.org/2")),
        (5, "http://c.org/", canonical.format("/other")),
        (6, "http://c.org/other", '<a href="http://bad.net/fr/1">no alias</a>')])
    rules = spark.createDataFrame(urlrules.RULES, urlrules.RULES_SCHEMA)
    found = {r["page_id"]: r["verdict"] for r in urlrules.judge_pages(pages, rules).collect()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow"}


def test_blocks_reach_every_relative_form_of_a_link(spark):
    refresh = "<meta http-equiv='refresh' content='0; url={}'>"
    links = {"page2.html": "/es/a/page2.html", "../x": "/es/x", "?id=2": "/es/a/b?id=2", "./c?d=1&amp;e=2": "/es/a/c?d=1&e=2",
             "/f?g=1&amp;h=2": "/f?g=1&h=2", "&#47;i": "/i", "/login?to=http://k.org/": "/login?to=http://k.org/"}
    rows = [(0, "http://free.org/none", refresh.format("mailto:a@free.org")), (1, "no address", refresh.format("x"))]
    for i, (link, target) in enumerate(links.items(), 1):
        rows += [(10 * i, f"http://h{i}.org/es/a/b", refresh.format(link)), (10 * i + 1, f"http://h{i}.org{target}", None)]
    rules = spark.createDataFrame([("block", f"h{i}.org", "/es/a/b") for i in range(1, len(links) + 1)], urlrules.RULES_SCHEMA)
    found = {r["page_id"]: r["verdict"] for r in urlrules.judge_pages(make_pages(spark, rows), rules).collect()}
    assert found == {r[0]: "block" if r[0] > 1 else "allow" for r in rows}


def test_vector_search_finds_the_largest_inner_products(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    vectors[200:500] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [None] + [1.0] * 15), (5060, [float("nan")] * 16), (5080, [1.0]),
           (5100, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    found = {}
    for r in vectorgraph.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 1500, 20))
    exact, right = vectors.astype(np.float64), 0
    for query, answer in found.items():
        scores = exact @ exact[query]
        order = [i for i in np.lexsort([np.arange(1500), -scores]) if i != query][:10]
        right += len({i for i, _ in answer} & set(order))
        assert len(answer) == 10 and all(abs(scores[i] - s) < 1e-9 for i, s in answer)
    assert right >= 0.9 * 10 * len(found)


def test_vector_search_with_few_or_no_rows(spark):
    search = lambda rows: vectorgraph.nearest_neighbours(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 20).count()
    assert search([]) == 0
    assert search([(0, [1.0, 2.0])]) == 0
    assert search([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 1.0])]) == 2


def test_id_blocks_survive_coding():
    rng = np.random.default_rng(2)
    blocks = [rng.integers(0, 50_000, 300), np.tile([7, 8, 9], 80), np.full(200, 49_999), np.zeros(200, np.int64),
              rng.zipf(1.3, 150) % 50_000, np.array([5]), np.zeros(0, np.int64)]
    codes = idcoder.encode(blocks, 50_000)
    decoded = idcoder.decode(codes, [len(b) for b in blocks], 50_000)
    assert all((a == b).all() for a, b in zip(blocks, decoded, strict=True))
    assert len(codes[1]) < 120
    assert idcoder.encode([], 10) == idcoder.decode([], [], 10) == []


@pytest.fixture(scope="module")
def vocabulary():
    return tokenids.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_files_hold_the_ids_of_whole_texts(spark, scratch, vocabulary):
    rng = random.Random(3)
    pieces = ["Rain", "l'été", "don't", "###", "漢字かな", "é", "́x", "<|endoftext|>", "42", " ", "\x1c", "ΑΣ", "🙂"]
    texts = [None, "", " ", *("".join(rng.choice(pieces) + rng.choice(["", " ", "\n", "\t"]) for _ in range(n))
                              for n in (1, 5, 40, 400, 20_000))] * 2
    docs = spark.createDataFrame([(i * 3 - 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    tokenizer, start, expected = Tokenizer.from_str(vocabulary.definition), 0, []
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i * 3 - 5, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokenids.encode_documents(docs, vocabulary, scratch).collect())) == expected


def test_token_files_of_an_empty_table_and_damaged_blocks(spark, scratch, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenids.encode_documents(docs, vocabulary, scratch).count() == 0
    block, = tokenids.pack_blocks(np.array([4]), np.array([3]), np.array([5, 6, 2], np.uint32), vocabulary.size)
    assert [x.tolist() for x in next(tokenids.unpack_blocks(block))] == [[4], [3], [5, 6, 2]]
    with pytest.raises(ValueError):
        list(tokenids.unpack_blocks(block[:24] + b"\x05" + block[25:]))
