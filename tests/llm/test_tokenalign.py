"""Tokenizer alignment against a plain comparison of token spans in whole texts, all made up for the tests."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from roadpulse.llm import tokenalign

TEXTS = [None, "", " ", "  ", "a ", "a  b", "\n\n x", "x\n y\t z \n\n", "x▁y", "<|endoftext|> <s>", "ﬁ é é ½ ㎏ 漢字かな", "é" * 700,
         "\0 a\0b", "a\r\n b;\r\n\r c", " \n \n", "it's we'll 're 123  456", "unbelievable tokenization of words", "the cat the cat",
         "the cat the cat", "Die Straße führt über den Fluss.\nSie endet dort.", "b\n", "b ", "　x y z"]
SPACE = tokenalign.SPACE_MARK


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _spans(ids: list[int], parts: list[bytes]) -> list[tuple[int, int, int]]:
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends], ends, ids, strict=False))


def _expected(files: list[str], texts: list[str | None]) -> list[tuple]:
    """The same figures from whole texts, token by token."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    byte_of = tokenalign._byte_of_char()
    found, counts = [], Counter()
    for text in texts:
        found.append(None)
        if not text:
            continue
        whole = (" " + text).encode()
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        a_parts = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_parts = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace(SPACE, " ").encode() for i in b]
        if b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            continue
        a_spans, b_spans = _spans(a, a_parts), _spans(b, b_parts)
        cuts = sorted({e for _, e, _ in a_spans} & {e for _, e, _ in b_spans})
        groups = defaultdict(lambda: ([], []))
        for side, spans in enumerate((a_spans, b_spans)):
            for _, end, i in spans:
                groups[bisect_left(cuts, end)][side].append(str(i))
        links = [(i, j) for s, e, i in a_spans for t, f, j in b_spans if s < f and t < e]
        counts.update(set(links))
        found[-1] = len(a), len(b), links, ";".join(",".join(x) + "|" + ",".join(y) for _, (x, y) in sorted(groups.items()))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], f[3].count(";") + 1, len(f[2]), sum(counts[p] == highest[p[0]] for p in f[2]), sum(counts[p] for p in f[2]), f[3])
            for f in found]


@pytest.mark.parametrize(("slab_chars", "chunk_chars"), [(1, 1), (60, 300), (1 << 20, 1 << 20)])
def test_alignment_equals_a_comparison_of_whole_texts(spark, files, slab_chars, chunk_chars):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)
    got = tokenalign.align_documents(docs, tokenalign.load_tokenizers(*files), slab_chars, chunk_chars)
    assert [tuple(r)[1:] for r in sorted(got.collect())] == _expected(files, TEXTS)


def test_missing_ids_and_empty_tables(spark, files):
    tokenizers = tokenalign.load_tokenizers(*files)
    docs = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(r["n_a"] for r in tokenalign.align_documents(docs, tokenizers).collect()) == [0, 2]
    assert tokenalign.align_documents(docs.limit(0), tokenizers).collect() == []


@pytest.mark.parametrize("piece_ends", [1, 2, 7, 512])
def test_pieces_of_the_merge_do_not_change_the_overlaps(piece_ends):
    pick = np.random.default_rng(5)
    a, b = (np.append(np.sort(pick.choice(np.arange(1, 400), n, replace=False)), 400) for n in (150, 90))
    got = tokenalign.merge_overlaps(a, b, piece_ends)
    begin_a, begin_b = np.append(0, a[:-1]), np.append(0, b[:-1])
    want = [(i, j, a[i] == b[j]) for i in range(len(a)) for j in range(len(b)) if begin_a[i] < b[j] and begin_b[j] < a[i]]
    assert list(zip(got.a.tolist(), got.b.tolist(), got.last.tolist(), strict=True)) == want
