"""Token-id files: whole texts as ids, in blocks that are compressed and checksummed on their own.

A file holds consecutive documents in ascending order of id. Each block has a
header, the documents that begin in it and its ids as coded by ``idcoder``. A
block can be read without the others.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm import idcoder
from roadpulse.llm.tables import written

END_ID = 2
BLOCK_IDS = 2048
FILE_TEXT_BYTES = 8 << 20
WORDS_AT_ONCE, TEXTS_AT_ONCE = 64, 256
# A Latin letter, and the punctuation between it and the end of its word.
CLOSING_PUNCTUATION = r"([A-Za-zß-öø-ÿ])([.,;:!?]+)(\s|$)"
MAGIC = b"TIDS"
SEPARATOR = "\nEND"
HEADER = struct.Struct("<4s5I")


class Vocabulary(NamedTuple):
    """A tokenizer's definition and the number of its ids."""
    definition: str
    size: int


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file on the driver; its definition is sent to the tasks."""
    definition = Path(path).read_text(encoding="utf-8")
    return Vocabulary(definition, Tokenizer.from_str(definition).get_vocab_size())


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=2)
def _word_ends(definition: str) -> np.ndarray:
    """Which ids end a word, in vocabularies that mark word ends with a suffix."""
    tokenizer = _tokenizer(definition)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    table = np.zeros(tokenizer.get_vocab_size(), bool)
    table[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
    return table


def _coded(definition: str, texts: list[str]) -> Iterator[list[int]]:
    """The ids of each text. The tokenizer's own results are large, so they are made for a few texts at a time."""
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        for result in _tokenizer(definition).encode_batch_fast(texts[i: i + TEXTS_AT_ONCE], add_special_tokens=False):
            yield result.ids


def _encode_words(definition: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of distinct words, with the place and the number of each word's ids.

    Words of letters alone are encoded many at a time: each has exactly one id that
    ends a word, which tells them apart again. If the counts disagree, as without
    such ids, and for all other words, every word is encoded on its own.
    """
    letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
    plain = words.filter(pa.array(letters)).to_pylist()
    joined = [" ".join(plain[i: i + WORDS_AT_ONCE]) for i in range(0, len(plain), WORDS_AT_ONCE)]
    ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e, np.uint32) for e in _coded(definition, joined))])
    ends = np.flatnonzero(_word_ends(definition)[ids]) + 1
    if len(ends) != len(plain):
        letters, ids, ends = np.zeros(len(words), bool), ids[:0], ends[:0]
    others = list(_coded(definition, words.filter(pa.array(~letters)).to_pylist()))
    sizes = np.zeros(len(words), np.int64)
    sizes[letters], sizes[~letters] = np.diff(ends, prepend=0), [len(e) for e in others]
    places = np.zeros(len(words), np.int64)
    places[letters] = ends - sizes[letters]
    places[~letters] = len(ids) + np.cumsum(sizes[~letters]) - sizes[~letters]
    return np.concatenate([ids, np.fromiter((i for e in others for i in e), np.uint32)]), places, sizes


def encode_texts(definition: str, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in turn, and where each text's ids start, with the end as last entry.

    For tokenizers that never join characters across white space, nor a letter with
    the punctuation after it. Each distinct word is encoded once, which gives the
    same ids as encoding whole texts.
    """
    apart = pc.replace_substring_regex(pa.array(texts, pa.large_string()), CLOSING_PUNCTUATION, r"\1 \2\3")
    words = pc.ascii_split_whitespace(apart)
    coded = words.values.dictionary_encode()
    flat, places, sizes = _encode_words(definition, coded.dictionary)
    word = coded.indices.to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes[word])])
    return flat[np.repeat(places[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])], ends[words.offsets.to_numpy()]


def pack_blocks(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, vocabulary: int) -> list[bytes]:
    """Blocks of ``BLOCK_IDS`` ids for consecutive documents; the last block is shorter."""
    starts = np.cumsum(lengths) - lengths
    parts = [ids[i: i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    codes = [c for i in range(0, len(parts), idcoder.LANES)
             for c in idcoder.encode(parts[i: i + idcoder.LANES], vocabulary)]
    cuts = np.searchsorted(starts, np.arange(len(parts) + 1) * BLOCK_IDS)
    blocks = []
    for part, code, a, b in zip(parts, codes, cuts[:-1], cuts[1:], strict=True):
        listed = doc_ids[a:b].astype("<i8").tobytes() + lengths[a:b].astype("<i8").tobytes()
        check = zlib.crc32(part.astype("<u4").tobytes(), zlib.crc32(listed))
        blocks.append(HEADER.pack(MAGIC, len(part), len(code), b - a, vocabulary, check) + listed + code)
    return blocks


def unpack_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of a file its documents, their lengths and its ids; raises an error on damage."""
    found, at = [], 0
    while at < len(content):
        magic, size, code, docs, vocabulary, check = HEADER.unpack_from(content, at)
        at += HEADER.size
        if magic != MAGIC or at + 16 * docs + code > len(content):
            raise ValueError("damaged block header")
        found.append((size, vocabulary, check, content[at: at + 16 * docs], content[at + 16 * docs: at + 16 * docs + code]))
        at += 16 * docs + code + len(SEPARATOR)
    for i in range(0, len(found), idcoder.LANES):
        group = found[i: i + idcoder.LANES]
        decoded = idcoder.decode([b[4] for b in group], [b[0] for b in group], group[0][1])
        for (_, _, check, listed, _), ids in zip(group, decoded, strict=True):
            if zlib.crc32(ids.astype("<u4").tobytes(), zlib.crc32(listed)) != check:
                raise ValueError("wrong checksum in a block of ids")
            table = np.frombuffer(listed, "<i8").reshape(2, -1)
            yield table[0], table[1], ids


def write_ids(docs: DataFrame, vocabulary: Vocabulary, path: str, file_text_bytes: int = FILE_TEXT_BYTES) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text) and write them in ascending order of doc_id.

    Every document ends with ``END_ID``. Null texts are empty; rows without a doc_id
    can't be listed and raise an error.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        definition, count = shared.value
        names, texts = [], []
        for batch in batches:
            names += batch["doc_id"].tolist()
            texts += [t or "" for t in batch["text"]]
        # A file's texts are encoded together: the more texts, the more words are repeats.
        ids, starts = encode_texts(definition, texts)
        yield pd.DataFrame({"block": pack_blocks(np.array(names, np.int64), np.diff(starts) + 1,
                                                 np.insert(ids, starts[1:], END_ID), count)})

    (docs.select(F.coalesce("doc_id", F.raise_error(F.lit("a document has no doc_id"))).cast("long").alias("doc_id"), "text")
     .repartitionByRange(size // file_text_bytes + 1, "doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(blocks, "block binary").select(F.col("block").cast("string"))
     .write.option("lineSep", SEPARATOR).option("compression", "none").text(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read token-id files: file, start (ids before the document in its file), doc_id and ids.

    ``ids`` is binary: little-endian unsigned 32-bit integers, the end id included.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file"], batch["content"], strict=True):
                docs, lengths, ids = (np.concatenate(x) for x in zip(
                    (np.zeros(0, np.int64),) * 3, *unpack_blocks(content), strict=True))
                starts, body = np.cumsum(lengths) - lengths, memoryview(ids.astype("<u4").tobytes())
                for i in range(0, len(docs), 1000):
                    yield pd.DataFrame({"file": name, "start": starts[i: i + 1000], "doc_id": docs[i: i + 1000], "ids": [
                        bytes(body[4 * s: 4 * (s + n)]) for s, n in zip(starts[i: i + 1000], lengths[i: i + 1000], strict=True)]})

    return (spark.read.format("binaryFile").load(path)
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
            .mapInPandas(documents, "file string, start long, doc_id long, ids binary"))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, path: str) -> DataFrame:
    """Write all documents as token ids under ``path`` and describe them as read back.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32.
    Repeated rows are written as often as they occur; an empty table gives an empty
    result; other columns are ignored.
    """
    write_ids(docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")), vocabulary, path)
    read = written(read_ids(docs.sparkSession, path).select(
        "file", "start", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "token-id-documents")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = read.groupBy("file").agg(F.sum("n_tokens").alias("held")).select(
        "file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    return read.join(offsets, "file").select("doc_id", (F.col("start") + F.col("offset")).alias("start"),
                                             "n_tokens", "ids_crc32")
