"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers cut the same bytes, so their token ends are two sorted lists. Merging
the lists gives all overlaps. A binary search along diagonals of the merge cuts it
into pieces of equal work that need nothing from each other; they are walked side by
side, and a running sum over the pieces stitches groups that cross their borders.

How often two ids are linked is counted over the whole corpus. Texts are handled in
slabs, and some neighbouring slabs make a chunk, which gets back the counts of just
those pairs that it holds. So neither the texts nor the table of pairs has to fit
anywhere as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.tables import written

SLAB_CHARS = 2 << 20
CHUNK_CHARS, CHUNK_PAIRS = 16 << 20, 500_000
PIECE_ENDS = 512
UNITS_AT_ONCE = 64
SPACE_MARK = "▁"
#: Before a space or line break that follows other characters; no token reaches across.
BORDER = re.compile(r"(?<=\S)(?=[ \n])")
CROWDED = re.compile(r"\s[ \n]|\0")

SLAB_SCHEMA = ("chunk long, doc_ids array<long>, doc_units array<int>, units binary, unit_groups binary, "
               "unit_sizes binary, link_pairs binary, a array<int>, b array<int>, docs array<int>")
ALIGNED_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                  "groups string")


ALIGNED_TYPES = pa.schema([("doc_id", pa.int64()), *((name, pa.int64()) for name in (
    "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), ("groups", pa.string())])


class Tokenizers(NamedTuple):
    """The definitions of a byte-level tokenizer (A) and of a piece tokenizer that puts a space first (B)."""
    byte_level: str
    pieces: bytes


class Overlaps(NamedTuple):
    """Overlapping tokens in order: places in A and in B, and whether a group ends with the pair."""
    a: np.ndarray
    b: np.ndarray
    last: np.ndarray


def load_tokenizers(byte_level_path: str, pieces_path: str) -> Tokenizers:
    """Read both tokenizer files on the driver; tasks get their contents.

    Texts are encoded word by word, so a piece that reaches beyond a word is an error.
    """
    tokenizers = Tokenizers(Path(byte_level_path).read_text(encoding="utf-8"), Path(pieces_path).read_bytes())
    if any(BORDER.search(p.decode(errors="replace")) for p in _pieces(tokenizers.pieces)[1]):
        raise ValueError("the piece tokenizer has pieces that reach from one word into the next")
    return tokenizers


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _byte_level(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer and the number of bytes of each id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    known, sizes = _byte_of_char(), np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        sizes[i] = len(token) if all(c in known for c in token) else len(token.encode())
    return tokenizer, sizes


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The tokenizer and the bytes of each id."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [tokenizer.id_to_piece(i).replace(SPACE_MARK, " ") for i in range(tokenizer.get_piece_size())]
    return tokenizer, [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else p.encode() for i, p in enumerate(pieces)]


def merge_overlaps(a_ends: np.ndarray, b_ends: np.ndarray, piece_ends: int = PIECE_ENDS) -> Overlaps:
    """All overlaps of two rows of tokens that cover the same bytes, given where the tokens end.

    Every piece merges ``piece_ends`` token ends. Tokens are never empty.
    """
    size_a, size_b = len(a_ends), len(b_ends)
    pieces = -(-(size_a + size_b) // piece_ends)
    diagonal = np.arange(pieces, dtype=np.int64) * piece_ends
    # The merge passes each diagonal after as many ends of A as are not above the end of B across from them.
    low, high = np.maximum(diagonal - size_b, 0), np.minimum(diagonal, size_a)
    while (open_ := low < high).any():
        middle = low + high >> 1
        first = a_ends[np.minimum(middle, size_a - 1)] <= b_ends[np.maximum(diagonal - middle - 1, 0)]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    beyond = np.iinfo(np.int64).max
    ends_a, ends_b = np.append(a_ends, beyond), np.append(b_ends, beyond)
    begins_a = np.concatenate([[0], a_ends])
    i, j = low, diagonal - low
    walked = np.zeros((3, piece_ends, pieces), np.int64)
    linked = np.zeros((piece_ends, pieces), bool)
    for step in range(piece_ends):
        end_a, end_b = ends_a[i], ends_b[j]
        walked[:, step] = i, j, end_a == end_b
        # Where both end together, A steps first and its next token begins behind B's: no overlap.
        linked[step] = (i < size_a) & (j < size_b) & (begins_a[i] < end_b)
        take_a = end_a <= end_b
        i, j = np.minimum(i + take_a, size_a), np.minimum(j + ~take_a, size_b)
    kept = linked.T
    return Overlaps(walked[0].T[kept], walked[1].T[kept], walked[2].T[kept] == 1)


def split_units(text: str) -> list[str]:
    """Cut a text, a space put before it, into parts that both tokenizers encode alike alone and in place."""
    spaced = " " + text
    if CROWDED.search(spaced):
        return BORDER.split(spaced)
    return spaced.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive values up to each end."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


def _encode_units(tokenizers: Tokenizers, units: list[str]) -> tuple[np.ndarray, ...]:
    """Ids and byte ends of all units in a row for A and for B, and each unit's size in bytes.

    A unit whose bytes B doesn't give back is left out of the row, and its size is 0.
    """
    byte_level, a_sizes = _byte_level(tokenizers.byte_level)
    pieces, b_bytes = _pieces(tokenizers.pieces)
    ahead = len(pieces.encode("."))  # B puts a space before a text, so each unit is encoded behind a full stop
    b_ids = [ids[ahead:] for ids in pieces.encode(["." + u for u in units], num_threads=1)]
    raw = [u.encode() for u in units]
    b = np.fromiter(chain.from_iterable(b_ids), np.int64)
    sizes, b_sizes = np.array([len(u) for u in raw], np.int64), np.array([len(p) for p in b_bytes], np.int64)
    if _sums(b_sizes[b], np.cumsum([len(ids) for ids in b_ids], dtype=np.int64)).tolist() != sizes.tolist() or (
            b"".join([b_bytes[i] for i in b.tolist()]) != b"".join(raw)):
        good = [b"".join([b_bytes[i] for i in ids]) == u for ids, u in zip(b_ids, raw, strict=True)]
        b = np.fromiter(chain.from_iterable(ids for ids, g in zip(b_ids, good, strict=True) if g), np.int64)
        sizes *= good
    kept = [u for u, size in zip(units, sizes.tolist(), strict=True) if size]
    # A encodes many units at a time, but white space at the end of one must not meet the next.
    cuts = [i for i, u in enumerate(kept, 1) if i % UNITS_AT_ONCE == 0 or u[-1].isspace()]
    joined = ["".join(kept[i:j]) for i, j in zip([0, *cuts], [*cuts, len(kept)], strict=True)]
    a = np.fromiter(chain.from_iterable(e.ids for e in byte_level.encode_batch_fast(joined, add_special_tokens=False)), np.int64)
    return a, np.cumsum(a_sizes[a]), b, np.cumsum(b_sizes[b]), sizes


def _group_texts(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, a_unit: np.ndarray,
                 units: int) -> pa.Array:
    """The groups of each unit as text: ids of A, a bar, ids of B, a semicolon."""
    side = np.concatenate([np.zeros(len(a), np.int8), np.ones(len(b), np.int8)])
    group = np.concatenate([a_group, b_group])
    order = np.lexsort([side, group])
    group, side = group[order], side[order]
    closing = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)[: len(group)]
    marks = pa.array([",", "|", ";"]).take(pa.array(np.where(closing, side + 1, 0)))
    ids = pc.cast(pa.array(np.concatenate([a, b])[order]), pa.string())
    parts = pc.binary_join_element_wise(ids, marks, "")
    unit_of_group = a_unit[np.searchsorted(a_group, np.arange(a_group[-1] + 1 if len(a_group) else 0))]
    cuts = np.searchsorted(unit_of_group[group], np.arange(units + 1)) if len(group) else np.zeros(units + 1, int)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), parts), "")


class Chunk:
    """The id pairs linked in the slabs so far, and in how many documents each is."""

    def __init__(self, number: int) -> None:
        self.number, self.chars, self.places, self.docs = number, 0, {}, np.zeros(0, np.int64)

    def count(self, pairs: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Add a slab's distinct pairs and return their places in the chunk."""
        places = np.array([self.places.setdefault(p, len(self.places)) for p in pairs.tolist()], np.int64)
        self.docs = np.append(self.docs, np.zeros(len(self.places) - len(self.docs), np.int64))
        self.docs[places] += docs
        return places

    def row(self) -> pa.RecordBatch:
        pairs = np.fromiter(self.places, np.int64, len(self.places))
        return _row(chunk=self.number, a=pairs >> 32, b=pairs & 0xFFFFFFFF, docs=self.docs)


def _row(**values: object) -> pa.RecordBatch:
    """One row of ``SLAB_SCHEMA``; columns without a value are null."""
    types = {"chunk": pa.int64(), "doc_ids": pa.list_(pa.int64()), **dict.fromkeys(("doc_units", "a", "b", "docs"), pa.list_(pa.int32())),
             **dict.fromkeys(("units", "unit_groups", "unit_sizes", "link_pairs"), pa.binary())}
    names = [part.split()[0] for part in SLAB_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([values.get(name)], types[name]) for name in names], names)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i4").tobytes())


def _unpacked(body: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(body), "<i4").astype(np.int64)


def align_slab(tokenizers: Tokenizers, doc_ids: list[int | None], texts: list[str | None], chunk: Chunk) -> pa.RecordBatch:
    """One row that describes the alignment of ``texts`` by their distinct units, whose linked pairs join ``chunk``."""
    names: dict[str, int] = {}
    rows = [[names.setdefault(u, len(names)) for u in split_units(t)] if t else [] for t in texts]
    a, a_ends, b, b_ends, sizes = _encode_units(tokenizers, list(names))
    unit, doc = np.fromiter(chain.from_iterable(rows), np.int64), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    broken = np.isin(doc, doc[sizes[unit] == 0])
    unit, doc = unit[~broken], doc[~broken]

    found = merge_overlaps(a_ends, b_ends)
    group = np.cumsum(found.last) - found.last
    a_group, b_group = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_group[found.a], b_group[found.b] = group, group
    unit_ends = np.cumsum(sizes)
    a_unit, b_unit = (np.searchsorted(unit_ends, ends) for ends in (a_ends, b_ends))
    link_unit = a_unit[found.a]
    pairs, pair = np.unique(a[found.a] << 32 | b[found.b], return_inverse=True)
    links = np.searchsorted(link_unit, np.arange(len(names) + 1))

    # Each document counts once for a pair, however often it holds it.
    held_doc, held_unit = np.divmod(np.unique(doc * len(names) + unit), max(len(names), 1))
    many = np.diff(links)[held_unit]
    at = np.repeat(links[held_unit] - np.cumsum(many) + many, many) + np.arange(many.sum())
    once = np.unique(np.repeat(held_doc, many) * max(len(pairs), 1) + pair[at])
    places = chunk.count(pairs, np.bincount(once % max(len(pairs), 1), minlength=len(pairs)))

    count = lambda of: np.bincount(of, minlength=len(names))
    unit_sizes = np.stack([count(a_unit), count(b_unit), count(link_unit[found.last]), count(link_unit)])
    groups = "\n".join(_group_texts(a, b, a_group, b_group, a_unit, len(names)).to_pylist())
    return _row(chunk=chunk.number, doc_ids=doc_ids, doc_units=np.bincount(doc, minlength=len(rows)), units=_packed(unit),
                unit_groups=zstandard.compress(groups.encode()), unit_sizes=_packed(unit_sizes), link_pairs=_packed(places[pair]))


def describe_slab(slab: dict[str, pa.Scalar], total: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
    """The documents of a slab, given for each pair of its chunk the corpus-wide count and whether it is its A id's highest."""
    unit, pair = _unpacked(slab["units"].as_py()), _unpacked(slab["link_pairs"].as_py())
    per_unit = _unpacked(slab["unit_sizes"].as_py()).reshape(4, -1)
    links = np.cumsum(per_unit[3])
    ends = np.cumsum(slab["doc_units"].values.to_numpy(), dtype=np.int64)
    columns = [_sums(values[unit], ends) for values in (*per_unit, _sums(best[pair], links), _sums(total[pair], links))]
    texts = pa.array(zstandard.decompress(slab["unit_groups"].as_py()).decode().split("\n")).take(pa.array(unit))
    offsets = pa.array(np.append(0, ends), pa.int32())
    groups = pc.utf8_rtrim(pc.binary_join(pa.ListArray.from_arrays(offsets, texts), ""), ";")
    return pa.RecordBatch.from_arrays(
        [slab["doc_ids"].values, *map(pa.array, columns), groups],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_documents(docs: DataFrame, tokenizers: Tokenizers, slab_chars: int = SLAB_CHARS,
                    chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Align both tokenizers over every text, a space put before it, and count linked ids over the corpus.

    Tokens that overlap are linked. A group is the least run of tokens that begin and
    end at the same bytes in both. Returns per row doc_id, n_a and n_b (tokens),
    n_groups, n_links, count_sum (over links, in how many documents the two ids are
    linked), n_best (links whose count is the highest of their A id, ties included) and
    groups, as in ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or that B doesn't
    give back byte for byte, have no tokens: zeros and an empty ``groups``. Repeated
    rows count each; other columns are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        chunk, ids, texts, held = Chunk(first), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if held and held + len(text or "") > slab_chars:
                    yield align_slab(shared.value, ids, texts, chunk)
                    chunk.chars += held
                    ids, texts, held = [], [], 0
                    if chunk.chars >= chunk_chars or len(chunk.places) >= CHUNK_PAIRS:
                        yield chunk.row()
                        chunk = Chunk(chunk.number + 1)
                ids.append(doc_id)
                texts.append(text)
                held += len(text or "") + 1
        if ids:
            yield align_slab(shared.value, ids, texts, chunk)
        yield chunk.row()

    def describe(slabs: pa.Table, found: pa.Table) -> pa.Table:
        total, best = np.zeros((2, len(found)), np.int64)
        place = found["place"].to_numpy()
        total[place], best[place] = found["total"].to_numpy(), found["best"].to_numpy()
        rows = ({name: slabs[name][i] for name in slabs.column_names} for i in range(len(slabs)))
        return pa.Table.from_batches([describe_slab(row, total, best) for row in rows], ALIGNED_TYPES)

    slabs = written(docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
                    .mapInArrow(align, SLAB_SCHEMA), "aligned-slabs")
    pairs = slabs.where("docs is not null").select("chunk", F.posexplode(F.arrays_zip("a", "b", "docs")).alias("place", "pair")).select(
        "chunk", "place", "pair.a", "pair.b", "pair.docs")
    counts = written(pairs.groupBy("a", "b").agg(F.sum("docs").alias("total")), "linked-ids")
    highest = counts.groupBy("a").agg(F.max("total").alias("highest"))
    known = counts.join(highest, "a").select("a", "b", "total", (F.col("total") == F.col("highest")).cast("int").alias("best"))
    found = pairs.join(known, ["a", "b"]).select(F.col("chunk").alias("of"), "place", "total", "best")
    return (slabs.where("units is not null").drop("a", "b", "docs").groupBy("chunk").cogroup(found.groupBy("of"))
            .applyInArrow(describe, ALIGNED_SCHEMA))
