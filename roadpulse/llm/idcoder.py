"""Adaptive range coder for token ids that mixes order-0 to order-2 predictions.

The id that last followed the two ids before (order 2) and the one that last
followed the id before (order 1) each get a share of the probability, and adaptive
frequencies (order 0) get the rest. The shares follow how often each prediction came
true in the same situation. Order 0 counts classes of neighbouring ids: tokenizers
number frequent tokens first, so classes are narrow for small ids and widen after.
Blocks are independent, so many are coded side by side: every step handles the next
id of each block. All totals are powers of two, which spares the coder divisions.
"""

from __future__ import annotations

import numpy as np

CONTEXTS = 512
SHARE_BITS, CLASS_BITS = 10, 12
LEAST_SHARE, MOST_SHARE = 8, 960
CLASSES_PER_OCTAVE = 32
TOP_BITS, LOW_BITS, DIGIT_BITS = 48, 32, 16
LANES = 2048


def id_classes(vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """The first id of each class, and the binary logarithm of each class's width."""
    firsts, bits, at = [], [], 0
    while at < vocabulary:
        firsts.append(at)
        bits.append((at // CLASSES_PER_OCTAVE + 1).bit_length() - 1)
        at += 1 << bits[-1]
    return np.array(firsts, np.int64), np.array(bits, np.int64)


class Mixer:
    """What a coder knows about the ids so far, for ``lanes`` blocks of ids in ``classes`` classes."""

    def __init__(self, lanes: int, classes: int) -> None:
        self.lanes, self.classes = np.arange(lanes), classes
        self.last, self.older = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        # Per context the id that followed, doubled, plus 1 if it had been predicted.
        self.follower = np.zeros((2, lanes * CONTEXTS), np.int32)
        self.share = np.full((2, lanes * 4), 1 << SHARE_BITS - 2, np.int32)
        self.counts = np.ones((lanes, classes), np.int64)
        self.steps = 0
        self._spread()

    def _spread(self) -> None:
        """Class frequencies that add up to 2^CLASS_BITS in each lane, none of them 0."""
        free = (1 << CLASS_BITS) - self.classes
        sums = np.cumsum(self.counts, axis=1)
        sums = sums * free // sums[:, -1:] + np.arange(1, self.classes + 1)
        self.sums = np.column_stack([np.zeros(len(sums), np.int64), sums]).ravel()

    def predict(self, lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids predicted by orders 2 and 1, and the shares of both orders."""
        last, rows = self.last[:lanes], self.lanes[:lanes]
        start = rows * CONTEXTS
        self.at = (start + ((last * 40503 + self.older[:lanes] * 30011 >> 4) & CONTEXTS - 1), start + (last & CONTEXTS - 1))
        second, first = self.follower[0].take(self.at[0]), self.follower[1].take(self.at[1])
        self.situation = rows * 4 + (second & 1) * 2 + (first & 1)
        self.used = self.share[0].take(self.situation), self.share[1].take(self.situation)
        return second >> 1, first >> 1, self.used[0] + LEAST_SHARE, self.used[1] + LEAST_SHARE

    def learn(self, ids: np.ndarray, right: tuple[np.ndarray, np.ndarray], won: tuple[np.ndarray, np.ndarray]) -> None:
        """Take in the next id of each lane, which orders predicted it and which one coded it."""
        for order in (0, 1):
            self.follower[order][self.at[order]] = ids * 2 + right[order]
            self.share[order][self.situation] = self.used[order] + (won[order] * MOST_SHARE - self.used[order] >> 4)
        self.older[: len(ids)], self.last[: len(ids)] = self.last[: len(ids)], ids
        self.steps += 1

    def due(self) -> int:
        """How many of the latest steps to count now: half of them whenever their number has doubled, else none."""
        return 0 if self.steps < 64 or self.steps & (self.steps - 1) else self.steps if self.steps == 64 else self.steps // 2

    def count(self, classes: np.ndarray) -> None:
        """Add the classes of recent ids, in a row per step, to the order-0 frequencies."""
        lanes = len(self.counts)
        cells = self.lanes[: classes.shape[1]] * self.classes + classes
        self.counts += 32 * np.bincount(cells.ravel(), minlength=lanes * self.classes).reshape(lanes, -1)
        self._spread()


def _lane_lengths(lengths: np.ndarray) -> list[int]:
    """The number of blocks that still have an id, for every step."""
    if (np.diff(lengths) > 0).any():
        raise ValueError("blocks must be in descending order of length")
    return np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left").tolist()


def encode(blocks: list[np.ndarray], vocabulary: int) -> list[bytes]:
    """Code each block of ids below ``vocabulary`` on its own. Blocks come longest first."""
    firsts, bits = id_classes(vocabulary)
    lengths = np.array([len(b) for b in blocks], np.int64)
    ids = np.zeros((lengths.max(initial=0), len(blocks)), np.int64)
    for lane, block in enumerate(blocks):
        ids[: len(block), lane] = block
    classes = np.repeat(np.arange(len(firsts)), 1 << bits).astype(np.int32)[ids]
    mixer = Mixer(len(blocks), len(firsts))
    low, size = np.zeros(len(blocks), np.int64), np.full(len(blocks), 1 << TOP_BITS, np.int64)
    digits, filled = np.zeros((2 * len(ids) + 4, len(blocks)), np.int32), np.zeros(len(blocks), np.int64)

    def put(rows: np.ndarray) -> None:
        held = low[rows]
        digits[filled[rows], rows] = held >> LOW_BITS
        filled[rows] += 1
        low[rows] = (held & (1 << LOW_BITS) - 1) << DIGIT_BITS

    for step, lanes in enumerate(_lane_lengths(lengths)):
        now = ids[step, :lanes]
        second, first, share2, share1 = mixer.predict(lanes)
        right = second == now, first == now
        won = right[0], right[1] & ~right[0]
        unit, both = size[:lanes] >> SHARE_BITS, share2 + share1
        low[:lanes] += np.where(won[0], 0, np.where(won[1], share2, both)) * unit
        size[:lanes] = np.where(won[0], share2, np.where(won[1], share1, (1 << SHARE_BITS) - both)) * unit
        rare = np.flatnonzero(~(won[0] | won[1]))
        kind = classes[step].take(rare)
        at, unit = rare * (mixer.classes + 1) + kind, size.take(rare) >> CLASS_BITS
        before = mixer.sums.take(at)
        width = (mixer.sums.take(at + 1) - before) * unit >> bits.take(kind)
        low[rare] += before * unit + (now.take(rare) - firsts.take(kind)) * width
        size[rare] = width
        while len(small := np.flatnonzero(size[:lanes] < 1 << LOW_BITS)):
            put(small)
            size[small] <<= DIGIT_BITS
        mixer.learn(now, right, won)
        if due := mixer.due():
            mixer.count(classes[step + 1 - due: step + 1, :lanes])
    for _ in range(TOP_BITS // DIGIT_BITS):
        put(mixer.lanes)
    carry = np.zeros(len(blocks), np.int32)
    for column in range(filled.max(initial=0) - 1, -1, -1):
        value = digits[column] + carry
        digits[column], carry = value & (1 << DIGIT_BITS) - 1, value >> DIGIT_BITS
    return [digits[:n, lane].astype("<u2").tobytes() for lane, n in enumerate(filled.tolist())]


def decode(codes: list[bytes], lengths: list[int], vocabulary: int) -> list[np.ndarray]:
    """Undo ``encode``, given the number of ids in each block."""
    firsts, bits = id_classes(vocabulary)
    sizes, most = np.array(lengths, np.int64), max((len(c) // 2 for c in codes), default=0) + 4
    digits = np.zeros((most, len(codes)), np.int64)
    for lane, code in enumerate(codes):
        digits[: len(code) // 2, lane] = np.frombuffer(code, "<u2")
    ids = np.zeros((sizes.max(initial=0), len(codes)), np.int64)
    class_of = np.repeat(np.arange(len(firsts)), 1 << bits)
    mixer = Mixer(len(codes), len(firsts))
    used = np.full(len(codes), TOP_BITS // DIGIT_BITS)
    size = np.full(len(codes), 1 << TOP_BITS, np.int64)
    code = digits[0] << 2 * DIGIT_BITS | digits[1] << DIGIT_BITS | digits[2]
    kinds = _class_at(mixer)
    for step, lanes in enumerate(_lane_lengths(sizes)):
        second, first, share2, share1 = mixer.predict(lanes)
        unit, value = size[:lanes] >> SHARE_BITS, code[:lanes]
        end2, both = share2 * unit, share2 + share1
        end1 = both * unit
        won0 = value < end2
        won = won0, (value < end1) & ~won0
        now = np.where(won0, second, first).astype(np.int64)
        code[:lanes] -= np.where(won0, 0, np.where(won[1], end2, end1))
        size[:lanes] = np.where(won0, share2, np.where(won[1], share1, (1 << SHARE_BITS) - both)) * unit
        rare = np.flatnonzero(~(won0 | won[1]))
        unit, value = size.take(rare) >> CLASS_BITS, code.take(rare)
        kind = kinds.take((rare << CLASS_BITS) + np.minimum(value // unit, (1 << CLASS_BITS) - 1))
        at, shift = rare * (mixer.classes + 1) + kind, bits.take(kind)
        before = mixer.sums.take(at)
        width = (mixer.sums.take(at + 1) - before) * unit >> shift
        value -= before * unit
        offset = np.minimum(value // width, (1 << shift) - 1)
        code[rare], size[rare], now[rare] = value - offset * width, width, firsts.take(kind) + offset
        while len(small := np.flatnonzero(size[:lanes] < 1 << LOW_BITS)):
            code[small] = code[small] << DIGIT_BITS | digits[np.minimum(used[small], most - 1), small]
            used[small] += 1
            size[small] <<= DIGIT_BITS
        ids[step, :lanes] = now
        mixer.learn(now, (second == now, first == now), won)
        if due := mixer.due():
            mixer.count(class_of[ids[step + 1 - due: step + 1, :lanes]])
            kinds = _class_at(mixer)
    return [ids[:n, lane].copy() for lane, n in enumerate(lengths)]


def _class_at(mixer: Mixer) -> np.ndarray:
    """For each lane, the class at every point of its 2^CLASS_BITS frequencies."""
    widths = np.diff(mixer.sums.reshape(-1, mixer.classes + 1), axis=1)
    return np.repeat(np.tile(np.arange(mixer.classes, dtype=np.int32), len(widths)), widths.ravel())
