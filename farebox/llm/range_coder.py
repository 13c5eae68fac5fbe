"""An adaptive range coder for token ids that codes many blocks side by side.

For each id three predictions are made: the one that followed the last two
ids, the one that followed the last id, and the one most common of late.  An
id is coded as one of the first two predictions, or else as the third or as
its number of bits and the bits.  How likely the first two are is mixed from
what was learnt under the present trust in either.  All of it is learnt anew in
each block, so any block can be read alone.  A step codes one id of every block.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

BLOCK = 4096  # ids
LAST_ID = (1 << 17) - 1
SLOTS = 256  # remembered followers of each kind and block
LAST_SLOT = np.uint32(SLOTS - 1)
CLASSES = 1 + 18  # the most common id, or a number of bits
SURE, RATE = 64_000, 5  # the highest chance of a prediction (of 65,536), and how slowly it is learnt
REST = 32  # steps between counts of the classes
HALF, LOW_HALF, WORD = np.uint64(1 << 32), np.uint64((1 << 32) - 1), np.uint64(32)
CHANCE_BITS, CLASS_BITS = np.uint64(12), np.uint64(10)


class _Model:
    """What the blocks have learnt; entry e of block i stands at e * count + i of each table."""

    def __init__(self, count: int):
        self.count, self.block = count, np.arange(count)
        self.last, self.before = np.zeros((2, count), np.uint32)
        self.followers = np.zeros((2, count * SLOTS), np.int32)  # id and trust, after two ids and after one
        self.chances = np.full((2, 2, count * 8), SURE // 4, np.int32)  # by trust in either, of either
        self.common, self.lead = np.zeros((2, count), np.int32)
        self.counts = np.ones(CLASSES * count, np.int32)
        self.steps = 0
        self.sums = np.zeros((CLASSES + 1) * count, np.int32)
        self._add_up()

    def _add_up(self) -> None:
        """Makes bounds of the counts of classes, at least 1 apart; from time to time the counts are halved."""
        sums = np.cumsum(self.counts.reshape(CLASSES, -1), axis=0, dtype=np.float64)
        scale = ((1 << int(CLASS_BITS)) - CLASSES) / sums[-1:]
        self.sums[self.count :] = (np.rint(sums * scale) + np.arange(1, CLASSES + 1)[:, None]).ravel()
        if self.steps % (8 * REST) == 0:
            self.counts = (self.counts + 1) // 2

    def predict(self, active: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of the first ``active`` blocks: the first two predictions, and the bounds of their chances."""
        block, last = self.block[:active], self.last[:active]
        mixed = (last * np.uint32(2654435761) + self.before[:active] * np.uint32(2246822519)) >> np.uint32(24)
        self.slots = [slot * self.count + block for slot in (mixed.astype(np.int64), (last & LAST_SLOT).astype(np.int64))]
        self.found = [table[slot] for table, slot in zip(self.followers, self.slots)]
        two, one = (found >> 2 for found in self.found)
        same = (two == one) * np.int32(4)
        self.rows = [(same + (found & 3)) * self.count + block for found in self.found]
        self.learnt = [[table[rows] for table in tables] for tables, rows in zip(self.chances, self.rows)]
        first = (self.learnt[0][0] + self.learnt[1][0] >> 5) + 1
        second = first + (self.learnt[0][1] + self.learnt[1][1] >> 5) + 1
        return two, one, first.astype(np.uint64), second.astype(np.uint64)

    def learn(self, right: tuple[np.ndarray, np.ndarray], ids: np.ndarray) -> None:
        active = len(ids)
        wanted = [hit * np.int32(SURE) for hit in right]
        for tables, rows, learnt in zip(self.chances, self.rows, self.learnt):
            for table, old, new in zip(tables, learnt, wanted):
                table[rows] = old + (new - old >> RATE)
        fresh = ids << 2
        for table, slot, found in zip(self.followers, self.slots, self.found):
            trusted = np.minimum(found + 1, found | 3)
            table[slot] = np.where(found >> 2 == ids, trusted, fresh)
        lead, common = self.lead[:active], self.common[:active]
        lead += 2 * (common == ids) - 1
        np.copyto(common, ids, where=lead < 0)
        np.abs(lead, out=lead)
        self.before[:active] = self.last[:active]
        self.last[:active] = ids
        self.steps += 1
        if self.steps % REST == 0:
            self._add_up()


def encode_blocks(ids: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Codes ids in blocks; each as (number of ids, CRC-32 of the ids, code)."""
    if len(ids) and (ids.min() < 0 or ids.max() > LAST_ID):
        raise ValueError(f"ids must lie between 0 and {LAST_ID}")
    count = -(-len(ids) // BLOCK)
    sizes = np.minimum(BLOCK, len(ids) - np.arange(count) * BLOCK)
    padded = np.zeros(count * BLOCK, np.int32)
    padded[: len(ids)] = ids
    steps = np.ascontiguousarray(padded.reshape(count, BLOCK).T)
    model, low, width = _Model(count), np.zeros(count, np.uint64), np.full(count, 2**64 - 1, np.uint64)
    out, filled = np.zeros((BLOCK + 2) * count, ">u4"), np.arange(count)  # a word a step at most

    def put(at, settled):
        place = filled[at]
        out[place] = settled >> WORD
        filled[at] = place + count

    for step in range(int(sizes.max()) if count else 0):
        active = count if step < sizes[-1] else count - 1  # only the last block is shorter
        now = steps[step, :active]
        two, one, first, second = model.predict(active)
        by_two = two == now
        by_one = (one == now) & ~by_two
        odd = np.flatnonzero(~(by_two | by_one))
        start, end = first * by_one, np.where(by_two, first, second)
        start[odd], end[odd] = second[odd], 1 << int(CHANCE_BITS)
        part = width[:active] >> CHANCE_BITS
        low[:active] += part * start
        width[:active] = part * (end - start)

        rest = now[odd]
        bits = np.frexp(rest.astype(np.float32))[1]
        kind = np.where(model.common[odd] == rest, 0, 1 + bits)
        plain = np.maximum(kind - 2, 0)
        row = kind * count + odd
        start = model.sums[row]
        part = width[odd] >> CLASS_BITS
        inner = part * (model.sums[row + count] - start).astype(np.uint64) >> plain.astype(np.uint64)
        low[odd] += part * start.astype(np.uint64) + inner * np.where(kind > 1, rest - (1 << plain), 0).astype(np.uint64)
        width[odd] = inner
        model.counts[row] += 1
        model.learn((by_two, by_one), now)
        _shift(low[:active], width[:active], put)
    for _ in range(2):
        put(np.arange(count), low)
        low <<= WORD
    crcs = [crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4").tobytes()) for i in range(count)]
    codes = zip(out.reshape(-1, count).T, filled // count) if count else ()
    return [(int(n), crc, column[:end].tobytes()) for n, crc, (column, end) in zip(sizes, crcs, codes)]


def _shift(low: np.ndarray, width: np.ndarray, move) -> None:
    """Moves a word out of each narrow interval, cut where it crosses into the next word."""
    at = np.flatnonzero(width < HALF)
    if len(at):
        start, size = low[at], width[at]
        size = np.minimum(size, HALF - (start & LOW_HALF))
        move(at, start)
        low[at] = start << WORD
        width[at] = size << WORD


def decode_blocks(blocks: list[tuple[int, int, bytes]]) -> np.ndarray:
    """The ids of consecutive blocks (only the last may be short), checked against their CRC-32."""
    count = len(blocks)
    sizes = np.array([block[0] for block in blocks], np.int64)
    longest = max((len(block[2]) for block in blocks), default=0) // 4 + 2
    words = np.zeros((longest, count), np.uint32)
    for i, (_, _, code) in enumerate(blocks):
        words[: len(code) // 4, i] = np.frombuffer(code, ">u4", len(code) // 4)
    model, low, width = _Model(count), np.zeros(count, np.uint64), np.full(count, 2**64 - 1, np.uint64)
    code, read, words = words[0].astype(np.uint64) << WORD | words[1], np.arange(count) + 2 * count, words.ravel()

    def take(at, _):
        place = read[at]
        code[at] = code[at] << WORD | words[place]
        read[at] = place + count

    steps, places = np.zeros((BLOCK, count), np.int32), np.zeros(count, np.int32)
    for step in range(int(sizes.max()) if count else 0):
        active = count if step < sizes[-1] else count - 1
        two, one, first, second = model.predict(active)
        part = width[:active] >> CHANCE_BITS
        ahead = code[:active] - low[:active]
        by_two = ahead < part * first
        other = ahead >= part * second
        by_one = ~(by_two | other)
        odd = np.flatnonzero(other)
        start, end = first * by_one, np.where(by_two, first, second)
        start[odd], end[odd] = second[odd], 1 << int(CHANCE_BITS)
        low[:active] += part * start
        width[:active] = part * (end - start)
        now = np.where(by_two, two, one)

        part = width[odd] >> CLASS_BITS
        ahead = code[odd] - low[odd]
        place = (ahead // part).astype(np.int32)
        places[odd] = place
        above = model.sums.reshape(-1, count)[1:-1] <= places
        kind = above.view(np.uint8).sum(axis=0, dtype=np.uint8)[odd].astype(np.int64)
        plain = np.maximum(kind - 2, 0)
        row = kind * count + odd
        start = model.sums[row]
        inner = part * (model.sums[row + count] - start).astype(np.uint64) >> plain.astype(np.uint64)
        start = part * start.astype(np.uint64)
        value = (ahead - start) // inner * (plain > 0)
        low[odd] += start + inner * value
        width[odd] = inner
        now[odd] = np.where(kind == 0, model.common[odd], (kind > 1) * ((1 << plain) + value.astype(np.int64)))
        model.counts[row] += 1
        steps[step, :active] = now
        model.learn((by_two, by_one), now)
        _shift(low[:active], width[:active], take)
    ids = np.ascontiguousarray(steps.T).reshape(-1)[: sizes.sum()].astype(np.uint32)
    for i, (_, crc, _) in enumerate(blocks):
        if crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4").tobytes()) != crc:
            raise ValueError(f"block {i} does not match its checksum")
    return ids
