"""A range coder for token ids with mixed predictions of order 0 to 2.

Ids are cut into blocks, and each block is coded from the same first state, so it can be read
without the others. The model predicts the next id from the last two ids (order 2) and from the last
one (order 1), each with a confidence that follows its success. Their shares of the coding range
are mixed from the hit rates of these confidences in this block. The rest of the range holds the
order-0 prediction: how frequent each id is in all blocks of the call. These odds are stored once,
as a table beside the blocks.

All blocks of a call are coded side by side, one NumPy lane each. Layout of a coded block, in
little-endian order: magic ``TIDS``, number of ids, CRC-32 of the ids as 32-bit integers, number of
16-bit code words (each 4 bytes), then the code words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDS"
MOST_ID = (1 << 20) - 1
_HEADER = struct.Struct("<4sIII")
_LARGEST, _SMALL = 1 << 62, 1 << 46  # the range stays between these
_FRONT = 46  # the bits of the range below its first code word
_ODDS_BITS = 20  # the order-0 odds of all ids add up to two to this power
_SLOTS = 1024  # contexts that an order remembers in a block
_LEARN_RATES = 4  # hit rates are updated at every fourth id


class _Model:
    """Predictions of order 2 (first half of each array) and order 1 (second half) for each lane."""

    def __init__(self, lanes: int):
        self.lanes, self.step = lanes, 0
        self.base = np.arange(2 * lanes) * _SLOTS
        self.rate_base = np.arange(2 * lanes) * 8
        self.memory = np.zeros(2 * lanes * _SLOTS, np.int32)  # id * 8 + confidence
        self.rates = np.tile(np.arange(8) * 8000 + 16, 2 * lanes)  # how often this confidence was right, of 65536
        self.last = np.zeros(lanes, np.int64)
        self.context = np.zeros(2 * lanes, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Predicted ids, and where the shares of order 2 and order 1 end (of 65536)."""
        self.at = self.base + (self.context & (_SLOTS - 1))
        self.held = self.memory.take(self.at)
        self.rate_at = self.rate_base + (self.held & 7)
        self.rate = self.rates.take(self.rate_at)
        guess, n = self.held >> 3, self.lanes
        end_two, rate_one = self.rate[:n], self.rate[n:] * (guess[:n] != guess[n:])
        return guess, end_two, end_two + ((65536 - end_two) * rate_one >> 16)

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """A hit adds confidence; after a miss the id takes the place of what was held."""
        if self.step % _LEARN_RATES == 0:
            self.rates[self.rate_at] = np.clip(self.rate + (((hit.astype(np.int64) << 16) - self.rate) >> 4), 16, 65520)
        fresh = (ids << 3).astype(np.int32)
        self.memory[self.at] = np.where(hit, np.minimum(self.held + 1, self.held | 7), np.concatenate((fresh, fresh)))
        self.context[: self.lanes] = ids * 40503 + self.last * 30011
        self.context[self.lanes :] = ids + (ids >> 10) * 977
        self.last = ids
        self.step += 1


def _make_odds(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and the odds of each, at least 1."""
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    odds = 1 + counts[known] * ((1 << _ODDS_BITS) - len(known)) // len(ids)
    odds[odds.argmax()] += (1 << _ODDS_BITS) - odds.sum()
    return known, odds


def _pack_odds(known: np.ndarray, odds: np.ndarray) -> bytes:
    numbers = np.concatenate((np.diff(known, prepend=0), odds)).astype("<u4")
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack_odds(table: bytes) -> tuple[np.ndarray, np.ndarray]:
    try:
        planes = np.frombuffer(zlib.decompress(table), np.uint8).reshape(4, -1)
        gaps, odds = np.ascontiguousarray(planes.T).view("<u4").astype(np.int64).reshape(2, -1)
    except (zlib.error, ValueError) as error:
        raise ValueError("not a table of token ids") from error
    return np.cumsum(gaps), odds


def encode(ids: np.ndarray, block: int = 4096) -> tuple[bytes, list[bytes]]:
    """Cut ids (0 to ``MOST_ID``) into blocks of ``block`` ids, the last one shorter, and code each.

    Returns the table of odds, which every block needs, and the blocks.
    """
    ids = np.asarray(ids)
    if not len(ids):
        return b"", []
    if ids.min() < 0 or ids.max() > MOST_ID:
        raise ValueError(f"ids must lie between 0 and {MOST_ID}")
    known, odds = _make_odds(ids)
    odds_of, begin_of = np.zeros((2, known[-1] + 1), np.int64)
    odds_of[known], begin_of[known] = odds, np.cumsum(odds) - odds
    block = min(block, len(ids))
    lanes = -(-len(ids) // block)
    steps = np.full(lanes * block, known[0], np.int32)
    steps[: len(ids)] = ids
    steps = np.ascontiguousarray(steps.reshape(lanes, block).T)
    model = _Model(lanes)
    low, size = np.zeros(lanes, np.int64), np.full(lanes, _LARGEST)
    # each lane has room for its code words, at most three for an id; bit 16 of a word is a carry to the
    # word before, and the first word of a lane only takes carries
    room = 3 * block + 5
    words, begins = np.zeros(lanes * room, np.int32), np.arange(lanes) * room
    ends = begins + 1

    for now in steps:
        now = now.astype(np.int64)
        guess, end_two, end_one = model.predict()
        hit = guess == np.concatenate((now, now))
        by_two = hit[:lanes]
        guessed = np.flatnonzero(by_two | hit[lanes:] & (end_one > end_two))
        size >>= 16
        # ids that were guessed take the share of their order, all others a part of the rest
        two, end, unit = by_two.take(guessed), end_two.take(guessed), size.take(guessed)
        guessed_low = low.take(guessed) + np.where(two, 0, end) * unit
        guessed_size = np.where(two, end, end_one.take(guessed) - end) * unit
        low += end_one * size
        size *= 65536 - end_one
        size >>= _ODDS_BITS
        low += begin_of.take(now) * size
        size *= odds_of.take(now)
        low[guessed], size[guessed] = guessed_low, guessed_size

        small = np.flatnonzero(size <= _SMALL)
        while len(small):
            own, at = low.take(small), ends.take(small)
            words[at] = own >> _FRONT
            ends[small] = at + 1
            low[small] = (own & (_SMALL - 1)) << 16
            size[small] = grown = size.take(small) << 16
            small = small[grown <= _SMALL]
        model.learn(now, hit)

    for _ in range(4):
        words[ends] = low >> _FRONT
        ends += 1
        low = (low & (_SMALL - 1)) << 16
    while len(over := np.flatnonzero(words > 0xFFFF)):
        words[over] -= 0x10000
        words[over - 1] += 1
    coded = []
    for lane, (begin, end) in enumerate(zip(begins.tolist(), ends.tolist())):
        own = ids[lane * block : (lane + 1) * block].astype("<u4")
        data = words[begin + 1 : end].astype("<u2").tobytes()
        coded.append(_HEADER.pack(MAGIC, len(own), zlib.crc32(own.tobytes()), len(data) // 2) + data)
    return _pack_odds(known, odds), coded


def decode(table: bytes, blocks: list[bytes]) -> np.ndarray:
    """The ids of these blocks, one after the other. Raises ValueError for damaged blocks or tables."""
    if not blocks:
        return np.zeros(0, np.uint32)
    heads = [_HEADER.unpack_from(b) for b in blocks]
    for (magic, _, _, n), data in zip(heads, blocks):
        if magic != MAGIC or len(data) != _HEADER.size + 2 * n:
            raise ValueError("not a block of token ids")
    known, odds = _unpack_odds(table)
    if odds.sum() != 1 << _ODDS_BITS or known[-1] > MOST_ID:
        raise ValueError("not a table of token ids")
    begin_of, number_at = np.cumsum(odds) - odds, np.repeat(np.arange(len(known), dtype=np.int32), odds)
    lanes, longest = len(blocks), max(h[1] for h in heads)
    # a lane that has ended (or is damaged) reads on in bounds, and what it decodes is dropped
    flat = np.frombuffer(b"".join(b[_HEADER.size :] for b in blocks), "<u2")
    read = np.cumsum([0] + [h[3] for h in heads[:-1]])
    # the range has 62 bits, so what follows its first 14 are the last 2 bits of a word and 14 of the next
    code, size = flat.take(read, mode="clip").astype(np.int64) >> 2, np.full(lanes, _LARGEST)
    flat = (flat << 14) | (np.append(flat[1:], flat[-1:]) >> 2)
    for _ in range(3):
        code = (code << 16) | flat.take(read, mode="clip")
        read += 1
    model, steps = _Model(lanes), np.zeros((longest, lanes), np.int32)

    for step in range(longest):
        guess, end_two, end_one = model.predict()
        size >>= 16
        from_other = end_one * size
        guessed = np.flatnonzero(code < from_other)
        end, unit, own = end_two.take(guessed), size.take(guessed), code.take(guessed)
        from_one = end * unit
        two = own < from_one
        guessed_size = np.where(two, from_one, from_other.take(guessed) - from_one)
        code -= from_other
        size *= 65536 - end_one
        size >>= _ODDS_BITS
        number = number_at.take(code // size, mode="clip")
        code -= begin_of.take(number) * size
        size *= odds.take(number)
        now = known.take(number)
        code[guessed], size[guessed] = np.where(two, own, own - from_one), guessed_size
        now[guessed] = guess.take(np.where(two, guessed, guessed + lanes))

        small = np.flatnonzero(size <= _SMALL)
        while len(small):
            at = read.take(small)
            code[small] = (code.take(small) << 16) | flat.take(at, mode="clip")
            read[small] = at + 1
            size[small] = grown = size.take(small) << 16
            small = small[grown <= _SMALL]
        steps[step] = now
        model.learn(now, guess == np.concatenate((now, now)))

    ids = np.ascontiguousarray(steps.T, "<u4")
    for lane, (_, n, checksum, _) in enumerate(heads):
        if zlib.crc32(ids[lane, :n].tobytes()) != checksum:
            raise ValueError(f"block {lane} is damaged")
    return np.concatenate([ids[lane, : h[1]] for lane, h in enumerate(heads)])
