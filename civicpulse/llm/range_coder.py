"""An adaptive context-mixing range coder for token ids, vectorised over interleaved lanes.

A block is cut into lanes of consecutive ids that are coded in step and share one model, which
starts empty with every block. Three predictions are mixed for each id: the ids counted so far
(order 0), the id that last followed the previous id (order 1) and the one that last followed the
previous two (order 2). A single-id prediction adds its weight to that id's interval, so the mixture
stays a cumulative table plus two steps; its weight is the odds with which predictions of that
order and confidence have come true in this block.
"""

from __future__ import annotations

import numpy as np

_SCALE = 1 << 20        # share of the range that order 0 divides; vocabularies must be smaller
_TOP_WEIGHT = 1 << 22   # most that one single-id prediction may add
_LEVEL_BITS = 3
_LEVELS = 1 << _LEVEL_BITS  # confidence levels of a prediction
# What a miss, then a hit, adds to a prediction of each level.
_CHANGES = np.array([*((n >> 1) - n for n in range(_LEVELS)), *[1] * (_LEVELS - 1), 0], dtype=np.int32)
_CONTEXTS = 1 << 18     # slots for pairs of previous ids
_REFRESH = 16           # steps between updates of the order-0 table
_LANE_IDS, _MOST_LANES = 256, 4096

_U, _U32 = np.uint64, np.uint32
_SETTLED, _LEAST = _U(1 << 48), _U(1 << 32)
_WORD, _TOP_SHIFT = _U(16), _U(48)


class _Model:
    """With `find`, `id_at` tells which id holds each place of the order-0 table."""

    def __init__(self, vocabulary: int, lanes: int, find: bool = False) -> None:
        self._find, self._all_ids = find, np.arange(vocabulary, dtype=np.int32)
        self._counts = np.zeros(vocabulary, dtype=np.int64)
        self._fresh: list[np.ndarray] = []
        self._step = 0
        # For each context of one and of two ids: the id expected next, times _LEVELS, plus a level.
        self._expected = [np.zeros(vocabulary, dtype=np.int32), np.zeros(_CONTEXTS, dtype=np.int32)]
        self._came_true = np.full((2, _LEVELS), 0.02)
        self._tried = np.ones((2, _LEVELS))
        self._slots = [np.zeros(lanes, dtype=np.int64), np.zeros(lanes, dtype=np.int64)]
        self._last = np.zeros(lanes, dtype=np.uint32)
        self._tabulate()

    def _tabulate(self) -> None:
        spread = _SCALE - len(self._counts)
        below = np.cumsum(self._counts)
        total = max(1, int(below[-1]))
        self.table = np.zeros(len(self._counts) + 1, dtype=np.int32)
        self.table[1:] = below * spread // total + np.arange(1, len(self._counts) + 1)
        self.table[-1] = _SCALE
        if self._find:
            self.id_at = np.repeat(self._all_ids, np.diff(self.table))
        odds = self._came_true / np.maximum(self._tried - self._came_true, 0.02)
        self._weights = np.minimum(odds * _SCALE, _TOP_WEIGHT).astype(np.int32)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each lane, the ids expected after one and after two ids, each with its weight."""
        self._now = [self._expected[k][self._slots[k]] for k in (0, 1)]
        self._levels = [now & (_LEVELS - 1) for now in self._now]
        self._ids = [now >> _LEVEL_BITS for now in self._now]
        return (self._ids[0], self._weights[0][self._levels[0]],
                self._ids[1], self._weights[1][self._levels[1]])

    def learn(self, ids: np.ndarray) -> None:
        self._step += 1
        refresh = self._step < _REFRESH or self._step % _REFRESH == 0
        for k in (0, 1):
            true, level, now = self._ids[k] == ids, self._levels[k], self._now[k]
            if refresh:
                self._tried[k] += np.bincount(level, minlength=_LEVELS)
                self._came_true[k] += np.bincount(level[true], minlength=_LEVELS)
            # A level rises when the id comes and halves when it doesn't; at the bottom, the id that
            # came takes the place.
            moved = now + _CHANGES[level + _LEVELS * true]
            new = ids << _LEVEL_BITS
            self._expected[k][self._slots[k]] = new + (moved - new) * (true | (level > 1))
        # Only the low bits count, so the products may overflow.
        fresh = ids.astype(np.uint32)
        pairs = (fresh * _U32(0x9E3779B1) + self._last * _U32(0x85EBCA6B) >> _U32(7)) & _U32(_CONTEXTS - 1)
        self._slots, self._last = [ids.astype(np.intp), pairs.astype(np.intp)], fresh
        self._fresh.append(ids)
        if refresh:
            self._counts += np.bincount(np.concatenate(self._fresh), minlength=len(self._counts))
            self._fresh = []
            self._tabulate()


def _lanes(count: int) -> tuple[int, int]:
    lanes = min(_MOST_LANES, max(1, count // _LANE_IDS))
    return lanes, -(-count // lanes)


def _unsettled(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Where a lane's next word is known, or its range too small to be divided again."""
    return ((low ^ (low + span)) < _SETTLED) | (span < _LEAST)


def _next_word(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges left once the top word of `low` is out; one that could still change is made final by
    cutting the range."""
    settled = (low ^ (low + span)) < _SETTLED
    return low << _WORD, np.where(settled, span, (~low + _U(1)) & (_LEAST - _U(1))) << _WORD


def encode_ids(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Code `ids` (each below `vocabulary`); returns the 16-bit words lane after lane, and how many
    words each lane has."""
    lanes, steps = _lanes(len(ids))
    grid = np.zeros(lanes * steps, dtype=np.int32)
    grid[:len(ids)] = ids
    columns = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes)
    low, span = np.zeros(lanes, dtype=_U), np.full(lanes, (1 << 64) - 1, dtype=_U)
    owners, words = [], []
    for x in columns:
        a, wa, b, wb = model.predict()
        at = x.astype(np.intp)
        below = model.table[at]
        size = model.table[at + 1] - below + (a == x) * wa + (b == x) * wb
        below += (a < x) * wa + (b < x) * wb
        unit = span // (wa + wb + _SCALE).astype(_U)
        low += unit * below.astype(_U)
        span = unit * size.astype(_U)
        moved = np.flatnonzero(_unsettled(low, span))
        while len(moved):
            part = low[moved]
            owners.append(moved.astype(np.uint16))
            words.append((part >> _TOP_SHIFT).astype("<u2"))
            part, left = _next_word(part, span[moved])
            low[moved], span[moved] = part, left
            moved = moved[_unsettled(part, left)]
        model.learn(x)
    for _ in range(4):
        owners.append(np.arange(lanes, dtype=np.uint16))
        words.append((low >> _TOP_SHIFT).astype("<u2"))
        low <<= _WORD
    owner = np.concatenate(owners)
    return (np.concatenate(words)[np.argsort(owner, kind="stable")],
            np.bincount(owner, minlength=lanes).astype("<u4"))


def decode_ids(words: np.ndarray, sizes: np.ndarray, count: int, vocabulary: int) -> np.ndarray:
    """The `count` ids that `encode_ids` turned into `words` and lane `sizes`."""
    lanes, steps = _lanes(count)
    if len(sizes) != lanes or int(sizes.sum()) != len(words):
        raise ValueError("lane sizes don't fit the block")
    at = np.concatenate([[0], np.cumsum(sizes[:-1], dtype=np.int64)])
    words = np.concatenate([words, np.zeros(1, "<u2")]).astype(_U)
    code = np.zeros(lanes, dtype=_U)
    for _ in range(4):
        code = code << _WORD | words[at]
        at += 1
    model = _Model(vocabulary, lanes, find=True)
    low, span = np.zeros(lanes, dtype=_U), np.full(lanes, (1 << 64) - 1, dtype=_U)
    out = np.empty((steps, lanes), dtype=np.int32)
    for step in range(steps):
        a, wa, b, wb = model.predict()
        table = model.table
        total = wa + wb + _SCALE
        unit = span // total.astype(_U)
        place = np.minimum(((code - low) // unit).astype(np.int64), total - 1).astype(np.int32)
        # Take out the two steps, the lower one first; places within a step fall to its id.
        more = (a > b) * (wb - wa)
        for guess, weight in ((np.minimum(a, b), wa + more), (np.maximum(a, b), wb - more)):
            place = np.maximum(np.minimum(place, table[guess]), place - weight)
        x = model.id_at[place]
        spot = x.astype(np.intp)
        below = table[spot]
        size = table[spot + 1] - below + (a == x) * wa + (b == x) * wb
        below += (a < x) * wa + (b < x) * wb
        low += unit * below.astype(_U)
        span = unit * size.astype(_U)
        moved = np.flatnonzero(_unsettled(low, span))
        while len(moved):
            part, left = _next_word(low[moved], span[moved])
            code[moved] = code[moved] << _WORD | words[at[moved]]
            at[moved] += 1
            low[moved], span[moved] = part, left
            moved = moved[_unsettled(part, left)]
        model.learn(x)
        out[step] = x
    return np.ascontiguousarray(out.T).reshape(-1)[:count].astype("<i4")
