"""A range coder for token ids with an adaptive model of order 0 to 2.

Two tables predict the next id: the one that last followed the two ids before it
(order 2), and the one that last followed the id before it (order 1). Order 0 gives every id the
chance that it had among the last ids of the block. An id is coded as "order 2 was right",
"order 1 was right", by its chance of order 0 or, where it is new, by its size class and its place in
that class. The chance of each case mixes two adaptive counts: one over the whole
block, and one for how well both predictions have held in their contexts.
Counts grow with every id; the chances drawn from them are renewed every few ids.

Every block starts afresh and can be decoded alone. Many blocks are coded side by
side, one array element each, so a step costs a few array operations. Ranges are whole
numbers up to 1 << 48 held as doubles, which are exact there and divide fast.
"""

from __future__ import annotations

import numpy as np

MAX_ID = 1 << 16
SLOTS = 1024  # entries of a prediction table
EDGES = np.array([0, 128, 256, 512, 1024, 2048, 4096, 8192, 12288, 16384, 24576, 32768, 49152, MAX_ID])
CLASS = np.repeat(np.arange(len(EDGES) - 1), np.diff(EDGES))
CASES = 2 + len(EDGES)  # 16
TRUST = 3  # 0: no prediction yet, 1: new or just wrong, 2: right the last time
CHANCE_BITS = 15
TRUST1, TRUST2 = np.int32(1 << 16), np.int32(TRUST << 16)  # one step of trust in a table's entry
HASH1, HASH2 = np.uint32(40503), np.uint32(30011)
RENEW = 256  # ids between new chances; at the start of a block they are renewed at every power of two
PAST_BITS = 10  # order 0 looks back on 1024 ids, or on the largest power of two that the block has
CHANCE = 2.0**-CHANCE_BITS
WORD = 2.0**16  # what a range grows by when a word of 16 bits is written
SMALL = 2.0**32  # ranges up to this one grow
SEEN = 2  # the case of an id of order 0
LANES = 2048  # blocks that are encoded side by side
ROWS = 256  # blocks whose ids are sorted at once
UPTO = np.triu(np.ones((CASES, CASES)))  # sums up each case and those before it
# By id that is new: its case, the share of its class that it has, and its place there.
ID_CASE = CLASS + 3
ID_SHARE = (1 / np.diff(EDGES)[CLASS]).astype(np.float32)
ID_PLACE = (np.arange(MAX_ID) - EDGES[CLASS]).astype(np.int32)
# By case, for decoding.
CASE_SHARE = np.concatenate([[1, 1, 1], 1 / np.diff(EDGES)]).astype(np.float32)
CASE_EDGE = np.concatenate([[0, 0, 0], EDGES[:-1]]).astype(float)


def is_renewed(step: int) -> bool:
    return step % RENEW == 0 or step & (step - 1) == 0


def past_bits(step: int) -> int:
    return min(step.bit_length() - 1, PAST_BITS)


def runs(values: np.ndarray) -> np.ndarray:
    """True where a sorted row has a new value."""
    new = np.ones(values.shape, bool)
    np.not_equal(values[:, 1:], values[:, :-1], out=new[:, 1:])
    return new


def chances_of_cases(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the cases begin in 1 << CHANCE_BITS and their sizes, for each block and trust in the predictions."""
    mixed = counts.reshape(-1, TRUST * TRUST, CASES).astype(float)
    whole = mixed.sum(1, keepdims=True) + 1
    mixed *= 4
    mixed += whole
    sums = mixed.reshape(-1, CASES) @ UPTO
    ends = (sums * ((1 << CHANCE_BITS) - CASES) / sums[:, -1:]).astype(np.uint16) + np.arange(1, CASES + 1, dtype=np.uint16)
    begins = np.zeros_like(ends)
    begins[:, 1:] = ends[:, :-1]
    return begins, (ends - begins).ravel()


def foresee(slots: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id of each block (row): the trust in what its slot predicts, and whether that is right."""
    order = np.argsort(slots, axis=1, kind="stable")
    order += np.arange(len(ids))[:, None] * ids.shape[1]
    again, now = ~runs(slots.take(order)), ids.take(order)
    # A slot without a prediction holds id 0, which it then predicts.
    is_right = now == 0
    is_right[:, 1:] = now[:, 1:] == now[:, :-1] * again[:, 1:]
    found = is_right.astype(np.uint8) << 2
    found[:, 1:] |= (is_right[:, :-1] + np.uint8(1)) * again[:, 1:]
    placed = np.empty(ids.shape, np.uint8)
    placed.ravel()[order.ravel()] = found.ravel()
    return placed & 3, placed > 3


def ranks(ids: np.ndarray) -> np.ndarray:
    """The place of each id among the different ids of its block (row)."""
    order = np.argsort(ids, axis=1, kind="stable")
    order += np.arange(len(ids))[:, None] * ids.shape[1]
    placed = np.empty(ids.shape, np.int32)
    placed.ravel()[order.ravel()] = (np.cumsum(runs(ids.take(order)), axis=1, dtype=np.int32) - 1).ravel()
    return placed


ID_BITS, BEGIN_BITS = np.uint64(16), np.uint64(PAST_BITS)
LOW_BEGIN = np.uint64((1 << PAST_BITS) - 1)


def past_table(ids: np.ndarray) -> np.ndarray:
    """For each place among the past ids of a block (row) in order: the id, how many are smaller and how many equal."""
    ids = ids.astype(np.int32, order="C")
    ids.sort(axis=1)
    begins = np.flatnonzero(runs(ids))
    times = np.diff(begins, append=ids.size)
    entries = (times << PAST_BITS | begins & (ids.shape[1] - 1)) << 16 | ids.take(begins)
    return np.repeat(entries.astype(np.uint64), times)


def by_rows(find, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """The results of `find` for all blocks, a few at a time to need little memory."""
    found = [find(*(x[i : i + ROWS] for x in arrays)) for i in range(0, len(arrays[0]), ROWS)]
    return tuple(map(np.concatenate, zip(*found)))


class Model:
    """Predictions and counts of blocks that are decoded side by side."""

    def __init__(self, lanes: int):
        self.slots = np.arange(lanes) * SLOTS
        self.rows = np.arange(lanes) * (TRUST * TRUST)
        # Trust << 16 | id
        self.order2, self.order1 = np.zeros((2, lanes * SLOTS), np.int32)
        self.counts = np.zeros(lanes * TRUST * TRUST * CASES, np.int64)
        self.uncounted: list[np.ndarray] = []
        self.last, self.second_last = np.zeros((2, lanes), np.uint32)

    def predict(self, step: int, n: int, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the first n blocks: the row of their chances, and the ids of order 2 and 1.

        `shares` are those that one place has of each case.
        """
        if is_renewed(step):
            if self.uncounted:
                self.counts += np.bincount(np.concatenate(self.uncounted), minlength=len(self.counts))
                self.uncounted.clear()
            self.begins, sizes = by_rows(chances_of_cases, self.counts.reshape(len(self.slots), -1))
            self.sizes = (sizes.reshape(-1, CASES) * shares).ravel()
        one, slots = self.last[:n] * HASH1, self.slots[:n]
        self.at2 = slots + (one + self.second_last[:n] * HASH2 >> 4 & (SLOTS - 1))
        self.at1 = slots + (one >> 3 & (SLOTS - 1))
        second, first = self.order2.take(self.at2), self.order1.take(self.at1)
        # A slot without a prediction holds id 0, which it then predicts.
        self.guesses = second.astype(np.uint16), first.astype(np.uint16)
        return self.rows[:n] + ((second >> 16) + (first >> 16)), *self.guesses

    def update(self, ids: np.ndarray, at: np.ndarray) -> None:
        """Learn the next ids, whose cases are counted at `at`."""
        self.uncounted.append(at)
        second, first = self.guesses
        self.second_last, self.last = self.last, ids.astype(np.uint32)
        ids = self.last.view(np.int32)
        self.order2[self.at2] = (second == ids) * TRUST2 + TRUST2 + ids
        self.order1[self.at1] = (first == ids) * TRUST1 + TRUST1 + ids


def lengths_at(sizes: np.ndarray, steps: int) -> np.ndarray:
    """How many blocks (longest first) still have an id at each step."""
    return len(sizes) - np.searchsorted(np.sort(sizes), np.arange(steps), side="right")


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of ids (0 to 65,535) by itself."""
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    coded: list[bytes] = [b""] * len(blocks)
    for i in range(0, len(order), LANES):
        some = order[i : i + LANES]
        for k, data in zip(some, encode_lanes([blocks[k] for k in some])):
            coded[k] = data
    return coded


def encode_lanes(blocks: list[np.ndarray]) -> list[bytes]:
    """Code blocks side by side, longest first.

    All ids are known here, so what the model says of them is found for many steps at once.
    """
    sizes = np.array([*map(len, blocks)])
    lanes, steps = len(blocks), int(sizes[0])
    ids = np.zeros((lanes, steps), np.uint16)
    for row, block in zip(ids, blocks):
        row[: len(block)] = block

    def trust_and_right(ids: np.ndarray) -> tuple[np.ndarray, ...]:
        last, second_last = np.zeros((2, *ids.shape), np.uint32)
        last[:, 1:], second_last[:, 2:] = ids[:, :-1], ids[:, :-2]
        last *= HASH1
        second_last *= HASH2
        second_last += last
        trust2, is_right2 = foresee((second_last >> 4 & (SLOTS - 1)).astype(np.uint16), ids)
        trust1, is_right1 = foresee((last >> 3 & (SLOTS - 1)).astype(np.uint16), ids)
        return trust2 * np.uint8(TRUST) + trust1, is_right2, is_right1

    trust, is_right2, is_right1 = by_rows(trust_and_right, ids)
    lane, counts = np.arange(lanes)[:, None], np.zeros(lanes * TRUST * TRUST * CASES, np.int64)
    low, span = np.zeros(lanes), np.full(lanes, SMALL * WORD)
    out, filled = np.zeros((lanes, 2 * steps + 3), np.uint32), np.zeros(lanes, np.int64)
    active = lengths_at(sizes, steps)
    renewed = [step for step in range(steps) if is_renewed(step)]
    for step, end in zip(renewed, [*renewed[1:], steps]):
        n, part = active[step], np.s_[: active[step], step:end]
        past = 1 << past_bits(step) if step else 0
        if step in (0, RENEW):  # the first, short stretches need few ranks
            (rank,) = by_rows(lambda x: (ranks(x),), ids if step else ids[:, :RENEW])
            width = int(rank.max()) + 1
            rank += lane.astype(np.int32) * np.int32(width)
            times, begin, upto = np.zeros(lanes * width, np.int32), 0, 0
        # How often each id is among the past ones: only what has changed since the last time is counted.
        times = times[: n * width]
        for sign, a, b in ((1, upto, step), (1, step - past, begin), (-1, begin, step - past)):
            if a < b:
                times += sign * np.bincount(rank[:n, a:b].ravel(), minlength=n * width)
        begin, upto = step - past, step
        sums, at = np.cumsum(times, dtype=np.int32), rank[part]
        equal = times.take(at)
        smaller = sums.take(at) - equal - lane[:n].astype(np.int32) * np.int32(past)
        now = ids[part]
        case = np.where(equal > 0, SEEN, ID_CASE.take(now))
        case[is_right1[part]] = 1
        case[is_right2[part]] = 0
        begins, widths = by_rows(chances_of_cases, counts.reshape(lanes, -1))
        at = (lane[:n] * (TRUST * TRUST) + trust[part]) * CASES + case
        counts += np.bincount(at.ravel(), minlength=len(counts))
        # The place among the past ids or in the class; a right prediction needs none.
        seen, new = case == SEEN, case > SEEN
        share = np.where(seen, np.float32(1 / max(past, 1)), np.where(new, ID_SHARE.take(now), np.float32(1)))
        place = np.where(seen, smaller, ID_PLACE.take(now) * new)
        columns = (begins.take(at), widths.take(at) * share, place, np.where(seen, equal, np.int32(1)))
        columns = (np.ascontiguousarray(x.T, float) for x in columns)
        for n, start, size, place, equal in zip(active[step:end], *columns):
            unit = np.floor(span[:n] * CHANCE)
            s = np.floor(unit * size[:n])
            unit *= start[:n]
            a = low[:n]
            a += unit
            a += s * place[:n]
            s *= equal[:n]
            span[:n] = s
            small = np.flatnonzero(s <= SMALL)
            while len(small):
                x, y, at = low[small], span[small] * WORD, filled[small]
                word = np.floor(x / SMALL)
                out[small, at] = word
                filled[small] = at + 1
                low[small], span[small] = (x - word * SMALL) * WORD, y
                small = small[y <= SMALL]
    rows = np.arange(lanes)
    for _ in range(3):
        word = np.floor(low / SMALL)
        out[rows, filled] = word
        low = (low - word * SMALL) * WORD
        filled += 1
    out = out[:, : filled.max()]
    while (over := out >> 16).any():  # a sum may carry into the words before it
        out &= 0xFFFF
        out[:, :-1] += over[:, 1:]
    return [row[:n].astype("<u2").tobytes() for row, n in zip(out, filled)]


def decode_blocks(coded: list[bytes], sizes: list[int]) -> list[np.ndarray]:
    """The ids of blocks written by `encode_blocks`; `sizes` are their numbers of ids."""
    if not coded:
        return []
    order = np.argsort(-np.array(sizes), kind="stable")
    size_of = np.array(sizes)[order]
    lanes, steps = len(coded), int(size_of[0])
    words = np.zeros((lanes, max(map(len, coded)) // 2 + 1), np.uint16)
    for row, i in zip(words, order):
        row[: len(coded[i]) // 2] = np.frombuffer(coded[i], "<u2")
    model = Model(lanes)
    # How far the coded number lies above the start of the range.
    code, span = words[:, :3] @ np.array([SMALL, WORD, 1]), np.full(lanes, SMALL * WORD)
    used = np.arange(lanes) * words.shape[1] + 3
    out = np.zeros((steps, lanes), np.uint16)
    past, shares = np.zeros(lanes, np.uint64), CASE_SHARE.copy()
    begins = np.arange(lanes)  # of each block's past ids
    for step, n in enumerate(lengths_at(size_of, steps)):
        if step and is_renewed(step):
            shares[SEEN] = 0.5 ** past_bits(step)
            (past,) = by_rows(lambda x: (past_table(x),), out[step - (1 << past_bits(step)) : step, :n].T)
            begins = np.arange(n) << past_bits(step)
        row, second, first = model.predict(step, n, shares)
        unit = np.floor(span[:n] * CHANCE)
        a = code[:n]
        # Cases that begin at or below the code, eight to a 64-bit number.
        below = model.begins.take(row, axis=0) <= (a / unit).astype(np.uint16)[:, None]
        below = np.bitwise_count(below.view(np.uint64))
        case = (below[:, 0] + below[:, 1]).astype(np.int64) - 1
        at = row * CASES + case
        a -= unit * model.begins.take(at)
        s = np.floor(unit * model.sizes.take(at))
        offset = np.floor(a / s)  # 0 where a prediction was right
        now = (CASE_EDGE.take(case) + offset).astype(np.uint16)
        np.copyto(now, second, where=case == 0)
        np.copyto(now, first, where=case == 1)
        seen = np.flatnonzero(case == SEEN)
        if len(seen):
            entry = past.take(begins[seen] + offset[seen].astype(np.int64))
            now[seen] = entry.astype(np.uint16)
            entry >>= ID_BITS
            offset[seen] = entry & LOW_BEGIN
        a -= s * offset
        if len(seen):
            s[seen] *= entry >> BEGIN_BITS
        out[step, :n] = now
        span[:n] = s
        small = np.flatnonzero(s <= SMALL)
        while len(small):
            y, place = span[small] * WORD, used[small]
            code[small] = code[small] * WORD + words.take(place)
            used[small], span[small] = place + 1, y
            small = small[y <= SMALL]
        model.update(now, at)
    ids = [np.zeros(0, np.uint16)] * lanes
    for i, row, n in zip(order, np.ascontiguousarray(out.T), size_of):
        ids[i] = row[:n]
    return ids
