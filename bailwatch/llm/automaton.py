"""Many regular expressions as one deterministic automaton over bytes.

Each pattern becomes an automaton by subset construction. Together they form one
automaton, minimised and stored as an array of transitions, which finds the
matches of all patterns in a single pass.

Patterns are ASCII: characters, ``\\.`` and ``\\xNN`` escapes, ``[...]`` classes,
groups, ``|``, ``?``, ``*``, ``+`` and ``{n,}``. Once a pattern matches, it must go
on matching until it ends, so that where it ends does not depend on later text;
others are refused.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

END_OF_TEXT = 0xFF
"""A byte that UTF-8 never uses; it stands after each text."""

FEW_PIECES = 24
"""So few pieces are scanned faster one by one than side by side."""


class Pattern:
    """The characters of a pattern, which of them may come first and last, and
    which may follow which."""

    def __init__(self, source: str, any_case: bool = False):
        self.source, self.any_case, self.at = source, any_case, 0
        self.bytes: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        nullable, self.first, self.last = self._choice()
        if nullable or self.at < len(source):
            raise ValueError(f"cannot use the pattern {source!r}")

    def _next(self) -> str:
        return self.source[self.at:self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.source[self.at - 1]

    def _choice(self):
        nullable, first, last = self._sequence()
        while self._next() == "|":
            self.at += 1
            n, f, l = self._sequence()
            nullable, first, last = nullable or n, first | f, last | l
        return nullable, first, last

    def _sequence(self):
        whole = (True, set(), set())
        while self._next() not in ("", "|", ")"):
            whole = self._chain(whole, self._repeated())
        return whole

    def _chain(self, a, b):
        for p in a[2]:
            self.follow[p] |= b[1]
        return a[0] and b[0], a[1] | (b[1] if a[0] else set()), b[2] | (a[2] if b[0] else set())

    def _repeated(self):
        begin = self.at
        item = self._item()
        mark = self._next()
        if mark not in ("?", "*", "+", "{"):
            return item
        self.at += 1
        if mark == "{":
            stop = self.source.index(",}", self.at)
            least, after = int(self.source[self.at:stop]), stop + 2
            whole = (True, set(), set())
            for _ in range(least):  # one copy for each
                self.at = begin
                item = self._item()
                whole = self._chain(whole, item)
            self.at = after
            self._chain(item, item)
            return whole
        if mark in "*+":
            self._chain(item, item)
        return item[0] or mark in "?*", item[1], item[2]

    def _item(self):
        c = self._take()
        if c == "(":
            inside = self._choice()
            self.at += 1
            return inside
        if c == "[":
            chars: set[int] = set()
            while self._next() != "]":
                low = self._char(self._take())
                high = low
                if self._next() == "-" and self.source[self.at + 1] != "]":
                    self.at += 1
                    high = self._char(self._take())
                chars.update(range(low, high + 1))
            self.at += 1
        else:
            chars = {self._char(c)}
        if self.any_case:
            chars |= {ord(chr(b).swapcase()) for b in chars if chr(b).isalpha()}
        self.bytes.append(frozenset(chars))
        self.follow.append(set())
        p = len(self.bytes) - 1
        return False, {p}, {p}

    def _char(self, c: str) -> int:
        if c != "\\":
            return ord(c)
        c = self._take()
        if c != "x":
            return ord(c)
        self.at += 2
        return int(self.source[self.at - 2:self.at], 16)


def _explore(start, step, symbols: Sequence[int]) -> tuple[list, np.ndarray]:
    """All states reachable from ``start``, numbered as found, and their transitions."""
    number, states, rows = {start: 0}, [start], []
    for state in states:  # grows meanwhile
        row = []
        for symbol in symbols:
            target = step(state, symbol)
            if target not in number:
                number[target] = len(states)
                states.append(target)
            row.append(number[target])
        rows.append(row)
    return states, np.array(rows, np.int32)


def search_states(pattern: Pattern, symbols: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """The automaton that looks for ``pattern`` anywhere: its transitions, and
    the states entered when a match has just ended.

    A state holds the open attempts, the leftmost first. When one matches, the
    later ones lie within it and are dropped.
    """

    def step(state, symbol):
        attempts, _ = state
        matching = bool(attempts and attempts[0] & pattern.last)
        going, taken = [], set()
        for attempt in (*attempts, None):
            targets = pattern.first if attempt is None else set().union(*(pattern.follow[p] for p in attempt))
            new = frozenset(p for p in targets if symbol in pattern.bytes[p]) - taken
            if new:
                going.append(new)
                taken |= new
            if new & pattern.last:
                if len(going) > 1:
                    raise ValueError(f"{pattern.source!r} can match inside an open match")
                break
            if new and matching and attempt is attempts[0]:
                raise ValueError(f"{pattern.source!r} can stop matching and go on")
        ended = matching and not any(symbol in pattern.bytes[q] for p in attempts[0] for q in pattern.follow[p])
        return tuple(going), ended

    states, table = _explore(((), False), step, symbols)
    return table, np.array([ended for _, ended in states])


def minimised(table: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest automaton with the same outputs. States are split until
    those left together also lead to the same groups of states."""
    group = np.unique(output, return_inverse=True)[1].reshape(-1)
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    # those with an output last, the start first
    some = np.unique(group, return_index=True)[1]
    order = np.lexsort((some != 0, output[some] != 0)) if output[0] == 0 else np.arange(len(some))
    rank = np.empty(len(some), np.int32)
    rank[order] = np.arange(len(some))
    return rank[group[table[some[order]]]], output[some[order]]


@dataclass
class Automaton:
    """``patterns`` as arrays: the ``symbol`` of each byte, and the state that
    follows each (state, symbol). States from ``reporting`` on are entered when
    matches have ended, those of the patterns whose bits ``ended`` has."""

    patterns: Sequence[Pattern]
    symbol: np.ndarray = field(init=False)
    table: np.ndarray = field(init=False)
    ended: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        kinds = {b: tuple(b in chars for p in self.patterns for chars in p.bytes) for b in range(256)}
        like = {kind: b for b, kind in reversed(kinds.items())}
        symbols = sorted(like.values())
        self.symbol = np.array([symbols.index(like[kinds[b]]) for b in range(256)], np.int32)
        parts = [minimised(*search_states(p, symbols)) for p in self.patterns]
        tables = [table.tolist() for table, _ in parts]
        states, table = _explore((0,) * len(parts), lambda state, s: tuple(t[i][s] for t, i in zip(tables, state)),
                                 range(len(symbols)))
        output = sum(ended[np.array(states)[:, i]].astype(np.int64) << i for i, (_, ended) in enumerate(parts))
        table, self.ended = minimised(table, output)
        self.reporting = int(np.count_nonzero(self.ended == 0)) * len(symbols)
        # after such a byte any state is as good as the start
        forgets = (table[table] == table[0]).all(axis=(0, 2))
        self.resets = forgets[self.symbol]
        self.width = len(symbols)
        self.table = (table * self.width).astype(np.int32).reshape(-1)  # where the next state's row begins

    def match_ends(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where matches end in ``data`` and the bits of their patterns, in order.

        ``data`` ends with ``END_OF_TEXT``. It is cut behind bytes that reset
        the automaton, and the pieces are scanned side by side.
        """
        symbols = self.symbol[data]
        ends = np.flatnonzero(self.resets[data]) + 1
        starts = np.concatenate([np.zeros(1, np.int64), ends[:-1]])
        order = np.argsort(starts - ends, kind="stable")  # longest first
        starts, lengths = starts[order], (ends - starts)[order]
        going = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), side="right")
        state = np.zeros(len(starts), np.int32)
        places, masks = [], []
        step = 0
        while step < len(going) and going[step] > FEW_PIECES:
            n = going[step]
            state = self.table[state[:n] + symbols[starts[:n] + step]]
            hits = np.flatnonzero(state >= self.reporting)
            if len(hits):
                places += (starts[hits] + step).tolist()
                masks += self.ended[state[hits] // self.width].tolist()
            step += 1
        if step < len(going):
            table = memoryview(self.table)
            for start, length, s in zip(starts[:going[step]].tolist(), lengths.tolist(), state.tolist()):
                for i, symbol in enumerate(symbols[start + step:start + length].tolist(), start + step):
                    s = table[s + symbol]
                    if s >= self.reporting:
                        places.append(i)
                        masks.append(int(self.ended[s // self.width]))
        yield from sorted(zip(places, masks))


class StartFinder:
    """Where the longest match of a pattern that ends at a given place begins:
    the pattern read backwards, its states built as they are met."""

    def __init__(self, pattern: Pattern):
        self.pattern = pattern
        self.before = [{q for q, after in enumerate(pattern.follow) if p in after} for p in range(len(pattern.follow))]
        self.moves: dict[tuple[frozenset[int], int], frozenset[int]] = {}

    def __call__(self, data: bytes, low: int, end: int) -> int:
        targets, found = frozenset(self.pattern.last), end
        for at in range(end - 1, low - 1, -1):
            key = targets, data[at]
            if key not in self.moves:
                self.moves[key] = frozenset(p for p in targets if data[at] in self.pattern.bytes[p])
            here = self.moves[key]
            if not here:
                break
            if here & self.pattern.first:
                found = at
            key = here, -1
            if key not in self.moves:
                self.moves[key] = frozenset().union(*(self.before[p] for p in here))
            targets = self.moves[key]
        return found
