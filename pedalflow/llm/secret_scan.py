"""Secret scans: all rules compiled into one automaton that reads each byte once.

A rule is a body that starts a secret (a key's name and separators, a known
prefix) followed by a run of characters, the secret itself, and sometimes by a
tail that must come next (the @ after a password in a URL). Each rule's
regular expression becomes a deterministic automaton by subset construction,
with one state for "inside the run"; the rules' automata run side by side as
one product automaton, which is then minimised. A text costs one table lookup
a byte, however many rules there are.

Matches are the leftmost ones, as long as their run goes, and don't overlap
within a rule. A match whose run is too short is passed over as a whole. Where
a match began is found by a second automaton, for the reversed body, that
walks back from the run's first byte.
"""

from __future__ import annotations

import hashlib
import re._parser as regex_parser
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.text import text_chunks


@dataclass(frozen=True)
class Rule:
    """``body`` then one or more characters of ``run``; ``least`` counts the run, or all if ``whole``.

    ``tail`` must follow the run and is no part of the match; ``run`` can't have its first character.
    """

    name: str
    body: str
    run: str
    least: int
    whole: bool = False
    ignore_case: bool = False
    tail: str = ""

    @property
    def delay(self) -> int:
        """From which byte on a run is reported."""
        return 1 if self.body else min(8, self.least)


#: Assigned passwords and keys, cloud access keys, long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6, ignore_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 20, whole=True),
    Rule("hex", "", "[0-9a-f]", 24, whole=True),
)
#: Tokens that carry their own prefix, signed web tokens, private keys, and passwords in URLs.
MORE_RULES = (
    Rule("code_host", "gh[opsur]_", "[A-Za-z0-9]", 36),
    Rule("chat", "xox[abeprs]-", "[A-Za-z0-9-]", 24),
    Rule("payment", "[rs]k_live_", "[A-Za-z0-9]", 24),
    # A header in base64 that starts with alg, typ or kid, then payload and signature after dots.
    Rule("web_token", "eyJ(hbGci|0eXAi|raWQi)", "[A-Za-z0-9_.-]", 40),
    # Lines may be indented, or joined by a written \n.
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----", r"[A-Za-z0-9+/=\\\r\n\t\x20]", 100, tail="-----END"),
    Rule("url_password", r"://[A-Za-z0-9._~%+-]*:", r"[A-Za-z0-9._~%+!$&*,;=-]", 3, tail="@"),
)
RULES = BASE_RULES + MORE_RULES


class Positions:
    """A regular expression as an automaton without determinism: bytes lead from state to states."""

    def __init__(self) -> None:
        self.bytes: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def new(self) -> int:
        self.bytes.append(None)
        self.free.append([])
        return len(self.free) - 1

    def add(self, parts: list, at: int, fold: bool, backward: bool) -> int:
        """Append parsed regex parts after state ``at``; returns the last state."""
        for kind, value in reversed(parts) if backward else parts:
            kind = str(kind)
            if kind in ("LITERAL", "IN"):
                accepted = frozenset(byte_set(kind, value, fold))
                to = self.new()
                self.bytes[at] = (accepted, to)
                at = to
                # A state has one byte transition, so go on from a fresh one.
                self.free[at].append(self.new())
                at = self.free[at][0]
            elif kind == "SUBPATTERN":
                at = self.add(list(value[3]), at, fold, backward)
            elif kind == "BRANCH":
                end = self.new()
                for option in value[1]:
                    start = self.new()
                    self.free[at].append(start)
                    self.free[self.add(list(option), start, fold, backward)].append(end)
                at = end
            elif kind == "MAX_REPEAT":
                low, high, inner = value
                for _ in range(low):
                    at = self.add(list(inner), at, fold, backward)
                end = self.new()
                if high == regex_parser.MAXREPEAT:
                    start = self.new()
                    self.free[at] += [start, end]
                    self.free[self.add(list(inner), start, fold, backward)] += [start, end]
                    # ``start`` is entered again, so its own byte transition serves every turn.
                else:
                    self.free[at].append(end)
                    for _ in range(high - low):
                        start = self.new()
                        self.free[at].append(start)
                        at = self.add(list(inner), start, fold, backward)
                        self.free[at].append(end)
                at = end
            else:
                raise ValueError(f"a rule can't use {kind}")
        return at

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)

    def alike(self, more: set[int] = frozenset()) -> list[int]:
        """Bytes that no transition, nor ``more``, tells apart."""
        sets = {t[0] for t in self.bytes if t} | {frozenset(more)}
        return alike(tuple(b in x for x in sets) for b in range(256))

    def step(self, states: frozenset[int], byte: int) -> set[int]:
        return {t[1] for s in states if (t := self.bytes[s]) and byte in t[0]}


def byte_set(kind: str, value: object, fold: bool = False) -> set[int]:
    """The bytes that a character or a class of a rule stands for."""
    if kind == "LITERAL":
        out = {value}
    else:
        out = set()
        for k, v in value:
            out |= set(range(v[0], v[1] + 1)) if str(k) == "RANGE" else {v}
    if max(out) > 127:
        raise ValueError("rules are written in ASCII")
    if fold:
        out |= {ord(chr(x).lower()) for x in out} | {ord(chr(x).upper()) for x in out}
    return out


@dataclass(frozen=True)
class Table:
    """``moves[state][byte]`` and what each state stands for."""

    moves: list[list[int]]
    marks: list


def alike(columns: Iterable[object]) -> list[int]:
    """For each byte the first byte with the same column, so that work is done once for both."""
    first: dict = {}
    return [first.setdefault(c, byte) for byte, c in enumerate(columns)]


def subsets(start: object, step: Callable[[object, int], object], mark: Callable[[object], object], same: list[int]) -> Table:
    """Every state that can be reached from ``start``, numbered; ``same`` is from alike()."""
    number, todo, moves = {start: 0}, [start], []
    for state in todo:
        row: list[int] = []
        for byte in range(256):
            if same[byte] < byte:
                row.append(row[same[byte]])
                continue
            to = step(state, byte)
            if to not in number:
                number[to] = len(number)
                todo.append(to)
            row.append(number[to])
        moves.append(row)
    return Table(moves, [mark(s) for s in todo])


def minimise(table: Table) -> Table:
    """Merge states that no text can tell apart; state 0 stays the start."""
    group = [table.marks.index(m) for m in table.marks]
    kinds = sorted(set(alike(zip(*table.moves))))
    while True:
        names: dict = {}
        finer = [names.setdefault((g, *(group[row[b]] for b in kinds)), len(names)) for g, row in zip(group, table.moves)]
        if len(names) == len(set(group)):
            break
        group = finer
    first = {g: s for s, g in reversed(list(enumerate(finer)))}
    return Table([[finer[t] for t in table.moves[first[g]]] for g in range(len(first))], [table.marks[first[g]] for g in range(len(first))])


def forward_table(rule: Rule) -> Table:
    """Scans for a rule; a state's mark tells whether it is inside the rule's run.

    A rule without a body has a run wherever its characters stand, in most
    words of prose even; its runs are marked from their eighth byte on.
    """
    graph = Positions()
    start = graph.new()
    body_end = graph.add(list(regex_parser.parse(rule.body)), start, rule.ignore_case, backward=False)
    run = byte_set(*run_class(rule))
    initial = graph.closure({start})

    def step(state: object, byte: int) -> object:
        if byte in run and isinstance(state, int):
            return min(state + 1, rule.delay)
        if byte in run and body_end in state:
            return 1
        # A run that ends lets the search begin anew with this byte.
        before = initial if isinstance(state, int) else state | initial
        return graph.closure(graph.step(before, byte)) | initial

    return minimise(subsets(initial, step, lambda s: s == rule.delay, graph.alike(run)))


def backward_table(rule: Rule) -> Table:
    """Reads a rule's body backwards; marks: where it may have begun, and where it can't go on."""
    graph = Positions()
    start = graph.new()
    end = graph.add(list(regex_parser.parse(rule.body)), start, rule.ignore_case, backward=True)
    return minimise(subsets(graph.closure({start}), lambda s, b: graph.closure(graph.step(s, b)), lambda s: (end in s, not s), graph.alike()))


def run_class(rule: Rule) -> tuple[str, object]:
    ((kind, value),) = regex_parser.parse(rule.run)
    return str(kind), value


class Scanner:
    """Finds the spans of all rules in one pass over a text's bytes."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        tables = [forward_table(r) for r in rules]
        step = lambda state, byte: tuple(t.moves[s][byte] for t, s in zip(tables, state))
        inside = lambda state: frozenset(i for i, (t, s) in enumerate(zip(tables, state)) if t.marks[s])
        same = alike(zip(*(row for t in tables for row in t.moves)))
        whole = minimise(subsets((0,) * len(rules), step, inside, same))
        self.bodies = [backward_table(r) for r in rules]
        self.marks, self.moves = whole.marks, whole.moves
        self.start: list | None = None

    def linked(self) -> list:
        """The start state as a row of 256 following rows and, last, the rules whose run it is in."""
        if self.start is None:
            one = {m: m for m in self.marks}
            rows: list[list] = [[] for _ in self.moves]
            for row, moves, mark in zip(rows, self.moves, self.marks):
                row += [rows[t] for t in moves] + [one[mark]]
            self.start = rows[0]
        return self.start

    def runs(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """(rule, first byte, end) of every rule's runs, in the order in which they end."""
        row = self.linked()
        inside, since = row[256], {}
        for at, byte in enumerate(data):
            row = row[byte]
            if row[256] is not inside:
                now = row[256]
                for rule in inside - now:
                    yield rule, since.pop(rule), at
                for rule in now - inside:
                    since[rule] = at + 1 - self.rules[rule].delay
                inside = now
        for rule, start in since.items():
            yield rule, start, len(data)

    def begin(self, rule: int, data: bytes, run: int, floor: int) -> int:
        """Where the body before a run began: as early as it can, but not before ``floor``."""
        table, state, found, at = self.bodies[rule], 0, run, run
        while at > floor:
            at -= 1
            state = table.moves[state][data[at]]
            may_begin, dead = table.marks[state]
            if dead:
                break
            if may_begin:
                found = at
        return found

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """Spans as (start, rule, end) in characters, end exclusive, sorted."""
        data = text.encode()
        floor, out = [0] * len(self.rules), []
        for rule, run, end in self.runs(data):
            start = self.begin(rule, data, run, floor[rule])
            floor[rule] = end
            wanted = self.rules[rule]
            if end - (start if wanted.whole else run) >= wanted.least and data.startswith(wanted.tail.encode(), end):
                out.append((start, rule, end))
        if len(data) != len(text):
            out = [(len(data[:a].decode()), rule, len(data[:b].decode())) for a, rule, b in out]
        return sorted(out)


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's secrets: ``doc_id, spans``, where a span is ``rule, start, end`` in characters.

    Null and empty texts have none. The automaton is compiled once, on the
    driver, and travels with the job.
    """
    scanner = Scanner(rules)
    span = pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            found = [[{"rule": rules[r].name, "start": a, "end": b} for a, r, b in scanner.scan(t or "")] for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<rule: string, start: bigint, end: bigint>>")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts and a digest of the base rules' spans, and all spans as text, from secrets() rows."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")
    count = lambda rule: F.size(F.filter("spans", lambda s: s["rule"] == rule)).cast("long")
    base = F.filter("spans", lambda s: s["rule"].isin([r.name for r in BASE_RULES]))
    return found.select(
        "doc_id",
        *(count(r.name).alias(f"n_{r.name}") for r in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
