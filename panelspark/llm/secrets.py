"""Secret scanning with one deterministic automaton for all rules.

The rules are regular expressions over bytes. Subset construction and
minimisation turn all of them, reversed, into one transition array. A single
pass from the end of a text to its start then tells, for every rule, where
its matches begin. Only from there does the same kind of automaton, one per
rule, read forwards to the match's end.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame

from .texts import Work, map_texts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the fewest bytes a match needs behind the part that ``head`` matches."""

    kind: str
    pattern: str
    ignore_case: bool = False
    head: str = ""
    least: int = 0


NAMED = "(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
# Only a run of hexadecimal digits, which begins in every word, has its length
# in the pattern: each counted run multiplies the states of the automaton.
RULES = (
    Rule("assign", NAMED + "[A-Za-z0-9+/_.=-]+", True, NAMED, 6),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]{24}[0-9a-f]*"),
    Rule("private_key", "-----BEGIN ([A-Z0-9]+ )*PRIVATE KEY-----"),
    Rule("hub_token", "gh[opsur]_[A-Za-z0-9]+", least=40),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", least=15),
    Rule("web_token", "eyJ[A-Za-z0-9_-]+\\.eyJ[A-Za-z0-9_-]+\\.[A-Za-z0-9_-]+"),
)

# A pattern is a tree: ("bytes", set), ("all", parts), ("any", parts), ("many", part) for zero or more.
Tree = tuple


def members(inside: str) -> frozenset[int]:
    """The bytes that a character class names."""
    got, i = set(), 0
    while i < len(inside):
        if i + 2 < len(inside) and inside[i + 1] == "-":
            got.update(range(ord(inside[i]), ord(inside[i + 2]) + 1))
            i += 3
        else:
            got.add(ord(inside[i]))
            i += 1
    return frozenset(got)


def parse(pattern: str, ignore_case: bool = False) -> Tree:
    """Read literals, escapes, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``."""
    at = 0

    def one(chars: frozenset[int]) -> Tree:
        if ignore_case:
            text = "".join(map(chr, chars))
            chars = frozenset(map(ord, text.lower() + text.upper()))
        return "bytes", chars

    def choice() -> Tree:
        nonlocal at
        options = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            options.append(sequence())
        return options[0] if len(options) == 1 else ("any", options)

    def sequence() -> Tree:
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            c, at = pattern[at], at + 1
            if c == "(":
                part, at = choice(), at + 1
            elif c == "[":
                end = pattern.index("]", at)
                part, at = one(members(pattern[at:end])), end + 1
            elif c == "\\":
                part, at = one(frozenset([ord(pattern[at])])), at + 1
            else:
                part = one(frozenset([ord(c)]))
            sign = pattern[at:at + 1]
            if sign and sign in "?*+{":
                at += 1
                if sign == "?":
                    part = "any", [part, ("all", [])]
                elif sign == "*":
                    part = "many", part
                elif sign == "+":
                    part = "all", [part, ("many", part)]
                else:
                    end = pattern.index("}", at)
                    part, at = ("all", [part] * int(pattern[at:end])), end + 1
            parts.append(part)
        return "all", parts

    return choice()


def backwards(tree: Tree) -> Tree:
    """The tree of the same texts read from their end."""
    kind, inner = tree
    if kind == "bytes":
        return tree
    if kind == "many":
        return kind, backwards(inner)
    parts = [backwards(x) for x in inner]
    return kind, parts[::-1] if kind == "all" else parts


ENDS = 256


class Automaton:
    """A minimal automaton. A state is the array of its next states by byte.

    Entry ``ENDS`` of a state holds the rules that have a match ending there,
    or None. With ``anywhere``, a match may begin at any byte; otherwise the
    state ``dead`` means that nothing can match any more.
    """

    def __init__(self, trees: list[Tree], anywhere: bool):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        ends = {}
        begin = self._node()
        for rule, tree in enumerate(trees):
            first = self._node()
            self.free[begin].append(first)
            ends[self._build(tree, first)] = rule
        table, accepts = self._subsets(begin, ends, anywhere)
        self._minimise(table, accepts)
        del self.moves, self.free

    def _node(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def _build(self, tree: Tree, start: int) -> int:
        """Add the tree's states behind ``start`` and return the state at its end."""
        kind, inner = tree
        if kind == "all":
            for part in inner:
                start = self._build(part, start)
            return start
        end = self._node()
        if kind == "bytes":
            self.moves[start].append((inner, end))
        elif kind == "any":
            for part in inner:
                self.free[self._build(part, start)].append(end)
        else:
            loop = self._node()
            self.free[start].append(loop)
            self.free[self._build(inner, loop)].append(loop)
            self.free[loop].append(end)
        return end

    def _closed(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)

    def _subsets(self, begin: int, ends: dict[int, int], anywhere: bool) -> tuple[list[list[int]], list[frozenset]]:
        first = self._closed({begin})
        number, todo, table = {first: 0}, [first], []
        while len(table) < len(todo):
            to = defaultdict(set)
            for s in todo[len(table)]:
                for chars, after in self.moves[s]:
                    for b in chars:
                        to[b].add(after)
            row, closed = [], {}
            for b in range(256):
                key = frozenset(to.get(b, ()))
                if key not in closed:
                    closed[key] = self._closed(set(key)) | (first if anywhere else frozenset())
                    if closed[key] not in number:
                        number[closed[key]] = len(todo)
                        todo.append(closed[key])
                row.append(number[closed[key]])
            table.append(row)
        return table, [frozenset(ends[s] for s in states if s in ends) for states in todo]

    def _minimise(self, table: list[list[int]], accepts: list[frozenset]) -> None:
        """Split classes of states until all states of a class step to the same classes."""
        names = {a: i for i, a in enumerate(dict.fromkeys(accepts))}
        group, count = [names[a] for a in accepts], len(names)
        while True:
            seen: dict[tuple, int] = {}
            new = [seen.setdefault((group[s], *[group[t] for t in row]), len(seen)) for s, row in enumerate(table)]
            if len(seen) == count:
                break
            group, count = new, len(seen)
        one_of = {g: s for s, g in enumerate(group)}
        states: dict[int, list] = {g: [] for g in one_of}
        for g, s in one_of.items():
            states[g] += [*(states[group[t]] for t in table[s]), sorted(accepts[s]) or None]
        self.start = states[group[0]]
        self.dead = next((s for s in states.values() if s[ENDS] is None and all(t is s for t in s[:ENDS])), None)
        self.size = len(states)


class Scanner:
    """Finds the secrets of a text: for each rule the leftmost, longest, non-overlapping matches."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        trees = [parse(r.pattern, r.ignore_case) for r in rules]
        self.starts = Automaton([backwards(t) for t in trees], anywhere=True)
        self.ends = [Automaton([t], anywhere=False) for t in trees]
        self.heads = [Automaton([parse(r.head, r.ignore_case)], anywhere=False) for r in rules]

    def begins(self, data: bytes) -> list[list[int]]:
        """For every rule, the positions where a match begins, from the last to the first."""
        found: list[list[int]] = [[] for _ in self.rules]
        state, last = self.starts.start, len(data) - 1
        for i, byte in enumerate(reversed(data)):
            state = state[byte]
            if state[ENDS]:
                for rule in state[ENDS]:
                    found[rule].append(last - i)
        return found

    @staticmethod
    def end(machine: Automaton, data: bytes, start: int) -> int:
        """Where the longest match that begins at ``start`` ends."""
        last = start
        state = machine.start
        for i in range(start, len(data)):
            state = state[data[i]]
            if state[ENDS]:
                last = i + 1
            elif state is machine.dead:
                break
        return last

    def scan(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in characters, in that order."""
        data = (text or "").encode("utf-8", "replace")
        spans = []
        for rule, begins in enumerate(self.begins(data)):
            reached = 0
            for start in reversed(begins):
                if start < reached:
                    continue
                reached = self.end(self.ends[rule], data, start)
                if reached - self.end(self.heads[rule], data, start) >= self.rules[rule].least:
                    spans.append((start, rule, reached))
        if len(data) != len(text or ""):
            spans = [(len(data[:a].decode()), r, len(data[:b].decode())) for a, r, b in spans]
        return sorted(spans)


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets`` added: kind, start and end (exclusive) of each match, in characters.

    Matches are ordered by start, then by the order of the rules. Matches of
    different rules may overlap. Null and empty texts have none. A column that
    is named ``secrets`` already is replaced.
    """
    def start() -> Work:
        scanner = Scanner(rules)

        def work(texts: list[str | None]) -> list[list]:
            return [[[{"kind": rules[r].kind, "start": a, "end": b} for a, r, b in scanner.scan(t)] for t in texts]]

        return work

    return map_texts(docs, text, "secrets array<struct<kind:string,start:int,end:int>>", start)
