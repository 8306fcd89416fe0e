"""Repair the structure of conversations: the cheapest edits after which the speakers take turns.

The states of a conversation - its first i turns dealt with, and who may speak next - form a lattice whose steps are
edits: keep a turn, give it to the other speaker, delete it, or insert an empty one. Two searches by rising cost, one
from the start and one from the end, meet in between. They go on until every meeting of the least cost is known; among
those, the repair is the one whose edits come first in alphabetical order.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from telestrata.llm.samples import freeing

SPACES = " \t\n\v\f\r"
ENDINGS = (".", "!", "?")
ASSIGN, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; keeping a turn is free, one that is cut off costs more unless deleted
# who may speak after (0) nothing, (1) the system, (2) the user, (3) the assistant, and the state that follows
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FINAL = (0, 3)
NAMES = {"u": "user", "a": "assistant"}
RESULTS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired array<struct<role: string, text: string>>")


def _steps(turns: str, row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(edit, cost, row, state) of every edit that is possible here. ``turns`` has two characters for each turn."""
    speaker, fault = turns[2 * row:2 * row + 2] or "  "
    more = CUT_OFF if fault == "t" else 0
    if row < len(turns) // 2:
        yield "D", DELETE, row + 1, state
        if fault != "x" and speaker in NEXT[state]:
            yield "K", more, row + 1, NEXT[state][speaker]
    for other in NAMES.keys() & NEXT[state].keys():
        yield "I", INSERT, row, NEXT[state][other]
        if row < len(turns) // 2 and fault != "x":
            yield "R", ASSIGN + more, row + 1, NEXT[state][other]


def _steps_back(turns: str, row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits that lead here, each with the row and state that it starts from."""
    for before in (row - 1, row):
        for earlier in range(len(NEXT)):
            if before >= 0:
                for edit, cost, *to in _steps(turns, before, earlier):
                    if to == [row, state]:
                        yield edit, cost, before, earlier


@dataclass
class _Search:
    """Dijkstra's search, a whole level of equal cost at a time."""
    turns: str
    steps: object
    heap: list
    settled: dict = field(default_factory=dict)

    def next_cost(self) -> float:
        while self.heap and self.heap[0][1:] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle_level(self) -> list[tuple[int, int]]:
        level, fresh = self.next_cost(), []
        while self.next_cost() == level:
            cost, *place = heapq.heappop(self.heap)
            self.settled[tuple(place)] = cost
            fresh.append(tuple(place))
            for _, more, *to in self.steps(self.turns, *place):
                if tuple(to) not in self.settled:
                    heapq.heappush(self.heap, (cost + more, *to))
        return fresh


@functools.lru_cache(maxsize=20_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, edits): K(eep), R(eassign), D(elete) for each turn in order, with I(nsert) between them.

    Each turn is given by its speaker's initial and its fault: ``x`` must be deleted, ``t`` is cut off, a space is none.
    """
    start = _Search(turns, _steps, [(0, 0, 0)])
    end = _Search(turns, _steps_back, [(0, len(turns) // 2, state) for state in FINAL])
    best = float("inf")
    while start.next_cost() + end.next_cost() <= best:
        forward = start.next_cost() <= end.next_cost()
        search, other = (start, end) if forward else (end, start)
        for place in search.settle_level():
            if place in other.settled:
                best = min(best, search.settled[place] + other.settled[place])
            for _, cost, *to in search.steps(turns, *place):
                if tuple(to) in other.settled:
                    best = min(best, search.settled[place] + cost + other.settled[tuple(to)])

    # places known from the start that lie on a cheapest way, found backwards from where it meets the other search
    ahead, behind = start.settled, end.settled
    on_way = {place for place, cost in ahead.items() if cost + behind.get(place, best + 1) == best or any(
        cost + more + behind.get(tuple(to), best + 1) == best for _, more, *to in _steps(turns, *place))}
    front = list(on_way)
    while front:
        place = front.pop()
        for _, more, *earlier in _steps_back(turns, *place):
            earlier = tuple(earlier)
            if earlier not in on_way and ahead.get(earlier, best + 1) + more == ahead[place]:
                on_way.add(earlier)
                front.append(earlier)

    edits, place, spent = [], (0, 0), 0
    while place[0] < len(turns) // 2 or place[1] not in FINAL:
        edit, more, *to = min(step for step in _steps(turns, *place) if (
            spent + step[1] + behind[step[2:]] == best if step[2:] in behind
            else step[2:] in on_way and ahead[step[2:]] == spent + step[1]))
        edits.append(edit)
        place, spent = tuple(to), spent + more
    return int(best), "".join(edits)


def _repair(turns: list[int | None], roles: list[str], texts: list[str]) -> tuple:
    """The result columns for one conversation."""
    seen: set[tuple[str, str]] = set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    marks = []
    for role, text in zip(roles, texts, strict=True):
        words = text.strip(SPACES)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words.endswith(ENDINGS) else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        marks.append((role[:1] or " ") + {None: " ", "truncated": "t"}.get(fault, "x"))
    cost, audit = cheapest_edits("".join(marks))
    repaired, state, row = [], 0, 0
    for edit in audit:
        speaker = roles[row][0] if edit == "K" else next(iter(NAMES.keys() & NEXT[state].keys()))
        if edit != "D":
            repaired.append({"role": roles[row] if edit == "K" else NAMES[speaker], "text": "" if edit == "I" else texts[row]})
            state = NEXT[state][speaker]
        row += edit != "I"
    known = [t for t in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marks, marks[1:]))
    return gaps, *faults.values(), illegal, cost, audit, repaired


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and the repaired turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours whose speakers can't follow each other. ``audit`` has a letter for each edit and
    ``repaired`` the (role, text) that are left: none, or pairs of user and assistant after at most one system turn.

    Turns are taken by number, NULL first, then by role and text. A NULL role or text counts as one space, so it belongs
    to nobody or is blank; a NULL key is a conversation of its own. ``conversations`` may name keys that are to be
    listed even if they have no turn; they get zeros and nothing repaired. An empty table gives no rows. Other columns
    are ignored. A task holds one conversation at a time: the repaired one is a single value, as a document's text is.
    """
    key_type = turns.schema[key].dataType
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                        F.coalesce(text, F.lit(" ")).alias("text"))
    if conversations is not None:  # a row without a role only names its conversation
        rows = rows.unionByName(conversations.select(F.col(key).cast(key_type).alias("key")).distinct(), allowMissingColumns=True)
    schema = T.StructType.fromDDL(f"`{key}` {key_type.simpleString()}, {RESULTS}")
    returned = to_arrow_schema(schema)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple = ()  # the conversation that the last batch may not have ended
        done: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = zip(*done, strict=True) if done else [[] for _ in returned]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, returned, strict=True)], schema=returned)

        for part in batches:
            for name, *row in zip(*(column.to_pylist() for column in part.columns), strict=True):
                if not held or held[0] != name:
                    if held:
                        done.append((held[0], *_repair(*held[1:])))
                    held = (name, [], [], [])
                if row[1] is not None:
                    for column, value in zip(held[1:], row, strict=True):
                        column.append(value)
            yield batch()
            done.clear()
        if held:
            done.append((held[0], *_repair(*held[1:])))
            yield batch()

    return rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text").mapInArrow(freeing(repaired), schema)
