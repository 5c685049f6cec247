"""Repairs the turn structure of conversations with the fewest edits.

A sound conversation has an optional system turn, followed by pairs of a user
turn and an assistant turn.  Each conversation's turns are read once, in order,
by a Viterbi search over four states: nothing yet, after the system turn,
after a user turn, after an assistant turn.

The best ways to reach the states, the survivors, form a tree of steps that
point back to their parents.  Each step counts its references.  Once all survivors
share a step, everything up to it is settled and leaves the tree, so a task
holds the unsettled turns only, however long a conversation is.  Survivors of
equal cost are compared over all their unsettled edits.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
USER_TURN, ASSISTANT_TURN = "user", "assistant"
# State after a user or assistant turn is put in.
FOLLOWED_BY_INSERT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
FOLLOWED_BY_ROLE = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# Any state can follow another state's best continuation for 5 more: two turns put in at most and a system turn deleted.
LARGEST_REGRET = 5
LAWFUL_NEIGHBOURS = {"su", "ua", "au"}
BLANK = r"^[ \t-\r]*\z"
TRUNCATED = r"[^.!? \t-\r][ \t-\r]*\z"
ROWS_AT_ONCE = 1 << 12


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None  # blank, duplicate or truncated


class Step:
    """Edits of one turn, chosen by one survivor: some insertions, then what happens to the turn."""

    __slots__ = ("edits", "parent", "references")

    def __init__(self, parent: Step | None, edits: str):
        self.parent, self.edits, self.references = parent, edits, 0
        if parent:
            parent.references += 1


def _inserted(state: int) -> Iterator[tuple[int, str, int]]:
    """States within reach by insertions, with the edits and their cost; more than two never pay."""
    yield state, "", 0
    one = FOLLOWED_BY_INSERT[state]
    yield one, INSERT, INSERT_COST
    if state in (START, SYSTEM):
        yield FOLLOWED_BY_INSERT[one], INSERT * 2, 2 * INSERT_COST


REACHED = {state: list(_inserted(state)) for state in range(4)}


class Repair:
    """The cheapest edits of one conversation, given turn by turn; of equally cheap ones the least text.

    ``add`` and ``finish`` return the edited turns that are settled, as
    ``(edit, role, text)``; a deleted turn has neither role nor text.
    """

    def __init__(self):
        self.root = Step(None, "")
        self.survivors = {START: (0, self.root)}
        self.root.references = 1
        self.unsettled: deque[Turn] = deque()
        self.state = START
        self.cost = 0

    def _trail(self, step: Step) -> str:
        parts = []
        while step is not self.root:
            parts.append(step.edits)
            step = step.parent
        return "".join(reversed(parts))

    def _options(self, turn: Turn, trails: dict[int, str]) -> Iterator[tuple[int, tuple[int, str, int, str]]]:
        """Ways to pass one turn: the state after it, with the cost, all unsettled edits, the state before and the turn's edits."""
        extra = TRUNCATED_COST if turn.fault == "truncated" else 0
        for state, (cost, _) in self.survivors.items():
            for at, inserts, paid in REACHED[state]:
                ways = [(at, DELETE, DELETE_COST)]
                if turn.fault not in ("blank", "duplicate"):
                    ways.append((FOLLOWED_BY_INSERT[at], REROLE, REROLE_COST + extra))
                    kept = FOLLOWED_BY_ROLE.get(turn.role[:1], {}).get(at)
                    if kept is not None:
                        ways.append((kept, KEEP, extra))
                for after, edit, price in ways:
                    yield after, (cost + paid + price, trails[state] + inserts + edit, state, inserts + edit)

    def add(self, turn: Turn) -> list[tuple[str, str | None, str | None]]:
        self.unsettled.append(turn)
        trails = {state: self._trail(step) for state, (_, step) in self.survivors.items()}
        best: dict[int, tuple] = {}
        for after, option in self._options(turn, trails):
            if after not in best or option < best[after]:
                best[after] = option
        limit = min(cost for cost, *_ in best.values()) + LARGEST_REGRET
        old, self.survivors = self.survivors, {}
        for after, (cost, _, before, edits) in best.items():
            if cost <= limit:
                step = Step(old[before][1], edits)
                step.references = 1
                self.survivors[after] = cost, step
        for _, step in old.values():
            self._release(step)
        return self._settle()

    def _release(self, step: Step | None) -> None:
        while step:
            step.references -= 1
            if step.references or step is self.root:
                return
            step = step.parent

    def _settle(self) -> list[tuple[str, str | None, str | None]]:
        if self.root.references != 1:
            return []
        path = [next(iter(self.survivors.values()))[1]]
        while path[-1].parent is not self.root:
            path.append(path[-1].parent)
        settled = ""
        while path and self.root.references == 1:
            self.root = path.pop()
            self.root.parent = None
            settled += self.root.edits
        return self._applied(settled)

    def _applied(self, edits: str) -> list[tuple[str, str | None, str | None]]:
        done = []
        for edit in edits:
            turn = self.unsettled.popleft() if edit != INSERT else None
            if edit == DELETE:
                done.append((edit, None, None))
                continue
            self.state = FOLLOWED_BY_ROLE[turn.role[0]][self.state] if edit == KEEP else FOLLOWED_BY_INSERT[self.state]
            role = turn.role if edit == KEEP else USER_TURN if self.state == USER else ASSISTANT_TURN
            done.append((edit, role, turn.text if turn else ""))
        return done

    def finish(self) -> list[tuple[str, str | None, str | None]]:
        self.cost, edits = min(
            (cost + paid, self._trail(step) + inserts)
            for state, (cost, step) in self.survivors.items()
            for at, inserts, paid in REACHED[state] if at in (START, ASSISTANT))
        return self._applied(edits)


class Report:
    """Counts over one conversation's turns as they come, and the digest of its repaired text."""

    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair, self.audit, self.digest = conv_id, Repair(), [], hashlib.sha256()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.role = None
        self.illegal = self.distinct = 0
        self.joint = ""

    def _take(self, done) -> None:
        self.audit.append("".join(edit for edit, _, _ in done))
        for edit, role, text in done:
            if edit != DELETE:
                self.digest.update(f"{self.joint}{role}:{text}".encode())
                self.joint = "\n"

    def add(self, number: int | None, turn: Turn) -> list[tuple]:
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last, self.distinct = number, self.distinct + 1
        if turn.fault:
            self.faults[turn.fault] += 1
        if self.role is not None and self.role[:1] + turn.role[:1] not in LAWFUL_NEIGHBOURS:
            self.illegal += 1
        self.role = turn.role
        self._take(self.repair.add(turn))
        return []

    def finish(self) -> list[tuple]:
        self._take(self.repair.finish())
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return [(self.conv_id, gaps, *self.faults.values(), self.illegal, self.repair.cost, "".join(self.audit), self.digest.hexdigest())]


class Rewritten:
    """One conversation's repaired turns, numbered from 0."""

    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair, self.turns = conv_id, Repair(), 0

    def _rows(self, done) -> list[tuple]:
        kept = [(edit, role, text) for edit, role, text in done if edit != DELETE]
        self.turns += len(kept)
        return [(self.conv_id, number, role, text, edit) for number, (edit, role, text) in enumerate(kept, self.turns - len(kept))]

    def add(self, number: int | None, turn: Turn) -> list[tuple]:
        return self._rows(self.repair.add(turn))

    def finish(self) -> list[tuple]:
        return self._rows(self.repair.finish())


def _fault(repeated: Column) -> Column:
    return (F.when(F.col("text").rlike(BLANK), "blank").when(repeated, "duplicate").when(F.col("text").rlike(TRUNCATED), "truncated"))


def turns_in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``: each conversation in one partition, its turns in order.

    A turn's fault is the first that applies: no text (blank), a role and text
    seen earlier (duplicate), or no closing mark (truncated).  Turns of equal
    number are ordered by role and text.  A null role or text counts as empty.
    """
    text = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    return (text.repartition("conv_id").withColumn("_seen", seen).withColumn("fault", _fault(F.col("_seen") > 1))
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "_seen").drop("_seen"))


def _streamed(turns: DataFrame, kind: type[Report] | type[Rewritten]) -> DataFrame:
    """The rows that one ``kind`` object for each conversation makes of its turns, which are read once and in order."""

    def run(batches):
        rows, held = [], None
        for batch in batches:
            for conv_id, number, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if held is None or conv_id != held.conv_id:
                    rows += held.finish() if held else []
                    held = kind(conv_id)
                rows += held.add(number, Turn(*turn))
                if len(rows) >= ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist([dict(zip(kind.schema.names, row)) for row in rows], kind.schema)
                    rows = []
        rows += held.finish() if held else []
        yield pa.RecordBatch.from_pylist([dict(zip(kind.schema.names, row)) for row in rows], kind.schema)

    types = {pa.int64(): "long", pa.string(): "string"}
    return turns_in_order(turns).mapInArrow(run, ", ".join(f"{field.name} {types[field.type]}" for field in kind.schema))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, turn, role, text, edit``, with turns numbered from 0.

    ``turns`` has the columns ``conv_id, turn, role, text``; others are left
    out.  Blank and duplicate turns are always deleted; the other edits keep a turn, give it another role or insert
    an empty one.  A conversation of which nothing is left has no rows.  Rows
    without ``conv_id`` form one conversation.
    """
    return _streamed(turns, Rewritten)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, the cheapest edits and the digest of its repaired text.

    ``gaps`` counts missing turn numbers, and ``illegal`` neighbours whose
    roles can't follow each other.  ``audit`` holds the edits' initials in
    order (K, R, D, I), the least string among equally cheap ones.  Nulls are
    treated as in ``repaired_turns``; a turn without a number comes first.
    """
    return _streamed(turns, Report)
