"""Repair the structure of damaged conversations at the least cost.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Turns that are blank, repeated
or cut short, and roles out of place, are mended by four edits, named by their
initials: Keep, Rerole, Delete and Insert.

The cheapest edits are found by the Viterbi algorithm.  Each state that a
repaired conversation can be in has one survivor, a path in a tree of
backpointers.  A node that no survivor needs any more is dropped, and once all
survivors share an ancestor, the edits up to it are certain and leave the tree.
So memory holds only what is undecided.  Survivors stand in the order of their
whole undecided paths, so a tie between two is settled by their places.

Turns are sorted over all tasks by conversation and turn.  A conversation that
lies within a task is repaired there.  One that is cut at a task's edge, or
that is longer than a part may be, is handled as a run of parts: tasks first
find its repeated turns and then decide its edits without its texts.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagmesh.sources.tables import materialize

BLANK, DUPLICATE, TRUNCATED, SOUND = range(4)
ROLES = {"u": "user", "a": "assistant"}
#: From the initial of the last turn ("" for none) to what may follow; a conversation ends in one of ENDS.
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
#: A part of a long conversation holds at most so many turns or, but for its last turn, characters.
PART_TURNS, PART_CHARS = 4096, 1 << 22
WHITE = " \t\n\x0b\f\r"


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5  # more than zero
    truncated: int = 5  # for every truncated turn that stays


@lru_cache(maxsize=1 << 16)
def _step(survivors: tuple, initial: str, fault: int, costs: Costs) -> tuple[int, tuple, tuple]:
    """Survivors after one more turn: by how much the least cost rises, then each one and where it comes from.

    A survivor is ``(last initial, cost above the least)``, in order of the edits behind it.
    """
    best: dict[str, tuple] = {}
    for place, (last, cost) in enumerate(survivors):
        for inserts in range(3):
            at, before = last, "I" * inserts
            for _ in before:
                at = "a" if at == "u" else "u"
            paid = cost + inserts * costs.insert
            options = [(at, paid + costs.delete, "D")]
            if fault in (TRUNCATED, SOUND):
                paid += costs.truncated * (fault == TRUNCATED)
                options += [(role, paid, "K") for role in FOLLOW[at] if role == initial]
                options += [(role, paid + costs.rerole, "R") for role in FOLLOW[at] if role != initial and role in ROLES]
            for role, total, edit in options:
                found = total, place, before + edit
                best[role] = min(best.get(role, found), found)
    least = min(found[0] for found in best.values())
    # Two inserts and a deletion lead from any state to wherever another could go.
    useful = sorted((place, edits, role, total - least) for role, (total, place, edits) in best.items()
                    if total - least <= 2 * costs.insert + costs.delete)
    return least, tuple((role, cost) for _, _, role, cost in useful), tuple((place, edits) for place, edits, _, _ in useful)


class EditPath:
    """Takes a conversation's turns one by one and gives their edits as soon as they are certain."""

    def __init__(self, costs: Costs = Costs()):
        self.costs, self.cost = costs, 0
        self._survivors, self._heads = (("", 0),), [0]
        # Node: parent, edits of one turn, number of children and survivors at it, sum of its children.
        self._nodes, self._root, self._made = {0: [-1, "", 1, 0]}, 0, 0

    def add(self, initial: str, fault: int) -> Iterator[str]:
        """The edits that become certain with this turn, one text per turn, the earliest first."""
        least, self._survivors, moves = _step(self._survivors, initial, fault, self.costs)
        self.cost += least
        nodes, heads = self._nodes, []
        for place, edits in moves:
            self._made += 1
            parent = self._heads[place]
            nodes[self._made] = [parent, edits, 1, 0]
            nodes[parent][2] += 1
            nodes[parent][3] += self._made
            heads.append(self._made)
        for node in self._heads:
            nodes[node][2] -= 1
            while not nodes[node][2]:
                parent = nodes.pop(node)[0]
                nodes[parent][2] -= 1
                nodes[parent][3] -= node
                node = parent
        self._heads = heads
        while nodes[self._root][2] == 1 and nodes[self._root][3]:
            self._root = nodes.pop(self._root)[3]
            yield nodes[self._root][1]

    def finish(self) -> list[str]:
        """The edits not given yet; the last text holds the inserts behind the last turn."""
        ends = []
        for place, (last, cost) in enumerate(self._survivors):
            inserts = 0 if last in ENDS else 1 if last == "u" else 2
            ends.append((cost + inserts * self.costs.insert, place, "I" * inserts))
        cost, place, inserts = min(ends)
        self.cost += cost
        edits, node = [inserts], self._heads[place]
        while node != self._root:
            edits.append(self._nodes[node][1])
            node = self._nodes[node][0]
        return edits[::-1]


def _fault(text: str) -> int:
    """What is wrong with a text by itself."""
    end = text.rstrip(WHITE)
    return SOUND if end.endswith((".", "!", "?")) else TRUNCATED if end else BLANK


class Mended:
    """The repaired conversation, written turn by turn."""

    def __init__(self):
        self.last, self._hash, self._started = "", hashlib.sha256(), False

    def write(self, edits: Iterable[str], turns: Iterable[tuple[str, str]]) -> None:
        """Apply each turn's edits; inserts may stand behind the last turn."""
        turns = iter(turns)
        for letters in edits:
            for edit in letters:
                role, text = ("", "") if edit == "I" else next(turns)
                if edit == "D":
                    continue
                if edit != "K":
                    role = ROLES["a" if self.last == "u" else "u"]
                self.last = role[:1]
                self._hash.update(f"{self._started * chr(10)}{role}:{text}".encode())
                self._started = True

    def digest(self) -> str:
        return self._hash.hexdigest()


class Tally:
    """Counts of a conversation's faults, over its turns in order."""

    def __init__(self):
        self.faults, self.illegal, self.last, self.turns, self.first_turn, self.last_turn = [0] * 4, 0, None, 0, None, None

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        self.faults[fault] += 1
        self.illegal += self.last is not None and (self.last + initial) not in ("su", "ua", "au")
        self.last = initial
        if turn is not None and turn != self.last_turn:
            self.turns, self.last_turn = self.turns + 1, turn
            self.first_turn = turn if self.first_turn is None else self.first_turn

    def counts(self) -> list[int]:
        """Missing turn numbers, then blank, repeated and truncated turns and roles out of order."""
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return [gaps, *self.faults[:3], self.illegal]


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, repaired_sha256 string"


def _repair(turns: list[tuple[int | None, str, str]], costs: Costs) -> tuple:
    """Counts, edits and hash of one whole conversation."""
    seen, tally, path, mended, edits = set(), Tally(), EditPath(costs), Mended(), []
    for turn, role, text in turns:
        fault = _fault(text)
        fault = DUPLICATE if fault != BLANK and (role, text) in seen else fault
        seen.add((role, text))
        tally.add(turn, role[:1], fault)
        edits += path.add(role[:1], fault)
    edits += path.finish()
    mended.write(edits, ((role, text) for _, role, text in turns))
    return *tally.counts(), path.cost, "".join(edits), mended.digest()


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of all batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches of bounded size."""
    from pyspark.sql.pandas.types import to_arrow_schema

    target, held = to_arrow_schema(schema), []

    def packed():
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), target)], schema=target)

    for row in rows:
        held.append(row)
        if len(held) == 1024 or isinstance(row[-1], list):  # a part of a conversation goes by itself
            yield packed()
            held = []
    if held:
        yield packed()


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a hash of the repaired turns.

    ``gaps`` counts turn numbers that are missing between the first and the
    last; ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, and ``illegal`` neighbours whose roles cannot follow each other.
    ``audit`` has one letter per edit and is the first in ASCII order of all
    that cost ``cost``.  ``repaired_sha256`` is taken of the lines ``role:text``.

    Turns are taken by number, those without one first; turns of one number by
    role and text.  A null role or text stands for one space.  Repeated rows are
    repeated turns.  Other columns are ignored.
    """
    id_type = turns.schema[id_col].dataType.simpleString()
    rows = turns.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{turn_col}`").cast("bigint").alias("turn"),
                        *[F.coalesce(F.col(f"`{c}`"), F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    order = [F.col("id"), F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 50), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    turn_list = "array<struct<turn: bigint, role: string, text: string, fault: int, said: binary>>"
    schema = StructType.fromDDL(f"id {id_type}, {REPORT}, turns {turn_list}")

    fields = schema["turns"].dataType.elementType.names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            current, held, chars, whole = None, [], 0, False
            nothing = (None,) * (len(schema) - 2)

            def part():
                said = (hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest() for _, role, text in held)
                return current, *nothing, [dict(zip(fields, (*t, _fault(t[2]), s))) for t, s in zip(held, said)]

            for key, turn, role, text in _grouped(batches):
                if held and (key != current or len(held) == PART_TURNS or chars > PART_CHARS):
                    whole = whole and key != current
                    yield (current, *_repair(held, costs), None) if whole else part()
                    held, chars = [], 0
                    whole = key != current  # the first conversation may have begun in another task
                current = key
                held.append((turn, role, text))
                chars += len(text)
            if held:
                yield part()

        return _batches(found(), schema)

    scanned = materialize(ordered.mapInArrow(scan, schema).withColumn("part", F.monotonically_increasing_id()), "conversations")
    whole = scanned.where("turns is null").select("id", *COUNTS, "audit", "repaired_sha256")
    return whole.unionByName(_repair_parts(scanned.where("turns is not null").select("id", "part", "turns"), id_type, costs)
                             ).withColumnRenamed("id", id_col)


def _repair_parts(parts: DataFrame, id_type: str, costs: Costs) -> DataFrame:
    """Repair conversations that lie in several parts, numbered in their order."""
    # Which turns say something first is found by hashes over all tasks: no task holds a conversation's texts.
    said = parts.select("id", "part", F.posexplode("turns.said").alias("at", "said")).groupBy("id", "said").agg(
        F.min(F.struct("part", "at")).alias("first"))
    firsts = said.groupBy(F.col("first.part").alias("part")).agg(F.collect_list("first.at").alias("firsts"))
    slim = parts.select("id", "part", "turns.turn", "turns.role", "turns.fault").join(firsts, "part", "left").select(
        "id", "part", "turn", "role", "fault", "firsts")

    decided = StructType.fromDDL("part bigint, counts array<bigint>, edits array<string>")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for _, rows in groupby(_grouped(batches), itemgetter(0)):
                tally, path, waiting = Tally(), EditPath(costs), deque()  # parts with undecided turns: number, turns, edits
                for _, part, turns, roles, faults, new in rows:
                    waiting.append((part, len(turns), []))
                    new = set(new or ())
                    for at, (turn, role, fault) in enumerate(zip(turns, roles, faults)):
                        fault = fault if fault == BLANK or at in new else DUPLICATE
                        tally.add(turn, role[:1], fault)
                        for edits in path.add(role[:1], fault):
                            if len(waiting[0][2]) == waiting[0][1]:
                                done, _, known = waiting.popleft()
                                yield done, None, known
                            waiting[0][2].append(edits)
                *rest, inserts = path.finish()
                for part, size, known in waiting:
                    missing = size - len(known)
                    known, rest = known + rest[:missing], rest[missing:]
                    last = part == waiting[-1][0]
                    yield part, [*tally.counts(), path.cost] if last else None, known + [inserts] * last

        return _batches(found(), decided)

    edits = materialize(slim.repartition("id").sortWithinPartitions("id", "part").mapInArrow(decide, decided), "conversation-edits")
    texts = parts.select("id", "part", "turns.role", "turns.text").join(edits, "part").select(
        "id", "part", "role", "text", "counts", "edits")
    report = StructType.fromDDL(f"id {id_type}, {REPORT}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for key, rows in groupby(_grouped(batches), itemgetter(0)):
                mended, audit = Mended(), []
                for _, _, roles, said, counts, known in rows:
                    mended.write(known, zip(roles, said))
                    audit.append("".join(known))
                yield key, *counts, "".join(audit), mended.digest()

        return _batches(found(), report)

    return texts.repartition("id").sortWithinPartitions("id", "part").mapInArrow(write, report)
