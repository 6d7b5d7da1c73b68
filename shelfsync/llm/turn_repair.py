"""Repair the structure of conversations with the cheapest edits that make their roles follow a grammar.

A generalised LR parser reads the roles. Besides keeping a turn it may delete it, give it another role or insert
turns before it, each at a price. All alternatives advance together as stacks that share their lower parts. In this
grammar the top of a stack decides what may follow, so of two stacks with equal tops only the cheaper one
goes on, and of equally cheap ones that with the smaller audit trail. The parser keeps a handful of
stacks, however long the conversation.

Turns meet in order inside sorted partitions and stream through. Of a conversation, memory holds one digest
and one letter per turn, never its texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules of the role grammar: small letters are initials of roles. A system turn may come first, then questions and answers.
GRAMMAR = (("C", ""), ("C", "T"), ("C", "sT"), ("T", "ua"), ("T", "Tua"))
ROLES = {"u": "user", "a": "assistant"}  # what a turn can be made to, or inserted as
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
SPACE = "\x20\x09-\x0D"
LAST = re.compile(f"([^{SPACE}])[{SPACE}]*\\Z")
FOLLOWS = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")


class Automaton:
    """The LR automaton of a grammar whose first rule names the start symbol."""

    def __init__(self, grammar: tuple[tuple[str, str], ...] = GRAMMAR):
        self.grammar, self.moves, self.finished, self.accepts = grammar, [], [], []
        start = grammar[0][0]
        states = [self._close({(r, 0) for r, (left, _) in enumerate(grammar) if left == start})]
        for items in states:
            ahead: dict[str, set] = {}
            for rule, dot in items:
                if dot < len(grammar[rule][1]):
                    ahead.setdefault(grammar[rule][1][dot], set()).add((rule, dot + 1))
            moves = {}
            for symbol, moved in sorted(ahead.items()):
                closed = self._close(moved)
                if closed not in states:
                    states.append(closed)
                moves[symbol] = states.index(closed)
            complete = [rule for rule, dot in sorted(items) if dot == len(grammar[rule][1])]
            self.moves.append(moves)
            self.accepts.append(any(grammar[rule][0] == start for rule in complete))
            self.finished.append([grammar[rule] for rule in complete if grammar[rule][0] != start])

    def _close(self, items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        todo = list(items)
        for rule, dot in todo:
            following = self.grammar[rule][1][dot:dot + 1]
            todo += [item for r, (left, _) in enumerate(self.grammar) if left == following and (item := (r, 0)) not in todo]
        return frozenset(todo)

    def shift(self, stack: tuple, symbol: str) -> Iterator[tuple]:
        """The stacks after ``symbol``, finished rules replaced. A stack is its top state and the stack below."""
        if symbol not in self.moves[stack[0]]:
            return
        tops = [(self.moves[stack[0]][symbol], stack)]
        for top in tops:
            for left, right in self.finished[top[0]]:
                below = top
                for _ in right:
                    below = below[1]
                tops.append((self.moves[below[0]][left], below))
            if self.moves[top[0]] or self.accepts[top[0]]:
                yield top


class Parser:
    """Reads one conversation turn by turn and keeps, for each top of a stack, the cheapest edits that lead to it.

    Audit trails are compared without writing them out. After each turn all trails hold equally many letters other than
    I, and end in one, so none begins another and their order never changes again. ``order`` keeps it; what
    was inserted since comes after it.
    """

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        # Top state: ((cost, order, letters since), stack, trail); a trail links (letter, role) pairs backwards.
        self.paths = {0: ((0, 0, ""), (0, None), None)}
        self._insert()

    def _take(self, into: dict, key: tuple, stack: tuple, trail: tuple | None) -> bool:
        if stack[0] in into and into[stack[0]][0] <= key:
            return False
        into[stack[0]] = (key, stack, trail)
        return True

    def _insert(self) -> None:
        todo = list(self.paths.values())
        for (cost, order, since), stack, trail in todo:
            for role in ROLES:
                for top in self.automaton.shift(stack, role):
                    if self._take(self.paths, (cost + INSERT, order, since + "I"), top, (trail, "I", role)):
                        todo.append(self.paths[top[0]])

    def read(self, role: str, must_go: bool, truncated: bool) -> None:
        """Take in the next turn by its role's initial."""
        after: dict = {}
        extra = TRUNCATED if truncated else 0
        for (cost, order, since), stack, trail in self.paths.values():
            self._take(after, (cost + DELETE, order, since + "D"), stack, (trail, "D", "-"))
            if must_go:
                continue
            for top in self.automaton.shift(stack, role) if role.islower() else ():
                self._take(after, (cost + extra, order, since + "K"), top, (trail, "K", role))
            for other in ROLES:
                for top in self.automaton.shift(stack, other):
                    self._take(after, (cost + REROLE + extra, order, since + "R"), top, (trail, "R", other))
        ranks = {trail: rank for rank, trail in enumerate(sorted({key[1:] for key, _, _ in after.values()}))}
        self.paths = {top: ((key[0], ranks[key[1:]], ""), stack, trail) for top, (key, stack, trail) in after.items()}
        self._insert()

    def result(self) -> tuple[int, str, str]:
        """The least cost, the edits' initials in order, and the role initial that each edit leaves (``-``: none)."""
        key, _, trail = min((p for top, p in self.paths.items() if self.automaton.accepts[top]), key=lambda p: p[0])
        letters, roles = [], []
        while trail:
            trail, letter, role = trail
            letters.append(letter)
            roles.append(role)
        return key[0], "".join(reversed(letters)), "".join(reversed(roles))


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _tables(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000, chars: int = 10_000_000) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most ``size`` rows and about ``chars`` characters."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= size or length >= chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


PLAN = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", *FAULTS, "illegal", "cost")],
                  ("audit", pa.string()), ("roles", pa.string())])


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and how to repair it.

    Turns are read by turn number, null first; equal numbers by role and text. A null role or text counts as one space,
    and rows without ``conv_id`` form one conversation. The first fault of a turn counts: ``blank``, ``duplicate`` (role and
    text seen earlier in the conversation) or ``truncated`` (no closing mark at its end). ``gaps`` are missing turn numbers
    between the first and the last, ``illegal`` the neighbours whose roles can't follow each other. ``audit`` has the
    initials of the cheapest edits in order: Keep, Delete (a must for blank and duplicate turns), Rerole and Insert;
    ``roles`` has the role initial after each edit. Ids in ``conversations`` without any turn get zeros and empty texts.
    """
    rows = _clean(turns).withColumn("given", F.lit(True))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("given", F.lit(False)), allowMissingColumns=True)

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        automaton, parser, conv = Automaton(), None, None
        for key, turn, role, text, given in _turns(batches):
            if parser is None or key != conv:
                if parser:
                    yield conv, last - first + 1 - numbers if numbers else 0, *counts, *parser.result()
                parser, conv, seen, counts = Parser(automaton), key, set(), [0, 0, 0, 0]
                numbers, first, last, before = 0, None, None, None
            if not given:
                continue
            if turn is not None and turn != last:
                numbers, first, last = numbers + 1, turn if first is None else first, turn
            end, said = LAST.search(text), hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
            fault = 0 if not end else 1 if said in seen else 2 if end[1] not in ".!?" else 3
            seen.add(said)
            if fault < 3:
                counts[fault] += 1
            initial = role[:1]
            if before is not None and before + initial not in FOLLOWS:
                counts[3] += 1
            before = initial
            parser.read(initial, fault < 2, fault == 2)
        if parser:
            yield conv, last - first + 1 - numbers if numbers else 0, *counts, *parser.result()

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(lambda batches: _tables(plans(batches), PLAN), ", ".join(
                f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in PLAN)))


REPAIRED = pa.schema([("conv_id", pa.int64()), ("seq", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns, ``conv_id``, ``seq`` (0, 1, … in order), ``role`` and ``text``; inserted turns have an empty text.

    ``plans`` comes from ``plan_repairs`` over the same ``turns``. Partitions hold whole conversations in order.
    """
    rows = _clean(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), F.lit(None).cast("string").alias("roles"),
                                "turn", "role", "text")
    rows = rows.unionByName(plans.select("conv_id", "audit", "roles"), allowMissingColumns=True)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv, edits, seq = None, iter(()), 0

        def inserted() -> Iterator[tuple]:
            """Turns to insert up to the next edit of a given turn, which ``step`` then holds."""
            nonlocal seq, step
            for step in edits:
                if step[0] != "I":
                    return
                yield conv, seq, ROLES[step[1]], ""
                seq += 1

        step = None
        for key, audit, roles, _, role, text in _turns(batches):
            if audit is not None:  # the plan comes before its turns
                yield from inserted()
                conv, edits, seq = key, iter(zip(audit, roles)), 0
                continue
            yield from inserted()
            if step[0] != "D":
                yield conv, seq, role if step[0] == "K" else ROLES[step[1]], text
                seq += 1
        yield from inserted()

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .mapInArrow(lambda batches: _tables(repaired(batches), REPAIRED), "conv_id long, seq long, role string, text string"))


def _clean(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def digest_turns(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each conversation's ``role:text`` lines. ``repaired`` comes straight from ``apply_repairs``."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv = digest = None
        for key, seq, role, text in _turns(batches):
            if seq == 0:
                if digest:
                    yield conv, digest.hexdigest()
                conv, digest = key, hashlib.sha256()
            digest.update(f"{chr(10) if seq else ''}{role}:{text}".encode())
        if digest:
            yield conv, digest.hexdigest()

    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    return repaired.mapInArrow(lambda batches: _tables(digests(batches), schema), "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The plan of each conversation and a digest of its repaired turns; ``conversations`` as in ``plan_repairs``."""
    plans = plan_repairs(turns, conversations).checkpoint()
    digests = digest_turns(apply_repairs(turns, plans)).withColumnRenamed("conv_id", "of")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        *[c for c in plans.columns if c != "roles"],
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
