"""Repairing the structure of conversations at the least cost.

A sound conversation opens with at most one system turn and then alternates
between user and assistant, the assistant last; it may be empty.  By the first
letters of its roles it reads ``(s?(ua)+)?``.

*Faults.*  A turn is *blank* without a character other than white space,
*duplicate* if its role and text were seen earlier, and *truncated* if its last
character but white space is none of ``.!?``.  Only the first of these counts.

*Edits.*  Keep (``K``) costs nothing, Rerole (``R``) to user or assistant 1, Delete
(``D``) 2 and Insert (``I``) of a turn without text 5.  Blank and duplicate turns must
be deleted; a truncated turn that stays costs 5 more.  The edits in order are the
audit of a conversation; among the cheapest the one least in ASCII is taken.

*Alignment.*  Turns are aligned to the grammar by Wagner and Fischer's tables, one for
each length of alternating text that could still win.  A table is filled only in the
band that the best cost so far leaves open, as by Ukkonen; then the edits are traced
back and compared.  Long conversations are aligned in blocks of ``BLOCK`` turns, from
every state of the grammar to every other, and the blocks are joined at the cheapest
states, which gives the same audit.  Blocks with equal faults and roles share a result.

Conversations are read as sorted streams, so a task holds no more than some bytes for
each turn, and texts beyond ``IN_MEMORY`` wait in a temporary file of the task until
the edits are known.  Turns are taken by ``turn``, NULL first, then role and text.  NULL
roles and texts count as one space; rows without ``conv_id`` are one conversation.
"""

from __future__ import annotations

import functools
import marshal
from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
LEGAL_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

BLOCK = 32
IN_MEMORY = 8 << 20

# States of the grammar, and the turns still missing after each.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
MISSING = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}

#: Codes of turns: their role's letter, in upper case if truncated; other roles, and turns that must go.
OTHER, OTHER_TRUNCATED, MUST_GO = "o", "O", "x"

AUDIT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
         "audit string, repaired_sha256 string")
TURNS = "conv_id bigint, place bigint, role string, text string"

_NEVER = 1 << 60


def _targets(state: int, length: int) -> Iterator[str]:
    """The texts of this length that the grammar allows from a state on."""
    alternating = "uaua"[NEXT[state] == "a":][:2] * (length // 2 + 1)
    yield alternating[:length]
    if state == START and length:
        yield "s" + alternating[:length - 1]


def _stay(turn: str, target: str) -> int:
    """The cost of a turn in the role that the target asks for."""
    if turn == MUST_GO:
        return _NEVER
    extra = TRUNCATED_COST if turn.isupper() else 0
    return extra if turn.lower() == target else _NEVER if target == "s" else extra + REROLE_COST


def align(turns: str, target: str, at_most: int) -> tuple[int, str] | None:
    """The cheapest edits, least in ASCII, that turn the coded turns into the target; None if they cost more.

    Inserted turns always stand before another turn.
    """
    n, m = len(turns), len(target)
    longer = m - n
    # Edits that need d deletions also need d + longer insertions.
    deletions = (at_most - INSERT_COST * longer) // (DELETE_COST + INSERT_COST)
    if deletions < max(0, -longer):
        return None
    above, width = deletions, deletions + longer + deletions + 1
    # Row i holds the costs from turn i on, at targets i - above and further.
    rows = [[_NEVER] * (width + 1) for _ in range(n + 1)]
    rows[n][above + longer] = 0
    for i in range(n - 1, -1, -1):
        row, below = rows[i], rows[i + 1]
        for at in range(width - 1, -1, -1):
            j = i - above + at
            if 0 <= j <= m:
                cost = below[at - 1] + DELETE_COST if at else _NEVER
                if j < m:
                    cost = min(cost, below[at] + _stay(turns[i], target[j]))
                    if target[j] != "s":
                        cost = min(cost, row[at + 1] + INSERT_COST)
                row[at] = cost
    if not 0 <= above < width or rows[0][above] > at_most:
        return None
    i, j, audit = 0, 0, []
    while i < n:
        at = j - i + above
        left = rows[i][at]
        if at and rows[i + 1][at - 1] + DELETE_COST == left:
            audit.append(DELETE)
            i += 1
        elif target[j] != "s" and rows[i][at + 1] + INSERT_COST == left:
            audit.append(INSERT)
            j += 1
        else:
            audit.append(KEEP if turns[i].lower() == target[j] else REROLE)
            i, j = i + 1, j + 1
    return rows[0][above], "".join(audit)


@functools.lru_cache(maxsize=1 << 16)
def ways_through(turns: str, state: int) -> dict[int, tuple[int, str]]:
    """The best cost and audit from a state before a block of turns to each state after it."""
    best: dict[int, tuple[int, str]] = {}
    staying = len(turns) - turns.count(MUST_GO)
    limit = max(DELETE_COST, INSERT_COST + TRUNCATED_COST + REROLE_COST) * (len(turns) + 2)
    # The likeliest lengths first, so that their costs narrow the later tables.
    for length in sorted(range(2 * len(turns) + 3), key=lambda length: abs(length - staying)):
        for target in _targets(state, length):
            after = AFTER[target[-1]] if target else state
            known = best.get(after, (limit, "~"))
            found = align(turns, target, known[0])
            if found and found < known:
                best[after] = found
    return best


def repair(turns: str) -> tuple[int, str]:
    """The least cost and the audit for the coded turns of a whole conversation."""
    blocks = [turns[at:at + BLOCK] for at in range(0, len(turns), BLOCK)]
    to_go = [{state: missing * INSERT_COST for state, missing in MISSING.items()}]
    for number in range(len(blocks) - 1, -1, -1):
        states = range(4) if number else (START,)
        to_go.append({state: min((cost + to_go[-1][after] for after, (cost, _) in ways_through(blocks[number], state).items()),
                                 default=_NEVER) for state in states})
    state, audit = START, []
    for block, after_block in zip(blocks, to_go[-2::-1]):
        _, edits, state = min((cost + after_block[after], edits, after)
                              for after, (cost, edits) in ways_through(block, state).items())
        audit.append(edits)
    return to_go[-1][START], "".join(audit) + INSERT * MISSING[state]


def apply(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired turns, given the audit and the turns as they were."""
    state = START
    for edit in audit:
        role, text = (ROLES[NEXT[state]], "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit == REROLE:
            role = ROLES[NEXT[state]]
        state = AFTER[role[0]]
        yield role, text


class _Conversation:
    """What is known of one conversation while its turns pass by in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = SpooledTemporaryFile(IN_MEMORY)
        self.codes: list[str] = []
        self.seen: set[bytes] = set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = 0
        self.first = self.last = None
        self.letter = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        marshal.dump((role, text), self.turns)
        if turn is not None and turn != self.last:
            self.distinct += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        letter = role[:1]
        if self.letter is not None and self.letter + letter not in LEGAL_PAIRS:
            self.illegal += 1
        self.letter = letter
        key = blake2b(marshal.dumps((role, text), 0), digest_size=16).digest()
        shown = text.rstrip(WHITE_SPACE)
        fault = ("blank" if not shown else "duplicate" if key in self.seen
                 else "truncated" if shown[-1] not in SENTENCE_ENDS else None)
        self.seen.add(key)
        if fault:
            self.faults[fault] += 1
        code = letter if letter in AFTER else OTHER
        self.codes.append(MUST_GO if fault in ("blank", "duplicate") else code.upper() if fault else code)

    def _read(self) -> Iterator[tuple[str, str]]:
        self.turns.seek(0)
        for _ in self.codes:
            yield marshal.load(self.turns)

    def audited(self) -> Iterator[tuple]:
        cost, audit = repair("".join(self.codes))
        digest = sha256()
        for place, (role, text) in enumerate(apply(audit, self._read())):
            digest.update(f"{'\n' if place else ''}{role}:{text}".encode())
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        yield self.conv_id, gaps, *self.faults.values(), self.illegal, cost, audit, digest.hexdigest()

    def repaired(self) -> Iterator[tuple]:
        _, audit = repair("".join(self.codes))
        for place, (role, text) in enumerate(apply(audit, self._read())):
            yield self.conv_id, place, role, text


#: What an empty conversation gives: no faults, no edits, the digest of no text.
NOTHING = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "",
           "repaired_sha256": sha256().hexdigest()}


def _each(conversations: DataFrame, rows_of: Callable[[_Conversation], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that each conversation gives, read in order from sorted partitions."""
    types = pa.schema([(name, pa.int64() if kind == "bigint" else pa.string())
                       for name, kind in (column.split() for column in schema.split(", "))])

    def ended(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
        current = None
        for batch in batches:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        yield current
                    current = _Conversation(conv_id)
                current.add(*turn)
        if current is not None:
            yield current

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conversation in ended(batches):
            for row in rows_of(conversation):
                rows.append(row)
                size += len(row[-1]) + 100
                if size > IN_MEMORY:
                    yield _batch(rows, types)
                    rows, size = [], 0
        yield _batch(rows, types)

    space = F.lit(" ")
    turns = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                                 F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, schema))


def _batch(rows: list[tuple], types: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, types)], schema=types)


def audit(conversations: DataFrame) -> DataFrame:
    """``AUDIT``: the faults, gaps and edits of every conversation, and the digest of its repaired turns.

    ``gaps`` counts the numbers missing between the first and the last turn, and
    ``illegal`` the neighbouring turns whose roles cannot follow each other.
    """
    return _each(conversations, _Conversation.audited, AUDIT)


def repaired(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns of every conversation after its repair."""
    return _each(conversations, _Conversation.repaired, TURNS)
