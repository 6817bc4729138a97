"""Repaired conversations against all possible edits, and odd conversations made up for the test."""

import functools
import hashlib
import random

from hostlens.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit int"


def _cheapest(turns):
    """The least cost and audit over every sequence of edits, found turn by turn."""
    @functools.cache
    def rest(at, state):
        ways = [(0, "")] if at == len(turns) and not c.MISSING[state] else []
        if at < len(turns):
            cost, audit = rest(at + 1, state)
            ways.append((cost + 2, "D" + audit))
            for target in {"s", "u"} if state == c.START else {c.NEXT[state]}:
                turn = turns[at]
                if turn != "x" and (target != "s" or turn.lower() == "s"):
                    cost, audit = rest(at + 1, c.AFTER[target])
                    kept = turn.lower() == target
                    ways.append((cost + (not kept) + 5 * turn.isupper(), ("K" if kept else "R") + audit))
        if state != c.START or at < len(turns):
            # Two insertions lead back to the same state, so no more than that many are worth trying.
            following = c.AFTER[c.NEXT[state]]
            if at == len(turns):
                if c.MISSING[state]:
                    ways.append((5 * c.MISSING[state], "I" * c.MISSING[state]))
            else:
                ways += inserted(at, following, 1)
        return min(ways, default=(1 << 40, ""))

    def inserted(at, state, so_far):
        ways = []
        target = c.NEXT[state]
        turn = turns[at]
        if turn != "x":
            cost, audit = rest(at + 1, c.AFTER[target])
            kept = turn.lower() == target
            ways.append((5 * so_far + cost + (not kept) + 5 * turn.isupper(), "I" * so_far + ("K" if kept else "R") + audit))
        cost, audit = rest(at + 1, state)
        ways.append((5 * so_far + cost + 2, "I" * so_far + "D" + audit))
        return ways + (inserted(at, c.AFTER[target], so_far + 1) if so_far < 2 else [])

    return rest(0, c.START)


def test_edits_are_the_cheapest_and_least():
    draw = random.Random(7)
    for _ in range(1500):
        turns = "".join(draw.choices("suaoSUAOx", [2, 6, 6, 1, 1, 1, 1, 1, 2], k=draw.randrange(9)))
        assert c.repair(turns) == _cheapest(turns), turns


def test_blocks_join_to_the_same_edits():
    draw = random.Random(8)
    for _ in range(25):
        turns = "".join(draw.choices("suaoSUAx", [1, 8, 8, 1, 1, 1, 1, 2], k=draw.randrange(60, 140)))
        assert c.repair(turns) == _cheapest(turns), turns


def test_faults_and_repairs(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi.\n"),
            (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 1, "user", "Two"), (2, 2, "assistant", "\t \n"),
            (3, None, None, None), (3, None, "user", "Well!"), (3, 5, "tool", "Done."),
            (4, 7, "assistant", "\u00a0"), (None, 2, "user", "No id."), (None, 3, "assistant", "No id.")]
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    got = {r.conv_id: tuple(r)[1:8] for r in c.audit(df).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (1, 0, 0, 0, 0, 0, "KKK"), 2: (0, 1, 1, 1, 2, 8, "DDDD"), 3: (0, 1, 0, 0, 2, 3, "DKR"),
                   4: (0, 0, 0, 1, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    turns = {}
    for r in sorted(c.repaired(df).collect(), key=lambda r: r.place):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns == {1: [r[2:] for r in rows[:3]], 3: [("user", "Well!"), ("assistant", "Done.")],
                     None: [("user", "No id."), ("assistant", "No id.")]}
    digests = {r.conv_id: r.repaired_sha256 for r in c.audit(df).collect()}
    assert digests[3] == hashlib.sha256(b"user:Well!\nassistant:Done.").hexdigest()
    assert digests[2] == digests[4] == c.NOTHING["repaired_sha256"]
    assert c.audit(df.limit(0)).collect() == [] and c.repaired(df.limit(0)).collect() == []


def test_one_very_long_conversation(spark):
    df = spark.range(20000).selectExpr("1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                       "IF(id % 1000 = 7, '', concat(repeat('word ', 100), id, '.')) AS text")
    (row,) = c.audit(df).collect()
    assert (row.blank, row.duplicate, row.illegal) == (20, 0, 0)
    assert (row.cost, row.audit) == _long([i % 1000 == 7 for i in range(20000)])


def _long(blank):
    return c.repair("".join("x" if gone else "ua"[i % 2] for i, gone in enumerate(blank)))
