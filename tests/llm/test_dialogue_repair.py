"""Repairs are the cheapest of all, against a search over every sequence of edits."""

import hashlib
import itertools
import re

import pytest

from popsynth.llm import dialogue_repair as repair


def every_repair(turns, most_inserts=2):
    """All sequences of edits that give a sound conversation, by (cost, initials)."""
    found = set()

    def go(i, audit, cost, roles, inserts):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.add((cost, audit))
        if inserts < most_inserts:
            for role in "ua":
                go(i, audit + "I", cost + 5, roles + role, inserts + 1)
        if i < len(turns):
            go(i + 1, audit + "D", cost + 2, roles, inserts)
            if turns[i] != "-":
                extra = 5 if turns[i].isupper() else 0
                go(i + 1, audit + "K", cost + extra, roles + turns[i].lower(), inserts)
                for role in "ua":
                    go(i + 1, audit + "R", cost + 1 + extra, roles + role, inserts)

    go(0, "", 0, "", 0)
    return found


def test_edits_are_the_cheapest_and_first_in_ascii():
    for n in range(5):
        for turns in map("".join, itertools.product("suaoUA-" if n < 4 else "suA", repeat=n)):
            cost, audit = min(every_repair(turns))
            assert repair.cheapest_edits(turns) == (audit, cost), turns


def test_a_long_conversation_is_one_of_its_parts():
    assert repair.cheapest_edits("s" + "ua" * 50_000) == ("K" * 100_001, 0)
    edits, cost = repair.cheapest_edits("uua" * 3_000)
    assert (edits, cost) == ("KRRRKK" * 1_500, 4_500)  # two of six turns could go, which costs one more


# Made-up turns: a sound conversation, one with every fault, one without numbers, one without an id.
ROWS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "Hello there."), (2, 0, "user", "Hello there."), (2, 3, "assistant", " \n"), (2, 4, "assistant", "It is"),
        (2, 7, "assistant", "Done!  \n"), (3, None, "user", "A?"), (3, None, "assistant", "B."), (3, None, None, "C."),
        (None, 5, "user", "Alone."), (4, 1, "assistant", None), (5, 1, "user", "x" * 100_000 + "."), (5, 2, "assistant", "漢.")]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(*r, 7, "x") for r in ROWS]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int, edits string")


def test_faults_and_repaired_turns(turns, spark):
    edits = repair.find_edits(turns).cache()
    found = {r.conversation: tuple(r)[1:] for r in edits.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (4, 1, 1, 1, 3, 6, "KDDDK"),
        3: (0, 0, 0, 0, 1, 3, "RKD"),
        None: (0, 0, 0, 0, 0, 2, "D"),
        4: (0, 1, 0, 0, 0, 2, "D"),
        5: (0, 0, 0, 0, 0, 0, "KK"),
    }
    rows = sorted(tuple(r) for r in repair.repair_conversations(turns, edits).collect())
    assert [r for r in rows if r[0] == 2] == [(2, 1, "user", "Hello there."), (2, 2, "assistant", "Done!  \n")]
    assert [r[1:3] for r in rows if r[0] == 3] == [(1, "user"), (2, "assistant")]
    digests = {r.conversation: r.sha256 for r in repair.repaired_digests(turns, edits).collect()}
    assert set(digests) == set(found)
    for key, digest in digests.items():
        lines = "\n".join(f"{r[2]}:{r[3]}" for r in rows if r[0] == key)
        assert digest == hashlib.sha256(lines.encode()).hexdigest()


def test_inserted_turns_are_empty(spark):
    # Made up: deleting the five turns would cost more than one insertion.
    rows = [(1, i, r, f"{i}.") for i, r in enumerate(["system", "user", "assistant", "user"])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = spark.createDataFrame([(1, "KKKKI")], "conversation long, edits string")
    found = sorted(repair.repair_conversations(turns, edits).collect())
    assert [tuple(r)[1:] for r in found][-1] == (5, "assistant", "")


def test_no_turns(turns):
    none = turns.limit(0)
    edits = repair.find_edits(none)
    assert edits.count() == 0
    assert repair.repair_conversations(none, edits).count() == 0
