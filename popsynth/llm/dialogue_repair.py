"""Repair of conversation structure at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn.  Turns can be kept, given another role or
deleted, and empty turns can be inserted; the cheapest edits that give a sound
conversation are found by dynamic programming over (turn, what came before).

The least cost of the rest of a conversation, for each state, is worked out
from the end.  Only every k-th of these vectors is stored, k being the square
root of the length.  The walk forward recomputes one block of vectors at a
time and writes down the edits; among edits of equal cost it takes the one
whose initial comes first in ASCII, so the result is unique.

Texts are never gathered.  A first pass over the turns, sorted by
conversation, keeps one byte for each; the edits then travel ahead of the
turns in a second sorted pass, which applies them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: States: nothing yet, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What must come next, and the state after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: The states after a kept turn, by its role's initial.
AFTER = {(START, "s"): SYSTEM, **{(s, role[0]): to for s, (role, to) in NEXT.items()}}
NEVER = 1 << 60

#: One byte per turn: the role's initial in lower case, in upper case if the
#: text is truncated, or a mark for a turn that must go.
MUST_GO, OTHER_ROLE = "-", "o"


def _options(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the edit's initial, its cost and the state after it."""
    yield "D", DELETE, state
    if turn != MUST_GO:
        extra = TRUNCATED if turn.isupper() else 0
        kept = AFTER.get((state, turn.lower()))
        if kept is not None:
            yield "K", KEEP + extra, kept
        yield "R", REROLE + extra, NEXT[state][1]


OPTIONS = {t: [list(_options(t, s)) for s in range(4)] for t in "-suaoSUAO"}


def _with_inserts(costs: list[int]) -> list[int]:
    """Let empty turns be inserted before what ``costs`` stand for; two always suffice."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[s][1]]) for s, c in enumerate(costs)]
    return costs


def _before(turn: str, costs: list[int]) -> list[int]:
    """The least costs before a turn, from those after it."""
    return _with_inserts([min(c + costs[to] for _, c, to in options) for options in OPTIONS[turn]])


def cheapest_edits(turns: str) -> tuple[str, int]:
    """The initials of the cheapest edits of a conversation, and their cost."""
    n, step = len(turns), isqrt(len(turns)) + 1
    costs = end = _with_inserts([0, NEVER, NEVER, 0])
    stored = {n: end}
    for i in reversed(range(n)):
        costs = _before(turns[i], costs)
        if i % step == 0:
            stored[i] = costs
    audit, state = [], START
    for first in range(0, n + 1, step):
        last = min(first + step, n)
        block = [stored[last]]  # the vectors of this block, from its end
        for i in reversed(range(first, last)):
            block.append(_before(turns[i], block[-1]))
        for i in range(first, last if last < n else n + 1):
            here = block[last - i]
            while True:
                options = [("I", INSERT + here[NEXT[state][1]], NEXT[state][1])]
                if i < n:
                    after = block[last - i - 1]
                    options += ((e, c + after[to], to) for e, c, to in OPTIONS[turns[i]][state])
                tight = [o for o in options if o[1] == here[state]]
                if not tight:  # the end, in a state that may end
                    break
                edit, _, state = min(tight)
                audit.append(edit)
                if edit != "I":
                    break
        if last == n:
            break
    return "".join(audit), stored[0][START]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from batch.slice(at, 1000).to_pylist()


def _in_lists(made: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches."""
    held = []
    for row in made:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _normal(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    return turns.select(turns[conversation].cast("bigint").alias("conversation"), turns[turn].cast("bigint").alias("turn"),
                        F.coalesce(turns[role], F.lit("")).alias("role"), F.coalesce(turns[text], F.lit("")).alias("text"))


def find_edits(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
               text: str = "text") -> DataFrame:
    """The faults of each conversation and its cheapest edits.

    Returns ``conversation``; ``gaps``, the missing turn numbers; the counts
    ``blank``, ``duplicate`` and ``truncated`` of turns by their first fault
    (no text; role and text seen earlier; text that does not end in ``.``,
    ``!`` or ``?``); ``illegal``, the neighbours whose roles may not follow one
    another; ``cost``; and ``edits``, one initial per edit: Keep, Rerole,
    Delete, Insert.

    Turns go by number, nulls first, then by role and text.  A null role or
    text is empty.  Rows without a conversation are one conversation.  An
    empty table gives an empty result, and other columns are ignored.
    """
    rows = _normal(turns, conversation, turn, role, text).repartition("conversation")
    seen = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = (F.when(last == "", "blank").when(F.row_number().over(seen) > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    rows = (rows.withColumn("fault", fault).sortWithinPartitions("conversation", "turn", "role", "text")
            .select("conversation", "turn", F.substring("role", 1, 1).alias("initial"), "fault"))
    kinds = dict.fromkeys(("conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64())
    schema = pa.schema([*kinds.items(), ("edits", pa.string())])

    def conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        now = codes = None

        def found() -> tuple:
            edits, cost = cheapest_edits(codes.decode())
            gaps = high - low + 1 - numbers if numbers else 0
            return now, gaps, *faults.values(), illegal, cost, edits

        for r in _rows(batches):
            if codes is None or r["conversation"] != now:
                if codes is not None:
                    yield found()
                now, codes, illegal, before = r["conversation"], bytearray(), 0, None
                faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
                low = high = None
                numbers = 0
            number, initial = r["turn"], r["initial"]
            if number is not None and number != high:
                low, high, numbers = number if low is None else low, number, numbers + 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            code = initial if initial in ("s", "u", "a") else OTHER_ROLE
            if r["fault"]:
                faults[r["fault"]] += 1
                code = code.upper() if r["fault"] == "truncated" else MUST_GO
            codes += code.encode()
        if codes is not None:
            yield found()

    return rows.mapInArrow(lambda batches: _in_lists(conversations(batches), schema),
                           "conversation bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                           "illegal bigint, cost bigint, edits string")


def _led_by_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The sorted turns of each conversation, behind one row with its edits."""
    lead = edits.select("conversation", F.lit(0).alias("place"), F.lit(None).cast("bigint").alias("turn"),
                        F.lit("").alias("role"), F.col("edits").alias("text"))
    rows = turns.select("conversation", F.lit(1).alias("place"), "turn", "role", "text").union(lead)
    return (rows.repartition("conversation").sortWithinPartitions("conversation", "place", "turn", "role", "text")
            .select("conversation", "place", "role", "text"))


def _repaired(rows: Iterable[dict]) -> Iterator[tuple[int | None, int, str | None, str | None]]:
    """Conversation, position, role and text of each repaired turn; position 0 opens a conversation."""
    def inserted():
        nonlocal state, position, at
        while edits[at:at + 1] == "I":
            role, state = NEXT[state]
            position, at = position + 1, at + 1
            yield now, position, role, ""

    edits, at, now, state, position = "", 0, None, START, 0
    for r in rows:
        if r["place"] == 0:
            now, edits, at, state, position = r["conversation"], r["text"], 0, START, 0
            yield now, 0, None, None
            yield from inserted()
            continue
        edit, at = edits[at], at + 1
        if edit != "D":
            if edit == "R":
                role, state = NEXT[state]
            else:
                role, state = r["role"], AFTER[state, r["role"][0]]
            position += 1
            yield now, position, role, r["text"]
        yield from inserted()


def repair_conversations(turns: DataFrame, edits: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """The turns after the edits that ``find_edits`` gave for the same rows.

    Returns ``conversation``, ``position`` (from 1), ``role`` and ``text``.  A
    conversation of which nothing stays has no rows.
    """
    schema = pa.schema([("conversation", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _led_by_edits(_normal(turns, conversation, turn, role, text), edits).mapInArrow(
        lambda batches: _in_lists((x for x in _repaired(_rows(batches)) if x[1]), schema),
        "conversation bigint, position bigint, role string, text string")


def repaired_digests(turns: DataFrame, edits: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                     role: str = "role", text: str = "text") -> DataFrame:
    """``conversation`` and ``sha256`` of its repaired turns, written ``role:text`` on lines of their own."""
    schema = pa.schema([("conversation", pa.int64()), ("sha256", pa.string())])

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        digest = now = None
        for key, position, who, words in _repaired(_rows(batches)):
            if position == 0:
                if digest:
                    yield now, digest.hexdigest()
                now, digest = key, hashlib.sha256()
            else:
                digest.update(f"{chr(10) if position > 1 else ''}{who}:{words}".encode())
        if digest:
            yield now, digest.hexdigest()

    return _led_by_edits(_normal(turns, conversation, turn, role, text), edits).mapInArrow(
        lambda batches: _in_lists(digests(batches), schema), "conversation bigint, sha256 string")
