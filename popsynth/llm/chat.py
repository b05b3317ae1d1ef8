"""Chat rendering from every speaker's point of view.

A dialogue of several speakers gives one training text for each of them: that
speaker's turns are the assistant's, and the others are users who go by their
names.  Only what the assistant says is to be learned, so each text comes with
the character spans of those turns.

Long dialogues are rendered in sections of consecutive turns.  The sections of
one perspective, joined in order, are the whole text.  No task holds more than
a section, however long a dialogue is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Speakers that set the scene; they keep their role and have no perspective.
NARRATORS = ("system",)


def harmless(said: str | None) -> str:
    """Words or names without turn marks: one in them is parted by a space, so it ends or forges no turn."""
    return (said or "").replace("<|im_", "<| im_")


def render(turns: Iterable[tuple[str | None, str | None]], speaker: str,
           narrators: tuple[str, ...] = NARRATORS) -> tuple[str, list[tuple[int, int]]]:
    """The text of (speaker, words) turns as ``speaker`` sees them, and the spans to learn.

    A span covers the speaker's words and the mark that ends the turn.  Turn
    marks in words and names are made harmless, and a name stays on its line.
    """
    parts, spans, at = [], [], 0
    for name, words in turns:
        if name == speaker:
            head = f"{OPEN}assistant\n"
        elif name in narrators:
            head = f"{OPEN}{name}\n"
        else:
            head = f"{OPEN}user name={' '.join(harmless(name).split()) or 'unknown'}\n"
        body = harmless(words) + CLOSE
        if name == speaker:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body
        at += len(head) + len(body)
    return "".join(parts), spans


def render_perspectives(turns: DataFrame, section_turns: int = 256, conversation: str = "conv_id",
                        turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """Render each dialogue once for every speaker in it.

    Returns ``conversation``, ``speaker``, ``section`` (turn number divided by
    ``section_turns``), ``text`` and ``learned`` (spans of characters in that
    text).  Turns with equal numbers are ordered by speaker and text; exactly
    repeated rows count once.  Turns without a number come first.  A turn
    without a speaker is an unknown user's, a null text is empty, and a
    dialogue of narrators alone has no perspective.  Rows without a
    conversation are left out: nothing says which turns belong together.
    """
    rows = (turns.where(turns[conversation].isNotNull())
            .select(turns[conversation].alias("conversation"), turns[turn].cast("bigint").alias("turn"),
                    turns[speaker].alias("speaker"), turns[text].alias("text")).distinct())
    section = F.coalesce(F.floor(F.col("turn") / section_turns), F.lit(-1)).alias("section")
    sections = (rows.groupBy("conversation", section)
                .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")))
    speakers = (rows.where(rows["speaker"].isNotNull() & ~rows["speaker"].isin(*NARRATORS))
                .select("conversation", "speaker").distinct())
    views = sections.join(speakers, "conversation").select("conversation", "speaker", "section", "turns")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [render(((t["speaker"], t["text"]) for t in said), who)
                    for said, who in zip(batch.column("turns").to_pylist(), batch.column("speaker").to_pylist())]
            spans = [[{"start": a, "end": b} for a, b in own] for _, own in made]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conversation", "speaker", "section")),
                 pa.array([x for x, _ in made], pa.string()), pa.array(spans, kind)],
                names=["conversation", "speaker", "section", "text", "learned"])

    kind = views.schema["conversation"].dataType.simpleString()
    return views.mapInArrow(run, f"conversation {kind}, speaker string, section bigint, text string, "
                                 "learned array<struct<start: bigint, end: bigint>>")
