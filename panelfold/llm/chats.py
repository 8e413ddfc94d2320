"""Chat formatting: turn order checked by a finite-state machine, text with a loss mask from a template.

Everything is made of Spark's own functions.  A conversation becomes a list
of segments (text, whether the model is trained on it); joined, they are the
training text.  Marks of the template that occur inside a turn's text are
escaped by a backslash after their first character, or by one more if there
are some already, so that the turns can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECTED = "rejected"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn, the trained roles, and which role may follow in which state.

    Every mark begins with ``[`` or ``<`` and holds no other of the two.
    """

    turn: str = "[INST]"
    text: str = "[/INST]"
    end: str = "</s>"
    trained: tuple[str, ...] = ("assistant",)
    start: str = "start"
    steps: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "instructed",
            ("start", "user"): "asked",
            ("instructed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    complete: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        marks = (self.turn, self.text, self.end)
        if len(set(marks)) < 3 or not all(re.fullmatch(r"[\[<][^\[<\\]+", m) for m in marks):
            raise ValueError("marks must differ and begin with their only [ or <, without a backslash")

    def _inside(self, backslashes: str, more: str = "") -> str:
        marks = (self.turn, self.text, self.end)
        return "|".join(
            rf"(?<={re.escape(first)}){backslashes}(?={more}(?:{'|'.join(re.escape(m[1:]) for m in marks if m[0] == first)}))"
            for first in sorted({m[0] for m in marks})
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._inside(r"\\*")), F.lit(r"$0\\"))

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._inside(r"\\", r"\\*")), F.lit(""))


def format_chats(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``segments``, ``formatted`` text, and the machine's last ``state``.

    Turns follow each other by turn number, then role and text, null first;
    repeated rows stay.  A null role or text is empty.  ``state`` is
    ``rejected`` once a role came out of turn; the text is formatted all the
    same, and the caller decides what to train on.  Other columns are left
    out.  A conversation becomes one string, so its length is bounded by what
    a Spark string can hold.
    """
    turns = df.groupBy(F.col(conversation)).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col(turn).alias("turn"),
                    F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    steps = F.create_map(*[F.lit(x) for (at, by), to in template.steps.items() for x in (f"{at} {by}", to)])
    state = F.aggregate(
        "turns",
        F.lit(template.start),
        lambda at, t: F.coalesce(F.try_element_at(steps, F.concat_ws(" ", at, t["role"])), F.lit(REJECTED)),
    )

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.turn), template.escape(t["role"]), F.lit(template.text))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(template.escape(t["text"]).alias("text"), t["role"].isin(*template.trained).alias("loss")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
        )

    listed = turns.select(
        conversation, F.flatten(F.transform("turns", segments)).alias("segments"), state.alias("state")
    )
    return listed.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    marks = [re.escape(m) for m in (template.turn, template.text, template.end)]
    turn = F.lit(f"(?s){marks[0]}(.*?){marks[1]}(.*?){marks[2]}")
    pairs = F.arrays_zip(
        F.regexp_extract_all(formatted, turn, F.lit(1)).alias("role"),
        F.regexp_extract_all(formatted, turn, F.lit(2)).alias("text"),
    )
    return F.transform(
        pairs,
        lambda t: F.struct(template.unescape(t["role"]).alias("role"), template.unescape(t["text"]).alias("text")),
    )


def trained_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(
        F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), ""
    )
