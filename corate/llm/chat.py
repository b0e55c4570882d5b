"""Chat formatting from a declarative template.

A template says how each role's turns are marked, which roles may follow which,
and whose words a model is trained on. Turns become segments of text, each with
a loss flag, and control strings inside a turn are escaped so that the formatted
text can be read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "start"
#: Every mark begins with one of these; inside a text they follow a backslash, as a backslash does.
CONTROL = r"\\<\[|"


@dataclass(frozen=True)
class Template:
    """Marks before and after a turn by role, the roles that may follow each state, and the roles learned."""

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>\n", "<</SYS>>\n"), "user": ("[INST] ", "[/INST]\n"), "assistant": ("[ANS] ", "</s>\n"),
    })
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    last: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)
    #: Marks of a role that ``marks`` lacks; the escaped role stands between the first two.
    other: tuple[str, str, str] = ("<|", "|>", "<|/|>\n")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, f"([{CONTROL}])", r"\\$1")


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each turn: conv_id, position, role, segments, allowed.

    ``segments`` are (text, loss) in order; joined over the turns of a
    conversation they are its formatted text. The state machine starts at
    ``start`` and moves to each turn's role; ``allowed`` says whether the template
    has that move and, on the last turn, whether a conversation may end there.

    Turns are ordered by ``turn``, null first, and ties by role and text. A null
    role or text is an empty one. Repeated rows are turns of their own, and rows
    with a null ``conv_id`` form one conversation. No turn is dropped.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    before_role, after_role, after = template.other
    before = F.concat(F.lit(before_role), escaped(F.col("role")), F.lit(after_role))
    after = F.lit(after)
    for name, (opening, closing) in template.marks.items():
        before = F.when(F.col("role") == name, F.lit(opening)).otherwise(before)
        after = F.when(F.col("role") == name, F.lit(closing)).otherwise(after)
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    state, came = F.lag("role", 1, START).over(order), F.lit(False)
    for before_it, roles in template.follows.items():
        came = F.when(state == before_it, F.col("role").isin(*roles)).otherwise(came)
    ends = F.lead("role").over(order).isNotNull() | F.col("role").isin(*template.last)
    return rows.select(
        "conv_id", F.row_number().over(order).alias("position"), "role",
        F.array(segment(before, F.lit(False)), segment(escaped(F.col("text")), F.col("role").isin(*template.learned)), segment(after, F.lit(False))).alias("segments"),
        (came & ends).alias("allowed"),
    )


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str, template: Template = Template()) -> list[tuple[str, str]]:
    """The (role, text) turns that a formatted text was made from."""
    text = rf"((?:[^{CONTROL}]+|\\.)*+)"
    before_role, after_role, after = map(re.escape, template.other)
    kinds = [(name, rf"{re.escape(a)}{text}{re.escape(b)}") for name, (a, b) in template.marks.items()]
    pattern = re.compile("|".join([*(k for _, k in kinds), f"{before_role}{text}{after_role}{text}{after}"]), re.DOTALL)
    turns, at = [], 0
    while at < len(formatted):
        m = pattern.match(formatted, at)
        if m is None:
            raise ValueError(f"no turn begins at character {at}")
        i = next(i for i, x in enumerate(m.groups()) if x is not None)
        role, body = (kinds[i][0], m[i + 1]) if i < len(kinds) else (unescaped(m[i + 1]), m[i + 2])
        turns.append((role, unescaped(body)))
        at = m.end()
    return turns


def chat_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What each formatted conversation says when read back, in one row.

    Conversations are read turn after turn from sorted partitions and hashed as
    they pass, so even a very long one takes no more memory than a batch of turns.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None

        def row() -> tuple:
            n, turns, chars, loss, size, allowed = state
            return conv, n, turns.hexdigest(), chars, loss.hexdigest(), size, allowed

        for batch in batches:
            done = []
            for key, segments, allowed in zip(batch.conv_id, batch.segments, batch.allowed, strict=True):
                key = None if pd.isna(key) else int(key)
                if state is None or key != conv:
                    if state is not None:
                        done.append(row())
                    conv, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                text = "".join(s["text"] for s in segments)
                for role, said in read_turns(text, template):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                learned = unescaped("".join(s["text"] for s in segments if s["loss"]))
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
                state[5] &= bool(allowed)
            yield pd.DataFrame(done, columns=columns)
        if state is not None:
            yield pd.DataFrame([row()], columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
    rows = formatted.select(F.col("conv_id").cast("bigint"), "position", "segments", "allowed")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInPandas(
        digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, valid boolean"
    )
