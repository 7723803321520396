"""Conversations as training text in a chat format, with the stretches a model learns to write.

The format is a template (see ``templates``).  Control strings inside roles and texts are escaped, so
they can't open or close a turn, and ``read_turns`` restores them exactly.

Turns are ordered by number, those without one first, and equal numbers by role and text.  A null
role or text is empty, repeated rows are separate turns, rows without a conversation id form one
conversation, and no rows give an empty result.  A conversation is put together in one task, since
its text is one value.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.corpus import sha256_hex
from roadwatch.llm.templates import compile_template

CHAT_TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | label }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n((?:(?!<\|).)*)<\|im_end\|>\n", re.S)


def escape(text: str | None) -> str:
    """Break up control strings: one more backslash after the ``<`` of every ``<|``, ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_label(text: str | None) -> str:
    """Escape a role, which must also stay on one line."""
    return escape((text or "").replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_label(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS = {"escape": escape, "label": escape_label}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a text in the default format."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape_label(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """``(conv_id, formatted, generated)``; ``generated`` has start and end of each learned stretch."""
    compile_template(template, FILTERS)  # reports a faulty template before any task starts

    @F.arrow_udf("struct<formatted:string,generated:array<struct<start:bigint,end:bigint>>>")
    def render(column: pa.Array) -> pa.Array:
        write = compile_template(template, FILTERS)
        found = [write(turns=turns.as_py()) for turns in column]
        place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array([text for text, _ in found], pa.string()),
             pa.array([[dict(zip(("start", "end"), g)) for g in spans] for _, spans in found], pa.list_(place))],
            ["formatted", "generated"])

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (conversations.groupBy("conv_id").agg(turns.alias("turns")).withColumn("found", render("turns"))
            .select("conv_id", "found.formatted", "found.generated"))


def _read_back(formatted: Column, generated: Column) -> Column:
    """Number of turns, all turns as plain text, and the learned text, read from the formatted text."""
    @F.arrow_udf("struct<n_turns:bigint,turns:string,learned:string>")
    def of(texts: pa.Array, spans: pa.Array) -> pa.Array:
        counts, turns, learned = [], [], []
        for text, stretches in zip(texts, spans):
            text = text.as_py()
            found = read_turns(text)
            counts.append(len(found))
            turns.append("".join(f"{role}\n{said}\n" for role, said in found))
            learned.append("".join(unescape(text[s["start"]:s["end"]]) for s in stretches.as_py()))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(turns, pa.string()), pa.array(learned, pa.string())],
                                          ["n_turns", "turns", "learned"])

    return of(formatted, generated)


def format_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the result."""
    found = format_conversations(conversations).withColumn("back", _read_back(F.col("formatted"), F.col("generated")))
    return found.select(
        "conv_id", F.col("back.n_turns").alias("n_turns"), sha256_hex(F.col("back.turns")).alias("turns_sha256"),
        F.length("back.learned").cast("long").alias("loss_chars"), sha256_hex(F.col("back.learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
