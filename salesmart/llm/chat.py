"""Formats conversations for training from a declarative template.

A small state machine over the roles checks the order of turns.  Each turn becomes three segments
(opening mark, text, closing mark), of which only texts of trained roles count towards the loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around turns, roles whose texts are trained on, and which role may follow which."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    # "" is the state before the first turn.
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })
    final: frozenset[str] = frozenset({"assistant"})


CHATML = Template()


def escape(text: str) -> str:
    """The text without ``<|``, which begins every mark; ``unescape`` restores it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def first_fault(roles: list[str], template: Template = CHATML) -> int | None:
    """Index of the first turn that may not stand where it does; the number of turns if one is missing at the end."""
    state = ""
    for i, role in enumerate(roles):
        if role not in template.follows.get(state, ()):
            return i
        state = role
    return None if state in template.final else len(roles)


def segments(turns: list[tuple[str, str]], template: Template = CHATML) -> list[tuple[str, bool]]:
    """(text, counts towards the loss) for the parts of a conversation, in order."""
    found = []
    for role, text in turns:
        name = escape(role).replace("\n", "\\\n")
        found += [(template.start + name + template.after_role, False), (escape(text), role in template.trained), (template.end, False)]
    return found


def read_back(formatted: str, template: Template = CHATML) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turn = re.compile(
        re.escape(template.start) + r"((?:[^\\\n]|\\.)*+)" + re.escape(template.after_role) + r"((?:[^\\<]|\\.|<(?!\|))*+)" + re.escape(template.end), re.DOTALL
    )
    return [(unescape(m[1]), unescape(m[2])) for m in turn.finditer(formatted)]


FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start:int,end:int>>, fault int"


def format_conversations(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``loss_spans`` marks, in characters of ``formatted``, what counts towards the loss; ``fault`` is
    the first turn out of order, NULL if there is none.  Faulty conversations are formatted as they
    are.  NULL roles and texts count as empty, turns with one number are ordered by role and text,
    and repeated rows are separate turns.  A conversation is one training example and fits in a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_formatted(row, template) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([
        ("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("fault", pa.int32())
    ])
    return whole.mapInArrow(run, FORMATTED)


def _formatted(row: dict, template: Template) -> dict:
    turns = [(t["role"], t["text"]) for t in row["turns"]]
    at, spans, parts = 0, [], segments(turns, template)
    for text, trained in parts:
        if trained and text:
            spans.append({"start": at, "end": at + len(text)})
        at += len(text)
    return {"conv_id": row["conv_id"], "formatted": "".join(t for t, _ in parts), "loss_spans": spans, "fault": first_fault([r for r, _ in turns], template)}
