"""Conversations as single training texts with marked turns, attachments and a loss mask.

A turn is a list of typed parts. A visitor flattens them in order: text stays text, and every
image, audio clip and document becomes a numbered placeholder with a record of what it stands
for and how many tokens it expands to. Turns stand between ``<turn:role>`` and ``</turn>``.
Text that looks like such a mark gets a backslash after its ``<``, which reading takes away.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARK = r"(?=/turn|turn:|image:|audio:|document:|attachment:)"
_PLAIN, _ESCAPED = re.compile(rf"<(\\*){_MARK}"), re.compile(rf"<\\(\\*){_MARK}")
_TURN = re.compile(r"<turn:([^<>]*)>(.*?)</turn>", re.DOTALL)

PARTS = ("array<struct<kind: string, text: string, uri: string, width: int, height: int, "
         "seconds: double, pages: int>>")
FORMATTED = ("n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>, "
             "attachments array<struct<number: int, turn: int, kind: string, uri: string, "
             "tokens: long>>, attachment_tokens long")


class Expansion(NamedTuple):
    """How many tokens attachments expand to. One of unknown size counts as one unit."""

    patch_pixels: int = 28
    audio_tokens_a_second: float = 25.0
    tokens_a_page: int = 1024


def escape(text: str) -> str:
    """Mark everything in a text that looks like a mark of the template."""
    return _PLAIN.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


class PartVisitor:
    """Collects the flat text of a conversation's parts and the attachments in it."""

    def __init__(self, expansion: Expansion):
        self.expansion, self.attachments, self.turn = expansion, [], 0

    def flatten(self, parts: list[dict]) -> str:
        out, plain = [], []
        for part in parts:
            kind = part["kind"] or "text"
            if kind == "text":
                plain.append(part["text"] or "")
                continue
            out += [escape("".join(plain)), getattr(self, f"visit_{kind}", self.visit_other)(part)]
            plain = []
        return "".join([*out, escape("".join(plain))])

    def visit_image(self, part: dict) -> str:
        across, down = (math.ceil((part[side] or 1) / self.expansion.patch_pixels)
                        for side in ("width", "height"))
        return self._attach("image", part, across * down)

    def visit_audio(self, part: dict) -> str:
        return self._attach("audio", part, math.ceil(
            (part["seconds"] or 1) * self.expansion.audio_tokens_a_second))

    def visit_document(self, part: dict) -> str:
        return self._attach("document", part, (part["pages"] or 1) * self.expansion.tokens_a_page)

    def visit_other(self, part: dict) -> str:
        """A kind without a rule of its own keeps its name in the record, and counts as one token."""
        return self._attach(part["kind"], part, 1, "attachment")

    def _attach(self, kind: str, part: dict, tokens: int, mark: str | None = None) -> str:
        number = len(self.attachments)
        self.attachments.append({"number": number, "turn": self.turn, "kind": kind,
                                 "uri": part["uri"], "tokens": tokens})
        return f"<{mark or kind}:{number}>"


def format_turns(turns: list[dict], expansion: Expansion = Expansion()) -> dict:
    """One conversation from its turns ``(role, parts)``; the loss covers what assistants say."""
    visitor, pieces, spans, at = PartVisitor(expansion), [], [], 0
    for number, turn in enumerate(turns):
        visitor.turn = number
        role = re.sub(r"[<>]", "_", turn["role"] or "")
        opening, body = f"<turn:{role}>", visitor.flatten(turn["parts"] or [])
        if role == "assistant":
            spans.append({"start": at + len(opening), "end": at + len(opening) + len(body)})
        pieces += [opening, body, "</turn>"]
        at += len(opening) + len(body) + len("</turn>")
    return {"n_turns": len(turns), "formatted": "".join(pieces), "loss_spans": spans,
            "attachments": visitor.attachments,
            "attachment_tokens": sum(x["tokens"] for x in visitor.attachments)}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation, placeholders included."""
    return [(role, unescape(body)) for role, body in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, expansion: Expansion = Expansion()) -> DataFrame:
    """One row per conversation of ``turns (conv_id, turn, role, text or parts)``.

    ``parts`` has the type ``PARTS``; ``text`` alone is one text part. Turns go by ``turn``, those
    without a number last, and ties by role and content; repeated rows are turns of their own. A
    null text is empty, a null role is nameless, and ``<`` or ``>`` in a role become ``_``. A null
    conv_id is a conversation like any other. Returns ``conv_id``, the text with its marks, the
    spans under the loss mask in code points, and the attachments with their token counts. As a
    conversation is one training text, one task holds all of its turns.
    """
    if "parts" not in turns.columns:
        part = F.struct(F.lit("text").alias("kind"), F.col("text").cast("string").alias("text"))
        nothing = [F.lit(None).cast(t).alias(n) for n, t in (
            ("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
        turns = turns.withColumn("parts", F.array(F.struct(part["kind"].alias("kind"),
                                                           part["text"].alias("text"), *nothing)))
    order = F.struct(F.col("turn").isNull().alias("last"), "turn", "role",
                     F.col("parts").cast(PARTS).alias("parts"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(order)).alias("turns"))
    key = grouped.schema["conv_id"].dataType.simpleString()

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                done = [format_turns(x.as_py(), expansion) for x in part["turns"]]
                yield pa.RecordBatch.from_arrays(
                    [part["conv_id"], *(pa.array([x[f.name] for x in done], f.type) for f in _TYPES)],
                    ["conv_id", *_TYPES.names])

    return grouped.mapInArrow(assemble, f"conv_id {key}, {FORMATTED}")


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ATTACHMENT = pa.struct([("number", pa.int32()), ("turn", pa.int32()), ("kind", pa.string()),
                         ("uri", pa.string()), ("tokens", pa.int64())])
_TYPES = pa.schema([("n_turns", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(_SPAN)),
                    ("attachments", pa.list_(_ATTACHMENT)), ("attachment_tokens", pa.int64())])
