"""Format conversations with any chat template and find what each turn became.

The template is a black box: a function from turns to one text.  It is run on the first
turn, the first two, and so on.  What each run adds to the one before is that turn's span;
a run that doesn't begin with the one before has rewritten history, which makes spans
and loss masks meaningless and is reported.  Where a turn's own text lies in its span shows
when two other texts stand in its place: what they share is the template's.

Texts may contain the template's control strings.  They are escaped before formatting and
restored when a formatted text is read back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.blocks import text_blocks

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]

_START, _END = "<|im_start|>", "<|im_end|>"
_FORMATTED = (
    "conv_id bigint, formatted string, turn_spans array<struct<start:int,end:int>>, "
    "loss_spans array<struct<start:int,end:int>>, rewritten_at int"
)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: start mark, role, line end, text, end mark, line end."""
    return "".join(f"{_START}{role}\n{text}{_END}\n" for role, text in turns)


def escape(text: str) -> str:
    r"""Put a backslash into everything that looks like a control string: ``<|`` becomes ``<\|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def turns_of(formatted: str) -> list[Turn]:
    """Roles and texts that the default template was given, before escaping."""
    turns = []
    for part in formatted.split(_START)[1:]:
        role, _, rest = part.partition("\n")
        turns.append((_unescape_role(role), unescape(rest.removesuffix(f"{_END}\n"))))
    return turns


def locate_turns(turns: list[Turn], template: Template, loss_role: str):
    """The formatted turns, each turn's span, the spans of texts with loss, and where history changed."""
    before, spans, loss = "", [], []
    for k, (role, text) in enumerate(turns):
        now = template(turns[: k + 1])
        if not now.startswith(before):
            return template(turns), None, None, k
        spans.append({"start": len(before), "end": len(now)})
        if role == loss_role:
            # The two stand-ins differ in their only letter, so all they share is the template's.
            probes = [template([*turns[:k], (role, letter)]) for letter in "ab"]
            head = len(commonprefix(probes))
            end = len(now) - (len(probes[0]) - head - 1)
            if now[head:end] != text:
                raise ValueError("the template changes the texts of turns, so their loss can't be masked")
            loss.append({"start": head, "end": end})
        before = now
    return before, spans, loss, None


def format_conversations(
    conversations: DataFrame, template: Template = marked_turns, loss_role: str = "assistant"
) -> DataFrame:
    """One row per ``conv_id`` of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``formatted`` is the whole conversation.  ``turn_spans`` and ``loss_spans`` give positions in it,
    in code points: of each turn, and of each text of ``loss_role``.  Both are null when the
    template rewrites history; ``rewritten_at`` is then the number of the turn, from 0, that changed it.
    Turns are ordered by ``turn``, missing numbers last, then by role and text; repeated rows are
    repeated turns.  A null role or text counts as empty.  Rows without ``conv_id`` form one conversation.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    # A conversation becomes one text, so its turns have to meet in one row.
    grouped = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, turns in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                safe = [(_escape_role(t["role"]), escape(t["text"])) for t in turns]
                rows.append((conv_id, *locate_turns(safe, template, _escape_role(loss_role))))
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            kinds = [pa.int64(), pa.string(), span, span, pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                ["conv_id", "formatted", "turn_spans", "loss_spans", "rewritten_at"],
            )

    return grouped.mapInArrow(work, _FORMATTED)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``formatted``, ``turns`` and ``loss_text``.

    For the default template.  ``loss_text`` is all text under the loss mask, unescaped.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for block, _, _ in text_blocks(batches, "formatted"):
            texts = block.column("formatted").to_pylist()
            turns = [[{"role": role, "text": text} for role, text in turns_of(t)] for t in texts]
            spans = block.column("loss_spans").to_pylist()
            loss = [
                "".join(unescape(t[s["start"] : s["end"]]) for s in found or []) for t, found in zip(texts, spans, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [block.column("conv_id"), block.column("formatted"), pa.array(turns, kind), pa.array(loss, pa.string())],
                ["conv_id", "formatted", "turns", "loss_text"],
            )

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        work, "conv_id bigint, formatted string, turns array<struct<role:string,text:string>>, loss_text string"
    )
