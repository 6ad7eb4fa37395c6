"""Conversations as training examples, one for each reply of the assistant.

An example is the conversation up to a reply, as one text; only the reply is
trained on.  Other turns stand between ``[INST]`` and ``[/INST]``, role first;
a reply ends with ``</s>``.  Where a text holds one of these strings itself, a
backslash after its first character sets it apart, and reading removes it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_ROLE = "assistant"
_PLAIN = re.compile(r"([\[<])(\\*(?:/?INST\]|/s>))")
_ESCAPED = re.compile(r"([\[<])\\(\\*(?:/?INST\]|/s>))")
_TURN = re.compile(r"\[INST\](.*?)\n(.*?)\[/INST\]|(.*?)</s>", re.DOTALL)
#: Characters of examples that a task hands on at a time.
BATCH_CHARS = 8_000_000


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render_turn(role: str, text: str) -> str:
    if role == REPLY_ROLE:
        return escape(text) + "</s>"
    name = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"[INST]{escape(name)}\n{escape(text)}[/INST]"


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    for m in _TURN.finditer(formatted):
        if m[3] is not None:
            yield REPLY_ROLE, unescape(m[3])
        else:
            yield re.sub(r"\\(.)", lambda e: "\n" if e[1] == "n" else e[1], unescape(m[1])), unescape(m[2])


def expand_turns(turns: list[tuple[str, str]]) -> Iterator[tuple[str, int, int]]:
    """(text, start, end) of each example; the characters from start to end are trained on."""
    context = ""
    for i, (role, text) in enumerate(turns):
        whole = context + render_turn(role, text)
        if role == REPLY_ROLE:
            yield whole, len(context), len(whole) - len("</s>")
        elif i == len(turns) - 1:
            yield whole, len(whole), len(whole)
        context = whole


_EXAMPLES = pa.schema([("example", pa.int64()), ("text", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("last", pa.bool_())])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Expand conversations (``conv_id``, ``turn``, ``role``, ``text``) into examples.

    Returns ``conv_id``, ``example`` (from 0), ``text``, ``loss_start`` and
    ``loss_end`` (the reply's place in code points) and ``last`` (the example
    that holds the whole conversation).  A conversation that does not end with
    a reply gets one more example, without anything to train on, so that no
    turn is lost.

    Turns stand in order of ``turn``, then role and text; a turn without a
    number comes first.  Repeated rows are repeated turns.  A null role or text
    counts as empty.  Rows without a ``conv_id`` form one conversation.  An
    empty table gives no rows.  Other columns are not read.
    """
    blank = F.lit("")
    one = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), *_EXAMPLES])
            rows, size = [], 0
            for conv_id, many in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = [(t["role"], t["text"]) for t in many.as_py()]
                examples = expand_turns(own)
                following = next(examples, None)
                number = 0
                while following:
                    (text, start, end), following = following, next(examples, None)
                    rows.append({"conv_id": conv_id, "example": number, "text": text, "loss_start": start, "loss_end": end, "last": following is None})
                    number, size = number + 1, size + len(text)
                    if size > BATCH_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    key = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(expand, f"conv_id {key}, example long, text string, loss_start long, loss_end long, last boolean")


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Read examples back: per conversation its turns and the text trained on, as counts and digests.

    ``turns_sha256`` is over role, newline, text, newline of each turn;
    ``loss_sha256`` over the replies without anything between them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in zip(*(batch.column(c) for c in ("text", "loss_start", "loss_end", "last")), strict=True):
                text, start, end, last = (v.as_py() for v in row)
                turns = list(read_turns(text)) if last else []
                digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest() if last else None
                found.append({"reply": unescape(text[start:end]), "chars": len(text), "n_turns": len(turns), "digest": digest})
            columns = [pa.array([f[c] for f in found], t) for c, t in (("reply", pa.string()), ("chars", pa.int64()), ("n_turns", pa.int64()), ("digest", pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("example"), *columns], ["conv_id", "example", "reply", "chars", "n_turns", "digest"])

    key = examples.schema["conv_id"].dataType.simpleString()
    read_back = examples.mapInArrow(read, f"conv_id {key}, example long, reply string, chars long, n_turns long, digest string")
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda e: e["reply"]), "")
    return (
        read_back.groupBy("conv_id")
        .agg(F.max("n_turns").alias("n_turns"), F.max("digest").alias("turns_sha256"), replies.alias("replies"), F.sum("chars").alias("formatted_chars"))
        .select("conv_id", "n_turns", "turns_sha256", F.length("replies").cast("long").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars")
    )
