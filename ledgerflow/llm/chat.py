"""Formatting conversations as training text, attachments included.

A message is a list of typed content parts. A visitor flattens them in order:
text as it is, and an image, audio clip or document as a placeholder, whose
reference and number of model tokens are recorded. Control strings that occur
inside a text are escaped, so a user can't open or close a turn, and every text
can be read back exactly. A loss mask names what the assistant wrote.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import ceil, isfinite

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts are learned.
LEARNED = "assistant"
#: Letters after which a long conversation goes on in another row.
PIECE = 1 << 20

PART = "struct<kind:string,text:string,ref:string,width:long,height:long,seconds:double,pages:long>"
ATTACHMENT = "struct<at:long,kind:string,ref:string,n_tokens:long>"
FORMATTED = f"conv_id long, piece long, text string, n_turns long, loss array<struct<first:long,stop:long>>, attachments array<{ATTACHMENT}>, attachment_tokens long"


def escape(text: str) -> str:
    """Keep ``<|`` from occurring, by a backslash between the two signs. Where
    there are backslashes already, one more is added, so it can be undone."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role ends with its line, so line breaks are escaped in it too."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Flattener:
    """Visits the parts of a message in order and collects its text and what is
    attached to it. A placeholder stands for one token at least."""

    #: Side of the square that makes one token of an image, tokens in a second of sound, and tokens in a page.
    patch, per_second, per_page = 28, 25, 1024

    def __init__(self) -> None:
        self.done: list[str] = []
        self.size = 0
        self.texts: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        if part:
            getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach("image", part, ceil((part["width"] or 0) / self.patch) * ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict) -> None:
        seconds = part["seconds"] or 0
        self._attach("audio", part, ceil(seconds * self.per_second) if isfinite(seconds) else 0)

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part["pages"] or 0) * self.per_page)

    def visit_other(self, part: dict) -> None:
        self._attach("file", part, 0)

    def _attach(self, kind: str, part: dict, n_tokens: int) -> None:
        self._close()
        self.attachments.append({"at": self.size, "kind": kind, "ref": part["ref"], "n_tokens": max(n_tokens, 1)})
        self._add(f"<|{kind}|>")

    def _close(self) -> None:
        """Neighbouring texts are escaped as one, so that no control string can
        be put together from two parts."""
        self._add(escape("".join(self.texts)))
        self.texts = []

    def _add(self, text: str) -> None:
        self.done.append(text)
        self.size += len(text)

    def flat(self) -> str:
        self._close()
        return "".join(self.done)


def text_parts(text: str = "text") -> Column:
    """The parts of a message that is a text only."""
    nothing = F.lit(None)
    return F.array(
        F.struct(
            F.lit("text").alias("kind"), F.col(text).alias("text"), nothing.alias("ref"), nothing.alias("width"),
            nothing.alias("height"), nothing.alias("seconds"), nothing.alias("pages"),
        ).cast(PART)
    )


def _format(rows: Iterator[dict], most: int) -> Iterator[dict]:
    """Formatted pieces from messages in order. None grows after ``most`` letters."""
    piece: dict | None = None
    for row in rows:
        if piece and (new := piece["conv_id"] != row["conv_id"] or piece["size"] >= most):
            yield piece
        if not piece or new:
            number = piece["piece"] + 1 if piece and piece["conv_id"] == row["conv_id"] else 0
            piece = {"conv_id": row["conv_id"], "piece": number, "parts": [], "size": 0, "n_turns": 0, "loss": [], "attachments": []}
        message = Flattener()
        for part in row["parts"] or ():
            message.visit(part)
        head, body = f"{START}{escape_role(row['role'] or '')}\n", message.flat()
        first = piece["size"] + len(head)
        if row["role"] == LEARNED:
            piece["loss"].append({"first": first, "stop": first + len(body)})
        piece["attachments"] += [a | {"at": first + a["at"]} for a in message.attachments]
        piece["parts"].append(f"{head}{body}{END}\n")
        piece["size"] += len(piece["parts"][-1])
        piece["n_turns"] += 1
    if piece:
        yield piece


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for b in batches:
        for at in range(0, b.num_rows, 200):  # texts can be long
            yield from b.slice(at, 200).to_pylist()


def format_chats(messages: DataFrame, most: int = PIECE) -> DataFrame:
    """Format every conversation of ``messages``: conv_id, turn, role and parts
    (see ``PART`` and ``text_parts``).

    Returns conv_id, piece, text, n_turns, loss (first letter and end of each
    text to learn), attachments (place of the placeholder in the text, kind,
    reference, and the number of tokens it stands for) and attachment_tokens. A
    conversation of more than ``most`` letters goes on in further pieces, each of
    whole turns; so one of any length is formatted in bounded memory. Its pieces
    follow each other in order in one partition.

    Turns are ordered by turn, then role and parts; rows without a turn come
    last, and repeated rows are turns of their own. Null roles and texts count as
    empty. Rows without a conv_id make one conversation. Other columns don't
    matter, and an empty table gives an empty one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _format(_rows(batches), most):
            piece |= {"text": "".join(piece.pop("parts")), "attachment_tokens": sum(a["n_tokens"] for a in piece["attachments"])}
            yield pa.RecordBatch.from_pylist([piece], schema)

    schema = to_arrow_schema(StructType.fromDDL(FORMATTED))
    ordered = (
        messages.select(F.col("conv_id").cast("long"), "turn", "role", F.col("parts").cast(f"array<{PART}>"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "parts")
    )
    return ordered.select("conv_id", "role", "parts").mapInArrow(write, FORMATTED)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted piece, as they were before."""
    turns = [t.removesuffix(f"{END}\n").split("\n", 1) for t in text.split(START)[1:]]
    return [(unescape_role(role), unescape(body)) for role, body in turns]


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, a row for each: the
    turns found in the text, and the text under the loss mask.

    ``formatted`` must come straight from ``format_chats``, whose order it
    relies on.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, turns, learned = None, hashlib.sha256(), hashlib.sha256()
        done: list[dict] = []

        def finish() -> None:
            if row:
                done.append(row | {"turns_sha256": turns.hexdigest(), "loss_sha256": learned.hexdigest()})

        for piece in _rows(batches):
            if piece["piece"] == 0:
                finish()
                row, turns, learned = {"conv_id": piece["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}, hashlib.sha256(), hashlib.sha256()
            found, text = read_turns(piece["text"]), piece["text"]
            for role, body in found:
                turns.update(f"{role}\n{body}\n".encode())
            for span in piece["loss"]:
                said = unescape(text[span["first"] : span["stop"]])
                learned.update(said.encode())
                row["loss_chars"] += len(said)
            row["n_turns"] += len(found)
            row["formatted_chars"] += len(text)
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done.clear()
        finish()
        yield pa.RecordBatch.from_pylist(done, schema)

    schema = to_arrow_schema(StructType.fromDDL(DIGESTS))
    return formatted.select("conv_id", "piece", "text", "loss").mapInArrow(digest, DIGESTS)
