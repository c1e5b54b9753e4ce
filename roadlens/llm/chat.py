"""Chat records of many layouts as one text format with a loss mask.

The nested field paths of a JSON record are its schema, and a hash of them its
fingerprint.  Records with one fingerprint share one layout, a declaration of
where turns, roles and texts lie, which turns them into the same (role, text)
pairs.  A formatted conversation marks its turns with control strings; texts
that hold such strings themselves are escaped and can be read back unchanged.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

START, END = "### ", "</turn>\n"
LEARNED = "assistant"       # the role whose texts count towards the loss
TURNS = "array<struct<role: string, text: string>>"
FORMATTED = "layout string, text string, loss array<struct<begin: int, end: int>>"


@dataclass(frozen=True)
class Layout:
    """Turns in the list ``turns`` with fields for role and text, or turns made of ``fields``.

    Neighbouring fields of one role make one turn, with a blank line between those that aren't empty.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()    # role and field

    def paths(self) -> set[str]:
        """Field paths that a record of this layout has."""
        if self.turns:
            return {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}
        return {field for _, field in self.fields}

    def read(self, record: dict) -> list[tuple[str, str]]:
        if not self.turns:
            return [(role, "\n\n".join(filter(None, (_text(record[field]) for _, field in fields))))
                    for role, fields in groupby(self.fields, itemgetter(0))]
        return [(ROLES.get(role := _text(turn.get(self.role)), role), _text(turn.get(self.text)))
                for turn in record[self.turns]]


# The most demanding layouts come first: a record takes the first whose paths it has.
LAYOUTS = (
    Layout("messages", "messages", "role", "content"),
    Layout("from_value", "conversations", "from", "value"),
    Layout("instruction_input", fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("instruction", fields=(("user", "instruction"), ("assistant", "output"))),
    Layout("prompt_response", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("prompt_completion", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("question_answer", fields=(("user", "question"), ("assistant", "answer"))),
)
# Other names for the roles.
ROLES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}


def _text(value) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value)


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all fields without fields of their own; ``[]`` stands for any item of a list."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    """The hash by which records of one schema are known."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def escaped(text: str, marks: str = r"(?<=#)(?=##)|(?<=<)(?=/turn>)") -> str:
    """``text`` with a backslash inside every control string and before every backslash."""
    return re.sub(rf"\\|{marks}", lambda found: "\\" + found[0], text)


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The conversation as one text, and the places of the escaped texts to learn."""
    parts, loss, size = [], [], 0
    for role, text in turns:
        head = f"{START}{escaped(role, r'(?<=#)(?=##)|(?<=<)(?=/turn>)|(?<=:)(?= )')}: "
        text = escaped(text)
        if role == LEARNED:
            loss.append({"begin": size + len(head), "end": size + len(head) + len(text)})
        parts += [head, text, END]
        size += len(head) + len(text) + len(END)
    return "".join(parts), loss


def parsed(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for part in text.split(END)[:-1]:
        role, _, said = part.removeprefix(START).partition(": ")
        turns.append((unescaped(role), unescaped(said)))
    return turns


def format_records(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """``layout``, ``text`` and ``loss`` (begin and end of each text to learn) of JSON records.

    A record that is null, isn't a JSON object or fits no layout has nulls.
    Unknown fields don't matter, null texts are empty.
    """

    @F.arrow_udf(FORMATTED)
    def converted(records: pa.Array) -> pa.Array:
        known: dict[str, Layout | None] = {}
        rows = []
        for value in records:
            try:
                content = json.loads(value.as_py() or "null")
            except ValueError:
                content = None
            paths = field_paths(content) if isinstance(content, dict) else set()
            schema = fingerprint(paths)
            if schema not in known:
                known[schema] = next((x for x in layouts if x.paths() <= paths), None)
            if layout := known[schema]:
                text, loss = formatted(layout.read(content))
                rows.append({"layout": layout.name, "text": text, "loss": loss})
            else:
                rows.append({"layout": None, "text": None, "loss": None})
        span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("layout", pa.string()), ("text", pa.string()), ("loss", pa.list_(span))]))

    return converted(record)


def read_turns(text: Column) -> Column:
    """Roles and texts of formatted conversations, in order; null gives no turns."""

    @F.arrow_udf(TURNS)
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([[{"role": role, "text": said} for role, said in parsed(t.as_py() or "")] for t in texts],
                        pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return read(text)


def learned_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = []
        for value, places in zip(texts, spans):
            value = value.as_py() or ""
            found.append("".join(unescaped(value[p["begin"]:p["end"]]) for p in places.as_py() or []))
        return pa.array(found, pa.string())

    return masked(text, loss)
