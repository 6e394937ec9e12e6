"""Chat formatting: conversations of different layouts become one template with a loss mask.

Records come as JSON in many layouts: prompt and response, instruction, input and output, or lists of
messages. The nested field paths of a record are hashed to a fingerprint, which selects a mapping
that says where its turns are. The turns are written as ``<|start|>role<|text|>...<|end|>``.
Control strings of this and other chat templates inside a text are escaped by a backslash after
their first character, which reading back takes out again. The loss mask covers what assistants say.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

#: Control strings of common templates: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = re.compile(r"(?P<head><(?=\\*(?:\|\w*\|>|/?s>|</?SYS>>))|\[(?=\\*/?INST\]))(?P<marks>\\*)")


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are: single fields in order, or a list of messages."""

    name: str
    turns: tuple[tuple[str, str], ...] = ()  # role and field; fields joined by + make one turn
    optional: frozenset[str] = frozenset()
    messages: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def path_sets(self) -> Iterator[frozenset[str]]:
        """All sets of field paths that a record of this layout can have."""
        if self.messages:
            yield frozenset({self.messages})
            yield frozenset({self.messages, f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"})
            return
        fields = {name for _, names in self.turns for name in names.split("+")}
        for n in range(len(self.optional) + 1):
            for missing in itertools.combinations(sorted(self.optional), n):
                yield frozenset(fields - set(missing))

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.messages:
            return [(self.roles.get(m.get(self.role), m.get(self.role)) or "", m.get(self.text) or "") for m in record[self.messages] or []]
        return [(role, "\n".join(filter(None, (record.get(name) for name in names.split("+")))))
                for role, names in self.turns if any(name in record for name in names.split("+"))]


LAYOUTS = (
    Layout("prompt", (("system", "system"), ("user", "prompt"), ("assistant", "response")), frozenset({"system"})),
    Layout("instruction", (("system", "system"), ("user", "instruction+input"), ("assistant", "output")), frozenset({"system", "input"})),
    Layout("messages", messages="messages", role="role", text="content"),
    Layout("conversations", messages="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
)


def field_paths(value: object, path: str = "") -> set[str]:
    """The nested field paths of a JSON value; items of a list share one path."""
    if isinstance(value, dict):
        return set().union(*({f"{path}{key}"} | field_paths(item, f"{path}{key}.") for key, item in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(item, f"{path[:-1]}[].") for item in value))
    return set()


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def escape(text: str) -> str:
    """Break up every control string; one that is broken up already gets one more backslash."""
    return _CONTROL.sub(lambda m: f"{m['head']}\\{m['marks']}", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: f"{m['head']}{m['marks'][1:]}", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The formatted conversation and its loss mask, spans of characters."""
    pieces, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            mask.append({"start": at + len(head), "end": at + len(head) + len(body)})
        pieces += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(pieces), mask


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were before."""
    turns = (turn.removeprefix(START).partition(TEXT) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def format_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, record_column: str = "record") -> DataFrame:
    """Adds ``layout``, ``formatted`` and ``loss_mask`` to a table of JSON records.

    The three are null for records that are null, no JSON objects or of an unknown layout, so
    that such records can be counted and given a mapping. Null texts and roles count as
    empty. A conversation is one value: it must fit in a task, as a document does. Columns with
    one of the added names are replaced.
    """
    known = {fingerprint(paths): layout for layout in layouts for paths in layout.path_sets()}

    def convert(record: str | None) -> dict | None:
        try:
            value = json.loads(record or "null")
        except ValueError:
            return None
        layout = known.get(fingerprint(field_paths(value))) if isinstance(value, dict) else None
        if layout is None:
            return None
        formatted, mask = format_turns(layout.read(value))
        return {"layout": layout.name, "formatted": formatted, "loss_mask": mask}

    def convert_all(batch: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array([convert(record.as_py()) for record in batch],
                        pa.struct([("layout", pa.string()), ("formatted", pa.string()), ("loss_mask", pa.list_(span))]))

    added = ["layout", "formatted", "loss_mask"]
    made = F.arrow_udf(convert_all, "layout string, formatted string, loss_mask array<struct<start:int,end:int>>")(F.col(record_column))
    return records.select(*[c for c in records.columns if c not in added], made.alias("_made")).select(
        *[c for c in records.columns if c not in added], *[F.col("_made")[c].alias(c) for c in added])


def conversation_digest(formatted: Column, loss_mask: Column) -> Column:
    """What can be read back: ``n_turns``, a digest of all turns, and length and digest of the
    text under the loss mask."""
    def digest(texts: pa.Array, masks: pa.Array) -> pa.Array:
        out = []
        for text, mask in zip(texts, masks, strict=True):
            text = text.as_py() or ""
            turns = parse_turns(text)
            learned = "".join(unescape(text[span["start"] : span["end"]]) for span in mask.as_py() or [])
            every = "".join(f"{role}\n{said}\n" for role, said in turns)
            out.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256(every.encode()).hexdigest(),
                        "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest()})
        return pa.array(out, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))

    return F.arrow_udf(digest, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")(formatted, loss_mask)


def formatted_digests(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Format records and return what is read back from each, with its length."""
    formatted = format_records(records)
    read = conversation_digest(F.col("formatted"), F.col("loss_mask")).alias("read")
    return formatted.select(id_column, read, F.length("formatted").cast("long").alias("formatted_chars"), "layout").select(
        id_column, "read.*", "formatted_chars", "layout")
