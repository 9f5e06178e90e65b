"""Bring chat records of different layouts into one training format.

A record is a JSON object. The set of its nested field paths, hashed, is its schema's fingerprint,
which selects a declarative mapping to canonical turns (role and text). Turns are written
between marks; control strings inside texts are escaped so that no text can fake a mark, and the
character ranges of assistant texts are kept as the loss mask.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates use as marks; a backslash after the first character makes them plain text.
CONTROL = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
_PLAIN = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))

#: Role names of other layouts.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    turns: one entry per turn, a role with the fields whose texts make up the turn, joined by
    blank lines; optional fields may be missing. items: or a list field, with the fields of an item's role and text.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()
    items: tuple[str, str, str] | None = None

    def schemas(self) -> Iterator[frozenset[str]]:
        """Every set of field paths that records of this layout can have."""
        if self.items:
            name, role, text = self.items
            fixed, optional = frozenset([name]), ([f"{name}[].{role}", f"{name}[].{text}"],)
        else:
            fixed = frozenset(f for _, fields in self.turns for f in fields if f not in self.optional)
            optional = tuple([f] for f in self.optional)
        for n in range(len(optional) + 1):
            for chosen in combinations(optional, n):
                yield fixed.union(*chosen)

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.items:
            name, role, text = self.items
            return [(ROLES.get(t[role], t[role]) or "", t[text] or "") for t in record[name] or []]
        return [(role, "\n\n".join(record[f] or "" for f in fields if f in record))
                for role, fields in self.turns if any(f in record for f in fields)]


LAYOUTS = [
    Layout(items=("messages", "role", "content")),
    Layout(items=("conversations", "from", "value")),
    Layout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), optional=("system",)),
    Layout((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), optional=("system", "input")),
    Layout((("system", ("system",)), ("user", ("question",)), ("assistant", ("answer",))), optional=("system",)),
]


def paths(value: object, at: str = "") -> set[str]:
    """Paths of all fields of a JSON value; list items share one path."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in ({f"{at}.{k}".lstrip(".")} if not isinstance(v, (dict, list)) else set()) | paths(v, f"{at}.{k}".lstrip("."))}
    if isinstance(value, list):
        found = {p for v in value for p in paths(v, f"{at}[]")}
        return found | {at}
    return set()


def fingerprint(schema: set[str] | frozenset[str]) -> str:
    return hashlib.sha1("\n".join(sorted(schema)).encode()).hexdigest()[:16]


def mappings(layouts: list[Layout]) -> dict[str, Layout]:
    """Layout by schema fingerprint."""
    return {fingerprint(schema): layout for layout in layouts for schema in layout.schemas()}


def escape(text: str) -> str:
    return _PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Formatted text, and the ranges of characters that training learns: the assistant's texts."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{json.dumps(escape(role))[1:-1]}\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        turns.append((unescape(json.loads(f'"{role}"')), unescape(text.removesuffix(f"{END}\n"))))
    return turns


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_chats(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """Format chat records (conv_id, record as JSON text).

    Returns conv_id, schema (the fingerprint), text and loss (ranges of characters, end exclusive). A
    record whose schema no layout has, or that is null or no JSON object, gets a null text and mask, so that a layout can be
    added for its fingerprint. Null texts count as empty. Repeated rows are formatted alike, other
    columns are ignored, and an empty table gives no rows. One record is in memory at a time.
    """
    known = mappings(layouts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in batch.column("record").to_pylist():
                try:
                    value = json.loads(record or "null")
                except ValueError:
                    value = None
                schema = fingerprint(paths(value)) if isinstance(value, dict) else None
                layout = known.get(schema)
                text, spans = render(layout.read(value)) if layout else (None, None)
                rows.append((schema, text, [{"start": a, "end": b} for a, b in spans] if layout else None))
            schema, text, spans = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(schema, pa.string()), pa.array(text, pa.string()),
                                              pa.array(spans, _SPANS)], names=["conv_id", "schema", "text", "loss"])

    return records.select("conv_id", "record").mapInArrow(
        run, "conv_id bigint, schema string, text string, loss array<struct<start:bigint,end:bigint>>")
