"""Chat records of any known layout as one training text with a loss mask.

A record is JSON. The hash of its nested field paths, its fingerprint, selects
a declarative layout that says where roles and texts stand. The turns are
written with markers that no text can imitate, and the parts that the loss
covers, the assistant's texts, are returned as spans.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>\n"
SPAN = "array<struct<start: int, end: int>>"
CONTROL = re.compile(r"\\|<(?=/?turn)")
ESCAPED = re.compile(r"\\(\\?)")


@dataclass(frozen=True)
class Layout:
    """Where turns stand: in a list of objects with a role and a text, or in single fields with a fixed role."""

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> frozenset[str]:
        named = {self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"} if self.turns else set()
        return frozenset(named | {field for field, _ in self.fields})


LAYOUTS = (
    Layout("turns", turns="turns", role="role", text="text"),
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("system and messages", fields=(("system", "system"),), turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value"),
    Layout("prompt and completion", fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout("prompt and response", fields=(("prompt", "user"), ("response", "assistant"))),
    Layout("instruction", fields=(("instruction", "user"), ("output", "assistant"))),
    Layout("instruction with input", fields=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
)
#: Names that some layouts use for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}


def fingerprint(paths: frozenset[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


BY_FINGERPRINT = {fingerprint(layout.paths()): layout for layout in LAYOUTS}
KNOWN_PATHS = frozenset().union(*(layout.paths() for layout in LAYOUTS))


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all fields, those inside lists marked with []."""
    if isinstance(value, dict):
        return {p for key, inner in value.items() for own in [f"{path}.{key}" if path else key]
                for p in {own} | field_paths(inner, own)}
    if isinstance(value, list):
        return set().union(*(field_paths(inner, f"{path}[]") for inner in value))
    return set()


def canonical_turns(record: str | None) -> tuple[str | None, list[tuple[str, str]]]:
    """The layout's name and the turns as (role, text); no layout for records that match none.

    Fields that no layout names are ignored, and null texts and roles are empty.
    """
    try:
        value = json.loads(record or "null")
    except ValueError:
        return None, []
    layout = BY_FINGERPRINT.get(fingerprint(frozenset(field_paths(value) & KNOWN_PATHS)))
    if layout is None:
        return None, []
    as_text = lambda x: x if isinstance(x, str) else "" if x is None else json.dumps(x, ensure_ascii=False)
    turns = [(role, as_text(value[field])) for field, role in layout.fields]
    for turn in (value[layout.turns] if layout.turns else ()) or ():
        role = as_text(turn.get(layout.role))
        turns.append((ROLES.get(role, role), as_text(turn.get(layout.text))))
    return layout.name, turns


def render(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted text and the spans of code points that the loss covers."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{quote(role)}>\n", CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else "<\\", text)
        if role == "assistant":
            spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
        parts += [head, body, CLOSE]
        size += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns, at = [], 0
    while at < len(formatted):
        head = formatted.index(">\n", at)
        end = formatted.index(CLOSE, head)
        turns.append((unquote(formatted[at + len(OPEN):head]), unescape(formatted[head + 2:end])))
        at = end + len(CLOSE)
    return turns


def format_chats(records: DataFrame, id_col: str, record_col: str) -> DataFrame:
    """``id, layout, formatted, loss``: each JSON record as one text with the spans under the loss mask.

    Records that are null, no JSON or of no known layout have a null layout
    and text and no spans. Repeated rows are formatted as often as they occur.
    """
    kinds = (pa.string(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    def formatted(batches):
        for batch in batches:
            rows = []
            for record in batch.column(1):
                layout, turns = canonical_turns(record.as_py())
                rows.append((layout, *(render(turns) if layout else (None, []))))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                  names=["id", "layout", "formatted", "loss"])

    rows = records.select(F.col(id_col).cast("long").alias("id"), F.col(record_col).cast("string").alias("record"))
    return rows.mapInArrow(formatted, f"id long, layout string, formatted string, loss {SPAN}")


def turn_records(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """``id, record``: the turns of each conversation, one row each, as one JSON record.

    Turns are in order of their number, then role and text, nulls first.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    listed = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spoken = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return listed.select("id", F.to_json(F.struct(spoken.alias("turns")), {"ignoreNullFields": "false"}).alias("record"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted chats: sizes and SHA-256 digests of the turns and of the loss text."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def read(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(text or "")
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss),
                             digest(loss), len(text or "")))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                  names=["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("id", "formatted", "loss").mapInArrow(
        read, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
