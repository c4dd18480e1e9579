"""Repairing the turn structure of conversations with the cheapest edits.

A conversation should have turns ``(system? (user assistant)+)?``. Its turns
are written as symbols: the role's initial with a mark for faults. The states
between turns are: nothing yet, after a system turn, after a user turn, after
an assistant turn. For every symbol, a table gives the cheapest edits from each
state to each other one.

Conversations share most of their structure, so all sequences of a batch are
compressed together by Re-Pair: the most frequent pair of neighbouring symbols
becomes a rule, again and again. The table of a rule is the min-plus product of
the tables of its two halves and is worked out once for all conversations. The
edits themselves (the audit) are kept as a rope of two halves for each entry.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FINAL = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
#: The symbol of a turn that must go.
FAULTY = "x"

PRIME, BASE = (1 << 61) - 1, 1_000_003


class Rope(NamedTuple):
    """A text as two halves, or whole if it is short, with a fingerprint to compare it by."""

    text: str
    halves: tuple[Rope, ...]
    size: int
    power: int
    fingerprint: int


def rope(text: str) -> Rope:
    value = 0
    for letter in text:
        value = (value * BASE + ord(letter)) % PRIME
    return Rope(text, (), len(text), pow(BASE, len(text), PRIME), value)


def joined(a: Rope, b: Rope) -> Rope:
    text = a.text + b.text if a.size + b.size <= 32 else ""
    return Rope(text, () if text else (a, b), a.size + b.size, a.power * b.power % PRIME,
                (a.fingerprint * b.power + b.fingerprint) % PRIME)


def spelled(whole: Rope) -> str:
    """The text of a rope."""
    out, rest = [], [whole]
    while rest:
        part = rest.pop()
        out.append(part.text)
        rest += part.halves[::-1]
    return "".join(out)


def precedes(a: Rope, b: Rope) -> bool:
    """Whether the text of ``a`` comes before that of ``b``; parts with equal fingerprints are skipped unread."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x.size == y.size and x.fingerprint == y.fingerprint:
            continue
        if x.halves or y.halves:
            longer = bool(x.halves) and (x.size >= y.size or not y.halves)
            left += x.halves[::-1] if longer else [x]
            right += [y] if longer else y.halves[::-1]
            continue
        size = min(x.size, y.size)
        if x.text[:size] != y.text[:size]:
            return x.text < y.text
        left += [rope(x.text[size:])] * (x.size > size)
        right += [rope(y.text[size:])] * (y.size > size)
    return not left and bool(right)


def better(new, old) -> bool:
    """Whether edits ``(cost, rope)`` are cheaper, or as cheap and earlier in the alphabet."""
    return old is None or new[0] < old[0] or (new[0] == old[0] and precedes(new[1], old[1]))


def product(a: list[list], b: list[list]) -> list[list]:
    """The min-plus product of two tables of edits."""
    table = []
    for row in a:
        found: list = [None] * 4
        for first, onward in zip(row, b):
            if first is not None:
                for state, second in enumerate(onward):
                    if second is not None and (found[state] is None or first[0] + second[0] <= found[state][0]):
                        edits = (first[0] + second[0], joined(first[1], second[1]))
                        if better(edits, found[state]):
                            found[state] = edits
        table.append(found)
    return table


def inserting() -> list[list]:
    """Edits that only insert turns."""
    table = [[(0, rope("")) if i == j else None for j in range(4)] for i in range(4)]
    for start in range(4):
        state, done = start, 0
        while (state := FOLLOWS[state].get("u") or FOLLOWS[state]["a"]) != start and table[start][state] is None:
            done += 1
            table[start][state] = (done * INSERT_COST, rope(done * INSERT))
    return table


def turn_table(symbol: str) -> list[list]:
    """Edits up to and including one turn: ``x`` (must go), or its initial and ``!`` if it is truncated."""
    table = [[(DELETE_COST, rope(DELETE)) if i == j else None for j in range(4)] for i in range(4)]
    if symbol != FAULTY:
        extra = TRUNCATED_COST * symbol.endswith("!")
        for state, follows in enumerate(FOLLOWS):
            for role, after in follows.items():
                if role in ROLES:
                    table[state][after] = (REROLE_COST + extra, rope(REROLE))
            if symbol[0] in follows:
                table[state][follows[symbol[0]]] = (extra, rope(KEEP))
    return product(inserting(), table)


def compress(sequences: list[list]) -> tuple[list[list], dict[int, tuple]]:
    """Re-Pair over all sequences: the shortened sequences, and the two halves of each rule, named by a number."""
    symbols: list = [None]
    for sequence in sequences:
        symbols += (*sequence, None)
    before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    places: dict[tuple, set[int]] = defaultdict(set)

    def add(at: int) -> tuple | None:
        pair = symbols[at], symbols[after[at]]
        if None in pair:
            return None
        places[pair].add(at)
        return pair

    for at in range(len(symbols) - 1):
        add(at)
    queue = [(-len(found), str(pair), pair) for pair, found in places.items() if len(found) > 1]
    heapq.heapify(queue)
    rules, names = {}, count()
    while queue:
        size, _, pair = heapq.heappop(queue)
        found = places[pair]
        if len(found) < 2:
            continue
        if len(found) != -size:  # changed since it was queued
            heapq.heappush(queue, (-len(found), str(pair), pair))
            continue
        name, touched = next(names), set()
        for at in sorted(found):
            if at not in found:  # overlapped the place before
                continue
            gone = after[at]
            for left in (before[at], at, gone):
                places[symbols[left], symbols[after[left]]].discard(left)
            symbols[at], after[at] = name, after[gone]
            before[after[at]] = at
            touched |= {add(before[at]), add(at)}
        rules[name] = pair
        for pair in touched - {None}:
            if len(places[pair]) > 1:
                heapq.heappush(queue, (-len(places[pair]), str(pair), pair))
    short, at = [], after[0]
    for _ in sequences:
        own = []
        while symbols[at] is not None:
            own.append(symbols[at])
            at = after[at]
        short.append(own)
        at = after[at]
    return short, rules


def cheapest_edits(sequences: list[tuple[str, ...]]) -> list[tuple[int, str]]:
    """Cost and audit of the cheapest repair of each sequence of turn symbols.

    The audit has K, R or D for every turn (keep, rerole, delete) and I for
    every inserted one, in order; of equally cheap audits it is the first in
    the alphabet.
    """
    distinct = list(dict.fromkeys(sequences))
    short, rules = compress(distinct)
    tables = {symbol: turn_table(symbol) for symbol in {s for sequence in distinct for s in sequence}}
    for name, (left, right) in rules.items():
        tables[name] = product(tables[left], tables[right])
    done, ending = {}, inserting()
    for sequence, parts in zip(distinct, short):
        rest = [*(tables[part] for part in parts), ending]
        while len(rest) > 1:
            rest = [product(*pair) if len(pair) == 2 else pair[0] for pair in batched(rest, 2)]
        best = None
        for state in FINAL:
            edits = rest[0][0][state]
            if edits is not None and better(edits, best):
                best = edits
        done[sequence] = best[0], spelled(best[1])
    return [done[sequence] for sequence in sequences]


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn, given as role and text: blank, duplicate, truncated or None."""
    seen, found = set(), []
    for turn in turns:
        end = turn[1].rstrip(BLANKS)[-1:]
        found.append("blank" if not end else "duplicate" if turn in seen else None if end in ".!?" else "truncated")
        seen.add(turn)
    return found


def symbol(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return FAULTY
    return (role[0] if role[:1] in ("s", "u", "a") else "-") + ("!" if fault == "truncated" else "")


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of the audit; inserted ones have an empty text."""
    done: list[tuple[str, str]] = []
    rest, state = iter(turns), 0
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        initial = role[:1] if edit == KEEP else next(i for i in FOLLOWS[state] if i in ROLES)
        state = FOLLOWS[state][initial]
        done.append((role if edit == KEEP else ROLES[initial], text))
    return done


REPAIRED = ("id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role: string, text: string>>")
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def conversation_groups(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[list[tuple]]:
    """Id, turn numbers and turns of conversations, about ``size`` characters at a time."""
    group, total = [], 0
    for batch in batches:
        for key, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows = rows.as_py()
            group.append((key, [r["turn"] for r in rows], [(r["role"] or "", r["text"] or "") for r in rows]))
            total += sum(len(r["text"] or "") for r in rows)
            if total >= size:
                yield group
                group, total = [], 0
    if group:
        yield group


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and the repaired turns.

    Columns: id; gaps (turn numbers missing between the first and the last);
    blank, duplicate and truncated (turns by their first fault: no visible
    character; role and text seen earlier; last visible character none of
    ``.!?``); illegal (neighbouring roles that must not follow each other);
    cost and audit of the repair (see ``cheapest_edits``); repaired.

    Turns are taken by turn number, nulls first, then role and text, so
    repeated rows stand side by side. A null role or text counts as empty, null
    ids form one conversation, other columns are not read, and an empty table
    gives no rows. A conversation is one record of the result, so its turns
    come together in one task; nothing else does.
    """

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in conversation_groups(batches):
            found = [faults(turns) for _, _, turns in group]
            edits = cheapest_edits([tuple(symbol(role, fault) for (role, _), fault in zip(turns, own))
                                    for (_, _, turns), own in zip(group, found)])
            out = []
            for (key, numbers, turns), own, (cost, audit) in zip(group, found, edits):
                known = {n for n in numbers if n is not None}
                initials = [role[:1] for role, _ in turns]
                out.append((key, max(known) - min(known) + 1 - len(known) if known else 0,
                            own.count("blank"), own.count("duplicate"), own.count("truncated"),
                            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                            [{"role": role, "text": text} for role, text in edited(turns, audit)]))
            kinds = [pa.int64()] * 7 + [pa.string(), TURNS]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)],
                                  names=["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                                         "repaired"])

    turn = F.struct(F.col(turn_col).cast("long").alias("turn"), F.col(role_col).cast("string").alias("role"),
                    F.col(text_col).cast("string").alias("text"))
    records = (rows.select(F.col(id_col).cast("long").alias("id"), turn.alias("turn"))
               .groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    return records.mapInArrow(repaired, REPAIRED)
