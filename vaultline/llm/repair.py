"""Repair the turn structure of conversations with the fewest and cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns in
alternation that end with the assistant, or nothing. Turns may be kept, given another
role or deleted, and empty turns inserted, each at a cost.

The cheapest edits are a lightest derivation, found as Knuth (1977) generalised
Dijkstra's algorithm: an item says that the turns from one place on can be brought
to an end from one state of the dialogue. A deduction joins an edit and an item to a
new item, whose weight (cost, then the edits' letters) never falls below that of its
parts. Items leave an agenda lightest first, so each is final when it leaves, and the
search ends when the whole conversation does.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; keeping an unfinished text costs extra, whatever its role becomes.
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: The states of a dialogue and the role initials that lead on from them.
STEPS = {"start": {"s": "opened", "u": "asked"}, "opened": {"u": "asked"}, "asked": {"a": "answered"}, "answered": {"u": "asked"}}
ENDS = ("start", "answered")
ROLES = {"u": "user", "a": "assistant"}
#: Characters that count as no text, and those that end a finished one.
SPACE, STOPS = " \t\n\v\f\r", ".!?"
#: Conversations of at most so many turns share the search with others that have the same roles and faults.
_SHARED = 64
REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, turns array<struct<role: string, text: string>>")


class Edits(NamedTuple):
    """Letters of the edits before (D, I) and at (K, R) each turn, ending in the letters after it, as a linked list."""

    letter: str
    rest: Edits | None


def _before(a: Edits | None, b: Edits | None) -> bool:
    """Whether edits ``a`` come before ``b`` by letters; both lists soon meet in what they share."""
    while a is not b:
        if a is None or b is None or a.letter != b.letter:
            return a is None or (b is not None and a.letter < b.letter)
        a, b = a.rest, b.rest
    return False


def _turn_edits(initial: str, fault: str) -> list[tuple[int, str, str | None]]:
    """Cost, letter and resulting role initial (None if deleted) of what may be done to one turn."""
    edits: list[tuple[int, str, str | None]] = [(DELETE, "D", None)]
    if fault not in ("blank", "duplicate"):
        extra = UNFINISHED if fault == "truncated" else 0
        edits += [(extra, "K", initial), *((extra + REROLE, "R", role) for role in ROLES if role != initial)]
    return edits


def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns of (role initial, fault); of equal cost, the least letters.

    Letters: K keep, R another role, D delete, I insert. An inserted turn is a letter of its own.
    """
    came_from = [(state, role, to) for state, steps in STEPS.items() for role, to in steps.items()]
    best: dict[tuple[int, str], tuple[int, Edits | None]] = {(len(turns), state): (0, None) for state in ENDS}
    # items of equal cost leave by the turns that they hold: keeping a turn is free and may lessen the letters
    agenda = [(0, 0, state) for state in ENDS]
    final: set[tuple[int, str]] = set()

    def deduce(cost: int, edits: Edits, at: int, state: str) -> None:
        known = best.get((at, state))
        if known is None or cost < known[0] or (cost == known[0] and _before(edits, known[1])):
            best[at, state] = cost, edits
            if known is None or cost < known[0]:
                heapq.heappush(agenda, (cost, len(turns) - at, state))

    while (0, "start") not in final:
        _, held, state = heapq.heappop(agenda)
        item = at, _ = len(turns) - held, state
        if item in final:
            continue
        final.add(item)
        cost, edits = best[item]
        for origin, role, to in came_from:
            if to == state and role in ROLES:
                deduce(cost + INSERT, Edits("I", edits), at, origin)
        if at:
            for price, letter, role in _turn_edits(*turns[at - 1]):
                for origin in [state] if role is None else [o for o, r, to in came_from if to == state and r == role]:
                    deduce(cost + price, Edits(letter, edits), at - 1, origin)
    cost, edits = best[0, "start"]
    letters = []
    while edits:
        letters.append(edits.letter)
        edits = edits.rest
    return cost, "".join(letters)


_shared_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)


def turn_faults(turns: list[dict]) -> list[str]:
    """The first fault of each turn: blank, duplicate (role and text seen before), truncated, or none ("")."""
    seen, faults = set(), []
    for turn in turns:
        text = turn["text"].rstrip(SPACE)
        key = turn["role"], turn["text"]
        faults.append("blank" if not text else "duplicate" if key in seen else "" if text[-1] in STOPS else "truncated")
        seen.add(key)
    return faults


def apply_edits(turns: list[dict], letters: str) -> list[dict]:
    """Carry out edits; the roles of changed and inserted turns follow from what comes before them."""
    out, rest, state = [], iter(turns), "start"
    for letter in letters:
        turn = {"role": "", "text": ""} if letter == "I" else next(rest)
        if letter == "D":
            continue
        role = turn["role"][:1] if letter == "K" else "a" if state == "asked" else "u"
        out.append(turn if letter == "K" else {"role": ROLES[role], "text": turn["text"]})
        state = STEPS[state][role]
    return out


def _repair(conv_id: int | None, turns: list[dict]) -> dict:
    turns = [{"turn": t["turn"], "role": t["role"] or "", "text": t["text"] or ""} for t in turns]
    faults = turn_faults(turns)
    initials = [t["role"][:1] for t in turns]
    known = {t["turn"] for t in turns} - {None}
    search = _shared_edits if len(turns) <= _SHARED else cheapest_edits
    cost, audit = search(tuple(zip(initials, faults)))
    return {"conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit,
            "turns": [{"role": t["role"], "text": t["text"]} for t in apply_edits(turns, audit)]}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits with their cost, and the repaired ``turns``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each
    other. Turns go by ``turn``, nulls first, then role and text. Null roles and texts are empty;
    repeated rows are duplicate turns; rows without a conversation id form one conversation. Other
    columns are left out. As when formatting, a conversation is one text and must fit a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_repair(*row) for row in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist())]
            yield pa.RecordBatch.from_pylist(rows, schema)
    text = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("turns", pa.list_(text))])
    return (turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long").alias("turn"), "role", "text"))).alias("turns"))
            .mapInArrow(run, REPAIRED))


def repair_report(turns: DataFrame) -> DataFrame:
    """The faults and edits of every conversation, with a digest of its repaired turns."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
