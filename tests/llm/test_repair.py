"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from vaultline.llm.repair import apply_edits, cheapest_edits, repair_conversations, turn_faults

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(turns, inserts):
    """Every way to edit the turns with at most so many inserted ones: cost, letters and resulting role initials."""
    def at(i, left):
        if left:
            for cost, letters, roles in at(i, left - 1):
                for role in "ua":
                    yield cost + 3, "I" + letters, role + roles
        if i == len(turns):
            yield 0, "", ""
            return
        role, fault = turns[i]
        for cost, letters, roles in at(i + 1, left):
            yield cost + 4, "D" + letters, roles
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                yield cost + extra, "K" + letters, (role or "?") + roles
                for new in "ua":
                    yield cost + extra + 3, "R" + letters, new + roles
    return at(0, inserts)


def test_cheapest_edits_equal_a_search_over_all():
    rng = random.Random(2)
    for n in (0, 1, 1, 2, 2, *[3] * 20, *[4] * 12):
        turns = tuple((rng.choice("ssuuaa x").strip(), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n))
        sound = (e[:2] for e in all_edits(turns, 3 if n < 4 else 2) if SOUND.fullmatch(e[2]))
        assert cheapest_edits(turns) == min(sound), turns


def test_edits_lead_to_sound_conversations():
    rng = random.Random(8)
    for _ in range(300):
        turns = [{"role": rng.choice(["system", "user", "assistant", ""]), "text": rng.choice(["Yes.", "no", " ", "Why?", f"{rng.random()}!"])}
                 for _ in range(rng.randint(0, 12))]
        faults = turn_faults(turns)
        _, letters = cheapest_edits(tuple((t["role"][:1], f) for t, f in zip(turns, faults)))
        fixed = apply_edits(turns, letters)
        assert SOUND.fullmatch("".join(t["role"][0] for t in fixed))
        assert len(letters) - letters.count("I") == len(turns)


def test_long_conversations_take_little_time():
    turns = tuple(itertools.islice(itertools.cycle([("u", ""), ("u", "truncated"), ("a", ""), ("a", "blank"), ("s", "")]), 20_000))
    cost, letters = cheapest_edits(turns)
    assert cost == 4_000 * (4 + 4 + 4) and len(letters) == 20_000


def test_faults_and_repairs_by_conversation(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Two"), (2, None, "system", "Be kind.\n "),
        (3, 5, None, None), (4, 9, "assistant", "Alone."), (5, 1, "user", "a." * 50_000), (None, 1, "user", "Lost?"),
    ]
    rows = [(*r, 0, "x") for r in rows]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, gaps int, audit string")
    got = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    assert set(got) == {1, 2, 3, 4, 5, None}

    def seen(k):
        r = got[k]
        return (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"],
                [(t["role"], t["text"][:12]) for t in r["turns"]])
    assert seen(1) == (0, 0, 0, 0, 0, 0, "KK", [("user", "Hello there."), ("assistant", "Hi!")])
    assert seen(2) == (2, 0, 1, 1, 1, 7, "KKDK", [("system", "Be kind.\n "), ("user", "One?"), ("assistant", "Two")])
    assert seen(3) == (0, 1, 0, 0, 0, 4, "D", [])
    assert seen(4) == (0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Alone.")])
    assert seen(5)[5:7] == (3, "KI") and got[5]["turns"][0]["text"] == "a." * 50_000
    assert repair_conversations(table.limit(0)).count() == 0
