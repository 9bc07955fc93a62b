"""Conversation repair against a plain search over all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from sieveline.llm.dialogue import repair_conversations, summarise_repairs

SPACE = " \t\n\x0b\x0c\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_repair(rows):
    """Everything that is returned for one conversation, from (turn, role, text) rows."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(SPACE)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, inserts=0):
        """Cheapest (cost, letters, turns) from turn i on, after an output of role initial ``last``."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(price, letter, role, text, j, n=0):
            initial = role[:1] if letter != "D" else None
            if letter != "D" and (last, initial) not in NEXT:
                return
            rest = best(j, last if letter == "D" else initial, n)
            if rest:
                found.append((price + rest[0], letter + rest[1], ((f"{role}:{text}",) if letter != "D" else ()) + rest[2]))

        if inserts < 3:
            for role in ("user", "assistant"):
                add(3, "I", role, "", i, inserts + 1)
        if i < len(rows):
            _, role, text = rows[i]
            add(4, "D", role, text, i + 1)
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                add(extra, "K", role, text, i + 1)
                for new in ("user", "assistant"):
                    add(3 + extra, "R", new, text, i + 1)
        return min(found) if found else None

    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, kept = best(0, "")
    digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def conversations():
    rng = random.Random(8)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Cut off", "", " \n", None, "Ça va?", "end. \t"]
    rows = []
    for conv in range(150):
        for i in range(rng.randint(1, 9)):
            turn = rng.choice([i, i, i, i + 2, None])
            rows.append((conv, turn, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Turn {i}."))
    return rows + rows[:3] + [(None, i, "user", "No id.") for i in range(3)] + [(500, i, "user" if i % 2 else "tool", "a" * 40_000 + ".") for i in range(40)]


@pytest.mark.parametrize("stretch", [5_000, 3])
def test_repairs_are_the_cheapest(spark, stretch):
    rows = conversations()
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edits string").repartition(3)
    stretches = repair_conversations(turns, stretch)
    got = {r["conv_id"]: tuple(r)[1:] for r in summarise_repairs(stretches).collect()}
    grouped = {}
    for conv, *turn in rows:
        grouped.setdefault(conv, []).append(turn)
    assert got == {conv: plain_repair(turns) for conv, turns in grouped.items()}
    if stretch == 3:
        assert stretches.where("conv_id = 500").count() > 10


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert summarise_repairs(repair_conversations(empty)).count() == 0
