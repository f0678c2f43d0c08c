"""Conversation repair against a search over all edit sequences.  All turns are made up for the test."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from creditlens.llm import conversations

FULL = {"u": "user", "a": "assistant"}


def exhaustive(turns):
    """Counts, cheapest audit and digest of ordered (turn, role, text) rows, without states or checkpoints."""
    seen, faults = set(), []
    for _, role, text in turns:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))

    @functools.cache
    def rest(at, given, inserted):
        ways = [(0, "", ())] if at == len(turns) and given in ("", "a") else []
        due = "a" if given == "u" else "u"
        if inserted < 3:
            cost, audit, lines = rest(at, due, inserted + 1)
            ways.append((cost + 3, "I" + audit, (FULL[due] + ":", *lines)))
        if at < len(turns):
            _, role, text = turns[at]
            cost, audit, lines = rest(at + 1, given, 0)
            ways.append((cost + 4, "D" + audit, lines))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                if role[:1] == due or (not given and role[:1] == "s"):
                    cost, audit, lines = rest(at + 1, role[:1], 0)
                    ways.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
                cost, audit, lines = rest(at + 1, due, 0)
                ways.append((cost + extra + 3, "R" + audit, (f"{FULL[due]}:{text}", *lines)))
        return min(ways) if ways else (10**6, "", ())

    cost, audit, lines = rest(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def table():
    rng = random.Random(11)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Why?", "and then", "", " \n", None, "One. Two", "Ünd?\t"]
    return [(c, rng.choice([None, *range(12)]), rng.choice(roles[:2] * 3 + roles), rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.random()}.")
            for c in [None, *range(150)] for _ in range(rng.randint(1, 14))]


@pytest.mark.parametrize("segment", [1, 64])
def test_repair_is_the_cheapest_and_ascii_least(spark, table, segment, monkeypatch):
    monkeypatch.setattr(conversations, "LEAST_SEGMENT", segment)
    turns = spark.createDataFrame(table, "conv_id long, turn long, role string, text string")
    others = spark.createDataFrame([(None,), (999,)], "conv_id long").union(turns.select("conv_id"))
    got = {r[0]: tuple(r)[1:] for r in conversations.audit(conversations.repair(turns), others).collect()}
    expected = {}
    for conv, *row in table:
        expected.setdefault(conv, []).append((row[0], " " if row[1] is None else row[1], " " if row[2] is None else row[2]))
    for conv, rows in expected.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        expected[conv] = exhaustive(tuple(rows))
    expected[999] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == expected


def test_one_long_conversation_is_repaired_in_segments(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(20_000) if i not in (501, 12_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    edits = conversations.repair(turns)
    whole = [r["role"] for r in edits.where("edit <> 'D'").orderBy("place", "step").collect()]
    assert re.fullmatch("(ua)+", "".join(role[0] for role in whole))
    assert conversations.audit(edits, turns).select("gaps", "illegal", "cost").first() == (2, 2, 6)


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.audit(conversations.repair(turns), turns).count() == 0
