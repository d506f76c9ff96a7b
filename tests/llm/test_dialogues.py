"""Repair of conversations against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from ledgerframe.llm import dialogues

SOUND = re.compile("(s?(ua)+)?")


def searched(turns):
    """Cheapest (cost, edits, roles) for (initial, must go, truncated) turns, by a search in order of cost and edits."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits, roles
        if len(edits) < 2 * len(turns) + 3:
            for who in "ua":
                heapq.heappush(queue, (cost + 5, edits + "I", at, roles + who))
        if at < len(turns):
            initial, must_go, cut = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
            if not must_go:
                heapq.heappush(queue, (cost + 5 * cut, edits + "K", at + 1, roles + initial))
                for who in "ua":
                    heapq.heappush(queue, (cost + 1 + 5 * cut, edits + "R", at + 1, roles + who))



def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(250):
        turns = [(rng.choice("ssuuuaaax"), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randrange(6))]
        codes = bytes(dialogues.SPEAKERS.get(i, 3) + (4 if gone else 8 * cut) for i, gone, cut in turns)
        turns = [(i, gone, cut and not gone) for i, gone, cut in turns]
        assert dialogues.cheapest_edits(codes) == searched(turns)[:2], turns


def test_long_conversation_is_solved_whole():
    codes = bytes([0, *[1, 2] * 4_000, 1, 2 + 8, 3])
    cost, edits = dialogues.cheapest_edits(codes)
    # The truncated turn goes, and the unknown speaker after it becomes the assistant.
    assert cost == 2 + 1 and edits == "K" * 8_002 + "DR"


def brute(rows):
    """The report and repaired text of one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0), r or "", x or "") for t, r, x in rows)
    seen, coded, faults = set(), [], defaultdict(int)
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else None)
        faults[fault] += 1
        seen.add((role, text))
        coded.append((role[:1] or "-", fault in ("blank", "duplicate"), fault == "truncated"))
    cost, edits, roles = searched(coded)
    roles, texts, out = iter(roles), iter(rows), []
    for e in edits:
        row = None if e == "I" else next(texts)
        if e != "D":
            who = next(roles)
            name = row[1] if e == "K" else {"u": "user", "a": "assistant"}[who]
            out.append(f"{name}:{row[2] if row else ''}")
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t[1] for t, *_ in rows if t[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits), "\n".join(out)


def test_repair_matches_brute_force(spark):
    rng = random.Random(8)
    # Made-up chat turns with faults; the third column clashes with a name used inside.
    convs = {c: [(rng.choice([None, 0, 1, 2, 3, 9]), rng.choice(["system", "user", "assistant", "tool", None]),
                  rng.choice(["Yes.", "No!", "Why", " \n", "", None, "Zoë? \r"])) for _ in range(rng.randrange(1, 6))]
             for c in [None, *range(40)]}
    rows = [(c, t, r, x, 1) for c, turns in convs.items() for t, r, x in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, seq int").repartition(5)
    turns, report = dialogues.repair(df)
    digests = {r.conv: r.sha256 for r in dialogues.digests(turns).collect()}
    got = {r.conv: tuple(r)[1:] for r in report.select(
        "conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}
    assert set(got) == set(convs)
    for conv, turns in convs.items():
        want, text = brute(turns)
        assert got[conv] == want, turns
        assert digests.get(conv) == (hashlib.sha256(text.encode()).hexdigest() if text else None)


def test_no_conversations(spark):
    turns, report = dialogues.repair(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert turns.count() == report.count() == dialogues.digests(turns).count() == 0
