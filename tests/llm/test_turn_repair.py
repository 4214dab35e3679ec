"""Repairs against a search through all edits. The conversations are made up and damaged on purpose."""

import random
from collections import defaultdict
from functools import lru_cache

from clientele.llm import turn_repair as module
from clientele.llm.turn_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def by_hand(rows):
    """Faults, and the least (cost, edits) with the repaired turns."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows, faults, seen = [(t, r or "", x or "") for t, r, x in rows], [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(i, state, inserted):
        found = [(0, "", None)] if i == len(rows) and state in ("", "a") else []
        if inserted < 3:
            cost, edits, _ = best(i, to := NEXT[state][-1], inserted + 1)
            found.append((cost + 2, "I" + edits, to))
        if i < len(rows):
            cost, edits, _ = best(i + 1, state, 0)
            found.append((cost + 3, "D" + edits, state))
            if faults[i] in (None, "truncated"):
                extra, initial = faults[i] is not None, rows[i][1][:1]
                if initial and initial in NEXT[state]:
                    cost, edits, _ = best(i + 1, initial, 0)
                    found.append((cost + extra, "K" + edits, initial))
                cost, edits, _ = best(i + 1, to := NEXT[state][-1], 0)
                found.append((cost + extra + 2, "R" + edits, to))
        return min(found, default=(10**9, "", None))

    cost, audit, _ = best(0, "", 0)
    i, state, inserted, repaired = 0, "", 0, []
    for edit in audit:
        state = best(i, state, inserted)[2]
        inserted = inserted + 1 if edit == "I" else 0
        if edit in "IR":
            repaired.append(({"u": "user", "a": "assistant"}[state], "" if edit == "I" else rows[i][2]))
        elif edit == "K":
            repaired.append(rows[i][1:])
        i += edit != "I"
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal), cost, audit, repaired


def check(spark, conversations):
    rows = [(c, *turn, "clash") for c, turns in conversations.items() for turn in turns]
    random.Random(2).shuffle(rows)
    edits, report = repair_conversations(spark.createDataFrame([*rows, (None, 1, "user", "lost.", "")], SCHEMA))
    found = defaultdict(list)
    for r in sorted(edits.collect(), key=lambda r: (r.conv_id, r.stretch, r.step)):
        found[r.conv_id].append(r)
    reports = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for r in report.collect()}
    assert set(reports) == set(found) == set(conversations)
    for c, turns in conversations.items():
        counts, cost, audit, repaired = by_hand(turns)
        assert reports[c] == counts
        assert ("".join(r.edit for r in found[c]), sum(r.cost for r in found[c])) == (audit, cost)
        assert [(r.role, r.text) for r in found[c] if r.edit != "D"] == repaired


def conversation(chance, n):
    turns = []
    for i in range(n):
        role = chance.choice(["user", "assistant", "assistant", "system", "tool", None, " "]) if chance.random() < 0.3 else ("user", "assistant")[i % 2]
        text = chance.choice(["", None, " \n", "Yes.", "No"]) if chance.random() < 0.3 else f"Text {i}{chance.choice(['.', '!', '? ', '', ' x'])}"
        turns.append((None if chance.random() < 0.05 else i + chance.choice([0, 0, 0, 1]), role, text))
        if chance.random() < 0.1:
            turns.append(turns[-1])
    return turns


def test_equals_search_through_all_edits(spark):
    chance = random.Random(4)
    check(spark, {c: conversation(chance, chance.choice([1, 2, 3, 6, 12])) for c in range(300)})


def test_stretches_join_without_a_seam(spark, monkeypatch):
    monkeypatch.setattr(module, "STRETCH_BITS", 2)
    chance = random.Random(5)
    long = {c: conversation(chance, chance.choice([5, 30, 90])) for c in range(25)}
    long[30] = [(i, "user", "Same.") for i in range(60)] + [(70, "user", "Other.")]  # stretches without a turn that stays
    long[31] = [(0, "user", "Hello.")] + [(i, "user", "") for i in range(1, 40)]
    long[32] = [(i, "user", f"{i}.") for i in range(70)]
    check(spark, long)


def test_empty_table(spark):
    edits, report = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert edits.collect() == report.collect() == []
