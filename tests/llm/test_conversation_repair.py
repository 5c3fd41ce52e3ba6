"""The cheapest repair of conversations against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from quarry.llm.conversation_repair import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost long, audit string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Uniform-cost search; of equal costs the first audit by its letters comes off the heap first."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            break
        options = [("I", INSERTED, at) for INSERTED in ("user", "assistant")]
        if at < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
            if faults[at] not in ("blank", "duplicate"):
                options += [("R", "user", at + 1), ("R", "assistant", at + 1), ("K", rows[at][1], at + 1)]
        for edit, role, then in options:
            if role and role[0] in FOLLOWS[last]:
                more = (edit != "K") * 3 + (edit != "I" and faults[at] == "truncated") * 3
                line = f"{role}:{'' if edit == 'I' else rows[at][2]}"
                heapq.heappush(heap, (cost + more, audit + edit, then, role[0], (*out, line)))
    turns, initials = [t for t, _, _ in rows if t is not None], [r[:1] for _, r, _ in rows]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return (gaps, *(faults.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_edits_are_the_cheapest(spark):
    rng, rows = random.Random(5), []
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Hello there.", "Fine!", "And", " \n", "", None, "Why so? \t", "Été", "x" * 50_000 + "."]
    for conv in range(150):
        turn = 0
        for _ in range(rng.randint(1, 9)):
            turn += rng.choice([1, 1, 1, 2])
            rows.append((conv, turn if rng.random() > 0.05 else None, rng.choice(roles), rng.choice(texts)))
    rows += [(200, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(3000)]
    rows += [(None, 1, "user", "No id."), (None, 2, "assistant", "None.")]
    want = defaultdict(list)
    for conv, turn, role, text in rows:
        want[conv].append((turn, role or "", text or ""))
    frame = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in repaired_conversations(frame).collect()}
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
        assert got[conv] == cheapest(turns), conv


def test_repeated_rows_and_missing_turns(spark):
    twice = [(1, 1, "user", "Hi.", 0, ""), (1, 1, "user", "Hi.", 0, ""), (1, 2, "assistant", "Hello.", 0, "")]
    named = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    got = {r.conv_id: r for r in repaired_conversations(spark.createDataFrame(twice, SCHEMA), named).collect()}
    assert (got[1].duplicate, got[1].cost, got[1].audit) == (1, 4, "KDK")
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_no_conversations(spark):
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
