"""Conversation repair against a search of all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from shelfwise.llm.conversation_repair import conversation_audits, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string"
IN_ORDER = re.compile("(s?(ua)+)?")
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        found.append(fault)
    return found


def least_cost(rows):
    """The cost of the cheapest way, searched from the lowest cost on."""
    faults = faults_of(rows)
    heap, done = [(0, 0, "")], set()
    while heap:
        cost, at, last = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost
        if (at, last) in done:
            continue
        done.add((at, last))
        due = DUE[last]
        heapq.heappush(heap, (cost + 2, at, due))
        if at < len(rows):
            heapq.heappush(heap, (cost + 3, at + 1, last))
            if faults[at] in (None, "truncated"):
                extra, initial = (1 if faults[at] else 0), (rows[at][1] or "")[:1]
                if initial == due or (initial == "s" and not last):
                    heapq.heappush(heap, (cost + extra, at + 1, initial))
                heapq.heappush(heap, (cost + 2 + extra, at + 1, due))
    raise AssertionError("there is always a way")


def conversations(count, seed):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Fine.", "So it is. ", "ok\u0085"]
    rows = {}
    for conv in range(count):
        length = rng.choice([1, 2, 3, 5, 8, 13, 30])
        roles = ["system"] * rng.randrange(2) + ["user", "assistant"] * length
        some = []
        for turn, role in enumerate(roles[:length]):
            if rng.random() < 0.3:
                role = rng.choice(["system", "user", "assistant", "tool", None])
            text = f"{rng.randrange(100)}{rng.choice(texts) or ''}" if rng.random() < 0.7 else rng.choice(texts)
            some.append((turn * rng.choice([1, 1, 2]), role, text))
        # Turn numbers are made different, so that the order is clear.
        rows[conv] = [(10 * i + t % 2, r, x) for i, (t, r, x) in enumerate(some)]
    return rows


@pytest.mark.parametrize("chunk_turns", [3, 1_000])
def test_equals_search_of_all_edits(spark, chunk_turns):
    rows = conversations(120, seed=chunk_turns)
    # All turns of one role: the costs never settle, so every chunk waits for the next.
    rows[500] = [(i, "user", f"{i}.") for i in range(25)]
    rows[501] = [(i, "user", "") for i in range(20)]
    table = spark.createDataFrame([(c, *r) for c, some in rows.items() for r in some], SCHEMA).repartition(5)
    log = repair_conversations(table, chunk_turns=chunk_turns)
    found = {r.conv_id: r for r in conversation_audits(log).collect()}
    assert set(found) == set(rows)
    for conv, some in rows.items():
        cost = least_cost(some)
        got = found[conv]
        faults = faults_of(some)
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        turns = [t for t, _, _ in some]
        assert got.gaps == max(turns) - min(turns) + 1 - len(set(turns))
        initials = [(r or "")[:1] for _, r, _ in some]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got.cost == cost, (conv, some, got)
        assert (got.audit, got.repaired_sha256) == least_audit(some, cost)


def least_audit(rows, budget):
    """The first edits in ASCII order that cost no more than ``budget``."""
    faults = faults_of(rows)
    dead = set()

    def search(at, roles, cost, edits, lines):
        if cost > budget or (at, roles[-1:], cost) in dead:
            return None
        if at == len(rows) and IN_ORDER.fullmatch(roles):
            return edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        due = DUE[roles[-1:]]
        full = {"u": "user", "a": "assistant"}[due]
        usable = at < len(rows) and faults[at] in (None, "truncated")
        extra = 1 if usable and faults[at] else 0
        if at < len(rows) and (found := search(at + 1, roles, cost + 3, edits + "D", lines)):
            return found
        if found := search(at, roles + due, cost + 2, edits + "I", [*lines, f"{full}:"]):
            return found
        if usable:
            _, role, text = rows[at]
            initial = (role or "")[:1]
            if (initial == due or (initial == "s" and not roles)) and (
                found := search(at + 1, roles + initial, cost + extra, edits + "K", [*lines, f"{role}:{text}"])
            ):
                return found
            if found := search(at + 1, roles + due, cost + 2 + extra, edits + "R", [*lines, f"{full}:{text}"]):
                return found
        dead.add((at, roles[-1:], cost))
        return None

    return search(0, "", 0, "", [])


def test_odd_rows(spark):
    rows = [
        (None, None, "user", "A."), (None, 1, "assistant", "B."), (None, 2, "assistant", "B."),
        (7, None, None, "x"), (7, None, None, "x"), (8, 5, "system", "Only this."), (9, 1, "user", "long " * 200_000 + "."),
    ]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'other' as position", "'other' as edit")
    log = repair_conversations(table)
    assert log.columns == ["conv_id", "position", "turn", "role", "text", "fault", "edit", "new_role"]
    found = {r.conv_id: (r.gaps, r.duplicate, r.illegal, r.cost, r.audit) for r in conversation_audits(log).collect()}
    assert found == {None: (0, 1, 1, 3, "KKD"), 7: (0, 1, 1, 6, "DD"), 8: (0, 0, 0, 3, "D"), 9: (0, 0, 0, 2, "KI")}
    kept = log.where("conv_id = 9").orderBy("position").collect()
    assert [(r.new_role, len(r.text)) for r in kept] == [("user", 1_000_001), ("assistant", 0)]


def test_empty_table(spark):
    log = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert log.collect() == [] and conversation_audits(log).collect() == []
