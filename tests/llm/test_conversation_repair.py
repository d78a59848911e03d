"""Conversation repair against a search over all repairs.

All conversations are made up for the tests, some deliberately damaged.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from aetriage.llm import conversation_repair

MESSAGES = "conv_id long, turn long, role string, text string, cost string, part string"


def _expected(rows):
    """Report of one conversation by a search for the cheapest, then least audit."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    turns = {t for known, t, _, _ in rows if known}
    initials = [r[:1] for _, _, r, _ in rows]
    faults, seen = [], set()
    for _, _, role, text in rows:
        ink = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen
                      else "truncated" if ink[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, made, kept = heapq.heappop(heap)
        state = made[:1] + made[-1:] if made[:1] == "s" else made[-1:]
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", made):
            break
        if (k, state) in done:
            continue
        done.add((k, state))

        def push(price, letter, step, role=None, text=""):
            new = made + (role[:1] or "?" if role is not None else "")
            if re.fullmatch("s?(ua)*u?", new):
                own = kept + ((role, text),) if role is not None else kept
                heapq.heappush(heap, (cost + price, audit + letter, k + step, new, own))
        for role in ("user", "assistant"):
            push(3, "I", 0, role)
        if k < len(rows):
            push(4, "D", 1)
            if faults[k] in ("", "truncated"):
                _, _, role, text = rows[k]
                more = 3 * (faults[k] == "truncated")
                push(more, "K", 1, role, text)
                for other in ("user", "assistant"):
                    push(3 + more, "R", 1, other, text)
    lines = "\n".join(f"{role}:{text}" for role, text in kept)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def _conversation(rng, n):
    roles = ["user", "assistant", "system", "tool", None, ""]
    texts = ["Hello.", "Why?", "so it", "so it", " \n", None, "Well!\t", "1.", "2.", "3.", "4.", "5?"]
    return [(rng.choice([None, *range(2 * n + 1)]),
             rng.choices(roles, (20, 20, 3, 1, 1, 1))[0], rng.choice(texts)) for _ in range(n)]


def _check(spark, conversations):
    rows = [(k, *row, "clash", "clash") for k, own in conversations.items() for row in own]
    random.Random(2).shuffle(rows)
    got = conversation_repair.repair_report(spark, spark.createDataFrame(rows, MESSAGES)).collect()
    assert sorted(tuple(r) for r in got) == [(k, *_expected(conversations[k]))
                                             for k in sorted(conversations)]


def test_equals_search_over_all_repairs(spark):
    rng = random.Random(1)
    _check(spark, {k: _conversation(rng, rng.randrange(1, 12)) for k in range(400)})


@pytest.fixture()
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_divided_conversations(spark, small_batches):
    rng = random.Random(3)
    conversations = {k: _conversation(rng, rng.randrange(1, 90)) for k in range(30)}
    conversations[50] = [(k, "user", f"{k} and") for k in range(60)]
    conversations[51] = [(1, "user", "Again.")] * 60
    conversations[52] = [(2 * k, ("user", "assistant")[k % 2], f"{k}.") for k in range(200)]
    conversations[53] = conversations[52][1:]
    _check(spark, conversations)


def test_fix_up_ends_where_costs_are_parallel():
    rng = random.Random(4)
    for _ in range(200):
        initials = "".join(rng.choices("uas?", (9, 9, 1, 1), k=rng.randrange(20)))
        faults = bytes(rng.choices(range(4), (9, 3, 1, 1), k=len(initials)))
        guess, after = (0, 0, 0, 0), rng.choice([(0, 6, 3, 0), (3, 3, 0, 3), (0, 3, 3, 0)])
        before, _ = conversation_repair._backwards(initials, faults, after)
        fixed = conversation_repair._fixed(initials, faults, guess, after)
        assert before == (fixed or conversation_repair._backwards(initials, faults, guess)[0])


def test_no_messages(spark):
    none = spark.createDataFrame([], MESSAGES)
    assert conversation_repair.repair_report(spark, none).count() == 0
    assert conversation_repair.repair_conversations(spark, none).count() == 0


def test_repaired_messages(spark):
    rows = [("a", 0, "assistant", "Hi."), ("a", 1, "user", ""), ("b", None, "user", "So?")]
    found = conversation_repair.repair_conversations(spark, spark.createDataFrame(
        rows, "conv_id string, turn int, role string, text string")).collect()
    assert {r.conv_id: (r.audit, [tuple(m) for m in r.repaired]) for r in found} == {
        "a": ("IKD", [("user", ""), ("assistant", "Hi.")]),
        "b": ("KI", [("user", "So?"), ("assistant", "")])}
