"""Cheapest repair of conversations whose messages were lost, repeated or cut short.

A repaired conversation is empty or has an optional system message, then turns of user and
assistant.  Messages are kept, given another role, deleted or inserted, at these costs:

====================================  =====
keep                                  0
change the role to user or assistant  3
delete                                4
insert an empty user or assistant     3
leave a truncated message in          3 more
====================================  =====

Blank and duplicate messages have to go.  Among the cheapest repairs the one whose *audit*,
the initials of its edits in order, comes first in ASCII is taken.

This is a shortest path through four states per message, found by a parallel Viterbi
search.  Messages are sorted over all tasks, so a conversation of any length may lie in
many *parts*.  Every part works backwards from costs that are guessed; wherever the part
behind it turns out to begin with other costs, a fix-up pass runs again until its costs
differ from the earlier ones only by a constant, from where on all earlier decisions stand.
That takes a few messages as a rule.  The final costs then lead the way forwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache
from hashlib import sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aetriage.session import work_dir

SPACES = " \t\n\v\f\r"
CHANGE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Faults of a message; only the first that applies counts.
NO_FAULT, CUT, DUPLICATE, BLANK = range(4)

#: State after each accepted initial: at the start, after system, user, assistant.
_ACCEPTED = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})

#: The role that a changed or inserted message must have in a state.
_MISSING = ("user", "user", "assistant", "user")

#: Costs of ending in each state, and what is inserted there.
_END = (0, 6, 3, 0)
_LAST = ((), ("user", "assistant"), ("assistant",), ())

REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")

_PARTS = ("part long, open boolean, low long, high long, turns long, roles array<string>, "
          "texts array<string>")


@cache
def _before(after: tuple[int, ...], initial: str, fault: int):
    """Costs before a message from those after it, and the best edits in every state.

    Costs are given less the smallest.  Edits are their initials, inserted roles, the
    message's role (None if it goes), the next state and the price.
    """
    def choices(state):
        yield "D", DELETE, None, state
        if fault <= CUT:
            more = TRUNCATED * (fault == CUT)
            if initial in _ACCEPTED[state]:
                yield "K", more, "", _ACCEPTED[state][initial]
            role = _MISSING[state]
            yield "R", CHANGE + more, role, _ACCEPTED[state][role[0]]

    costs = [min(price + after[then] for _, price, _, then in choices(q)) for q in range(4)]
    behind = [_ACCEPTED[q][_MISSING[q][0]] for q in range(4)]
    for _ in range(2):  # no repair inserts more than two messages in a row
        costs = [min(costs[q], INSERT + costs[behind[q]]) for q in range(4)]

    def edits(state):
        audit, inserted = "", []
        while True:
            best = {letter: (price, role, then) for letter, price, role, then in choices(state)
                    if price + after[then] == costs[state]}
            if "D" not in best and INSERT + costs[behind[state]] == costs[state]:
                audit += "I"
                inserted.append(_MISSING[state])
                state = behind[state]
                continue
            letter = min(best)
            price, role, then = best[letter]
            return audit + letter, inserted, role, then, price + INSERT * len(inserted)
    least = min(costs)
    return tuple(c - least for c in costs), [edits(q) for q in range(4)]


def _faults(roles: list[str], texts: list[str], seen: set[tuple[str, str]]) -> list[int]:
    """First fault of each message; ``seen`` holds earlier messages and takes these in."""
    faults = []
    for message in zip(roles, texts):
        text = message[1].rstrip(SPACES)
        faults.append(BLANK if not text else DUPLICATE if message in seen
                      else NO_FAULT if text[-1] in ".!?" else CUT)
        seen.add(message)
    return faults


def _backwards(initials: str, faults: Iterable[int], after: tuple[int, ...]
               ) -> tuple[tuple[int, ...], list]:
    """Costs before the first message, and every message's best edits."""
    every = []
    for initial, fault in zip(reversed(initials), reversed(faults)):
        after, edits = _before(after, initial, fault)
        every.append(edits)
    return after, every[::-1]


def _fixed(initials: str, faults: bytes, guess: tuple[int, ...], after: tuple[int, ...]
           ) -> tuple[int, ...] | None:
    """Costs before the first message, or None if those from the guess stand."""
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if guess == after:
            return None
        guess, after = _before(guess, initial, fault)[0], _before(after, initial, fault)[0]
    return after


def _parts(messages: DataFrame) -> DataFrame:
    """Neighbouring messages of one conversation, in order, as rows of ``_PARTS``.

    The parts at either end of an Arrow batch are ``open``: they may go on in others.
    """
    names = ["conv_id", *(f.split()[0] for f in _PARTS.split(", "))]

    def run(batches):
        number = TaskContext.get().partitionId() << 33
        for batch in (b for b in batches if b.num_rows):
            ids, turns = batch.column(0), batch.column(1)
            new = np.r_[True, pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)]
            known = turns.is_valid().to_numpy(zero_copy_only=False)
            turn = turns.fill_null(0).to_numpy()
            starts, count = np.flatnonzero(new), int(new.sum())
            ends = np.r_[starts, len(ids)].astype(np.int32)
            # Null turns come first; the next turn is the lowest.
            other = known & (new | np.r_[True, (turn[1:] != turn[:-1]) | ~known[:-1]])
            lowest = np.minimum(starts + np.add.reduceat((~known).astype(np.int32), starts),
                                ends[1:] - 1)
            is_open = np.zeros(count, bool)
            is_open[[0, -1]] = True
            lists = [pa.ListArray.from_arrays(pa.array(ends), batch.column(k)) for k in (2, 3)]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(starts)), pa.array(number + np.arange(count)),
                 pa.array(is_open), turns.take(pa.array(lowest)), turns.take(pa.array(ends[1:] - 1)),
                 pa.array(np.add.reduceat(other.astype(np.int64), starts)), *lists], names)
            number += count
    # The last key deals copies of one message over tasks; sampled keys must stay short.
    order = ["conv_id", "turn", "role", F.substring("text", 1, 64), F.xxhash64("text"), "copy"]
    return messages.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
        F.monotonically_increasing_id().alias("copy")).repartitionByRange(
        *order).sortWithinPartitions(*order).drop("copy").mapInArrow(
        run, f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, {_PARTS}")


def _each(rows: DataFrame, schema: str, compute: Callable[[dict], dict]) -> DataFrame:
    """``compute`` applied to every row, 256 at a time."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                yield pa.RecordBatch.from_pylist(
                    [compute(row) for row in batch.slice(at, 256).to_pylist()], arrow)
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(run, schema)


def _initials(roles: list[str]) -> str:
    """First letter of each role; an empty role has none that could be accepted."""
    return "".join(role[:1] or " " for role in roles)


def _joined_parts(spark: SparkSession, parts: DataFrame, folder: str) -> DataFrame | None:
    """What parts of divided conversations need to know of the others.

    ``seen`` lists messages that an earlier part has too, ``after`` the costs behind the
    part, ``final`` tells whether it is the last, and ``entry`` is the state it begins in.
    None if no conversation is divided.
    """
    key = f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, part long"
    saved = iter(range(1 << 62))

    def save(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(saved)}"
        rows.write.parquet(path)
        return spark.read.parquet(path)

    whole = Window.partitionBy("conv_id")
    in_order = whole.orderBy("part")
    divided = parts.where("open").withColumn("n", F.count("*").over(whole)).where("n > 1")
    if divided.isEmpty():
        return None
    said = divided.select("conv_id", "part", F.explode(F.array_distinct(
        F.arrays_zip("roles", "texts"))).alias("message"))
    seen = save(said.withColumn(
        "first", F.min("part").over(Window.partitionBy("conv_id", "message"))).where(
        "part > first").groupBy("conv_id", "part").agg(F.collect_list("message").alias("seen")))

    def guess(row):
        initials = _initials(row["roles"])
        faults = _faults(row["roles"], row["texts"], _messages(row["seen"]))
        after = _END if row["next"] is None else (0, 0, 0, 0)
        return row | {"initials": initials, "faults": bytes(faults), "after": after,
                      "final": row["next"] is None, "before": _backwards(initials, faults, after)[0]}
    fields = (f"{key}, final boolean, initials string, faults binary, after array<int>, "
              "before array<int>")
    costs = save(_each(divided.withColumn("next", F.lead("part").over(in_order)).join(
        seen, ["conv_id", "part"], "left"), fields, guess))

    def fix(row):
        guess, after = tuple(row["after"]), tuple(row["next"] or _END)
        fixed = _fixed(row["initials"], row["faults"], guess, after)
        return row | {"after": after, "before": fixed or row["before"]}
    while True:
        behind = costs.withColumn("next", F.lead("before").over(in_order))
        if behind.where("next <> after").isEmpty():
            break
        costs = save(_each(behind, fields, fix))

    def leave(row):
        _, edits = _backwards(row["initials"], row["faults"], tuple(row["after"]))
        states = list(range(4))
        for own in edits:
            states = [own[q][3] for q in states]
        return row | {"exits": states}
    # Most parts are left in one state, whichever they began in; others wait for theirs.
    exits = F.lag("exits").over(in_order)
    entries = save(_each(costs, f"{key}, exits array<int>", leave)).withColumn(
        "entry", F.when(exits.isNull(), 0).when(F.array_min(exits) == F.array_max(exits), exits[0]))
    entries = save(entries)
    while not entries.where("entry is null").isEmpty():
        entries = save(entries.withColumn("entry", F.coalesce(
            "entry", F.get(exits, F.lag("entry").over(in_order)))))
    return costs.select("conv_id", "part", "after", "final").join(
        entries.drop("exits"), ["conv_id", "part"]).join(seen, ["conv_id", "part"], "left")


def _messages(seen: list[dict] | None) -> set[tuple[str, str]]:
    return {(m["roles"], m["texts"]) for m in seen or ()}


def _known_parts(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """All parts with what they need to know of others; ``after`` is null in undivided ones."""
    folder = work_dir(spark, "conversations")
    _parts(messages).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    known = _joined_parts(spark, parts, folder)
    if known is None:
        return parts.selectExpr("*", "cast(null as array<int>) after", "true final", "0 entry",
                                "cast(null as array<struct<roles string, texts string>>) seen")
    return parts.join(known, ["conv_id", "part"], "left")


def _repaired(parts: DataFrame) -> DataFrame:
    """Faults, edits and resulting messages of each of ``_known_parts``."""
    def repair(row):
        roles, texts = row["roles"], row["texts"]
        initials, faults = _initials(roles), _faults(roles, texts, _messages(row["seen"]))
        _, edits = _backwards(initials, faults, tuple(row["after"] or _END))
        state, audit, repaired, cost = row["entry"] or 0, [], [], 0
        for own, role, text in zip(edits, roles, texts):
            letters, inserted, changed, state, price = own[state]
            audit.append(letters)
            repaired += [(missing, "") for missing in inserted]
            if changed is not None:
                repaired.append((changed or role, text))
            cost += price
        last = _LAST[state] if row["final"] is not False else ()
        repaired += [(missing, "") for missing in last]
        return row | {"initials": initials, "faults": faults, "cost": cost + INSERT * len(last),
                      "audit": "".join(audit) + "I" * len(last),
                      "repaired": [{"role": role, "text": text} for role, text in repaired]}
    return _each(parts, f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, part long, "
                 "low long, high long, turns long, initials string, faults array<int>, "
                 "audit string, cost long, repaired array<struct<role string, text string>>", repair)


def repair_conversations(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, as one row per part of it.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out.  Messages are taken by turn, nulls first, those of one turn by role and
    text.  A null role or text reads as empty; an empty role is never accepted.  Repeated
    rows are duplicate messages.

    ``faults`` has the first fault of each message (0 none, 1 truncated, 2 duplicate,
    3 blank), ``audit`` the initials of the edits, ``cost`` their price and ``repaired``
    the messages that result.  ``low``, ``high`` and ``turns`` are the first, the last and
    the number of distinct turns.  Most conversations have a single part; parts of one
    follow each other by ``part``.
    """
    return _repaired(_known_parts(spark, messages))


def _report(parts: Iterable[dict]) -> dict:
    """Columns of ``REPORT`` from all parts of a conversation in order.

    The text is hashed as it passes, so a long conversation takes little memory.
    """
    turns, low, high, last, illegal, cost = 0, None, None, "", 0, 0
    faults, audit, digest, joint = [0] * 4, [], sha256(), b""
    for part in parts:
        for fault in part["faults"]:
            faults[fault] += 1
        if part["turns"]:
            turns += part["turns"] - (high == part["low"])
            low, high = part["low"] if low is None else low, part["high"]
        initials = last + part["initials"]
        illegal += sum(initials[k:k + 2] not in ("su", "ua", "au") for k in range(len(initials) - 1))
        last = initials[-1:]
        cost += part["cost"]
        audit.append(part["audit"])
        for message in part["repaired"]:
            digest.update(joint + f"{message['role']}:{message['text']}".encode())
            joint = b"\n"
    return {"conv_id": part["conv_id"], "gaps": high - low + 1 - turns if turns else 0,
            "blank": faults[BLANK], "duplicate": faults[DUPLICATE], "truncated": faults[CUT],
            "illegal": illegal, "cost": cost, "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest()}


def repair_report(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``REPORT``.

    ``gaps`` counts turns missing between the first and the last, ``illegal`` neighbouring
    messages whose roles don't follow each other, and ``cost`` the price of the repair.
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    parts = _known_parts(spark, messages)
    schema = f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, {REPORT}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def merge(batches):
        rows = (row for batch in batches for at in range(0, batch.num_rows, 256)
                for row in batch.slice(at, 256).to_pylist())
        found = (_report(own) for _, own in groupby(rows, lambda row: row["conv_id"]))
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist(some, arrow)
    # Only divided conversations are brought together: a digest reads its text in order.
    return _repaired(parts.where("after is null")).mapInArrow(merge, schema).union(
        _repaired(parts.where("after is not null")).repartition("conv_id").sortWithinPartitions(
            "conv_id", "part").mapInArrow(merge, schema))
