"""Removal of byte strings that already occur earlier in the corpus.

Every string of ``length`` bytes that also starts earlier, in a document with a smaller
id or further up in the same one, is cut out.  Strings are found by prefix doubling: the
rank of a long prefix is made from the ranks of two shorter ones, the second at an
offset.  Ranks are 64-bit fingerprints, so a task doubles them without asking others;
Spark sorts positions by their rank pairs, and positions whose pair is unique leave.

Three rounds keep the sorted rows far below one per byte:

1. Of every string, only the position inside it whose 48-byte prefix has the smallest
   rank is sorted.  Equal strings choose the same one, so a unique prefix clears all
   strings (a *run* of neighbours) that chose it.
2. Runs that share the prefix are compared whole, by the ranks of their first and last
   string.  All but the first of equal runs are repeats.
3. What is left, mostly the borders of copied passages, is sorted string by string.

Before each shuffle a task settles the repeats among its own rows, so a passage that a
third of all documents share sends few rows to the task that sorts its rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aetriage.llm.texts import slices, utf8
from aetriage.session import work_dir

#: Bytes of the prefixes that are sorted first.
PREFIX = 48

#: Positions that a task works on at a time; their ranks take about 200 MB.
_SEGMENT = 1 << 22

#: Rows among which a task settles repeats before they are shuffled.
_HELD = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64(24)

_ROWS = "spread long, rank long, pair long, doc_id long, start long, strings int, state int"

#: States of a row: open; open, and its rank is known to be shared; a repeat; one whose
#: strings are to be compared one by one.
_OPEN, _SHARED, _REPEAT, _MIXED = range(4)


def _scramble(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= _ODD2
    x ^= x >> np.uint64(32)
    return x


def _double(ranks: np.ndarray, offset: int) -> np.ndarray:
    """Ranks of prefixes that are longer by ``offset``."""
    return _scramble(ranks[:max(0, len(ranks) - offset)] * _ODD + ranks[offset:])


def _grow(ranks: np.ndarray, length: int, target: int) -> np.ndarray:
    while length < target:
        offset = min(length, target - length)
        ranks, length = _double(ranks, offset), length + offset
    return ranks


def _prefix_ranks(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rank of the ``PREFIX`` bytes, and of the ``length`` bytes, from every position."""
    short = _grow(_scramble((data.astype(np.uint64) + np.uint64(1)) * _ODD), 1, PREFIX)
    return short, _grow(short, PREFIX, length)


def _smallest(ranks: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of ``width`` ranks from every position, the first of equals."""
    best = (ranks >> _PLACE << _PLACE) | np.arange(len(ranks), dtype=np.uint64)
    size = 1
    while size < width:
        step = min(size, width - size)
        best, size = np.minimum(best[:-step], best[step:]), size + step
    return (best & np.uint64((1 << 24) - 1)).astype(np.int64)


def _runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Rank, rank pair, text number, start in the text and strings of every run."""
    short, long = _prefix_ranks(data, length)
    sizes = np.diff(ends)
    fits = np.repeat(ends[1:] - length, sizes)[:len(long)]
    at = np.flatnonzero(np.arange(len(long)) <= fits)
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    chosen = _smallest(short, length - PREFIX + 1)[at]
    first = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1)])
    last = np.r_[first[1:], len(at)] - 1
    text = np.searchsorted(ends, at[first], "right") - 1
    strings = last - first + 1
    pair = _scramble(long[at[first]] * _ODD + long[at[last]] + strings.astype(np.uint64))
    return (short[chosen[first]].view(np.int64), pair.view(np.int64), text,
            at[first] - ends[text], strings)


def _settle(rank, pair, doc_id, start, strings, whole_runs: bool) -> list[np.ndarray]:
    """Columns of ``_ROWS``, with the repeats among a task's own rows found.

    Of different runs that share a rank only one stays open, to meet those of other tasks.
    Settled rows are spread over all tasks, open ones meet where their rank is sorted.
    """
    order = np.lexsort((start, doc_id, pair, rank))
    rank, pair, doc_id, start, strings = (c[order] for c in (rank, pair, doc_id, start, strings))
    same = np.r_[False, rank[1:] == rank[:-1]]
    state = np.where(same & np.r_[False, pair[1:] == pair[:-1]], _REPEAT, _OPEN)
    if whole_runs:
        state[same & (state == _OPEN)] = _MIXED
        heads = np.flatnonzero(~same)
        state[heads[np.logical_or.reduceat(state == _MIXED, heads)]] = _SHARED
    spread = np.where(state < _REPEAT, rank, doc_id * 1_000_003 + start)
    return [spread, rank, pair, doc_id, start, strings, state]


def _settled(found: Iterator[tuple[np.ndarray, ...]], whole_runs: bool
             ) -> Iterator[pa.RecordBatch]:
    """Settle about ``_HELD`` rows at a time and hand them to Spark."""
    fields = [f.split() for f in _ROWS.split(", ")]

    def batch():
        columns = _settle(*(np.concatenate(c) for c in zip(*held)), whole_runs)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32() if kind == "int" else pa.int64())
             for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])
    held, size = [], 0
    for rows in found:
        if len(rows[0]):
            held.append(rows)
            size += len(rows[0])
        if size >= _HELD:
            yield batch()
            held, size = [], 0
    if size:
        yield batch()


def _segments(part: pa.RecordBatch, length: int
              ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Offset, bytes and ends of texts; a long text comes in overlapping segments."""
    data, ends = utf8(part.column(1))
    if len(data) <= _SEGMENT:
        yield 0, data, ends
    else:
        for at in range(0, len(data), _SEGMENT):
            own = data[at:at + _SEGMENT + length - 1]
            yield at, own, np.array([0, len(own)])


def _repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs that repeat an earlier one, and those that share their rank with another."""
    def run(batches):
        def found():
            for part in (p for whole in batches for p in slices(whole, "text")):
                ids = part.column(0).to_numpy(zero_copy_only=False)
                for at, data, ends in _segments(part, length):
                    rank, pair, text, start, strings = _runs(data, ends, length)
                    yield rank, pair, ids[text], start + at, strings
        yield from _settled(found(), True)

    of_rank = Window.partitionBy("spread").orderBy("pair", "doc_id", "start")
    whole = of_rank.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (F.first("pair").over(whole) != F.last("pair").over(whole)) | (
        F.max("state").over(whole) == _SHARED)
    state = (F.when(F.col("state") >= _REPEAT, F.col("state"))
             .when(F.lag("pair").over(of_rank) == F.col("pair"), _REPEAT).when(shared, _MIXED))
    return docs.where("doc_id is not null").mapInArrow(run, _ROWS).select(
        "rank", "doc_id", "start", "strings", state.alias("state")).where("state is not null")


def _strings(part: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Every string of the runs listed beside each text, with its ranks."""
    data, ends = utf8(part.column(1))
    lists = part.column(2)
    own = lists.flatten()
    if not len(own):
        return
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    start, strings, rank = (own.field(k).to_numpy(zero_copy_only=False) for k in range(3))
    ids = part.column(0).to_numpy(zero_copy_only=False)[text]
    cuts = np.searchsorted(np.cumsum(strings + length), np.arange(
        0, int((strings + length).sum()) + _SEGMENT, _SEGMENT))
    for low, high in zip(cuts[:-1], cuts[1:]):
        if low == high:
            continue
        k = slice(low, high)
        sizes = strings[k].astype(np.int64) + length - 1
        before = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) - np.repeat(before, sizes)
        _, pair = _prefix_ranks(data[np.repeat(ends[text[k]] + start[k], sizes) + inside], length)
        at = np.flatnonzero(inside[:len(pair)] < np.repeat(strings[k], sizes)[:len(pair)])
        run = np.repeat(np.arange(low, high), sizes)[at]
        yield (rank[run], pair[at].view(np.int64), ids[run], start[run] + inside[at],
               np.ones(len(at), np.int32))


def _repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """Single strings that repeat an earlier one, of the runs listed beside each text."""
    def run(batches):
        yield from _settled((rows for whole in batches for part in slices(whole, "text")
                             for rows in _strings(part, length)), False)

    of_pair = Window.partitionBy("spread", "pair").orderBy("doc_id", "start")
    return texts.mapInArrow(run, _ROWS).withColumn(
        "before", F.lag("start").over(of_pair)).where(
        f"state = {_REPEAT} or before is not null").select("doc_id", "start", "strings")


def _covered(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal stretches that intervals cover together."""
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
    return start[new], reach[np.r_[new[1:], len(start)] - 1]


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, removed ``spans`` and the ``kept`` bytes of every document.

    ``docs`` needs ``text`` and a unique ``doc_id``.  A byte goes if any string of
    ``length`` (at least 64) bytes that covers it also starts earlier; strings are judged
    on the whole input, never across documents.  Spans are ``start`` and ``stop`` in the
    text's UTF-8 bytes, as far-reaching as possible, in order.  Null and empty texts have
    no bytes, and texts shorter than ``length`` stay whole.  So does a document whose id
    is null, as it has no place in the order.  Other columns are left out.
    """
    if length < 64:
        raise ValueError(f"strings of {length} bytes are too short, the least is 64")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text"))
    folder = work_dir(spark, "repeated-text")
    _repeated_runs(texts, length).write.parquet(folder)
    runs = spark.read.parquet(folder)

    def listed(rows: DataFrame, *columns: str) -> DataFrame:
        lists = rows.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("found"))
        return texts.join(lists, "doc_id", "left")

    strings = _repeated_strings(
        listed(runs.where(f"state = {_MIXED}"), "start", "strings", "rank"), length)
    repeats = runs.where(f"state = {_REPEAT}").select("doc_id", "start", "strings").union(strings)

    def cut(batches):
        for part in (p for whole in batches for p in slices(whole, "text")):
            data, ends = utf8(part.column(1))
            spans, kept = [], []
            for row, found in enumerate(part.column(2)):
                own = data[ends[row]:ends[row + 1]]
                starts = stops = np.zeros(0, np.int64)
                if found.is_valid:
                    starts = found.values.field(0).to_numpy(zero_copy_only=False)
                    starts, stops = _covered(
                        starts, starts + found.values.field(1).to_numpy(zero_copy_only=False)
                        + length - 1)
                spans.append([{"start": a, "stop": b} for a, b in zip(starts, stops)])
                kept.append(b"".join(own[a:b].tobytes() for a, b in zip(
                    np.r_[0, stops], np.r_[starts, len(own)])))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(ends)),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])
    return listed(repeats, "start", "strings").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start long, stop long>>, kept binary")


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier.

    The kept bytes are given by their SHA-256, as cuts can fall inside a character.
    """
    found = remove_repeats(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    kept = F.octet_length("kept").cast("bigint")
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - kept).alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
