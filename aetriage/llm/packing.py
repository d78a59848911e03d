"""Packing tokenized documents into training sequences of several context sizes.

A document goes to the smallest context size (tier) that holds it; a longer one first
fills whole sequences of the largest size.  Every tier is then packed from the largest
down: a sequence opens with a document of its own tier, and its gap takes the largest
shorter documents that fit, then the beginning of one more.  So sequences are full, and
what few tokens remain at the end of a task are cut into full sequences of smaller
tiers; only a rest below the smallest tier needs padding.

Tasks pack their own rows: no text is shuffled, and a task that runs again makes the
same sequences.  Sequences of one tier, counted over all tasks, form step groups of equally
many tokens, so training steps cost the same whatever the context size.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aetriage.llm.texts import slices, texts_of
from aetriage.llm.tokens import PartEncoder, tokenizer_file
from aetriage.session import work_dir

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, context long, step_group long")


@dataclass(frozen=True)
class Piece:
    """Some tokens of a document that has ``doc_tokens``, from ``start`` on."""

    doc_id: int
    ids: np.ndarray
    start: int
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.ids[:length], self.start, self.doc_tokens),
                Piece(self.doc_id, self.ids[length:], self.start + length, self.doc_tokens))


@dataclass
class Packer:
    """Packs documents as they come and keeps at most about ``held`` tokens.

    ``contexts`` are ascending powers of two.
    """

    contexts: tuple[int, ...] = (256, 512, 1024, 2048)
    held: int = 1 << 21
    _lengths: list[tuple[int, int]] = field(default_factory=list)
    _pieces: dict[int, Piece] = field(default_factory=dict)
    _tokens: int = 0
    _number: int = 0

    def _hold(self, piece: Piece) -> None:
        if piece.length:
            self._number += 1
            insort(self._lengths, (piece.length, self._number))
            if piece.length < piece.doc_tokens:  # a view would keep the whole document
                piece = replace(piece, ids=piece.ids.copy())
            self._pieces[self._number] = piece
            self._tokens += piece.length

    def _take(self, longest: int) -> Piece | None:
        """The longest held piece of at most ``longest`` tokens."""
        at = bisect_right(self._lengths, (longest, float("inf"))) - 1
        if at < 0:
            return None
        piece = self._pieces.pop(self._lengths.pop(at)[1])
        self._tokens -= piece.length
        return piece

    def _fill(self, context: int) -> list[Piece]:
        """A full sequence; the caller made sure that enough tokens are held."""
        sequence, gap = [], context
        while gap:
            piece = self._take(gap)
            if piece is None:  # all that is left is longer than the gap
                piece, rest = self._take(1 << 62).cut(gap)
                self._hold(rest)
            sequence.append(piece)
            gap -= piece.length
        return sequence

    def _tier(self) -> int:
        """The smallest context that holds the longest piece."""
        return next(c for c in self.contexts if c >= self._lengths[-1][0])

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple[int, list[Piece]]]:
        """Context and pieces of every sequence that is complete by now."""
        rest, largest = Piece(doc_id, ids, 0, len(ids)), self.contexts[-1]
        while rest.length >= largest:
            whole, rest = rest.cut(largest)
            yield largest, [whole]
        self._hold(rest)
        if self._tokens > self.held:
            while self._tokens > self.held // 2:
                context = self._tier()
                yield context, self._fill(context)

    def finish(self) -> Iterator[tuple[int, list[Piece]]]:
        """Sequences of all that is still held; only the last may be short."""
        while self._tokens >= self.contexts[0]:
            context = self._tier()
            while context > self._tokens:
                context //= 2
            yield context, self._fill(context)
        if self._tokens:
            yield self.contexts[-1], self._fill(self._tokens)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1,
                   contexts: tuple[int, ...] = (256, 512, 1024, 2048),
                   step_tokens: int = 1 << 16) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty.  ``tokenizer`` is the
    content of a tokenizer file, and ``end_id`` closes every document.  ``ids_crc32``
    is the CRC-32 of the piece's ids as little-endian unsigned 32-bit numbers.
    ``step_group`` numbers groups of ``step_tokens / context`` sequences of a context, of
    which only the last can be short.
    """
    def run(batches):
        encoder, packer = PartEncoder(tokenizer), Packer(contexts)
        task, made, steps = TaskContext.get().partitionId() << 33, 0, {}
        rows: list[tuple] = []

        def record(sequences):
            nonlocal made
            for context, pieces in sequences:
                in_tier = steps[context] = steps.get(context, -1) + 1
                offset = 0
                for p in pieces:
                    rows.append((p.doc_id, p.start, p.length, crc32(p.ids), p.doc_tokens,
                                 task + made, offset, context, in_tier))
                    offset += p.length
                made += 1

        def batch_of():
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for batch in (part for whole in batches for part in slices(whole, "text")):
            parts = encoder.rows(list(texts_of(batch.column(1))))
            for doc_id, own in zip(batch.column(0).to_pylist(), parts):
                ids = np.append(encoder.ids_of(own), np.uint32(end_id)).astype("<u4")
                record(packer.add(doc_id, ids))
            if rows:
                yield batch_of()
        record(packer.finish())
        if rows:
            yield batch_of()
    path = work_dir(docs.sparkSession, "packed")
    docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text")
                ).mapInArrow(run, SCHEMA).write.parquet(path)
    # One row per task and context tells how many sequences the tasks before have made.
    pieces = docs.sparkSession.read.parquet(path).withColumn("task", F.shiftright("sequence_id", 33))
    earlier = Window.partitionBy("context").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    made = pieces.groupBy("context", "task").agg((F.max("step_group") + 1).alias("made")).select(
        "context", "task", F.coalesce(F.sum("made").over(earlier), F.lit(0)).alias("before"))
    group = F.floor((F.col("before") + F.col("step_group")) * F.col("context") / step_tokens)
    tier = F.array_position(F.array(*[F.lit(c).cast("bigint") for c in contexts]), F.col("context")) - 1
    return pieces.join(F.broadcast(made), ["context", "task"]).withColumn(
        "step_group", (group * len(contexts) + tier).cast("bigint")).select(
        *[f.split()[0] for f in SCHEMA.split(", ")])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of up to 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          tokenizer_file("word_bpe_49k.json"))
