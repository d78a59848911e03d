"""How the tokens of two tokenizers lie over each other, in texts and in the whole corpus.

Both tokenizers cut the same bytes.  Where tokens of both end, a *group* of tokens ends;
two tokens whose bytes overlap are *linked*.  The corpus-wide count of links per id pair
tells which ids stand for each other.

Documents are first grouped by their full text, so a text is tokenized and aligned once
however many documents hold it, and its links count that many times.  Distinct texts are
dealt into blocks of bounded size.  A block asks for the counts of the pairs it holds and
gets only those back, so the table of all pairs is never held in one place.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aetriage.llm.segmentation import model_file
from aetriage.llm.texts import slices, texts_of
from aetriage.llm.tokens import PartTable, tokenizer_file
from aetriage.session import work_dir

#: Bytes of distinct texts that are aligned together.
BLOCK_BYTES = 1 << 24

#: Where both vocabularies start a new token whatever stands around: at the white space
#: before a word, and at a full stop or comma behind one.
_CUT = re.compile(r"(?<=\S)(?= +[^ ]|\n+\S)|(?<=[a-zß-öø-ÿ])(?=[.,](?:[ \n]|$))")

#: Text in which not every white space starts a part.
_WIDE = re.compile(r"\s[\s\0]|\0|\s$")

#: A full stop or comma behind a word, where a null byte marks the white space to cut at.
_STOP = re.compile(r"[.,](?=\0|$)(?<=[a-zß-öø-ÿ][.,])")

#: Parts that may be encoded in a row.
_IN_A_ROW = re.compile(r"[ \n](?:.*\S)?", re.DOTALL)

#: Parts in a row that are encoded together.
_ROW = 512

_BYTE = re.compile(r"<0x([0-9A-F]{2})>")

MEASURES = ("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
            "groups_sha256 string")


def _byte_letters() -> dict[str, int]:
    """The printable letters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner(PartTable):
    """Links and groups of texts, found once for every word.

    ``ids_of`` gives links as ``a << 32 | b``.
    """

    def __init__(self, byte_level: str, pieces: bytes, written: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._a, self._b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self._a.encode_special_tokens = True
        letters = _byte_letters()
        self._a_bytes = [b""] * self._a.get_vocab_size()
        for token, k in self._a.get_vocab().items():
            self._a_bytes[k] = bytes(letters.get(c, 0) for c in token)
        self._b_bytes = [self._piece_bytes(self._b.id_to_piece(k))
                         for k in range(self._b.get_piece_size())]
        self._lengths = [np.array([len(t) for t in own]) for own in (self._a_bytes, self._b_bytes)]
        # How an id is written inside a group and at the end of its side.
        self._written = [f"{k}{mark}".encode() for own, marks in (
            (self._a_bytes, ",|"), (self._b_bytes, ",;")) for mark in marks
            for k in range(len(own))] if written else []
        self._written_lengths = np.array([len(t) for t in self._written])
        super().__init__()

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        super()._forget()
        self._ids = self._ids.astype(np.int64)
        self.groups: list[bytes] = []
        #: Tokens of either side and groups of every part; -1 where a side changes its bytes.
        self.sizes = np.zeros((1 << 12, 3), np.int64)

    def split(self, text: str) -> list[str]:
        text = " " + text
        if _WIDE.search(text):
            return _CUT.split(text)
        marked = text.replace(" ", "\0 ").replace("\n", "\0\n")[1:]
        return _STOP.sub(r"\0\g<0>", marked).split("\0")

    def _learn(self, parts: list[str]) -> None:
        super()._learn(sorted(parts, key=lambda part: not _IN_A_ROW.fullmatch(part)))

    def _encode(self, rows: list[list[str]]) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Parts and the ids of both sides, which are empty where one changes the bytes."""
        joined = ["".join(row) for row in rows]
        # A word before each row makes it stand inside a text.
        every_a = self._a.encode_batch_fast([" x" + text for text in joined],
                                            add_special_tokens=False)
        every_b = self._b.encode(["x" + text for text in joined], num_threads=1)
        for row, text, a, b in zip(rows, joined, every_a, every_b):
            a, b, data = a.ids[1:], b[1:], text.encode()
            if (b"".join(map(self._a_bytes.__getitem__, a)) == data
                    and b"".join(map(self._b_bytes.__getitem__, b)) == data):
                yield row, a, b
            elif len(row) == 1:
                yield row, [], []
            else:
                yield from self._encode([[part] for part in row])

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        near = next((k for k, part in enumerate(parts) if not _IN_A_ROW.fullmatch(part)), len(parts))
        rows = [parts[k:min(k + _ROW, near)] for k in range(0, near, _ROW)]
        rows += [[part] for part in parts[near:]]
        a, b, lengths = [], [], []
        for row, own_a, own_b in self._encode(rows):
            a += own_a
            b += own_b
            lengths += [len(part.encode()) for part in row] if own_a else [0]
        a, b, lengths = (np.array(c, np.int64) for c in (a, b, lengths))
        ends_a, ends_b = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        every, common = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b, True)
        links = (a[np.searchsorted(ends_a, every)] << 32) | b[np.searchsorted(ends_b, every)]

        def in_part(ends):
            return np.diff(np.searchsorted(ends, np.cumsum(lengths), "right"), prepend=0)
        sizes = np.column_stack([in_part(ends) for ends in (ends_a, ends_b, common)])
        if self._written:
            self.groups += self._write(a, b, ends_a, ends_b, common, sizes[:, 0] + sizes[:, 1])
        sizes[lengths == 0] = -1
        first = len(self._number)
        while len(self.sizes) < first + len(parts):
            self.sizes = np.concatenate((self.sizes, np.zeros_like(self.sizes)))
        self.sizes[first:first + len(parts)] = sizes
        return links, in_part(every)

    def _write(self, a, b, ends_a, ends_b, common, tokens) -> Iterator[bytes]:
        """Each part's groups as ``a1,a2|b1;``."""
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        names = np.concatenate((
            a + len(self._a_bytes) * (common[group_a] == ends_a),
            b + 2 * len(self._a_bytes) + len(self._b_bytes) * (common[group_b] == ends_b)))
        names = names[np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")]
        line = b"".join(map(self._written.__getitem__, names.tolist()))
        ends = np.r_[0, np.cumsum(self._written_lengths[names])][np.cumsum(tokens)].tolist()
        return (line[low:high] for low, high in zip([0] + ends, ends))

    def aligned(self, texts: list[str]) -> list[np.ndarray | None]:
        """The table's row of each word; None for texts that have no tokens."""
        return [own if text and self.sizes[own, 0].min() >= 0 else None
                for text, own in zip(texts, self.rows(texts))]


    def word_links(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All links of some words, and how many each word has."""
        return self.ids_of(words), self._ends[words + 1] - self._ends[words]


def _totals(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of every run of ``sizes`` rows; an empty run adds up to 0."""
    before = np.concatenate((np.zeros_like(values[:1], shape=(1, *values.shape[1:])),
                             np.cumsum(values, axis=0)))
    ends = np.cumsum(sizes)
    return before[ends] - before[ends - sizes]


def _count_links(aligner: Aligner, texts: list[str], copies: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of some texts and how many links hold each, copies included."""
    found = [(own, n) for own, n in zip(aligner.aligned(texts), copies) if own is not None]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words, times = _totals(np.concatenate([own for own, _ in found]),
                           np.repeat([n for _, n in found], [len(own) for own, _ in found]))
    links, sizes = aligner.word_links(words)
    return _totals(links, np.repeat(times, sizes))


def _measure(aligner: Aligner, texts: list[str], pairs: np.ndarray, counts: np.ndarray,
             best: np.ndarray) -> list[pa.Array]:
    """Columns of ``MEASURES``; ``pairs`` are sorted and hold every pair of the texts."""
    found = aligner.aligned(texts)
    rows = [own if own is not None else np.zeros(0, np.int64) for own in found]
    words, at = np.unique(np.concatenate(rows), return_inverse=True)
    links, sizes = aligner.word_links(words)
    place = np.searchsorted(pairs, links)
    of_word = np.column_stack((aligner.sizes[words], sizes, _sums(best[place], sizes),
                               _sums(counts[place], sizes)))
    sums = _sums(of_word[at], np.array([len(own) for own in rows]))
    written = ["" if own is None else
               sha256(b"".join(map(aligner.groups.__getitem__, own.tolist()))[:-1]).hexdigest()
               for own in found]
    return [pa.array(column) for column in sums.T] + [pa.array(written)]


def align_tokens(spark: SparkSession, docs: DataFrame, byte_level: str, pieces: bytes,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id`` and ``MEASURES`` of every document.

    ``byte_level`` is the content of a byte-level tokenizer file, applied to a space and
    the text; ``pieces`` that of a SentencePiece model which adds the space itself.
    Strings of special tokens are plain text.  ``n_a`` and ``n_b`` count tokens,
    ``count_sum`` adds up how often the pair of each link is linked in all documents, and
    ``n_best`` counts links whose pair is the most frequent one of its second id, ties
    included.  ``groups_sha256`` is the digest of the groups, written ``a1,a2|b1;a3|b2``.

    A null or empty text, and one whose bytes a tokenizer changes, has no tokens: all
    numbers are 0 and the digest is empty.  Repeated rows and ids come back as often as
    they are given; other columns are left out.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    # Blocks are cut from the partitions that grouping by text makes anyway.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = tasks * -(-max(size, 1) // (block_bytes * tasks))
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).withColumn(
        "block", F.pmod(F.hash("text"), F.lit(blocks)))

    def ask(batches):
        aligner = Aligner(byte_level, pieces, written=False)
        block, held = None, []

        def asked():
            pairs, n = _totals(*(np.concatenate(c) for c in zip(*held)))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), block, np.int32)), pa.array(pairs), pa.array(n)],
                ["block", "pair", "n"])
        for part in (p for whole in batches for p in slices(whole, "text")):
            numbers = part.column(2).to_numpy()
            starts = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]])
            for low, high in zip(starts, np.r_[starts[1:], len(numbers)]):
                if held and numbers[low] != block:
                    yield asked()
                    held = []
                block = numbers[low]
                own = part.slice(low, high - low)
                held.append(_count_links(aligner, list(texts_of(own.column(0))),
                                         own.column(1).to_numpy()))
        if held:
            yield asked()

    folder = work_dir(spark, "token-alignment")
    texts.sortWithinPartitions("block").mapInArrow(ask, "block int, pair long, n long"
                                                   ).write.parquet(folder)
    asked = spark.read.parquet(folder)
    of_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    counts = asked.groupBy("pair").agg(F.sum("n").alias("count")).withColumn(
        "best", (F.col("count") == F.max("count").over(of_b)).cast("bigint"))
    answers = asked.select("block", "pair").join(counts, "pair")
    made: list[Aligner] = []

    def measure(own: pa.Table, answer: pa.Table) -> pa.Table:
        if not made:  # one aligner for all blocks of a task
            made.append(Aligner(byte_level, pieces))
        columns = [answer[name].to_numpy() for name in ("pair", "count", "best")]
        order = np.argsort(columns[0])
        columns = [c[order] for c in columns]
        names = ["digest"] + [f.split()[0] for f in MEASURES.split(", ")]
        return pa.Table.from_batches(
            [pa.RecordBatch.from_arrays(
                [part.column(1)] + _measure(made[0], list(texts_of(part.column(0))), *columns), names)
             for whole in own.to_batches() for part in slices(whole, "text")],
            pa.schema([("digest", pa.binary())] + [(n, pa.int64()) for n in names[1:-1]]
                      + [(names[-1], pa.string())]))

    digest = F.unhex(F.sha2("text", 256))
    measured = texts.select("text", digest.alias("digest"), "block").groupBy("block").cogroup(
        answers.groupBy("block")).applyInArrow(measure, f"digest binary, {MEASURES}")
    names = [f.split() for f in MEASURES.split(", ")]
    return docs.select("doc_id", digest.alias("digest")).join(measured, "digest", "left").select(
        "doc_id", *[F.coalesce(name, F.lit("" if kind == "string" else 0).cast(kind)).alias(name)
                    for name, kind in names])


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment of a byte-level and a SentencePiece vocabulary."""
    return align_tokens(spark, spark.read.parquet(f"{data_dir}/documents.parquet"),
                        tokenizer_file("byte_bpe_50k.json"), model_file("piece_bpe_32k.model"))
