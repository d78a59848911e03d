"""The n best segmentations of whole texts into SentencePiece pieces, and decoding.

A text's lattice has an edge for every piece that matches somewhere; a path's score is
the sum of its pieces' scores.  Pieces hold spaces only at their beginning, so the
lattice is a chain of small ones, one per word with all the spaces before it, and most
words come up again and again.

A forward Viterbi pass over all new words at once gives the best path and how far the
second one lies behind.  The n best paths of a text can only leave the best one in the
n - 1 words where that costs least.  There, a backward A* search lists alternatives in
order: the Viterbi score of a node is exactly what the rest of the path will add, so no
node is expanded in vain.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aetriage.llm.shingles import mix
from aetriage.llm.texts import slices, texts_of
from aetriage.llm.tokens import PartTable

SPACE = "▁"
SCHEMA = "doc_id long, rank int, score double, n_pieces long, ids_crc32 long, restored boolean"
_FAR = -1e18
_CUT = re.compile(f"(?<=[^ {SPACE}]) ")
_INNER_SPACE = re.compile(f"[^{SPACE}]{SPACE}")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def model_file(name: str, folder: str | None = None) -> bytes:
    """Content of a model file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Segmenter(PartTable):
    """Best and next best segmentations by the piece scores of a model.

    Characters without a piece become byte pieces, at a score below every other piece.
    Control pieces are left out.  With a model that has pieces across words, each text is
    one lattice.
    """

    def __init__(self, content: bytes):
        model = SentencePieceProcessor(model_proto=content)
        usable = [k for k in range(model.get_piece_size())
                  if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k)
                          or model.is_unused(k))]
        self.pieces = {model.id_to_piece(k): (model.get_score(k), k) for k in usable}
        self._across = any(map(_INNER_SPACE.search, self.pieces))
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fallback = min(score for score, _ in self.pieces.values()) - 10.0
        self._bytes = {k: piece.replace(SPACE, " ").encode()
                       for piece, (_, k) in self.pieces.items()}
        self._bytes.update((k, bytes([b])) for b, k in enumerate(self.byte_ids))
        self._longest = max(map(len, self.pieces))
        self._scores = np.array([model.get_score(k) for k in range(model.get_piece_size())])
        keys = np.array([self._hash(p) for p in self.pieces], np.uint64)
        ids = np.array([k for _, k in self.pieces.values()], np.int64)
        # Each level holds the pieces that share no slot; the few others go to the next.
        self._levels = []
        while len(keys):
            shift = np.uint64(43 + 3 * len(self._levels))
            slots = (keys >> shift).astype(np.int64)
            _, kept = np.unique(slots, return_index=True)
            table = np.zeros(1 << (64 - int(shift)), np.int32)
            table[slots[kept]] = kept + 1
            self._levels.append((shift, table, np.append(np.uint64(0), keys),
                                 np.append(-1, ids)))
            rest = np.setdiff1d(np.arange(len(keys)), kept)
            keys, ids = keys[rest], ids[rest]
        super().__init__()

    @staticmethod
    def _hash(piece: str) -> np.uint64:
        total = np.zeros(1, np.uint64)
        for c in piece:
            total = total * _BASE + np.uint64(ord(c) + 1)
        return mix(total)[0]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece of every hash, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        for shift, table, keys, ids in self._levels:
            at = table[(hashes >> shift).astype(np.int64)]
            hit = np.flatnonzero(at)
            hit = hit[keys[at[hit]] == hashes[hit]]
            found[hit] = ids[at[hit]]
        return found

    def _forget(self) -> None:
        super()._forget()
        self._best = np.zeros(0)
        self._behind = np.zeros(0)

    def split(self, text: str) -> list[str]:
        """Words without the space before them; further spaces stay with the word."""
        if self._across:
            return [text]
        if "  " in text or SPACE in text or text.startswith(" "):
            return _CUT.split(text)
        return text.split(" ")

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [SPACE + p.replace(" ", SPACE) for p in parts]
        lengths = np.array([len(w) for w in words])
        order = np.argsort(-lengths, kind="stable")  # so that those still open come first
        ends = np.cumsum(lengths)
        starts = (ends - lengths)[order]
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"),
                              np.uint32).astype(np.uint64)
        n, longest = len(chars), min(self._longest, int(lengths.max()))
        weight, piece = np.full((longest, n), _FAR), np.full((longest, n), -1, np.int64)
        room = np.repeat(ends, lengths) - np.arange(n)
        place, total = np.arange(n), np.zeros(n, np.uint64)
        for k in range(longest):
            inside = room[place] > k
            place, total = place[inside], total[inside]
            total = total * _BASE + chars[place + k] + np.uint64(1)
            ids = self._find(mix(total))
            hit = np.flatnonzero(ids >= 0)
            piece[k, place[hit]] = ids[hit]
            weight[k, place[hit]] = self._scores[ids[hit]]
        unknown = piece[0] < 0
        weight[0, unknown] = self.fallback

        # Scores of the two best ways to reach each place, and the size of the last piece.
        first = np.full(n + len(words), _FAR)
        second, last = first.copy(), np.zeros(n + len(words), np.int64)
        base = starts + order  # a word has one place more than characters
        first[base] = 0.0
        sizes = lengths[order]
        for end in range(1, int(sizes[0]) + 1):
            still = int(np.searchsorted(-sizes, -end, "right"))
            place, text = base[:still] + end, starts[:still] + end
            one, two, size = np.full(still, _FAR), np.full(still, _FAR), np.zeros(still, np.int64)
            for k in range(1, min(end, longest) + 1):
                cost = weight[k - 1, text - k]
                a, b = first[place - k] + cost, second[place - k] + cost
                two = np.maximum(np.maximum(two, b), np.minimum(one, a))
                size[a > one] = k
                one = np.maximum(one, a)
            first[place], second[place], last[place] = one, two, size
        top = base + sizes
        best, behind = np.empty(len(words)), np.empty(len(words))
        best[order], behind[order] = first[top], first[top] - second[top]
        self._best = np.concatenate((self._best, best))
        self._behind = np.concatenate((self._behind, behind))

        chosen = np.full(n, -1, np.int64)
        left, at = sizes.copy(), np.arange(len(words))
        while len(at):
            size = last[base[at] + left[at]]
            left[at] -= size
            place = starts[at] + left[at]
            chosen[place] = np.where(unknown[place] & (size == 1), -2, piece[size - 1, place])
            at = at[left[at] > 0]
        owner = np.repeat(np.arange(len(words)), lengths)
        used = chosen != -1
        ids, owner, code = chosen[used], owner[used], chars[used]
        plain = ids == -2
        if plain.any():
            raw = [self._as_bytes(int(c)) if p else [int(i)] for i, p, c in zip(ids, plain, code)]
            owner = np.repeat(owner, [len(r) for r in raw])
            ids = np.array([i for r in raw for i in r], np.int64)
        return ids.astype(np.uint32), np.bincount(owner, minlength=len(words))

    def _as_bytes(self, code: int) -> list[int]:
        return [self.byte_ids[b] for b in chr(code).encode("utf-8", "replace")]

    def _edges(self, word: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """Start, score and ids of every piece that ends here."""
        for start in range(max(0, end - self._longest), end):
            found = self.pieces.get(word[start:end])
            if found:
                yield start, found[0], (found[1],)
            elif start == end - 1:
                yield start, self.fallback, tuple(self._as_bytes(ord(word[start])))

    def word_paths(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """Score and ids of the ``n`` best segmentations of a word, by backward A* search."""
        ahead = [0.0] + [_FAR] * len(word)
        edges = [[]] + [list(self._edges(word, end)) for end in range(1, len(word) + 1)]
        for end in range(1, len(word) + 1):
            ahead[end] = max(ahead[start] + score for start, score, _ in edges[end])
        # A path is its first piece and the path after it, so open ones share their ends.
        found, heap, number = [], [(-ahead[-1], 0, len(word), 0.0, None)], 0
        while heap and len(found) < n:
            _, _, end, behind, path = heapq.heappop(heap)
            if end == 0:
                ids: list[int] = []
                while path:
                    own, path = path
                    ids += own
                found.append((behind, tuple(ids)))
                continue
            for start, score, own in edges[end]:
                number -= 1  # of equal paths, the one begun last is finished first
                heapq.heappush(heap, (-(behind + score + ahead[start]), number, start,
                                      behind + score, (own, path)))
        return found

    def segment(self, texts: list[str], n: int) -> list[list[tuple[float, np.ndarray]]]:
        """For each text, score and ids of its ``n`` best segmentations, best first."""
        return [self._segment(text, at, n) for text, at in zip(texts, self.rows(texts))]

    def _segment(self, text: str, at: np.ndarray, n: int) -> list[tuple[float, np.ndarray]]:
        if not text:
            return [(0.0, np.zeros(0, np.uint32))]
        ids = self.ids_of(at)
        total, behind = float(self._best[at].sum()), self._behind[at]
        near = np.arange(len(at))
        if len(at) >= n:
            near = np.sort(np.argsort(behind, kind="stable")[:n - 1])
        sizes = self._ends[at + 1] - self._ends[at]
        places, words = np.cumsum(sizes) - sizes, self.split(text)
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for k in near.tolist():
            if behind[k] < -_FAR / 2:
                own = tuple(ids[places[k]:places[k] + sizes[k]].tolist())
                paths = self.word_paths(SPACE + words[k].replace(" ", SPACE), n)
                other = [(score - paths[0][0], ((k, path),)) for score, path in paths
                         if path != own]
                ways = heapq.nlargest(n, (
                    (lost + more, changed + change) for lost, changed in ways
                    for more, change in [(0.0, ()), *other]), key=lambda way: way[0])
        out = []
        for lost, changed in ways:
            parts, done = [], 0
            for k, own in changed:
                parts += [ids[done:places[k]], np.array(own, np.uint32)]
                done = places[k] + sizes[k]
            out.append((total + lost, np.concatenate([*parts, ids[done:]])))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation: pieces joined, spaces restored, the first one dropped."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode(
            "utf-8", "replace")[1:]


def segment_documents(docs: DataFrame, model: bytes, n: int = 4) -> DataFrame:
    """One row per document and segmentation, best first, of up to ``n``.

    A null or empty text has one segmentation without pieces.  ``ids_crc32`` is the
    CRC-32 of the ids as little-endian unsigned 32-bit numbers.  ``restored`` tells
    whether decoding the best one gives the text back; a text that holds the space sign
    itself comes back with spaces.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def run(batches):
        segmenter = Segmenter(model)
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = list(texts_of(batch.column(1)))
                rows = []
                for doc_id, text, found in zip(batch.column(0).to_pylist(), texts,
                                               segmenter.segment(texts, n)):
                    restored = segmenter.decode(found[0][1]) == text
                    rows += [(doc_id, rank, score, len(ids), crc32(ids.astype("<u4")), restored)
                             for rank, (score, ids) in enumerate(found, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.int64(), pa.bool_()))],
                    names)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, SCHEMA)


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best segmentations of every document."""
    return segment_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             model_file("piece_bpe_32k.model"))
